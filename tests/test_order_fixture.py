"""A five-order fixture whose results were worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from orderlens.plans import dashboard as d
from orderlens.plans import reports as r
from tests.fixtures import ts, write_tables

TYPES = ["CNPJ_CUSTOMER_NOT_IDENTIFIED", "CNPJ_DELIVERY_NOT_IDENTIFIED", "PART_NUMBER_NOT_IDENTIFIED", "INCORRECT_QUANTITY",
         "NOT_FOUND_DELIVERY_MONTH", "ACCESSORY_MISSING_FOR_BUNDLE", "ACCESSORY_NOT_MAPPED_TO_BUNDLE"]


@pytest.fixture(scope="module")
def folder(spark):
    # made-up customers, orders and cases for the test
    created = ts("2025-01-01 00:00:00")
    branches = [
        {"id": 1, "name": "Alfa SP", "cnpj": "12.345.678/0001-90", "channel": "VAREJO", "state": "SP", "created_at": created},
        {"id": 2, "name": "Alfa RJ", "cnpj": "12345678000271", "channel": "VAREJO", "state": "RJ", "created_at": created},
        {"id": 3, "name": "Beta", "cnpj": "12.345.699/0001-10", "channel": "ATACADO", "state": "SP", "created_at": created},
        {"id": 4, "name": "Gama", "cnpj": "", "channel": "ATACADO", "state": "MG", "created_at": created},
        {"id": 5, "name": "Delta", "cnpj": "99888777000100", "channel": "ATACADO", "state": "PR", "created_at": created},
    ]
    specs = [
        (10, 1, "2026-01-05 10:00:00", "PROCESSED"), (11, 2, "2026-01-31 23:59:59.500000", "INCONSISTENCY"),
        (12, 3, "2026-03-02 08:00:00", "REJECTED"), (13, None, "2026-03-03 09:00:00", "PROCESSED"),
        (14, 1, "2026-03-04 09:00:00", "PENDING"),
    ]
    orders = [{"id": i, "order_number": f"PO-{i}", "file_import_id": 1, "customer_id": c, "issue_date": ts(t),
               "created_at": ts(t), "email_subject": "s", "status": s} for i, c, t, s in specs]
    lines = [(10, 2, "100.00", None), (10, 1, "50.00", 3), (11, 4, "200.00", 3), (12, 5, "500.00", 4), (12, None, None, 4),
             (13, 1, "10.00", None)]
    items = [{"id": 100 + k, "purchase_order_id": o, "item_number": k, "quantity": q,
              "value_price_total": Decimal(v) if v else None, "error_type_id": et, "status": "APPROVED",
              "created_at": created} for k, (o, q, v, et) in enumerate(lines)]
    cases = [{"id": 500 + o, "purchase_order_id": o, "customer_id": c, "file_import_id": 1, "created_at": created,
              "resolved_at": None if o == 11 else created, "status": "OPEN"} for o, c in ((10, 1), (11, 2), (12, 3))]
    bridge = [{"alert_resolve_id": 511, "error_type_id": 3}, {"alert_resolve_id": 511, "error_type_id": 4}]
    issues = [{"id": 1, "order_snapshot_id": 1, "purchase_order_id": 10, "snapshot_created_at": created, "alert_name": TYPES[2]},
              {"id": 2, "order_snapshot_id": 2, "purchase_order_id": 13, "snapshot_created_at": created, "alert_name": TYPES[0]}]
    return write_tables(spark, {
        "customer_branch": branches, "purchase_order": orders, "order_item": items, "alert_resolve": cases,
        "alert_resolve_error_type": bridge, "order_snapshot_issue": issues,
        "error_type": [{"id": i + 1, "name": n} for i, n in enumerate(TYPES)],
    })


def rows(df):
    return [tuple(x) for x in df.collect()]


def test_day_boundaries(spark, folder):
    assert [x[0] for x in rows(d.list_orders(spark, folder, date_from="2026-01-01", date_to="2026-01-31"))] == [10]
    assert r.order_kpis(spark, folder, "2026-01-01", "2026-01-31").first()["total_orders"] == 2


def test_orders_by_period_gap_filled(spark, folder):
    assert rows(d.orders_by_period(spark, folder, "2026-01-01", "2026-03-31")) == [("2026-01", 2, 2), ("2026-02", 0, 0), ("2026-03", 3, 2)]


def test_top_companies_raw_roots(spark, folder):
    got = rows(d.top_companies(spark, folder))
    assert got == [("12.345.6", "Alfa SP", 3, 3, Decimal("150.00"), 1, 0, 1), ("12345678", "Alfa RJ", 1, 4, Decimal("200.00"), 0, 1, 0)]


def test_item_error_ratio(spark, folder):
    assert rows(d.item_error_ratio(spark, folder)) == [(4, 2, 4, 3, Decimal("1.3"))]


def test_company_value(spark, folder):
    assert rows(d.company_value(spark, folder)) == [
        ("12345699", "Beta", Decimal("500.00")), ("12345678", "Alfa RJ", Decimal("350.00")), ("99888777", "Delta", Decimal("0.00"))]


def test_value_trend(spark, folder):
    got = rows(d.value_trend(spark, folder, "2026-01-01", "2026-03-31"))
    assert [x[2] for x in got] == [Decimal("350.00"), Decimal("0.00"), Decimal("510.00")]
    assert {x[0] for x in got} == {"Todos os clientes"}
    root = rows(d.value_trend(spark, folder, "2026-01-01", "2026-03-31", cnpj_root="12345678"))
    assert [x[0] for x in root][0] == "Alfa RJ" and [x[2] for x in root] == [Decimal("350.00"), Decimal("0.00"), Decimal("0.00")]


def test_orders_by_channel(spark, folder):
    assert rows(d.orders_by_dimension(spark, folder, "channel")) == [("VAREJO", 3, 7, Decimal("350.00")), ("ATACADO", 1, 5, Decimal("500.00"))]


def test_detail_keeps_orders_without_items(spark, folder):
    got = {x["id"]: x for x in d.order_detail(spark, folder).collect()}
    assert got[14]["items"] == [] and [i["id"] for i in got[10]["items"]] == [100, 101]
    assert got[13]["customer_name"] is None
