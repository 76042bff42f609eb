"""Plan shape and properties that must hold at any scale."""

from __future__ import annotations

import re

import pytest

from orderlens.plans import dashboard as d
from orderlens.plans import reports as r
from tests.oracle import spark_rows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_reaches_the_scan(spark, data_root):
    text = plan(d.orders_by_status(spark, f"{data_root}/sf0.01", "2026-01-01", "2026-01-31"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(created_at", text)
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(cre", text)


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan(d.items_by_status(spark, f"{data_root}/sf0.01"))
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", text):
        assert "alert_justify" not in schema and "email_body" not in schema


def test_items_are_reduced_before_every_shuffle(spark, data_root):
    # copies are dropped and lines summed per order on each task before any exchange
    text = plan(r.order_kpis(spark, f"{data_root}/sf0.01"))
    assert "REPARTITION_BY_COL" not in text
    line_dedupe = re.findall(r"HashAggregate\(keys=\[[^\]]*purchase_order_id[^\]]*\], functions=\[\]", text)
    assert len(line_dedupe) >= 2
    assert re.search(r"HashAggregate\(keys=\[purchase_order_id#\d+L\], functions=\[partial_sum", text)


@pytest.mark.parametrize("query", [d.items_by_status, d.top_companies, r.order_kpis])
def test_other_months_items_go_before_the_first_item_shuffle(spark, data_root, query):
    text = plan(query(spark, f"{data_root}/sf0.01", "2026-01-01", "2026-01-31"))
    removes_copies = [m.start() for m in re.finditer(r"HashAggregate\(keys=\[[^\]]*purchase_order_id[^\]]*\], functions=\[\]", text)]
    assert text.rindex("LeftSemi") > max(removes_copies)


def test_status_counts_sum_to_orders(spark, data_root):
    data_dir = f"{data_root}/odd"
    total = sum(x[1] for x in spark_rows(d.orders_by_status(spark, data_dir, "2025-06-01", "2025-12-31")))
    from orderlens.functions.dates import created_between
    from orderlens.tables import OrderData

    assert total == OrderData(spark, data_dir).purchase_order.where(created_between("created_at", "2025-06-01", "2025-12-31")).count()


def test_gap_filling_preserves_totals(spark, data_root):
    data_dir = f"{data_root}/odd"
    filled = spark_rows(d.orders_by_period(spark, data_dir, "2025-01-01", "2026-06-30"))
    plain = spark_rows(d.orders_by_period(spark, data_dir))
    assert sum(x[1] for x in filled) == sum(x[1] for x in plain)
    assert len(filled) == 18 and len(plain) <= 18
    week = spark_rows(d.value_trend(spark, data_dir, "2025-03-01", "2025-05-31", granularity="week"))
    month = spark_rows(d.value_trend(spark, data_dir, "2025-03-01", "2025-05-31", granularity="month"))
    assert abs(sum(x[2] for x in week) - sum(x[2] for x in month)) < 1e-6


def test_pages_do_not_overlap(spark, data_root):
    data_dir = f"{data_root}/odd"
    pages = [d.list_orders(spark, data_dir, limit=40, offset=o).select("id").collect() for o in (0, 40, 80)]
    ids = [row.id for page in pages for row in page]
    assert len(ids) == len(set(ids)) == 120
    first = [row.id for row in d.list_orders(spark, data_dir, limit=120).select("id").collect()]
    assert ids == first
    assert d.list_orders(spark, data_dir, limit=10_000).count() == 500
