"""Sources, ingestion, audits, exports and ad-hoc SQL."""

from __future__ import annotations

import os
import shutil

import pytest

from orderlens.sources import audit, ingest, records
from orderlens.tables import SCHEMAS, OrderData
from tests.fixtures import ts, write_tables
from tests.oracle import assert_same, duck, duck_rows, spark_rows

CASES = {
    "constraint_audit": (audit.constraint_audit, audit.CONSTRAINT_AUDIT_SQL),
    "ingest_orders": (ingest.ingest_orders, ingest.INGEST_ORDERS_SQL),
    "ingest_order_items": (ingest.ingest_order_items, ingest.INGEST_ORDER_ITEMS_SQL),
    "order_status_history_merge": (ingest.order_status_history_merge, ingest.ORDER_STATUS_HISTORY_MERGE_SQL),
    "alert_justify_records": (records.alert_justify_records, records.ALERT_JUSTIFY_RECORDS_SQL),
    "sql_to_view": (records.sql_to_view, records.SQL_TO_VIEW_SQL),
    "export_results": (records.export_results, records.EXPORT_RESULTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, folder, name):
    query, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same(spark_rows(query(spark, data_dir)), duck_rows(duck(data_dir), sql))


def _order(i, **over):
    row = {"id": i, "order_number": f"PO-{i}", "file_import_id": 1, "customer_id": 1, "issue_date": ts("2026-01-01 00:00:00"),
           "created_at": ts("2026-01-02 10:00:00"), "email_subject": "s", "status": "PENDING"}
    row.update(over)
    return row


def test_ingest_orders_quarantine_latest_and_restart(spark, tmp_path):
    orders = [
        _order(1),
        _order(2, status="pending"),  # not upper case: invalid
        _order(3, issue_date=None),
        _order(4, updated_at=ts("2026-01-05 00:00:00"), status="APPROVED"),
        _order(4, updated_at=None, status="REJECTED"),  # null update is oldest
        _order(5, created_at=ts("2026-02-01 00:00:00")),
        _order(5, created_at=ts("2026-02-01 00:00:00")),  # exact repeat
    ]
    folder = write_tables(spark, {"purchase_order": orders})
    out = str(tmp_path / "ingest")
    first = {r["id"]: r for r in ingest.ingest_orders(spark, folder, out).collect()}
    assert sorted(first) == [1, 4, 5]
    assert first[4]["status"] == "APPROVED" and str(first[5]["month"]) == "2026-02-01"
    reasons = {r["id"]: r["reason"] for r in ingest.quarantined(spark, out).collect()}
    assert reasons == {2: "invalid status", 3: "missing issue_date"}
    again = ingest.ingest_orders(spark, folder, out)
    assert sorted(r["id"] for r in again.collect()) == [1, 4, 5]


def test_ingest_orders_renews_only_touched_months(spark, tmp_path):
    source, out = tmp_path / "src", str(tmp_path / "out")
    source.mkdir()

    def deliver(number: int, *orders: dict) -> dict:
        rows = spark.createDataFrame([tuple(o.get(f.name) for f in SCHEMAS["purchase_order"]) for o in orders], SCHEMAS["purchase_order"])
        rows.coalesce(1).write.parquet(f"{tmp_path}/{number}")
        part = next(f for f in os.listdir(f"{tmp_path}/{number}") if f.endswith(".parquet"))
        shutil.copy(f"{tmp_path}/{number}/{part}", source / f"{number}.parquet")
        return {r["id"]: str(r["month"])[:7] for r in ingest.ingest_orders(spark, "", out, source=str(source)).collect()}

    def january() -> set[str]:
        return {f for f in os.listdir(f"{out}/orders/month=2026-01-01") if f.endswith(".parquet")}

    march = dict(created_at=ts("2026-03-05 00:00:00"), updated_at=ts("2026-03-06 00:00:00"))
    assert deliver(1, _order(1), _order(2, created_at=ts("2026-02-05 00:00:00"))) == {1: "2026-01", 2: "2026-02"}
    before = january()
    assert deliver(2, _order(3, **march), _order(2, **march)) == {1: "2026-01", 2: "2026-03", 3: "2026-03"}
    assert january() == before


def test_audit_reads_each_table_once(spark, data_root):
    text = audit.constraint_audit(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert text.count("FileScan parquet") == len(audit.PRIMARY_KEYS)


def test_audit_counts_rows_of_broken_keys(spark):
    folder = write_tables(spark, {
        "purchase_order": [_order(1), _order(1), _order(None), _order(2, customer_id=5, order_number=None)],
        "customer_branch": [{"id": 1, "name": "a", "cnpj": "", "channel": "x", "state": "SP", "city_id": 9}],
        "alert_resolve_error_type": [{"alert_resolve_id": 1, "error_type_id": None}],
    })
    found = {r["constraint"]: r["violations"] for r in audit.constraint_audit(spark, folder).collect()}
    assert {name: n for name, n in found.items() if n} == {
        "purchase_order.id:pk": 3, "purchase_order.order_number:not_null": 1, "purchase_order.customer_id:fk": 1, "customer_branch.city_id:fk": 1,
        "alert_resolve_error_type.alert_resolve_id,error_type_id:pk": 1, "alert_resolve_error_type.alert_resolve_id:fk": 1,
    }


def test_ingest_items_conflicts_and_unknown_orders(spark, tmp_path):
    base = {"purchase_order_id": 1, "status": "APPROVED", "created_at": ts("2026-01-02 10:00:00"), "quantity": 1}
    items = [
        dict(base, id=10), dict(base, id=10),  # exact repeat: kept once
        dict(base, id=11), dict(base, id=11, quantity=2),  # same id, other values: quarantined
        dict(base, id=12, purchase_order_id=99),  # unknown order
        dict(base, id=13, quantity=-1),
        dict(base, id=14, status="DONE"),
    ]
    folder = write_tables(spark, {"purchase_order": [_order(1)], "order_item": items})
    out = str(tmp_path / "items")
    got = ingest.ingest_order_items(spark, folder, out).collect()
    assert [(r["id"], str(r["order_month"])) for r in got] == [(10, "2026-01-01")]
    reasons = sorted((r["id"], r["reason"]) for r in ingest.quarantined(spark, out).collect())
    assert reasons == [(11, "conflicting copies"), (11, "conflicting copies"), (12, "unknown order"),
                       (13, "negative quantity"), (14, "invalid status")]


def test_merge_newest_update_wins(spark, tmp_path):
    rows = [
        _order(1, status="PENDING", updated_at=ts("2026-01-03 00:00:00")),
        _order(1, status="APPROVED", updated_at=ts("2026-01-04 00:00:00")),
        _order(1, status="REJECTED", updated_at=None),  # counts as created_at: older
        _order(2, status="PENDING"),
        _order(2, status="APPROVED"),  # same time: the later arrival wins
    ]
    folder = write_tables(spark, {"purchase_order": rows})
    got = {r["id"]: (r["status"], r["versions"]) for r in ingest.order_status_history_merge(spark, folder, 2, str(tmp_path / "m")).collect()}
    assert got == {1: ("APPROVED", 3), 2: ("APPROVED", 2)}


def test_json_records_odd_texts(spark):
    # made-up justification texts, some deliberately malformed
    df = spark.createDataFrame(
        [(1, '{"code": 6, "auto": true}'), (2, '{"code": "6", "auto": 1}'), (3, "not json"), (4, "[1, 2]"),
         (5, '{"code": 6.5}'), (6, "{}"), (7, '{"auto": false, "extra": [1]}')],
        "item_id long, alert_justify string",
    )
    got = {r["item_id"]: (r["code"], r["auto"], r["valid"])
           for r in records.json_records(df, "alert_justify", {"code": "bigint", "auto": "boolean"}).collect()}
    assert got == {1: (6, True, True), 2: (None, None, True), 3: (None, None, False), 4: (None, None, False),
                   5: (None, None, True), 6: (None, None, True), 7: (None, False, True)}


def test_csv_round_trip_keeps_nulls_and_odd_text(spark, tmp_path):
    # made-up text values with separators, quotes and line breaks
    df = spark.createDataFrame(
        [("a,b", 1), ('say "hi"', 2), ("two\nlines", 3), ("", 4), (None, 5)], "status string, total bigint"
    )
    from pyspark.sql import functions as F

    back = records.write_result(df, str(tmp_path / "x"), order=[F.col("total")])
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.orderBy("total").collect()]
    capped = records.write_result(df, str(tmp_path / "y"), cap=2, order=[F.col("total")])
    assert [r["total"] for r in capped.collect()] == [1, 2]
    assert spark.read.json(str(tmp_path / "y" / "json")).count() == 2


def test_table_profile(spark, data_root):
    data_dir = f"{data_root}/odd"
    rows = audit.table_profile(spark, data_dir, "order_item").collect()
    con = duck(data_dir)
    total = con.execute("SELECT COUNT(*) FROM order_item").fetchone()[0]
    schema = OrderData(spark, data_dir).order_item.schema
    assert [r["column_name"] for r in rows] == schema.names
    assert [r["position"] for r in rows] == list(range(1, len(schema.names) + 1))
    for r in rows:
        assert r["row_count"] == total
        nulls = con.execute(f"SELECT COUNT(*) FILTER (WHERE {r['column_name']} IS NULL) FROM order_item").fetchone()[0]
        assert r["null_count"] == nulls
    sample_id = int([r for r in rows if r["column_name"] == "id"][0]["sample"])
    status = con.execute(f"SELECT status FROM order_item WHERE id = {sample_id}").fetchone()[0]
    assert [r for r in rows if r["column_name"] == "status"][0]["sample"] == status


def test_sql_to_view_registers_result(spark, data_root):
    records.sql_to_view(spark, f"{data_root}/sf0.001", "SELECT status, count(*) AS n FROM purchase_order GROUP BY status", "by_status")
    assert spark.table("by_status").agg({"n": "sum"}).first()[0] == spark.table("purchase_order").count()
    got = records.sql_to_view(spark, f"{data_root}/sf0.001", "SELECT count(*) AS n FROM purchase_order WHERE status = :s", "x",
                              {"s": "PENDING"})
    assert got.first()["n"] == spark.table("purchase_order").where("status = 'PENDING'").count()


def test_json_payload_rows(spark):
    # made-up API payloads: an array of records, one object, and an empty array
    df = spark.createDataFrame(
        [(1, '[{"id": 1, "name": "a"}, {"id": 2, "name": "b"}]'), (2, '{"id": 3, "name": "c"}'), (3, "[]")],
        "k int, payload string",
    )
    got = sorted((r["k"], r["id"], r["name"]) for r in records.json_payload_rows(df, "payload", "id bigint, name string").collect())
    assert got == [(1, 1, "a"), (1, 2, "b"), (2, 3, "c")]


def test_items_and_quarantine_come_from_one_result(spark, data_root, tmp_path):
    out = str(tmp_path / "items")
    valid = ingest.ingest_order_items(spark, f"{data_root}/odd", out).count()
    assert spark.read.parquet(f"{out}/checked").count() == valid + ingest.quarantined(spark, out).count()
