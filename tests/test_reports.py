"""KPI and report queries against DuckDB; approximate ones within their stated error."""

from __future__ import annotations

import decimal

import pytest

from orderlens.plans import branch_reports as b
from orderlens.plans import reports as r
from tests.fixtures import ts, write_tables
from tests.oracle import assert_same, duck, duck_rows, spark_rows

CASES = {
    "order_kpis": (r.order_kpis, r.ORDER_KPIS_SQL),
    "processing_time": (r.processing_time, r.PROCESSING_TIME_SQL),
    "value_distribution": (r.value_distribution, r.VALUE_DISTRIBUTION_SQL),
    "value_distribution_by_product": (r.value_distribution_by_product, r.VALUE_DISTRIBUTION_BY_PRODUCT_SQL),
    "item_error_reasons": (r.item_error_reasons, r.ITEM_ERROR_REASONS_SQL),
    "unmapped_items": (r.unmapped_items, r.UNMAPPED_ITEMS_SQL),
    "daily_status_report": (r.daily_status_report, r.DAILY_STATUS_REPORT_SQL),
    "chart_series": (r.chart_series, r.CHART_SERIES_SQL),
    "series_highlights": (r.series_highlights, r.SERIES_HIGHLIGHTS_SQL),
    "overdue_items": (r.overdue_items, r.OVERDUE_ITEMS_SQL),
    "reimported_orders": (r.reimported_orders, r.REIMPORTED_ORDERS_SQL),
    "case_resolution_times": (r.case_resolution_times, r.CASE_RESOLUTION_TIMES_SQL),
    "company_roots": (r.company_roots, r.COMPANY_ROOTS_SQL),
    "measures_by_dimensions": (r.measures_by_dimensions, r.MEASURES_BY_DIMENSIONS_SQL),
    "customer_order_reports": (b.customer_order_reports, b.CUSTOMER_ORDER_REPORTS_SQL),
    "order_extract_export": (r.order_extract_export, r.ORDER_EXTRACT_EXPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, folder, name):
    query, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same(spark_rows(query(spark, data_dir)), duck_rows(duck(data_dir), sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_customers_within_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {(m, c): (o, n) for m, c, o, n in spark_rows(r.approx_customers_by_period(spark, data_dir))}
    exact = {(m, c): (o, n) for m, c, o, n in duck_rows(duck(data_dir), r.APPROX_CUSTOMERS_BY_PERIOD_SQL)}
    assert got.keys() == exact.keys()
    misses = 0
    for key, (orders, customers) in exact.items():
        assert got[key][0] == orders
        if customers <= 10:
            assert got[key][1] == customers, key
        elif abs(got[key][1] - customers) > 0.05 * customers:
            misses += 1
    assert misses <= 0.05 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    values = {}
    for group, v in con.execute(
        """WITH it AS (SELECT DISTINCT * FROM order_item)
           SELECT p.product_group, CAST(it.value_price_total AS DOUBLE) FROM it LEFT JOIN product p ON p.id = it.product_id
           WHERE it.value_price_total IS NOT NULL"""
    ).fetchall():
        values.setdefault(group, []).append(v)
    rows = spark_rows(r.approx_value_quantiles(spark, data_dir))
    assert {row[0] for row in rows} == set(values)
    for group, lines, *qs in rows:
        vals = sorted(values[group])
        assert lines == len(vals)
        for q, got in zip((0.25, 0.5, 0.75, 0.95), qs):
            below = sum(1 for v in vals if v < got)
            at_or_below = sum(1 for v in vals if v <= got)
            target = q * len(vals)
            slack = 0.01 * len(vals) + 1
            assert below - slack <= target <= at_or_below + slack, (group, q, got)


def test_daily_status_total_of_an_empty_range(spark, data_root):
    rows = r.daily_status_report(spark, f"{data_root}/odd", "1999-01-01", "1999-01-02").collect()
    assert [tuple(row) for row in rows] == [(None, None, 3, 0, 0, 0, 0)]


def test_branch_report_texts(spark):
    orders = [{"id": i, "customer_id": 1 + i // 16, "created_at": ts("2026-06-29 23:59:59"), "status": "APPROVED" if i % 16 == 0 else "PENDING"} for i in range(32)]
    orders += [{"id": 100, "customer_id": 1, "created_at": ts("2026-06-30 00:00:00"), "status": "PENDING"}, {"id": 101, "customer_id": 9, "created_at": ts("2026-06-29 08:00:00"), "status": "PENDING"}]
    items = [{"id": 1, "purchase_order_id": 0, "status": "PENDING", "value_price_total": decimal.Decimal("1234.50")}] * 2
    branches = [{"id": 1, "name": " Loja Ação/Sul (nº 2)  "}, {"id": 2, "name": "***"}]
    folder = write_tables(spark, {"purchase_order": orders, "order_item": items, "customer_branch": branches})
    found = {(x.customer_id, x.period): x for x in b.customer_order_reports(spark, folder).collect()}
    assert sorted(found) == [(i, p) for i in (1, 2) for p in ("last_days", "this_month", "today")]
    today = found[1, "today"]
    assert (today.approved, today.total_value, today.file_name) == ("1 (6.2%)", "R$ 1,234.50", "Loja_AçãoSul_nº_2_1.pdf")
    assert found[2, "last_days"][3:] == ("1 (6.2%)", "R$ 0.00", "22/06/2026 a 29/06/2026", "relatorio_2.pdf")


def test_export_computes_a_result_once(spark, tmp_path):
    import uuid

    from pyspark.sql import functions as F

    rows = spark.range(5).withColumn("mark", F.udf(lambda: uuid.uuid4().hex)().cast("string"))
    r.export_datasets({"rows": rows}, str(tmp_path))
    csv = spark.read.option("header", True).csv(f"{tmp_path}/rows/csv")
    assert {row["mark"] for row in csv.collect()} == {row["mark"] for row in spark.read.parquet(f"{tmp_path}/rows/parquet").collect()}
