"""Queries under non-default parameters, against DuckDB."""

from __future__ import annotations

import pytest

from orderlens.plans import dashboard as d
from tests.oracle import assert_same, duck, duck_rows, spark_rows

RANGE = ("2025-11-01", "2026-01-31")
IN_RANGE = "o.created_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00' AND o.created_at <= TIMESTAMPTZ '2026-01-31 23:59:59+00'"


@pytest.mark.parametrize("group_by", ["channel", "state", "city"])
def test_orders_by_dimension(spark, data_root, group_by):
    data_dir = f"{data_root}/odd"
    got = spark_rows(d.orders_by_dimension(spark, data_dir, group_by))
    assert_same(got, duck_rows(duck(data_dir), d.ORDERS_BY_DIMENSION_SQLS[group_by]), ordered=True)


def _ranged(sql: str) -> str:
    """Restrict the oracle's orders to the dashboard range."""
    return sql.replace("FROM purchase_order o", f"FROM (SELECT * FROM purchase_order o WHERE {IN_RANGE}) o").replace(
        "JOIN purchase_order o", f"JOIN (SELECT * FROM purchase_order o WHERE {IN_RANGE}) o"
    )


@pytest.mark.parametrize(
    "query,sql",
    [
        (d.items_by_status, d.ITEMS_BY_STATUS_SQL),
        (d.items_by_group, d.ITEMS_BY_GROUP_SQL),
        (d.item_error_ratio, d.ITEM_ERROR_RATIO_SQL),
        (d.top_products, d.TOP_PRODUCTS_SQL),
        (d.top_companies, d.TOP_COMPANIES_SQL),
    ],
)
def test_date_range(spark, data_root, query, sql):
    data_dir = f"{data_root}/odd"
    assert_same(spark_rows(query(spark, data_dir, *RANGE)), duck_rows(duck(data_dir), _ranged(sql)))


def test_orders_by_period_daily_gap_filled(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = spark_rows(d.orders_by_period(spark, data_dir, "2026-02-01", "2026-03-01"))
    sql = f"""
      WITH days AS (SELECT strftime(g, '%Y-%m-%d') AS month FROM generate_series(TIMESTAMP '2026-02-01', TIMESTAMP '2026-03-01', INTERVAL 1 DAY) t(g)),
      m AS (SELECT strftime(created_at, '%Y-%m-%d') AS month, COUNT(*) AS n, COUNT(DISTINCT customer_id) AS c FROM purchase_order o
            WHERE o.created_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND o.created_at <= TIMESTAMPTZ '2026-03-01 23:59:59+00' GROUP BY 1)
      SELECT days.month, COALESCE(n, 0), COALESCE(c, 0) FROM days LEFT JOIN m USING (month) ORDER BY 1"""
    assert_same(got, duck_rows(duck(data_dir), sql), ordered=True)


@pytest.mark.parametrize("granularity,fmt,step,trunc", [("day", "%Y-%m-%d", "1 DAY", "day"), ("week", "%Y-%m-%d", "7 DAYS", "week"),
                                                          ("year", "%Y", "1 YEAR", "year")])
def test_value_trend_grains_and_channel(spark, data_root, granularity, fmt, step, trunc):
    data_dir = f"{data_root}/odd"
    got = spark_rows(d.value_trend(spark, data_dir, "2025-12-10", "2026-01-20", granularity, channel="VAREJO"))
    sql = f"""
      WITH it AS (SELECT DISTINCT * FROM order_item),
      spine AS (SELECT strftime(g, '{fmt}') AS period FROM generate_series(
                  CAST(date_trunc('{trunc}', DATE '2025-12-10') AS TIMESTAMP), TIMESTAMP '2026-01-20', INTERVAL {step}) t(g)),
      m AS (SELECT strftime(date_trunc('{trunc}', o.created_at), '{fmt}') AS period, SUM(it.value_price_total) AS value
            FROM it JOIN purchase_order o ON o.id = it.purchase_order_id JOIN customer_branch c ON c.id = o.customer_id
            WHERE c.channel = 'VAREJO' AND o.created_at >= TIMESTAMPTZ '2025-12-10 00:00:00+00'
              AND o.created_at <= TIMESTAMPTZ '2026-01-20 23:59:59+00' GROUP BY 1)
      SELECT 'VAREJO', spine.period, CAST(COALESCE(m.value, 0) AS DECIMAL(20,2)) FROM spine LEFT JOIN m USING (period) ORDER BY 2"""
    assert_same(got, duck_rows(duck(data_dir), sql), ordered=True)


def test_list_filters_and_search(spark, data_root):
    data_dir = f"{data_root}/odd"
    con = duck(data_dir)
    got = spark_rows(d.list_orders(spark, data_dir, status="PENDING", customer_id=0, limit=20, offset=5))
    sql = """SELECT o.id, o.order_number, o.customer_id, c.name, o.status, o.created_at, o.delivery_month
             FROM purchase_order o LEFT JOIN customer_branch c ON c.id = o.customer_id
             WHERE o.status = 'PENDING' AND o.customer_id = 0 ORDER BY o.created_at DESC, o.id DESC LIMIT 20 OFFSET 5"""
    assert_same(got, duck_rows(con, sql), ordered=True)
    got = spark_rows(d.search_customers(spark, data_dir, search="ltda", channel="VAREJO"))
    sql = """SELECT b.id, b.name, b.cnpj, b.channel, b.state, c.name FROM customer_branch b LEFT JOIN city c ON c.id = b.city_id
             WHERE (b.name ILIKE '%ltda%' OR b.cnpj ILIKE '%ltda%') AND b.channel = 'VAREJO' ORDER BY b.name, b.id LIMIT 100"""
    assert_same(got, duck_rows(con, sql), ordered=True)
    got = spark_rows(d.search_products(spark, data_dir, search="pro_", product_group="phone", status="ACTIVE", limit=1000))
    sql = """SELECT id, part_number, product_group, market_name, local_market_name, status FROM product
             WHERE (part_number ILIKE '%pro_%' OR market_name ILIKE '%pro_%' OR local_market_name ILIKE '%pro_%')
               AND product_group ILIKE '%phone%' AND status = 'ACTIVE' ORDER BY product_group, part_number LIMIT 500"""
    assert_same(got, duck_rows(con, sql), ordered=True)
    got = spark_rows(d.list_items(spark, data_dir, status="PROCESSED", product_group="n/a", limit=50))
    sql = """WITH it AS (SELECT DISTINCT * FROM order_item)
             SELECT it.id, it.purchase_order_id, o.order_number, o.customer_name, o.created_at, it.item_number, it.product_group,
                    it.quantity, it.value_price_total, it.status
             FROM it JOIN purchase_order o ON o.id = it.purchase_order_id
             WHERE it.status = 'PROCESSED' AND it.product_group ILIKE '%n/a%'
             ORDER BY o.created_at DESC, it.item_number NULLS LAST, it.id LIMIT 50"""
    assert_same(got, duck_rows(con, sql), ordered=True)


def test_measures_at_item_grain(spark, data_root):
    from orderlens.plans import reports as r

    data_dir = f"{data_root}/odd"
    got = spark_rows(r.measures_by_dimensions(spark, data_dir, ("month", "product_group", "item_status")))
    assert_same(got, duck_rows(duck(data_dir), r.MEASURES_BY_PRODUCT_GROUP_SQL))
