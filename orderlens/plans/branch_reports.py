"""Order reports of customer branches, with figures as ready-to-send text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import DateLike, as_date, relative_window, within_days
from orderlens.functions.text import day_first_text, file_slug, money_text, percent_text
from orderlens.operators.relational import money_sum
from orderlens.plans.common import item_columns, orders_with_totals
from orderlens.session import work_dir
from orderlens.tables import OrderData


def customer_order_reports(
    spark: SparkSession, data_dir: str, as_of: DateLike = "2026-06-29", days: int = 7, out_dir: str | None = None
) -> DataFrame:
    """Each branch's orders of today, of the last ``days`` days and of this month, all up to ``as_of``.

    One row per branch and period with orders: their number, how many were
    approved (``1 (6.2%)``), their value (``R$ 1,234.50``), the period's dates
    and the report's file name. Orders of unknown branches are left out. Reports
    are written to ``out_dir`` by period and returned as read back.
    """
    data, day = OrderData(spark, data_dir), as_date(as_of)
    since = {"today": day, "last_days": day - dt.timedelta(days=days), "this_month": day.replace(day=1)}
    kinds = {"today": "today", "last_days": "since_days", "this_month": "this_month"}
    periods = F.array_compact(F.array(*[F.when(relative_window("created_at", kinds[name], day, days), F.lit(name)) for name in since]))
    orders = data.purchase_order.where(within_days("created_at", min(since.values()), day)).select("id", "customer_id", "status", "created_at")
    orders = orders_with_totals(orders, data.items(*item_columns("value"), of=orders))
    figures = orders.withColumn("period", F.explode(periods)).groupBy("customer_id", "period").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("status") == "APPROVED").alias("approved"), money_sum("value").alias("value")
    )
    branches = data.customer_branch.select(F.col("id").alias("customer_id"), "name")
    share = F.col("approved").cast("decimal(20,0)") * 100 / F.col("orders").cast("decimal(20,0)")
    begin = F.coalesce(*[F.when(F.col("period") == name, F.lit(start)) for name, start in since.items()])
    reports = figures.join(branches, "customer_id").select(
        "customer_id", "orders",
        F.concat(F.col("approved").cast("string"), F.lit(" ("), percent_text(share), F.lit(")")).alias("approved"),
        money_text("value").alias("total_value"),
        F.concat_ws(" a ", day_first_text(begin), day_first_text(F.lit(day))).alias("period_text"),
        F.concat(file_slug("name"), F.lit("_"), F.col("customer_id").cast("string"), F.lit(".pdf")).alias("file_name"),
        "period",
    )
    path = f"{out_dir or work_dir(spark, 'customer_order_reports')}/reports"
    reports.write.mode("overwrite").partitionBy("period").parquet(path)
    return spark.read.schema(reports.schema).parquet(path).select(
        "customer_id", "period", "orders", "approved", "total_value", "period_text", "file_name"
    )


CUSTOMER_ORDER_REPORTS_SQL = r"""
WITH p(period, lo) AS (VALUES ('today', DATE '2026-06-29'), ('last_days', DATE '2026-06-22'), ('this_month', DATE '2026-06-01')),
it AS (SELECT DISTINCT * FROM order_item),
o AS (SELECT o.id, o.customer_id, o.status, CAST(o.created_at AS DATE) AS day, SUM(it.value_price_total) AS value
      FROM purchase_order o LEFT JOIN it ON it.purchase_order_id = o.id GROUP BY ALL),
f AS (SELECT o.customer_id, p.period, p.lo, COUNT(*) AS n, COUNT(*) FILTER (WHERE o.status = 'APPROVED') AS a, COALESCE(SUM(o.value), 0) AS value
      FROM o JOIN p ON o.day BETWEEN p.lo AND DATE '2026-06-29' GROUP BY ALL),
t AS (SELECT *, 1000 * a // n AS tenths, 1000 * a % n AS rest FROM f),
r AS (SELECT *, CAST(tenths + CASE WHEN 2 * rest > n OR (2 * rest = n AND tenths % 2 = 1) THEN 1 ELSE 0 END AS BIGINT) AS share FROM t)
SELECT r.customer_id, r.period, r.n AS orders, r.a || ' (' || (r.share // 10) || '.' || (r.share % 10) || '%)' AS approved,
       'R$ ' || format('{:,.2f}', CAST(r.value AS DOUBLE)) AS total_value,
       strftime(r.lo, '%d/%m/%Y') || ' a 29/06/2026' AS period_text,
       COALESCE(NULLIF(replace(trim(left(regexp_replace(b.name, '[^\p{L}\p{N}_\- ]', '', 'g'), 40)), ' ', '_'), ''), 'relatorio')
         || '_' || r.customer_id || '.pdf' AS file_name
FROM r JOIN customer_branch b ON b.id = r.customer_id
"""
