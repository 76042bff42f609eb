"""KPIs and report datasets.

Reports take whole calendar days (``from 00:00 <= created_at < to + 1 day``).
Order-level measures come from items summed per order first, so joins never
fan out. Where a range bounds the output's shape (labels of a chart) and no
range is given, the span of the orders is used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import DateLike, as_date, elapsed_days, iso_week_label, period_label
from orderlens.functions.text import tax_id_root
from orderlens.operators.calendar import truncate_date
from orderlens.operators.relational import count_sum, lookup, money_sum
from orderlens.operators.stats import exact_median
from orderlens.plans.common import item_columns, items_in_range, items_of_orders, order_rollup, orders_in_range, orders_with_totals, rate_percent
from orderlens.session import work_dir
from orderlens.tables import OrderData

# ------------------------------------------------------------------ KPIs


def order_kpis(
    spark: SparkSession,
    data_dir: str,
    date_from: DateLike = None,
    date_to: DateLike = None,
    approved: Sequence[str] = ("APPROVED",),
) -> DataFrame:
    """Orders, approved, inconsistent, approval rate (%), units and value in the window."""
    data = OrderData(spark, data_dir)
    orders = orders_with_totals(
        orders_in_range(data, date_from, date_to, True, ["id", "status"]), items_in_range(data, date_from, date_to, True, *item_columns("units", "value"))
    )
    totals = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("status").isin(list(approved))).alias("approved_orders"),
        F.count_if(F.col("status") == "INCONSISTENCY").alias("inconsistent_orders"),
        count_sum("units").alias("total_units"),
        money_sum("value").alias("total_value"),
    )
    return totals.select(
        "total_orders", "approved_orders", "inconsistent_orders",
        rate_percent("approved_orders", "total_orders").alias("approval_rate"), "total_units", "total_value",
    )


ORDER_KPIS_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item),
per_order AS (
  SELECT o.id, o.status, SUM(it.quantity) AS units, SUM(it.value_price_total) AS value
  FROM purchase_order o LEFT JOIN it ON it.purchase_order_id = o.id GROUP BY o.id, o.status)
SELECT COUNT(*) AS total_orders, COUNT(*) FILTER (WHERE status = 'APPROVED') AS approved_orders,
       COUNT(*) FILTER (WHERE status = 'INCONSISTENCY') AS inconsistent_orders,
       CAST(ROUND(100.0 * COUNT(*) FILTER (WHERE status = 'APPROVED') / NULLIF(COUNT(*), 0), 2) AS DECIMAL(10,2)) AS approval_rate,
       CAST(COALESCE(SUM(units), 0) AS BIGINT) AS total_units, COALESCE(SUM(value), 0) AS total_value
FROM per_order
"""


def processing_time(spark: SparkSession, data_dir: str, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Mean signed days from issue date to creation, per status plus one row (status null) for all."""
    data = OrderData(spark, data_dir)
    orders = orders_in_range(data, date_from, date_to, True, ["status", "issue_date", "created_at"])
    days = elapsed_days("issue_date", "created_at")
    by_status = orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"), F.sum(days).alias("days"), F.count(days).alias("timed"))
    # A global aggregate has its row even when no order is in the range.
    total = by_status.agg(F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.sum("days").alias("days"), F.sum("timed").alias("timed"))
    rows = by_status.unionByName(total.withColumn("status", F.lit(None).cast("string")))
    return rows.select("status", "orders", F.try_divide("days", "timed").alias("avg_days"))


PROCESSING_TIME_SQL = """
SELECT status, COUNT(*) AS orders,
       AVG((epoch_us(created_at) - epoch_us(issue_date)) / 86400000000.0) AS avg_days
FROM purchase_order GROUP BY ROLLUP (status)
"""


def value_distribution(
    spark: SparkSession,
    data_dir: str,
    date_from: DateLike = None,
    date_to: DateLike = None,
    by: str = "channel",
) -> DataFrame:
    """Item value per branch attribute (channel, state or regional): total, mean per order and share (%).

    The share needs the grand total: it is taken over the per-group
    aggregate, whose size is the number of channels, states or regions.
    """
    if by not in ("channel", "state", "regional"):
        raise ValueError("by must be channel, state or regional")
    data = OrderData(spark, data_dir)
    orders = orders_with_totals(
        orders_in_range(data, date_from, date_to, True, ["id", "customer_id"]), items_in_range(data, date_from, date_to, True, *item_columns("value"))
    )
    branches = data.customer_branch.select(F.col("id").alias("customer_id"), F.col(by).alias("channel"))
    per_channel = lookup(orders, branches, "customer_id").groupBy("channel").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("value").alias("total_value")
    )
    grand = F.sum("total_value").over(Window.partitionBy())
    return per_channel.select(
        F.col("channel").alias(by), "orders", "total_value",
        (F.col("total_value").cast("double") / F.col("orders")).alias("avg_order_value"),
        F.when(grand != 0, F.col("total_value").cast("double") * 100 / grand.cast("double")).alias("share_pct"),
    )


VALUE_DISTRIBUTION_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item),
per_order AS (
  SELECT o.id, o.customer_id, COALESCE(SUM(it.value_price_total), 0) AS value
  FROM purchase_order o LEFT JOIN it ON it.purchase_order_id = o.id GROUP BY o.id, o.customer_id),
ch AS (
  SELECT c.channel, COUNT(*) AS orders, CAST(SUM(p.value) AS DECIMAL(20,2)) AS total_value
  FROM per_order p LEFT JOIN customer_branch c ON c.id = p.customer_id GROUP BY c.channel)
SELECT channel, orders, total_value, CAST(total_value AS DOUBLE) / orders AS avg_order_value,
       CASE WHEN SUM(total_value) OVER () <> 0
            THEN CAST(total_value AS DOUBLE) * 100 / CAST(SUM(total_value) OVER () AS DOUBLE) END AS share_pct
FROM ch
"""


def value_distribution_by_product(spark: SparkSession, data_dir: str, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Item value per catalogue product: orders, total, mean per order and share (%).

    Lines without a product, or with one that the catalogue lacks, share one
    row with a null product. An order counts once per product it has lines of.
    """
    data = OrderData(spark, data_dir)
    products = data.product.select(F.col("id").alias("product_id"), "part_number", F.lit(True).alias("known"))
    lines = lookup(items_in_range(data, date_from, date_to, True, "product_id", "value_price_total"), products, "product_id")
    per_order = order_rollup(
        lines.withColumn("product_id", F.when(F.col("known"), F.col("product_id"))),
        orders_in_range(data, date_from, date_to, True, ["id"]),
        ["product_id", "part_number"],
        [F.sum("value_price_total").alias("value")],
    )
    per_product = per_order.groupBy("product_id", "part_number").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("value").alias("total_value")
    )
    # One row, so that no task gathers the whole catalogue for the shares.
    overall = per_product.agg(F.sum("total_value").cast("double").alias("overall"))
    total = F.col("total_value").cast("double")
    return per_product.crossJoin(F.broadcast(overall)).select(
        "product_id", "part_number", "orders", "total_value", (total / F.col("orders")).alias("avg_order_value"),
        F.when(F.col("overall") != 0, total * 100 / F.col("overall")).alias("share_pct"),
    )


VALUE_DISTRIBUTION_BY_PRODUCT_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item),
g AS (
  SELECT p.id AS product_id, p.part_number, COUNT(DISTINCT o.id) AS orders,
         CAST(COALESCE(SUM(it.value_price_total), 0) AS DECIMAL(20,2)) AS total_value
  FROM it JOIN purchase_order o ON o.id = it.purchase_order_id LEFT JOIN product p ON p.id = it.product_id
  GROUP BY p.id, p.part_number)
SELECT product_id, part_number, orders, total_value, CAST(total_value AS DOUBLE) / orders AS avg_order_value,
       CASE WHEN SUM(total_value) OVER () <> 0
            THEN CAST(total_value AS DOUBLE) * 100 / CAST(SUM(total_value) OVER () AS DOUBLE) END AS share_pct
FROM g
"""


def item_error_reasons(spark: SparkSession, data_dir: str, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """How often each item error type occurs, per order customer and overall.

    Error lines are first counted per (customer, type, order); every order
    has one customer, so the grouping sets then count orders without a
    distinct aggregate.
    """
    data = OrderData(spark, data_dir)
    orders = orders_in_range(data, date_from, date_to, True, ["id", "customer_id"])
    per_order = order_rollup(
        items_in_range(data, date_from, date_to, True, "error_type_id").where(F.col("error_type_id").isNotNull()),
        orders,
        ["error_type_id"],
        [F.count(F.lit(1)).alias("lines")],
        ["customer_id"],
    ).withColumnRenamed("order_customer_id", "customer_id")
    grouped = per_order.groupingSets([["customer_id", "error_type_id"], ["error_type_id"]], "customer_id", "error_type_id").agg(
        (F.grouping("customer_id") == 1).alias("overall"),
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
    )
    types = data.error_type.select(F.col("id").alias("error_type_id"), F.col("name").alias("error_type"))
    return lookup(grouped, types, "error_type_id").select(
        "overall", "customer_id", "error_type_id", "error_type", F.col("lines").cast("bigint"), "orders"
    )


ITEM_ERROR_REASONS_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item),
e AS (SELECT o.customer_id, it.error_type_id, it.purchase_order_id
      FROM it JOIN purchase_order o ON o.id = it.purchase_order_id WHERE it.error_type_id IS NOT NULL),
g AS (
  SELECT false AS overall, customer_id, error_type_id, COUNT(*) AS lines, COUNT(DISTINCT purchase_order_id) AS orders
  FROM e GROUP BY customer_id, error_type_id
  UNION ALL
  SELECT true, NULL, error_type_id, COUNT(*), COUNT(DISTINCT purchase_order_id) FROM e GROUP BY error_type_id)
SELECT g.overall, g.customer_id, g.error_type_id, t.name AS error_type, g.lines, g.orders
FROM g LEFT JOIN error_type t ON t.id = g.error_type_id
"""


def unmapped_items(spark: SparkSession, data_dir: str, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Per order month: lines, lines with no catalogue product, lines without an accessory,
    and the value of the unmapped lines."""
    data = OrderData(spark, data_dir)
    orders = orders_in_range(data, date_from, date_to, True, ["id", "created_at"])
    known = data.product.select(F.col("id").alias("product_id"), F.lit(True).alias("known"))
    lines = lookup(items_in_range(data, date_from, date_to, True, "product_id", "accessory_id", "value_price_total"), known, "product_id")
    flagged = lines.select(
        "purchase_order_id", "value_price_total",
        F.col("known").isNull().alias("unmapped"), F.col("accessory_id").isNull().alias("no_acc"),
    )
    per_order = order_rollup(
        flagged, orders, ["unmapped", "no_acc"],
        [F.count(F.lit(1)).alias("lines"), F.sum("value_price_total").alias("value")], ["created_at"],
    )
    return per_order.groupBy(F.date_format("order_created_at", "yyyy-MM").alias("month")).agg(
        count_sum("lines").alias("lines"),
        count_sum(F.when(F.col("unmapped"), F.col("lines"))).alias("no_product"),
        count_sum(F.when(F.col("no_acc"), F.col("lines"))).alias("no_accessory"),
        money_sum(F.when(F.col("unmapped"), F.col("value"))).alias("no_product_value"),
    )


UNMAPPED_ITEMS_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item)
SELECT strftime(o.created_at, '%Y-%m') AS month, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE p.id IS NULL) AS no_product,
       COUNT(*) FILTER (WHERE it.accessory_id IS NULL) AS no_accessory,
       COALESCE(SUM(it.value_price_total) FILTER (WHERE p.id IS NULL), 0) AS no_product_value
FROM it JOIN purchase_order o ON o.id = it.purchase_order_id LEFT JOIN product p ON p.id = it.product_id
GROUP BY 1
"""


def daily_status_report(spark: SparkSession, data_dir: str, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Orders, item lines, value and approved value per (day, status) with subtotals.

    ``level``: 0 detail, 1 per status (day null), 2 per day (status null),
    3 grand total. Approved value counts orders in APPROVED or PROCESSED.
    """
    data = OrderData(spark, data_dir)
    orders = orders_with_totals(
        orders_in_range(data, date_from, date_to, True, ["id", "status", "created_at"]), items_in_range(data, date_from, date_to, True, *item_columns("lines", "value"))
    )
    approved = F.col("status").isin("APPROVED", "PROCESSED")
    cube = orders.withColumn("day", F.to_date("created_at")).cube("day", "status").agg(
        F.grouping("day").alias("g_day"),
        F.grouping("status").alias("g_status"),
        F.count(F.lit(1)).alias("orders"),
        count_sum("lines").alias("item_lines"),
        money_sum("value").alias("value"),
        money_sum(F.when(approved, F.col("value"))).alias("approved_value"),
    )
    level = F.when((F.col("g_day") == 0) & (F.col("g_status") == 0), 0).when(F.col("g_status") == 0, 1).when(
        F.col("g_day") == 0, 2
    ).otherwise(3)
    measures = ["orders", "item_lines", "value", "approved_value"]
    rows = cube.select("day", "status", level.cast("int").alias("level"), *measures)
    # A zero for the grand total, so that it has its row even when no order is in the range.
    zero = spark.range(1).select(
        F.lit(None).cast("date").alias("day"), F.lit(None).cast("string").alias("status"), F.lit(3).alias("level"),
        *[F.lit(0).cast(cube.schema[m].dataType).alias(m) for m in measures],
    )
    return rows.unionByName(zero).groupBy("day", "status", "level").agg(
        count_sum("orders").alias("orders"), count_sum("item_lines").alias("item_lines"),
        money_sum("value").alias("value"), money_sum("approved_value").alias("approved_value"),
    )


DAILY_STATUS_REPORT_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item),
per_order AS (
  SELECT o.id, o.status, CAST(o.created_at AS DATE) AS day, COUNT(it.id) AS lines,
         COALESCE(SUM(it.value_price_total), 0) AS value
  FROM purchase_order o LEFT JOIN it ON it.purchase_order_id = o.id GROUP BY o.id, o.status, day)
SELECT day, status,
       CAST(CASE grouping(day, status) WHEN 0 THEN 0 WHEN 2 THEN 1 WHEN 1 THEN 2 ELSE 3 END AS INTEGER) AS level,
       COUNT(*) AS orders, CAST(SUM(lines) AS BIGINT) AS item_lines, COALESCE(SUM(value), 0) AS value,
       COALESCE(SUM(value) FILTER (WHERE status IN ('APPROVED', 'PROCESSED')), 0) AS approved_value
FROM per_order GROUP BY CUBE (day, status)
"""


# ------------------------------------------------------------------ chart datasets


def month_labels(date_from: dt.date, date_to: dt.date) -> list[str]:
    """Every ``yyyy-MM`` from the month of ``from`` to the month of ``to``."""
    labels, m = [], truncate_date(date_from, "month")
    while m <= date_to:
        labels.append(m.strftime("%Y-%m"))
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return labels


def _monthly_channel_values(data: OrderData, date_from: DateLike, date_to: DateLike) -> tuple[list[str], DataFrame]:
    """Labels of the range and, per channel with an order in range, a ``month -> value`` map.

    Each channel's map holds at most one entry per label, so its size is
    bounded by the requested range, not by the data.
    """
    lo, hi = as_date(date_from), as_date(date_to)
    if lo is None or hi is None:
        span = data.order_span()
        lo, hi = lo or span[0], hi or span[1]
    labels = month_labels(lo, hi)
    orders = orders_with_totals(
        orders_in_range(data, lo, hi, True, ["id", "customer_id", "created_at"]), items_in_range(data, date_from, date_to, True, *item_columns("value"))
    )
    branches = data.customer_branch.select(F.col("id").alias("customer_id"), "channel")
    monthly = (
        lookup(orders, branches, "customer_id")
        .groupBy("channel", F.date_format("created_at", "yyyy-MM").alias("month"))
        .agg(money_sum("value").alias("value"))
    )
    per_channel = monthly.groupBy("channel").agg(F.map_from_entries(F.collect_list(F.struct("month", "value"))).alias("by_month"))
    return labels, per_channel


def chart_series(spark: SparkSession, data_dir: str, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Monthly item value per channel as one label array and one aligned value array per channel."""
    data = OrderData(spark, data_dir)
    labels, per_channel = _monthly_channel_values(data, date_from, date_to)
    label_array = F.array(*[F.lit(x) for x in labels]) if labels else F.array().cast("array<string>")
    zero = F.lit(0).cast("decimal(20,2)")
    return per_channel.select(
        "channel",
        label_array.alias("labels"),
        F.transform(label_array, lambda m: F.coalesce(F.col("by_month")[m], zero)).alias("values"),
    )


CHART_SERIES_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item),
span AS (SELECT CAST(MIN(created_at) AS DATE) AS lo, CAST(MAX(created_at) AS DATE) AS hi FROM purchase_order),
labels AS (SELECT strftime(p, '%Y-%m') AS month
           FROM span, generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH) g(p)),
m AS (SELECT c.channel, strftime(o.created_at, '%Y-%m') AS month, SUM(it.value_price_total) AS value
      FROM purchase_order o LEFT JOIN customer_branch c ON c.id = o.customer_id
      LEFT JOIN it ON it.purchase_order_id = o.id GROUP BY 1, 2),
ch AS (SELECT DISTINCT channel FROM m)
SELECT ch.channel, list(l.month ORDER BY l.month) AS labels,
       list(CAST(COALESCE(m.value, 0) AS DECIMAL(20,2)) ORDER BY l.month) AS "values"
FROM ch CROSS JOIN labels l LEFT JOIN m ON m.channel IS NOT DISTINCT FROM ch.channel AND m.month = l.month
GROUP BY ch.channel
"""


def series_highlights(spark: SparkSession, data_dir: str, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Per channel: total, mean, and the peak and trough months of monthly item value.

    Ties go to the earliest month.
    """
    data = OrderData(spark, data_dir)
    labels, per_channel = _monthly_channel_values(data, date_from, date_to)
    label_array = F.array(*[F.lit(x) for x in labels])
    zero = F.lit(0).cast("decimal(20,2)")
    points = per_channel.select(
        "channel",
        F.posexplode(F.transform(label_array, lambda m: F.struct(m.alias("label"), F.coalesce(F.col("by_month")[m], zero).alias("value")))),
    ).select("channel", "pos", "col.label", "col.value")
    return points.groupBy("channel").agg(
        money_sum("value").alias("total"),
        (F.sum("value").cast("double") / F.lit(len(labels))).alias("mean"),
        F.max_by("label", F.struct("value", -F.col("pos"))).alias("peak_label"),
        F.max("value").alias("peak_value"),
        F.min_by("label", F.struct("value", "pos")).alias("trough_label"),
        F.min("value").alias("trough_value"),
    )


SERIES_HIGHLIGHTS_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item),
span AS (SELECT CAST(MIN(created_at) AS DATE) AS lo, CAST(MAX(created_at) AS DATE) AS hi FROM purchase_order),
labels AS (SELECT strftime(p, '%Y-%m') AS month
           FROM span, generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH) g(p)),
m AS (SELECT c.channel, strftime(o.created_at, '%Y-%m') AS month, SUM(it.value_price_total) AS value
      FROM purchase_order o LEFT JOIN customer_branch c ON c.id = o.customer_id
      LEFT JOIN it ON it.purchase_order_id = o.id GROUP BY 1, 2),
ch AS (SELECT DISTINCT channel FROM m),
pts AS (SELECT ch.channel, l.month AS label, CAST(COALESCE(m.value, 0) AS DECIMAL(20,2)) AS value
        FROM ch CROSS JOIN labels l LEFT JOIN m ON m.channel IS NOT DISTINCT FROM ch.channel AND m.month = l.month)
SELECT channel, SUM(value) AS total, CAST(SUM(value) AS DOUBLE) / COUNT(*) AS mean,
       arg_max(label, (value, -epoch(CAST(label || '-01' AS DATE)))) AS peak_label, MAX(value) AS peak_value,
       arg_min(label, (value, label)) AS trough_label, MIN(value) AS trough_value
FROM pts GROUP BY channel
"""


def overdue_items(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    """Distinct items whose delivery week, compared as text, sorts before the current ISO week.

    ``as_of`` defaults to the day after the last order was created.
    """
    data = OrderData(spark, data_dir)
    day = as_date(as_of) or data.run_date()
    current = iso_week_label(F.lit(day))
    return (
        data.items("delivery_week", "status")
        .where(F.col("delivery_week").isNotNull() & (F.col("delivery_week") < current))
        .select("id", "purchase_order_id", "delivery_week", "status", current.alias("current_week"))
    )


OVERDUE_ITEMS_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item),
cur AS (SELECT CAST(CAST(MAX(created_at) AS DATE) + 1 AS DATE) AS d FROM purchase_order),
w AS (SELECT CAST(isoyear(d) AS VARCHAR) || '-' || lpad(CAST(week(d) AS VARCHAR), 2, '0') AS current_week FROM cur)
SELECT it.id, it.purchase_order_id, it.delivery_week, it.status, w.current_week
FROM it, w WHERE it.delivery_week IS NOT NULL AND it.delivery_week < w.current_week
"""

# ------------------------------------------------------------------ approximate summaries


def approx_customers_by_period(spark: SparkSession, data_dir: str, log_entries: int = 14) -> DataFrame:
    """Orders (exact) and distinct customers per creation month and channel.

    Customers come from one theta sketch of up to 2**``log_entries`` entries a
    group. It merges across tasks, so customer ids are never shuffled; below
    that number the count is exact, above it about 1% off.
    """
    data = OrderData(spark, data_dir)
    orders = data.purchase_order.select("customer_id", F.date_format("created_at", "yyyy-MM").alias("month"))
    branches = data.customer_branch.select(F.col("id").alias("customer_id"), "channel")
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", log_entries))
    return lookup(orders, branches, "customer_id").groupBy("month", "channel").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(sketch, F.lit(0)).cast("long").alias("customers")
    )


APPROX_CUSTOMERS_BY_PERIOD_SQL = """
SELECT strftime(o.created_at, '%Y-%m') AS month, c.channel, COUNT(*) AS orders, COUNT(DISTINCT o.customer_id) AS customers
FROM purchase_order o LEFT JOIN customer_branch c ON c.id = o.customer_id GROUP BY 1, 2
"""


def approx_value_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 95th percentile of item line value per catalogue group (approximate).

    ``percentile_approx`` keeps a mergeable summary per group whose rank
    error is at most ``1/accuracy`` of the group's lines.
    """
    data = OrderData(spark, data_dir)
    items = data.items("product_id", "value_price_total").where(F.col("value_price_total").isNotNull()).select("product_id", "value_price_total")
    groups = data.product.select(F.col("id").alias("product_id"), "product_group")
    quant = F.percentile_approx("value_price_total", [0.25, 0.5, 0.75, 0.95], accuracy)
    grouped = lookup(items, groups, "product_id").groupBy("product_group").agg(
        F.count(F.lit(1)).alias("lines"), quant.alias("q")
    )
    return grouped.select(
        "product_group", "lines", *[F.col("q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])]
    )


# ------------------------------------------------------------------ orders and cases


def reimported_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order numbers imported more than once for the same customer (null matches null)."""
    data = OrderData(spark, data_dir)
    orders = data.purchase_order.select("id", "order_number", "customer_id", "created_at", "file_import_id", "status")
    order_key = F.struct("created_at", "id")
    return (
        orders.groupBy("order_number", "customer_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min_by("id", order_key).alias("first_id"),
            F.max_by("id", order_key).alias("last_id"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            F.count_distinct("file_import_id").alias("files"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
        )
        .where(F.col("copies") > 1)
    )


REIMPORTED_ORDERS_SQL = """
SELECT order_number, customer_id, COUNT(*) AS copies,
       arg_min(id, (created_at, id)) AS first_id, arg_max(id, (created_at, id)) AS last_id,
       MIN(created_at) AS first_created_at, MAX(created_at) AS last_created_at,
       COUNT(DISTINCT file_import_id) AS files, list_sort(list_distinct(list(status))) AS statuses
FROM purchase_order GROUP BY order_number, customer_id HAVING COUNT(*) > 1
"""


def case_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases, resolved and open per creation month, with mean and exact median days to resolve."""
    data = OrderData(spark, data_dir)
    cases = data.alert_resolve.select(
        F.date_format("created_at", "yyyy-MM").alias("month"),
        F.when(F.col("resolved_at").isNotNull(), elapsed_days("created_at", "resolved_at")).alias("days"),
    )
    counts = cases.groupBy("month").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count("days").alias("resolved"),
        F.avg("days").alias("avg_days"),
    )
    medians = exact_median(cases.where(F.col("days").isNotNull()), "month", "days")
    return counts.join(medians, "month", "left").select(
        "month", "cases", "resolved", (F.col("cases") - F.col("resolved")).alias("open"), "avg_days",
        F.col("median").alias("median_days"),
    )


CASE_RESOLUTION_TIMES_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, COUNT(*) AS cases, COUNT(resolved_at) AS resolved,
       COUNT(*) - COUNT(resolved_at) AS open,
       AVG((epoch_us(resolved_at) - epoch_us(created_at)) / 86400000000.0) AS avg_days,
       quantile_cont((epoch_us(resolved_at) - epoch_us(created_at)) / 86400000000.0, 0.5) AS median_days
FROM alert_resolve GROUP BY 1
"""


def company_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each branch with its company root under both tax-id rules and the branch count per root.

    Counts are an aggregate joined back by root (partial aggregation and the
    adaptive skew join keep one very large company from landing in a
    single task).
    """
    data = OrderData(spark, data_dir)
    branches = data.customer_branch.select(
        "id", "cnpj",
        tax_id_root("cnpj").alias("raw_root"),
        tax_id_root("cnpj", digits_only=True).alias("digits_root"),
    )
    raw = branches.where(F.col("raw_root").isNotNull()).groupBy("raw_root").agg(F.count(F.lit(1)).alias("branches_raw"))
    digits = branches.where(F.col("digits_root").isNotNull()).groupBy("digits_root").agg(
        F.count(F.lit(1)).alias("branches_digits")
    )
    return (
        branches.join(raw, "raw_root", "left")
        .join(digits, "digits_root", "left")
        .select("id", "cnpj", "raw_root", "digits_root", "branches_raw", "branches_digits")
    )


COMPANY_ROOTS_SQL = """
WITH b AS (
  SELECT id, cnpj, CASE WHEN cnpj <> '' THEN LEFT(cnpj, 8) END AS raw_root,
         CASE WHEN regexp_replace(cnpj, '[^0-9]', '', 'g') <> '' THEN LEFT(regexp_replace(cnpj, '[^0-9]', '', 'g'), 8) END AS digits_root
  FROM customer_branch)
SELECT id, cnpj, raw_root, digits_root,
       CASE WHEN raw_root IS NOT NULL THEN COUNT(*) OVER (PARTITION BY raw_root) END AS branches_raw,
       CASE WHEN digits_root IS NOT NULL THEN COUNT(*) OVER (PARTITION BY digits_root) END AS branches_digits
FROM b
"""

# ------------------------------------------------------------------ export


def order_extract_export(
    spark: SparkSession,
    data_dir: str,
    date_from: DateLike = None,
    date_to: DateLike = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the orders of a window (with customer name and item count) and their items.

    Both datasets are written as CSV with a header and as Parquet under
    ``out_dir`` (``orders/`` and ``items/``), with timestamps as zone-less
    UTC wall-clock times. Returns the orders dataset read back from Parquet.
    """
    data = OrderData(spark, data_dir)
    out_dir = out_dir or work_dir(spark, "order_extract")
    orders = orders_in_range(data, date_from, date_to, True, ["id", "order_number", "customer_id", "status", "created_at"])
    items = items_of_orders(items_in_range(data, date_from, date_to, True), orders)
    counts = items.groupBy("purchase_order_id").agg(F.count(F.lit(1)).alias("items_count"))
    names = data.customer_branch.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    orders_out = (
        lookup(orders, names, "customer_id")
        .join(counts.withColumnRenamed("purchase_order_id", "id"), "id", "left")
        .select(
            "id", "order_number", "customer_id", "customer_name", "status",
            F.col("created_at").cast("timestamp_ntz").alias("created_at"),
            F.coalesce("items_count", F.lit(0)).cast("bigint").alias("items_count"),
        )
    )
    items_out = items.select(
        *[F.col(c).cast("timestamp_ntz").alias(c) if c == "created_at" else F.col(c) for c in items.columns]
    )
    export_datasets({"orders": orders_out, "items": items_out}, out_dir)
    return spark.read.parquet(f"{out_dir}/orders/parquet")


def export_datasets(datasets: dict[str, DataFrame], out_dir: str, formats: Sequence[str] = ("csv", "parquet")) -> None:
    """Write several named results side by side, one distributed write per name and format.

    Timestamps with a zone become zone-less wall-clock times in the session
    zone, as spreadsheet tools expect. A result written as Parquet is computed
    once: the other formats are written from that.
    """
    for name, df in datasets.items():
        df = df.select(
            *[F.col(f.name).cast("timestamp_ntz").alias(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name) for f in df.schema]
        )
        for fmt in sorted(formats, key=lambda f: f != "parquet"):
            writer = df.write.mode("overwrite")
            if fmt == "csv":
                writer.option("header", True).csv(f"{out_dir}/{name}/csv")
            else:
                writer.format(fmt).save(f"{out_dir}/{name}/{fmt}")
            if fmt == "parquet":
                df = df.sparkSession.read.schema(df.schema).parquet(f"{out_dir}/{name}/parquet")


ORDER_EXTRACT_EXPORT_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item)
SELECT o.id, o.order_number, o.customer_id, c.name AS customer_name, o.status,
       CAST(timezone('UTC', o.created_at) AS TIMESTAMP) AS created_at, COUNT(it.id) AS items_count
FROM purchase_order o LEFT JOIN customer_branch c ON c.id = o.customer_id
LEFT JOIN it ON it.purchase_order_id = o.id
GROUP BY o.id, o.order_number, o.customer_id, c.name, o.status, o.created_at
"""

# ------------------------------------------------------------------ ad-hoc measures

# Order-level dimensions and the columns they come from.
ORDER_DIMENSIONS = {
    "day": lambda: period_label("created_at", "day"),
    "week": lambda: period_label("created_at", "week"),
    "month": lambda: period_label("created_at", "month"),
    "year": lambda: period_label("created_at", "year"),
    "status": lambda: F.col("status"),
    "customer_id": lambda: F.col("customer_id"),
    "file_import_id": lambda: F.col("file_import_id"),
    "customer_name": lambda: F.col("branch_name"),
    "channel": lambda: F.col("channel"),
    "state": lambda: F.col("state"),
    "regional": lambda: F.col("regional"),
    "city": lambda: F.col("city"),
}
# Item-level dimensions.
ITEM_DIMENSIONS = {
    "product_id": lambda: F.col("product_id"),
    "product_group": lambda: F.col("catalogue_group"),
    "ram": lambda: F.col("ram"),
    "rom": lambda: F.col("rom"),
    "origin": lambda: F.col("origin"),
    "item_status": lambda: F.col("item_status"),
    "error_type": lambda: F.col("error_type"),
}
MEASURES = ("orders", "lines", "units", "value")
_CUSTOMER_DIMS = {"customer_name", "channel", "state", "regional", "city"}


def measures_by_dimensions(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("month", "channel", "status"),
    measures: Sequence[str] = MEASURES,
    date_from: DateLike = None,
    date_to: DateLike = None,
) -> DataFrame:
    """Orders, lines, units or value by any mix of time, customer, product, status, error and file.

    Lookups are joined only when a chosen dimension needs them. With order
    dimensions only, items are summed per order first and orders are counted
    plainly; with an item dimension the grain is the line and orders are
    counted distinct.
    """
    unknown = [d for d in dimensions if d not in ORDER_DIMENSIONS and d not in ITEM_DIMENSIONS]
    if unknown or any(m not in MEASURES for m in measures):
        raise ValueError(f"unknown dimension or measure: {unknown or list(measures)}")
    data = OrderData(spark, data_dir)
    orders = orders_in_range(data, date_from, date_to, True)
    if _CUSTOMER_DIMS & set(dimensions):
        branches = data.customer_branch.select(
            F.col("id").alias("customer_id"), F.col("name").alias("branch_name"), "channel", "state", "regional", "city_id"
        )
        orders = lookup(orders, branches, "customer_id")
        if "city" in dimensions:
            cities = data.city.select(F.col("id").alias("city_id"), F.col("name").alias("city"))
            orders = lookup(orders, cities, "city_id")
    item_grain = any(d in ITEM_DIMENSIONS for d in dimensions)
    keys = [(ORDER_DIMENSIONS.get(d) or ITEM_DIMENSIONS[d])().alias(d) for d in dimensions]
    if not item_grain:
        rows = orders_with_totals(orders, items_in_range(data, date_from, date_to, True, *item_columns("lines", "units", "value")))
        aggs = {
            "orders": F.count(F.lit(1)),
            "lines": count_sum("lines"),
            "units": count_sum("units"),
            "value": money_sum("value"),
        }
    else:
        # Lines are rolled up per (order, product, item status, error type)
        # before they meet the orders and the catalogues.
        items = items_in_range(data, date_from, date_to, True, "product_id", "status", "error_type_id", "quantity", "value_price_total")
        per_order = items.groupBy("purchase_order_id", "product_id", F.col("status").alias("item_status"), "error_type_id").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("value_price_total").alias("value")
        )
        order_side = orders.select(F.col("id").alias("purchase_order_id"), *[c for c in orders.columns if c != "id" and c not in per_order.columns])
        rows = per_order.join(order_side, "purchase_order_id")
        if {"product_group", "ram", "rom", "origin"} & set(dimensions):
            products = data.product.select(F.col("id").alias("product_id"), F.col("product_group").alias("catalogue_group"), "ram", "rom", "origin")
            rows = lookup(rows, products, "product_id")
        if "error_type" in dimensions:
            types = data.error_type.select(F.col("id").alias("error_type_id"), F.col("name").alias("error_type"))
            rows = lookup(rows, types, "error_type_id")
        aggs = {
            "orders": F.count_distinct("purchase_order_id"),
            "lines": count_sum("lines"),
            "units": count_sum("units"),
            "value": money_sum("value"),
        }
    return rows.groupBy(*keys).agg(*[aggs[m].alias(m) for m in measures])


MEASURES_BY_PRODUCT_GROUP_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item)
SELECT strftime(o.created_at, '%Y-%m') AS month, p.product_group, it.status AS item_status,
       COUNT(DISTINCT o.id) AS orders, COUNT(*) AS lines, CAST(COALESCE(SUM(it.quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(it.value_price_total), 0) AS DECIMAL(20,2)) AS value
FROM it JOIN purchase_order o ON o.id = it.purchase_order_id LEFT JOIN product p ON p.id = it.product_id
GROUP BY 1, 2, 3
"""

MEASURES_BY_DIMENSIONS_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item),
per_order AS (
  SELECT o.id, o.status, o.customer_id, o.created_at, COUNT(it.id) AS lines,
         COALESCE(SUM(it.quantity), 0) AS units, COALESCE(SUM(it.value_price_total), 0) AS value
  FROM purchase_order o LEFT JOIN it ON it.purchase_order_id = o.id GROUP BY o.id, o.status, o.customer_id, o.created_at)
SELECT strftime(p.created_at, '%Y-%m') AS month, c.channel, p.status, COUNT(*) AS orders,
       CAST(SUM(lines) AS BIGINT) AS lines, CAST(SUM(units) AS BIGINT) AS units, CAST(SUM(value) AS DECIMAL(20,2)) AS value
FROM per_order p LEFT JOIN customer_branch c ON c.id = p.customer_id GROUP BY 1, 2, 3
"""
