"""Customers over time, and customers and products proposed for what the order files leave open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import DateLike, as_date, created_between, period_start
from orderlens.operators.calendar import truncate_date
from orderlens.session import work_dir
from orderlens.tables import OrderData


def orders_by_week_and_channel(
    spark: SparkSession, data_dir: str, date_from: DateLike = "2025-01-01", date_to: DateLike = "2026-06-30"
) -> DataFrame:
    """Orders per week (its Monday) and branch channel, with zero rows for weeks without orders.

    The first and last week hold only their orders in range. Orders of unknown branches are left out.
    """
    data = OrderData(spark, data_dir)
    orders = data.purchase_order.where(created_between("created_at", date_from, date_to))
    # Summed per branch first, so a large branch is one row a week in the join.
    per_branch = orders.groupBy("customer_id", period_start(F.col("created_at"), "week").alias("monday")).agg(F.count(F.lit(1)).alias("n"))
    branches = data.customer_branch.select(F.col("id").alias("customer_id"), "channel")
    counts = per_branch.join(branches, "customer_id").groupBy("monday", "channel").agg(F.sum("n").alias("total_orders"))
    first, last = truncate_date(as_date(date_from), "week"), as_date(date_to)
    mondays = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS")) if first <= last else F.array().cast("array<date>")
    spine = data.customer_branch.select("channel").distinct().select("channel", F.explode(mondays).alias("monday"))
    return spine.join(counts, ["monday", "channel"], "left").select(
        F.date_format("monday", "yyyy-MM-dd").alias("week"), "channel", F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders")
    ).orderBy("week", "channel")


ORDERS_BY_WEEK_AND_CHANNEL_SQL = """
WITH c AS (SELECT DISTINCT channel FROM customer_branch),
w AS (SELECT CAST(unnest(generate_series(date_trunc('week', DATE '2025-01-01'), TIMESTAMP '2026-06-30', INTERVAL 7 DAY)) AS DATE) AS monday),
o AS (SELECT CAST(date_trunc('week', o.created_at) AS DATE) AS monday, b.channel FROM purchase_order o JOIN customer_branch b ON b.id = o.customer_id
      WHERE o.created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND o.created_at <= TIMESTAMPTZ '2026-06-30 23:59:59+00')
SELECT strftime(w.monday, '%Y-%m-%d') AS week, c.channel, COUNT(o.monday) AS total_orders
FROM w CROSS JOIN c LEFT JOIN o ON o.monday = w.monday AND o.channel = c.channel GROUP BY ALL ORDER BY week, channel
"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of customers' first orders (cohort) and later month: the cohort's size and how many ordered in that month.

    Months in which none of a cohort returned are among the rows. Orders without a customer are left out.
    """
    orders = OrderData(spark, data_dir).purchase_order.where("customer_id is not null")
    # A customer has one entry a month, however many orders.
    months = orders.groupBy("customer_id").agg(F.collect_set(period_start(F.col("created_at"), "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    sizes = active.where("month = cohort").select("cohort", F.col("active").alias("customers"))
    newest = orders.agg(F.trunc(F.to_date(F.max("created_at")), "month")).first()[0]
    later = F.explode(F.sequence("cohort", F.lit(newest).cast("date"), F.expr("INTERVAL 1 MONTH")))
    joined = sizes.select("cohort", "customers", later.alias("month")).join(active, ["cohort", "month"], "left")
    active_now = F.coalesce("active", F.lit(0))
    return joined.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"), F.date_format("month", "yyyy-MM").alias("month"), "customers",
        active_now.cast("bigint").alias("active"), (100 * active_now / F.col("customers")).alias("active_pct"),
    )


CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM purchase_order WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, MIN(month) AS cohort FROM o GROUP BY customer_id),
s AS (SELECT cohort, COUNT(*) AS customers FROM c GROUP BY cohort),
m AS (SELECT s.*, CAST(unnest(generate_series(CAST(s.cohort AS TIMESTAMP), (SELECT CAST(MAX(month) AS TIMESTAMP) FROM o), INTERVAL 1 MONTH)) AS DATE) AS month FROM s)
SELECT strftime(m.cohort, '%Y-%m') AS cohort, strftime(m.month, '%Y-%m') AS month, m.customers, COUNT(o.customer_id) AS active,
       100.0 * COUNT(o.customer_id) / m.customers AS active_pct
FROM m LEFT JOIN (o JOIN c USING (customer_id)) ON c.cohort = m.cohort AND o.month = m.month
GROUP BY m.cohort, m.month, m.customers
"""


def same_text(text: str) -> Column:
    """Texts that differ only in case and in the number of spaces come out equal; blank ones are null."""
    return F.nullif(F.regexp_replace(F.lower(F.trim(text)), " +", " "), F.lit(""))


def identify_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A branch for every order without a known customer, found by the customer name in the order file.

    ``candidates`` counts the branches of that name. With more than one, a person must choose, so ``customer_id`` is null.
    """
    data = OrderData(spark, data_dir)
    branches = data.customer_branch.select(F.col("id").alias("customer_id"), same_text("name").alias("key"))
    names = branches.where("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("customer_id").alias("only"))
    unknown = data.purchase_order.select("id", "customer_id", "customer_name").join(branches.select("customer_id"), "customer_id", "left_anti")
    return unknown.withColumn("key", same_text("customer_name")).join(names, "key", "left").select(
        F.col("id").alias("order_id"), "customer_name", F.when(F.col("n") == 1, F.col("only")).alias("customer_id"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("candidates"),
    )


IDENTIFY_ORDER_CUSTOMERS_SQL = """
WITH n AS (SELECT NULLIF(regexp_replace(lower(trim(name, ' ')), ' +', ' ', 'g'), '') AS key, COUNT(*) AS n, MIN(id) AS only FROM customer_branch GROUP BY 1)
SELECT o.id AS order_id, o.customer_name, CASE WHEN n.n = 1 THEN n.only END AS customer_id, COALESCE(n.n, 0) AS candidates
FROM purchase_order o LEFT JOIN n ON n.key = NULLIF(regexp_replace(lower(trim(o.customer_name, ' ')), ' +', ' ', 'g'), '')
WHERE o.customer_id IS NULL OR o.customer_id NOT IN (SELECT id FROM customer_branch)
"""


def resolve_unmapped_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A catalogue product for every order line without one, from how lines with the same product text were mapped.

    The product with most such lines wins, the lowest id on a tie. What each
    text stands for is written to ``memory`` in ``out_dir``, one row per text.
    """
    data = OrderData(spark, data_dir)
    products = data.product.select(F.col("id").alias("product_id"))
    lines = data.items("product_id", "local_market_name").select(F.col("id").alias("item_id"), "product_id", same_text("local_market_name").alias("text"))
    votes = lines.where("text is not null").groupBy("text", "product_id").agg(F.count(F.lit(1)).alias("votes")).join(products, "product_id", "left_semi")
    best = F.max(F.struct("votes", (-F.col("product_id")).alias("low"), "product_id"))
    memory = votes.groupBy("text").agg(best.alias("best"), F.count(F.lit(1)).alias("candidates"))
    path = f"{out_dir or work_dir(spark, 'unmapped_items')}/memory"
    memory.select("text", "best.product_id", "best.votes", "candidates").write.mode("overwrite").parquet(path)
    known = spark.read.schema("text string, product_id long, votes long, candidates long").parquet(path)
    return lines.join(products, "product_id", "left_anti").drop("product_id").join(known, "text", "left").select(
        "item_id", "product_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("votes", "candidates")]
    )


RESOLVE_UNMAPPED_ITEMS_SQL = """
WITH l AS (SELECT DISTINCT id, product_id, NULLIF(regexp_replace(lower(trim(local_market_name, ' ')), ' +', ' ', 'g'), '') AS text FROM order_item),
v AS (SELECT text, product_id, COUNT(*) AS votes FROM l WHERE text IS NOT NULL AND product_id IN (SELECT id FROM product) GROUP BY ALL),
m AS (SELECT *, COUNT(*) OVER (PARTITION BY text) AS candidates, row_number() OVER (PARTITION BY text ORDER BY votes DESC, product_id) AS place FROM v)
SELECT l.id AS item_id, m.product_id, COALESCE(m.votes, 0) AS votes, COALESCE(m.candidates, 0) AS candidates
FROM l LEFT JOIN m ON m.text = l.text AND m.place = 1
WHERE l.product_id IS NULL OR l.product_id NOT IN (SELECT id FROM product)
"""
