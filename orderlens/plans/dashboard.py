"""Dashboard queries: order, item, customer and product summaries.

Each query is a function ``(spark, data_dir, **parameters) -> DataFrame``.
Date ranges are the dashboard's: ``from 00:00:00 <= created_at <= to
23:59:59``, each bound optional. Repeated copies of item lines count once.
Wherever orders are measured by their items, items are first summed per
order, so joins never fan out and distinct counts become plain counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import DateLike, auto_granularity, period_label
from orderlens.functions.text import tax_id_root
from orderlens.operators.calendar import gap_fill, period_spine
from orderlens.operators.relational import (
    count_sum,
    filter_optional_equals,
    lookup,
    money_sum,
    paginate,
    search_condition,
)
from orderlens.plans.common import item_columns, items_in_range, items_of_orders, order_rollup, orders_in_range, orders_with_totals
from orderlens.tables import OrderData

# ------------------------------------------------------------------ orders


def list_orders(
    spark: SparkSession,
    data_dir: str,
    status: str | None = None,
    customer_id: int | None = None,
    date_from: DateLike = None,
    date_to: DateLike = None,
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    """One page of orders with their customer's name, newest first (at most 500 rows).

    The page is cut from the orders alone (a bounded top-k), and only the
    page's rows are joined to the branches.
    """
    data = OrderData(spark, data_dir)
    orders = filter_optional_equals(orders_in_range(data, date_from, date_to), status=status, customer_id=customer_id)
    page = paginate(
        orders.select("id", "order_number", "customer_id", "status", "created_at", "delivery_month"),
        [F.col("created_at").desc(), F.col("id").desc()],
        limit,
        offset,
        max_limit=500,
    )
    names = data.customer_branch.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    # The page holds at most 500 rows, and so do its branches: both can be
    # broadcast, and the branch table streams past the page without a shuffle.
    named = names.join(F.broadcast(page.select("customer_id")), "customer_id", "left_semi")
    joined = page.join(F.broadcast(named), "customer_id", "left")
    return joined.select(
        "id", "order_number", "customer_id", "customer_name", "status", "created_at", "delivery_month"
    ).orderBy(F.col("created_at").desc(), F.col("id").desc())


LIST_ORDERS_SQL = """
SELECT o.id, o.order_number, o.customer_id, c.name AS customer_name, o.status, o.created_at, o.delivery_month
FROM purchase_order o LEFT JOIN customer_branch c ON c.id = o.customer_id
ORDER BY o.created_at DESC, o.id DESC
LIMIT 50
"""


def orders_by_status(spark: SparkSession, data_dir: str, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Number of orders per status in the range, largest first."""
    data = OrderData(spark, data_dir)
    return (
        orders_in_range(data, date_from, date_to)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.col("total").desc(), F.col("status"))
    )


ORDERS_BY_STATUS_SQL = """
SELECT status, COUNT(*) AS total FROM purchase_order GROUP BY status ORDER BY total DESC, status
"""


def orders_by_period(spark: SparkSession, data_dir: str, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Orders and distinct customers per day or month (column ``month`` holds the label).

    Daily when the range spans at most 31 days or only ``from`` is given,
    else monthly. With both bounds every period appears, zero-filled.
    """
    data = OrderData(spark, data_dir)
    grain = auto_granularity(date_from, date_to)
    measures = (
        orders_in_range(data, date_from, date_to)
        .groupBy(period_label("created_at", grain).alias("month"))
        .agg(F.count(F.lit(1)).alias("total_orders"), F.count_distinct("customer_id").alias("unique_customers"))
    )
    if date_from is not None and date_to is not None:
        spine = period_spine(spark, date_from, date_to, grain)
        measures = gap_fill(spine, measures, "month", {"total_orders": 0, "unique_customers": 0})
    return measures.orderBy("month")


ORDERS_BY_PERIOD_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, COUNT(*) AS total_orders, COUNT(DISTINCT customer_id) AS unique_customers
FROM purchase_order GROUP BY 1 ORDER BY 1
"""


def _company_measures(data: OrderData, date_from: DateLike, date_to: DateLike) -> DataFrame:
    """Orders in the range of known branches with branch fields and non-rejected item totals."""
    branches = data.customer_branch.select(
        F.col("id").alias("customer_id"), F.col("name").alias("branch_name"), F.col("cnpj").alias("branch_cnpj")
    )
    with_totals = orders_with_totals(
        orders_in_range(data, date_from, date_to, columns=["id", "customer_id", "status"]),
        items_in_range(data, date_from, date_to, False, *item_columns("units", "value")),
    )
    joined = with_totals.join(branches, "customer_id", "inner")
    rejected = F.col("status") == "REJECTED"
    return joined.select(
        "*",
        F.when(rejected, F.lit(0)).otherwise(F.col("units")).alias("kept_units"),
        F.when(rejected, F.lit(0)).otherwise(F.col("value")).alias("kept_value"),
    )


def _outcome_aggregates() -> list:
    return [
        F.count(F.lit(1)).alias("total_orders"),
        count_sum("kept_units").alias("total_items"),
        money_sum("kept_value").alias("total_value"),
        F.count_if(F.col("status") == "PROCESSED").alias("cnt_processed"),
        F.count_if(F.col("status") == "INCONSISTENCY").alias("cnt_inconsistency"),
        F.count_if(F.col("status") == "REJECTED").alias("cnt_rejected"),
    ]


def top_companies(
    spark: SparkSession,
    data_dir: str,
    date_from: DateLike = None,
    date_to: DateLike = None,
    digits_only: bool = False,
) -> DataFrame:
    """Per company (first 8 characters of the tax id): orders, units, value and outcomes.

    ``customer`` is the name of the company's lowest branch id with an order
    in range. Units and value leave rejected orders out.
    """
    data = OrderData(spark, data_dir)
    rows = _company_measures(data, date_from, date_to)
    source = F.regexp_replace("branch_cnpj", r"[^0-9]", "") if digits_only else F.col("branch_cnpj")
    # The lowest branch id is a fixed-width aggregate (hash aggregation); its
    # name is looked up afterwards, one row per company.
    per_company = rows.groupBy(F.substring(source, 1, 8).alias("company")).agg(
        F.min("customer_id").alias("first_branch"), *_outcome_aggregates()
    )
    names = data.customer_branch.select(F.col("id").alias("first_branch"), F.col("name").alias("customer"))
    return (
        per_company.join(names, "first_branch", "left")
        .select("company", "customer", "total_orders", "total_items", "total_value", "cnt_processed",
                "cnt_inconsistency", "cnt_rejected")
        .orderBy(F.col("total_orders").desc(), F.col("company"))
    )


TOP_COMPANIES_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item),
per_order AS (
  SELECT o.id, o.customer_id, o.status,
         COALESCE(SUM(it.quantity), 0) AS units, COALESCE(SUM(it.value_price_total), 0) AS value
  FROM purchase_order o LEFT JOIN it ON it.purchase_order_id = o.id
  GROUP BY o.id, o.customer_id, o.status)
SELECT LEFT(c.cnpj, 8) AS company, arg_min(c.name, c.id) AS customer, COUNT(*) AS total_orders,
       CAST(COALESCE(SUM(units) FILTER (WHERE p.status <> 'REJECTED'), 0) AS BIGINT) AS total_items,
       COALESCE(SUM(value) FILTER (WHERE p.status <> 'REJECTED'), 0) AS total_value,
       COUNT(*) FILTER (WHERE p.status = 'PROCESSED') AS cnt_processed,
       COUNT(*) FILTER (WHERE p.status = 'INCONSISTENCY') AS cnt_inconsistency,
       COUNT(*) FILTER (WHERE p.status = 'REJECTED') AS cnt_rejected
FROM per_order p JOIN customer_branch c ON c.id = p.customer_id
GROUP BY 1 ORDER BY total_orders DESC, company
"""


def top_branches(spark: SparkSession, data_dir: str, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """The measures of ``top_companies`` per branch tax id and name."""
    data = OrderData(spark, data_dir)
    rows = _company_measures(data, date_from, date_to)
    return (
        rows.groupBy(F.col("branch_cnpj").alias("customer_cnpj"), F.col("branch_name").alias("customer"))
        .agg(*_outcome_aggregates())
        .orderBy(F.col("total_orders").desc(), F.col("customer_cnpj"), F.col("customer"))
    )


TOP_BRANCHES_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item),
per_order AS (
  SELECT o.id, o.customer_id, o.status,
         COALESCE(SUM(it.quantity), 0) AS units, COALESCE(SUM(it.value_price_total), 0) AS value
  FROM purchase_order o LEFT JOIN it ON it.purchase_order_id = o.id
  GROUP BY o.id, o.customer_id, o.status)
SELECT c.cnpj AS customer_cnpj, c.name AS customer, COUNT(*) AS total_orders,
       CAST(COALESCE(SUM(units) FILTER (WHERE p.status <> 'REJECTED'), 0) AS BIGINT) AS total_items,
       COALESCE(SUM(value) FILTER (WHERE p.status <> 'REJECTED'), 0) AS total_value,
       COUNT(*) FILTER (WHERE p.status = 'PROCESSED') AS cnt_processed,
       COUNT(*) FILTER (WHERE p.status = 'INCONSISTENCY') AS cnt_inconsistency,
       COUNT(*) FILTER (WHERE p.status = 'REJECTED') AS cnt_rejected
FROM per_order p JOIN customer_branch c ON c.id = p.customer_id
GROUP BY 1, 2 ORDER BY total_orders DESC, customer_cnpj, customer
"""


def unique_customers(spark: SparkSession, data_dir: str, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Distinct non-null customer ids among the orders in range (0 if none)."""
    data = OrderData(spark, data_dir)
    return orders_in_range(data, date_from, date_to).agg(F.count_distinct("customer_id").alias("unique_customers"))


UNIQUE_CUSTOMERS_SQL = "SELECT COUNT(DISTINCT customer_id) AS unique_customers FROM purchase_order"


def orders_by_delivery_month(spark: SparkSession, data_dir: str, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Orders per delivery month (``yyyy-MM``), without gap filling; unknown months dropped."""
    data = OrderData(spark, data_dir)
    return (
        orders_in_range(data, date_from, date_to)
        .where(F.col("delivery_month").isNotNull())
        .groupBy(F.date_format("delivery_month", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("total_orders"))
        .orderBy("month")
    )


ORDERS_BY_DELIVERY_MONTH_SQL = """
SELECT strftime(delivery_month, '%Y-%m') AS month, COUNT(*) AS total_orders
FROM purchase_order WHERE delivery_month IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def orders_by_dimension(
    spark: SparkSession,
    data_dir: str,
    group_by: str = "channel",
    date_from: DateLike = None,
    date_to: DateLike = None,
) -> DataFrame:
    """Orders, units and value per branch channel, state or city, most orders first.

    Grouping is on the raw value; null is labelled ``N/A`` afterwards, so a
    null and a literal ``N/A`` stay separate rows.
    """
    if group_by not in ("channel", "state", "city"):
        raise ValueError(f"group_by must be channel, state or city, not {group_by!r}")
    data = OrderData(spark, data_dir)
    branches = data.customer_branch.select(F.col("id").alias("customer_id"), "channel", "state", "city_id")
    if group_by == "city":
        cities = data.city.select(F.col("id").alias("city_id"), F.col("name").alias("city"))
        branches = lookup(branches, cities, "city_id")
    orders = orders_with_totals(
        orders_in_range(data, date_from, date_to, columns=["id", "customer_id"]), items_in_range(data, date_from, date_to, False, *item_columns("units", "value"))
    )
    grouped = (
        orders.join(branches, "customer_id", "inner")
        .groupBy(F.col(group_by).alias("raw"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            count_sum("units").alias("total_items"),
            money_sum("value").alias("total_value"),
        )
    )
    return grouped.orderBy(
        F.col("total_orders").desc(), F.coalesce("raw", F.lit("N/A")), F.col("raw").asc_nulls_last()
    ).select(F.coalesce("raw", F.lit("N/A")).alias("label"), "total_orders", "total_items", "total_value")


_ORDERS_BY_DIMENSION_TEMPLATE = """
WITH it AS (SELECT DISTINCT * FROM order_item),
per_order AS (
  SELECT o.id, o.customer_id, COALESCE(SUM(it.quantity), 0) AS units, COALESCE(SUM(it.value_price_total), 0) AS value
  FROM purchase_order o LEFT JOIN it ON it.purchase_order_id = o.id GROUP BY o.id, o.customer_id),
c AS (SELECT b.*, ci.name AS city FROM customer_branch b LEFT JOIN city ci ON ci.id = b.city_id)
SELECT COALESCE(c.{dim}, 'N/A') AS label, COUNT(*) AS total_orders,
       CAST(COALESCE(SUM(units), 0) AS BIGINT) AS total_items, COALESCE(SUM(value), 0) AS total_value
FROM per_order p JOIN c ON c.id = p.customer_id
GROUP BY c.{dim} ORDER BY total_orders DESC, label, c.{dim} NULLS LAST
"""

# Oracle SQL of orders_by_dimension for every grouping.
ORDERS_BY_DIMENSION_SQLS = {dim: _ORDERS_BY_DIMENSION_TEMPLATE.format(dim=dim) for dim in ("channel", "state", "city")}
ORDERS_BY_DIMENSION_SQL = ORDERS_BY_DIMENSION_SQLS["channel"]


def order_detail(spark: SparkSession, data_dir: str, order_ids: list[int] | None = None) -> DataFrame:
    """Orders with customer name, tax id and channel and their items as an array.

    Items carry the product's part number and market name and are sorted by
    item number (nulls last), then id; an order without items has ``[]``.
    Items are gathered per order, and an order's lines are bounded by the
    order itself, never by the data volume.
    """
    data = OrderData(spark, data_dir)
    orders = data.purchase_order.select("id", "order_number", "status", "created_at", "customer_id")
    items = data.items("product_id", "item_number", "quantity", "value_price_total", "status", "error_type_id")
    if order_ids is not None:
        ids = [int(i) for i in order_ids]
        orders = orders.where(F.col("id").isin(ids))
        items = items.where(F.col("purchase_order_id").isin(ids))
    products = data.product.select(F.col("id").alias("product_id"), "part_number", "market_name")
    lines = lookup(items, products, "product_id")
    payload = F.struct(
        F.col("id").alias("id"),
        "item_number",
        "quantity",
        "value_price_total",
        "status",
        "error_type_id",
        "part_number",
        "market_name",
    )
    sort_key = F.struct(
        F.col("item_number").isNull().alias("k0"), F.col("item_number").alias("k1"), F.col("id").alias("k2"), payload.alias("v")
    )
    per_order = lines.groupBy("purchase_order_id").agg(
        F.transform(F.sort_array(F.collect_list(sort_key)), lambda x: x["v"]).alias("items")
    )
    branches = data.customer_branch.select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), "cnpj", "channel"
    )
    joined = orders.join(per_order.withColumnRenamed("purchase_order_id", "id"), "id", "left")
    joined = lookup(joined, branches, "customer_id")
    empty = F.array().cast(per_order.schema["items"].dataType)
    return joined.select(
        "id", "order_number", "status", "created_at", "customer_name", "cnpj", "channel",
        F.coalesce("items", empty).alias("items"),
    )


ORDER_DETAIL_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item),
l AS (
  SELECT it.purchase_order_id,
         list({'id': it.id, 'item_number': it.item_number, 'quantity': it.quantity,
               'value_price_total': it.value_price_total, 'status': it.status, 'error_type_id': it.error_type_id,
               'part_number': p.part_number, 'market_name': p.market_name}
              ORDER BY it.item_number NULLS LAST, it.id) AS items
  FROM it LEFT JOIN product p ON p.id = it.product_id GROUP BY it.purchase_order_id)
SELECT o.id, o.order_number, o.status, o.created_at, c.name AS customer_name, c.cnpj, c.channel, COALESCE(l.items, []) AS items
FROM purchase_order o LEFT JOIN customer_branch c ON c.id = o.customer_id LEFT JOIN l ON l.purchase_order_id = o.id
"""

# ------------------------------------------------------------------ items


def list_items(
    spark: SparkSession,
    data_dir: str,
    status: str | None = None,
    product_group: str | None = None,
    date_from: DateLike = None,
    date_to: DateLike = None,
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """One page of items with their order's number, customer and date (at most 1000 rows).

    Sorted by the order's creation (newest first), then item number (nulls
    last), then item id.
    """
    data = OrderData(spark, data_dir)
    items = filter_optional_equals(
        items_in_range(data, date_from, date_to, False, "item_number", "product_group", "quantity", "value_price_total", "status"), status=status
    ).where(search_condition(product_group, ["product_group"]))
    orders = orders_in_range(data, date_from, date_to, columns=["id", "order_number", "customer_name", "created_at"])
    rows = items_of_orders(items, orders, ["order_number", "customer_name", "created_at"])
    page = paginate(
        rows.select(
            "id", "purchase_order_id", F.col("order_order_number").alias("order_number"),
            F.col("order_customer_name").alias("customer_name"), F.col("order_created_at").alias("order_created_at"),
            "item_number", "product_group", "quantity", "value_price_total", "status",
        ),
        [F.col("order_created_at").desc(), F.col("item_number").asc_nulls_last(), F.col("id")],
        limit,
        offset,
        max_limit=1000,
    )
    return page


LIST_ITEMS_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item)
SELECT it.id, it.purchase_order_id, o.order_number, o.customer_name, o.created_at AS order_created_at,
       it.item_number, it.product_group, it.quantity, it.value_price_total, it.status
FROM it JOIN purchase_order o ON o.id = it.purchase_order_id
ORDER BY o.created_at DESC, it.item_number ASC NULLS LAST, it.id
LIMIT 100
"""


def items_by_status(spark: SparkSession, data_dir: str, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Item lines, units and value per item status, most lines first."""
    data = OrderData(spark, data_dir)
    per_order = order_rollup(
        items_in_range(data, date_from, date_to, False, "status", "quantity", "value_price_total"),
        orders_in_range(data, date_from, date_to, columns=["id"]),
        ["status"],
        [F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("qty"), F.sum("value_price_total").alias("value")],
    )
    return (
        per_order.groupBy("status")
        .agg(count_sum("lines").alias("total_items"), count_sum("qty").alias("total_qty"), money_sum("value").alias("total_value"))
        .orderBy(F.col("total_items").desc(), "status")
    )


ITEMS_BY_STATUS_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item)
SELECT it.status, COUNT(*) AS total_items, CAST(COALESCE(SUM(it.quantity), 0) AS BIGINT) AS total_qty,
       COALESCE(SUM(it.value_price_total), 0) AS total_value
FROM it JOIN purchase_order o ON o.id = it.purchase_order_id
GROUP BY it.status ORDER BY total_items DESC, it.status
"""


def top_products(
    spark: SparkSession,
    data_dir: str,
    date_from: DateLike = None,
    date_to: DateLike = None,
    k: int | None = None,
) -> DataFrame:
    """Per catalogue product: lines and units ordered, most units first.

    Unmapped lines (null or unknown product) are dropped. The catalogue has
    a fixed size and is broadcast; the aggregation is partial on each task,
    so a product holding a large share of all lines adds no skew.
    """
    data = OrderData(spark, data_dir)
    named = F.when(F.col("local_market_name").isNotNull(), F.col("id"))
    per_order = order_rollup(
        items_in_range(data, date_from, date_to, False, "product_id", "local_market_name", "quantity").where(F.col("product_id").isNotNull()),
        orders_in_range(data, date_from, date_to, columns=["id"]),
        ["product_id"],
        [
            F.min_by("local_market_name", named).alias("lmn"), F.min(named).alias("lmn_id"),
            F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("qty"),
        ],
    )
    products = data.product.select(
        F.col("id").alias("product_id"), "part_number", "market_name", F.col("product_group").alias("catalogue_group")
    )
    per_product = per_order.groupBy("product_id").agg(
        F.min_by("lmn", "lmn_id").alias("local_market_name"),
        count_sum("lines").alias("times_ordered"),
        count_sum("qty").alias("total_qty"),
    )
    joined = lookup(per_product, products, "product_id", how="inner")
    out = joined.select(
        "product_id", "part_number", "market_name", "local_market_name",
        F.col("catalogue_group").alias("product_group"), "times_ordered", "total_qty",
    ).orderBy(F.col("total_qty").desc(), "product_id")
    return out.limit(k) if k else out


TOP_PRODUCTS_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item)
SELECT p.id AS product_id, p.part_number, p.market_name,
       arg_min(it.local_market_name, it.id) FILTER (WHERE it.local_market_name IS NOT NULL) AS local_market_name,
       p.product_group, COUNT(*) AS times_ordered, CAST(COALESCE(SUM(it.quantity), 0) AS BIGINT) AS total_qty
FROM it JOIN purchase_order o ON o.id = it.purchase_order_id JOIN product p ON p.id = it.product_id
GROUP BY p.id, p.part_number, p.market_name, p.product_group
ORDER BY total_qty DESC, product_id
"""


def items_by_group(spark: SparkSession, data_dir: str, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Lines and units per product group text as written on the item.

    Grouping is exact (case and spaces matter); null is labelled ``N/A``
    afterwards, so it stays apart from a literal ``N/A``.
    """
    data = OrderData(spark, data_dir)
    per_order = order_rollup(
        items_in_range(data, date_from, date_to, False, "product_group", "quantity"),
        orders_in_range(data, date_from, date_to, columns=["id"]),
        ["product_group"],
        [F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("qty")],
    )
    grouped = per_order.groupBy(F.col("product_group").alias("raw")).agg(
        count_sum("lines").alias("total_items"), count_sum("qty").alias("total_qty")
    )
    return grouped.orderBy(F.col("total_qty").desc(), F.col("raw").asc_nulls_last()).select(
        F.coalesce("raw", F.lit("N/A")).alias("product_group"), "total_items", "total_qty"
    )


ITEMS_BY_GROUP_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item)
SELECT COALESCE(it.product_group, 'N/A') AS product_group, COUNT(*) AS total_items,
       CAST(COALESCE(SUM(it.quantity), 0) AS BIGINT) AS total_qty
FROM it JOIN purchase_order o ON o.id = it.purchase_order_id
GROUP BY it.product_group ORDER BY total_qty DESC, it.product_group NULLS LAST
"""


def item_error_ratio(spark: SparkSession, data_dir: str, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """One row: lines with and without error, orders with lines, orders with an error line,
    and error lines per affected order (1 decimal, half up; null when none)."""
    data = OrderData(spark, data_dir)
    per_order = order_rollup(
        items_in_range(data, date_from, date_to, False, "error_type_id"),
        orders_in_range(data, date_from, date_to, columns=["id"]),
        [],
        [F.count(F.lit(1)).alias("lines"), F.count("error_type_id").alias("errors")],
    )
    totals = per_order.agg(
        count_sum("errors").alias("with_error"),
        count_sum(F.col("lines") - F.col("errors")).alias("without_error"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("errors") > 0).alias("orders_with_inconsistency"),
    )
    ratio = F.try_divide(F.col("with_error").cast("decimal(20,0)"), F.col("orders_with_inconsistency").cast("decimal(20,0)"))
    return totals.select("*", F.round(ratio, 1).cast("decimal(10,1)").alias("avg_items_per_affected_order"))


ITEM_ERROR_RATIO_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item)
SELECT COUNT(*) FILTER (WHERE it.error_type_id IS NOT NULL) AS with_error,
       COUNT(*) FILTER (WHERE it.error_type_id IS NULL) AS without_error,
       COUNT(DISTINCT o.id) AS total_orders,
       COUNT(DISTINCT o.id) FILTER (WHERE it.error_type_id IS NOT NULL) AS orders_with_inconsistency,
       CAST(ROUND(CAST(COUNT(*) FILTER (WHERE it.error_type_id IS NOT NULL) AS DECIMAL(20,6))
             / NULLIF(COUNT(DISTINCT o.id) FILTER (WHERE it.error_type_id IS NOT NULL), 0), 1) AS DECIMAL(10,1))
         AS avg_items_per_affected_order
FROM it JOIN purchase_order o ON o.id = it.purchase_order_id
"""

# ------------------------------------------------------------------ customers and products


def company_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time item value per company (digits-only tax id root), including companies without orders."""
    data = OrderData(spark, data_dir)
    orders = orders_with_totals(data.purchase_order.select("id", "customer_id"), data.items(*item_columns("value")))
    per_customer = orders.groupBy("customer_id").agg(money_sum("value").alias("value"))
    branches = data.customer_branch.select(
        F.col("id").alias("customer_id"), "name", tax_id_root("cnpj", digits_only=True).alias("cnpj_root")
    ).where(F.col("cnpj_root").isNotNull())
    joined = branches.join(per_customer, "customer_id", "left")
    return (
        joined.groupBy("cnpj_root")
        .agg(F.min("name").alias("name"), money_sum("value").alias("total_value"))
        .orderBy(F.col("total_value").desc(), "name", "cnpj_root")
    )


COMPANY_VALUE_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item),
per_customer AS (
  SELECT o.customer_id, SUM(it.value_price_total) AS value
  FROM purchase_order o JOIN it ON it.purchase_order_id = o.id GROUP BY o.customer_id),
b AS (SELECT id, name, LEFT(regexp_replace(cnpj, '[^0-9]', '', 'g'), 8) AS cnpj_root FROM customer_branch)
SELECT b.cnpj_root, MIN(b.name) AS name, COALESCE(SUM(pc.value), 0) AS total_value
FROM b LEFT JOIN per_customer pc ON pc.customer_id = b.id
WHERE b.cnpj_root <> ''
GROUP BY b.cnpj_root ORDER BY total_value DESC, name, cnpj_root
"""


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct channels, states and city names that some branch has, as ``(dimension, value)``."""
    data = OrderData(spark, data_dir)
    branches = data.customer_branch
    channels = branches.select(F.lit("channel").alias("dimension"), F.col("channel").alias("value")).where(
        F.col("value").isNotNull() & (F.col("value") != "")
    )
    states = branches.select(F.lit("state").alias("dimension"), F.col("state").alias("value")).where(
        F.col("value").isNotNull()
    )
    cities = data.city.join(branches.select(F.col("city_id").alias("id")), "id", "left_semi").select(
        F.lit("city").alias("dimension"), F.col("name").alias("value")
    )
    return channels.unionByName(states).unionByName(cities).distinct().orderBy("dimension", "value")


FILTER_OPTIONS_SQL = """
SELECT * FROM (
  SELECT DISTINCT 'channel' AS dimension, channel AS value FROM customer_branch WHERE channel IS NOT NULL AND channel <> ''
  UNION SELECT DISTINCT 'state', state FROM customer_branch WHERE state IS NOT NULL
  UNION SELECT DISTINCT 'city', name FROM city WHERE id IN (SELECT city_id FROM customer_branch WHERE city_id IS NOT NULL)
) ORDER BY dimension, value
"""


def search_customers(
    spark: SparkSession,
    data_dir: str,
    search: str | None = None,
    channel: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Branches whose name or tax id contains ``search`` (case-insensitive), with city, by name."""
    data = OrderData(spark, data_dir)
    branches = filter_optional_equals(data.customer_branch, channel=channel).where(search_condition(search, ["name", "cnpj"]))
    page = paginate(branches.select("id", "name", "cnpj", "channel", "state", "city_id"), [F.col("name"), F.col("id")], limit, 0, 500)
    cities = data.city.select(F.col("id").alias("city_id"), F.col("name").alias("city_name"))
    return (
        lookup(page, cities, "city_id")
        .select("id", "name", "cnpj", "channel", "state", "city_name")
        .orderBy("name", "id")
    )


SEARCH_CUSTOMERS_SQL = """
SELECT b.id, b.name, b.cnpj, b.channel, b.state, c.name AS city_name
FROM customer_branch b LEFT JOIN city c ON c.id = b.city_id
ORDER BY b.name, b.id LIMIT 100
"""


def search_products(
    spark: SparkSession,
    data_dir: str,
    search: str | None = None,
    product_group: str | None = None,
    status: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Catalogue products matching ``search`` on part number or names, by group then part number."""
    data = OrderData(spark, data_dir)
    products = (
        filter_optional_equals(data.product, status=status)
        .where(search_condition(search, ["part_number", "market_name", "local_market_name"]))
        .where(search_condition(product_group, ["product_group"]))
    )
    return paginate(
        products.select("id", "part_number", "product_group", "market_name", "local_market_name", "status"),
        [F.col("product_group"), F.col("part_number")],
        limit,
        0,
        500,
    )


SEARCH_PRODUCTS_SQL = """
SELECT id, part_number, product_group, market_name, local_market_name, status
FROM product ORDER BY product_group, part_number LIMIT 100
"""

# ------------------------------------------------------------------ value trend


def value_trend(
    spark: SparkSession,
    data_dir: str,
    date_from: DateLike = None,
    date_to: DateLike = None,
    granularity: str = "month",
    cnpj_root: str | None = None,
    channel: str | None = None,
    state: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Item value per day, week, month or year, gap-filled from ``from`` to ``to``.

    Filters are ANDed and join the branch (and city) only when one is given.
    Without bounds the range is the span of the orders. ``series`` names the
    first filter given (a company root shows its least branch name), else
    ``Todos os clientes``.
    """
    data = OrderData(spark, data_dir)
    lines = items_in_range(data, date_from, date_to, False, "value_price_total")
    if date_from is None or date_to is None:
        lo, hi = data.order_span()
        date_from = date_from if date_from is not None else lo
        date_to = date_to if date_to is not None else hi
    orders = orders_in_range(data, date_from, date_to, columns=["id", "customer_id", "created_at"])
    if any(v not in (None, "") for v in (cnpj_root, channel, state, city)):
        branches = data.customer_branch.select(
            F.col("id").alias("customer_id"), tax_id_root("cnpj", digits_only=True).alias("root"),
            "channel", "state", "city_id",
        )
        branches = filter_optional_equals(branches, root=cnpj_root, channel=channel, state=state)
        if city not in (None, ""):
            cities = data.city.where(F.col("name") == city).select(F.col("id").alias("city_id"))
            branches = branches.join(F.broadcast(cities), "city_id", "left_semi")
        orders = orders.join(branches.select("customer_id"), "customer_id", "left_semi")
    per_order = order_rollup(lines, orders, [], [F.sum("value_price_total").alias("value")], ["created_at"])
    measures = per_order.groupBy(period_label("order_created_at", granularity).alias("period")).agg(
        money_sum("value").alias("value")
    )
    spine = period_spine(spark, date_from, date_to, granularity)
    filled = gap_fill(spine, measures, "period", {"value": 0})
    series = _series_name(data, cnpj_root, channel, state, city)
    return filled.select(F.lit(series).alias("series"), "period", "value").orderBy("period")


def _series_name(data: OrderData, cnpj_root, channel, state, city) -> str:
    if cnpj_root not in (None, ""):
        row = (
            data.customer_branch.where(tax_id_root("cnpj", digits_only=True) == cnpj_root)
            .agg(F.min("name").alias("name"))
            .first()
        )
        return row["name"] if row and row["name"] is not None else cnpj_root
    for value in (channel, state, city):
        if value not in (None, ""):
            return value
    return "Todos os clientes"


VALUE_TREND_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item),
span AS (SELECT CAST(MIN(created_at) AS DATE) AS lo, CAST(MAX(created_at) AS DATE) AS hi FROM purchase_order),
spine AS (
  SELECT strftime(p, '%Y-%m') AS period
  FROM span, generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH) AS g(p)),
m AS (
  SELECT strftime(o.created_at, '%Y-%m') AS period, SUM(it.value_price_total) AS value
  FROM it JOIN purchase_order o ON o.id = it.purchase_order_id GROUP BY 1)
SELECT 'Todos os clientes' AS series, spine.period, CAST(COALESCE(m.value, 0) AS DECIMAL(20,2)) AS value
FROM spine LEFT JOIN m ON m.period = spine.period ORDER BY spine.period
"""
