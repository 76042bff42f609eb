"""Building blocks shared by the order queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import DateLike, created_between, within_days
from orderlens.operators.relational import count_sum, money_sum
from orderlens.tables import OrderData


# Item columns behind each per-order measure; callers read only the ones they use.
MEASURE_COLUMNS = {"lines": (), "error_lines": ("error_type_id",), "units": ("quantity",), "value": ("value_price_total",)}


def item_columns(*measures: str) -> tuple[str, ...]:
    """The item columns needed for ``measures`` (``lines``, ``error_lines``, ``units``, ``value``)."""
    return tuple(c for m in measures for c in MEASURE_COLUMNS[m])


def orders_in_range(
    data: OrderData,
    date_from: DateLike = None,
    date_to: DateLike = None,
    whole_days: bool = False,
    columns: list[str] | None = None,
) -> DataFrame:
    """Orders whose ``created_at`` lies in the range, as a pushed-down scan filter.

    Dashboard queries end the range at ``to 23:59:59``; reports take whole
    days (``whole_days=True``).
    """
    orders = data.purchase_order
    cond = (within_days if whole_days else created_between)("created_at", date_from, date_to)
    orders = orders.where(cond)
    return orders.select(*columns) if columns else orders


def items_in_range(data: OrderData, date_from: DateLike, date_to: DateLike, whole_days: bool, *columns: str) -> DataFrame:
    """Distinct item lines with ``columns``, without those of orders outside the range.

    Without a bound, lines of unknown orders are still among them.
    """
    if date_from is None and date_to is None:
        return data.items(*columns)
    return data.items(*columns, of=orders_in_range(data, date_from, date_to, whole_days, ["id"]))


def items_of_orders(items: DataFrame, orders: DataFrame, order_columns: list[str] | None = None) -> DataFrame:
    """Distinct item lines whose order is in ``orders``.

    Without ``order_columns`` this is a semi join (no order columns needed);
    otherwise the listed order columns are attached, prefixed ``order_``.
    """
    keyed = orders.select(F.col("id").alias("purchase_order_id"), *[F.col(c).alias(f"order_{c}") for c in order_columns or []])
    how = "inner" if order_columns else "left_semi"
    return items.join(keyed, "purchase_order_id", how)


def item_totals_per_order(items: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per order (and optional extra ``keys``): lines, error lines, units and value.

    A partial aggregation on each task before the shuffle, so an order with
    very many lines becomes one partial row per task, and later order-level
    joins see one row per order instead of fanning out to lines.
    """
    present = set(items.columns)
    measures = [F.count(F.lit(1)).alias("lines")]
    if "error_type_id" in present:
        measures.append(F.count("error_type_id").alias("error_lines"))
    if "quantity" in present:
        measures.append(count_sum("quantity").alias("units"))
    if "value_price_total" in present:
        measures.append(money_sum("value_price_total").alias("value"))
    return items.groupBy("purchase_order_id", *(keys or [])).agg(*measures)


def order_rollup(items: DataFrame, orders: DataFrame, keys: list[str], measures: list, order_columns: list[str] | None = None) -> DataFrame:
    """Item measures per (order, ``keys``), restricted to ``orders``, with order columns attached.

    Lines are aggregated per order and key before they meet the orders, so
    the join moves one row per (order, key), not one per line.
    """
    per_order = items.groupBy("purchase_order_id", *keys).agg(*measures)
    return items_of_orders(per_order, orders, order_columns)


def orders_with_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with their item totals attached (zeros for orders without items).

    Only the measures whose columns ``items`` carries are computed (see
    ``item_columns``), so the item scan and its de-duplication stay narrow.
    """
    totals = item_totals_per_order(items).withColumnRenamed("purchase_order_id", "id")
    joined = orders.join(totals, "id", "left")
    kinds = {"lines": "bigint", "error_lines": "bigint", "units": "bigint", "value": "decimal(20,2)"}
    return joined.select(
        *orders.columns,
        *[F.coalesce(m, F.lit(0)).cast(kind).alias(m) for m, kind in kinds.items() if m in totals.columns],
    )


def rate_percent(part: str, whole: str) -> Column:
    """``part`` as a percentage of ``whole``, rounded half up to 2 decimals; null when there is no whole."""
    rate = F.try_divide(F.col(part).cast("decimal(20,0)") * 100, F.col(whole).cast("decimal(20,0)"))
    return F.round(rate, 2).cast("decimal(10,2)")
