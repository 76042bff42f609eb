"""Order figures of any number of date windows at once.

Orders are summed per day and the days added up to running totals. A window's
figures are the total at its last day less the total before its first, so
windows of any length cost two small joins each, and orders are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import within_days
from orderlens.operators.relational import count_sum, money_sum
from orderlens.plans.common import item_columns, orders_with_totals, rate_percent
from orderlens.plans.periods import resolve_phrases
from orderlens.tables import OrderData


def figures_in_windows(data: OrderData, windows: DataFrame, figures: dict[str, Column], measures: tuple[str, ...]) -> DataFrame:
    """``windows`` (with from_date and to_date, both inclusive) and its ``figures``.

    Figures are sums or counts over orders with their status and item
    ``measures``. They are 0 in a window without orders or one that ends before
    it begins, and null where a bound is null.
    """
    first, last = data.order_span()
    asked = windows.where("from_date <= to_date").agg(F.min("from_date"), F.max("to_date")).first()
    orders = data.purchase_order.select("id", "status", "created_at")
    if first is None or asked[0] is None or asked[0] > last or asked[1] < first:
        orders = orders.where(F.lit(False))
    else:
        first, last = max(first, asked[0]), min(last, asked[1])
        orders = orders.where(within_days("created_at", first, last))
    orders = orders_with_totals(orders, data.items(*item_columns(*measures), of=orders))
    daily = orders.groupBy(F.to_date("created_at").alias("day")).agg(*[f.alias(name) for name, f in figures.items()])
    # One row a day, whatever the number of orders, so this single ordered pass is short.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    ends = F.when(F.lit(first is not None), F.sequence(F.date_sub(F.lit(first), 1), F.lit(last), F.expr("INTERVAL 1 DAY")))
    days = data.spark.range(1).select(F.explode(ends).alias("day")).join(daily, "day", "left")
    totals = days.select("day", F.struct(*[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in figures]).alias("total"))

    def at(day: Column) -> Column:
        return F.greatest(F.least(day, F.lit(last)), F.date_sub(F.lit(first), 1))

    placed = windows.withColumns({"__end": at(F.col("to_date")), "__before": at(F.date_sub("from_date", 1))})
    joined = placed.join(totals.select(F.col("day").alias("__end"), F.col("total").alias("__to")), "__end", "left")
    joined = joined.join(totals.select(F.col("day").alias("__before"), F.col("total").alias("__from")), "__before", "left")
    known = F.col("from_date").isNotNull() & F.col("to_date").isNotNull()
    # Where both bounds lie on one side of the orders, the same total is taken from itself.
    inside = F.coalesce(F.col("from_date") <= F.col("to_date"), F.lit(False))
    return joined.select(
        *windows.columns,
        *[
            F.when(known, F.when(inside, F.coalesce(F.col(f"__to.{name}") - F.col(f"__from.{name}"), F.lit(0))).otherwise(0)).cast(daily.schema[name].dataType).alias(name)
            for name in figures
        ],
    )


def answer_period_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline order figures of every period typed to the chat analyst, as seen from the day it was asked.

    A request that names no period has nulls only.
    """
    data = OrderData(spark, data_dir)
    requests = data.period_request.select(F.col("id").alias("request_id"), "phrase", F.to_date("asked_at").alias("asked_on"))
    windows = resolve_phrases(requests, "phrase", F.col("asked_on")).select(
        "request_id", F.col("date_from").alias("from_date"), F.col("date_to").alias("to_date")
    )
    figures = {
        "total_orders": F.count(F.lit(1)),
        "approved_orders": F.count_if(F.col("status") == "APPROVED"),
        "inconsistent_orders": F.count_if(F.col("status") == "INCONSISTENCY"),
        "total_units": count_sum("units"),
        "total_value": money_sum("value"),
    }
    found = figures_in_windows(data, windows, figures, ("units", "value"))
    return found.select(
        "request_id", "from_date", "to_date", "total_orders", "approved_orders", "inconsistent_orders",
        rate_percent("approved_orders", "total_orders").alias("approval_rate"), "total_units", "total_value",
    )
