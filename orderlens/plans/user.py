"""Running a user's report function or pandas logic as Spark work.

A report function receives the order tables and a date window and returns
a DataFrame; pandas logic runs per group (``applyInPandas``) or per Arrow
batch (``mapInPandas``) on the executors, never on the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import DateLike, as_date
from orderlens.operators.relational import money_sum
from orderlens.plans.common import item_columns, items_in_range, orders_in_range, orders_with_totals
from orderlens.tables import OrderData

# Pandas functions defined here run in executor Python workers; shipping them
# by value lets them run where this package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ReportFunction = Callable[[OrderData, "dt.date | None", "dt.date | None"], DataFrame]


def orders_per_day(data: OrderData, date_from, date_to) -> DataFrame:
    """Example report: orders, lines and value per day of the window."""
    orders = orders_with_totals(
        orders_in_range(data, date_from, date_to, True, ["id", "created_at"]), items_in_range(data, date_from, date_to, True, *item_columns("lines", "value"))
    )
    return orders.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"), money_sum("value").alias("value")
    )


def run_report(
    data: OrderData,
    fn: ReportFunction,
    date_from: DateLike = None,
    date_to: DateLike = None,
    required_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Call ``fn`` over the window and check it returned a DataFrame with the required columns."""
    result = fn(data, as_date(date_from), as_date(date_to))
    if not isinstance(result, DataFrame):
        raise TypeError(f"report function must return a DataFrame, got {type(result).__name__}")
    missing = [c for c in required_columns if c not in result.columns]
    if missing:
        raise ValueError(f"report result lacks columns {missing}")
    return result


def user_report(
    spark: SparkSession,
    data_dir: str,
    fn: ReportFunction = orders_per_day,
    date_from: DateLike = None,
    date_to: DateLike = None,
) -> DataFrame:
    """Run a report function over a date window (default: orders per day, all dates)."""
    return run_report(OrderData(spark, data_dir), fn, date_from, date_to)


USER_REPORT_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item),
o AS (SELECT o.id, o.created_at, COUNT(it.id) AS lines, COALESCE(SUM(it.value_price_total), 0) AS value
      FROM purchase_order o LEFT JOIN it ON it.purchase_order_id = o.id GROUP BY o.id, o.created_at)
SELECT CAST(created_at AS DATE) AS day, COUNT(*) AS orders, CAST(SUM(lines) AS BIGINT) AS lines,
       CAST(SUM(value) AS DECIMAL(20,2)) AS value
FROM o GROUP BY 1
"""


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut frames sorted by ``keys`` anew, so that none ends within a group."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        tail = rest[-1].iloc[-1:] if rest else frame.iloc[:0]
        now = pd.concat([tail, frame], ignore_index=True)[keys] if rest else frame[keys].reset_index(drop=True)
        before = now.shift()
        new = ((now != before) & ~(now.isna() & before.isna())).any(axis=1).to_numpy()[len(tail):]
        starts = np.flatnonzero(new if rest else new[1:]) + (0 if rest else 1)
        if len(starts):
            yield pd.concat([*rest, frame.iloc[: starts[-1]]], ignore_index=True)
            rest = []
            frame = frame.iloc[starts[-1] :]
        rest.append(frame)
    if rest:
        yield pd.concat(rest, ignore_index=True)


def per_group(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str, together: bool = False) -> DataFrame:
    """Run pandas ``fn`` once per group of ``keys`` on the executors (Arrow transfer).

    With ``together``, ``fn`` gets frames of many whole groups and tells them
    apart itself, which saves a call per group where groups are small. Use keys
    whose groups are bounded (an order's lines, a day of one monitor): each
    group is within one pandas frame.
    """
    if not together:
        return df.groupBy(*keys).applyInPandas(fn, schema)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, keys):
            yield fn(frame)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def per_batch(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run pandas ``fn`` on every Arrow batch of every partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


ORDER_SHAPE_SCHEMA = "purchase_order_id long, lines long, value double, top_share double, concentration double"


def order_shape(lines: pd.DataFrame) -> pd.DataFrame:
    """Per order: lines, value, the largest line's share and the Herfindahl index of line values."""
    values = lines["value_price_total"].astype("float64").fillna(0.0).to_numpy()
    place, orders = pd.factorize(lines["purchase_order_id"], use_na_sentinel=False)
    total = np.bincount(place, values)
    shares = values / np.where(total > 0, total, np.nan)[place]
    return pd.DataFrame(
        {
            "purchase_order_id": orders,
            "lines": np.bincount(place),
            "value": total,
            "top_share": pd.Series(shares).groupby(place).max().to_numpy(),
            "concentration": np.bincount(place, shares**2),
        }
    )


def user_pandas(
    spark: SparkSession,
    data_dir: str,
    fn: Callable[[pd.DataFrame], pd.DataFrame] = order_shape,
    keys: tuple[str, ...] = ("purchase_order_id",),
    schema: str = ORDER_SHAPE_SCHEMA,
    mode: str = "group",
) -> DataFrame:
    """Run pandas/NumPy logic over the distinct order lines, per group or per batch.

    The default computes each order's value concentration from its lines, for
    many orders in one call; any other function is called once per group.
    """
    items = OrderData(spark, data_dir).items("value_price_total", "quantity")
    if mode == "group":
        return per_group(items, list(keys), fn, schema, together=fn is order_shape and tuple(keys) == ("purchase_order_id",))
    if mode == "batch":
        return per_batch(items, fn, schema)
    raise ValueError("mode must be 'group' or 'batch'")


USER_PANDAS_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item),
o AS (SELECT purchase_order_id, COUNT(*) AS lines, SUM(COALESCE(CAST(value_price_total AS DOUBLE), 0)) AS value,
             MAX(COALESCE(CAST(value_price_total AS DOUBLE), 0)) AS top,
             SUM(COALESCE(CAST(value_price_total AS DOUBLE), 0) * COALESCE(CAST(value_price_total AS DOUBLE), 0)) AS sq
      FROM it GROUP BY purchase_order_id)
SELECT purchase_order_id, lines, value, CASE WHEN value > 0 THEN top / value END AS top_share,
       CASE WHEN value > 0 THEN sq / (value * value) END AS concentration
FROM o
"""
