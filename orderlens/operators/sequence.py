"""Ordered scans that stay balanced when one key holds most rows.

A plain window sends every row of a key to one task. Here the caller names a
``chunk``: an expression of the row's own values that never falls along the
order, such as the day of a timestamp. Each chunk of a key is scanned on its
own, and what it needs from earlier chunks, one row a chunk, is joined in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_non_null(df: DataFrame, key: str, order: Sequence[str], value: Column | str, out: str, chunk: Column) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among earlier rows of the same ``key``; rows without a key form one group."""
    value = F.col(value) if isinstance(value, str) else value
    rows = df.withColumns({"__val": value, "__chunk": chunk})
    before = Window.partitionBy(key, "__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max_by("__val", F.struct(*order))
    ends = rows.where(F.col("__val").isNotNull()).groupBy(key, "__chunk").agg(latest.alias("__last"))
    chunks = rows.select(key, "__chunk").distinct().alias("c")
    ends = ends.select(F.col(key).alias("__end_key"), F.col("__chunk").alias("__end_chunk"), "__last")
    same = F.col(key).eqNullSafe(F.col("__end_key")) & F.col("__chunk").eqNullSafe(F.col("__end_chunk"))
    earlier = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.join(ends, same, "left").select(
        F.col(key).alias("__carry_key"), F.col("__chunk").alias("__carry_chunk"),
        F.last("__last", ignorenulls=True).over(earlier).alias("__carry"),
    )
    scanned = rows.withColumn("__local", F.last("__val", ignorenulls=True).over(before))
    match = scanned[key].eqNullSafe(carry["__carry_key"]) & scanned["__chunk"].eqNullSafe(carry["__carry_chunk"])
    joined = scanned.join(carry, match, "left").withColumn(out, F.coalesce("__local", "__carry"))
    return joined.drop("__val", "__chunk", "__local", "__carry", "__carry_key", "__carry_chunk")


def previous_max(df: DataFrame, order: Sequence[str], value: Column | str, out: str, chunk: Column) -> DataFrame:
    """Add ``out``: the largest ``value`` among all rows before this one in ``order``."""
    value = F.col(value) if isinstance(value, str) else value
    rows = df.withColumns({"__val": value, "__chunk": chunk})
    before = Window.partitionBy("__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # One row a chunk, so this single ordered pass is short.
    earlier = Window.orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = rows.groupBy("__chunk").agg(F.max("__val").alias("__most")).select("__chunk", F.max("__most").over(earlier).alias("__carry"))
    joined = rows.withColumn("__local", F.max("__val").over(before)).join(carry, "__chunk", "left")
    return joined.withColumn(out, F.greatest("__local", "__carry")).drop("__val", "__chunk", "__local", "__carry")
