"""Order statistics that stay distributed for any group size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values for even counts).

    Values are first counted per whole number. Running totals of these counts
    tell between which whole numbers the middle ranks lie, and only the values
    there are put in order, so no task sees all values of a large group.
    """
    rows = df.select(F.col(key).alias("k"), F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull()).withColumn("part", F.floor("v"))
    counts = rows.groupBy("k", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("k").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("n").over(Window.partitionBy("k"))
    middle = counts.select("k", "part", "n", before.alias("before"), F.array(F.floor((total + 1) / 2), F.floor(total / 2) + 1).alias("ranks")).select(
        F.col("k").alias("mk"), F.col("part").alias("mpart"), F.transform(F.filter("ranks", lambda r: r.between(F.col("before") + 1, F.col("before") + F.col("n"))), lambda r: r - F.col("before")).alias("ranks")
    ).where(F.size("ranks") > 0)
    near = rows.join(middle, F.col("k").eqNullSafe(F.col("mk")) & (F.col("part") == F.col("mpart")))
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("k", "part").orderBy("v")))
    found = ranked.where(F.array_contains("ranks", F.col("rank").cast("bigint")))
    return found.groupBy(F.col("k").alias(key)).agg(F.avg("v").alias("median"))
