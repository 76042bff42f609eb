"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long); the component is its smallest node.

    Alternates two star steps: each node hands its larger, then its smaller,
    neighbours to the smallest node it knows, which halves path lengths. Each
    round is one written table, so no lineage builds up and a lost executor
    costs one round at most. Self-loops and null ends are ignored.
    """
    spark, folder = edges.sparkSession, work_dir(edges.sparkSession, "components")
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    turn = 0
    while True:
        path = f"{folder}/{turn}"
        current.write.parquet(path)
        current, turn = spark.read.schema("a long, b long").parquet(path), turn + 1
        roles = current.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(current.select("b", F.lit(0), F.lit(1)))
        # Done when every node hangs on one smaller node that itself hangs on none.
        if roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty():
            break
        current = _small_star(_large_star(current))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
    return edges.join(least, edges.b == least.u).select("a", F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "u")
    moved = edges.join(least, edges.a == least.u).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("u", "m")).distinct()
