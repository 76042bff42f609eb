"""Nearest neighbours by vantage-point trees, one per shard of the vectors.

A tree node holds a vantage point and splits the rest by their distance to it.
The triangle inequality tells which side of the split can't hold a nearer
vector. ``relax`` multiplies that bound: 1 keeps the search exact, more prunes
earlier and may miss neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEAF = 64
SHARD_ROWS = 8192
QUERY_ROWS = 1024
# Distances of equal vectors may differ in the last bits; pruning leaves this much room.
SLACK = 1e-9


def distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - point).sum(axis=-1))


@dataclass
class Node:
    rows: np.ndarray
    radius: float = 0.0
    inner: Node | None = None
    outer: Node | None = None


def build_tree(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """``rows[0]`` is the vantage point of an inner node; the nearer half of the others goes to ``inner``."""
    if len(rows) <= LEAF:
        return Node(rows)
    away = distances(vectors[rows[1:]], vectors[rows[0]])
    order = np.argsort(away, kind="stable")
    middle = len(order) // 2
    if away[order[0]] == away[order[-1]]:
        return Node(rows)
    rest = rows[1:][order]
    return Node(rows[:1], float(away[order[middle]]), build_tree(vectors, rest[:middle]), build_tree(vectors, rest[middle:]))


class Search:
    """The nearest ``k`` vectors of every query, all queries going down the tree together."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, relax: float) -> None:
        self.vectors, self.ids, self.queries, self.query_ids, self.relax = vectors, ids, queries, query_ids, relax
        self.best = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.visit(build_tree(vectors, np.arange(len(vectors))), np.arange(len(queries)))

    def offer(self, active: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Put the rows among the best of the active queries; ties go to smaller ids."""
        away = distances(self.vectors[rows][None], self.queries[active][:, None])
        ids = np.broadcast_to(self.ids[rows], away.shape)
        own = ids == self.query_ids[active][:, None]
        score = np.concatenate((self.best[active], np.where(own, np.inf, away)), axis=1)
        names = np.concatenate((self.found[active], np.where(own, np.iinfo(np.int64).max, ids)), axis=1)
        order = np.lexsort((names, score), axis=1)[:, : self.best.shape[1]]
        self.best[active], self.found[active] = np.take_along_axis(score, order, 1), np.take_along_axis(names, order, 1)
        return away

    def visit(self, node: Node, active: np.ndarray) -> None:
        if not len(active):
            return
        if node.inner is None:
            for at in range(0, len(node.rows), 4 * LEAF):
                self.offer(active, node.rows[at : at + 4 * LEAF])
            return
        away = self.offer(active, node.rows)[:, 0]
        inside = away < node.radius
        for side, near, far in ((inside, node.inner, node.outer), (~inside, node.outer, node.inner)):
            self.visit(near, active[side])
            gap = np.abs(away[side] - node.radius) * self.relax
            self.visit(far, active[side][gap <= self.best[active[side], -1] + SLACK])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, relax: float = 1.0) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors at the smallest Euclidean distance from each query.

    Both inputs hold vec_id long and embedding array<float or double>; other
    columns are ignored. A vector with the query's own vec_id is no neighbour.
    Vectors that are null, zero or empty, or hold null or non-finite
    components, take no part; vectors of other lengths than the query's are no
    neighbours. Ties go to the smaller vec_id. Repeated vec_ids count once.

    Every block of queries meets every shard of vectors in a task of its own,
    and only ``k`` rows a query leave a task.
    """

    def clean(df: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        whole = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding")).where(
            whole & F.exists(values, lambda x: x != 0) & F.col("vec_id").isNotNull()
        )

    vectors, queries = clean(vectors), clean(queries)
    sizes = vectors.agg(F.count("*").alias("n")).crossJoin(queries.agg(F.count("*").alias("m"))).first()
    shards, blocks = -(-sizes["n"] // SHARD_ROWS) or 1, -(-sizes["m"] // QUERY_ROWS) or 1

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    turn = F.xxhash64("vec_id")
    stored = vectors.select("*", F.size("embedding").alias("width"), F.pmod(turn, F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"))
    asked = queries.select("*", F.size("embedding").alias("width"), every(shards).alias("shard"), F.pmod(turn, F.lit(blocks)).cast("int").alias("block"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
        flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.reshape(table.num_rows, -1)[first], ids

    def search(table: pa.Table, questions: pa.Table) -> pa.Table:
        if table.num_rows and questions.num_rows:
            (data, ids), (points, names) = matrix(table), matrix(questions)
            done = Search(data, ids, points, names, k, relax)
            row, _ = hit = np.nonzero(np.isfinite(done.best))
            columns = names[row], done.found[hit], done.best[hit]
        else:
            columns = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ["width", "shard", "block"]
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector, searched exactly among all."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
