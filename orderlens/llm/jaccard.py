"""Near copies of texts: a Jaccard join on word shingles over count-vector R-trees.

1. Every text becomes its set of shingle hashes; equal sets become one class.
   Shingles are hashed into groups, and the number in each group makes the set a
   point.
2. Sets that are similar enough share a shingle among their rarest few (prefix
   filter), so sets meet by these shingles. No link can be lost here. Shingles
   that gather the same sets are looked at once.
3. Where sets meet, an R-tree over their points finds the pairs that could
   link: the summed coordinate minima bound the overlap, for single sets and
   for all sets below a node. Sets that such pairs connect form a family.
4. Per family, pairs are verified on their whole sets.
5. The links' connected components give each document its group of copies.

Frequent passages would make huge families if their shingles were chosen as
rare ones. Each task therefore reports shingles that it sees repeatedly, and
their frequency class, kept in a table of fixed size, comes first in the order
of rarity. The table only steers the order: any order gives the same links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.texts import WordHasher, shingle_sets
from orderlens.session import work_dir

CELL_BITS = 20
FREQUENT = 16
COUNTED_AT_ONCE = 4_000_000
GROUPS = 256
FULL = 255
LEAF = 16
BLOCK_SETS = 1000
BLOCK_SHINGLES = 1_000_000

SETS = "doc_id long, n_shingles long, set_id long, cell long, hits long, point binary"
SETS_ARROW = pa.schema([*((c, pa.int64()) for c in ("doc_id", "n_shingles", "set_id", "cell", "hits")), ("point", pa.binary())])


def set_digest(shingles: np.ndarray) -> int:
    """A signed 64-bit name of a shingle set."""
    return int(np.sum(shingles * np.uint64(0x9FB21C651E98DF25) ^ (shingles >> np.uint64(29))).astype(np.int64))


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """Number of shingles in each group, one byte each; FULL stands for any number from there on."""
    counts = np.bincount((shingles % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
    return np.minimum(counts, FULL).astype(np.uint8)


def summarise(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """A row per document, and rows with the cells of shingles that this task saw at least three times."""
    hasher, held, size = WordHasher(), [], 0

    def frequent() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True) if held else (np.empty(0, np.uint64), np.empty(0, int))
        cells = (values[counts >= 3] >> np.uint64(64 - CELL_BITS)).astype(np.int64)
        blank = pa.nulls(len(cells), pa.int64())
        return pa.RecordBatch.from_arrays([blank, blank, blank, pa.array(cells), pa.array(counts[counts >= 3]), pa.nulls(len(cells), pa.binary())], schema=SETS_ARROW)

    for batch in batches:
        n, names, points = [], [], []
        for shingles in shingle_sets(batch.column(1), width, hasher):
            n.append(len(shingles))
            points.append(group_counts(shingles).tobytes())
            names.append(set_digest(shingles) if len(shingles) else None)
            held.append(shingles)
            size += len(shingles)
            if size >= COUNTED_AT_ONCE:
                yield frequent()
                held, size = [], 0
        blank = pa.nulls(len(n), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(names, pa.int64()), blank, blank, pa.array(points, pa.binary())], schema=SETS_ARROW)
    yield frequent()


def frequency_classes(spark: SparkSession, summary: DataFrame) -> np.ndarray:
    """log2 of the number of documents per cell of shingles, 0 for all but frequent ones; 2**CELL_BITS bytes."""
    cells = summary.where("cell is not null").groupBy("cell").agg(F.sum("hits").alias("hits")).where(F.col("hits") >= FREQUENT).toArrow()
    classes = np.zeros(1 << CELL_BITS, np.uint8)
    classes[cells["cell"].to_numpy()] = np.log2(np.maximum(cells["hits"].to_numpy(), 1)).astype(np.uint8)
    return classes


def rare_shingles(shingles: np.ndarray, classes: np.ndarray, percent: int) -> np.ndarray:
    """So many of the rarest shingles that any set similar enough has one of them among its own rarest."""
    size = len(shingles) - -(-percent * len(shingles) // 100) + 1
    of = classes[(shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
    return shingles[np.argsort(of, kind="stable")[:size]] if of.any() else shingles[:size]


class CountTree:
    """An R-tree over the points of sets, for overlap queries.

    ``order`` lists the sets as they lie in the leaves. Each level has, per
    node, the largest count of each group and the smallest set below it.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        points = np.where(points == FULL, 1 << 20, points.astype(np.int32))
        self.order = np.concatenate(list(self._tiles(points, np.arange(len(points)))))
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > 1:
            most, least = self.levels[-1]
            at = np.arange(0, len(most), LEAF)
            self.levels.append((np.maximum.reduceat(most, at), np.minimum.reduceat(least, at)))

    def _tiles(self, points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Halve the sets along the widest coordinate until a leaf holds them."""
        if len(rows) <= LEAF:
            yield rows
            return
        axis = np.argmax(np.ptp(points[rows], axis=0))
        rows = rows[np.argsort(points[rows, axis], kind="stable")]
        middle = -(-len(rows) // (2 * LEAF)) * LEAF
        yield from self._tiles(points, rows[:middle])
        yield from self._tiles(points, rows[middle:])

    def search(self, place: int, percent: int) -> np.ndarray:
        """Places in ``order`` of all sets that the overlap bound lets link with the set at ``place``."""
        (points, sizes), nodes = self.levels[0], np.zeros(1, np.int64)
        point, size = points[place], sizes[place]
        for k, (most, least) in enumerate(reversed(self.levels)):
            if k:
                nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
                nodes = nodes[nodes < len(most)]
            bound = np.minimum(np.minimum(most[nodes], point).sum(axis=1), size)
            nodes = nodes[100 * bound >= percent * (size + least[nodes] - bound)]
        return nodes


def spanning_links(
    points: np.ndarray, sizes: np.ndarray, percent: int, side: np.ndarray, sets: list[np.ndarray] | None = None
) -> list[tuple[int, int]]:
    """Pairs that connect exactly the sets which links connect; connected pairs need no further look.

    Without ``sets``, every pair that the overlap bound allows counts as a link;
    with them, pairs are verified. If there are two sides, only pairs across count.
    """
    tree = CountTree(points, sizes)
    order, across = tree.order, len(set(side.tolist())) > 1
    if sets is not None:
        lengths = sizes[order]
        _, tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
        begins = np.cumsum(lengths) - lengths
        marked = np.zeros(tokens.max() + 1, bool)
    group, links = np.arange(len(order)), []
    for i in range(len(order)):
        near = tree.search(i, percent)
        near = near[(near > i) & (group[near] != group[i])]
        if across:
            near = near[side[order[near]] != side[order[i]]]
        if len(near) and sets is not None:
            own = tokens[begins[i] : begins[i] + lengths[i]]
            starts = np.cumsum(lengths[near]) - lengths[near]
            places = np.repeat(begins[near] - starts, lengths[near]) + np.arange(lengths[near].sum())
            marked[own] = True
            both = np.add.reduceat(marked[tokens[places]].astype(np.int64), starts)
            marked[own] = False
            near = near[100 * both >= percent * (lengths[i] + lengths[near] - both)]
        for j in near:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((int(order[i]), int(order[j])))
    return links


def in_blocks(members: DataFrame, key: str) -> DataFrame:
    """Deal the sets (set_id, n) of each ``key`` to tasks of bounded size: ``low`` and ``high`` name a pair of blocks.

    A small group is one block. In larger ones every block meets every other, each pair in a task of its own.
    """
    size = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES))
    blocks = members.groupBy(key).agg(size.alias("blocks"))
    dealt = members.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")


def as_links(names: list[int], found: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([names[i] for i, _ in found], pa.int64()), "b": pa.array([names[j] for _, j in found], pa.int64())})


def near_copy_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id long, text string).

    Two texts link when their sets of distinct ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100. component_id is the
    smallest doc_id reachable by links. Texts that are null or without words
    have 0 shingles and link with nothing; repeated rows stay, and link as
    copies; rows without a doc_id are left out; other columns are ignored.
    """
    spark = docs.sparkSession
    docs, folder = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null"), work_dir(spark, "near_copies")

    docs.mapInArrow(lambda batches: summarise(batches, width), SETS).write.parquet(f"{folder}/sets")
    summary = spark.read.schema(SETS).parquet(f"{folder}/sets")
    classes = frequency_classes(spark, summary)
    members = summary.where("doc_id is not null").select("doc_id", "n_shingles", "set_id", "point")

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WordHasher(), set()
        for batch in batches:
            keys, names = [], []
            for shingles in shingle_sets(batch.column(0), width, hasher):
                if len(shingles) and (name := set_digest(shingles)) not in seen:
                    seen.add(name)
                    keys.append(rare_shingles(shingles, classes, percent).view(np.int64))
                    names.append(np.full(len(keys[-1]), name))
            if keys:
                yield pa.RecordBatch.from_arrays([np.concatenate(keys), np.concatenate(names)], names=["shingle", "set_id"])

    docs.select("text").mapInArrow(postings, "shingle long, set_id long").write.parquet(f"{folder}/postings")
    rare = spark.read.schema("shingle long, set_id long").parquet(f"{folder}/postings")
    # Many shingles of a passage gather the same sets; one of them stands for all.
    gathered = rare.groupBy("shingle").agg(F.count("*").alias("n"), F.min("set_id").alias("first"), F.sum(F.xxhash64("set_id").cast("decimal(20,0)")).alias("sum"))
    meetings = gathered.where("n > 1").groupBy("n", "first", "sum").agg(F.min("shingle").alias("shingle")).select("shingle")
    classes_of = members.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"), F.max("point").alias("point"))

    def meet(table: pa.Table) -> pa.Table:
        points = np.frombuffer(b"".join(table["point"].to_pylist()), np.uint8).reshape(-1, GROUPS)
        return as_links(table["set_id"].to_pylist(), spanning_links(points, table["n"].to_numpy(), percent, table["block"].to_numpy()))

    possible = in_blocks(rare.join(meetings, "shingle").distinct().join(classes_of.drop("doc_id"), "set_id"), "shingle").groupBy("shingle", "low", "high").applyInArrow(meet, "a long, b long")
    families = connected_components(possible)

    def verify(table: pa.Table) -> pa.Table:
        sets = {}
        for shingles, name, block in zip(shingle_sets(table["text"], width, WordHasher()), table["set_id"].to_pylist(), table["block"].to_pylist()):
            if len(shingles) and set_digest(shingles) == name:  # another text may share a repeated doc_id
                sets[name] = (shingles, block)
        if len(sets) < 2:
            return as_links([], [])
        whole = [s for s, _ in sets.values()]
        side = np.array([block for _, block in sets.values()])
        return as_links(list(sets), spanning_links(np.stack([group_counts(s) for s in whole]), np.array([len(s) for s in whole]), percent, side, whole))

    placed = classes_of.join(families, F.col("set_id") == F.col("node")).select("doc_id", "set_id", "n", F.col("component").alias("family"))
    links = docs.join(in_blocks(placed, "family").drop("n"), "doc_id").groupBy("family", "low", "high").applyInArrow(verify, "a long, b long")
    groups = connected_components(links)
    named = members.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")
    )
    first = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first_id"))
    return named.join(first, "component", "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents: 4-word shingles, similarity 0.85 or more."""
    return near_copy_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=4, percent=85)
