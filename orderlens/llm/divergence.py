"""Source divergence: how far the vocabularies of a language's sources lie apart.

Every source of a language is a sparse row of term probabilities. Distances
between all rows are added up row by row, over slices of the vocabulary: each
source scatters its terms through an index by term into one dense accumulator
with a place per peer. A term that a source lacks still has its small baseline
probability there, so what the scatter leaves out is known in closed form and
corrected. A slice gives one number per pair of sources, whatever its number
of terms, and pairs of postings are never written out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.session import work_dir

# Terms are runs of ASCII letters and of bytes beyond ASCII; A-Z count as a-z.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
TERMS_AT_ONCE = 1_000_000
SMOOTHING = 5
ONE = 1_000_000_000
# Postings of one slice of a language's vocabulary, about.
SLICE_POSTINGS = 200_000


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, source, term, its occurrences n and its documents d. Each (lang, source) also has a row with an empty term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences, documents = defaultdict(Counter), defaultdict(Counter)

        def done() -> pa.RecordBatch:
            rows = [(*group, term.decode("utf-8", "replace"), n, documents[group][term]) for group, terms in occurrences.items() for term, n in terms.items()]
            occurrences.clear()
            documents.clear()
            kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["lang", "source", "term", "n", "d"])

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms = text.encode().translate(LETTERS).split()
                group = (lang, source)
                occurrences[group].update(terms)
                documents[group].update(set(terms))
                occurrences[group][b""] += 0
                held += len(terms)
                if held >= TERMS_AT_ONCE:
                    yield done()
                    held = 0
        if occurrences:
            yield done()

    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(count, "lang string, source string, term string, n long, d long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("d").alias("d"))


def probability(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of ``n`` in ``total``, in billionths and exact, from 1 on."""
    part = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(ONE)
    return 1 + F.call_function("div", part, total + SMOOTHING * terms)


def row_distances(postings: pa.Table, peers: pa.Table) -> pa.Table:
    """One slice's share of the distances between all sources of a language.

    ``postings`` has place (of a source among its peers), term and p; ``peers`` has place and baseline. Row i holds at j what
    i's terms add to the distance, and, where i < j, the correction for terms of both. The distance is row i at j, plus
    row j at i, plus the difference of the baselines for each term of the vocabulary.
    """
    order = np.argsort(places := peers["place"].to_numpy())
    base = peers["baseline"].to_numpy()[order]
    source, p = np.searchsorted(places[order], postings["place"].to_numpy()), postings["p"].to_numpy()
    term = postings["term"].combine_chunks().dictionary_encode().indices.to_numpy() if len(postings) else np.empty(0, np.int32)
    by_term = np.lexsort((source, term))
    source, p, term = source[by_term], p[by_term], term[by_term]
    term_end = np.searchsorted(term, term, side="right")
    by_source = np.argsort(source, kind="stable")
    bounds = np.searchsorted(source[by_source], np.arange(len(base) + 1))
    rows = []
    for i, b in enumerate(base):
        own = by_source[bounds[i] : bounds[i + 1]]
        if not len(own):
            continue
        # All terms of i as if no peer had them: sorted values and their running sums give every baseline's distance at once.
        values = np.sort(p[own])
        sums = np.concatenate([[0], np.cumsum(values)])
        below = np.searchsorted(values, base)
        row = base * (2 * below - len(own)) + sums[-1] - 2 * sums[below] - len(own) * np.abs(b - base)
        # In the index by term, the peers after i stand behind its own posting.
        sizes = term_end[own] - own - 1
        at = np.repeat(own + 1 - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        mine, theirs, peer = np.repeat(p[own], sizes), p[at], source[at]
        np.add.at(row, peer, np.abs(mine - theirs) - np.abs(mine - base[peer]) - np.abs(theirs - b) + np.abs(b - base[peer]))
        rows.append((int(places[order][i]), row))
    return pa.table({"place": pa.array([i for i, _ in rows], pa.int32()), "row": pa.array([r for _, r in rows], pa.list_(pa.int64()))})


def source_divergence(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """lang, source, part, item, value and rank, for every (lang, source) of ``docs`` (text, lang, source).

    A language's terms are those in at least ``least_docs`` of its documents.
    ``pair`` rows give the distance to each other source of the language: the sum
    over all terms of the difference in probability, in billionths. ``term``
    rows give the ``most_terms`` terms that are most over-represented against
    the whole language. Ranks go by value, then by item. Null texts, languages
    and sources are empty ones; repeated rows count each; other columns are ignored.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "divergence")
    count_terms(docs).write.parquet(f"{folder}/counts")
    counts = spark.read.schema("lang string, source string, term string, n long, d long").parquet(f"{folder}/counts")
    in_lang = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("d").alias("d")).where(F.col("d") >= least_docs)
    in_lang.drop("d").write.parquet(f"{folder}/terms")
    terms = spark.read.schema("lang string, term string, in_lang long").parquet(f"{folder}/terms")
    counts.drop("d").where("term != ''").join(terms, ["lang", "term"]).write.parquet(f"{folder}/kept")
    kept = spark.read.schema("lang string, term string, source string, n long, in_lang long").parquet(f"{folder}/kept")

    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("own_terms"))
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "own_terms", "terms", "lang_total"]).withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("source"))
    ).withColumn("slices", F.ceil(F.sum("own_terms").over(Window.partitionBy("lang")) / SLICE_POSTINGS).cast("int"))
    groups = groups.withColumn("baseline", F.when(F.col("terms") > 0, probability(F.lit(0), F.col("total"), F.col("terms"))).otherwise(F.lit(1)))
    groups.write.parquet(f"{folder}/groups")
    groups, others, sizes = (spark.read.schema(groups.schema).parquet(f"{folder}/groups") for _ in range(3))

    placed = kept.join(groups, ["lang", "source"]).withColumn("p", probability(F.col("n"), F.col("total"), F.col("terms")))
    postings = placed.select("lang", F.pmod(F.xxhash64("term"), "slices").cast("int").alias("slice"), "place", "term", "p")
    peers = sizes.select("lang", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "place", "baseline").where("slice < slices")

    def accumulate(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        rows = row_distances(left, right)
        places = pa.array([sorted(right["place"].to_pylist())] * len(rows), pa.list_(pa.int32()))
        return pa.table({"lang": pa.array([key[0].as_py()] * len(rows), pa.string()), "a": rows["place"], "peers": places, "row": rows["row"]})

    rows = postings.groupBy("lang", "slice").cogroup(peers.groupBy("lang", "slice")).applyInArrow(accumulate, "lang string, a int, peers array<int>, row array<long>")
    sums = rows.select("lang", "a", F.explode(F.arrays_zip("peers", "row")).alias("x")).select("lang", "a", F.col("x.peers").alias("b"), F.col("x.row").alias("v"))
    sums = sums.where("a != b").withColumn("both", F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    sums = sums.select("lang", "v", F.explode("both").alias("x")).groupBy("lang", F.col("x.a").alias("place"), F.col("x.b").alias("peer")).agg(F.sum("v").alias("v"))

    one = groups.select("lang", "source", "place", "baseline", "terms")
    other = others.select("lang", F.col("source").alias("item"), F.col("place").alias("peer"), F.col("baseline").alias("other_baseline"))
    pairs = one.join(other, "lang").where("place != peer").join(sums, ["lang", "place", "peer"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item",
        (F.coalesce("v", F.lit(0)) + F.col("terms") * F.abs(F.col("baseline") - F.col("other_baseline"))).alias("value"),
    )
    over = (F.col("p") - probability(F.col("in_lang"), F.col("lang_total"), F.col("terms"))).alias("value")
    strong = placed.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), over).where("value > 0")
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return pairs.withColumn("rank", ranked).union(strong.withColumn("rank", ranked).where(F.col("rank") <= most_terms))


def divergence_of_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the sources of all documents within each language."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
