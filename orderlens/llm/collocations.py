"""Collocations: phrases of two or three words that occur together far more often than apart.

Corpora repeat themselves: copies, quotes, licence texts. Texts are therefore
cut where their content says so, at certain pairs of neighbouring tokens, and
each part overlaps the next by that pair. Equal passages thus give equal parts
wherever they stand. The distinct parts form a dictionary with their
frequencies. Phrases are counted in the dictionary only, weighted by frequency;
a phrase within an overlap counts for the part that ends with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.texts import SHINGLE_FACTORS, mix
from orderlens.session import work_dir

# Words are parted by spaces and tabs. These characters also end a piece, which no phrase crosses.
BREAKS = b".,;:!?\n\x0b\x0c\r"
BREAK = b"."
NORMAL = bytes(BREAK[0] if c in BREAKS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
OVERLAP = 2
# One in so many neighbouring pairs ends a part.
MEAN_PART = 32
BYTES_AT_ONCE = 4 << 20
# Size of the filter for frequent pairs, in bits. If it fills up, more phrases are counted, with the same results.
FILTER_BITS = 1 << 27


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(SHINGLE_FACTORS[0]) + second * np.uint64(SHINGLE_FACTORS[1]))


def token_ids(tokens: list[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Each token's place among the distinct tokens, these tokens, and their 64-bit hashes."""
    coded = pa.array(tokens, pa.binary()).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary, pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False))


def parse(text: str) -> Iterator[tuple[bool, bytes]]:
    """The parts of a text, each with whether it is the first. Breaks between pieces are tokens of their own."""
    tokens = text.encode().translate(NORMAL).replace(BREAK, b" . ").split(b" ")
    tokens = [t for t in tokens if t]
    if not tokens:
        return
    places, _, hashes = token_ids(tokens)
    hashes = hashes[places]
    ends = np.flatnonzero(pair_hashes(hashes[:-1], hashes[1:]) % np.uint64(MEAN_PART) == 0) + 2
    done = 0
    for end in [*ends.tolist(), len(tokens)]:
        if end > done:
            yield done == 0, b" ".join(tokens[max(0, done - OVERLAP) : end])
            done = end


def parse_dictionary(docs: DataFrame) -> DataFrame:
    """lang, first, part and its frequency, for all texts."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1)
            found = [(lang, *part) for lang, text in zip(langs, texts) for part in parse(text.as_py())]
            for at in range(0, len(found), 50_000):
                lang, first, part = zip(*found[at : at + 50_000])
                yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(first), pa.array(part, pa.binary())], names=["lang", "first", "part"])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(parts, "lang string, first boolean, part binary").groupBy("lang", "first", "part").agg(F.count(F.lit(1)).alias("times"))


class Tokens:
    """The tokens of many dictionary parts of one language, in a row, with what each counts for."""

    def __init__(self, lang: str, rows: list[tuple[bool, bytes, int]]) -> None:
        split = [part.split(b" ") for _, part, _ in rows]
        sizes = np.array([len(s) for s in split])
        self.ids, self.distinct, hashes = token_ids([t for s in split for t in s])
        self.hashes = mix(hashes ^ pd.util.hash_array(np.array([lang], object))[0])
        part = np.repeat(np.arange(len(rows)), sizes)
        place = np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        counts_from = np.array([0 if first else OVERLAP for first, _, _ in rows])
        self.times = np.where(place >= counts_from[part], np.array([n for _, _, n in rows])[part], 0)
        breaks = self.distinct.to_numpy(zero_copy_only=False) == BREAK
        self.word = ~breaks[self.ids]
        self.joined = self.word[:-1] & self.word[1:] & (part[:-1] == part[1:])

    def pairs(self) -> np.ndarray:
        """Hash of each token with the next."""
        hashes = self.hashes[self.ids]
        return pair_hashes(hashes[:-1], hashes[1:])

    def texts(self, ids: np.ndarray) -> pa.Array:
        return self.distinct.take(pa.array(ids))


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Tokens]]:
    """Rows of (lang, first, part, times) by language, some megabytes at once."""

    def blocks() -> Iterator[pa.Table]:
        held, size = [], 0
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                held.append(whole.slice(at, 2000))
                size += held[-1].column(2).nbytes
                if size >= BYTES_AT_ONCE:
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    for block in blocks():
        rows = zip(*(c.to_pylist() for c in block.sort_by("lang").columns))
        for lang, own in groupby(rows, lambda r: r[0]):
            yield lang, Tokens(lang, [r[1:] for r in own])


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each first occurs, and their summed times."""
    distinct, at, place = np.unique(keys, return_index=True, return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, place, times)
    return distinct, at, total


def frequent_pairs(dictionary: DataFrame, least: int) -> np.ndarray:
    """A filter of ``FILTER_BITS`` bits that holds every pair of words with ``least`` occurrences, and few others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in _in_blocks(batches):
            counts = tokens.joined & (tokens.times[1:] > 0)
            pairs, _, times = _summed(tokens.pairs()[counts], tokens.times[1:][counts])
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(times)], names=["pair", "times"])

    counted = dictionary.mapInArrow(count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    bit = F.col("pair").bitwiseAND(FILTER_BITS - 1) + 1
    blocks = counted.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in blocks.toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        at = (row["block"] - 1) * len(bits)
        found[at : at + len(bits)] = bits
    return found


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """lang, phrase, size and times of all words and of phrases of two and three words that occur ``least`` times.

    The row of size 0 holds the number of words of its language.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "collocations")
    parse_dictionary(docs).write.parquet(f"{folder}/dictionary")
    dictionary = spark.read.schema("lang string, first boolean, part binary, times long").parquet(f"{folder}/dictionary")
    frequent = spark.sparkContext.broadcast(frequent_pairs(dictionary, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, tokens in _in_blocks(batches):
            ids, bits, size = tokens.ids, tokens.pairs() & np.uint64(FILTER_BITS - 1), len(tokens.distinct)
            seen = (frequent.value[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1
            two = tokens.joined & seen
            three = two[:-1] & two[1:]
            words, _, n1 = _summed(ids[tokens.word], tokens.times[tokens.word])
            at2, at3 = np.flatnonzero(two & (tokens.times[1:] > 0)), np.flatnonzero(three & (tokens.times[2:] > 0))
            pairs, first2, n2 = _summed(ids[at2] * size + ids[at2 + 1], tokens.times[at2 + 1])
            # A pair's place among the distinct pairs, so that keys of three words stay exact and within 64 bits.
            _, head = np.unique(ids[at3] * size + ids[at3 + 1], return_inverse=True)
            _, first3, n3 = _summed(head * size + ids[at3 + 2], tokens.times[at3 + 2])
            at2, at3 = at2[first2], at3[first3]
            phrases = [
                pa.array([b""]), tokens.texts(words),
                pc.binary_join_element_wise(tokens.texts(ids[at2]), tokens.texts(ids[at2 + 1]), b" "),
                pc.binary_join_element_wise(tokens.texts(ids[at3]), tokens.texts(ids[at3 + 1]), tokens.texts(ids[at3 + 2]), b" "),
            ]
            sizes = np.repeat(np.arange(4, dtype=np.int32), [len(p) for p in phrases])
            times = np.concatenate([[n1.sum()], n1, n2, n3])
            columns = [pa.array([lang] * len(times)), pa.concat_arrays(phrases).cast(pa.string()), pa.array(sizes), pa.array(times)]
            counts = times > 0
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(counts)) for c in columns], names=["lang", "phrase", "size", "times"])

    counted = dictionary.mapInArrow(count, "lang string, phrase string, size int, times long").groupBy("lang", "phrase", "size")
    counted = counted.agg(F.sum("times").alias("times")).where((F.col("times") >= least) | (F.col("size") == 0))
    counted.write.parquet(f"{folder}/phrases")
    return spark.read.schema("lang string, phrase string, size int, times long").parquet(f"{folder}/phrases")


def first_per_group(df: DataFrame, key: str, order: list[Column], spread_by: str, most: int) -> DataFrame:
    """The first ``most`` rows of each key with their ``rank``. Rows are thinned out in parts, so no task sees a whole key."""
    for parts in (1024, 16):
        window = Window.partitionBy(key, F.pmod(F.xxhash64(spread_by), F.lit(parts))).orderBy(*order)
        df = df.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= most)
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= most)


def collocations(docs: DataFrame, least: int = 10, most: int = 2000, kept_percent: int = 50) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: each language's strongest phrases of two or three words.

    A phrase of ``docs`` (text, lang) that occurs a >= ``least`` times is cut in
    two; its parts occur l and r times. The score, a * a / (l * r) in millionths,
    is that of its weakest cut. n is the language's number of words. A phrase is
    left out if a longer one that holds it occurs at least ``kept_percent`` % as
    often. A null lang is ``und``; null and empty texts hold nothing; repeated
    rows count each; other columns are ignored.
    """
    counted = count_phrases(docs, least)
    phrases = counted.where("size >= 2").withColumn("w", F.split("phrase", " "))
    halves = F.when(F.col("size") == 2, F.array(F.struct(F.lit(1).alias("k"), F.col("w")[0].alias("head"), F.col("w")[1].alias("rest")))).otherwise(
        F.array(
            F.struct(F.lit(1).alias("k"), F.col("w")[0].alias("head"), F.concat_ws(" ", F.col("w")[1], F.col("w")[2]).alias("rest")),
            F.struct(F.lit(2).alias("k"), F.concat_ws(" ", F.col("w")[0], F.col("w")[1]).alias("head"), F.col("w")[2].alias("rest")),
        )
    )
    cuts = phrases.select("lang", "phrase", "size", F.col("times").alias("a"), F.explode(halves).alias("cut")).select("lang", "phrase", "size", "a", "cut.*")
    parts = counted.where("size in (1, 2)")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("times").alias("l")), ["lang", "head"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    score = F.call_function("div", a * a * F.lit(1_000_000), l * r)
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    held = phrases.where("size = 3").select(
        "lang", F.explode(F.array(F.concat_ws(" ", F.col("w")[0], F.col("w")[1]), F.concat_ws(" ", F.col("w")[1], F.col("w")[2]))).alias("phrase"), "times"
    ).groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    kept = weakest.join(held, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < kept_percent * F.col("a")))
    ranked = first_per_group(
        kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), "lang", [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], "phrase", most
    )
    words = counted.where("size = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of all documents, per language."""
    found = collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("rank", F.col("rank").cast("long"))
