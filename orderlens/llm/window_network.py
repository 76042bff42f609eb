"""Score texts by masked pseudo-likelihood: how well each word is predicted from its neighbours on both sides.

A small network reads the two words before and the two after a hidden word and
predicts that word. The sum of the log-probabilities of all words scores a text.
Every neighbour has vectors, in a table that grows with the cube root of the
vocabulary, so that a task's copy stays smaller than its share of the corpus;
rare words share rows by their hash.
Among the predicted words, frequent ones are tokens of their own. For any other word the network predicts
its ending, and the word's share of all words with that ending does the rest, so
every word of the corpus has its own probability. The table of these words grows
with the corpus; it stays in Spark and is joined to the words of the texts.

Word counts and the network both cover the whole corpus. Every task trains a
copy of the network on all its documents, starting from weights fitted to a
bounded number of them, and Spark averages the copies, each vector by how often
a task has seen its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.texts import WordHasher, text_slices, word_bounds
from orderlens.session import work_dir

FREQUENT, ENDINGS, WIDTH = 96, 32, 16
TOKENS = FREQUENT + ENDINGS
OFFSETS = (-2, -1, 1, 2)
# Weights are stored in rows of this many values: one row holds a neighbour's vectors for all offsets.
ROW = len(OFFSETS) * WIDTH
OTHER_WEIGHTS = WIDTH + WIDTH * TOKENS + TOKENS
ALL_TOKENS = np.ones(TOKENS, np.float32)
STEP_WORDS = 4096
# A neighbour's vectors take part in few of a step's words, so they move faster than the weights all words share.
VECTOR_RATE = 30
BLOCK_WORDS = 2_000_000
BLOCK = "doc_ids array<long>, n_tokens array<long>, sums array<double>, n_rare array<long>, places binary, words array<long>"


def word_keys(texts: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """A key for each word of all rows, and the number of words per row. The ending is in the lowest bits of a key."""
    keys, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for data, offsets in text_slices(texts):
        hashes, first = hasher(data, offsets)
        starts, ends = word_bounds(data, offsets)
        last, before = data[ends - 1].astype(np.int64) | 32, data[np.maximum(ends - 2, starts)].astype(np.int64) | 32
        keys.append(hashes - hashes % np.uint64(ENDINGS) + ((last * 31 + before * 7) % ENDINGS).astype(np.uint64))
        sizes.append(np.diff(first))
    return np.concatenate(keys), np.concatenate(sizes)


def word_tokens(keys: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The token of each word; ``frequent`` holds the sorted keys of the words with a token of their own."""
    tokens = FREQUENT + (keys % np.uint64(ENDINGS)).astype(np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
        tokens = np.where(frequent[at] == keys, at, tokens)
    return tokens


@dataclass
class WindowNetwork:
    """The vectors of a word's neighbours are summed, squashed and mapped to a probability for each token.

    ``vectors`` has a row per frequent word, then the rows that rare words
    share, then one for the edge of a text.
    """

    vectors: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def from_values(cls, values: np.ndarray) -> WindowNetwork:
        values = values.astype(np.float32)
        rows = len(values) + -OTHER_WEIGHTS // ROW
        hidden, out, bias, _ = np.split(values[rows:].ravel(), np.cumsum([WIDTH, WIDTH * TOKENS, TOKENS]))
        return cls(values[:rows].reshape(rows, len(OFFSETS), WIDTH), hidden, out.reshape(WIDTH, TOKENS), bias)

    @classmethod
    def fresh(cls, shared_rows: int) -> WindowNetwork:
        rows = FREQUENT + shared_rows + 1 - -OTHER_WEIGHTS // ROW
        return cls.from_values(np.random.default_rng(0).normal(0, 0.1, (rows, ROW)))

    def values(self) -> np.ndarray:
        """All weights, in rows of ROW values."""
        others = np.concatenate([self.hidden, self.out.ravel(), self.bias, np.zeros(-OTHER_WEIGHTS % ROW, np.float32)])
        return np.concatenate([self.vectors.reshape(-1, ROW), others.reshape(-1, ROW)])

    def windows(self, keys: np.ndarray, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each word of all rows, the vectors of its four neighbours."""
        edge = len(self.vectors) - 1
        at = np.arange(len(tokens)) + 2 * np.repeat(np.arange(1, len(sizes) + 1), sizes)
        flat = np.full(len(tokens) + 2 * len(sizes) + 2, edge, np.int32)
        shared = FREQUENT + (keys // np.uint64(ENDINGS) % np.uint64(edge - FREQUENT)).astype(np.int32)
        flat[at] = np.where(tokens < FREQUENT, tokens, shared)
        return np.stack([flat[at + k] for k in OFFSETS])

    def forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden units, and a weight for each token that is its probability times the row's sum."""
        units = np.tanh(sum(self.vectors[near, k] for k, near in enumerate(around)) + self.hidden)
        weights = units @ self.out
        weights += self.bias
        return units, np.exp(weights, out=weights)

    def train(self, tokens: np.ndarray, around: np.ndarray, rate: float) -> None:
        """One step down the mean negative log-probability of each run of words."""
        for at in range(0, len(tokens), STEP_WORDS):
            target, windows = tokens[at : at + STEP_WORDS], around[:, at : at + STEP_WORDS]
            units, error = self.forward(windows)
            sums = error @ ALL_TOKENS
            error[np.arange(len(target)), target] -= sums
            # Each row of the error is still too large by its sum.
            scale = np.float32(rate / STEP_WORDS) / sums
            back = (error @ self.out.T) * (1 - units * units) * scale[:, None]
            self.out -= (units * scale[:, None]).T @ error
            self.bias -= scale @ error
            # Keeps exp() within float32; trained weights stay well inside.
            np.clip(self.out, -4, 4, out=self.out)
            np.clip(self.bias, -16, 16, out=self.bias)
            self.hidden -= back.sum(axis=0)
            back *= VECTOR_RATE
            for k, near in enumerate(windows):
                places = (near * ROW + k * WIDTH)[:, None] + np.arange(WIDTH, dtype=near.dtype)
                np.subtract.at(self.vectors.reshape(-1), places.ravel(), back.ravel())

    def log_probabilities(self, tokens: np.ndarray, around: np.ndarray) -> np.ndarray:
        found = np.empty(len(tokens))
        for at in range(0, len(tokens), STEP_WORDS):
            target = tokens[at : at + STEP_WORDS]
            weights = self.forward(around[:, at : at + STEP_WORDS])[1]
            found[at : at + len(target)] = np.log(weights[np.arange(len(target)), target] / (weights @ ALL_TOKENS))
        return found


@dataclass
class Vocabulary:
    """Every word of a corpus.

    ``frequent`` holds the sorted keys of the words with a token of their own,
    ``counts`` (word, n) all words. A word that occurs n times has the share
    (2n + 1) / exp(spread) of its ending; 1 / exp(spread) is left for unseen words.
    """

    frequent: np.ndarray
    spread: np.ndarray
    counts: DataFrame


def count_words(docs: DataFrame) -> Vocabulary:
    """The vocabulary of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(), [], 0

        def counted() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
            return pa.RecordBatch.from_arrays([words.view(np.int64), n], names=["word", "n"])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                held.append(word_keys(batch.column(0).slice(at, 500), hasher)[0])
                size += len(held[-1])
                if size > 8_000_000:
                    yield counted()
                    held, size = [], 0
        yield counted()

    spark, path = docs.sparkSession, f"{work_dir(docs.sparkSession, 'likelihoods')}/counts"
    docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = spark.read.schema("word long, n long").parquet(path)
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()["word"].to_numpy()
    rare = counts.where(~F.col("word").isin(top.tolist())) if len(top) else counts
    spread = np.zeros(ENDINGS)
    for ending, weight in rare.groupBy(F.col("word").bitwiseAND(ENDINGS - 1)).agg(F.sum(2 * F.col("n") + 1)).collect():
        spread[ending] = np.log(weight + 1)
    return Vocabulary(np.sort(top.view(np.uint64)), spread, counts)


def train_network(docs: DataFrame, first_documents: int = 400, rate: float = 4.0) -> tuple[WindowNetwork, Vocabulary]:
    """The network and the vocabulary of ``docs`` (text).

    The starting weights come from ``first_documents`` texts, chosen by a hash;
    then every task goes over all its texts once.
    """
    docs = docs.select("text").where("length(text) > 0")
    vocabulary = count_words(docs)
    frequent = vocabulary.frequent
    chosen = docs.orderBy(F.xxhash64("text"), "text").limit(first_documents).toArrow()["text"]
    start = WindowNetwork.fresh(int(64 * np.cbrt(vocabulary.counts.count())) + 1)
    keys, sizes = word_keys(chosen, WordHasher())
    tokens = word_tokens(keys, frequent)
    for _ in range(8):
        start.train(tokens, start.windows(keys, tokens, sizes), rate)
    values = start.values()

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, hasher, seen = WindowNetwork.from_values(values), WordHasher(), np.zeros(len(values), np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                keys, sizes = word_keys(whole.column(0).slice(at, 500), hasher)
                tokens = word_tokens(keys, frequent)
                around = own.windows(keys, tokens, sizes)
                own.train(tokens, around, rate)
                seen[: len(own.vectors)] += np.bincount(around.ravel(), minlength=len(own.vectors))
                seen[len(own.vectors) :] += len(tokens)
        rows = np.flatnonzero(seen)
        sums = own.values()[rows].astype(float) * seen[rows, None]
        yield pa.RecordBatch.from_arrays([rows, seen[rows], *np.ascontiguousarray(sums.T)], names=["at", "n", *columns])

    columns = [f"v{k}" for k in range(ROW)]
    copies = docs.mapInArrow(train, "at long, n long, " + ", ".join(f"{c} double" for c in columns))
    means = copies.groupBy("at").agg(*[(F.sum(c) / F.sum("n")).cast("float").alias(c) for c in columns]).toArrow()
    values[means["at"].to_numpy()] = np.stack([means[c].to_numpy() for c in columns], axis=1)
    return WindowNetwork.from_values(values), vocabulary


def score_texts(docs: DataFrame, network: WindowNetwork, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, n_tokens, log_likelihood, mean_log_likelihood) for every row of ``docs`` (doc_id, text).

    Null texts and those without words have 0 tokens, a sum of 0 and no mean.
    Repeated rows are scored each; other columns are ignored.

    Texts are scored in blocks. Each block asks for the counts of its different
    words once, and keeps the places where they stand in its texts.
    """
    spark, weights, frequent, spread = docs.sparkSession, network.values(), vocabulary.frequent, vocabulary.spread

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, hasher, held, size = WindowNetwork.from_values(weights), WordHasher(), [], 0

        def block() -> pa.RecordBatch:
            ids, *columns, keys = zip(*held)
            words, places = np.unique(np.concatenate(keys), return_inverse=True)
            lists = [pa.concat_arrays(ids), *[pa.array(np.concatenate(c)) for c in columns], pa.array(words.view(np.int64))]
            lists = [pa.ListArray.from_arrays([0, len(values)], values) for values in lists]
            lists.insert(4, pa.array([places.astype("<u4").tobytes()], pa.binary()))
            return pa.RecordBatch.from_arrays(lists, names=["doc_ids", "n_tokens", "sums", "n_rare", "places", "words"])

        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                keys, n = word_keys(batch.column(1), hasher)
                tokens = word_tokens(keys, frequent)
                rare = tokens >= FREQUENT
                logs = known.log_probabilities(tokens, known.windows(keys, tokens, n))
                logs[rare] -= spread[tokens[rare] - FREQUENT]
                held.append((batch.column(0), n, row_sums(logs, n), row_sums(rare, n), keys[rare]))
                size += len(keys)
                if size >= BLOCK_WORDS:
                    yield block()
                    held, size = [], 0
        if held:
            yield block()

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, n, sums, n_rare, places, at, counts in zip(*batch.columns):
                n, places = n.values.to_numpy(), np.frombuffer(places.as_buffer(), "<u4")
                shares = np.zeros(int(places.max(initial=0)) + 1)
                if at.is_valid:
                    shares[at.values.to_numpy()] = np.log(2 * counts.values.to_numpy() + 1)
                sums = sums.values.to_numpy() + row_sums(shares[places], n_rare.values.to_numpy())
                means = pa.array(sums / np.maximum(n, 1), mask=n == 0)
                yield pa.RecordBatch.from_arrays([ids.values, n, sums, means], names=["doc_id", "n_tokens", "log_likelihood", "mean_log_likelihood"])

    path = f"{work_dir(spark, 'likelihoods')}/blocks"
    blocks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, BLOCK)
    # Blocks are large rows, and readers hold a whole row group.
    blocks.withColumn("block", F.monotonically_increasing_id()).write.option("parquet.block.size", 1 << 24).parquet(path)
    blocks = spark.read.schema(f"{BLOCK}, block long").parquet(path)
    asked = blocks.select("block", F.posexplode("words").alias("at", "word")).join(vocabulary.counts, "word")
    counts = asked.groupBy("block").agg(F.collect_list(F.struct("at", "n")).alias("known"))
    return blocks.drop("words").join(counts, "block", "left").select(
        "doc_ids", "n_tokens", "sums", "n_rare", "places", F.col("known.at").alias("at"), F.col("known.n").alias("counts")
    ).mapInArrow(complete, "doc_id long, n_tokens long, log_likelihood double, mean_log_likelihood double")


def row_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of runs of ``values`` that have these sizes."""
    total, ends = np.concatenate(([0], np.cumsum(values))), np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on all documents, then score them all."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs, *train_network(docs))
