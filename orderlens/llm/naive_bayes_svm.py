"""Text quality by a linear classifier on n-gram indicators scaled by naive Bayes log-count ratios.

Indicators are distinct 4-byte n-grams of the text, plus runs over whether a
word equals the one before it, which show repetition in any language. Each
indicator is scaled by the log of how much more often one class has it. A
linear hinge-loss model is then fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.texts import WordHasher, text_slices

BITS = 18
RUN = 6
SIZE = (1 << BITS) + (1 << RUN)


def indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per row the sorted numbers of the n-grams that its whole text has; none for null and empty texts."""
    hasher, seen = WordHasher(), np.zeros(SIZE, bool)
    for data, offsets in text_slices(texts):
        wide = data.astype(np.uint32)
        grams = np.zeros(max(0, len(data) - 3), np.uint32)
        for k in range(4):
            grams |= wide[k : k + len(grams)] << np.uint32(8 * k)
        grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
        words, first = hasher(data, offsets)
        same = np.concatenate(([False], words[1:] == words[:-1])).astype(np.int64) if len(words) else np.empty(0, np.int64)
        runs = np.zeros(max(0, len(words) - RUN + 1), np.int64)
        for k in range(RUN):
            runs |= same[k : k + len(runs)] << k
        for row in range(len(offsets) - 1):
            seen[grams[offsets[row] : max(offsets[row], offsets[row + 1] - 3)]] = True
            seen[(1 << BITS) + runs[first[row] + 1 : max(first[row] + 1, first[row + 1] - RUN + 1)]] = True
            found = np.flatnonzero(seen)
            seen[found] = False
            yield found.astype(np.int32)


@dataclass
class QualityModel:
    """Weights of the indicators, and the slope and shift that turn a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum()) / np.sqrt(len(found) or 1) + self.bias

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 20) -> QualityModel:
    """Scale indicators by log-count ratios; minimise the squared norm plus hinge losses in the dual, row by row.

    Both classes weigh the same in sum. Rows have unit length before scaling.
    """
    counts = np.ones((2, SIZE))
    for found, y in zip(rows, labels):
        counts[y, found] += 1
    ratio = np.log(counts[1] / (2 + (labels == 1).sum())) - np.log(counts[0] / (2 + (labels == 0).sum()))
    signs, share = np.where(labels == 1, 1.0, -1.0), np.bincount(labels, minlength=2)
    limits = cost * len(labels) / (2 * share[labels])
    values = [ratio[found] / np.sqrt(len(found) or 1) for found in rows]
    squares = np.array([v @ v for v in values]) + 1.0
    weights, bias, alpha = np.zeros(SIZE), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            moved = min(max(alpha[i] - gradient / squares[i], 0.0), limits[i]) - alpha[i]
            if moved:
                alpha[i] += moved
                weights[rows[i]] += moved * signs[i] * values[i]
                bias += moved * signs[i]
    return QualityModel((weights * ratio).astype(np.float32), bias)


def fit_model(rows: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fit on four of five rows, set slope and shift by the fifth. Without both classes, the score is the share of label 1."""
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return QualityModel(np.zeros(SIZE, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    aside = np.arange(len(rows)) % 5 == 4
    if min(len(set(labels[aside].tolist())), len(set(labels[~aside].tolist()))) < 2:
        return fit_hinge(rows, labels)
    model = fit_hinge([r for r, a in zip(rows, aside) if not a], labels[~aside])
    margins, target = np.array([model.margin(r) for r, a in zip(rows, aside) if a]), labels[aside]
    slope, shift = 1.0, 0.0
    for _ in range(300):
        gap = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30))) - target
        slope, shift = slope - 0.5 * (gap @ margins) / len(gap) - 0.001 * (slope - 1), shift - 0.5 * gap.mean()
    model.slope, model.shift = max(slope, 0.05), shift
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, max_examples: int = 8000) -> QualityModel:
    """Fit on at most ``max_examples`` labelled documents (doc_id, quality 0 or 1), chosen by a hash of their id.

    Nothing but the text is an input. Labels without a document, or other than 0 and 1, are left out.
    """
    chosen = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([f.tobytes() for f in indicators(batch.column(2))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], names=["doc_id", "quality", "found"])

    table = texts.mapInArrow(describe, "doc_id long, quality int, found binary").toArrow().sort_by("doc_id")
    rows = [np.frombuffer(b.as_buffer(), np.int32) for chunk in table["found"].chunks for b in chunk]
    order = np.random.default_rng(1).permutation(len(rows))
    return fit_model([rows[i] for i in order], table["quality"].to_numpy().astype(int)[order])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a score (0 to 1) for each whole text and predicted, 1 if the score is 0.5 or more.

    Null and empty texts get the score of a text without indicators. All other
    columns stay, but for earlier ones named score or predicted, which are replaced.
    """
    kept = docs.drop("score", "predicted")
    schema = T.StructType([*kept.schema, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    at = kept.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.probability(np.array([model.margin(found) for found in indicators(batch.column(at))], float))
            columns = [*batch.columns, pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "score", "predicted"])

    return kept.mapInArrow(score, schema)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; a third of them, chosen by a checksum of the id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
