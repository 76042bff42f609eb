"""Pack tokenised documents into training sequences of fixed length.

Only the number of pieces per length matters, so the plan is made on that
histogram, whose size is bounded by the sequence length. Patterns of two or
three lengths that fill a sequence are enumerated, and non-negative least
squares finds how often to repeat each so that together they use up the
histogram. Repeats are rounded; what is left is packed best-fit. Each piece
then looks up its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.byte_pairs import printable_bytes
from orderlens.session import work_dir

CACHED_WORDS = 400_000
BUCKETS = 64
SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
# The published split pattern of this kind of vocabulary, in the character classes of Python.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
RUNS = pa.schema([(c, pa.int64()) for c in ("length", "first", "last", "sequence_id", "offset")])


def is_plain(word: str) -> bool:
    """Whether ``PIECES`` splits the word as the tokenizer does.

    It does so for ASCII words without a special token, and for letters with or
    without a mark at the end. Capital sigma and dotted I have lower-case forms
    that depend on the library.
    """
    if word.isascii():
        return word.isprintable() and "|>" not in word
    return word.rstrip(",.").isalpha() and "\u03a3" not in word and "\u0130" not in word


class WordEncoder:
    """Token ids of plain words, by the fast merge loop of tiktoken.

    That library merges any neighbours whose union has a rank, lowest first. The
    end-of-piece sign becomes a line feed, which joins the last byte before any
    other merge. A line feed alone ends a word.
    """

    def __init__(self, definition: dict) -> None:
        vocabulary, codes = definition["model"]["vocab"], printable_bytes()
        merges = ("".join(m if isinstance(m, list) else m.split(" ")) for m in definition["model"]["merges"])
        tokens = [*(c + "</w>" for c in codes), *merges, *codes]
        as_bytes = [bytes(codes[c] for c in t.removesuffix("</w>")) + b"\n" * t.endswith("</w>") for t in tokens]
        ranks = {t: rank for rank, t in reversed(list(enumerate(as_bytes)))}
        self.word_end = len(tokens)
        ranks |= {b"\n": self.word_end}
        self.ids = np.zeros(len(tokens), "<u4")
        for token, data in zip(tokens, as_bytes):
            if data != b"\n":
                self.ids[ranks[data]] = vocabulary[token]
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^\n]*\n", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, words: list[str]) -> list[bytes]:
        text = unicodedata.normalize("NFC", "".join([w + "\n" for w in words])).lower()
        ranks = self.encoding.encode_to_numpy(PIECES.sub("\\g<0>\n", text))
        ends = ranks == self.word_end
        data, stops = self.ids[ranks[~ends]].tobytes(), (4 * (np.flatnonzero(ends) - np.arange(len(words)))).tolist()
        return [data[lo:hi] for lo, hi in zip([0, *stops], stops)]


def tokenize(docs: DataFrame, vocabulary: str, sequence_length: int, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``sequence_length`` tokens: doc_id, piece, start, length and token_ids (little-endian 32-bit).

    A document is its tokens and then ``end_id``; only longer ones are cut.
    White space separates words in this kind of vocabulary, so words are
    tokenised once and remembered, up to a fixed number.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer, known = Tokenizer.from_str(definition.value), {}
        encode_plain = WordEncoder(json.loads(definition.value))
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def learn(words: set[str]) -> None:
            plain = [w for w in words if is_plain(w)]
            known.update(zip(plain, encode_plain(plain)))
            others = list(words.difference(plain))
            for at in range(0, len(others), 1000):
                part = others[at : at + 1000]
                known.update(zip(part, [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(part, add_special_tokens=False)]))

        end = np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [(t.as_py() or "").replace("\n", " ").split(" ") for t in batch.column(1)]
                words_here = set().union(*texts)
                if len(known) + len(words_here) > CACHED_WORDS:
                    known.clear()
                learn(words_here - known.keys())
                rows = []
                for doc_id, words in zip(batch.column(0).to_pylist(), texts):
                    ids = b"".join(map(known.__getitem__, words)) + end
                    for k, start in enumerate(range(0, len(ids) // 4, sequence_length)):
                        part = ids[4 * start : 4 * (start + sequence_length)]
                        rows.append((doc_id, k, start, len(part) // 4, part))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "token_ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, SCHEMA)


def few_piece_patterns(counts: np.ndarray, partners: int = 24) -> np.ndarray:
    """Triples of lengths (0 for none) that fill a sequence exactly: all pairs, and those with one of the commonest lengths."""
    size = len(counts) - 1
    have = np.flatnonzero(counts)
    have = have[have < size]
    pairs = [(a, size - a, 0) for a in have.tolist() if 2 * a >= size and counts[size - a]]
    common = have[np.argsort(-counts[have], kind="stable")[:partners]].tolist()
    triples = {tuple(sorted((a, b, size - a - b), reverse=True)) for b in common for a in have.tolist() if size - a - b > 0 and counts[size - a - b]}
    return np.array(pairs + sorted(triples), np.int64).reshape(-1, 3)


def repeat_counts(patterns: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares for how often each pattern occurs, by accelerated projected gradient."""
    size, used = len(counts), patterns > 0
    target = counts.astype(float)
    target[0] = 0

    def lengths(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns[used], np.broadcast_to(x[:, None], patterns.shape)[used], size)

    direction = np.ones(len(patterns))
    for _ in range(20):
        image = (lengths(direction)[patterns] * used).sum(axis=1)
        largest = np.linalg.norm(image) or 1.0
        direction = image / largest
    x = before = np.zeros(len(patterns))
    for step in range(steps):
        ahead = x + step / (step + 3) * (x - before)
        gap = lengths(ahead) - target
        before, x = x, np.maximum(0, ahead - (gap[patterns] * used).sum(axis=1) / (1.05 * largest))
    return x


def plan_sequences(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """(repeats, lengths) that use up ``counts``, the number of pieces per length; the last index is the sequence length."""
    left, size, plan = counts.astype(np.int64).copy(), len(counts) - 1, []
    if left[size]:
        plan.append((int(left[size]), (size,)))
        left[size] = 0
    patterns = few_piece_patterns(left)
    if len(patterns):
        wanted = repeat_counts(patterns, left)
        for k in np.argsort(-wanted, kind="stable"):
            lengths = tuple(int(n) for n in patterns[k] if n)
            repeats = min(int(wanted[k] + 0.5), *(int(left[n]) // lengths.count(n) for n in lengths))
            if repeats > 0:
                plan.append((repeats, lengths))
                np.subtract.at(left, list(lengths), repeats)
    while left.any():
        lengths, room, free = [], size, left.copy()
        while room and (fits := np.flatnonzero(free[: room + 1])).size:
            lengths.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= lengths[-1]
        repeats = min(int(left[n]) // lengths.count(n) for n in set(lengths))
        plan.append((repeats, tuple(lengths)))
        np.subtract.at(left, lengths, repeats)
    return plan


def places(plan: list[tuple[int, tuple[int, ...]]], size: int) -> pa.Table:
    """For runs of ranks within a length: the sequence of the first rank, and the offset in it."""
    taken, sequence, rows = np.zeros(size + 1, np.int64), 0, []
    for repeats, lengths in plan:
        offset = 0
        for n in lengths:
            rows.append((n, taken[n], taken[n] + repeats - 1, sequence, offset))
            taken[n] += repeats
            offset += n
        sequence += repeats
    return pa.table([pa.array([int(r[k]) for r in rows], pa.int64()) for k in range(5)], schema=RUNS)


def pack_documents(docs: DataFrame, vocabulary: str, sequence_length: int = 2048, with_tokens: bool = True) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``sequence_length`` tokens.

    A row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset, and its token_ids if asked for. Null and empty texts are one end
    token; repeated rows are packed each; other columns are ignored.
    """
    spark, path = docs.sparkSession, f"{work_dir(docs.sparkSession, 'packing')}/pieces"
    pieces = tokenize(docs, vocabulary, sequence_length).withColumn("ids_crc32", F.crc32("token_ids"))
    # The written table fixes the row numbers, so every later read and retry sees the same ones.
    pieces = pieces.withColumn("row", F.monotonically_increasing_id()).withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(BUCKETS)).cast("int"))
    pieces = pieces if with_tokens else pieces.drop("token_ids")
    pieces.write.parquet(path)
    pieces = spark.read.schema(pieces.schema).parquet(path)

    # At most BUCKETS rows a length: how many pieces each bucket has, and so where its ranks begin.
    found = pieces.groupBy("length", "bucket").agg(F.count("*").alias("n")).toArrow().sort_by([("length", "ascending"), ("bucket", "ascending")])
    length, n = found["length"].to_numpy(), found["n"].to_numpy()
    counts = np.bincount(length, n, sequence_length + 1).astype(np.int64)
    before = np.cumsum(n) - n - (np.cumsum(counts) - counts)[length]
    begins = spark.createDataFrame(pa.table({"length": length, "bucket": found["bucket"], "before": before.astype(np.int64)}))
    runs = spark.createDataFrame(places(plan_sequences(counts), sequence_length))

    turn = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("row"))
    narrow = pieces.drop("token_ids").withColumn("turn", turn)
    ranked = narrow.join(F.broadcast(begins), ["length", "bucket"]).withColumn("rank", F.col("before") + F.col("turn") - 1)
    placed = ranked.join(F.broadcast(runs), "length").where(F.col("rank").between(F.col("first"), F.col("last")))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", (F.col("sequence_id") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"]
    if with_tokens:
        placed = placed.join(pieces.select("row", "token_ids"), "row")
        columns.append("token_ids")
    return placed.select(*columns)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, with a checksum of each piece's tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{folder}/word_bpe_49k.json", with_tokens=False)
