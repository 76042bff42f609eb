"""Byte-level BPE as a streaming transducer, encoding and decoding.

How far beyond a place the text can still change the tokens before it is
bounded by the merge list: a merge is only prevented by an earlier merge to its
right, which in turn by a still earlier one. The encoder computes that bound,
reads so many bytes ahead and emits a token once nothing can change it. Runs of
letters of any length thus need constant memory. Decoding is a state machine
from bytes to characters that holds at most one unfinished character.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The published split pattern of this family of vocabularies.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A space with a word after it always begins a new piece; other spaces may belong to a longer run.
AMBIGUOUS = regex.compile(r" (?:\s|\Z)")
WORD_SPACE = regex.compile(r" (?=\S)")
CACHED_WORDS = 400_000
READ = 4096


def printable_bytes() -> dict[str, int]:
    """The vocabulary files' character per byte: itself if printable, else the next one from code 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Merges:
    """The merge list by token ids, and the look-ahead that settles a token."""

    def __init__(self, definition: dict) -> None:
        model, codes = definition["model"], printable_bytes()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        vocabulary = model["vocab"]
        self.single = [0] * 256
        for c, b in codes.items():
            self.single[b] = vocabulary[c]
        self.ranks = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in definition.get("added_tokens", [])}
        self.bytes_of = {i: bytes(codes[c] for c in token) for token, i in vocabulary.items() if all(c in codes for c in token)}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.lookahead = self._lookahead()

    def _lookahead(self) -> int:
        """Longest chain, in bytes, of merges of falling rank that each take the end of what the next one needs."""
        reach: dict[int, int] = {}
        last_part: dict[int, int] = {}
        most = 1
        for (left, right), (_, whole) in self.ranks.items():
            part, beyond = right, 0
            while part is not None:
                beyond = max(beyond, reach.get(part, 0))
                part = last_part.get(part)
            size = len(self.bytes_of[right]) + beyond
            reach[left] = max(reach.get(left, 0), size)
            last_part.setdefault(whole, right)
            most = max(most, size)
        return most

    def merge(self, piece: bytes) -> list[int]:
        """Merge the neighbours of lowest rank, leftmost first, until none is left to merge."""
        tokens = [self.single[b] for b in piece]
        none = (len(self.ranks), -1)
        found = [self.ranks.get(pair, none) for pair in zip(tokens, tokens[1:])]
        while found:
            best = min(found)
            if best is none:
                break
            at = found.index(best)
            tokens[at : at + 2] = [best[1]]
            del found[at]
            if at:
                found[at - 1] = self.ranks.get((tokens[at - 1], tokens[at]), none)
            if at < len(found):
                found[at] = self.ranks.get((tokens[at], tokens[at + 1]), none)
        return tokens

    def stream(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Tokens of one piece that arrives in chunks, each as soon as no later byte can change it."""
        held = b""
        for chunk in chunks:
            held += chunk
            if len(held) <= 2 * self.lookahead:
                continue
            settled = 0
            for token in self.merge(held):
                end = settled + len(self.bytes_of[token])
                if end > len(held) - self.lookahead:
                    break
                yield token
                settled = end
            held = held[settled:]
        yield from self.merge(held)


class Encoder:
    """Whole texts to token ids. Recent words are remembered, up to a fixed number."""

    def __init__(self, merges: Merges) -> None:
        self.merges, self.words = merges, {}
        self.markers = regex.compile("|".join(f"({regex.escape(s)})" for s in merges.special)) if merges.special else None

    def encode(self, text: str) -> np.ndarray:
        if self.markers is None or not any(s in text for s in self.merges.special):
            return np.frombuffer(self._plain(text), np.int32)
        parts = [p for p in self.markers.split(text) if p]
        ids = [np.int32(self.merges.special[p]).tobytes() if p in self.merges.special else self._plain(p) for p in parts]
        return np.frombuffer(b"".join(ids), np.int32)

    def _plain(self, text: str) -> bytes:
        first, *words = WORD_SPACE.split(text) if AMBIGUOUS.search(text) else text.split(" ")
        known = self.words
        return self._pieces(first) + b"".join([known.get(w) or self._word(w) for w in words])

    def _word(self, word: str) -> bytes:
        if len(self.words) >= CACHED_WORDS:
            self.words.clear()
        ids = self._pieces(" " + word)
        if len(word) < 64:
            self.words[word] = ids
        return ids

    def _pieces(self, text: str) -> bytes:
        tokens: list[int] = []
        for piece in SPLIT.findall(text):
            data = piece.encode()
            tokens.extend(self.merges.stream(data[at : at + READ] for at in range(0, len(data), READ)))
        return np.array(tokens, np.int32).tobytes()


def decode(ids: np.ndarray, bytes_of: dict[int, bytes]) -> str:
    """Text of token ids, read in steps; bytes that form no character become U+FFFD. Unknown ids give nothing."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    text = [state.decode(b"".join([bytes_of.get(i, b"") for i in ids[at : at + READ].tolist()])) for at in range(0, len(ids), READ)]
    return "".join(text) + state.decode(b"", final=True)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, token_ids array<int> and their decoded text for every row of ``docs`` (doc_id, text).

    ``vocabulary`` is the path of a tokenizer definition (JSON) with a
    byte-level BPE model, read here and sent to the executors. Special tokens
    are recognised in the text, none are added. Null texts are empty and have
    no tokens; repeated rows are encoded each; other columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(json.load(file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = Merges(definition.value)
        encoder = Encoder(merges)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                ids = [encoder.encode(t.as_py() or "") for t in batch.column(1)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                arrays = pa.ListArray.from_arrays(ends, np.concatenate(ids))
                texts = pa.array([decode(i, merges.bytes_of) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0), arrays, texts], names=["doc_id", "token_ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, token_ids array<int>, decoded string")


def token_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, decode them again, and give digests of the ids and of the text that comes back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
