"""Language identification by cross-parsing: how few phrases of known text spell a document.

Each language has a reference text and a suffix automaton of it, which knows
every substring. A document is cut greedily into the longest phrases found in
the reference; the language whose reference needs the fewest phrases, each
weighed by the bits that name its place there, is the document's.

Letters are spelled by their UTF-8 bytes, so every script keeps all its letters
while the automata need few symbols. All automata are one table of transitions.
A document is walked in lanes of a fixed number of symbols side by side, so long
texts cost no more per letter.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANE = 512
GAP, NO_BYTE = 0, 255
CUT = 1 << 30
UNDETERMINED = "und"


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of ``codes``; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in codes:
        state, new = last, len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        while state >= 0 and c not in moves[state]:
            moves[state][c] = new
            state = link[state]
        if state >= 0:
            target = moves[state][c]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                split = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and moves[state].get(c) == target:
                    moves[state][c] = split
                    state = link[state]
                link[target] = link[new] = split
        last = new
    return moves


def phrase_table(codes: list[int], symbols: int = 256) -> np.ndarray:
    """Next state by state and symbol; CUT is added where a phrase ends before the symbol and a new one begins.

    The last symbol stands for the end of a text and changes nothing.
    """
    moves = suffix_automaton(codes)
    start = np.zeros(symbols, np.int64)
    for c, target in moves[0].items():
        start[c] = target
    table = np.tile(start + CUT, (len(moves), 1))
    for state, by_symbol in enumerate(moves):
        for c, target in by_symbol.items():
            table[state, c] = target
    table[:, -1] = np.arange(len(moves))
    return table.astype(np.int32)


@dataclass
class LanguageModel:
    languages: list[str]
    symbol_of: np.ndarray
    starts: np.ndarray
    bits: np.ndarray
    table: np.ndarray

    def spell(self, text: str) -> tuple[np.ndarray, int]:
        """Symbols of a text, runs of non-letters being one gap, and how many of them spell letters."""
        codes = self.symbol_of[code_points(text)].view(np.uint8)
        codes = codes[codes != self.table.shape[1] - 1]
        keep = codes != GAP
        n = int(np.count_nonzero(keep))
        keep[1:] |= codes[:-1] != GAP
        return codes[keep], n

    def phrases(self, spelled: list[np.ndarray]) -> np.ndarray:
        """Number of phrases per text and language; each lane begins a new phrase."""
        lanes = np.array([-(-len(s) // LANE) for s in spelled], np.int64)
        symbols = self.table.shape[1]
        grid = np.full((int(lanes.sum()), LANE), symbols - 1, np.uint8)
        flat, at = grid.ravel(), (np.cumsum(lanes) - lanes) * LANE
        for s, begin in zip(spelled, at):
            flat[begin : begin + len(s)] = s
        columns = np.ascontiguousarray(grid.T).astype(np.int32)
        flat_table, ends = self.table.ravel(), np.concatenate(([0], np.cumsum(lanes)))
        found = np.empty((len(spelled), len(self.languages)))
        for k, start in enumerate(self.starts):
            state = np.full(columns.shape[1], start, np.int32)
            cuts = np.ones(columns.shape[1], np.int32)
            for column in columns:
                state = flat_table[state * symbols + column]
                cuts += state >> 30
                state &= CUT - 1
            total = np.concatenate(([0], np.cumsum(cuts)))
            found[:, k] = total[ends[1:]] - total[ends[:-1]]
        return found


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def symbol_table(samples: list[str]) -> tuple[np.ndarray, int]:
    """Four symbols per code point, as one number, and the number of symbols.

    They stand for the UTF-8 bytes of a letter (case ignored), filled up with the
    last symbol. Bytes that no sample holds can be in no phrase, so they share
    the last but one.
    """
    spelled = np.full((sys.maxunicode + 1, 4), NO_BYTE, np.uint8)
    spelled[:, 0] = GAP
    for p in range(sys.maxunicode + 1):
        if chr(p).isalpha():
            letter = chr(p).lower()[0].encode()
            spelled[p, : len(letter)] = list(letter)
    seen = np.zeros(256, bool)
    for text in samples:
        seen[spelled[code_points(text)]] = True
    seen[[GAP, NO_BYTE]] = False
    symbols = int(np.count_nonzero(seen)) + 3
    symbol_of = np.where(seen, np.cumsum(seen), symbols - 2).astype(np.uint8)
    symbol_of[[GAP, NO_BYTE]] = GAP, symbols - 1
    return symbol_of[spelled].view(np.uint32).ravel(), symbols


def stretch(codes: np.ndarray, size: int, turn: int) -> np.ndarray:
    """``size`` codes in a row, or all if there are fewer; ``turn`` decides where they begin."""
    begin = turn % max(1, len(codes) - size + 1)
    return codes[begin : begin + size]


def learn_languages(docs: DataFrame, per_language: int = 60, characters: int = 25_000) -> LanguageModel:
    """Reference texts of at most ``characters`` symbols from at most ``per_language`` documents a language.

    ``docs`` holds text and lang; rows without either are left out. Documents
    are chosen by a hash of their text, one of each set of equal texts. A long one
    gives a stretch that begins where the hash says, so that shared headers don't
    fill the reference.
    """
    texts = docs.where("lang is not null and length(text) > 0").select("lang", "text").withColumn("turn", F.xxhash64("text"))
    by_turn = Window.partitionBy("lang").orderBy("turn")
    chosen = texts.select("lang", "turn").distinct().withColumn("rank", F.row_number().over(by_turn)).where(F.col("rank") <= per_language)
    rows = texts.join(F.broadcast(chosen), ["lang", "turn"]).groupBy("lang", "rank").agg(F.min("text").alias("text"), F.min("turn").alias("turn")).orderBy("lang", "rank").collect()
    by_language: dict[str, list[tuple[str, int]]] = {}
    for row in rows:
        by_language.setdefault(row["lang"], []).append((row["text"], row["turn"]))
    symbol_of, symbols = symbol_table([row["text"] for row in rows])
    model = LanguageModel(sorted(by_language), symbol_of, np.zeros(0, np.int32), np.zeros(0), np.zeros((0, symbols), np.int32))
    starts, bits, tables, size = [], [], [], 0
    for language in model.languages:
        share = -(-characters // len(by_language[language]))
        spelled = np.concatenate([stretch(model.spell(text)[0], share, turn) for text, turn in by_language[language]])
        table = phrase_table(spelled.tolist(), symbols)
        starts.append(size)
        tables.append(table + size)
        bits.append(np.log2(len(spelled) + 2))
        size += len(table)
    if tables:
        model.starts, model.bits, model.table = np.array(starts, np.int32), np.array(bits), np.concatenate(tables).astype(np.int32)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, a score (0 to 1), letter_bytes (UTF-8 bytes of letters) and bits_per_byte for each whole text.

    lang_pred is a learned language, or ``und`` with score 0 if the text is null
    or has no letter, or if no language was learned. The score is the winner's
    share when each language counts by the inverse eighth power of its bits.
    Ties go to the language that sorts first. All other columns stay, but for
    earlier ones of these names, which are replaced.
    """
    added = ["lang_pred", "score", "letter_bytes", "bits_per_byte"]
    kept = docs.drop(*added)
    types = (T.StringType(), T.DoubleType(), T.LongType(), T.DoubleType())
    schema = T.StructType([*kept.schema, *[T.StructField(n, t) for n, t in zip(added, types)]])
    at, shared = kept.columns.index("text"), docs.sparkSession.sparkContext.broadcast(vars(model))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(**shared.value)
        for batch in batches:
            names, scores, sizes, costs = [], [], [], []
            for spelled, n in _spelled_groups(known, batch.column(at)):
                sizes += n
                bits = known.phrases(spelled) * known.bits if known.languages else np.zeros((len(n), 0))
                for row, letters in zip(bits, n):
                    if letters and known.languages:
                        best = int(np.argmin(row))
                        names.append(known.languages[best])
                        scores.append(float(1 / np.sum((row[best] / row) ** 8)))
                        costs.append(float(row[best] / letters))
                    else:
                        names.append(UNDETERMINED)
                        scores.append(0.0)
                        costs.append(None)
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(sizes, pa.int64()), pa.array(costs, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *added])

    return kept.mapInArrow(identify, schema)


def _spelled_groups(model: LanguageModel, texts: pa.Array, limit: int = 2_000_000) -> Iterator[tuple[list[np.ndarray], list[int]]]:
    """Spelled texts and the byte counts of their letters, in groups of about ``limit`` symbols."""
    spelled, letters, size = [], [], 0
    for text in texts:
        codes, n = model.spell(text.as_py() or "")
        spelled.append(codes)
        letters.append(n)
        size += len(codes)
        if size >= limit:
            yield spelled, letters
            spelled, letters, size = [], [], 0
    if spelled:
        yield spelled, letters


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all documents; a quarter of them, chosen by a checksum of the id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out).select("text", "lang"))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
