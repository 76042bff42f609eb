"""Vectorised word hashing and shingling of Arrow text columns.

Words are runs of characters other than ASCII white space (space and the codes
9 to 13); the letters A-Z count as lower case. Separators are single bytes, so
everything works on UTF-8 bytes. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
STEP = 0x9E3779B97F4A7C15
STEP_INVERSE = pow(STEP, -1, 1 << 64)
# Weights of the first words of a shingle; later ones follow from mix().
SHINGLE_FACTORS = (0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_codes() -> np.ndarray:
    """A 64-bit code per byte; upper-case ASCII letters share their lower-case code."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP))
    codes[65:91] = codes[97:123]
    return codes


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, row offsets) for runs of rows of about ``limit`` bytes; a longer row comes alone. Nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    if len(texts) == 0:
        return
    at = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
        yield data[at[row] : at[stop]], at[row : stop + 1] - at[row]
        row = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a word never crosses a row."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    after_gap = np.concatenate(([True], ~inside))
    before_gap = np.concatenate((~inside, [True]))
    starts = np.flatnonzero(inside & (after_gap[:-1] | cut[:-1]))
    ends = np.flatnonzero(inside & (before_gap[1:] | cut[1:])) + 1
    return starts, ends


class WordHasher:
    """Hash all words of a slice at once, by differences of one running polynomial sum."""

    def __init__(self) -> None:
        self.codes = byte_codes()
        self.grow(SLICE_BYTES)

    def grow(self, size: int) -> None:
        powers = np.full(size + 1, STEP, np.uint64)
        inverse = np.full(size + 1, STEP_INVERSE, np.uint64)
        powers[0] = inverse[0] = 1
        self.powers, self.inverse = np.cumprod(powers), np.cumprod(inverse)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes, and where each row's words begin among them (one more entry than rows)."""
        if len(data) > len(self.powers):
            self.grow(2 * len(data))
        starts, ends = word_bounds(data, offsets)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[: len(data)], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * self.inverse[starts])
        return hashes, np.searchsorted(starts, offsets)


def shingle_factors(width: int) -> list[np.uint64]:
    """An odd weight per word of a shingle, so that order counts, for shingles of any width."""
    further = mix(np.arange(1, max(0, width - len(SHINGLE_FACTORS)) + 1, dtype=np.uint64)) | np.uint64(1)
    return [*(np.uint64(x) for x in SHINGLE_FACTORS[:width]), *further]


def shingle_sets(texts: pa.Array, width: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its ``width``-word shingles.

    A row with fewer words has its whole word sequence as its one shingle; a row without words, or null, has none.
    """
    factors = shingle_factors(width)
    for data, offsets in text_slices(texts):
        words, first = hasher(data, offsets)
        n = max(0, len(words) - width + 1)
        grams = np.zeros(n, np.uint64)
        for k, factor in enumerate(factors):
            grams += words[k : k + n] * factor
        grams = mix(grams)
        for lo, hi in zip(first[:-1], first[1:]):
            if hi - lo >= width:
                yield np.unique(grams[lo : hi - width + 1])
            elif hi > lo:
                short = np.array([hi - lo], np.uint64)
                for k in range(hi - lo):
                    short += words[lo + k : lo + k + 1] * factors[k]
                yield mix(short)
            else:
                yield np.empty(0, np.uint64)
