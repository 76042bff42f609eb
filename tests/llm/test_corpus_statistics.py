"""Collocations and source divergence against brute-force versions. All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import collocations, divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, term string, place int, phrase string, part binary"


def made_up_rows() -> list[tuple[str | None, str | None, str | None]]:
    """(text, lang, source): random words with set phrases, copies, a shared passage and odd texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("aeinrstÄé", k=rng.randint(1, 3))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=90))
    rows = []
    for k in range(150):
        text = "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n"]) for w in rng.choices(words, k=rng.randint(1, 60)))
        text += rng.choice(["", "New York City", "new york", "NEW YORK.", "San\x1fx Marino", passage])
        rows.append((text, rng.choice(["en", "en", "fr", None]), rng.choice(["a", "a", "b", "ü", None])))
    odd = [None, "", " \t\n", "...;;!", "one", "One Two", "again " * 4000, "x" * 20_000, "漢字 漢字 🙂", "no\x00pe \x1c \x1c"]
    return rows + rows[:20] + [(t, "en", "a") for t in odd] + [(None, "xx", "alone"), ("too rare", "yy", "b"), ("too rare", "yy", "c")]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    data = [(i, *row, "clash", 1, "clash", b"clash") for i, row in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA).repartition(5).cache()


def all_collocations(rows, least, most):
    times, words = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for size in (1, 2, 3):
                times[lang].update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    found = []
    for lang, f in times.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        ranked = []
        for p, a in candidates.items():
            if p not in held:
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most]):
            found.append((lang, rank + 1, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("least, most", [(10, 2000), (3, 25)])
def test_collocations_equal_a_plain_count(docs, rows, least, most):
    expected = all_collocations(rows, least, most)
    assert any(r[2] == "new york" for r in expected)
    assert sorted(map(tuple, collocations.collocations(docs, least, most).collect())) == expected


def test_parts_overlap_and_equal_passages_give_equal_parts():
    rng = random.Random(8)
    words = ["".join(rng.choices("aeinrst", k=4)) for _ in range(500)]
    passage = " ".join(rng.choices(words, k=600))
    one, two = (list(collocations.parse(" ".join(rng.choices(words, k=50)) + " " + passage)) for _ in range(2))
    for parts in (one, two):
        tokens = [p.split(b" ") for _, p in parts]
        assert [first for first, _ in parts] == [True] + [False] * (len(parts) - 1)
        assert all(a[-collocations.OVERLAP :] == b[: collocations.OVERLAP] for a, b in zip(tokens, tokens[1:]))
        assert sum(map(len, tokens)) - collocations.OVERLAP * (len(parts) - 1) == 650
    assert len({p for _, p in one} & {p for _, p in two}) > 10
    assert list(collocations.parse(" \t ")) == []


def all_divergences(rows, least, most):
    times, holding = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        times[lang or "", source or ""].update(terms)
        holding[lang or ""].update(set(terms))
    found = []
    for lang in {key[0] for key in times}:
        kept = [t for t, n in holding[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {source: counts for (key, source), counts in times.items() if key == lang}
        share, whole = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s, p in share.items():
            pairs = sorted((-sum(abs(p[t] - share[o][t]) for t in kept), o.encode()) for o in own if o != s)
            terms = sorted((whole[t] - p[t], t.encode()) for t in kept if own[s][t] and p[t] > whole[t])[:most]
            for part, ranked in (("pair", pairs), ("term", terms)):
                found += [(lang, s, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(ranked)]
    return sorted(found)


@pytest.mark.parametrize("least, most, postings", [(30, 50, 200_000), (2, 7, 20)])
def test_divergence_equals_a_dense_comparison(docs, rows, least, most, postings, monkeypatch):
    monkeypatch.setattr(divergence, "SLICE_POSTINGS", postings)
    assert sorted(map(tuple, divergence.source_divergence(docs, least, most).collect())) == all_divergences(rows, least, most)


def test_row_distances_of_random_rows():
    rng = np.random.default_rng(2)
    baseline, p = rng.integers(1, 50, 7), rng.integers(1, 500, (7, 40))
    held = rng.random((7, 40)) < 0.4
    held[3] = False
    source, term = np.nonzero(held)
    postings = pa.table({"place": source * 2, "term": [f"t{t}" for t in term], "p": p[held]})
    rows = divergence.row_distances(postings, pa.table({"place": np.arange(7) * 2, "baseline": baseline}))
    total = np.zeros((7, 7), np.int64)
    for place, row in zip(rows["place"].to_pylist(), rows["row"].to_pylist()):
        total[place // 2] = row
    dense = np.where(held, p, baseline[:, None])
    expected = np.abs(dense[:, None] - dense[None]).sum(axis=2)
    apart = ~np.eye(7, dtype=bool)
    assert (total + total.T + 40 * np.abs(baseline[:, None] - baseline))[apart].tolist() == expected[apart].tolist()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert collocations.collocations(empty).count() == 0
    assert divergence.source_divergence(empty).count() == 0
