"""Nearest neighbours and URL rules against brute-force versions. All rows are made up for these tests."""

from __future__ import annotations

import fnmatch
import random

import numpy as np

from orderlens.llm import vantage_points, wildcards


def test_nearest_vectors_are_exact(spark):
    rng = np.random.default_rng(0)
    data = rng.normal(size=(700, 6)).round(1)
    data[100:200] = data[0]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(900, None), (901, [0.0] * 6), (902, [float("nan")] + [1.0] * 5), (903, [None] + [1.0] * 5), (904, [1.0, 2.0]), (905, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in sorted(vantage_points.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 700, 100))
    for q, near in found.items():
        away = np.sqrt(((data - data[q]) ** 2).sum(axis=1))
        best = [int(i) for i in np.lexsort((np.arange(700), away)) if i != q][:10]
        assert [i for i, _ in near] == best
        np.testing.assert_allclose([s for _, s in near], away[best])


def test_relaxed_search_keeps_most_neighbours():
    rng = np.random.default_rng(1)
    data, ids = rng.normal(size=(3000, 8)), np.arange(3000)
    exact, loose = (vantage_points.Search(data, ids, data[:50], ids[:50], 10, relax).found for relax in (1.0, 1.3))
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact, loose)]) >= 0.9


def test_automaton_matches_like_globs():
    rng = random.Random(0)
    patterns = ["".join(rng.choices("ab*?", k=rng.randint(1, 7))) for _ in range(60)]
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(200)]
    fits = wildcards.WildcardAutomaton(patterns).match([t.encode() for t in texts])
    for row, text in zip(fits, texts):
        assert row.tolist() == [fnmatch.fnmatchcase(text, p) for p in patterns]


def test_url_verdicts(spark):
    urls = {
        "HTTP://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "http://example.com/de/#/x": ("example.com", "/de/", "example.com/de/", "block"),
        "http://other.net": ("other.net", "", None, "allow"),
        "http://x.com/a.net/": ("x.com", "/a.net/", None, "allow"),
        "http://ads.site.com/": ("ads.site.com", "/", None, "block"),
        "http://a.com/a.JPG": ("a.com", "/a.JPG", None, "block"),
        "http://a.com/%61.jp%67?x": ("a.com", "/%61.jp%67", None, "block"),
        "http://a.com:80//x/../cart/": ("a.com:80", "//x/../cart/", None, "block"),
        "http://example.com/DE/": ("example.com", "/DE/", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in wildcards.filter_urls(pages).collect()}
    assert found == dict(enumerate(urls.values()))


def test_spellings_of_an_address_are_one():
    same = {
        b"a.com/x/y.jpg": [("a.com", "/x/y.jpg"), ("A.com.", "/X/y.JPG"), ("a.com:8080", "//x/./z/../%79.jpg")],
        b"a.com/x/": [("a.com", "/x/"), ("a.com", "/x/y/.."), ("a.com", "//x//")],
        b"a.com/": [("a.com", "/"), ("a.com", "/.."), ("a.com.", "//")], b"a.com": [("a.com", ""), ("a.com.", "")], b"": [("", "")],
        "é.com/é".encode(): [("é.com", "/é"), ("é.com", "/%C3%A9")], b"a.com/\xff": [("a.com", "/%FF")],
    }
    for expected, urls in same.items():
        assert [wildcards.canonical(*u) for u in urls] == [expected] * len(urls)
