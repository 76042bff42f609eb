"""Archives are valid WARC files, lose no payload and hold none twice. All pages are made up for these tests."""

from __future__ import annotations

import glob
import gzip
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from orderlens.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, payload int, original string, record_type int"
LONG = "<p>é漢🙂</p>\r\n\r\n" * 100
FAKE = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 40
PAGES = [
    (1, "http://a.example/: x", LONG), (5, "http://b.example/", LONG), (9, None, LONG), (None, "http://c.example/", LONG),
    (2, "http://a.example/\r\nWARC-Type: fake", FAKE), (3, "", FAKE), (4, "u", "x" * 999), (6, "u", "x" * 999), (7, "u", "y" * 1000), (8, "u", "y" * 1000),
    (10, "u", None), (11, "u", ""), (12, "u", "\r\n\r\n"), (13, "u", "z" * 3_000_000), (14, "u", "\r\n\r\n" + "z" * 2000), (None, "u", "w" * 2000), (None, "v", "w" * 2000),
    (20, "u", "v" * 1500), (20, "u", "v" * 1500), (19, "u", "v" * 1500),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "clash", 1, "clash", 2) for p in PAGES], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def archive(pages, tmp_path_factory):
    return warc.write_archive(pages, str(tmp_path_factory.mktemp("archives")))


def expected_records():
    largest: dict[str, int | None] = {}
    for page_id, _, html in PAGES:
        if len((html or "").encode()) >= 1000:
            largest[html] = max(largest.get(html) or -1, page_id or -1)
    found = []
    for page_id, url, html in PAGES:
        original = largest.get(html, -1)
        revisit = original not in (-1, page_id)
        found.append((page_id, "revisit" if revisit else "response", original if revisit else None, html or ""))
    return found


def test_files_parse_by_their_lengths(archive):
    """A plain reader that only trusts Content-Length finds every record, each with a payload or an original."""
    records = []
    for name in glob.glob(f"{archive}/part-*"):
        data = gzip.open(name).read()
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            assert version == "WARC/1.1" and rest[size : size + 4] == b"\r\n\r\n"
            records.append((fields, rest[:size].partition(b"\r\n\r\n")[2]))
            data = rest[size + 4 :]
    kinds = [fields["WARC-Type"] for fields, _ in records]
    assert kinds.count("warcinfo") == 1 and len(records) == len(PAGES) + 1
    payloads = {f["WARC-Record-ID"]: body for f, body in records if f["WARC-Type"] == "response"}
    for fields, body in records:
        if fields["WARC-Type"] == "revisit":
            assert body == b"" and re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Refers-To"])
            body = payloads[fields["WARC-Refers-To"]]
        if fields["WARC-Type"] != "warcinfo":
            assert fields["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(body).hexdigest()


def test_records_read_back_and_resolve(spark, archive):
    records = warc.resolve_revisits(warc.read_archive(spark, archive), ["payload"])
    found = [(r.page_id, r.record_type, r.original, bytes(r.payload).decode()) for r in records.collect()]
    assert sorted(found, key=str) == sorted(expected_records(), key=str)


def test_records_are_found_from_any_split(spark, pages, archive, tmp_path):
    plain = str(tmp_path / archive.rsplit("/", 1)[-1])
    spark.read.option("lineSep", "\r\n\r\n").text(archive).coalesce(1).write.option("lineSep", "\r\n\r\n").text(plain)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20011")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        small = warc.read_archive(spark, plain).where("page_id < 13")
        assert small.rdd.getNumPartitions() > 100
        lengths = {r[0]: r[1] for r in small.where("record_type = 'response'").select("page_id", F.octet_length("payload")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert lengths == {p: len(text.encode()) for p, kind, _, text in expected_records() if p and p < 13 and kind == "response"}


def test_no_pages(spark, tmp_path):
    path = warc.write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert warc.resolve_revisits(warc.read_archive(spark, path), ["payload"]).count() == 0
