"""WARC archives: write pages with each payload once, read records back and resolve revisits.

An archive is a folder of WARC 1.1 files, named by the id of its ``warcinfo``
record. Every record begins with that fresh id, which no payload can contain,
so Spark's text reader finds record starts at any place of a file. A payload
that several pages share is kept by one response; the others become revisit
records that name it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import work_dir

LINE = "\r\n"
END = LINE * 2
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def elect_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """digest and original: for each payload of ``least_bytes`` or more that occurs twice or more, its largest page_id.

    Only headers are shuffled, one row per payload and task.
    """
    groups = pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
    counted = groups.agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
    path = f"{work_dir(pages.sparkSession, 'warc')}/originals"
    # Written, so that the join with all pages can split the pages of a very common payload.
    counted.where("copies > 1 and original is not null").select("digest", "original").write.parquet(path)
    return pages.sparkSession.read.schema("digest string, original long").parquet(path)


def record_uri(archive_id: str, page_id: Column, digest: Column) -> Column:
    """The record id of a page, the same each time it is computed. Pages without an id go by their payload."""
    code = F.md5(F.concat_ws(" ", F.lit(archive_id), page_id.cast("string"), digest))
    parts = [F.substring(code, at, size) for at, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(archive_id: str, fields: dict[str, Column | str], block: Column) -> Column:
    """Text of a record up to its end mark, which the writer adds. Fields that are null are left out."""
    size = F.octet_length(block).cast("string")
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in fields.items()]
    head = F.concat_ws(LINE, F.lit(f"{_start(archive_id)}".removesuffix(LINE)), *lines, F.concat(F.lit("Content-Length: "), size))
    return F.concat(head, F.lit(END), block)


def _start(archive_id: str) -> str:
    return f"WARC/1.1{LINE}WARC-Warcinfo-ID: <urn:uuid:{archive_id}>{LINE}"


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 1000) -> str:
    """Write one record per row of ``pages`` (page_id, url, html) to a new archive in ``folder``; returns its path.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with
    the largest page_id becomes the response and the others revisit it. A null
    html is an empty payload, a null url is left out, and line breaks in a url
    are escaped. Rows that repeat the response's page are responses too, and so
    are equal payloads without any page_id. Other columns are ignored.
    """
    archive_id, date = str(uuid.uuid4()), dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    rows = rows.join(elect_originals(rows, least_bytes), "digest", "left")
    revisits = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.octet_length("payload").cast("string"), F.lit(END))
    fields = {
        "WARC-Type": F.when(revisits, "revisit").otherwise("response"),
        "WARC-Record-ID": record_uri(archive_id, F.col("page_id"), F.col("digest")),
        "WARC-Date": date,
        "WARC-Target-URI": F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(revisits, record_uri(archive_id, F.col("original"), F.col("digest"))),
        "WARC-Profile": F.when(revisits, SAME_PAYLOAD),
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": "application/http; msgtype=response",
    }
    records = rows.select(_record(archive_id, fields, F.concat(http, F.when(revisits, "").otherwise(F.col("payload")))).alias("value"))
    about = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{archive_id}>", "WARC-Date": date, "Content-Type": "application/warc-fields"}
    info = pages.sparkSession.range(1).select(_record(archive_id, about, F.lit(f"format: WARC File Format 1.1{LINE}")).alias("value"))
    path = f"{folder}/{archive_id}"
    info.union(records).write.option("lineSep", END).option("compression", "gzip").text(path)
    return path


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The page records of an archive: page_id, record_id, record_type, url, refers_to (a record id) and payload.

    ``payload`` is binary, and null for revisits.
    """
    records = spark.read.option("lineSep", _start(path.rsplit("/", 1)[-1])).text(path).where("value != ''")
    head = F.substring_index("value", END, 1)
    # A block lies behind its record's head, a payload behind the HTTP head in its block; each head ends with two line ends.
    http = F.substring_index(F.substring_index("value", END, 2), END, -1)
    before = F.octet_length("head") + F.octet_length("http") + 2 * len(END)
    size = F.col("fields")["Content-Length"].cast("int") - F.octet_length("http") - len(END)
    parts = records.select("value", head.alias("head"), http.alias("http"), F.str_to_map(head, F.lit(LINE), F.lit(": ")).alias("fields"))
    return parts.where(F.col("fields")["WARC-Type"].isin("response", "revisit")).select(
        F.col("fields")["Page-ID"].cast("long").alias("page_id"),
        F.col("fields")["WARC-Record-ID"].alias("record_id"),
        F.col("fields")["WARC-Type"].alias("record_type"),
        F.col("fields")["WARC-Target-URI"].alias("url"),
        F.col("fields")["WARC-Refers-To"].alias("refers_to"),
        F.when(F.col("fields")["WARC-Type"] == "response", F.substring(F.col("value").cast("binary"), before + 1, size)).alias("payload"),
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """``records`` with ``original`` (the page_id that a revisit refers to) and, for revisits, that response's ``columns``."""
    spark, path = records.sparkSession, f"{work_dir(records.sparkSession, 'warc')}/responses"
    responses = records.where("record_type = 'response'").select("record_id", F.struct("page_id", *columns).alias("response"))
    # Repeated rows share a record id. Written, so that the revisits of a very common response can be split.
    responses.groupBy("record_id").agg(F.max("response").alias("response")).write.parquet(path)
    found = spark.read.parquet(path).withColumnRenamed("record_id", "refers_to")
    joined = records.join(found, "refers_to", "left")
    kept = [c for c in records.columns if c not in columns]
    return joined.select(*kept, F.col("response.page_id").alias("original"), *[F.coalesce(f"response.{c}", c).alias(c) for c in columns])


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages without repeated payloads, read the archive back, and tell each page's payload and record."""
    path = write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), work_dir(spark, "archives"))
    records = read_archive(spark, path).select(
        "page_id", "record_id", "record_type", "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
    )
    return resolve_revisits(records, ["payload_bytes", "payload_digest"]).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("original").alias("refers_to")
    )
