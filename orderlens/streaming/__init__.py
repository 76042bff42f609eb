"""Structured Streaming jobs: monitor alerts with per-task state, and daily counters."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None, batches: int = 4) -> tuple[DataStreamReader, str]:
    """A file stream reader over a table folder, or over one file (its folder filtered to its name).

    Each micro-batch costs a renewal of what the job keeps. Without
    ``files_per_batch`` the folder's files are therefore taken in at most
    ``batches`` micro-batches, however many files there are.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.getContentSummary(hpath).getFileCount() if files_per_batch is None and fs.exists(hpath) else 0
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch or max(1, -(-found // batches)))
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()), hpath.getParent().toString()
    return reader, path
