"""Write small hand-made tables as Parquet folders the queries can read."""

from __future__ import annotations

import datetime as dt
import tempfile

from orderlens.tables import SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """``yyyy-mm-dd hh:mm:ss[.ffffff]`` as a UTC instant."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_tables(spark, tables: dict[str, list[dict]], folder: str | None = None) -> str:
    """Write each table's rows (dicts; missing columns are null) with the package schema.

    Every table of the schema is written, empty when not given.
    """
    folder = folder or tempfile.mkdtemp(prefix="orderlens-fixture-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        tuples = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(tuples, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
