"""Typed access to the order tables.

Every table is read from ``<data_dir>/<name>.parquet`` with an explicit schema,
so a file whose types drift fails at read time instead of silently changing
results, and column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import ensure_utc

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampType()
BOOL = T.BooleanType()
DBL = T.DoubleType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "purchase_order": _schema(
        ("id", LONG), ("order_number", STR), ("file_import_id", LONG), ("customer_id", LONG),
        ("customer_name", STR), ("issue_date", TS), ("created_at", TS), ("updated_at", TS),
        ("delivery_month", TS), ("delivery_cnpj", STR), ("customer_usage_order", STR),
        ("justification_reject", STR), ("email_subject", STR), ("email_body", STR), ("status", STR),
    ),
    "order_item": _schema(
        ("id", LONG), ("purchase_order_id", LONG), ("product_id", LONG), ("accessory_id", LONG),
        ("item_number", INT), ("product_group", STR), ("local_market_name", STR),
        ("local_color", STR), ("quantity", INT), ("delivery_week", STR), ("status", STR),
        ("value_price_total", MONEY), ("error_type_id", LONG), ("created_at", TS),
        ("alert_justify", STR),
    ),
    "customer_branch": _schema(
        ("id", LONG), ("name", STR), ("customer_short", STR), ("cnpj", STR), ("channel", STR),
        ("state", STR), ("regional", STR), ("city_id", LONG), ("created_at", TS),
    ),
    "product": _schema(
        ("id", LONG), ("part_number", STR), ("product_group", STR), ("market_name", STR),
        ("local_market_name", STR), ("local_color", STR), ("ean", STR), ("origin", STR),
        ("status", STR), ("ram", STR), ("rom", STR), ("created_at", TS),
    ),
    "city": _schema(("id", LONG), ("name", STR), ("state", STR)),
    "error_type": _schema(("id", LONG), ("name", STR)),
    "alert_resolve": _schema(
        ("id", LONG), ("purchase_order_id", LONG), ("customer_id", LONG), ("file_import_id", LONG),
        ("created_at", TS), ("resolved_at", TS), ("status", STR),
    ),
    "alert_resolve_error_type": _schema(("alert_resolve_id", LONG), ("error_type_id", LONG)),
    "order_snapshot_issue": _schema(
        ("id", LONG), ("order_snapshot_id", LONG), ("purchase_order_id", LONG),
        ("snapshot_created_at", TS), ("part_number", STR), ("alert_name", STR),
    ),
    "task": _schema(
        ("id", STR), ("name", STR), ("kind", STR), ("frequency", STR), ("date_range", STR),
        ("time", STR), ("weekday", STR), ("day", STR), ("email", STR), ("status", STR),
        ("user_id", STR), ("condition_sql", STR), ("operator", STR), ("threshold", DBL),
        ("baseline", STR), ("created_at", TS),
    ),
    "task_run": _schema(
        ("id", LONG), ("task_id", STR), ("started_at", TS), ("ended_at", TS), ("status", STR),
        ("manual", BOOL), ("row_count", LONG), ("value", STR), ("output", STR), ("error", STR),
    ),
    "alert_log": _schema(
        ("id", STR), ("task_id", STR), ("message", STR), ("value", DBL), ("threshold", DBL),
        ("created_at", TS), ("read", BOOL), ("user_id", STR),
    ),
    "artifact": _schema(("id", LONG), ("type", STR), ("ref", STR), ("session_id", STR), ("filename", STR), ("created_at", TS)),
    "period_request": _schema(("id", LONG), ("asked_at", TS), ("user_id", STR), ("phrase", STR)),
    "conversations": _schema(("conv_id", LONG), ("turn", LONG), ("role", STR), ("text", STR)),
}

# The five order statuses, as stored.
ORDER_STATUSES = ("APPROVED", "INCONSISTENCY", "PENDING", "REJECTED", "PROCESSED")


class OrderData:
    """The order tables of one data folder, read lazily with fixed schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        ensure_utc(spark)
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._span: tuple[dt.date, dt.date] | None = None
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """The table as a lazy DataFrame; one relation per table is built and reused."""
        if name not in self._tables:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._tables[name] = reader.parquet(self.path(name))
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def items(self, *columns: str, of: DataFrame | None = None) -> DataFrame:
        """Order lines with exact repeated copies removed, keeping ``columns`` (all when none).

        With ``of`` (orders), other orders' lines are dropped before the
        copies are, so they take no part in that shuffle. See ``unique_items``.
        """
        lines = self.table("order_item")
        if of is not None:
            lines = lines.join(of.select(F.col("id").alias("purchase_order_id")), "purchase_order_id", "left_semi")
        return unique_items(lines, columns)

    def runs(self, *columns: str) -> DataFrame:
        """Task runs with exact repeated copies removed, keeping ``columns`` (all when none)."""
        runs = self.table("task_run")
        keep = _with_keys(runs.columns, ["id"], columns)
        return runs.select(*keep).distinct()

    def order_span(self) -> tuple[dt.date, dt.date]:
        """First and last calendar day (UTC) with an order; one tiny aggregate."""
        if self._span is None:
            row = self.table("purchase_order").agg(
                F.to_date(F.min("created_at")).alias("lo"), F.to_date(F.max("created_at")).alias("hi")
            ).first()
            self._span = (row["lo"], row["hi"])
        return self._span

    def run_date(self) -> dt.date:
        """The "today" of a run: the day after the last order was created."""
        return self.order_span()[1] + dt.timedelta(days=1)


def _with_keys(all_columns: list[str], keys: list[str], wanted) -> list[str]:
    wanted = list(wanted) or list(all_columns)
    return keys + [c for c in wanted if c not in keys]


def unique_items(items: DataFrame, columns=()) -> DataFrame:
    """Drop exact repeated order lines, keeping only ``columns`` (plus the keys).

    Copies are equal in every column, so the distinct rows of any projection
    that keeps ``id`` are exactly the distinct lines. Projecting first keeps
    the Parquet scan pruned, and ``distinct`` is a hash aggregate on the
    projected columns: each task first drops the copies it holds (however
    many copies one line has), and the shuffle hashes whole lines, so an
    order with a huge number of lines is spread over many tasks.
    """
    keep = _with_keys(items.columns, ["purchase_order_id", "id"], columns)
    return items.select(*keep).distinct()
