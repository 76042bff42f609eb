"""Loading raw order files into clean tables, with quarantine and restart safety."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.session import path_exists, work_dir
from orderlens.tables import ORDER_STATUSES, SCHEMAS, OrderData


def reasons_of(checks: list[tuple[Column, str]]) -> Column:
    """Comma-separated reasons of the failed checks (null when all pass)."""
    failed = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(reason)) for cond, reason in checks]
    text = F.concat_ws(",", *failed)
    return F.when(text != "", text)


def order_checks() -> list[tuple[Column, str]]:
    """Row checks of an order: required fields and a known status."""
    required = ["id", "order_number", "file_import_id", "created_at", "issue_date"]
    return [(F.col(c).isNotNull(), f"missing {c}") for c in required] + [
        (F.col("status").isin(*ORDER_STATUSES), "invalid status")
    ]


def latest_version(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key``: the one that sorts last under ``order``."""
    payload = F.struct(*[F.col(c) for c in rows.columns])
    return rows.groupBy(key).agg(F.max_by(payload, F.struct(*order)).alias("r")).select("r.*")


def in_months(column: str, months: list[dt.date]) -> Column:
    return F.col(column).isin(*months) if months else F.lit(False)


def write_months(df: DataFrame, path: str, column: str) -> None:
    """Replace the months that ``df`` has rows of, and leave the others alone."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def ingest_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    source: str | None = None,
) -> DataFrame:
    """Load ``purchase_order`` files into a clean order table partitioned by month.

    The source is read as a stream with a fixed schema. Each micro-batch sets
    invalid rows aside (with the failed checks as the reason) and merges the
    valid ones into the months that they touch. The clean table keeps one row
    per id: the latest ``updated_at``, null oldest. Merging a batch again changes
    nothing, so a restart from the checkpoint neither loses nor repeats rows.
    ``source`` overrides the folder (or file) the stream watches. Returns
    the clean table.
    """
    out_dir = out_dir or work_dir(spark, "ingest_orders")
    source = source or f"{data_dir.rstrip('/')}/purchase_order.parquet"
    from orderlens.streaming import file_stream

    reader, path = file_stream(spark, source, SCHEMAS["purchase_order"], files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reason", reasons_of(order_checks())).cache()
        checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        merge_orders(spark, checked.where(F.col("reason").isNull()).drop("reason"), f"{out_dir}/orders")
        checked.unpersist()

    query = (
        reader.parquet(path).writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return clean_orders(spark, f"{out_dir}/orders")


def clean_orders(spark: SparkSession, path: str) -> DataFrame:
    """The clean order table, with the month of each order; empty before the first delivery."""
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["purchase_order"]]
    schema = ", ".join([*fields, "month date"])
    return spark.read.schema(schema).parquet(path).where("id is not null") if path_exists(spark, path) else spark.createDataFrame([], schema)


def merge_orders(spark: SparkSession, orders: DataFrame, path: str) -> None:
    """Merge valid orders into the table at ``path``, renewing their months and those where their ids stood before."""
    new = orders.withColumn("month", F.trunc(F.to_date("created_at"), "month"))
    current = clean_orders(spark, path)
    before = current.select("id", "month").join(new.select("id"), "id", "left_semi").select("month")
    touched = [r[0] for r in new.select("month").union(before).distinct().collect()]
    order = [F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("created_at"), F.col("file_import_id")]
    latest = latest_version(new.union(current.where(in_months("month", touched)).select(*new.columns)), "id", order)
    # A month may lose its last order; a row without an id then takes its place.
    months = spark.createDataFrame([(m,) for m in touched], "month date")
    write_months(latest.unionByName(months, allowMissingColumns=True), path, "month")


def quarantined(spark: SparkSession, out_dir: str, name: str = "quarantine") -> DataFrame:
    """Rows set aside by an ingestion run, with their reason."""
    return spark.read.parquet(f"{out_dir}/{name}")


def item_checks(known_order: Column) -> list[tuple[Column, str]]:
    """Row checks of an order line."""
    required = ["id", "purchase_order_id", "status", "created_at"]
    return [(F.col(c).isNotNull(), f"missing {c}") for c in required] + [
        (F.col("status").isin(*ORDER_STATUSES), "invalid status"),
        (F.col("quantity").isNull() | (F.col("quantity") >= 0), "negative quantity"),
        (known_order, "unknown order"),
    ]


def ingest_order_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load order lines into a clean item table partitioned by the owning order's month.

    Exact repeated lines are dropped; a line must pass its checks and point
    at a known order; an id delivered with different values is quarantined
    whole. The output is a deterministic function of the input written with
    overwrite, so re-running or restarting gives the same table. Returns it.
    """
    out_dir = out_dir or work_dir(spark, "ingest_order_items")
    data = OrderData(spark, data_dir)
    schema = SCHEMAS["order_item"]
    lines = data.order_item.distinct()
    orders = data.purchase_order.select(
        F.col("id").alias("purchase_order_id"), F.trunc(F.to_date("created_at"), "month").alias("order_month")
    ).where(F.col("purchase_order_id").isNotNull()).dropDuplicates(["purchase_order_id"])
    joined = lines.join(orders, "purchase_order_id", "left")
    versions = F.when(F.col("id").isNotNull(), F.count(F.lit(1)).over(Window.partitionBy("id"))).otherwise(1)
    checked = joined.withColumn("versions", versions).select(
        *schema.names, "order_month",
        reasons_of(item_checks(F.col("order_month").isNotNull()) + [(F.col("versions") <= 1, "conflicting copies")]).alias("reason"),
    )
    # Both tables come from one written result, so the joins run once.
    checked.write.mode("overwrite").parquet(f"{out_dir}/checked")
    checked = spark.read.schema(checked.schema).parquet(f"{out_dir}/checked")
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    valid.write.mode("overwrite").partitionBy("order_month").parquet(f"{out_dir}/items")
    checked.where(F.col("reason").isNotNull()).drop("order_month").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/items").select(*schema.names, F.col("order_month").cast("date"))


INGEST_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchase_order
           WHERE id IS NOT NULL AND order_number IS NOT NULL AND file_import_id IS NOT NULL
             AND created_at IS NOT NULL AND issue_date IS NOT NULL
             AND status IN ('APPROVED', 'INCONSISTENCY', 'PENDING', 'REJECTED', 'PROCESSED')),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at IS NOT NULL DESC, updated_at DESC,
                                   created_at DESC, file_import_id DESC) AS rn FROM d)
SELECT id, order_number, file_import_id, customer_id, customer_name, issue_date, created_at, updated_at, delivery_month,
       delivery_cnpj, customer_usage_order, justification_reject, email_subject, email_body, status,
       CAST(date_trunc('month', created_at) AS DATE) AS month
FROM r WHERE rn = 1
"""

INGEST_ORDER_ITEMS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_item),
v AS (SELECT id, COUNT(*) AS n FROM d GROUP BY id),
o AS (SELECT id, CAST(date_trunc('month', MIN(created_at)) AS DATE) AS order_month FROM purchase_order GROUP BY id)
SELECT d.*, o.order_month
FROM d JOIN o ON o.id = d.purchase_order_id JOIN v ON v.id = d.id
WHERE v.n = 1 AND d.id IS NOT NULL AND d.status IN ('APPROVED', 'INCONSISTENCY', 'PENDING', 'REJECTED', 'PROCESSED')
  AND d.created_at IS NOT NULL AND (d.quantity IS NULL OR d.quantity >= 0)
"""


def order_status_history_merge(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Merge delivered order files by id into a target table, batch by batch.

    Each merge keeps, per id, the row with the latest ``updated_at``
    (``created_at`` when null), the later arrival winning ties, and adds up
    ``versions``. Files arrive in order of modification time, rows in stored
    order. A stream checkpoint in ``out_dir`` remembers the files already
    merged: a later call with the same folder merges only new deliveries, and
    a batch replayed after a stop starts from the target before it. ``source``
    overrides the folder (or file) the stream watches.
    """
    from orderlens.streaming import file_stream

    out_dir = out_dir or work_dir(spark, "order_merge")
    reader, path = file_stream(
        spark, source or f"{data_dir.rstrip('/')}/purchase_order.parquet", SCHEMAS["purchase_order"], files_per_batch
    )
    place = {"t": "file_modification_time", "f": "file_name", "r": "row_index"}
    arrivals = reader.parquet(path).select(
        "id", "status", "customer_id", "updated_at", "created_at",
        F.struct(*[F.col(f"_metadata.{c}").alias(k) for k, c in place.items()]).alias("arrival"),
        F.lit(1).cast("bigint").alias("versions"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        before = [v for v in _completed_versions(spark, out_dir) if v < batch_id]
        target = spark.read.parquet(f"{out_dir}/v={before[-1]}") if before else None
        merge_versions(target, batch).write.mode("overwrite").parquet(f"{out_dir}/v={batch_id}")

    query = (
        arrivals.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    columns = ["id", "status", "customer_id", "updated_at", "created_at", "versions"]
    done = _completed_versions(spark, out_dir)
    if not done:
        return spark.createDataFrame([], arrivals.select(*columns).schema)
    return spark.read.parquet(f"{out_dir}/v={done[-1]}").select(*columns)


def merge_versions(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch into the target: newest effective update wins, versions add up."""
    rows = batch if target is None else target.unionByName(batch)
    effective = F.coalesce("updated_at", "created_at")
    payload = F.struct("status", "customer_id", "updated_at", "created_at", "arrival")
    merged = rows.groupBy("id").agg(
        F.max_by(payload, F.struct(effective, F.col("arrival"))).alias("r"), F.sum("versions").alias("versions")
    )
    return merged.select("id", "r.status", "r.customer_id", "r.updated_at", "r.created_at", "r.arrival", "versions")


def _completed_versions(spark: SparkSession, out_dir: str) -> list[int]:
    """Merged versions already written completely (Spark marks each with ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


ORDER_STATUS_HISTORY_MERGE_SQL = """
WITH a AS (SELECT *, row_number() OVER () AS arrival FROM purchase_order),
r AS (SELECT *, COUNT(*) OVER (PARTITION BY id) AS versions,
             row_number() OVER (PARTITION BY id ORDER BY COALESCE(updated_at, created_at) DESC, arrival DESC) AS rn FROM a)
SELECT id, status, customer_id, updated_at, created_at, versions FROM r WHERE rn = 1
"""
