"""Clean order lines by month, and tables derived from them, kept current as deliveries arrive.

Lines are stored by the month of their order. A delivery renews the months that
it touches and leaves all others alone; so do the tables built from the lines.
Months are replaced as a whole, with results that depend only on what has been
delivered, so a delivery may come twice, or again after a stop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.text import tax_id_root
from orderlens.operators.relational import count_sum, money_sum
from orderlens.session import path_exists, work_dir
from orderlens.sources.ingest import in_months, item_checks, reasons_of, write_months
from orderlens.streaming import file_stream
from orderlens.tables import SCHEMAS, OrderData

LINE = SCHEMAS["order_item"].names
FILE = "path string, modificationTime timestamp, length bigint, content binary"
CONFLICT = "conflicting copies"
SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["order_item"]) + ", reason string"


class CleanLines:
    """All distinct delivered lines by month, each with the reason why it isn't clean, or null."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.spark, self.path, self.waiting_path = spark, f"{out_dir}/lines", f"{out_dir}/waiting"

    def all(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], f"{SCHEMA}, order_month date").where("false")
        return self.spark.read.schema(f"{SCHEMA}, order_month date").parquet(self.path)

    def clean(self) -> DataFrame:
        return self.all().where("reason is null").drop("reason")

    def waiting(self, before: int) -> DataFrame:
        """Lines delivered before a batch whose orders weren't known."""
        path = f"{self.waiting_path}/{(before - 1) % 2}"
        if not before or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], SCHEMAS["order_item"])
        return self.spark.read.schema(SCHEMAS["order_item"]).parquet(path)

    def add(self, delivery: DataFrame, orders: DataFrame, batch_id: int) -> list[dt.date]:
        """Take in a delivery; returns the months that it renews.

        These are the months of its lines and of earlier lines with the same ids,
        as an id with different values is set aside wherever it stands.
        """
        months = orders.where("id is not null").groupBy(F.col("id").alias("purchase_order_id")).agg(
            F.trunc(F.to_date(F.min("created_at")), "month").alias("order_month")
        )
        new = delivery.select(*LINE).union(self.waiting(batch_id)).join(months, "purchase_order_id", "left").select(*LINE, "order_month").cache()
        before = self.all()
        again = before.select("id", "order_month").join(new.select("id"), "id", "left_semi").select("order_month")
        found = new.select("order_month").union(again).where("order_month is not null").distinct()
        touched = [r[0] for r in found.collect()]
        earlier = before.where(in_months("order_month", touched))
        rows = earlier.withColumn("conflict", F.coalesce(F.contains("reason", F.lit(CONFLICT)), F.lit(False))).drop("reason").unionByName(
            new.where("order_month is not null").withColumn("conflict", F.lit(False))
        )
        # Most ids have one row, which stays where it is; only rows that share an id move, to be told apart.
        shared = rows.where("id is not null").groupBy("id").count().where("count > 1").select("id").cache()
        shared.count()
        alone = rows.where("id is not null").join(shared, "id", "left_anti").select(*rows.columns)
        several = rows.join(shared, "id", "left_semi").select(*rows.columns).union(rows.where("id is null"))
        checks = [*item_checks(F.lit(True)), (~F.col("conflict"), CONFLICT)]
        checked = alone.union(tell_apart(several)).select(*LINE, reasons_of(checks).alias("reason"), "order_month")
        write_months(checked, self.path, "order_month")
        new.where("order_month is null").select(*LINE).distinct().write.mode("overwrite").parquet(f"{self.waiting_path}/{batch_id % 2}")
        shared.unpersist()
        new.unpersist()
        return touched


def tell_apart(rows: DataFrame) -> DataFrame:
    """Distinct rows; those that share an id with a different one, or did before, are in conflict."""
    distinct = rows.groupBy(*LINE, "order_month").agg(F.max("conflict").alias("conflict"))
    same_id = Window.partitionBy("id")
    conflict = F.col("id").isNotNull() & (F.max("conflict").over(same_id) | (F.count(F.lit(1)).over(same_id) > 1))
    return distinct.withColumn("conflict", conflict)


def keep_current(
    spark: SparkSession, data_dir: str, job: str, build: Callable[[OrderData, DataFrame], DataFrame], lines_and_value: tuple[Column, Column],
    out_dir: str | None, source: str | None, files_per_batch: int | None,
) -> DataFrame:
    """Take in all new files of order lines and renew, month by month, the table that ``build`` makes of clean lines.

    ``lines_and_value`` gives the line count and value of a month of that table;
    they must equal those of the clean lines. Files already taken in are remembered;
    those that wait are one delivery, unless ``files_per_batch`` splits them.
    """
    out_dir, data = out_dir or work_dir(spark, job), OrderData(spark, data_dir)
    reader, path = file_stream(spark, source or data.path("order_item"), FILE, files_per_batch, batches=1)
    lines, target = CleanLines(spark, out_dir), f"{out_dir}/{job}"

    def renew(files: DataFrame, batch_id: int) -> None:
        # Read as a table of their own, the new files are planned like any other: columns pruned, joins adapted to their sizes.
        delivery = spark.read.schema(SCHEMAS["order_item"]).option("basePath", path).parquet(*[f.path for f in files.collect()])
        touched = lines.add(delivery, data.purchase_order, batch_id)
        clean = lines.clean().where(in_months("order_month", touched))
        built = build(data, clean).withColumn("empty", F.lit(False))
        # A month may lose its last clean line; its row then says so.
        months = spark.createDataFrame([(m, True) for m in touched], "order_month date, empty boolean")
        write_months(built.unionByName(months, allowMissingColumns=True), target, "order_month")
        totals = spark.read.schema(built.schema).parquet(target).where(in_months("order_month", touched) & ~F.col("empty"))
        ours = totals.groupBy("order_month").agg(*[c.alias(n) for c, n in zip(lines_and_value, ("lines", "value"))])
        theirs = clean.groupBy("order_month").agg(F.count(F.lit(1)).alias("lines"), money_sum("value_price_total").alias("value"))
        if not ours.union(theirs).groupBy("order_month", "lines", "value").count().where("count <> 2").isEmpty():
            raise RuntimeError(f"{job}: lines or value of a month differ from the clean lines")

    query = reader.format("binaryFile").load(path).select("path").writeStream.foreachBatch(renew).option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    schema = build(data, lines.clean()).schema
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema.add("empty", "boolean")).parquet(target).where("not empty").select(*[f.name for f in schema if f.name != "empty"])


def summarise(data: OrderData, lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_month", "status", "product_id", "product_group").agg(
        F.count(F.lit(1)).alias("lines"), count_sum("quantity").alias("units"), money_sum("value_price_total").alias("total_value"),
        F.count("error_type_id").alias("error_lines"),
    )


def refresh_item_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Lines, units, value and error lines per order month, status, product and group text, kept current per delivery.

    ``source`` overrides the folder (or file) watched for order lines. Calling
    again with the same ``out_dir`` takes in new files only.
    """
    checked = (F.sum("lines").alias("lines"), money_sum("total_value"))
    return keep_current(spark, data_dir, "item_summary", summarise, checked, out_dir, source, files_per_batch)


CLEAN_LINES_SQL = """
it AS (SELECT DISTINCT * FROM order_item),
copies AS (SELECT id, COUNT(*) AS versions FROM it GROUP BY id),
clean AS (
  SELECT it.*, CAST(date_trunc('month', o.created_at) AS DATE) AS order_month
  FROM it JOIN purchase_order o ON o.id = it.purchase_order_id JOIN copies c ON c.id = it.id
  WHERE c.versions = 1 AND it.status IN ('APPROVED', 'INCONSISTENCY', 'PENDING', 'REJECTED', 'PROCESSED')
    AND it.created_at IS NOT NULL AND (it.quantity IS NULL OR it.quantity >= 0))
"""

REFRESH_ITEM_SUMMARY_SQL = f"""
WITH {CLEAN_LINES_SQL}
SELECT order_month, status, product_id, product_group, COUNT(*) AS lines, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(value_price_total), 0) AS DECIMAL(20, 2)) AS total_value, COUNT(error_type_id) AS error_lines
FROM clean GROUP BY order_month, status, product_id, product_group
"""


def widen(data: OrderData, lines: DataFrame) -> DataFrame:
    """Clean lines with the columns of their order, its branch and city, their product and their error."""
    orders = data.purchase_order.select(
        F.col("id").alias("order_id"), "order_number", "file_import_id", "customer_id", F.col("status").alias("order_status"), "created_at"
    )
    branches = data.customer_branch.select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer"), "channel", "state", "regional", "city_id", tax_id_root("cnpj", digits_only=True).alias("company")
    )
    cities = data.city.select(F.col("id").alias("city_id"), F.col("name").alias("city"))
    size = {c: F.replace(c, F.lit(" "), F.lit("")).alias(c) for c in ("ram", "rom")}
    products = data.product.select(F.col("id").alias("product_id"), "part_number", F.col("product_group").alias("catalogue_group"), *size.values())
    errors = data.error_type.select(F.col("id").alias("error_type_id"), F.col("name").alias("error"))
    own = lines.select(
        F.col("id").alias("item_id"), "order_month", "product_id", F.col("status").alias("item_status"), "quantity", F.col("value_price_total").alias("value"),
        F.col("product_group").alias("item_group"), F.col("purchase_order_id").alias("order_id"), "error_type_id",
    )
    # Orders get their branch before lines get their order: there are far fewer orders than lines.
    orders = orders.join(branches.join(cities, "city_id", "left"), "customer_id", "left")
    return own.join(orders, "order_id", "left").join(products, "product_id", "left").join(errors, "error_type_id", "left").select(
        "item_id", "order_month", "product_id", "item_status", "quantity", "value", "item_group", "order_id", "order_number", "file_import_id",
        "customer_id", "order_status", "created_at", "customer", "channel", "state", "regional", "city", "company", "part_number", "catalogue_group",
        "ram", "rom", "error",
    )


def order_line_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """One wide row per clean order line, with its order, customer, product and error, stored by order month.

    ``source``, ``out_dir`` and later calls work as for ``refresh_item_summary``.
    """
    checked = (F.count(F.lit(1)), money_sum("value"))
    return keep_current(spark, data_dir, "order_lines", widen, checked, out_dir, source, files_per_batch)


ORDER_LINE_MART_SQL = f"""
WITH {CLEAN_LINES_SQL}
SELECT c.id AS item_id, c.order_month, c.product_id, c.status AS item_status, c.quantity, c.value_price_total AS value, c.product_group AS item_group,
       o.id AS order_id, o.order_number, o.file_import_id, o.customer_id, o.status AS order_status, o.created_at,
       b.name AS customer, b.channel, b.state, b.regional, t.name AS city, NULLIF(left(regexp_replace(b.cnpj, '[^0-9]', '', 'g'), 8), '') AS company,
       p.part_number, p.product_group AS catalogue_group, replace(p.ram, ' ', '') AS ram, replace(p.rom, ' ', '') AS rom, e.name AS error
FROM clean c JOIN purchase_order o ON o.id = c.purchase_order_id LEFT JOIN customer_branch b ON b.id = o.customer_id
LEFT JOIN city t ON t.id = b.city_id LEFT JOIN product p ON p.id = c.product_id LEFT JOIN error_type e ON e.id = c.error_type_id
"""
