"""Orders delivered as JSON documents: one order, or an array of orders, with their lines inside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import work_dir

LINE = "id: bigint, product_id: bigint, local_market_name: string, quantity: int, value_price_total: decimal(10,2)"
# Times are read as text and cast, so they keep their microseconds whatever their zone.
ORDER = f"id: bigint, order_number: string, file_import_id: bigint, customer_id: bigint, created_at: string, status: string, items: array<struct<{LINE}>>"


def load_order_documents(spark: SparkSession, documents: DataFrame, out_dir: str | None = None) -> DataFrame:
    """One row per order line in ``documents`` (text); an order without lines gives one row without line values.

    Fields may stand in any order, and fields that a document lacks are null.
    Texts that aren't valid JSON, or hold something else than orders, are
    written to ``rejected`` in ``out_dir`` with a reason and harm no other text.
    """
    out_dir = out_dir or work_dir(spark, "order_documents")
    text = F.trim("text")
    # As the only element of an array, the text must be one whole value with nothing after it.
    whole = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
    orders = F.when(text.startswith("["), F.from_json(text, f"array<struct<{ORDER}>>")).when(text.startswith("{"), F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{ORDER}>>"))
    reason = F.when(~whole, "not valid JSON").when(orders.isNull() | F.exists(orders, lambda o: o.isNull()), "neither an order nor an array of orders")
    checked = documents.select("text", reason.alias("reason"))
    checked.where("reason is not null").write.mode("overwrite").parquet(f"{out_dir}/rejected")
    found = documents.where(reason.isNull()).select(F.explode(orders).alias("o")).select("o", F.explode_outer("o.items").alias("line"))
    return found.select(
        "o.file_import_id", F.col("o.id").alias("order_id"), "o.order_number", "o.customer_id", F.col("o.created_at").cast("timestamp").alias("created_at"), "o.status",
        F.col("line.id").alias("item_id"), "line.product_id", "line.local_market_name", "line.quantity", "line.value_price_total",
    )
