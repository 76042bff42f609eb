"""JSON payloads to rows, ad-hoc SQL as named views, and result exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import work_dir
from orderlens.tables import SCHEMAS, OrderData


def json_records(df: DataFrame, column: str, fields: dict[str, str]) -> DataFrame:
    """Typed fields of a JSON-object text column, plus ``valid``.

    Each field is parsed on its own, so a missing or wrongly typed field is
    null without hiding the others; text that is not a JSON object gives
    all fields null and ``valid`` false.
    """
    text = F.trim(F.col(column))
    # As the only element of an array, the text must be one whole object with nothing after it.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    valid = F.coalesce(text.startswith("{") & text.endswith("}") & alone, F.lit(False))
    parsed = [F.when(valid, F.from_json(F.col(column), f"`{name}` {kind}")[name]).alias(name) for name, kind in fields.items()]
    return df.select("*", *parsed, valid.alias("valid"))


def json_payload_rows(df: DataFrame, column: str, element: str) -> DataFrame:
    """Rows of a JSON payload column: an array gives one row per element, an object one row.

    ``element`` is the DDL of one record (``"id bigint, name string"``);
    the parsed fields are added to the other columns of ``df``.
    """
    text = F.ltrim(F.col(column))
    records = F.when(text.startswith("["), F.from_json(F.col(column), f"array<struct<{_ddl_to_struct(element)}>>")).otherwise(
        F.array(F.from_json(F.col(column), element))
    )
    return df.select("*", F.explode(records).alias("__record")).select(*df.columns, "__record.*")


def _ddl_to_struct(element: str) -> str:
    """``"a bigint, b string"`` as struct fields ``"a:bigint,b:string"``."""
    return ",".join(":".join(part.strip().split(None, 1)) for part in element.split(","))


def alert_justify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON justification of each item line as ``code`` and ``auto``."""
    items = OrderData(spark, data_dir).items("alert_justify").where(F.col("alert_justify").isNotNull()).select(
        F.col("id").alias("item_id"), "alert_justify"
    )
    return json_records(items, "alert_justify", {"code": "bigint", "auto": "boolean"}).select("item_id", "code", "auto", "valid")


ALERT_JUSTIFY_RECORDS_SQL = """
SELECT DISTINCT id AS item_id,
       CASE WHEN json_type(TRY_CAST(alert_justify AS JSON) -> '$.code') IN ('UBIGINT', 'BIGINT')
            THEN CAST(TRY_CAST(alert_justify AS JSON) ->> '$.code' AS BIGINT) END AS code,
       CASE WHEN json_type(TRY_CAST(alert_justify AS JSON) -> '$.auto') = 'BOOLEAN'
            THEN CAST(TRY_CAST(alert_justify AS JSON) ->> '$.auto' AS BOOLEAN) END AS auto,
       COALESCE(json_type(TRY_CAST(alert_justify AS JSON)) = 'OBJECT', false) AS valid
FROM order_item WHERE alert_justify IS NOT NULL
"""

# The tables a caller's ad-hoc SQL may use.
ORDER_TABLES = tuple(SCHEMAS)

DEFAULT_SQL = """
SELECT date_format(created_at, 'yyyy-MM') AS month, status, count(*) AS orders
FROM purchase_order GROUP BY 1, 2
"""


def register_tables(spark: SparkSession, data_dir: str, prefix: str = "") -> list[str]:
    """Register every order table of ``data_dir`` as a temp view; returns the view names."""
    data = OrderData(spark, data_dir)
    names = []
    for name in ORDER_TABLES:
        data.table(name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def sql_to_view(
    spark: SparkSession,
    data_dir: str,
    sql: str = DEFAULT_SQL,
    view: str = "result",
    args: dict | None = None,
) -> DataFrame:
    """Run a caller's Spark SQL over the order tables and register the result as ``view``.

    ``args`` binds named parameters (``:name``) instead of pasting values
    into the text. Later steps can query ``view`` by name.
    """
    register_tables(spark, data_dir)
    result = spark.sql(sql, args=args) if args else spark.sql(sql)
    result.createOrReplaceTempView(view)
    return result


SQL_TO_VIEW_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, status, COUNT(*) AS orders FROM purchase_order GROUP BY 1, 2
"""

# CSV options that round-trip nulls, empty strings, quotes, commas and new
# lines: a null is written as the marker \N and an empty string as "".
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\\N"}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}


def write_result(df: DataFrame, out_dir: str, cap: int | None = None, order: Sequence[Column] | None = None) -> DataFrame:
    """Write ``df`` as CSV with a header and as JSON lines; with ``cap`` only its first rows.

    ``order`` gives the result's order, which the cap follows. Returns the
    CSV read back with the result's schema, in the same order.
    """
    if order:
        df = df.orderBy(*order)
    if cap is not None:
        df = df.limit(cap)
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(f"{out_dir}/csv")
    df.write.mode("overwrite").json(f"{out_dir}/json")
    back = df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS).csv(f"{out_dir}/csv")
    return back.orderBy(*order) if order else back


def export_results(spark: SparkSession, data_dir: str, cap: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Export the order count per status as CSV and JSON, returning the CSV read back."""
    from orderlens.plans.dashboard import orders_by_status

    result = orders_by_status(spark, data_dir)
    order = [F.col("total").desc(), F.col("status")]
    return write_result(result, out_dir or work_dir(spark, "export"), cap, order)


EXPORT_RESULTS_SQL = "SELECT status, COUNT(*) AS total FROM purchase_order GROUP BY status ORDER BY total DESC, status"
