"""Data-quality audits and table profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.tables import OrderData

# Declared keys of the order tables: (table, columns, kind) for primary and
# unique keys and required columns, and (table, column, parent table,
# parent column) for foreign keys.
PRIMARY_KEYS = [
    ("purchase_order", ["id"]), ("order_item", ["id"]), ("customer_branch", ["id"]), ("product", ["id"]),
    ("city", ["id"]), ("error_type", ["id"]), ("alert_resolve", ["id"]),
    ("alert_resolve_error_type", ["alert_resolve_id", "error_type_id"]),
]
UNIQUE_KEYS = [("product", ["part_number"]), ("product", ["ean"]), ("alert_resolve", ["purchase_order_id"])]
REQUIRED = [
    ("purchase_order", ["order_number", "file_import_id", "issue_date", "created_at", "status"]),
    ("order_item", ["purchase_order_id", "status", "created_at"]),
    ("customer_branch", ["name", "cnpj", "channel", "state"]),
]
FOREIGN_KEYS = [
    ("purchase_order", "customer_id", "customer_branch", "id"),
    ("order_item", "purchase_order_id", "purchase_order", "id"),
    ("order_item", "product_id", "product", "id"),
    ("order_item", "error_type_id", "error_type", "id"),
    ("customer_branch", "city_id", "city", "id"),
    ("alert_resolve", "purchase_order_id", "purchase_order", "id"),
    ("alert_resolve", "customer_id", "customer_branch", "id"),
    ("alert_resolve_error_type", "alert_resolve_id", "alert_resolve", "id"),
    ("alert_resolve_error_type", "error_type_id", "error_type", "id"),
]


def declared_keys(table: str) -> list[tuple[str, str, list[str]]]:
    """(constraint, target, columns) of every rule on ``table``.

    Rules with one target share their keys: a foreign key looks for its values among the keys of its parent.
    """
    keys = [(f"{t}.{','.join(cols)}:{kind}", f"{t}.{','.join(cols)}", cols) for kind, rules in (("pk", PRIMARY_KEYS), ("unique", UNIQUE_KEYS)) for t, cols in rules if t == table]
    required = [(f"{t}.{c}:not_null", f"{t}.{c}:not_null", [c]) for t, cols in REQUIRED for c in cols if t == table]
    return keys + required + [(f"{t}.{c}:fk", f"{parent}.{key}", [c]) for t, c, parent, key in FOREIGN_KEYS if t == table]


def key_rows(df: DataFrame, table: str) -> DataFrame:
    """(target, key, constraint) for each value that a rule on ``table`` looks at, from one pass over its rows."""
    found = []
    for constraint, target, columns in declared_keys(table):
        row = F.struct(F.lit(target).alias("target"), F.array(*[F.col(c).cast("string") for c in columns]).alias("key"), F.lit(constraint).alias("constraint"))
        column = F.col(columns[0])
        found.append(F.when(column.isNull(), row) if constraint.endswith(":not_null") else F.when(column.isNotNull(), row) if constraint.endswith(":fk") else row)
    return df.select(F.explode(F.array_compact(F.array(*found))).alias("r")).select("r.*")


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the declared primary, unique, not-null and foreign keys, one row per constraint.

    Each table is read once. All its keys and references are counted together,
    first per task, so a value that very many rows share takes one row a task.
    """
    data = OrderData(spark, data_dir)
    tables = [t for t, _ in PRIMARY_KEYS]
    rows = reduce(DataFrame.union, [key_rows(data.table(t), t) for t in tables])
    counts = rows.groupBy("target", "key", "constraint").agg(F.count(F.lit(1)).alias("n"))
    # A key has one entry per rule that looks at it.
    together = counts.groupBy("target", "key").agg(F.collect_list(F.struct("constraint", "n")).alias("uses"))
    known = F.exists("uses", lambda u: u["constraint"].endswith(":pk"))
    repeated = F.exists("key", lambda k: k.isNull()) | (F.col("use.n") > 1)
    broken = F.when(F.col("use.constraint").endswith(":fk"), ~F.col("known")).otherwise(F.col("use.constraint").endswith(":not_null") | repeated)
    violations = together.select("key", known.alias("known"), F.explode("uses").alias("use")).where(broken)
    violations = violations.groupBy(F.col("use.constraint").alias("constraint")).agg(F.sum("use.n").alias("violations"))
    rules = [(name, t, name.rsplit(":", 1)[1]) for t in tables for name, _, _ in declared_keys(t)]
    return spark.createDataFrame(rules, "constraint string, table_name string, kind string").join(violations, "constraint", "left").select(
        "constraint", "table_name", "kind", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )


def constraint_audit_sql() -> str:
    """The same audit as one DuckDB/ANSI SQL statement."""
    selects = []
    for kind, keys in (("pk", PRIMARY_KEYS), ("unique", UNIQUE_KEYS)):
        for table, cols in keys:
            cl = ", ".join(cols)
            nulls = " OR ".join(f"{c} IS NULL" for c in cols)
            selects.append(
                f"SELECT '{table}.{','.join(cols)}:{kind}' AS constraint, '{table}' AS table_name, '{kind}' AS kind, "
                f"CAST(COALESCE(SUM(n) FILTER (WHERE n > 1 OR has_null), 0) AS BIGINT) AS violations "
                f"FROM (SELECT {cl}, ({nulls}) AS has_null, COUNT(*) AS n FROM {table} GROUP BY ALL)"
            )
    for table, cols in REQUIRED:
        for c in cols:
            selects.append(
                f"SELECT '{table}.{c}:not_null', '{table}', 'not_null', COUNT(*) FILTER (WHERE {c} IS NULL) FROM {table}"
            )
    for table, col, parent, parent_col in FOREIGN_KEYS:
        selects.append(
            f"SELECT '{table}.{col}:fk', '{table}', 'fk', COUNT(*) FROM {table} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {parent_col} FROM {parent} WHERE {parent_col} IS NOT NULL)"
        )
    return "\nUNION ALL\n".join(selects)


CONSTRAINT_AUDIT_SQL = constraint_audit_sql()


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column, in schema order: type, null count, one sample value; plus the row count.

    One aggregate pass: the counts are partial aggregates and the samples
    are taken together from one row, so they describe the same record.
    """
    fields = df.schema.fields
    sample = F.first(F.struct(*[F.col(f.name).cast("string").alias(f"c{i}") for i, f in enumerate(fields)]))
    agg = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        sample.alias("sample"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)],
    )
    per_column = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"n{i}").alias("null_count"),
                F.col("sample")[f"c{i}"].alias("sample"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(F.lit(table_name).alias("table_name"), "row_count", F.explode(per_column).alias("c")).select(
        "table_name", F.col("c.position").cast("int").alias("position"), "c.column_name", "c.data_type",
        "row_count", F.col("c.null_count").cast("bigint").alias("null_count"), "c.sample",
    )


def table_profile(spark: SparkSession, data_dir: str, table: str = "purchase_order") -> DataFrame:
    """Profile one table of the data folder."""
    return profile(OrderData(spark, data_dir).table(table), table)
