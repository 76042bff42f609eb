"""Filters, joins, aggregates, ordering and set operators over DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# ---------------------------------------------------------------- filters


def filter_optional_equals(df: DataFrame, **equals) -> DataFrame:
    """AND of the equality filters that were supplied.

    Only ``None`` and ``''`` mean "no filter"; ``0`` is a real key.
    """
    for column, value in equals.items():
        if value is None or value == "":
            continue
        df = df.where(F.col(column) == F.lit(value))
    return df


def search_condition(term: str | None, columns: Sequence[str]) -> Column:
    """Case-insensitive substring match on any of ``columns``.

    ``%`` and ``_`` inside the term keep their wildcard meaning.
    """
    if term is None or term == "":
        return F.lit(True)
    pattern = f"%{term}%"
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.col(c).ilike(pattern), F.lit(False))
    return cond


def filter_visible_to(df: DataFrame, user_id: str | None, column: str = "user_id") -> DataFrame:
    """Rows the user owns plus rows with no owner; every row when no user is given."""
    if user_id is None:
        return df
    return df.where((F.col(column) == F.lit(user_id)) | F.col(column).isNull())


# ---------------------------------------------------------------- joins


def lookup(fact: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column, how: str = "left") -> DataFrame:
    """Join a lookup table onto a fact table, keeping facts with null or unknown keys.

    The adaptive planner broadcasts the lookup table only after measuring it
    below ``spark.sql.autoBroadcastJoinThreshold``; otherwise it keeps a
    shuffled join and splits skewed partitions.
    """
    return fact.join(dim, on, how)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the left's key columns are kept."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


# ---------------------------------------------------------------- aggregates


def money_sum(column: Column | str) -> Column:
    """Exact decimal sum of a ``decimal(10,2)`` column, 0 when empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(20,2)")


def count_sum(column: Column | str) -> Column:
    """Integer sum, 0 when empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


# ---------------------------------------------------------------- ordering


def paginate(df: DataFrame, order: Sequence[Column], limit: int, offset: int = 0, max_limit: int | None = None) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of ``df`` under a total order.

    Planned as a bounded top-k (``TakeOrderedAndProject``): each partition keeps
    its best ``offset+limit`` rows, so no full sort or single-task shuffle.
    """
    if max_limit is not None:
        limit = min(int(limit), max_limit)
    limit = max(int(limit), 0)
    ordered = df.orderBy(*order)
    if offset:
        ordered = ordered.offset(int(offset))
    return ordered.limit(limit)


def latest_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group under ``order`` (planned with a group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")
