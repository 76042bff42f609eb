"""Period spines and gap filling.

A spine holds one row per period between two dates. Its size is bounded by
the requested range (days, weeks, months or years), never by the data, so
joining it to a per-period aggregate is a small join.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.dates import LABEL_FORMATS, DateLike, as_date

_STEP = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH", "year": "INTERVAL 1 YEAR"}


def period_spine(spark: SparkSession, date_from: DateLike, date_to: DateLike, granularity: str) -> DataFrame:
    """Every period label from the period holding ``from`` up to ``to``.

    Columns: ``period_start`` (date) and ``period`` (label). Empty when the
    truncated start lies after ``to``.
    """
    lo, hi = as_date(date_from), as_date(date_to)
    schema = T.StructType([T.StructField("period_start", T.DateType()), T.StructField("period", T.StringType())])
    start = truncate_date(lo, granularity) if lo else None
    if lo is None or hi is None or start > hi:
        return spark.createDataFrame([], schema)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(hi), F.expr(_STEP[granularity]))).alias("period_start")
    ).select("period_start", F.date_format("period_start", LABEL_FORMATS[granularity]).alias("period"))


def truncate_date(day: dt.date, granularity: str) -> dt.date:
    """Start of the day, ISO week (Monday), month or year holding ``day``."""
    if granularity == "day":
        return day
    if granularity == "week":
        return day - dt.timedelta(days=day.weekday())
    if granularity == "month":
        return day.replace(day=1)
    return day.replace(month=1, day=1)


def gap_fill(
    spine: DataFrame,
    measures: DataFrame,
    key: str,
    zero: dict[str, object],
    spine_key: str = "period",
) -> DataFrame:
    """Left-join per-period ``measures`` onto the spine; missing measures become ``zero``."""
    joined = spine.join(measures, spine[spine_key] == measures[key], "left")
    cols = [spine[spine_key].alias(key)]
    for c in measures.columns:
        if c == key:
            continue
        if c in zero:
            cols.append(F.coalesce(measures[c], F.lit(zero[c]).cast(measures.schema[c].dataType)).alias(c))
        else:
            cols.append(measures[c])
    return joined.select(*cols)
