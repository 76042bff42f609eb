"""Property tests of the distributed operators against plain Python on random, skewed inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators.sequence import previous_max, previous_non_null
from orderlens.operators.stats import exact_median

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# One hot key holds most rows; values repeat so ties are common.
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(-5, 5)), min_size=1, max_size=300
)


@SETTINGS
@given(rows=rows_strategy)
def test_exact_median_matches_numpy(spark, rows):
    df = spark.createDataFrame(rows, "k string, v long").repartition(7)
    got = {r["k"]: r["median"] for r in exact_median(df, "k", "v").collect()}
    frame = pd.DataFrame(rows, columns=["k", "v"])
    expected = {k: float(np.median(g["v"])) for k, g in frame.groupby("k", dropna=False)}
    expected = {(None if isinstance(k, float) and np.isnan(k) else k): v for k, v in expected.items()}
    assert got == expected


seq_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "x", None]), st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=300
)


@SETTINGS
@given(rows=seq_strategy)
def test_previous_non_null_matches_shifted_fill(spark, rows):
    data = [(k, i, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, pos long, v long").repartition(5)
    got = {r["pos"]: r["prev"] for r in previous_non_null(df, "k", ["pos"], "v", "prev", F.floor(F.col("pos") / 7)).collect()}
    expected = {}
    last = {}
    for k, pos, v in data:
        expected[pos] = last.get(k)
        if v is not None:
            last[k] = v
    assert got == expected


def test_ordered_scans_of_two_million_wide_rows(spark):
    """One key holds a third of the rows; the scans equal plain windows."""
    wide = F.repeat(F.sha2(F.col("id").cast("string"), 256), 2)
    df = spark.range(2_000_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("k"), F.col("id").alias("pos"),
        F.when(F.xxhash64("id") % 4 == 0, F.xxhash64("id", F.lit(1)) % 1000).alias("v"), wide.alias("payload"),
    ).repartition(7, "payload")
    chunk = F.floor(F.col("pos") / 100_000)
    earlier = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    got = previous_non_null(df, "k", ["pos"], "v", "prev", chunk)
    assert got.withColumn("plain", F.last("v", ignorenulls=True).over(earlier)).where("not prev <=> plain").count() == 0
    got = previous_max(df, ["pos"], "v", "most", chunk)
    assert got.withColumn("plain", F.max("v").over(Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, -1))).where("not most <=> plain").count() == 0


@SETTINGS
@given(values=st.lists(st.integers(-1000, 1000), min_size=1, max_size=300))
def test_previous_max_matches_running_max(spark, values):
    data = [(i // 50, i % 50, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "f long, r long, v long").repartition(6)
    got = {(r["f"], r["r"]): r["m"] for r in previous_max(df, ["f", "r"], "v", "m", F.struct("f", F.floor(F.col("r") / 7).alias("b"))).collect()}
    top, expected = None, {}
    for f, r, v in data:
        expected[(f, r)] = top
        top = v if top is None else max(top, v)
    assert got == expected


@SETTINGS
@given(
    start=st.dates(min_value=__import__("datetime").date(2020, 1, 1), max_value=__import__("datetime").date(2030, 12, 31)),
    days=st.integers(0, 400),
    grain=st.sampled_from(["day", "week", "month", "year"]),
)
def test_period_spine_matches_python(spark, start, days, grain):
    import datetime as dt

    from orderlens.operators.calendar import period_spine, truncate_date

    end = start + dt.timedelta(days=days)
    got = [r["period"] for r in period_spine(spark, start, end, grain).orderBy("period_start").collect()]
    fmt = {"day": "%Y-%m-%d", "week": "%Y-%m-%d", "month": "%Y-%m", "year": "%Y"}[grain]
    expected, d = [], start
    while d <= end:
        label = truncate_date(d, grain).strftime(fmt)
        if not expected or expected[-1] != label:
            expected.append(label)
        d += dt.timedelta(days=1)
    assert got == expected


@SETTINGS
@given(days=st.lists(st.dates(), min_size=1, max_size=40))
def test_iso_week_label_matches_isocalendar(spark, days):
    from orderlens.functions.dates import iso_week_label

    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(iso_week_label("d")).collect()]
    assert got == [f"{d.isocalendar()[0]}-{d.isocalendar()[1]:02d}" for d in days]
