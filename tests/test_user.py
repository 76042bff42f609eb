"""User report functions and pandas logic run as Spark work."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens.plans import user
from tests.oracle import assert_same, duck, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_and_pandas_match_duckdb(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    assert_same(spark_rows(user.user_report(spark, data_dir)), duck_rows(con, user.USER_REPORT_SQL))
    assert_same(spark_rows(user.user_pandas(spark, data_dir)), duck_rows(con, user.USER_PANDAS_SQL))


def test_report_window_and_checks(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = user.user_report(spark, data_dir, date_from="2026-01-01", date_to="2026-01-31").collect()
    assert rows and all(str(r["day"]).startswith("2026-01") for r in rows)
    with pytest.raises(TypeError):
        user.user_report(spark, data_dir, fn=lambda data, lo, hi: 42)


def test_batch_mode(spark, data_root):
    def tag(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"purchase_order_id": batch["purchase_order_id"], "big": batch["quantity"].fillna(0) > 100})

    data_dir = f"{data_root}/sf0.001"
    out = user.user_pandas(spark, data_dir, fn=tag, schema="purchase_order_id long, big boolean", mode="batch")
    from orderlens.tables import OrderData

    items = OrderData(spark, data_dir).items()
    assert out.count() == items.count()
    assert out.where("big").count() == items.where(F.coalesce(F.col("quantity"), F.lit(0)) > 100).count()


def test_groups_stay_whole_across_frames():
    # made-up lines; order 2 runs over three frames, and the last lines have no order
    frames = [pd.DataFrame({"k": k, "v": range(len(k))}) for k in ([1, 1, 2], [2, 2], [2, 3, 3], [4], [None, None], [None])]
    cut = list(user.whole_groups(iter(frames), ["k"]))
    assert sum(len(f) for f in cut) == 12
    seen = [key for f in cut for key in f["k"].astype("float64").fillna(-1).unique()]
    assert sorted(seen) == [-1, 1, 2, 3, 4]


def test_order_shape_takes_many_orders_at_once():
    lines = pd.DataFrame({"purchase_order_id": [1, 1, 2, 3], "value_price_total": [3.0, 1.0, None, 5.0]})
    found = user.order_shape(lines).astype(object).where(lambda f: f.notna(), None)
    assert found.to_numpy().tolist() == [[1, 2, 4.0, 0.75, 0.625], [2, 1, 0.0, None, None], [3, 1, 5.0, 1.0, 1.0]]
