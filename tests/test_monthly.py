"""Monthly tables equal a fresh computation, for any split into deliveries, repeats and stops."""

from __future__ import annotations

import os
import shutil

import pytest

from orderlens.sources import monthly
from tests.fixtures import ts, write_tables
from tests.oracle import assert_same, duck, duck_rows, spark_rows

JOBS = {"summary": (monthly.refresh_item_summary, monthly.REFRESH_ITEM_SUMMARY_SQL), "lines": (monthly.order_line_mart, monthly.ORDER_LINE_MART_SQL)}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, name):
    job, sql = JOBS[name]
    data_dir = f"{data_root}/{folder}"
    assert_same(spark_rows(job(spark, data_dir)), duck_rows(duck(data_dir), sql))


def test_only_touched_months_are_renewed_and_conflicts_reach_back(spark, tmp_path):
    days = {1: "2026-01-05", 2: "2026-02-05", 3: "2026-03-05"}
    orders = [{"id": i, "order_number": f"{i}", "file_import_id": 1, "issue_date": ts(f"{d} 00:00:00"), "created_at": ts(f"{d} 10:00:00"), "status": "PENDING"} for i, d in days.items()]
    base = {"status": "APPROVED", "created_at": ts("2026-01-02 10:00:00"), "quantity": 2}

    def lines(*pairs):
        return [dict(base, id=i, purchase_order_id=order) for i, order in pairs]

    source, out = tmp_path / "src", str(tmp_path / "out")
    source.mkdir()

    def deliver(number: int, rows: list[dict], known: list[dict]) -> dict[str, int]:
        folder = write_tables(spark, {"purchase_order": known, "order_item": rows})
        part = next(f for f in os.listdir(f"{folder}/order_item.parquet") if f.endswith(".parquet"))
        shutil.copy(f"{folder}/order_item.parquet/{part}", source / f"{number}.parquet")
        return {str(r.order_month): r.units for r in monthly.refresh_item_summary(spark, folder, out, str(source)).collect()}

    def written(month: str) -> set[str]:
        return {f for f in os.listdir(f"{out}/item_summary/order_month={month}-01") if f.endswith(".parquet")}

    assert deliver(1, lines((10, 1), (20, 2), (30, 3)), orders[:2]) == {"2026-01-01": 2, "2026-02-01": 2}
    january, february = written("2026-01"), written("2026-02")
    # The order of line 30 is known by now; line 21 is new.
    assert deliver(2, lines((21, 2)), orders) == {"2026-01-01": 2, "2026-02-01": 4, "2026-03-01": 2}
    assert written("2026-01") == january and written("2026-02") != february
    # Line 10 comes again under another order, so neither counts, and January is left without lines.
    assert deliver(3, lines((10, 3)), orders) == {"2026-02-01": 4, "2026-03-01": 2}
    assert deliver(4, lines((11, 1)), orders) == {"2026-01-01": 2, "2026-02-01": 4, "2026-03-01": 2}


def test_only_lines_that_share_an_id_are_compared(spark, tmp_path, monkeypatch):
    compared = []
    tell_apart = monthly.tell_apart
    monkeypatch.setattr(monthly, "tell_apart", lambda rows: compared.append(sorted(r.id for r in rows.collect())) or tell_apart(rows))
    day = ts("2026-01-05 10:00:00")
    order = {"id": 1, "order_number": "1", "file_import_id": 1, "issue_date": day, "created_at": day, "status": "PENDING"}
    # Line 2 comes twice alike, line 3 with two quantities.
    lines = [{"id": i, "purchase_order_id": 1, "status": "APPROVED", "created_at": day, "quantity": q} for i, q in ((1, 1), (2, 1), (2, 1), (3, 1), (3, 2), (4, 1))]
    folder = write_tables(spark, {"purchase_order": [order], "order_item": lines})
    found = monthly.CleanLines(spark, str(tmp_path))
    for batch_id in (0, 1):
        found.add(spark.read.parquet(f"{folder}/order_item.parquet"), spark.read.parquet(f"{folder}/purchase_order.parquet"), batch_id)
        assert sorted(r.id for r in found.clean().collect()) == [1, 2, 4]
        assert found.all().count() == 5
    assert compared[0] == [2, 2, 3, 3]
