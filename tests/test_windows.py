"""Figures of many date windows at once, against one plain query per window."""

from __future__ import annotations

import datetime as dt

import pytest
from orderlens.plans.windows import answer_period_requests
from tests.fixtures import write_tables
from tests.oracle import duck, duck_rows, spark_rows

D = dt.date
WINDOWS = [
    ("whole", D(2025, 1, 1), D(2026, 6, 30)), ("day", D(2025, 7, 3), D(2025, 7, 3)), ("month", D(2025, 5, 1), D(2025, 5, 31)),
    ("joint", D(2025, 5, 1), D(2025, 6, 30)), ("next", D(2025, 6, 1), D(2025, 6, 30)), ("before", D(1, 1, 1), D(2024, 12, 31)),
    ("after", D(2027, 1, 1), D(9999, 12, 31)), ("ever", D(1, 1, 1), D(9999, 12, 31)), ("turned", D(2025, 6, 2), D(2025, 6, 1)),
    ("into", D(2020, 2, 29), D(2025, 3, 1)), ("day", D(2025, 7, 3), D(2025, 7, 3)),
]

FIGURES_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_item),
o AS (SELECT o.id, o.status, CAST(o.created_at AS DATE) AS day, SUM(it.quantity) AS units, SUM(it.value_price_total) AS value
      FROM purchase_order o LEFT JOIN it ON it.purchase_order_id = o.id GROUP BY ALL)
SELECT w.*, COUNT(o.id), COUNT(o.id) FILTER (WHERE o.status = 'APPROVED'), COUNT(o.id) FILTER (WHERE o.status = 'INCONSISTENCY'),
       CAST(ROUND(CAST(100 * COUNT(o.id) FILTER (WHERE o.status = 'APPROVED') AS DECIMAL(20, 6)) / NULLIF(COUNT(o.id), 0), 2) AS DECIMAL(10, 2)),
       COALESCE(SUM(o.units), 0), COALESCE(SUM(o.value), 0)
FROM w LEFT JOIN o ON o.day BETWEEN w.from_date AND w.to_date GROUP BY ALL
"""


def by_window(data_dir: str, windows: list[tuple]) -> dict[tuple, tuple]:
    con = duck(data_dir)
    con.execute("CREATE TABLE w (from_date DATE, to_date DATE)")
    con.executemany("INSERT INTO w VALUES (?, ?)", [list(w) for w in set(windows)])
    return {row[:2]: row[2:] for row in duck_rows(con, FIGURES_SQL)}


def test_no_orders_at_all(spark):
    folder = write_tables(spark, {"period_request": [{"id": 1, "asked_at": dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc), "phrase": "hoje"}]})
    assert spark_rows(answer_period_requests(spark, folder)) == [(1, "2026-01-05", "2026-01-05", 0, 0, 0, None, 0, 0.0)]
