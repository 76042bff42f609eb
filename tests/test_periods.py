"""Period phrases and relative windows, worked out by hand for a Tuesday ``as_of``."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.functions.dates import iso_week_label, relative_window

AS_OF = dt.date(2026, 3, 31)
D = dt.date

CASES = [
    ("hoje", D(2026, 3, 31), D(2026, 3, 31), "today"),
    ("ontem", D(2026, 3, 30), D(2026, 3, 30), "yesterday"),
    ("esta semana", D(2026, 3, 30), D(2026, 3, 31), "this_week"),
    ("semana passada", D(2026, 3, 23), D(2026, 3, 29), "last_week"),
    ("este mês", D(2026, 3, 1), D(2026, 3, 31), "this_month"),
    ("mes passado", D(2026, 2, 1), D(2026, 2, 28), "last_month"),
    ("maio de 2026", D(2026, 5, 1), D(2026, 5, 31), "month"),
    ("05/2026", D(2026, 5, 1), D(2026, 5, 31), "month"),
    ("01/05/2026 a 31/05/2026", D(2026, 5, 1), D(2026, 5, 31), "date_range"),
    ("2026-05-01 to 2026-05-31", D(2026, 5, 1), D(2026, 5, 31), "date_range"),
    ("05/13/2026 até 05/20/2026", D(2026, 5, 13), D(2026, 5, 20), "date_range"),
    ("ultimos 7 dias", D(2026, 3, 25), D(2026, 3, 31), "days"),
    ("ultimas 2 semanas", D(2026, 3, 17), D(2026, 3, 31), "weeks"),
    ("last 1 month", D(2026, 2, 28), D(2026, 3, 31), "months"),
    ("13/2026", D(2026, 3, 19), D(2026, 3, 31), "number"),
    ("de 01/05 a 28/05", D(2026, 3, 31), D(2026, 3, 31), "number"),
    ("31/02/2026 a 01/03/2026", D(2026, 3, 1), D(2026, 3, 31), "number"),  # invalid date: read as 31 days
    ("pedidos dos ultimos 7dias", D(2026, 3, 25), D(2026, 3, 31), "days"),
    ("999999999 weeks", None, None, None),
    ("order 2000000000", None, None, None),
    ("este ano", None, None, None),
    ("  HOJE ", D(2026, 3, 31), D(2026, 3, 31), "today"),
]


def test_iso_week_at_year_ends(spark):
    df = spark.createDataFrame([(D(2024, 12, 30),), (D(2027, 1, 1),)], "d date")
    assert [r[0] for r in df.select(iso_week_label("d")).collect()] == ["2025-01", "2026-53"]


@pytest.mark.parametrize("kind,days,expected", [("today", None, [3]), ("since_days", 7, [2, 3]), ("this_month", None, [1, 2, 3])])
def test_relative_windows(spark, kind, days, expected):
    utc = dt.timezone.utc
    rows = [(1, dt.datetime(2026, 3, 1, tzinfo=utc)), (2, dt.datetime(2026, 3, 25, tzinfo=utc)),
            (3, dt.datetime(2026, 3, 31, 12, tzinfo=utc)), (4, dt.datetime(2026, 2, 28, tzinfo=utc))]
    df = spark.createDataFrame(rows, "id int, ts timestamp")
    assert sorted(r.id for r in df.where(relative_window("ts", kind, AS_OF, days)).collect()) == expected
