"""Customers over time and proposed customers and products, against DuckDB and a small hand-made case."""

from __future__ import annotations

import pytest

from orderlens.plans import customers as c
from tests.fixtures import ts, write_tables


def test_names_and_texts_match_but_for_case_and_spaces(spark):
    orders = [{"id": i, "customer_id": known, "customer_name": name, "created_at": ts("2026-03-02 00:00:00"), "status": "PENDING"} for i, known, name in [
        (1, None, " LOJA  AÇÃO "), (2, 77, "loja acao"), (3, None, "Twin"), (4, None, "  "), (5, None, None), (6, 1, "Twin"),
    ]]
    branches = [{"id": 1, "name": "Loja Ação", "channel": "VAREJO"}, {"id": 2, "name": "TWIN", "channel": "varejo"}, {"id": 3, "name": "twin ", "channel": "VAREJO"}, {"id": 4, "name": " "}]
    texts = [(1, 7, "Phone X"), (2, 8, "phone  x"), (3, 8, "Other"), (4, None, " PHONE X"), (5, 99, "other"), (6, None, None), (7, None, "new")]
    items = [{"id": i, "purchase_order_id": 1, "product_id": p, "local_market_name": t, "status": "PENDING"} for i, p, t in texts] * 2
    folder = write_tables(spark, {"purchase_order": orders, "customer_branch": branches, "order_item": items, "product": [{"id": 7}, {"id": 8}]})
    assert {r.order_id: (r.customer_id, r.candidates) for r in c.identify_order_customers(spark, folder).collect()} == {
        1: (1, 1), 2: (None, 0), 3: (None, 2), 4: (None, 0), 5: (None, 0)
    }
    assert {r.item_id: tuple(r[1:]) for r in c.resolve_unmapped_items(spark, folder).collect()} == {4: (7, 1, 2), 5: (8, 1, 1), 6: (None, 0, 0), 7: (None, 0, 0)}
    weeks = {(r.week, r.channel): r.total_orders for r in c.orders_by_week_and_channel(spark, folder, "2026-03-02", "2026-03-09").collect()}
    assert weeks == {(w, ch): int((w, ch) == ("2026-03-02", "VAREJO")) for w in ("2026-03-02", "2026-03-09") for ch in ("VAREJO", "varejo", None)}
