"""JSON order documents, well-formed and not. All documents are made up for these tests."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from orderlens.sources.documents import load_order_documents

LINE = {"id": 5, "product_id": None, "local_market_name": 'a "b"\n é漢🙂 ', "quantity": 3, "value_price_total": 12345678.10}
ORDER = {"id": 1, "order_number": " 07 ", "file_import_id": 9, "customer_id": None, "created_at": "2026-01-02T03:04:05.000006Z", "status": "PENDING"}


def test_documents(spark, tmp_path):
    turned = dict(reversed({**ORDER, "id": 4, "items": [dict(reversed(LINE.items()))]}.items()))
    good = [
        json.dumps({**ORDER, "items": [LINE, {**LINE, "id": 6, "quantity": None}]}), json.dumps([{**ORDER, "id": 2, "items": []}, {**ORDER, "id": 3}]),
        f"  {json.dumps([turned], ensure_ascii=False)}\n", "[]",
    ]
    bad = {
        '{"id": 1': "not valid JSON", json.dumps(ORDER) + "}": "not valid JSON", json.dumps(ORDER) * 2: "not valid JSON", "": "not valid JSON", None: "not valid JSON",
        "17": "neither an order nor an array of orders", '"text"': "neither an order nor an array of orders",
    }
    documents = spark.createDataFrame([(t,) for t in [*good, *bad]], "text string")
    rows = {(r.order_id, r.item_id): r for r in load_order_documents(spark, documents, str(tmp_path)).collect()}
    assert sorted(rows, key=str) == [(1, 5), (1, 6), (2, None), (3, None), (4, 5)]
    first = rows[1, 5]
    assert first.order_number == " 07 " and first.local_market_name == LINE["local_market_name"] and first.value_price_total == decimal.Decimal("12345678.10")
    assert first.created_at == dt.datetime(2026, 1, 2, 3, 4, 5, 6) and first.customer_id is None and rows[1, 6].quantity is None
    assert rows[4, 5][4:] == first[4:]
    assert {r.text: r.reason for r in spark.read.parquet(f"{tmp_path}/rejected").collect()} == bad
