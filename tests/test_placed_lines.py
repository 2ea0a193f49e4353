"""New lines joined to new orders as streams, against a comparison of all pairs."""

import json
from datetime import timedelta

import pytest
from helpers import BASE, message, messages, order

from tidemark.operators.envelope import valid_changes
from tidemark.plans.inventory import LINE_IMAGE
from tidemark.session import prepare
from tidemark.sources.tables import read_messages
from tidemark.streaming import order_lines
from tidemark.streaming.sources import landing_stream

HOUR = 3_600_000


def expected(spark, table):
    """(line lsn, order lsn or None) of every pair within an hour."""
    lines, orders = ({(r.lsn, r.order_id, r.commit_ts_ms) for r in valid_changes(table, f"cdc.public.{t}", {"order_id": "string"}).where("op in ('c', 'r')").collect()} for t in ("order_lines", "orders"))
    by_order = {}
    for lsn, key, time in orders:
        by_order.setdefault(key, []).append((lsn, time))
    found = set()
    for lsn, key, time in lines:
        matches = {(lsn, other) for other, at in by_order.get(key, []) if key is not None and abs(at - time) <= HOUR}
        found |= matches or {(lsn, None)}
    return sorted(found, key=str)


def stored(spark, root):
    rows = spark.read.schema(order_lines.PLACED_LINES).parquet(f"{root}/silver/placed_lines").collect()
    return sorted(((r.line_lsn, r.order_lsn) for r in rows), key=str)


def test_whole_log_equals_all_pairs(spark, data_root):
    found = order_lines.stream_lines_with_orders(spark, f"{data_root}/sf0.01").collect()
    assert sorted(((r.line_lsn, r.order_lsn) for r in found), key=str) == expected(spark, read_messages(spark, f"{data_root}/sf0.01"))
    assert any(r.order_lsn is None for r in found) and all(r.customer_id is None for r in found if r.order_lsn is None)


@pytest.mark.parametrize("late", [False, True])
def test_cuts_and_restarts_change_nothing(spark, scratch, late):
    def insert(table, lsn, minutes, image):
        time = int((BASE + timedelta(minutes=minutes)).timestamp() * 1000)
        return message(f"cdc.public.{table}", json.dumps({"op": "c", "after": image, "source": {"lsn": lsn, "ts_ms": time}}).encode(), offset=lsn)

    prepare(spark)
    line = {"line_no": 1, "product_id": 7, "qty": 2, "unit_price": 1.5}
    lines = [insert("order_lines", k, minutes, line | {"order_id": key}) for k, (minutes, key) in enumerate([(0, "a"), (0, "b"), (61, "a"), (120, "c"), (5000, "d"), (10, None)])]
    orders = [insert("orders", 100 + k, minutes, order(key)) for k, (minutes, key) in enumerate([(60, "a"), (61, "b"), (4950, "d"), (5010, "d"), (9000, "e")])]
    parts = [orders, lines, lines[:2]] if late else [lines, orders[:2], orders]  # with replays
    for part in parts:  # each call is a restart
        messages(spark, part).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        order_lines.join_lines_with_orders(spark, landing_stream(spark, f"{scratch}/landing"), scratch)
    waiting = stored(spark, scratch)
    order_lines.join_lines_with_orders(spark, landing_stream(spark, f"{scratch}/landing"), scratch, close=True)
    assert (1, None) not in waiting and stored(spark, scratch) == expected(spark, messages(spark, lines + orders))
    assert stored(spark, scratch) == sorted([(0, 100), (1, None), (2, 100), (3, None), (4, 102), (4, 103), (5, None)], key=str)
