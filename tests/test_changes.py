import random

from helpers import envelope, message, messages, order
from pyspark.sql import functions as F

from tidemark.operators.changes import latest_by, previous_by_position
from tidemark.plans.orders import ORDERS_TOPIC, daily_aggregate, latest_versions, live_orders

T = ORDERS_TOPIC


def change_log(spark, shuffle_seed=None):
    rows = [
        # o-1: created, deleted, then a late update with a lower lsn arrives after the delete
        message(T, envelope("c", after=order("o-1", total=10), lsn=100), {"order_id": "o-1"}, offset=0, minutes=0),
        message(T, envelope("d", before=order("o-1", total=10), lsn=300), {"order_id": "o-1"}, offset=1, minutes=1),
        message(T, envelope("u", after=order("o-1", total=11), lsn=200), {"order_id": "o-1"}, offset=2, minutes=2),
        # o-2: deleted, then inserted again with a higher lsn
        message(T, envelope("c", after=order("o-2", total=20), lsn=110), {"order_id": "o-2"}, offset=3),
        message(T, envelope("d", before=order("o-2", total=20), lsn=120), {"order_id": "o-2"}, offset=4),
        message(T, envelope("c", after=order("o-2", total=21, placed_at="2026-01-06T01:00:00+05:00"), lsn=130), {"order_id": "o-2"}, offset=5),
        # o-3: an update moving the order to the next day, replayed
        message(T, envelope("c", after=order("o-3", total=30), lsn=140), {"order_id": "o-3"}, offset=6),
        message(T, envelope("u", after=order("o-3", total=31, placed_at="2026-01-06T09:00:00Z"), lsn=150), {"order_id": "o-3"}, offset=7),
        message(T, envelope("u", after=order("o-3", total=31, placed_at="2026-01-06T09:00:00Z"), lsn=150), {"order_id": "o-3"}, offset=8),
        # null order ids collapse into one latest-version row and never reach silver
        message(T, envelope("c", after=order(None, total=1), lsn=160), None, offset=9),
        message(T, envelope("c", after=order(None, total=2), lsn=170), None, offset=10),
    ]
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(rows)
    return messages(spark, rows)


def test_live_orders_follow_lsn_not_arrival(spark):
    silver = {r.order_id: r for r in live_orders(change_log(spark)).collect()}
    assert set(silver) == {"o-2", "o-3"}
    assert float(silver["o-2"].total) == 21 and str(silver["o-2"].ds) == "2026-01-05"
    assert float(silver["o-3"].total) == 31 and str(silver["o-3"].ds) == "2026-01-06"
    assert silver["o-3"].email_hash is not None and len(silver["o-3"].email_hash) == 64


def test_result_independent_of_arrival_order(spark):
    base = sorted(map(tuple, live_orders(change_log(spark)).collect()))
    for seed in (1, 2, 3):
        assert sorted(map(tuple, live_orders(change_log(spark, seed).repartition(3)).collect())) == base


def test_latest_versions_keep_deletes_and_null_group(spark):
    latest = {r.order_id: r for r in latest_versions(change_log(spark)).collect()}
    assert latest["o-1"].op == "d" and latest["o-1"].lsn == 300
    assert latest[None].lsn == 170 and float(latest[None].total) == 2


def test_gold_counts_live_orders(spark):
    gold = daily_aggregate(live_orders(change_log(spark)))
    assert gold.agg(F.sum("orders")).first()[0] == 2
    assert {str(r.ds) for r in gold.collect()} == {"2026-01-05", "2026-01-06"}


def test_latest_by_breaks_ties_by_payload(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 1, "b"), ("k", 0, "z")], "k string, pos int, v string")
    assert latest_by(df, ["k"], ["pos"], ["v"]).first().v == "b"


def test_previous_by_position_matches_a_plain_scan(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        key = "hot" if rng.random() < 0.5 else f"k{rng.randint(0, 9)}"
        rows.append((key, f"f{rng.randint(0, 5):03d}", rng.randint(0, 10_000), rng.randint(-5, 5)))
    rows = list({(k, f, p): (k, f, p, q) for k, f, p, q in rows}.values())
    df = spark.createDataFrame(rows, "k string, file string, pos int, qty int")
    got = {(r.k, r.file, r.pos): (None if r._prev is None else r._prev.qty)
           for r in previous_by_position(df, ["k"], "file", "pos", ["qty"]).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        prev = None
        for r in seq:
            want[(r[0], r[1], r[2])] = prev
            prev = r[3]
    assert got == want
