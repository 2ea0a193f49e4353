from decimal import Decimal

from helpers import envelope, message, messages, order

from tidemark.operators.contracts import load_contract
from tidemark.plans.bronze import bronze_rows, envelope as envelope_fields
from tidemark.plans.orders import ORDERS_TOPIC, typed_payload, unparseable, unwrap
from tidemark.plans.quality import split_by_contract

T = ORDERS_TOPIC


def odd_messages(spark):
    # Made-up change messages for the test, including malformed and non-UTF-8 values.
    return messages(spark, [
        message(T, envelope("c", after=order("o-1", total="12.50", placed_at="2026-01-05 10:00:00"), lsn=10), {"order_id": "o-1"}, offset=0),
        message(T, envelope("d", before=order("o-1"), lsn=20), {"order_id": "o-1"}, offset=1),
        message(T, None, {"order_id": "o-1"}, offset=2),
        message(T, b'{"before":{"order_id":"o-2"', {"order_id": "o-2"}, offset=3),
        message(T, b"\xff\xfe\x00garbage", {"order_id": "o-3"}, offset=4),
        message(T, b"[1, 2, 3]", None, offset=5),
        message(T, b'{"after":{"order_id":"o-4"}}', {"order_id": "o-4"}, offset=6),
        message(T, envelope("u", after=order("o-5", total="abc", placed_at="05/01/2026"), lsn=30), None, offset=7),
    ])


def test_envelope_flags(spark):
    got = {r.offset: r for r in envelope_fields(odd_messages(spark)).collect()}
    assert len(got) == 8
    assert got[0].op == "c" and not got[0].corrupt and got[0].before is None and '"o-1"' in got[0].after
    assert got[1].op == "d" and got[1].after is None
    assert got[2].op is None and not got[2].corrupt  # tombstone
    assert got[3].corrupt and got[3].op is None and got[3].before is None
    assert got[4].corrupt and got[4].op is None
    assert not got[5].corrupt and got[5].op is None  # valid JSON, but not an object
    assert not got[6].corrupt and got[6].op is None


def test_bronze_rows_keep_every_message(spark):
    rows = {r.offset: r for r in bronze_rows(odd_messages(spark)).collect()}
    assert len(rows) == 8
    assert rows[0].parse_ok and rows[0].raw_value.startswith('{"before"')
    assert not rows[2].parse_ok and rows[2].raw_value is None
    assert not rows[4].parse_ok and rows[4].raw_value is None  # not valid UTF-8
    assert not rows[6].parse_ok and rows[6].raw_value is not None
    assert rows[0].source_lsn == 10 and str(rows[0].ingest_date) == "2026-01-01"


def test_image_text_keeps_member_order(spark):
    row = envelope_fields(odd_messages(spark)).where("offset = 0").first()
    assert row.after.index('"order_id"') < row.after.index('"customer_id"') < row.after.index('"total"')


def test_typed_payload(spark):
    rows = {r.offset: r for r in typed_payload(odd_messages(spark)).collect()}
    assert set(rows) == {0, 1, 7}
    assert rows[0].total == Decimal("12.50") and str(rows[0].placed_at) == "2026-01-05 10:00:00"
    assert rows[1].order_id == "o-1" and rows[1].op == "d"  # image from before
    assert rows[7].total is None and rows[7].placed_at is None


def test_quarantine_holds_unusable_messages(spark):
    bad = {r.offset: r.reason for r in unparseable(odd_messages(spark)).collect()}
    assert bad == {3: "malformed", 4: "malformed", 5: "no_op", 6: "no_op"}


def test_unwrap_tombstones_and_deletes(spark):
    rows = {r.offset: r for r in unwrap(odd_messages(spark)).collect()}
    assert set(rows) == {0, 1, 2, 7}
    assert rows[1]._deleted and not rows[1]._tombstone and rows[1].order_id == "o-1"
    assert rows[2]._tombstone and not rows[2]._deleted and rows[2].order_id == "o-1" and rows[2].op is None
    assert rows[0].placed_at == "2026-01-05 10:00:00"


def test_single_quotes_and_trailing_text_are_malformed(spark):
    # Deliberately malformed values, made up for the test.
    good = envelope("c", after=order("o-1"), lsn=1)
    good = good if isinstance(good, bytes) else good.encode()
    bad = [b"{'op': 'c'}", good + b" tail", good + b"] tail", good + b"," + good, b""]
    log = messages(spark, [message(T, value, None, offset=k) for k, value in enumerate([*bad, good])])
    flags = {r.offset: (r.corrupt, r.op) for r in envelope_fields(log).collect()}
    assert flags == {**{k: (True, None) for k in range(len(bad))}, len(bad): (False, "c")}
    assert [r.offset for r in typed_payload(log).collect()] == [r.offset for r in unwrap(log).collect()] == [len(bad)]


def test_totals_follow_one_rule(spark):
    # Deliberately odd totals, made up for the test.
    totals = {"12.50": "12.50", " 12.5 ": "12.50", "1e3": "1000.00", "1,234.50": None, "NaN": None, "1.5d": None, "": None, True: None, 7: "7.00", 12.345: "12.35"}
    log = messages(spark, [message(T, envelope("c", after=order(f"o-{k}", total=total), lsn=k), None, offset=k) for k, total in enumerate(totals)])
    want = {k: total and Decimal(total) for k, total in enumerate(totals.values())}
    assert {r.offset: r.total for r in typed_payload(log).collect()} == want
    assert {r.offset: r.total for r in unwrap(log).collect()} == want
    flagged = {r.lsn for r in split_by_contract(log, load_contract()).where("array_contains(reasons, 'total_type')").collect()}
    assert flagged == {k for k, total in enumerate(totals) if isinstance(total, str) and want[k] is None}
