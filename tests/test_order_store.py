"""Orders kept in the state store, in any file order and after restarts."""

from helpers import as_multiset, messages
from test_streaming import land_in_files, order_log

from tidemark.plans.orders import live_orders
from tidemark.sources.tables import read_messages
from tidemark.streaming.bronze import run_until_caught_up
from tidemark.streaming.order_store import current_orders, start_order_versions, stream_order_versions
from tidemark.streaming.sources import landing_stream


def test_equals_batch_in_any_file_order_and_after_restarts(spark, scratch):
    rows = order_log()
    folder, path = f"{scratch}/landing", f"{scratch}/versions"

    def run():
        run_until_caught_up(start_order_versions(landing_stream(spark, folder, 1), path, f"{scratch}/ckpt"))
        return as_multiset(current_orders(spark, path).collect())

    land_in_files(spark, rows[1::2], folder, 2, seed=5)
    assert run() == as_multiset(live_orders(messages(spark, rows[1::2])).collect())
    land_in_files(spark, rows[::2], folder, 2, seed=6)  # older and newer changes than those before the restart
    whole = as_multiset(live_orders(messages(spark, rows)).collect())
    assert run() == whole
    land_in_files(spark, rows, folder, 1, seed=7)  # all again
    assert run() == whole


def test_stream_of_the_dump_equals_the_batch(spark, data_root):
    for name in ("sf0.001", "odd"):
        source = f"{data_root}/{name}"
        assert as_multiset(stream_order_versions(spark, source).collect()) == as_multiset(live_orders(read_messages(spark, source)).collect())
