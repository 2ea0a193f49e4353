import random

from helpers import as_multiset, envelope, message, messages, order

from tidemark.plans.inventory import order_lines_current
from tidemark.plans.orders import ORDERS_TOPIC, daily_aggregate, live_orders
from tidemark.streaming.bronze import fanout_writer, read_fanout, read_bronze, run_until_caught_up, start_bronze
from tidemark.streaming.order_lines import stream_order_lines_current
from tidemark.streaming.sources import landing_stream

T = ORDERS_TOPIC
S = "cdc.inventory.stock_levels"


def order_log():
    rows, off = [], 0
    for i in range(30):
        oid = f"o-{i}"
        day = f"2026-01-{1 + i % 5:02d}T10:00:00Z"
        rows.append(message(T, envelope("c", after=order(oid, total=i, placed_at=day, country="US" if i % 2 else "DE"), lsn=1000 + i), offset=off, minutes=i)); off += 1
        if i % 3 == 0:  # update that moves the order to another day
            rows.append(message(T, envelope("u", after=order(oid, total=i + 1, placed_at="2026-01-09T10:00:00Z"), lsn=2000 + i), offset=off, minutes=100 + i)); off += 1
        if i % 4 == 0:
            rows.append(message(T, envelope("d", before=order(oid), lsn=3000 + i), offset=off, minutes=200 + i)); off += 1
        if i % 8 == 0:  # late update with a lower lsn, after the delete
            rows.append(message(T, envelope("u", after=order(oid, total=99), lsn=1500 + i), offset=off, minutes=300 + i)); off += 1
        if i % 12 == 0:  # re-insert with a higher lsn
            rows.append(message(T, envelope("c", after=order(oid, total=7), lsn=4000 + i), offset=off, minutes=400 + i)); off += 1
    return rows


def land_in_files(spark, rows, folder, files, seed):
    rows = list(rows)
    random.Random(seed).shuffle(rows)
    for n in range(files):
        messages(spark, rows[n::files]).coalesce(1).write.mode("append").parquet(folder)


def test_bronze_restart_adds_nothing_twice(spark, scratch):
    rows = order_log()
    land_in_files(spark, rows[:20], f"{scratch}/landing", 2, seed=1)
    run_until_caught_up(start_bronze(landing_stream(spark, f"{scratch}/landing"), f"{scratch}/bronze", f"{scratch}/ckpt"))
    land_in_files(spark, rows[20:], f"{scratch}/landing", 2, seed=2)
    for _ in range(2):
        run_until_caught_up(start_bronze(landing_stream(spark, f"{scratch}/landing"), f"{scratch}/bronze", f"{scratch}/ckpt"))
    got = read_bronze(spark, f"{scratch}/bronze")
    assert got.count() == len(rows)
    assert got.select("topic", "partition", "offset").distinct().count() == len(rows)


def test_fanout_retry_is_idempotent(spark, scratch):
    rows = order_log()
    batch = messages(spark, rows).selectExpr("topic", "partition", "offset", "'c' AS op", "1L AS event_ts_ms", "true AS parse_ok")
    dests = [f"{scratch}/a", f"{scratch}/b"]
    write = fanout_writer(dests)
    write(batch, 0)
    write(batch, 0)  # the same micro-batch again
    write(batch.limit(3), 1)
    out = read_fanout(spark, dests)
    assert out.count() == 2 * (len(rows) + 3)
    assert out.groupBy("destination").count().count() == 2


def test_message_stream_reads_a_folder_of_part_files(spark, data_root, scratch):
    from tidemark.streaming.sources import message_stream

    messages = spark.read.parquet(f"{data_root}/sf0.001/cdc_messages.parquet")
    messages.repartition(3).write.parquet(f"{scratch}/cdc_messages.parquet")
    query = message_stream(spark, scratch, 1).writeStream.format("memory").queryName("from_folder").option("checkpointLocation", f"{scratch}/marks").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("from_folder").count() == messages.count()


def test_streamed_order_lines_equal_batch_with_one_file_per_batch(spark, data_root, scratch):
    rows = spark.read.parquet(f"{data_root}/sf0.001/cdc_messages.parquet")
    rows.repartition(4).write.parquet(f"{scratch}/cdc_messages.parquet")
    got = stream_order_lines_current(spark, scratch, f"{scratch}/warehouse", max_files_per_trigger=1)
    want = as_multiset(order_lines_current(spark, scratch).collect())
    assert as_multiset(got.collect()) == want and want
    assert got.count() == stream_order_lines_current(spark, scratch, f"{scratch}/warehouse").count()  # restarted without new input
