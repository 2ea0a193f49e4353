"""Batches applied to the stored order state, their change feed, and key lookups by Bloom filter."""

import pytest
from helpers import envelope, message, order
from pyspark.sql import functions as F

from tidemark.plans.orders import SILVER_SCHEMA, live_orders
from tidemark.sources.tables import bloom_filters, rows_for_keys

TOPIC = "cdc.public.orders"
COLUMNS = SILVER_SCHEMA.names


def change(op, lsn, order_id, **fields):
    image = order(order_id, **fields)
    return message(TOPIC, envelope(op, image if op == "d" else None, None if op == "d" else image, lsn), offset=lsn)


EARLY = [change("c", 10, "kept"), change("c", 11, "moved"), change("c", 12, "gone"), change("c", 13, "late"), change("d", 14, "back"), change("c", 15, "nulled")]
LATE = [
    change("u", 20, "moved", placed_at="2026-02-01T00:00:00Z"),
    change("d", 21, "gone"),
    change("u", 5, "late", total=99.0),  # older than what is stored
    change("c", 10, "kept"),  # a replay
    change("u", 9, "back"),  # from before its delete
    change("u", 22, "nulled", country=None),
    change("c", 23, "new"),
    change("c", 24, "brief"),
    change("d", 25, "brief"),
]


def rows_read(rows):
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_lookup_skips_files_without_the_keys(spark, scratch):
    # made-up ids without any order in them, so that every file spans the whole range
    orders = spark.range(0, 40_000, 1, 8).select(F.sha2(F.col("id").cast("string"), 256).alias("order_id"), (F.col("id") % 20).alias("ds"))
    orders.repartition(8, "ds").write.partitionBy("ds").options(**bloom_filters("order_id")).parquet(f"{scratch}/orders")
    keys = orders.where("ds = 3").limit(30)
    found = rows_for_keys(spark.read.parquet(f"{scratch}/orders"), keys, ["order_id"], "ds")
    assert found.count() == 30
    assert rows_read(found) <= 8_000  # one of 20 files holds the keys; a few more pass the filter by chance
