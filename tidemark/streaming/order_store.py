"""Silver orders from a stream whose latest versions live in Spark's state store.

The stream is an aggregate: each order's change with the greatest source position,
deletes included. Spark keeps it as keyed state, and each micro-batch appends the
versions of the orders that it names. No stored file is looked up or rewritten for a
batch, so its cost depends on its own changes alone. Replays and late changes don't
alter the state, and a late update can't bring a deleted order back.

The appended versions are the durable result; the current one of an order has the
greatest position. A retried micro-batch replaces its own folder.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.changes import latest_by
from tidemark.plans.orders import ORDERS_TOPIC, SILVER_SCHEMA
from tidemark.session import prepare, run_dir
from tidemark.streaming.bronze import run_until_caught_up, with_trigger
from tidemark.streaming.orders import STATE_PAYLOAD, STATE_SCHEMA, batch_versions
from tidemark.streaming.sources import message_stream

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, which holds more than fits into memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_order_versions(messages: DataFrame, path: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Stream order changes through the state store and append the latest versions to ``path``."""

    def append(versions: DataFrame, batch_id: int) -> None:
        versions.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    latest = batch_versions(messages.where(F.col("topic") == ORDERS_TOPIC)).select(*STATE_SCHEMA.names)
    with rocksdb_state(messages.sparkSession):
        return with_trigger(latest.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint), interval).start()


def current_orders(spark: SparkSession, path: str) -> DataFrame:
    """Silver orders: the live ones among the latest versions in ``path``."""
    versions = spark.read.schema(STATE_SCHEMA).parquet(path)
    return latest_by(versions, ["order_id"], ["lsn"], STATE_PAYLOAD).where(F.col("op") != "d").select(*SILVER_SCHEMA.names)


def stream_order_versions(spark: SparkSession, source_dir: str, warehouse: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the change dump through the state store until caught up; return silver orders."""
    prepare(spark)
    root = warehouse or run_dir(spark, "order_versions")
    run_until_caught_up(start_order_versions(message_stream(spark, source_dir, max_files_per_trigger), f"{root}/silver/order_versions", f"{root}/_checkpoints/order_versions"))
    return current_orders(spark, f"{root}/silver/order_versions")
