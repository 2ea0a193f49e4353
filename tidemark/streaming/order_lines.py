"""Order lines kept current from the change stream."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.changes import apply_changes, latest_by
from tidemark.operators.envelope import CAPTURED_TOPICS, valid_changes
from tidemark.plans.inventory import LINE_IMAGE
from tidemark.session import prepare, run_dir
from tidemark.streaming.bronze import run_until_caught_up
from tidemark.streaming.sources import MESSAGE_SCHEMA, file_stream, message_stream

KEY, VALUES = ["order_id", "line_no"], ["op", "product_id", "qty", "unit_price"]
VERSIONS = "order_id string, line_no int, lsn bigint, op string, product_id bigint, qty int, unit_price decimal(18,2), batch_id bigint"


def store_versions(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store the last change that a micro-batch has of each line, deletes included.

    Every batch has a folder of its own, so a batch costs what it brings, and a
    retried one replaces its rows.
    """
    changes = valid_changes(batch, CAPTURED_TOPICS["order_lines"], LINE_IMAGE)
    latest_by(changes, KEY, ["lsn"], VALUES).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def current_versions(spark: SparkSession, path: str) -> DataFrame:
    """Order lines as of the last micro-batch: the greatest lsn of each line, unless a delete."""
    versions = spark.read.schema(VERSIONS).parquet(path)
    return apply_changes(versions, KEY, ["lsn"], VALUES).select(*KEY, "product_id", "qty", "unit_price", "lsn")


def stream_order_lines_current(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the change dump into stored line versions until caught up; return the current lines."""
    prepare(spark)
    root = warehouse or run_dir(spark, "order_lines")
    path = f"{root}/silver/order_line_versions"
    spark.createDataFrame([], VERSIONS).write.mode("append").partitionBy("batch_id").parquet(path)
    lines = message_stream(spark, source_dir, max_files_per_trigger).where(F.col("topic") == CAPTURED_TOPICS["order_lines"])
    writer = lines.writeStream.foreachBatch(lambda batch, number: store_versions(batch, number, path))
    run_until_caught_up(writer.option("checkpointLocation", f"{root}/_checkpoints/order_lines").trigger(availableNow=True).start())
    return current_versions(spark, path)


PLACED_LINES = "line_lsn bigint, order_id string, line_no int, product_id bigint, qty int, unit_price decimal(18,2), order_lsn bigint, customer_id string, currency string"
END_OF_TIME = datetime(2999, 1, 1, tzinfo=timezone.utc)


def _inserts(messages: DataFrame, topic: str, fields: dict[str, str], lateness: str, prefix: str) -> DataFrame:
    """Each insert of a topic once, with its commit time as event time."""
    rows = valid_changes(messages, topic, fields).where(F.col("op").isin("c", "r"))
    named = rows.select(F.timestamp_millis("commit_ts_ms").alias(f"{prefix}_time"), F.col("lsn").alias(f"{prefix}_lsn"), *fields)
    return named.withWatermark(f"{prefix}_time", lateness).dropDuplicates([f"{prefix}_lsn", f"{prefix}_time"])


def lines_with_orders(messages: DataFrame, within: str = "1 hour", lateness: str = "30 days") -> DataFrame:
    """New lines joined to the new orders that were committed at most ``within`` before or after, as a stream.

    Either can arrive first. State is kept for ``lateness``, the longest time that a
    message may take from its commit to its arrival; then a line without an order comes
    out alone, and lines and orders that can match no more are forgotten.
    """
    lines = _inserts(messages, CAPTURED_TOPICS["order_lines"], LINE_IMAGE, lateness, "line")
    orders = _inserts(messages, CAPTURED_TOPICS["orders"], {"order_id": "string", "customer_id": "string", "currency": "string"}, lateness, "order")
    near = F.expr(f"order_time between line_time - interval {within} and line_time + interval {within}")
    joined = lines.join(orders.withColumnRenamed("order_id", "_order"), (F.col("order_id") == F.col("_order")) & near, "left_outer")
    return joined.select(*T.StructType.fromDDL(PLACED_LINES).names)


def closing_messages(spark: SparkSession) -> DataFrame:
    """An insert of a line and of an order at the end of time: after them, no line waits for its order any more."""
    rows = []
    for table in ("order_lines", "orders"):
        value = json.dumps({"after": {}, "op": "c", "source": {"lsn": -1, "ts_ms": int(END_OF_TIME.timestamp() * 1000)}})
        rows.append((None, value.encode(), CAPTURED_TOPICS[table], 0, -1, END_OF_TIME))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def join_lines_with_orders(spark: SparkSession, messages: DataFrame, root: str, close: bool = False, **limits: str) -> None:
    """Append joined lines to ``root``/silver/placed_lines until all messages are read; a further call goes on from there.

    With ``close``, the input has ended for good, and lines that still wait come out alone.
    """
    ends = f"{root}/_ends"
    closing_messages(spark).limit(0).write.mode("append").parquet(ends)
    for ended in [False, True] if close else [False]:
        if ended:
            closing_messages(spark).coalesce(1).write.mode("append").parquet(ends)
        joined = lines_with_orders(messages.union(file_stream(spark, ends)), **limits)
        writer = joined.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{root}/_checkpoints/placed_lines")
        run_until_caught_up(writer.trigger(availableNow=True).start(f"{root}/silver/placed_lines"))


def stream_lines_with_orders(spark: SparkSession, source_dir: str, warehouse: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Join new lines to new orders while both arrive, to the end of the input; return the stored rows."""
    root = warehouse or run_dir(prepare(spark), "placed_lines")
    join_lines_with_orders(spark, message_stream(spark, source_dir, max_files_per_trigger), root, close=True)
    return spark.read.schema(PLACED_LINES).parquet(f"{root}/silver/placed_lines")
