"""Streaming monitors: hourly change counts, replay-free bronze and negative-stock alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.changes import latest_by, previous_by_position
from tidemark.operators.envelope import CAPTURED_TOPICS, parse_envelope, valid_changes
from tidemark.plans.inventory import BINLOG_ORDER, STOCK_IMAGE
from tidemark.session import prepare, run_dir
from tidemark.sources.tables import overwrite_mode, partition_values, prune, replace_partitions
from tidemark.streaming.bronze import run_until_caught_up, with_trigger
from tidemark.streaming.orders import create_table
from tidemark.streaming.sources import message_stream

# ------------------------------------------------------------- hourly counts

COUNTS_SCHEMA = "topic string, window_start timestamp, window_end timestamp, changes bigint, batch_id bigint"


def windowed_change_counts(messages: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Changes per topic in one-hour commit-time windows, replays counted once.

    The watermark trails the latest commit time by ``lateness``: changes later
    than that are dropped, and replay-detection and window state older than it
    is released, so state stays bounded however long the stream runs.
    """
    env = parse_envelope(messages).where(F.col("parse_ok"))
    events = env.select(
        "topic", "source_lsn", "source_file", "source_pos",
        F.timestamp_millis("commit_ts_ms").alias("event_time"),
    ).where(F.col("event_time").isNotNull())
    once = events.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(
        ["topic", "source_lsn", "source_file", "source_pos"]
    )
    return once.groupBy("topic", F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("changes")).select(
        "topic", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "changes"
    )


def counts_writer(path: str):
    """Append each batch's updated window counts under ``batch_id=<n>`` (replaced on retry)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Each window's latest count: the value from the last batch that updated it."""
    log = spark.read.schema(COUNTS_SCHEMA).parquet(path)
    latest = latest_by(log, ["topic", "window_start"], ["batch_id"], ["window_end", "changes"])
    return latest.select("topic", "window_start", "window_end", "changes")


def stream_change_counts_windowed(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    prepare(spark)
    root = warehouse or run_dir(spark, "change_counts")
    counts = windowed_change_counts(message_stream(spark, source_dir, max_files_per_trigger))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(counts_writer(f"{root}/monitoring/change_counts"))
        .option("checkpointLocation", f"{root}/_checkpoints/change_counts")
    )
    run_until_caught_up(with_trigger(writer, None).start())
    return read_counts(spark, f"{root}/monitoring/change_counts")


# ------------------------------------------------------------- replay-free bronze

DEDUP_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("message_ts", T.TimestampType()),
        T.StructField("parse_ok", T.BooleanType()),
        T.StructField("key_hash", T.StringType()),
        T.StructField("value_hash", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
DEDUP_COLUMNS = ["topic", "partition", "offset", "message_ts", "parse_ok"]
IDENTITY = ["topic", "key_hash", "value_hash"]
ARRIVAL = ["message_ts", "partition", "offset"]


def append_batch(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Write a micro-batch's rows into their partitions of ``table``, which include ``batch_id``.

    A dynamic overwrite replaces exactly this batch's partitions, so a retried
    batch leaves the same rows, and the catalog learns the new partitions.
    """
    data = rows.select(*spark.table(table).columns)
    with overwrite_mode(data.sparkSession, "dynamic"):
        data.write.insertInto(table, overwrite=True)


def _identity_join(left: DataFrame, right: DataFrame) -> DataFrame:
    cond = None
    for c in IDENTITY:
        e = left[c].eqNullSafe(right[f"_s_{c}"])
        cond = e if cond is None else cond & e
    return left.join(right, cond, "left")


def dedup_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str, window: timedelta) -> None:
    """Append a batch's first deliveries and tombstones; replays of stored messages are dropped.

    A message is its (topic, key, value); the earliest delivery (timestamp,
    then partition, then offset) is kept. Stored deliveries are looked up
    only in the ingest days within ``window`` of the batch, since replays
    arrive within that time of the first delivery. When a batch holds an
    earlier delivery than the stored one (files read out of order), the
    stored row is removed by rewriting its partition.
    """
    env = parse_envelope(batch).select(
        "topic", "partition", "offset", F.col("timestamp").alias("message_ts"), "parse_ok",
        F.sha2("key", 256).alias("key_hash"), F.sha2("value", 256).alias("value_hash"),
        F.to_date("timestamp").alias("ingest_date"),
    )
    tombstones = env.where(F.col("value_hash").isNull())
    firsts = latest_by(
        env.where(F.col("value_hash").isNotNull()).select(
            *IDENTITY, *[(-F.unix_micros("message_ts") if c == "message_ts" else -F.col(c)).alias(f"_n_{c}") for c in ARRIVAL],
            "parse_ok", "ingest_date", "message_ts", "partition", "offset",
        ),
        IDENTITY, [f"_n_{c}" for c in ARRIVAL], ["parse_ok", "ingest_date", "message_ts", "partition", "offset"],
    ).checkpoint()
    span = firsts.agg(F.min("ingest_date").alias("lo"), F.max("ingest_date").alias("hi")).first()
    new_rows = firsts
    displaced = None
    if span["lo"] is not None:
        lo, hi = span["lo"] - window, span["hi"] + window
        stored = spark.table(table).where(
            F.col("ingest_date").between(F.lit(lo), F.lit(hi)) & (F.col("batch_id") != batch_id)
            & F.col("value_hash").isNotNull()
        ).select(
            *[F.col(c).alias(f"_s_{c}") for c in IDENTITY],
            F.struct(*ARRIVAL).alias("_s_arrival"), F.col("ingest_date").alias("_s_date"),
            F.col("batch_id").alias("_s_batch"), F.col("partition").alias("_s_partition"), F.col("offset").alias("_s_offset"),
        )
        j = _identity_join(firsts, stored).checkpoint()
        earlier = F.struct(*ARRIVAL) < F.col("_s_arrival")
        new_rows = j.where(F.col("_s_arrival").isNull() | earlier)
        displaced = j.where(F.col("_s_arrival").isNotNull() & earlier)
    out = new_rows.select(
        "topic", "partition", "offset", "message_ts", "parse_ok", "key_hash", "value_hash", "ingest_date"
    ).unionByName(tombstones.select("topic", "partition", "offset", "message_ts", "parse_ok", "key_hash", "value_hash", "ingest_date"))
    append_batch(spark, table, out.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
    if displaced is not None and displaced.limit(1).count():
        gone = displaced.select(F.col("_s_date").alias("ingest_date"), F.col("_s_batch").alias("batch_id"),
                                F.col("_s_partition").alias("partition"), F.col("_s_offset").alias("offset"), "topic")
        parts = gone.select("ingest_date", "batch_id").distinct().checkpoint()
        current = prune(spark.table(table), "ingest_date", partition_values(parts, "ingest_date")).join(
            parts, ["ingest_date", "batch_id"], "left_semi"
        )
        remaining = current.join(gone, ["topic", "partition", "offset", "ingest_date", "batch_id"], "left_anti")
        replace_partitions(spark, table, remaining, ["ingest_date", "batch_id"], parts, reads_target=True)


def start_dedup(messages: DataFrame, table: str, checkpoint: str, window: timedelta = timedelta(days=2),
                interval: str | None = None) -> StreamingQuery:
    spark = messages.sparkSession
    writer = messages.writeStream.foreachBatch(
        lambda batch, batch_id: dedup_batch(spark, batch, batch_id, table, window)
    ).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def stream_bronze_dedup(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the change dump into a replay-free bronze table until caught up; read it back."""
    prepare(spark)
    root = warehouse or run_dir(spark, "bronze_dedup")
    table = create_table(spark, "bronze.changes_once", f"{root}/bronze/changes_once", DEDUP_SCHEMA, ["ingest_date", "batch_id"])
    run_until_caught_up(start_dedup(message_stream(spark, source_dir, max_files_per_trigger), table, f"{root}/_checkpoints/dedup"))
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*DEDUP_COLUMNS)


# ------------------------------------------------------------- negative-stock alerts

STOCK_KEY = ["product_id", "warehouse"]
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_pos", T.LongType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("alert_at", T.TimestampType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_pos", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("commit_ts", T.TimestampType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
ALERT_COLUMNS = ["product_id", "warehouse", "source_file", "source_pos", "qty", "alert_at"]


def stock_changes(messages: DataFrame) -> DataFrame:
    """Valid stock changes with a full key, each binlog position once."""
    ch = valid_changes(messages, CAPTURED_TOPICS["stock_levels"], STOCK_IMAGE).where(
        F.col("product_id").isNotNull() & F.col("warehouse").isNotNull()
    ).select(*STOCK_KEY, *BINLOG_ORDER, "op", "qty", F.timestamp_millis("commit_ts_ms").alias("commit_ts"))
    return latest_by(ch, [*STOCK_KEY, *BINLOG_ORDER], [], ["op", "qty", "commit_ts"])


def negative_alerts(changes: DataFrame, keep=None) -> DataFrame:
    """c, r or u changes taking a key below zero: the previous change was non-negative, a delete, or none.

    ``keep`` restricts which changes may raise an alert (others still serve
    as the previous change of the next one).
    """
    prev = previous_by_position(changes, STOCK_KEY, "source_file", "source_pos", ["op", "qty"])
    starts = prev.where(
        F.col("op").isin("c", "r", "u") & (F.col("qty") < 0)
        & (F.col("_prev").isNull() | (F.col("_prev.op") == "d") | (F.col("_prev.qty") >= 0))
        & (keep if keep is not None else F.lit(True))
    )
    return starts.select(*STOCK_KEY, *BINLOG_ORDER, "qty", F.col("commit_ts").alias("alert_at"))


def key_bucket(buckets: int):
    return F.pmod(F.xxhash64(*STOCK_KEY), F.lit(buckets)).cast("int")


LAST_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("last", T.StructType([
            T.StructField("source_file", T.StringType()),
            T.StructField("source_pos", T.LongType()),
            T.StructField("op", T.StringType()),
            T.StructField("qty", T.IntegerType()),
        ])),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def alert_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, history: str, alerts: str, last: str, buckets: int
) -> None:
    """Record a batch's stock changes and raise or revise the alerts they affect.

    Each key's last change in binlog order is kept in a compact table. For
    keys whose new changes all come after it (arrival in order, the normal
    case) alerts follow from that one row and the batch, with no history
    read. Keys that receive a change at or before their stored last position
    (a late arrival, or a retried batch) may need earlier alerts created or
    cancelled, so only those keys are recomputed from their stored history.
    All writes replace this batch's partitions or the touched key buckets, so
    a retried batch gives the same tables.
    """
    changes = stock_changes(batch).withColumn("bucket", key_bucket(buckets)).checkpoint()
    append_batch(spark, history, changes.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
    touched = changes.select(*STOCK_KEY, "bucket").distinct().checkpoint()
    buckets_hit = partition_values(touched, "bucket")
    stored_last = prune(spark.table(last), "bucket", buckets_hit).join(touched.select(*STOCK_KEY), STOCK_KEY, "left_semi")
    first_new = changes.groupBy(*STOCK_KEY).agg(F.min(F.struct(*BINLOG_ORDER)).alias("_first"))
    late = first_new.join(stored_last, STOCK_KEY).where(
        F.col("_first") <= F.struct(F.col("last.source_file"), F.col("last.source_pos"))
    ).select(*STOCK_KEY).checkpoint()

    in_order = changes.join(late, STOCK_KEY, "left_anti")
    anchors = stored_last.join(late, STOCK_KEY, "left_anti").select(
        *STOCK_KEY, "last.source_file", "last.source_pos", "last.op", "last.qty",
        F.lit(None).cast("timestamp").alias("commit_ts"), F.lit(True).alias("_anchor"),
    )
    candidates = in_order.select(*STOCK_KEY, *BINLOG_ORDER, "op", "qty", "commit_ts", F.lit(False).alias("_anchor"))
    fresh = negative_alerts(candidates.unionByName(anchors), keep=~F.col("_anchor"))

    late_hist = prune(spark.table(history), "bucket", partition_values(late.withColumn("bucket", key_bucket(buckets)), "bucket"))
    late_hist = latest_by(late_hist.join(late, STOCK_KEY, "left_semi"), [*STOCK_KEY, *BINLOG_ORDER], [], ["op", "qty", "commit_ts"])
    rebuilt = negative_alerts(late_hist)

    new_alerts = fresh.unionByName(rebuilt).withColumn("bucket", key_bucket(buckets))
    current = prune(spark.table(alerts), "bucket", buckets_hit)
    kept = current.join(late, STOCK_KEY, "left_anti").join(
        candidates.select(*STOCK_KEY, *BINLOG_ORDER).distinct(), [*STOCK_KEY, *BINLOG_ORDER], "left_anti"
    )
    replace_partitions(
        spark, alerts, kept.unionByName(new_alerts.select(*ALERT_SCHEMA.names)), ["bucket"],
        touched.select("bucket").distinct(), reads_target=True,
    )

    newest = changes.groupBy(*STOCK_KEY, "bucket").agg(
        F.max(F.struct(*BINLOG_ORDER, "op", "qty")).alias("last")
    )
    merged = stored_last.select(*LAST_SCHEMA.names).unionByName(newest.select(*LAST_SCHEMA.names))
    last_rows = merged.groupBy(*STOCK_KEY, "bucket").agg(F.max("last").alias("last"))
    others = prune(spark.table(last), "bucket", buckets_hit).join(touched.select(*STOCK_KEY), STOCK_KEY, "left_anti")
    replace_partitions(
        spark, last, others.unionByName(last_rows.select(*others.columns)), ["bucket"],
        touched.select("bucket").distinct(), reads_target=True,
    )


def start_stock_alerts(messages: DataFrame, history: str, alerts: str, last: str, checkpoint: str, buckets: int = 16,
                       interval: str | None = None) -> StreamingQuery:
    spark = messages.sparkSession
    stock = messages.where(F.col("topic") == CAPTURED_TOPICS["stock_levels"])
    writer = stock.writeStream.foreachBatch(
        lambda batch, batch_id: alert_batch(spark, batch, batch_id, history, alerts, last, buckets)
    ).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def stream_stock_alerts(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream stock changes until caught up and return every negative-stock alert."""
    prepare(spark)
    root = warehouse or run_dir(spark, "stock_alerts")
    history = create_table(spark, "bronze.stock_history", f"{root}/bronze/stock_history", HISTORY_SCHEMA, ["bucket", "batch_id"])
    alerts = create_table(spark, "gold.stock_alerts", f"{root}/gold/stock_alerts", ALERT_SCHEMA, ["bucket"])
    last = create_table(spark, "silver.stock_last_change", f"{root}/silver/stock_last_change", LAST_SCHEMA, ["bucket"])
    run_until_caught_up(start_stock_alerts(message_stream(spark, source_dir, max_files_per_trigger), history, alerts, last,
                                           f"{root}/_checkpoints/stock_alerts"))
    spark.catalog.refreshTable(alerts)
    return spark.table(alerts).select(*ALERT_COLUMNS)
