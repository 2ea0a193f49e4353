"""Message-level jobs over the raw change log: parsing, routing and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import latest_by
from tidemark.operators.envelope import CAPTURED_TOPICS, parse_envelope, parse_once, value_text
from tidemark.operators.ranking import nearest_rank_percentiles, top_k
from tidemark.plans.orders import ORDERS_TOPIC, order_changes
from tidemark.session import prepare, run_dir
from tidemark.sources.tables import read_messages, read_table

BRONZE_COLUMNS = [
    "topic", "partition", "offset", "message_ts", "op", "event_ts_ms", "before", "after",
    "source_lsn", "source_file", "source_pos", "parse_ok", "raw_value", "ingest_date",
]

# Contract limit for landing latency: five minutes (P0DT5M), in milliseconds.
LATENCY_TARGET_MS = 5 * 60 * 1000


def captured(messages: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Only messages of captured topics (all five tables unless ``topics`` is given)."""
    return messages.where(F.col("topic").isin(topics or list(CAPTURED_TOPICS.values())))


def bronze_rows(messages: DataFrame) -> DataFrame:
    """Parsed bronze rows: one per message, nothing filtered or deduplicated.

    Works on batch and streaming DataFrames alike. ``ingest_date`` is the UTC
    day of the broker timestamp, so a replay lands by its own arrival.
    """
    env = parse_envelope(messages)
    ok = F.col("parse_ok")
    return env.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("message_ts"),
        "op", "event_ts_ms", "before", "after", "source_lsn", "source_file", "source_pos",
        ok.alias("parse_ok"),
        value_text(F.col("value")).alias("raw_value"),
        F.to_date("timestamp").alias("ingest_date"),
    )


def envelope(messages: DataFrame) -> DataFrame:
    """Envelope fields only; all other members, ``source`` included, are dropped."""
    return parse_envelope(messages).select(
        "topic", "partition", "offset", "before", "after", "op", "event_ts_ms", "corrupt"
    )


def cdc_envelope_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return envelope(read_messages(spark, source_dir))


def resolve_tables(run_table: str | None) -> list[str]:
    """The tables to capture: ``run_table`` if given, else the whole include-list."""
    if run_table is None:
        return list(CAPTURED_TOPICS)
    if run_table not in CAPTURED_TOPICS:
        raise ValueError(f"unknown table {run_table!r}; expected one of {sorted(CAPTURED_TOPICS)}")
    return [run_table]


def route_tables(spark: SparkSession, messages: DataFrame, run_table: str | None, bronze_path: str) -> DataFrame:
    """Write bronze for the selected tables, partitioned by ``table_name``; report per table."""
    tables = resolve_tables(run_table)
    topics = [CAPTURED_TOPICS[t] for t in tables]
    rows = bronze_rows(captured(messages, topics)).withColumn(
        "table_name", F.element_at(F.split(F.col("topic"), r"\."), -1)
    )
    rows.write.mode("overwrite").partitionBy("table_name").parquet(bronze_path)
    landed = spark.read.parquet(bronze_path).groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("partition").alias("partitions")
    )
    selected = spark.createDataFrame([(t, CAPTURED_TOPICS[t]) for t in tables], "table_name string, topic string")
    return selected.join(landed, "topic", "left").select(
        "table_name",
        "topic",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("partitions", F.lit(0)).cast("bigint").alias("partitions"),
    )


def cdc_table_routing(
    spark: SparkSession, source_dir: str, run_table: str | None = None, warehouse: str | None = None
) -> DataFrame:
    prepare(spark)
    root = warehouse or run_dir(spark, "table_routing")
    return route_tables(spark, read_messages(spark, source_dir), run_table, f"{root}/bronze/changes")


def commit_positions(messages: DataFrame) -> DataFrame:
    """Valid changes (JSON objects with ``op``) with their source position and commit time."""
    env = parse_envelope(messages).where(F.col("parse_ok"))
    return env.select(
        "topic", "partition", "offset", "timestamp", "op",
        F.struct("source_lsn", "source_file", "source_pos").alias("position"),
        F.timestamp_millis("commit_ts_ms").alias("commit_ts"),
    )


def change_volume(messages: DataFrame) -> DataFrame:
    """Changes per topic, op and commit hour; a change is its (topic, position), so replays count once."""
    return commit_positions(messages).withColumn("hour", F.date_trunc("hour", "commit_ts")).groupBy(
        "topic", "op", "hour"
    ).agg(F.count_distinct("position").alias("changes"))


def change_volume_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return change_volume(read_messages(spark, source_dir))


def landing_lag(messages: DataFrame) -> DataFrame:
    """Every delivery that carries a commit time, with its lag from commit to broker arrival."""
    parsed = parse_once(messages, "_src", F.from_json(value_text(F.col("value")), "source struct<ts_ms: bigint>"))
    commit_ms = F.col("_src.source.ts_ms")
    return parsed.select(
        "topic",
        commit_ms.alias("commit_ms"),
        (F.unix_millis("timestamp") - commit_ms).alias("lag_ms"),
    ).where(F.col("commit_ms").isNotNull())


def latency_report(messages: DataFrame, target_ms: int = LATENCY_TARGET_MS) -> DataFrame:
    """Per topic: deliveries, worst latency and the deliveries later than the target."""
    lag = landing_lag(messages)
    return lag.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("lag_ms").alias("max_latency_ms"),
        F.count_if(F.col("lag_ms") > target_ms).alias("late"),
    ).select(
        "topic", "messages", "max_latency_ms", "late",
        (F.col("late") / F.col("messages")).cast("double").alias("late_share"),
        (F.col("late") == 0).alias("passed"),
    )


def contract_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return latency_report(read_messages(spark, source_dir))


def lag_percentiles(messages: DataFrame) -> DataFrame:
    """Nearest-rank p50/p95/p99 and max of landing lag per topic and commit day."""
    lag = landing_lag(messages).withColumn("day", F.to_date(F.timestamp_millis("commit_ms")))
    pct = nearest_rank_percentiles(lag, ["topic", "day"], "lag_ms", {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99})
    mx = lag.groupBy("topic", "day").agg(F.max("lag_ms").alias("max_ms"))
    return pct.join(mx, ["topic", "day"]).select(
        "topic", "day", F.col("n").alias("messages"), "p50_ms", "p95_ms", "p99_ms", "max_ms"
    )


def ingest_lag_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return lag_percentiles(read_messages(spark, source_dir))


def replays(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once: same topic, key and value bytes.

    Values are reduced to their SHA-256 before the shuffle, so only the key
    and a 64-character digest move between tasks.
    """
    return (
        messages.where(F.col("value").isNotNull())
        .select("topic", "key", F.sha2("value", 256).alias("value_sha256"), "timestamp")
        .groupBy("topic", "key", "value_sha256")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("timestamp").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
        )
        .where(F.col("deliveries") >= 2)
        .select(
            "topic", F.col("key").cast("string").alias("key_text"), "value_sha256",
            "deliveries", "first_arrival", "last_arrival",
        )
    )


def replayed_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return replays(read_messages(spark, source_dir))


def key_counts(messages: DataFrame) -> DataFrame:
    """Deliveries per (topic, key), null keys forming one group, with the topic's total."""
    counts = messages.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    totals = counts.groupBy("topic").agg(F.sum("messages").alias("topic_rows"))
    return counts.join(totals, "topic")


def top_keys(messages: DataFrame, k: int = 20) -> DataFrame:
    """The k keys with the most deliveries per topic; ties by key bytes, null key last."""
    ranked = top_k(
        key_counts(messages), ["topic"], [F.desc("messages"), F.asc_nulls_last("key")], k
    )
    return ranked.select(
        "topic", F.col("rank").cast("int").alias("rank"), F.col("key").cast("string").alias("key_text"),
        "messages", (F.col("messages") / F.col("topic_rows")).cast("double").alias("share"),
    )


def top_changed_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return top_keys(read_messages(spark, source_dir), 20)


def heavy_keys(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``share`` of their topic's keyed traffic, with their counts.

    Counts are combined on the map side, so a hot key costs one row per input
    task before the shuffle; the result is exact, which is within any stated
    error of an estimate.
    """
    keyed = messages.where(F.col("key").isNotNull())
    counts = keyed.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("est_messages"))
    totals = counts.groupBy("topic").agg(F.sum("est_messages").alias("n"))
    return counts.join(totals, "topic").where(F.col("est_messages") >= F.lit(share) * F.col("n")).select(
        "topic", F.col("key").cast("string").alias("key_text"), "est_messages"
    )


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return heavy_keys(read_messages(spark, source_dir))


def progress(messages: DataFrame, baselines: DataFrame) -> DataFrame:
    """New records per (topic, partition) since a baseline snapshot of offsets.

    A partition without a baseline counts from 0; a baseline ahead of its
    partition gives 0; baselines of partitions without messages are ignored.
    """
    current = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("current_offset"))
    base = baselines.select("topic", "partition", F.col("offset").alias("base_offset")).dropDuplicates(
        ["topic", "partition"]
    )
    return current.join(base, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        "current_offset",
        F.coalesce("base_offset", F.lit(0)).cast("bigint").alias("base_offset"),
        F.greatest(F.lit(0), F.col("current_offset") - F.coalesce("base_offset", F.lit(0)))
        .cast("bigint").alias("delta"),
    )


def offset_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return progress(read_messages(spark, source_dir), read_table(spark, source_dir, "offset_baselines"))


def gate(deltas: DataFrame, min_records: int = 1) -> DataFrame:
    """One row: whether the summed deltas reach ``min_records``."""
    return deltas.agg(F.coalesce(F.sum("delta"), F.lit(0)).cast("bigint").alias("total_delta")).select(
        "total_delta",
        F.lit(min_records).cast("bigint").alias("min_records"),
        (F.col("total_delta") >= F.lit(min_records)).alias("advanced"),
    )


def offset_gate(spark: SparkSession, source_dir: str, min_records: int = 1) -> DataFrame:
    return gate(offset_progress(spark, source_dir), min_records)


# Members of an order image that the orders contract declares.
DECLARED_ORDER_FIELDS = ["order_id", "customer_id", "country", "currency", "placed_at", "total", "email"]


def schema_drift(messages: DataFrame, declared: list[str] = DECLARED_ORDER_FIELDS, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Undeclared top-level members of before/after images, with change counts and sightings."""
    env = parse_envelope(messages.where(F.col("topic") == topic)).where(F.col("parse_ok"))
    env = env.where(F.col("op").isin("c", "r", "u", "d"))
    keys = F.array_union(
        F.coalesce(F.json_object_keys("before"), F.array().cast("array<string>")),
        F.coalesce(F.json_object_keys("after"), F.array().cast("array<string>")),
    )
    fields = env.select(
        F.struct("source_lsn", "source_file", "source_pos").alias("position"),
        F.timestamp_millis("commit_ts_ms").alias("commit_ts"),
        F.explode(keys).alias("field"),
    ).where(~F.col("field").isin(declared))
    return fields.groupBy("field").agg(
        F.count_distinct("position").alias("changes"),
        F.min("commit_ts").alias("first_seen"),
        F.max("commit_ts").alias("last_seen"),
    )


def payload_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return schema_drift(read_messages(spark, source_dir))


def out_of_order(messages: DataFrame, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Changes that arrived after a change of the same order with a higher lsn.

    Each lsn keeps its earliest delivery. Arrival order is (timestamp, offset).
    """
    ch = order_changes(messages, topic).where(F.col("order_id").isNotNull())
    first = latest_by(
        ch.select("lsn", "order_id", "op", (-F.unix_micros("timestamp")).alias("_t"), (-F.col("offset")).alias("_o")),
        ["lsn"], ["_t", "_o"], ["order_id", "op"],
    ).select("lsn", "order_id", "op", F.timestamp_micros(-F.col("_t")).alias("arrived"), (-F.col("_o")).alias("offset"))
    w = Window.partitionBy("order_id").orderBy("arrived", "offset").rowsBetween(Window.unboundedPreceding, -1)
    seen = first.withColumn("_newest", F.max(F.struct("lsn", "op")).over(w))
    return seen.where(F.col("_newest.lsn") > F.col("lsn")).select(
        "order_id", "lsn", "op", "arrived", F.col("_newest.op").alias("newer_op")
    )


def out_of_order_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return out_of_order(read_messages(spark, source_dir))
