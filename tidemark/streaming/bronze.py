"""Change topics into bronze: append-only, checkpointed, optionally to several stores at once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.bronze import BRONZE_COLUMNS, bronze_rows, captured
from tidemark.session import prepare, run_dir
from tidemark.streaming.sources import message_stream

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("message_ts", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("event_ts_ms", T.LongType()),
        T.StructField("before", T.StringType()),
        T.StructField("after", T.StringType()),
        T.StructField("source_lsn", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_pos", T.LongType()),
        T.StructField("parse_ok", T.BooleanType()),
        T.StructField("raw_value", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)


def with_trigger(writer, interval: str | None):
    """Micro-batches every ``interval`` (e.g. "30 seconds"), or run until caught up when None."""
    return writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)


def start_bronze(
    messages: DataFrame,
    bronze_path: str,
    checkpoint: str,
    topics: list[str] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the bronze stream: parse every captured message and append it, partitioned by ``ingest_date``.

    The file sink commits each micro-batch in its own log, so readers of
    ``bronze_path`` see whole batches only, and a restart from ``checkpoint``
    resumes after the last committed batch.
    """
    rows = bronze_rows(captured(messages, topics))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("ingest_date")
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, interval).start(bronze_path)


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path).select(*BRONZE_COLUMNS)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def bronze_cdc_ingest(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the change dump under ``source_dir`` into bronze until caught up; read bronze back."""
    prepare(spark)
    root = warehouse or run_dir(spark, "bronze_ingest")
    q = start_bronze(
        message_stream(spark, source_dir, max_files_per_trigger), f"{root}/bronze/changes", f"{root}/_checkpoints/bronze"
    )
    run_until_caught_up(q)
    return read_bronze(spark, f"{root}/bronze/changes")


def batch_partition_writer(path: str):
    """A ``foreachBatch`` function appending each micro-batch under ``ingest_date=<d>/batch_id=<n>``.

    Every attempt of a batch replaces exactly its own ``batch_id`` folders
    (dynamic partition overwrite), so a retried batch adds no rows. Unlike the
    file sink, the folder keeps no commit log, so whole ``ingest_date``
    partitions can later be expired in place.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingest_date", "batch_id")
            .parquet(path)
        )

    return write


def start_bronze_batches(
    messages: DataFrame, bronze_path: str, checkpoint: str, topics: list[str] | None = None, interval: str | None = None
) -> StreamingQuery:
    """The bronze stream written batch by batch into ``ingest_date``/``batch_id`` partitions."""
    rows = bronze_rows(captured(messages, topics))
    writer = rows.writeStream.foreachBatch(batch_partition_writer(bronze_path)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


BRONZE_BATCH_SCHEMA = T.StructType([*BRONZE_SCHEMA.fields, T.StructField("batch_id", T.LongType())])


FANOUT_COLUMNS = ["topic", "partition", "offset", "op", "event_ts_ms", "parse_ok"]


def fanout_writer(destinations: list[str]):
    """A ``foreachBatch`` function writing each micro-batch once to every destination.

    The batch is persisted so the source is read once for all sinks. Each
    destination receives the batch as the folder ``batch_id=<n>``, replaced
    whole on every attempt, so a retried batch or a retried destination adds
    no rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for dest in destinations:
                batch.write.mode("overwrite").parquet(f"{dest}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def start_fanout(
    messages: DataFrame, destinations: list[str], checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    if len(destinations) < 2:
        raise ValueError("fan-out needs two or more destinations")
    rows = bronze_rows(captured(messages))
    writer = rows.writeStream.foreachBatch(fanout_writer(destinations)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def read_fanout(spark: SparkSession, destinations: list[str]) -> DataFrame:
    """Rows of every destination, with ``destination`` naming the folder as passed."""
    parts = [
        spark.read.schema(BRONZE_BATCH_SCHEMA).parquet(d)
        .select(F.lit(d).alias("destination"), *FANOUT_COLUMNS)
        for d in destinations
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_fanout(spark: SparkSession, source_dir: str, destinations: list[str] | None = None) -> DataFrame:
    """Land the parsed change stream in several destinations from one read; read them all back."""
    prepare(spark)
    root = run_dir(spark, "bronze_fanout")
    dests = destinations or [f"{root}/store_a/bronze", f"{root}/store_b/bronze"]
    run_until_caught_up(start_fanout(message_stream(spark, source_dir), dests, f"{root}/_checkpoints/fanout"))
    return read_fanout(spark, dests)
