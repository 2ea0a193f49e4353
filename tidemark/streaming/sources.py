"""Streaming sources with Kafka's columns.

In production the change topics are read with Spark's Kafka source. Where
the topics are dumped to files (a landing folder of Parquet files with the
same six columns), the file source gives the same stream; new files are
picked up in arrival order and the checkpoint remembers which were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import MESSAGE_COLUMNS

MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: str = MESSAGE_SCHEMA,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` (optionally only names matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def message_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change-message dump ``cdc_messages.parquet`` under ``folder``, a file or a folder of files, as a stream."""
    return file_stream(spark, f"{folder}/cdc_messages*.parquet", MESSAGE_SCHEMA, None, max_files_per_trigger)


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file of Kafka-shaped messages landing in ``folder`` as a stream."""
    return file_stream(spark, folder, MESSAGE_SCHEMA, "*.parquet", max_files_per_trigger)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str]) -> DataFrame:
    """The change topics read from Kafka, from the earliest offset.

    Needs the Kafka connector on the cluster's classpath.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .load()
        .select(*MESSAGE_COLUMNS)
    )
