"""Partner records arriving as files, upserted into the current partner orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.changes import latest_by
from tidemark.plans.partners import LANDING_COLUMNS, RECORD_SCHEMA, current_records, enforce_schema
from tidemark.sources.tables import partition_values, prune, replace_partitions
from tidemark.streaming.bronze import with_trigger

WINNER_ORDER = ["loaded_at", "load_id", "cursor", "total"]
CURRENT_SCHEMA = T.StructType([*RECORD_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])


def order_bucket(buckets: int):
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def upsert_batch(spark: SparkSession, batch: DataFrame, table: str, buckets: int) -> None:
    """Upsert a batch of records: a row replaces the stored one only when it wins.

    The winner is the latest ``loaded_at``, then the greater ``load_id``,
    ``cursor`` and ``total``, so any order of files gives the same table and a
    replayed file changes nothing. Only the order-id buckets the batch touches
    are rewritten.
    """
    incoming = enforce_schema(batch).withColumn("bucket", order_bucket(buckets))
    touched = incoming.select("bucket").distinct().checkpoint()
    stored = prune(spark.table(table), "bucket", partition_values(touched, "bucket"))
    both = stored.select(*CURRENT_SCHEMA.names).unionByName(incoming.select(*CURRENT_SCHEMA.names))
    winners = latest_by(both, ["order_id"], WINNER_ORDER, ["partner", "placed_at", "bucket"])
    replace_partitions(spark, table, winners, ["bucket"], touched, reads_target=True)


def start_partner_landing(
    records: DataFrame, table: str, checkpoint: str, buckets: int = 16, interval: str | None = None
) -> StreamingQuery:
    spark = records.sparkSession
    writer = records.writeStream.foreachBatch(
        lambda batch, batch_id: upsert_batch(spark, batch, table, buckets)
    ).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def read_current(spark: SparkSession, table: str, partners: DataFrame) -> DataFrame:
    """The landed current rows, typed as the partner landing table."""
    return current_records(spark.table(table).select(*RECORD_SCHEMA.names), partners).select(*LANDING_COLUMNS)
