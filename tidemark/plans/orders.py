"""Orders: typed change images, live orders (silver) and the daily aggregate (gold)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.pii import email_hash
from tidemark.functions.timeparse import parse_iso_timestamp
from tidemark.operators.changes import apply_changes, latest_by
from tidemark.operators.envelope import (
    CAPTURED_TOPICS,
    amount,
    get,
    image,
    parse_envelope,
    valid_changes,
    value_text,
    with_document,
)
from tidemark.session import prepare, run_dir
from tidemark.sources.tables import from_stored, read_messages, to_stored

ORDERS_TOPIC = CAPTURED_TOPICS["orders"]

# Members of an order image, as read from the JSON (text stays text; ``amount`` converts the total).
ORDER_IMAGE = {
    "order_id": "string",
    "customer_id": "string",
    "country": "string",
    "currency": "string",
    "placed_at": "string",
    "total": "variant",
    "email": "string",
    "phone": "string",
}

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("placed_at", T.TimestampType()),
        T.StructField("total", T.DecimalType(18, 2)),
        T.StructField("email_hash", T.StringType()),
        T.StructField("ds", T.DateType()),
    ]
)

GOLD_COLUMNS = ["ds", "country", "currency", "orders", "gmv", "unique_customers", "computed_at"]

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("ds", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("orders", T.LongType()),
        T.StructField("gmv", T.DecimalType(18, 2)),
        T.StructField("unique_customers", T.LongType()),
        T.StructField("computed_at", T.TimestampType()),
    ]
)


def order_changes(messages: DataFrame, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Valid order changes with typed columns; replays stay as separate rows.

    ``placed_at`` is parsed from strict ISO-8601 text; ``total`` comes from a
    JSON number or numeric text as DECIMAL(18,2). ``placed_at_text`` keeps the
    text as sent.
    """
    ch = valid_changes(messages, topic, ORDER_IMAGE)
    return ch.withColumnRenamed("placed_at", "placed_at_text").withColumns(
        {"placed_at": parse_iso_timestamp(F.col("placed_at_text")), "total": amount(F.col("total"))}
    )


TYPED_COLUMNS = [
    "topic", "partition", "offset", "op", "lsn", "event_ts_ms", "order_id", "customer_id",
    "country", "currency", "placed_at", "total", "email", "phone",
]


def typed_payload(messages: DataFrame, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Order images expanded into typed columns, one row per valid message."""
    return order_changes(messages, topic).select(*TYPED_COLUMNS)


def unparseable(messages: DataFrame, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Messages of a topic that cannot be used: malformed, not UTF-8, or without ``op``.

    Tombstones are not unparseable. The raw value and position are kept for
    inspection and replay.
    """
    env = parse_envelope(messages.where(F.col("topic") == topic))
    return env.where(F.col("value").isNotNull() & ~F.col("parse_ok")).select(
        "topic", "partition", "offset", "timestamp",
        F.col("value").alias("raw_value"),
        F.when(F.col("corrupt"), F.lit("malformed")).otherwise(F.lit("no_op")).alias("reason"),
    )


LATEST_PAYLOAD = ["op", "customer_id", "country", "currency", "placed_at", "total", "email"]


def latest_versions(messages: DataFrame, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Each order id's change with the greatest lsn, deletes included.

    Changes with a null order id collapse into one row with a null id.
    """
    latest = latest_by(order_changes(messages, topic), ["order_id"], ["lsn"], LATEST_PAYLOAD)
    return latest.select(
        "order_id", "op", "lsn", "customer_id", "country", "currency", "placed_at", "total"
    )


def to_silver(rows: DataFrame) -> DataFrame:
    """Project current order rows to the silver schema: hash e-mails, derive ``ds``."""
    return rows.select(
        "order_id",
        "customer_id",
        "country",
        "currency",
        "placed_at",
        "total",
        email_hash(F.col("email")).alias("email_hash"),
        F.to_date("placed_at").alias("ds"),
    )


def live_orders(messages: DataFrame, topic: str = ORDERS_TOPIC, until: Column | None = None) -> DataFrame:
    """Silver orders: one row per live order id, from its greatest-lsn change.

    An order is live when that change is not a delete, so an update that
    arrives after its delete with a lower lsn does not revive it, while a
    re-insert with a higher lsn does. Values are kept as sent (not cleaned).
    With ``until``, only changes up to that lsn count, whenever they arrived.
    """
    changes = order_changes(messages, topic).where(F.col("order_id").isNotNull())
    if until is not None:
        changes = changes.where(F.col("lsn") <= until)
    current = apply_changes(changes, ["order_id"], ["lsn"], LATEST_PAYLOAD)
    return to_silver(current)


def daily_aggregate(silver: DataFrame, computed_at: Column | None = None) -> DataFrame:
    """Gold: orders, gmv and distinct customers per (ds, country, currency).

    ``silver`` is keyed on ``order_id``, so counting rows counts distinct
    orders; that keeps a single distinct aggregate (customers), which Spark
    plans without an ``Expand``. Null group values form their own groups and
    currencies are never converted.
    """
    stamp = computed_at if computed_at is not None else F.current_timestamp()
    return silver.groupBy("ds", "country", "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").cast("decimal(18,2)").alias("gmv"),
        F.count_distinct("customer_id").alias("unique_customers"),
    ).withColumn("computed_at", stamp)


def write_silver(silver: DataFrame, path: str) -> None:
    """Replace the silver table at ``path``, partitioned by ``ds``.

    The rebalance hint lets adaptive execution split a large day over several
    writers and merge small days, instead of one task per day.
    """
    (
        silver.hint("rebalance", "ds")
        .write.mode("overwrite")
        .partitionBy("ds")
        .parquet(path)
    )


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_SCHEMA.names)


def gold_to_stored(gold: DataFrame) -> DataFrame:
    """Gold rows as they are stored, with empty countries apart from null ones."""
    return gold.select(*(to_stored(c) if c == "country" else c for c in gold.columns))


def gold_from_stored(stored: DataFrame) -> DataFrame:
    """Gold rows as they were before they were stored."""
    return stored.select(*(from_stored(c) if c == "country" else c for c in GOLD_COLUMNS))


def write_gold(gold: DataFrame, path: str) -> None:
    """Replace the gold table at ``path``, partitioned by ``ds`` and ``country``.

    Gold is small (one row per day, country and currency) but spread over
    many partition folders, so the cost is opening files, not moving bytes:
    rows are hash-spread over the session's shuffle partitions on the
    partition columns, which writes the folders in parallel with one file each.
    """
    parts = int(gold.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        gold_to_stored(gold).repartition(parts, "ds", "country")
        .write.mode("overwrite")
        .partitionBy("ds", "country")
        .parquet(path)
    )


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    return gold_from_stored(spark.read.schema(GOLD_SCHEMA).parquet(path))


# ---------------------------------------------------------------- jobs


def cdc_typed_payload(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Typed order changes; unparseable order messages are written to a quarantine folder."""
    prepare(spark)
    messages = read_messages(spark, source_dir)
    root = warehouse or run_dir(spark, "typed_payload")
    unparseable(messages).write.mode("overwrite").parquet(f"{root}/quarantine/orders")
    return typed_payload(messages)


def orders_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return latest_versions(read_messages(spark, source_dir))


def silver_orders_build(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build silver orders from the change log, replace the table, and read it back.

    Unparseable order messages go to ``quarantine/orders`` beside it.
    """
    prepare(spark)
    messages = read_messages(spark, source_dir)
    root = warehouse or run_dir(spark, "silver_orders")
    unparseable(messages).write.mode("overwrite").parquet(f"{root}/quarantine/orders")
    write_silver(live_orders(messages), f"{root}/silver/orders")
    return read_silver(spark, f"{root}/silver/orders")


def gold_orders_daily_build(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Aggregate silver into gold, replace the gold table, and read it back."""
    prepare(spark)
    root = warehouse or run_dir(spark, "gold_orders")
    silver = silver_orders_build(spark, source_dir, root)
    write_gold(daily_aggregate(silver), f"{root}/gold/orders_daily")
    return read_gold(spark, f"{root}/gold/orders_daily")


def unwrap(messages: DataFrame, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Flat order row images with a ``_deleted`` flag; tombstones kept as flagged rows.

    Malformed and non-UTF-8 values are left out. For a tombstone the order id
    comes from the message key and the other image columns are null.
    """
    docs = with_document(messages.where(F.col("topic") == topic))
    op = get("$.op")
    img = image(op)
    tomb = F.col("value").isNull()
    key_id = F.try_variant_get(F.try_parse_json(value_text(F.col("key"))), "$.order_id", "string")

    def field(name: str, dtype: str = "string") -> Column:
        return F.when(~tomb, F.try_variant_get(img, f"$.{name}", dtype))

    return docs.where(tomb | op.isNotNull()).select(
        "topic",
        "partition",
        "offset",
        op.alias("op"),
        F.when(tomb, key_id).otherwise(F.try_variant_get(img, "$.order_id", "string")).alias("order_id"),
        field("customer_id").alias("customer_id"),
        field("country").alias("country"),
        field("currency").alias("currency"),
        field("placed_at").alias("placed_at"),
        amount(field("total", "variant")).alias("total"),
        get("$.source.lsn", "bigint").alias("lsn"),
        F.coalesce(op == "d", F.lit(False)).alias("_deleted"),
        tomb.alias("_tombstone"),
    )


def cdc_unwrap(spark: SparkSession, source_dir: str, topic: str = ORDERS_TOPIC) -> DataFrame:
    prepare(spark)
    return unwrap(read_messages(spark, source_dir), topic)
