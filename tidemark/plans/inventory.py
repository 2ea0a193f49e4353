"""Order lines, products and stock: current state, price history and imports."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timeparse import parse_iso_timestamp
from tidemark.operators.changes import apply_changes, latest_by
from tidemark.operators.envelope import CAPTURED_TOPICS, valid_changes
from tidemark.operators.history import scd2
from tidemark.plans.orders import live_orders, order_changes
from tidemark.session import prepare, run_dir
from tidemark.sources.jdbc import incremental_window, split_read
from tidemark.sources.tables import read_messages, read_table

LINE_IMAGE = {
    "order_id": "string",
    "line_no": "int",
    "product_id": "bigint",
    "qty": "int",
    "unit_price": "decimal(18,2)",
}
PRODUCT_IMAGE = {"product_id": "bigint", "price": "decimal(12,2)", "updated_at": "string"}
STOCK_IMAGE = {"product_id": "bigint", "warehouse": "string", "qty": "int", "updated_at": "string"}

# MySQL changes are ordered by binlog file, then position within it.
BINLOG_ORDER = ["source_file", "source_pos"]


def current_lines(messages: DataFrame, until: Column | None = None) -> DataFrame:
    """Current order lines: each (order_id, line_no)'s last change by lsn, unless a delete.

    With ``until``, only changes up to that lsn count.
    """
    ch = valid_changes(messages, CAPTURED_TOPICS["order_lines"], LINE_IMAGE)
    if until is not None:
        ch = ch.where(F.col("lsn") <= until)
    cur = apply_changes(ch, ["order_id", "line_no"], ["lsn"], ["op", "product_id", "qty", "unit_price"])
    return cur.select("order_id", "line_no", "product_id", "qty", "unit_price", "lsn")


def order_lines_current(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return current_lines(read_messages(spark, source_dir))


def orphan_lines(messages: DataFrame) -> DataFrame:
    """Current lines whose order is not live: ``deleted`` if the order was ever seen, else ``never_existed``."""
    lines = current_lines(messages)
    live = live_orders(messages).select("order_id")
    seen = order_changes(messages).where(F.col("order_id").isNotNull()).select("order_id").distinct()
    orphans = lines.join(live, "order_id", "left_anti")
    return orphans.join(seen.withColumn("_seen", F.lit(True)), "order_id", "left").select(
        "order_id", "line_no", "product_id",
        F.when(F.col("_seen"), F.lit("deleted")).otherwise(F.lit("never_existed")).alias("reason"),
    )


def order_lines_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return orphan_lines(read_messages(spark, source_dir))


def product_changes(messages: DataFrame) -> DataFrame:
    """Valid product changes, each binlog position once, with typed price and time."""
    ch = valid_changes(messages, CAPTURED_TOPICS["products"], PRODUCT_IMAGE).where(F.col("product_id").isNotNull())
    ch = ch.select(
        "product_id", "op", *BINLOG_ORDER, "price",
        parse_iso_timestamp(F.col("updated_at")).alias("updated_at"),
        F.timestamp_millis("commit_ts_ms").alias("commit_ts"),
    )
    return latest_by(ch, ["product_id", *BINLOG_ORDER], [], ["op", "price", "updated_at", "commit_ts"])


def current_products(messages: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The products snapshot with the change stream applied on top.

    Changes set price and updated_at, a delete removes the product, and a
    product missing from the snapshot appears with null sku, name and category.
    """
    ch = product_changes(messages)
    last = ch.groupBy("product_id").agg(
        F.max(F.struct(*BINLOG_ORDER, "op", "price", "updated_at")).alias("_last"),
        F.count_distinct(F.struct(*BINLOG_ORDER)).alias("price_changes"),
    )
    snap = snapshot.select("product_id", "sku", "name", "category", F.col("price").alias("_sp"), F.col("updated_at").alias("_su"))
    joined = snap.join(last, "product_id", "full_outer")
    has_change = F.col("_last").isNotNull()
    return joined.where(~has_change | (F.col("_last.op") != "d")).select(
        "product_id", "sku", "name", "category",
        F.when(has_change, F.col("_last.price")).otherwise(F.col("_sp")).cast("decimal(12,2)").alias("price"),
        F.when(has_change, F.col("_last.updated_at")).otherwise(F.col("_su")).alias("updated_at"),
        F.coalesce("price_changes", F.lit(0)).cast("bigint").alias("price_changes"),
    )


def products_current(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return current_products(read_messages(spark, source_dir), read_table(spark, source_dir, "products"))


def price_history(messages: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Type-2 price history: the snapshot price first, then each price-changing change."""
    ch = product_changes(messages).select("product_id", "op", *BINLOG_ORDER, "price", F.col("commit_ts").alias("at"))
    snap = snapshot.select(
        "product_id", F.lit("u").alias("op"), F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("bigint").alias("source_pos"), F.col("price").cast("decimal(12,2)").alias("price"),
        F.col("updated_at").alias("at"),
    )
    hist = scd2(snap.unionByName(ch), ["product_id"], BINLOG_ORDER, ["price"], "at", open_ops=())
    return hist.select("product_id", "version", "price", "valid_from", "valid_to", "is_current")


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return price_history(read_messages(spark, source_dir), read_table(spark, source_dir, "products"))


def line_revenue(messages: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Revenue of current lines of live orders per (ds, currency, product category)."""
    lines = current_lines(messages)
    orders = live_orders(messages).select("order_id", "ds", "currency")
    products = current_products(messages, snapshot).select("product_id", "category")
    joined = lines.join(orders, "order_id").join(products, "product_id", "left")
    return joined.groupBy("ds", "currency", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum(F.col("qty") * F.col("unit_price")).cast("decimal(18,2)").alias("revenue"),
    )


def order_lines_revenue_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return line_revenue(read_messages(spark, source_dir), read_table(spark, source_dir, "products"))


def current_stock(messages: DataFrame) -> DataFrame:
    """Current stock per (product_id, warehouse) in binlog order, with distinct change counts.

    One warehouse row may carry a large share of all messages; both the latest
    change and the distinct count combine on the map side, so that key never
    lands whole in one task.
    """
    ch = valid_changes(messages, CAPTURED_TOPICS["stock_levels"], STOCK_IMAGE)
    agg = ch.groupBy("product_id", "warehouse").agg(
        F.max(F.struct(*BINLOG_ORDER, "op", "qty", "updated_at")).alias("_last"),
        F.count_distinct(F.struct(*BINLOG_ORDER)).alias("changes"),
    )
    return agg.where(F.col("_last.op") != "d").select(
        "product_id", "warehouse", F.col("_last.qty").alias("qty"),
        parse_iso_timestamp(F.col("_last.updated_at")).alias("updated_at"), "changes",
    )


def stock_levels_current(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return current_stock(read_messages(spark, source_dir))


def on_hand(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Stock summed over warehouses per product, with sku and category."""
    per_product = stock.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("warehouses"),
        F.sum("qty").cast("bigint").alias("qty_total"),
        F.count_if(F.col("qty") < 0).alias("negative_warehouses"),
    )
    return per_product.join(products.select("product_id", "sku", "category"), "product_id", "left").select(
        "product_id", "sku", "category", "warehouses", "qty_total", "negative_warehouses"
    )


def stock_on_hand(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return on_hand(current_stock(read_messages(spark, source_dir)), read_table(spark, source_dir, "products"))


def products_snapshot_import(
    spark: SparkSession, source_dir: str, splits: int = 4, target: str | None = None
) -> DataFrame:
    """Copy the products table into a Parquet folder in range splits on product_id; read it back."""
    prepare(spark)
    out = target or f"{run_dir(spark, 'products_snapshot')}/products"
    split_read(read_table(spark, source_dir, "products"), "product_id", splits).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def stock_incremental_import(
    spark: SparkSession,
    source_dir: str,
    last_mark: datetime | None = None,
    upper: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Add stock rows modified in ``[last_mark, upper)`` and store ``upper`` as the next mark.

    ``upper`` defaults to the run time and ``last_mark`` to one hour before it.
    A window has a partition of its own, so importing it again replaces its rows.
    Returns the rows of this window with ``next_mark``.
    """
    prepare(spark)
    upper = upper or datetime.now(timezone.utc)
    last_mark = last_mark or (upper - timedelta(hours=1))
    root = target or run_dir(spark, "stock_import")
    batch = incremental_window(read_table(spark, source_dir, "stock_levels"), "updated_at", last_mark, upper)
    run_id = "-".join(mark.strftime("%Y%m%dT%H%M%S%f") for mark in (last_mark, upper))
    marked = batch.withColumn("next_mark", F.lit(upper).cast("timestamp"))
    marked.write.mode("overwrite").parquet(f"{root}/stock_levels/run_id={run_id}")
    spark.createDataFrame([(upper,)], "next_mark timestamp").write.mode("append").parquet(f"{root}/_marks")
    schema = T.StructType([*batch.schema.fields, T.StructField("next_mark", T.TimestampType()), T.StructField("run_id", T.StringType())])
    appended = spark.read.schema(schema).parquet(f"{root}/stock_levels").where(F.col("run_id") == run_id)
    return appended.select("stock_id", "product_id", "warehouse", "qty", "reserved", "updated_at", "next_mark")


def next_mark(spark: SparkSession, target: str) -> datetime | None:
    """The mark stored by the latest incremental run into ``target``."""
    row = spark.read.parquet(f"{target}/_marks").agg(F.max("next_mark")).first()
    return row[0] if row else None
