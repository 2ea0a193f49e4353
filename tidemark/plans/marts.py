"""Tables that join several sources: orders with customer versions, sales channels and stock."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.envelope import CAPTURED_TOPICS, valid_changes
from tidemark.plans.customers import customer_history
from tidemark.plans.inventory import BINLOG_ORDER, STOCK_IMAGE, current_lines, current_stock
from tidemark.plans.orders import live_orders, order_changes
from tidemark.plans.partners import current_records
from tidemark.session import prepare, run_dir, shared_dir
from tidemark.sources.tables import read_messages, read_table


def with_customer_version(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with the customer's attributes at the time it was placed.

    ``history`` has validity intervals; where several hold at once, the greatest
    version counts. Orders without a customer version keep their row, with nulls.
    """
    versions = history.select(
        F.col("customer_id").alias("_customer"), "valid_from", "valid_to",
        F.struct(F.col("version").alias("customer_version"), "segment", F.col("country").alias("customer_country")).alias("_version"),
    )
    held = (
        (F.col("customer_id") == F.col("_customer"))
        & (F.col("valid_from") <= F.col("placed_at"))
        & (F.col("valid_to").isNull() | (F.col("placed_at") < F.col("valid_to")))
    )
    columns = ["order_id", "customer_id", "placed_at", "currency", "total"]
    joined = orders.select(columns).join(versions, held, "left")
    return joined.groupBy(columns).agg(F.max("_version").alias("_version")).select(
        *columns, "_version.*", F.col("_version").isNotNull().alias("matched")
    )


def orders_customer_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live orders with segment and country of the customer as they were then."""
    messages = read_messages(prepare(spark), source_dir)
    return with_customer_version(live_orders(messages), customer_history(messages))


def channel_sales(own: DataFrame, partner: DataFrame) -> DataFrame:
    """Daily orders and gmv of own orders and of partner orders; partner orders carry no currency."""
    text = F.lit(None).cast("string")
    both = own.select("placed_at", F.lit("own").alias("channel"), text.alias("partner"), "currency", "total").unionByName(
        partner.select("placed_at", F.lit("partner").alias("channel"), "partner", text.alias("currency"), "total")
    )
    return both.groupBy(F.to_date("placed_at").alias("ds"), "channel", "partner", "currency").agg(
        F.count("*").alias("orders"), F.sum("total").cast("decimal(18,2)").alias("gmv")
    )


def gold_channel_sales_daily(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the gold table of daily sales per channel, and read it back."""
    prepare(spark)
    path = f"{warehouse or run_dir(spark, 'channel_sales')}/gold/channel_sales_daily"
    partner = current_records(read_table(spark, source_dir, "partner_records"), read_table(spark, source_dir, "partners"))
    channel_sales(live_orders(read_messages(spark, source_dir)), partner).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def closing_stock(messages: DataFrame) -> DataFrame:
    """Stock of each product and warehouse at the end of every day, from its first change on.

    The closing state is the last change, in binlog order, that was committed up
    to that day. Changes are reduced to one row per key and day before any window
    runs, so a key that changes all the time is no larger than others.
    """
    shared_dir(messages.sparkSession)
    key = ["product_id", "warehouse"]
    changes = valid_changes(messages, CAPTURED_TOPICS["stock_levels"], STOCK_IMAGE).withColumn("ds", F.to_date(F.timestamp_millis("commit_ts_ms")))
    daily = changes.where("ds is not null").groupBy(*key, "ds").agg(
        F.max(F.struct(*BINLOG_ORDER, "op", "qty")).alias("_last"), F.count_distinct(F.struct(*BINLOG_ORDER)).alias("_changes")
    ).checkpoint()
    last_day = daily.agg(F.max("ds")).first()[0]
    by_day = Window.partitionBy(*key).orderBy("ds")
    until = F.coalesce(F.date_sub(F.lead("ds").over(by_day), 1), F.lit(last_day).cast("date"))
    states = daily.withColumn("_until", until).withColumn("_last", F.max("_last").over(by_day)).where("_last.op != 'd'")
    days = states.withColumn("_day", F.explode(F.sequence("ds", "_until")))
    return days.select(
        F.col("_day").alias("ds"), *key, F.col("_last.qty").alias("closing_qty"),
        F.when(F.col("_day") == F.col("ds"), F.col("_changes")).otherwise(0).alias("changes"),
    )


def gold_stock_daily(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the gold table of daily closing stock, and read it back."""
    prepare(spark)
    path = f"{warehouse or run_dir(spark, 'stock_daily')}/gold/stock_daily"
    closing_stock(read_messages(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reconcile_stock(current: DataFrame, table: DataFrame) -> DataFrame:
    """Current stock from the change stream beside the rows of the stock table.

    Every table row appears once, also where keys repeat, and so does every key
    that the table lacks.
    """
    key = ["product_id", "warehouse"]
    stream = current.select(*key, F.struct("qty", "updated_at").alias("_stream"))
    stored = table.select(*key, F.struct("stock_id", "qty", "updated_at").alias("_table"))
    streamed, tabled = F.col("_stream.qty"), F.col("_table.qty")
    status = (
        F.when(F.col("_stream").isNull(), "table_only").when(F.col("_table").isNull(), "stream_only").when(streamed == tabled, "equal").otherwise("different")
    )
    return stream.join(stored, key, "full_outer").select(
        *key, "_table.stock_id", streamed.alias("stream_qty"), tabled.alias("table_qty"),
        (streamed.cast("bigint") - tabled).alias("qty_diff"),
        F.col("_stream.updated_at").alias("stream_updated_at"), F.col("_table.updated_at").alias("table_updated_at"),
        status.alias("status"),
    )


def stock_levels_snapshot_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the change stream and the stock table disagree."""
    prepare(spark)
    return reconcile_stock(current_stock(read_messages(spark, source_dir)), read_table(spark, source_dir, "stock_levels"))


# A sketch is exact for up to 2**13 customers; beyond that its standard error is about 1 %.
SKETCH_SIZE = 13


def daily_customer_sketches(silver: DataFrame) -> DataFrame:
    """One mergeable summary of the ordering customers per ``ds`` and ``country``: column ``customers``."""
    return silver.where("ds is not null").groupBy("ds", "country").agg(F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))


def customers_between(sketches: DataFrame, first: date, last: date, by: list[str] | None = None) -> DataFrame:
    """Distinct customers of a date range, both days included, from daily summaries; over all countries unless ``by`` names columns."""
    chosen = sketches.where(F.col("ds").between(F.lit(first), F.lit(last)))
    return chosen.groupBy(*(by or [])).agg(F.coalesce(F.theta_sketch_estimate(F.theta_union_agg("customers", SKETCH_SIZE)), F.lit(0)).alias("customers"))


def active_customers(sketches: DataFrame, ranges: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct customers of the last 1, 7 and 28 days for each stored day and country.

    Every summary counts for the days on which it lies in the longest range, and is
    merged there with the others.
    """
    reached = sketches.select("country", "customers", F.posexplode(F.sequence(F.col("ds"), F.date_add("ds", max(ranges) - 1))).alias("_age", "ds"))
    merged = reached.groupBy("ds", "country").agg(F.min("_age").alias("_age"), *(
        F.theta_sketch_estimate(F.theta_union_agg(F.when(F.col("_age") < days, F.col("customers")), SKETCH_SIZE)).alias(f"customers_{days}d") for days in ranges
    ))
    return merged.where("_age = 0").drop("_age")


def gold_active_customers(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the daily summaries and count active customers from them."""
    prepare(spark)
    path = f"{warehouse or run_dir(spark, 'active_customers')}/gold/customer_sketches"
    daily_customer_sketches(live_orders(read_messages(spark, source_dir))).write.mode("overwrite").parquet(path)
    return active_customers(spark.read.parquet(path))


def common_position(messages: DataFrame) -> int | None:
    """The greatest lsn that both the orders and the order lines topic have reached; null if one has no change."""
    reached = [valid_changes(messages, CAPTURED_TOPICS[t], {"order_id": "string"}).agg(F.max("lsn").alias("lsn")) for t in ("orders", "order_lines")]
    both = reached[0].union(reached[1]).agg(F.min("lsn").alias("lsn"), F.count("lsn").alias("n")).first()
    return both["lsn"] if both["n"] == 2 else None


def orders_with_lines(messages: DataFrame, position: int | None) -> DataFrame:
    """Orders and their lines as of one source position: every current line, and every live order without lines.

    Both topics are cut at the same lsn of their common log, so a line can't lack its
    order only because the other topic is behind.
    """
    until = F.lit(position).cast("bigint")
    lines = current_lines(messages, until).select("order_id", "line_no", "product_id", "qty", "unit_price", F.lit(True).alias("_line"))
    orders = live_orders(messages, until=until).select(F.col("order_id").alias("_order"), "customer_id", "currency", "total")
    return lines.join(orders, F.col("order_id") == F.col("_order"), "full_outer").select(
        F.when(F.col("_line"), F.col("order_id")).otherwise(F.col("_order")).alias("order_id"), "line_no", "product_id", "qty", "unit_price",
        "customer_id", "currency", "total", F.col("_order").isNotNull().alias("order_live"), until.alias("position"),
    )


def orders_lines_at_position(spark: SparkSession, source_dir: str, position: int | None = None) -> DataFrame:
    """Orders and lines as of ``position``; by default the last one that both topics have reached."""
    messages = read_messages(prepare(spark), source_dir)
    return orders_with_lines(messages, common_position(messages) if position is None else position)


def restatements(messages: DataFrame) -> DataFrame:
    """How the order figures of each day and currency changed from one arrival date to the next.

    The state of an order on a date is its change with the greatest lsn among those that
    arrived by then. Each new state takes the old one out of its group and adds itself, so
    that only orders with arrivals cost anything, and figures are running sums of changes.
    """
    version = F.struct("lsn", "op", F.to_date("placed_at").alias("ds"), "currency", F.coalesce("total", F.lit(0)).cast("decimal(18,2)").alias("total"))
    changes = order_changes(messages).where("order_id is not null and timestamp is not null")
    daily = changes.groupBy("order_id", F.to_date("timestamp").alias("known_on")).agg(F.max(version).alias("version"))
    by_order = Window.partitionBy("order_id").orderBy("known_on")
    states = daily.withColumn("new", F.max("version").over(by_order.rowsBetween(Window.unboundedPreceding, 0))).withColumn("old", F.lag("new").over(by_order))
    moves = states.where(~F.col("new").eqNullSafe(F.col("old"))).select("known_on", F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("state")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("state")))).alias("move"))
    live = moves.where("move.state.op != 'd'").select("known_on", "move.sign", "move.state.*")
    changed = live.groupBy("ds", "currency", "known_on").agg(F.sum("sign").alias("orders_change"), F.sum(F.col("sign") * F.col("total")).cast("decimal(18,2)").alias("gmv_change"))
    by_group = Window.partitionBy("ds", "currency").orderBy("known_on")
    return changed.where("orders_change != 0 or gmv_change != 0").select(
        "ds", "currency", "known_on",
        F.sum("orders_change").over(by_group).alias("orders"),
        F.sum("gmv_change").over(by_group).cast("decimal(18,2)").alias("gmv"),
        "orders_change", "gmv_change",
    )


def gold_orders_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each day's published order figures changed as late, corrected and deleted orders arrived."""
    return restatements(read_messages(prepare(spark), source_dir))
