"""Orders published as their data contract says: its columns, its masking and its service levels."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from importlib import resources

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeparse import parse_iso_timestamp
from tidemark.operators.changes import apply_changes
from tidemark.operators.contracts import Contract, load_contract
from tidemark.operators.envelope import amount, valid_changes
from tidemark.plans.orders import GOLD_SCHEMA, ORDERS_TOPIC, write_gold
from tidemark.session import prepare, run_dir
from tidemark.sources.tables import EMPTY_TEXT, read_messages, register_table


def published(messages: DataFrame, contract: Contract, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Live orders with exactly the contract's columns.

    Columns tagged as PII hold the first 32 hex characters of the SHA-256 of their
    text as sent. Tagging another text column masks it too, without a code change.
    """
    kinds = {c["name"]: "string" if c["name"] in contract.pii else c["type"] for c in contract.columns}
    read_as = {name: "variant" if kind.startswith("decimal") else "string" if kind == "timestamp" else kind for name, kind in kinds.items()}
    changes = valid_changes(messages, topic, read_as)
    for name, kind in kinds.items():
        if kind.startswith("decimal"):
            changes = changes.withColumn(name, amount(F.col(name)).cast(kind))
        elif kind == "timestamp":
            changes = changes.withColumn(name, parse_iso_timestamp(F.col(name)))
    current = apply_changes(changes.where("order_id is not null"), ["order_id"], ["lsn"], ["op", *[c for c in kinds if c != "order_id"]])
    return current.select(*[F.substring(F.sha2(c, 256), 1, 32).alias(c) if c in contract.pii else F.col(c) for c in kinds])


def service_levels(messages: DataFrame, contract: Contract, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Latency and retention against the contract's limits, in seconds, and whether they are kept.

    Latency is the longest time from a commit to its arrival; retention is the age
    of the oldest message when the newest one arrived.
    """
    limits = {name: int(pd.Timedelta(contract.service_levels[name]).total_seconds()) for name in ("latency", "retention")}
    arrived = F.unix_millis("timestamp")
    measured = valid_changes(messages, topic, {"order_id": "string"}).agg(
        F.max(arrived - F.col("commit_ts_ms")).alias("latency"), (F.max(arrived) - F.min(arrived)).alias("retention")
    )
    rows = F.inline(F.array(*[F.struct(F.lit(n).alias("level"), F.lit(s).alias("limit_seconds"), (F.col(n) / 1000).alias("measured_seconds")) for n, s in limits.items()]))
    return measured.select(rows).withColumn("kept", F.col("measured_seconds") <= F.col("limit_seconds"))


def contract_publish_orders(spark: SparkSession, source_dir: str, contract_path: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Write masked orders to silver and their service levels to a report; return the written orders."""
    prepare(spark)
    root = warehouse or run_dir(spark, "published_orders")
    contract = load_contract(contract_path or str(resources.files("tidemark.contracts") / "published_orders.yaml"))
    messages = read_messages(spark, source_dir)
    published(messages, contract).write.mode("overwrite").parquet(f"{root}/silver/published_orders")
    service_levels(messages, contract).write.mode("overwrite").parquet(f"{root}/reports/published_orders_service_levels")
    return spark.read.parquet(f"{root}/silver/published_orders")


def publish_gold(spark: SparkSession, gold: DataFrame, name: str, root: str, check: Callable[[DataFrame], None] | None = None) -> str:
    """Publish a whole build of gold under ``name``, so that readers see all of it or what was there before.

    The build is written as a table of its own, in a new folder under ``root``. Then
    one catalog entry, the view that readers use, moves on to it; all partitions become
    visible together, and none of an earlier build is left. ``check`` gets the written
    table first, and whatever it raises leaves the published one alone. Returns the new
    table's name. Earlier builds stay, for readers that still use them.
    """
    build = f"{name}_{uuid.uuid4().hex[:12]}"
    path = f"{root}/{build}"
    write_gold(gold, path)
    register_table(spark, build, path, GOLD_SCHEMA, ["ds", "country"])
    if check:
        check(spark.table(build))
    columns = ", ".join(f"if(country = '{EMPTY_TEXT}', '', country) AS country" if c == "country" else c for c in GOLD_SCHEMA.names)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {build}")
    return build
