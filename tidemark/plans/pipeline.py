"""The medallion run: bronze, silver, silver checks and gold, in order, in one session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.envelope import CAPTURED_TOPICS
from tidemark.operators.quality import suite_passed
from tidemark.plans.bronze import bronze_rows, captured, resolve_tables
from tidemark.plans.orders import daily_aggregate, live_orders, unparseable, write_gold, write_silver
from tidemark.plans.quality import silver_suite
from tidemark.session import prepare, run_dir
from tidemark.sources.tables import read_messages
from tidemark.streaming.bronze import read_bronze, run_until_caught_up, start_bronze
from tidemark.streaming.sources import message_stream

STAGES = ["bronze", "silver", "silver_checks", "gold"]


def bronze_as_messages(bronze: DataFrame) -> DataFrame:
    """Bronze rows back in message shape, so silver reads the bronze layer rather than the source.

    Where personal data was erased, the value as received is gone and is put together
    again from what is left.
    """
    def member(name: str, value: str) -> Column:
        return F.concat(F.lit(f'"{name}":'), F.coalesce(F.col(value).cast("string"), F.lit("null")))

    source = F.to_json(F.struct(F.col("source_lsn").alias("lsn"), F.col("source_file").alias("file"), F.col("source_pos").alias("pos")))
    left = F.concat(F.lit("{"), member("before", "before"), F.lit(","), member("after", "after"), F.lit(","), member("ts_ms", "event_ts_ms"), F.lit(',"op":"'), F.col("op"), F.lit('","source":'), source, F.lit("}"))
    return bronze.select(
        F.lit(None).cast("binary").alias("key"),
        F.coalesce("raw_value", F.when(F.col("parse_ok"), left)).cast("binary").alias("value"),
        "topic", "partition", "offset", F.col("message_ts").alias("timestamp"),
    )


def run_medallion(
    spark: SparkSession,
    source_dir: str,
    run_table: str | None = None,
    dry_run: bool = False,
    warehouse: str | None = None,
) -> DataFrame:
    """Run the layers in order and report one row per stage: ``stage, status, rows``.

    Silver, its checks and gold run only when ``orders`` is selected. Gold is
    ``blocked`` when any silver rule fails. Order messages that silver can't use go
    to ``quarantine/orders``. With ``dry_run`` every stage
    computes and checks but nothing is written, and write stages report
    ``dry_run``. ``rows`` counts rows produced (failed rules for the checks)
    and is null for stages that did not run.
    """
    prepare(spark)
    tables = resolve_tables(run_table)
    topics = [CAPTURED_TOPICS[t] for t in tables]
    root = warehouse or run_dir(spark, "medallion")
    report: list[tuple[str, str, int | None]] = []

    if dry_run:
        bronze = bronze_rows(captured(read_messages(spark, source_dir), topics)).checkpoint()
        report.append(("bronze", "dry_run", bronze.count()))
    else:
        path = f"{root}/bronze/changes"
        run_until_caught_up(start_bronze(message_stream(spark, source_dir), path, f"{root}/_checkpoints/bronze", topics))
        bronze = read_bronze(spark, path)
        report.append(("bronze", "ok", bronze.count()))

    if "orders" not in tables:
        report += [(s, "skipped", None) for s in STAGES[1:]]
        return _report(spark, report)

    changes = bronze_as_messages(bronze)
    silver = live_orders(changes).checkpoint()
    if not dry_run:
        unparseable(changes).write.mode("overwrite").parquet(f"{root}/quarantine/orders")
        write_silver(silver, f"{root}/silver/orders")
    report.append(("silver", "dry_run" if dry_run else "ok", silver.count()))

    checks = silver_suite(spark, silver).checkpoint()
    passed = suite_passed(checks)
    report.append(("silver_checks", "ok" if passed else "failed", checks.where(~F.col("passed")).count()))

    if not passed:
        report.append(("gold", "blocked", None))
    else:
        gold = daily_aggregate(silver).checkpoint()
        if not dry_run:
            write_gold(gold, f"{root}/gold/orders_daily")
        report.append(("gold", "dry_run" if dry_run else "ok", gold.count()))
    return _report(spark, report)


def _report(spark: SparkSession, rows: list[tuple[str, str, int | None]]) -> DataFrame:
    return spark.createDataFrame(rows, "stage string, status string, rows bigint")


def bronze_silver_gold_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_medallion(spark, source_dir)
