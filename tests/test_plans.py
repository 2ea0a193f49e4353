"""Plan properties the jobs rely on for scale."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.operators.envelope import valid_changes
from tidemark.plans.bronze import top_keys
from tidemark.plans.orders import ORDER_IMAGE, ORDERS_TOPIC, daily_aggregate, live_orders
from tidemark.sources.jdbc import incremental_window
from tidemark.sources.tables import prune, read_table, register_table


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark, data_root):
    plan = physical(valid_changes(read_table(spark, os.path.join(data_root, "sf0.001"), "cdc_messages"), ORDERS_TOPIC, ORDER_IMAGE))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "EqualTo(topic,cdc.public.orders)" in scan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in scan


def test_each_message_is_parsed_once(spark, data_root):
    msgs = read_table(spark, os.path.join(data_root, "sf0.001"), "cdc_messages")
    assert physical(valid_changes(msgs, ORDERS_TOPIC, ORDER_IMAGE)).count("from_json") == 1


def test_silver_and_gold_stay_on_the_jvm(spark, data_root):
    msgs = read_table(spark, os.path.join(data_root, "sf0.001"), "cdc_messages")
    plan = physical(daily_aggregate(live_orders(msgs)))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF"):
        assert python_node not in plan
    assert "Expand" not in plan  # a single distinct aggregate


def test_top_k_limits_before_the_shuffle(spark, data_root):
    plan = physical(top_keys(read_table(spark, os.path.join(data_root, "sf0.001"), "cdc_messages"), 20))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_import_window_is_pushed_to_the_scan(spark, data_root):
    src = read_table(spark, os.path.join(data_root, "sf0.001"), "stock_levels")
    plan = physical(incremental_window(src, "updated_at", dt.datetime(2026, 4, 30, 23), dt.datetime(2026, 5, 1)))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(updated_at" in scan and "LessThan(updated_at" in scan


def test_partition_reads_are_pruned(spark, scratch):
    df = spark.range(30).select(F.col("id"), F.expr("date_add(DATE'2026-01-01', CAST(id % 10 AS INT))").alias("ds"))
    df.write.partitionBy("ds").parquet(f"{scratch}/t")
    table = register_table(spark, "t_pruned", f"{scratch}/t", df.schema, ["ds"])
    plan = physical(prune(spark.table(table), "ds", [dt.date(2026, 1, 2), None]))
    assert "PartitionFilters: [" in plan and "ds#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert prune(spark.table(table), "ds", [dt.date(2026, 1, 2)]).count() == 3
