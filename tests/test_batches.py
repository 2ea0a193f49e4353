import datetime as dt
from pyspark.sql import functions as F

from tidemark.sources import tables
from tidemark.sources.tables import register_table, rows_for_keys

S = "cdc.inventory.stock_levels"


def test_rows_for_keys_reads_only_their_partitions(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "LOOKUP_KEYS", 1)  # more keys than are looked up one by one
    df = spark.range(40).select(F.concat(F.lit("o-"), F.col("id").cast("string")).alias("order_id"),
                                F.expr("date_add(DATE'2026-01-01', CAST(id % 8 AS INT))").alias("ds"))
    df.write.partitionBy("ds").parquet(f"{scratch}/orders")
    table = register_table(spark, "t_keys", f"{scratch}/orders", df.schema, ["ds"])
    keys = spark.createDataFrame([("o-3",), ("o-11",), ("o-99",)], "order_id string")
    got = rows_for_keys(spark.table(table), keys, ["order_id"], "ds")
    assert sorted(r.order_id for r in got.collect()) == ["o-11", "o-3"]
    scans = [line for line in got._jdf.queryExecution().executedPlan().toString().split("\n") if "PartitionFilters: [" in line]
    assert any("ds#" in line.split("PartitionFilters: [")[1].split("]")[0] for line in scans)
