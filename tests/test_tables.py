import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidemark.operators.zorder import zorder
from tidemark.sources.tables import register_table, replace_partitions

SCHEMA = "id string, customer_id string, placed_at timestamp, ds date"


def table_with_days(spark, scratch, name, days, per_day=30, files=4):
    rows = [(f"o-{d}-{i}", f"c-{(i * 7) % 13}", dt.datetime(2026, 1, d, i % 24, i % 60), dt.date(2026, 1, d))
            for d in days for i in range(per_day)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = f"{scratch}/{name}"
    df.repartition(files).write.partitionBy("ds").parquet(path)
    return register_table(spark, f"t_{name}", path, df.schema, ["ds"]), path, rows


def test_replace_partitions_drops_emptied_days_only(spark, scratch):
    table, path, rows = table_with_days(spark, scratch, "orders", [1, 2, 3])
    new = spark.createDataFrame([("n-1", "c-1", dt.datetime(2026, 1, 2), dt.date(2026, 1, 2))], SCHEMA)
    touched = spark.createDataFrame([(dt.date(2026, 1, 2),), (dt.date(2026, 1, 3),)], "ds date")
    emptied = replace_partitions(spark, table, new, ["ds"], touched)
    assert emptied == [{"ds": dt.date(2026, 1, 3)}]
    after = spark.table(table).groupBy("ds").count().collect()
    assert {str(r.ds): r["count"] for r in after} == {"2026-01-01": 30, "2026-01-02": 1}
    assert not glob.glob(f"{path}/ds=2026-01-03/*.parquet")
    assert spark.read.parquet(path).count() == 31


def test_zorder_narrows_row_group_ranges(spark, scratch):
    rows = [(f"c-{i % 97:03d}", dt.datetime(2026, 1, 1) + dt.timedelta(minutes=(i * 37) % 1440)) for i in range(20000)]
    df = spark.createDataFrame(rows, "customer_id string, placed_at timestamp").repartition(1)

    def mean_span(path):
        spans = []
        for f in glob.glob(f"{path}/*.parquet"):
            meta = pq.ParquetFile(f).metadata
            for g in range(meta.num_row_groups):
                stats = meta.row_group(g).column(0).statistics
                spans.append(int(stats.max[2:]) - int(stats.min[2:]))
        return sum(spans) / len(spans), len(spans)

    small_groups = {"parquet.block.size": str(16 * 1024)}
    df.write.options(**small_groups).parquet(f"{scratch}/plain")
    zorder(df, ["customer_id", "placed_at"], [], 1).write.options(**small_groups).parquet(f"{scratch}/z")
    plain, groups = mean_span(f"{scratch}/plain")
    clustered, _ = mean_span(f"{scratch}/z")
    assert groups > 1 and clustered < plain / 2


def test_zorder_refuses_partition_columns(spark):
    df = spark.createDataFrame([(1, dt.date(2026, 1, 1))], "a int, ds date")
    try:
        zorder(df, ["ds"], ["ds"])
    except ValueError:
        return
    raise AssertionError("partition column accepted")
