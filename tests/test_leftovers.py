"""Uncommitted files in a streamed table's folder."""

import datetime as dt

import pytest
from helpers import rows_of

from tidemark.session import delete_own_files, run_dir
from tidemark.streaming import bronze, leftovers
from tidemark.streaming.sources import message_stream

LATER = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=200)


def test_only_uncommitted_old_files_are_stale_and_deleted(spark, data_root):
    root = run_dir(spark, "leftovers")
    table = f"{root}/changes"
    bronze.run_until_caught_up(bronze.start_bronze(message_stream(spark, f"{data_root}/sf0.001"), table, f"{root}/checkpoint"))
    before = rows_of(bronze.read_bronze(spark, table))
    assert leftovers.stale_files(spark, table, LATER).count() == 0
    bronze.read_bronze(spark, table).limit(50).coalesce(1).write.mode("append").partitionBy("ingest_date").parquet(table)
    assert leftovers.stale_files(spark, table, LATER, 500).count() == 0
    stale = leftovers.stale_files(spark, table, LATER).checkpoint()
    assert leftovers.rows_in_files(spark, table, bronze.BRONZE_SCHEMA, stale).count() == 50
    assert delete_own_files(spark, stale) == stale.count() > 0
    assert leftovers.stale_files(spark, table, LATER).count() == 0
    spark.catalog.clearCache()
    assert rows_of(bronze.read_bronze(spark, table)) == before


def test_files_of_others_are_never_deleted(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/theirs")
    files = spark.read.format("binaryFile").load(f"{scratch}/theirs").select("path")
    with pytest.raises(PermissionError):
        delete_own_files(spark, files)
    assert spark.read.parquet(f"{scratch}/theirs").count() == 3
