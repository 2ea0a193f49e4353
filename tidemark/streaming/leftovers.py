"""Files that failed micro-batches left in the folder of a streamed table.

A streaming file sink writes a batch's files first and then names them in its commit
log, so a batch that fails in between leaves files that no reader sees and no later
batch removes. They lie beside live files, and only the log tells them apart.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STALE_AFTER_HOURS = 168


def _plain(path: Column) -> Column:
    """A file's path, however the scheme of a local file is written."""
    return F.regexp_replace(path, "^file:/+", "/")


def _listed(spark: SparkSession, path: str) -> DataFrame:
    """Files with size and time of writing; their contents are not read."""
    return spark.read.format("binaryFile").load(path).select("path", "length", F.col("modificationTime").alias("modified"))


def committed_files(spark: SparkSession, table: str) -> DataFrame:
    """``path``, ``length`` and ``modified`` of every file that the commit log of the streamed table names.

    Spark lists the folder of a streamed table by that log.
    """
    return _listed(spark, table)


def stale_files(spark: SparkSession, table: str, as_of: datetime, retention_hours: float = STALE_AFTER_HOURS) -> DataFrame:
    """Data files of a streamed table that belong to no committed batch and are older than the retention.

    Returns ``path``, ``length`` and ``modified``. Keep the retention longer than a batch
    can take: until it commits, its files look like leftovers. The table has to be
    partitioned by one column, as its partition folders are listed here.
    """
    files = _listed(spark, f"{table}/*=*")  # a pattern lists what is there, whatever the log names
    name = F.element_at(F.split("path", "/"), -1)
    old = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("modified") > int(retention_hours * 3_600_000_000)
    return files.where(old & ~name.rlike("^[._]")).withColumn("_plain", _plain(F.col("path"))).join(
        committed_files(spark, table).select(_plain(F.col("path")).alias("_plain")), "_plain", "left_anti"
    ).drop("_plain")


def rows_in_files(spark: SparkSession, table: str, schema, files: DataFrame) -> DataFrame:
    """The rows of a streamed table's folder that lie in ``files`` (``path``), committed or not."""
    rows = spark.read.schema(schema).option("basePath", table).parquet(f"{table}/*=*").withColumn("_path", _plain(F.url_decode(F.col("_metadata.file_path"))))
    return rows.join(files.select(_plain(F.url_decode("path")).alias("_path")), "_path", "left_semi").drop("_path")
