"""Table I/O: raw input tables by name, and external catalog tables with partition replacement."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch-read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The dump of change topics: Kafka's own columns, one row per delivery.

    Parsing dominates the change-log jobs, and a small dump stored as a few row
    groups keeps few cores busy. Setting ``tidemark.input.partitions`` in the
    session deals the raw messages over that many tasks first. It is off by
    default, as it shuffles the whole input.
    """
    messages = read_table(spark, root, "cdc_messages").select(*MESSAGE_COLUMNS)
    partitions = spark.conf.get("tidemark.input.partitions", None)
    return messages.repartition(int(partitions)) if partitions else messages


# Folder names can't hold an empty text, which Spark would store, and read again, as null.
EMPTY_TEXT = "__EMPTY_TEXT__"


def to_stored(column: str) -> Column:
    """A text as the value of a partition column: empty text has a reserved value, so that it differs from null."""
    return F.when(F.col(column) == "", F.lit(EMPTY_TEXT)).otherwise(F.col(column)).alias(column)


def from_stored(column: str) -> Column:
    """The text that ``to_stored`` was given."""
    return F.when(F.col(column) == EMPTY_TEXT, F.lit("")).otherwise(F.col(column)).alias(column)


def bloom_filters(column: str) -> dict[str, str]:
    """Writer options for Bloom filters on ``column``, as large as each file's values need."""
    return {f"parquet.bloom.filter.enabled#{column}": "true", f"parquet.bloom.filter.adaptive.enabled#{column}": "true"}


# ------------------------------------------------------------------ catalog tables

def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    partition_cols: list[str],
    recover: bool = True,
    lookup: str | None = None,
) -> str:
    """Register the Parquet folder ``path`` as the external table ``name``.

    The database is created when missing; an existing entry of the same name
    is replaced (only catalog metadata; no data file is touched). With
    ``recover`` the partitions found in storage are added to the catalog. Files
    written into the table get Bloom filters on the column ``lookup``.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    options = ", ".join(f"'{k}' = '{v}'" for k, v in bloom_filters(lookup).items()) if lookup else ""
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{f' OPTIONS ({options})' if options else ''}{parts} LOCATION '{path}'")
    if recover and partition_cols:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return name


def register_if_absent(spark: SparkSession, name: str, path: str, schema: T.StructType, partition_cols: list[str]) -> bool:
    """Register ``path`` under ``name`` unless that table exists; tells whether it was created.

    An existing table keeps its location, its partitions and its rows.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    if spark.catalog.tableExists(name):
        return False
    register_table(spark, name, path, schema, partition_cols)
    return True


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str):
    """Temporarily set how INSERT OVERWRITE treats partitions (``static`` or ``dynamic``).

    Pass the session of the DataFrame being written: inside ``foreachBatch``
    a micro-batch belongs to a cloned session with its own settings.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP'{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_values(df: DataFrame, column: str) -> list:
    """The distinct values of one partition column; a partition list is small enough for the driver."""
    return [r[0] for r in df.select(column).distinct().collect()]


def prune(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows of the partitions ``column`` in ``values`` (None names the null partition).

    The values are literals, so Spark lists and reads only those partitions
    instead of the whole table.
    """
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if len(present) < len(values):
        cond = cond | F.col(column).isNull()
    return df.where(cond)


LOOKUP_KEYS = 1000  # keys that are looked up one by one, at most


def any_of(column: str, values: list) -> Column:
    """``column`` in ``values``, in portions that Spark hands to Parquet value by value.

    Of a longer list, only the smallest and the greatest value would reach the files,
    and their Bloom filters would not be asked.
    """
    return reduce(or_, (F.col(column).isin(values[k : k + 10]) for k in range(0, len(values), 10)), F.lit(False))


def rows_for_keys(table: DataFrame, keys: DataFrame, key_cols: list[str], partition_col: str) -> DataFrame:
    """Rows of ``table`` whose keys appear in ``keys``, reading no more files than needed.

    Up to ``LOOKUP_KEYS`` values of a single key column become a filter on the scan,
    so that dictionaries and Bloom filters exclude files that cannot hold them.

    More keys take two passes. The first reads just the key columns (and the partition
    column, which costs nothing) to learn which partitions hold those keys; the second
    reads whole rows from those partitions alone.
    """
    if len(key_cols) == 1:
        few = [r[0] for r in keys.select(*key_cols).distinct().limit(LOOKUP_KEYS + 1).collect()]
        if len(few) <= LOOKUP_KEYS:
            return table.where(any_of(key_cols[0], [k for k in few if k is not None]))
    located = table.select(*key_cols, partition_col).join(keys, key_cols, "left_semi")
    return prune(table, partition_col, partition_values(located, partition_col)).join(keys, key_cols, "left_semi")


def replace_partitions(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    partition_cols: list[str],
    touched: DataFrame | None = None,
    reads_target: bool = False,
) -> list[dict]:
    """Make the partitions of ``table`` named in ``touched`` hold exactly ``rows``.

    Partitions that receive rows are replaced with a dynamic overwrite (each
    is staged and swapped in whole; other partitions are untouched).
    Partitions listed in ``touched`` that receive no rows are emptied with a
    static overwrite of that one partition, which removes its files. Only the
    list of emptied partitions reaches the driver. When ``rows`` is computed
    from ``table`` itself, pass ``reads_target`` so the rows are checkpointed
    first and the overwrite never reads the files it replaces. Returns the
    emptied partitions.
    """
    target_cols = spark.table(table).columns
    data = rows.select(*target_cols)
    if reads_target:
        data = data.checkpoint()
    with overwrite_mode(data.sparkSession, "dynamic"):
        data.write.insertInto(table, overwrite=True)
    if touched is None:
        return []
    present = data.select(*partition_cols).distinct()
    vanished = [r.asDict() for r in touched.select(*partition_cols).distinct().subtract(present).collect()]
    if vanished:
        schema = spark.table(table).schema
        table_parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
        rest = [c for c in table_parts if c not in partition_cols]
        data_cols = [f for f in schema.fields if f.name not in table_parts]
        types = {f.name: f.dataType.simpleString() for f in schema.fields}
        empty = ", ".join(
            [f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols]
            + [f"CAST(NULL AS {types[c]}) AS `{c}`" for c in rest]
        )
        with overwrite_mode(spark, "static"):
            for part in vanished:
                spec = ", ".join([f"{c} = {sql_literal(part[c])}" for c in partition_cols] + rest)
                spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {empty} WHERE false")
    return vanished
