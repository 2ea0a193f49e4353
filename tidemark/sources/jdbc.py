"""Database imports: a full snapshot in parallel splits, and incremental pulls by a mark.

Against a real database these read with Spark's JDBC source; the split and
window logic is the same for any table-shaped source, so it is written once
over DataFrames and predicates.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def split_predicates(column: str, lower: int, upper: int, splits: int) -> list[str]:
    """Equal-width range predicates over ``[lower, upper]`` that cover every value once.

    The first split also takes nulls, so no row is lost.
    """
    splits = max(1, splits)
    width = (upper - lower) // splits + 1 if upper >= lower else 1
    preds = []
    for i in range(splits):
        lo = lower + i * width
        hi = lo + width
        if i == 0:
            p = f"{column} < {hi} OR {column} IS NULL"
        elif i == splits - 1:
            p = f"{column} >= {lo}"
        else:
            p = f"{column} >= {lo} AND {column} < {hi}"
        preds.append(p)
    if splits == 1:
        preds = ["TRUE"]
    return preds


def jdbc_snapshot(
    spark: SparkSession, url: str, table: str, split_column: str, splits: int = 4, properties: dict | None = None
) -> DataFrame:
    """Read a database table in ``splits`` parallel range splits on ``split_column``.

    Bounds come from one min/max query, as a JDBC import does.
    """
    props = properties or {}
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b", properties=props
    ).first()
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    return spark.read.jdbc(url, table, predicates=split_predicates(split_column, lo, hi, splits), properties=props)


def split_read(source: DataFrame, split_column: str, splits: int = 4) -> DataFrame:
    """Read a table-shaped source as ``splits`` range splits on ``split_column``.

    Each split is its own scan with the range pushed to the source; the split
    bounds come from one min/max aggregate.
    """
    bounds = source.agg(F.min(split_column).alias("lo"), F.max(split_column).alias("hi")).first()
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    parts = [source.where(p) for p in split_predicates(split_column, int(lo), int(hi), splits)]
    return reduce(DataFrame.unionByName, parts)


def incremental_window(source: DataFrame, column: str, last_mark: datetime, upper: datetime) -> DataFrame:
    """Rows with ``last_mark <= column < upper``; nulls are never selected.

    The comparison is pushed to the source scan, so only the window is read.
    Consecutive runs with ``last_mark`` set to the previous ``upper`` select
    each row exactly once.
    """
    return source.where((F.col(column) >= F.lit(last_mark)) & (F.col(column) < F.lit(upper)))
