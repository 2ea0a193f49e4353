"""Exact order statistics and top-k without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(
    df: DataFrame, groups: Sequence[str], value: str, percents: dict[str, float], bucket_width: int = 1000
) -> DataFrame:
    """Exact nearest-rank percentiles per group, without ranking a whole group in one task.

    For percent p the answer is the smallest value v such that at least p% of
    the group's values are at most v (the value at rank ceil(p/100 * n)).
    Values are first counted per coarse bucket of ``bucket_width``; running
    counts over the buckets show which bucket holds each target rank and at
    which offset. Only the rows of those buckets are then counted per value
    and ranked, bucket by bucket. Both windows are bounded (buckets per group,
    values per bucket), and the counts combine on the map side. Integral
    values are assumed (timestamps, durations, counts) and group columns must
    not be null. Returns ``groups``,
    ``n`` and one column per entry of ``percents``.
    """
    vals = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias("_v"))
    vals = vals.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)))
    coarse = vals.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_c"))
    wg = Window.partitionBy(*groups)
    coarse = coarse.withColumn(
        "_cum", F.sum("_c").over(wg.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_n", F.sum("_c").over(wg))
    wanted = F.array(*[F.struct(F.lit(name).alias("_p"), F.lit(float(p)).alias("_pct")) for name, p in percents.items()])
    ranks = coarse.select(*groups, "_b", "_c", "_cum", "_n", F.explode(wanted).alias("_want")).select(
        *groups, "_b", "_c", "_cum", "_n", "_want._p",
        F.ceil(F.col("_n") * F.col("_want._pct") / F.lit(100.0)).alias("_rank"),
    )
    targets = ranks.where(F.col("_cum") >= F.col("_rank")).groupBy(*groups, "_p").agg(
        F.min(F.struct("_b", (F.col("_rank") - (F.col("_cum") - F.col("_c"))).alias("_need"))).alias("_t"),
        F.max("_n").alias("_n"),
    ).select(*groups, "_p", F.col("_t._b").alias("_b"), F.col("_t._need").alias("_need"), "_n")
    buckets = targets.select(*groups, "_b").distinct()
    fine = vals.join(buckets, [*groups, "_b"], "left_semi").groupBy(*groups, "_b", "_v").agg(F.count(F.lit(1)).alias("_c"))
    fine = fine.withColumn(
        "_cum", F.sum("_c").over(Window.partitionBy(*groups, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    )
    picked = fine.join(targets, [*groups, "_b"]).where(F.col("_cum") >= F.col("_need")).groupBy(*groups, "_p").agg(
        F.min("_v").alias("_v"), F.max("_n").alias("_n")
    )
    out = picked.groupBy(*groups).pivot("_p", list(percents)).agg(F.first("_v"))
    counts = coarse.groupBy(*groups).agg(F.max("_n").alias("n"))
    return counts.join(out, list(groups)).select(*groups, "n", *[F.col(name).cast(df.schema[value].dataType).alias(name) for name in percents])


def top_k(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties broken by ``order`` itself).

    ``row_number() <= k`` lets Spark add a partial group limit before the
    shuffle, so each input task forwards at most k rows per group.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
