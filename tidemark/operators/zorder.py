"""Z-order clustering: lay rows out by an interleaved-bit key of several columns.

Each column is mapped to order-preserving buckets (approximate quantiles of
the column, so buckets hold similar row counts), the bucket numbers' bits are
interleaved into one key, and rows are written sorted by that key. Files then
cover narrow ranges of every clustered column, so min/max statistics skip
more files for a filter on any of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


SAMPLE = 10_000  # rows that the bucket boundaries of string columns are taken from


def sort_key(col: Column, dtype: T.DataType) -> Column:
    """A LONG whose order follows the column's order; strings stay whole."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.TimestampType) or isinstance(dtype, T.TimestampNTZType):
        return F.unix_micros(col.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast("long")
    if isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)):
        return F.floor(col * 100).cast("long")
    return col.cast("long")


def bucket_boundaries(df: DataFrame, keys: dict[str, Column], buckets: int) -> dict[str, list]:
    """At most ``buckets - 1`` boundaries per key that split the rows about evenly.

    Those of numbers are approximate quantiles. Those of strings come from
    ``SAMPLE`` random rows, as whole values, so a long common prefix does no harm.
    They only decide how rows are laid out.
    """
    text = [f.name for f in df.select(*[k.alias(n) for n, k in keys.items()]).schema if isinstance(f.dataType, T.StringType)]
    qs = [i / buckets for i in range(1, buckets)]
    numeric = [F.percentile_approx(k, qs, 1000).alias(n) for n, k in keys.items() if n not in text]
    found = df.agg(*numeric).first().asDict() if numeric else {}
    if text:
        rows = df.select(*[keys[n].alias(n) for n in text]).orderBy(F.rand(7)).limit(SAMPLE).collect()
        for n in text:
            values = sorted((r[n] for r in rows if r[n] is not None), key=lambda v: v.encode())
            found[n] = [values[int(q * len(values))] for q in qs] if values else []
    return {n: list(dict.fromkeys(v for v in (found[n] or []) if v is not None)) for n in keys}


def bucket_of(key: Column, bounds: list) -> Column:
    """Number of boundaries below the key: an order-preserving bucket (nulls go to 0)."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.coalesce(F.size(F.filter(arr, lambda b: b < key)), F.lit(0))


def interleave(buckets: Sequence[Column], bits: int) -> Column:
    """Interleave the low ``bits`` bits of each bucket number into one LONG."""
    z = F.lit(0).cast("long")
    n = len(buckets)
    for b in range(bits):
        for i, col in enumerate(buckets):
            bit = F.shiftright(col.cast("long"), b).bitwiseAND(1)
            z = z.bitwiseOR(F.shiftleft(bit, b * n + i))
    return z


def zorder(
    df: DataFrame,
    cluster_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    files_per_partition: int = 1,
    bits: int = 6,
) -> DataFrame:
    """Rows repartitioned and sorted for writing with at most ``files_per_partition`` files per partition.

    The rows themselves are unchanged; only their order and grouping into
    tasks differ. Partition columns cannot be cluster columns.
    """
    clash = set(cluster_cols) & set(partition_cols)
    if clash:
        raise ValueError(f"cannot cluster on partition columns {sorted(clash)}")
    types = {f.name: f.dataType for f in df.schema.fields}
    keys = {c: sort_key(F.col(c), types[c]) for c in cluster_cols}
    bounds = bucket_boundaries(df, keys, 1 << bits)
    z = interleave([bucket_of(keys[c], bounds[c]) for c in cluster_cols], bits)
    total_bits = bits * len(cluster_cols)
    slice_ = F.floor(z.cast("double") * files_per_partition / float(1 << total_bits)).cast("int")
    keyed = df.withColumn("_z", z).withColumn("_slice", slice_)
    return (
        keyed.repartition(*[F.col(c) for c in partition_cols], F.col("_slice"))
        .sortWithinPartitions(*partition_cols, "_z")
        .drop("_z", "_slice")
    )
