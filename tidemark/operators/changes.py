"""Applying change logs: latest version per key.

The latest change of each key is found with one grouped aggregate:
``max(struct(position..., payload...))``. Unlike a ``row_number`` window, the
aggregate combines on the map side, so a key that carries a large share of
all traffic (a hot warehouse row, a reseller customer) is reduced inside each
input task before the shuffle and never lands in one task whole. The result
depends only on the positions, never on arrival order or batching, and
replays of a change (same position, same content) are harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """One row per key: the change with the greatest ``order`` tuple.

    Null order values sort lowest. Ties between different payloads are broken
    by the payload itself, so the result is deterministic.
    """
    packed = F.struct(*[F.col(c) for c in [*order, *payload]])
    return changes.groupBy(*keys).agg(F.max(packed).alias("_last")).select(
        *keys, *[F.col(f"_last.{c}").alias(c) for c in [*order, *payload]]
    )


def position_struct(cols: Sequence[str]) -> Column:
    """A comparable source position made of several columns (e.g. binlog file, then offset)."""
    return F.struct(*[F.col(c) for c in cols])


def apply_changes(
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    op: str = "op",
) -> DataFrame:
    """Current rows of a keyed table: each key's latest change, unless it is a delete."""
    cols = list(payload) if op in payload else [op, *payload]
    return latest_by(changes, keys, order, cols).where(F.col(op) != "d")


def previous_by_position(
    changes: DataFrame,
    keys: Sequence[str],
    major: str,
    minor: str,
    carried: Sequence[str],
) -> DataFrame:
    """Attach to each change the ``carried`` columns of the key's previous change (``_prev`` struct).

    Changes are ordered by ``(major, minor)`` within a key, e.g. binlog file
    then position. The window runs per (key, major), so one hot key's history
    is spread over as many tasks as it has ``major`` values instead of landing
    in one; the first change of each (key, major) group takes the last change
    of the key's previous group, found from one summary row per group.
    ``_prev`` is null for a key's first change.
    """
    group = [*keys, major]
    w = Window.partitionBy(*group).orderBy(minor)
    packed = F.struct(*[F.col(c) for c in carried])
    local = changes.withColumn("_prev_local", F.lag(packed).over(w)).withColumn(
        "_first", F.row_number().over(w) == 1
    )
    last = changes.groupBy(*group).agg(
        F.max(F.struct(F.col(minor).alias("_m"), *[F.col(c) for c in carried])).alias("_last")
    )
    last = last.withColumn(
        "_prev_group", F.lag(F.col("_last")).over(Window.partitionBy(*keys).orderBy(major))
    ).select(*group, F.col("_prev_group").dropFields("_m").alias("_prev_group"))
    joined = local.join(last, [*group], "left")
    return joined.withColumn(
        "_prev", F.when(F.col("_first"), F.col("_prev_group")).otherwise(F.col("_prev_local"))
    ).drop("_prev_local", "_first", "_prev_group")
