"""Links between similar rows of groups of any size, without comparing all pairs of a large group.

A group whose rows fit into one task is compared there. The rows of a larger one are
dealt twice, at random, into blocks, and compared within those. Where most rows are
similar, as in copies of one text, this connects nearly all of them, at a cost that
grows with the group and not with its square. Blocks depend on the row alone and are
searched from the smallest row on, so that groups with the same rows find the same
links, not new ones each. The group's first row joins every block of the first deal: if
all rows of each block turn out connected, so is the group, and nothing is left to do.
In other groups, the rows that are still apart from the largest component are then
compared with all others, so that no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import whole_groups
from tidemark.operators.components import components
from tidemark.session import run_dir

# Tells for rows ``a[i]`` and ``b[i]`` of a table whether they are similar.
Similar = Callable[[np.ndarray, np.ndarray], np.ndarray]


def stored(rows: DataFrame) -> DataFrame:
    """The same rows from a table in the shared folder; it takes less room than a checkpoint."""
    path = run_dir(rows.sparkSession, "links")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _cells(table: pa.Table) -> list[tuple[int, int]]:
    cells = table.column("cell").to_numpy()
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    return list(zip(starts.tolist(), [*starts[1:].tolist(), len(cells)], strict=True))


def _within(table: pa.Table, similar: Similar) -> Iterator[tuple[int, int]]:
    """Links that connect what is similar in each cell, every row reached once."""
    cells = _cells(table)
    pairs = np.array([first for first, last in cells if last - first == 2], np.int64)
    if len(pairs):
        yield from ((k, k + 1) for k in pairs[similar(pairs, pairs + 1)].tolist())
    for first, last in cells:
        left = np.arange(first, last) if last - first > 2 else pairs[:0]
        while len(left) > 1:
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                node = queue.pop()
                hit = similar(np.full(len(left), node), left)
                yield from ((node, other) for other in left[hit].tolist())
                queue.extend(left[hit].tolist())
                left = left[~hit]


def _across(table: pa.Table, similar: Similar) -> Iterator[tuple[int, int]]:
    """Links between the components of each cell, from its rows that are ``apart`` to the others."""
    labels, apart = table.column("component").to_numpy().copy(), table.column("apart").to_numpy(zero_copy_only=False)
    for first, last in _cells(table):
        own = labels[first:last]
        rest = first + np.flatnonzero(~apart[first:last])
        for node in (first + np.flatnonzero(apart[first:last])).tolist():
            others = rest[labels[rest] != labels[node]]
            hits = others[similar(np.full(len(others), node), others)] if len(others) else others
            for label, at in zip(*np.unique(labels[hits], return_index=True), strict=True):
                yield node, hits[at]
                own[own == label] = labels[node]


def _found(rows: DataFrame, prepare: Callable[[pa.Table], Similar], search: Callable[[pa.Table, Similar], Iterator[tuple[int, int]]]) -> DataFrame:
    """Links ``a`` and ``b`` found in each cell, and cells with odd numbers whose rows they do not all connect, as ``apart``."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            ids = table.column("doc_id").to_numpy()
            pairs = np.array(list(search(table, prepare(table))), np.int64).reshape(-1, 2)
            first, last = np.array(_cells(table)).T
            cell = table.column("cell").to_numpy()[first]
            connected = np.bincount(np.searchsorted(first, pairs[:, 0], "right") - 1, minlength=len(first)) == last - first - 1
            apart = cell[~connected & (cell % 2 == 1)]
            none = np.full(len(apart), None)
            yield pa.RecordBatch.from_arrays([pa.array([*ids[pairs[:, 0]], *none], pa.int64()), pa.array([*ids[pairs[:, 1]], *none], pa.int64()), pa.array([*np.full(len(pairs), None), *apart], pa.int64())], names=["a", "b", "apart"])

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, "cell").sortWithinPartitions("cell", "doc_id").mapInArrow(links, "a bigint, b bigint, apart bigint")


def link_groups(members: DataFrame, payload: DataFrame, prepare: Callable[[pa.Table], Similar], limit: int, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Links ``a`` and ``b`` that connect within each group exactly what similar pairs connect.

    ``members`` has ``group``, ``doc_id`` and, unless all weigh 1, ``weight``; rows of up
    to ``limit`` in weight meet in one task. ``payload`` has what ``prepare`` needs of each ``doc_id``
    for its comparisons, or of each combination of ``keys``, which both then have; keys
    other than ``doc_id`` are the same throughout a group. Both are read more than once,
    so pass stored tables.
    """
    weight = F.sum("weight") if "weight" in members.columns else F.count("*")
    sizes = members.groupBy("group").agg(weight.alias("_weight"), F.count("*").alias("_n")).where("_n > 1").select("group", F.ceil(F.col("_weight") / limit).cast("int").alias("_blocks"))
    sized = stored(members.join(sizes, "group"))
    deal = F.explode(F.when(F.col("_blocks") > 1, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(0))))
    own = F.pmod(F.xxhash64("doc_id", "_deal"), F.col("_blocks")).cast("int")
    cell = F.shiftleft(F.xxhash64("group", "_deal", "_block"), 1) + (F.col("_deal") == 1).cast("int")
    dealt = sized.withColumn("_deal", deal).withColumn("_block", own).select(*keys, cell.alias("cell"))
    large = sized.where("_blocks > 1")
    firsts = large.groupBy("group", "_blocks").agg(*(F.min(key).alias(key) for key in keys)).withColumn("_deal", F.lit(1))
    guests = firsts.withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).select("group", *keys, cell.alias("cell"), (F.col("_block") == own).alias("_home")).checkpoint()
    met = dealt.union(guests.where("not _home").select(*keys, "cell"))
    found = _found(met.join(payload, list(keys)), prepare, _within).distinct().checkpoint()
    links = found.where("a is not null").select("a", "b")
    unsettled = guests.join(found.select(F.col("apart").alias("cell")), "cell", "left_semi").select("group").distinct().checkpoint()
    if unsettled.isEmpty():
        return links
    large = large.join(unsettled, "group", "left_semi")
    labels = components(links).withColumnRenamed("node", "doc_id")
    large = large.join(labels, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    parts = large.groupBy("group", "component").agg(weight.alias("_weight"))
    main = parts.groupBy("group").agg(F.max(F.struct("_weight", "component")).alias("_main"), F.sum("_weight").alias("_all"), F.count("*").alias("_parts")).where("_parts > 1")
    main = main.select("group", F.col("_main.component").alias("_main"), F.ceil((F.col("_all") - F.col("_main._weight")) / limit).cast("int").alias("_few"), F.ceil(F.col("_all") / limit).cast("int").alias("_many"))
    open_ = large.join(main, "group").checkpoint()
    if open_.isEmpty():
        return links
    few, many = (F.pmod(F.xxhash64("doc_id", "group"), F.col(c)).cast("int") for c in ("_few", "_many"))

    def side(rows: DataFrame, apart: bool) -> DataFrame:
        own, other = (few, "_many") if apart else (many, "_few")
        met = rows.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        first, second = ("_own", "_other") if apart else ("_other", "_own")
        return met.select(*keys, "component", F.lit(apart).alias("apart"), F.xxhash64("group", first, second).alias("cell"))

    pairs = side(open_.where("component != _main"), True).union(side(open_, False))
    more = _found(pairs.join(payload, list(keys)), prepare, _across).where("a is not null")
    return links.union(more.select("a", "b")).distinct()
