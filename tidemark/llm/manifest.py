"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. The leaves of a group are hashed in runs of ``fanout`` until
one digest is left, and the groups' digests likewise until the root is left. A row's
proof holds its siblings on every level, so anybody who has one row, its proof and
the root can tell whether the row was changed.

A level is a slot pivot: over the children of each parent, one conditional aggregate
for each slot spreads their digests into as many columns. All columns together are
hashed into the parent, and all but a child's own slot are its siblings. Several
levels are done with one shuffle and one sort, as all rows below the same ancestor
travel together; what is left, one node for each such block, goes on in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import prepare, shared_dir

BLOCK = 256  # leaves that are hashed together after one shuffle, at most
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(fields: list[str]) -> Column:
    """Digest of a row: SHA-256 of its fields, each as its length in bytes, a colon and the value, or ``-`` for null."""

    def part(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*map(part, fields)), 256)


def joined(path: Column) -> Column:
    """All siblings of a proof in order, as one text."""
    return F.concat_ws("", F.transform(path, lambda level: F.concat(level["before"], level["after"])))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their place ``at`` among those of the same ``tree``, and how many ``nodes`` it has.

    Rows are dealt by ranges of the order, so a tree of any size is spread over all
    tasks. Each task numbers its own; only one row for each tree in it is added up.
    """
    placed = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_task", F.shiftright("_row", 33))
    runs = placed.groupBy("tree", "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_own"))
    tree = Window.partitionBy("tree")
    runs = runs.select(F.col("tree").alias("_tree"), F.col("_task").alias("_run"), "_first", F.sum("_own").over(tree).alias("nodes"), (F.sum("_own").over(tree.orderBy("_task")) - F.col("_own")).alias("_before"))
    found = placed.join(runs, F.col("_tree").eqNullSafe(F.col("tree")) & (F.col("_run") == F.col("_task")))
    return found.withColumn("at", F.col("_row") - F.col("_first") + F.col("_before")).select(*nodes.columns, "at", "nodes")


def _hashed(nodes: DataFrame, fanout: int, most: int) -> DataFrame:
    """``nodes`` with the ``path`` to the ``top`` of their tree; ``most`` is the size of the largest tree."""
    levels = 1
    while fanout ** (levels + 1) <= BLOCK:
        levels += 1
    block = fanout**levels
    ancestors = [F.floor(F.col("at") / fanout**k).alias(f"_{k}") for k in range(levels, -1, -1)]
    names = ["tree", *(f"_{k}" for k in range(levels, -1, -1))]
    rows = nodes.select("*", *ancestors, F.col("digest").alias("top"), F.col("nodes").alias("_left"))
    rows = rows.repartition("tree", f"_{levels}").sortWithinPartitions(*names)
    for k in range(levels):
        children, own = Window.partitionBy(*names[: levels + 1 - k]), F.col(f"_{k}") % fanout
        rows = rows.withColumns({f"_slot{i}": F.max(F.when(own == i, F.col("top"))).over(children) for i in range(fanout)})
        slots = [F.col(f"_slot{i}") for i in range(fanout)]
        siblings = F.struct(F.concat_ws("", *(F.when(own > i, s) for i, s in enumerate(slots))).alias("before"), F.concat_ws("", *(F.when(own < i, s) for i, s in enumerate(slots))).alias("after"))
        more = F.col("_left") > 1
        rows = rows.withColumns({f"_path{k}": F.when(more, siblings), "top": F.when(more, F.sha2(F.concat_ws("", *slots), 256)).otherwise(F.col("top")), "_left": F.ceil(F.col("_left") / fanout)})
    rows = rows.select(*nodes.columns, F.col(f"_{levels}").alias("_block"), "_left", F.array_compact(F.array(*(f"_path{k}" for k in range(levels)))).alias("path"), "top")
    if most <= block:
        return rows.select(*nodes.columns, "path", "top")
    rows = rows.checkpoint()
    blocks = rows.groupBy("tree", F.col("_block").alias("at")).agg(F.max("_left").alias("nodes"), F.max("top").alias("digest"))
    above = _hashed(blocks, fanout, -(-most // block)).select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("path").alias("_above"), F.col("top").alias("_top"))
    found = rows.join(above, F.col("_tree").eqNullSafe(F.col("tree")) & (F.col("_at") == F.col("_block")))
    return found.select(*nodes.columns, F.concat("path", "_above").alias("path"), F.col("_top").alias("top"))


def _trees(nodes: DataFrame, order: list[str], fanout: int) -> DataFrame:
    """``nodes`` (``tree``, ``digest``, ...) with the ``path`` to the ``top`` of their tree, children in the given order."""
    numbered = _numbered(nodes, order)
    most = numbered.agg(F.max("nodes")).first()[0] or 0
    return _hashed(numbered, fanout, most).drop("at", "nodes")


def build_manifest(documents: DataFrame, fields: list[str] = FIELDS, key: str = "doc_id", group: str = "lang", fanout: int = 2) -> DataFrame:
    """The manifest: ``key``, ``leaf``, ``path``, ``subroot`` and ``root`` of every row.

    Leaves of one ``group`` value are in order of ``key``, the groups in order of
    their value, null first. Null fields differ from empty ones. Rows with equal keys
    are all kept, in order of their digests. ``path`` lists for each level the
    siblings ``before`` and ``after``; the last run of a level can be a single node,
    without siblings. A table with one row has its leaf as root.
    """
    shared_dir(documents.sparkSession)
    leaves = documents.select(F.col(key).alias("key"), F.col(group).alias("tree"), leaf_digest(fields).alias("digest"))
    rows = _trees(leaves, ["key", "digest"], fanout).checkpoint()
    subroots = rows.groupBy("tree").agg(F.max("top").alias("digest")).select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "digest")
    above = _trees(subroots, ["group"], fanout).select("group", F.col("path").alias("_above"), F.col("top").alias("root"))
    found = rows.join(above, F.col("group").eqNullSafe(F.col("tree")))
    return found.select(F.col("key").alias(key), F.col("digest").alias("leaf"), F.concat("path", "_above").alias("path"), F.col("top").alias("subroot"), "root")


def verify(documents: DataFrame, manifest: DataFrame, fields: list[str] = FIELDS, key: str = "doc_id") -> DataFrame:
    """The manifest with ``folded_root``, which the given rows lead to, and whether each is ``verified``.

    A row is verified if it still has the content that the manifest was built from.
    Rows are matched by ``key``, which has to be unique; those on one side only have
    no result.
    """
    given = documents.select(F.col(key).alias("_key"), leaf_digest(fields).alias("_leaf"))
    found = manifest.join(given, F.col("_key").eqNullSafe(F.col(key))).withColumn("folded_root", folded(F.col("_leaf"), F.col("path")))
    return found.withColumn("verified", F.col("folded_root") == F.col("root")).drop("_key", "_leaf")


def proof_digest(path: Column) -> Column:
    """Digest of a proof's siblings, from the leaf's to those below the root."""
    return F.sha2(joined(path), 256)


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest of all documents, by language."""
    return build_manifest(prepare(spark).read.parquet(f"{source_dir}/documents.parquet"))
