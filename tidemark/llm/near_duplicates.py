"""Groups of near-duplicate documents, by SetSketch registers and exact confirmation.

A document's set holds the hashes of its word shingles. Its sketch has one byte
for each register: the smallest of the set's exponentially distributed values,
on a logarithmic scale and cut off at both ends. Sketches of sets merge into the
sketch of their union by taking the larger registers, and similar sets agree in
many of them.

1. Documents with equal sets are represented by the smallest of them.
2. Representatives that agree in all registers of a band are compared by their
   sketches, with the likeliest similarity given both set sizes. Those that may be
   similar form clusters.
3. Within clusters, full sets are compared and confirm the links.

Large bands and clusters are dealt into blocks, and every two blocks meet in a
task of their own. Each task only returns a forest of links that connects what it
found, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import LOWER, Hashes, mix, text_slices, whole_groups, word_codes, words
from tidemark.operators.components import components
from tidemark.session import prepare, shared_dir

BANDS, ROWS = 26, 5  # at a similarity of 0.85, 2 links in 10 million share no band
REGISTERS = BANDS * ROWS
BASE = 1.2  # ratio of neighbouring register values
SKETCHES, TEXTS = 1024, 128  # documents of a band, or of a cluster, that meet as many others in one task
SPREAD = 5.0  # standard deviations below the threshold at which a pair is still compared in full

FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in ascending order, and where each text's begin."""
    starts, ends, before = words(data, offsets)
    codes = Hashes(word_codes(LOWER[data], starts, ends))
    every, found = codes.every(size), []
    for first, last in zip(before[:-1], before[1:], strict=True):
        own = np.sort(every[first : last - size + 1]) if last - first >= size else codes.between(np.array([first]), np.array([last]))[: last - first]
        found.append(own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own)
    return np.concatenate(found), np.r_[0, np.cumsum([len(x) for x in found])]


def registers(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of register bytes for each set that is not empty."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    least = np.stack([np.minimum.reduceat(shingles * factor, starts) for factor in FACTORS], axis=1) if len(starts) else np.zeros((0, REGISTERS), np.uint64)
    exponential = -np.log1p(-(least.astype(float) + 1) / 2.0**64 * (1 - 1e-12))
    return np.clip(np.floor(1 - np.log(exponential) / math.log(BASE)), 0, 255).astype(np.uint8)


def likely_similar(larger: np.ndarray, smaller: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float) -> np.ndarray:
    """Whether the likeliest Jaccard similarity of sets a and b is at least ``least``.

    ``larger`` and ``smaller`` count the registers where a's value is above or below
    b's. The log-likelihood has one peak, so its slope at ``least`` tells the side.
    """
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)

    def likelihood(similarity: float) -> np.ndarray:
        more, less = (-np.log1p(-np.maximum(x, 1e-12) * (BASE - 1) / BASE) / math.log(BASE) for x in (u - v * similarity, v - u * similarity))
        return larger * np.log(more) + smaller * np.log(less) + (REGISTERS - larger - smaller) * np.log(np.maximum(1 - more - less, 1e-12))

    return (np.minimum(u / v, v / u) >= least) & (likelihood(least + 1e-4) >= likelihood(least - 1e-4))


def forest(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what ``linked`` connects, each node reached once."""
    left, found = np.arange(size), []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            hit = linked(node, left)
            found += [(node, other) for other in left[hit]]
            queue.extend(left[hit])
            left = left[~hit]
    return found


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_slices(batch, "text", 2 << 20):
            shingles, bounds = shingle_sets(data, offsets, size)
            counts = np.diff(bounds)
            sums = [np.r_[np.uint64(0), np.cumsum(x)] for x in (shingles, mix(shingles))]
            sketch = np.zeros((len(counts), REGISTERS), np.uint8)
            sketch[counts > 0] = registers(shingles, bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(part.start, part.stop - part.start), pa.array(counts), *(pa.array((x[bounds[1:]] - x[bounds[:-1]]).view(np.int64)) for x in sums), pa.array([row.tobytes() for row in sketch], pa.binary())],
                names=["doc_id", "n_shingles", "sum_a", "sum_b", "sketch"],
            )


def _cells(rows: DataFrame, group: str, block: int) -> DataFrame:
    """Rows dealt so that any two of a group meet in a ``cell``; groups of one row are left out."""
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / block).cast("int").alias("_blocks"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    own = F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int")
    dealt = rows.join(sizes, group).withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return dealt.withColumn("cell", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))).drop("_own", "_other", "_blocks", group)


def _compared(rows: DataFrame, links: Callable[[pa.Table], Iterator[tuple[int, int]]]) -> DataFrame:
    """Links, as ``a`` and ``b``, that a function finds in each cell."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            ids = table.column("doc_id").to_numpy()
            pairs = np.array(list(links(table)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], names=["a", "b"])

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, "cell").sortWithinPartitions("cell", "doc_id").mapInArrow(found, "a bigint, b bigint")


def _groups(table: pa.Table) -> Iterator[tuple[int, int]]:
    cells = table.column("cell").to_numpy()
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    yield from zip(starts.tolist(), np.r_[starts[1:], len(cells)].tolist(), strict=True)


def _similar_sketches(threshold: float) -> Callable[[pa.Table], Iterator[tuple[int, int]]]:
    least = threshold - SPREAD * math.sqrt(threshold * (1 - threshold) / REGISTERS)

    def links(table: pa.Table) -> Iterator[tuple[int, int]]:
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, REGISTERS)
        sizes = table.column("n_shingles").to_numpy().astype(float)

        def similar(a, b):
            return likely_similar((sketch[a] > sketch[b]).sum(axis=1), (sketch[a] < sketch[b]).sum(axis=1), sizes[a], sizes[b], least)

        groups = list(_groups(table))
        pairs = np.array([first for first, last in groups if last - first == 2], np.int64)
        if len(pairs):
            yield from ((a, a + 1) for a in pairs[similar(pairs, pairs + 1)].tolist())
        for first, last in groups:
            if last - first > 2:
                for a, b in forest(last - first, lambda node, left: similar(np.full(len(left), first + node), first + left)):
                    yield first + a, first + b

    return links


def _similar_sets(percent: int, size: int) -> Callable[[pa.Table], Iterator[tuple[int, int]]]:
    def links(table: pa.Table) -> Iterator[tuple[int, int]]:
        for first, last in _groups(table):
            if last - first == 1:
                continue
            texts = table.slice(first, last - first).combine_chunks().to_batches()[0]
            parts = [shingle_sets(data, offsets, size) for _, data, offsets in text_slices(texts, "text", 1 << 40)]
            shingles, bounds = parts[0]
            counts = np.diff(bounds)
            _, numbers = np.unique(shingles, return_inverse=True)
            marks = np.zeros(int(numbers.max(initial=0)) + 1, np.int64)

            def similar(node: int, left: np.ndarray) -> np.ndarray:
                own = numbers[bounds[node] : bounds[node + 1]]
                marks[own] = 1
                both = np.add.reduceat(marks[numbers], bounds[:-1])[left]
                marks[own] = 0
                return 100 * both >= percent * (counts[node] + counts[left] - both)

            for a, b in forest(last - first, similar):
                yield first + a, first + b

    return links


def near_duplicates(documents: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """The group of each document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``size``-word shingles share at
    least ``percent`` of their union; ``component_id`` is the smallest document
    that links lead to. Words are runs of characters other than ASCII white space,
    with A to Z in lower case. Fewer than ``size`` words are one shingle. Texts that
    are null or without words have an empty set and are linked with nothing.
    ``doc_id`` has to be unique and not null; other columns are ignored.
    """
    shared_dir(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    sketches = texts.mapInArrow(lambda batches: _sketches(batches, size), "doc_id bigint, n_shingles bigint, sum_a bigint, sum_b bigint, sketch binary").checkpoint()
    content = ["n_shingles", "sum_a", "sum_b"]
    first = sketches.where("n_shingles > 0").groupBy(*content).agg(F.min(F.struct("doc_id", "sketch")).alias("_first")).select(*content, "_first.*")
    bands = F.explode(F.array(*(F.xxhash64(F.lit(k), F.substring("sketch", k * ROWS + 1, ROWS)) for k in range(BANDS))))
    maybe = _compared(_cells(first.select("doc_id", "n_shingles", "sketch", bands.alias("band")), "band", SKETCHES), _similar_sketches(percent / 100))
    clusters = components(maybe).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    links = _compared(_cells(clusters, "cluster", TEXTS).join(texts, "doc_id"), _similar_sets(percent, size))
    groups = components(links)
    same = sketches.join(first.select(*content, F.col("doc_id").alias("node")), content, "left").select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node"))
    return same.join(groups, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by three-word shingles and 85 percent."""
    found = near_duplicates(prepare(spark).read.parquet(f"{source_dir}/documents.parquet"), 85, 3)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
