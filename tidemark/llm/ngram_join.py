"""Similarity join of documents on their sets of word n-grams, by token-combination prefixes.

All n-grams stand in one order, rare ones first. Two sets whose Jaccard similarity
reaches the threshold differ in few n-grams, so the beginnings of both in this order
have one in common, and if the beginnings are longer, several. Rare n-grams are
therefore indexed one by one. Frequent ones, which very many documents share without
being similar, are dealt into classes, and only pairs of one class are indexed; the
beginning goes on until these pairs, too, can't all be missed.

1. All documents are counted to find frequent n-grams.
2. Documents that share an entry of the index are candidates. A parity bit for each of
   512 classes of n-grams gives a lower bound of how much two sets differ, which
   excludes nearly all that are not similar.
3. The full sets of the others are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import lists, mix, text_slices
from tidemark.llm.linking import Similar, link_groups, stored
from tidemark.llm.near_duplicates import shingle_sets
from tidemark.operators.components import components
from tidemark.session import prepare, shared_dir

FREQUENT = 0.001  # share of the documents from which on an n-gram is frequent
TABLE = 1 << 20  # frequent n-grams that every task gets, at most; the others count as rare, which costs time but no link
PER_CLASS = 8  # n-grams of a set in one class, on average, at least
BITS = 512
WHOLE = 9  # sets of up to 2**9 n-grams have all of them in their parity bits, larger ones a sample of about as many
SLACK = 6.0  # standard deviations that are allowed for this sample
CANDIDATES, SHINGLES = 1024, 1 << 16  # rows, or n-grams of texts, that are compared in one task at a time

INDEX = "doc_id bigint, n_shingles bigint, sum_a bigint, sum_b bigint, level int, keys array<bigint>, bits binary"


def frequent_ngrams(texts: DataFrame, size: int, share: float = FREQUENT) -> np.ndarray:
    """Hashes, in order, of n-grams that at least ``share`` of the texts hold.

    Each task counts all its texts and forgets, as it goes on, what half the share
    excludes. Whatever is frequent overall is so in one task at least; others may miss
    some of its texts, so a few n-grams just above the share can be absent.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, seen = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        for batch in batches:
            for _, data, offsets in text_slices(batch, "text"):
                own, times = np.unique(shingle_sets(data, offsets, size)[0], return_counts=True)
                both, where = np.unique(np.concatenate([known, own]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([counts, times]), len(both)).astype(np.int64)
                seen += len(offsets) - 1
                kept = counts >= share / 2 * seen
                known, counts = both[kept], counts[kept]
        kept = counts > 1
        yield pa.RecordBatch.from_arrays([pa.array(known[kept].view(np.int64)), pa.array(counts[kept]), pa.array(np.full(kept.sum(), 0, np.int64))], names=["ngram", "times", "texts"])
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([0], pa.int64()), pa.array([seen], pa.int64())], names=["ngram", "times", "texts"])

    found = texts.select("text").where("text is not null").mapInArrow(counted, "ngram bigint, times bigint, texts bigint")
    totals = found.groupBy("ngram").agg(F.sum("times").alias("times"), F.sum("texts").alias("texts")).checkpoint()
    texts_ = totals.where("ngram is null").select("texts").first()
    least = max(2, math.ceil(share * (texts_[0] if texts_ else 0)))
    rows = totals.where((F.col("times") >= least) & F.col("ngram").isNotNull()).orderBy(F.desc("times"), "ngram").limit(TABLE).select("ngram").toPandas()
    return np.sort(rows["ngram"].to_numpy(np.int64).view(np.uint64))


def index_keys(rare: np.ndarray, frequent: np.ndarray, level: int, percent: int) -> np.ndarray:
    """Index entries of a set, given its rare and its frequent n-grams in ascending order.

    A similar set lacks at most ``missing`` of them. Each rare one in the beginning can
    be such a one; of a class of frequent ones, all but one have to be missing before no
    pair is left. The beginning ends as soon as more would have to be missing.
    """
    total = len(rare) + len(frequent)
    missing = total - -(-percent * total // 100)
    single = rare[: missing + 1]
    salt = np.uint64(level + 1)
    keys = [mix(single * np.uint64(3) + salt)]
    if len(single) <= missing and len(frequent):
        kind = (mix(frequent) % np.uint64(max(1, (1 << level) // PER_CLASS))).astype(np.int64)
        again = np.ones(len(kind), bool)
        again[np.unique(kind, return_index=True)[1]] = False
        end = int(np.searchsorted(np.cumsum(again), missing + 1 - len(single))) + 1
        order = np.argsort(kind[:end], kind="stable")
        kind, chosen = kind[order], frequent[:end][order]
        step = 1
        while (near := kind[step:] == kind[:-step]).any():
            keys.append(mix(mix(chosen[:-step][near]) * np.uint64(5) + chosen[step:][near] + salt))
            step += 1
    return np.concatenate(keys)


def parity_bits(ngrams: np.ndarray, level: int) -> bytes:
    """Whether each class of n-grams has an odd number of members in the set."""
    spread = mix(ngrams ^ np.uint64(0xABCDEF))
    if level >= WHOLE:
        spread = spread[spread >> np.uint64(32) & np.uint64((1 << (level + 1 - WHOLE)) - 1) == 0]
    return np.packbits((np.bincount((spread % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1).astype(np.uint8)).tobytes()


def _indexed(texts: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Size, checksums, index entries and parity bits of each text's set.

    Classes and samples depend on the set's size, by powers of two (``level``). Sets
    that can be similar to one of the next level have a row for that level, too.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.append(shared.value, np.uint64(0))
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for part, data, offsets in text_slices(batch, "text"):
                ngrams, bounds = shingle_sets(data, offsets, size)
                often = table[np.searchsorted(table[:-1], ngrams)] == ngrams
                sums = [np.r_[np.uint64(0), np.cumsum(x)] for x in (ngrams, mix(ngrams))]
                sums = [(x[bounds[1:]] - x[bounds[:-1]]).view(np.int64) for x in sums]
                found, keys, bits = [], [], []
                for text, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    own, marked = ngrams[first:last], often[first:last]
                    level = max(0, (last - first).bit_length() - 1)
                    for at in [level, level + 1] if 100 * (last - first) >= percent << (level + 1) else [level]:
                        found.append((text, at))
                        keys.append(index_keys(own[~marked], own[marked], at, percent) if last > first else own)
                        bits.append(parity_bits(own, at))
                text, level = np.array(found, np.int64).T
                ends = np.r_[0, np.cumsum([len(x) for x in keys])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[part][text]), pa.array(np.diff(bounds)[text]), *(pa.array(x[text]) for x in sums), pa.array(level.astype(np.int32)), lists(np.concatenate(keys).view(np.int64), ends), pa.array(bits, pa.binary())],
                    names=[field.split()[0] for field in INDEX.split(", ")],
                )

    return texts.mapInArrow(rows, INDEX)


def _close_bits(percent: int):
    """Whether two rows of the index can have similar sets, by their sizes and parity bits."""

    def prepared(table: pa.Table) -> Similar:
        bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(-1, BITS // 64)
        sizes, level = table.column("n_shingles").to_numpy(), table.column("level").to_numpy()

        def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            differ = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1)
            most = (sizes[a] + sizes[b]) * (100 - percent) / (100 + percent)
            sampled = most / 2.0 ** np.maximum(level[a] + 1 - WHOLE, 0)
            most = np.where(level[a] < WHOLE, most, sampled + SLACK * np.sqrt(sampled) + SLACK)
            return (100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])) & (differ <= most)

        return similar

    return prepared


def _similar_sets(percent: int, size: int):
    """Whether the full sets of two texts are similar."""

    def prepared(table: pa.Table) -> Similar:
        batch = table.select(["text"]).combine_chunks().to_batches()[0]
        _, data, offsets = next(text_slices(batch, "text", 1 << 40))
        ngrams, bounds = shingle_sets(data, offsets, size)
        counts = np.diff(bounds)

        def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            both = np.array([len(np.intersect1d(ngrams[bounds[i] : bounds[i + 1]], ngrams[bounds[j] : bounds[j + 1]], assume_unique=True)) for i, j in zip(a.tolist(), b.tolist(), strict=True)], np.int64)
            return 100 * both >= percent * (counts[a] + counts[b] - both)

        return similar

    return prepared


def similar_documents(documents: DataFrame, percent: int = 85, size: int = 4, frequent: float = FREQUENT) -> DataFrame:
    """What similarity connects: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``size``-word shingles share at least
    ``percent`` of their union; ``component_id`` is the smallest document that links
    lead to. Words are runs of characters other than ASCII white space, with A to Z in
    lower case. Fewer than ``size`` words are one shingle. Texts that are null or
    without words have an empty set and are linked with nothing. ``doc_id`` has to be
    unique and not null; other columns are ignored. ``frequent`` only decides how
    candidates are found, never the result.
    """
    shared_dir(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    index = _indexed(texts, size, percent, frequent_ngrams(texts, size, frequent)).checkpoint()
    content = ["n_shingles", "sum_a", "sum_b"]
    entries = index.select("doc_id", "level", F.explode("keys").alias("group"))
    candidates = link_groups(entries, index.select("doc_id", "level", "n_shingles", "bits"), _close_bits(percent), CANDIDATES, ["doc_id", "level"])
    clusters = components(candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    # from here on, one document stands for all with an equal set
    first = index.where("n_shingles > 0").groupBy(*content).agg(F.min("doc_id").alias("node"))
    sized = clusters.join(first.select(F.col("node").alias("doc_id"), F.col("n_shingles").alias("weight")), "doc_id").checkpoint()
    found = stored(texts.join(sized.select("doc_id"), "doc_id", "left_semi"))
    groups = components(link_groups(sized, found, _similar_sets(percent, size), SHINGLES))
    documents_ = index.groupBy("doc_id", *content).agg(F.count("*")).join(first, content, "left").select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node"))
    return documents_.join(groups, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))


def joined_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of all documents that share 85 percent of their four-word shingles."""
    return similar_documents(prepare(spark).read.parquet(f"{source_dir}/documents.parquet"))
