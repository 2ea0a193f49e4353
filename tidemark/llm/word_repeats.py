"""Removal of long word passages that an earlier document already has.

A window is ``length`` consecutive words of one document. A word goes when a
window that covers it also starts in a document with a smaller id. Consecutive
windows mostly share their smallest word n-gram (the minimiser), so they travel
together, as one packed run, to the bucket that this minimiser names. Equal
windows have equal minimisers and therefore always meet in one bucket, where
sorting their fingerprints finds the first document of each.

A minimiser that very many documents share would fill one bucket. Such ones are
found on a sample, and their windows travel singly, to the bucket that the
window itself names. The sample only decides how windows travel, never the
result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import Hashes, lists, merged, mix, ranges, sliding_min, text_slices, word_codes, words
from tidemark.session import prepare

GRAM = 8  # words in the n-grams that minimisers are chosen from
RUNS = "bucket int, minimiser array<bigint>, doc array<bigint>, start array<int>, size array<int>, low array<int>, high array<smallint>"
SPANS = "doc_id bigint, starts array<int>, ends array<int>"


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: minimiser, text number, first word in it, size; then every window's hash."""
    gram = min(GRAM, length)
    starts, ends, before = words(data, offsets)
    codes = Hashes(word_codes(data, starts, ends))
    windows = codes.every(length)
    least = sliding_min(codes.every(gram), length - gram + 1)[: len(windows)]
    counts = np.maximum(np.diff(before) - length + 1, 0)
    at = ranges(before[:-1], counts)
    text = np.repeat(np.arange(len(counts)), counts)
    least, windows = least[at], windows[at]
    new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])]) if len(at) else at
    size = np.diff(np.r_[new, len(at)])
    return least[new], text[new], (at - before[text])[new], size, windows



def _packed(batches: Iterator[pa.RecordBatch], length: int, buckets: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for part, data, offsets in text_slices(batch, "text"):
            least, text, start, size, windows = _runs(data, offsets, length)
            if not len(least):
                continue
            first = np.cumsum(size) - size
            single = np.isin(least, common)
            if single.any():  # each window of a very common minimiser is a run of its own
                parts = np.where(single, size, 1)
                inner = ranges(np.zeros(len(size), np.int64), parts)
                least, text, start, first, size, single = (np.repeat(x, parts) for x in (least, text, start, first, np.where(single, 1, size), single))
                start, first = start + inner, first + inner
                least = np.where(single, windows[first], least)
            bucket = (mix(least) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            bucket, size = bucket[order], size[order]
            windows = windows[ranges(first[order], size)]
            runs = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            bounds, inner = np.r_[runs, len(bucket)], np.r_[0, np.cumsum(size)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(bucket[runs]),
                    lists(least[order].view(np.int64), bounds),
                    lists(ids[part][text[order]], bounds),
                    lists(start[order].astype(np.int32), bounds),
                    lists(size.astype(np.int32), bounds),
                    lists((windows & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32), inner[bounds]),
                    lists((windows >> np.uint64(48)).astype(np.uint16).view(np.int16), inner[bounds]),
                ],
                names=["bucket", "minimiser", "doc", "start", "size", "low", "high"],
            )


def _repeated(table: pa.Table) -> pa.Table:
    """Word spans covered by windows of one bucket that a smaller document also has."""
    flat = {c: table.column(c).combine_chunks().flatten().to_numpy() for c in table.column_names[1:]}
    size = flat["size"]
    run = np.repeat(np.arange(len(size)), size)
    window = flat["low"].view(np.uint32).astype(np.uint64) | (flat["high"].view(np.uint16).astype(np.uint64) << np.uint64(32))
    window ^= mix(flat["minimiser"].view(np.uint64))[run]
    doc = flat["doc"][run]
    order = np.lexsort((doc, window))
    window, by_doc = window[order], doc[order]
    first = np.maximum.accumulate(np.where(np.r_[True, window[1:] != window[:-1]], np.arange(len(order)), 0))
    later = np.sort(order[by_doc > by_doc[first]])
    start = (flat["start"][run] + ranges(np.zeros(len(size), np.int64), size))[later]
    return _by_document(doc[later], start)


def _by_document(doc: np.ndarray, start: np.ndarray) -> pa.Table:
    """One row for each document: runs of consecutive window starts, as half-open spans."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order].astype(np.int64)
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)]) if len(doc) else order
    last = np.r_[new[1:], len(doc)] - 1 if len(doc) else order
    doc, starts, ends = doc[new], start[new], start[last] + 1
    rows = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]]) if len(doc) else order
    bounds = np.r_[rows, len(doc)]
    return pa.Table.from_arrays([pa.array(doc[rows]), lists(starts.astype(np.int32), bounds), lists(ends.astype(np.int32), bounds)], names=["doc_id", "starts", "ends"])


def common_minimisers(documents: DataFrame, length: int, share: float = 0.002, sample: int = 4000) -> np.ndarray:
    """Minimisers in at least ``share`` of the documents, judged on about ``sample`` of them."""
    total = documents.count()
    part = documents.select("text").where(F.col("text").isNotNull()).sample(min(1.0, sample / max(total, 1)), seed=7)

    def minimisers(batches):
        for batch in batches:
            for _, data, offsets in text_slices(batch, "text"):
                least, text, *_ = _runs(data, offsets, length)
                pairs = np.unique(np.stack([least.view(np.int64), text]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0])], names=["minimiser"])

    least = max(8, int(share * min(total, sample)))
    rows = part.mapInArrow(minimisers, "minimiser bigint").groupBy("minimiser").count().where(F.col("count") >= least).collect()
    return np.array([r[0] for r in rows], np.int64).view(np.uint64)


def repeated_windows(documents: DataFrame, length: int = 50) -> DataFrame:
    """Where windows start that a document with a smaller id also has.

    Returns ``doc_id`` and the half-open spans of window starts, ``starts`` and
    ``ends``, in words from 0; documents without any have no row, and spans of
    one document can touch. Null texts, and texts shorter than a window, have no
    window. ``doc_id`` has to be unique and not null.
    """
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common = common_minimisers(documents, length)
    runs = documents.select("doc_id", "text").where(F.length("text") >= 2 * length - 1).mapInArrow(lambda batches: _packed(batches, length, buckets, common), RUNS)
    found = runs.groupBy("bucket").applyInArrow(_repeated, SPANS)
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends"))


def _kept(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, texts = [], [], []
        for text, starts, ends in zip(*(batch.column(c) for c in ("text", "starts", "ends")), strict=True):
            found = (text.as_py() or "").encode().split()
            counts.append(len(found))
            if starts.is_valid:
                starts, ends = merged(starts.values.to_numpy().astype(np.int64), ends.values.to_numpy().astype(np.int64) + length - 1)
                kept, at = [], 0
                for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
                    kept += found[at:start]
                    at = end
                found = kept + found[at:]
            removed.append(counts[-1] - len(found))
            texts.append(b" ".join(found).decode())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Each document without the words that a repeated window covers.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and the kept words as ``text``,
    joined by single spaces. Words are runs of characters other than ASCII white
    space. A null or empty text has no words and gives an empty text; of equal
    documents the one with the smallest id stays whole. Other columns are ignored.
    """
    spans = repeated_windows(documents, length)
    joined = documents.select("doc_id", "text").join(spans.hint("shuffle_hash"), "doc_id", "left")
    return joined.mapInArrow(lambda batches: _kept(batches, length), "doc_id bigint, n_words bigint, n_removed bigint, text string")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words and more that earlier documents have, removed; texts as digests."""
    documents = prepare(spark).read.parquet(f"{source_dir}/documents.parquet")
    return remove_repeated_passages(documents).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
