"""Removal of byte strings that occur earlier in the corpus, by suffix arrays.

Windows are all strings of ``length`` bytes. Consecutive windows that share their
smallest n-gram (the minimiser) form a run, and equal windows have equal
minimisers, so all that has to meet is what one minimiser names.

1. Runs are compared by hashes. One that equals an earlier run repeats it whole,
   and a minimiser that occurs only once has no repeats.
2. The other runs, mostly at the edges of repeats, send their text. For each
   bucket an enhanced suffix array is built over it, and one scan with a stack
   gives the tree of common-prefix intervals. Those whose occurrences follow
   different bytes are the maximal repeats.
3. Of each repeat, all occurrences but the earliest are removed.

Windows of minimisers that very many documents share are compared singly, by
hash, so that no bucket gathers them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import BYTE_CODES, Hashes, lists, merged, mix, ranges, sliding_min, text_slices
from tidemark.session import prepare

GRAM = 32  # bytes in the n-grams that minimisers are chosen from


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: minimiser, text number, first byte in the slice, size; and the hashes."""
    gram = min(GRAM, length)
    codes = Hashes(BYTE_CODES[data])
    grams = codes.every(gram)
    least = sliding_min(grams, length - gram + 1)
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    at = ranges(offsets[:-1], counts)
    text = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    least, leaves = least[at], grams[at] == least[at]  # a minimiser that leaves can follow again, in a repeat within the run
    new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | leaves[:-1] | (text[1:] != text[:-1])]) if len(at) else at
    return least[new], text[new], at[new], np.diff(np.r_[new, len(at)]), codes


def _packed(batches: Iterator[pa.RecordBatch], length: int, buckets: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for part, data, offsets in text_slices(batch, "text"):
            least, text, start, size, codes = _runs(data, offsets, length)
            if not len(least):
                continue
            single = np.isin(least, common)
            if single.any():  # each window of a very common minimiser is a run of its own
                parts = np.where(single, size, 1)
                least, text, start, size, single = (np.repeat(x, parts) for x in (least, text, start, np.where(single, 1, size), single))
                start = start + ranges(np.zeros(len(parts), np.int64), parts)
            content = codes.between(start, start + size + length - 1)
            least = np.where(single, content, least)
            bucket = (mix(least) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            rows = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0])
            bounds, text = np.r_[rows, len(order)], text[order]
            columns = (least[order].view(np.int64), content[order].view(np.int64), ids[part][text], (start[order] - offsets[text]).astype(np.int32), size[order].astype(np.int16))
            yield pa.RecordBatch.from_arrays([pa.array(bucket[order][rows]), *(lists(x, bounds) for x in columns)], names=["bucket", "minimiser", "content", "doc", "start", "size"])


SPANS = "part int, doc array<bigint>, start array<int>, end array<int>"


def _dealt(doc: np.ndarray, start: np.ndarray, end: np.ndarray, parts: int) -> pa.Table:
    """Spans packed into one row for each part that documents are dealt into; end 0 marks runs that have to send their text."""
    part = (mix(doc.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)
    order = np.lexsort((start, doc, part))
    part = part[order]
    rows = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else order
    bounds = np.r_[rows, len(part)]
    return pa.Table.from_arrays([pa.array(part[rows]), lists(doc[order], bounds), *(lists(x[order].astype(np.int32), bounds) for x in (start, end))], names=["part", "doc", "start", "end"])


def _by_document(table: pa.Table) -> pa.Table:
    """One row for each document of a part, with its spans in order; what is asked for stays apart."""
    doc, start, end = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("doc", "start", "end"))
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    rows = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]]) if len(doc) else order
    bounds = np.r_[rows, len(doc)]
    return pa.Table.from_arrays([pa.array(doc[rows]), lists(start, bounds), lists(end, bounds)], names=["doc_id", "starts", "ends"])


def _by_hash(table: pa.Table, length: int, parts: int) -> pa.Table:
    minimiser, content, doc, start, size = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("minimiser", "content", "doc", "start", "size"))
    order = np.lexsort((start, doc, content, minimiser))
    minimiser, content, doc, start, size = (x[order] for x in (minimiser, content, doc, start, size))
    named = np.r_[True, minimiser[1:] != minimiser[:-1]]
    first = named | np.r_[True, content[1:] != content[:-1]]
    group = np.cumsum(named) - 1
    several = np.bincount(group, weights=first)[group] > 1
    chosen = ~first | several
    end = np.where(first, 0, start.astype(np.int64) + size + length - 1)
    return _dealt(doc[chosen], start[chosen], end[chosen], parts)


def _texts(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Text of the runs that are asked for, with the byte before it where there is one."""
    for batch in batches:
        found = []
        for doc_id, text, starts in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("starts"), strict=True):
            if not starts.is_valid:
                continue
            text = text.as_py().encode()
            least, _, start, size, _ = _runs(np.frombuffer(text, np.uint8), np.array([0, len(text)]), length)
            asked = np.isin(start, starts.values.to_numpy())
            for minimiser, first, n in zip((mix(least[asked]) % np.uint64(buckets)).tolist(), start[asked].tolist(), size[asked].tolist(), strict=True):
                found.append((minimiser, doc_id, first, n, text[max(first - 1, 0) : first + n + length - 1]))
        kinds = [("bucket", pa.int32()), ("doc", pa.int64()), ("start", pa.int32()), ("size", pa.int32()), ("bytes", pa.binary())]
        columns = list(zip(*found, strict=True)) or [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, (_, kind) in zip(columns, kinds, strict=True)], names=[name for name, _ in kinds])


def suffix_array(data: np.ndarray, suffixes: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes ``data[suffix:end]`` in order, and the common prefix of each with the one before it.

    Only suffixes that share ``least`` bytes or more with a neighbour are kept; the
    first of such a group has a common prefix of 0.
    """
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    eight = np.zeros(len(data), np.uint64)
    for k in range(8):
        eight = (eight << np.uint64(8)) | padded[k : k + len(data)]
    masks = np.array([0] + [(1 << 64) - (1 << (64 - 8 * k)) for k in range(1, 9)], np.uint64)
    order, group = np.arange(len(suffixes)), np.zeros(len(suffixes), np.int64)
    prefix = np.zeros(len(suffixes), np.int64)  # with the one before, once they are told apart
    place = np.arange(len(suffixes))  # of the suffixes that are still sorted
    depth = 0
    while len(place):
        own = order[place]
        at = suffixes[own] + depth
        valid = np.clip(ends[own] - at, 0, 8)
        word = eight[np.minimum(at, len(data) - 1)] & masks[valid]
        inner = np.lexsort((valid, word, group[place]))
        own, word, valid, groups = own[inner], word[inner], valid[inner], group[place]
        order[place] = own
        same = groups[1:] == groups[:-1]
        apart = same & ((word[1:] != word[:-1]) | (valid[1:] != valid[:-1]))
        differ = word[1:] ^ word[:-1]
        equal = np.zeros(len(differ), np.int64)
        for k in range(1, 9):
            equal += (differ >> np.uint64(64 - 8 * k)) == 0
        equal = np.minimum(equal, np.minimum(valid[1:], valid[:-1]))
        prefix[place[1:][apart]] = depth + equal[apart]
        done = same & ~apart & (valid[1:] < 8)  # both end here
        prefix[place[1:][done]] = depth + valid[1:][done]
        cut = ~same | apart
        numbers = np.r_[0, np.cumsum(cut)]
        group[place] = numbers
        open_ = (np.bincount(numbers)[numbers] > 1) & (valid == 8)
        place, depth = place[open_], depth + 8
    prefix[prefix < least] = 0
    kept = (prefix > 0) | np.r_[prefix[1:] > 0, False]
    return order[kept], prefix[kept]


def maximal_repeats(prefix: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Length and bounds in the suffix array of each interval whose occurrences follow different bytes.

    ``before`` has the byte before each suffix, -1 where it is unknown. An open
    interval on the stack has its common prefix, where it begins, and the byte that
    all of its occurrences follow, or -1.
    """
    stack: list[list[int]] = []
    previous = -1
    for at, (common, byte) in enumerate(zip([*prefix.tolist(), 0], [*before.tolist(), -1], strict=True)):
        begin, inner = at - 1, previous
        while stack and stack[-1][0] > common:
            length, begin, follows = stack.pop()
            follows = follows if follows == inner else -1
            if follows < 0:
                yield length, begin, at
            inner = follows
        if common:
            if stack and stack[-1][0] == common:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == inner else -1
            else:
                stack.append([common, begin, inner])
        previous = byte


def _by_suffixes(table: pa.Table, length: int, parts: int) -> pa.Table:
    doc, start, size = (table.column(c).to_numpy().astype(np.int64) for c in ("doc", "start", "size"))
    texts = table.column("bytes").to_pylist()
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    begins = ends - size - length + 1
    suffixes, run = ranges(begins, size), np.repeat(np.arange(len(size)), size)
    order, prefix = suffix_array(data, suffixes, ends[run], length)
    own, at = run[order], suffixes[order]
    before = np.where(at > begins[own], data[np.maximum(at - 1, 0)].astype(np.int64), -1)  # a run's first window may go on in another bucket
    doc, place = doc[own], start[own] + at - begins[own]
    rank = np.empty(len(doc), np.int64)
    rank[np.lexsort((place, doc))] = np.arange(len(doc))
    reach = np.zeros(len(doc), np.int64)
    for common, first, last in maximal_repeats(prefix, before):
        earliest = first + int(rank[first:last].argmin())
        kept = reach[earliest]
        np.maximum(reach[first:last], common, out=reach[first:last])
        reach[earliest] = kept
    gone = np.flatnonzero(reach)
    return _dealt(doc[gone], place[gone], place[gone] + reach[gone], parts)


def common_minimisers(documents: DataFrame, length: int, share: float = 0.002, sample: int = 4000) -> np.ndarray:
    """Minimisers in at least ``share`` of the documents, judged on about ``sample`` of them."""
    total = documents.count()

    def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch, "text"):
                least, text, *_ = _runs(data, offsets, length)
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.stack([least.view(np.int64), text]), axis=1)[0])], names=["minimiser"])

    part = documents.select("text").sample(min(1.0, sample / max(total, 1)), seed=7)
    counted = part.mapInArrow(minimisers, "minimiser bigint").groupBy("minimiser").count()
    return np.array([r[0] for r in counted.where(F.col("count") >= max(8, int(share * min(total, sample)))).collect()], np.int64).view(np.uint64)


def repeated_strings(documents: DataFrame, length: int = 100) -> DataFrame:
    """Bytes covered by a string of ``length`` that also starts earlier: ``doc_id`` and the spans ``starts``, ``ends``.

    Earlier means in a document with a smaller id, or before in the same one.
    Documents without repeats have no row, and spans can overlap.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets, common = 4 * parts, common_minimisers(documents, length)
    texts = documents.select("doc_id", "text").where(F.octet_length("text") >= length)
    packed = texts.mapInArrow(lambda batches: _packed(batches, length, buckets, common), "bucket int, minimiser array<bigint>, content array<bigint>, doc array<bigint>, start array<int>, size array<smallint>")
    spans = "doc_id bigint, starts array<int>, ends array<int>"
    hashed = packed.groupBy("bucket").applyInArrow(lambda table: _by_hash(table, length, parts), SPANS).checkpoint()
    asked = hashed.groupBy("part").applyInArrow(lambda table: _by_document(_asked(table)), spans)
    # A left join, so that the texts are shuffled just as they are once more to cut them, and Spark does it only once.
    sent = documents.select("doc_id", "text").join(asked.hint("shuffle_hash"), "doc_id", "left").mapInArrow(lambda batches: _texts(batches, length, buckets), "bucket int, doc bigint, start int, size int, bytes binary")
    scanned = sent.groupBy("bucket").applyInArrow(lambda table: _by_suffixes(table, length, parts), SPANS)
    return hashed.union(scanned).groupBy("part").applyInArrow(_by_document, spans)


def _asked(table: pa.Table) -> pa.Table:
    """The runs that have to send their text."""
    doc, start, end = (table.column(c).combine_chunks().flatten() for c in ("doc", "start", "end"))
    chosen = pc.equal(end, 0)
    columns = [x.filter(chosen) for x in (doc, start, end)]
    return pa.table({name: lists(x.to_numpy(), np.array([0, len(x)])) for name, x in zip(("doc", "start", "end"), columns, strict=True)})


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, spans, texts = [], [], []
        for text, starts, ends in zip(*(batch.column(c) for c in ("text", "starts", "ends")), strict=True):
            text = (text.as_py() or "").encode()
            sizes.append(len(text))
            starts, ends = (x.values.to_numpy().astype(np.int64) if x.is_valid else np.zeros(0, np.int64) for x in (starts, ends))
            starts, ends = merged(starts[ends > 0], ends[ends > 0])
            spans.append(len(starts))
            texts.append(b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)], strict=True)))
        removed = [n - len(t) for n, t in zip(sizes, texts, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(texts, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(documents: DataFrame, length: int = 100) -> DataFrame:
    """Each document's UTF-8 bytes without those that a repeated string covers.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, binary because a cut can fall inside a character. A null text is
    empty. ``doc_id`` has to be unique and not null; other columns are ignored.
    """
    spans = repeated_strings(documents, length)
    joined = documents.select("doc_id", "text").join(spans.hint("shuffle_hash"), "doc_id", "left")
    return joined.mapInArrow(_kept, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without strings of 100 bytes that occur earlier; the rest as a digest."""
    documents = prepare(spark).read.parquet(f"{source_dir}/documents.parquet")
    return remove_repeated_strings(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
