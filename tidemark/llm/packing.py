"""Packing of tokenised documents into sequences of one length, by minimum bin slack.

A sequence takes the longest piece left and then the set of other pieces that
fills it best; a subset-sum over the lengths, held as bits of one integer, finds
that set. Only the number of pieces of each length matters for this, a table as
long as a sequence whatever the size of the corpus. The plan says how often each
combination of lengths is used, and every piece finds its own place in it from
its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.byte_bpe import ByteBpe
from tidemark.session import prepare, shared_dir

CAPACITY = 2048
PARTS = 1024  # pieces of one length are ranked in so many parts


def fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, of ``counts[length]`` there are."""
    reachable, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        left, take = min(int(counts[length]), room // length), 1
        while left:  # any number up to the count is a sum of these
            take = min(take, left)
            steps.append((length, take, reachable))
            reachable |= (reachable << (length * take)) & mask
            left, take = left - take, take * 2
        if reachable >> room & 1:
            break
    total, chosen = reachable.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


@dataclass(frozen=True)
class PackingPlan:
    """Slots for the pieces of each length, in order of rank; ``first`` has where each length's slots begin."""

    first: np.ndarray
    rank: np.ndarray  # of the first piece that a row of the plan takes
    each: np.ndarray  # pieces of this length in one sequence
    sequence: np.ndarray  # number of the first sequence of this combination
    offset: np.ndarray  # of the first of these pieces in a sequence

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset of pieces, from their length and rank."""
        base = np.int64(1) << np.int64(44)
        keys = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first)) * base + self.rank
        row = np.searchsorted(keys, length * base + rank, "right") - 1
        inner = rank - self.rank[row]
        return self.sequence[row] + inner // self.each[row], self.offset[row] + inner % self.each[row] * length


def plan_packing(counts: np.ndarray) -> PackingPlan:
    """Combinations for ``counts[length]`` pieces of every length up to the capacity."""
    capacity, left = len(counts) - 1, counts.astype(np.int64).copy()
    used, rows, sequence = np.zeros_like(left), [], 0
    while (there := np.flatnonzero(left)).size:
        longest = int(there[-1])
        left[longest] -= 1
        chosen = fullest(left, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(int(left[length]) // n for length, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], n, sequence, offset))
            offset += length * n
            used[length] += n * times
            left[length] -= n * times
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return PackingPlan(np.searchsorted(table[:, 0], np.arange(capacity + 2)), *table.T[1:])


def pack(pieces: DataFrame, key: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as the method finds.

    ``length`` is from 1 to ``capacity``, and ``key`` names columns that tell
    pieces apart. The rows are read twice, so pass a stored table. Sequences have
    no gaps before their end; an empty input gives an empty result.
    """
    part = F.pmod(F.xxhash64(*key), F.lit(PARTS)).cast("int")
    sized = pieces.drop("sequence_id", "offset").withColumn("_part", part)
    found = sized.groupBy("length", "_part").count().toPandas()  # at most capacity * PARTS rows
    counts = np.zeros((capacity + 1, PARTS), np.int64)
    counts[found["length"].astype(int), found["_part"].astype(int)] = found["count"]
    before = counts.cumsum(axis=1) - counts
    plan = pieces.sparkSession.sparkContext.broadcast((before, plan_packing(counts.sum(axis=1))))
    ranked = sized.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_part").orderBy(*key)))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ahead, plan_ = plan.value
        for batch in batches:
            length, own, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_part", "_rank"))
            sequence, offset = plan_.place(length, ahead[length, own] + rank - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(sequence), pa.array(offset)], names=[*batch.schema.names[:-2], "sequence_id", "offset"])

    schema = T.StructType([*sized.schema.fields[:-1], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(placed, schema)


def tokenize(documents: DataFrame, bpe: ByteBpe, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most ``capacity`` token ids.

    A document is its ids and then id 0, which ends it; a null text is empty. Only
    longer ones are cut: the first piece takes what full pieces leave over. Returns
    ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and
    ``ids_crc32`` (checksum of the ids as unsigned little-endian 32-bit numbers),
    and the ``ids`` themselves if asked for.
    """
    shared = documents.sparkSession.sparkContext.broadcast(bpe)
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encode(text.as_py() or "").astype("<u4"), np.uint32(0))
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
                    own = ids[start:end].astype("<u4")
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(own.tobytes()), own.astype(np.int32))[: len(fields)])
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)] if rows else [pa.array([], kind) for _, kind in fields], names=[name for name, _ in fields])

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def packed_pieces(documents: DataFrame, bpe: ByteBpe | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenise ``documents`` (unique ``doc_id``, ``text``) and pack the pieces into sequences."""
    shared_dir(documents.sparkSession)
    pieces = tokenize(documents, bpe or ByteBpe.load(), capacity, with_ids).checkpoint()
    return pack(pieces, ["doc_id", "piece"], capacity)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as pieces of packed sequences of 2048 tokens."""
    return packed_pieces(prepare(spark).read.parquet(f"{source_dir}/documents.parquet"))
