"""Text as NumPy arrays: document slices, words, rolling hashes and sliding minima.

Everything here works on the bytes of an Arrow string column, without a Python
object per word. Functions that take ``offsets`` expect the usual layout: text
``i`` is ``data[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)  # A to Z in lower case
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of BASE and of its inverse, modulo 2**64."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        both.append(np.multiply.accumulate(row))
    return both[0], both[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers, computed once for each power of two."""
    return _powers(1 << max(16, int(size).bit_length()))


class Hashes:
    """Hashes of any stretch of a sequence, from running sums of its codes."""

    def __init__(self, codes: np.ndarray):
        up, self.down = powers(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each stretch ``[start, end)``; equal stretches hash alike wherever they lie."""
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """Hash of the stretch of ``length`` items that starts at each place."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each stretch of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        if len(values) <= step:
            return values[:0]
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def text_slices(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows of a batch in slices of about ``most`` bytes of text, or one row if it is longer.

    Yields the slice, the text bytes and the offsets in them. Null texts are empty.
    """
    texts = pc.fill_null(batch.column(column), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        own = offsets[first : last + 1]
        yield slice(first, last), data[own[0] : own[-1]], own - own[0]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the number of words before each text.

    A word is a longest run of bytes outside ``space``; it never crosses texts.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(space[data], out=inside[1:-1])
    edge = inside[1:] != inside[:-1]  # edge[i]: a word starts or ends before byte i
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    cut = inner[inside[inner] & inside[inner + 1]]  # a word runs up to the end of a text and the next one starts with a word
    starts_at, ends_at = edge & inside[1:], edge & inside[:-1]
    starts_at[cut] = ends_at[cut] = True
    starts, ends = np.flatnonzero(starts_at), np.flatnonzero(ends_at)
    return starts, ends, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    return Hashes(BYTE_CODES[data]).between(starts, ends)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, ``count`` numbers each, in one array."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - counts), counts)


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans joined where they overlap or touch; the result is in order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.r_[True, starts[1:] > reach[:-1]]
    return starts[new], reach[np.r_[new[1:], True]]


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list column whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold all neighbouring rows with one ``key``, from rows sorted by it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.argmax(keys == keys[-1]))  # where the last group begins
        if last or (waiting and waiting[-1].column(key)[-1].as_py() != keys[0]):
            if waiting and waiting[-1].column(key)[-1].as_py() != keys[0]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            if last:
                yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
                waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)
