"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders
and the other words are lower-cased. Documents and benchmark items are joined on
windows of five template words. An item counts as leaked when one place of a
document holds most of its windows and fills the item's placeholders consistently,
so that one name or number of the question is always replaced by the same one.
Places are told apart by how far the document's words are shifted against the
item's, so a page can hold many variants of one question.

A capitalised word that begins a sentence may be a name or not. Windows with such
a word are made for both readings, and either may match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import LOWER, Hashes, lists, mix, ranges, text_slices, word_codes, words
from tidemark.session import prepare

WINDOW = 5  # template words in a window
LITERALS = 3  # of them that are no placeholders, at least
SHIFTS = (0, 10, 200)  # words by which the parts of a copy may be shifted against each other; each is tried
SENT = 1 << 22  # window hashes of the benchmark that are sent to every task, at most
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons "
    "ml l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hr hrs hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros usd eur gbp percent degree degrees kmh mph"
).split()

BETWEEN = np.array([not (chr(b).isalnum() or b >= 0x80) if b < 0x80 else False for b in range(256)])


def _one_by_one(texts: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    return word_codes(data, ends - [len(t) for t in texts], ends)


UNIT_CODES = np.sort(_one_by_one(UNITS))


def _joined_numbers(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``data`` with points and commas between two digits made part of the number."""
    digit = (data >= 48) & (data <= 57)
    inner = np.zeros(len(data), bool)
    inner[1:-1] = digit[:-2] & digit[2:] & np.isin(data[1:-1], list(b".,"))
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    inner[edges] = inner[edges - 1] = False
    return np.where(inner, np.uint8(0xFF), data)


def _templates(data: np.ndarray, offsets: np.ndarray):
    """Hash, text, place in it, placeholder values and reading of each window.

    Values are filled up with zeros. The reading is true where all capitalised
    words are names, and false where those that begin a sentence are not.
    """
    data = _joined_numbers(data, offsets)
    starts, ends, before = words(data, offsets, BETWEEN)
    if len(starts) < WINDOW:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none, np.zeros((0, WINDOW - LITERALS), np.uint64), none.astype(bool)
    value = word_codes(LOWER[data], starts, ends)
    first = data[starts]
    number = (first >= 48) & (first <= 57)
    gap = data[np.maximum(starts - 1, 0)]
    mark = data[np.maximum(starts - 2, 0)]
    opens = np.isin(gap, list(b'.!?:\n"')) | np.isin(mark, list(b".!?:\n")) | np.isin(np.arange(len(starts)), before)
    capital = (first >= 65) & (first <= 90)
    unit = np.r_[False, number[:-1]] & np.isin(value, UNIT_CODES)
    counts = np.maximum(np.diff(before) - WINDOW + 1, 0)
    places, texts = ranges(before[:-1], counts), np.repeat(np.arange(len(counts)), counts)
    unsure = np.r_[0, np.cumsum(capital & opens)]
    readings = []
    for name, chosen in ((capital, slice(None)), (capital & ~opens, unsure[places + WINDOW] > unsure[places])):
        kind = np.select([number, name, unit], [1, 2, 3], 0)
        windows = Hashes(np.where(kind > 0, mix(kind.astype(np.uint64)), value)).every(WINDOW)
        filled = np.r_[0, np.cumsum(kind > 0)]
        at, text = places[chosen], texts[chosen]
        usable = filled[at + WINDOW] - filled[at] <= WINDOW - LITERALS
        at, text = at[usable], text[usable]
        own = np.r_[value[kind > 0] | np.uint64(1), np.zeros(WINDOW, np.uint64)]
        slot = filled[at][:, None] + np.arange(WINDOW - LITERALS)
        slots = np.where(slot < filled[at + WINDOW][:, None], own[slot], np.uint64(0))
        readings.append((windows[at], text, at - before[text], slots, np.full(len(at), not readings)))
    return tuple(np.concatenate(both) for both in zip(*readings, strict=True))


def _windows(texts: DataFrame, keys: list[str], known: np.ndarray | None = None) -> DataFrame:
    """Template windows of column ``text``: the keys, ``window``, its place ``at`` in words, what fills the placeholders, and the reading.

    With ``known`` hashes, other windows are left out at once.
    """
    sieve = None
    if known is not None:
        sieve = np.zeros(1 << 24, bool)
        sieve[known >> np.uint64(40)] = True
        sieve = texts.sparkSession.sparkContext.broadcast((np.packbits(sieve), np.sort(known)))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, sent = (np.unpackbits(sieve.value[0]).view(bool), sieve.value[1]) if sieve else (None, None)
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                window, text, at, slots, names = _templates(data, offsets)
                if bits is not None:
                    near = np.flatnonzero(bits[window >> np.uint64(40)])
                    near = near[np.isin(window[near], sent)]
                    window, text, at, slots, names = window[near], text[near], at[near], slots[near], names[near]
                ids = [batch.column(key).slice(part.start, part.stop - part.start).take(pa.array(text)) for key in keys]
                values = lists(slots.ravel().view(np.int64), np.arange(len(at) + 1) * (WINDOW - LITERALS))
                yield pa.RecordBatch.from_arrays([*ids, pa.array(window.view(np.int64)), pa.array(at), values, pa.array(names)], names=[*keys, "window", "at", "slots", "names"])

    rows = texts.select(*keys, "text").where(f"text is not null and {keys[0]} is not null")
    return rows.mapInArrow(found, ", ".join([*(f"{key} bigint" for key in keys), "window bigint, at bigint, slots array<bigint>, names boolean"]))


def _best_place(item: dict[str, np.ndarray], document: dict[str, np.ndarray], least: float) -> tuple[float, float] | None:
    """Coverage and consistency at the place that fits the item best, if both reach ``least`` there."""
    order = np.lexsort((item["at"], item["part"]))
    item = {name: column[order] for name, column in item.items()}
    new = item["part"][1:] != item["part"][:-1]
    at = item["at"] + np.r_[0, np.cumsum(np.where(new, item["at"][:-1] + WINDOW, 0))]  # texts of one item follow each other
    every, sure = np.unique(at), np.unique(at[item["names"]])

    def coverage(entries: np.ndarray) -> float:
        # windows that hold little else if their first words are names count only where they are found
        return max(np.isin(windows, at[entries]).mean() if len(windows) else 0.0 for windows in (every, sure))

    order = np.argsort(document["window"], kind="stable")
    low, high = (np.searchsorted(document["window"][order], item["window"], side) for side in ("left", "right"))
    if coverage(high > low) < least:
        return None
    entry, hit = np.repeat(np.arange(len(at)), high - low), order[ranges(low, high - low)]
    shift = document["at"][hit] - at[entry]
    order = np.argsort(shift, kind="stable")
    entry, hit, shift = entry[order], hit[order], shift[order]
    shifts, counts = np.unique(shift, return_counts=True)
    best = None
    for own in shifts[np.argsort(-counts, kind="stable")]:
        for most in (*SHIFTS, np.inf) if new.any() else SHIFTS:
            near = np.arange(np.searchsorted(shift, own - most), np.searchsorted(shift, own + most, "right"))
            covered = coverage(entry[near])
            if covered < least:
                continue
            near = near[np.lexsort((np.abs(shift[near] - own), entry[near]))]
            near = near[np.r_[True, entry[near][1:] != entry[near][:-1]]]  # of each window the closest
            pairs = np.stack([item["slots"][entry[near]].ravel(), document["slots"][hit[near]].ravel()], axis=1)
            pairs = np.unique(pairs[pairs[:, 0] != 0], axis=0)
            values = len(np.unique(pairs[:, 0]))
            consistent = max(0.0, 1 - (len(pairs) - values) / values) if values else 1.0
            if consistent >= least:
                best = max(best or (0.0, 0.0), (consistent, covered))
            if best == (1.0, 1.0):
                return 1.0, 1.0
    return best and best[::-1]


def _rows(column: pa.ListArray) -> Iterator[dict[str, np.ndarray]]:
    """Each row's list of structs as one array for each field."""
    flat, bounds = column.flatten(), np.r_[0, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]
    fields = {field.name: values for field, values in zip(flat.type, flat.flatten(), strict=True)}
    arrays = {name: values.to_numpy(zero_copy_only=False) for name, values in fields.items() if name != "slots"}
    arrays["slots"] = fields["slots"].flatten().to_numpy().reshape(-1, WINDOW - LITERALS)
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        yield {name: values[first:last] for name, values in arrays.items()}


def find_leaks(documents: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document holds the benchmark item.

    Both figures are those of the place in the document that fits best.
    ``coverage`` is the share of the item's windows that are there, at least
    ``least``; ``consistency`` the share of its placeholder values that are always
    replaced by one value there, at least ``least`` too.
    Null texts and items without a window of five words, three of them literal,
    are in no pair. Rows with one ``item_id`` count as one item, and other columns
    are ignored.
    """
    items = _windows(benchmark.select("item_id", "text", F.xxhash64("text").alias("part")).distinct(), ["item_id", "part"])
    keys = items.select("item_id", "window").distinct()
    hashes = items.select("window").distinct().limit(SENT + 1).toPandas()["window"].to_numpy(np.int64)
    known = hashes.view(np.uint64) if len(hashes) <= SENT else None  # a larger benchmark is found by the join alone
    shared = _windows(documents, ["doc_id"], known).join(keys, "window")
    found = shared.groupBy("doc_id", "item_id").agg(F.collect_list(F.struct("window", "at", "slots")).alias("document"))
    whole = items.groupBy("item_id").agg(F.collect_list(F.struct("part", "window", "at", "slots", "names")).alias("item"))
    # by another key than the groups', both sides are shuffled for the join, and Spark can split an item that very many documents hold
    both = found.withColumn("key", F.bitwise_not("item_id")).join(whole.select(F.bitwise_not("item_id").alias("key"), "item"), "key")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = [_best_place(item, document, least) for item, document in zip(_rows(batch.column("item")), _rows(batch.column("document")), strict=True)]
            kept = pa.array([k for k, fit in enumerate(fits) if fit], pa.int64())
            figures = np.array([fit for fit in fits if fit], float).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(kept), batch.column("item_id").take(kept), pa.array(figures[:, 0]), pa.array(figures[:, 1])], names=["doc_id", "item_id", "coverage", "consistency"])

    return both.select("doc_id", "item_id", "item", "document").mapInArrow(compared, "doc_id bigint, item_id bigint, coverage double, consistency double")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    read = prepare(spark).read.parquet
    return find_leaks(read(f"{source_dir}/documents.parquet"), read(f"{source_dir}/benchmark.parquet"))
