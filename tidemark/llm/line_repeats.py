"""Removal of runs of lines that an earlier place of the corpus already has.

A repeated run is deleted if it has at least 50 words or three lines, so that
neither long paragraphs nor blocks of short lines are kept twice, while a short
line that many texts share stays.

Each text gives the shortest stretches of that size that begin or end at each of
its lines. Any longer run is made up of such stretches, so a run is found wherever
it begins, however many lines it has, and wherever its single lines stand first.
The first place of a stretch is in the smallest document, and there the one
nearest to the beginning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.arrays import Hashes, merged, text_slices, word_codes, words
from tidemark.session import prepare

WORDS = 50  # words in a run that is deleted, at least,
LINES = 3  # or lines, if they are short
BREAKS = np.arange(256) == 0x0A


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shortest stretches of enough words or lines, and whether the same text has each one before."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for part, data, offsets in text_slices(batch, "text"):
            starts, ends, before = words(data, offsets, BREAKS)
            hashes = Hashes(word_codes(data, starts, ends))
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
            line = np.arange(len(starts))
            so_far = np.searchsorted(words(data, offsets)[0], np.r_[starts, len(data)])  # words before each line
            start = np.r_[line, np.maximum(np.searchsorted(so_far, so_far[1:] - WORDS, "right") - 1, line + 1 - LINES)]
            end = np.r_[np.minimum(np.searchsorted(so_far, so_far[:-1] + WORDS), line + LINES), line + 1]
            text = np.r_[text, text]
            inside = (start >= before[text]) & (end <= before[text + 1])
            start, end = np.divmod(np.unique(start[inside] * (LINES + 1) + (end - start)[inside]), LINES + 1)
            end += start
            text = np.searchsorted(before, start, "right") - 1
            stretch = hashes.between(start, end)
            order = np.lexsort((start, stretch, text))
            again = np.zeros(len(order), bool)
            again[order[1:]] = (stretch[order[1:]] == stretch[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(stretch.view(np.int64)), pa.array(ids[part][text]), pa.array((start - before[text]).astype(np.int32)), pa.array((end - before[text]).astype(np.int32)), pa.array(again)],
                names=["stretch", "doc_id", "start", "end", "again"],
            )


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Runs of lines that repeat earlier ones: ``doc_id`` and the half-open spans ``starts`` and ``ends``.

    Lines count from 0, without empty ones. Documents without repeats have no row.
    """
    found = documents.select("doc_id", "text").where("text is not null").mapInArrow(_stretches, "stretch bigint, doc_id bigint, start int, end int, again boolean")
    first = found.groupBy("stretch").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # by another key than the groups', both sides are shuffled for the join, and Spark can split a stretch that very many texts have
    later = found.withColumn("key", F.bitwise_not("stretch")).join(first.select(F.bitwise_not("stretch").alias("key"), "first"), "key").where("again or doc_id != first")
    return later.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))


def _without(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[str, int]:
    gone = np.zeros(int(ends.max(initial=0)) + 1, bool)
    for start, end in zip(*merged(starts, ends), strict=True):
        gone[start:end] = True
    kept, number = [], 0
    for line in text.split("\n"):
        if not line or number >= len(gone) or not gone[number]:
            kept.append(line)
        number += bool(line)
    return "\n".join(kept), int(gone.sum())


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated runs of lines taken out of ``text``, and ``lines_removed``.

    ``doc_id`` has to be unique and not null. Null texts stay null, and empty lines
    stay. A column named ``lines_removed`` is replaced; all others pass through.
    """
    kept = documents.drop("lines_removed")
    joined = kept.join(repeated_runs(kept).select("doc_id", F.struct("starts", "ends").alias("_runs")).hint("shuffle_hash"), "doc_id", "left").select(*kept.columns, "_runs")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("_runs").to_pylist(), strict=True):
                text, removed = (text, 0) if runs is None else _without(text, np.array(runs["starts"]), np.array(runs["ends"]))
                texts.append(text)
                counts.append(removed)
            columns = [pa.array(texts, pa.string()) if name == "text" else column for name, column in zip(batch.schema.names, batch.columns, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns[:-1], pa.array(counts, pa.int32())], names=[*batch.schema.names[:-1], "lines_removed"])

    return joined.mapInArrow(cleaned, T.StructType([*kept.schema, T.StructField("lines_removed", T.IntegerType())]))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the runs of lines removed that earlier ones have."""
    return remove_repeated_lines(prepare(spark).read.parquet(f"{source_dir}/documents.parquet"))
