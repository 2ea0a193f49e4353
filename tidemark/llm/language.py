"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled documents in Spark and brings only the
table of log probabilities (languages x buckets) to the driver. Scoring sends
that table to every task and adds up the rows of each text's n-grams in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import prepare

BUCKETS = 1 << 15
SIZES = (1, 2, 3)  # characters in an n-gram
TRAINING_DOCUMENTS = 5_000  # of each language
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, its lower-case form if it is a letter, else 0."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of letters and word edges, one row for each size, and the text each place is in."""
    codes = _letters()[np.frombuffer("".join(f" {t or ''} " for t in texts).encode("utf-32-le", "replace"), np.uint32)]
    text = np.repeat(np.arange(len(texts)), [len(t or "") + 2 for t in texts])
    keep = np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0) | (text[1:] != text[:-1])]  # one edge between words
    codes, text = codes[keep], text[keep]
    rows, gram = [], np.zeros(len(codes), np.uint32)
    for size in range(1, max(SIZES) + 1):
        gram = (gram + np.uint32(size)) * np.uint32(0x9E3779B1) ^ np.roll(codes, 1 - size)
        if size in SIZES:
            mixed = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA77)
            rows.append(np.where(codes != 0, mixed >> np.uint32(32 - 15), BUCKETS))
    return np.stack(rows), text


def _slices(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Batches cut into pieces of about ``most`` characters, or one row if its text is longer."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + most, "right")))
            part = batch.slice(first, last - first)
            yield part, part.column("text").to_pylist()
            first = last


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch, texts in _slices(batches):
        grams, text = _grams(texts)
        langs = np.array(batch.column("lang").to_pylist())
        for lang in np.unique(langs):
            own = grams[:, (langs == lang)[text]].ravel()
            totals[str(lang)] = totals.get(str(lang), 0) + np.bincount(own, minlength=BUCKETS + 1)[:BUCKETS]
    for lang, row in totals.items():
        used = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(row[used])], names=["lang", "bucket", "n"])


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log probability of a bucket in a language; the last bucket holds zeros

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 without letters."""
        grams, text = _grams(texts)
        found = np.bincount(text[grams[0] != BUCKETS], minlength=len(texts))
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        sums = np.stack([np.bincount(text, weights=sum(row[g] for g in grams), minlength=len(texts)) for row in self.weights], axis=1)
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        best = sums.argmax(axis=1)
        score = np.where(found > 0, 1 / odds.sum(axis=1), 0.0)
        return [self.languages[k] if n else UNKNOWN for k, n in zip(best, found, strict=True)], score


def train(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from columns ``text`` and ``lang``; rows with a null in either are left out.

    Of each language about ``most`` rows are drawn at random, or all if it has fewer,
    so that training costs the same at any size of corpus and rare languages stay.
    Languages count as equally likely beforehand. Without rows to learn from, the
    model answers ``und`` for every text.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    totals = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if max(totals.values(), default=0) > most:
        rows = rows.sampleBy("lang", {lang: min(1.0, most / n) for lang, n in totals.items()}, seed=11)
    counted = rows.mapInArrow(_counts, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    table = np.zeros((len(languages), BUCKETS + 1))
    table[np.searchsorted(languages, counted["lang"]) if languages else [], counted["bucket"].astype(int)] = counted["n"]
    table[:, :BUCKETS] = np.log((table[:, :BUCKETS] + 0.5) / (table[:, :BUCKETS].sum(axis=1, keepdims=True) + 0.5 * BUCKETS))
    return LanguageModel(languages, table)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the model's probability from 0 to 1.

    Texts that are null or have no letter get ``und`` and 0. Columns of these two
    names are replaced; all other columns pass through.
    """
    kept = documents.drop("lang_pred", "score")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _slices(batches):
            lang, score = shared.value.predict(texts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64())], names=[*batch.schema.names, "lang_pred", "score"])

    schema = T.StructType([*kept.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return kept.mapInArrow(scored, schema)


def held_out(share: int, remainder: int):
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % share == remainder


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    documents = prepare(spark).read.parquet(f"{source_dir}/documents.parquet")
    model = train(documents.where(~held_out(4, 2)))
    return identify(documents.select("doc_id", held_out(4, 2).alias("held_out"), "text"), model).drop("text")
