"""Toxicity scores from a weighted lexicon that is matched through disguises.

Texts are folded first: look-alike letters, digits and symbols that stand for
letters, accents and case all map to one plain letter. The lexicon holds word
beginnings that are far more common in documents labelled toxic; an Aho-Corasick
automaton finds all of them in one pass. Hits inside exception phrases do not
count. The weighted sum is divided by the logarithm of the text's length and
turned into a probability by a logistic curve.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.arrays import LOWER, Hashes, mix, ranges, text_slices, word_codes, words
from tidemark.llm.language import held_out
from tidemark.session import prepare

TRAINING_DOCUMENTS = 20_000  # about as many labelled documents are learned from
SHORTEST = 4  # letters in the shortest lexicon entry
BANDS, ROWS = 8, 3  # texts that agree in all rows of a band of minimum hashes are near-copies

# Characters that stand in for letters. The letters i and l share one form, as 1 and | can mean either.
LOOKALIKES = {
    "a": "4@αа", "b": "8вβ", "c": "сϲ¢", "e": "3€еεё", "h": "һн", "i": "1!|lіιı", "j": "ј", "k": "кκ", "m": "м", "n": "ηп",
    "o": "0оοσ", "p": "рρ", "s": "5$ѕ", "t": "7+тτ", "u": "υμ", "v": "ν", "x": "хχ", "y": "уγ",
}

# Ordinary phrases that hold an insulting word; a hit inside one does not count.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clown car", "idiot proof", "scum line", "pond scum", "sore loser")


@lru_cache(maxsize=1)
def _plain() -> np.ndarray:
    """For each code point its folded letter, or a space."""
    table = np.full(0x110000, ord(" "), np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(unicodedata.normalize("NFKD", letter)[0].lower()[0])
    for letter, others in LOOKALIKES.items():
        for other in others:
            table[[ord(other), ord(other.upper()[0])]] = ord(letter)
    return table


def fold(text: str) -> str:
    """Plain letters and spaces, one for each character of ``text``."""
    return _plain()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)].tobytes().decode("utf-32-le")


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]  # word beginnings, folded
    exceptions: tuple[str, ...]
    intercept: float
    slope: float

    def matcher(self) -> ahocorasick.Automaton:
        """Finds entries at word beginnings, and exception phrases with what they cancel."""
        found = ahocorasick.Automaton()
        for term, weight in self.lexicon.items():
            found.add_word(f" {term}", weight)
        for phrase in map(fold, self.exceptions):
            inner = sum(weight for term, weight in self.lexicon.items() if f" {term}" in f" {phrase}")
            if inner:
                found.add_word(f" {phrase} ", -inner)
        if len(found):
            found.make_automaton()
        return found


def density(text: str | None, matcher: ahocorasick.Automaton) -> float:
    """Weighted lexicon hits over the logarithm of the number of words."""
    if not text or not len(matcher):
        return 0.0
    total = sum(weight for _, weight in matcher.iter(" ".join(["", *fold(text).split(), ""])))
    return max(total, 0.0) / math.log2(2 + text.count(" ")) if total else 0.0


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each text that near-copies share, from its runs of three words; a shorter text has only its id."""
    for batch in batches:
        for part, data, offsets in text_slices(batch, "text"):
            rows = batch.slice(part.start, part.stop - part.start)
            starts, ends, before = words(data, offsets)
            counts = np.maximum(np.diff(before) - 2, 0)
            long = np.flatnonzero(counts)
            runs = Hashes(word_codes(LOWER[data], starts, ends)).every(3)[ranges(before[:-1], counts)]
            first = (np.cumsum(counts) - counts)[long]
            bands = np.repeat(rows.column("id").to_numpy()[:, None], BANDS, axis=1)
            for band in range(BANDS if len(long) else 0):
                least = [np.minimum.reduceat(mix(runs + np.uint64(band * ROWS + row)), first) for row in range(ROWS)]
                bands[long, band] = mix(least[0] + mix(least[1] + mix(least[2]))).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("toxic").cast(pa.int32()), *(pa.array(band) for band in bands.T.copy())], names=["id", "toxic", *(f"band{k}" for k in range(BANDS))])


def _groups(bands: np.ndarray) -> np.ndarray:
    """For each text the number of the first one that it is linked to by shared bands."""
    label = np.arange(len(bands))
    keys = [np.unique(band, return_inverse=True)[1] for band in bands.T]
    while True:
        before = label.copy()
        for key in keys:
            least = np.full(len(label), len(label))
            np.minimum.at(least, key, label)
            label = least[key]
        label = label[label]
        if (label == before).all():
            return label


def _term_counts(copies: dict[int, int]):
    """Counts the texts that hold each word beginning, for either label; those of one group of ``copies`` apart, to count once."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[int, int | None], Counter] = {}
        for batch in batches:
            for number, text, toxic in zip(*(batch.column(name).to_pylist() for name in ("id", "text", "toxic")), strict=True):
                terms = {word[:end] for word in set(fold(text).split()) for end in range(SHORTEST, min(len(word), 12) + 1)}
                counts.setdefault((int(toxic == 1), copies.get(number)), Counter()).update(terms)
        for (toxic, group), terms in counts.items():
            n = len(terms)
            yield pa.RecordBatch.from_arrays([pa.array(terms.keys(), pa.string()), pa.array([toxic] * n, pa.int32()), pa.array([group] * n, pa.int64()), pa.array(terms.values(), pa.int64())], names=["term", "toxic", "copies", "n"])

    return counted


def _lexicon(counted, toxic: int, clean: int) -> dict[str, float]:
    """Weights (log odds) of the entries kept from candidate beginnings with their document counts."""
    found = {}
    for term, bad, good in counted:
        weight = math.log((bad + 0.5) / (toxic + 1)) - math.log((good + 0.5) / (clean + 1))
        found[term] = (bad * weight, weight, bad)
    longer = Counter()
    for term, (_, _, bad) in found.items():
        longer[term[:-1]] = max(longer[term[:-1]], bad)
    kept: dict[str, float] = {}
    beginnings: set[str] = set()
    for term in sorted(found, key=lambda term: (-found[term][0], term)):
        own = {term[:end] for end in range(1, len(term) + 1)}
        # of beginnings of one word, the one that tells most stays; one that a letter more hardly narrows gives way
        if longer[term] < 0.95 * found[term][2] and term not in beginnings and not own & kept.keys():
            kept[term] = found[term][1]
            beginnings |= own
    return kept


def _curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton's method."""
    rows, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p) + 1e-9)[:, None]).T @ rows + ridge * np.eye(2), rows.T @ (y - p) - ridge * beta)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def drawn(rows: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """About ``most`` of the rows, at random, or all if there are fewer."""
    total = rows.count()
    return rows.sample(most / total, seed=5) if total > most else rows


def train(labelled: DataFrame, exceptions: Sequence[str] = EXCEPTIONS, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn lexicon and curve from columns ``text`` and ``toxic`` (0 or 1); other rows are left out.

    About ``most`` rows are drawn at random. An entry needs a likelihood ratio
    that chance gives less than once in a million, where near-copies of one text
    count once. Without toxic or clean rows
    the lexicon is empty and every score is the same.
    """
    rows = drawn(labelled.select("text", "toxic").where("text is not null and toxic in (0, 1)"), most)
    rows = rows.distinct().withColumn("id", F.xxhash64("text", "toxic")).checkpoint()  # copies would make their words look common
    texts = rows.mapInArrow(_bands, ", ".join(["id bigint, toxic int", *(f"band{k} bigint" for k in range(BANDS))])).toPandas()  # about ``most`` rows
    texts["group"] = _groups(texts.filter(like="band").to_numpy(np.int64))
    toxic, clean = (texts.loc[texts["toxic"] == label, "group"].nunique() for label in (1, 0))
    near = texts[texts["group"].duplicated(keep=False)]
    copies = dict(zip(near["id"].tolist(), near["group"].tolist(), strict=True))
    if not toxic or not clean:
        return ToxicityModel({}, tuple(exceptions), math.log((toxic + 0.5) / (clean + 0.5)), 0.0)
    bad, good = F.sum(F.expr("if(toxic = 1, n, 0)")), F.sum(F.expr("if(toxic = 0, n, 0)"))
    terms = rows.mapInArrow(_term_counts(copies), "term string, toxic int, copies bigint, n bigint")
    terms = terms.groupBy("term", "toxic", "copies").agg(F.expr("if(copies is null, sum(n), 1)").alias("n")).groupBy("term").agg(bad.alias("bad"), good.alias("good"))
    share = F.lit(toxic / (toxic + clean))
    surprise = 2 * (F.col("bad") * F.log(F.col("bad") / ((F.col("bad") + F.col("good")) * share)) + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / ((F.col("bad") + F.col("good")) * (1 - share)))).otherwise(0))
    strong = terms.where((F.col("bad") > 0) & (F.col("bad") * clean > 32 * F.col("good") * toxic) & (surprise > 28)).collect()
    model = ToxicityModel(_lexicon([tuple(r) for r in strong], toxic, clean), tuple(exceptions), 0.0, 0.0)

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = model.matcher()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([density(t, matcher) for t in batch.column("text").to_pylist()], pa.float64()), batch.column("toxic")], names=["x", "toxic"])

    measured = rows.select("text", "toxic").mapInArrow(densities, T.StructType([T.StructField("x", T.DoubleType()), rows.schema["toxic"]])).toPandas()
    intercept, slope = _curve(measured["x"].to_numpy(float), measured["toxic"].to_numpy(float))
    return ToxicityModel(model.lexicon, model.exceptions, intercept, max(slope, 0.0))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``score``, the model's probability from 0 to 1 that the text is toxic.

    Null and empty texts get the score of a text without hits. A column named
    ``score`` is replaced; all other columns pass through.
    """
    kept = documents.drop("score")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = model.matcher()
        for batch in batches:
            x = np.array([density(t.as_py(), matcher) for t in batch.column("text")], float)
            score = pc.divide(1.0, pa.array(1 + np.exp(-np.clip(model.intercept + model.slope * x, -30, 30)), pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, score], names=[*batch.schema.names, "score"])

    return kept.mapInArrow(scored, T.StructType([*kept.schema, T.StructField("score", T.DoubleType())]))


def document_toxicity(spark: SparkSession, source_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    documents = prepare(spark).read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic").where("toxic in (0, 1)")
    lessons = F.broadcast(drawn(labels.where(~held_out(3, 1))))  # at most about TRAINING_DOCUMENTS rows, so that texts stay where they are
    model = train(documents.select("doc_id", "text").join(lessons, "doc_id"))
    scored = score_toxicity(documents.select("doc_id", held_out(3, 1).alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
