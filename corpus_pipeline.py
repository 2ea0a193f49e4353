"""Preparation of a document corpus for training, from raw documents to packed sequences.

Each stage is a function of the session, the documents that its predecessor kept,
and the folder with the other tables. ``run`` stores every stage's result in the
shared folder and reads it again, so that a lost executor never repeats more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, language, line_repeats, near_duplicates, packing
from tidemark.session import prepare, run_dir


def _packed(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, so that no name clashes with what a stage adds."""
    others = [F.col(c) for c in documents.columns if c not in ("doc_id", "text")]
    return documents.select("doc_id", "text", F.struct(F.lit(0).alias("_packed"), *others).alias("others"))


def _unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*(F.col(c) if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in columns))


def keep_known_languages(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language the model, learned from their labels, can tell; texts without letters go.

    If no document has a label, there is nothing to tell apart, and all with a letter stay.
    """
    model = language.train(documents)
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_packed(documents), model)
    return _unpacked(found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5)), documents.columns)


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents without runs of lines that earlier ones have; those left without any text go."""
    cleaned = _unpacked(line_repeats.remove_repeated_lines(_packed(documents)).where(F.col("text").rlike(r"\S")), documents.columns)
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return cleaned


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates."""
    groups = near_duplicates.near_duplicates(documents)
    return documents.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = decontamination.find_leaks(documents, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return documents.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of the documents and their places in sequences of 2048 tokens."""
    return packing.packed_pieces(documents)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages, applied to the documents in ``source_dir``."""
    documents = prepare(spark).read.parquet(f"{source_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, documents, source_dir).write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
    return documents
