"""Exact top-k search by inner product, with bounds from segment statistics.

Each vector is cut into segments, and of each segment the mean and the deviation
(the norm of what differs from the mean) are kept. They bound the inner product
of two vectors from above: the product of the means times the length, plus the
product of the deviations, summed over the segments. Starting from coarse
segments, candidates whose bound is below the scores already found drop out, and
the exact products are only taken for those that are left.

Queries and candidates are dealt into blocks, and every query block meets every
candidate block in a task of its own, so memory is bounded at any size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import prepare

QUERIES, CANDIDATES = 1024, 8192  # rows in a block
LEVELS = (4, 16)  # segments, coarse to fine


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations of each segment, so that the product of two rows bounds that of the vectors."""
    cuts = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    sizes = np.diff(cuts)
    means = np.add.reduceat(vectors, cuts[:-1], axis=1) / sizes
    rest = np.add.reduceat((vectors - np.repeat(means, sizes, axis=1)) ** 2, cuts[:-1], axis=1)
    return np.hstack([means * np.sqrt(sizes), np.sqrt(rest)])


def best_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, candidate number and score of each query's best ``k``, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    levels = [(statistics(queries.astype(float), n), statistics(vectors.astype(float), n)) for n in LEVELS]
    slack = 1e-9 * (1 + np.abs(vectors).max(initial=0).astype(float) * np.abs(queries).max(initial=0) * vectors.shape[1])
    coarse = levels[0][0] @ levels[0][1].T
    found = []
    for number, bounds in enumerate(coarse):
        bounds[ids == query_ids[number]] = -np.inf
        promising = np.argpartition(-bounds, min(4 * k, len(bounds) - 1))[: 4 * k]
        promising = promising[np.isfinite(bounds[promising])]
        scores = vectors[promising] @ queries[number]
        least = np.sort(scores)[-k] - slack if len(scores) >= k else -np.inf
        left = np.flatnonzero((bounds >= least) & np.isfinite(bounds))
        for own, others in levels[1:]:
            left = left[others[left] @ own[number] >= least]
        scores = vectors[left] @ queries[number]
        best = np.argsort(-scores, kind="stable")[:k]
        found.append((np.full(len(best), number), order[left[best]], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def top_matches(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id``, unique and not null, and ``vector``, an array of
    whole numbers whose products stay within 64 bits; ``is_query`` is a condition.
    Null vectors take no part, and only vectors of one length are compared. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; of equal scores the
    smaller id comes first, and a query has fewer rows if there are fewer vectors.
    """
    rows = vectors.where("vec_id is not null and size(vector) > 0").select("vec_id", "vector", F.expr(is_query).alias("asks"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    across, down = -(-total // CANDIDATES) or 1, -(-asking // QUERIES) or 1
    deal = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    candidates = rows.withColumn("asks", F.lit(False)).withColumn("column", deal(across)).withColumn("row", each(down))
    queries = rows.where("asks").withColumn("row", deal(down)).withColumn("column", each(across)).select(candidates.columns)

    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids = table.column("vec_id").to_numpy()
        values = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if asks.any() and not asks.all():
            query, match, score = best_matches(values[asks], ids[asks], values[~asks], ids[~asks], k)
        else:
            query = match = score = np.zeros(0, np.int64)
        return pa.Table.from_arrays([pa.array(ids[asks][query]), pa.array(ids[~asks][match]), pa.array(score)], names=["query_id", "vec_id", "score"])

    met = candidates.union(queries).withColumn("length", F.size("vector")).groupBy("length", "row", "column")
    found = met.applyInArrow(compare, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty best matches for every twentieth embedding, components taken in steps of 1/64."""
    rows = prepare(spark).read.parquet(f"{source_dir}/embeddings.parquet")
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.when(whole, F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))))
    return top_matches(rows.select("vec_id", vector.alias("vector")), "vec_id % 20 = 0")
