import math
import random

from pyspark.sql import functions as F

from tidemark.operators.ranking import nearest_rank_percentiles, top_k


import pytest


@pytest.mark.parametrize("width", [1000, 7, 1])
def test_nearest_rank_percentiles_match_definition(spark, width):
    rng = random.Random(3)
    rows = [(g, rng.choice([rng.randint(-20, 50), rng.randint(0, 5)])) for g in ("a", "b", "c") for _ in range(rng.randint(1, 60))]
    rows.append(("d", 4))
    rows.append(("a", None))
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: (r.n, r.p50, r.p95) for r in nearest_rank_percentiles(df, ["g"], "v", {"p50": 50, "p95": 95}, width).collect()}
    for g in ("a", "b", "c", "d"):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        n = len(vals)
        want = (n, vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.95 * n) - 1])
        assert got[g] == want


def test_top_k_orders_and_limits(spark):
    df = spark.createDataFrame([("x", i % 5, f"k{i}") for i in range(20)], "g string, score int, k string")
    got = top_k(df, ["g"], [F.desc("score"), F.asc("k")], 3).orderBy("rank").collect()
    assert [(r.rank, r.k) for r in got] == [(1, "k14"), (2, "k19"), (3, "k4")]
