"""Restated order figures against a full build as of each arrival date, and the quarantine of a whole run."""

from datetime import timedelta

import pytest
from helpers import envelope, message, messages, order
from pyspark.sql import functions as F

from tidemark.plans import quality
from tidemark.plans.marts import restatements
from tidemark.plans.orders import live_orders, unparseable
from tidemark.plans.pipeline import run_medallion
from tidemark.sources.tables import read_messages


def figures(log):
    groups = live_orders(log).groupBy("ds", "currency").agg(F.count("*").alias("n"), F.coalesce(F.sum("total"), F.lit(0)).alias("gmv"))
    return {(r.ds, r.currency): (r.n, r.gmv) for r in groups.collect()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_figures_equal_a_build_as_of_each_date(spark, data_root, name):
    log = read_messages(spark, f"{data_root}/{name}").checkpoint()
    rows = sorted(restatements(log).collect(), key=lambda r: r.known_on)
    days = sorted({r.known_on for r in rows})
    assert sum(r.orders_change for r in rows) == live_orders(log).count()
    for day in {days[0], days[len(days) // 2], days[-1]}:
        known = {(r.ds, r.currency): (r.orders, r.gmv) for r in rows if r.known_on <= day}
        assert {k: v for k, v in known.items() if v != (0, 0)} == figures(log.where(F.col("timestamp") < F.lit(day + timedelta(days=1))))


def test_run_keeps_unusable_messages(spark, data_root, scratch):
    run_medallion(spark, f"{data_root}/sf0.001", warehouse=scratch)
    expected = unparseable(read_messages(spark, f"{data_root}/sf0.001")).count()
    assert spark.read.parquet(f"{scratch}/quarantine/orders").count() == expected > 0


def test_large_numbers_as_text_are_numbers(spark):
    totals = ["12345678901234567.5", " 7 ", "1e3", "many", ""]
    log = messages(spark, [message("cdc.public.orders", envelope("c", None, order(f"o-{k}", total=t), k + 1), offset=k) for k, t in enumerate(totals)])
    found = {r.order_id: "total_type" in r.reasons for r in quality.split_by_contract(log, quality.load_contract()).collect()}
    assert found == {"o-0": False, "o-1": False, "o-2": False, "o-3": True, "o-4": True}
