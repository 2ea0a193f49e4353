"""Jobs without an exact DuckDB statement, checked against brute force or their stated bounds."""

import csv
import datetime as dt
import io
import math
import os
import re
from decimal import Decimal, InvalidOperation

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.plans import analytics, catalog, duckdb_sql as sql, inventory, pipeline
from tidemark.streaming import bronze as bronze_stream


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def duck(folder):
    con = duckdb.connect()
    for t in ["cdc_messages", "partner_records", "partners", "products", "stock_levels", "catalog_drops", "offset_baselines"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_approx_distinct_customers_within_bound(spark, sf001):
    con = duck(sf001)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in con.sql(
        "WITH " + sql._ORDERS.strip() + " SELECT ds, country, count(*), count(DISTINCT customer_id) FROM live GROUP BY ALL").fetchall()}
    got = analytics.approx_distinct_customers_daily(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        orders, distinct = exact[(r.ds, r.country)]
        assert r.orders == orders
        bound = 2 if distinct < 40 else 0.05 * distinct
        assert abs(r.approx_customers - distinct) <= bound


def test_approx_quantiles_within_rank_bound(spark, sf001):
    con = duck(sf001)
    totals = {}
    for country, currency, total in con.sql("WITH " + sql._ORDERS.strip() +
                                            " SELECT country, currency, total FROM live WHERE total IS NOT NULL").fetchall():
        totals.setdefault((country, currency), []).append(total)
    for r in analytics.approx_order_total_quantiles(spark, sf001).collect():
        vals = sorted(totals[(r.country, r.currency)])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


def parse_catalog_lines(rows):
    """Independent reading of catalog drops with Python's csv module."""
    by_file = {}
    for name, no, line in rows:
        by_file.setdefault(name, []).append((no, line))
    out = {}
    for name, lines in by_file.items():
        lines.sort()
        header_line = lines[0][1].lstrip("﻿")
        delim = ";" if ";" in header_line else ","
        header = [h.strip().lower() for h in next(csv.reader([header_line], delimiter=delim))]
        for no, line in lines[1:]:
            if line.strip() == "":
                continue
            fields = [f.strip() for f in next(csv.reader([line], delimiter=delim, skipinitialspace=True))]
            if len(fields) != len(header):
                out[(name, no)] = (None, None, None, None, None, None, False)
                continue
            rec = dict(zip(header, fields))
            price_text = rec["price"].replace(",", ".") if delim == ";" else rec["price"]
            try:
                price = Decimal(price_text).quantize(Decimal("0.01")) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", price_text) else None
            except InvalidOperation:
                price = None
            date = None
            for fmt in ("%Y-%m-%d", "%Y/%m/%d"):
                if re.fullmatch(r"\d{4}[-/]\d{2}[-/]\d{2}", rec["effective_date"]):
                    try:
                        date = dt.datetime.strptime(rec["effective_date"], fmt).date()
                        break
                    except ValueError:
                        pass
            valid = rec["sku"] != "" and price is not None and date is not None
            out[(name, no)] = (rec["sku"], rec["name"], rec["category"] or None, price, rec["currency"].upper(), date, valid)
    return out


def test_catalog_matches_csv_module(spark, sf001):
    rows = [(r["file_name"], r["line_no"], r["line"]) for r in pq.read_table(f"{sf001}/catalog_drops.parquet").to_pylist()]
    want = parse_catalog_lines(rows)
    got = {(r.file_name, r.line_no): (r.sku, r.name, r.category, r.price, r.currency, r.effective_date, r.valid)
           for r in catalog.catalog_csv_ingest(spark, sf001).collect()}
    assert got == want
    changes = catalog.catalog_price_changes(spark, sf001)
    valid_keys = {k for k, v in want.items() if v[-1]}
    assert {(r.file_name, r.line_no) for r in changes.collect()} <= valid_keys


def test_incremental_imports_cover_each_row_once(spark, sf001, scratch):
    marks = [dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 15), dt.datetime(2026, 4, 1), dt.datetime(2026, 6, 1)]
    seen = []
    for lo, hi in zip(marks, marks[1:]):
        batch = inventory.stock_incremental_import(spark, sf001, lo, hi, f"{scratch}/imports").collect()
        assert all(r.next_mark == hi for r in batch)
        again = inventory.stock_incremental_import(spark, sf001, lo, hi, f"{scratch}/imports").collect()
        assert sorted(again) == sorted(batch)  # a retried window replaces its rows
        seen += [r.stock_id for r in batch]
    assert inventory.next_mark(spark, f"{scratch}/imports") == marks[-1]
    assert spark.read.parquet(f"{scratch}/imports/stock_levels").count() == len(seen)
    con = duck(sf001)
    want = con.sql("SELECT stock_id FROM stock_levels WHERE updated_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' "
                   "AND updated_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'").fetchall()
    assert sorted(seen) == sorted(r[0] for r in want)


def test_snapshot_import_reads_in_splits(spark, sf001, scratch):
    from tidemark.sources.jdbc import split_predicates

    preds = split_predicates("product_id", 100000, 9000000000, 4)
    assert len(preds) == 4 and "IS NULL" in preds[0]
    got = inventory.products_snapshot_import(spark, sf001, 4, f"{scratch}/products")
    assert got.count() == pq.read_metadata(f"{sf001}/products.parquet").num_rows
    assert got.select("product_id").distinct().count() == got.count()


def test_fanout_lands_every_message_in_every_store(spark, sf001):
    got = bronze_stream.bronze_fanout(spark, sf001)
    per_dest = got.groupBy("destination").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("topic", "partition", "offset").alias("k")).collect()
    captured = duck(sf001).sql("SELECT count(*) FROM cdc_messages WHERE topic <> 'cdc.public.audit_log'").fetchall()[0][0]
    assert len(per_dest) == 2 and all(r.n == captured and r.k == captured for r in per_dest)


def test_medallion_run_statuses(spark, sf001):
    full = {r.stage: (r.status, r.rows) for r in pipeline.run_medallion(spark, sf001).collect()}
    assert full["bronze"][0] == "ok" and full["silver"][0] == "ok"
    assert full["silver_checks"][0] == "failed" and full["silver_checks"][1] > 0
    assert full["gold"] == ("blocked", None)
    dry = {r.stage: r.status for r in pipeline.run_medallion(spark, sf001, dry_run=True).collect()}
    assert dry["bronze"] == "dry_run" and dry["silver"] == "dry_run"
    other = {r.stage: r.status for r in pipeline.run_medallion(spark, sf001, run_table="products").collect()}
    assert other == {"bronze": "ok", "silver": "skipped", "silver_checks": "skipped", "gold": "skipped"}
    with pytest.raises(ValueError):
        pipeline.run_medallion(spark, sf001, run_table="audit_log")


def test_gmv_model_flags_planted_spike(spark):
    rows = [(dt.date(2026, 1, 1) + dt.timedelta(days=i), "US", "USD", Decimal(100 + (i % 7) * 5)) for i in range(60)]
    rows[40] = (rows[40][0], "US", "USD", Decimal(5000))
    gold = spark.createDataFrame(rows, "ds date, country string, currency string, gmv decimal(18,2)")
    flagged = [r.ds for r in analytics.gmv_model(gold).where("anomalous").collect()]
    assert flagged == [rows[40][0]]
