import datetime as dt
from decimal import Decimal

from tidemark.plans.bronze import gate, progress
from tidemark.plans.catalog import parse_catalog, price_changes


def lines_df(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_catalog_parsing(spark):
    files = {
        "a.csv": [
            "﻿sku,name,category,price,currency,effective_date",
            ' SKU-1 ,"Kettle, steel",kitchen,12.50,usd,2026-04-01',
            'SKU-2,"Say ""hi""",,3,EUR,2026/04/02',
            "",
            "SKU-3,short,line",
            "SKU-4,Lamp,lighting,n/a,GBP,2026-04-03",
            ",Nameless,toys,1.00,USD,2026-04-03",
            "SKU-5,Bad date,toys,1.00,USD,04/03/2026",
        ],
        "b.csv": [
            "price;currency;sku;name;category;effective_date",
            "1,25;eur;SKU-9;Bolt;tools;2026-05-01",
        ],
    }
    got = {(r.file_name, r.line_no): r for r in parse_catalog(lines_df(spark, files)).collect()}
    assert ("a.csv", 1) not in got and ("a.csv", 4) not in got
    r = got[("a.csv", 2)]
    assert (r.sku, r.name, r.category, r.price, r.currency, str(r.effective_date), r.valid) == (
        "SKU-1", "Kettle, steel", "kitchen", Decimal("12.50"), "USD", "2026-04-01", True)
    r = got[("a.csv", 3)]
    assert r.name == 'Say "hi"' and r.category is None and str(r.effective_date) == "2026-04-02" and r.valid
    r = got[("a.csv", 5)]
    assert not r.valid and r.sku is None and r.price is None
    assert not got[("a.csv", 6)].valid and got[("a.csv", 6)].price is None
    assert not got[("a.csv", 7)].valid
    assert not got[("a.csv", 8)].valid and got[("a.csv", 8)].effective_date is None
    r = got[("b.csv", 2)]
    assert (r.sku, r.price, r.currency, r.valid) == ("SKU-9", Decimal("1.25"), "EUR", True)


def test_price_changes(spark):
    files = {"a.csv": ["sku,name,category,price,currency,effective_date", "SKU-1,x,y,15.00,USD,2026-01-01",
                       "SKU-2,x,y,5.00,USD,2026-01-01", "SKU-7,x,y,5.00,USD,2026-01-01"]}
    products = spark.createDataFrame(
        [(1, " SKU-1", Decimal("10.00")), (2, "SKU-1", None), (3, "SKU-2", Decimal("0"))],
        "product_id bigint, sku string, price decimal(12,2)")
    got = {(r.line_no, r.product_id): r.change_pct for r in price_changes(parse_catalog(lines_df(spark, files)), products).collect()}
    assert got == {(2, 1): 50.0, (2, 2): None, (3, 3): None}


def offsets(spark, rows):
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint")


def baselines(spark, rows):
    return spark.createDataFrame([(t, p, o, dt.datetime(2026, 1, 1)) for t, p, o in rows],
                                 "topic string, partition int, offset bigint, taken_at timestamp")


def test_gate_cases(spark):
    # partitions 0 and 1 each go from 100 to 200; minimum 100
    cur = offsets(spark, [("t", 0, 199), ("t", 1, 199)])
    assert gate(progress(cur, baselines(spark, [("t", 0, 100), ("t", 1, 100)])), 100).first().advanced
    # one partition goes from 100 to 110; minimum 100
    cur = offsets(spark, [("t", 0, 109)])
    assert not gate(progress(cur, baselines(spark, [("t", 0, 100)])), 100).first().advanced
    # no baseline, a partition at 50; minimum 10
    cur = offsets(spark, [("t", 5, 49)])
    assert gate(progress(cur, baselines(spark, [])), 10).first().advanced


def test_progress_edges(spark):
    cur = offsets(spark, [("t", 0, 9), ("t", 1, 5)])
    base = baselines(spark, [("t", 0, 50), ("t", 0, 50), ("t", 7, 1), ("u", 0, 1)])
    got = {r.partition: (r.current_offset, r.base_offset, r.delta) for r in progress(cur, base).collect()}
    assert got == {0: (10, 50, 0), 1: (6, 0, 6)}
    assert gate(progress(offsets(spark, []), base), 1).first().total_delta == 0
