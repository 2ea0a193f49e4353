import os
from decimal import Decimal

import pytest
from helpers import envelope, message, messages, order

from tidemark.operators.contracts import ContractError, load_contract
from tidemark.plans.orders import ORDERS_TOPIC, daily_aggregate, live_orders
from tidemark.plans.quality import anomaly_scores, gold_suite, silver_suite, split_by_contract, validate

T = ORDERS_TOPIC


def silver_rows(spark, rows):
    return spark.createDataFrame(rows, "order_id string, customer_id string, country string, currency string, total decimal(18,2)")


def test_silver_suite_passes_on_clean_rows(spark):
    df = silver_rows(spark, [("o-1", "c-1", "US", "USD", Decimal("1")), ("o-2", "c-2", "DE", "EUR", Decimal("100000"))])
    report = {r.rule + ":" + r.column_name: r for r in silver_suite(spark, df).collect()}
    assert all(r.passed for r in report.values()) and len(report) == 7


def test_silver_suite_counts_each_failure(spark):
    df = silver_rows(spark, [
        ("o-1", None, "us", "JPY", Decimal("-1")),
        ("o-1", "c-2", "US\n", "USD", Decimal("100000.01")),
        (None, "c-3", None, None, None),
        (None, "c-4", "USA", "usd", Decimal("5")),
    ])
    r = {(x.rule, x.column_name): (x.evaluated, x.failed, x.passed) for x in silver_suite(spark, df).collect()}
    assert r[("unique", "order_id")] == (2, 2, False)
    assert r[("not_null", "order_id")] == (4, 2, False)
    assert r[("not_null", "customer_id")] == (4, 1, False)
    assert r[("regex", "country")] == (3, 3, False)  # a trailing newline does not match
    assert r[("in_set", "currency")] == (3, 2, False)
    assert r[("between", "total")] == (3, 2, False)
    assert r[("column_exists", "order_id")] == (1, 0, True)


def test_anomaly_score(spark):
    rows = [(f"2026-01-{d:02d}", "US", "USD", Decimal("100")) for d in range(1, 9)]
    rows.append(("2026-01-09", "US", "USD", Decimal("1000")))
    rows.append(("2026-01-10", "US", "USD", None))
    gold = spark.createDataFrame(rows, "ds string, country string, currency string, gmv decimal(18,2)").selectExpr(
        "CAST(ds AS DATE) AS ds", "country", "currency", "gmv")
    got = {str(r.ds): (r.score, r.anomalous) for r in anomaly_scores(gold).collect()}
    assert got["2026-01-07"] == (None, False)  # only 6 earlier rows
    assert got["2026-01-08"] == (0.0, False)  # d = 0 and v = 0
    assert got["2026-01-09"] == (1.0, True)
    assert got["2026-01-10"] == (None, False)


def test_gold_suite(spark):
    silver = silver_rows(spark, [("o-1", "c-1", "US", "USD", Decimal("1"))]).selectExpr("*", "DATE'2026-01-01' AS ds")
    report = {r.rule: r for r in gold_suite(spark, daily_aggregate(silver)).collect()}
    assert set(report) == {"row_count", "duplicate_count", "missing_count", "invalid_count", "allowed_values", "anomaly_score"}
    assert all(r.passed for r in report.values())
    assert report["anomaly_score"].evaluated == 0 and report["anomaly_score"].observed is None


def test_contract_loading(tmp_path):
    c = load_contract()
    assert c.required == ["order_id", "customer_id", "country", "currency", "placed_at"] and c.pii == ["email"]
    with pytest.raises(FileNotFoundError):
        load_contract(os.path.join(tmp_path, "missing.yaml"))
    bad = tmp_path / "bad.yaml"
    bad.write_text("kind: DataContract\n")
    with pytest.raises(ContractError):
        load_contract(str(bad))


def test_contract_rules_and_quarantine(spark):
    rows = [
        message(T, envelope("c", after=order("o-1"), lsn=1), offset=0),
        message(T, envelope("c", after=order("o-2", country=" US ", currency="usd", total="12.345"), lsn=2), offset=1),
        message(T, envelope("c", after=order("o-3", customer=None, placed_at="yesterday", total="n/a"), lsn=3), offset=2),
        message(T, envelope("c", after=order("o-3", customer=None, placed_at="yesterday", total="n/a"), lsn=3), offset=3),
        message(T, envelope("d", before=order("o-1"), lsn=4), offset=4),
    ]
    msgs = messages(spark, rows)
    report = {(r.column_name, r.rule): (r.evaluated, r.failed) for r in validate(msgs, load_contract()).collect()}
    assert report[("customer_id", "required")] == (3, 1)
    assert report[("country", "pattern")] == (3, 1)
    assert report[("currency", "values")] == (3, 1)
    assert report[("placed_at", "type")] == (3, 1)
    assert report[("total", "type")] == (3, 2)  # three decimals, and text that is not a number
    split = {r.lsn: (r.accepted, list(r.reasons)) for r in split_by_contract(msgs, load_contract()).collect()}
    assert split[1] == (True, [])
    assert split[2] == (False, ["country_pattern", "currency_values"])
    assert split[3] == (False, ["customer_id_required", "placed_at_required", "total_type"])
    assert 4 not in split


def test_live_orders_feed_silver_suite(spark):
    msgs = messages(spark, [message(T, envelope("c", after=order("o-1"), lsn=1))])
    assert all(r.passed for r in silver_suite(spark, live_orders(msgs)).collect())


def test_constant_series_is_no_anomaly(spark):
    import datetime
    from decimal import Decimal

    from tidemark.plans.quality import anomaly_scores

    days = [(datetime.date(2026, 1, 1) + datetime.timedelta(k), "US", "USD", Decimal("1234.56")) for k in range(30)]
    days.append((datetime.date(2026, 2, 1), "US", "USD", Decimal("1234.57")))
    scores = [r.score for r in anomaly_scores(spark.createDataFrame(days, "ds date, country string, currency string, gmv decimal(18,2)")).orderBy("ds").collect()]
    assert scores == [None] * 7 + [0.0] * 23 + [1.0]
