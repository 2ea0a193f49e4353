import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.pii import (
    email_hash,
    gdpr_tokenize,
    mask_email,
    normalize_phone,
    register_sql_functions,
)
from tidemark.functions.timeparse import parse_iso_timestamp

PHONES = [
    ("(415) 555-0100", "+14155550100"),
    ("1-415-555-0100", "+14155550100"),
    ("+44 20 7946 0958", "+442079460958"),
    ("555-0100", "+5550100"),
    ("n/a", "+"),
    ("", "+"),
    ("٣٣٣-0100", "+0100"),  # Arabic-Indic digits are not ASCII digits
    (None, None),
]

EMAILS = [
    ("customer@example.com", "b6c4586387@example.com", "e233d4a29013e9d87150c6237c6777be"),
    ("a@b@c", "ca978112ca@b@c", "2b5ed2699e7f0e07e3b715fdea81efc5"),
    ("@x", "e3b0c44298@x", "37f6276fa87c768f552b56babf0aae27"),
    ("a@", "ca978112ca@", "3efc70fdfac3626c6472e4869413bbf3"),
    ("plain", None, "a116c9ed46d6207734a43317d30fd88f"),
    ("", None, "e3b0c44298fc1c149afbf4c8996fb924"),
    (None, None, None),
]


def test_normalize_phone_vectors(spark):
    df = spark.createDataFrame([(p,) for p, _ in PHONES], "phone string")
    got = [r[0] for r in df.select(normalize_phone(F.col("phone"))).collect()]
    assert got == [want for _, want in PHONES]


def test_mask_and_tokenize_vectors(spark):
    df = spark.createDataFrame([(e,) for e, _, _ in EMAILS], "email string")
    got = df.select(mask_email(F.col("email")), gdpr_tokenize(F.col("email"))).collect()
    assert [(r[0], r[1]) for r in got] == [(m, t) for _, m, t in EMAILS]


def test_email_hash_is_full_sha256_without_folding(spark):
    df = spark.createDataFrame([("A@x.io",), (" a@x.io",), (None,)], "email string")
    got = [r[0] for r in df.select(email_hash(F.col("email"))).collect()]
    assert len(got[0]) == 64 and got[0] != got[1] and got[2] is None


def test_sql_functions_match_column_functions(spark):
    register_sql_functions(spark)
    df = spark.createDataFrame([(e, p) for (e, _, _), (p, _) in zip(EMAILS, PHONES)], "email string, phone string")
    df.createOrReplaceTempView("pii_vectors")
    via_sql = spark.sql(
        "SELECT normalize_phone(phone), mask_email(email), gdpr_tokenize(email) FROM pii_vectors"
    ).collect()
    via_cols = df.select(normalize_phone(F.col("phone")), mask_email(F.col("email")), gdpr_tokenize(F.col("email"))).collect()
    assert [tuple(r) for r in via_sql] == [tuple(r) for r in via_cols]
    # registering again replaces the functions without error
    register_sql_functions(spark)


def test_sql_functions_stay_in_generated_code(spark):
    register_sql_functions(spark)
    plan = spark.sql("SELECT mask_email(CAST(id AS STRING)) FROM range(3)")._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_iso_timestamps(spark):
    cases = [
        ("2026-04-23T10:00:00Z", dt.datetime(2026, 4, 23, 10, 0)),
        ("2026-04-23T23:30:00-05:00", dt.datetime(2026, 4, 24, 4, 30)),
        ("2026-04-23T10:00:00.123456+05:30", dt.datetime(2026, 4, 23, 4, 30, 0, 123456)),
        ("2026-04-23 10:00:00", dt.datetime(2026, 4, 23, 10, 0)),
        ("2026-04-23", None),
        ("04/23/2026", None),
        ("yesterday", None),
        ("", None),
        ("2026-02-30T10:00:00Z", None),
        ("2026-04-23T10:00:00Z\n", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_iso_timestamp(F.col("t"))).collect()]
    assert got == [want for _, want in cases]


def test_iso_timestamps_with_t_only(spark):
    df = spark.createDataFrame([("2026-04-23 10:00:00",), ("2026-04-23T10:00:00",)], "t string")
    got = [r[0] for r in df.select(parse_iso_timestamp(F.col("t"), "T")).collect()]
    assert got == [None, dt.datetime(2026, 4, 23, 10, 0)]
