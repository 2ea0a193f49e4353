"""Quality suites for silver and gold, anomaly scores, and the orders data contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timeparse import parse_iso_timestamp
from tidemark.operators import quality as q
from tidemark.operators.changes import latest_by
from tidemark.operators.contracts import (
    Contract,
    ContractError,
    column_rules,
    load_contract,
    quality_report,
    whole_text,
)
from tidemark.operators.envelope import image_documents, is_json_string, parse_envelope
from tidemark.plans.orders import ORDERS_TOPIC, daily_aggregate, live_orders, write_gold
from tidemark.session import prepare, run_dir
from tidemark.sources.tables import read_messages

COUNTRY_PATTERN = r"^[A-Z]{2}\z"
# Currencies the orders contract allows.
CURRENCIES = ["USD", "EUR", "GBP", "INR"]
TOTAL_RANGE = (0, 100000)
ANOMALY_THRESHOLD = 0.9
# Text that is a number, however large
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

def silver_suite(spark: SparkSession, silver: DataFrame) -> DataFrame:
    """The silver orders rule suite, one report row per rule."""
    has_key = "order_id" in silver.columns
    rules: list = [
        q.unique("order_id"),
        q.not_null("order_id"),
        q.not_null("customer_id"),
        q.matches("country", COUNTRY_PATTERN),
        q.in_set("currency", CURRENCIES),
        q.between("total", *TOTAL_RANGE),
    ]
    if not has_key:
        rules = [r for r in rules if r.column_name != "order_id"]
    return q.run_suite(spark, silver, rules, fixed=[("column_exists", "order_id", 1, 0 if has_key else 1)])


def silver_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return silver_suite(spark, live_orders(read_messages(spark, source_dir)))


def anomaly_scores(gold: DataFrame, lookback: int = 14, min_history: int = 7) -> DataFrame:
    """Score each gold row's gmv against up to ``lookback`` earlier non-null rows of its series.

    A series is one (country, currency), null equal to null, ordered by ``ds``;
    missing days are not filled. With ``d`` the gmv minus the earlier rows'
    mean and ``v`` their sample variance, the score is ``d^2 / (d^2 + v)``
    (0 when both are 0), so 0.9 means three standard deviations. Fewer than
    ``min_history`` earlier rows, a null gmv or a null ds give a null score.
    Each series is one window partition of at most one row per day.
    """
    w = Window.partitionBy("country", "currency").orderBy("ds").rowsBetween(-lookback, -1)
    g = F.col("gmv").cast("double")
    scored_rows = gold.where(F.col("ds").isNotNull() & F.col("gmv").isNotNull()).select(
        "ds", "country", "currency", "gmv",
        F.count("gmv").over(w).alias("_n"), F.avg(g).over(w).alias("_mean"), F.var_samp(g).over(w).alias("_var"),
        F.min("gmv").over(w).alias("_least"), F.max("gmv").over(w).alias("_most"),
    )
    d = g - F.col("_mean")
    score = (
        F.when(F.col("_n") < min_history, F.lit(None).cast("double"))
        .when(F.col("_least") == F.col("_most"), (F.col("gmv") != F.col("_least")).cast("double"))  # sums of doubles are inexact
        .otherwise(d * d / (d * d + F.col("_var")))
    )
    scored = scored_rows.select("ds", "country", "currency", "gmv", score.alias("score"))
    unscored = gold.where(F.col("ds").isNull() | F.col("gmv").isNull()).select(
        "ds", "country", "currency", "gmv", F.lit(None).cast("double").alias("score")
    )
    return scored.unionByName(unscored).withColumn(
        "anomalous", F.coalesce(F.col("score") >= ANOMALY_THRESHOLD, F.lit(False))
    )


def dq_anomaly_score(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    gold = daily_aggregate(live_orders(read_messages(spark, source_dir)))
    return anomaly_scores(gold).where(F.col("ds").isNotNull())


def gold_suite(spark: SparkSession, gold: DataFrame) -> DataFrame:
    """The gold table's rule suite, including the gmv anomaly rule."""
    scored = anomaly_scores(gold).select("ds", "country", "currency", "gmv", "score")
    rules = [
        q.row_count(),
        q.duplicate_keys(["ds", "country", "currency"]),
        q.not_null("ds", rule="missing_count"),
        q.matches("country", COUNTRY_PATTERN, rule="invalid_count"),
        q.in_set("currency", CURRENCIES, rule="allowed_values"),
        q.RowRule("anomaly_score", "gmv", F.count("score"), F.count_if(F.col("score") >= ANOMALY_THRESHOLD)),
    ]
    return q.run_suite(spark, scored, rules)


def gold_quality_suite(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Check gold before publishing it; gold is written only when every rule passes."""
    prepare(spark)
    gold = daily_aggregate(live_orders(read_messages(spark, source_dir))).checkpoint()
    report = gold_suite(spark, gold).checkpoint()
    if q.suite_passed(report):
        write_gold(gold, f"{warehouse or run_dir(spark, 'gold_checked')}/gold/orders_daily")
    return report


def order_images(messages: DataFrame, contract: Contract) -> DataFrame:
    """After images of valid c, r and u order changes, each lsn once, as text per contract column."""
    ch = image_documents(messages, ORDERS_TOPIC).where(F.col("op").isin("c", "r", "u"))
    cols = {c: F.try_variant_get(F.col("_image"), f"$.{c}", "string") for c in contract.declared}
    texts = ch.select("lsn", *[v.alias(k) for k, v in cols.items()])
    return latest_by(texts, ["lsn"], [], contract.declared).drop("lsn")


def validate(messages: DataFrame, contract: Contract) -> DataFrame:
    return column_rules(contract, order_images(messages, contract))


def contract_validate(
    spark: SparkSession, source_dir: str, contract_path: str | None = None, fail_on_breaking: bool = True
) -> DataFrame:
    """Validate raw order images against the orders contract; one report row per column rule.

    A missing contract raises, or gives a one-row ``skipped`` status when
    ``fail_on_breaking`` is false. With ``fail_on_breaking`` any failed rule
    raises ``ContractError`` after the report is computed.
    """
    prepare(spark)
    try:
        contract = load_contract(contract_path)
    except (FileNotFoundError, ContractError):
        if fail_on_breaking:
            raise
        return spark.createDataFrame([("skipped",)], "status string")
    report = validate(read_messages(spark, source_dir), contract).checkpoint()
    if fail_on_breaking and report.where(~F.col("passed")).limit(1).count():
        raise ContractError(f"contract {contract.name} {contract.version} broken: "
                            f"{[r.asDict() for r in report.where(~F.col('passed')).collect()]}")
    return report


def contract_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The validation report without failing the run on broken rules."""
    return contract_validate(spark, source_dir, None, fail_on_breaking=False)


def contract_quality(spark: SparkSession, source_dir: str, contract_path: str | None = None) -> DataFrame:
    """The contract's quality rules on silver orders."""
    prepare(spark)
    return quality_report(load_contract(contract_path), live_orders(read_messages(spark, source_dir)))


def quarantine_reasons(contract: Contract, changes: DataFrame) -> Column:
    """Reasons a typed order change breaks the contract, in a fixed order."""
    country, currency = F.col("country"), F.col("currency")
    pattern = whole_text(contract.column("country")["pattern"])
    values = list(contract.column("currency")["values"])
    total = F.variant_get(F.col("_image"), "$.total", "variant")
    checks = [
        ("order_id_required", F.col("order_id").isNull()),
        ("customer_id_required", F.col("customer_id").isNull()),
        ("country_required", country.isNull()),
        ("country_pattern", country.isNotNull() & ~country.rlike(pattern)),
        ("currency_required", currency.isNull()),
        ("currency_values", currency.isNotNull() & ~currency.isin(values)),
        ("placed_at_required", F.col("placed_at").isNull()),
        ("total_type", F.coalesce(is_json_string(total) & ~F.try_variant_get(total, "$", "string").rlike(NUMBER), F.lit(False))),
    ]
    return F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks]))


def split_by_contract(messages: DataFrame, contract: Contract) -> DataFrame:
    """One row per c, r or u order change (by lsn) with ``accepted`` and its ``reasons``."""
    raw = image_documents(messages, ORDERS_TOPIC).where(F.col("op").isin("c", "r", "u"))
    text = {c: F.try_variant_get(F.col("_image"), f"$.{c}", "string") for c in
            ["order_id", "customer_id", "country", "currency", "placed_at"]}
    ch = raw.select(
        "lsn", "_image", *[v.alias(k) for k, v in text.items() if k != "placed_at"],
        parse_iso_timestamp(text["placed_at"]).alias("placed_at"),
    )
    flagged = ch.select("lsn", "order_id", quarantine_reasons(contract, ch).alias("reasons"))
    once = latest_by(flagged, ["lsn"], [], ["order_id", "reasons"])
    return once.select("lsn", "order_id", (F.size("reasons") == 0).alias("accepted"), "reasons")


def orders_contract_quarantine(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Split order changes into accepted and quarantined rows; write both; return the split."""
    prepare(spark)
    root = warehouse or run_dir(spark, "orders_quarantine")
    split = split_by_contract(read_messages(spark, source_dir), load_contract()).checkpoint()
    split.where("accepted").write.mode("overwrite").parquet(f"{root}/staging/orders_accepted")
    split.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{root}/quarantine/orders_contract")
    return split


# The stored contract's types as JSON types.
JSON_TYPES = {"string": "string", "timestamp": "string", "boolean": "boolean"}


def declared_fields(contract: Contract) -> list[tuple[str, str, bool]]:
    """Name, JSON type and whether it is required, for each column of a contract."""
    return [(c["name"], JSON_TYPES.get(c["type"], "number"), bool(c.get("required"))) for c in contract.columns]


def derive_contract(messages: DataFrame, declared: list[tuple[str, str, bool]], topic: str = ORDERS_TOPIC) -> DataFrame:
    """What the row images of each day really hold, field by field, against the ``declared`` fields.

    Every image after a change counts once. ``types`` are the JSON types of a field's
    values, ``missing`` counts images where it is absent or null, and ``breaking`` marks
    declared fields that are required and missing, or that hold another type.
    """
    changes = parse_envelope(messages.where(F.col("topic") == topic)).where(F.col("op").isin("c", "r", "u") & F.col("after").isNotNull())
    sql_type = F.schema_of_variant(F.col("_member.value"))
    kind = F.when(F.col("_member.value").isNull() | (sql_type == "VOID"), F.lit(None)).otherwise(
        F.coalesce(*(F.when(sql_type.startswith(name), F.lit(name.lower())) for name in ("STRING", "BOOLEAN", "ARRAY", "OBJECT")), F.lit("number"))
    )
    members = F.map_entries(F.from_json("after", "map<string, variant>"))
    read = changes.select(F.to_date(F.timestamp_millis("commit_ts_ms")).alias("ds"), F.col("source_lsn").alias("lsn"), members.alias("members"))
    typed = read.select("ds", "lsn", F.explode_outer("members").alias("_member")).select("ds", "lsn", F.col("_member.key").alias("field"), kind.alias("type")).distinct()
    images = typed.groupBy("ds").agg(F.count_distinct("lsn").alias("images"))
    found = typed.where("field is not null").groupBy("ds", "field").agg(F.sort_array(F.collect_set("type")).alias("types"), F.count_distinct(F.when(F.col("type").isNotNull(), F.col("lsn"))).alias("filled"))
    contract = F.array(*(F.struct(F.lit(n).alias("field"), F.lit(t).alias("_type"), F.lit(r).alias("_required")) for n, t, r in declared))
    expected = images.select("ds", F.inline(contract))
    rows = found.join(expected, ["ds", "field"], "full_outer").join(images, "ds").withColumns({
        "types": F.coalesce("types", F.array().cast("array<string>")), "missing": F.col("images") - F.coalesce("filled", F.lit(0)), "declared": F.col("_type").isNotNull(),
    })
    other = F.size(F.array_except("types", F.array("_type"))) > 0
    return rows.select("ds", "field", "types", "images", "missing", "declared", (F.col("declared") & ((F.col("_required") & (F.col("missing") > 0)) | other)).alias("breaking"))


def contract_derive(spark: SparkSession, source_dir: str, contract_path: str | None = None) -> DataFrame:
    """Fields, types and nulls of order images day by day, and what breaks the stored contract."""
    return derive_contract(read_messages(prepare(spark), source_dir), declared_fields(load_contract(contract_path)))
