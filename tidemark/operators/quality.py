"""Data-quality rule suites evaluated in one pass.

A suite is a list of rules. Row rules are pairs of aggregate expressions
(rows evaluated, rows failed) and are all computed by a single ``agg`` over
the table; key-uniqueness rules need one grouped aggregate each. Every rule
yields one report row ``(rule, column_name, evaluated, failed, observed,
passed)`` with ``observed = failed / evaluated`` (null when nothing was
evaluated) and ``passed = failed == 0``. Only the report, one row per rule,
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "rule string, column_name string, evaluated bigint, failed bigint, observed double, passed boolean"


@dataclass(frozen=True)
class RowRule:
    """A rule over single rows: ``evaluated`` and ``failed`` are aggregate expressions."""

    rule: str
    column_name: str
    evaluated: Column
    failed: Column


@dataclass(frozen=True)
class KeyRule:
    """A rule over groups of equal keys (nulls grouped together unless ``skip_nulls``)."""

    rule: str
    column_name: str
    keys: tuple[str, ...]
    count_rows: bool  # True: rows in duplicate groups; False: number of duplicate groups
    skip_nulls: bool


def not_null(column: str, rule: str = "not_null") -> RowRule:
    return RowRule(rule, column, F.count(F.lit(1)), F.count_if(F.col(column).isNull()))


def matches(column: str, pattern: str, rule: str = "regex") -> RowRule:
    """Non-null values must match ``pattern`` over the whole text."""
    c = F.col(column)
    return RowRule(rule, column, F.count(c), F.count_if(c.isNotNull() & ~c.rlike(pattern)))


def in_set(column: str, values: Sequence[str], rule: str = "in_set") -> RowRule:
    """Non-null values must be one of ``values`` (case-sensitive)."""
    c = F.col(column)
    return RowRule(rule, column, F.count(c), F.count_if(c.isNotNull() & ~c.isin(list(values))))


def between(column: str, low, high, rule: str = "between") -> RowRule:
    """Non-null values must lie in ``[low, high]``."""
    c = F.col(column)
    return RowRule(rule, column, F.count(c), F.count_if(c.isNotNull() & ~c.between(low, high)))


def row_count(rule: str = "row_count") -> RowRule:
    """The table must not be empty."""
    return RowRule(rule, "*", F.count(F.lit(1)), F.when(F.count(F.lit(1)) == 0, 1).otherwise(0))


def unique(column: str, rule: str = "unique") -> KeyRule:
    """Rows in groups of two or more equal non-null values."""
    return KeyRule(rule, column, (column,), True, True)


def duplicate_keys(keys: Sequence[str], rule: str = "duplicate_count") -> KeyRule:
    """Key combinations occurring more than once, null equal to null."""
    return KeyRule(rule, ",".join(keys), tuple(keys), False, False)


def _key_rule_counts(df: DataFrame, r: KeyRule) -> DataFrame:
    data = df
    if r.skip_nulls:
        cond = F.lit(True)
        for k in r.keys:
            cond = cond & F.col(k).isNotNull()
        data = df.where(cond)
    groups = data.groupBy(*r.keys).agg(F.count(F.lit(1)).alias("_n"))
    failed = F.sum(F.when(F.col("_n") > 1, F.col("_n") if r.count_rows else F.lit(1)).otherwise(0))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("evaluated"), F.coalesce(failed, F.lit(0)).alias("failed")
    ).select(F.lit(r.rule).alias("rule"), F.lit(r.column_name).alias("column_name"), "evaluated", "failed")


def _finish(counts: DataFrame) -> DataFrame:
    ev, fa = F.col("evaluated").cast("bigint"), F.col("failed").cast("bigint")
    return counts.select(
        "rule", "column_name", ev.alias("evaluated"), fa.alias("failed"),
        F.when(ev > 0, fa.cast("double") / ev.cast("double")).alias("observed"),
        (fa == 0).alias("passed"),
    )


def run_suite(
    spark: SparkSession,
    df: DataFrame,
    rules: Sequence[RowRule | KeyRule],
    fixed: Sequence[tuple[str, str, int, int]] = (),
) -> DataFrame:
    """Evaluate a suite; ``fixed`` holds rules decided without reading data (e.g. schema checks)."""
    parts: list[DataFrame] = []
    row_rules = [r for r in rules if isinstance(r, RowRule)]
    if row_rules:
        packed = df.agg(
            F.array(*[
                F.struct(
                    F.lit(r.rule).alias("rule"), F.lit(r.column_name).alias("column_name"),
                    r.evaluated.cast("bigint").alias("evaluated"), r.failed.cast("bigint").alias("failed"),
                )
                for r in row_rules
            ]).alias("_rules")
        )
        parts.append(packed.select(F.inline("_rules")))
    parts += [_key_rule_counts(df, r) for r in rules if isinstance(r, KeyRule)]
    if fixed:
        parts.append(spark.createDataFrame(list(fixed), "rule string, column_name string, evaluated bigint, failed bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _finish(out)


def suite_passed(report: DataFrame) -> bool:
    """True when every rule passed; one small aggregate over the report."""
    row = report.agg(F.coalesce(F.bool_and("passed"), F.lit(True)).alias("ok")).first()
    return bool(row["ok"])
