"""Data contracts: loading, validation of row images, quarantine and contract quality rules."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from importlib import resources

import yaml
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timeparse import parse_iso_timestamp

REQUIRED_KEYS = ("apiVersion", "kind", "status", "schema")


class ContractError(Exception):
    """The contract is missing or malformed, or the data breaks it."""


@dataclass
class Contract:
    name: str
    version: str
    columns: list[dict]
    quality: list[dict] = field(default_factory=list)
    service_levels: dict = field(default_factory=dict)
    raw: dict = field(default_factory=dict)

    def column(self, name: str) -> dict:
        for c in self.columns:
            if c["name"] == name:
                return c
        raise KeyError(name)

    @property
    def required(self) -> list[str]:
        return [c["name"] for c in self.columns if c.get("required")]

    @property
    def pii(self) -> list[str]:
        return [c["name"] for c in self.columns if c.get("classification") == "PII"]

    @property
    def declared(self) -> list[str]:
        return [c["name"] for c in self.columns]


def load_contract(path: str | None = None) -> Contract:
    """Read a contract file (the packaged orders contract by default).

    A missing file raises ``FileNotFoundError``; a manifest without
    ``apiVersion``, ``kind``, ``status`` or ``schema`` raises ``ContractError``.
    """
    if path is None:
        text = resources.files("tidemark.contracts").joinpath("orders.yaml").read_text()
    else:
        if not os.path.exists(path):
            raise FileNotFoundError(path)
        with open(path) as fh:
            text = fh.read()
    doc = yaml.safe_load(text) or {}
    missing = [k for k in REQUIRED_KEYS if k not in doc]
    if missing:
        raise ContractError(f"contract lacks {missing}")
    return Contract(
        name=doc.get("name", ""),
        version=str(doc["apiVersion"]),
        columns=list(doc["schema"]),
        quality=list(doc.get("quality", [])),
        service_levels=dict(doc.get("service_levels", {})),
        raw=doc,
    )


def whole_text(pattern: str) -> str:
    """Anchor a pattern's end at the end of text (``$`` would also match before a final newline)."""
    return pattern[:-1] + r"\z" if pattern.endswith("$") and not pattern.endswith(r"\$") else pattern


def decimal_text_ok(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Whether numeric text fits DECIMAL(precision, scale) without rounding."""
    d = text.try_cast("decimal(38,18)")
    limit = F.lit(10 ** (precision - scale)).cast("decimal(38,18)")
    return d.isNotNull() & (d == F.round(d, scale)) & (F.abs(d) < limit)


def column_rules(contract: Contract, images: DataFrame) -> DataFrame:
    """Report rows ``(column_name, rule, evaluated, failed, passed)`` for the contract's column rules.

    ``images`` holds one text column per contract column (JSON text of the
    member, numbers as their text). Value rules skip nulls.
    """
    specs: list[tuple[str, str, Column, Column]] = []
    n = F.count(F.lit(1))
    for c in contract.columns:
        name = c["name"]
        col = F.col(name)
        if c.get("required"):
            specs.append((name, "required", n, F.count_if(col.isNull())))
        if "pattern" in c:
            specs.append((name, "pattern", F.count(col), F.count_if(col.isNotNull() & ~col.rlike(whole_text(c["pattern"])))))
        if "values" in c:
            specs.append((name, "values", F.count(col), F.count_if(col.isNotNull() & ~col.isin(list(c["values"])))))
        t = c.get("type", "string")
        if t == "timestamp":
            specs.append((name, "type", F.count(col), F.count_if(col.isNotNull() & parse_iso_timestamp(col).isNull())))
        elif t.startswith("decimal"):
            p, s = (int(x) for x in t[t.index("(") + 1 : -1].split(","))
            specs.append((name, "type", F.count(col), F.count_if(col.isNotNull() & ~decimal_text_ok(col, p, s))))
    packed = images.agg(
        F.array(*[
            F.struct(
                F.lit(cn).alias("column_name"), F.lit(r).alias("rule"),
                ev.cast("bigint").alias("evaluated"), fa.cast("bigint").alias("failed"),
            )
            for cn, r, ev, fa in specs
        ]).alias("_r")
    )
    return packed.select(F.inline("_r")).withColumn("passed", F.col("failed") == 0)


def quality_report(contract: Contract, df: DataFrame) -> DataFrame:
    """The contract's quality rules on a table: rows ``(rule, observed, passed)``.

    uniqueness: observed = rows in groups of two or more equal non-null keys.
    completeness: observed = non-null share (null without rows), passed when
    strictly above the threshold.
    """
    parts = []
    for q in contract.quality:
        col = q["column"]
        if q["rule"] == "uniqueness":
            groups = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
            part = groups.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("double").alias("observed"))
            parts.append(part.select(F.lit(f"uniqueness({col})").alias("rule"), "observed", (F.col("observed") == 0).alias("passed")))
        elif q["rule"] == "completeness":
            thr = float(q["threshold"])
            part = df.agg((F.count(col).cast("double") / F.nullif(F.count(F.lit(1)), F.lit(0)).cast("double")).alias("observed"))
            parts.append(part.select(
                F.lit(f"completeness({col}) > {q['threshold']}").alias("rule"), "observed",
                F.coalesce(F.col("observed") > thr, F.lit(False)).alias("passed"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
