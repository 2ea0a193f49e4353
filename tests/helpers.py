"""Builders for small change messages and result comparison."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
BASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def envelope(op, before=None, after=None, lsn=None, ts_ms=None, file=None, pos=None, commit_ms=None) -> bytes:
    source = {"connector": "postgresql" if lsn is not None else "mysql"}
    if lsn is not None:
        source["lsn"] = lsn
    if file is not None:
        source["file"], source["pos"] = file, pos
    source["ts_ms"] = commit_ms if commit_ms is not None else (ts_ms or 1767225600000)
    return json.dumps({"before": before, "after": after, "op": op, "ts_ms": ts_ms or 1767225600000,
                       "source": source}).encode()


def message(topic, value, key=None, partition=0, offset=0, minutes=0):
    return (
        None if key is None else json.dumps(key).encode(),
        value,
        topic,
        partition,
        offset,
        BASE + dt.timedelta(minutes=minutes),
    )


def messages(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def order(order_id, customer="c-1", country="US", currency="USD", placed_at="2026-01-05T10:00:00Z", total=10.5,
          email="a@x.io", phone="555-0100"):
    return {"order_id": order_id, "customer_id": customer, "country": country, "currency": currency,
            "placed_at": placed_at, "total": total, "email": email, "phone": phone}


def rows_of(df: DataFrame, *cols) -> list[tuple]:
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: [(x is None, str(x)) for x in t])


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    if isinstance(value, Decimal):
        return value
    return value


def as_multiset(rows) -> list[tuple]:
    out = [tuple(normalise(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: [(x is None, str(type(x)), str(x)) for x in t])
