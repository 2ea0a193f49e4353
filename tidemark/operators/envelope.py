"""Parsing change messages.

A message is Kafka's row: ``key``, ``value`` (binary JSON envelope or null for
a tombstone), ``topic``, ``partition``, ``offset``, ``timestamp``. The envelope
is ``{"before", "after", "op", "ts_ms", "source"}``; ``source`` carries the
commit time and the source position (``lsn`` for PostgreSQL, ``file`` and
``pos`` for MySQL).

Envelope-level jobs (bronze) parse each value once with ``from_json`` into
the envelope members, keeping the row images as the JSON text that was sent.
Jobs that need typed image columns parse each value once into a VARIANT and
read every field with ``try_variant_get``, which keeps JSON numbers exact (no
round trip through doubles). Malformed or non-UTF-8 values become nulls
instead of failing the job. All of this is plain expression code, so a
scan, its parse and everything up to the next shuffle run as one
whole-stage-codegen pipeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The change topics captured by the platform, by table name.
CAPTURED_TOPICS = {
    "orders": "cdc.public.orders",
    "order_lines": "cdc.public.order_lines",
    "customers": "cdc.public.customers",
    "products": "cdc.inventory.products",
    "stock_levels": "cdc.inventory.stock_levels",
}

# Operation codes of a change: create, snapshot read, update, delete.
CHANGE_OPS = ["c", "r", "u", "d"]

DOC = "_doc"


def value_text(value: Column) -> Column:
    """The value as text, or null when it is null or not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_once(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add the column ``name`` holding ``parsed``, evaluated exactly once per row.

    Filters on parsed fields would otherwise be pushed below the projection
    with the parser inlined, parsing every message twice. A one-element
    ``explode`` is a boundary the optimizer does not push filters through,
    and it keeps every row (a null parse gives a null column).
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def listed(text: Column) -> Column:
    """The text as the first of two items in a JSON array.

    JSON readers stop after the first value and ignore what follows it. In a
    list, trailing text makes the whole malformed or changes its length.
    """
    return F.concat(F.lit("["), text, F.lit(",{}]"))


def is_document(items: Column) -> Column:
    """True when a parsed list (a VARIANT) holds exactly one value before its closing item."""
    return F.variant_get(items, "$[1]", "variant").isNotNull() & F.variant_get(items, "$[2]", "variant").isNull()


def with_document(messages: DataFrame) -> DataFrame:
    """Add ``_doc``: the value parsed as a JSON VARIANT (null when null, malformed or not UTF-8)."""
    items = F.col("_items")
    parsed = parse_once(messages, "_items", F.try_parse_json(listed(value_text(F.col("value")))))
    return parse_once(parsed, DOC, F.when(is_document(items), F.variant_get(items, "$[0]", "variant"))).drop("_items")


def with_object(messages: DataFrame, name: str, text: Column, schema: str) -> DataFrame:
    """Add ``name``: the text parsed once as a JSON object of ``schema``, null when it is anything else."""
    rows = F.from_json(listed(text), f"array<struct<{schema}>>", {"allowSingleQuotes": "false"})
    return parse_once(messages, name, rows).withColumn(name, F.when(F.size(name) == 2, F.col(name)[0]))


def amount(value: Column) -> Column:
    """DECIMAL(18,2) from a JSON number or numeric text (a VARIANT), null for anything else."""
    return F.try_variant_get(value, "$", "string").try_cast("decimal(18,2)")


def get(path: str, dtype: str = "string", doc: str | Column = DOC) -> Column:
    """Read one member of the parsed document, null when absent or not convertible."""
    source = F.col(doc) if isinstance(doc, str) else doc
    return F.try_variant_get(source, path, dtype)


# Envelope members as text, so nested row images keep the members they were sent with.
ENVELOPE_SCHEMA = (
    "before: string, after: string, op: string, ts_ms: bigint, "
    "source: struct<lsn: bigint, file: string, pos: bigint, ts_ms: bigint>"
)


def parse_envelope(messages: DataFrame) -> DataFrame:
    """One row per message with the envelope fields and parse flags.

    ``before`` and ``after`` are the members' JSON text; ``corrupt`` marks
    values that are malformed JSON or not UTF-8 (a tombstone, a null value, is
    not corrupt); ``parse_ok`` marks JSON objects with an ``op`` member. The
    value is parsed once; only values the parser rejects are parsed a second
    time, to tell valid non-object JSON from malformed text.
    """
    parsed = with_object(messages.withColumn("_text", value_text(F.col("value"))), "_env", F.col("_text"), ENVELOPE_SCHEMA)
    malformed = F.col("_env").isNull() & ~F.coalesce(is_document(F.try_parse_json(listed(F.col("_text")))), F.lit(False))
    return parsed.select(
        *messages.columns,
        F.col("_env.op").alias("op"),
        F.col("_env.ts_ms").alias("event_ts_ms"),
        F.col("_env.before").alias("before"),
        F.col("_env.after").alias("after"),
        F.col("_env.source.lsn").alias("source_lsn"),
        F.col("_env.source.file").alias("source_file"),
        F.col("_env.source.pos").alias("source_pos"),
        F.col("_env.source.ts_ms").alias("commit_ts_ms"),
        (F.col("value").isNotNull() & malformed).alias("corrupt"),
        F.col("_env.op").isNotNull().alias("parse_ok"),
    )


def image(op: Column | None = None) -> Column:
    """The row image of a change: ``after``, or ``before`` for a delete (a VARIANT)."""
    op = op if op is not None else get("$.op")
    return F.when(op == "d", F.variant_get(F.col(DOC), "$.before", "variant")).otherwise(
        F.variant_get(F.col(DOC), "$.after", "variant")
    )


def is_json_string(v: Column) -> Column:
    """True when a VARIANT holds a JSON string (as opposed to a number, object, ...)."""
    return F.schema_of_variant(v) == F.lit("STRING")


def change_schema(fields: dict[str, str]) -> str:
    """DDL of an envelope whose row images have the given typed members."""
    image = "struct<" + ", ".join(f"`{n}`: {t}" for n, t in fields.items()) + ">"
    return (
        f"before: {image}, after: {image}, op: string, ts_ms: bigint, "
        "source: struct<lsn: bigint, file: string, pos: bigint, ts_ms: bigint>"
    )


def valid_changes(messages: DataFrame, topic: str, fields: dict[str, str]) -> DataFrame:
    """Valid changes of one topic, with typed image fields.

    Valid means the value is a JSON object whose ``op`` is one of c, r, u, d;
    tombstones, malformed values and anything else are left out. ``fields``
    maps image member names to SQL types; each value is parsed once, straight
    into those types (JSON numbers into decimals exactly, text left as sent),
    and a member that does not convert becomes null without losing the rest of
    the row. The image is ``after``, or ``before`` for a delete. Replays stay
    as separate rows; callers that need each change once key on the source
    position.
    """
    parsed = with_object(messages.where(F.col("topic") == topic), "_env", value_text(F.col("value")), change_schema(fields))
    op = F.col("_env.op")
    img = F.when(op == "d", F.col("_env.before")).otherwise(F.col("_env.after"))
    return parsed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        op.alias("op"),
        F.col("_env.ts_ms").alias("event_ts_ms"),
        F.col("_env.source.lsn").alias("lsn"),
        F.col("_env.source.file").alias("source_file"),
        F.col("_env.source.pos").alias("source_pos"),
        F.col("_env.source.ts_ms").alias("commit_ts_ms"),
        *[img[name].alias(name) for name in fields],
    ).where(F.col("op").isin(CHANGE_OPS))


def image_documents(messages: DataFrame, topic: str) -> DataFrame:
    """Valid changes of one topic with the row image as a VARIANT (``_image``).

    For checks that need each member's JSON type or its text exactly as sent,
    such as contract validation; typed reads use ``valid_changes``.
    """
    parsed = with_document(messages.where(F.col("topic") == topic))
    op = get("$.op")
    return parsed.select(
        "topic", "partition", "offset", "timestamp", op.alias("op"),
        get("$.source.lsn", "bigint").alias("lsn"), image(op).alias("_image"),
    ).where(F.col("op").isin(CHANGE_OPS))
