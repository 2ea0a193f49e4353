"""Strict ISO-8601 timestamp parsing.

Spark's own string-to-timestamp cast accepts many loose forms (a bare year, a
bare date, zone names). Change images must instead follow one shape:
``yyyy-MM-dd``, ``T`` or a space, ``HH:mm:ss``, an optional fraction and an
optional ``Z`` or ``+hh:mm`` offset; text without an offset is UTC. Anything
else, including impossible dates, becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_pattern(separators: str = "T ") -> str:
    """Regular expression for the accepted shapes, with the given date-time separators."""
    return (
        r"^\d{4}-\d{2}-\d{2}[" + separators + r"]\d{2}:\d{2}:\d{2}(\.\d{1,9})?"
        r"(Z|[+-]\d{2}:\d{2})?\z"
    )


def parse_iso_timestamp(text: Column, separators: str = "T ") -> Column:
    """Parse ISO-8601 text to TIMESTAMP; malformed, empty or null text gives null.

    The session time zone must be UTC so that text without an offset means UTC.
    """
    return F.when(text.rlike(iso_pattern(separators)), text.try_cast("timestamp"))


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to TIMESTAMP."""
    return F.timestamp_millis(ms)
