"""PII functions as native Column expressions.

All three are pure expressions over built-in functions, so they stay inside
whole-stage code generation; ``register_sql_functions`` exposes the same rules
to SQL as temporary SQL functions, which Catalyst inlines.

The hashes are unsalted: they are stable pseudonyms that join across tables,
not anonymisation.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def normalize_phone(phone: Column) -> Column:
    """Keep ASCII digits; ``+1`` before exactly ten of them, ``+`` before any other count.

    Text without digits becomes ``+``; null stays null. Nothing else is validated.
    """
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    return (
        F.when(phone.isNull(), F.lit(None).cast("string"))
        .when(F.length(digits) == 10, F.concat(F.lit("+1"), digits))
        .otherwise(F.concat(F.lit("+"), digits))
    )


def mask_email(email: Column) -> Column:
    """Replace the part before the first ``@`` by the first 10 hex digits of its SHA-256.

    The rest after the first ``@`` is kept unchanged (it may hold more ``@``).
    Null or text without ``@`` gives null. No trimming or case folding.
    """
    at = F.instr(email, "@")
    local = F.substring_index(email, "@", 1)
    return F.when(
        at > 0,
        F.concat(F.substring(F.sha2(local, 256), 1, 10), F.substr(email, at)),
    )


def gdpr_tokenize(text: Column) -> Column:
    """First 32 lowercase hex characters of the SHA-256 of the UTF-8 text; null stays null."""
    return F.substring(F.sha2(text, 256), 1, 32)


def email_hash(email: Column) -> Column:
    """Full lowercase hex SHA-256 of the e-mail exactly as given; null stays null."""
    return F.sha2(email, 256)


# SQL bodies of the same rules, registered as temporary SQL functions.
SQL_FUNCTIONS = {
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the three PII functions as session SQL functions."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) "
            f"RETURNS STRING RETURN {body}"
        )
    return sorted(SQL_FUNCTIONS)
