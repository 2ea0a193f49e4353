"""Supplier catalog drops: CSV lines to typed rows, and price changes against products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import prepare, run_dir
from tidemark.sources.tables import read_table

CATALOG_FIELDS = ["sku", "name", "category", "price", "currency", "effective_date"]

# Split at a delimiter only where an even number of quotes follows (RFC 4180 quoting).
_OUTSIDE_QUOTES = r'(?=(?:[^"]*"[^"]*")*[^"]*\z)'


def _split_fields(line: Column, sep: Column) -> Column:
    return F.when(sep == ";", F.split(line, ";" + _OUTSIDE_QUOTES, -1)).otherwise(
        F.split(line, "," + _OUTSIDE_QUOTES, -1)
    )


def _clean(field: Column) -> Column:
    """Trim spaces; unquote a quoted field and undouble its quotes; trim again."""
    t = F.trim(field)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), '""', '"')
    return F.trim(F.when(quoted, inner).otherwise(t))


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Typed catalog rows, one per non-empty, non-header line, with a ``valid`` flag.

    The header (line 1, a byte-order mark ignored) names the columns; its
    delimiter is ``;`` when it contains one, else ``,``. A line whose field
    count differs from the header's gets null values; an empty sku or a price
    or date that does not parse makes the line invalid.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.regexp_replace("line", r"^\x{FEFF}", "").alias("_h")
    ).select(
        "file_name",
        F.when(F.col("_h").contains(";"), F.lit(";")).otherwise(F.lit(",")).alias("sep"),
        F.col("_h"),
    ).select(
        "file_name", "sep",
        F.transform(_split_fields(F.col("_h"), F.col("sep")), lambda x: F.lower(_clean(x))).alias("header"),
    )
    body = lines.where((F.col("line_no") > 1) & (F.trim("line") != ""))
    joined = body.join(headers, "file_name", "left")
    fields = F.transform(_split_fields(F.col("line"), F.col("sep")), _clean)
    parsed = joined.withColumn("_f", fields).withColumn(
        "_ok_count", F.size("_f") == F.size("header")
    )

    def field(name: str) -> Column:
        idx = F.array_position(F.col("header"), name)
        return F.when(F.col("_ok_count") & (idx > 0), F.element_at(F.col("_f"), F.greatest(idx, F.lit(1)).cast("int")))

    price_text = F.when(F.col("sep") == ";", F.regexp_replace(field("price"), ",", ".")).otherwise(field("price"))
    date_text = field("effective_date")
    typed = parsed.select(
        "file_name", "line_no", "line",
        field("sku").alias("sku"),
        field("name").alias("name"),
        F.when(field("category") != "", field("category")).alias("category"),
        price_text.try_cast("decimal(12,2)").alias("price"),
        F.upper(field("currency")).alias("currency"),
        F.coalesce(
            F.when(date_text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), date_text.try_cast("date")),
            F.when(date_text.rlike(r"^\d{4}/\d{2}/\d{2}\z"), F.regexp_replace(date_text, "/", "-").try_cast("date")),
        ).alias("effective_date"),
        "_ok_count",
    )
    valid = (
        F.col("_ok_count") & F.coalesce(F.col("sku") != "", F.lit(False))
        & F.col("price").isNotNull() & F.col("effective_date").isNotNull()
    )
    return typed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_ok_count")


CATALOG_COLUMNS = ["file_name", "line_no", "sku", "name", "category", "price", "currency", "effective_date", "valid"]


def catalog_csv_ingest(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Parse all dropped lines; append valid rows to bronze and quarantine the rest with raw text."""
    prepare(spark)
    root = warehouse or run_dir(spark, "catalog_ingest")
    parsed = parse_catalog(read_table(spark, source_dir, "catalog_drops")).checkpoint()
    parsed.where("valid").select(*CATALOG_COLUMNS).write.mode("append").parquet(f"{root}/bronze/catalog")
    parsed.where(~F.col("valid")).select("file_name", "line_no", "line").write.mode("append").parquet(
        f"{root}/quarantine/catalog"
    )
    return parsed.select(*CATALOG_COLUMNS)


def price_changes(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Valid catalog rows matched to products by trimmed sku, with the relative price change."""
    cat = catalog.where("valid").withColumn("_sku", F.trim("sku"))
    prod = products.select("product_id", F.trim("sku").alias("_sku"), F.col("price").alias("old_price"))
    j = cat.join(prod, "_sku")
    pct = F.when(
        F.col("old_price").isNotNull() & (F.col("old_price") != 0),
        (F.col("price") - F.col("old_price")).cast("double") / F.col("old_price").cast("double") * 100.0,
    )
    return j.select(
        "file_name", "line_no", "product_id", "sku", "old_price",
        F.col("price").alias("new_price"), "currency", pct.alias("change_pct"),
    )


def catalog_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    catalog = parse_catalog(read_table(spark, source_dir, "catalog_drops"))
    return price_changes(catalog, read_table(spark, source_dir, "products"))
