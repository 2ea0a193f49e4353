"""Reports over live orders and gold: customers, rankings, rolling windows, cohorts, sketches."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.ranking import top_k
from tidemark.plans.customers import current_customers
from tidemark.plans.orders import daily_aggregate, live_orders
from tidemark.session import prepare, ship_with_tasks
from tidemark.sources.tables import read_messages


def _live(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return live_orders(read_messages(spark, source_dir))


def order_summary(orders: DataFrame) -> DataFrame:
    """Per (customer, currency): live orders, spend, first and last order time."""
    return orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").cast("decimal(18,2)").alias("spend"),
        F.min("placed_at").alias("first_order_at"),
        F.max("placed_at").alias("last_order_at"),
    )


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_summary(_live(spark, source_dir))


def top_customers(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest spend per (country, currency); null spend last."""
    per = orders.where(F.col("customer_id").isNotNull()).groupBy("country", "currency", "customer_id").agg(
        F.sum("total").cast("decimal(18,2)").alias("spend"), F.count(F.lit(1)).alias("orders")
    )
    ranked = top_k(per, ["country", "currency"], [F.desc_nulls_last("spend"), F.asc("customer_id")], k)
    return ranked.select("country", "currency", F.col("rank").cast("int").alias("rank"), "customer_id", "spend", "orders")


def top_customers_by_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_customers(_live(spark, source_dir))


def rolling_7d(gold: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day sums per (country, currency) over calendar days (a range frame)."""
    w = Window.partitionBy("country", "currency").orderBy(F.unix_date("ds")).rangeBetween(-(days - 1), 0)
    return gold.where(F.col("ds").isNotNull()).select(
        "ds", "country", "currency",
        F.sum("gmv").over(w).cast("decimal(18,2)").alias("gmv_7d"),
        F.sum("orders").over(w).cast("bigint").alias("orders_7d"),
        F.count(F.lit(1)).over(w).alias("days_with_orders"),
    )


def gold_rolling_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_7d(daily_aggregate(_live(spark, source_dir)))


def monthly_rollup(orders: DataFrame) -> DataFrame:
    """Monthly totals per (country, currency) plus all-country subtotals per currency.

    Both levels come from one grouping-sets aggregate; distinct customers are
    counted afresh at each level, never summed.
    """
    monthly = orders.where(F.col("ds").isNotNull()).withColumn("month", F.trunc("ds", "month"))
    agg = monthly.groupingSets(
        [["month", "country", "currency"], ["month", "currency"]], "month", "country", "currency"
    ).agg(
        F.grouping("country").alias("_all"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").cast("decimal(18,2)").alias("gmv"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return agg.select(
        "month",
        F.when(F.col("_all") == 1, F.lit("all_countries")).otherwise(F.lit("country")).alias("level"),
        "country", "currency", "orders", "gmv", "unique_customers",
    )


def gold_orders_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_rollup(_live(spark, source_dir))


def retention_cohorts(orders: DataFrame) -> DataFrame:
    """Customers per first-order month still ordering 0, 1, 2, ... months later."""
    active = orders.where(F.col("customer_id").isNotNull() & F.col("ds").isNotNull()).select(
        "customer_id", F.trunc("ds", "month").alias("month")
    ).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = active.join(cohorts, "customer_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    ).groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def customer_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention_cohorts(_live(spark, source_dir))


def segment_daily(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Daily gmv, orders and customers per customer segment and currency."""
    seg = customers.select("customer_id", "segment")
    j = orders.join(seg, "customer_id", "left")
    return j.groupBy("ds", "segment", "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").cast("decimal(18,2)").alias("gmv"),
        F.count_distinct("customer_id").alias("customers"),
    )


def gmv_by_segment_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    messages = read_messages(spark, source_dir)
    return segment_daily(live_orders(messages), current_customers(messages))


def coverage(spark: SparkSession, orders: DataFrame, date_from: date | None, date_to: date | None) -> DataFrame:
    """Every day of ``[date_from, date_to]`` with its live orders, 0 for empty days.

    Without bounds the span of the orders' own days is used. A reversed range
    gives no rows.
    """
    per_day = orders.where(F.col("ds").isNotNull()).groupBy("ds").agg(F.count(F.lit(1)).alias("orders"))
    if date_from is None or date_to is None:
        span = per_day.agg(F.min("ds").alias("a"), F.max("ds").alias("b")).first()
        date_from = date_from or span["a"]
        date_to = date_to or span["b"]
    if date_from is None or date_to is None or date_from > date_to:
        return spark.createDataFrame([], "ds date, orders bigint")
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(date_from), F.lit(date_to))).alias("ds"))
    return spine.join(per_day, "ds", "left").select("ds", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))


def daily_order_coverage(
    spark: SparkSession, source_dir: str, date_from: date | None = None, date_to: date | None = None
) -> DataFrame:
    return coverage(spark, _live(spark, source_dir), date_from, date_to)


def approx_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and HyperLogLog++ distinct customers per (ds, country)."""
    return orders.groupBy("ds", "country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


def approx_distinct_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_customers(_live(spark, source_dir))


def approx_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact counts and approximate p50/p90/p99 of totals per (country, currency).

    ``percentile_approx`` keeps a bounded summary per group, so a huge group
    costs fixed memory; its rank error is at most n / accuracy.
    """
    pct = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return orders.where(F.col("total").isNotNull()).groupBy("country", "currency").agg(
        F.count(F.lit(1)).alias("n"), pct.alias("_p")
    ).select(
        "country", "currency", "n",
        *[F.col("_p")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def approx_order_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_quantiles(_live(spark, source_dir))


ship_with_tasks(__name__)

# Robust z-score above which the model flags a day.
ANOMALY_Z = 3.5
# Smallest residual spread, as a share of the series' typical gmv, so a nearly
# perfect fit does not turn rounding noise into anomalies.
SPREAD_FLOOR = 0.02
# Days that a series needs for a fit of its trend and seven weekdays, each seen twice.
LEAST_DAYS = 14

MODEL_SCHEMA = (
    "ds date, country string, currency string, gmv decimal(18,2), expected double, "
    "residual double, score double, anomalous boolean"
)


def _fit_series(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fit gmv ~ trend + weekday on one series, robustly, and score every day.

    Two passes of least squares; the second drops days whose residual is far
    from the first fit, so anomalies do not bend the model. The score is the
    residual over the robust spread (1.4826 x median absolute deviation, at
    least 2% of the series' median gmv). A series of fewer than ``LEAST_DAYS``
    days is returned without a score and is never anomalous.
    """
    threshold = ANOMALY_Z
    pdf = pdf.sort_values("ds").reset_index(drop=True)
    y = pdf["gmv"].astype(float).to_numpy()
    t = (pd.to_datetime(pdf["ds"]) - pd.Timestamp("1970-01-01")).dt.days.to_numpy().astype(float)
    wd = pd.to_datetime(pdf["ds"]).dt.weekday.to_numpy()
    x = np.column_stack([np.ones_like(t), t - (t.mean() if len(t) else 0.0)] + [(wd == d).astype(float) for d in range(1, 7)])
    expected = np.full(len(y), np.nan)
    score = np.full(len(y), np.nan)
    if len(y) >= LEAST_DAYS:
        keep = np.ones(len(y), dtype=bool)
        for _ in range(2):
            coef, *_ = np.linalg.lstsq(x[keep], y[keep], rcond=None)
            expected = x @ coef
            resid = y - expected
            spread = 1.4826 * np.median(np.abs(resid[keep] - np.median(resid[keep])))
            spread = max(spread, SPREAD_FLOOR * float(np.median(np.abs(y))), 1e-9)
            score = resid / spread
            keep = np.abs(score) <= threshold
    resid = y - expected
    return pd.DataFrame({
        "ds": pdf["ds"], "country": pdf["country"], "currency": pdf["currency"], "gmv": pdf["gmv"],
        "expected": expected, "residual": resid, "score": score,
        "anomalous": np.nan_to_num(np.abs(score), nan=0.0) > threshold,
    })


def gmv_model(gold: DataFrame) -> DataFrame:
    """Per (country, currency) series, a robust trend-and-weekday model of daily gmv.

    A series holds at most one row per day, so each group is small and the
    fit runs per group in pandas on the executors; series are spread by the
    grouping shuffle.
    """
    daily = gold.where(F.col("ds").isNotNull() & F.col("gmv").isNotNull()).select("ds", "country", "currency", "gmv")
    return daily.groupBy("country", "currency").applyInPandas(_fit_series, MODEL_SCHEMA)


def gmv_anomaly_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return gmv_model(daily_aggregate(_live(spark, source_dir)))
