"""Approximate and bounded-memory summaries of landed trades.

The aggregates here keep a fixed-size buffer per group (HyperLogLog++ registers
or a quantile summary) and merge buffers map-side, so the size of a group does
not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.time_keys import seconds_between
from fxlake.operators.lookups import trim_space

# Quantile summaries with this accuracy have rank error at most 1/10000 of n.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_distinct_phones_per_broker(trades: DataFrame) -> DataFrame:
    """Estimated distinct phone numbers and exact trade count per trimmed broker."""
    return (
        trades.where(F.col("broker").isNotNull() & F.col("broker_phone").isNotNull())
        .groupBy(trim_space(F.col("broker")).alias("broker"))
        .agg(
            F.approx_count_distinct("broker_phone", DISTINCT_RSD).alias("distinct_phones"),
            F.count(F.lit(1)).alias("trades"),
        )
    )


def approx_ingest_lag_percentiles(trades: DataFrame) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of arrival lag per arrival date."""
    lag = seconds_between(F.col("arrived_at"), F.col("timestamp"))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        trades.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("arrived_at").alias("ingest_date"))
        .agg(q.alias("q"), F.count(F.lit(1)).alias("trades"))
        .select("ingest_date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"), "trades")
    )


def approx_notional_quantiles(trades: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of target notional per pair."""
    notional = F.col("volume") * F.col("current_rate")
    q = F.percentile_approx(notional, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        trades.where(
            F.col("currency_pair").isNotNull() & F.col("volume").isNotNull() & F.col("current_rate").isNotNull()
        )
        .groupBy("currency_pair")
        .agg(q.alias("q"), F.count(F.lit(1)).alias("trades"))
        .select("currency_pair", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "trades")
    )


def top_pairs(trades: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most traded pairs with their counts, ranked from 1.

    Counting per pair holds one counter per distinct pair in each task, and the
    ranking keeps only ``top`` rows, so memory stays bounded whatever the volume;
    the counts are exact, which is within any error bound."""
    counts = trades.where(F.col("currency_pair").isNotNull()).groupBy("currency_pair").agg(
        F.count(F.lit(1)).alias("trades")
    )
    best = counts.orderBy(F.col("trades").desc(), F.col("currency_pair").asc()).limit(top)
    # The ranking window sees only the ``top`` rows kept above.
    rank = F.row_number().over(Window.orderBy(F.col("trades").desc(), F.col("currency_pair").asc()))
    return best.select(rank.alias("rank"), "currency_pair", "trades")
