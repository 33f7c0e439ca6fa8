"""Reports over landed trades.

Each function takes the landed trade table (or any DataFrame with its columns)
and returns a small result.  Grouped sums and counts are combined map-side before
the shuffle, so a hot currency pair or broker never lands whole on one task;
windows run only over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.time_keys import hour_start, ingest_hour_start, seconds_between
from fxlake.operators.lookups import attach_code_description, bounded_broadcast, code_descriptions, trim_space
from fxlake.session import materialize

FILLED = "FILLED"
REJECTED_STATUSES = ["REJECTED", "REJECTED_EXPIRED"]
VALID_STATUSES = ["NEW", "PENDING_NEW", "FILLED", "REJECTED", "REJECTED_EXPIRED", "RFQ"]


def _is_filled() -> Column:
    return F.col("status") == F.lit(FILLED)


def _is_rejected() -> Column:
    return F.col("status").isin(REJECTED_STATUSES)


def trade_date() -> Column:
    return F.to_date("timestamp")


def filled_notional_by_pair(trades: DataFrame) -> DataFrame:
    """Filled trade count, base volume and target-currency notional per pair."""
    return (
        trades.where(_is_filled() & F.col("currency_pair").isNotNull())
        .groupBy("currency_pair")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum("volume").alias("base_volume"),
            F.sum(F.col("volume") * F.col("current_rate")).alias("target_notional"),
        )
    )


def hourly_volume_by_pair(trades: DataFrame) -> DataFrame:
    """Trades, volume and filled volume per trade hour and pair."""
    return (
        trades.where(F.col("timestamp").isNotNull() & F.col("currency_pair").isNotNull())
        .groupBy(hour_start(F.col("timestamp")).alias("trade_hour"), "currency_pair")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
            F.coalesce(F.sum(F.when(_is_filled(), F.col("volume"))), F.lit(0)).alias("filled_volume"),
        )
    )


def broker_daily_activity(trades: DataFrame) -> DataFrame:
    """Trades, fills, rejections and fill rate per trimmed broker and trade date."""
    return (
        trades.where(F.col("timestamp").isNotNull() & F.col("broker").isNotNull())
        .groupBy(trim_space(F.col("broker")).alias("broker"), trade_date().alias("trade_date"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count_if(_is_filled()).alias("filled"),
            F.count_if(_is_rejected()).alias("rejected"),
        )
        .withColumn("fill_rate", F.col("filled") / F.col("trades"))
    )


def rejection_reasons_by_broker(trades: DataFrame, trade_codes: DataFrame) -> DataFrame:
    """Rejected trades per trimmed broker and trade code, with the code's text and
    the code's share of the broker's rejections."""
    counts = (
        trades.where(_is_rejected() & F.col("broker").isNotNull())
        .groupBy(trim_space(F.col("broker")).alias("broker"), "trade_code")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
    with_text = attach_code_description(counts, trade_codes)
    share = F.col("rejected") / F.sum("rejected").over(Window.partitionBy("broker"))
    return with_text.select("broker", "trade_code", "rejected", "description", share.alias("share_of_broker"))


def _share_of_all(count_col: str, *partition: str) -> Column:
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition))


def exchange_share(trades: DataFrame) -> DataFrame:
    """Trades and share of all trades per exchange name and code as carried."""
    counts = trades.groupBy(
        F.col("stock_exchange.name").alias("exchange_name"), F.col("stock_exchange.code").alias("exchange_code")
    ).agg(F.count(F.lit(1)).alias("trades"))
    # The window runs over one row per distinct venue, not over trades.
    return counts.withColumn("share", _share_of_all("trades"))


def vwap_by_pair_hour(trades: DataFrame) -> DataFrame:
    """Volume-weighted average carried rate per pair and trade hour."""
    return (
        trades.where(
            F.col("timestamp").isNotNull()
            & F.col("currency_pair").isNotNull()
            & F.col("volume").isNotNull()
            & F.col("current_rate").isNotNull()
        )
        .groupBy("currency_pair", hour_start(F.col("timestamp")).alias("trade_hour"))
        .agg(
            F.sum(F.col("volume") * F.col("current_rate")).alias("_wsum"),
            F.sum("volume").alias("_vsum"),
            F.count(F.lit(1)).alias("trades"),
        )
        .select(
            "currency_pair",
            "trade_hour",
            F.when(F.col("_vsum") != 0, F.col("_wsum") / F.col("_vsum")).alias("vwap"),
            "trades",
        )
    )


def rate_ohlc_daily(trades: DataFrame) -> DataFrame:
    """Open, high, low and close of the carried rate per pair and trade date.

    Open and close come from ``min_by``/``max_by`` on ``(timestamp, seq_no)``,
    which aggregate map-side instead of sorting each group."""
    order = F.struct("timestamp", "seq_no")
    return (
        trades.where(
            F.col("timestamp").isNotNull() & F.col("currency_pair").isNotNull() & F.col("current_rate").isNotNull()
        )
        .groupBy("currency_pair", trade_date().alias("trade_date"))
        .agg(
            F.min_by("current_rate", order).alias("open"),
            F.max("current_rate").alias("high"),
            F.min("current_rate").alias("low"),
            F.max_by("current_rate", order).alias("close"),
            F.count(F.lit(1)).alias("trades"),
        )
    )


def top_brokers_by_fills(trades: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` brokers by filled trades in each region (ties: broker ascending)."""
    counts = (
        trades.where(_is_filled() & F.col("region").isNotNull() & F.col("broker").isNotNull())
        .groupBy("region", trim_space(F.col("broker")).alias("broker"))
        .agg(F.count(F.lit(1)).alias("filled"))
    )
    rank = F.row_number().over(Window.partitionBy("region").orderBy(F.col("filled").desc(), F.col("broker").asc()))
    return counts.withColumn("rank", rank).where(F.col("rank") <= top).select("region", "rank", "broker", "filled")


# Producer weights of each dimension value, as the trade simulator draws them.
EXPECTED_WEIGHTS = {
    "status": {"NEW": 50, "PENDING_NEW": 30, "FILLED": 15, "REJECTED": 11, "REJECTED_EXPIRED": 3, "RFQ": 25},
    "base_currency": {"GBP": 20, "USD": 54, "AUD": 7, "JPY": 11},
    "region": {"APAC": 8, "EMEA": 5, "AMER": 3},
    "volume": {"1000": 1, "5000": 1, "10000": 1, "20000": 1, "50000": 1, "100000": 1},
}


def _expected_share_map() -> Column:
    pairs = []
    for dim, weights in EXPECTED_WEIGHTS.items():
        total = sum(weights.values())
        for value, w in weights.items():
            pairs += [F.lit(f"{dim}\u0000{value}"), F.lit(w / total)]
    return F.create_map(*pairs)


def trade_mix(trades: DataFrame) -> DataFrame:
    """Count, share and the producer's expected share per value of status, base
    currency, region and volume.  Each trade is unpivoted into four
    ``(dimension, value)`` rows that are counted map-side."""
    dims = ["status", "base_currency", "region", "volume"]
    unpivoted = trades.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
        ).alias("kv")
    ).select("kv.dimension", "kv.value")
    counts = unpivoted.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("trades"))
    expected = F.try_element_at(_expected_share_map(), F.concat_ws("\u0000", "dimension", "value"))
    return counts.select(
        "dimension",
        "value",
        "trades",
        _share_of_all("trades", "dimension").alias("share"),
        F.when(F.col("value").isNotNull(), expected).alias("expected_share"),
    )


def late_arrival_report(trades: DataFrame, late_after_seconds: int = 300) -> DataFrame:
    """Per ingestion hour: trades, late trades, trades stamped before the hour and
    the greatest lag.  Late trades land in the hour they arrive."""
    hour = hour_start(F.col("arrived_at"))
    lag = seconds_between(F.col("arrived_at"), F.col("timestamp"))
    return (
        trades.select(hour.alias("ingest_hour_start"), lag.alias("lag"), "timestamp")
        .groupBy("ingest_hour_start")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count_if(F.col("lag") > late_after_seconds).alias("late_trades"),
            F.count_if(F.col("timestamp") < F.col("ingest_hour_start")).alias("earlier_hour_trades"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def code_description_drift(trades: DataFrame, trade_codes: DataFrame) -> DataFrame:
    """Every (code, text) pair carried in trades' code tables, with how many trades
    carry it, when it was first and last seen and whether the code list agrees."""
    carried = (
        trades.select(F.explode("trade_code_dict").alias("code", "description"), "timestamp")
        .groupBy("code", "description")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    listed = bounded_broadcast(
        code_descriptions(trade_codes).select(
            F.col("code").alias("_lc"), F.col("description").alias("_ld"), F.lit(True).alias("_listed")
        )
    )
    joined = carried.join(
        listed, (carried["code"] == listed["_lc"]) & (carried["description"] == listed["_ld"]), "left"
    )
    return joined.select(
        "code", "description", "trades", "first_seen", "last_seen", F.coalesce("_listed", F.lit(False)).alias("matches_list")
    )


def describe_trade_codes(trades: DataFrame, trade_codes: DataFrame) -> DataFrame:
    """Each trade's code with its listed text and the text its own code table carries."""
    carried = F.try_element_at(F.col("trade_code_dict"), F.col("trade_code"))
    base = trades.select("seq_no", "trade_code", carried.alias("carried_description"))
    return attach_code_description(base, trade_codes).select(
        "seq_no", "trade_code", "description", "carried_description"
    )


def rate_outlier_flags(trades: DataFrame, max_deviation: float = 0.02) -> DataFrame:
    """Trades whose carried rate is more than ``max_deviation`` (relative) away from
    the median carried rate of the same pair and trade date.  Equal rates are counted
    first, so a busy pair brings one row per distinct rate to its median."""
    base = trades.where(
        F.col("timestamp").isNotNull() & F.col("currency_pair").isNotNull() & F.col("current_rate").isNotNull()
    ).select("seq_no", "currency_pair", "current_rate", trade_date().alias("_d"))
    counted = base.groupBy("currency_pair", "_d", "current_rate").agg(F.count(F.lit(1)).alias("_n"))
    medians = counted.groupBy("currency_pair", "_d").agg(
        F.percentile("current_rate", 0.5, F.col("_n")).alias("median_rate")
    )
    medians = bounded_broadcast(materialize(medians))
    deviation = F.try_divide(F.abs(F.col("current_rate") - F.col("median_rate")), F.col("median_rate"))
    return (
        base.join(medians, ["currency_pair", "_d"])
        .select("seq_no", "currency_pair", "current_rate", "median_rate", deviation.alias("deviation"))
        .where(F.col("deviation") > max_deviation)
    )


# Allowed values of the trade record, as the producer defines them.
ALLOWED_REGIONS = ["APAC", "EMEA", "AMER"]
ALLOWED_BASES = ["GBP", "USD", "AUD", "JPY"]
ALLOWED_VOLUMES = [1000, 5000, 10000, 20000, 50000, 100000]
ALLOWED_CODES = [f"FXA_{i:02d}" for i in range(11)]
PENDING_CODE = "FXA_10"
SUBMITTED_CODE = "FXA_00"


def contract_violations(
    regions: list[str] = ALLOWED_REGIONS,
    bases: list[str] = ALLOWED_BASES,
    statuses: list[str] = VALID_STATUSES,
    volumes: list[int] = ALLOWED_VOLUMES,
    codes: list[str] = ALLOWED_CODES,
) -> Column:
    """Names of the rules a trade breaks, in a fixed order; null values break rules."""

    def breaks(c: Column, allowed: list) -> Column:
        return ~F.coalesce(c.isin(allowed), F.lit(False))

    status_ok = F.coalesce(F.col("status").isin(statuses), F.lit(False))
    code_ok = F.coalesce(F.col("trade_code").isin(codes), F.lit(False))
    wrong_code = (
        (F.col("status") == "PENDING_NEW") & (F.col("trade_code") != PENDING_CODE)
    ) | (F.col("status").isin("NEW", "FILLED", "RFQ") & (F.col("trade_code") != SUBMITTED_CODE))
    pair_ok = F.coalesce(F.col("currency_pair") == F.concat("base_currency", "target_currency"), F.lit(False))
    return F.array_compact(
        F.array(
            F.when(breaks(F.col("region"), regions), "region"),
            F.when(breaks(F.col("base_currency"), bases), "base_currency"),
            F.when(~status_ok, "status"),
            F.when(breaks(F.col("volume"), volumes), "volume"),
            F.when(~code_ok, "trade_code"),
            F.when(~pair_ok, "currency_pair"),
            F.when(status_ok & code_ok & wrong_code, "code_rule"),
        )
    )


def validate_trade_contract(trades: DataFrame) -> DataFrame:
    """Trades that break at least one rule, with the rule names."""
    return (
        trades.select("seq_no", contract_violations().alias("violations"))
        .where(F.size("violations") > 0)
    )


def export_hourly_summary(trades: DataFrame) -> DataFrame:
    """Trades per trade hour and status as sent."""
    return (
        trades.where(F.col("timestamp").isNotNull())
        .groupBy(hour_start(F.col("timestamp")).alias("trade_hour"), "status")
        .agg(F.count(F.lit(1)).alias("trades"))
    )


def ingest_hour_status_counts(trades: DataFrame) -> DataFrame:
    """Trades per ingest hour (from the partition values) and status."""
    start = ingest_hour_start(F.col("ingest_year"), F.col("ingest_month"), F.col("ingest_day"), F.col("ingest_hour"))
    return trades.groupBy(start.alias("ingest_hour_start"), "status").agg(F.count(F.lit(1)).alias("trades"))


def late_trade_restatement(trades: DataFrame) -> DataFrame:
    """Per arrival date and earlier trade date: the trades that arrived after
    their trade date ended, with their volume and fills.  A report by arrival
    date books these on the wrong day; a report by trade date restates the
    earlier day by exactly these amounts."""
    dated = trades.where(F.col("timestamp").isNotNull()).select(
        F.to_date("arrived_at").alias("arrival_date"), trade_date().alias("trade_date"), "volume", "status"
    )
    return (
        dated.where(F.col("trade_date") < F.col("arrival_date"))
        .groupBy("arrival_date", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
            F.count_if(_is_filled()).alias("filled"),
        )
    )
