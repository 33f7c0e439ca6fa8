"""Reports on the live trade stream.

Every report decodes payloads exactly as the ingest does and leaves out redelivered copies.
State is bounded by a watermark: windows and sequence numbers leave it once no record that a
report would count can come any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.time_keys import seconds_between
from fxlake.operators.decode import trades_from_records
from fxlake.operators.lookups import trim_space
from fxlake.streaming.ingest import deduplicated


# How far behind a shard may be read; records are kept by the stream for a day.
SHARD_LAG_SECONDS = 86_400


def decoded_stream(records: DataFrame) -> DataFrame:
    """Streaming trades: one per distinct ``seq_no`` with a single-object payload."""
    return trades_from_records(deduplicated(records))


def decoded_records(records: DataFrame) -> DataFrame:
    """Streaming trades decoded but not yet de-duplicated; event-time reports
    de-duplicate under their own trade-time watermark (a query has one)."""
    return trades_from_records(records)


def _minute_counts(trades: DataFrame, key: str, max_lag_seconds: int) -> DataFrame:
    """Trades and volume per minute of trade time and ``key``, of trades that arrive within
    ``max_lag_seconds``: ``closes_at, minute, <key>, trades, volume``.

    The watermark follows the lesser of trade and arrival time, so a trade stamped in the
    future does not close windows, and it allows for shards that lag by up to a day.  Once it
    passes ``closes_at``, the row is final and leaves the state.  A trade stamped in the future
    counts in the window of its arrival, so a minute may have several rows to add up."""
    kept = trades.where(F.col(key).isNotNull() & F.col("timestamp").isNotNull()).where(
        seconds_between(F.col("arrived_at"), F.col("timestamp")) <= max_lag_seconds
    )
    clocked = kept.withColumn("clock", F.least("timestamp", "arrived_at"))
    if trades.isStreaming:
        horizon = f"{SHARD_LAG_SECONDS + max_lag_seconds} seconds"
        clocked = clocked.withWatermark("clock", horizon).dropDuplicatesWithinWatermark(["seq_no"])
    else:
        clocked = clocked.dropDuplicates(["seq_no"])
    counts = clocked.groupBy(F.window("clock", "1 minute").alias("w"), F.date_trunc("minute", "timestamp").alias("minute"), key).agg(
        F.count(F.lit(1)).alias("trades"), F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume")
    )
    return counts.select(F.col("w.end").alias("closes_at"), "minute", key, "trades", "volume")


def windowed_trade_counts(trades: DataFrame, max_lag_seconds: int = 600) -> DataFrame:
    """Trades and volume per one-minute window of trade time and pair.  ``trades`` are decoded
    records (see :func:`decoded_records`)."""
    counts = _minute_counts(trades, "currency_pair", max_lag_seconds)
    end = F.col("minute") + F.expr("INTERVAL 1 MINUTE")
    return counts.select("closes_at", F.col("minute").alias("window_start"), end.alias("window_end"), "currency_pair", "trades", "volume")


def base_volume_by_minute(trades: DataFrame, max_lag_seconds: int = 7200) -> DataFrame:
    """Trades and volume per minute of trade time and base currency."""
    return _minute_counts(trades, "base_currency", max_lag_seconds)


def sliding(minutes: DataFrame, length: int = 5) -> DataFrame:
    """Counts per minute as windows of ``length`` minutes that start on every minute."""
    first = F.col("minute") - F.make_interval(mins=F.lit(length - 1))
    windows = minutes.withColumn("window_start", F.explode(F.sequence(first, F.col("minute"), F.expr("INTERVAL 1 MINUTE"))))
    return added_up(windows, ["window_start", "base_currency"])


def added_up(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("trades").alias("trades"), F.sum("volume").alias("volume"))


def joined_sessions(partials: DataFrame) -> DataFrame:
    """Sessions from parts of them: what overlaps or follows within five minutes is one."""
    order = Window.partitionBy("broker").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.when(F.coalesce(F.col("session_start") <= reached, F.lit(False)), 0).otherwise(1)
    numbered = partials.withColumn("first", first).withColumn("number", F.sum("first").over(order))
    return numbered.groupBy("broker", "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("trades").alias("trades")
    ).drop("number")


# A trade exactly five minutes after the previous one continues the session; the
# extra microsecond makes the gap inclusive and is removed from the session end.
SESSION_GAP = "5 minutes 1 microsecond"


def broker_sessions(trades: DataFrame) -> DataFrame:
    """Activity sessions per trimmed broker: trades more than five minutes apart start a new
    session.  ``trades`` are stored, one per ``seq_no``: on a stream, late trades could always
    join sessions that were over.

    Sessions are found per broker and hour, then joined, so no task holds more than an hour
    of a busy broker's trades."""
    kept = trades.where(F.col("timestamp").isNotNull() & F.col("broker").isNotNull()).withColumn(
        "broker", trim_space(F.col("broker"))
    )
    parts = kept.groupBy("broker", F.date_trunc("hour", "timestamp").alias("hour"), F.session_window("timestamp", SESSION_GAP).alias("s")).agg(
        F.count(F.lit(1)).alias("trades")
    )
    end = F.col("s.end") - F.expr("INTERVAL 1 MICROSECOND")
    return joined_sessions(parts.select("broker", F.col("s.start").alias("session_start"), end.alias("session_end"), "trades"))


def running_fill_totals(trades: DataFrame) -> DataFrame:
    """Filled trades and volume per base currency, updated as trades land.
    State holds one row per base currency."""
    return (
        trades.where(F.col("status") == "FILLED")
        .groupBy("base_currency")
        .agg(F.count(F.lit(1)).alias("filled_trades"), F.sum("volume").alias("_v"))
        .select("base_currency", "filled_trades", F.coalesce("_v", F.lit(0)).cast("bigint").alias("filled_volume"))
    )
