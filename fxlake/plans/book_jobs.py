"""The trading book by day, its risk, and the table behind a dashboard."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from fxlake.operators import book, track_record, valuations
from fxlake.plans.common import table, trades_from_archive
from fxlake.plans.rate_jobs import rate_history
from fxlake.session import materialize, work_root
from fxlake.sinks.catalog import TableRef, read_current, replace_table
from fxlake.sources import documents


def daily_currency_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return book.daily_positions(trades_from_archive(spark, data_dir, book.BOOK_COLUMNS), rate_history(spark, data_dir))


def book_value_at_risk(spark: SparkSession, data_dir: str, tail: float = 0.05) -> DataFrame:
    history = rate_history(spark, data_dir)
    positions = book.daily_positions(trades_from_archive(spark, data_dir, book.BOOK_COLUMNS), history)
    return book.value_at_risk(materialize(positions), history, tail)


def fifo_realized_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return book.realized_profit(trades_from_archive(spark, data_dir, book.BOOK_COLUMNS))


def broker_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = trades_from_archive(spark, data_dir, ["timestamp", "broker", "status", "arrived_at"])
    return track_record.broker_track_record(trades)


def trade_valuation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings the stored history of valuations up to date with all trades and rate documents."""
    trades = trades_from_archive(spark, data_dir, ["timestamp", "base_currency", "volume", "arrived_at"])
    candidates = materialize(documents.fx_rate_candidates(table(spark, data_dir, "rate_docs")))
    ref = _table_of(spark, data_dir, "valuation_history")
    replace_table(spark, ref, valuations.valuation_history(trades, candidates))
    return read_current(spark, ref)


def _table_of(spark: SparkSession, data_dir: str, name: str) -> TableRef:
    source = f"{zlib.crc32(data_dir.rstrip('/').encode()):08x}"
    return TableRef(f"fx_book_{source}", name, f"{work_root(spark)}/book_{source}/{name}")


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the dashboard's table anew and returns it.  Readers see the former table until
    the new one is complete."""
    trades = trades_from_archive(spark, data_dir, ["timestamp", "region", "base_currency", "status", "broker", "volume"])
    ref = _table_of(spark, data_dir, "daily_activity")
    replace_table(spark, ref, book.activity_summary(trades, rate_history(spark, data_dir)))
    return read_current(spark, ref)
