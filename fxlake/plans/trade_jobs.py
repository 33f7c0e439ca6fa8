"""Reports over the landed trades of a stream archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.operators import profile, sketches, trade_reports
from fxlake.operators.decode import TRADE_COLUMNS
from fxlake.operators.lookups import attach_currency_fields
from fxlake.plans.common import table, trades_from_archive

CONTRACT_COLUMNS = ["region", "base_currency", "target_currency", "currency_pair", "status", "volume", "trade_code"]


def hourly_volume_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_reports.hourly_volume_by_pair(
        trades_from_archive(spark, data_dir, ["timestamp", "currency_pair", "volume", "status"])
    )


def broker_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_reports.broker_daily_activity(trades_from_archive(spark, data_dir, ["timestamp", "broker", "status"]))


def rejection_reasons_by_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_reports.rejection_reasons_by_broker(
        trades_from_archive(spark, data_dir, ["status", "broker", "trade_code"]), table(spark, data_dir, "trade_codes")
    )


def exchange_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_reports.exchange_share(trades_from_archive(spark, data_dir, ["stock_exchange"]))


def vwap_by_pair_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_reports.vwap_by_pair_hour(
        trades_from_archive(spark, data_dir, ["timestamp", "currency_pair", "volume", "current_rate"])
    )


def rate_ohlc_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_reports.rate_ohlc_daily(trades_from_archive(spark, data_dir, ["timestamp", "currency_pair", "current_rate"]))


def top_brokers_by_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_reports.top_brokers_by_fills(trades_from_archive(spark, data_dir, ["status", "region", "broker"]))


def trade_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_reports.trade_mix(
        trades_from_archive(spark, data_dir, ["status", "base_currency", "region", "volume"])
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_reports.late_arrival_report(trades_from_archive(spark, data_dir, ["arrived_at", "timestamp"]))


def code_description_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_reports.code_description_drift(
        trades_from_archive(spark, data_dir, ["trade_code_dict", "timestamp"]), table(spark, data_dir, "trade_codes")
    )


def describe_trade_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_reports.describe_trade_codes(
        trades_from_archive(spark, data_dir, ["trade_code", "trade_code_dict"]), table(spark, data_dir, "trade_codes")
    )


def validate_trade_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_reports.validate_trade_contract(trades_from_archive(spark, data_dir, CONTRACT_COLUMNS))


def rate_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_reports.rate_outlier_flags(
        trades_from_archive(spark, data_dir, ["timestamp", "currency_pair", "current_rate"])
    )


def profile_landed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = [c for c in TRADE_COLUMNS if c not in {"trade_code_dict", "stock_exchange"}]
    trades = trades_from_archive(spark, data_dir, columns)
    return profile.profile_columns(trades, columns)


def currency_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = trades_from_archive(spark, data_dir, ["base_currency", "target_currency"])
    out = attach_currency_fields(
        trades, table(spark, data_dir, "currencies"), "symbol",
        {"base_currency": "base", "target_currency": "target"},
    )
    return out.select("seq_no", "base_symbol", "target_symbol")


def currency_name(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = trades_from_archive(spark, data_dir, ["base_currency", "target_currency"])
    out = attach_currency_fields(
        trades, table(spark, data_dir, "currencies"), "name",
        {"base_currency": "base", "target_currency": "target"},
    )
    return out.select("seq_no", "base_name", "target_name")


def approx_distinct_phones_per_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_phones_per_broker(trades_from_archive(spark, data_dir, ["broker", "broker_phone"]))


def approx_ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_ingest_lag_percentiles(trades_from_archive(spark, data_dir, ["arrived_at", "timestamp"]))


def approx_notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_notional_quantiles(
        trades_from_archive(spark, data_dir, ["currency_pair", "volume", "current_rate"])
    )


def approx_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.top_pairs(trades_from_archive(spark, data_dir, ["currency_pair"]))


def late_trade_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_reports.late_trade_restatement(
        trades_from_archive(spark, data_dir, ["arrived_at", "timestamp", "volume", "status"])
    )
