"""Bitcoin price histories, lookups and conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators import bitcoin
from fxlake.plans.common import table, trades_from_archive
from fxlake.session import materialize
from fxlake.sources import documents
from fxlake.sources.tables import spread_small_input


def load_btc_spot_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.btc_spot_quotes(spread_small_input(table(spark, data_dir, "btc_docs")))


def load_btc_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.btc_closes(spread_small_input(table(spark, data_dir, "btc_docs")))


def _spot_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(load_btc_spot_quotes(spark, data_dir))


def _closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(load_btc_closes(spark, data_dir))


def btc_price_history(
    spark: SparkSession, data_dir: str, currency: str = "EUR", start_date: str = "2025-02-01", end_date: str = "2025-02-28"
) -> DataFrame:
    return bitcoin.price_history(load_btc_closes(spark, data_dir), currency, start_date, end_date)


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades_from_archive(spark, data_dir, ["base_currency", "volume", "timestamp", "status"])


def latest_btc_price(spark: SparkSession, data_dir: str) -> DataFrame:
    out = bitcoin.attach_latest_price(_trades(spark, data_dir), _spot_quotes(spark, data_dir))
    return out.select("seq_no", "btc_price")


def btc_close_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    out = bitcoin.attach_close_on_date(_trades(spark, data_dir), _closes(spark, data_dir))
    return out.select("seq_no", "btc_close")


def notional_to_btc_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = bitcoin.attach_latest_price(_trades(spark, data_dir), _spot_quotes(spark, data_dir))
    return out.select("seq_no", bitcoin.amount_to_btc(F.col("volume"), F.col("btc_price"), on_missing="null").alias("btc_amount"))


def notional_to_btc_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    out = bitcoin.attach_close_on_date(_trades(spark, data_dir), _closes(spark, data_dir))
    return out.select("seq_no", bitcoin.amount_to_btc(F.col("volume"), F.col("btc_close"), on_missing="null").alias("btc_amount"))


def btc_to_currency_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = bitcoin.attach_latest_price(_trades(spark, data_dir), _spot_quotes(spark, data_dir))
    coins = bitcoin.stand_in_coins(F.col("volume"))
    return out.select("seq_no", coins.alias("coins"), bitcoin.btc_to_amount(coins, F.col("btc_price"), on_missing="null").alias("amount"))


def btc_to_currency_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    out = bitcoin.attach_close_on_date(_trades(spark, data_dir), _closes(spark, data_dir))
    coins = bitcoin.stand_in_coins(F.col("volume"))
    return out.select("seq_no", coins.alias("coins"), bitcoin.btc_to_amount(coins, F.col("btc_close"), on_missing="null").alias("amount"))


def btc_close_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return bitcoin.close_moving_average(load_btc_closes(spark, data_dir))


def btc_value_of_fills_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return bitcoin.btc_value_of_fills_by_day(_trades(spark, data_dir), _closes(spark, data_dir))


def quote_close_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    return bitcoin.quote_close_divergence(load_btc_spot_quotes(spark, data_dir), load_btc_closes(spark, data_dir))
