"""Forecast and rejection model over the landed trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.operators import models
from fxlake.plans.common import trades_from_archive


def hourly_volume_forecast(spark: SparkSession, data_dir: str, forecast_day: str = "2025-03-02") -> DataFrame:
    trades = trades_from_archive(spark, data_dir, ["timestamp"])
    return models.forecast_hourly_trades(trades, forecast_day)


def rejection_model(spark: SparkSession, data_dir: str, train_before: str = "2025-02-24 00:00:00") -> DataFrame:
    columns = ["status", "timestamp", "broker", "currency_pair", "volume", "region"]
    return models.score_rejections(trades_from_archive(spark, data_dir, columns), train_before)
