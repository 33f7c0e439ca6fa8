"""Lookups against the reference lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.operators import lookups
from fxlake.plans.common import table


def currency_from_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.currency_from_symbol(table(spark, data_dir, "currencies"))
