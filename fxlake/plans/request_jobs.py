"""Execution requests and how they compare with landed trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators import requests
from fxlake.plans.common import table, trades_from_archive
from fxlake.session import new_run_dir


def expand_exec_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.expand_requests(table(spark, data_dir, "exec_requests"))


def total_trades_requested(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.requested_per_day(table(spark, data_dir, "exec_requests"))


def request_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.load_by_hour(table(spark, data_dir, "exec_requests"))


def hourly_request_vs_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.requested_vs_landed_by_hour(
        table(spark, data_dir, "exec_requests"), trades_from_archive(spark, data_dir, ["timestamp"])
    )


def request_size_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.size_reconciliation(
        table(spark, data_dir, "exec_requests"), trades_from_archive(spark, data_dir, ["total_trades"])
    )


def trace_to_requests(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Stores every trade with its request below ``folder``, those of none in a part of their
    own (``requested=false``), and returns the stored trades."""
    traced = requests.trace_requests(
        table(spark, data_dir, "exec_requests"), trades_from_archive(spark, data_dir, ["timestamp", "total_trades"])
    )
    traced.withColumn("requested", F.col("request_id").isNotNull()).write.partitionBy("requested").parquet(folder)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in traced.schema.fields)
    return spark.read.schema(f"{schema}, requested boolean").parquet(folder)


def request_delivery_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which requests got fewer or more trades than they asked for."""
    traced = trace_to_requests(spark, data_dir, new_run_dir(spark, "traced_trades"))
    return requests.delivery_by_request(table(spark, data_dir, "exec_requests"), traced.where("requested"))
