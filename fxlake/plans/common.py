"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.operators.decode import landed_trades
from fxlake.session import use_utc
from fxlake.sources.tables import read_messages, read_table


def trades_from_archive(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The trades the ingest lands from the stream archive in ``data_dir``, as a
    batch plan (decode, keep single-object payloads, one row per ``seq_no``).

    Reports accept any DataFrame with the landed table's columns; pass
    ``spark.table(<catalogued trades>)`` to report on an already landed table.
    ``columns`` lists the landed columns the report reads; only those payload
    fields are decoded."""
    use_utc(spark)
    return landed_trades(read_messages(spark, data_dir), columns)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)
