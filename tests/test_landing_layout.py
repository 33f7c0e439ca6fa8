"""The tasks that write landed rows stay small however many rows come."""

from __future__ import annotations

from pyspark.sql import functions as F

from fxlake.functions.time_keys import INGEST_KEYS, ingest_time_columns
from fxlake.sinks import catalog


def test_more_rows_are_written_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(catalog, "ROWS_PER_TASK", 10)
    hours = 4 * spark.sparkContext.defaultParallelism
    at = F.timestamp_seconds(F.lit(1_738_540_800) + F.col("seq_no") % hours * 3600)
    rows = spark.range(10 * hours).withColumnRenamed("id", "seq_no").withColumns(ingest_time_columns(at))
    laid_out = catalog.spread_for_write(rows, catalog.partition_sizes(rows))
    tasks = laid_out.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows"), F.count_distinct(*INGEST_KEYS).alias("hours"))
    found = tasks.collect()
    assert len(found) == hours
    assert {(r.rows, r.hours) for r in found} == {(10, 1)}
