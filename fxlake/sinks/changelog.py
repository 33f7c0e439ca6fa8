"""A keyed result table fed by a streaming aggregation in update mode.

Each micro-batch appends the rows it changed, tagged with the batch id.  The
current table is the newest version of each key.  Replaying a batch appends the
same rows again under the same id, so the current table does not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxlake.sinks.catalog import read_if_there


def start_changelog(
    updates: DataFrame,
    path: str,
    checkpoint_location: str,
    output_mode: str = "update",
    available_now: bool = True,
    trigger_interval: str = "20 seconds",
) -> StreamingQuery:
    """Starts ``updates`` writing each batch's changed rows to ``path``."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    writer = updates.writeStream.outputMode(output_mode).foreachBatch(append).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def current_rows(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The newest version of every key in a changelog folder."""
    log = read_if_there(spark, path, f"{schema}, _batch bigint")
    if log is None:
        return spark.createDataFrame([], schema)
    columns = [c for c in log.columns if c != "_batch"]
    values = [c for c in columns if c not in keys]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in columns])


def run_to_completion(
    spark: SparkSession, updates: DataFrame, run_dir: str, keys: list[str], output_mode: str = "update"
) -> DataFrame:
    """Runs ``updates`` over all available input and returns the final table."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in updates.schema.fields)
    query = start_changelog(updates, f"{run_dir}/changes", f"{run_dir}/_checkpoint", output_mode)
    query.awaitTermination()
    return current_rows(spark, f"{run_dir}/changes", keys, schema)
