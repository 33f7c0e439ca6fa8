"""Stateful reports run on the replayed trade stream until it is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators import rates
from fxlake.operators.decode import trades_from_records
from fxlake.plans.rate_jobs import rate_history, write_rate_history
from fxlake.session import new_run_dir, use_utc
from fxlake.sinks.changelog import run_to_completion
from fxlake.sources.tables import MESSAGE_COLUMNS, MESSAGE_SCHEMA, stream_messages
from fxlake.streaming import reports
from fxlake.streaming.ingest import deduplicated


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return reports.decoded_stream(stream_messages(spark, data_dir))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return reports.decoded_records(stream_messages(spark, data_dir))


def windowed_trade_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and volume per minute and pair.  Only the arrival-lag rule drops trades."""
    updates = reports.windowed_trade_counts(_records(spark, data_dir))
    counts = run_to_completion(spark, updates, new_run_dir(spark, "minute_counts"), ["closes_at", "window_start", "currency_pair"])
    keys = ["window_start", "window_end", "currency_pair"]
    return reports.added_up(counts, keys).select(*keys, "trades", "volume")


def sliding_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute volume per base currency.  Only the arrival-lag rule drops trades."""
    updates = reports.base_volume_by_minute(_records(spark, data_dir))
    return reports.sliding(run_to_completion(spark, updates, new_run_dir(spark, "minute_volume"), ["closes_at", "minute", "base_currency"]))


def broker_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return sessions_until_drained(spark, stream_messages(spark, data_dir), new_run_dir(spark, "broker_sessions"))


def sessions_until_drained(spark: SparkSession, stream: DataFrame, run_dir: str) -> DataFrame:
    """Sessions per broker over a stream of records that is run until drained.  The stream
    stores each record once; sessions are found among all that are stored, so none is late."""
    return reports.broker_sessions(trades_from_records(stored_once(spark, stream, run_dir), fields=["timestamp", "broker"]))


def running_fill_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    updates = reports.running_fill_totals(_stream(spark, data_dir))
    return run_to_completion(spark, updates, new_run_dir(spark, "fill_totals"), ["base_currency"])


def stored_once(spark: SparkSession, stream: DataFrame, run_dir: str) -> DataFrame:
    """Streams the records through de-duplication into a Parquet folder (the file
    sink commits each batch exactly once) and returns the folder's rows."""
    query = (
        deduplicated(stream)
        .writeStream.format("parquet")
        .option("path", f"{run_dir}/records")
        .option("checkpointLocation", f"{run_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{run_dir}/records").select(*MESSAGE_COLUMNS)


def dedupe_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the stream once."""
    use_utc(spark)
    return stored_once(spark, stream_messages(spark, data_dir), new_run_dir(spark, "deduplicated"))


def enrich_trade_stream_with_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joins the trade stream with the stored rate history as of each trade's
    date.  The history is re-read in every micro-batch, so revisions written while
    the stream runs are used from the next batch on."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_rates")
    history_path = f"{run}/rate_history"
    write_rate_history(rate_history(spark, data_dir), history_path)
    out = f"{run}/enriched"

    def enrich(batch: DataFrame, batch_id: int) -> None:
        history = batch.sparkSession.read.parquet(history_path)
        joined = rates.rate_asof(batch.select("seq_no", "base_currency", "target_currency", "timestamp"), history, on_missing="null")
        joined.select("seq_no", "snapshot_date", "rate", F.lit(batch_id).cast("bigint").alias("_batch")).write.mode(
            "append"
        ).parquet(out)

    query = (
        _stream(spark, data_dir)
        .writeStream.foreachBatch(enrich)
        .option("checkpointLocation", f"{run}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # A replayed batch appends the same rows again; keep one per trade.
    return (
        spark.read.parquet(out)
        .groupBy("seq_no")
        .agg(F.max_by(F.struct("snapshot_date", "rate"), "_batch").alias("v"))
        .select("seq_no", "v.snapshot_date", "v.rate")
    )
