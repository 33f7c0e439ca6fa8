"""Stored input tables, one Parquet dataset per name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_COLUMNS = ["seq_no", "shard_id", "stream_key", "arrived_at", "payload"]

MESSAGE_SCHEMA = "seq_no bigint, shard_id string, stream_key string, arrived_at timestamp, payload string"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one stored table."""
    return spark.read.parquet(table_path(data_dir, name))


def spread_small_input(df: DataFrame) -> DataFrame:
    """``df`` spread over every core when its scan yields fewer partitions than
    the cluster runs in parallel.  A scan has that few partitions only when its
    input is below parallelism x split size, so the extra shuffle stays small;
    a large input keeps the scan's own partitioning and pays no shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived trade stream as a batch DataFrame of stream records.  Decoding
    JSON is the costly step, so a small archive is first spread over all cores."""
    return spread_small_input(read_table(spark, data_dir, "trade_messages").select(*MESSAGE_COLUMNS))


def stream_messages(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The archived trade stream replayed as a streaming source, earliest record first.

    In production the same columns come from the stream broker's connector
    (``spark.readStream.format(<connector>)``) normalised to
    ``seq_no, shard_id, stream_key, arrived_at, payload``; files are the source
    that can run anywhere.  The table may be one file or a folder of part files.
    """
    return _stream_records(spark, _message_files(data_dir), None, max_files_per_trigger)


def _message_files(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/trade_messages*.parquet"


def message_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, length, modificationTime`` of the files that ``stream_messages`` reads.  Their
    content is not opened."""
    return spark.read.format("binaryFile").load(_message_files(data_dir)).select("path", "length", "modificationTime")


def stream_parquet_files(
    spark: SparkSession, folder: str, name_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream records from the Parquet files of ``folder`` whose names match
    ``name_glob``, oldest first; files added later are picked up as they land."""
    return _stream_records(spark, folder, name_glob, max_files_per_trigger)


def _stream_records(spark: SparkSession, path: str, name_glob: str | None, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*MESSAGE_COLUMNS)
