"""Order tickets: codes, exchanges, wire records and publishing."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators import tickets
from fxlake.operators.lookups import attach_exchange_code
from fxlake.plans.common import table
from fxlake.plans.rate_jobs import rate_history
from fxlake.session import materialize, new_run_dir
from fxlake.sinks.catalog import TableRef, create_external_table, ensure_database, read_current, table_exists


def assign_trade_code(spark: SparkSession, data_dir: str) -> DataFrame:
    t = table(spark, data_dir, "order_tickets")
    return t.select("ticket_id", tickets.trade_code(F.col("status"), F.col("reject_code")).alias("trade_code"))


def resolve_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    t = table(spark, data_dir, "order_tickets").select("ticket_id", "exchange_name")
    return attach_exchange_code(t, table(spark, data_dir, "exchanges")).select(
        "ticket_id", "exchange_name", "exchange_code"
    )


def _assembled(spark: SparkSession, data_dir: str) -> DataFrame:
    return tickets.assemble_records(
        table(spark, data_dir, "order_tickets"), rate_history(spark, data_dir), table(spark, data_dir, "exchanges")
    )


def assemble_trade_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _assembled(spark, data_dir).select(
        "ticket_id", "current_rate", "currency_pair", "volume_text", "timestamp_text", "trade_code", "exchange_code"
    )


def wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tickets.wire_records(_assembled(spark, data_dir), table(spark, data_dir, "trade_codes"))


def publish_order_tickets(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes one keyed JSON record per ticket to a folder of key and value pairs
    (replacing earlier output there, so each ticket is published once) and returns
    the published records."""
    out = output_dir or new_run_dir(spark, "published_tickets")
    wire_records(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


class FolderSender:
    """Sends records by gathering them and writing each gathered chunk as one Parquet file
    in a shared folder.  Files are named by task and chunk, written under a temporary name
    and moved into place, so a retried task replaces its own files instead of adding
    copies."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.chunk = 0
        self.records: list[tuple[str, str]] = []

    def __call__(self, key: str, value: str) -> None:
        self.records.append((key, value))

    def flush(self) -> None:
        if not self.records:
            return
        context = TaskContext.get()
        part = context.partitionId() if context is not None else 0
        fs, root = pafs.FileSystem.from_uri(self.folder)
        fs.create_dir(root, recursive=True)
        name = f"part-{part:05d}-{self.chunk:05d}"
        staging = f"{root}/.{name}-{uuid.uuid4().hex}.tmp"
        keys, values = zip(*self.records)
        pq.write_table(pa.table({"key": keys, "value": values}), staging, filesystem=fs)
        fs.move(staging, f"{root}/{name}.parquet")
        self.records, self.chunk = [], self.chunk + 1


def with_scheme(spark: SparkSession, path: str) -> str:
    """``path`` as a URI on the file system that Spark itself would use for it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        return f"file://{path.removeprefix('file:')}"
    if "://" in path:
        return path
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    return f"{default.rstrip('/') if default != 'file:///' else 'file://'}{path}"


def publish_with_retry_log(
    spark: SparkSession, data_dir: str, folder: str | None = None, sender_factory: Callable[[], tickets.Sender] | None = None
) -> DataFrame:
    """Publishes the assembled ticket records through a sender with up to 31 tries each and
    returns the stored delivery log (attempts and delivered per ticket).  Records are sent
    while the log is written, once; reading the log sends nothing."""
    target = with_scheme(spark, folder or new_run_dir(spark, "published_records"))
    log = new_run_dir(spark, "delivery_log")
    tickets.publish_with_retry(wire_records(spark, data_dir), sender_factory or (lambda: FolderSender(target))).write.parquet(log)
    return spark.read.parquet(log)


LOG_COLUMNS = {"ticket_id": "bigint", "attempts": "int", "delivered": "boolean"}


def delivery_log(spark: SparkSession, log: TableRef) -> DataFrame:
    """``ticket_id, run, attempts, delivered``: one row per ticket and run that tried it."""
    if not table_exists(spark, log):
        ensure_database(spark, log.database)
        create_external_table(spark, log, LOG_COLUMNS, ["run"])
    return read_current(spark, log).select("ticket_id", F.col("run").cast("int").alias("run"), "attempts", "delivered")


def publish_outstanding(
    spark: SparkSession, records: DataFrame, log: TableRef, sender_factory: Callable[[], tickets.Sender], **settings
) -> None:
    """Publishes the records whose tickets the log does not show as delivered, and logs the run.

    ``settings`` are those of ``publish_with_retry``.  Where nothing is outstanding, nothing is
    sent or logged.  A run that breaks off before its log is complete counts as not made: the
    next one sends its tickets again, with the same file names for a ``FolderSender``."""
    done = delivery_log(spark, log)
    outstanding = materialize(records.join(done.where("delivered").select("ticket_id"), "ticket_id", "left_anti"))
    if outstanding.isEmpty():
        return
    run = (done.agg(F.max("run")).first()[0] or 0) + 1
    sent = tickets.publish_with_retry(outstanding, sender_factory, **settings)
    sent.select(*LOG_COLUMNS).write.mode("overwrite").parquet(f"{log.location}/run={run}")
    spark.sql(f"ALTER TABLE {log.qualified} ADD IF NOT EXISTS PARTITION (run = '{run}')")
