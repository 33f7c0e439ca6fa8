"""Catalogued external Parquet tables that grow with the data.

The landed trade table is an external table over a folder, partitioned by the
four ingest keys.  New payload fields become new columns (older files read them
as null); rows are written through the catalog, so new hour partitions are registered and
a partition may lie in a folder of its own.  What a session without a lasting catalog needs
to open the table again, its columns and such folders, is noted below ``_catalog``.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.functions.time_keys import INGEST_KEYS


OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"


@dataclass(frozen=True)
class TableRef:
    """A catalog table and the folder holding its files."""

    database: str
    name: str
    location: str

    @property
    def qualified(self) -> str:
        return f"`{self.database}`.`{self.name}`"


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{_quote(location)}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def table_exists(spark: SparkSession, ref: TableRef) -> bool:
    return spark.catalog.tableExists(f"{ref.database}.{ref.name}")


def read_current(spark: SparkSession, ref: TableRef) -> DataFrame:
    """The table as it is now: a streaming query writes through its own session,
    so this session's cached schema and file listing are refreshed first."""
    spark.catalog.refreshTable(ref.qualified)
    return spark.table(ref.qualified)


def create_external_table(
    spark: SparkSession,
    ref: TableRef,
    columns: dict[str, str],
    partition_keys: list[str],
    compression: str = "gzip",
) -> None:
    """``CREATE TABLE IF NOT EXISTS`` over ``ref.location`` with the given columns
    (partition keys last, as text)."""
    cols = [f"`{n}` {t}" for n, t in columns.items() if n not in partition_keys]
    cols += [f"`{k}` string" for k in partition_keys]
    parts = f" PARTITIONED BY ({', '.join(f'`{k}`' for k in partition_keys)})" if partition_keys else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {ref.qualified} ({', '.join(cols)}) USING parquet "
        f"OPTIONS (compression '{compression}'){parts} LOCATION '{_quote(ref.location)}'"
    )
    _note_columns(spark, ref, columns)


def _note_columns(spark: SparkSession, ref: TableRef, columns: dict[str, str]) -> None:
    noted = spark.createDataFrame([(i, *c) for i, c in enumerate(columns.items())], "place int, name string, type string")
    noted.withColumn("noted_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{ref.location}/_catalog/columns")


def add_missing_columns(spark: SparkSession, ref: TableRef, columns: dict[str, str]) -> list[str]:
    """Adds the columns the table lacks; returns their names."""
    existing = {c.lower() for c in spark.table(ref.qualified).columns}
    new = [(n, t) for n, t in columns.items() if n.lower() not in existing]
    if new:
        spark.sql(f"ALTER TABLE {ref.qualified} ADD COLUMNS ({', '.join(f'`{n}` {t}' for n, t in new)})")
        _note_columns(spark, ref, dict(new))
    return [n for n, _ in new]


def reopen_table(spark: SparkSession, ref: TableRef, partition_keys: list[str]) -> None:
    """Catalogues a table that an earlier session wrote, if this one lacks it."""
    if table_exists(spark, ref):
        return
    noted = read_if_there(spark, f"{ref.location}/_catalog/columns")
    if noted is not None:
        columns = {r.name: r.type for r in noted.orderBy("noted_at", "place").collect()}
    else:
        # Tables landed before columns were noted have them in their files only.
        files = read_if_there(spark, ref.location)
        columns = {f.name: f.dataType.simpleString() for f in files.schema.fields if f.name not in partition_keys} if files is not None else {}
    if columns:
        create_external_table(spark, ref, columns, partition_keys)
        spark.sql(f"ALTER TABLE {ref.qualified} RECOVER PARTITIONS")
        moved = read_if_there(spark, f"{ref.location}/_catalog/partitions")
        if moved is not None:
            newest = F.row_number().over(Window.partitionBy(*partition_keys).orderBy(F.desc("moved_at")))
            _locate(spark, ref, moved.withColumn("place", newest).where("place = 1").collect(), partition_keys)


def _partition(row: Row, keys: list[str]) -> str:
    return f"PARTITION ({', '.join(f'`{k}` = {row[k]!r}' for k in keys)})"


def _locate(spark: SparkSession, ref: TableRef, rows: list[Row], keys: list[str]) -> None:
    for row in rows:
        spark.sql(f"ALTER TABLE {ref.qualified} {_partition(row, keys)} SET LOCATION '{_quote(row.folder)}'")
    spark.catalog.refreshTable(ref.qualified)


def move_partitions(spark: SparkSession, ref: TableRef, moved: dict[tuple, str], keys: list[str] = INGEST_KEYS) -> None:
    """Lets partitions, named by their values, lie in other folders from now on.  Each one
    changes at once: readers see either all its old files or all its new ones.  The old files
    stay where they are and belong to the table's owner."""
    if moved:
        schema = ", ".join(f"{name} string" for name in [*keys, "folder"])
        rows = spark.createDataFrame([(*values, folder) for values, folder in moved.items()], schema)
        rows.withColumn("moved_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{ref.location}/_catalog/partitions")
        _locate(spark, ref, rows.collect(), keys)


def replace_table(spark: SparkSession, ref: TableRef, rows: DataFrame) -> None:
    """Stores ``rows`` as the whole table.  They are written to a new folder below the table's
    location first, so readers see the former table or the new one, never a part."""
    folder = f"{ref.location}/build-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(folder)
    if table_exists(spark, ref):
        spark.sql(f"ALTER TABLE {ref.qualified} SET LOCATION '{_quote(folder)}'")
    else:
        ensure_database(spark, ref.database)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        spark.sql(f"CREATE TABLE {ref.qualified} ({columns}) USING parquet LOCATION '{_quote(folder)}'")
    spark.catalog.refreshTable(ref.qualified)


def read_if_there(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet files at ``path``, or None if nothing was written there yet.  Any other
    failure to read is an error."""
    reader = spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def in_partitions(partitions: Iterable[Sequence[str]], keys: list[str] = INGEST_KEYS) -> Column:
    """Whether a row is in one of the partitions, by their values.  The condition compares the
    partition columns themselves, which the catalog can answer."""
    last = defaultdict(list)
    for values in partitions:
        last[tuple(values[:-1])].append(values[-1])
    found = F.lit(False)
    for first, ends in last.items():
        same = F.col(keys[-1]).isin(sorted(ends))
        for key, value in zip(keys, first):
            same &= F.col(key) == value
        found |= same
    return found


def write_rows(
    spark: SparkSession, ref: TableRef, rows: DataFrame, sizes: dict[tuple, int], keys: list[str] = INGEST_KEYS, overwrite: bool = False
) -> None:
    """Adds ``rows`` to the table, or puts them in place of the partitions that they fall in."""
    table = spark.table(ref.qualified)
    laid_out = spread_for_write(conform(rows, table.columns, dict(table.dtypes)), sizes, keys)
    mode = spark.conf.get(OVERWRITE_MODE_KEY)
    # Inserts read this from the session only.  All other partitions stay.
    spark.conf.set(OVERWRITE_MODE_KEY, "dynamic")
    try:
        laid_out.write.insertInto(ref.qualified, overwrite=overwrite)
    finally:
        spark.conf.set(OVERWRITE_MODE_KEY, mode)
    spark.catalog.refreshTable(ref.qualified)


def partition_sizes(df: DataFrame, keys: list[str] = INGEST_KEYS) -> dict[tuple, int]:
    """Rows per partition value of ``df`` (one small row per partition)."""
    return {tuple(r[k] for k in keys): r["_rows"] for r in df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).collect()}


ROWS_PER_FILE = 500_000
# A task sorts what it writes by partition, so its rows are bounded whatever the input's size.
ROWS_PER_TASK = 100_000


def spread_for_write(
    df: DataFrame,
    sizes: dict[tuple, int],
    keys: list[str] = INGEST_KEYS,
    rows_per_file: int | None = None,
    split_by: Sequence[str] = ("seq_no",),
) -> DataFrame:
    """``df`` laid out for a partitioned write: each partition value is cut into
    ``ceil(rows / rows_per_file)`` pieces, so a small hour becomes one file and a hot hour is
    split instead of landing on one task.  This does not rely on adaptive execution, which a
    streaming query with state turns off."""
    rows_per_file = rows_per_file or ROWS_PER_FILE
    return in_pieces(df, {k: max(1, -(-n // rows_per_file)) for k, n in sizes.items()}, sum(sizes.values()), keys, split_by)


def in_pieces(
    df: DataFrame, pieces: dict[tuple, int], rows: int, keys: list[str] = INGEST_KEYS, split_by: Sequence[str] = ("seq_no",)
) -> DataFrame:
    """``df``, which has about so many ``rows``, with each partition value cut into a number of
    pieces by a hash of ``split_by``.

    No piece is shared by tasks.  A task writes several small pieces, as long as twice the
    cluster's parallelism in tasks keeps each below ``ROWS_PER_TASK``; beyond that the
    number of tasks grows with the rows."""
    if not pieces:
        return df
    total = sum(pieces.values())
    tasks = min(total, max(2 * df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK)))
    places, first = {}, 0
    for values, count in pieces.items():
        places["/".join(str(v) for v in values if v is not None)] = {"first": first, "count": count}
        first += count
    # Neighbouring pieces go to one task, the same number to each.  One literal holds all places,
    # as building thousands of column expressions takes longer than the write.
    known = F.from_json(F.lit(json.dumps(places)), "map<string,struct<first:int,count:int>>")
    place = F.try_element_at(known, F.concat_ws("/", *keys))
    piece = place["first"]
    if total > len(pieces):
        piece += F.pmod(F.xxhash64(*split_by), place["count"])
    return df.repartitionById(tasks, F.floor(piece * tasks / total).cast("int"))


def conform(df: DataFrame, table_columns: list[str], types: dict[str, str]) -> DataFrame:
    """``df`` with exactly the table's columns, in table order; absent ones null."""
    have = set(df.columns)
    return df.select(
        *[F.col(c) if c in have else F.lit(None).cast(types.get(c, "string")).alias(c) for c in table_columns]
    )
