"""Intermediate results written once to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fxlake.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written as Parquet below ``spark.checkpoint.dir`` and
    read back: later steps neither recompute it nor depend on the executors that
    made it.  The files belong to the run and stay for whoever reads the result."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
