"""Bounded work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from fxlake.sources.tables import spread_small_input

BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Documents that Spark sends to a Python worker at a time.  Texts are long, and each batch
# is held several times on its way.
BATCH_ROWS = 1_000
# Rows that a task works on at a time.
ROWS = 500


def in_small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of ``ROWS``, which keeps what is derived from them small.
    Memory that Arrow no longer needs goes back to the system after each batch."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            yield batch.slice(first, ROWS)
        del batch
        pa.default_memory_pool().release_unused()


def text_rows(docs: DataFrame) -> DataFrame:
    """``docs`` ready for work in Python: a small input is spread over all cores, and the
    session's Arrow batches are held to ``BATCH_ROWS`` rows."""
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH_ROWS_KEY)) <= BATCH_ROWS:
        conf.set(BATCH_ROWS_KEY, str(BATCH_ROWS))
    return spread_small_input(docs)
