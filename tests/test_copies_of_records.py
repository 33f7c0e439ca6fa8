"""Landing drops copies of records without grouping the text of all others."""

from __future__ import annotations

import datetime as dt

from fxlake.operators.decode import without_copies
from fxlake.sources.tables import MESSAGE_SCHEMA


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_records_with_copies_are_grouped(spark):
    # Made up for the test: five of forty records come twice, and one without a number comes twice.
    rows = [(i % 40, "s", "1", dt.datetime(2025, 2, 3), f'{{"volume":"{i % 40}"}}') for i in range(45)]
    rows += [(None, "s", "1", dt.datetime(2025, 2, 3), "{}")] * 2
    records = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    kept = without_copies(records)
    assert sorted(-1 if r.seq_no is None else r.seq_no for r in kept.collect()) == list(range(-1, 40))
    single, copied = _plan(kept).split("LeftSemi")[0], _plan(kept)
    assert "LeftAnti" in single and "Aggregate" in copied
    alone = without_copies(records.where("seq_no between 10 and 30"))
    assert "Aggregate" not in _plan(alone) and alone.count() == 21
