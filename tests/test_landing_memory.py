"""Landing holds no more of the input in one task than that task's share of the records."""

from __future__ import annotations

import datetime as dt

from fxlake.operators.decode import one_per_record
from fxlake.sources.tables import MESSAGE_SCHEMA


def test_records_are_dealt_out_before_copies_are_dropped(spark):
    rows = [(i % 40, "s", "1", dt.datetime(2025, 2, 3), f'{{"volume":"{i % 40}"}}') for i in range(60)]
    kept = one_per_record(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    above, below = kept._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "Aggregate" in above and "Aggregate" not in below
    assert sorted(r.seq_no for r in kept.collect()) == list(range(40))
