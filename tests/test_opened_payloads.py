"""Landing parses each payload once and keeps what reading its fields by name gives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fxlake.functions.json_text import object_fields

START = dt.datetime(2025, 2, 3)


def test_a_payload_that_ends_with_its_brace_is_not_searched_for_it(spark):
    # Made up for the test: the brace last, white space after it, text after it, and a space that JSON does not know.
    texts = ['{"status":"NEW"}', '{"status":"NEW"} \r\n\t', '{"status":"NEW"} x', '{"status":"NEW"}\u00a0']
    found = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", object_fields(F.col("text"), ["status"]).alias("raw"))
    plan = found._jdf.queryExecution().analyzed().toString().lower()
    assert "endswith(" in plan
    assert [r.raw is not None for r in found.orderBy("id").collect()] == [True, True, False, False]
