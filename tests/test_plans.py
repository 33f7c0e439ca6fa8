"""Physical plans: pruning, push-down, join strategies and no Python in joins."""

from __future__ import annotations

import pytest

from fxlake.operators import rates, trade_reports
from fxlake.operators.decode import landed_trades
from fxlake.operators.lookups import bounded_broadcast
from fxlake.sources import documents
from fxlake.sources.tables import read_messages, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_asof_lookup_joins_are_broadcast_and_jvm_only(spark, odd_dir):
    trades = landed_trades(read_messages(spark, odd_dir)).select("seq_no", "base_currency", "target_currency", "timestamp")
    history = documents.fx_rate_history(read_table(spark, odd_dir, "rate_docs"))
    plan = _plan(rates.rate_asof(trades, history))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_oversized_dimension_is_not_broadcast(spark):
    big = spark.range(100).withColumnRenamed("id", "k")
    assert "broadcast" not in str(bounded_broadcast(big, max_rows=10)._jdf.queryExecution().logical()).lower()
    assert "broadcast" in str(bounded_broadcast(big, max_rows=1000)._jdf.queryExecution().logical()).lower()


def test_decoding_stays_in_whole_stage_codegen(spark, odd_dir):
    report = trade_reports.hourly_volume_by_pair(landed_trades(read_messages(spark, odd_dir)))
    report.collect()
    plan = _plan(report)
    assert "isFinalPlan=true" in plan and "*(" in plan
    assert "EvalPython" not in plan
    assert "ReadSchema: struct<seq_no:bigint,payload:string>" in plan


def test_filters_on_decoded_fields_do_not_repeat_the_parse(spark, odd_dir):
    trades = landed_trades(read_messages(spark, odd_dir), ["region", "base_currency", "target_currency",
                                                           "currency_pair", "status", "volume", "trade_code"])
    plan = _plan(trade_reports.validate_trade_contract(trades))
    assert plan.count("from_json(") == 1


def test_few_but_long_rows_are_not_broadcast(spark):
    wide = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text", "array(repeat('y', 1000)) AS list", "CAST(NULL AS STRING) AS gone")

    def marked(max_bytes: int) -> bool:
        return "broadcast" in str(bounded_broadcast(wide, max_bytes=max_bytes)._jdf.queryExecution().logical()).lower()

    assert marked(25_000) and not marked(19_000)
    assert "broadcast" in str(bounded_broadcast(wide.limit(0))._jdf.queryExecution().logical()).lower()
