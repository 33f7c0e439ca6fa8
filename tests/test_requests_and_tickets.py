"""Execution requests and order tickets."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from fxlake.operators import requests, tickets
from fxlake.operators.decode import landed_trades
from fxlake.operators.lookups import attach_exchange_code, currency_from_symbol
from fxlake.sources.tables import read_table
from tests import brute

BODIES = [
    ('{"trade_executions": 12}', 202, 12),
    ('{"trade_executions": "12"}', 202, 12),
    ('{"trade_executions": 7.0}', 202, 7),
    ('{"trade_executions": 7.5}', 202, 0),
    ('{"trade_executions": 0}', 202, 1),
    ('{"trade_executions": "0"}', 202, 0),
    ('{"trade_executions": -3}', 202, 0),
    ('{"trade_executions": null}', 202, 1),
    ("{}", 202, 1),
    ('{"trade_executions": true}', 202, 0),
    ('{"trade_executions": "abc"}', 202, 0),
    ("not json", 202, 0),
    ('{"trade_executions": 5}', 429, 0),
]


def test_request_sizes(spark):
    df = spark.createDataFrame(
        [(i, dt.datetime(2025, 2, 3, 1), s, b) for i, (b, s, _) in enumerate(BODIES)],
        "request_id long, requested_at timestamp, http_status int, body string",
    )
    got = {r.request_id: r.n for r in requests.with_request_size(df).collect()}
    assert got == {i: n for i, (_, _, n) in enumerate(BODIES)}
    assert all(brute.request_size(b, s) == n for b, s, n in BODIES)
    expanded = requests.expand_requests(df)
    assert expanded.count() == sum(n for _, _, n in BODIES)
    assert expanded.where(F.col("request_id") == 0).agg(F.max("trade_no"), F.min("total_trades")).first() == (12, 12)


def test_request_sizes_match_on_archive(spark, odd_dir):
    got = {r.request_id: r.n for r in requests.with_request_size(read_table(spark, odd_dir, "exec_requests")).collect()}
    want = {r["request_id"]: brute.request_size(r["body"], r["http_status"]) for r in brute.rows(odd_dir, "exec_requests")}
    assert got == want


def test_trade_code_rule(spark):
    df = spark.createDataFrame(
        [(1, "REJECTED", "FXA_03"), (2, "REJECTED_EXPIRED", None), (3, "PENDING_NEW", "FXA_03"), (4, None, "FXA_03"),
         (5, "rejected", "FXA_03"), (6, "FILLED", "FXA_03")],
        "ticket_id long, status string, reject_code string",
    )
    got = {r.ticket_id: r.c for r in df.select("ticket_id", tickets.trade_code(F.col("status"), F.col("reject_code")).alias("c")).collect()}
    assert got == {1: "FXA_03", 2: None, 3: "FXA_10", 4: "FXA_00", 5: "FXA_00", 6: "FXA_00"}


def test_exchange_last_entry_wins_and_rows_are_kept(spark, odd_dir):
    exchanges = read_table(spark, odd_dir, "exchanges")
    df = spark.createDataFrame([(1, "Meridian Bourse"), (2, " meridian bourse"), (3, "Nowhere"), (4, "Meridian Bourse")],
                               "ticket_id long, exchange_name string")
    got = {r.ticket_id: r.exchange_code for r in attach_exchange_code(df, exchanges).collect()}
    assert got == {1: "XMBG", 2: None, 3: None, 4: "XMBG"}


def test_symbol_first_in_list_order(spark, odd_dir):
    got = {r.symbol: r.cc for r in currency_from_symbol(read_table(spark, odd_dir, "currencies")).collect()}
    assert got["$"] == "ARS" and got["£"] == "EGP" and got["¥"] == "CNY" and None not in got


def test_published_records_decode_back(spark, odd_dir):
    from fxlake.sources import documents

    history = documents.fx_rate_history(read_table(spark, odd_dir, "rate_docs"))
    assembled = tickets.assemble_records(read_table(spark, odd_dir, "order_tickets"), history, read_table(spark, odd_dir, "exchanges"))
    wire = tickets.wire_records(assembled, read_table(spark, odd_dir, "trade_codes"))
    records = wire.select(
        F.col("ticket_id").alias("seq_no"), F.lit("shardId-000000000000").alias("shard_id"), "stream_key",
        F.current_timestamp().alias("arrived_at"), F.col("value").alias("payload"),
    )
    back = {r.seq_no: r for r in landed_trades(records).collect()}
    src = {r.ticket_id: r for r in assembled.collect()}
    assert set(back) == set(src)
    for k, t in src.items():
        b = back[k]
        assert b.volume == t.volume and b.current_rate == t.current_rate and b.trade_code == t.trade_code
        assert b.currency_pair == t.currency_pair and b.broker == t.broker
        assert b.stock_exchange.name == t.exchange_name and b.stock_exchange.code == t.exchange_code
        assert b.timestamp == t.placed_at.replace(microsecond=t.placed_at.microsecond // 1000 * 1000)
        assert len(b.trade_code_dict) == 11
    keys = {r.stream_key for r in wire.collect()}
    assert keys <= {str(i) for i in range(1, 11)}


def test_publish_with_retry_logs_failures(spark):
    records = spark.createDataFrame([(i, str(i % 10 + 1), json.dumps({"n": i})) for i in range(6)],
                                    "ticket_id long, stream_key string, value string")

    class Flaky:
        def __init__(self):
            self.calls = {}

        def __call__(self, key, value):
            n = json.loads(value)["n"]
            self.calls[n] = self.calls.get(n, 0) + 1
            if n == 0 or (n == 1 and self.calls[n] < 3):
                raise ConnectionError("throttled")

    log = {r.ticket_id: r for r in tickets.publish_with_retry(records, Flaky, sleep=lambda s: None).collect()}
    assert log[0].attempts == 31 and log[0].delivered is False and "throttled" in log[0].last_error
    assert log[1].attempts == 3 and log[1].delivered is True
    assert all(log[i].attempts == 1 and log[i].delivered for i in range(2, 6))


def test_reading_the_delivery_log_sends_nothing_again(spark, tiny_dir, tmp_path):
    from fxlake.plans.ticket_jobs import publish_with_retry_log

    log = publish_with_retry_log(spark, tiny_dir, f"{tmp_path}/out")
    files = sorted(p.name for p in (tmp_path / "out").glob("*.parquet"))
    assert log.count() == log.where("delivered").count() > 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == log.count()
    assert files == sorted(p.name for p in (tmp_path / "out").glob("*.parquet"))


def test_records_that_cannot_be_flushed_are_not_delivered(spark):
    from fxlake.operators.tickets import publish_with_retry

    class Broken:
        def __call__(self, key, value):
            pass

        def flush(self):
            raise OSError("disk full")

    records = spark.createDataFrame([(1, "1", "{}")], "ticket_id bigint, stream_key string, value string")
    row = publish_with_retry(records, Broken, max_attempts=2, sleep=lambda _: None).first()
    assert (row.attempts, row.delivered, row.last_error) == (2, False, "OSError: disk full")
