"""Decoding stream records into trades and quarantining the rest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fxlake.operators.decode import landed_trades, quarantine_records
from fxlake.sources.tables import MESSAGE_SCHEMA, read_messages
from tests import brute

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 2, 10, 12, 0, 0, tzinfo=UTC)

# Payloads made up for the test: valid records with dirty values, and malformed text.
GOOD = (
    '{"current_rate": 1.5, "region": "EMEA", "base_currency": "USD", "target_currency": "EUR", '
    '"currency_pair": "USDEUR", "volume": "5000", "broker": "B\\u00f8rsen  ", "broker_phone": "01632960059", '
    '"timestamp": "2025-02-10 11:59:59.123", "status": "FILLED", "trade_code_dict": {"FXA_00": "ok"}, '
    '"trade_code": "FXA_00", "stock_exchange": ["Meridian Bourse", "XMBG"], "total_trades": 21}'
)
CASES = [
    (1, GOOD),
    (2, '{"current_rate": NaN, "volume": 1000, "timestamp": "2025-02-10T11:00:00.500Z", "stock_exchange": ["Solo"]}'),
    (3, '{"volume": "10k", "status": " NEW"}'),
    (4, '{"volume": "5,000", "timestamp": "2025-02-10"}'),
    (5, "{}"),
    (6, '{"current_rate": 1.0, "volume": "1000"'),
    (7, '{"current_rate": 1.0, }'),
    (8, "{'current_rate': 1.0}"),
    (9, ""),
    (10, "null"),
    (11, "[1]"),
    (12, '{"a": 1} trailing'),
    (13, '{"a": 1}{"b": 2}'),
    (14, '"text"'),
    (15, '{"volume": "", "current_rate": null, "total_trades": 7}'),
]


def _records(spark, cases, copies=()):
    data = [(seq, "shardId-000000000001", "1", T0, payload) for seq, payload in cases]
    data += [(seq, "shardId-000000000001", "1", T0, dict(cases)[seq]) for seq in copies]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def test_single_object_payloads_land_and_others_are_quarantined(spark):
    records = _records(spark, CASES, copies=[1, 9])
    landed = {r.seq_no: r for r in landed_trades(records).collect()}
    quarantined = {r.seq_no: r.reason for r in quarantine_records(records).dropDuplicates(["seq_no"]).collect()}
    assert set(landed) == {1, 2, 3, 4, 5, 15}
    assert set(quarantined) == {6, 7, 8, 9, 10, 11, 12, 13, 14}
    assert quarantined[9] == "empty payload"
    assert quarantined[11] == "array instead of an object"


def test_typed_values(spark):
    landed = {r.seq_no: r for r in landed_trades(_records(spark, CASES)).collect()}
    good = landed[1]
    assert good.volume == 5000 and good.current_rate == 1.5
    assert good.broker == "Børsen  "  # escapes resolved, trailing spaces kept
    assert good.timestamp == dt.datetime(2025, 2, 10, 11, 59, 59, 123000)
    assert good.stock_exchange.name == "Meridian Bourse" and good.stock_exchange.code == "XMBG"
    assert good.trade_code_dict == {"FXA_00": "ok"}
    assert (good.ingest_year, good.ingest_month, good.ingest_day, good.ingest_hour) == ("2025", "02", "10", "12")
    assert landed[2].current_rate is None and landed[2].volume == 1000
    assert landed[2].timestamp == dt.datetime(2025, 2, 10, 11, 0, 0, 500000)
    assert landed[2].stock_exchange.name == "Solo" and landed[2].stock_exchange.code is None
    assert landed[3].volume is None and landed[3].status == " NEW"
    assert landed[4].volume is None and landed[4].timestamp is None
    assert landed[5].volume is None and landed[5].stock_exchange is None
    assert landed[15].total_trades == 7 and landed[15].volume is None


def test_redelivered_copies_land_once(spark):
    landed = landed_trades(_records(spark, CASES, copies=[1, 1, 2]))
    assert landed.count() == 6
    assert landed.groupBy("seq_no").count().where(F.col("count") > 1).count() == 0


def test_matches_strict_json_on_dirty_archive(spark, odd_dir):
    expected = brute.landed_trades(odd_dir)
    got = {r.seq_no: r for r in landed_trades(read_messages(spark, odd_dir)).collect()}
    assert set(got) == set(expected)
    for seq, e in expected.items():
        g = got[seq]
        for name in ["current_rate", "region", "base_currency", "currency_pair", "volume", "broker", "status",
                     "trade_code", "total_trades", "trade_code_dict"]:
            assert getattr(g, name) == e[name], (seq, name)
        got_ts = None if g.timestamp is None else g.timestamp.replace(tzinfo=UTC)
        assert got_ts == e["timestamp"], seq
        got_se = None if g.stock_exchange is None else (g.stock_exchange.name, g.stock_exchange.code)
        assert got_se == e["stock_exchange"], seq


def test_quarantine_and_landed_partition_the_archive(spark, odd_dir):
    records = read_messages(spark, odd_dir)
    landed = {r.seq_no for r in landed_trades(records).select("seq_no").collect()}
    bad = {r.seq_no for r in quarantine_records(records).select("seq_no").collect()}
    every = {r.seq_no for r in records.select("seq_no").distinct().collect()}
    assert landed.isdisjoint(bad) and landed | bad == every
    assert bad == brute.quarantined(odd_dir)
