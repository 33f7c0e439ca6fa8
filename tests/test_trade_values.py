"""Values looked up for single trades, rejection reasons and arrival lags, compared with
brute force on the dirty tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from fxlake.plans import btc_jobs, rate_jobs, trade_jobs
from tests import brute


@pytest.fixture(scope="module")
def expected(odd_dir):
    return brute.landed_trades(odd_dir)


@pytest.fixture(scope="module")
def history(odd_dir):
    return brute.fx_rate_history(odd_dir)


def _day(trade):
    return trade["timestamp"] and trade["timestamp"].date()


def _same(got, want):
    return got is want is None or (None not in (got, want) and math.isclose(got, want, rel_tol=1e-9))


def _converted(trade, rate):
    if trade["volume"] is None:
        return None
    if trade["base_currency"] is not None and trade["base_currency"] == trade["target_currency"]:
        return float(trade["volume"])
    return None if rate is None else trade["volume"] * float(rate)


def test_enriched_and_converted_volumes(spark, odd_dir, expected, history):
    enriched = {r.seq_no: r for r in rate_jobs.enrich_trades(spark, odd_dir).collect()}
    converted = {r.seq_no: r.converted for r in rate_jobs.convert_volume_float(spark, odd_dir).collect()}
    assert set(enriched) == set(converted) == set(expected)
    texts = {r["code"]: r["description"] for r in brute.rows(odd_dir, "trade_codes")}
    for seq_no, trade in expected.items():
        row = enriched[seq_no]
        _, rate = brute.asof(history, trade["base_currency"], trade["target_currency"], _day(trade))
        _, usd = brute.asof(history, trade["base_currency"], "USD", _day(trade))
        assert (row.asof_rate, row.usd_rate) == (rate, usd)
        assert _same(row.converted, _converted(trade, rate)) and _same(converted[seq_no], _converted(trade, rate))
        assert _same(row.usd_notional, None if None in (usd, trade["volume"]) else trade["volume"] * float(usd))
        assert row.description == texts.get(trade["trade_code"])


def test_bitcoin_prices_of_trades(spark, odd_dir, expected):
    quotes = btc_jobs.load_btc_spot_quotes(spark, odd_dir).collect()
    latest = {q.currency: q.price for q in sorted(quotes, key=lambda q: q.quoted_at)}
    closes = {(c.price_date, c.currency): c.price for c in btc_jobs.load_btc_closes(spark, odd_dir).collect()}
    prices = {r.seq_no: r.btc_price for r in btc_jobs.latest_btc_price(spark, odd_dir).collect()}
    assert prices == {s: latest.get(t["base_currency"]) for s, t in expected.items()}
    dated = {r.seq_no: r.btc_close for r in btc_jobs.btc_close_on_date(spark, odd_dir).collect()}
    assert dated == {s: closes.get((_day(t), t["base_currency"])) for s, t in expected.items()}


def test_rejection_reasons_by_broker(spark, odd_dir, expected):
    want = Counter(
        (brute.strip_ws(t["broker"]), t["trade_code"])
        for t in expected.values()
        if t["status"] in ("REJECTED", "REJECTED_EXPIRED") and t["broker"] is not None
    )
    of_broker = Counter()
    for (broker, _), count in want.items():
        of_broker[broker] += count
    rows = trade_jobs.rejection_reasons_by_broker(spark, odd_dir).collect()
    assert {(r.broker, r.trade_code): r.rejected for r in rows} == want and len(rows) == len(want)
    assert all(_same(r.share_of_broker, r.rejected / of_broker[r.broker]) for r in rows)


def test_arrival_lag_percentiles(spark, odd_dir, expected):
    lags = defaultdict(list)
    for t in expected.values():
        if t["timestamp"]:
            lags[t["arrived_at"].date()].append((t["arrived_at"] - t["timestamp"]).total_seconds())
    rows = {r.ingest_date: r for r in trade_jobs.approx_ingest_lag_percentiles(spark, odd_dir).collect()}
    assert {d: r.trades for d, r in rows.items()} == {d: len(v) for d, v in lags.items()}
    for day, found in lags.items():
        for share, value in zip((0.5, 0.95, 0.99), (rows[day].p50, rows[day].p95, rows[day].p99)):
            below, upto = sum(v < value for v in found), sum(v <= value for v in found)
            assert below - 1 <= share * len(found) * 1.01 and upto + 1 >= share * len(found) * 0.99
