"""More jobs compared with brute-force versions on the dirty tables."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import Counter, defaultdict

import pytest

from fxlake.plans import btc_jobs, rate_jobs, request_jobs, trade_jobs
from tests import brute

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def expected(odd_dir):
    return brute.landed_trades(odd_dir)


@pytest.fixture(scope="module")
def history(odd_dir):
    return brute.fx_rate_history(odd_dir)


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_exchange_share(spark, odd_dir, expected):
    want = Counter(t["stock_exchange"] or (None, None) for t in expected.values())
    got = {(r.exchange_name, r.exchange_code): (r.trades, r.share) for r in trade_jobs.exchange_share(spark, odd_dir).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(want)
    assert all(math.isclose(v[1], v[0] / len(expected)) for v in got.values())


def test_vwap_and_hourly_volume(spark, odd_dir, expected):
    vw = defaultdict(lambda: [0.0, 0, 0])
    hv = defaultdict(lambda: [0, 0, 0])
    for t in expected.values():
        if t["timestamp"] is None or t["currency_pair"] is None:
            continue
        hour = t["timestamp"].replace(minute=0, second=0, microsecond=0)
        g = hv[(hour, t["currency_pair"])]
        g[0] += 1
        g[1] += t["volume"] or 0
        g[2] += (t["volume"] or 0) if t["status"] == "FILLED" else 0
        if t["volume"] is not None and t["current_rate"] is not None:
            v = vw[(t["currency_pair"], hour)]
            v[0] += t["volume"] * t["current_rate"]
            v[1] += t["volume"]
            v[2] += 1
    got = {(r.trade_hour.replace(tzinfo=UTC), r.currency_pair): [r.trades, r.volume, r.filled_volume]
           for r in trade_jobs.hourly_volume_by_pair(spark, odd_dir).collect()}
    assert got == dict(hv)
    gv = {(r.currency_pair, r.trade_hour.replace(tzinfo=UTC)): (r.vwap, r.trades) for r in trade_jobs.vwap_by_pair_hour(spark, odd_dir).collect()}
    assert set(gv) == set(vw)
    for k, (s, n, c) in vw.items():
        assert gv[k][1] == c and _close(gv[k][0], s / n if n else None)


def _usd_rate(history, t):
    day = None if t["timestamp"] is None else t["timestamp"].date()
    return brute.asof(history, t["base_currency"], "USD", day)[1]


def test_usd_notional_by_region_day(spark, odd_dir, expected, history):
    want = defaultdict(lambda: [0, 0.0, 0])
    for t in expected.values():
        if t["timestamp"] is None:
            continue
        g = want[(t["region"], t["timestamp"].date())]
        g[0] += 1
        rate = _usd_rate(history, t)
        if t["volume"] is None or rate is None:
            g[2] += 1
        else:
            g[1] += t["volume"] * float(rate)
    got = {(r.region, r.trade_date): [r.trades, r.usd_notional, r.unpriced_trades] for r in rate_jobs.usd_notional_by_region_day(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k][0] == w[0] and got[k][2] == w[2] and _close(got[k][1], w[1])


def test_top_pairs_by_notional(spark, odd_dir, expected, history):
    daily = defaultdict(float)
    for t in expected.values():
        if t["status"] != "FILLED" or t["timestamp"] is None or t["currency_pair"] is None:
            continue
        rate = _usd_rate(history, t)
        key = (t["timestamp"].date(), t["currency_pair"])
        daily[key] += 0.0 if (t["volume"] is None or rate is None) else t["volume"] * float(rate)
    per_day = defaultdict(list)
    for (d, p), v in daily.items():
        per_day[d].append((p, v))
    got = defaultdict(list)
    for r in rate_jobs.top_pairs_by_notional(spark, odd_dir).collect():
        got[r.trade_date].append((r.rank, r.currency_pair, r.usd_notional))
    assert set(got) == set(per_day)
    for d, pairs in per_day.items():
        ranked = sorted(got[d])
        assert [r for r, _, _ in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) == min(5, len(pairs))
        best = sorted((v for _, v in pairs), reverse=True)[: len(ranked)]
        assert all(_close(a, b) for (_, _, a), b in zip(ranked, best))


def test_btc_value_of_fills(spark, odd_dir, expected):
    closes = {(r.price_date, r.currency): r.price for r in btc_jobs.load_btc_closes(spark, odd_dir).collect()}
    want = defaultdict(lambda: [None, None, 0])
    for t in expected.values():
        if t["status"] != "FILLED" or t["timestamp"] is None:
            continue
        d = t["timestamp"].date()
        g = want[(d, t["base_currency"])]
        close = closes.get((d, t["base_currency"]))
        if t["volume"] is not None:
            g[0] = (g[0] or 0) + t["volume"]
        if t["volume"] is None or close is None:
            g[2] += 1
        elif close != 0:
            g[1] = (g[1] or 0.0) + t["volume"] / float(close)
    got = {(r.trade_date, r.base_currency): [r.filled_volume, r.btc_value, r.unpriced_trades] for r in btc_jobs.btc_value_of_fills_by_day(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k][0] == w[0] and got[k][2] == w[2] and _close(got[k][1], w[1])


def test_request_reconciliation_and_hours(spark, odd_dir, expected):
    reqs = brute.rows(odd_dir, "exec_requests")
    sizes = Counter(brute.request_size(r["body"], r["http_status"]) for r in reqs)
    landed = Counter(t["total_trades"] for t in expected.values() if t["total_trades"] is not None)
    keys = {s for s in sizes if s > 0} | set(landed)
    got = {r.size: (r.requests, r.expected_trades, r.landed_trades, r.gap) for r in request_jobs.request_size_reconciliation(spark, odd_dir).collect()}
    assert got == {s: (sizes.get(s, 0) if s > 0 else 0, s * sizes.get(s, 0) if s > 0 else 0, landed.get(s, 0),
                       landed.get(s, 0) - (s * sizes.get(s, 0) if s > 0 else 0)) for s in keys}
    asked = defaultdict(int)
    for r in reqs:
        asked[r["requested_at"].replace(minute=0, second=0, microsecond=0)] += brute.request_size(r["body"], r["http_status"])
    hours = Counter(t["timestamp"].replace(minute=0, second=0, microsecond=0) for t in expected.values() if t["timestamp"])
    got_h = {r.hour_start.replace(tzinfo=UTC): (r.trades_requested, r.trades_landed) for r in request_jobs.hourly_request_vs_landed(spark, odd_dir).collect()}
    assert got_h == {h: (asked.get(h, 0), hours.get(h, 0)) for h in set(asked) | set(hours)}


def test_code_descriptions_and_currency_lookups(spark, odd_dir, expected):
    codes = {r["code"]: r["description"] for r in brute.rows(odd_dir, "trade_codes")}
    got = {r.seq_no: (r.trade_code, r.description, r.carried_description) for r in trade_jobs.describe_trade_codes(spark, odd_dir).collect()}
    assert got == {s: (t["trade_code"], codes.get(t["trade_code"]), (t["trade_code_dict"] or {}).get(t["trade_code"]))
                   for s, t in expected.items()}
    cur = {r["cc"]: r for r in brute.rows(odd_dir, "currencies")}
    names = {r.seq_no: (r.base_name, r.target_name) for r in trade_jobs.currency_name(spark, odd_dir).collect()}
    symbols = {r.seq_no: (r.base_symbol, r.target_symbol) for r in trade_jobs.currency_symbol(spark, odd_dir).collect()}
    for s, t in expected.items():
        b, g = cur.get(t["base_currency"]), cur.get(t["target_currency"])
        assert names[s] == (b and b["name"], g and g["name"])
        assert symbols[s] == (b and b["symbol"], g and g["symbol"])


def test_rate_outlier_flags(spark, odd_dir, expected):
    groups = defaultdict(list)
    for t in expected.values():
        if t["timestamp"] and t["currency_pair"] and t["current_rate"] is not None:
            groups[(t["currency_pair"], t["timestamp"].date())].append(t)
    want = {}
    for ts in groups.values():
        med = statistics.median(t["current_rate"] for t in ts)
        for t in ts:
            if med != 0 and abs(t["current_rate"] - med) / med > 0.02:
                want[t["seq_no"]] = abs(t["current_rate"] - med) / med
    got = {r.seq_no: r.deviation for r in trade_jobs.rate_outlier_flags(spark, odd_dir).collect()}
    assert set(got) == set(want) and all(_close(got[k], v) for k, v in want.items())


def test_stale_rates(spark, odd_dir, expected, history):
    want = {}
    for t in expected.values():
        day = None if t["timestamp"] is None else t["timestamp"].date()
        rate = brute.asof(history, t["base_currency"], t["target_currency"], day)[1]
        if t["current_rate"] is None or rate is None:
            continue
        rel = abs(t["current_rate"] - float(rate)) / float(rate)
        if rel > 0.01:
            want[t["seq_no"]] = rel
    got = {r.seq_no: r.rel_diff for r in rate_jobs.stale_rate_check(spark, odd_dir).collect()}
    assert set(got) == set(want) and all(_close(got[k], v) for k, v in want.items())
    assert want


def test_late_trade_restatement(spark, odd_dir, expected):
    want = defaultdict(lambda: [0, 0, 0])
    for t in expected.values():
        if t["timestamp"] is None:
            continue
        arrival, day = t["arrived_at"].date(), t["timestamp"].date()
        if day < arrival:
            g = want[(arrival, day)]
            g[0] += 1
            g[1] += t["volume"] or 0
            g[2] += t["status"] == "FILLED"
    got = {(r.arrival_date, r.trade_date): [r.trades, r.volume, r.filled] for r in trade_jobs.late_trade_restatement(spark, odd_dir).collect()}
    assert got == dict(want) and want
