"""Rate history, as-of lookups, conversions and best paths."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxlake.operators import rates
from fxlake.operators.decode import landed_trades
from fxlake.sources import documents
from fxlake.sources.tables import read_messages, read_table
from tests import brute

D = dt.date


@pytest.fixture(scope="module")
def history(spark, odd_dir):
    return documents.fx_rate_history(read_table(spark, odd_dir, "rate_docs")).cache()


@pytest.fixture(scope="module")
def expected_history(odd_dir):
    return brute.fx_rate_history(odd_dir)


def test_rate_history_matches_documents(history, expected_history):
    got = {(r.rate_date, r.base_currency, r.target_currency): (r.rate, r.position) for r in history.collect()}
    assert got == expected_history


def test_documents_without_rates_or_with_errors_give_no_rows(spark):
    docs = spark.createDataFrame(
        [
            (1, "USD", "latest", dt.datetime(2025, 2, 3, 17), 200, '{"base": "USD", "date": "2025-02-03"}'),
            (2, "USD", "latest", dt.datetime(2025, 2, 3, 17), 500, "<html>error</html>"),
            (3, "USD", "latest", dt.datetime(2025, 2, 3, 17), 200, '{"base": "USD", "date": "2025-02-03", "rates": {"EUR": 0, "GBP": null, "JPY": "1.0", "AUD": 1.6}}'),
            (4, "USD", "latest", dt.datetime(2025, 2, 3, 18), 200, '{"base": "USD", "date": "2025-02-03", "rates": {"CAD": 1.4, "AUD": 1.61}}'),
        ],
        "doc_id long, base string, requested string, fetched_at timestamp, http_status int, body string",
    )
    got = {(r.target_currency, r.rate, r.position) for r in documents.fx_rate_history(docs).collect()}
    assert got == {("AUD", Decimal("1.6100000000"), 1), ("CAD", Decimal("1.4000000000"), 0)}


def _trades(spark, rows):
    return spark.createDataFrame(rows, "seq_no long, base_currency string, target_currency string, timestamp timestamp, volume long")


def _hist(spark, rows):
    return spark.createDataFrame(
        [(d, b, t, Decimal(r), p) for d, b, t, r, p in rows],
        "rate_date date, base_currency string, target_currency string, rate decimal(19,10), position int",
    )


HIST = [
    (D(2025, 2, 7), "USD", "EUR", "0.97", 0),
    (D(2025, 2, 7), "USD", "GBP", "0.80", 1),
    (D(2025, 2, 10), "USD", "EUR", "0.96", 0),
    (D(2025, 2, 12), "USD", "GBP", "0.81", 1),
]


def _noon(day):
    return dt.datetime(2025, 2, day, 12)


def test_asof_uses_newest_snapshot_of_the_base(spark):
    ts = _noon
    trades = _trades(spark, [
        (1, "USD", "EUR", ts(8), 10),    # Saturday: Friday's snapshot
        (2, "USD", "GBP", ts(10), 10),   # snapshot of the 10th lacks GBP: null, no older search
        (3, "USD", "EUR", ts(20), 10),   # after the last snapshot (12th), which lacks EUR
        (4, "USD", "GBP", ts(20), 10),
        (5, "USD", "EUR", ts(6), 10),    # before the first snapshot
        (6, "ZZZ", "ZZZ", ts(8), 10),    # same code: 1, no snapshot
        (7, "USD", None, ts(8), 10),
        (8, "USD", "EUR", None, 10),
    ])
    got = {r.seq_no: (r.snapshot_date, r.rate) for r in rates.rate_asof(trades, _hist(spark, HIST), on_missing="null").collect()}
    assert got == {
        1: (D(2025, 2, 7), Decimal("0.9700000000")),
        2: (D(2025, 2, 10), None),
        3: (D(2025, 2, 12), None),
        4: (D(2025, 2, 12), Decimal("0.8100000000")),
        5: (None, None),
        6: (None, Decimal("1.0000000000")),
        7: (D(2025, 2, 7), None),
        8: (None, None),
    }


def test_exact_and_latest(spark):
    ts = _noon
    trades = _trades(spark, [(1, "USD", "EUR", ts(8), 1), (2, "USD", "EUR", ts(10), 1), (3, "USD", "GBP", ts(1), 1), (4, "AAA", "AAA", None, 1)])
    exact = {r.seq_no: r.rate for r in rates.rate_on_date(trades, _hist(spark, HIST), on_missing="null").collect()}
    assert exact == {1: None, 2: Decimal("0.9600000000"), 3: None, 4: Decimal("1.0000000000")}
    latest = {r.seq_no: r.rate for r in rates.rate_latest(trades, _hist(spark, HIST), on_missing="null").collect()}
    assert latest == {1: None, 2: None, 3: Decimal("0.8100000000"), 4: Decimal("1.0000000000")}


def test_asof_matches_brute_force_on_archive(spark, odd_dir, history, expected_history):
    trades = landed_trades(read_messages(spark, odd_dir)).select("seq_no", "base_currency", "target_currency", "timestamp")
    got = {r.seq_no: (r.snapshot_date, r.rate) for r in rates.rate_asof(trades, history, on_missing="null").collect()}
    exp = brute.landed_trades(odd_dir)
    assert len(got) == len(exp)
    for seq, t in exp.items():
        day = None if t["timestamp"] is None else t["timestamp"].date()
        assert got[seq] == brute.asof(expected_history, t["base_currency"], t["target_currency"], day), seq


def test_missing_rate_fails_by_default(spark):
    trades = _trades(spark, [(1, "USD", "EUR", _noon(8), 1), (2, "USD", "GBP", _noon(10), 1)])
    with pytest.raises(Exception, match="no rate for USD GBP 2025-02-10"):
        rates.rate_asof(trades, _hist(spark, HIST)).select("rate").collect()
    ok = rates.rate_asof(trades.where(F.col("seq_no") == 1), _hist(spark, HIST)).select("rate").collect()
    assert ok[0].rate == Decimal("0.9700000000")


def test_rates_for_base_one_row_per_target(spark):
    trades = _trades(spark, [(1, "USD", "EUR", dt.datetime(2025, 2, 8, 1), 1), (2, "USD", "EUR", dt.datetime(2025, 2, 1), 1)])
    got = sorted((r.seq_no, r.rate_target, r.snapshot_date) for r in rates.rates_for_base(trades, _hist(spark, HIST)).collect())
    assert got == [(1, "EUR", D(2025, 2, 7)), (1, "GBP", D(2025, 2, 7))]


def test_exact_conversion_refuses_floating_amounts(spark):
    df = spark.createDataFrame([(1.5,)], "amount double")
    with pytest.raises(TypeError):
        rates.require_exact_amount(df, "amount")
    ok = spark.createDataFrame([(123456789, Decimal("1.2345678901"))], "amount long, rate decimal(19,10)")
    out = ok.select(rates.convert_exact(F.col("amount"), F.col("rate"), F.lit(False)).alias("c"))
    assert out.schema["c"].dataType.simpleString() == "decimal(38,14)"
    assert out.first().c == Decimal("123456789") * Decimal("1.2345678901")


def test_coverage_gaps(spark):
    gaps = {(r.base_currency, r.missing_date) for r in rates.coverage_gaps(_hist(spark, HIST)).collect()}
    assert gaps == {("USD", D(2025, 2, 11))}


def test_revision_audit(spark):
    cands = spark.createDataFrame(
        [
            (D(2025, 2, 3), "USD", "EUR", Decimal("1.0"), dt.datetime(2025, 2, 3, 17), 5),
            (D(2025, 2, 3), "USD", "EUR", Decimal("1.1"), dt.datetime(2025, 2, 3, 18), 2),
            (D(2025, 2, 3), "USD", "GBP", Decimal("0.8"), dt.datetime(2025, 2, 3, 17), 5),
            (D(2025, 2, 3), "USD", "GBP", Decimal("0.8"), dt.datetime(2025, 2, 3, 18), 6),
        ],
        "rate_date date, base_currency string, target_currency string, rate decimal(19,10), fetched_at timestamp, doc_id long",
    )
    got = [(r.target_currency, r.first_rate, r.final_rate, r.documents) for r in rates.revision_audit(cands).collect()]
    assert got == [("EUR", Decimal("1.0000000000"), Decimal("1.1000000000"), 2)]


def _brute_paths(hist_rows):
    by_date = {}
    for d, b, t, r, _ in hist_rows:
        if b != t:
            by_date.setdefault(d, {})[(b, t)] = float(r)
    best = {}
    for d, edges in by_date.items():
        out = {}
        for (a, b), r in edges.items():
            out.setdefault(a, []).append((b, r))
        nodes = {a for a, _ in edges} | {b for _, b in edges}
        for start in nodes:
            stack = [(start, 1.0, [start])]
            while stack:
                node, prod, path = stack.pop()
                for nxt, r in out.get(node, []):
                    p = prod * r
                    hops = len(path)
                    if hops < 3:
                        stack.append((nxt, p, path + [nxt]))
                    if nxt == start:
                        continue
                    key = (d, start, nxt)
                    if key not in best or p > best[key][0] * (1 + 1e-12) or (math.isclose(p, best[key][0], rel_tol=1e-12) and hops < best[key][1]):
                        best[key] = (max(p, best.get(key, (p, 0))[0]), hops)
    return best


def test_best_paths_match_brute_force(spark):
    cur = ["A", "B", "C", "D", "E"]
    rows = []
    for i, (b, t) in enumerate(itertools.permutations(cur, 2)):
        if (i * 7) % 5 == 0:
            continue
        rows.append((D(2025, 2, 3), b, t, str(round(0.5 + ((i * 37) % 17) / 10, 4)), 0))
    got = {(r.rate_date, r.from_currency, r.to_currency): (r.best_rate, r.hops) for r in rates.best_paths(_hist(spark, rows)).collect()}
    want = _brute_paths(rows)
    assert set(got) == set(want)
    for k, (r, h) in want.items():
        assert math.isclose(got[k][0], r, rel_tol=1e-9), k
