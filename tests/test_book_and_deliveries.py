"""Positions, risk, dashboard, request tracing and resending against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fxlake.operators import book, requests, tickets
from fxlake.operators.bitcoin import quote_close_divergence
from fxlake.operators.decode import landed_trades
from fxlake.plans import book_jobs, request_jobs, ticket_jobs
from fxlake.plans.rate_jobs import enrich_trades, rate_history
from fxlake.session import new_database_name, new_run_dir
from fxlake.sinks.catalog import TableRef
from fxlake.sources import documents
from fxlake.sources.tables import read_messages, read_table

START = dt.datetime(2025, 2, 3, 12)


def test_trades_belong_to_the_latest_request_in_time(spark):
    rng = random.Random(3)
    at = lambda seconds: START + dt.timedelta(seconds=seconds)
    # Few sizes and times, so that ties and full ranges abound.
    sent = [(i, at(rng.randrange(0, 4000, 20)), rng.choice([202, 202, 500]), '{"trade_executions": %d}' % rng.choice([0, 2, 2, 3, -1])) for i in range(150)]
    trades = [(i, at(rng.randrange(0, 6000, 10)) if i % 20 else None, rng.choice([1, 2, 2, 3, None])) for i in range(400)]
    size = lambda body: {0: 1, -1: 0}.get(n := int(body.split()[-1][:-1]), n)
    want = {}
    for i, time, total in trades:
        fitting = [(t, r) for r, t, status, body in sent if time and status == 202 and size(body) == total and t <= time]
        best = max(fitting, default=None)
        want[i] = best[1] if best and time - best[0] <= dt.timedelta(seconds=600) else None
    sent_df = spark.createDataFrame(sent, "request_id bigint, requested_at timestamp, http_status int, body string")
    trades_df = spark.createDataFrame(trades, "seq_no bigint, timestamp timestamp, total_trades bigint")
    traced = requests.trace_requests(sent_df, trades_df)
    assert {r.seq_no: r.request_id for r in traced.collect()} == want
    report = requests.delivery_by_request(sent_df, traced).collect()
    landed = defaultdict(list)
    for i, time, _ in trades:
        landed[want[i]].append(time)
    for r in report:
        times = landed[r.request_id]
        assert (r.landed_trades, r.gap) == (len(times), len(times) - r.requested_trades)
        assert (r.first_trade_at, r.last_trade_at) == (min(times, default=None), max(times, default=None))
    assert sorted(r.request_id for r in report) == [i for i, _, status, body in sent if status == 202 and size(body)]


def test_trades_of_no_request_are_stored_apart(spark, odd_dir):
    stored = request_jobs.trace_to_requests(spark, odd_dir, new_run_dir(spark, "traced"))
    report = request_jobs.request_delivery_trace(spark, odd_dir)
    apart = stored.where("not requested").count()
    assert apart > 0 and report.agg(F.sum("landed_trades")).first()[0] + apart == landed_trades(read_messages(spark, odd_dir)).count()


@pytest.fixture(scope="module")
def fills(spark, odd_dir):
    return [t for t in landed_trades(read_messages(spark, odd_dir)).collect() if t.status == "FILLED" and None not in (t.timestamp, t.base_currency, t.target_currency, t.volume, t.current_rate)]


@pytest.fixture(scope="module")
def dollar_rates(spark, odd_dir):
    found = defaultdict(dict)
    for r in rate_history(spark, odd_dir).where("base_currency = 'USD'").collect():
        found[r.rate_date][r.target_currency] = float(r.rate)
    return found


def test_positions_carry_over_days_without_trades(spark, odd_dir, fills, dollar_rates):
    moves = defaultdict(float)
    for t in fills:
        moves[t.timestamp.date(), t.base_currency] -= t.volume
        moves[t.timestamp.date(), t.target_currency] += t.volume * t.current_rate
    last, want = max(d for d, _ in moves), {}
    for currency in {c for _, c in moves}:
        day, position = min(d for d, c in moves if c == currency), 0.0
        while day <= last:
            position += moves.get((day, currency), 0)
            rate = 1.0 if currency == "USD" else dollar_rates[max(d for d in dollar_rates if d <= day)].get(currency)
            want[day, currency] = (position, rate and position / rate)
            day += dt.timedelta(days=1)
    got = {(r.position_date, r.currency): (r.position, r.usd_value) for r in book_jobs.daily_currency_positions(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    for key, (position, value) in want.items():
        assert got[key][0] == pytest.approx(position, abs=1e-3) and got[key][1] == pytest.approx(value, abs=1e-3)
    # The risk of the same book.
    dates = sorted(dollar_rates)
    for r in book_jobs.book_value_at_risk(spark, odd_dir).collect():
        held = {c: v for (d, c), (_, v) in want.items() if d == r.position_date and v is not None}
        losses = []
        for earlier, later in zip(dates, dates[1:]):
            if later <= r.position_date:
                a, b = dollar_rates[earlier], dollar_rates[later]
                losses.append((-sum(v * (a[c] / b[c] - 1) for c, v in held.items() if c in a and c in b), later))
        values = [x for x, _ in losses]
        assert (r.scenarios, r.worst_date) == (len(losses), max(losses, key=lambda x: x[0])[1])
        assert r.value_at_risk == pytest.approx(min(x for x in values if sum(y > x for y in values) * 20 <= len(values)), abs=1e-2)
        assert r.book_value == pytest.approx(sum(held.values()), abs=1e-2)


def test_dashboard_levels_agree_and_a_rebuild_replaces_the_table(spark, odd_dir):
    first = book_jobs.dashboard_summary(spark, odd_dir).collect()
    trades = [t for t in landed_trades(read_messages(spark, odd_dir)).collect() if t.timestamp]
    rows, brokers = defaultdict(int), defaultdict(set)
    for t in trades:
        for chosen in range(8):
            names = [n for i, n in enumerate(book.LEVELS) if chosen >> i & 1]
            key = (t.timestamp.date(), ",".join(names), *(t[n] if n in names else None for n in book.LEVELS))
            rows[key] += 1
            brokers[key] |= {t.broker.strip()} if t.broker is not None else set()
    assert {tuple(r)[:5]: (r.trades, r.brokers) for r in first} == {k: (n, len(brokers[k])) for k, n in rows.items()} and len(first) == len(rows)
    per_level = defaultdict(float)
    for r in first:
        per_level[r.trade_date, r.grouped_by] += r.usd_notional
    for (day, level), total in per_level.items():
        assert total == pytest.approx(per_level[day, ""])
    again = book_jobs.dashboard_summary(spark, odd_dir)
    assert sorted(map(repr, (tuple(r)[:7] for r in again.collect()))) == sorted(map(repr, (tuple(r)[:7] for r in first)))


def test_quotes_against_closes(spark):
    day = dt.date(2025, 2, 3)
    quotes = [(START, "USD", 110), (START + dt.timedelta(hours=1), "USD", 90), (START, "EUR", 5), (START, "JPY", 7)]
    closes = [(day, "USD", 100), (day, "JPY", 0), (day, "GBP", 3)]
    got = quote_close_divergence(
        spark.createDataFrame(quotes, "quoted_at timestamp, currency string, price int"), spark.createDataFrame(closes, "price_date date, currency string, price int")
    )
    assert {r.currency: tuple(r)[2:] for r in got.collect()} == {
        "USD": (100, 2, -0.1, 0.1, START), "EUR": (None, 1, None, None, None), "JPY": (0, 1, None, None, None), "GBP": (3, 0, None, None, None)
    }


def test_only_undelivered_tickets_are_sent_again(spark):
    records = spark.createDataFrame([(i, "1", f"ticket {i}") for i in range(60)], "ticket_id bigint, stream_key string, value string")
    folder = new_run_dir(spark, "resent")
    log = TableRef(new_database_name(), "deliveries", f"{folder}/log")
    uri = ticket_jobs.with_scheme(spark, folder)

    def held_back(send, ticket_id, key, value):
        if ticket_id % 7 == 0:
            raise ConnectionError("made up for this test")
        send(key, value)

    for run, attempt in enumerate([held_back, tickets.hand_over, tickets.hand_over]):
        sender = lambda run=run: ticket_jobs.FolderSender(f"{uri}/records-{run}")
        ticket_jobs.publish_outstanding(spark, records, log, sender, sleep=lambda _: None, attempt=attempt)
    rows = {(r.ticket_id, r.run): (r.attempts, r.delivered) for r in ticket_jobs.delivery_log(spark, log).collect()}
    assert rows == {(i, 1): (31, False) if i % 7 == 0 else (1, True) for i in range(60)} | {(i, 2): (1, True) for i in range(0, 60, 7)}
    sent = [r.value for r in spark.read.parquet(f"{uri}/records-0", f"{uri}/records-1").collect()]
    assert sorted(sent) == sorted(f"ticket {i}" for i in range(60))


@pytest.mark.parametrize("together", [5, 50_000])
def test_opposite_trades_close_first_in_first_out(spark, odd_dir, fills, together):
    columns = ["seq_no", *book.BOOK_COLUMNS]
    trades = landed_trades(read_messages(spark, odd_dir), columns)
    waiting, want = defaultdict(list), defaultdict(lambda: [0.0, 0.0, 0.0])
    for t in sorted(fills, key=lambda t: (t.timestamp, t.seq_no)):
        if t.volume <= 0 or t.current_rate <= 0 or t.base_currency == t.target_currency:
            continue
        sold = t.base_currency < t.target_currency
        market = tuple(sorted([t.base_currency, t.target_currency]))
        units, price = (t.volume, t.current_rate) if sold else (t.volume * t.current_rate, 1 / t.current_rate)
        day, queue = want[*market, t.timestamp.date()], waiting[market]
        while units > 1e-6 and queue and queue[0][0] != sold:
            closed = min(units, queue[0][1])
            day[0] += closed * ((price - queue[0][2]) if sold else (queue[0][2] - price))
            day[1] += closed
            units -= closed
            queue[0][1] -= closed
            if queue[0][1] <= 1e-6:
                queue.pop(0)
        if units > 1e-6:
            queue.append([sold, units, price])
        day[2] = sum(-u if s else u for s, u, _ in queue)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in book.realized_profit(trades, together).collect()}
    assert got.keys() == want.keys() and any(closed for _, closed, _ in want.values())
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-6, abs=1e-2), key


def test_track_record_counts_what_was_known(spark, odd_dir):
    trades = [t for t in landed_trades(read_messages(spark, odd_dir), ["timestamp", "broker", "status", "arrived_at"]).collect() if t.timestamp and t.broker is not None]
    by_broker = defaultdict(list)
    for t in trades:
        by_broker[t.broker.strip()].append(t)
    got = {r.seq_no: tuple(r)[1:] for r in book_jobs.broker_track_record(spark, odd_dir).collect()}
    assert got.keys() == {t.seq_no for t in trades}
    day = dt.timedelta(hours=24)
    for own in by_broker.values():
        for t in own[::5]:
            past = [u for u in own if u.timestamp < t.timestamp <= u.timestamp + day and u.arrived_at <= t.timestamp]
            rejected = [u.timestamp for u in past if u.status in ("REJECTED", "REJECTED_EXPIRED")]
            share = len(rejected) / len(past) if past else None
            assert got[t.seq_no] == (len(past), len(rejected), share, max(rejected, default=None))


def test_valuations_hold_what_was_known_at_each_moment(spark, odd_dir):
    rows = book_jobs.trade_valuation_history(spark, odd_dir).collect()
    trades = {t.seq_no: t for t in landed_trades(read_messages(spark, odd_dir), ["timestamp", "base_currency", "volume", "arrived_at"]).collect()}
    own = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.valid_from):
        own[r.seq_no].append(r)
    assert own.keys() == trades.keys() and len(rows) > len(trades)
    now = {r.seq_no: (r.usd_rate, r.usd_notional) for r in enrich_trades(spark, odd_dir).collect()}
    for seq_no, periods in own.items():
        assert periods[0].valid_from == trades[seq_no].arrived_at and periods[-1].valid_to is None
        assert (periods[-1].usd_rate, periods[-1].usd_notional) == now[seq_no]
        assert all(a.valid_to == b.valid_from and a.usd_rate != b.usd_rate for a, b in zip(periods, periods[1:]))
    # What a moment in between knew, from all documents fetched until then.
    known = documents.fx_rate_candidates(read_table(spark, odd_dir, "rate_docs")).collect()
    for seq_no in sorted(trades)[::40]:
        t = trades[seq_no]
        if t.timestamp is None or t.base_currency in (None, "USD"):
            continue
        for r in own[seq_no]:
            fetched = [c for c in known if c.base_currency == t.base_currency and c.fetched_at <= r.valid_from and c.rate_date <= t.timestamp.date()]
            newest = max((c.rate_date for c in fetched), default=None)
            rates = [(c.fetched_at, c.doc_id, c.rate) for c in fetched if c.rate_date == newest and c.target_currency == "USD"]
            assert r.usd_rate == (max(rates)[2] if rates else None)
