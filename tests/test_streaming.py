"""The streaming ingest and the stateful stream reports."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fxlake.operators.decode import landed_trades
from fxlake.plans import stream_jobs
from fxlake.sources.tables import read_messages, stream_parquet_files
from tests import brute

UTC = dt.timezone.utc
SPLIT_AT = dt.datetime(2025, 2, 17, tzinfo=UTC)


def _write_part(folder, name, table, mtime):
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


@pytest.fixture(scope="module")
def archive_parts(odd_dir):
    """The odd archive split by arrival time into files, oldest first."""
    table = pq.read_table(f"{odd_dir}/trade_messages.parquet").sort_by("arrived_at")
    arrived = table.column("arrived_at").to_pylist()
    cut1 = next(i for i, t in enumerate(arrived) if t >= dt.datetime(2025, 2, 10, tzinfo=UTC))
    cut2 = next(i for i, t in enumerate(arrived) if t >= SPLIT_AT)
    return [table.slice(0, cut1), table.slice(cut1, cut2 - cut1), table.slice(cut2)]


def _table_files(target):
    return sorted(glob.glob(target.trades.location.replace("file:", "") + "/**/*.parquet", recursive=True))


def _stream_inputs(odd_dir):
    seen = {}
    for r in brute.rows(odd_dir, "trade_messages"):
        seen.setdefault(r["seq_no"], r)
    trades = brute.landed_trades(odd_dir)
    return [(t, seen[s]["arrived_at"]) for s, t in trades.items()]


def _floor_minute(ts):
    return ts.replace(second=0, microsecond=0)


def test_minute_windows_drop_late_trades(spark, odd_dir):
    want = defaultdict(lambda: [0, 0])
    for t, arrived in _stream_inputs(odd_dir):
        if t["timestamp"] is None or t["currency_pair"] is None:
            continue
        if (arrived - t["timestamp"]).total_seconds() > 600:
            continue
        g = want[(_floor_minute(t["timestamp"]), t["currency_pair"])]
        g[0] += 1
        g[1] += t["volume"] or 0
    got = {(r.window_start.replace(tzinfo=UTC), r.currency_pair): [r.trades, r.volume]
           for r in stream_jobs.windowed_trade_counts_stream(spark, odd_dir).collect()}
    assert got == dict(want)


def test_sliding_windows(spark, odd_dir):
    want = defaultdict(lambda: [0, 0])
    for t, arrived in _stream_inputs(odd_dir):
        if t["timestamp"] is None or t["base_currency"] is None:
            continue
        if (arrived - t["timestamp"]).total_seconds() > 7200:
            continue
        for k in range(5):
            g = want[(_floor_minute(t["timestamp"]) - dt.timedelta(minutes=k), t["base_currency"])]
            g[0] += 1
            g[1] += t["volume"] or 0
    got = {(r.window_start.replace(tzinfo=UTC), r.base_currency): [r.trades, r.volume]
           for r in stream_jobs.sliding_volume_stream(spark, odd_dir).collect()}
    assert got == dict(want)


def test_broker_sessions(spark, odd_dir):
    per = defaultdict(list)
    for t, _ in _stream_inputs(odd_dir):
        if t["timestamp"] is not None and t["broker"] is not None:
            per[brute.strip_ws(t["broker"])].append(t["timestamp"])
    want = {}
    gap = dt.timedelta(minutes=5)
    for b, ts in per.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for x in ts[1:]:
            if x - last > gap:
                want[(b, start)] = (last + gap, n)
                start, n = x, 0
            last = x
            n += 1
        want[(b, start)] = (last + gap, n)
    got = {(r.broker, r.session_start.replace(tzinfo=UTC)): (r.session_end.replace(tzinfo=UTC), r.trades)
           for r in stream_jobs.broker_sessions_stream(spark, odd_dir).collect()}
    assert got == want


def test_running_totals_and_dedupe(spark, odd_dir):
    want = defaultdict(lambda: [0, 0])
    for t, _ in _stream_inputs(odd_dir):
        if t["status"] == "FILLED":
            want[t["base_currency"]][0] += 1
            want[t["base_currency"]][1] += t["volume"] or 0
    got = {r.base_currency: [r.filled_trades, r.filled_volume] for r in stream_jobs.running_fill_totals_stream(spark, odd_dir).collect()}
    assert got == dict(want)
    deduped = stream_jobs.dedupe_redelivered_messages(spark, odd_dir)
    raw = read_messages(spark, odd_dir)
    assert deduped.count() == raw.select("seq_no").distinct().count() == deduped.select("seq_no").distinct().count()


def test_stream_enrichment_equals_batch(spark, odd_dir):
    from fxlake.plans import rate_jobs

    streamed = {r.seq_no: (r.snapshot_date, r.rate) for r in stream_jobs.enrich_trade_stream_with_rates(spark, odd_dir).collect()}
    batch = {r.seq_no: (r.snapshot_date, r.rate) for r in rate_jobs.rate_for_pair_asof(spark, odd_dir).collect()}
    assert streamed == batch


def test_minute_windows_over_several_batches(spark, odd_dir, archive_parts):
    from fxlake.session import new_run_dir
    from fxlake.sinks.changelog import run_to_completion
    from fxlake.streaming import reports

    folder = tempfile.mkdtemp(prefix="stream-windows-")
    for i, part in enumerate(archive_parts):
        _write_part(folder, f"trade_messages-{i}.parquet", part, 1_000 * (i + 1))
    records = stream_parquet_files(spark, folder, "trade_messages*.parquet", max_files_per_trigger=1)
    updates = reports.windowed_trade_counts(reports.decoded_records(records))
    result = run_to_completion(spark, updates, new_run_dir(spark, "windows-test"), ["window_start", "currency_pair"])
    want = defaultdict(lambda: [0, 0])
    for t, arrived in _stream_inputs(odd_dir):
        if t["timestamp"] is None or t["currency_pair"] is None:
            continue
        if (arrived - t["timestamp"]).total_seconds() > 600:
            continue
        g = want[(_floor_minute(t["timestamp"]), t["currency_pair"])]
        g[0] += 1
        g[1] += t["volume"] or 0
    got = {(r.window_start.replace(tzinfo=UTC), r.currency_pair): [r.trades, r.volume] for r in result.collect()}
    assert got == dict(want)


def test_sessions_close_across_batches_and_flush_at_the_end(spark, odd_dir, archive_parts):
    from fxlake.session import new_run_dir

    folder = tempfile.mkdtemp(prefix="stream-sessions-")
    for i, part in enumerate(archive_parts):
        _write_part(folder, f"trade_messages-{i}.parquet", part, 1_000 * (i + 1))
    stream = stream_parquet_files(spark, folder, "trade_messages*.parquet", max_files_per_trigger=1)
    got = {(r.broker, r.session_start.replace(tzinfo=UTC)): (r.session_end.replace(tzinfo=UTC), r.trades)
           for r in stream_jobs.sessions_until_drained(spark, stream, new_run_dir(spark, "sessions-test")).collect()}
    per = defaultdict(list)
    for t, _ in _stream_inputs(odd_dir):
        if t["timestamp"] is not None and t["broker"] is not None:
            per[brute.strip_ws(t["broker"])].append(t["timestamp"])
    want = {}
    gap = dt.timedelta(minutes=5)
    for b, ts in per.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for x in ts[1:]:
            if x - last > gap:
                want[(b, start)] = (last + gap, n)
                start, n = x, 0
            last = x
            n += 1
        want[(b, start)] = (last + gap, n)
    assert got == want


def test_window_state_levels_off_and_future_trades_close_nothing(spark):
    """Made-up trades of ten days in ten files, one of them stamped a year ahead."""
    from fxlake.session import new_run_dir
    from fxlake.sinks.changelog import start_changelog
    from fxlake.streaming import reports

    folder, start = tempfile.mkdtemp(prefix="stream-state-"), dt.datetime(2025, 2, 3, tzinfo=UTC)
    for day in range(10):
        rows = []
        for i in range(100):
            at = start + dt.timedelta(days=day, minutes=10 * i)
            stamped = at + dt.timedelta(days=365 if day == 2 and i == 0 else 0)
            text = f'{{"currency_pair":"USDEUR","base_currency":"USD","volume":"1","timestamp":"{stamped:%Y-%m-%d %H:%M:%S}.000"}}'
            rows.append({"seq_no": 100 * day + i, "shard_id": "s", "stream_key": "1", "arrived_at": at, "payload": text})
        _write_part(folder, f"trade_messages-{day}.parquet", pa.Table.from_pylist(rows), 1_000 * (day + 1))
    records = reports.decoded_records(stream_parquet_files(spark, folder, "trade_messages*.parquet", max_files_per_trigger=1))
    run = new_run_dir(spark, "state")
    query = start_changelog(reports.windowed_trade_counts(records), f"{run}/changes", f"{run}/_checkpoint")
    query.awaitTermination()
    held = [max(s["numRowsTotal"] for s in p["stateOperators"]) for p in map(lambda p: p.jsonValue if hasattr(p, "jsonValue") else p, query.recentProgress)]
    assert max(held) <= 350 and spark.read.parquet(f"{run}/changes").agg(F.sum("trades")).first()[0] == 1000
