"""Jobs compared with their DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pytest

from fxlake.plans import btc_jobs, lookup_jobs, rate_jobs, request_jobs, ticket_jobs
from fxlake.plans.reference_sql import reference_sql

JOBS = {
    "assign_trade_code": ticket_jobs.assign_trade_code,
    "resolve_exchanges": ticket_jobs.resolve_exchanges,
    "currency_from_symbol": lookup_jobs.currency_from_symbol,
    "expand_exec_requests": request_jobs.expand_exec_requests,
    "total_trades_requested": request_jobs.total_trades_requested,
    "request_load_by_hour": request_jobs.request_load_by_hour,
    "load_fx_rates": rate_jobs.load_fx_rates,
    "latest_rate_snapshot": rate_jobs.latest_rate_snapshot,
    "rate_coverage_gaps": rate_jobs.rate_coverage_gaps,
    "load_btc_closes": btc_jobs.load_btc_closes,
    "btc_price_history": btc_jobs.btc_price_history,
    "btc_close_moving_average": btc_jobs.btc_close_moving_average,
}
TABLES = ["order_tickets", "exchanges", "currencies", "exec_requests", "rate_docs", "btc_docs"]


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, folder):
    import os

    from tests.conftest import DATA_ROOT

    data_dir = os.path.join(DATA_ROOT, folder)
    df = JOBS[name](spark, data_dir)
    got_cols = df.columns
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    cols, want = _duck(data_dir, reference_sql()[name])
    assert cols == got_cols
    assert len(got) == len(want)

    def key(row):
        return repr(tuple(v for v in row if not isinstance(v, float)))

    want_by_key = {key(r): r for r in want}
    assert len(want_by_key) == len(want)
    for row in got:
        other = want_by_key[key(row)]
        for a, b in zip(row, other):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12), (row, other)
            else:
                assert a == b, (row, other)
