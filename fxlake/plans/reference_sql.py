"""Reference SQL for some jobs, written for DuckDB over the same stored tables
(registered as views under their table names).  Tests run both and compare.

A file may use ``{name}`` to include another file's query as a sub-query."""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

# Query name -> SQL file computing the same rows.
REFERENCE_FILES = {
    "assign_trade_code": "assign_trade_code",
    "resolve_exchanges": "resolve_exchanges",
    "currency_from_symbol": "currency_from_symbol",
    "expand_exec_requests": "expand_exec_requests",
    "total_trades_requested": "total_trades_requested",
    "request_load_by_hour": "request_load_by_hour",
    "load_fx_rates": "fx_rate_history",
    "latest_rate_snapshot": "latest_rate_snapshot",
    "rate_coverage_gaps": "rate_coverage_gaps",
    "load_btc_closes": "btc_closes",
    "btc_price_history": "btc_price_history",
    "btc_close_moving_average": "btc_close_moving_average",
}

_INCLUDES = ["request_sizes", "fx_rate_history", "btc_closes"]


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read().strip()


def sql_text(name: str) -> str:
    """The SQL of one file with its includes expanded."""
    text = _read(name)
    for inc in _INCLUDES:
        token = "{" + inc + "}"
        if token in text:
            text = text.replace(token, sql_text(inc))
    return text


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return {query: sql_text(file) for query, file in REFERENCE_FILES.items()}
