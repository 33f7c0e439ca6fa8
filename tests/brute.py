"""Brute-force reference computations in plain Python, for comparing with the
Spark jobs on small inputs.  Each one follows the documented rule directly, row
by row, with Python's strict JSON parser (which, like the jobs, takes NaN)."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

UTC = dt.timezone.utc


def rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _int_text(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
        return int(v)
    return None


def _ts(v):
    if not isinstance(v, str):
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S.%fZ"):
        if fmt.endswith("Z") != v.endswith("Z"):
            continue
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\.\d{3}Z?", v):
            continue
        try:
            return dt.datetime.strptime(v, fmt).replace(tzinfo=UTC)
        except ValueError:
            return None
    return None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def landed_trades(data_dir: str) -> dict[int, dict]:
    """seq_no -> decoded trade, one per distinct seq_no with an object payload."""
    out = {}
    for r in rows(data_dir, "trade_messages"):
        o = parse_object(r["payload"])
        if o is None or r["seq_no"] in out:
            continue
        rate = o.get("current_rate")
        se = o.get("stock_exchange")
        se = se if isinstance(se, list) else None
        out[r["seq_no"]] = {
            "seq_no": r["seq_no"],
            "arrived_at": r["arrived_at"],
            "current_rate": float(rate) if isinstance(rate, (int, float)) and not isinstance(rate, bool) and math.isfinite(rate) else None,
            "region": _text(o.get("region")),
            "base_currency": _text(o.get("base_currency")),
            "target_currency": _text(o.get("target_currency")),
            "currency_pair": _text(o.get("currency_pair")),
            "volume": _int_text(o.get("volume")),
            "broker": _text(o.get("broker")),
            "broker_phone": _text(o.get("broker_phone")),
            "timestamp": _ts(o.get("timestamp")),
            "status": _text(o.get("status")),
            "trade_code_dict": o.get("trade_code_dict") if isinstance(o.get("trade_code_dict"), dict) else None,
            "trade_code": _text(o.get("trade_code")),
            "stock_exchange": None if se is None else (se[0] if len(se) > 0 else None, se[1] if len(se) > 1 else None),
            "total_trades": _int_text(o.get("total_trades")),
        }
    return out


def quarantined(data_dir: str) -> set[int]:
    bad = set()
    for r in rows(data_dir, "trade_messages"):
        if parse_object(r["payload"]) is None:
            bad.add(r["seq_no"])
    return bad


def filled_notional_by_pair(trades: dict) -> dict:
    out = defaultdict(lambda: [0, None, None])
    for t in trades.values():
        if t["status"] == "FILLED" and t["currency_pair"] is not None:
            g = out[t["currency_pair"]]
            g[0] += 1
            if t["volume"] is not None:
                g[1] = (g[1] or 0) + t["volume"]
                if t["current_rate"] is not None:
                    g[2] = (g[2] or 0.0) + t["volume"] * t["current_rate"]
    return {k: tuple(v) for k, v in out.items()}


def strip_ws(s):
    return None if s is None else re.sub(r"^\s+|\s+$", "", s, flags=re.ASCII)


def request_size(body: str, status: int) -> int:
    if status != 202:
        return 0
    o = parse_object(body)
    if o is None:
        return 0
    if "trade_executions" not in o or o["trade_executions"] is None:
        return 1
    v = o["trade_executions"]
    if isinstance(v, bool):
        return 0
    if isinstance(v, str):
        return max(int(v), 0) if re.fullmatch(r"-?[0-9]+", v) else 0
    if isinstance(v, (int, float)):
        if isinstance(v, float) and not math.isfinite(v):
            return 0
        if v == 0:
            return 1
        if v == int(v):
            return max(int(v), 0)
    return 0


def fx_rate_history(data_dir: str) -> dict[tuple, tuple]:
    """(rate_date, base, target) -> (rate Decimal, position)."""
    best = {}
    for r in rows(data_dir, "rate_docs"):
        if r["http_status"] != 200:
            continue
        try:
            o = json.loads(r["body"], parse_float=Decimal)
        except ValueError:
            continue
        if not isinstance(o, dict) or not isinstance(o.get("rates"), dict):
            continue
        try:
            day = dt.date.fromisoformat(o.get("date")) if isinstance(o.get("date"), str) else None
        except ValueError:
            day = None
        base = o.get("base")
        if day is None or base is None:
            continue
        for pos, (target, value) in enumerate(o["rates"].items()):
            if isinstance(value, bool) or not isinstance(value, (int, Decimal)):
                continue
            value = Decimal(value)
            if not value.is_finite() or value <= 0:
                continue
            key = (day, base, target)
            order = (r["fetched_at"], r["doc_id"])
            if key not in best or order > best[key][0]:
                best[key] = (order, (value.quantize(Decimal("1e-10"), rounding=ROUND_HALF_UP), pos))
    return {k: v[1] for k, v in best.items()}


def asof(history: dict, base, target, day):
    """(snapshot_date, rate) by the as-of rule."""
    if base is not None and base == target:
        return None, Decimal(1)
    if base is None or day is None:
        return None, None
    dates = [d for (d, b, _) in history if b == base and d <= day]
    if not dates:
        return None, None
    snap = max(dates)
    v = history.get((snap, base, target)) if target is not None else None
    return snap, (v[0] if v else None)
