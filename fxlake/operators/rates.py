"""Rate lookups and currency conversion as joins against the rate history.

The history has one row per ``rate_date, base_currency, target_currency``.  A
snapshot is all rows of one base on one date.  Lookups never change the number of
trades (except :func:`rates_for_base`, which returns one row per target).

The as-of lookup (newest snapshot on or before the trade date) is an equi-join:
each base's snapshot dates are expanded into a calendar with one row per day from
its first to its last snapshot, naming the snapshot in force that day.  A trade
dated after the last snapshot looks up the last day.  The calendar has
bases x days rows, independent of the number of trades, so no trade scans a
pair's whole history and no range condition falls back to a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlake.operators.lookups import bounded_broadcast

RATE_TYPE = "decimal(19,10)"


def _one() -> Column:
    return F.lit(1).cast(RATE_TYPE)


ON_MISSING = ("error", "null")


def missing_rate(rate: Column, same: Column, on_missing: str, what: Column) -> Column:
    """``rate``, or for a missing rate (no snapshot, target absent, zero rate)
    either null (``on_missing="null"``) or a job failure naming the lookup
    (``on_missing="error"``, the behaviour of a per-trade rate client)."""
    if on_missing not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}")
    if on_missing == "null":
        return rate
    return F.when(rate.isNull() & ~F.coalesce(same, F.lit(False)), F.raise_error(F.concat(F.lit("no rate for "), what))).otherwise(rate)


def snapshot_bounds(history: DataFrame) -> DataFrame:
    """``base_currency, first_date, last_date`` of each base's snapshots."""
    return history.groupBy(F.col("base_currency").alias("_b")).agg(
        F.min("rate_date").alias("_first"), F.max("rate_date").alias("_last")
    )


def snapshot_calendar(history: DataFrame) -> DataFrame:
    """``_b, _day, snapshot_date``: for every day from a base's first to last
    snapshot, the newest snapshot date on or before it."""
    dates = history.select(F.col("base_currency").alias("_b"), "rate_date").distinct()
    nxt = F.lead("rate_date").over(Window.partitionBy("_b").orderBy("rate_date"))
    spans = dates.withColumn("_next", nxt)
    last_day = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("rate_date"))
    return spans.select(
        "_b", F.explode(F.sequence(F.col("rate_date"), last_day)).alias("_day"), F.col("rate_date").alias("snapshot_date")
    )


class SnapshotIndex:
    """A rate history prepared for lookups: per-base bounds, the day calendar and
    the rate rows, each size-checked for broadcast once, so several lookups of a
    job share them."""

    def __init__(self, history: DataFrame):
        self.history = history
        self.bounds = bounded_broadcast(snapshot_bounds(history))
        self.calendar = bounded_broadcast(snapshot_calendar(history))
        self.rates = _history_side(history)


def _index(history: DataFrame | SnapshotIndex) -> SnapshotIndex:
    return history if isinstance(history, SnapshotIndex) else SnapshotIndex(history)


def attach_snapshot_date(
    trades: DataFrame, history: DataFrame | SnapshotIndex, base_col: str, date_col: Column
) -> DataFrame:
    """Adds ``snapshot_date``: the greatest rate date of the base on or before
    ``date_col``; null when there is none or the date or base is null."""
    index = _index(history)
    bounds, calendar = index.bounds, index.calendar
    t = trades.withColumn("_td", date_col)
    t = t.join(bounds, t[base_col] == bounds["_b"], "left")
    t = t.withColumn("_lookup", F.when(F.col("_td") >= F.col("_first"), F.least("_td", "_last"))).drop(
        "_b", "_first", "_last"
    )
    t = t.join(calendar, (t[base_col] == calendar["_b"]) & (t["_lookup"] == calendar["_day"]), "left")
    return t.drop("_b", "_day", "_lookup", "_td")


def _history_side(history: DataFrame) -> DataFrame:
    return bounded_broadcast(
        history.select(
            F.col("rate_date").alias("_rd"),
            F.col("base_currency").alias("_rb"),
            F.col("target_currency").alias("_rt"),
            F.col("rate").alias("_h_rate"),
        )
    )


def rate_asof(
    trades: DataFrame,
    history: DataFrame | SnapshotIndex,
    base_col: str = "base_currency",
    target_col: str = "target_currency",
    date_col: Column | None = None,
    rate_name: str = "rate",
    snapshot_name: str = "snapshot_date",
    on_missing: str = "error",
) -> DataFrame:
    """Adds the as-of snapshot date and the rate of the pair in that snapshot.

    Same base and target: rate 1 and no snapshot date, even for unknown codes.
    A target missing from the chosen snapshot (older snapshots are not
    searched), no snapshot at all, or a null code or date is a missing rate:
    an error by default, or null with ``on_missing="null"``."""
    if date_col is None:
        date_col = F.to_date("timestamp")
    same = F.col(base_col) == F.col(target_col)
    index = _index(history)
    with_snap = attach_snapshot_date(trades, index, base_col, date_col)
    rates = index.rates
    joined = with_snap.join(
        rates,
        (with_snap[base_col] == rates["_rb"])
        & (with_snap["snapshot_date"] == rates["_rd"])
        & (with_snap[target_col] == rates["_rt"]),
        "left",
    )
    what = F.concat_ws(" ", F.col(base_col), F.col(target_col), F.col("snapshot_date").cast("string"))
    rate = missing_rate(F.when(same, _one()).otherwise(F.col("_h_rate")), same, on_missing, what)
    return joined.withColumn(rate_name, rate).withColumn(
        snapshot_name, F.when(same, F.lit(None).cast("date")).otherwise(F.col("snapshot_date"))
    ).drop("_rd", "_rb", "_rt", "_h_rate", *(["snapshot_date"] if snapshot_name != "snapshot_date" else []))


def rate_on_date(
    trades: DataFrame,
    history: DataFrame,
    base_col: str = "base_currency",
    target_col: str = "target_currency",
    date_col: Column | None = None,
    on_missing: str = "error",
) -> DataFrame:
    """Adds ``rate``: the pair's rate published exactly on the date; 1 for the
    same base and target; otherwise missing without falling back to an earlier
    date (an error, or null with ``on_missing="null"``)."""
    if date_col is None:
        date_col = F.to_date("timestamp")
    t = trades.withColumn("_td", date_col)
    rates = _history_side(history)
    joined = t.join(
        rates, (t[base_col] == rates["_rb"]) & (t["_td"] == rates["_rd"]) & (t[target_col] == rates["_rt"]), "left"
    )
    same = F.col(base_col) == F.col(target_col)
    what = F.concat_ws(" ", F.col(base_col), F.col(target_col), F.col("_td").cast("string"))
    rate = missing_rate(F.when(same, _one()).otherwise(F.col("_h_rate")), same, on_missing, what)
    return joined.withColumn("rate", rate).drop("_rd", "_rb", "_rt", "_h_rate", "_td")


def latest_snapshot(history: DataFrame) -> DataFrame:
    """All rows of each base's most recent rate date."""
    last = snapshot_bounds(history).select("_b", "_last")
    last = bounded_broadcast(last)
    return history.join(last, (history["base_currency"] == last["_b"]) & (history["rate_date"] == last["_last"])).select(
        "rate_date", "base_currency", "target_currency", "rate", "position"
    )


def rate_latest(
    trades: DataFrame,
    history: DataFrame,
    base_col: str = "base_currency",
    target_col: str = "target_currency",
    on_missing: str = "error",
) -> DataFrame:
    """Adds ``rate`` from the latest snapshot of the base; 1 for same codes; a
    missing rate is an error, or null with ``on_missing="null"``."""
    snap = bounded_broadcast(
        latest_snapshot(history).select(
            F.col("base_currency").alias("_rb"), F.col("target_currency").alias("_rt"), F.col("rate").alias("_h_rate")
        )
    )
    joined = trades.join(snap, (trades[base_col] == snap["_rb"]) & (trades[target_col] == snap["_rt"]), "left")
    same = F.col(base_col) == F.col(target_col)
    what = F.concat_ws(" ", F.col(base_col), F.col(target_col), F.lit("latest"))
    rate = missing_rate(F.when(same, _one()).otherwise(F.col("_h_rate")), same, on_missing, what)
    return joined.withColumn("rate", rate).drop("_rb", "_rt", "_h_rate")


def rates_for_base(trades: DataFrame, history: DataFrame, base_col: str = "base_currency") -> DataFrame:
    """One row per trade and target of the snapshot in force on the trade date:
    ``..., target_currency, snapshot_date, rate``.  Trades without a snapshot give
    no rows."""
    t = trades.where(F.col("timestamp").isNotNull() & F.col(base_col).isNotNull())
    with_snap = attach_snapshot_date(t, history, base_col, F.to_date("timestamp")).where(
        F.col("snapshot_date").isNotNull()
    )
    rates = bounded_broadcast(
        history.select(
            F.col("rate_date").alias("_rd"),
            F.col("base_currency").alias("_rb"),
            F.col("target_currency").alias("rate_target"),
            F.col("rate"),
        )
    )
    return with_snap.join(
        rates, (with_snap[base_col] == rates["_rb"]) & (with_snap["snapshot_date"] == rates["_rd"])
    ).drop("_rd", "_rb")


def convert_float(amount: Column, rate: Column, same_currency: Column) -> Column:
    """``amount * rate`` as an unrounded double; the amount itself for same codes."""
    return F.when(same_currency, amount.cast("double")).otherwise(amount.cast("double") * rate.cast("double"))


def require_exact_amount(df: DataFrame, amount_col: str) -> None:
    """Refuses a floating-point amount column for exact conversion, before any
    job runs (the check reads only the schema)."""
    dtype = df.schema[amount_col].dataType
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        raise TypeError(f"exact conversion needs an integer or decimal amount; {amount_col} is {dtype.simpleString()}")


def convert_exact(amount: Column, rate: Column, same_currency: Column) -> Column:
    """``amount`` as decimal(18,4) times ``rate`` as decimal(19,10): the exact
    product, typed decimal(38,14).  The amount itself for same codes; null for an amount
    beyond that type."""
    a = amount.try_cast("decimal(18,4)")
    product = a * rate.cast(RATE_TYPE)
    return F.when(same_currency, a.cast("decimal(38,14)")).otherwise(product)


def coverage_gaps(history: DataFrame) -> DataFrame:
    """``base_currency, missing_date``: Monday-to-Friday dates between a base's
    first and last rate date on which the base has no rate."""
    bounds = snapshot_bounds(history)
    days = bounds.select(F.col("_b").alias("base_currency"), F.explode(F.sequence("_first", "_last")).alias("missing_date"))
    weekdays = days.where(~F.dayofweek("missing_date").isin(1, 7))
    present = history.select("base_currency", F.col("rate_date").alias("missing_date")).distinct()
    return weekdays.join(present, ["base_currency", "missing_date"], "left_anti")


def revision_audit(candidates: DataFrame) -> DataFrame:
    """Keys whose candidates disagree: first and final value, candidate count and
    relative change."""
    order = F.struct("fetched_at", "doc_id")
    return (
        candidates.groupBy("rate_date", "base_currency", "target_currency")
        .agg(
            F.min_by("rate", order).alias("first_rate"),
            F.max_by("rate", order).alias("final_rate"),
            F.count(F.lit(1)).alias("documents"),
            F.min("rate").alias("_lo"),
            F.max("rate").alias("_hi"),
        )
        .where(F.col("_lo") != F.col("_hi"))
        .select(
            "rate_date",
            "base_currency",
            "target_currency",
            "first_rate",
            "final_rate",
            "documents",
            ((F.col("final_rate") - F.col("first_rate")) / F.col("first_rate")).cast("double").alias("relative_change"),
        )
    )


def best_paths(history: DataFrame) -> DataFrame:
    """Best conversion rate between every ordered pair of different currencies per
    date through chains of one to three rates of that date, which may pass a currency
    twice: ``rate_date, from_currency, to_currency, best_rate, hops``.

    Only the best two-rate chain of each ``(date, from, to)`` is extended by a third
    rate, including chains that return to their start, so three-rate chains are never
    all made."""
    edges = history.where(F.col("base_currency") != F.col("target_currency")).select(
        "rate_date", F.col("base_currency").alias("a"), F.col("target_currency").alias("b"), F.col("rate").cast("double").alias("r")
    )
    e1 = edges.alias("e1")
    e2 = edges.alias("e2")
    two = (
        e1.join(e2, (F.col("e1.rate_date") == F.col("e2.rate_date")) & (F.col("e1.b") == F.col("e2.a")))
        .select(
            F.col("e1.rate_date").alias("rate_date"),
            F.col("e1.a").alias("a"),
            F.col("e2.b").alias("c"),
            (F.col("e1.r") * F.col("e2.r")).alias("r"),
        )
    )
    best_two = two.groupBy("rate_date", "a", "c").agg(F.max("r").alias("r"))
    # Three rates: x -> a (one rate), then a -> m -> c (a best two-rate chain).
    first = edges.select("rate_date", F.col("a").alias("x"), F.col("b").alias("a1"), F.col("r").alias("r1"))
    three = (
        first.join(best_two, (first["rate_date"] == best_two["rate_date"]) & (first["a1"] == best_two["a"]))
        .where(F.col("x") != F.col("c"))
        .select(first["rate_date"], F.col("x").alias("a"), "c", (F.col("r1") * F.col("r")).alias("r"))
    )
    candidates = (
        edges.select("rate_date", "a", F.col("b").alias("c"), "r", F.lit(1).alias("hops"))
        .unionByName(best_two.where("a != c").select("rate_date", "a", "c", "r", F.lit(2).alias("hops")))
        .unionByName(three.withColumn("hops", F.lit(3)))
    )
    best = candidates.groupBy("rate_date", "a", "c").agg(
        F.max_by(F.struct("r", (-F.col("hops")).alias("nh")), F.struct("r", (-F.col("hops")).alias("nh"))).alias("w")
    )
    return best.select(
        "rate_date",
        F.col("a").alias("from_currency"),
        F.col("c").alias("to_currency"),
        F.col("w.r").alias("best_rate"),
        (-F.col("w.nh")).cast("int").alias("hops"),
    )
