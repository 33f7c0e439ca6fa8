"""Every US dollar value that a trade has had while rates came in and were revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.lookups import bounded_broadcast
from fxlake.operators.rates import RATE_TYPE


def dollar_rate_periods(candidates: DataFrame, wanted: DataFrame) -> DataFrame:
    """``base_currency, trade_date, since, until, usd_rate``: the dollar rate in force on a date,
    as it was known from one moment to the next, for ``wanted`` (``base_currency, trade_date``).

    ``candidates`` are the rates of all documents.  At any moment the newest snapshot on or
    before the date counts, among those fetched by then, with its latest rate for the dollar,
    or none if it never had one.  The first period has no start, the last no end."""
    documents = candidates.groupBy("base_currency", "rate_date", "fetched_at", "doc_id").agg(
        F.max(F.when(F.col("target_currency") == "USD", F.col("rate"))).alias("rate")
    )
    known = wanted.join(documents, "base_currency").where("rate_date <= trade_date")
    of_date = ["base_currency", "trade_date"]
    by_then = Window.partitionBy(*of_date).orderBy("fetched_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    priced = F.max(F.when(F.col("rate").isNotNull(), F.struct("rate_date", "fetched_at", "doc_id", "rate"))).over(by_then)
    moments = known.select(*of_date, F.col("fetched_at").alias("since"), F.max("rate_date").over(by_then).alias("newest"), priced.alias("priced"))
    rates = moments.select(*of_date, "since", F.when(F.col("priced.rate_date") == F.col("newest"), F.col("priced.rate")).alias("usd_rate")).distinct()
    rates = rates.unionByName(wanted.withColumn("since", F.lit(None).cast("timestamp")).withColumn("usd_rate", F.lit(None).cast(RATE_TYPE)))
    order = Window.partitionBy(*of_date).orderBy(F.col("since").asc_nulls_first())
    changed = rates.withColumn("same", F.col("since").isNotNull() & F.lag("usd_rate").over(order).eqNullSafe(F.col("usd_rate"))).where("not same")
    return changed.select(*of_date, "since", F.lead("since").over(order).alias("until"), "usd_rate")


def valuation_history(trades: DataFrame, candidates: DataFrame) -> DataFrame:
    """``seq_no, valid_from, valid_to, usd_rate, usd_notional``: one row per trade and period in
    which its dollar rate stayed the same, from its arrival on.

    The rate depends on the trade's base currency and date only, so the periods are found once
    for these and then cut to each trade."""
    dated = trades.withColumn("trade_date", F.to_date("timestamp"))
    priced = F.coalesce((F.col("base_currency") != "USD") & F.col("trade_date").isNotNull(), F.lit(False))
    wanted = dated.where(priced).select("base_currency", "trade_date").distinct()
    periods = bounded_broadcast(dollar_rate_periods(candidates, wanted))
    found = dated.where(priced).join(periods, ["base_currency", "trade_date"]).where("until is null or until > arrived_at")
    fixed = dated.where(~priced).withColumn("usd_rate", F.when(F.col("base_currency") == "USD", F.lit(1).cast(RATE_TYPE)))
    every = found.unionByName(fixed, allowMissingColumns=True)
    return every.select(
        "seq_no",
        F.greatest("arrived_at", "since").alias("valid_from"),
        F.col("until").alias("valid_to"),
        "usd_rate",
        (F.col("volume").cast("double") * F.col("usd_rate").cast("double")).alias("usd_notional"),
    )
