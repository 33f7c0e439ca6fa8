"""The trading book: what filled trades leave in each currency, and what that is worth."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators import rates
from fxlake.operators.lookups import trim_space

BOOK_COLUMNS = ["status", "timestamp", "base_currency", "target_currency", "volume", "current_rate"]


def booked_fills(trades: DataFrame) -> DataFrame:
    """Filled trades with all that a booking needs."""
    return trades.where(F.col("status") == "FILLED").dropna(subset=BOOK_COLUMNS)


def daily_positions(trades: DataFrame, history: DataFrame) -> DataFrame:
    """``position_date, currency, position, usd_value``: the units of each currency held at the
    end of every UTC date, and their value in US dollars at the rate in force that date.

    Filled trades are first added up by date and currency, where they combine before they are
    shuffled.  Running totals go over these daily sums only, with the days between filled in."""
    fills = booked_fills(trades).withColumn("position_date", F.to_date("timestamp"))
    given = F.struct(F.col("base_currency").alias("currency"), (-F.col("volume")).cast("double").alias("units"))
    got = F.struct(F.col("target_currency").alias("currency"), (F.col("volume") * F.col("current_rate")).alias("units"))
    moves = fills.select("position_date", F.explode(F.array(given, got)).alias("m")).select("position_date", "m.*")
    daily = moves.groupBy("currency", "position_date").agg(F.sum("units").alias("units"))
    until = F.coalesce(
        F.date_sub(F.lead("position_date").over(Window.partitionBy("currency").orderBy("position_date")), 1),
        F.max("position_date").over(Window.partitionBy()),
    )
    # The window over everything sees one row per currency and date with a trade.
    totals = daily.select(
        "currency", "position_date", until.alias("until"), F.sum("units").over(Window.partitionBy("currency").orderBy("position_date")).alias("position")
    )
    held = totals.select("currency", F.explode(F.sequence("position_date", "until")).alias("position_date"), "position")
    priced = rates.rate_asof(
        held.withColumn("_usd", F.lit("USD")), history, "_usd", "currency", F.col("position_date"), "_rate", "_snap", on_missing="null"
    )
    return priced.select("position_date", "currency", "position", (F.col("position") / F.col("_rate").cast("double")).alias("usd_value"))


def value_at_risk(positions: DataFrame, history: DataFrame, tail: float = 0.05) -> DataFrame:
    """``position_date, book_value, scenarios, value_at_risk, worst_date``: what the book of each
    date would lose if past daily moves of the dollar's rates came again.

    A scenario is a step from one rate date to the next, up to the book's own date.  The value
    at risk is the least loss that no more than the ``tail`` share of scenarios exceed."""
    usd = history.where("base_currency = 'USD'").select("rate_date", F.col("target_currency").alias("currency"), F.col("rate").cast("double").alias("rate"))
    dates = usd.select("rate_date").distinct()
    steps = dates.select(F.lag("rate_date").over(Window.orderBy("rate_date")).alias("earlier"), F.col("rate_date").alias("later")).where("earlier is not null")
    before, after = (usd.select(F.col("rate_date").alias(d), "currency", F.col("rate").alias(f"{d}_rate")) for d in ("earlier", "later"))
    moves = steps.join(before, "earlier").join(after, ["later", "currency"]).where("currency != 'USD'")
    moves = moves.select("later", "currency", (F.col("earlier_rate") / F.col("later_rate") - 1).alias("move"))
    # The dollar does not move.  Its row brings every date together with every scenario.
    moves = moves.unionByName(steps.select("later", F.lit("USD").alias("currency"), F.lit(0.0).alias("move")))
    book = positions.where("usd_value is not null").select("position_date", "currency", "usd_value")
    book = book.unionByName(positions.select("position_date", F.lit("USD").alias("currency"), F.lit(0.0).alias("usd_value")).distinct())
    values = book.groupBy("position_date").agg(F.sum("usd_value").alias("book_value"))
    losses = book.join(moves, "currency").where("later <= position_date").groupBy("position_date", "later").agg(
        (-F.sum(F.col("usd_value") * F.col("move"))).alias("loss")
    )
    ranked = losses.select(
        "*",
        (F.rank().over(Window.partitionBy("position_date").orderBy(F.desc("loss"))) - 1).alias("worse"),
        F.count("*").over(Window.partitionBy("position_date")).alias("scenarios"),
    )
    kept = F.when(F.col("worse") <= F.col("scenarios") * F.lit(Decimal(str(tail))), F.col("loss"))
    worst = F.struct("loss", (-F.unix_date("later")).alias("d"))
    return ranked.groupBy("position_date").agg(
        F.max("scenarios").alias("scenarios"), F.min(kept).alias("value_at_risk"), F.max_by("later", worst).alias("worst_date")
    ).join(values, "position_date").select("position_date", "book_value", "scenarios", "value_at_risk", "worst_date")


# Trades of a market that are matched in one task.
MATCHED_TOGETHER = 50_000
MARKET = ["first_currency", "second_currency"]


def realized_profit(trades: DataFrame, together: int = MATCHED_TOGETHER) -> DataFrame:
    """``first_currency, second_currency, trade_date, realized_profit, closed_quantity,
    open_quantity``: what filled trades earn by closing earlier opposite ones, first in, first
    out, per market and UTC date.

    First in, first out means that the n-th unit ever bought meets the n-th unit ever sold.  So
    each trade takes up a stretch of its side's running quantity, and where stretches of the two
    sides overlap, units are closed.  Running quantities are sums of earlier days and within
    the day; overlaps are found in blocks of quantity, however busy a market is."""
    used = booked_fills(trades).where("volume > 0 and current_rate > 0 and base_currency != target_currency")
    sells = F.col("base_currency") < F.col("target_currency")
    fills = used.select(
        F.least("base_currency", "target_currency").alias("first_currency"),
        F.greatest("base_currency", "target_currency").alias("second_currency"),
        F.to_date("timestamp").alias("trade_date"),
        "timestamp",
        "seq_no",
        sells.alias("sold"),
        F.when(sells, F.col("volume")).otherwise(F.col("volume") * F.col("current_rate")).cast("double").alias("units"),
        F.when(sells, F.col("current_rate")).otherwise(1 / F.col("current_rate")).alias("price"),
    )
    side = [*MARKET, "sold"]
    days = fills.groupBy(*side, "trade_date").agg(F.sum("units").alias("day_units"), F.count("*").alias("fills"))
    earlier = Window.partitionBy(*side).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    begins = days.withColumn("before", F.coalesce(F.sum("day_units").over(earlier), F.lit(0.0)))
    blocks = days.groupBy(*side).agg(F.sum("day_units").alias("units"), F.sum("fills").alias("fills")).groupBy(*MARKET).agg(
        (F.max("units") / F.ceil(F.sum("fills") / together)).alias("width")
    )
    in_day = Window.partitionBy(*side, "trade_date").orderBy("timestamp", "seq_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = fills.withColumn("until", F.sum("units").over(in_day)).join(begins.select(*side, "trade_date", "before"), [*side, "trade_date"])
    end = F.col("before") + F.col("until")
    stretches = placed.join(blocks, MARKET).select(*side, "trade_date", "price", "width", (end - F.col("units")).alias("start"), end.alias("end"))
    block = F.explode(F.sequence(F.floor(F.col("start") / F.col("width")), F.floor(F.col("end") / F.col("width")))).alias("block")
    cut = stretches.select("*", block).withColumn("from", F.greatest("start", F.col("block") * F.col("width")))
    order = Window.partitionBy(*MARKET, "block").orderBy("from", "end", "sold")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def latest(sold: bool) -> Column:
        return F.last(F.when(F.col("sold") == sold, F.struct("end", "price", "trade_date")), ignorenulls=True).over(so_far)

    met = cut.select(*MARKET, "from", latest(False).alias("buy"), latest(True).alias("sale"), F.coalesce(F.lead("from").over(order), (F.col("block") + 1) * F.col("width")).alias("to"))
    closed = F.least("to", "buy.end", "sale.end") - F.col("from")
    closings = met.where("buy is not null and sale is not null").withColumn("closed", closed).where("closed > 0")
    earned = closings.groupBy(*MARKET, F.greatest("buy.trade_date", "sale.trade_date").alias("trade_date")).agg(
        F.sum(F.col("closed") * (F.col("sale.price") - F.col("buy.price"))).alias("profit"), F.sum("closed").alias("closed")
    )
    net = days.groupBy(*MARKET, "trade_date").agg(F.sum(F.when(F.col("sold"), -F.col("day_units")).otherwise(F.col("day_units"))).alias("net"))
    return net.join(earned, [*MARKET, "trade_date"], "left").select(
        *MARKET,
        "trade_date",
        F.coalesce("profit", F.lit(0.0)).alias("realized_profit"),
        F.coalesce("closed", F.lit(0.0)).alias("closed_quantity"),
        F.sum("net").over(Window.partitionBy(*MARKET).orderBy("trade_date")).alias("open_quantity"),
    )


LEVELS = ["region", "base_currency", "status"]


def activity_summary(trades: DataFrame, history: DataFrame) -> DataFrame:
    """Trades, active brokers and US dollar notional per trade date, at every level of region,
    base currency and status; ``grouped_by`` names the columns of the level.

    Trades are first added up by all levels and broker, so only these sums are repeated for
    the eight levels."""
    dated = trades.where(F.col("timestamp").isNotNull()).withColumn("trade_date", F.to_date("timestamp")).withColumn("_usd", F.lit("USD"))
    priced = rates.rate_asof(dated, history, target_col="_usd", rate_name="_rate", snapshot_name="_snap", on_missing="null")
    notional = F.col("volume").cast("double") * F.col("_rate").cast("double")
    sums = priced.groupBy("trade_date", *LEVELS, trim_space(F.col("broker")).alias("broker")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(notional).alias("usd")
    )
    levels = [["trade_date", *(c for i, c in enumerate(LEVELS) if chosen >> i & 1)] for chosen in range(1 << len(LEVELS))]
    named = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in LEVELS))
    return sums.groupingSets([[F.col(c) for c in level] for level in levels], "trade_date", *LEVELS).agg(
        named.alias("grouped_by"),
        F.sum("n").alias("trades"),
        F.count_distinct("broker").alias("brokers"),
        F.coalesce(F.sum("usd"), F.lit(0.0)).alias("usd_notional"),
    ).select("trade_date", "grouped_by", *LEVELS, "trades", "brokers", "usd_notional")
