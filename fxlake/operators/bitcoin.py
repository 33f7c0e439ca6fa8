"""Bitcoin price lookups and conversions.

Prices are exact decimals (``decimal(18,4)``); coin amounts are
``decimal(18,8)``.  A missing or zero price gives null rather than an error, so
one bad quote never fails a whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.lookups import bounded_broadcast

PRICE_TYPE = "decimal(18,4)"
COIN_TYPE = "decimal(18,8)"


def latest_prices(spot_quotes: DataFrame) -> DataFrame:
    """``currency, price``: each currency's price at its greatest quote time."""
    return spot_quotes.groupBy("currency").agg(F.max_by("price", "quoted_at").alias("price"))


def _checked_price(price: Column, on_missing: str, what: Column) -> Column:
    """``price``, or for a missing or zero price null (``on_missing="null"``) or a
    job failure (``on_missing="error"``)."""
    if on_missing not in ("error", "null"):
        raise ValueError("on_missing must be 'error' or 'null'")
    if on_missing == "null":
        return price
    bad = price.isNull() | (price == 0)
    return F.when(bad, F.raise_error(F.concat(F.lit("no bitcoin price for "), what))).otherwise(price)


def attach_latest_price(
    trades: DataFrame, spot_quotes: DataFrame, currency_col: str = "base_currency", on_missing: str = "null"
) -> DataFrame:
    """Adds ``btc_price``: the latest spot price of the trade's currency; null when
    the currency has no quotes, or an error with ``on_missing="error"``."""
    latest = bounded_broadcast(
        latest_prices(spot_quotes).select(F.col("currency").alias("_c"), F.col("price").alias("_p"))
    )
    joined = trades.join(latest, trades[currency_col] == latest["_c"], "left")
    what = F.coalesce(F.col(currency_col), F.lit("null"))
    return joined.withColumn("btc_price", _checked_price(F.col("_p"), on_missing, what)).drop("_c", "_p")


def attach_close_on_date(
    trades: DataFrame,
    closes: DataFrame,
    currency_col: str = "base_currency",
    date_col: Column | None = None,
    on_missing: str = "null",
) -> DataFrame:
    """Adds ``btc_close``: the close of the currency on exactly that date; null
    when there is none, or an error with ``on_missing="error"``."""
    if date_col is None:
        date_col = F.to_date("timestamp")
    t = trades.withColumn("_td", date_col)
    c = bounded_broadcast(
        closes.select(F.col("currency").alias("_c"), F.col("price_date").alias("_pd"), F.col("price").alias("_p"))
    )
    joined = t.join(c, (t[currency_col] == c["_c"]) & (t["_td"] == c["_pd"]), "left")
    what = F.concat_ws(" ", F.col(currency_col), F.col("_td").cast("string"))
    return joined.withColumn("btc_close", _checked_price(F.col("_p"), on_missing, what)).drop("_c", "_pd", "_td", "_p")


def _nonzero(price: Column) -> Column:
    return F.when(price != 0, price)


def amount_to_btc(amount: Column, price: Column, on_missing: str = "error") -> Column:
    """``amount / price`` rounded half up to 12 places, decimal(38,12).  A null or
    zero price fails the job, or gives null with ``on_missing="null"``."""
    price = _checked_price(price, on_missing, F.lit("a conversion to bitcoin"))
    quotient = amount.try_cast("decimal(18,0)") / _nonzero(price).cast(PRICE_TYPE)
    return F.round(quotient, 12).cast("decimal(38,12)")


def stand_in_coins(volume: Column) -> Column:
    """Volume / 100000 as an exact coin quantity, decimal(18,8)."""
    return (volume.try_cast("decimal(18,0)") / F.lit(100000)).try_cast(COIN_TYPE)


def btc_to_amount(coins: Column, price: Column, on_missing: str = "error") -> Column:
    """``coins * price``, exact, decimal(37,12).  A null or zero price fails the
    job, or gives null with ``on_missing="null"``."""
    price = _checked_price(price, on_missing, F.lit("a conversion from bitcoin"))
    return coins.try_cast(COIN_TYPE) * _nonzero(price).cast(PRICE_TYPE)


def close_moving_average(closes: DataFrame, days: int = 7) -> DataFrame:
    """Mean close over the ``days`` calendar days ending on each close's date,
    counting only days that have a close."""
    w = Window.partitionBy("currency").orderBy(F.unix_date("price_date")).rangeBetween(-(days - 1), 0)
    return closes.select(
        "currency",
        "price_date",
        F.avg(F.col("price").cast("double")).over(w).alias("avg_7d"),
        F.count("price").over(w).cast("int").alias("days_present"),
    )


def price_history(closes: DataFrame, currency: str, start_date: str, end_date: str) -> DataFrame:
    """Closes of one currency between two dates, inclusive."""
    return closes.where(
        (F.col("currency") == F.lit(currency))
        & (F.col("price_date") >= F.to_date(F.lit(start_date)))
        & (F.col("price_date") <= F.to_date(F.lit(end_date)))
    ).select("price_date", "price")


def btc_value_of_fills_by_day(trades: DataFrame, closes: DataFrame) -> DataFrame:
    """Per trade date and base currency: filled volume, its value in bitcoin at
    the day's close, and the fills that could not be priced."""
    fills = trades.where((F.col("status") == "FILLED") & F.col("timestamp").isNotNull()).select(
        "base_currency", "volume", F.to_date("timestamp").alias("trade_date")
    )
    priced = attach_close_on_date(fills, closes, "base_currency", F.col("trade_date"))
    value = F.try_divide(F.col("volume").cast("double"), F.col("btc_close").cast("double"))
    return priced.groupBy("trade_date", "base_currency").agg(
        F.sum("volume").alias("filled_volume"),
        F.sum(value).alias("btc_value"),
        F.count_if(F.col("volume").isNull() | F.col("btc_close").isNull()).alias("unpriced_trades"),
    )


def quote_close_divergence(quotes: DataFrame, closes: DataFrame) -> DataFrame:
    """Per currency and date with a quote or a close: how far the day's spot quotes lie from
    that day's close, as a signed share of it."""
    daily = quotes.select("currency", F.to_date("quoted_at").alias("price_date"), "quoted_at", "price").join(
        closes.select("currency", "price_date", F.col("price").alias("close")), ["currency", "price_date"], "full"
    )
    share = F.when(F.col("close") != 0, (F.col("price").cast("double") - F.col("close").cast("double")) / F.col("close").cast("double"))
    widest = F.struct(F.abs("_share").alias("a"), (-F.unix_micros("quoted_at")).alias("t"))
    return daily.withColumn("_share", share).groupBy("currency", "price_date").agg(
        F.max("close").alias("close"),
        F.count("quoted_at").alias("quotes"),
        F.min("_share").alias("min_divergence"),
        F.max("_share").alias("max_divergence"),
        F.max_by("quoted_at", F.when(F.col("_share").isNotNull(), widest)).alias("widest_quoted_at"),
    )
