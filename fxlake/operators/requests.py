"""Execution requests: how many trades each accepted request asks for.

A request body is ``{"trade_executions": n}``.  The producer's rule: ``n``
absent, null or numeric 0 gives one trade; an integer, an integral number such
as 7.0 or a quoted integer gives its value, so the text ``"0"`` gives none;
negative values give none; anything else, or a body that is not one JSON object,
gives none.  Telling ``"0"`` from ``0`` needs the JSON type of the value, so the
field is parsed as a variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlake.functions.json_text import single_object_rows

ACCEPTED = 202


def _size_of(v: Column) -> Column:
    """Trades asked for, from the ``trade_executions`` variant of a body that is
    one JSON object (a null ``v`` means the key is absent)."""
    t = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    number = F.try_variant_get(v, "$", "decimal(38,6)")
    is_number = ~t.isin("STRING", "BOOLEAN", "VOID") & ~t.startswith("OBJECT") & ~t.startswith("ARRAY")
    from_text = F.when(text.rlike(r"^-?[0-9]+$"), F.greatest(text.try_cast("bigint"), F.lit(0)))
    from_number = (
        F.when(number == 0, F.lit(1))
        .when(number == F.floor(number), F.greatest(number.try_cast("bigint"), F.lit(0)))
    )
    return (
        F.when(v.isNull() | (t == "VOID"), F.lit(1))
        .when(t == "STRING", F.coalesce(from_text, F.lit(0)))
        .when(is_number, F.coalesce(from_number, F.lit(0)))
        .otherwise(F.lit(0))
    )


def with_request_size(requests: DataFrame) -> DataFrame:
    """Adds ``n``: the trades an accepted request asks for; 0 for other requests
    and for bodies that are not one JSON object."""
    element = T.StructType([T.StructField("trade_executions", T.VariantType())])
    parsed = single_object_rows(requests, "body", name="_body", element=element, keep_invalid=True)
    n = F.when(
        (F.col("http_status") == ACCEPTED) & F.col("_body").isNotNull(), _size_of(F.col("_body.trade_executions"))
    ).otherwise(F.lit(0))
    return parsed.withColumn("n", n.cast("bigint")).drop("_body")


def expand_requests(requests: DataFrame) -> DataFrame:
    """One row per requested trade: ``request_id, trade_no, total_trades``."""
    sized = with_request_size(requests).where(F.col("n") > 0)
    return sized.select(
        "request_id",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))).alias("trade_no"),
        F.col("n").alias("total_trades"),
    )


def requested_per_day(requests: DataFrame) -> DataFrame:
    """Requests, accepted requests and trades asked for per request date."""
    return (
        with_request_size(requests)
        .groupBy(F.to_date("requested_at").alias("request_date"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("http_status") == ACCEPTED).alias("accepted"),
            F.sum("n").alias("trades_requested"),
        )
    )


def load_by_hour(requests: DataFrame) -> DataFrame:
    """Offered load per hour: requests, accepted, trades asked for, mean size."""
    return (
        with_request_size(requests)
        .groupBy(F.date_trunc("hour", "requested_at").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("http_status") == ACCEPTED).alias("accepted"),
            F.sum("n").alias("trades_requested"),
        )
        .withColumn(
            "mean_size", F.when(F.col("accepted") > 0, F.col("trades_requested") / F.col("accepted"))
        )
    )


def requested_vs_landed_by_hour(requests: DataFrame, trades: DataFrame) -> DataFrame:
    """Trades asked for (accepted requests) and trades landed (by trade time) per hour."""
    # Every request's hour appears; only accepted requests carry trades (n > 0).
    asked = (
        with_request_size(requests)
        .groupBy(F.date_trunc("hour", "requested_at").alias("hour_start"))
        .agg(F.sum("n").alias("trades_requested"))
    )
    landed = (
        trades.where(F.col("timestamp").isNotNull())
        .groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("trades_landed"))
    )
    return asked.join(landed, "hour_start", "full").select(
        "hour_start",
        F.coalesce("trades_requested", F.lit(0)).cast("bigint").alias("trades_requested"),
        F.coalesce("trades_landed", F.lit(0)).cast("bigint").alias("trades_landed"),
    )


def size_reconciliation(requests: DataFrame, trades: DataFrame) -> DataFrame:
    """Per request size: accepted requests, trades they imply, and landed trades
    carrying that size (trades carry no request id, only its size)."""
    asked = (
        with_request_size(requests)
        .where((F.col("http_status") == ACCEPTED) & (F.col("n") > 0))
        .groupBy(F.col("n").alias("size"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    landed = (
        trades.where(F.col("total_trades").isNotNull())
        .groupBy(F.col("total_trades").alias("size"))
        .agg(F.count(F.lit(1)).alias("landed_trades"))
    )
    joined = asked.join(landed, "size", "full")
    requests_n = F.coalesce("requests", F.lit(0)).cast("bigint")
    landed_n = F.coalesce("landed_trades", F.lit(0)).cast("bigint")
    return joined.select(
        "size",
        requests_n.alias("requests"),
        (requests_n * F.col("size")).alias("expected_trades"),
        landed_n.alias("landed_trades"),
        (landed_n - requests_n * F.col("size")).alias("gap"),
    )


# Longest time between a request and its trades, and the ranges that time is cut into.
LONGEST_REQUEST_SECONDS = 600
RANGE_SECONDS = 60


def trace_requests(
    requests: DataFrame, trades: DataFrame, longest: int = LONGEST_REQUEST_SECONDS, width: int = RANGE_SECONDS
) -> DataFrame:
    """``trades`` with the ``request_id`` that made each of them, null for none.

    Trades carry the size of their request but no id.  A trade belongs to the latest accepted
    request of its size (``total_trades``) that was sent no later than the trade's
    ``timestamp`` and at most ``longest`` seconds before; the highest id wins a tie.

    Requests and trades are merged in order of time.  As very many may share one size, time is
    cut into ranges of ``width`` seconds, and the last request of each range is carried into
    those that follow, so no task holds more than one range of one size."""

    def moment(time: Column) -> list[Column]:
        return [F.unix_micros(time).alias("_at"), F.floor(F.unix_micros(time) / (width * 1_000_000)).alias("_range")]

    sent = with_request_size(requests).where("n > 0").select(F.col("n").alias("total_trades"), *moment(F.col("requested_at")), "request_id")
    request = F.struct(F.col("_at").alias("at"), F.col("request_id").alias("id"))
    last = sent.groupBy("total_trades", "_range").agg(F.max(request).alias("_request"))
    following = F.explode(F.sequence(F.col("_range") + 1, F.col("_range") + -(-longest // width)))
    carried = last.select("total_trades", F.col("_request.at").alias("_at"), following.alias("_range"), "_request")
    known = sent.select("total_trades", "_at", "_range", request.alias("_request")).unionByName(carried)
    datable = F.col("timestamp").isNotNull() & F.col("total_trades").isNotNull()
    events = trades.where(datable).select("*", *moment(F.col("timestamp")), F.lit(True).alias("_trade")).unionByName(known, allowMissingColumns=True)
    # Requests come before the trades of the same moment, and count by time and id.
    order = Window.partitionBy("total_trades", "_range").orderBy("_at", F.col("_trade").asc_nulls_first())
    latest = F.max("_request").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_time = F.col("_at") - F.col("_latest.at") <= longest * 1_000_000
    traced = events.withColumn("_latest", latest).where("_trade").withColumn("request_id", F.when(in_time, F.col("_latest.id")))
    return traced.select(*trades.columns, "request_id").unionByName(trades.where(~datable), allowMissingColumns=True)


def delivery_by_request(requests: DataFrame, traced: DataFrame) -> DataFrame:
    """Per accepted request, the trades asked for beside those that ``trace_requests`` found."""
    found = traced.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("landed"), F.min("timestamp").alias("first_trade_at"), F.max("timestamp").alias("last_trade_at")
    )
    landed = F.coalesce("landed", F.lit(0)).cast("bigint")
    return with_request_size(requests).where("n > 0").join(found, "request_id", "left").select(
        "request_id",
        F.col("n").alias("requested_trades"),
        landed.alias("landed_trades"),
        (landed - F.col("n")).alias("gap"),
        "first_trade_at",
        "last_trade_at",
    )
