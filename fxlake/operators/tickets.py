"""Order tickets: trade codes, exchange codes, wire records and publishing.

A ticket is a trade waiting to be published to the stream.  Assembling it gives
the fields of a wire trade record; publishing serialises the record as JSON with
a stream partition key.
"""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake import ship_with_tasks
from fxlake.operators import rates
from fxlake.operators.lookups import attach_exchange_code, bounded_broadcast

REJECTED_STATUSES = ["REJECTED", "REJECTED_EXPIRED"]
PENDING_STATUS = "PENDING_NEW"
PENDING_CODE = "FXA_10"
SUBMITTED_CODE = "FXA_00"
STREAM_KEYS = 10


def trade_code(status: Column, reject_code: Column) -> Column:
    """The reject code for rejected statuses, FXA_10 for pending, else FXA_00."""
    return (
        F.when(status.isin(REJECTED_STATUSES), reject_code)
        .when(status == PENDING_STATUS, F.lit(PENDING_CODE))
        .otherwise(F.lit(SUBMITTED_CODE))
    )


def assemble_records(tickets: DataFrame, history: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Tickets with the derived wire fields: ``current_rate`` (as-of rate of the
    placement date, 1 for same codes), ``currency_pair``, ``volume_text``,
    ``timestamp_text``, ``trade_code`` and ``exchange_code``."""
    with_rate = rates.rate_asof(
        tickets, history, date_col=F.to_date("placed_at"), rate_name="_rate", snapshot_name="_snap", on_missing="null"
    )
    with_exchange = attach_exchange_code(with_rate, exchanges)
    return with_exchange.select(
        "*",
        F.col("_rate").cast("double").alias("current_rate"),
        F.concat("base_currency", "target_currency").alias("currency_pair"),
        F.col("volume").cast("string").alias("volume_text"),
        F.date_format("placed_at", "yyyy-MM-dd HH:mm:ss.SSS").alias("timestamp_text"),
        trade_code(F.col("status"), F.col("reject_code")).alias("trade_code"),
    ).drop("_rate", "_snap")


def code_table(trade_codes: DataFrame) -> DataFrame:
    """One row holding the whole code list as a map, code -> description."""
    return trade_codes.agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("code", "description")))).alias("trade_code_dict")
    )


def stream_key(ticket_id: Column) -> Column:
    """Partition key ``1`` .. ``10`` spread by a hash of the ticket id."""
    return (F.pmod(F.xxhash64(ticket_id), F.lit(STREAM_KEYS)) + 1).cast("string")


def wire_records(assembled: DataFrame, trade_codes: DataFrame) -> DataFrame:
    """``ticket_id, stream_key, value``: each ticket as a JSON trade record."""
    codes = bounded_broadcast(code_table(trade_codes).withColumn("_one", F.lit(1)), max_rows=1)
    t = assembled.withColumn("_one", F.lit(1)).join(codes, "_one", "left")
    value = F.to_json(
        F.struct(
            F.col("current_rate"),
            F.col("region"),
            F.col("base_currency"),
            F.col("target_currency"),
            F.col("currency_pair"),
            F.col("volume_text").alias("volume"),
            F.col("broker"),
            F.col("broker_phone"),
            F.col("timestamp_text").alias("timestamp"),
            F.col("status"),
            F.col("trade_code_dict"),
            F.col("trade_code"),
            F.array(F.col("exchange_name"), F.col("exchange_code")).alias("stock_exchange"),
            F.col("total_trades"),
        )
    )
    return t.select("ticket_id", stream_key(F.col("ticket_id")).alias("stream_key"), value.alias("value"))


# Publishing through a sender that may fail ---------------------------------

Sender = Callable[[str, str], None]

MAX_ATTEMPTS = 31
MIN_PAUSE_SECONDS = 1.0
MAX_PAUSE_SECONDS = 5.0

DELIVERY_SCHEMA = "ticket_id bigint, stream_key string, attempts int, delivered boolean, last_error string"


def send_with_retry(
    send: Sender,
    key: str,
    value: str,
    max_attempts: int = MAX_ATTEMPTS,
    pause: Callable[[], float] = lambda: random.uniform(MIN_PAUSE_SECONDS, MAX_PAUSE_SECONDS),
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[int, bool, str | None]:
    """Tries ``send(key, value)`` up to ``max_attempts`` times with a pause between
    tries; returns attempts made, whether it was delivered, and the last error."""
    last_error = None
    for attempt in range(1, max_attempts + 1):
        try:
            send(key, value)
            return attempt, True, None
        except Exception as exc:
            # A failed try is recorded and retried.
            last_error = f"{type(exc).__name__}: {exc}"
            if attempt < max_attempts:
                sleep(pause())
    return max_attempts, False, last_error


def hand_over(send: Sender, ticket_id: int, key: str, value: str) -> None:
    send(key, value)


def publish_with_retry(
    records: DataFrame,
    sender_factory: Callable[[], Sender],
    max_attempts: int = MAX_ATTEMPTS,
    sleep: Callable[[float], None] = time.sleep,
    attempt: Callable[[Sender, int, str, str], None] = hand_over,
) -> DataFrame:
    """Sends every ``ticket_id, stream_key, value`` record from the executors and
    returns a delivery log row per record.  A record that still fails after
    ``max_attempts`` is logged with ``delivered = false`` rather than dropped.  Every
    action on the result sends again, so store it once and read the stored log.
    ``attempt`` makes one try for a ticket and may raise, for example to hold it back."""
    ship_with_tasks()

    def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = sender_factory()
        for pdf in batches:
            results = [
                send_with_retry(partial(attempt, send, ticket), key, value, max_attempts, sleep=sleep)
                for ticket, key, value in zip(pdf["ticket_id"], pdf["stream_key"], pdf["value"])
            ]
            # A sender that gathers records has delivered them only once they are flushed.
            flush = getattr(send, "flush", None)
            if flush is not None:
                tries, flushed, error = send_with_retry(lambda _, __: flush(), "", "", max_attempts, sleep=sleep)
                results = [(max(n, tries), ok and flushed, e or error) for n, ok, e in results]
            yield pd.DataFrame(
                {
                    "ticket_id": pdf["ticket_id"].astype("int64"),
                    "stream_key": pdf["stream_key"],
                    "attempts": [r[0] for r in results],
                    "delivered": [r[1] for r in results],
                    "last_error": [r[2] for r in results],
                }
            )

    return records.mapInPandas(deliver, DELIVERY_SCHEMA)
