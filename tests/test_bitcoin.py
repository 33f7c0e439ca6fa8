"""Bitcoin price documents, lookups and conversions."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from fxlake.operators import bitcoin
from fxlake.sources import documents
from fxlake.sources.tables import read_table
from tests import brute


def test_closes_match_documents(spark, odd_dir):
    best = {}
    for r in brute.rows(odd_dir, "btc_docs"):
        if r["endpoint"] != "historical" or r["http_status"] != 200:
            continue
        o = brute.parse_object(r["body"])
        if o is None or not isinstance(o.get("bpi"), dict):
            continue
        for k, v in json.loads(r["body"], parse_float=Decimal)["bpi"].items():
            try:
                day = dt.date.fromisoformat(k)
            except ValueError:
                continue
            if r["range_start"] is None or r["range_end"] is None:
                continue  # an unknown range admits no date
            if isinstance(v, bool) or not isinstance(v, (int, Decimal)) or not (r["range_start"] <= day <= r["range_end"]):
                continue
            key = (day, r["currency"])
            if key not in best or (r["fetched_at"], r["doc_id"]) > best[key][0]:
                best[key] = ((r["fetched_at"], r["doc_id"]), Decimal(v).quantize(Decimal("0.0001"), ROUND_HALF_UP))
    got = {(r.price_date, r.currency): r.price for r in documents.btc_closes(read_table(spark, odd_dir, "btc_docs")).collect()}
    assert got == {k: v[1] for k, v in best.items()}
    assert not any(d == dt.date(2025, 2, 22) for d, _ in got)


def test_spot_quotes_skip_missing_prices(spark):
    # Documents made up for the test.
    body = '{"time": {"updatedISO": "2025-02-03T06:00:00+00:00"}, "bpi": {"USD": {"rate": "1", "rate_float": 95000.12345}, "EUR": {"rate_float": null}, "GBP": {"rate": "80,000"}}}'
    docs = spark.createDataFrame(
        [(1, "currentprice", "EUR", None, None, dt.datetime(2025, 2, 3, 6, 1), 200, body),
         (2, "currentprice", "EUR", None, None, dt.datetime(2025, 2, 3, 6, 2), 503, "Service Unavailable")],
        "doc_id long, endpoint string, currency string, range_start date, range_end date, fetched_at timestamp, http_status int, body string",
    )
    got = [(r.currency, r.price) for r in documents.btc_spot_quotes(docs).collect()]
    assert got == [("USD", Decimal("95000.1235"))]


def test_conversions_are_exact_and_guard_zero(spark):
    df = spark.createDataFrame(
        [(1, 100000, Decimal("95000.1234")), (2, 5000, Decimal("0")), (3, None, Decimal("1")), (4, 7, Decimal("3"))],
        "id long, volume long, price decimal(18,4)",
    )
    coins = bitcoin.stand_in_coins(F.col("volume"))
    out = {r.id: r for r in df.select("id", bitcoin.amount_to_btc(F.col("volume"), F.col("price"), "null").alias("btc"),
                                       coins.alias("coins"), bitcoin.btc_to_amount(coins, F.col("price"), "null").alias("amount")).collect()}
    assert out[1].btc == (Decimal(100000) / Decimal("95000.1234")).quantize(Decimal("1e-12"), ROUND_HALF_UP)
    assert out[4].btc == Decimal("2.333333333333")
    assert out[2].btc is None and out[2].amount is None and out[3].btc is None
    assert out[1].coins == Decimal("1.00000000") and out[1].amount == Decimal("95000.1234")
    schema = df.select(bitcoin.btc_to_amount(coins, F.col("price"), "null").alias("a")).schema["a"].dataType.simpleString()
    assert schema == "decimal(37,12)"
    import pytest

    with pytest.raises(Exception, match="no bitcoin price"):
        df.select(bitcoin.amount_to_btc(F.col("volume"), F.col("price")).alias("btc")).collect()


def test_moving_average_skips_missing_days(spark):
    closes = spark.createDataFrame(
        [(dt.date(2025, 2, d), "USD", Decimal(p)) for d, p in [(1, "10"), (2, "20"), (5, "30"), (9, "40")]],
        "price_date date, currency string, price decimal(18,4)",
    )
    got = {r.price_date.day: (r.avg_7d, r.days_present) for r in bitcoin.close_moving_average(closes).collect()}
    assert got == {1: (10.0, 1), 2: (15.0, 2), 5: (20.0, 3), 9: (35.0, 2)}


def test_price_history_inclusive(spark, odd_dir):
    closes = documents.btc_closes(read_table(spark, odd_dir, "btc_docs"))
    one = bitcoin.price_history(closes, "EUR", "2025-02-03", "2025-02-03").collect()
    assert len(one) == 1
    assert bitcoin.price_history(closes, "EUR", "2025-02-05", "2025-02-03").count() == 0
    assert bitcoin.price_history(closes, "eur", "2025-02-01", "2025-02-28").count() == 0
