"""Provider documents (FX rates, bitcoin prices) turned into history rows.

A document is one fetched response body.  Only successful responses whose body
is a single JSON object of the expected shape give rows; error pages, bodies
without the rate object and non-numeric values give none.  When several fetches
carry a value for the same key, the latest ``fetched_at`` (then the highest
``doc_id``) wins, so revised documents replace earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.functions.json_text import iso_date, single_object_rows

# Variant type names of JSON numbers, as schema_of_variant reports them.
_NON_NUMBERS = ["STRING", "BOOLEAN", "VOID"]


def _json_number(v: Column, decimal_type: str) -> Column:
    """A variant JSON number as ``decimal_type``; null for other JSON types,
    NaN and infinities."""
    t = F.schema_of_variant(v)
    is_number = ~t.isin(_NON_NUMBERS) & ~t.startswith("OBJECT") & ~t.startswith("ARRAY")
    return F.when(is_number, F.try_variant_get(v, "$", decimal_type))


def _latest(fetch_cols: tuple[str, str] = ("fetched_at", "doc_id")) -> Column:
    return F.struct(*fetch_cols)


def fx_rate_candidates(rate_docs: DataFrame) -> DataFrame:
    """Every positive numeric rate of every successful rate document:
    ``rate_date, base_currency, target_currency, rate, position, fetched_at, doc_id``.
    ``position`` is the key's 0-based place in the document's rates object."""
    ok = rate_docs.where(F.col("http_status") == 200).select("doc_id", "fetched_at", "body")
    docs = single_object_rows(ok, "body", ["base", "date", "rates"], name="raw")
    rates = F.from_json(F.col("raw.rates"), "map<string,variant>")
    entries = docs.select(
        "doc_id",
        "fetched_at",
        iso_date(F.col("raw.date")).alias("rate_date"),
        F.col("raw.base").alias("base_currency"),
        F.posexplode(rates).alias("position", "target_currency", "value"),
    )
    rate = _json_number(F.col("value"), "decimal(19,10)")
    return (
        entries.select(
            "rate_date", "base_currency", "target_currency", rate.alias("rate"), "position", "fetched_at", "doc_id"
        )
        .where((F.col("rate") > 0) & F.col("rate_date").isNotNull() & F.col("base_currency").isNotNull())
    )


RATE_KEYS = ["rate_date", "base_currency", "target_currency"]


def latest_candidates(candidates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key: the values of the latest fetch (then highest doc id).
    Combined map-side, so repeated fetches of a hot key never gather on one task."""
    pick = F.max_by(F.struct(*values, "fetched_at", "doc_id"), _latest())
    return candidates.groupBy(*keys).agg(pick.alias("_w")).select(
        *keys, *[F.col(f"_w.{v}").alias(v) for v in values], "_w.fetched_at", "_w.doc_id"
    )


def fx_rate_history(rate_docs: DataFrame) -> DataFrame:
    """``rate_date, base_currency, target_currency, rate, position``, one row per key."""
    return latest_candidates(fx_rate_candidates(rate_docs), RATE_KEYS, ["rate", "position"]).select(
        *RATE_KEYS, "rate", "position"
    )


def btc_spot_candidates(btc_docs: DataFrame) -> DataFrame:
    """Spot quotes of successful ``currentprice`` documents:
    ``quoted_at, currency, price, fetched_at, doc_id``."""
    ok = btc_docs.where((F.col("endpoint") == "currentprice") & (F.col("http_status") == 200)).select(
        "doc_id", "fetched_at", "body"
    )
    docs = single_object_rows(ok, "body", ["time", "bpi"], name="raw")
    quoted_at = F.from_json(F.col("raw.time"), "struct<updatedISO:string>")["updatedISO"].try_cast("timestamp")
    entries = docs.select(
        "doc_id",
        "fetched_at",
        quoted_at.alias("quoted_at"),
        F.explode(F.from_json(F.col("raw.bpi"), "map<string,string>")).alias("currency", "entry"),
    )
    rate_float = F.from_json(F.col("entry"), "struct<rate_float:variant>")["rate_float"]
    return entries.select(
        "quoted_at", "currency", _json_number(rate_float, "decimal(18,4)").alias("price"), "fetched_at", "doc_id"
    ).where(F.col("price").isNotNull() & F.col("quoted_at").isNotNull())


def btc_spot_quotes(btc_docs: DataFrame) -> DataFrame:
    """``quoted_at, currency, price``, one row per quote time and currency."""
    return latest_candidates(btc_spot_candidates(btc_docs), ["quoted_at", "currency"], ["price"]).select(
        "quoted_at", "currency", "price"
    )


def btc_close_candidates(btc_docs: DataFrame) -> DataFrame:
    """Daily closes of successful ``historical`` documents within the requested
    range: ``price_date, currency, price, fetched_at, doc_id``."""
    ok = btc_docs.where((F.col("endpoint") == "historical") & (F.col("http_status") == 200)).select(
        "doc_id", "fetched_at", "currency", "range_start", "range_end", "body"
    )
    docs = single_object_rows(ok, "body", ["bpi"], name="raw")
    entries = docs.select(
        "doc_id",
        "fetched_at",
        "currency",
        "range_start",
        "range_end",
        F.explode(F.from_json(F.col("raw.bpi"), "map<string,variant>")).alias("day", "value"),
    )
    day = F.when(F.col("day").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), iso_date(F.col("day")))
    return (
        entries.select(
            day.alias("price_date"),
            "currency",
            _json_number(F.col("value"), "decimal(18,4)").alias("price"),
            "fetched_at",
            "doc_id",
            "range_start",
            "range_end",
        )
        .where(
            F.col("price").isNotNull()
            & F.col("price_date").between(F.col("range_start"), F.col("range_end"))
        )
        .drop("range_start", "range_end")
    )


def btc_closes(btc_docs: DataFrame) -> DataFrame:
    """``price_date, currency, price``, one row per date and currency."""
    return latest_candidates(btc_close_candidates(btc_docs), ["price_date", "currency"], ["price"]).select(
        "price_date", "currency", "price"
    )
