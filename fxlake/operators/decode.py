"""Decoding stream records into typed trade rows, and the quarantine side output.

A stream record is ``seq_no, shard_id, stream_key, arrived_at, payload``.  A payload
that is exactly one JSON object becomes a trade row; anything else is quarantined
with a short reason.  The same expressions serve the streaming ingest and batch
reads of the archive, so both land identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlake.functions.json_text import (
    finite_double,
    integer_text,
    iso_date,
    object_fields,
    single_object_rows,
    wire_timestamp,
)
from fxlake.functions.time_keys import INGEST_KEYS, ingest_time_columns
from fxlake.operators.lookups import bounded_broadcast
from fxlake.session import materialize

# Payload keys of a trade record, in wire order; value_date arrived later.
WIRE_FIELDS = [
    "current_rate",
    "region",
    "base_currency",
    "target_currency",
    "currency_pair",
    "volume",
    "broker",
    "broker_phone",
    "timestamp",
    "status",
    "trade_code_dict",
    "trade_code",
    "stock_exchange",
    "total_trades",
    "value_date",
]

TRADE_COLUMNS = [
    "seq_no",
    "current_rate",
    "region",
    "base_currency",
    "target_currency",
    "currency_pair",
    "volume",
    "broker",
    "broker_phone",
    "timestamp",
    "status",
    "trade_code_dict",
    "trade_code",
    "stock_exchange",
    "total_trades",
    "value_date",
    *INGEST_KEYS,
]

# Column types of the landed table, used when the catalog table is created or grows.
TRADE_COLUMN_TYPES = {
    "seq_no": "bigint",
    "arrived_at": "timestamp",
    "current_rate": "double",
    "region": "string",
    "base_currency": "string",
    "target_currency": "string",
    "currency_pair": "string",
    "volume": "bigint",
    "broker": "string",
    "broker_phone": "string",
    "timestamp": "timestamp",
    "status": "string",
    "trade_code_dict": "map<string,string>",
    "trade_code": "string",
    "stock_exchange": "struct<name:string,code:string>",
    "total_trades": "bigint",
    "value_date": "date",
}


def typed_trade_columns(raw: Column) -> dict[str, Column]:
    """Typed trade columns from the raw-text struct of :data:`WIRE_FIELDS`."""
    exchange = F.from_json(raw["stock_exchange"], "array<string>")
    return {
        "current_rate": finite_double(raw["current_rate"]),
        "region": raw["region"],
        "base_currency": raw["base_currency"],
        "target_currency": raw["target_currency"],
        "currency_pair": raw["currency_pair"],
        "volume": integer_text(raw["volume"]),
        "broker": raw["broker"],
        "broker_phone": raw["broker_phone"],
        "timestamp": wire_timestamp(raw["timestamp"]),
        "status": raw["status"],
        "trade_code_dict": F.from_json(raw["trade_code_dict"], "map<string,string>"),
        "trade_code": raw["trade_code"],
        "stock_exchange": F.when(
            raw["stock_exchange"].isNotNull(),
            F.struct(F.get(exchange, 0).alias("name"), F.get(exchange, 1).alias("code")),
        ),
        "total_trades": integer_text(raw["total_trades"]),
        "value_date": iso_date(raw["value_date"]),
    }


def decode_records(messages: DataFrame) -> DataFrame:
    """Stream records plus ``_raw``: the payload's wire fields as text, null when the
    payload is not exactly one JSON object."""
    return messages.withColumn("_raw", object_fields(F.col("payload"), WIRE_FIELDS))


def typed_trades(
    parsed: DataFrame,
    fields: list[str],
    extra_fields: list[str] | dict[str, Column] = (),
    ingest_clock: str = "arrived_at",
) -> DataFrame:
    """Typed trade rows from parsed records whose payload is one JSON object.
    ``extra_fields`` are further parsed fields, or columns by name."""
    typed = typed_trade_columns(F.col("_raw"))
    cols = [F.col("seq_no"), F.col("arrived_at")]
    cols += [typed[name].alias(name) for name in fields]
    extra = extra_fields if isinstance(extra_fields, dict) else {name: F.col("_raw")[name] for name in extra_fields}
    cols += [column.alias(name) for name, column in extra.items()]
    cols += [c.alias(n) for n, c in ingest_time_columns(F.col(ingest_clock)).items()]
    return parsed.where(F.col("_raw").isNotNull()).select(*cols)


def trades_from_records(
    messages: DataFrame,
    ingest_clock: str = "arrived_at",
    extra_fields: list[str] = (),
    fields: list[str] | None = None,
) -> DataFrame:
    """Typed trade rows for the records whose payload is one JSON object.

    Keeps ``seq_no`` and ``arrived_at`` and adds the four ingest partition columns
    from ``ingest_clock``.  ``fields`` limits the decoded wire fields to those a
    caller reads (all by default): the parser then skips the others instead of
    materialising them.  ``extra_fields`` are further payload keys kept as raw
    JSON text.  Redelivered copies are not removed here.
    """
    wanted = list(WIRE_FIELDS) if fields is None else [f for f in WIRE_FIELDS if f in fields]
    parsed = single_object_rows(messages, "payload", [*wanted, *extra_fields])
    return typed_trades(parsed, wanted, list(extra_fields), ingest_clock)


def quarantine_reason(payload: Column) -> Column:
    """Short text naming why a payload is not a single JSON object."""
    t = F.trim(payload)
    return (
        F.when(payload.isNull() | (t == ""), "empty payload")
        .when(t == "null", "null instead of an object")
        .when(t.startswith("["), "array instead of an object")
        .when(t.startswith("{"), "malformed, truncated or trailing text")
        .otherwise("scalar instead of an object")
    )


def quarantine_records(messages: DataFrame) -> DataFrame:
    """Records whose payload is not exactly one JSON object, with a reason."""
    return quarantined_from_parsed(decode_records(messages))


def quarantined_from_parsed(parsed: DataFrame) -> DataFrame:
    """The parsed records that are not one JSON object, with a reason."""
    return quarantined_records(parsed.where(F.col("_raw").isNull()))


def quarantined_records(invalid: DataFrame) -> DataFrame:
    """Records whose payload is known not to be one JSON object, with a reason."""
    return invalid.select(
        "seq_no", "stream_key", "arrived_at", "payload", quarantine_reason(F.col("payload")).alias("reason")
    )


def _groupable(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return False
    if isinstance(dtype, T.StructType):
        return all(_groupable(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _groupable(dtype.elementType)
    return True


def one_per_seq_no(df: DataFrame) -> DataFrame:
    """One row per ``seq_no``.  Copies of a sequence number are equal rows, so
    distinct rows are distinct sequence numbers: grouping on the whole row runs
    as a hash aggregate that drops copies map-side, where keeping the first row
    per ``seq_no`` would sort every partition.  Rows holding a map cannot be
    grouped on and fall back to the latter."""
    if all(_groupable(f.dataType) for f in df.schema.fields):
        return df.distinct()
    return df.dropDuplicates(["seq_no"])


def one_per_record(records: DataFrame) -> DataFrame:
    """One row per ``seq_no`` of records that carry their payload.  They are dealt out by
    ``seq_no`` first: dropping copies where the records are read would hold the text of a whole
    input split in one task's memory, and few of them are copies."""
    return one_per_seq_no(records.repartition("seq_no"))


def without_copies(records: DataFrame) -> DataFrame:
    """One row per ``seq_no`` of records that carry their payload, dealt out evenly.

    Which numbers occur more than once is found from the numbers alone.  Only records with
    such a number are grouped, so the text of all others passes through and is never held."""
    numbers = records.groupBy(F.col("seq_no").alias("_copied")).count()
    copied = materialize(numbers.where(F.col("count") > 1).select("_copied"))
    if copied.isEmpty():
        return records.repartition("seq_no")
    few = bounded_broadcast(copied)
    has_copy = F.col("seq_no").eqNullSafe(F.col("_copied"))
    single = records.join(few, has_copy, "left_anti").repartition("seq_no")
    return single.unionByName(one_per_record(records.join(few, has_copy, "left_semi")))


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per ``seq_no`` of stream records (copies are equal rows)."""
    return one_per_seq_no(messages)


def landed_trades(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The rows the ingest lands: one typed trade per distinct ``seq_no`` whose
    payload is one JSON object.  Equal payloads under different ``seq_no`` all land.

    ``columns`` names the landed columns a caller reads (all by default), so
    only those payload fields are decoded.  Decoding happens before
    de-duplication, so the shuffle carries typed columns, not payload text.
    """
    fields = None if columns is None else [c for c in columns if c in WIRE_FIELDS]
    trades = trades_from_records(messages, fields=fields)
    if columns is not None:
        keep = ["seq_no", *[c for c in trades.columns if c in columns and c != "seq_no"]]
        trades = trades.select(*keep)
    return one_per_seq_no(trades)
