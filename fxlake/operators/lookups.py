"""Reference lists as lookup dimensions, and the size-checked broadcast.

Lookups are left joins that never change the row count: every dimension is first
reduced to one row per key (the last exchange entry of a name wins; the first
currency in list order wins a shared symbol).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Largest dimension, in rows and in bytes, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20


def row_bytes(df: DataFrame) -> Column:
    """About the memory that a row of ``df`` takes: 16 bytes a column, and its texts."""
    total = F.lit(16 * len(df.columns)).cast("bigint")
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = F.to_json(F.struct(value))
        elif not isinstance(field.dataType, (StringType, BinaryType)):
            continue
        total += F.coalesce(F.octet_length(value), F.lit(0))
    return total


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """``df`` marked for a broadcast join only after measuring at most
    ``max_rows + 1`` of its rows; a ``df`` with more rows or bytes is returned unmarked, so
    the planner falls back to a shuffle join (with adaptive skew handling)."""
    found = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes(df)).alias("bytes")).first()
    if found["rows"] <= max_rows and (found["bytes"] or 0) <= max_bytes:
        return F.broadcast(df)
    return df


def trim_space(c: Column) -> Column:
    """Text with leading and trailing white space removed; case and Unicode kept."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def code_descriptions(trade_codes: DataFrame) -> DataFrame:
    """``code, description``: one row per trade code."""
    return trade_codes.groupBy("code").agg(F.max("description").alias("description"))


def exchange_codes(exchanges: DataFrame) -> DataFrame:
    """``exchange_name, exchange_code``: the code of each name's highest-ordinal entry."""
    return exchanges.groupBy(F.col("name").alias("exchange_name")).agg(
        F.max_by("code", "ordinal").alias("exchange_code")
    )


def currency_attributes(currencies: DataFrame) -> DataFrame:
    """``cc, symbol, name``: one row per currency code."""
    return currencies.groupBy("cc").agg(
        F.min_by("symbol", "ordinal").alias("symbol"), F.min_by("name", "ordinal").alias("name")
    )


def currency_from_symbol(currencies: DataFrame) -> DataFrame:
    """``symbol, cc``: for each non-null symbol, the code listed first."""
    return (
        currencies.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.min_by("cc", "ordinal").alias("cc"))
    )


def attach_code_description(df: DataFrame, trade_codes: DataFrame, code_col: str = "trade_code") -> DataFrame:
    """Adds ``description`` of ``code_col`` from the code list; null if unlisted."""
    dim = bounded_broadcast(code_descriptions(trade_codes).withColumnRenamed("code", "_code"))
    return df.join(dim, df[code_col] == dim["_code"], "left").drop("_code")


def attach_currency_fields(
    df: DataFrame, currencies: DataFrame, field: str, prefixes: dict[str, str]
) -> DataFrame:
    """Adds ``<prefix>_<field>`` for each ``code column -> prefix`` pair, by exact code."""
    attrs = currency_attributes(currencies).select("cc", field)
    attrs = bounded_broadcast(attrs)
    out = df
    for code_col, prefix in prefixes.items():
        dim = attrs.select(F.col("cc").alias(f"_cc_{prefix}"), F.col(field).alias(f"{prefix}_{field}"))
        out = out.join(dim, out[code_col] == dim[f"_cc_{prefix}"], "left").drop(f"_cc_{prefix}")
    return out


def attach_exchange_code(df: DataFrame, exchanges: DataFrame, name_col: str = "exchange_name") -> DataFrame:
    """Adds ``exchange_code`` for the exact exchange name in ``name_col``."""
    dim = bounded_broadcast(exchange_codes(exchanges).withColumnRenamed("exchange_name", "_xname"))
    return df.join(dim, df[name_col] == dim["_xname"], "left").drop("_xname")
