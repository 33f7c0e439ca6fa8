"""Column profile of a table: row and null counts, distinct values, least and
greatest value written as text.

Counts, minima and maxima come from one aggregation with map-side combining.
Exact distinct counts unpivot each row into ``(column, value)`` pairs that are
de-duplicated map-side and then counted, instead of one distinct aggregate per
column (which would expand every row once per column inside one aggregate).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # Plain decimal text without exponent or trailing zeros.
        plain = c.try_cast("decimal(38,18)").cast("string")
        trimmed = F.regexp_replace(F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
        # Magnitudes beyond 1e20 do not fit the decimal; write them unabridged.
        return F.coalesce(trimmed, c.try_cast("decimal(38,0)").cast("string"), c.cast("string"))
    return c.cast("string")


def _distinct_key(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("string")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # 0.0 and -0.0 are one value.
        return (c + F.lit(0.0)).cast("string")
    return c.cast("string")


def profile_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: ``column_name, rows, nulls, distinct_values, min_value, max_value``."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = columns or list(fields)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, n in enumerate(names):
        aggs += [
            F.count_if(F.col(n).isNull()).alias(f"_n{i}"),
            F.min(n).alias(f"_lo{i}"),
            F.max(n).alias(f"_hi{i}"),
        ]
    stats = df.agg(*aggs)
    per_column = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("column_name"),
                        F.col("_rows").alias("rows"),
                        F.col(f"_n{i}").alias("nulls"),
                        _as_text(F.col(f"_lo{i}"), fields[n]).alias("min_value"),
                        _as_text(F.col(f"_hi{i}"), fields[n]).alias("max_value"),
                    )
                    for i, n in enumerate(names)
                ]
            )
        ).alias("p")
    ).select("p.*")
    pairs = df.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(n).alias("c"), _distinct_key(F.col(n), fields[n]).alias("v")) for n in names]
            )
        ).alias("p")
    ).select("p.c", "p.v").where(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy(F.col("c").alias("column_name")).agg(F.count(F.lit(1)).alias("distinct_values"))
    return (
        per_column.join(distinct, "column_name", "left")
        .select(
            "column_name",
            "rows",
            "nulls",
            F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
            "min_value",
            "max_value",
        )
    )
