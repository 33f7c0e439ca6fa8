"""Strict JSON decoding as Spark column expressions.

Spark's JSON reader is lenient in two ways that matter for trade payloads: it
ignores text after the first value and it takes single-quoted strings.  The payload is
therefore parsed as the first element of an array whose second one is a closing mark:
concatenated values, trailing text, truncation, trailing commas, scalars, ``null`` and arrays
all fail or keep the mark from being that element.  The mark is drawn anew in every
process, so no payload can hold it.  NaN and Infinity stay accepted as numbers.

Fields are read as raw text (nested objects and arrays come back as compact JSON
text) so that one unexpected value type never voids the whole record; typed casts
happen afterwards, one column at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT = {"allowSingleQuotes": "false"}

END = "_end"
END_MARK = uuid.uuid4().hex

# JSON allows only space, tab, carriage return and line feed around a value.
_ENDS_WITH_BRACE = r"\}[ \t\r\n]*$"


def object_fields(text: Column, fields: Sequence[str]) -> Column:
    """Struct of the named top-level fields as raw text, or null when ``text`` is
    not exactly one JSON object.  Absent keys give null fields; ``{}`` gives a
    struct of nulls."""
    element = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return _single(text, element)


def single_object_rows(
    df: DataFrame,
    text_col: str,
    fields: Sequence[str] = (),
    name: str = "_raw",
    element: T.DataType | None = None,
    keep_invalid: bool = False,
) -> DataFrame:
    """Rows of ``df`` whose ``text_col`` is exactly one JSON object, with ``name``
    holding the named fields as raw text (or the object parsed as ``element``).
    With ``keep_invalid`` every row stays and ``name`` is null where the text is
    not one object.

    The value comes out of a generator (``explode`` of the one-element array),
    so the parse runs once per row: later filters on the fields cannot be pushed
    below a generator, where the optimizer would otherwise substitute the whole
    parse into every predicate that reads a field."""
    if element is None:
        element = T.StructType([T.StructField(f, T.StringType()) for f in fields] or [T.StructField("_", T.StringType())])
    parsed = df.withColumn("_arr", _marked_array(F.col(text_col), element))
    one = _is_single(F.col("_arr"), F.col(text_col))
    generator = F.explode_outer if keep_invalid else F.explode
    rows = parsed.select(*df.columns, generator(F.when(one, F.slice("_arr", 1, 1))).alias(name))
    return rows if keep_invalid else rows.where(F.col(name).isNotNull())


def _marked_array(text: Column, element: T.DataType) -> Column:
    """``text`` and the closing mark, parsed as an array of two."""
    if isinstance(element, T.StructType):
        element = T.StructType([*element.fields, T.StructField(END, T.StringType())])
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":"{END_MARK}"}}]')), T.ArrayType(element), STRICT)


def _is_single(arr: Column, text: Column) -> Column:
    closed = F.try_element_at(arr, F.lit(2))[END].try_cast("string") == END_MARK
    # Most texts end with the brace itself, which is seen without searching them.
    ends = text.endswith("}") | text.rlike(_ENDS_WITH_BRACE)
    return (F.size(arr) == 2) & F.coalesce(closed, F.lit(False)) & ends


def _single(text: Column, element: T.DataType) -> Column:
    arr = _marked_array(text, element)
    return F.when(_is_single(arr, text), F.try_element_at(arr, F.lit(1)))


def object_map(text: Column) -> Column:
    """All top-level fields as a map of raw text, or null when ``text`` is not exactly
    one JSON object.  Names keep their case."""
    return _single(text, T.MapType(T.StringType(), T.StringType()))


def last_of_each_name(fields: Column) -> Column:
    """A map of :func:`object_map` with one entry a name.  The last one counts, as it does when
    fields are read by name."""
    names, values = F.map_keys(fields), F.map_values(fields)
    once = F.array_distinct(names)
    last = F.transform(once, lambda name: F.get(F.reverse(values), (F.array_position(F.reverse(names), name) - 1).cast("int")))
    return F.when(F.size(once) == F.size(names), fields).otherwise(F.map_from_arrays(once, last))


def finite_double(raw: Column) -> Column:
    """Raw JSON number text as a double; null for null, non-numbers, NaN and infinities."""
    v = raw.try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def integer_text(raw: Column) -> Column:
    """Raw JSON text (quoted or bare) holding an integer, as a bigint; else null."""
    return F.when(raw.rlike(r"^-?[0-9]+$"), raw.try_cast("bigint"))


WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def wire_timestamp(raw: Column) -> Column:
    """UTC timestamp from ``yyyy-MM-dd HH:mm:ss.SSS`` or its ISO form with ``T``
    and a trailing ``Z``; null for anything else.  Assumes a UTC session."""
    return F.coalesce(
        F.try_to_timestamp(raw, F.lit(WIRE_TIME_FORMAT)),
        F.try_to_timestamp(raw, F.lit(ISO_TIME_FORMAT)),
    )


def iso_date(raw: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; null for anything else."""
    return F.try_to_timestamp(raw, F.lit("yyyy-MM-dd")).cast("date")


def json_type_of_variant(v: Column) -> Column:
    """JSON type name (string, number, boolean, object, array, null) of a variant
    value parsed from JSON text."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("number")
    )
