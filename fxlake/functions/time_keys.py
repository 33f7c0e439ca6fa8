"""Date and hour keys derived from timestamps (UTC session assumed)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INGEST_KEYS = ["ingest_year", "ingest_month", "ingest_day", "ingest_hour"]


def ingest_time_columns(clock: Column) -> dict[str, Column]:
    """Zero-padded UTC year, month, day and hour of the ingestion clock, as text."""

    def padded(part: Column, digits: int) -> Column:
        return F.lpad(part.cast("string"), digits, "0")

    # Formatting a timestamp takes far longer than reading a part of it.
    year = F.year(clock)
    return {
        "ingest_year": F.when(year.between(1, 9999), padded(year, 4)).otherwise(F.date_format(clock, "yyyy")),
        "ingest_month": padded(F.month(clock), 2),
        "ingest_day": padded(F.day(clock), 2),
        "ingest_hour": padded(F.hour(clock), 2),
    }


def ingest_hour_start(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """The timestamp of the hour named by the four ingest partition values."""
    return F.make_timestamp(year.cast("int"), month.cast("int"), day.cast("int"), hour.cast("int"), F.lit(0), F.lit(0))


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
