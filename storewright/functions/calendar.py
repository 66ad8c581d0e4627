"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast(T.IntegerType())
    return F.date_from_unix_date(days)


def date_key(d: Column) -> Column:
    """A date as the integer yyyymmdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(T.IntegerType())


def utc_minute_label(ts: Column) -> Column:
    """An instant's UTC minute as 'yyyyMMdd_HHmm'."""
    micros = F.unix_micros(ts)
    minute_of_day = F.pmod(F.floor(micros / F.lit(MICROS_PER_MINUTE)), F.lit(1440))
    hours = F.lpad(F.floor(minute_of_day / 60).cast("string"), 2, "0")
    minutes = F.lpad(F.pmod(minute_of_day, F.lit(60)).cast("string"), 2, "0")
    return F.concat(F.date_format(utc_date(ts), "yyyyMMdd"), F.lit("_"), hours, minutes)


def calendar_attributes(d: Column) -> dict[str, Column]:
    """Year, quarter, month, day, weekday (Monday = 0), full day name and weekend flag."""
    weekday = F.weekday(d)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_week": weekday,
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": weekday >= 5,
    }


def date_spine(start: Column, end: Column) -> Column:
    """Every day from start to end inclusive, as an array; NULL (no rows) when start > end."""
    return F.when(start <= end, F.sequence(start, end))
