"""Strict parsing of instants, numbers, release dates and derived measures.

Spark's casts are lenient ('12d' casts to 12.0, '10:00:00' to today), so each
parser checks the shape of the text first and only then casts with
``try_cast``, which yields NULL instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 instant: yyyy-MM-dd, 'T' or a space, HH:mm with optional seconds and
# fraction, and an optional offset (Z, +hh:mm, +hhmm or +hh); no offset means UTC.
INSTANT_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

# Number text: optional surrounding white space, optional sign, digits with an
# optional fraction or a leading-dot fraction, optional exponent.
NUMBER_SHAPE = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$"

# Release dates such as '5 Jan, 2020': a one- or two-digit day, an English
# month abbreviation, a comma and a four-digit year.
RELEASE_SHAPE = r"^\d{1,2} [A-Za-z]{3}, \d{4}$"
RELEASE_FORMAT = "d MMM, yyyy"


def instant_text(c: Column, source_type: T.DataType | None = None) -> Column:
    """ISO-8601 text to a UTC instant; anything else is NULL.

    A column that already holds timestamps is passed through, so the cleaning
    rules apply unchanged to typed bronze logs. Text without an offset gets
    'Z' appended, so the result never depends on the session time zone.
    """
    if isinstance(source_type, (T.TimestampType, T.TimestampNTZType)):
        return c.cast(T.TimestampType())
    text = c.cast(T.StringType())
    # After the shape check, only an offset puts one of these signs behind the
    # date; plain substring tests avoid a second regex.
    time = F.substring(text, 12, 30)
    has_offset = text.endswith("Z") | time.contains("+") | time.contains("-")
    # The cast needs seconds.
    text = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.concat(F.substring(text, 1, 16), F.lit(":00"), F.substring(text, 17, 30))
    )
    zoned = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(c.cast(T.StringType()).rlike(INSTANT_SHAPE), zoned.try_cast(T.TimestampType()))


def number_text(c: Column, source_type: T.DataType | None = None) -> Column:
    """Number text to a finite double; '', 'NaN', '12d' and '1e999' are NULL.

    The shape's capture group is empty exactly when the text does not match,
    and an empty string casts to NULL, so one regex call does both jobs.
    NaN and infinities fail the ``< inf`` test.
    """
    if isinstance(source_type, T.NumericType):
        value = c.cast(T.DoubleType())
    else:
        value = F.regexp_extract(c.cast(T.StringType()), NUMBER_SHAPE, 1).try_cast(T.DoubleType())
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def truncate_to_long(c: Column) -> Column:
    """Truncate a double toward zero; values outside the long range are NULL."""
    return c.try_cast(T.LongType())


def parse_release_date(c: Column) -> Column:
    """'5 Jan, 2020' or '05 Jan, 2020' to a date; other text or impossible days are NULL."""
    return F.when(
        c.rlike(RELEASE_SHAPE), F.call_function("try_to_date", c, F.lit(RELEASE_FORMAT))
    )


def minor_to_major_units(c: Column) -> Column:
    """Cents to currency units; no currency conversion."""
    return c.cast(T.DoubleType()) / F.lit(100.0)


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` when the denominator is positive, else NULL; not clamped."""
    return F.when(denominator > 0, numerator.cast(T.DoubleType()) / denominator.cast(T.DoubleType()))


def clip(c: Column, low: float, high: float) -> Column:
    """Clamp to ``[low, high]``; NULL stays NULL (unlike least/greatest)."""
    return F.when(c < low, F.lit(low)).when(c > high, F.lit(high)).otherwise(c)
