"""Text cleaning that matches Python's ``str.strip`` instead of Spark's ``trim``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end. Spark's trim removes only spaces; the
# (?U) class covers the Unicode White_Space set, and \x1c-\x1f are the four
# separator controls that Python also treats as white space.
EDGE_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# An HTML tag: '<', one or more characters other than '>', then '>'.
HTML_TAG = r"<[^>]+>"


def strip_whitespace(c: Column) -> Column:
    """Remove Unicode white space at both ends; inner white space stays."""
    return F.regexp_replace(c, EDGE_WHITESPACE, "")


def strip_html(c: Column) -> Column:
    """Delete every tag, then strip the ends; entities stay encoded."""
    return strip_whitespace(F.regexp_replace(c, HTML_TAG, ""))


def is_blank(c: Column) -> Column:
    """True for null, empty and white-space-only text."""
    return F.coalesce(F.length(strip_whitespace(c)) == 0, F.lit(True))
