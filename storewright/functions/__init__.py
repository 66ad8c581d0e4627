"""Column functions: text cleaning, strict parsing, calendar and JSON helpers.

Each takes and returns a ``Column`` and compiles to built-in Spark
expressions, so it stays inside whole-stage code generation.
"""

from storewright.functions.calendar import (
    calendar_attributes,
    date_key,
    date_spine,
    utc_date,
    utc_minute_label,
)
from storewright.functions.json import is_json, is_json_object
from storewright.functions.parse import (
    clip,
    guarded_ratio,
    instant_text,
    minor_to_major_units,
    number_text,
    parse_release_date,
    truncate_to_long,
)
from storewright.functions.text import is_blank, strip_html, strip_whitespace

__all__ = [
    "calendar_attributes",
    "clip",
    "date_key",
    "date_spine",
    "guarded_ratio",
    "instant_text",
    "is_blank",
    "is_json",
    "is_json_object",
    "minor_to_major_units",
    "number_text",
    "parse_release_date",
    "strip_html",
    "strip_whitespace",
    "truncate_to_long",
    "utc_date",
    "utc_minute_label",
]
