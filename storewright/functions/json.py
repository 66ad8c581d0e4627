"""JSON validity and extraction helpers for landed reply bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


END = "end of body"


def is_json(body: Column) -> Column:
    """True when the whole text is one JSON value; truncated bodies and trailing text are not.

    The parser stops after the first value, so the text is parsed as the first
    element of a list that goes on behind it. Repeated keys are valid JSON;
    ``session.use_utc`` lets the parser accept them.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f', "{END}"]')))
    return F.try_variant_get(listed, "$[1]", "string").eqNullSafe(F.lit(END))


def is_json_object(body: Column) -> Column:
    """True when the text is a JSON object."""
    return is_json(body) & F.json_object_keys(body).isNotNull()
