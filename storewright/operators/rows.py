"""Row-level operators: filters, column conformance and ordered deduplication.

Deduplication is by an explicit arrival column (``ingest_seq``), because Spark
has no file order. ``row_number() == 1`` over a key is planned by Spark as a
window group limit on both sides of the shuffle, so heavy duplication is
reduced before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewright.functions.text import is_blank


def filter_entity_type(df: DataFrame, value: str = "game", column: str = "type") -> DataFrame:
    """Keep rows whose type equals ``value`` exactly (case-sensitive; NULL dropped)."""
    return df.filter(F.col(column) == F.lit(value))


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose text is NULL, empty or only Unicode white space."""
    return df.filter(~is_blank(F.col(column)))


def drop_invalid(df: DataFrame, rules: Iterable[Column]) -> DataFrame:
    """Keep rows that satisfy every rule; a NULL rule result drops the row."""
    condition = F.lit(True)
    for rule in rules:
        condition = condition & F.coalesce(rule, F.lit(False))
    return df.filter(condition)


def conform_columns(
    df: DataFrame,
    schema: T.StructType,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rename, order and select columns to ``schema``; absent ones become typed NULLs."""
    if renames:
        df = df.withColumnsRenamed(dict(renames))
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def distinct_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of the given columns (bridge pairs, names)."""
    return df.select(*columns).distinct()


def explode_list(df: DataFrame, key: str, column: str, element: str = "element") -> DataFrame:
    """One row per non-NULL list element; NULL and empty lists give none.

    Struct elements become columns; other elements land in ``element``.
    """
    exploded = df.select(key, F.explode(column).alias("_e")).filter(F.col("_e").isNotNull())
    field = exploded.schema["_e"].dataType
    if isinstance(field, T.StructType):
        return exploded.select(key, "_e.*")
    return exploded.select(key, F.col("_e").alias(element))


def flatten_struct(
    df: DataFrame,
    column: str,
    fields: Mapping[str, str],
    defaults: Mapping[str, object] | None = None,
) -> list[Column]:
    """Columns lifting struct fields to the top level, renamed, with optional defaults.

    ``fields`` maps a field of ``column`` to its output name.
    """
    defaults = defaults or {}
    lifted = []
    for field, name in fields.items():
        value = F.col(column).getField(field)
        if field in defaults:
            value = F.coalesce(value, F.lit(defaults[field]))
        lifted.append(value.alias(name))
    return lifted


def stamp_lineage(df: DataFrame, **columns: Column | object) -> DataFrame:
    """Add lineage columns such as the source app, its name or the run instant.

    Values may be columns or constants; the clock is an argument, never read.
    """
    return df.withColumns(
        {name: value if isinstance(value, Column) else F.lit(value) for name, value in columns.items()}
    )


def _ranked(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(window)).filter(F.col("_rank") == 1).drop("_rank")


def keep_last(
    df: DataFrame, keys: Sequence[str], arrival: str = "ingest_seq", valid: Column | None = None
) -> DataFrame:
    """Per key, the row that arrived last. NULL keys form one group.

    With ``valid``, only valid rows compete: valid rows rank first and an
    invalid winner is dropped after the ranking. Filtering after the shuffle
    keeps Spark from pushing the condition below the projection that parses
    the row, which would evaluate every parse expression twice.
    """
    if valid is None:
        return _ranked(df, keys, [F.col(arrival).desc()])
    flagged = df.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    window = Window.partitionBy(*keys).orderBy(F.col("_valid").desc(), F.col(arrival).desc())
    ranked = flagged.withColumn("_rank", F.row_number().over(window))
    return ranked.filter((F.col("_rank") == 1) & F.col("_valid")).drop("_rank", "_valid")


def keep_first(df: DataFrame, keys: Sequence[str], arrival: str = "ingest_seq") -> DataFrame:
    """Per key, the row that arrived first."""
    return _ranked(df, keys, [F.col(arrival).asc()])


def latest_per_key(
    df: DataFrame, keys: Sequence[str], instant: Column, arrival: str = "ingest_seq"
) -> DataFrame:
    """Per key, the row with the greatest instant; NULL ranks lowest, ties go to the later arrival."""
    return _ranked(df, keys, [instant.desc_nulls_last(), F.col(arrival).desc()])
