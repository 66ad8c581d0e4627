"""Aggregations: most common label, extents, pooled ratios and approximate quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def most_common_label(df: DataFrame, key: str, label: str, out: str) -> DataFrame:
    """Per non-NULL key, its most frequent non-NULL label; ties go to the smallest label.

    Counting (key, label) first is a hash aggregate with map-side combining,
    so a key with many occurrences never travels as raw rows. A key whose
    labels are all NULL gets NULL.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key, label).agg(F.count(F.lit(1)).alias("_n"))
    preference = F.struct(F.col(label).isNull(), -F.col("_n"), F.col(label))
    return counts.groupBy(key).agg(F.min_by(F.col(label), preference).alias(out))


def column_extent(df: DataFrame, column: str, fallback_min=None, fallback_max=None) -> DataFrame:
    """One row with the column's minimum and maximum, ignoring NULLs, with fallbacks."""
    low = F.min(column)
    high = F.max(column)
    if fallback_min is not None:
        low = F.coalesce(low, F.lit(fallback_min))
    if fallback_max is not None:
        high = F.coalesce(high, F.lit(fallback_max))
    return df.agg(low.alias("min_value"), high.alias("max_value"))


def pooled_ratio(numerator: Column, denominator: Column) -> Column:
    """sum(numerator) / sum(denominator) over rows with a positive denominator; NULL when none."""
    positive = denominator > 0
    return F.sum(F.when(positive, numerator)).cast("double") / F.sum(
        F.when(positive, denominator)
    ).cast("double")


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    count_name: str,
    accuracy: int = 1000,
) -> DataFrame:
    """Exact group size and approximate quantiles per group.

    ``percentile_approx`` keeps a mergeable summary per group, so each value
    returned is an input value whose rank is within ``n / accuracy`` of the
    exact one, and a large group is combined map-side. The default of 1000
    keeps the rank error at a tenth of one percent of the group while the
    summary of even a very large group stays a few thousand entries.
    """
    levels = list(quantiles.values())
    summary = F.percentile_approx(value, levels, accuracy).alias("_q")
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), summary)
    return grouped.select(
        *keys,
        count_name,
        *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)],
    )
