"""Keyed set operations: semi and anti joins, resumable merges and ranked unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.operators.rows import keep_first


def keep_in_catalog(df: DataFrame, catalog: DataFrame, key: str = "appid") -> DataFrame:
    """Keep rows whose key is present in ``catalog``."""
    return df.join(catalog.select(key), key, "left_semi")


def exclude_keys(df: DataFrame, chosen: DataFrame, key: str = "appid") -> DataFrame:
    """Remove rows whose key is in ``chosen``.

    ``chosen`` is expected to be small (a quota of ids); the planner broadcasts
    it when its size estimate allows and shuffles otherwise.
    """
    return df.join(chosen.select(key), key, "left_anti")


def resume_snapshot(
    stored: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    arrival: str = "ingest_seq",
) -> DataFrame:
    """Merge arrivals into a stored snapshot: stored keys win; new keys keep their first arrival."""
    first = keep_first(incoming, keys, arrival)
    if stored is None:
        return first
    fresh = first.join(stored.select(*keys), list(keys), "left_anti")
    return stored.unionByName(fresh, allowMissingColumns=True)


def merge_ranked_lists(lists: DataFrame, key: str = "appid") -> DataFrame:
    """Union ranked lists by key: a key keeps its first position and its last name.

    ``lists`` holds ``list_no``, ``rank``, the key and ``name``; position is
    ordered by (list_no, rank).
    """
    position = F.struct(F.col("list_no"), F.col("rank"))
    return lists.groupBy(key).agg(
        F.min(position).alias("position"),
        F.max_by(F.col("name"), position).alias("name"),
    )


def concat_pools(*pools: DataFrame) -> DataFrame:
    """Union all, by column name."""
    result = pools[0]
    for pool in pools[1:]:
        result = result.unionByName(pool)
    return result
