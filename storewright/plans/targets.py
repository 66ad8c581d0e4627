"""Choosing which apps to poll: popular apps first, then a seeded random fill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewright.operators.rows import drop_blank
from storewright.operators.sampling import seeded_sample, take_quota
from storewright.operators.sets import concat_pools, exclude_keys, keep_in_catalog, merge_ranked_lists
from storewright.sources.files import latest_snapshot

LIST_ORDER = ["top_recent", "top_all_time"]


def polling_catalog(catalog: DataFrame) -> DataFrame:
    """Distinct named apps of the newest catalog snapshot."""
    return drop_blank(latest_snapshot(catalog), "name").select("appid", "name").distinct()


def select_targets(
    catalog: DataFrame,
    top_lists: DataFrame,
    count: int = 600,
    share: float = 0.4,
    seed: int = 42,
    list_order: list[str] | None = None,
) -> DataFrame:
    """Popular apps from the ranked lists up to ``int(count * share)``, then a random fill.

    An app keeps its first list position and the name of its last entry, and
    must be in the catalog. The random pool is an exact-size, repeatable
    sample of the remaining catalog apps.
    """
    order = list_order or LIST_ORDER
    named = polling_catalog(catalog)
    list_no = F.array_position(F.array(*[F.lit(name) for name in order]), F.col("list_name"))
    ranked = top_lists.select(
        "appid", "name", "rank", list_no.cast(T.IntegerType()).alias("list_no")
    ).filter(F.col("list_no") > 0)
    merged = keep_in_catalog(merge_ranked_lists(ranked, "appid"), named, "appid")
    popular = take_quota(merged, [F.col("position")], int(count * share)).select(
        "appid", "name", F.lit("popular").alias("pool")
    )
    # The fill size depends on how many popular apps qualified: a bounded
    # scalar (at most the quota) brought to the Spark driver to size the sample.
    taken = popular.count()
    remaining = exclude_keys(named, popular, "appid")
    fill = seeded_sample(remaining, "appid", max(0, count - taken), seed).select(
        "appid", "name", F.lit("random").alias("pool")
    )
    return concat_pools(popular, fill)
