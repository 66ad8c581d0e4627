"""Relational operators over DataFrames, composed from built-in Spark operations."""

from storewright.operators.aggregates import (
    approx_quantiles,
    column_extent,
    most_common_label,
    pooled_ratio,
)
from storewright.operators.keys import assign_surrogate_keys, lookup_surrogate_key
from storewright.operators.rows import (
    conform_columns,
    distinct_pairs,
    explode_list,
    flatten_struct,
    stamp_lineage,
    drop_blank,
    drop_invalid,
    filter_entity_type,
    keep_first,
    keep_last,
    latest_per_key,
)
from storewright.operators.sampling import normal, seeded_sample, take_quota, uniform
from storewright.operators.sets import (
    concat_pools,
    exclude_keys,
    keep_in_catalog,
    merge_ranked_lists,
    resume_snapshot,
)

__all__ = [
    "approx_quantiles",
    "assign_surrogate_keys",
    "column_extent",
    "concat_pools",
    "conform_columns",
    "distinct_pairs",
    "explode_list",
    "flatten_struct",
    "stamp_lineage",
    "drop_blank",
    "drop_invalid",
    "exclude_keys",
    "filter_entity_type",
    "keep_first",
    "keep_in_catalog",
    "keep_last",
    "latest_per_key",
    "lookup_surrogate_key",
    "merge_ranked_lists",
    "most_common_label",
    "normal",
    "pooled_ratio",
    "resume_snapshot",
    "seeded_sample",
    "take_quota",
    "uniform",
]
