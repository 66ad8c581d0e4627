"""Every table is unique on its grain, and every bridge id resolves in its dimension."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import storewright.queries as Q

GRAINS = {
    "silver_games": ["appid"],
    "silver_player_counts": ["appid", "fetched_at"],
    "silver_reviews": ["appid", "fetched_at"],
    "silver_achievements": ["appid", "achievement_name", "fetched_at"],
    "review_history": ["appid", "fetched_at"],
    "dim_game": ["appid"],
    "dim_genre": ["genre_id"],
    "dim_category": ["category_id"],
    "dim_developer": ["developer_id"],
    "dim_publisher": ["publisher_id"],
    "dim_date": ["date_id"],
    "game_genre": ["appid", "genre_id"],
    "game_category": ["appid", "category_id"],
    "game_developer": ["appid", "developer_id"],
    "game_publisher": ["appid", "publisher_id"],
    "fact_player_count": ["appid", "fetched_at"],
    "fact_reviews": ["appid", "fetched_at"],
    "fact_achievements": ["appid", "achievement_name", "fetched_at"],
    "fact_game_metrics": ["appid"],
    "daily_player_stats": ["appid", "date_id"],
    "bronze_app_details": ["snapshot_date", "source_appid"],
    "bronze_reviews": ["snapshot_date", "source_appid"],
    "bronze_owner_estimates": ["snapshot_date", "requested_appid"],
    "bronze_featured": ["period"],
    "bronze_catalog": ["snapshot_date", "pos"],
    "bronze_top_lists": ["run_at", "list_no", "rank"],
    "catalog_changes": ["appid"],
    "price_history": ["appid", "snapshot_date"],
    "rarest_achievements": ["appid", "rank"],
    "select_targets": ["appid"],
    "synthetic_player_backfill": ["appid", "date_id"],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(GRAINS))
def test_unique_grain(spark, data_root, folder, name):
    df = getattr(Q, name)(spark, f"{data_root}/{folder}")
    keys = GRAINS[name]
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*keys)).alias("keys")).first()
    assert row.rows == row.keys


@pytest.mark.parametrize("entity", ["developer", "publisher"])
def test_bridge_ids_resolve_and_are_dense(spark, data_root, entity):
    root = f"{data_root}/sf0.01"
    w = Q.Warehouse(spark, root)
    dim = getattr(w, f"dim_{entity}")
    bridge = getattr(w, f"game_{entity}")
    assert bridge.join(dim, f"{entity}_id", "left_anti").count() == 0
    ids = sorted(r[0] for r in dim.select(f"{entity}_id").collect())
    assert ids == list(range(1, len(ids) + 1))
