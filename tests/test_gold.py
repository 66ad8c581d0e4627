"""Dimensions, bridges, calendar and demo data on hand-built games."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from storewright.operators.keys import assign_surrogate_keys
from storewright.plans import gold
from storewright.plans.silver import GAME_COLUMNS
from storewright.schemas import CATEGORY, GENRE

GAMES = T.StructType(
    [
        T.StructField("appid", T.LongType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("genres", T.ArrayType(GENRE)),
        T.StructField("categories", T.ArrayType(CATEGORY)),
        T.StructField("developers", T.ArrayType(T.StringType())),
        T.StructField("publishers", T.ArrayType(T.StringType())),
    ]
)


def games(spark, rows):
    return spark.createDataFrame(rows, GAMES)


def test_most_common_genre_label(spark):
    df = games(spark, [
        (1, None, [("1", "Action"), ("1", "Action")], None, None, None),
        (2, None, [("1", "Aksiyon"), ("2", "Strategy")], None, None, None),
        (3, None, [("2", "Strategie"), None, ("3", None)], None, None, None),
    ])
    got = {r.genre_id: r.genre_name for r in gold.dim_genre(df).collect()}
    assert got == {"1": "Action", "2": "Strategie", "3": None}


def test_genre_bridge_pairs(spark):
    df = games(spark, [
        (1, None, [("1", "Action"), ("1", "Action"), (None, "Odd")], None, None, None),
        (2, None, None, None, None, None),
        (3, None, [], None, None, None),
    ])
    got = sorted(gold.game_genre(df).collect(), key=lambda r: (r.appid, r.genre_id or ""))
    assert [(r.appid, r.genre_id) for r in got] == [(1, None), (1, "1")]


def test_company_ids_are_dense_in_code_point_order(spark):
    df = games(spark, [
        (1, None, None, None, [" Zed ", "acme", "Zed", ""], None),
        (2, None, None, None, ["Émile", "Acme", None], None),
    ])
    dim = gold.dim_developer(df)
    assert sorted((r.developer_id, r.developer_name) for r in dim.collect()) == [
        (1, "Acme"), (2, "Zed"), (3, "acme"), (4, "Émile")]
    bridge = gold.game_developer(df, dim)
    assert sorted((r.appid, r.developer_id) for r in bridge.collect()) == [(1, 2), (1, 3), (2, 1), (2, 4)]


@pytest.mark.parametrize("ranges", [1, 3, 17])
def test_surrogate_keys_ignore_partitioning(spark, ranges):
    names = [f"name-{i:04d}-é" if i % 3 else f"Name {i}" for i in range(500)]
    df = spark.createDataFrame([(n,) for n in names + names[:50]], "name string").repartition(7)
    ids = assign_surrogate_keys(df, "name", "id", ranges=ranges).collect()
    expected = {name: i + 1 for i, name in enumerate(sorted(set(names), key=lambda s: s.encode("utf-8")))}
    assert {r.name: r.id for r in ids} == expected


def test_calendar_range_and_attributes(spark):
    df = games(spark, [(1, dt.date(2024, 2, 28), None, None, None, None), (2, None, None, None, None, None)])
    days = gold.dim_date(df, dt.date(2024, 3, 2)).orderBy("date_id").collect()
    assert [d.date_id for d in days] == [20240228, 20240229, 20240301, 20240302]
    last = days[-1]
    assert (last.day_of_week, last.day_name, last.is_weekend, last.quarter) == (5, "Saturday", True, 1)


def test_calendar_default_start_and_empty(spark):
    none = games(spark, [(1, None, None, None, None, None)])
    assert gold.dim_date(none, dt.date(2000, 1, 3)).count() == 3
    late = games(spark, [(1, dt.date(2030, 1, 1), None, None, None, None)])
    assert gold.dim_date(late, dt.date(2026, 5, 31)).count() == 0


def test_synthetic_backfill_shape_and_repeatability(spark):
    dim = spark.range(200).selectExpr("id as appid")
    first = gold.synthetic_player_backfill(dim, dt.date(2026, 5, 31))
    rows = first.collect()
    assert len(rows) == 50 * 30
    assert len({r.appid for r in rows}) == 50
    assert min(r.date for r in rows) == dt.date(2026, 5, 2) and max(r.date for r in rows) == dt.date(2026, 5, 31)
    assert all(r.player_count >= 0 and r.is_synthetic for r in rows)
    again = gold.synthetic_player_backfill(dim.repartition(5), dt.date(2026, 5, 31)).collect()
    assert sorted(rows) == sorted(again)
    day0 = [r.player_count for r in rows if r.date == dt.date(2026, 5, 2)]
    assert 50 <= min(day0) and max(day0) < 50000 * 1.8


def test_game_columns_are_the_silver_layout():
    assert GAME_COLUMNS[:3] == ["appid", "name", "is_free"]
