"""Reports and history over a few made-up games, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from storewright.operators.rows import conform_columns
from storewright.plans import history, reports
from storewright.schemas import APP_DETAILS


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour)


def rows(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=str)


@pytest.fixture(scope="module")
def players(spark):
    return spark.createDataFrame(
        [(1, at(1), 20260301, 5), (1, at(1, 9), 20260301, 9), (1, at(4), 20260304, 7), (2, at(2), 20260302, 9), (9, at(2), 20260302, 99)],
        "appid long, fetched_at timestamp, date_id int, player_count long",
    )


@pytest.fixture(scope="module")
def achievements(spark):
    old = [(1, "gone", 0.1, at(1))]
    new = [(1, name, percent, at(2)) for name, percent in (("b", 2.0), ("a", 2.0), ("B", 2.0), ("c", 1.0), ("d", 93.0))]
    return spark.createDataFrame([*old, *new, (2, "only", 50.0, at(1))], "appid long, achievement_name string, percent double, fetched_at timestamp")


@pytest.fixture(scope="module")
def metrics(spark, players, achievements):
    games = spark.createDataFrame([(1, "One"), (2, "Two"), (3, None)], "appid long, name string")
    reviews = spark.createDataFrame(
        [(1, at(1), 10, 5, 0.5), (1, at(2), None, None, None), (2, at(2), 4, 3, 0.75), (2, at(1), 8, 8, 1.0)],
        "appid long, fetched_at timestamp, total_reviews long, total_positive long, positive_ratio double",
    )
    return reports.fact_game_metrics(reports.game_popularity(games, players, reviews), achievements)


def test_metrics_keep_games_without_facts_and_take_the_latest_rows(metrics):
    assert rows(metrics) == [
        (1, "One", 7, 9, 7.0, None, None, None, 5, 20.0),
        (2, "Two", 9, 9, 9.0, 4, 3, 0.75, 1, 50.0),
        (3, None, None, None, None, None, None, None, None, None),
    ]


def test_top_games_break_ties_by_appid_and_leave_out_games_never_observed(metrics):
    assert rows(reports.report_top_games(metrics)) == [(1, 1, "One", 9, None), (2, 2, "Two", 9, 0.75)]
    assert rows(reports.report_top_games(metrics, 1)) == [(1, 1, "One", 9, None)]


@pytest.fixture(scope="module")
def members(spark):
    """Games 1 and 2 share a group, 3 was never played or reviewed, and 9 is no known game."""
    return spark.createDataFrame([(1, 10), (2, 10), (9, 10), (3, 20), (2, 30), (1, None), (3, 40)], "appid long, member long")


def groups(spark, members, kind: str):
    """A dimension that lacks group 40, and its bridge."""
    dimension = spark.createDataFrame([(10, "Ten"), (20, "Twenty"), (30, "Thirty"), (50, "Without games")], f"{kind}_id long, {kind}_name string")
    return dimension, members.withColumnRenamed("member", f"{kind}_id")


@pytest.mark.parametrize("kind", ["genre", "category"])
def test_groups_are_ranked_by_the_summed_peaks_of_their_known_games(spark, metrics, members, kind):
    report = getattr(reports, f"report_{kind}_performance")
    assert rows(report(metrics, *groups(spark, members, kind))) == [(10, "Ten", 2, 18, 0.75, 1), (20, "Twenty", 1, 0, None, 3), (30, "Thirty", 1, 9, 0.75, 2)]


@pytest.mark.parametrize("kind", ["publisher", "developer"])
def test_top_companies_break_ties_by_id(spark, metrics, members, kind):
    report = getattr(reports, f"report_top_{kind}s")
    dimension, bridge = groups(spark, members.where("member IS NOT NULL"), kind)
    assert rows(report(metrics, dimension, bridge)) == [(1, 10, "Ten", 2, 4, 0.75), (2, 30, "Thirty", 1, 4, 0.75), (3, 20, "Twenty", 1, 0, None)]
    assert rows(report(metrics, dimension, bridge, 1)) == [(1, 10, "Ten", 2, 4, 0.75)]


def test_platforms_count_games_that_say_they_run_there(spark, metrics):
    games = spark.createDataFrame([(1, True, None, False), (2, True, True, False), (3, False, True, None)], "appid long, on_windows boolean, on_mac boolean, on_linux boolean")
    assert rows(reports.report_platform_performance(metrics, games)) == [("mac", 2, 9, 0.75), ("windows", 2, 18, 0.75)]


def test_genre_trends_sum_daily_peaks_and_compare_with_the_previous_observed_day(spark, players, metrics, members):
    assert rows(reports.report_genre_trends(metrics, *groups(spark, members, "genre"), players)) == [
        (10, "Ten", 20260301, 1, 9, None), (10, "Ten", 20260302, 1, 9, 0), (10, "Ten", 20260304, 1, 7, -2), (30, "Thirty", 20260302, 1, 9, None)
    ]


def test_weekdays_weigh_every_observation_alike(spark, players):
    days = spark.createDataFrame([(20260301, 7, "Sunday"), (20260302, 1, "Monday")], "date_id int, day_of_week int, day_name string")
    assert rows(reports.report_weekday_players(players, days)) == [(1, "Monday", 2, 2, 54.0), (7, "Sunday", 2, 1, 7.0)]


def test_self_published_pairs_have_equal_names(spark, members):
    games = spark.createDataFrame([(1,), (2,), (3,)], "appid long")
    made_by = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (9, 2)], "appid long, developer_id long")
    developers = spark.createDataFrame([(1, "Ten"), (2, "Other")], "developer_id long, developer_name string")
    publishers, published_by = groups(spark, members.where("member IS NOT NULL"), "publisher")
    assert rows(reports.report_developer_publisher_pairs(games, developers, made_by, publishers, published_by)) == [
        (1, "Ten", 10, "Ten", 2, True), (1, "Ten", 30, "Thirty", 1, False), (2, "Other", 20, "Twenty", 1, False)
    ]


def test_daily_stats_compare_with_the_previous_observed_day(players):
    assert rows(reports.daily_player_stats(players.where("appid = 1"))) == [(1, 20260301, 2, 5, 9, 7.0, None), (1, 20260304, 1, 7, 7, 7.0, -2)]


def test_rarest_achievements_are_of_the_latest_collection_with_ties_by_code_point(achievements):
    assert rows(reports.rarest_achievements(achievements)) == [(1, 1, "c", 1.0), (1, 2, "B", 2.0), (1, 3, "a", 2.0), (2, 1, "only", 50.0)]


def test_review_growth_may_be_negative_and_skips_missing_totals(spark):
    fetched = [(1, at(1), None), (1, at(2), 10), (1, at(3), 12), (1, at(4), 7), (2, at(1), 3), (3, at(1), None)]
    found = reports.review_growth(spark.createDataFrame(fetched, "appid long, fetched_at timestamp, total_reviews long"))
    assert rows(found) == [(1, at(2), at(4), 10, 7, -3), (2, at(1), at(1), 3, 3, 0)]


def test_price_history_lists_a_price_that_returns(spark):
    prices = [(1, "EUR", 999), (2, "EUR", 999), (3, "EUR", 499), (4, "EUR", 999), (5, None, None), (6, None, None), (7, "USD", 999)]
    fetched = [(1, dt.date(2026, 3, day), "2026-03-09T00:00:00Z", "game", (currency, None, price, None, None) if currency else None, day) for day, currency, price in prices]
    schema = (
        "source_appid long, snapshot_date date, extracted_timestamp string, type string, "
        "price_overview struct<currency:string,initial:long,final:long,discount_percent:long,final_formatted:string>, ingest_seq long"
    )
    found = history.price_history(conform_columns(spark.createDataFrame(fetched, schema), APP_DETAILS))
    assert [(row[1].day, *row[2:]) for row in rows(found)] == [
        (1, 9.99, "EUR", None), (3, 4.99, "EUR", 9.99), (4, 9.99, "EUR", 4.99), (5, None, None, 9.99), (7, 9.99, "USD", None)
    ]


def test_catalog_changes_compare_the_two_newest_snapshots_exactly(spark):
    listed = [(1, "Old name", 1), (1, "Name", 2), (1, "name", 3), (2, "Same", 2), (2, "Same", 3), (3, "Gone", 2), (4, "New", 3), (4, "New", 3), (5, None, 2), (5, "Named", 3), (6, "Long gone", 1)]
    catalog = spark.createDataFrame([(appid, name, dt.date(2026, 3, day)) for appid, name, day in listed], "appid long, name string, snapshot_date date")
    assert rows(history.catalog_changes(catalog)) == [
        (1, "renamed", "Name", "name"), (3, "removed", "Gone", None), (4, "added", None, "New"), (5, "renamed", None, "Named")
    ]
    assert rows(history.catalog_changes(catalog.where("snapshot_date = '2026-03-03'"))) == []
