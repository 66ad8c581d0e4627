"""Unpacking landed replies, target selection and reply outcomes."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from storewright.plans import bronze, targets
from storewright.schemas import APP_CATALOG, RESPONSES, TOP_LISTS

RUN = dt.datetime(2026, 3, 6, 1, 0, tzinfo=dt.timezone.utc)


def replies(spark, rows):
    full = []
    for seq, (endpoint, appid, status, body) in enumerate(rows, start=1):
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        full.append((endpoint, appid, None, status, text, RUN, RUN + dt.timedelta(seconds=seq), seq))
    return spark.createDataFrame(full, RESPONSES)


def page(apps, more):
    return {"response": {"apps": [{"appid": a, "name": f"app {a}"} for a in apps], "have_more_results": more}}


def test_catalog_stops_at_last_page(spark):
    df = replies(spark, [
        ("catalog", None, 200, page([10, 20], True)),
        ("catalog", None, 200, page([30], False)),
        ("catalog", None, 200, page([40], True)),
    ])
    got = [(r.pos, r.appid) for r in bronze.bronze_catalog(df).orderBy("pos").collect()]
    assert got == [(0, 10), (1, 20), (2, 30)]


def test_catalog_stops_before_empty_page(spark):
    df = replies(spark, [
        ("catalog", None, 200, page([10], True)),
        ("catalog", None, 200, {"response": {}}),
        ("catalog", None, 500, "server error"),
    ])
    assert [r.appid for r in bronze.bronze_catalog(df).collect()] == [10]


def test_catalog_fails_on_a_failed_page(spark):
    df = replies(spark, [
        ("catalog", None, 200, page([10], True)),
        ("catalog", None, 503, "unavailable"),
        ("catalog", None, 200, page([30], False)),
    ])
    with pytest.raises((Py4JJavaError, PySparkException)):
        bronze.bronze_catalog(df).collect()


def test_top_list_keeps_document_order(spark):
    body = '{"99": {"appid": 99, "name": "x"}, "3": {"appid": 3}, "7": {"appid": 7, "name": null}}'
    df = replies(spark, [("top_list", None, 200, body), ("top_list", None, 200, "{\"1\": {\"name\": \"a\"}"),
                         ("top_list", None, 200, {"5": {"name": "e"}})])
    got = [(r.list_no, r.rank, r.appid, r.name) for r in bronze.bronze_top_lists(df).orderBy("list_no", "rank").collect()]
    assert got == [(1, 1, 99, "x"), (1, 2, 3, ""), (1, 3, 7, ""), (2, 1, 5, "e")]


def test_details_first_success_per_day(spark):
    df = replies(spark, [
        ("details", 10, 200, {"10": {"success": False}}),
        ("details", 10, 429, "slow down"),
        ("details", 10, 200, {"10": {"success": True, "data": {"type": "game", "name": "Ten"}}}),
        ("details", 10, 200, {"10": {"success": True, "data": {"type": "game", "name": "Later"}}}),
        ("details", 11, 200, {"12": {"success": True, "data": {"type": "game"}}}),
    ])
    rows = bronze.bronze_app_details(df).collect()
    assert [(r.source_appid, r.ingest_seq, json.loads(r.data)["name"]) for r in rows] == [(10, 3, "Ten")]


def test_outcome_labels(spark):
    df = replies(spark, [
        ("achievements", 1, 403, "forbidden"),
        ("details", 1, 403, "forbidden"),
        ("details", 1, 429, "slow"),
        ("details", 1, None, None),
        ("details", 1, 200, '{"1": {"success": tru'),
        ("reviews", 1, 200, {"success": 2}),
        ("player_counts", 1, 200, {"response": {"result": 42}}),
        ("owner_estimates", 1, 200, {}),
        ("owner_estimates", 1, 200, {"appid": 1}),
    ])
    got = {(r.endpoint, r.outcome): r.replies for r in bronze.response_outcomes(df).collect()}
    assert got == {
        ("achievements", "no_data"): 1, ("details", "failed"): 1, ("details", "rate_limited"): 1,
        ("details", "error"): 2, ("reviews", "no_data"): 1, ("player_counts", "no_data"): 1,
        ("owner_estimates", "no_data"): 1, ("owner_estimates", "ok"): 1,
    }


def test_achievements_keep_list_order_and_text(spark):
    body = {"achievementpercentages": {"achievements": [{"name": "WIN", "percent": "12.5"},
                                                        {"name": "LOSE", "percent": 3.25}]}}
    df = replies(spark, [("achievements", 7, 200, body), ("achievements", 8, 200, {"achievementpercentages": {}})])
    got = [(r.pos, r.achievement_name, r.percent) for r in bronze.bronze_achievements(df).orderBy("pos").collect()]
    assert got == [(0, "WIN", "12.5"), (1, "LOSE", "3.25")]


def catalog(spark):
    day = dt.date(2026, 3, 6)
    rows = [(i, "　\t" if i == 4 else f"app {i}", day, RUN) for i in range(1, 11)]
    return spark.createDataFrame(rows, APP_CATALOG)


def test_targets_popular_then_random(spark):
    lists = spark.createDataFrame([
        ("top_recent", 1, 3, "a"), ("top_recent", 2, 99, "x"), ("top_recent", 3, 4, "y"), ("top_recent", 4, 1, "b"),
        ("top_all_time", 1, 2, "c"), ("top_all_time", 2, 3, "z"),
    ], TOP_LISTS)
    rows = targets.select_targets(catalog(spark), lists, count=5, share=0.4, seed=42).collect()
    popular = sorted((r.appid, r.name) for r in rows if r.pool == "popular")
    random_pool = {r.appid for r in rows if r.pool == "random"}
    assert popular == [(1, "b"), (3, "z")]
    assert len(random_pool) == 3 and random_pool <= {2, 5, 6, 7, 8, 9, 10}


def test_targets_without_lists_take_every_named_app(spark):
    rows = targets.select_targets(catalog(spark), spark.createDataFrame([], TOP_LISTS), count=20).collect()
    assert sorted(r.appid for r in rows) == [1, 2, 3, 5, 6, 7, 8, 9, 10]
    assert {r.pool for r in rows} == {"random"}
