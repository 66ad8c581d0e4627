"""Plan properties: no Python in the plans, pruned scans, and bounded approximate quantiles."""

from __future__ import annotations

import inspect
import math

import pytest

import storewright.queries as Q
from storewright.plans import gold, reports, silver
from storewright.sources.landing import read_landing

BATCH_QUERIES = [
    name
    for name, f in inspect.getmembers(Q, inspect.isfunction)
    if f.__module__ == Q.__name__
    and not name.startswith(("stream_", "incremental_", "load_", "refresh_", "build_"))
]


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_no_python_evaluation_in_plan(spark, data_root, name):
    plan = getattr(Q, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


@pytest.mark.parametrize("name", ["top_games", "top_games_per_genre", "genre_performance", "category_performance", "platform_performance", "top_publishers", "top_developers"])
def test_reports_do_not_read_achievements(spark, data_root, name):
    plan = getattr(Q, f"report_{name}")(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" in plan and "achievement" not in plan


def test_log_scan_reads_only_needed_columns(spark, data_root):
    log = read_landing(spark, f"{data_root}/sf0.001", "player_log")
    plan = silver.silver_player_counts(log)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<appid:bigint,player_count:string,fetched_at:string,ingest_seq:bigint>" in plan


def _within_rank_tolerance(values, q, reported):
    ordered = sorted(values)
    n = len(ordered)
    exact = max(1, math.ceil(q * n))
    tolerance = max(1, 0.01 * n)
    positions = [i + 1 for i, v in enumerate(ordered) if v == reported]
    return any(abs(p - exact) <= tolerance for p in positions)


def test_approx_player_quantiles_are_close_in_rank(spark, data_root):
    log = read_landing(spark, f"{data_root}/sf0.01", "player_log")
    facts = gold.fact_player_count(silver.silver_player_counts(log))
    per_game = {}
    for row in facts.select("appid", "player_count").collect():
        per_game.setdefault(row.appid, []).append(row.player_count)
    for row in reports.approx_player_quantiles(facts).collect():
        values = per_game[row.appid]
        assert row.observations == len(values)
        assert _within_rank_tolerance(values, 0.5, row.p50)
        assert _within_rank_tolerance(values, 0.95, row.p95)


def test_approx_price_quantiles_are_close_in_rank(spark, data_root):
    dim = gold.dim_game(silver.silver_games(read_landing(spark, f"{data_root}/sf0.01", "app_details")))
    prices = {}
    for row in dim.filter("price_final is not null and currency is not null").collect():
        prices.setdefault(row.currency, []).append(row.price_final)
    rows = reports.approx_price_quantiles(dim).collect()
    assert {r.currency for r in rows} == set(prices)
    for row in rows:
        values = prices[row.currency]
        assert row.games == len(values)
        for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.95, row.p95)):
            assert _within_rank_tolerance(values, q, got)
