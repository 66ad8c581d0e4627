"""Load checks, pending fetches, review terms, sale effects and forecasts on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

import storewright.queries as Q
from storewright.plans import bronze, checks, quality
from storewright.schemas import LANDING
from storewright.session import use_utc

DAY = dt.datetime(2026, 3, 2, 12)


def replies(spark, rows):
    """Made-up replies (endpoint, appid, status, body), one second apart."""
    use_utc(spark)
    full = [(e, a, f"app {a}", s, b, DAY, DAY + dt.timedelta(seconds=i), i) for i, (e, a, s, b) in enumerate(rows)]
    schema = "endpoint string, appid long, name string, status int, body string, run_at timestamp, received_at timestamp, ingest_seq long"
    return spark.createDataFrame(full, schema)


def test_percent_digits_stay_as_written(spark):
    body = '{"achievementpercentages":{"achievements":[%s]}}' % ",".join(
        f'{{"name":"a\\"percent\\": 7","percent":{x}}}' for x in ("33.2999992370605469", "9.50", "1e1", '"4.0"')
    )
    rows = bronze.bronze_achievements(replies(spark, [("achievements", 1, 200, body)])).orderBy("pos").collect()
    assert [r.percent for r in rows] == ["33.2999992370605469", "9.50", "1e1", "4.0"]
    assert {r.achievement_name for r in rows} == {'a"percent": 7'}


@pytest.mark.parametrize("body, outcome", [('{"a":1} x', "error"), ('{"a":1}] x', "error"), ('{"a":1}],[1', "error"), ("", "error"), ('{"a":1},{"b":2}', "error"), ('{"a":1,"a":2}', "ok"), ('{"a":', "error"), ("[1,2]", "ok")])
def test_only_whole_json_texts_count(spark, body, outcome):
    assert [r.outcome for r in bronze.response_outcomes(replies(spark, [("catalog", None, 200, body)])).collect()] == [outcome]


def test_pending_fetches_clear_after_any_success(spark):
    good, bad = '{"success":1,"reviews":[]}', '{"success":2}'
    rows = [("reviews", 1, 500, "x"), ("reviews", 1, 200, good), ("reviews", 2, 200, bad), ("reviews", 2, None, None), ("details", 1, 429, "slow")]
    found = checks.pending_fetches(replies(spark, rows)).collect()
    assert {(r.endpoint, r.appid, r.name, r.attempts, r.last_status) for r in found} == {("reviews", 2, "app 2", 2, None), ("details", 1, "app 1", 1, 429)}


def test_empty_log_loads_no_rows(spark):
    audit = quality.player_counts_audit(spark.createDataFrame([], LANDING["player_log"])).first()
    assert audit.asDict() == dict.fromkeys(audit.asDict(), 0)


def test_streams_without_a_valid_row_are_empty(spark, scratch):
    spark.createDataFrame([(1, "n", "junk", "never", 1)], LANDING["player_log"]).write.parquet(f"{scratch}/player_log.parquet")
    assert Q.incremental_player_facts(spark, scratch).collect() == [] == Q.stream_daily_peak_players(spark, scratch).collect()


def test_key_audit_counts_null_and_unknown_keys(spark):
    table, known = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "appid long"), spark.createDataFrame([(1,), (None,)], "appid long")
    row = checks.key_audit("t", checks.key_counts(table, ["appid"]), "appid", "d", known).first()
    assert (row.rows, row.orphan_rows, row.orphan_keys) == (5, 3, 1)
