"""Layer jobs: skipped sources, idempotent reruns, resumable snapshots and CSV logs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

import storewright.queries as Q
from storewright.operators.sets import resume_snapshot
from storewright.plans import jobs, reports
from storewright.operators.rows import conform_columns
from storewright.schemas import ACHIEVEMENT_LOG, APP_DETAILS, PLAYER_LOG
from storewright.sources.files import MissingSource, scan_csv_log, scan_parquet, sink_csv_append, sink_json_snapshots
from storewright.sources.landing import read_landing

from compare import same_rows, spark_rows

AS_OF = dt.date(2026, 5, 31)


def _table_fingerprint(spark, path):
    df = scan_parquet(spark, path)
    return df.count(), df.select(F.sum(F.pmod(F.xxhash64(*df.columns), F.lit(1_000_000_007)))).first()[0]


def test_refresh_silver_skips_missing_and_empty_sources(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    silver_root = f"{scratch}/silver"
    first = {r.table_name: r for r in jobs.refresh_silver(spark, jobs.landing_loaders(spark, root), silver_root).collect()}
    assert all(r.status == "written" and r.rows > 0 for r in first.values())
    before = _table_fingerprint(spark, f"{silver_root}/achievements")

    empty = f"{scratch}/empty"
    os.makedirs(empty)
    loaders = jobs.landing_loaders(spark, root)
    loaders["achievement_log"] = lambda: scan_parquet(spark, f"{scratch}/missing")
    loaders["player_log"] = lambda: scan_parquet(spark, empty)
    second = {r.table_name: r for r in jobs.refresh_silver(spark, loaders, silver_root).collect()}
    assert (second["achievements"].status, second["achievements"].rows) == ("skipped", None)
    assert second["player_counts"].status == "skipped"
    assert second["games"].status == "written"
    assert _table_fingerprint(spark, f"{silver_root}/achievements") == before


def test_refresh_gold_skips_a_fact_alone(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    loaders = jobs.landing_loaders(spark, root)
    loaders["review_snapshots"] = lambda: (_ for _ in ()).throw(MissingSource("none"))
    jobs.refresh_silver(spark, loaders, f"{scratch}/silver").collect()
    status = {r.table_name: r.status for r in jobs.refresh_gold(spark, f"{scratch}/silver", f"{scratch}/gold", AS_OF).collect()}
    assert status.pop("fact_reviews") == "skipped"
    assert set(status.values()) == {"written"} and len(status) == 12


def test_warehouse_rerun_is_idempotent(spark, data_root, scratch):
    responses = read_landing(spark, f"{data_root}/sf0.001", "responses")
    first = {(r.layer, r.table_name): r.rows for r in jobs.build_warehouse(spark, responses, scratch, AS_OF).collect()}
    assert len([k for k in first if k[0] == "gold"]) == 13
    assert len([k for k in first if k[0] == "silver"]) == 4
    assert {k[1] for k in first if k[0] == "bronze"} >= {"catalog", "details", "player_log", "achievement_log"}
    prints = {k: _table_fingerprint(spark, f"{scratch}/{k[0]}/{k[1] if k[0] != 'silver' else k[1]}") for k in first}
    second = {(r.layer, r.table_name): r.rows for r in jobs.build_warehouse(spark, responses, scratch, AS_OF).collect()}
    assert second == first
    assert prints == {k: _table_fingerprint(spark, f"{scratch}/{k[0]}/{k[1]}") for k in first}


def test_load_bronze_reports_periods(spark, data_root, scratch):
    responses = read_landing(spark, f"{data_root}/sf0.001", "responses")
    rows = jobs.load_bronze(spark, responses, scratch).collect()
    datasets = {r.dataset for r in rows}
    assert datasets >= {"catalog", "details", "reviews", "owner_estimates", "featured", "player_log"}
    assert all(len(r.period) == 8 for r in rows if r.dataset in ("catalog", "details", "reviews"))
    assert all(len(r.period) == 13 for r in rows if r.dataset == "featured")
    assert all(r.period is None for r in rows if r.dataset in ("player_log", "achievement_log"))
    again = {(r.dataset, r.period): r.rows for r in jobs.load_bronze(spark, responses, scratch).collect()}
    assert ("player_log", None) not in again


def test_resume_keeps_stored_rows(spark):
    today, yesterday = dt.date(2026, 3, 6), dt.date(2026, 3, 5)
    stored = spark.createDataFrame([(today, 1, "stored", 1), (yesterday, 2, "old", 2)],
                                   "snapshot_date date, source_appid long, v string, ingest_seq long")
    incoming = spark.createDataFrame([(today, 1, "new", 3), (today, 2, "new", 4), (today, 2, "later", 5)],
                                     "snapshot_date date, source_appid long, v string, ingest_seq long")
    today_stored = stored.filter(F.col("snapshot_date") == today)
    merged = resume_snapshot(today_stored, incoming, ["snapshot_date", "source_appid"])
    assert sorted((r.source_appid, r.v) for r in merged.collect()) == [(1, "stored"), (2, "new")]


def test_csv_log_round_trip_keeps_odd_names(spark, scratch):
    # Made-up names with a comma, a doubled quote, a newline and padding.
    rows = [(1, 'Alpha, "the" game', "10", "2026-03-05T00:00:10+00:00", 1),
            (2, "two\nlines", "", "2026-03-05T00:00:10+00:00", 2),
            (3, "  padded  ", "NA", "null", 3)]
    df = spark.createDataFrame(rows, PLAYER_LOG)
    sink_csv_append(df, f"{scratch}/log")
    back = scan_csv_log(spark, f"{scratch}/log", PLAYER_LOG)
    assert sorted(back.collect()) == sorted(
        [(1, 'Alpha, "the" game', "10", "2026-03-05T00:00:10+00:00", 1),
         (2, "two\nlines", None, "2026-03-05T00:00:10+00:00", 2),
         (3, "  padded  ", "NA", "null", 3)])


def test_a_long_run_in_a_csv_log_can_be_read_by_several_tasks(spark, scratch):
    # Made-up rows, all from one partition; every name holds a newline.
    rows = spark.range(600_000).coalesce(1).select(
        F.col("id").alias("appid"), F.lit("two\nlines").alias("name"), F.lit("1").alias("player_count"), F.lit("now").alias("fetched_at"), F.col("id").alias("ingest_seq")
    )
    sink_csv_append(rows, f"{scratch}/log")
    back = scan_csv_log(spark, f"{scratch}/log", PLAYER_LOG)
    per_file = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == 600_000 and max(per_file) <= 250_000
    assert back.filter("name = 'two\nlines' and appid = ingest_seq").distinct().count() == 600_000


def test_loading_in_two_halves_equals_one_load(spark, data_root, scratch):
    responses = read_landing(spark, f"{data_root}/sf0.01", "responses")
    middle = responses.approxQuantile("ingest_seq", [0.5], 0.0)[0]
    early = responses.filter(F.col("ingest_seq") <= middle)
    jobs.load_bronze(spark, early, f"{scratch}/halves")
    jobs.load_bronze(spark, responses, f"{scratch}/halves")
    jobs.load_bronze(spark, responses, f"{scratch}/once")
    for table in ("details", "reviews", "owner_estimates", "player_log", "achievement_log", "catalog", "featured"):
        halves = scan_parquet(spark, f"{scratch}/halves/{table}")
        once = scan_parquet(spark, f"{scratch}/once/{table}")
        assert halves.count() == once.count(), table
        assert halves.exceptAll(once.select(*halves.columns)).count() == 0, table


def test_reports_over_stored_gold_equal_reports_over_landing(spark, data_root, scratch):
    root = f"{data_root}/sf0.01"
    jobs.refresh_silver(spark, jobs.landing_loaders(spark, root), f"{scratch}/silver").collect()
    jobs.refresh_gold(spark, f"{scratch}/silver", f"{scratch}/gold", AS_OF).collect()
    stored = Q.StoredWarehouse(spark, f"{scratch}/gold")
    pairs = [
        (reports.report_genre_performance(stored.metrics, stored.dim_genre, stored.game_genre),
         Q.report_genre_performance(spark, root)),
        (reports.report_top_publishers(stored.metrics, stored.dim_publisher, stored.game_publisher),
         Q.report_top_publishers(spark, root)),
        (reports.report_release_trends(stored.dim_game, stored.dim_date), Q.report_release_trends(spark, root)),
    ]
    for from_gold, from_landing in pairs:
        assert same_rows(spark_rows(from_landing)[1], spark_rows(from_gold)[1])


def test_silver_from_files_reads_the_newest_snapshot_and_keeps_text(spark, scratch):
    # Made-up games; their names hold what files tend to lose.
    names = ['Comma, "quote"', "tab\tand\r\nbreaks\rhere", "  padded  ", "NA", "null", "back\\slash"]
    made = [(i, dt.date(2026, 3, 9 if i else 2), "2026-03-09T00:00:00Z", "game", name, i) for i, name in enumerate(["old", *names])]
    details = spark.createDataFrame(made, "source_appid long, snapshot_date date, extracted_timestamp string, type string, name string, ingest_seq long")
    sink_json_snapshots(conform_columns(details, APP_DETAILS), f"{scratch}/bronze/details", records=4)
    achieved = [(1, "a game", name, "50.5", "2026-03-09T00:00:00Z", i) for i, name in enumerate(names)]
    sink_csv_append(spark.createDataFrame(achieved, ACHIEVEMENT_LOG), f"{scratch}/bronze/achievement_log")

    status = jobs.refresh_silver(spark, jobs.file_loaders(spark, f"{scratch}/bronze"), f"{scratch}/silver").collect()
    assert {r.table_name: r.status for r in status} == {"games": "written", "reviews": "skipped", "player_counts": "skipped", "achievements": "written"}
    rows = jobs.silver_measures(spark, f"{scratch}/silver").collect()
    for table in ("games", "achievements"):
        assert sorted(r.label for r in rows if r.table_name == table) == sorted(names)
