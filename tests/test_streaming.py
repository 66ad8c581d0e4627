"""Streams equal their batch queries, whatever the batch split and across a restart."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from storewright.plans import bronze, gold, reports, silver
from storewright.schemas import ACHIEVEMENT_LOG, PLAYER_LOG
from storewright.session import use_utc
from storewright.sources.files import scan_parquet
from storewright.sources import versions
from storewright.sources.landing import read_landing
from storewright import streaming

from compare import spark_rows


def split_into_files(df, folder, parts, first_half):
    """Write rows as ``parts`` files in an order that sends some rows late; half of them, or the rest."""
    bucket = F.pmod(F.xxhash64("ingest_seq"), F.lit(parts))
    wanted = range(0, parts // 2) if first_half else range(parts // 2, parts)
    for b in wanted:
        df.filter(bucket == b).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def player_log(spark, data_root):
    return read_landing(spark, f"{data_root}/sf0.01", "player_log")


def _run_in_two_halves(df, scratch, run):
    source = f"{scratch}/source"
    split_into_files(df, source, 6, True)
    run(source)
    split_into_files(df, source, 6, False)
    run(source)


def test_incremental_player_facts_equal_batch(spark, scratch, player_log):
    def run(source):
        streaming.incremental_player_facts(
            spark, source, f"{scratch}/fact", f"{scratch}/cp", max_files_per_trigger=1,
            peaks_path=f"{scratch}/peaks")

    _run_in_two_halves(player_log, scratch, run)
    facts = scan_parquet(spark, f"{scratch}/fact").select("appid", "date_id", "fetched_at", "player_count")
    expected = gold.fact_player_count(silver.silver_player_counts(player_log))
    assert spark_rows(facts)[1] == spark_rows(expected)[1]
    peaks = scan_parquet(spark, f"{scratch}/peaks").select("appid", "date_id", "peak_players")
    assert spark_rows(peaks)[1] == spark_rows(reports.daily_peaks(expected))[1]


def test_incremental_review_facts_equal_batch(spark, scratch, data_root):
    snapshots = read_landing(spark, f"{data_root}/sf0.01", "review_snapshots")

    def run(source):
        streaming.incremental_review_facts(
            spark, source, f"{scratch}/fact", f"{scratch}/cp", max_files_per_trigger=2)

    _run_in_two_halves(snapshots, scratch, run)
    facts = scan_parquet(spark, f"{scratch}/fact").select(*gold.FACT_REVIEW_COLUMNS)
    history = silver.review_history(snapshots).withColumnRenamed("snapshot_date", "_s")
    expected = gold.fact_reviews(history)
    assert spark_rows(facts)[1] == spark_rows(expected)[1]


def test_stream_player_log_and_outcomes_equal_batch(spark, scratch, data_root):
    responses = read_landing(spark, f"{data_root}/sf0.01", "responses")

    def run(source):
        streaming.stream_bronze_player_log(spark, source, f"{scratch}/log", f"{scratch}/cp-log", 1)
        streaming.stream_response_outcomes(spark, source, f"{scratch}/counts", f"{scratch}/cp-counts", 1)

    _run_in_two_halves(responses, scratch, run)
    log = spark.read.parquet(f"{scratch}/log")
    assert spark_rows(log)[1] == spark_rows(bronze.bronze_player_counts(responses))[1]
    counts = scan_parquet(spark, f"{scratch}/counts")
    assert spark_rows(counts)[1] == spark_rows(bronze.response_outcomes(responses))[1]


def test_late_repeat_lowers_the_daily_peak(spark, scratch):
    source = f"{scratch}/log"
    first = [(1, "a", "100", "2026-07-01T10:00:00+00:00", 1), (1, "a", "40", "2026-07-01T14:00:00+00:00", 2)]
    spark.createDataFrame(first, PLAYER_LOG).coalesce(1).write.mode("append").parquet(source)

    def run():
        streaming.incremental_player_facts(
            spark, source, f"{scratch}/fact", f"{scratch}/cp", max_files_per_trigger=1, peaks_path=f"{scratch}/peaks")

    run()
    # A repeated run arrives late with a lower count for the same instant, and a broken row.
    late = [(1, "a", "5", "2026-07-01T12:00:00+02:00", 3), (1, "a", "junk", "2026-07-01T10:00:00+00:00", 4)]
    spark.createDataFrame(late, PLAYER_LOG).coalesce(1).write.mode("append").parquet(source)
    run()
    peaks = {(r.appid, r.date_id): r.peak_players for r in scan_parquet(spark, f"{scratch}/peaks").collect()}
    assert peaks == {(1, 20260701): 40}
    facts = sorted(r.player_count for r in scan_parquet(spark, f"{scratch}/fact").collect())
    assert facts == [5, 40]


@pytest.mark.parametrize("after", [False, True])
def test_a_run_killed_during_a_commit_loses_and_repeats_nothing(spark, scratch, data_root, monkeypatch, after):
    """The run dies at some commits, just before or just after rows become current, and is started again."""
    player_log = read_landing(spark, f"{data_root}/sf0.001", "player_log")
    source, publish, commits = f"{scratch}/source", versions.make_current, []
    split_into_files(player_log, source, 2, True)
    split_into_files(player_log, source, 2, False)

    def dying(*commit):
        commits.append(commit)
        deadly = len(commits) in (1, 3, 6)  # facts, then peaks, then the next batch's facts
        if after or not deadly:
            publish(*commit)
        if deadly:
            raise RuntimeError("killed")

    monkeypatch.setattr(versions, "make_current", dying)
    for _ in range(4):
        try:
            streaming.incremental_player_facts(
                spark, source, f"{scratch}/fact", f"{scratch}/cp", max_files_per_trigger=1, peaks_path=f"{scratch}/peaks")
        except StreamingQueryException as error:
            assert "killed" in str(error)
    assert len(commits) == 8
    facts = scan_parquet(spark, f"{scratch}/fact").select("appid", "date_id", "fetched_at", "player_count")
    expected = gold.fact_player_count(silver.silver_player_counts(player_log))
    assert spark_rows(facts)[1] == spark_rows(expected)[1]
    peaks = scan_parquet(spark, f"{scratch}/peaks").select("appid", "date_id", "peak_players")
    assert spark_rows(peaks)[1] == spark_rows(reports.daily_peaks(expected))[1]


def test_achievement_facts_follow_the_scale_of_the_whole_log(spark, scratch):
    use_utc(spark)
    source, log = f"{scratch}/log", []
    runs = [
        # A log on a 0-1 scale so far, with a broken percent above 1.
        [(1, "a", "first", "0.5", "2026-07-01T10:00:00Z", 1), (1, "a", "first", "7 %", "2026-07-01T10:00:00Z", 2), (2, "b", "x", "1", "2026-07-02T10:00:00Z", 3)],
        # 40 ends that for all rows, even though a later row replaces it.
        [(2, "b", "x", "0.25", "2026-07-02T10:00:00Z", 5), (2, "b", "x", "40", "2026-07-02T10:00:00Z", 4), (3, "c", "", "90", "2026-07-02T10:00:00Z", 6)],
        [(1, "a", "first", "120", "2026-07-01T12:00:00+02:00", 9)],
    ]
    percents = []
    for run in runs:
        log += run
        spark.createDataFrame(run, ACHIEVEMENT_LOG).coalesce(1).write.mode("append").parquet(source)
        streaming.incremental_achievement_facts(spark, source, f"{scratch}/fact", f"{scratch}/cp")
        facts = streaming.achievement_facts(scan_parquet(spark, f"{scratch}/fact"))
        expected = gold.fact_achievements(silver.silver_achievements(spark.createDataFrame(log, ACHIEVEMENT_LOG)))
        assert facts.columns == expected.columns and spark_rows(facts)[1] == spark_rows(expected)[1]
        percents.append({row.appid: row.percent for row in facts.collect()})
    assert percents == [{1: 50.0, 2: 100.0}, {1: 0.5, 2: 0.25}, {1: 100.0, 2: 0.25}]


def test_incremental_achievement_facts_equal_batch(spark, scratch, data_root):
    log = read_landing(spark, f"{data_root}/sf0.001", "achievement_log")

    def run(source):
        streaming.incremental_achievement_facts(spark, source, f"{scratch}/fact", f"{scratch}/cp", max_files_per_trigger=2)

    _run_in_two_halves(log, scratch, run)
    facts = streaming.achievement_facts(scan_parquet(spark, f"{scratch}/fact"))
    assert spark_rows(facts)[1] == spark_rows(gold.fact_achievements(silver.silver_achievements(log)))[1]


def test_genre_days_follow_late_and_corrected_rows(spark, scratch):
    use_utc(spark)
    source, log = f"{scratch}/log", []
    members = spark.createDataFrame([(1, "rpg"), (1, "indie"), (2, "rpg"), (3, None)], "appid long, genre_id string")
    dim = spark.createDataFrame([("rpg", "RPG"), ("indie", "Indie")], "genre_id string, genre_name string")
    games = spark.createDataFrame([(1,), (2,), (3,)], "appid long")
    runs = [
        [(1, "a", "100", "2026-07-01T10:00:00Z", 1), (2, "b", "10", "2026-07-03T10:00:00Z", 2), (3, "c", "5", "2026-07-03T10:00:00Z", 3)],
        # A peak is corrected downwards, and a day between the known ones gets its first row.
        [(1, "a", "60", "2026-07-01T10:00:00Z", 4), (2, "b", "30", "2026-07-02T10:00:00Z", 5), (9, "z", "1", "2026-07-02T10:00:00Z", 6)],
    ]
    for run in runs:
        log += run
        spark.createDataFrame(run, PLAYER_LOG).coalesce(1).write.mode("append").parquet(source)
        streaming.incremental_player_facts(
            spark, source, f"{scratch}/fact", f"{scratch}/cp", summaries={f"{scratch}/days": lambda facts: reports.genre_days(members, facts)})
        trends = reports.genre_changes(scan_parquet(spark, f"{scratch}/days"), dim)
        facts = gold.fact_player_count(silver.silver_player_counts(spark.createDataFrame(log, PLAYER_LOG)))
        assert spark_rows(trends)[1] == spark_rows(reports.report_genre_trends(games, dim, members, facts))[1]
    rpg = sorted((r.date_id, r.games, r.players, r.change) for r in trends.collect() if r.genre_id == "rpg")
    assert rpg == [(20260701, 1, 60, None), (20260702, 1, 30, -30), (20260703, 1, 10, -20)]
