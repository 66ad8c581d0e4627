"""Cleaning rules on small hand-built logs and snapshots, including odd rows."""

from __future__ import annotations

import datetime as dt

from storewright.plans import quality, silver
from storewright.schemas import ACHIEVEMENT_LOG, APP_DETAILS, PLAYER_LOG, REVIEW_SNAPSHOTS

T1 = "2026-07-01T10:00:00+00:00"
T2 = "2026-07-01T11:00:00+00:00"
UTC = dt.timezone.utc


def _utc(value: dt.datetime) -> dt.datetime:
    return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)


def player_log(spark):
    rows = [
        (1, "a", "10", T1, 1),
        (1, "a", "12.9", "2026-07-01T12:00:00+02:00", 2),
        (1, "a", "-5", T1, 3),
        (1, "a", "0", T2, 4),
        (2, "b", "-0.5", T1, 5),
        (2, "b", "NaN", T2, 6),
        (3, "c", "7", "bad", 7),
        (4, "d", "7", "2026-07-01T23:30:00-02:00", 8),
    ]
    return spark.createDataFrame(rows, PLAYER_LOG)


def test_player_counts_keep_last_valid_row(spark):
    out = {(r.appid, _utc(r.fetched_at)): r.player_count for r in silver.silver_player_counts(player_log(spark)).collect()}
    assert out == {
        (1, dt.datetime(2026, 7, 1, 10, tzinfo=UTC)): 12,
        (1, dt.datetime(2026, 7, 1, 11, tzinfo=UTC)): 0,
        (4, dt.datetime(2026, 7, 2, 1, 30, tzinfo=UTC)): 7,
    }


def test_player_counts_audit(spark):
    row = quality.player_counts_audit(player_log(spark)).collect()[0].asDict()
    assert row == {
        "rows_loaded": 8,
        "rows_invalid": 4,
        "rows_duplicate": 1,
        "rows_written": 3,
        "games": 2,
        "timestamps": 3,
    }


def test_player_log_rejects_reasons(spark):
    out = {r.ingest_seq: r.reason for r in quality.player_log_rejects(player_log(spark)).collect()}
    assert out == {3: "negative_count", 5: "negative_count", 6: "bad_count", 7: "bad_timestamp"}


def test_number_and_instant_text(spark):
    rows = [
        (1, "n", " 12 ", "2026-03-05T00:00:10.5Z", 1),
        (2, "n", "12d", "2026-03-05 00:00:10", 2),
        (3, "n", "1e999", "10:00:00", 3),
        (4, "n", ".5", "2026-04-31T08:00:00+00:00", 4),
        (5, "n", "+3e2", "2026-03-05T00:00", 5),
        (6, "n", None, None, 6),
        (7, "n", "7", "2026-03-05T00:30+0200", 7),
        (8, "n", "8", "2026-03-05T01:00:00-05", 8),
    ]
    parsed = silver.parse_player_log(spark.createDataFrame(rows, PLAYER_LOG)).collect()
    got = {r.ingest_seq: (r.count_value, r.fetched_at and _utc(r.fetched_at)) for r in parsed}
    assert got[1] == (12.0, dt.datetime(2026, 3, 5, 0, 0, 10, 500000, tzinfo=UTC))
    assert got[2] == (None, dt.datetime(2026, 3, 5, 0, 0, 10, tzinfo=UTC))
    assert got[3] == (None, None)
    assert got[4] == (0.5, None)
    assert got[5] == (300.0, dt.datetime(2026, 3, 5, tzinfo=UTC))
    assert got[6] == (None, None)
    assert got[7][1] == dt.datetime(2026, 3, 4, 22, 30, tzinfo=UTC)
    assert got[8][1] == dt.datetime(2026, 3, 5, 6, tzinfo=UTC)


def achievement_log(spark, pairs):
    rows = [(1, "g", name, pct, T1, i) for i, (name, pct) in enumerate(pairs, start=1)]
    return spark.createDataFrame(rows, ACHIEVEMENT_LOG)


def _percents(spark, pairs):
    df = silver.silver_achievements(achievement_log(spark, pairs))
    return {r.achievement_name: r.percent for r in df.collect()}


def test_achievement_scale_and_clamp(spark):
    assert _percents(spark, [("A", "0.25"), ("B", "1")]) == {"A": 25.0, "B": 100.0}
    assert _percents(spark, [("A", "0.25"), ("B", "150"), ("C", "-3")]) == {"A": 0.25, "B": 100.0, "C": 0.0}


def test_replaced_row_still_blocks_scaling(spark):
    assert _percents(spark, [("A", "50"), ("A", "0.5")]) == {"A": 0.5}


def test_invalid_row_does_not_block_scaling(spark):
    assert _percents(spark, [("", "50"), ("A", "0.5")]) == {"A": 50.0}


def test_odd_names_are_kept_as_written(spark):
    # Made-up names: a single space and the text 'NA' are real names here.
    got = _percents(spark, [(" ", "5"), ("NA", "6"), ("A", "x")])
    assert got == {" ": 5.0, "NA": 6.0}


def test_empty_log_gives_empty_typed_table(spark):
    df = silver.silver_achievements(spark.createDataFrame([], ACHIEVEMENT_LOG))
    assert df.count() == 0
    assert df.schema.simpleString() == "struct<appid:bigint,achievement_name:string,percent:double,fetched_at:timestamp>"


def test_achievements_audit_reports_scaling(spark):
    row = quality.achievements_audit(achievement_log(spark, [("A", "0.25"), ("B", "1"), ("", "2")])).collect()[0]
    assert (row.rows_loaded, row.rows_invalid, row.rows_written, row.rescaled) == (3, 1, 2, True)


def _summary(total, positive):
    return (None, "5", "Mixed", positive, None, total)


def test_review_ratio_and_flag(spark):
    day = dt.date(2026, 7, 1)
    rows = [
        (1, "a", day, T1, 1, _summary("10", "8"), 1),
        (2, "b", day, T1, 1, _summary("0", "0"), 2),
        (3, "c", day, T1, 1, None, 3),
        (4, "d", day, T1, 1, _summary("4", "x"), 4),
        (5, "e", day, T1, 1, _summary("2", "3"), 5),
        (6, "f", day, "broken", 1, _summary("2", "3"), 6),
        (7, "g", dt.date(2026, 6, 30), T1, 1, _summary("9", "9"), 7),
    ]
    df = silver.silver_reviews(spark.createDataFrame(rows, REVIEW_SNAPSHOTS))
    got = {r.appid: (r.positive_ratio, r.has_reviews) for r in df.collect()}
    assert got == {1: (0.8, True), 2: (None, False), 3: (None, False), 4: (None, True), 5: (1.5, True)}


def _details(appid, ts, seq, **fields):
    base = dict.fromkeys(f.name for f in APP_DETAILS.fields)
    base.update(source_appid=appid, snapshot_date=dt.date(2026, 7, 1), extracted_timestamp=ts,
                type="game", name=f"app {appid}", is_free=False, ingest_seq=seq)
    base.update(fields)
    return tuple(base[f.name] for f in APP_DETAILS.fields)


def test_games_filter_before_latest(spark):
    rows = [
        _details(1, T2, 1, name="newer"),
        _details(1, T1, 2, name="older"),
        _details(2, T1, 3, name="the game"),
        _details(2, T2, 4, name="now a dlc", type="dlc"),
    ]
    got = {r.appid: r.name for r in silver.silver_games(spark.createDataFrame(rows, APP_DETAILS)).collect()}
    assert got == {1: "newer", 2: "the game"}


def test_games_field_cleaning(spark):
    rows = [
        _details(1, T1, 1, release_date=(None, "5 Jan, 2020"), required_age="0",
                 price_overview=("USD", 999, 999, 0, "$9.99"), is_free=True,
                 short_description=" <b>Fast</b> &amp; fun<br/>\n"),
        _details(2, T1, 2, release_date=(False, "05 Jan, 2020"), required_age="18",
                 short_description="a < b and c > d"),
        _details(3, T1, 3, release_date=(False, "Jan 5, 2020"), required_age="18+"),
        _details(4, T1, 4, release_date=(False, "Q3 2026")),
        _details(5, T1, 5, release_date=(False, "31 Feb, 2020")),
        _details(6, T1, 6, release_date=(False, "")),
    ]
    out = {r.appid: r for r in silver.silver_games(spark.createDataFrame(rows, APP_DETAILS)).collect()}
    assert out[1].release_date == dt.date(2020, 1, 5) and out[2].release_date == dt.date(2020, 1, 5)
    assert all(out[i].release_date is None for i in (3, 4, 5, 6))
    assert (out[1].price_final, out[1].currency, out[1].is_free) == (9.99, "USD", True)
    assert (out[2].price_final, out[2].currency) == (None, None)
    assert [out[i].required_age for i in (1, 2, 3)] == [0.0, 18.0, None]
    assert out[1].short_description == "Fast &amp; fun"
    assert out[2].short_description == "a  d"
    assert out[1].coming_soon is False
    assert (out[3].on_windows, out[3].on_mac, out[3].on_linux) == (None, None, None)
