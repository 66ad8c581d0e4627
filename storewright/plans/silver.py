"""Silver: bronze rows cleaned into typed, valid, deduplicated tables.

Step order is part of the meaning: player counts and achievements are parsed
and validated *before* keep-last deduplication, so a broken later row never
hides a good earlier one; games are filtered to type 'game' *before* the latest
row per app is chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewright.functions.parse import (
    clip,
    guarded_ratio,
    instant_text,
    minor_to_major_units,
    number_text,
    parse_release_date,
    truncate_to_long,
)
from storewright.functions.text import strip_html
from storewright.operators.rows import filter_entity_type, flatten_struct, keep_last, latest_per_key
from storewright.sources.files import latest_snapshot


def _instant(df: DataFrame, column: str) -> Column:
    return instant_text(F.col(column), df.schema[column].dataType)


def _number(df: DataFrame, column: str) -> Column:
    return number_text(F.col(column), df.schema[column].dataType)


def parse_player_log(log: DataFrame) -> DataFrame:
    """Player-log rows with the parsed instant and count next to the stored text."""
    return log.select(
        "ingest_seq",
        "appid",
        F.col("player_count").alias("raw_player_count"),
        F.col("fetched_at").alias("raw_fetched_at"),
        _instant(log, "fetched_at").alias("fetched_at"),
        _number(log, "player_count").alias("count_value"),
    )


def player_count_is_valid() -> Column:
    """A parsed player-log row is kept when its instant and non-negative count are present."""
    return (
        F.col("fetched_at").isNotNull()
        & F.col("count_value").isNotNull()
        & (F.col("count_value") >= 0)
    )


def silver_player_counts(log: DataFrame) -> DataFrame:
    """One observation per (appid, fetched_at instant): the valid row that arrived last."""
    parsed = parse_player_log(log).withColumn("player_count", truncate_to_long(F.col("count_value")))
    kept = keep_last(parsed, ["appid", "fetched_at"], valid=player_count_is_valid())
    return kept.select("appid", "fetched_at", "player_count")


def parse_achievement_log(log: DataFrame) -> DataFrame:
    """Achievement-log rows with the parsed instant and percent next to the stored text."""
    return log.select(
        "ingest_seq",
        "appid",
        "achievement_name",
        F.col("percent").alias("raw_percent"),
        F.col("fetched_at").alias("raw_fetched_at"),
        _instant(log, "fetched_at").alias("fetched_at"),
        _number(log, "percent").alias("percent_value"),
    )


def achievement_is_valid() -> Column:
    """Instant and percent present, and a name of at least one character (not trimmed)."""
    return (
        F.col("fetched_at").isNotNull()
        & F.col("percent_value").isNotNull()
        & F.coalesce(F.length("achievement_name") >= 1, F.lit(False))
    )


def percent_scale_applies(parsed: DataFrame) -> Column:
    """True when the greatest valid percent of the whole log is at most 1 (a 0-1 scale).

    It is a scalar subquery over the same partitioned, parsed rows as the
    deduplication. The validity test sits inside the aggregate rather than in
    a filter, and it also reads ``ingest_seq`` (never NULL), so the subquery
    needs exactly the columns of the main query: its exchange is then the
    same exchange, reused, and the log is scanned and parsed once.
    """
    valid = achievement_is_valid() & F.col("ingest_seq").isNotNull()
    greatest = F.max(F.when(valid, F.col("percent_value")))
    return F.coalesce(parsed.select(greatest <= 1).scalar(), F.lit(False))


def rescale_percent(parsed: DataFrame, value: str = "percent_value") -> Column:
    """The percent on a 0-100 scale: multiplied by 100 when the whole log is on a 0-1 scale."""
    return F.when(percent_scale_applies(parsed), F.col(value) * 100).otherwise(F.col(value))


ACHIEVEMENT_KEY = ["appid", "achievement_name", "fetched_at"]


def silver_achievements(log: DataFrame) -> DataFrame:
    """Valid rows, scaled to 0-100 when the log is on a 0-1 scale, clamped, then keep-last.

    Rows are parsed where they are scanned and then hash-partitioned on the
    whole deduplication key, which spreads even a game holding a large share
    of the log over its achievements and collections.
    """
    parsed = parse_achievement_log(log).repartition(*ACHIEVEMENT_KEY)
    scaled = parsed.withColumn("scaled", rescale_percent(parsed))
    rows = scaled.withColumn("percent", clip(F.col("scaled"), 0.0, 100.0))
    kept = keep_last(rows, ACHIEVEMENT_KEY, valid=achievement_is_valid())
    return kept.select("appid", "achievement_name", "percent", "fetched_at")


def parse_review_rows(snapshots: DataFrame) -> DataFrame:
    """Review snapshot rows flattened into typed measures, before any row is dropped."""
    summary = snapshots.schema["query_summary"].dataType
    measures = {}
    for name in ("total_reviews", "total_positive", "total_negative", "review_score"):
        field = F.col("query_summary").getField(name)
        measures[name] = truncate_to_long(number_text(field, summary[name].dataType))
    total = measures["total_reviews"]
    return snapshots.select(
        F.col("source_appid").alias("appid"),
        _instant(snapshots, "extracted_timestamp").alias("fetched_at"),
        *[value.alias(name) for name, value in measures.items()],
        F.col("query_summary").getField("review_score_desc").alias("review_score_desc"),
        guarded_ratio(measures["total_positive"], total).alias("positive_ratio"),
        F.coalesce(total > 0, F.lit(False)).alias("has_reviews"),
        "snapshot_date",
        "ingest_seq",
    )


REVIEW_COLUMNS = [
    "appid",
    "fetched_at",
    "total_reviews",
    "total_positive",
    "total_negative",
    "review_score",
    "review_score_desc",
    "positive_ratio",
    "has_reviews",
]


def clean_reviews(snapshots: DataFrame) -> DataFrame:
    """Typed review rows with a valid instant, keep-last per (appid, fetched_at); ``ingest_seq`` kept."""
    rows = parse_review_rows(snapshots)
    return keep_last(rows, ["appid", "fetched_at"], valid=F.col("fetched_at").isNotNull())


def silver_reviews(snapshots: DataFrame) -> DataFrame:
    """The newest review snapshot as typed totals per game and fetch time."""
    return clean_reviews(latest_snapshot(snapshots)).select(*REVIEW_COLUMNS)


def review_history(snapshots: DataFrame) -> DataFrame:
    """Every review snapshot cleaned into one time series per game."""
    kept = clean_reviews(snapshots)
    return kept.select(*REVIEW_COLUMNS[:2], "snapshot_date", *REVIEW_COLUMNS[2:])


GAME_COLUMNS = [
    "appid",
    "name",
    "is_free",
    "type",
    "coming_soon",
    "release_date",
    "price_final",
    "currency",
    "required_age",
    "short_description",
    "on_windows",
    "on_mac",
    "on_linux",
    "genres",
    "developers",
    "publishers",
    "categories",
]


def flatten_game(details: DataFrame) -> DataFrame:
    """One details row flattened into the typed game columns (``ingest_seq`` kept)."""
    release = F.col("release_date")
    price = F.col("price_overview")
    return details.select(
        F.col("source_appid").alias("appid"),
        "name",
        "is_free",
        "type",
        *flatten_struct(details, "release_date", {"coming_soon": "coming_soon"}, {"coming_soon": False}),
        parse_release_date(release.getField("date")).alias("release_date"),
        minor_to_major_units(price.getField("final")).alias("price_final"),
        *flatten_struct(details, "price_overview", {"currency": "currency"}),
        _number(details, "required_age").alias("required_age"),
        strip_html(F.col("short_description")).alias("short_description"),
        *flatten_struct(details, "platforms", {"windows": "on_windows", "mac": "on_mac", "linux": "on_linux"}),
        "genres",
        "developers",
        "publishers",
        "categories",
        "snapshot_date",
        "ingest_seq",
    )


def latest_games(details: DataFrame, per_snapshot: bool = False) -> DataFrame:
    """Type filter first, then the latest row per app (per snapshot day when asked)."""
    games = filter_entity_type(details, "game")
    keys = ["source_appid", "snapshot_date"] if per_snapshot else ["source_appid"]
    instant = _instant(details, "extracted_timestamp")
    return latest_per_key(games, keys, instant)


def silver_games(details: DataFrame) -> DataFrame:
    """The newest details snapshot as one flat, typed row per game; lists unchanged."""
    chosen = latest_games(latest_snapshot(details))
    return flatten_game(chosen).select(*GAME_COLUMNS)
