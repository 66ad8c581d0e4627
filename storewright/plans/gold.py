"""Gold: the star schema of dimensions, bridges and facts built from silver.

Facts keep the silver grain (several rows per game and day) and keep apps
that are missing from ``dim_game``; reports aggregate facts to one row per
game before they join a bridge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.functions.calendar import calendar_attributes, date_key, date_spine, utc_date
from storewright.functions.parse import truncate_to_long
from storewright.functions.text import strip_whitespace
from storewright.operators.keys import assign_surrogate_keys, lookup_surrogate_key
from storewright.operators.rows import distinct_pairs, explode_list, keep_first
from storewright.operators.aggregates import column_extent, most_common_label
from storewright.operators.sampling import normal, seeded_sample, uniform

DIM_GAME_COLUMNS = [
    "appid",
    "name",
    "is_free",
    "price_final",
    "currency",
    "release_date",
    "coming_soon",
    "required_age",
    "on_windows",
    "on_mac",
    "on_linux",
    "short_description",
]

DEFAULT_CALENDAR_START = dt.date(2000, 1, 1)


def dim_game(games: DataFrame) -> DataFrame:
    """The twelve scalar columns, one row per appid (first arrival wins if repeated)."""
    if "ingest_seq" in games.columns:
        games = keep_first(games, ["appid"])
    return games.select(*DIM_GAME_COLUMNS)


def _coded_occurrences(games: DataFrame, column: str, id_name: str, label_name: str) -> DataFrame:
    occurrences = explode_list(games, "appid", column)
    return occurrences.select("appid", F.col("id").alias(id_name), F.col("description").alias(label_name))


def dim_genre(games: DataFrame) -> DataFrame:
    """One row per non-NULL genre id with its most common label."""
    occurrences = _coded_occurrences(games, "genres", "genre_id", "genre_name")
    return most_common_label(occurrences, "genre_id", "genre_name", "genre_name")


def game_genre(games: DataFrame) -> DataFrame:
    """Distinct (appid, genre_id) pairs; an element with a NULL id gives a NULL genre_id."""
    return distinct_pairs(_coded_occurrences(games, "genres", "genre_id", "genre_name"), ["appid", "genre_id"])


def dim_category(games: DataFrame) -> DataFrame:
    """One row per non-NULL category id with its most common label."""
    occurrences = _coded_occurrences(games, "categories", "category_id", "category_name")
    return most_common_label(occurrences, "category_id", "category_name", "category_name")


def game_category(games: DataFrame) -> DataFrame:
    """Distinct (appid, category_id) pairs."""
    occurrences = _coded_occurrences(games, "categories", "category_id", "category_name")
    return distinct_pairs(occurrences, ["appid", "category_id"])


def company_names(games: DataFrame, column: str) -> DataFrame:
    """(appid, name) for every non-NULL list element, stripped, empty results dropped."""
    raw = explode_list(games, "appid", column, "raw")
    return raw.select("appid", strip_whitespace(F.col("raw")).alias("name")).filter(F.length("name") > 0)


def company_dimension(games: DataFrame, column: str, entity: str) -> DataFrame:
    """Distinct cleaned names with dense ids 1..N in code-point order."""
    ids = assign_surrogate_keys(company_names(games, column), "name", f"{entity}_id")
    return ids.select(f"{entity}_id", F.col("name").alias(f"{entity}_name"))


def company_bridge(games: DataFrame, dim: DataFrame, column: str, entity: str) -> DataFrame:
    """Distinct (appid, id) pairs through the dimension built from the same games."""
    pairs = distinct_pairs(company_names(games, column), ["appid", "name"])
    return lookup_surrogate_key(pairs, dim, "name", f"{entity}_name", f"{entity}_id")


def dim_developer(games: DataFrame) -> DataFrame:
    """Cleaned developer names with dense ids 1..N in code-point order."""
    return company_dimension(games, "developers", "developer")


def game_developer(games: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct (appid, developer_id) pairs through ``dim``, built from the same games."""
    return company_bridge(games, dim, "developers", "developer")


def dim_publisher(games: DataFrame) -> DataFrame:
    """Cleaned publisher names with dense ids 1..N in code-point order."""
    return company_dimension(games, "publishers", "publisher")


def game_publisher(games: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct (appid, publisher_id) pairs through ``dim``, built from the same games."""
    return company_bridge(games, dim, "publishers", "publisher")


def dim_date(games: DataFrame, as_of: dt.date) -> DataFrame:
    """Every day from the earliest release (2000-01-01 if none) through ``as_of``."""
    bounds = column_extent(games, "release_date", fallback_min=DEFAULT_CALENDAR_START)
    days = bounds.select(F.explode(date_spine(F.col("min_value"), F.lit(as_of))).alias("date"))
    attributes = calendar_attributes(F.col("date"))
    return days.select(
        date_key(F.col("date")).alias("date_id"),
        "date",
        *[value.alias(name) for name, value in attributes.items()],
    )


def _with_date_id(df: DataFrame) -> DataFrame:
    return df.withColumn("date_id", date_key(utc_date(F.col("fetched_at"))))


def fact_player_count(silver: DataFrame) -> DataFrame:
    """Each cleaned observation with its UTC date key; no aggregation."""
    return _with_date_id(silver).select("appid", "date_id", "fetched_at", "player_count")


FACT_REVIEW_COLUMNS = [
    "appid",
    "date_id",
    "fetched_at",
    "total_reviews",
    "total_positive",
    "total_negative",
    "review_score",
    "positive_ratio",
    "has_reviews",
]


def fact_reviews(silver: DataFrame) -> DataFrame:
    """Each cleaned review row with its UTC date key, without the score label."""
    return _with_date_id(silver).select(*FACT_REVIEW_COLUMNS)


def fact_achievements(silver: DataFrame) -> DataFrame:
    """Each cleaned completion percentage with its UTC date key."""
    return _with_date_id(silver).select("appid", "achievement_name", "date_id", "fetched_at", "percent")


def synthetic_player_backfill(
    dim: DataFrame, as_of: dt.date, games: int = 50, days: int = 30, seed: int = 42
) -> DataFrame:
    """Flagged synthetic daily player counts for sampled games, for demo dashboards.

    Per game: ``base`` uniform in [50, 50000) and ``trend`` ~ N(0, 0.02); per
    game and day i: ``max(0, trunc(base * (1 + trend)^i * noise))`` with
    ``noise`` ~ N(1, 0.15). All draws are keyed hashes of the seed, the game
    and the day, so the table is repeatable on any partitioning.
    """
    chosen = seeded_sample(dim.select("appid"), "appid", games, seed)
    base = F.floor(F.lit(50) + uniform(seed, F.lit("base"), "appid") * F.lit(50000 - 50))
    trend = normal(seed, 0.0, 0.02, F.lit("trend"), "appid")
    first_day = F.date_sub(F.lit(as_of), days - 1)
    per_game = chosen.select(
        "appid",
        base.alias("base"),
        trend.alias("trend"),
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day_index"),
    )
    noise = normal(seed, 1.0, 0.15, F.lit("noise"), "appid", "day_index")
    level = F.col("base") * F.pow(F.lit(1.0) + F.col("trend"), F.col("day_index")) * noise
    count = F.greatest(F.lit(0), truncate_to_long(level))
    date = F.date_add(first_day, F.col("day_index"))
    return per_game.select(
        "appid",
        date_key(date).alias("date_id"),
        date.alias("date"),
        count.alias("player_count"),
        F.lit(True).alias("is_synthetic"),
    )
