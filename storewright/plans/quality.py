"""Load audits and reject lists of the cleaning steps, for data-quality review.

Each audit is computed in one pass: rows are grouped by (valid, grain key),
which is the deduplication itself, and a second, global aggregate over those
groups yields every count at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewright.plans.silver import (
    achievement_is_valid,
    parse_achievement_log,
    parse_player_log,
    parse_review_rows,
    player_count_is_valid,
)
from storewright.sources.files import latest_snapshot


def _audit_counts() -> list[Column]:
    """Counts over (valid, key) groups that carry ``_rows`` (raw rows in the group)."""
    valid = F.col("_valid")
    return [
        F.coalesce(F.sum("_rows"), F.lit(0)).cast(T.LongType()).alias("rows_loaded"),
        F.coalesce(F.sum(F.when(~valid, F.col("_rows"))), F.lit(0)).cast(T.LongType()).alias("rows_invalid"),
        F.coalesce(F.sum(F.when(valid, F.col("_rows") - 1)), F.lit(0)).cast(T.LongType()).alias("rows_duplicate"),
        F.count_if(valid).alias("rows_written"),
    ]


def _distinct(groups: DataFrame, column: str, counted: Column) -> Column:
    """How many different values a column has in the counted groups.

    A scalar subquery over the distinct values: two distinct counts in one aggregate
    would copy every row. The condition reads the columns that the main aggregate
    reads, so the shuffle of the groups is the same one and is reused.
    """
    values = groups.select(F.when(counted & (F.col("_rows") > 0), F.col(column)).alias("value")).distinct()
    return values.select(F.count("value")).scalar()


def player_counts_audit(log: DataFrame) -> DataFrame:
    """Rows loaded, invalid, duplicate and written by the player-count cleaning."""
    parsed = parse_player_log(log).withColumn(
        "_valid", F.coalesce(player_count_is_valid(), F.lit(False))
    )
    groups = parsed.groupBy("_valid", "appid", "fetched_at").agg(F.count(F.lit(1)).alias("_rows"))
    return groups.agg(
        *_audit_counts(),
        _distinct(groups, "appid", F.col("_valid")).alias("games"),
        _distinct(groups, "fetched_at", F.col("_valid")).alias("timestamps"),
    )


def achievements_audit(log: DataFrame) -> DataFrame:
    """Rows loaded, invalid, duplicate and written by the achievement cleaning, and the scale rule."""
    parsed = parse_achievement_log(log).withColumn(
        "_valid", F.coalesce(achievement_is_valid(), F.lit(False))
    )
    groups = parsed.groupBy("_valid", "appid", "achievement_name", "fetched_at").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("percent_value").alias("_max")
    )
    # A game's collection has many achievements, so few rows are left to count distinct values in.
    collections = groups.groupBy("appid", "fetched_at").agg(*_audit_counts(), F.max(F.when(F.col("_valid"), F.col("_max"))).alias("_max"))
    names, written = ("rows_loaded", "rows_invalid", "rows_duplicate", "rows_written"), F.col("rows_written") > 0
    return collections.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names],
        F.count_distinct(F.when(written, F.col("appid"))).alias("games"),
        F.count_distinct(F.when(written, F.col("fetched_at"))).alias("timestamps"),
        F.coalesce(F.max("_max") <= 1, F.lit(False)).alias("rescaled"),
    )


def reviews_audit(snapshots: DataFrame) -> DataFrame:
    """Rows loaded, invalid, duplicate and written by the review cleaning of the newest snapshot."""
    parsed = parse_review_rows(latest_snapshot(snapshots)).withColumn(
        "_valid", F.col("fetched_at").isNotNull()
    )
    groups = parsed.groupBy("_valid", "appid", "fetched_at").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max_by("has_reviews", "ingest_seq").alias("_has_reviews"),
    )
    return groups.agg(
        *_audit_counts(),
        F.count_if(F.col("_valid") & F.col("_has_reviews")).alias("with_reviews"),
        F.count_distinct(F.when(F.col("_valid"), F.col("fetched_at"))).alias("timestamps"),
    )


def player_log_rejects(log: DataFrame) -> DataFrame:
    """Player-log rows dropped as invalid, each with the first failing check.

    A plain scan, parse and filter: no shuffle, and the parse runs in the
    scan's own tasks (the filter would be pushed below any spreading).
    """
    parsed = parse_player_log(log)
    reason = (
        F.when(F.col("fetched_at").isNull(), F.lit("bad_timestamp"))
        .when(F.col("count_value").isNull(), F.lit("bad_count"))
        .when(F.col("count_value") < 0, F.lit("negative_count"))
    )
    return parsed.select(
        "ingest_seq",
        "appid",
        F.col("raw_player_count").alias("player_count"),
        F.col("raw_fetched_at").alias("fetched_at"),
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())


def achievement_log_rejects(log: DataFrame) -> DataFrame:
    """Achievement-log rows dropped as invalid, each with the first failing check."""
    parsed = parse_achievement_log(log)
    reason = (
        F.when(F.col("fetched_at").isNull(), F.lit("bad_timestamp"))
        .when(F.col("percent_value").isNull(), F.lit("bad_percent"))
        .when(F.coalesce(F.length("achievement_name") < 1, F.lit(True)), F.lit("bad_name"))
    )
    return parsed.select(
        "ingest_seq",
        "appid",
        "achievement_name",
        F.col("raw_percent").alias("percent"),
        F.col("raw_fetched_at").alias("fetched_at"),
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())


def fact_audit(name: str, fact: DataFrame) -> DataFrame:
    """Rows, distinct games and distinct dates of one fact table, counted over its games' days."""
    days = fact.groupBy("appid", "date_id").agg(F.count(F.lit(1)).alias("_rows"))
    return days.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast(T.LongType()).alias("rows"),
        F.count_distinct("appid").alias("games"),
        F.count_distinct("date_id").alias("dates"),
    )


def gold_fact_audit(players: DataFrame, reviews: DataFrame, achievements: DataFrame) -> DataFrame:
    """One audit row per fact table."""
    return (
        fact_audit("fact_player_count", players)
        .unionByName(fact_audit("fact_reviews", reviews))
        .unionByName(fact_audit("fact_achievements", achievements))
    )


#: Size of the distinct-count sketches: 2**12 registers, a standard error of 1.6 percent.
SKETCH = 12


def fact_day_summaries(name: str, fact: DataFrame) -> DataFrame:
    """One row per day of a fact table, from which any span of days can be audited.

    Rows are first summed per collection time, so a day is never sorted or held
    as a whole. Every collection time lies on one day, so their numbers add up;
    games and achievements recur, so sketches of them are kept.
    """
    sketch = lambda *columns: F.hll_sketch_agg(F.xxhash64(*columns), F.lit(SKETCH))
    achievements = sketch("appid", "achievement_name") if "achievement_name" in fact.columns else F.lit(None).cast("binary")
    collections = fact.groupBy("date_id", "fetched_at").agg(F.count(F.lit(1)).alias("rows"), sketch("appid").alias("games"), achievements.alias("achievements"))
    return collections.groupBy("date_id").agg(
        F.lit(name).alias("table_name"), F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("timestamps"),
        F.hll_union_agg("games").alias("games"), F.hll_union_agg("achievements").alias("achievements"),
    )


def range_audit(days: DataFrame) -> DataFrame:
    """Rows, collection times, games and achievements of every span between two days of each table.

    ``days`` holds stored ``fact_day_summaries``; spans grow day by day over them.
    """
    later = days.withColumnRenamed("date_id", "last_date_id")
    spans = days.select("table_name", F.col("date_id").alias("first_date_id")).join(later, "table_name").where("last_date_id >= first_date_id")
    growing = Window.partitionBy("table_name", "first_date_id").orderBy("last_date_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    estimate = lambda column: F.hll_sketch_estimate(F.hll_union_agg(column).over(growing))
    return spans.select(
        "table_name", "first_date_id", "last_date_id", F.sum("rows").over(growing).alias("rows"), F.sum("timestamps").over(growing).alias("timestamps"),
        estimate("games").alias("games"), F.when(F.col("table_name") == "fact_achievements", estimate("achievements")).alias("achievements"),
    )
