"""Checks after a load: conditions on the cleaned tables, keys between gold tables, and fetches still due."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewright.functions.calendar import utc_date
from storewright.functions.text import is_blank
from storewright.plans import bronze


def _table_checks(name: str, table: DataFrame, key: list[str], checks: dict[str, Column]) -> DataFrame:
    """One row per check of a table. Rows are grouped by key once, which also finds repeated keys."""
    counts = [F.count_if(condition).alias(check) for check, condition in checks.items()]
    keys = table.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"), *counts)
    totals = keys.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows_checked"),
        F.coalesce(F.sum(F.when(F.col("_rows") > 1, F.col("_rows"))), F.lit(0)).alias("repeated_key"),
        *[F.coalesce(F.sum(check), F.lit(0)).alias(check) for check in checks],
    )
    failed = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("rows_failed")) for c in ("repeated_key", *checks)])
    return totals.select(F.lit(name).alias("table_name"), "rows_checked", F.inline(failed)).select(
        "table_name", "check_name", "rows_checked", "rows_failed"
    )


def validate_silver_data(games: DataFrame, players: DataFrame, reviews: DataFrame, achievements: DataFrame) -> DataFrame:
    """Per table and check, the rows checked and the rows that fail; a comparison with NULL does not fail."""
    c = F.col
    without_price = c("price_final").isNull() & ~F.coalesce(c("is_free"), F.lit(False)) & ~F.coalesce(c("coming_soon"), F.lit(False))
    parts = [
        _table_checks("games", games, ["appid"], {
            "blank_name": c("name").isNull() | is_blank(c("name")),
            "no_release_date": c("release_date").isNull() & ~c("coming_soon"),
            "no_price": without_price,
        }),
        _table_checks("player_counts", players, ["appid", "fetched_at"], {"negative_count": c("player_count") < 0}),
        _table_checks("reviews", reviews, ["appid", "fetched_at"], {
            "no_total": c("total_reviews").isNull(),
            "sum_mismatch": c("total_positive") + c("total_negative") != c("total_reviews"),
            "ratio_above_one": c("positive_ratio") > 1,
        }),
        _table_checks("achievements", achievements, ["appid", "achievement_name", "fetched_at"], {
            "percent_out_of_range": (c("percent") < 0) | (c("percent") > 100),
        }),
    ]
    return reduce(DataFrame.unionByName, parts)


def key_counts(table: DataFrame, keys: list[str]) -> DataFrame:
    """The rows (``n``) of a table per combination of its keys, for ``key_audit`` of each of them."""
    return table.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def key_audit(name: str, counts: DataFrame, column: str, dimension_name: str, dimension: DataFrame) -> DataFrame:
    """How many rows and keys of a referring column are missing from its dimension.

    ``counts`` are the table's ``key_counts``. Audits of several columns share
    them, so Spark reads and groups the table once.
    """
    used = counts.groupBy(F.col(column).alias("key")).agg(F.sum("n").alias("n"))
    known = dimension.select(F.col(column).alias("key")).where("key IS NOT NULL").distinct().withColumn("found", F.lit(True))
    lost = F.col("found").isNull()
    return used.join(known, "key", "left").agg(
        F.lit(name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(dimension_name).alias("dimension"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(lost, F.col("n"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(lost & F.col("key").isNotNull()).alias("orphan_keys"),
    )


def pending_fetches(responses: DataFrame) -> DataFrame:
    """Apps requested on a day for which that day's snapshot holds no record."""
    day = utc_date(F.col("run_at")).alias("snapshot_date")
    asked = responses.where(F.col("endpoint").isin("details", "reviews", "owner_estimates") & F.col("appid").isNotNull())
    asked = asked.groupBy(day, "endpoint", "appid").agg(
        F.count(F.lit(1)).alias("attempts"), F.max_by(F.struct("name", "status"), "ingest_seq").alias("last")
    )
    snapshots = {
        "details": bronze.bronze_app_details(responses).select("snapshot_date", F.col("source_appid").alias("appid")),
        "reviews": bronze.bronze_reviews(responses).select("snapshot_date", F.col("source_appid").alias("appid")),
        "owner_estimates": bronze.bronze_owner_estimates(responses).select("snapshot_date", F.col("requested_appid").alias("appid")),
    }
    stored = reduce(DataFrame.unionByName, [rows.withColumn("endpoint", F.lit(name)) for name, rows in snapshots.items()])
    due = asked.join(stored, ["snapshot_date", "endpoint", "appid"], "left_anti")
    return due.select("snapshot_date", "endpoint", "appid", F.col("last.name").alias("name"), "attempts", F.col("last.status").alias("last_status"))
