"""Layer jobs: bronze loading, silver and gold refreshes, and the whole warehouse build.

Jobs are the only builders that write. Every table is replaced whole or per
period: its rows are written to a new folder, which then becomes current in one
step, so a job that fails leaves the stored table as it was. Logs are appended
to, skipping rows they hold already. Each job returns a small status table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewright.functions.calendar import utc_date
from storewright.operators.sets import resume_snapshot
from storewright.plans import bronze, gold, history, silver
from storewright.session import fresh_work_dir
from storewright.sources.files import (
    MissingSource,
    newest_by_name,
    scan_csv_log,
    scan_json_snapshot,
    scan_parquet,
    stored_periods,
    touched_periods,
    sink_log_append,
)
from storewright.schemas import ACHIEVEMENT_LOG, APP_DETAILS, PLAYER_LOG, REVIEW_SNAPSHOTS
from storewright.sources.landing import read_landing
from storewright.sources.versions import replace_periods, replace_table

Loader = Callable[[], DataFrame]

STATUS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)
LOAD_STATUS = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)
LAYER_STATUS = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def write_snapshot(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition: str,
    resume_keys: list[str] | None = None,
    periods: list | None = None,
) -> DataFrame:
    """Write ``df`` as dated partitions, replacing only its periods; returns the rows of these periods.

    With ``resume_keys``, records already stored for a period win and only new
    keys are added; ``periods`` (a superset of the periods in ``df``, cheap to
    know up front) bounds which stored partitions are read.
    """
    stored = stored_periods(spark, path, df.schema, df, partition, periods) if resume_keys else None
    return replace_periods(df if stored is None else resume_snapshot(stored, df, resume_keys), path, partition)


def run_days(responses: DataFrame, endpoint: str) -> list:
    """The UTC days of the runs that sent replies to ``endpoint``: a short list from two small columns.

    Every dated snapshot and log row takes its day from its run, so these
    days bound the stored partitions a load can touch.
    """
    replies = responses.filter(F.col("endpoint") == endpoint)
    return touched_periods(replies.select(utc_date(F.col("run_at")).alias("day")), "day")


def split_by_endpoint(responses: DataFrame) -> DataFrame:
    """Copy the replies to the shared folder with one subfolder per endpoint, so that a read of one skips all others."""
    path = fresh_work_dir(responses.sparkSession, "replies")
    responses.write.option("compression", "zstd").partitionBy("endpoint").parquet(path)
    return responses.sparkSession.read.schema(responses.schema).parquet(path)


def load_bronze(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Unpack all landed replies into bronze snapshots and logs under ``root``.

    Every dataset comes from the replies of one endpoint. They are split by endpoint
    first, so each of the many reads below takes only its own replies' bodies.
    """
    responses = split_by_endpoint(responses)
    results: list[tuple[str, str | None, int]] = []
    snapshots = [
        ("catalog", bronze.bronze_catalog(responses), "snapshot_date", None, None),
        (
            "details",
            bronze.bronze_app_details(responses),
            "snapshot_date",
            ["snapshot_date", "source_appid"],
            "details",
        ),
        (
            "reviews",
            bronze.bronze_reviews(responses),
            "snapshot_date",
            ["snapshot_date", "source_appid"],
            "reviews",
        ),
        (
            "owner_estimates",
            bronze.bronze_owner_estimates(responses),
            "snapshot_date",
            ["snapshot_date", "requested_appid"],
            "owner_estimates",
        ),
        ("featured", bronze.bronze_featured(responses), "period", None, None),
    ]
    for dataset, df, partition, keys, endpoint in snapshots:
        periods = run_days(responses, endpoint) if endpoint else None
        written = write_snapshot(spark, df, f"{root}/{dataset}", partition, keys, periods)
        period = F.date_format(partition, "yyyyMMdd") if partition == "snapshot_date" else F.col(partition)
        # Counting by the partition column reads file footers only.
        results += [(dataset, *row) for row in written.groupBy(period).count().collect()]
    logs = [
        ("player_log", bronze.bronze_player_counts(responses), "player_counts"),
        ("achievement_log", bronze.bronze_achievements(responses), "achievements"),
    ]
    for dataset, rows, endpoint in logs:
        df = rows.withColumn("run_date", utc_date(F.col("fetched_at")))
        keys = ("ingest_seq", "pos") if "pos" in df.columns else ("ingest_seq",)
        appended = sink_log_append(spark, df, f"{root}/{dataset}", keys, periods=run_days(responses, endpoint))
        if appended:
            results.append((dataset, None, appended))
    return spark.createDataFrame(results, LOAD_STATUS)


def landing_loaders(spark: SparkSession, root: str) -> dict[str, Loader]:
    """Loaders of the four cleaning sources from a folder of landing tables."""
    names = ("app_details", "review_snapshots", "player_log", "achievement_log")
    return {name: (lambda n=name: read_landing(spark, root, n)) for name in names}


def bronze_loaders(spark: SparkSession, root: str) -> dict[str, Loader]:
    """Loaders of the four cleaning sources from a bronze folder written by ``load_bronze``."""
    return {
        "app_details": lambda: bronze.details_records(scan_parquet(spark, f"{root}/details")),
        "review_snapshots": lambda: bronze.review_records(scan_parquet(spark, f"{root}/reviews")),
        "player_log": lambda: scan_parquet(spark, f"{root}/player_log").drop("run_date"),
        "achievement_log": lambda: scan_parquet(spark, f"{root}/achievement_log").drop("run_date"),
    }


def file_loaders(spark: SparkSession, root: str) -> dict[str, Loader]:
    """Loaders of the four cleaning sources from plain files.

    ``details`` and ``reviews`` hold dated JSON snapshots, of which only the one
    whose name sorts last is read; ``player_log`` and ``achievement_log`` hold
    headed CSV files.
    """
    return {
        "app_details": lambda: scan_json_snapshot(spark, newest_by_name(spark, f"{root}/details"), APP_DETAILS),
        "review_snapshots": lambda: scan_json_snapshot(spark, newest_by_name(spark, f"{root}/reviews"), REVIEW_SNAPSHOTS),
        "player_log": lambda: scan_csv_log(spark, f"{root}/player_log", PLAYER_LOG),
        "achievement_log": lambda: scan_csv_log(spark, f"{root}/achievement_log", ACHIEVEMENT_LOG),
    }


SILVER_TABLES = [
    ("games", "app_details", silver.silver_games),
    ("reviews", "review_snapshots", silver.silver_reviews),
    ("player_counts", "player_log", silver.silver_player_counts),
    ("achievements", "achievement_log", silver.silver_achievements),
]


def refresh_silver(spark: SparkSession, loaders: dict[str, Loader], silver_root: str) -> DataFrame:
    """Rebuild the four silver tables; a missing source skips its table and keeps the old one."""
    results = []
    for table, source, build in SILVER_TABLES:
        try:
            df = loaders[source]()
        except MissingSource:
            results.append((table, "skipped", None))
            continue
        rows = replace_table(build(df), f"{silver_root}/{table}")
        results.append((table, "written", rows))
    return spark.createDataFrame(results, STATUS)


#: Per silver table: the instant, label and value that stand for a row in an overview.
SILVER_MEASURES = {
    "games": (None, "name", "price_final"),
    "reviews": ("fetched_at", "review_score_desc", "positive_ratio"),
    "player_counts": ("fetched_at", None, "player_count"),
    "achievements": ("fetched_at", "achievement_name", "percent"),
}


def silver_measures(spark: SparkSession, silver_root: str) -> DataFrame:
    """Every stored silver row as ``(table_name, appid, fetched_at, label, value)``; absent tables have none."""
    rows = spark.createDataFrame([], "table_name string, appid long, fetched_at timestamp, label string, value double")
    for table, measures in SILVER_MEASURES.items():
        try:
            stored = scan_parquet(spark, f"{silver_root}/{table}")
        except MissingSource:
            continue
        instant, label, value = (F.lit(None) if name is None else F.col(name) for name in measures)
        rows = rows.union(
            stored.select(F.lit(table), "appid", instant.cast("timestamp"), label.cast("string"), value.cast("double"))
        )
    return rows


def merge_game_snapshots(spark: SparkSession, details: DataFrame, path: str) -> DataFrame:
    """Merge the dated details snapshots into the stored games table, in one step; returns the table.

    ``details`` holds all snapshots, also those merged before, as loads are
    numbered by their dates. Running the job again changes nothing.
    """
    try:
        stored = scan_parquet(spark, path)
    except MissingSource:
        stored = None
    replace_table(history.merge_games(stored, details), path)
    return scan_parquet(spark, path)


GOLD_TABLES = [
    "dim_game",
    "dim_genre",
    "game_genre",
    "dim_category",
    "game_category",
    "dim_developer",
    "game_developer",
    "dim_publisher",
    "game_publisher",
    "dim_date",
    "fact_player_count",
    "fact_reviews",
    "fact_achievements",
]


def refresh_gold(spark: SparkSession, silver_root: str, gold_root: str, as_of: dt.date) -> DataFrame:
    """Rebuild the thirteen gold tables from silver; each fact is skipped alone when its source is missing.

    Each company dimension is written first and its bridge is then built
    against the written dimension, so the two always agree on ids.
    """
    written: dict[str, str] = {}
    counts: dict[str, int] = {}

    def write(name: str, df: DataFrame) -> None:
        path = f"{gold_root}/{name}"
        counts[name] = replace_table(df, path)
        written[name] = path

    try:
        games = scan_parquet(spark, f"{silver_root}/games")
    except MissingSource:
        games = None
    if games is not None:
        write("dim_game", gold.dim_game(games))
        write("dim_genre", gold.dim_genre(games).orderBy("genre_id"))
        write("game_genre", gold.game_genre(games))
        write("dim_category", gold.dim_category(games).orderBy("category_id"))
        write("game_category", gold.game_category(games))
        for entity, column in (("developer", "developers"), ("publisher", "publishers")):
            write(f"dim_{entity}", gold.company_dimension(games, column, entity))
            dim = scan_parquet(spark, written[f"dim_{entity}"])
            write(f"game_{entity}", gold.company_bridge(games, dim, column, entity))
        write("dim_date", gold.dim_date(games, as_of))
    facts = [
        ("fact_player_count", "player_counts", gold.fact_player_count),
        ("fact_reviews", "reviews", gold.fact_reviews),
        ("fact_achievements", "achievements", gold.fact_achievements),
    ]
    for name, table, build in facts:
        try:
            write(name, build(scan_parquet(spark, f"{silver_root}/{table}")))
        except MissingSource:
            continue
    results = []
    for name in GOLD_TABLES:
        if name in written:
            results.append((name, "written", counts[name]))
        else:
            results.append((name, "skipped", None))
    return spark.createDataFrame(results, STATUS)


BRONZE_TABLES = [
    "catalog",
    "details",
    "reviews",
    "owner_estimates",
    "featured",
    "player_log",
    "achievement_log",
]


def build_warehouse(spark: SparkSession, responses: DataFrame, root: str, as_of: dt.date) -> DataFrame:
    """Bronze, then silver over that bronze, then gold; one row per table written."""
    bronze_root, silver_root, gold_root = f"{root}/bronze", f"{root}/silver", f"{root}/gold"
    load_bronze(spark, responses, bronze_root)
    silver_status = refresh_silver(spark, bronze_loaders(spark, bronze_root), silver_root).collect()
    gold_status = refresh_gold(spark, silver_root, gold_root, as_of).collect()
    results = []
    for table in BRONZE_TABLES:
        try:
            results.append(("bronze", table, scan_parquet(spark, f"{bronze_root}/{table}").count()))
        except MissingSource:
            continue
    results += [("silver", r["table_name"], r["rows"]) for r in silver_status if r["status"] == "written"]
    results += [("gold", r["table_name"], r["rows"]) for r in gold_status if r["status"] == "written"]
    return spark.createDataFrame(results, LAYER_STATUS)
