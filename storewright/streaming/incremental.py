"""Structured Streaming jobs that keep facts equal to a full rebuild as log rows arrive.

Keep-last deduplication cannot use streaming ``dropDuplicates`` (it keeps the
first row) or a watermark (it drops late rows). These jobs therefore hold no
Spark state: each micro-batch cleans its rows, merges them with the stored rows
of the dates it touches, writes those dates aside and makes them current in one
step. A run killed at any point leaves the table as it was before or after that
step. The checkpoint makes a restart repeat the interrupted batch, and merging a
batch twice changes nothing, so no row is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storewright.operators.rows import drop_invalid, keep_last
from storewright.plans.bronze import bronze_player_counts, response_outcomes
from storewright.plans.gold import FACT_REVIEW_COLUMNS
from storewright.functions.calendar import date_key, utc_date
from storewright.functions.parse import clip, truncate_to_long
from storewright.plans.reports import daily_peaks
from storewright.plans.silver import (
    ACHIEVEMENT_KEY,
    achievement_is_valid,
    parse_achievement_log,
    parse_player_log,
    parse_review_rows,
    player_count_is_valid,
)
from storewright.sources.files import stored_periods
from storewright.sources.versions import file_system, replace_periods, replace_table

Merge = Callable[[DataFrame, int], None]


def stream_path(spark: SparkSession, path: str) -> str:
    """The path to stream from: a folder as is, a single file as a one-name glob.

    A file stream treats a plain path as the base of partition discovery,
    which must be a folder; a glob naming just the file avoids that.
    """
    fs, hadoop_path = file_system(spark, path)
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        return f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"
    return path


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` with the schema of the files already there."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def merge_into_partitions(
    spark: SparkSession, rows: DataFrame, path: str, keys: list[str], partition: str, highest: str | None = None
) -> DataFrame:
    """Merge rows into the stored partitions they touch, the greatest ``ingest_seq`` winning.

    The column ``highest`` keeps the greatest value that any row of a key ever
    had, replaced rows included. Returns the partitions as they are stored now.
    """
    stored = stored_periods(spark, path, rows.schema, rows, partition)
    merged = rows if stored is None else stored.unionByName(rows)
    if highest:
        merged = merged.withColumn(highest, F.max(highest).over(Window.partitionBy(*keys)))
    return replace_periods(keep_last(merged, keys), path, partition)


def run_available(
    stream: DataFrame, merge: Merge, checkpoint: str, name: str | None = None
) -> None:
    """Process everything available now through ``merge`` and stop."""
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer.trigger(availableNow=True).start().awaitTermination()


def player_fact_rows(batch: DataFrame) -> DataFrame:
    """Parsed player-log rows with their date key, ``ingest_seq`` and a ``_valid`` flag."""
    parsed = parse_player_log(batch)
    return parsed.select(
        "appid",
        date_key(utc_date(F.col("fetched_at"))).alias("date_id"),
        "fetched_at",
        truncate_to_long(F.col("count_value")).alias("player_count"),
        "ingest_seq",
        player_count_is_valid().alias("_valid"),
    )


def review_fact_rows(batch: DataFrame) -> DataFrame:
    """Parsed review rows as review facts with their date key, ``ingest_seq`` and a ``_valid`` flag."""
    rows = parse_review_rows(batch)
    return rows.select(
        *[
            date_key(utc_date(F.col("fetched_at"))).alias("date_id") if c == "date_id" else F.col(c)
            for c in FACT_REVIEW_COLUMNS
        ],
        "ingest_seq",
        F.col("fetched_at").isNotNull().alias("_valid"),
    )


def valid_rows(flagged: DataFrame) -> DataFrame:
    """The valid rows of a persisted, flagged batch.

    Filtering the cached batch reads the stored flag; filtering before the
    cache would let Spark push the test below the parsing and parse twice.
    """
    return drop_invalid(flagged, [F.col("_valid")]).drop("_valid")


def achievement_fact_rows(batch: DataFrame) -> DataFrame:
    """Parsed achievement-log rows with their date key, ``ingest_seq`` and a ``_valid`` flag.

    ``percent`` is as the log has it, and so is ``greatest``, from which the
    scale of the whole log follows.
    """
    return parse_achievement_log(batch).select(
        "appid",
        "achievement_name",
        date_key(utc_date(F.col("fetched_at"))).alias("date_id"),
        "fetched_at",
        F.col("percent_value").alias("percent"),
        F.col("percent_value").alias("greatest"),
        "ingest_seq",
        achievement_is_valid().alias("_valid"),
    )


def _fold(
    stream: DataFrame, fact_rows: Callable[[DataFrame], DataFrame], fold: Callable[[DataFrame], None], checkpoint: str
) -> None:
    """Hand the valid fact rows of every batch to ``fold``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The cleaned batch is read three times (its dates, its emptiness and
        # the merge), so it is parsed once and kept for the batch.
        flagged = fact_rows(batch).persist()
        try:
            rows = valid_rows(flagged)
            if not rows.isEmpty():
                fold(rows)
        finally:
            flagged.unpersist()

    run_available(stream, merge, checkpoint)


def incremental_player_facts(
    spark: SparkSession,
    log_path: str,
    fact_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    peaks_path: str | None = None,
    summaries: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> None:
    """Fold newly appended player-log files into ``fact_player_count`` partitioned by date_id.

    With ``peaks_path``, each game's daily peak is also rewritten for every
    touched date from the merged facts, so a late repeat that lowers a count
    lowers the peak. ``summaries`` maps the paths of further tables by date_id
    to what they hold of a date's facts; they are kept up to date the same way.
    """
    tables = dict(summaries or {})
    if peaks_path:
        tables[peaks_path] = daily_peaks

    def fold(rows: DataFrame) -> None:
        merged = merge_into_partitions(spark, rows, fact_path, ["appid", "fetched_at"], "date_id")
        for path, summary in tables.items():
            replace_periods(summary(merged), path, "date_id")

    _fold(file_stream(spark, log_path, max_files_per_trigger), player_fact_rows, fold, checkpoint)


def incremental_review_facts(
    spark: SparkSession,
    snapshots_path: str,
    fact_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Fold arriving review snapshot files into a review fact history partitioned by date_id."""

    def fold(rows: DataFrame) -> None:
        merge_into_partitions(spark, rows, fact_path, ["appid", "fetched_at"], "date_id")

    _fold(file_stream(spark, snapshots_path, max_files_per_trigger), review_fact_rows, fold, checkpoint)


def incremental_achievement_facts(
    spark: SparkSession,
    log_path: str,
    fact_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Fold newly appended achievement-log files into stored achievement facts partitioned by date_id.

    A log with no percent above 1 is on a 0-1 scale, so one late row can change
    the scale of all rows. Percents are therefore stored as the log has them,
    next to the greatest one ever seen for their key; ``achievement_facts``
    reads the table and scales it. A turn of the scale rewrites nothing.
    """

    def fold(rows: DataFrame) -> None:
        merge_into_partitions(spark, rows, fact_path, ACHIEVEMENT_KEY, "date_id", highest="greatest")

    _fold(file_stream(spark, log_path, max_files_per_trigger), achievement_fact_rows, fold, checkpoint)


def achievement_facts(stored: DataFrame) -> DataFrame:
    """``fact_achievements`` from what ``incremental_achievement_facts`` keeps.

    The scale is one aggregate over a single column, in a scalar subquery.
    """
    scale = F.when(stored.select(F.max("greatest") <= 1).scalar(), F.lit(100)).otherwise(F.lit(1))
    return stored.select("appid", "achievement_name", "date_id", "fetched_at", clip(F.col("percent") * scale, 0.0, 100.0).alias("percent"))


def stream_bronze_player_log(
    spark: SparkSession,
    responses_path: str,
    log_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Unpack player-count replies into the player log as they land, each exactly once.

    The file sink commits each batch in its own metadata log, so a restarted
    query neither loses nor repeats a reply.
    """
    rows = bronze_player_counts(file_stream(spark, responses_path, max_files_per_trigger))
    (
        rows.writeStream.format("parquet")
        .option("path", log_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def stream_response_outcomes(
    spark: SparkSession,
    responses_path: str,
    counts_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Running reply counts per (endpoint, outcome), kept in the state store.

    The key space is the handful of endpoints times five outcomes, so the
    state stays bounded without a watermark. Each batch rewrites the whole,
    small count table from the complete aggregate.
    """
    counts = response_outcomes(file_stream(spark, responses_path, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, counts_path)

    (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
