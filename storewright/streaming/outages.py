"""Outages of the endpoints: unbroken stretches of failed replies within a run, kept up to date as replies land.

Replies may be read in any order, and an answer that is read late splits the
stretch it falls into. So every reply's outcome is kept in a narrow table by day
of its run, and the outages of the days that a batch touches are worked out again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storewright.functions.calendar import date_key, utc_date
from storewright.plans.bronze import response_outcome
from storewright.sources.versions import replace_periods
from storewright.streaming.incremental import file_stream, merge_into_partitions, run_available

FAILURES = ("error", "failed", "rate_limited")
#: Consecutive replies that are numbered together; a run with more is spread over several tasks.
SPAN = 65_536


def reply_outcomes(responses: DataFrame) -> DataFrame:
    """Each reply's place, time and whether it failed."""
    failed = response_outcome(responses).isin(*FAILURES)
    return responses.select("endpoint", "run_at", "ingest_seq", "received_at", failed.alias("failed"), date_key(utc_date(F.col("run_at"))).alias("run_day"))


def outage_episodes(outcomes: DataFrame) -> DataFrame:
    """One row per longest stretch of failed replies of an endpoint within a run.

    Failures form one stretch if as many answers came before them. Answers are
    counted within spans of arrival, to which the answers of the spans before
    are added, so no run has to be sorted in one task.
    """
    run = ["endpoint", "run_at", "run_day"]
    spans = outcomes.withColumn("span", F.floor(F.col("ingest_seq") / SPAN))
    answers = spans.groupBy(*run, "span").agg(F.count_if(~F.col("failed")).alias("answers"))
    whole = Window.partitionBy(*run)
    earlier = F.coalesce(F.sum("answers").over(whole.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = answers.select(*run, "span", earlier.alias("earlier"), F.sum("answers").over(whole).alias("in_run"))
    within = F.count_if(~F.col("failed")).over(Window.partitionBy(*run, "span").orderBy("ingest_seq"))
    placed = spans.withColumn("within", within).where("failed").join(offsets, [*run, "span"]).withColumn("before", F.col("earlier") + F.col("within"))
    return placed.groupBy(*run, "before").agg(
        F.min("ingest_seq").alias("first_seq"), F.min_by("received_at", "ingest_seq").alias("started_at"), F.max_by("received_at", "ingest_seq").alias("ended_at"),
        F.count(F.lit(1)).alias("failures"), (F.first("in_run") > F.col("before")).alias("recovered"),
    ).drop("before")


def stream_outage_episodes(
    spark: SparkSession, responses_path: str, outcomes_path: str, episodes_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Fold newly landed replies into the outcomes and outages by day of their run.

    Days without outages hold none; repeated replies count once.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = reply_outcomes(batch).persist()
        try:
            if not rows.isEmpty():
                episodes = outage_episodes(merge_into_partitions(spark, rows, outcomes_path, ["ingest_seq"], "run_day"))
                replace_periods(episodes, episodes_path, "run_day")
        finally:
            rows.unpersist()

    run_available(file_stream(spark, responses_path, max_files_per_trigger), merge, checkpoint)
