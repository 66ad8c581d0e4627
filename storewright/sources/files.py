"""Scans and sinks over Parquet, JSON and CSV folders.

A missing path, or a folder without data files, raises ``MissingSource``
instead of reading as zero rows, so a job can skip the table and keep its old
output rather than overwrite it with nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewright.session import fresh_work_dir
from storewright.sources.versions import child_names, file_system, read_current


class MissingSource(Exception):
    """A source path that does not exist or holds no data files."""


def _checked(df: DataFrame, path: str) -> DataFrame:
    if not has_data_files(df.sparkSession, path):
        raise MissingSource(path)
    return df


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is or holds a data file; the listing stops at the first one."""
    fs, hadoop_path = file_system(spark, path)
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        if files.next().getPath().getName()[0] not in "._":
            return True
    return False


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hadoop_path = file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def newest_by_name(spark: SparkSession, path: str) -> str:
    """The file or folder under ``path`` whose name sorts last, as dated snapshots are named."""
    fs, hadoop_path = file_system(spark, path)
    found = [entry.getPath() for entry in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []
    names = {entry.getName(): entry.toString() for entry in found if entry.getName()[0] not in "._"}
    if not names:
        raise MissingSource(path)
    return names[max(names)]


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored Parquet table, nested columns included: the current version, or a plain folder or file."""
    if (current := read_current(spark, path, schema)) is not None:
        return current
    if not path_exists(spark, path) or any(name.startswith("version=") for name in child_names(spark, path)):
        raise MissingSource(path)  # nothing was written, or nothing became current
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
    except AnalysisException as error:
        raise MissingSource(path) from error
    return _checked(df, path)


def scan_json_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files that each hold one JSON array; one row per element."""
    if not path_exists(spark, path):
        raise MissingSource(path)
    df = spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE").json(path)
    return _checked(df, path)


def scan_csv_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV log whose fields may hold commas, doubled quotes and newlines.

    Every field is read as text; only an empty field is missing, so names such
    as 'NA' or 'null' survive.
    """
    if not path_exists(spark, path):
        raise MissingSource(path)
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "")
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return _checked(df, path)


def stored_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A written table with its columns in order; one without any row yet is empty."""
    try:
        return scan_parquet(spark, path, schema).select(schema.fieldNames())
    except MissingSource:
        return spark.createDataFrame([], schema)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    This cuts the plan, keeps rows that must not be computed twice and survives
    the loss of executors. The table stays for as long as the caller's result
    may be read; its folder lies under ``spark.checkpoint.dir``.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_snapshot(df: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """Only the rows of the greatest snapshot value.

    The maximum is a scalar subquery; over a table partitioned by the column
    it becomes a partition filter, so older snapshots are never read.
    """
    newest = df.select(F.max(column)).scalar()
    return df.filter(F.col(column) == newest)


def touched_periods(df: DataFrame, partition: str) -> list:
    """The distinct period values of incoming rows: one per day or minute of a run, a short list."""
    return [row[0] for row in df.select(partition).distinct().collect()]


def stored_periods(
    spark: SparkSession, path: str, schema: T.StructType, rows: DataFrame, partition: str, periods: list | None = None
) -> DataFrame | None:
    """The stored rows of the periods that occur in ``rows``; None while nothing is stored.

    A literal partition filter prunes every other period. ``periods`` may name a
    superset of them that is cheaper to know.
    """
    try:
        stored = scan_parquet(spark, path, schema)
    except MissingSource:
        return None
    return stored.filter(F.col(partition).isin(*(touched_periods(rows, partition) if periods is None else periods)))


def sink_json_snapshots(df: DataFrame, path: str, partition: str = "snapshot_date", arrival: str = "ingest_seq", records: int = 16_384) -> None:
    """Write dated snapshots as JSON files that each hold one array of records.

    A snapshot is a folder named by its day (yyyymmdd). A reader has to take in
    an array whole, so a file holds at most ``records`` consecutive arrivals;
    ``arrival`` must be unique. Snapshots of days not in ``df`` stay.
    """
    rows = df.select(
        F.date_format(partition, "yyyyMMdd").alias("day"),
        F.floor(F.col(arrival) / records).alias("part"),
        F.to_json(F.struct(*df.columns)).alias("record"),
    )
    arrays = rows.groupBy("day", "part").agg(F.concat(F.lit("["), F.array_join(F.collect_list("record"), ","), F.lit("]")).alias("value"))
    (
        arrays.drop("part")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", 1)
        .partitionBy("day")
        .text(path)
    )


def sink_csv_append(df: DataFrame, path: str, records: int = 250_000) -> None:
    """Append a run to a headed CSV log, quoting so names keep commas and newlines.

    As fields may hold newlines, one task has to read a file from start to end,
    so a file holds at most ``records`` rows; a larger run takes more files.
    """
    (
        df.write.mode("append")
        .option("maxRecordsPerFile", records)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def sink_log_append(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    keys: Sequence[str] = ("ingest_seq",),
    partition: str = "run_date",
    periods: list | None = None,
) -> int:
    """Append rows not yet in the log, so a replayed run adds nothing; returns the rows appended.

    The log is partitioned by ``partition`` (the run's UTC date), so checking
    for already stored replies reads only the days of the incoming runs, not
    the whole history. New rows are written once, straight into the log.
    ``periods`` may name a cheap superset of the incoming run dates.
    """
    stored = stored_periods(spark, path, df.schema, df, partition, periods)
    incoming = df if stored is None else df.join(stored.select(*keys, partition), [*keys, partition], "left_anti")
    observation = Observation()
    observed = incoming.hint("rebalance", partition).observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("append").partitionBy(partition).parquet(path)
    return int(observation.get["rows"])
