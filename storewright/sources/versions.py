"""Tables that change in one step: new rows are written aside, then one small file makes them current.

Each write fills a ``version=...`` folder of its own. A numbered file under
``_current`` lists the version folders that make up the table and, for a table
with periods (one partition folder per day or minute), which periods of each are
still current. Readers follow the file with the greatest number. A write that
fails or is killed before that file exists leaves the table as it was, and a
repeated write only adds another version. Nothing stored is changed or deleted:
folders that no recent file lists can be removed by whatever keeps the storage tidy.

One writer at a time may change a table; a second one fails instead of hiding the first.
"""

from __future__ import annotations

import json
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CURRENT = "_current"
#: Version folder → (periods written into it, those of them that are current); a table without periods has the one period "".
Folders = dict[str, tuple[int, list[str]]]


def file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system of a path, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def child_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, none if it doesn't exist."""
    fs, folder = file_system(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(folder)] if fs.exists(folder) else []


def current_folders(spark: SparkSession, path: str) -> tuple[int, Folders] | None:
    """The number and content of a table's newest list; None if the path holds no such table."""
    numbers = [int(name[1:]) for name in child_names(spark, f"{path}/{CURRENT}") if name[0] == "_"]
    if not numbers:
        return None
    fs, listed = file_system(spark, f"{path}/{CURRENT}/_{max(numbers):09d}")
    stream = fs.open(listed)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return max(numbers), {version: (written, periods) for version, (written, periods) in json.loads(text).items()}


def make_current(spark: SparkSession, path: str, number: int, folders: Folders) -> None:
    """Publish a list of folders under its number, by renaming a finished file."""
    fs, listed = file_system(spark, f"{path}/{CURRENT}/_{number:09d}")
    _, draft = file_system(spark, f"{path}/{CURRENT}/.{uuid4().hex}")
    stream = fs.create(draft)
    stream.write(json.dumps(folders).encode())
    stream.close()
    if fs.exists(listed) or not fs.rename(draft, listed):
        raise RuntimeError(f"another writer changed {path}")


def read_current(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The current rows of a table; None if the path holds no such table."""
    found = current_folders(spark, path)
    if found is None:
        return None
    paths = []
    for version, (written, periods) in found[1].items():
        paths += [f"{path}/{version}"] if len(periods) == written else [f"{path}/{version}/{period}" for period in periods]
    reader = spark.read.option("basePath", path)
    return (reader if schema is None else reader.schema(schema)).parquet(*paths).drop("version")


def replace_table(df: DataFrame, path: str) -> int:
    """Replace a whole table, so reruns are idempotent; returns the rows written.

    The count is observed while the table is written, so no second job reads
    it back. Observed metrics come from the final stage of the write, where
    each task's update counts once.
    """
    spark, version, observation = df.sparkSession, f"version=v{uuid4().hex}", Observation()
    before = current_folders(spark, path)
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(f"{path}/{version}")
    make_current(spark, path, before[0] + 1 if before else 1, {version: (1, [""])})
    return int(observation.get["rows"])


def replace_periods(df: DataFrame, path: str, partition: str) -> DataFrame:
    """Replace the periods that occur in ``df`` and keep all others; returns the rows as written.

    ``df`` may read the table. The rebalance hint lets adaptive execution size
    the output: small periods take one file each instead of one per task, and a
    hot period is split into several files rather than written by one task.
    """
    spark, version = df.sparkSession, f"version=v{uuid4().hex}"
    before, folders = current_folders(spark, path) or (0, {})
    df.hint("rebalance", partition).write.partitionBy(partition).parquet(f"{path}/{version}")
    periods = sorted(name for name in child_names(spark, f"{path}/{version}") if name.startswith(f"{partition}="))
    if not periods:
        return spark.createDataFrame([], df.schema)
    replaced = set(periods)
    kept = {old: (written, [period for period in current if period not in replaced]) for old, (written, current) in folders.items()}
    make_current(spark, path, before + 1, {old: entry for old, entry in kept.items() if entry[1]} | {version: (len(periods), periods)})
    return spark.read.schema(df.schema).parquet(f"{path}/{version}").select(df.columns)
