"""Stored tables change in one step, and only where they are told to."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storewright.sources import versions
from storewright.sources.files import MissingSource, scan_parquet


def pairs(spark, path):
    return sorted((row.day, row.x) for row in scan_parquet(spark, path).collect())


def test_a_failed_write_keeps_the_old_table(spark, scratch, monkeypatch):
    path, days = f"{scratch}/table", "day int, x int"
    assert versions.replace_table(spark.createDataFrame([(1, 1), (2, 2)], days), path) == 2
    broken = spark.createDataFrame([(3, 3)], days).withColumn("x", F.raise_error(F.lit("broken")).cast("int"))
    with pytest.raises(Exception, match="broken"):
        versions.replace_table(broken, path)
    assert pairs(spark, path) == [(1, 1), (2, 2)]
    # A table may be replaced by rows that are read from it.
    versions.replace_table(scan_parquet(spark, path).withColumn("x", F.col("x") + 1), path)
    assert pairs(spark, path) == [(1, 2), (2, 3)]


def test_periods_are_replaced_alone(spark, scratch):
    path, days = f"{scratch}/table", "day int, x int"
    versions.replace_periods(spark.createDataFrame([(1, 1), (2, 2), (2, 3), (3, 4)], days), path, "day")
    written = versions.replace_periods(spark.createDataFrame([(2, 9), (4, 8)], days), path, "day")
    assert sorted(tuple(row) for row in written.collect()) == [(2, 9), (4, 8)]
    assert pairs(spark, path) == [(1, 1), (2, 9), (3, 4), (4, 8)]
    versions.replace_periods(spark.createDataFrame([], days), path, "day")
    assert pairs(spark, path) == [(1, 1), (2, 9), (3, 4), (4, 8)]


def test_a_second_writer_fails_and_missing_tables_are_reported(spark, scratch):
    with pytest.raises(MissingSource):
        scan_parquet(spark, f"{scratch}/none")
    versions.make_current(spark, f"{scratch}/table", 1, {})
    with pytest.raises(RuntimeError, match="another writer"):
        versions.make_current(spark, f"{scratch}/table", 1, {})
