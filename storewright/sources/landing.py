"""The landing tables: one Parquet table per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storewright.operators.rows import conform_columns
from storewright.schemas import LANDING
from storewright.sources.files import scan_parquet


def landing_path(root: str, name: str) -> str:
    """Where a landing table lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landing table and conform it to its declared column types."""
    df = scan_parquet(spark, landing_path(root, name))
    return conform_columns(df, LANDING[name])
