"""Reading the tables of a corpus folder, and batching for Arrow functions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut record batches into short ones, so that Python objects exist for few rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def arrow_type(df: DataFrame, column: str) -> pa.DataType:
    """A column's Arrow type, to build batches whose values may all be null."""
    return to_arrow_type(df.schema[column].dataType)


def text_rows(docs: DataFrame, id_col: str, text_col: str, carry: bool) -> tuple[DataFrame, str]:
    """``(doc_id, text)`` of every row; with ``carry`` also a struct ``rest`` of all columns but the text.

    The second value is the schema of what is carried, to be added to that of a
    function that returns text and rest unchanged.
    """
    rest = [F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("rest")] if carry else []
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), *rest)
    return rows, f", text string, rest {rows.schema['rest'].dataType.simpleString()}" if carry else ""


def input_rows(result: DataFrame, columns: list[str], text_col: str = "text") -> DataFrame:
    """The carried rows of a result, with their own columns."""
    return result.select(*(F.col("text").alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in columns))
