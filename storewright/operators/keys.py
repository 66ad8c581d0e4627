"""Dense surrogate keys and key lookups.

Numbering N distinct names 1..N in code-point order needs a global order, but
a window without a partition would pull every name into one task. Instead the
names are range-partitioned and sorted inside each range; each range's size
gives its offset, and an id is offset + position within the range. The range
boundaries come from sampling, which differs between evaluations, so the
numbered ranges are checkpointed once before sizes and ids are derived from
the same materialised copy. The id of a name depends only on the name set,
never on the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewright.session import ensure_checkpoint_dir


def assign_surrogate_keys(
    names: DataFrame, name: str, id_column: str, ranges: int | None = None
) -> DataFrame:
    """Number the distinct non-NULL values of ``name`` 1..N in ascending binary order.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    ``ranges`` bounds the number of range partitions, and so the size of the
    broadcast offset table.
    """
    spark = names.sparkSession
    ensure_checkpoint_dir(spark)
    if ranges is None:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    distinct = names.select(name).filter(F.col(name).isNotNull()).distinct()
    numbered = (
        distinct.repartitionByRange(max(1, ranges), F.col(name))
        .sortWithinPartitions(name)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_seq").alias("_first")
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    return numbered.join(F.broadcast(offsets), "_range").select(
        (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).alias(id_column),
        F.col(name),
    )


def lookup_surrogate_key(
    df: DataFrame, dim: DataFrame, name: str, dim_name: str, id_column: str
) -> DataFrame:
    """Replace ``name`` by the dimension id of that name (inner equi-join)."""
    ids = dim.select(F.col(dim_name).alias(name), F.col(id_column))
    return df.join(ids, name, "inner").drop(name)
