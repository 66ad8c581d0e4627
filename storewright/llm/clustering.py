"""K-means over integer vectors, with most centroids ruled out by their rotated coordinates."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.llm.storage import arrow_type
from storewright.sources.files import stored

#: Components up to this size keep every squared distance within a long.
LARGEST = 1 << 27


class Rotation(NamedTuple):
    """The directions in which vectors vary most, around their mean."""

    mean: np.ndarray
    axes: np.ndarray

    def turned(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leading coordinates of each vector, and the length of what they leave out."""
        centred = vectors - self.mean
        leading = centred @ self.axes
        return leading, np.sqrt(np.maximum(0.0, (centred * centred).sum(1) - (leading * leading).sum(1)))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A list column whose rows all have ``dims`` entries, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def nearest(vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray, centres: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each integer vector (ties: the smaller number) and its squared distance.

    The distance between leading coordinates plus the squared difference of the
    remaining lengths is never above the whole distance. Centroids for which it
    exceeds the distance to the most promising one are out; the others are
    compared in integers.
    """
    centre_leading, centre_rest = rotation.turned(centres)
    sizes, centre_sizes = (leading**2).sum(1) + rest**2, (centre_leading**2).sum(1) + centre_rest**2
    bounds = ((leading[:, None] - centre_leading) ** 2).sum(2) + (rest[:, None] - centre_rest) ** 2
    bounds -= 1 + 1e-9 * (sizes[:, None] + centre_sizes)  # more than rounding can add
    best = ((vectors - centres[bounds.argmin(1)]) ** 2).sum(1)
    rows, numbers = np.nonzero(bounds <= best[:, None])
    distances = np.full(bounds.shape, np.iinfo(np.int64).max)
    distances[rows, numbers] = ((vectors[rows] - centres[numbers]) ** 2).sum(1)
    return distances.argmin(1), distances.min(1)


def total(parts: DataFrame, kind: str) -> dict[int, list]:
    """The sum of the ``sums`` lists of each ``cluster``, position by position; as many rows reach the caller as there are positions."""
    each = parts.select("cluster", F.posexplode("sums").alias("d", "x"))
    whole, found = each.groupBy("cluster", "d").agg(F.sum(F.col("x").cast(kind)).alias("x")).collect(), {}
    for row in sorted(whole, key=lambda row: (row["cluster"], row["d"])):
        found.setdefault(row["cluster"], []).append(row["x"])
    return found


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: str = "1", leading: int = 12,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """K-means in whole numbers: ``(vec_id, cluster, distance)`` of every vector, and the final centroids.

    A vector takes part if it has ``dims`` components, none of them null, not
    finite or, once multiplied by ``scale``, over 2**27 in size; it becomes the
    floors of those products. The first centroids are the vectors with the
    smallest SHA-256 of ``seed:id``; null ids come last there, repeated ids are
    ordered by their vectors. Each round assigns all vectors to the nearest
    centroid, ties to the smaller number, and moves centroids to the floored mean
    of their vectors; one without vectors stays. With fewer vectors than
    ``clusters`` there are as many centroids as vectors, and none for an empty table.

    Vectors are stored once, with their ``leading`` coordinates along the directions
    of largest variance. Each round reads them where they lie and sends one sum
    per partition and cluster, so equal vectors and large clusters cost nothing extra.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    kind, id_type = rows.schema["vec_id"].dataType.simpleString(), arrow_type(rows, "vec_id")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), dims), False))
            products = matrix(batch.column(1), dims) * scale  # null components are read as NaN
            fits = (np.abs(products) <= LARGEST).all(1)
            numbers = np.floor(products[fits]).astype(np.int32)
            lists = pa.FixedSizeListArray.from_arrays(numbers.ravel(), dims).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(fits)).cast(id_type), lists], ["vec_id", "v"])

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of the vectors, each with a 1 at its end, times themselves."""
        products = np.zeros((dims + 1, dims + 1))
        for batch in batches:
            numbers = matrix(batch.column(0), dims).astype(np.float64)
            numbers = np.c_[numbers, np.ones(len(numbers))]
            products += numbers.T @ numbers
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([products.ravel()])], ["cluster", "sums"])

    numbers = rows.mapInArrow(whole, f"vec_id {kind}, v array<int>")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centres = np.array([row["v"] for row in numbers.orderBy(digest.asc_nulls_last(), "v").limit(clusters).collect()], np.int64).reshape(-1, dims)
    if not len(centres):
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long"), centres
    products = np.array(total(numbers.select("v").mapInArrow(moments, "cluster long, sums array<double>"), "double")[0]).reshape(dims + 1, dims + 1)
    mean = products[-1, :-1] / products[-1, -1]
    axes = np.linalg.eigh(products[:-1, :-1] / products[-1, -1] - np.outer(mean, mean))[1][:, ::-1][:, :leading]
    rotation = Rotation(mean, axes)

    def rotated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned, rest = rotation.turned(matrix(batch.column(1), dims))
            lists = pa.FixedSizeListArray.from_arrays(turned.ravel(), turned.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(rest)], ["vec_id", "v", "leading", "rest"])

    ready = stored(numbers.mapInArrow(rotated, f"vec_id {kind}, v array<int>, leading array<double>, rest double"), "vectors")

    def placed(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = matrix(batch["v"], dims).astype(np.int64)
        return own, *nearest(own, matrix(batch["leading"], rotation.axes.shape[1]), batch["rest"].to_numpy(), centres, rotation)

    for _ in range(rounds):
        def summed(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            """Per cluster the sum of its vectors, and at the end their number."""
            sums = np.zeros((len(centres), dims + 1), np.int64)
            for batch in batches:
                own, cluster, _ = placed(batch, centres)
                np.add.at(sums, cluster, np.c_[own, np.ones(len(own), np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(range(len(centres))), pa.array(list(sums))], ["cluster", "sums"])

        centres = centres.copy()
        for cluster, (*sums, count) in total(ready.select("v", "leading", "rest").mapInArrow(summed, "cluster long, sums array<long>"), "decimal(20,0)").items():
            if count:
                centres[cluster] = [int(x) // int(count) for x in sums]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = placed(batch, centres)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return ready.mapInArrow(assigned, f"vec_id {kind}, cluster int, distance long"), centres
