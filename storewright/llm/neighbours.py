"""Nearest vectors by collision counting over single projections."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewright.llm.storage import arrow_type

PROJECTIONS = 48
#: A vector is verified once it lies in the query's window on this share of the projections.
THRESHOLD = 0.7
#: Windows start with this half width and widen by this factor.
FIRST_WIDTH, GROWTH = 0.25, 1.5
#: A search ends when windows reach this many times the distance of the k-th nearest vector found.
#: A vector as near then lies in a window with probability 0.87, so it misses the threshold once in hundreds.
REACH = 1.5
#: Vectors that are worth a task of their own.
LEAST_ROWS = 2_048


def matrix_of(column: pa.ChunkedArray) -> np.ndarray:
    """A list column as a double matrix."""
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def nearest_in_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """``(query row, vector row, cosine)`` of the ``k`` nearest vectors found for each query.

    Each projection is one sorted array. A query's windows widen around its own
    projections and count, per vector, in how many of them it lies; vectors over
    the threshold are compared in full. ``own`` is the id a query may not find.
    """
    query_norms, norms = (np.sqrt((m * m).sum(1)) for m in (queries, vectors))
    axes = np.random.default_rng(11).standard_normal((vectors.shape[1], PROJECTIONS))
    placed = (vectors / norms[:, None]) @ axes
    order = np.argsort(placed, axis=0, kind="stable").astype(np.int32)
    lines = np.take_along_axis(placed, order, 0).T.copy()
    order = order.T.copy()
    centres = (queries / query_norms[:, None]) @ axes
    least, found = ceil(THRESHOLD * PROJECTIONS), []
    for q, centre in enumerate(centres):
        counts, open_ = np.zeros(len(ids), np.int64), ids != own[q]
        rows, scores = np.empty(0, np.int64), np.empty(0)
        low = high = np.array([np.searchsorted(line, x) for line, x in zip(lines, centre)])
        width = FIRST_WIDTH
        while True:
            wider = np.array([np.searchsorted(line, (x - width, x + width)) for line, x in zip(lines, centre)])
            new = [part for i, line in enumerate(order) for part in (line[wider[i, 0] : low[i]], line[high[i] : wider[i, 1]])]
            counts += np.bincount(np.concatenate(new), minlength=len(ids))
            low, high = wider.T
            fresh = np.flatnonzero((counts >= least) & open_)
            open_[fresh] = False
            # Summed row by row, so that equal vectors get exactly equal scores.
            cosine = (vectors[fresh] * queries[q]).sum(1) / (norms[fresh] * query_norms[q])
            rows, scores = np.r_[rows, fresh], np.r_[scores, cosine]
            best = np.lexsort((ids[rows], -scores))[:k]
            rows, scores = rows[best], scores[best]
            far = np.sqrt(max(0.0, 2 - 2 * scores[-1])) if len(scores) == k else np.inf
            if width >= REACH * far or not open_.any():
                break
            width *= GROWTH
        found += [(q, int(row), float(score)) for row, score in zip(rows, scores)]
    return found


def nearest_vectors(
    vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    block_rows: int = 131_072, query_rows: int = 131_072,
) -> DataFrame:
    """The ``k`` nearest other vectors by cosine of every row for which ``queries`` holds.

    Returns ``(query_id, rank, vec_id, score)``, nearest first and ties to the
    smaller id. Vectors that are null, zero or hold a null or non-finite
    component take no part, nor does a null id; vectors only meet others of
    their length. Fewer than ``k`` candidates are all returned. An empty table
    gives an empty result.

    All vectors are indexed, in blocks of at most about ``block_rows``; each block
    meets the queries in blocks of about ``query_rows`` and keeps ``k`` rows per
    query, so memory is bounded and groups of equal vectors cost nothing extra.
    Either side is sent once for each block of the other, so both blocks are as
    large as a task can hold; small tables are cut finer, to use all cores.
    """
    usable = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("v"), queries.alias("asks")).where(
        F.col("vec_id").isNotNull()
        & F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.exists("v", lambda x: x != 0)
    )
    usable = usable.withColumn("dims", F.size("v"))
    total, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks, query_blocks = max(1, ceil(total / block_rows), min(cores, total // LEAST_ROWS)), max(1, ceil(asking / query_rows))
    block = lambda count, salt: F.pmod(F.xxhash64("vec_id", "v", F.lit(salt)), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    index = usable.select("vec_id", "v", "dims", block(blocks, 1).alias("block")).select("*", every(query_blocks).alias("asked"))
    asked = usable.where("asks").select("vec_id", "v", "dims", block(query_blocks, 2).alias("asked")).select("*", every(blocks).alias("block"))
    kind, id_type = usable.schema["vec_id"].dataType.simpleString(), arrow_type(usable, "vec_id")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            questions, members = matrix_of(left["v"]), matrix_of(right["v"])
            own, ids = (t["vec_id"].to_numpy() for t in (left, right))
            rows = [(own[q], ids[row], score) for q, row, score in nearest_in_block(questions, own, members, ids, k)]
        columns = zip(*rows) if rows else ((), (), ())
        types = (id_type, id_type, pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["query_id", "vec_id", "score"])

    keys = ("dims", "block", "asked")
    near = asked.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(search, f"query_id {kind}, vec_id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
