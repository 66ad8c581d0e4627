"""Packed id matrices: whole documents placed best-fit-decreasing into rows of fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.llm.storage import arrow_type
from storewright.llm.tokens import rank_file, tokenized

#: Tokens that are sorted and placed together.
BLOCK_TOKENS = 2_000_000


class CapacityTree:
    """Rows by free room, with a segment tree to find the least room that suffices."""

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.used = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, room: int, row: int) -> None:
        """A row now has that much room."""
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Take out the row with the least room of at least ``size``, as (room, row)."""
        node = size + self.leaves
        if not self.used[node]:  # climb to where the next subtree on the right holds a row
            while node > 1 and (node & 1 or not self.used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.rows[room].pop()

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.used[node] += change
            node >>= 1


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Rows of indexes into ``sizes``: largest first, each into the fullest row that takes it."""
    tree, rows = CapacityTree(length), []
    for index in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = tree.take(sizes[index])
        room, row = found or (length, len(rows))
        if not found:
            rows.append([])
        rows[row].append(index)
        if room > sizes[index]:
            tree.put(room - sizes[index], row)
    return rows


def packed_matrix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 1024, end: int = 0, pad: int = 0, tokenizer_dir: str | None = None
) -> DataFrame:
    """Token-id rows of fixed length, ready for training with block-wise attention.

    A document's ids end with the end id. One longer than a row is split into
    full rows and a rest, so no id is lost. Rests and short documents are placed
    best-fit-decreasing within blocks of at most 2 million tokens (and the
    document that exceeds them) of a partition: no shuffle, and bounded memory.

    Returns one row per matrix row: ``row_id``; ``input_ids`` and
    ``position_ids`` (little-endian 32-bit, padded to ``length``; positions start
    again at 0 for each piece); ``cumulative_lengths`` (0, then the end of each
    piece; what follows is padding); ``doc_ids`` and ``doc_starts`` (the document
    of each piece and its ids before it). Null and empty texts have the end id
    alone; null and repeated ids are carried along. An empty table gives an empty
    result.
    """
    ranks = rank_file(tokenizer_dir)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind, id_type = texts.schema["doc_id"].dataType.simpleString(), arrow_type(texts, "doc_id")
    names = ["row_id", "input_ids", "position_ids", "cumulative_lengths", "doc_ids", "doc_starts"]

    def matrix(pieces: list[tuple[object, int, np.ndarray]], first: int) -> Iterator[pa.RecordBatch]:
        rows = best_fit([len(ids) for _, _, ids in pieces], length)
        for low in range(0, len(rows), 512):
            block = rows[low : low + 512]
            ids, positions = np.full((len(block), length), pad, "<u4"), np.zeros((len(block), length), "<u4")
            ends = []
            for i, row in enumerate(block):
                ends.append([0])
                for index in row:
                    part, at = pieces[index][2], ends[-1][-1]
                    ids[i, at : at + len(part)] = part
                    positions[i, at : at + len(part)] = np.arange(len(part))
                    ends[-1].append(at + len(part))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range(first + low, first + low + len(block)), pa.int64()),
                    pa.array([x.tobytes() for x in ids], pa.binary()),
                    pa.array([x.tobytes() for x in positions], pa.binary()),
                    pa.array(ends, pa.list_(pa.int32())),
                    pa.array([[pieces[index][0] for index in row] for row in block], pa.list_(id_type)),
                    pa.array([[pieces[index][1] for index in row] for row in block], pa.list_(pa.int64())),
                ],
                names,
            )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_id, pieces, held = TaskContext.get().partitionId() << 33, [], 0
        for key, ids in tokenized(batches, ranks, end):
            pieces += [(key, start, ids[start : start + length]) for start in range(0, len(ids), length)]
            held += len(ids)
            if held >= BLOCK_TOKENS:
                for made in matrix(pieces, row_id):
                    row_id += made.num_rows
                    yield made
                pieces, held = [], 0
        if pieces:
            yield from matrix(pieces, row_id)

    return texts.mapInArrow(
        packed,
        f"row_id long, input_ids binary, position_ids binary, cumulative_lengths array<int>, doc_ids array<{kind}>, doc_starts array<long>",
    )
