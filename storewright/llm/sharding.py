"""Shards by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one ring cell are numbered together; the ring has this many cells.
CELL_BITS = 16


def ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """The virtual nodes as ``(cell, shard)`` in clockwise order.

    A node's place depends on its shard and number alone, so another shard only
    adds nodes. Places come from a multiplicative hash with a final mix.
    """
    nodes = []
    for shard in range(shards):
        for number in range(virtual_nodes):
            x = ((shard + 1) * 0x9E3779B97F4A7C15 ^ (number + 1) * 0xC2B2AE3D27D4EB4F) % 2**64
            x = (x ^ x >> 31) * 0xBF58476D1CE4E5B9 % 2**64
            nodes.append(((x ^ x >> 29) >> 64 - CELL_BITS, shard))
    return sorted(nodes)


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """How many rows each shard may hold: the mean times ``1 + slack``, at slack 0 exactly all rows."""
    even = [rows // shards + (shard < rows % shards) for shard in range(shards)]
    return [int(-(-rows * (1 + slack) // shards)) for _ in even] if slack else even


def settle(loads: list[int], owners: list[int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Place the rows of each ring segment, full shards passing them on clockwise.

    ``loads`` and ``owners`` hold the rows and the shard of each virtual node.
    In each step, every node that still has rows offers them to the next node
    clockwise. Returns ``(segment, first, last, shard, slot)``: the segment's
    rows numbered first to last go to that shard, from that slot on.
    """
    room, filled, placed, out = list(room), [0] * len(room), [0] * len(loads), []
    for step in range(len(owners)):
        for segment, rows in enumerate(loads):
            shard = owners[(segment + step) % len(owners)]
            taken = min(rows - placed[segment], room[shard])
            if taken:
                out.append((segment, placed[segment], placed[segment] + taken - 1, shard, filled[shard]))
                placed[segment] += taken
                filled[shard] += taken
                room[shard] -= taken
    return out


def assign_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", virtual_nodes: int = 64, slack: float = 0.0
) -> DataFrame:
    """Put every row into one of ``shards`` shards.

    A row's place on the ring is the hash of its id. It goes to the next virtual
    node clockwise, or on past full shards. With slack 0 the row counts of
    shards differ by one at most; a larger slack moves fewer rows when a shard
    is added.

    Returns ``(doc_id, size, text_crc32, shard, slot)``: UTF-8 bytes plus 1, the
    unsigned CRC-32 of the text, and a gapless number from 0 within the shard. A
    null text counts as empty. Rows with a null id take their place by text.
    Repeated rows are placed one by one. An empty table gives an empty result.

    Only row counts per virtual node reach the Spark driver. Rows are numbered
    within 65,536 ring cells, without their texts.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    place = F.when(F.col(id_col).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(id_col))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        place.alias("place"),
        F.shiftrightunsigned(place, 64 - CELL_BITS).cast("int").alias("cell"),
    )
    nodes = ring(shards, virtual_nodes)
    before = F.size(F.filter(F.lit([cell for cell, _ in nodes]), lambda node: node < F.col("cell")))
    counts = rows.groupBy("cell").agg(F.count("*").alias("n")).select(
        "cell", "n", (before % len(nodes)).alias("segment")
    )
    earlier = Window.partitionBy("segment").orderBy("cell")
    cells = counts.select("cell", "segment", (F.sum("n").over(earlier) - F.col("n")).alias("base"))

    loads = [0] * len(nodes)
    for row in counts.groupBy("segment").agg(F.sum("n").alias("n")).collect():
        loads[row["segment"]] = row["n"]
    spans = settle(loads, [shard for _, shard in nodes], capacities(sum(loads), shards, slack))
    kind = "array<struct<segment:int,first:bigint,last:bigint,shard:int,slot:bigint>>"
    names = ("segment", "first", "last", "shard", "slot")
    spans = json.dumps([dict(zip(names, span)) for span in spans])
    plan = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(spans), kind)))

    within = Window.partitionBy("cell").orderBy("place", "doc_id", "text_crc32", "size")
    numbered = rows.withColumn("n", F.row_number().over(within) - 1).join(cells, "cell")
    numbered = numbered.withColumn("n", F.col("n") + F.col("base")).drop("cell", "base", "place")
    # At most one span per virtual node and shard, whatever the number of rows.
    found = numbered.join(F.broadcast(plan), "segment").where("n BETWEEN first AND last")
    return found.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("n") - F.col("first")).alias("slot"))
