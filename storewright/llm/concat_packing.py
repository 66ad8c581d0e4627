"""Packing by concatenating all documents and cutting the stream into fixed windows."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewright.llm.storage import arrow_type, slices
from storewright.sources.files import stored
from storewright.llm.tokens import rank_file, tokenized


def token_stream(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", end: int = 0, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as one stream of tokens: ``(doc_id, at, tokens, ids)``.

    First pass: each partition tokenizes its texts and numbers its tokens from 0.
    Second pass: prefix sums over the partitions' totals, one row each, turn
    these into places in the whole stream. ``ids`` are little-endian unsigned
    32-bit ids, the end id last. The tokens are kept in the shared folder, so the
    two passes see the same rows even if executors are lost in between.
    """
    ranks = rank_file(tokenizer_dir)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, rows, held = TaskContext.get().partitionId(), 0, [], 0
        names = ["doc_id", "part", "at", "tokens", "ids"]
        for key, ids in tokenized(batches, ranks, end):
            rows.append((key, part, at, len(ids), ids.tobytes()))
            at, held = at + len(ids), held + len(ids)
            if held > 500_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    types = [arrow_type(texts, "doc_id"), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    made = stored(texts.mapInArrow(numbered, f"doc_id {kind}, part int, at long, tokens long, ids binary"), "tokens")
    totals = made.groupBy("part").agg(F.sum("tokens").alias("n"))
    bases = totals.select(F.col("part").alias("p"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    # One row per partition of the input scan.
    return made.join(F.broadcast(bases), F.col("part") == F.col("p")).select(
        "doc_id", (F.col("at") + F.col("base")).alias("at"), "tokens", "ids"
    )


def cut_stream(stream: DataFrame, length: int = 1024) -> DataFrame:
    """Cut the stream every ``length`` tokens: one row per piece of a document in a window.

    Returns ``(doc_id, start, length, ids, ids_crc32, doc_tokens, sequence_id,
    offset)``. A document that crosses a window's end gives a piece on both
    sides. Only the last window can be short.
    """
    names = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for key, at, tokens, ids in zip(*(c.to_pylist() for c in part.columns)):
                start = 0
                while start < tokens:
                    window, offset = divmod(at + start, length)
                    size = min(length - offset, tokens - start)
                    piece = ids[4 * start : 4 * (start + size)]
                    rows.append((key, start, size, piece, zlib.crc32(piece), tokens, window, offset))
                    start += size
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    long = pa.int64()
    types = [arrow_type(stream, "doc_id"), long, long, pa.binary(), long, long, long, long]
    kind = stream.schema["doc_id"].dataType.simpleString()
    return stream.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The windows themselves: ``(sequence_id, tokens, ids, doc_ids, offsets, starts)``.

    ``ids`` are the window's little-endian unsigned 32-bit ids. The three lists
    hold, for each piece in order, its document, its place in the window and the
    document's ids before it. A window has at most its length in pieces, so no
    group can grow.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids")))
    windows = pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), parts.alias("parts"))
    joined = F.array_join(F.transform("parts", lambda part: part["ids"].cast("string")), "").cast("binary")
    return windows.select(
        "sequence_id", "tokens", joined.alias("ids"), F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"), F.col("parts.start").alias("starts"),
    )


def concatenate_and_cut(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 1024, end: int = 0, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents in windows of ``length`` tokens; see ``cut_stream``.

    Each id of each document lies in exactly one piece. Null and empty texts
    have the end id alone. Null, repeated and any other ids are only carried
    along. An empty table gives an empty result.
    """
    return cut_stream(token_stream(docs, id_col, text_col, end, tokenizer_dir), length)
