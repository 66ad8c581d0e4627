"""Benchmark passages in documents, found by greedy string tiling."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.llm.storage import arrow_type, slices

WORD = re.compile(r"\w+")
#: Base of the running Karp-Rabin hash, taken modulo 2^64.
BASE = 0x9E3779B97F4A7C15
#: Benchmark words that are held at once; a larger benchmark takes several passes.
BLOCK_WORDS = 1_000_000


def window_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """The Karp-Rabin hash of every window of ``width`` word ids."""
    total = np.zeros(max(0, len(ids) - width + 1), np.uint64)
    for i in range(width):
        total = total * np.uint64(BASE) + ids[i : i + len(total)]
    return total


def greedy_tiles(pattern: list[int], text: list[int], least: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs ``(pattern start, text start, length)``, longest first.

    Running Karp-Rabin: windows of the present search length are hashed and
    looked up, matches are extended, and the longest are marked first. The
    search length then halves, down to ``least``. Negative text ids match nothing.
    """
    used_pattern, used_text = bytearray(len(pattern)), bytearray(len(text))
    tiles, width = [], max(least, len(pattern))

    def windows(ids: list[int], used: bytearray) -> Iterator[tuple[int, int]]:
        top = pow(BASE, width, 2**64)
        value = run = 0
        for i, word in enumerate(ids):
            if used[i] or word < 0:
                value = run = 0
                continue
            value, run = (value * BASE + word + 1) % 2**64, run + 1
            if run > width:
                value = (value - (ids[i - width] + 1) * top) % 2**64
            if run >= width:
                yield value, i - width + 1

    while True:
        places = defaultdict(list)
        for value, start in windows(pattern, used_pattern):
            places[value].append(start)
        found = []
        for value, at in windows(text, used_text) if places else ():
            for start in places.get(value, ()):
                if start and at and pattern[start - 1] == text[at - 1] and not used_pattern[start - 1] and not used_text[at - 1]:
                    continue  # part of a match that began earlier
                size = 0
                while (
                    start + size < len(pattern) and at + size < len(text) and pattern[start + size] == text[at + size]
                    and not used_pattern[start + size] and not used_text[at + size]
                ):
                    size += 1
                if size >= width:
                    found.append((-size, start, at))
        again = False
        for size, start, at in sorted(found):
            if any(used_pattern[start : start - size]) or any(used_text[at : at - size]):
                again = True  # what a longer tile has left of it may still do
                continue
            used_pattern[start : start - size] = used_text[at : at - size] = b"\1" * -size
            tiles.append((start, at, -size))
        if not again:
            if width == least:
                return tiles
            width = max(least, width // 2)


class Passages:
    """A block of benchmark items as word ids, with their seeds."""

    def __init__(self, items: list[tuple[object, list[str]]], seed_words: int) -> None:
        self.vocabulary: dict[str, int] = {}
        self.items = [(key, [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]) for key, words in items]
        self.seeds: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        widths = defaultdict(list)
        for number, (_, ids) in enumerate(self.items):
            widths[min(seed_words, len(ids))].append(number)
        for width, numbers in widths.items():
            hashes = [window_hashes(np.array(self.items[n][1], np.uint64), width) for n in numbers]
            owners = np.repeat(numbers, [len(h) for h in hashes])
            pairs, times = np.unique(np.stack([np.concatenate(hashes), owners.astype(np.uint64)], 1), axis=0, return_counts=True)
            values, first = np.unique(pairs[:, 0], return_index=True)
            self.seeds[width] = values, np.r_[first, len(pairs)], pairs[:, 1].astype(np.int64), times

    def leaks(self, text: str, coverage: float) -> Iterator[tuple[object, float, list[tuple[int, int, int]]]]:
        """Items of which the text holds at least that share, with their tiles."""
        words = WORD.findall(text.lower())
        ids = np.fromiter((self.vocabulary.get(w, 0) for w in words), np.uint64, len(words))
        for width, (values, first, owners, times) in self.seeds.items():
            hashes = window_hashes(ids, width)
            at = np.minimum(np.searchsorted(values, hashes), len(values) - 1)
            hits = np.flatnonzero(values[at] == hashes)
            places, usable = defaultdict(list), Counter()
            for seed, found in Counter(at[hits].tolist()).items():
                for pair in range(first[seed], first[seed + 1]):
                    usable[int(owners[pair])] += min(found, int(times[pair]))
            # Tiles use each seed at most as often as text and item both hold it. Even if every
            # seed stood alone, the items left out here would be covered too little.
            likely = {owner for owner, n in usable.items() if n * width >= coverage * len(self.items[owner][1])}
            for start, seed in zip(hits.tolist(), at[hits].tolist()) if likely else ():
                for owner in owners[first[seed] : first[seed + 1]].tolist():
                    if owner in likely:
                        places[owner].append(start)
            for owner, starts in places.items():
                key, pattern = self.items[owner]
                covered = sorted({s + i for s in starts for i in range(width)})
                near, origin = [], []
                for place in covered:
                    if origin and origin[-1] != place - 1:
                        near.append(-1)
                        origin.append(-2)
                    near.append(int(ids[place]))
                    origin.append(place)
                tiles = greedy_tiles(pattern, near, width)
                share = sum(size for _, _, size in tiles) / len(pattern)
                if share >= coverage:
                    yield key, share, [(origin[at], start, size) for start, at, size in tiles]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", seed_words: int = 5, coverage: float = 0.8,
) -> DataFrame:
    """Documents that hold at least ``coverage`` of the words of a benchmark item, in any order of passages.

    Words are runs of letters, digits and underscores, in lower case. Documents
    that share a run of ``seed_words`` words with an item are tiled with it: the
    longest common runs are marked first, none overlap, and none is shorter than
    a seed. So a passage is found when its sentences are moved about, while
    scattered common words count for nothing. An item with fewer words has to
    occur as a whole.

    Returns one row per document and item: ``(doc_id, item_id, coverage, tiles)``,
    each tile as first word in the document, first word in the item and length.
    Null and blank texts and items match nothing; repeated rows give repeated
    results; null ids are carried along. Empty tables give an empty result.

    Documents are read in place, without a shuffle. The benchmark, a set of test
    questions, goes to the executors in blocks of at most a million words, one
    pass over the documents each, so any size of it is covered.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    kinds = [frame.schema[0].dataType.simpleString() for frame in (texts, items)]
    types = [
        arrow_type(texts, "doc_id"), arrow_type(items, "item_id"), pa.float64(),
        pa.list_(pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())])),
    ]
    names = ["doc_id", "item_id", "coverage", "tiles"]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, coverage double, tiles array<struct<doc_word:int,item_word:int,words:int>>"

    def search(block: list[tuple[object, list[str]]]) -> DataFrame:
        sent = spark.sparkContext.broadcast(block)

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(sent.value, seed_words)
            for part in slices(batches):
                rows = [
                    (key, item, share, [dict(zip(("doc_word", "item_word", "words"), tile)) for tile in tiles])
                    for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                    if text
                    for item, share, tiles in passages.leaks(text, coverage)
                ]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        return texts.mapInArrow(found, schema)

    result, block, held = None, [], 0
    for row in items.where("text IS NOT NULL").toLocalIterator():
        if words := WORD.findall(row["text"].lower()):
            block.append((row["item_id"], words))
            held += len(words)
        if held >= BLOCK_WORDS:
            result = search(block) if result is None else result.unionByName(search(block))
            block, held = [], 0
    if block:
        result = search(block) if result is None else result.unionByName(search(block))
    return spark.createDataFrame([], schema) if result is None else result
