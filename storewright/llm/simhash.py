"""Near-duplicate documents by SimHash fingerprints, linked through pigeonring chains."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.llm.storage import slices
from storewright.operators.components import connected_components
from storewright.sources.files import stored

#: The fingerprint is a ring of four 16-bit segments.
SEGMENTS = 4
SEGMENT_BITS = 16
#: Of two fingerprints at most 3 bits apart, some chain of consecutive segments starts with an
#: equal segment and has at most 1, 2 and 3 differing bits after two, three and four segments.
MAX_DISTANCE = 3
CHAIN_BUDGETS = tuple(MAX_DISTANCE * n // SEGMENTS for n in range(1, SEGMENTS + 1))
SEED = 42
#: Hashes whose bits are counted at once, and fingerprints compared at once.
BLOCK = 65_536
COMPARE = 1_024
#: Fingerprints under one key that are compared in one task; more of them are spread over the cluster.
LONGEST_RUN = 262_144


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of one UTF-8 text.

    A-Z are lower-cased and words are runs without ASCII white space. A bit is
    set if it is set in over half of the XXH64 hashes of the word shingles,
    repeats included. A text with fewer words is one shingle; none gives 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) < shingle_words:
        return digest(b" ".join(words), SEED)
    runs = zip(*(words[i:] for i in range(shingle_words)))
    ones, total = np.zeros(64, np.int64), len(words) - shingle_words + 1
    for start in range(0, total, BLOCK):
        count = min(BLOCK, total - start)
        hashes = np.fromiter((digest(b" ".join(run), SEED) for run in islice(runs, count)), np.uint64, count)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little")
        ones += np.add.reduce(bits.reshape(-1, 64), 0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; a null or blank text has fingerprint 0."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column(1).cast(pa.binary()).to_pylist()
            values = np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(hashed, f"doc_id {kind}, fingerprint long")


def chain_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join keys of all chains of two segments that stay within their budgets.

    Per start segment a key holds the start and both segments. Of two values
    that differ there in one bit of the second segment, one has even parity and
    also takes the keys with each bit of that segment flipped. So both meet
    under one key, and keys are 34 bits wide however many fingerprints there
    are. Returns (row number, key, value rotated to the chain's start).
    """
    rows, keys, turned = [], [], []
    every = np.arange(len(values))
    flips = np.uint64(1) << np.arange(SEGMENT_BITS, 2 * SEGMENT_BITS, dtype=np.uint64)
    for start in range(SEGMENTS):
        by = np.uint64(SEGMENT_BITS * start)
        ring = (values >> by) | (values << (np.uint64(64) - by)) if start else values
        chain = ring & np.uint64(0xFFFFFFFF) | np.uint64(start << 32)
        even = np.bitwise_count(chain & np.uint64(0xFFFF0000)) % 2 == 0
        rows += [every, np.repeat(every[even], SEGMENT_BITS)]
        keys += [chain, (chain[even, None] ^ flips).ravel()]
        turned += [ring, np.repeat(ring[even], SEGMENT_BITS)]
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(turned)


def spanning_links(values: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest over the values at most ``MAX_DISTANCE`` bits apart, as index pairs.

    All values share a chain of two segments, so what is left of the ring
    decides: first the budget after three segments, then all 64 bits. Values are
    compared in blocks, and only links that join two groups are returned.
    """
    group = np.arange(len(values))
    links = []
    third = np.uint64((1 << 3 * SEGMENT_BITS) - 1)
    for low in range(0, len(values), COMPARE):
        for high in range(low, len(values), COMPARE):
            apart = values[low : low + COMPARE, None] ^ values[None, high : high + COMPARE]
            # The chain may also run on from a later start, where this budget need not hold;
            # the pair then meets under that start's key.
            i, j = np.nonzero(np.bitwise_count(apart & third) <= CHAIN_BUDGETS[2])
            near = np.bitwise_count(apart[i, j]) <= MAX_DISTANCE
            i, j = i[near] + low, j[near] + high
            while len(open_ := np.flatnonzero(group[i] != group[j])):
                i, j = i[open_], j[open_]
                a, b = int(i[0]), int(j[0])
                links.append((a, b))
                group[group == group[b]] = group[a]
    return links


def _linked(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """Links ``(a, b)`` within each run of equal keys; rows arrive sorted by key.

    Members of a run of more than ``longest`` rows are handed on one by one, as
    ``(a, fingerprint)`` without ``b``, so no run has to fit into memory.
    """

    def made(a: object, b: object = None, fingerprint: object = None) -> pa.RecordBatch:
        columns = [pa.nulls(len(a), pa.int64()) if c is None else pa.array(c, pa.int64()) for c in (a, b, fingerprint)]
        return pa.RecordBatch.from_arrays(columns, ["a", "b", "fingerprint"])

    def links(columns: list[np.ndarray]) -> pa.RecordBatch:
        key, value, node = columns
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, np.int64)
        ends = np.r_[starts[1:], len(key)]
        found = [
            (node[s + a], node[s + b])
            for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1])
            for a, b in spanning_links(value[s:e].view(np.uint64))
        ]
        return made(*(zip(*found) if found else ((), ())))

    def handed_on(columns: list[np.ndarray]) -> pa.RecordBatch:
        key, value, node = columns
        back, ring = np.uint64(SEGMENT_BITS * (int(key[0]) >> 32)), value.view(np.uint64)
        plain = (ring << back) | (ring >> (np.uint64(64) - back)) if back else ring
        return made(node, None, plain.view(np.int64))

    waiting, held, passing = [[np.empty(0, np.int64)] * 3], 0, None
    for batch in batches:
        new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if passing is not None:
            more = int(np.searchsorted(new[0], passing, "right"))
            if more:
                yield handed_on([c[:more] for c in new])
            new = [c[more:] for c in new]
            if not len(new[0]):
                continue
            passing = None
        waiting.append(new)
        held += len(new[0])
        if held <= longest and new[0][0] == new[0][-1] and (not len(waiting[-2][0]) or waiting[-2][0][-1] == new[0][0]):
            continue  # one long run goes on: join its parts only at its end
        joined = [np.concatenate(c) for c in zip(*waiting)]
        cut = int(np.searchsorted(joined[0], joined[0][-1]))
        yield links([c[:cut] for c in joined])
        run = [c[cut:] for c in joined]
        if len(run[0]) > longest:
            yield handed_on(run)
            passing, run = run[0][0], [c[:0] for c in run]
        waiting, held = [run], len(run[0])
    yield links([np.concatenate(c) for c in zip(*waiting)])


def crowd_links(members: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all ``(node, fingerprint)`` within 3 bits, however many lie close together.

    Of two such fingerprints, some value is at most 1 bit from one and 2 bits
    from the other. So each member marks the values within 1 bit, whose smallest
    marker then links to every member within 2 bits. No value has more than
    2,081 members around it, so no group can grow with the data.
    """

    def around(bits: int) -> DataFrame:
        flips = (sum(1 << bit for bit in chosen) for n in range(bits + 1) for chosen in combinations(range(64), n))
        signed = ",".join(str(flip - (flip >> 63 << 64)) for flip in flips)
        flip = F.explode(F.split(F.lit(signed), ",").cast("array<bigint>")).alias("flip")
        return members.select("node", "fingerprint", flip).select("node", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("place"))

    centres = around(1).groupBy("place").agg(F.min("node").alias("a"))
    return around(2).join(centres, "place").where("a != node").select("a", F.col("node").alias("b"))


def fingerprint_links(nodes: DataFrame, longest_run: int = LONGEST_RUN) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes whose fingerprints are within ``MAX_DISTANCE`` bits.

    ``nodes`` holds ``(node long, fingerprint long)`` with distinct fingerprints.
    Not every close pair is listed: within a key only a spanning forest is, so
    dense groups of copies cost as many links as members. Nodes that share a key
    with more than ``longest_run`` others are linked by ``crowd_links``.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 4096):
            node = part.column(0).to_numpy(zero_copy_only=False)
            row, key, turned = chain_keys(part.column(1).to_numpy(zero_copy_only=False).view(np.uint64))
            columns = [pa.array(x) for x in (key.view(np.int64), turned.view(np.int64), node[row])]
            yield pa.RecordBatch.from_arrays(columns, ["key", "value", "node"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _linked(batches, longest_run)

    keys = nodes.select("node", "fingerprint").mapInArrow(keyed, "key long, value long, node long")
    runs = keys.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "a long, b long, fingerprint long")
    found = stored(runs, "runs")
    crowd = found.where("b IS NULL").select(F.col("a").alias("node"), "fingerprint").distinct()
    return found.where("b IS NOT NULL").select("a", "b").unionByName(crowd_links(crowd))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by at most 3 differing bits.

    Returns ``(doc_id, fingerprint, component_id)`` per row: the fingerprint as
    16 hex digits and the smallest id reachable over links, the own id included.
    Rows with equal fingerprints are one node of the graph, so exact copies cost
    nothing beyond a map-side minimum. Null and blank texts share fingerprint 0.
    Ids may be numbers or texts. A null id is never a component's id: such a row gets that of its equals, or
    null if they have none. An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    links = fingerprint_links(prints.where("id IS NOT NULL").select(F.col("fingerprint").alias("node"), "fingerprint"))
    grouped = prints.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("print"), "id", F.coalesce("component", "fingerprint").alias("component")
    )
    final = grouped.join(grouped.groupBy("component").agg(F.min("id").alias("component_id")), "component")
    return marked.join(final, F.col("fingerprint") == F.col("print")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
