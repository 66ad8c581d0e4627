"""Archives, vectors, chats and graph components on small rows."""

from __future__ import annotations

import hashlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from storewright.llm import archives, chats, neighbours
from storewright.operators.components import connected_components


def test_archives_give_back_sizes_digests_and_revisits(spark, scratch):
    big = "é" * 900
    # Made-up pages; some hold the lines that separate records.
    pages = [
        (1, "http://a/ b", big), (2, None, big), (3, "u", None), (4, "u", ""), (5, "u", "WARC/1.0\r\n"), (6, "u", "x\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\n" * 40),
        (7, "u", "short"), (8, "u", "short"), (9, "u", "\r\n\r\n"),
    ]
    frame = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, payload string")
    archives.write_archives(archives.page_records(frame), f"{scratch}/warc", chunk_bytes=500)
    rows = {int(r.page_id): (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archives.read_records(spark, f"{scratch}/warc").collect()}
    for number, _, html in pages:
        payload = (html or "").encode()
        expected = ("revisit", "2") if number == 1 else ("response", None)
        assert rows[number] == (len(payload), hashlib.sha1(payload).hexdigest(), *expected)
    archives.write_archives(archives.page_records(frame.limit(0)), f"{scratch}/none")
    assert archives.read_records(spark, f"{scratch}/none").collect() == []


def test_archives_keep_repeated_rows_and_rows_without_id_apart(spark, scratch):
    # Made-up pages: long ones in several chunks, twice each, with and without an id.
    long, other = "ab" * 700, "c" * 1500
    rows = [(1, "u", long), (1, "u", long), (None, "u", other), (None, "u", other), (None, None, "short"), (None, None, "short"), (2, "u", other)]
    archives.write_archives(archives.page_records(spark.createDataFrame(rows, "page_id long, url string, html string")), scratch + "/warc", chunk_bytes=400)
    found = sorted((r.page_id or "", r.payload_bytes, r.record_type, r.refers_to or "") for r in archives.read_records(spark, scratch + "/warc").collect())
    assert found == [
        ("", 5, "response", ""), ("", 5, "response", ""), ("", 1500, "revisit", "2"), ("", 1500, "revisit", "2"),
        ("1", 1400, "response", ""), ("1", 1400, "response", ""), ("2", 1500, "response", ""),
    ]


def test_neighbours_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((40, 16))[rng.integers(0, 40, 1500)] + 0.6 * rng.standard_normal((1500, 16))
    vectors[10:16] = vectors[0]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1500, None, "x"), (1550, [0.0] * 16, "x"), (1600, [float("nan")] * 16, "x"), (1650, [1.0, None], "x"), (None, [1.0] * 16, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = neighbours.nearest_vectors(frame, F.col("vec_id") % 50 == 0, k=5, block_rows=400, query_rows=10).collect()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 1500, 50):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and query not in {r.vec_id for r in own}
        cosine = units @ units[query]
        assert np.allclose([r.score for r in own], [cosine[r.vec_id] for r in own])
        best = sorted((i for i in range(1500) if i != query), key=lambda i: (-round(cosine[i], 12), i))[:5]
        hits += len(set(best) & {r.vec_id for r in own})
        assert query or [r.vec_id for r in own] == [10, 11, 12, 13, 14]
    assert hits >= 0.9 * 150 and {r.query_id for r in found} == set(range(0, 1500, 50))
    assert neighbours.nearest_vectors(frame.limit(0), F.lit(True)).collect() == []


def legal(roles):
    rest = roles[1:] if roles[:1] == ["system"] else roles
    return len(rest) % 2 == 0 and all(role == ("user", "assistant")[i % 2] for i, role in enumerate(rest))


@pytest.mark.parametrize(("turns", "size"), [(4096, 64 << 20), (3, 64 << 20), (4096, 50)])
def test_chats_become_legal_whatever_the_chunks(spark, monkeypatch, turns, size):
    monkeypatch.setattr(chats, "CHUNK_TURNS", turns)
    monkeypatch.setattr(chats, "CHUNK_BYTES", size)
    # Made-up conversations with broken turn orders.
    talks = {i: roles for i, roles in enumerate(product(["system", "user", "assistant", None], repeat=3))}
    talks[100] = ["user", "user", "assistant", "system", "assistant"] * 4
    rows = [(c, t, role, f"<|say|>{c}-{t}", "x") for c, roles in talks.items() for t, role in enumerate(roles)]
    rows += [(101, None, "User", None, "x"), (None, 0, "bot", "lost", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string")
    parts = chats.repair_and_render(frame).collect()
    costs, repair = chats.Costs(), chats.Repair(chats.Costs())
    for number, roles in talks.items():
        own = sorted((p for p in parts if p.conv_id == number), key=lambda p: p.first_turn)
        text = "".join(p.text for p in own)
        shown = [line.removeprefix("<|im_start|>") for line in text.split("\n") if line.startswith("<|im_start|>")]
        assert legal(shown) and text.count("<|im_end|>") == len(shown) and text.endswith("<|im_end|>\n")
        assert [t for t in range(len(roles)) if f"< |say|>{number}-{t}" in text] == list(range(len(roles)))
        codes = [chats.ROLES.index(role or "") for role in roles]
        least = (repair.whole(codes)[chats.START] + repair.ending).min()
        named = sum(role is None for role in roles)
        spent = sum(p.merged * costs.merge + p.inserted * costs.insert + p.relabelled * costs.relabel for p in own) - named * (costs.relabel - costs.name)
        assert spent == least
    assert sum(p.turns for p in parts) == len(rows)
    assert chats.repair_and_render(frame.limit(0)).collect() == []


def test_long_turns_are_spread_over_chunks(spark, monkeypatch):
    monkeypatch.setattr(chats, "CHUNK_BYTES", 1_000_000)
    # Made-up turns of 300,000 bytes, one of 5,000,000, and short ones.
    sizes = [300_000] * 12 + [5_000_000] + [10] * 20 + [300_000] * 7
    rows = [(1, t, ("user", "assistant")[t % 2], "é" * (size // 2)) for t, size in enumerate(sizes)]
    parts = sorted(chats.repair_and_render(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect(), key=lambda p: p.first_turn)
    assert [p.first_turn for p in parts] == [sum(p.turns for p in parts[:i]) for i in range(len(parts))]
    for part in parts:
        # A chunk is closed by the turn that fills it.
        assert sum(sizes[part.first_turn : part.first_turn + part.turns - 1]) < 1_000_000
    whole = "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in rows)
    assert "".join(p.text for p in parts).replace("\n<|im_end|>", "<|im_end|>") == whole


def test_components_of_paths_stars_and_nothing(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (5, 4), (4, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 160)} | {4: 4, 5: 4}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
