"""The document operators on small rows that hold every odd case, and on hand-made ones."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from storewright.llm import best_fit_packing, concat_packing, decontamination, languages, quality, sharding, simhash
from storewright.llm.storage import input_rows
from storewright.llm.tokens import encoder, rank_file

SCHEMA = (
    "doc_id long, text string, lang string, fingerprint string, component_id int, shard int, at string, rest string, "
    "sequence_id string, votes string, score string"
)
LONG = "Die lange Geschichte endet hier nicht. " * 20_000


def documents(spark, rows):
    """Rows (id, text, lang) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "f", 1, 2, "a", "r", "s", "v", "x") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    texts = ["The cat sat on the mat, and the dog slept.", None, "", " \t\n", "...!!!", LONG, "Ünïcödé 漢字 🙂", "The cat sat on the mat, and the dog slept."]
    rows = [(i, text, "de" if text == LONG else "en" if text else None) for i, text in enumerate(texts)]
    return documents(spark, [*rows, rows[0], (None, "No id here.", "en"), (None, None, None)])


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def token_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_shards_hold_equal_counts_and_gapless_slots(odd, empty):
    rows = sharding.assign_shards(odd, shards=4).collect()
    assert len(rows) == odd.count()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(slots[s] == list(range(len(slots[s]))) for s in slots)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert {(r["size"], r.text_crc32) for r in rows if r.doc_id == 1} == {(1, 0)}
    assert {(r["size"], r.text_crc32) for r in rows if r.doc_id == 5} == {(len(LONG) + 1, zlib.crc32(LONG.encode()))}
    assert sharding.assign_shards(empty, shards=4).collect() == []


def test_another_shard_moves_few_rows_when_loads_have_slack(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'x' AS text")
    eight, nine = (
        {r.doc_id: r.shard for r in sharding.assign_shards(docs, shards=n, slack=0.3).select("doc_id", "shard").collect()} for n in (8, 9)
    )
    counts = np.bincount(list(eight.values()))
    assert counts.max() <= 1.3 * 20_000 / 8 + 1
    assert sum(eight[i] != nine[i] for i in eight) < 0.3 * 20_000


def test_full_shards_pass_rows_on_clockwise():
    spans = sharding.settle([5, 1, 0], [0, 1, 2], [2, 2, 2])
    assert spans == [(0, 0, 1, 0, 0), (1, 0, 0, 1, 0), (0, 2, 2, 1, 1), (0, 3, 4, 2, 0)]


def test_cut_pieces_give_back_every_token(odd, empty):
    pieces = concat_packing.concatenate_and_cut(odd, length=64)
    rows = pieces.orderBy("sequence_id", "offset").collect()
    totals = {}
    for row in rows:
        assert row.offset == totals.get(row.sequence_id, 0)
        assert row.ids_crc32 == zlib.crc32(row.ids) and len(row.ids) == 4 * row.length
        totals[row.sequence_id] = row.offset + row.length
    assert sorted(totals) == list(range(len(totals))) and all(totals[s] == 64 for s in range(len(totals) - 1))
    for number, text in ((1, None), (2, ""), (5, LONG), (6, "Ünïcödé 漢字 🙂")):
        own = b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == number), key=lambda r: r.start))
        assert np.frombuffer(own, "<u4").tolist() == token_ids(text)
    windows = concat_packing.packed_sequences(pieces).collect()
    assert {w.sequence_id: w.tokens for w in windows} == totals
    assert all(w.ids == b"".join(r.ids for r in rows if r.sequence_id == w.sequence_id) for w in windows[:50])
    assert concat_packing.concatenate_and_cut(empty).collect() == []


@pytest.mark.parametrize("blank", [" ", "\n", "\r\n \t\u3000\xa0\x85"])
def test_very_long_white_space_has_its_ids(blank):
    # Made-up texts of white space.
    encode, run = encoder(rank_file()), blank * (1_200_000 // len(blank))
    for text in (f"before{run}after\x1c{run[:100_000]}", f"{run[:100_001]}<|endoftext|>\n\n{run}"):
        assert encode(text) + [0] == token_ids(text)


def test_matrix_rows_hold_whole_documents_and_reset_positions(odd, empty):
    found = {}
    for row in best_fit_packing.packed_matrix(odd, length=128, pad=9).collect():
        ids, positions, ends = np.frombuffer(row.input_ids, "<u4"), np.frombuffer(row.position_ids, "<u4"), row.cumulative_lengths
        assert len(ids) == 128 and (ids[ends[-1] :] == 9).all()
        for low, high, number, start in zip(ends, ends[1:], row.doc_ids, row.doc_starts):
            assert positions[low:high].tolist() == list(range(high - low))
            found.setdefault(number, []).append((start, ids[low:high].tolist()))
    for number, text in ((1, None), (5, LONG), (6, "Ünïcödé 漢字 🙂")):
        assert [i for _, part in sorted(found[number]) for i in part] == token_ids(text)
    assert len(found[0]) == 2 and len(found[None]) == 2
    assert best_fit_packing.packed_matrix(empty).collect() == []


def test_best_fit_takes_the_fullest_row_that_has_room():
    sizes = np.random.default_rng(3).integers(1, 65, 400).tolist()
    free, expected = [], {}
    for index in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = [room for room in free if room >= sizes[index]]
        room = min(fitting) if fitting else 64
        if fitting:
            free.remove(room)
        free.append(room - sizes[index])
        expected[index] = room
    rows = best_fit_packing.best_fit(sizes, 64)
    assert sorted(i for row in rows for i in row) == list(range(400))
    assert sorted(64 - sum(sizes[i] for i in row) for row in rows) == sorted(free)


def test_near_duplicates_match_brute_force(spark, odd, empty):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choice(words, 400)) for _ in range(12)]
    # Made-up copies with a few words changed.
    texts = base + [" ".join(w if rng.random() > 0.004 else "new" for w in t.split()) for t in base for _ in range(6)] + base[:3] + ["", None]
    rows = simhash.near_duplicates(documents(spark, [(i, t, None) for i, t in enumerate(texts)])).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert {r.doc_id: r.component_id for r in rows} == group
    assert len(set(group.values())) < len(group) and prints[len(texts) - 1] == 0
    odd_rows = simhash.near_duplicates(odd).collect()
    assert len(odd_rows) == odd.count()
    assert {r.component_id for r in odd_rows if r.doc_id in (0, 7)} == {0} and {r.component_id for r in odd_rows if r.doc_id in (1, 2, 3)} == {1}
    assert simhash.near_duplicates(empty).collect() == []


def test_all_pairs_within_three_bits_share_a_key():
    rng = np.random.default_rng(5)
    for flips in (0, 1, 2, 3):
        for _ in range(150):
            value = rng.integers(0, 2**63, dtype=np.uint64)
            other = value
            for bit in rng.choice(64, flips, replace=False):
                other ^= np.uint64(1) << np.uint64(bit)
            row, key, turned = simhash.chain_keys(np.array([value, other]))
            linked = False
            for shared in set(key[row == 0].tolist()) & set(key[row == 1].tolist()):
                linked |= bool(simhash.spanning_links(turned[key == np.uint64(shared)]))
            assert linked


@pytest.mark.parametrize("longest_run", [0, 20, 10**6])
def test_crowds_of_near_copies_are_linked_like_few(spark, longest_run):
    rng, prints = np.random.default_rng(3), set()
    for centre in rng.integers(0, 2**64, 8, dtype=np.uint64).tolist():
        for _ in range(40):
            prints.add(centre)
            centre_near = centre
            for bit in rng.choice(64, rng.integers(1, 5), replace=False).tolist():
                centre_near ^= 1 << bit
            prints.add(centre_near)
    prints = sorted(prints)
    group = list(range(len(prints)))
    for a, left in enumerate(prints):
        for b in range(a):
            if (left ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    nodes = spark.createDataFrame([(i, x - (x >> 63 << 64)) for i, x in enumerate(prints)], "node long, fingerprint long")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 7)
    try:
        links = simhash.fingerprint_links(nodes, longest_run).collect()
    finally:
        spark.conf.set(size, before)
    assert all((prints[a] ^ prints[b]).bit_count() <= 3 for a, b in links)
    found = list(range(len(prints)))
    for a, b in links:
        low, high = sorted((found[a], found[b]))
        found = [low if g == high else g for g in found]
    assert found == group and len(set(group)) > 8


def test_leaks_are_found_in_any_order_of_passages(spark, odd, empty):
    item = "one two three four five six seven eight nine ten eleven twelve"
    moved = "seven eight nine ten eleven twelve and then ONE two, three four five six"
    docs = documents(spark, [(1, f"before {item} after", None), (2, moved, None), (3, "one two three four five and no more of it", None), (4, None, None), (5, "ten nine eight seven six", None)])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "no more")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (round(r.coverage, 2), sorted(t.words for t in r.tiles)) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 7): (1.0, [12]), (2, 7): (1.0, [6, 6]), (3, 10): (1.0, [2])}
    assert decontamination.find_leaks(odd, benchmark).collect() == []
    assert decontamination.find_leaks(empty, benchmark).collect() == [] == decontamination.find_leaks(docs, benchmark.limit(0)).collect()


def test_leaks_of_items_that_repeat_themselves_are_found():
    item = "row row row your boat " * 12
    block = decontamination.Passages([(1, item.split()), (2, ["la"] * 60)], 5)
    assert [(key, share) for key, share, _ in block.leaks(f"We sang: {item} and left.", 0.8)] == [(1, 1.0)]
    assert [(key, share) for key, share, _ in block.leaks("la " * 60, 0.8)] == [(2, 1.0)]
    assert list(block.leaks("row row row your boat, once only. " + "la " * 40, 0.8)) == []


def test_tiles_are_longest_first_and_never_overlap():
    pattern, text = [1, 2, 3, 4, 5, 6, 7, 8], [3, 4, 5, 6, 7, -1, 1, 2, 3, 4, -1, 6, 7, 8]
    assert decontamination.greedy_tiles(pattern, text, 2) == [(2, 0, 5), (0, 6, 2)]


def test_languages_are_learned_and_recognised(spark, data_root, odd, empty):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    prototypes = languages.learn_prototypes(docs.where(~languages.held_out()))
    tested = docs.where(languages.held_out()).select("doc_id", "lang")
    found = languages.identify_languages(docs, prototypes).join(tested, "doc_id").where("lang IS NOT NULL").collect()
    assert len(found) > 100 and sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    rows = languages.identify_languages(odd, prototypes).collect()
    assert {r.lang_pred for r in rows if r.doc_id in (1, 2, 3, 4)} == {"und"} and all(0 <= r.score <= 1 for r in rows)
    kept = input_rows(languages.identify_languages(odd, prototypes, carry=True), odd.columns)
    assert kept.columns == odd.columns and sorted(map(str, kept.collect())) == sorted(map(str, odd.collect()))
    assert languages.learn_prototypes(empty) == {} and languages.identify_languages(empty, {}).collect() == []


def plain_fingerprint(text):
    """The same fingerprint, bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_fingerprints_and_groups_equal_brute_force_for_text_ids(spark, data_root, odd):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").selectExpr("concat('d', doc_id) AS doc_id", "text")
    docs = docs.union(odd.where("doc_id IS NOT NULL").selectExpr("concat('odd', doc_id)", "text").distinct())
    prints = {row.doc_id: plain_fingerprint(row.text) for row in docs.collect()}
    group = {key: key for key in prints}
    for key, value in sorted(prints.items()):
        near = {group[other] for other, seen in prints.items() if (seen ^ value).bit_count() <= 3}
        group = {other: min(near) if own in near else own for other, own in group.items()}
    found = {row.doc_id: (int(row.fingerprint, 16), row.component_id) for row in simhash.near_duplicates(docs).collect()}
    assert found == {key: (prints[key], group[key]) for key in prints}


def test_language_scores_do_not_depend_on_partitions_or_copies(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang").distinct()
    one = languages.learn_prototypes(docs.coalesce(1))
    for other in (docs.repartition(16), docs.union(docs).union(docs.where("doc_id % 3 = 0"))):
        found = languages.learn_prototypes(other)
        assert found.keys() == one.keys() and all(np.allclose(found[lang], one[lang], atol=1e-5) for lang in one)
    assert all((languages.learn_prototypes(docs.repartition(16))[lang] == one[lang]).all() for lang in one)


def test_texts_in_other_languages_are_removed_whatever_their_length(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    clean = docs.join(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("quality = 1"), "doc_id").select(docs.columns)
    # Made-up texts: Polish, Finnish and random letters.
    polish = "Wczoraj wieczorem poszliśmy do kina, ponieważ chcieliśmy zobaczyć nowy film o wojnie. Potem jedliśmy kolację w małej restauracji."
    finnish = "Eilen illalla menimme elokuviin, koska halusimme nähdä uuden elokuvan. Sen jälkeen söimme illallista pienessä ravintolassa torin lähellä."
    noise = "".join(np.random.default_rng(1).choice(list("abcdefghijklmnopqrstuvwxyz "), 2000))
    long = [polish, finnish, noise]
    short = ["Potem jedliśmy kolację w małej restauracji.", "halusimme nähdä uuden elokuvan", "Wszyscy ludzie rodzą się wolni i równi", noise[:40], noise[100:160]]
    other = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(long + short)], docs.schema)
    assert clean.where("length(text) < 60").count() > 2
    kept = corpus_pipeline.keep_known_languages(spark, clean.union(other), "")
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in clean.collect()}


def test_quality_agrees_with_held_out_labels(spark, data_root, odd, empty):
    root = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = quality.score_quality(spark.read.parquet(f"{root}/documents.parquet")).join(labels, "doc_id").collect()
    assert len(rows) > 300 and sum(r.accepted == (r.quality == 1) for r in rows) >= 0.97 * len(rows)
    found = quality.score_quality(odd, carry=True)
    assert found.count() == odd.count() and input_rows(found, odd.columns).columns == odd.columns
    assert {(r.score, r.accepted) for r in found.collect() if r.doc_id in (1, 2, 3)} == {(0.0, False)}
    assert quality.score_quality(empty).collect() == []


def test_quality_is_learned_from_few_texts_with_many_copies(spark, data_root):
    root = f"{data_root}/sf0.01"
    labelled = spark.read.parquet(f"{root}/documents.parquet").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    few = [row for good in (0, 1) for row in labelled.where(f"quality = {good}").orderBy("doc_id").select("doc_id", "text").limit(15).collect()]
    copies = spark.createDataFrame(few, "doc_id long, text string").crossJoin(spark.range(200).select("id")).drop("id")
    rows = quality.score_quality(copies, sample_rows=40).distinct().join(labelled, "doc_id").collect()
    assert len(rows) == 30 and sum(r.accepted == (r.quality == 1) for r in rows) >= 28
