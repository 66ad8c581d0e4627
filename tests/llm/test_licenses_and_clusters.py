"""License places and clusters against plain versions of the same rules, with odd rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from storewright.llm import clustering, licenses

MIT = " ".join(re.sub(r"\{[^}]*\}", "Program", licenses.TEMPLATES[0][1]).replace("[", "").replace("]", "").split())


def scanned(spark, texts, **options):
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, places string")
    return [row for _, row in sorted((row.doc_id, row) for row in licenses.find_licenses(frame, **options).collect())]


def test_phrases_are_found_wherever_their_words_stand_together(spark):
    texts = [
        None, "", "  ...", "CC-BY\nNC cc by nc; by nc", "Under the MIT-License! (under the mit license)", "Apache License, Version 2.0", "cc by ncé",
        "Ünder the mit license", "word " * 200_000 + "cc_by_nc", "xcc by nc", "cc by nc " * 3000,
    ]
    for text, row in zip(texts, scanned(spark, texts, templates=())):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [
            (at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words)) if words[at : at + phrase.count(" ") + 1] == phrase.split()
        ]
        assert row.n_words == len(words) and [(p.start, p.label) for p in row.places] == sorted(places)
        assert row.covered == sum(p.words for p in row.places)


def test_templates_accept_missing_and_replaced_words_but_no_other_change(spark):
    texts = [
        f"Copyright 2020 A. B.\n{MIT} The end.", MIT.upper(), MIT.replace("(the Program)", ""), MIT.replace("without limitation", "with limitation"),
        MIT.replace("all copies or", "copies or"), MIT[:-20], "This is under the GNU General Public License, version 3.", "the GNU General Public License",
    ]
    found = [[(p.label, p.template) for p in row.places] for row in scanned(spark, texts)]
    assert found == [[("mit", True)]] * 3 + [[]] * 3 + [[("gpl-3", True)], []]
    row = scanned(spark, texts[:1])[0]
    assert (row.places[0].start, row.covered) == (4, len(licenses.split_words(MIT.encode())))


@pytest.mark.parametrize(("text", "length"), [(b"a b c d", 4), (b"a c d", 3), (b"a b c x d", 5), (b"a c x y d", 5), (b"a c x y z d", 0), (b"a b d", 0), (b"a", 0)])
def test_markup_regions(text, length):
    assert licenses.compile_template("x", "a [b] c {0-2} d").end(iter(text.split())) == length


def test_markup_must_begin_with_wording():
    for template in ("[a] b", "{0-2} b", "a [b", ""):
        with pytest.raises(ValueError):
            licenses.compile_template("x", template)


def lloyd(vectors, clusters, rounds):
    """Assignments and centroids by comparing every vector with every centroid."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres, rows = np.array([vectors[i] for i in order[:clusters]]), np.array(list(vectors.values()))
    for step in range(rounds + 1):
        distances = ((rows[:, None] - centres) ** 2).sum(2)
        nearest = distances.argmin(1)
        for number in range(clusters if step < rounds else 0):
            if (nearest == number).any():
                centres[number] = [sum(map(int, column)) // int((nearest == number).sum()) for column in rows[nearest == number].T]
    return {i: (int(n), int(d)) for i, n, d in zip(vectors, nearest, distances.min(1))}, centres


def test_clusters_equal_those_of_comparing_everything(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((6, 8))[rng.integers(0, 6, 900)] * 2 + 0.4 * rng.standard_normal((900, 8))
    vectors[100:400] = vectors[100]  # equal vectors, and with them ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(1000, None, 0), (1001, [1.0] * 7, 0), (1002, [float("nan")] * 8, 0), (1003, [None] + [1.0] * 7, 0), (1004, [1e30] * 8, 0), (1005, [], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int")
    whole = {i: np.floor(64 * v).astype(np.int64) for i, v in enumerate(vectors)}
    assigned, centres = clustering.cluster_vectors(frame, clusters=7, dims=8, leading=3)
    expected, expected_centres = lloyd(whole, 7, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == expected
    assert (centres == expected_centres).all()


def test_few_vectors_and_none(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.5]), (1, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assigned, centres = clustering.cluster_vectors(frame, clusters=5, dims=2)
    assert len(centres) == 3 and sorted((r.vec_id or 0, r.cluster, r.distance) for r in assigned.collect()) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assigned, centres = clustering.cluster_vectors(frame.limit(0), dims=2)
    assert len(centres) == 0 and assigned.collect() == []
