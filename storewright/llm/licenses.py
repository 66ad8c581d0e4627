"""License phrases and license texts in documents, found by matching template markup.

A template is the wording of a license or notice. ``[...]`` marks words that may
be missing, ``{0-8}`` a region that any 0 to 8 words may fill; all other words
are mandatory and must stand exactly so. Case and punctuation don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.llm.storage import arrow_type, slices

#: Short phrases that name a license wherever they stand, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label and template of license texts, and of the notices that put a work under a license.
TEMPLATES = (
    ("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this {1-6} and associated documentation files
        [(the {1-3})], to deal in the {1-3} without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the {1-3}, and to permit persons to whom the {1-3} is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice [(including the next paragraph)]
        shall be included in all copies or substantial portions of the {1-3}. The {1-3} is provided "as is", without warranty of any kind.
    """),
    ("isc", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
        that the above copyright notice and this permission notice appear in all copies.
    """),
    ("bsd", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: [1] Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer. [2] Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
        the following disclaimer in the documentation and/or other materials provided with the distribution. {0-60}
        This software is provided by {1-12} "as is" and any express or implied warranties, including, but not limited to, the implied
        warranties of merchantability and fitness for a particular purpose are disclaimed.
    """),
    ("apache-2", """
        Licensed under the Apache License, Version 2.0 [(the "License"); you may not use this {1-3} except in compliance with the License].
    """),
    ("mpl-2", "subject to the terms of the Mozilla Public License, [v.] [version] 2.0"),
    ("gpl-2", "under the [terms of the] GNU General Public License [as published by the Free Software Foundation;] [either] version 2"),
    ("gpl-3", "under the [terms of the] GNU General Public License [as published by the Free Software Foundation,] [either] version 3"),
    ("lgpl", "under the [terms of the] GNU Lesser General Public License"),
    ("agpl-3", "under the [terms of the] GNU Affero General Public License [as published by the Free Software Foundation,] [either] version 3"),
    ("cc-by", "under [a] [the] [terms of the] Creative Commons Attribution {1-1} [0] [international] license"),
    ("cc-by-sa", "under [a] [the] [terms of the] Creative Commons Attribution ShareAlike {1-1} [0] [international] license"),
    ("cc-by-nc", "under [a] [the] [terms of the] Creative Commons Attribution NonCommercial {1-1} [0] [international] license"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
)

#: ASCII bytes other than digits and letters separate words; A to Z become a to z, other letters stay.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
WORD = re.compile(rb"[^ ]+")
MARKUP = re.compile(r"(?P<open>\[)|(?P<close>\])|\{(?P<least>\d+)-(?P<most>\d+)\}|(?P<words>[^][{}]+)")


def split_words(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


class Automaton(NamedTuple):
    """A template over words. State ``i`` waits for ``symbols[i]``, None being any word."""

    label: str
    seed: bytes  # the first mandatory words, by which places to try are found
    symbols: list[bytes | None]
    after: list[frozenset[int]]  # the states reached once a state's word was read, skips included

    def end(self, words: Iterator[bytes]) -> int:
        """How many of the words the template accepts, at most; 0 if it doesn't."""
        active, accepted = {0}, 0
        for read, word in enumerate(words, 1):
            active = {state for at in active if self.symbols[at] in (None, word) for state in self.after[at]}
            if len(self.symbols) in active:
                accepted = read
                active.discard(len(self.symbols))
            if not active:
                break
        return accepted


def compile_template(label: str, template: str) -> Automaton:
    """Turn template markup into an automaton; it must begin with mandatory words."""
    symbols, skips, opened, seed = [], {}, [], b""
    for part in MARKUP.finditer(template):
        if part["open"]:
            opened.append(len(symbols))
        elif part["close"]:
            skips.setdefault(opened.pop(), []).append(len(symbols))
        elif part["most"]:
            least, most = int(part["least"]), int(part["most"])
            for at in range(len(symbols) + least, len(symbols) + most):
                skips.setdefault(at, []).append(len(symbols) + most)
            symbols += [None] * most
        else:
            symbols += (words := split_words(part["words"].encode()))
            if len(symbols) == len(words) and not opened:
                seed = b" ".join(words[:6])
    if not seed or opened:
        raise ValueError(f"template {label} has an open bracket or doesn't begin with mandatory words")

    def reached(state: int) -> frozenset[int]:
        return frozenset({state}).union(*(reached(further) for further in skips.get(state, ())))

    return Automaton(label, seed, symbols, [reached(at + 1) for at in range(len(symbols))])


def places_of(phrase: bytes, text: bytes) -> Iterator[tuple[int, int]]:
    """(byte, word) position of every place of a phrase in words joined and enclosed by single spaces."""
    phrase, counted, word, at = b" " + phrase + b" ", 0, 0, -1
    while (at := text.find(phrase, at + 1)) >= 0:
        word += text.count(b" ", counted, at)
        counted = at
        yield at, word


def find_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: tuple[tuple[str, str], ...] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, n_words, covered, places)`` of every row, from its whole text.

    ``places`` lists every place of a phrase and every place that a template
    accepts, as ``(label, template, start, words)`` in the order of their start;
    words count from 0. ``covered`` is the number of words that lie in a place.
    A null or empty text has no words; repeated rows and null ids keep rows of
    their own; an empty table gives an empty result. Each row is handled alone,
    so nothing is shuffled.
    """
    named = [(b" ".join(split_words(phrase.encode())), label) for phrase, label in phrases.items()]
    automata = [compile_template(label, template) for label, template in templates]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    id_type = arrow_type(rows, "doc_id")
    place = pa.struct([("label", pa.string()), ("template", pa.bool_()), ("start", pa.int64()), ("words", pa.int64())])

    def scan(text: bytes | None) -> tuple[int, int, list[tuple[str, bool, int, int]]]:
        words = split_words(text or b"")
        total, joined = len(words), b" " + b" ".join(words) + b" "
        del words
        found = [(label, False, word, phrase.count(b" ") + 1) for phrase, label in named for _, word in places_of(phrase, joined)]
        for automaton in automata:
            for at, word in places_of(automaton.seed, joined):
                if length := automaton.end(match[0] for match in WORD.finditer(joined, at)):
                    found.append((automaton.label, True, word, length))
        found.sort(key=lambda place: (place[2], place[0], place[1]))
        covered = reached = 0
        for _, _, start, length in found:
            covered += max(0, start + length - max(start, reached))
            reached = max(reached, start + length)
        return total, covered, found

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            totals, covered, found = zip(*(scan(text.as_py()) for text in part.column(1)))
            columns = [part.column(0).cast(id_type), pa.array(totals, pa.int64()), pa.array(covered, pa.int64()), pa.array(found, pa.list_(place))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "covered", "places"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        scanned, f"doc_id {kind}, n_words long, covered long, places array<struct<label: string, template: boolean, start: long, words: long>>"
    )
