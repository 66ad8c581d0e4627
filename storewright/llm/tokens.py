"""Token ids of whole texts, by a public byte-level vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from storewright.llm.storage import slices

#: How the vocabulary's texts are split before merges: contractions, letters, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
#: What ``\s+(?!\S)`` matches in a long run of white space. That look-ahead keeps a state for each
#: character and fails near a million. ``SPLIT`` doesn't count \x1c to \x1f as white space; Python does.
LONG_BLANK = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}(?![\S\x1c-\x1f])")


def rank_file(folder: str | None = None) -> bytes:
    """The vocabulary's rank file, from a folder that defaults to ``TOKENIZER_DIR``.

    The Spark driver reads it once and sends it along, about 0.8 MB, so that
    executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def encoder(ranks: bytes) -> Callable[[str], list[int]]:
    """Text to ids; strings that look like special tokens are ordinary text."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}

    @cache
    def splitting(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=table, special_tokens={}).encode_ordinary

    def encode(text: str) -> list[int]:
        ids, start = [], 0
        for blank in LONG_BLANK.finditer(text) if len(text) >= 100_000 else ():
            ids += splitting(SPLIT)(text[start : blank.start()])
            ids += splitting(r"\s+")(blank[0])
            start = blank.end()
        return ids + splitting(SPLIT)(text[start:])

    return encode


def tokenized(batches: Iterable[pa.RecordBatch], ranks: bytes, end: int) -> Iterator[tuple[object, np.ndarray]]:
    """``(id, token ids)`` of each row ``(id, text)``, the end id last; a null text has the end id only."""
    encode = encoder(ranks)
    for part in slices(batches):
        for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
            ids = encode(text) if text else []
            ids.append(end)
            yield key, np.array(ids, "<u4")
