"""Language identification by hyperdimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewright.llm.storage import arrow_type, slices, text_rows

DIMENSIONS = 1024
#: Letters fall into 63 slots: a to z have their own, others share the rest; 0 is whatever is no letter.
SLOTS = 64
#: Document profiles are unit vectors in whole multiples of this, so that sums don't depend on their order.
SCALE = 1 << 20
UNKNOWN = "und"


def letter_slots() -> np.ndarray:
    """The slot of every code point, upper and lower case alike."""
    slots = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            slots[code] = low - 96 if 97 <= low <= 122 else 27 + low % (SLOTS - 27)
    return slots


class Profiler:
    """Turns texts into profiles: sums of bound letter vectors of all three-letter windows."""

    def __init__(self, slots: np.ndarray) -> None:
        self.slots = slots
        letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SLOTS, DIMENSIONS))
        # The place of a letter in its window is kept by permuting its vector.
        self.places = [np.roll(letters, shift, 1) for shift in (2, 1, 0)]
        self.known = np.zeros(SLOTS**3, bool)
        self.bound = np.empty((SLOTS**3, DIMENSIONS), np.int8)  # filled, and so given memory, as windows turn up

    def profile(self, text: str | None) -> np.ndarray | None:
        """The text's unit vector, or None if it has no letter."""
        codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")
        slots = np.r_[0, 0, self.slots[codes], 0, 0].astype(np.int32)
        windows = (slots[:-2] * SLOTS + slots[1:-1]) * SLOTS + slots[2:]
        windows, counts = np.unique(windows[slots[1:-1] > 0], return_counts=True)
        if not len(windows):
            return None
        if len(new := windows[~self.known[windows]]):
            a, b, c = new // SLOTS**2, new // SLOTS % SLOTS, new % SLOTS
            self.bound[new] = self.places[0][a] * self.places[1][b] * self.places[2][c]
            self.known[new] = True
        total = counts.astype(np.float32) @ self.bound[windows].astype(np.float32)
        return total / max(np.linalg.norm(total), 1e-9)


def learn_prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_languages: int = 10_000) -> dict[str, np.ndarray]:
    """One unit vector per language: the bundled profiles of all its documents.

    Each different text counts once, its copies share its weight, so thousands of
    copies don't stand for a language. The result is the same however rows are
    spread over partitions.
    Rows with a null language or without letters teach nothing. Each partition
    sends one sum per language; only the final vectors reach the Spark driver. It
    refuses more than ``most_languages`` languages, which bounds that memory.
    """
    slots = letter_slots()

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler, sums = Profiler(slots), {}
        for part in slices(batches):
            for text, lang, copies in zip(*(column.to_pylist() for column in part.columns)):
                if (profile := profiler.profile(text)) is not None:
                    known = sums.setdefault(lang, np.zeros(DIMENSIONS, np.int64))
                    known += np.rint(profile * (SCALE / copies)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.int64()))], ["lang", "sums"]
        )

    labelled = docs.where(F.col(lang_col).isNotNull()).select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    keyed = labelled.withColumn("key", F.xxhash64("text", "lang"))
    repeated = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    weighted = keyed.join(repeated, "key", "left").select("text", "lang", F.coalesce("copies", F.lit(1)).alias("copies"))
    parts = weighted.mapInArrow(bundled, "lang string, sums array<long>").select("lang", F.posexplode("sums").alias("d", "x"))
    whole = parts.groupBy("lang", "d").agg(F.sum("x").alias("x")).groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("d", "x"))).alias("sums"))
    rows = whole.limit(most_languages + 1).collect()
    if len(rows) > most_languages:
        raise ValueError(f"more than {most_languages} languages in column {lang_col}")
    vectors = {row["lang"]: np.array([x for _, x in row["sums"]], np.float64) for row in rows}
    return {lang: vectors[lang] / max(np.linalg.norm(vectors[lang]), 1e-9) for lang in sorted(vectors)}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row, from its whole text.

    The language is that of the nearest prototype by cosine (ties: the first in
    name order) and the score that cosine, at least 0. A text that is null or has
    no letter is ``und`` with score 0, as is every text if nothing was learned.
    With ``carry`` the input rows come along, so that filtering needs no join.
    """
    slots, langs = letter_slots(), list(prototypes)
    vectors = np.array([prototypes[lang] for lang in langs], np.float32).reshape(len(langs), DIMENSIONS)
    texts, carried = text_rows(docs, id_col, text_col, carry)
    id_type = arrow_type(texts, "doc_id")

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler(slots)
        for part in slices(batches):
            names, scores = [], []
            for text in part.column(1).to_pylist():
                profile = profiler.profile(text) if langs else None
                near = vectors @ profile if profile is not None else None
                names.append(UNKNOWN if near is None else langs[int(near.argmax())])
                scores.append(0.0 if near is None else min(1.0, max(0.0, float(near.max()))))
            columns = [part.column(0).cast(id_type), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            columns += part.columns[1:] if carry else []
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "text", "rest"][: len(columns)])

    return texts.mapInArrow(predicted, f"doc_id {texts.schema[0].dataType.simpleString()}, lang_pred string, score double{carried}")


def held_out(id_col: str | Column = "doc_id") -> Column:
    """Whether a document is kept from learning: one in five, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))
