"""Document quality from overlapping heuristics: a label model, then a hashed linear scorer."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.llm.storage import arrow_type, slices, text_rows

#: Hashed features: windows of three character classes, and graded document statistics.
BUCKETS = 4096
#: Character classes in order; everything not listed is a letter outside ASCII or a control sign.
CLASSES = (
    "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".", ",", "!", "?",
    "'\"()-", ":;", "|", "#$%&*+<=>@\\^_`~/", "[]{}",
)
LOWER, UPPER, DIGIT, BLANK, LINE, STOP, COMMA, SHOUT, ASK, MARK, COLON, BAR, SYMBOL, BRACKET, OTHER = range(15)


class Statistics(NamedTuple):
    """What the heuristics look at, as shares of the whole text."""

    words: int
    repeats: float  # words equal to the one before
    distinct: float  # different words among the words of each stretch of 200
    capitals: float  # among ASCII letters
    letters: float
    symbols: float
    bars: float
    shouts: float
    stops: float  # sentence ends for each word
    word_length: float


def class_table() -> np.ndarray:
    """The class of every byte."""
    classes = np.full(256, OTHER, np.uint8)
    for number, signs in enumerate(CLASSES):
        classes[[ord(sign) for sign in signs]] = number
    return classes


def measure(text: bytes, table: np.ndarray) -> tuple[Statistics, np.ndarray]:
    """A text's statistics, and the class of each of its bytes."""
    classes = table[np.frombuffer(text, np.uint8)]
    n = np.bincount(classes, minlength=16).tolist()
    size, words = max(1, len(text)), text.split()
    count = max(1, len(words))
    stats = Statistics(
        words=len(words),
        repeats=sum(map(bytes.__eq__, words, words[1:])) / count,
        distinct=sum(len(set(words[i : i + 200])) for i in range(0, len(words), 200)) / count,
        capitals=n[UPPER] / max(1, n[LOWER] + n[UPPER]),
        letters=(n[LOWER] + n[UPPER] + n[OTHER]) / size,
        symbols=(n[SYMBOL] + n[BRACKET]) / size,
        bars=n[BAR] / count,
        shouts=n[SHOUT] / count,
        stops=(n[STOP] + n[ASK]) / count,
        word_length=size / count,
    )
    return stats, classes


def hashed_features(stats: Statistics, classes: np.ndarray) -> np.ndarray:
    """Shares of all windows of three character classes, and the statistics by powers of two."""
    wide = classes.astype(np.int16)
    windows = (wide[:-2] << 8) + (wide[1:-1] << 4) + wide[2:]
    features = np.sqrt(np.bincount(windows, minlength=BUCKETS) / len(classes))
    for name, value in zip(Statistics._fields[1:], stats[1:]):
        features[zlib.crc32(b"%s:%d" % (name.encode(), round(log2(value + 0.01)))) % BUCKETS] += 0.3
    return features.astype(np.float32)


def votes(s: Statistics) -> str:
    """One sign per heuristic: ``+`` good, ``-`` poor, ``0`` no opinion. They overlap on purpose."""

    def vote(value: float, good: float, poor: float) -> str:
        low = good < poor
        return "+" if (value <= good if low else value >= good) else "-" if (value >= poor if low else value <= poor) else "0"

    few = s.words < 8
    return "".join(
        (
            vote(s.repeats, 0.05, 0.2),
            "0" if few else vote(s.distinct, 0.5, 0.25),
            vote(s.capitals, 0.25, 0.5),
            vote(s.letters, 0.75, 0.6),
            vote(s.symbols, 0.03, 0.08),
            vote(s.bars, 0.05, 0.25),
            vote(s.shouts, 0.05, 0.25),
            "0" if few else vote(s.stops, 0.02, 0.004),
            vote(s.word_length, 12, 20),
            vote(s.symbols + s.bars + s.shouts + s.repeats, 0.1, 0.25),
        )
    )


def label_model(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The probability that a document is good, for each pattern of votes.

    Expectation-maximisation: from the posteriors, how often each heuristic
    gives each vote on good and on poor documents; from these rates, the
    posteriors. It starts from the share of positive votes, which also fixes
    which of the two classes is the good one.
    """
    if not patterns:
        return {}
    names = sorted(patterns)
    weight = np.array([patterns[name] for name in names], float)
    cast = np.array([["+-0".index(sign) for sign in name] for name in names])
    one_hot = np.eye(3)[cast]
    good = ((cast == 0).sum(1) + 1) / ((cast < 2).sum(1) + 2)
    for _ in range(rounds):
        logs = []
        for share in (good, 1 - good):
            mass = share * weight
            rates = np.einsum("p,phv->hv", mass, one_hot) + 1
            logs.append(np.log(mass.sum() + 1) + np.einsum("phv,hv->p", one_hot, np.log(rates / rates.sum(1, keepdims=True))))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return dict(zip(names, good.tolist()))


def fit_scorer(features: np.ndarray, targets: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weights of a logistic scorer, the last one the constant, fitted to soft labels by gradient descent."""
    features = np.c_[features, np.ones(len(features), np.float32)]
    weights, speed = np.zeros(features.shape[1], np.float32), np.zeros(features.shape[1], np.float32)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-features @ weights)) - targets
        speed = 0.9 * speed - 1.0 * (features.T @ error.astype(np.float32) / len(features) + 1e-5 * weights)
        weights += speed
    return weights


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5, sample_rows: int = 4000, carry: bool = False) -> DataFrame:
    """``(doc_id, votes, weak_label, score, accepted)`` of every row.

    Ten heuristics vote on every document. The label model weighs them by their
    agreement over all documents: only the count of each pattern of votes leaves
    the cluster. Its posteriors, ``weak_label``, train a linear scorer on hashed
    features of a sample of about ``sample_rows`` different texts (never over twice
    as many), chosen by their hash; copies count once. ``score`` is the scorer's
    probability that the whole text is good, and documents reach ``threshold`` to
    be ``accepted``.

    A null or blank text is never accepted: its score and label are 0. Null and
    repeated ids are carried along. An empty table gives an empty result. With
    ``carry`` the input rows come along, so that filtering needs no join.
    """
    classes = class_table()
    texts, carried = text_rows(docs, id_col, text_col, carry)
    kind, id_type = texts.schema[0].dataType.simpleString(), arrow_type(texts, "doc_id")

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            cast = [votes(measure(t, classes)[0]) if t and t.strip() else None for t in part.column(0).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(cast, pa.string())], ["votes"])

    counted = texts.select("text").mapInArrow(voted, "votes string").where("votes IS NOT NULL").groupBy("votes").count()
    patterns = {row["votes"]: row["count"] for row in counted.collect()}
    posterior = label_model(patterns)

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            made = [measure(t, classes) for t in part.column(0).cast(pa.binary()).to_pylist() if t and t.strip()]
            packed = [hashed_features(*x).astype("<f2").tobytes() for x in made]
            columns = [pa.array([votes(stats) for stats, _ in made], pa.string()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["votes", "features"])

    filled = texts.where(F.col("text").rlike(r"[^ \t-\r]")).select("text", F.xxhash64("text", F.lit("sample")).alias("draw"))
    share = min(1.0, sample_rows / max(1, filled.agg(F.approx_count_distinct("draw")).first()[0]))
    drawn_texts = filled.where(F.col("draw") <= F.lit(int(-(2**63) + share * (2**64 - 1)) if share < 1 else 2**63 - 1))
    chosen = drawn_texts.dropDuplicates(["draw"]).select("text")
    sample = chosen.mapInArrow(drawn, "votes string, features binary").limit(2 * sample_rows).collect()
    weights = np.zeros(BUCKETS + 1, np.float32)
    if sample:
        matrix = np.stack([np.frombuffer(row["features"], "<f2") for row in sample]).astype(np.float32)
        weights = fit_scorer(matrix, np.array([posterior[row["votes"]] for row in sample], np.float32))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            cast, labels, scores = [], [], []
            for text in part.column(1).cast(pa.binary()).to_pylist():
                if not text or not text.strip():
                    cast.append(None), labels.append(0.0), scores.append(0.0)
                    continue
                stats, signs = measure(text, classes)
                features = hashed_features(stats, signs)
                cast.append(votes(stats))
                labels.append(posterior[cast[-1]])
                scores.append(1 / (1 + float(np.exp(-np.clip(features @ weights[:-1] + weights[-1], -50, 50)))))
            columns = [part.column(0).cast(id_type), pa.array(cast, pa.string()), pa.array(labels, pa.float64()), pa.array(scores, pa.float64())]
            columns += part.columns[1:] if carry else []
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "votes", "weak_label", "score", "text", "rest"][: len(columns)])

    made = texts.mapInArrow(scored, f"doc_id {kind}, votes string, weak_label double, score double{carried}")
    return made.withColumn("accepted", F.col("score") >= threshold)
