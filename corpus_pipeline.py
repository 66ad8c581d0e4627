"""From raw documents to packed training sequences.

Documents of poor quality, without a recognisable language, repeated almost
word for word or holding benchmark questions are removed, in this order; what is
left is packed into sequences of 1024 tokens. Each stage takes the documents its
predecessor kept and, but for the last, returns them with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewright.llm import concat_packing, decontamination, languages, quality, simhash
from storewright.llm.storage import input_rows, table
from storewright.sources.files import stored

#: The cosine of a text with its language grows with the letter windows it has, about as
#: sqrt(n / (n + TYPICAL_LENGTH)) for n characters. Texts below LEAST_LIKENESS of that resemble no
#: language of the corpus: clean texts of any length reach at least 0.35, random letters and other
#: languages mostly stay under 0.2.
TYPICAL_LENGTH = 100
LEAST_LIKENESS = 0.25


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that the quality scorer rejects, blank ones included."""
    return input_rows(quality.score_quality(docs, carry=True).where("accepted"), docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents without letters or unlike every language among the documents.

    If no document has a language label, there is nothing to compare with and all stay.
    """
    prototypes = languages.learn_prototypes(docs)
    if not prototypes:
        return docs
    found = languages.identify_languages(docs, prototypes, carry=True)
    least = LEAST_LIKENESS * F.sqrt(F.length("text") / (F.length("text") + TYPICAL_LENGTH))
    known = (F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= least)
    return input_rows(found.where(known), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows with the same id are one document; rows without an id stay.
    """
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that hold at least four fifths of a benchmark item."""
    leaks = decontamination.find_leaks(docs, table(spark, root, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Concatenate the documents and cut them into sequences of 1024 token ids."""
    return concat_packing.packed_sequences(concat_packing.concatenate_and_cut(docs, length=1024))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of a corpus folder; each result is stored before the next stage."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
