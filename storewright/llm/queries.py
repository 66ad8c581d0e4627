"""The operators applied to the tables of a corpus folder: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewright.llm import (
    archives,
    best_fit_packing,
    chats,
    clustering,
    concat_packing,
    decontamination,
    languages,
    licenses,
    neighbours,
    quality,
    sharding,
    simhash,
)
from storewright.llm.storage import table
from storewright.session import fresh_work_dir
from storewright.sources.files import stored


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document with its SimHash fingerprint and the smallest id of its near-duplicate group."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard of eight and its slot there; shards hold equal numbers of rows."""
    placed = sharding.assign_shards(table(spark, root, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed 1024-token sequences."""
    return concat_packing.concatenate_and_cut(table(spark, root, "documents"), length=1024).drop("ids")


def packed_token_matrix(spark: SparkSession, root: str) -> DataFrame:
    """All documents as rows of 1024 token ids, with piece boundaries and positions."""
    return best_fit_packing.packed_matrix(table(spark, root, "documents"), length=1024)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items, with the matching passages."""
    return decontamination.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = table(spark, root, "documents")
    prototypes = languages.learn_prototypes(docs.where(~languages.held_out()))
    found = languages.identify_languages(docs, prototypes)
    return found.select("doc_id", languages.held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of each document and whether it is good enough to train on."""
    return quality.score_quality(table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives in the shared folder and describe the records read back."""
    pages = table(spark, root, "pages")
    path = fresh_work_dir(spark, "archives")
    archives.write_archives(archives.page_records(pages), path)
    number = pages.schema["page_id"].dataType
    return archives.read_records(spark, path).select(
        F.col("page_id").cast(number), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(number)
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest_vectors(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def repaired_chats(spark: SparkSession, root: str) -> DataFrame:
    """All conversations with legal turns, rendered for training."""
    return chats.repair_and_render(table(spark, root, "conversations"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The licenses named or quoted in each document, and the share of its words that this takes."""
    found = licenses.find_licenses(table(spark, root, "documents"))
    phrases = F.filter("places", lambda place: ~place["template"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("covered") / F.col("n_words")).otherwise(0.0).alias("score"),
    )


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's cluster and squared distance to its centroid, with the sums of these distances."""
    assigned, centres = clustering.cluster_vectors(table(spark, root, "embeddings"), clusters=16, rounds=3, dims=64)
    assigned = stored(assigned, "clusters")
    inertia = {row["cluster"]: row["sum(distance)"] for row in assigned.groupBy("cluster").sum("distance").collect()}
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centres.tolist()]
    clusters = [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)]
    known = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
