"""The corpus queries and the pipeline over the smallest tables."""

from __future__ import annotations

import corpus_pipeline
import storewright.llm.queries as L


def test_every_document_query_covers_its_table(spark, data_root):
    root = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{root}/documents.parquet").count()
    for query in (L.document_shards, L.near_duplicate_documents, L.document_languages, L.document_quality):
        assert query(spark, root).count() == documents
    assert L.archived_pages(spark, root).count() == spark.read.parquet(f"{root}/pages.parquet").count()
    assert L.packed_pieces(spark, root).select("doc_id").distinct().count() == documents


def test_pipeline_stages_only_remove_documents(spark, data_root):
    root = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and kept <= ids and kept
        ids = kept
    packed = {i for row in corpus_pipeline.run(spark, root).select("doc_ids").collect() for i in row.doc_ids}
    assert packed == ids
