"""The stages from documents to packed sequences, one after the other."""

from __future__ import annotations

import corpus_pipeline
from burstmatch.llm.queries import read_table


def test_every_stage_returns_documents_and_keeps_most(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf_small), name)
        assert docs.columns == columns
        assert 0.7 * before <= docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
