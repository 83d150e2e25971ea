"""Every stage of the corpus pipeline on the documents that the one before it kept."""

from __future__ import annotations

import corpus_pipeline
from loanlens.llm.common import read_documents
from loanlens.session import store


def test_stages(spark, odd):
    docs = read_documents(spark, odd)
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, odd), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[:5] == sorted(counts[:5], reverse=True) and counts[4] > 0.6 * counts[0]
    assert docs.select("doc_id").distinct().count() <= counts[4]


def test_stages_on_an_empty_table(spark, odd):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, read_documents(spark, odd).limit(0), odd).count() == 0, name
