"""The corpus pipeline over a small made-up table."""

from __future__ import annotations

import brute
from texts import odd_texts, prose

import corpus_pipeline


def test_stages(spark, documents, tmp_path):
    toxic = [(200 + i, f"you are an idiot and a loser {prose(i, 30)}") for i in range(5)]
    docs = documents(odd_texts() + toxic)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0), (200, 1)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).cache()
        assert set(kept.columns) == set(docs.columns)
        left.append({r.doc_id for r in kept.collect()})
    clean, exact, near, _ = left
    assert clean == {i for i, _ in odd_texts()}
    assert {1, 6, 5} & exact == set() and {3, 16, 4} <= exact
    texts = dict(odd_texts())
    assert near == {component for _, component in brute.near_groups([(i, texts[i]) for i in exact]).values()}
    coded = corpus_pipeline.run(spark, str(tmp_path))
    assert coded.columns == ["doc_id", "source", "ids", "starts", "ends"] and coded.count() > 0
