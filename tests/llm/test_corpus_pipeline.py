"""All stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from shelfwise.llm.common import table


def test_stages_keep_good_documents_and_drop_the_rest(spark, table_dir):
    rng = np.random.default_rng(1)
    text = lambda n: " ".join(f"w{k}" for k in rng.integers(0, 5000, n))
    texts = {i: text(60) for i in range(40)}
    passage = text(15)
    texts |= {100: texts[3], 101: f"{texts[4]} more", 102: "too short", 103: f"{text(30)} {passage} {text(30)}", 104: None}
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{table_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{table_dir}/benchmark.parquet")

    docs, kept = table(spark, table_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, table_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert kept == [set(texts) - {102, 104}, {*range(40), 103}, set(range(40))]

    ids = corpus_pipeline.run(spark, table_dir).collect()
    assert {r.doc_id for r in ids} <= set(range(40)) and len(ids) > 30
    assert all(r.n_tokens > 60 for r in ids)
