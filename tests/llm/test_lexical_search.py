"""Ranked documents against scores computed for every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from shelfwise.llm import lexical_search

TEXTS = "doc_id long, text string, term string, shard string"


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower)


def plain(queries, docs):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total, words = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for t, n in held.items()}
    out = []
    for item, text in queries:
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * total // words
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t]), i))
        out += [(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:10]) if s < 0]
    return sorted(out)


def found(spark, queries, docs, folder):
    lexical_search.write_index(spark.createDataFrame([(*d, "t", "s") for d in docs], TEXTS).repartition(3), f"{folder}/index")
    return lexical_search.ranked(spark.createDataFrame(queries, "item_id long, text string"), f"{folder}/index")


def test_ranks_equal_those_of_all_scores(spark, table_dir, monkeypatch):
    rng = np.random.default_rng(9)
    word = lambda size: " ".join(f"W{int(k)}" for k in rng.zipf(1.3, size) % 500)
    docs = [(i, word(rng.integers(1, 200))) for i in range(900)]
    docs += [(2000 + i, docs[7][1]) for i in range(40)] + [(3000, None), (3001, ""), (3002, "- !"), (3003, "ÉTÉ w1 " * 4000)]
    queries = [(i, word(rng.integers(1, 60))) for i in range(40)] + [(50, None), (51, "nothing-here"), (52, docs[7][1]), (53, "ÉtÉ ÉTÉ")]
    got = found(spark, queries, docs, table_dir)
    assert sorted(map(tuple, got.collect())) == plain(queries, docs)
    monkeypatch.setattr(lexical_search, "BLOCK", 9)
    again = lexical_search.ranked(spark.createDataFrame(queries, "item_id long, text string"), f"{table_dir}/index")
    assert sorted(map(tuple, again.collect())) == plain(queries, docs)


def test_rows_without_id_and_repeated_rows(spark, table_dir):
    docs = [(1, "red cup"), (1, "red cup"), (None, "red cup"), (4, "blue plate")]
    got = found(spark, [(1, "red"), (1, "CUP"), (None, "blue")], docs, table_dir).collect()
    assert sorted((r["rank"], r.doc_id) for r in got) == [(1, 1), (2, 1), (3, None)] and {r.item_id for r in got} == {1}


def test_empty_tables(spark, table_dir):
    assert found(spark, [(1, "red")], [], table_dir).count() == 0
    assert found(spark, [], [(1, "red")], f"{table_dir}/more").count() == 0


def test_sparse_table_answers_every_stretch():
    values = np.random.default_rng(1).integers(0, 9, 70)
    start, end = np.array([(a, b) for a in range(70) for b in range(a + 1, 71)]).T
    assert lexical_search.SparseTable(values, 70).greatest(start, end).tolist() == [
        a + int(values[a:b].argmax()) for a, b in zip(start, end, strict=True)]
