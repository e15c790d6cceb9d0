"""Removed passages against a plain comparison of all windows."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwise.llm import repeated_passages

ROWS = "doc_id long, text string, row string, spans string"


def plain(docs):
    """``doc_id, n_words, n_removed, kept`` of every row."""
    first: dict = {}
    split = [(i, (t or "").split()) for i, t in docs]
    for i, words in split:
        for k in range(len(words) - 12):
            if i is not None:
                window = tuple(words[k : k + 13])
                first[window] = min(i, first.get(window, i))
    rows = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - 12):
            if i is not None and first[tuple(words[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        rows.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(rows, key=str)


def made_documents():
    """Texts with common passages of 10 to 40 words, copies, near copies and one passage that most of them share."""
    rng = np.random.default_rng(3)
    word = lambda n: [f"w{k}" for k in rng.integers(0, 900, n)]
    passages, notice = [word(rng.integers(10, 40)) for _ in range(30)], word(25)
    texts = []
    for i in range(400):
        words = word(rng.integers(1, 120))
        for _ in range(i % 4):
            at = rng.integers(0, len(words))
            words[at:at] = passages[rng.integers(30)][rng.integers(0, 9) :]
        if i % 3:
            words += [*notice, *word(3)]
        texts.append(" ".join(words))
        if i % 10 == 9:
            other = texts[rng.integers(i)].split()
            other[len(other) // 2] = "new"
            texts += [texts[rng.integers(i)], " ".join(other)]
    order = rng.permutation(len(texts)).tolist()
    docs = list(zip(order, texts, strict=True))
    return docs + [(900, None), (901, ""), (902, "a b c"), (902, texts[5]), (902, texts[5]), (None, texts[5]), (903, "é " * 3000)]


@pytest.mark.parametrize("frequent", [repeated_passages.FREQUENT, 20])
def test_removed_words_equal_those_of_all_windows(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    docs = made_documents()
    made = spark.createDataFrame([(*d, "r", "s") for d in docs], ROWS)
    got = repeated_passages.with_passages_cut(made, "doc_id").select("row.doc_id", "cut.*").collect()
    assert sorted(map(tuple, got), key=str) == plain(docs)


def test_only_texts_with_repeated_passages_change(spark):
    long = "\n".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(2, f"so:  {long}", "r", None), (1, long, None, "s"), (3, "a\nb", "", "")], ROWS)
    got = repeated_passages.without_repeated_passages(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(1, long, None, "s"), (2, "so:", "r", None), (3, "a\nb", "", "")]
    assert repeated_passages.without_repeated_passages(docs.limit(0)).count() == 0


def test_automaton_measures_every_match():
    rng = np.random.default_rng(6)
    texts = [rng.integers(0, 3, 40).tolist() for _ in range(5)]
    automaton = repeated_passages.SuffixAutomaton()
    for text in texts:
        automaton.add(text)
    probe = rng.integers(0, 3, 200).tolist()
    parts = {tuple(t[a:b]) for t in texts for a in range(40) for b in range(a, 41)}
    want = [max(n for n in range(end + 1) if tuple(probe[end - n : end]) in parts) for end in range(1, 201)]
    assert list(automaton.matches(probe)) == want
