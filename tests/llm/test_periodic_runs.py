"""Runs and collapsed texts against a plain search of all periods."""

from __future__ import annotations

import hashlib

import numpy as np

from shelfwise.llm import periodic_runs

ROWS = "doc_id long, text string, row string, found string"


def plain_runs(words):
    """Every maximal stretch that keeps a period, without those that have a shorter one."""
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(6, 4 * period):
                    runs.setdefault((start, length), period)
                start = i + 1
    # a stretch with a shorter period may reach further than one with its multiple, never less far
    return sorted((s, n, p) for (s, n), p in runs.items())


def plain(text):
    words = (text or "").split()
    runs = plain_runs(words)
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    kept = " ".join(w for i, w in enumerate(words) if i not in gone)
    return runs, kept


def made_texts():
    """Random words of small vocabularies, with repeated parts at random places."""
    rng = np.random.default_rng(4)
    texts = [None, "", "a", " \n", "a a a a a", "a a a a a a", "a b " * 40, "x " * 900, "é b c\n" * 9 + "é"]
    for i in range(200):
        words = [f"w{k}" for k in rng.integers(0, 2 + i % 9 * 40, rng.integers(1, 500))]
        for _ in range(i % 4):
            at, period = rng.integers(0, len(words)), rng.integers(1, 60 + i % 5 * 20)
            part = words[at : at + period]
            words[at:at] = part * int(rng.integers(1, 7)) + part[: rng.integers(0, len(part) + 1)]
        texts.append(" ".join(words))
    return texts


def test_runs_equal_those_of_all_periods(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "r", "f") for i, t in enumerate(texts)], ROWS)
    got = {r.row.doc_id: r.found for r in periodic_runs.with_runs(docs).collect()}
    for i, text in enumerate(texts):
        runs, kept = plain(text)
        assert [tuple(r) for r in got[i].runs] == runs, text
        assert (got[i].n_words, got[i].kept) == (len((text or "").split()), kept)
    assert sum(p > periodic_runs.DIRECT for t in texts for *_, p in plain(t)[0]) > 50


def test_report_names_the_longest_run(spark):
    rows = [(1, "z " + "a b " * 5 + "c " * 10, "", ""), (2, None, None, None), (2, None, None, None), (None, "d " * 6, "", "")]
    got = {r.doc_id: tuple(r)[1:] for r in periodic_runs.run_report(spark.createDataFrame(rows, ROWS)).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got == {
        1: (2, 1, 10, 2, 5000, sha("1,10,2\n11,10,1\n"), sha("z a b c")),
        2: (0, None, None, None, None, sha(""), sha("")),
        None: (1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("d"))}


def test_only_texts_with_runs_change(spark):
    docs = spark.createDataFrame([(1, "a  b\nc", "r", None), (2, "go on " * 9, None, "f"), (3, None, "", "")], ROWS)
    got = periodic_runs.without_repetitions(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(1, "a  b\nc", "r", None), (2, "go on", None, "f"), (3, None, "", "")]
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
