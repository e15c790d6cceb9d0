"""The corpus operators on small made-up rows, against plain Python versions of what they return."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import (
    contamination, disclosure, language_model, mixing, near_duplicates, quality, secret_scan, token_files, toxicity, web_archive,
)

DOCS = "doc_id long, text string, lang string, source string, row string, n string"
LONG = " ".join(f"w{i}" for i in range(3000))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, copies, a repeated row, and columns named like the operators' own."""
    prose = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, prose, "en", "a", "r", "n"), (2, prose, "en", "b", "r", "n"), (3, prose + " more", "en", None, None, "n"),
        (4, None, None, None, "r", None), (5, "", "en", "a", "r", "n"), (6, LONG, "en", "a", "r", "n"),
        (7, "the same words again and again " * 12, "en", "a", "r", "n"), (8, "Été à la plage\n", "fr", "b", "r", "n"),
        (9, "short", "en", "b", "r", "n"), (9, "short", "en", "b", "r", "n"),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_quality_keeps_prose_and_drops_short_and_repeating_texts(docs, empty):
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns and ids(kept) == [1, 2, 3, 6]
    assert quality.good_documents(empty).count() == 0


def test_counts_of_a_text():
    text = b"a b\na b\n\n\n# c"
    assert quality.text_counts(text)[:5] == (6, 6, 1, 1, 0)
    assert quality.text_counts(b"1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8")[4] == 16


def test_sketches_of_two_runs_merge(docs):
    sketched = quality.sketches(quality.with_counts(docs))
    assert quality.limits(sketched.union(sketched)).count() == quality.limits(sketched).count()


def test_contamination_finds_windows_and_whole_short_items(spark, docs, empty):
    ten = " ".join(f"WORD{i}" for i in range(20, 31))
    tests = spark.createDataFrame([(1, ten), (2, "la, plage"), (3, None), (4, ""), (None, "w5 w6 w7")], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.hits(docs, tests).collect()}
    assert {k: ([tuple(s) for s in r.spans], sorted(r["items"])) for k, r in found.items()} == {
        **{i: ([(20, 30), (21, 31)], [1]) for i in (1, 2, 3)}, 6: ([(5, 8)], []), 8: ([(2, 4)], [2])}
    assert ids(contamination.without_test_documents(docs, tests)) == [4, 5, 7, 9, 9]
    cut = {r.doc_id: r.text for r in contamination.without_test_passages(docs, tests).collect()}
    assert cut[8] == "Été à\n" and cut[6] == LONG.replace(" w5 w6 w7", "") and cut[4] is None
    assert contamination.hits(empty, tests).count() == 0 and contamination.hits(docs, tests.limit(0)).count() == 0


def test_mix_meets_targets_and_never_takes_a_document_more_than_twice(spark, empty):
    rows = [(i, "x " * (5 + i % 7), "en", "abc"[i % 3], "", "") for i in range(600)]
    made = spark.createDataFrame(rows, DOCS)
    keys = mixing.keyed(made, "doc_id")
    taken = mixing.copies(keys, mixing.source_cuts(keys)).groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("words"), F.first("target").alias("target"), F.max("copies").alias("most"))
    for r in taken.collect():
        assert abs(r.words - r.target) <= 12 and r.most <= 2
    assert ids(mixing.mixed(made)) == ids(mixing.mixed(made))
    assert mixing.mixed(empty).count() == 0


def test_groups_equal_those_of_all_pairs(spark, docs, empty):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(240):
        words = [f"g{i % 6}_{k}" for k in range(80)]
        for at in rng.integers(0, 80, rng.integers(0, 5)):
            words[at] = f"new{rng.integers(1 << 30)}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(w[k : k + 4]) for k in range(77)} for i, t in rows for w in [t.split()]}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = near_duplicates.grouped(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == group
    assert ids(near_duplicates.one_per_group(docs)) == [1, 4, 5, 6, 7, 8, 9]
    assert near_duplicates.one_per_group(empty).count() == 0


def test_only_copies_by_five_word_shingles_are_dropped(spark):
    """Three words of 113 differ: 98 of 122 shingles of four words are common, but 94 of 124 of five."""
    words = [f"w{i}" for i in range(113)]
    other = [f"x{i}" if i in (30, 60, 90) else w for i, w in enumerate(words)]
    pair = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.grouped(pair).collect()} == {1}
    assert ids(near_duplicates.one_per_group(pair)) == [1, 2]
    assert ids(near_duplicates.one_per_group(pair, 4)) == [1]


def test_token_files_round_trip(docs, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, start, want = Tokenizer.from_file(file), 0, []
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        tokens = [*plain.encode(r.text or "", add_special_tokens=False).ids, token_files.END]
        want.append((r.doc_id, start, len(tokens), zlib.crc32(np.array(tokens, "<u4").tobytes())))
        start += len(tokens)
    assert sorted(map(tuple, token_files.tokenized(docs).collect())) == want
    assert token_files.tokenized(empty).count() == 0
    encode = token_files.Encoder(file)
    for text in ("a  b", " a", "a \n b", "it's 9² x_y", "<|endoftext|> a", "中文 á", "\t"):
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_a_word_with_punctuation_takes_the_ids_of_its_letters():
    encode = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    asked, model = [], encode.words.model

    class Recorded:
        def tokenize(self, piece):
            asked.append(piece)
            return model.tokenize(piece)

    encode.words.model = Recorded()
    for text in ("a häuslich", "a häuslich, häuslich. b", "a häuslich; häuslich\nhäuslich, b."):
        assert np.frombuffer(encode(text), "<u4").tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids
    assert len([piece for piece in asked if piece.startswith("\u0120h")]) == 1


def test_words_between_long_white_space_are_encoded_once():
    encode = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    asked, model = [], encode.words.model

    class Recorded:
        def tokenize(self, piece):
            asked.append(piece)
            return model.tokenize(piece)

    encode.words.model = Recorded()
    for text in ("a   häuslich\n\n\n b häuslich", "häuslich häuslich \t häuslich  ", "a\0 häuslich\u2003\u2003\u2003b", "a häuslich\nb"):
        assert np.frombuffer(encode(text), "<u4").tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids
    assert len([piece for piece in asked if piece.startswith("\u0120h")]) == 1


def test_texts_encoded_together_have_the_ids_of_each_alone():
    encode = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", "中文" * 100, "one two,\ntwo", "two   two", " ", "<|endoftext|> two", "\ntwo two\n", "", "a\0b two"]
    plain = encode.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode.together(texts)] == [t.ids for t in plain]
    assert encode.together([]) == []
    assert max(map(len, encode.words)) <= token_files.LONGEST


def test_toxicity_tells_held_out_texts_apart(spark):
    rng = np.random.default_rng(2)
    words = lambda: [f"t{k}" for k in rng.integers(0, 300, 40)]
    texts = [" ".join(words() + ["nastyword"] * (i % 4 == 0)) for i in range(800)]
    machine = toxicity.fit([toxicity.terms_of(t.encode()) for t in texts[:600]], np.array([int(i % 4 == 0) for i in range(600)]))
    scores = machine.scores([t.encode() for t in texts[600:]])
    assert np.mean((scores >= 0.5) == [i % 4 == 0 for i in range(600, 800)]) > 0.95
    assert 0 <= machine.scores([b""])[0] <= 1


def test_archive_stores_equal_payloads_once_and_long_ones_in_chunks(spark, table_dir):
    long = "é<p>" * 600_000
    rows = [(1, "http://a.example", long), (2, None, long), (3, "http://b.example/\r\nX: y", "short"), (4, "", "short"), (5, "u", None)]
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{table_dir}/archive")
    chunks = spark.read.parquet(f"{table_dir}/archive")
    assert chunks.agg(F.max(F.octet_length("data"))).first()[0] <= web_archive.CHUNK
    got = {r.page_id: tuple(r)[1:] for r in web_archive.read_archive(spark, f"{table_dir}/archive").collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    size = len(long.encode())
    assert got == {1: (size, digest(long), "response", None), 2: (size, digest(long), "revisit", 1),
                   3: (5, digest("short"), "response", None), 4: (5, digest("short"), "response", None), 5: (0, digest(""), "response", None)}


def test_language_model_counts_and_scores(docs):
    got = {r.doc_id: r for r in language_model.scored(docs, F.col("doc_id") == 3).collect()}
    counts = Counter(w for r in docs.collect() if r.doc_id != 3 for w in language_model.tokens((r.text or "").encode()))
    total, distinct = sum(counts.values()), len(counts)
    for r in docs.collect():
        words = language_model.tokens((r.text or "").encode())
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        x = got[r.doc_id]
        assert (x.n_tokens, x.n_known, x.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert abs(x.base_score - base) < 1e-6 * abs(base) and x.score < 0


def test_ledger_scans_a_content_once_for_each_rule_version(spark):
    """The credentials are made up for the test."""
    rows = [(1, 'x password = "abc123"'), (2, 'x password = "abc123"'), (3, "token: ab"), (4, None), (5, "é " + "0a" * 12)]
    files = spark.createDataFrame(rows, "doc_id long, text string")
    path = secret_scan.new_ledger(spark)
    secret_scan.scan_new(files, path)
    assert spark.read.parquet(path).count() == 4
    secret_scan.scan_new(files, path)
    assert spark.read.parquet(path).count() == 4
    found = {r.row.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.findings(files, path).collect()}
    assert found == {1: [("assign", 2, 20)], 2: [("assign", 2, 20)], 3: [], 4: [], 5: [("hex", 2, 26)]}
    clean = {r.doc_id: r.text for r in secret_scan.without_secrets(files, path).collect()}
    assert clean[1] == 'x <assign>"' and clean[4] is None


def test_words_that_disclose_an_address_are_marked(spark):
    """The people and addresses are made up for the test."""
    near = [(i, f"page {'one two six ten'.split()[i]} ask{'abcd'[i] * 4} zebulon jo@a.example.com now") for i in range(4)]
    rows = [*near, (7, "ask zebulon today"), (8, "now page today"), (9, None), (10, "call +1 (202) 555-0100 or 4111 1111 1111 1111")]
    rows += [(i, f"now page {i}") for i in range(11, 15)]
    rows = [(i, t.replace(" zebulon jo", f" zebulon {'wxyz'[i]} jo") if i < 4 else t) for i, t in rows]
    files = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in disclosure.sanitised(files).collect()}
    assert clean[7] == "ask someone today" and clean[8] == "now page today" and clean[9] is None
    assert clean[10] == "call <phone> or <card>" and "<email>" in clean[0]
