"""A source that is largely junk doesn't set its own limits."""

from __future__ import annotations

from shelfwise.llm import quality


def test_junk_in_a_third_of_a_source_is_dropped(spark):
    """The texts are made up for the test; the junk has a symbol for each word."""
    text = lambda i, symbol="": " ".join(f"w{i}x{k}{symbol}" for k in range(30))
    listed = lambda i: " ".join(f"{'* ' if k % 5 == 0 else ''}w{i}x{k}" for k in range(30))
    rows = [(i, text(i, "#" if i % 10 < 4 else ""), "en", "bad") for i in range(2000)]
    rows += [(i, text(i), "en", "good") for i in range(2000, 2200)] + [(i, listed(i), "en", "lists") for i in range(2200, 2400)]
    rows += [(i, text(i, "#"), "en", "small and bad") for i in range(2400, 2410)]
    kept = quality.good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(2400) if i >= 2000 or i % 10 >= 4]


def test_small_sources_set_no_limit_for_a_large_one(spark):
    """Twelve sources of five documents of prose beside one whose tables are full of marks."""
    prose = lambda i: " ".join(f"word{i}x{k}" for k in range(60))
    rows = [(i, prose(i), "en", f"small{i % 12}") for i in range(60)]
    rows += [(100 + i, " | ".join(f"{i}.{k} ; {k}" for k in range(40)), "en", "tables") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert quality.good_documents(docs).count() == len(rows)


def test_sources_that_lose_most_are_named(spark):
    rows = [((i, "en", "ab"[i % 2]), False, i % 2 == 0 or i < 8) for i in range(40)]
    verdicts = spark.createDataFrame(rows, "row struct<doc_id:long,lang:string,source:string>, base_failed boolean, kept boolean")
    assert [tuple(r) for r in quality.losing_sources(verdicts).collect()] == [("en", "b", 20, 4)]
