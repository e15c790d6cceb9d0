"""Near duplicates among rows whose ids are missing or repeated."""

from __future__ import annotations

from shelfwise.llm import near_duplicates


def test_different_texts_never_replace_each_other(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (None, text("b") + " more"), (None, None), (None, " "),
            (1, text("c")), (1, text("d")), (1, text("d")), (None, text("d")), (2, ""), (2, "")]
    kept = near_duplicates.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r.doc_id or 0, (r.text or "").split(" ")[0]) for r in kept)
    assert found == [(0, ""), (0, ""), (0, "a0"), (0, "b0"), (1, "c0"), (1, "d0"), (2, "")]
