"""Pages of two variants of a template, alike but not near duplicates."""

from __future__ import annotations

from shelfwise.llm import near_duplicates


def pages(n):
    """Three quarters of a page are its variant's, the rest is its own; every tenth page has a near copy."""
    rows = []
    for i in range(n):
        words = [f"t{k}" for k in range(110)] + [f"v{i % 2}_{k}" for k in range(40)] + [f"p{i}_{k}" for k in range(50)]
        rows.append((i, " ".join(words)))
        if i % 10 == 0:
            rows.append((n + i, " ".join([*words[:-1], "other"])))
    return rows


def test_pairs_grow_with_the_pages_not_with_their_square(spark, monkeypatch):
    made: dict[str, int] = {}
    keep = near_duplicates.saved

    def counted(df, name, **options):
        table = keep(df, name, **options)
        made[name] = table.count()
        return table

    monkeypatch.setattr(near_duplicates, "saved", counted)
    pairs = []
    for n in (200, 400):
        docs = spark.createDataFrame(pages(n), "doc_id long, text string")
        groups = {r.doc_id: r.component_id for r in near_duplicates.grouped(docs).collect()}
        assert groups == {i: i % n if i >= n else i for i, _ in pages(n)}
        pairs.append(made["rest-pairs"] + made["hub-pairs"])
    assert pairs[1] < 3 * pairs[0]
