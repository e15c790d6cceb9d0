"""Names that stand beside an address disclose it. All people and addresses are made up for the test."""

from __future__ import annotations

from shelfwise.llm import disclosure


def cleaned(spark, texts):
    files = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.text for r in disclosure.sanitised(files).collect()}


def test_a_name_always_right_before_the_address_is_found(spark):
    topics = ["rivers run", "taxes rise", "trains stop", "winters end"]
    texts = [f"{t} {'and so on ' * 12} Quillon Bo bo@a.example.com {'and so on ' * 12}" for t in topics]
    texts = [t.replace("so on  Q", f"so {topics[i]} Q") for i, t in enumerate(texts)]
    texts += ["Ute email: u@b.example.com is new", "ask email: u@b.example.com Ute", "Ute said email: u@b.example.com"]
    texts += [f"and so on, email {i}" for i in range(12)]
    copied = f"{'and so on ' * 12} Vandermeer email: v@c.example.com {'and so on ' * 12}"
    texts += [f"copy {i} {copied}" for i in range(6)]
    texts += ["Bo met Quillon", "Ute left", "Vandermeer left"]
    clean = cleaned(spark, texts)
    assert [clean[i] for i in range(len(texts) - 3, len(texts))] == ["someone met someone", "someone left", "Vandermeer left"]
