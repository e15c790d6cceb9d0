"""Personal data in texts with long unbroken runs, and against a plain search. All addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import re
import time

import numpy as np

from shelfwise.llm import disclosure

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else True,
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def test_spans_and_counts_equal_those_of_a_plain_search(spark, table_dir):
    rng = np.random.default_rng(7)
    parts = ["jo@a.example.com", "_x@b.example", "1.2.3.4", "300.1.1.1", ".", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (202) 555-0100",
             "+12", " ", "\n", "é", "x", "@", "-", "7", "0012.3.4.5", "😀", "a@b"]
    rows = [(i, "".join(rng.choice(parts, rng.integers(0, 40)))) for i in range(400)] + [(900, None), (901, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{table_dir}/documents.parquet")
    got = {r.doc_id: r for r in disclosure.document_personal_data(spark, table_dir).collect()}
    for doc_id, text in rows:
        spans = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        r = got[doc_id]
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in PLAIN]


def test_long_runs_take_no_longer(spark):
    text = "a" * 1_000_000 + " jo@a.example.com " + "1" * 1_000_000 + " 1.2.3.4"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    disclosure.entities(docs.limit(0)).count()
    begin = time.monotonic()
    (row,) = disclosure.entities(docs).collect()
    assert [s.kind for s in row.found] == ["email", "ip"] and time.monotonic() - begin < 20
