"""Private keys are removed whole. All keys here are made up for the test."""

from __future__ import annotations

from shelfwise.llm import secret_scan

BEGIN, END = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
BODY = "\n".join(["MIIEmadeUp+forThe/Test" + "Ab3/" * 10] * 30 + ["shortEnd=="])


def test_the_key_goes_with_its_begin_line(spark):
    header = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    texts = {
        f"a {BEGIN}\n{BODY}\n{END} b": "a <private_key> b",
        f"a {BEGIN}\n{header}{BODY}\n{END} b": "a <private_key> b",
        f"a {BEGIN}\n{BODY}\nand then prose": "a <private_key>\nand then prose",
        f"a {BEGIN}\n{header}{BODY}": "a <private_key>",
        f"{BEGIN}\n{BODY}\n{BEGIN}\n{BODY}\n{END}": "<private_key>\n<private_key>",
        'k = "' + f"{BEGIN}\n{BODY}".replace("\n", "\\n") + '" # end': 'k = "<private_key>" # end',
        f"secret: {BEGIN}\n{BODY}\n{END} b": "<assign> b",
        f"the line {BEGIN} starts a key": "the line <private_key> starts a key",
        f"{BEGIN}\n{'Ab3/' * 100_000}\n{END}": "<private_key>",
    }
    files = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = secret_scan.new_ledger(spark)
    secret_scan.scan_new(files, path)
    clean = {r.doc_id: r.text for r in secret_scan.without_secrets(files, path).collect()}
    assert [clean[i] for i in range(len(texts))] == list(texts.values())
