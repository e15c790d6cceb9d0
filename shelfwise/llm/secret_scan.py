"""Find secrets in every version of every file, scanning each content once.

A ledger names contents by their SHA-256 and records which version of which
rule has scanned them, and what it found. A run scans only contents that some
current rule hasn't seen yet, appends them to the ledger, and joins the
findings back to all paths and versions with that content. A copied file, or
one that came back to an earlier state, costs nothing; a changed rule scans
again, but only for itself.

Defined cases: a null text is empty; repeated rows each get the findings; a
row without id is scanned like any other; an empty ledger folder is a first
run. Columns of the input may have any names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType

from shelfwise.llm.common import digest_of, table
from shelfwise.llm.text_spans import listed, matches, named, replaced
from shelfwise.session import work_dir


@dataclass(frozen=True)
class Rule:
    """A pattern; ``least`` is the shortest value, of group ``group``, that counts."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"

    def spans(self, text: Column) -> Column:
        found = matches(text, self.pattern)
        if self.least:
            found = F.filter(found, lambda s: F.length(F.regexp_extract(s["value"], self.pattern, self.group)) >= self.least)
        return found


#: A private key from its BEGIN line to its END line. If that is missing, the key reaches over the header lines and as
#: far as base64 fills whole lines or long runs. Line breaks may be written as in a string literal.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nr])++[A-Za-z][A-Za-z0-9-]*+:\x20[^\r\n\\]*+)*+"
    r"""(?:(?:[\s"'>,]|\\[nr])*+(?:[A-Za-z0-9+/]{40,}+={0,2}+|[A-Za-z0-9+/]++={0,2}+(?=[\x20\t]*+(?:[\r\n"'\\]|\z))))*+)"""
)

#: Base rules first. Where a match must have some length, a run that is too short is never found again from
#: its middle, so the length can stand in the pattern; only in ``assign`` it must be tested afterwards.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{24,}"),
    Rule("private_key", 2, PRIVATE_KEY),
    Rule("web_token", 1, r"\beyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", 1, r"\bgh[opsu]_[A-Za-z0-9]{36,}"),
)
BASE = ("assign", "access", "hex")

_SPAN = StructType([StructField("order", IntegerType()), StructField("kind", StringType()),
                    StructField("start", IntegerType()), StructField("end", IntegerType())])
LEDGER = StructType([StructField("blob", BinaryType()), StructField("rules", ArrayType(StringType())),
                     StructField("spans", ArrayType(_SPAN))])


def blob_of(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(path)


def scan_new(versions: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the contents of ``versions(doc_id, text)`` that the ledger at ``path`` lacks for some rule, and append them."""
    spark = versions.sparkSession
    keys = F.array(*[F.lit(r.key) for r in rules])
    seen = _ledger(spark, path).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    texts = versions.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), blob_of(F.col("text")).alias("blob"))
    # one row speaks for all with its content; chosen from ids and hashes, so that only its text moves
    chosen = texts.groupBy("blob").agg(F.min("doc_id").alias("of")).join(seen, "blob", "left").withColumn(
        "due", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>")))).filter(F.size("due") > 0)
    due = texts.join(chosen.select(F.col("blob").alias("due_blob"), "of", "due"),
                     (F.col("blob") == F.col("due_blob")) & F.col("doc_id").eqNullSafe(F.col("of")))
    none = F.array().cast(ArrayType(_SPAN))
    found = [F.when(F.array_contains("due", r.key), named(r.spans(F.col("text")), r.kind, i)).otherwise(none)
             for i, r in enumerate(rules)]
    due.select("blob", F.col("due").alias("rules"), F.concat(*found).alias("spans")).write.mode("append").parquet(path)


def findings(versions: DataFrame, path: str, rules: tuple[Rule, ...] = RULES, keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """``row``, with the columns in ``keep``, and ``spans`` for every row of ``versions``, from the ledger."""
    current = {r.kind: r.key for r in rules}
    # a row of the ledger holds the spans of the rules it names; those of outdated versions don't count
    valid = lambda s: F.arrays_overlap("rules", F.array(*[F.when(s["kind"] == k, F.lit(v)).otherwise(F.lit("")) for k, v in current.items()]))
    found = _ledger(versions.sparkSession, path).filter(F.size("spans") > 0).select(
        F.col("blob").alias("found_blob"), F.explode(F.filter("spans", valid)).alias("span"))
    found = found.groupBy("found_blob").agg(F.collect_set("span").alias("spans"))
    rows = versions.select(F.struct(*keep).alias("row"), blob_of(F.col("text")).alias("blob"))
    return rows.join(found, F.col("blob") == F.col("found_blob"), "left").select(
        "row", F.coalesce("spans", F.array().cast(ArrayType(_SPAN))).alias("spans"))


def new_ledger(spark: SparkSession) -> str:
    """An empty ledger in the shared work folder."""
    path = f"{work_dir(spark, 'secret-ledger')}/ledger"
    spark.createDataFrame([], LEDGER).write.parquet(path)
    return path


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, scanned into a new ledger."""
    docs, path = table(spark, tables_dir, "documents").select("doc_id", "text"), new_ledger(spark)
    scan_new(docs, path)
    rows = findings(docs, path, keep=("doc_id",))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return rows.select("row.doc_id", *map(count, BASE), digest_of(listed(base, "start", "order")).alias("base_sha256"),
                       F.array_join(listed(F.col("spans"), "start", "order"), ",").alias("spans"))


def without_secrets(versions: DataFrame, path: str) -> DataFrame:
    """All rows with their secrets replaced by the kind in angle brackets."""
    text = replaced(F.col("row.text"), F.col("spans"), lambda kind: F.concat(F.lit("<"), kind, F.lit(">")))
    text = F.when(F.size("spans") > 0, text).otherwise(F.col("row.text"))
    return findings(versions, path).select(F.col("row").withField("text", text).alias("row")).select("row.*")
