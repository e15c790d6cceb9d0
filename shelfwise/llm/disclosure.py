"""Find personal data, and the words that give a person away without it.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Removing
them isn't enough where a rare word, a name or a nickname, stands beside the
same address again and again: whoever reads the word knows the address. How
much a word reveals is estimated from the corpus. For an entity that occurs in
several different contexts, every word near it is a candidate; its disclosure
is the share of the word's documents in which it stands near the entity, which
is the probability of the entity given the word. Words at or above
``DISCLOSES`` are marked wherever they occur.

Copies of a passage are no evidence: a word counts only if it stands near the
entity in several different surroundings, and equal texts count once.

Defined cases: a null or empty text has no spans; spans of different kinds may
overlap; repeated rows get equal results. Columns of the input may have any
names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import digest_of, saved, table
from shelfwise.llm.text_spans import listed, matches, named, replaced

#: Possessive quantifiers match the same texts here, without a stack that grows with the match. Nothing matches from the
#: middle of a run of letters or digits if it doesn't from its start, so only starts are tried: long runs take no longer.
#: An address can also begin right where the one before ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without a match of this cheaper pattern has no valid one of the kind.
LIKELY = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}
KINDS = (*PATTERNS, "term")

#: Characters on each side of an entity in which words count as near, the least surroundings and the least disclosure.
NEAR, LEAST_SURROUNDINGS, DISCLOSES = 80, 3, 0.5
#: Names can be as short as two letters.
TERM = r"\p{L}{2,}"


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the check sum: from the right, every second one is doubled and its digits are added."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        # four digits after leading zeros are over 255 anyway, and a longer number wouldn't fit
        return F.forall(F.split(value, r"\."), lambda p: p.rlike("^0*[0-9]{1,3}$") & (F.substring(p, -3, 3).cast("int") <= 255))
    if kind == "card":
        return F.length(digits).between(16, 19) & _luhn(digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _entities(text: Column, kind: str) -> Column:
    found = F.filter(matches(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
    found = F.transform(found, lambda s: F.struct(
        F.lit(KINDS.index(kind)).alias("order"), F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["value"].alias("value"),
        # one character more than is near shows whether the outermost word is cut
        F.substring(text, F.greatest(s["start"] - NEAR - 1, F.lit(0)) + 1, F.least(s["start"], F.lit(NEAR + 1))).alias("before"),
        F.substring(text, s["end"] + 1, NEAR + 1).alias("after")))
    return F.when(F.regexp_like(text, F.lit(LIKELY[kind])), found)


def entities(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, found`` of the documents with personal data: the spans with their values and surroundings."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    kinds = [_entities(F.col("text"), k) for k in PATTERNS]
    found = F.flatten(F.array_compact(F.array(*kinds)))
    return rows.select("doc_id", "text_hash", found.alias("found")).filter(F.size("found") > 0).distinct()


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def disclosing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``term, doc_id, text_hash``: the terms that disclose an entity, and the documents they occur in."""
    whole = lambda side, cut: F.when(F.length(side) > NEAR, F.regexp_replace(side, cut, "")).otherwise(F.col(side))
    near = found.dropDuplicates(["text_hash"]).select("text_hash", F.explode("found").alias("e")).select("text_hash", "e.value", "e.before", "e.after")
    near = near.select("text_hash", "value", F.concat_ws(" ", whole("before", r"^\p{L}+"), whole("after", r"\p{L}+$")).alias("around"))
    near = near.withColumn("surroundings", F.xxhash64(F.lower("around")))
    varied = near.groupBy("value").agg(F.countDistinct("surroundings").alias("n")).filter(F.col("n") >= LEAST_SURROUNDINGS)
    beside = near.join(varied.select("value"), "value").select("text_hash", "value", "surroundings", F.explode(_terms(F.col("around"))).alias("term"))
    beside = beside.groupBy("term", "value").agg(
        F.countDistinct("text_hash").alias("both"), F.countDistinct("surroundings").alias("n")).filter(F.col("n") >= LEAST_SURROUNDINGS)
    beside = saved(beside, "terms-near-entities")

    # equal texts count once together; what counts is aggregated before any join, as common words stand near some entity, too
    copies = docs.groupBy(F.xxhash64("text").alias("copied")).agg(F.count("*").alias("copies")).filter("copies > 1")
    copies = saved(copies, "copied-texts")
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _terms(F.coalesce("text", F.lit(""))).alias("terms"))
    documents = words.join(copies, F.col("text_hash") == F.col("copied"), "left").select(
        F.explode_outer("terms").alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("share"))
    documents = documents.groupBy("term").agg(F.round(F.sum("share")).alias("documents"))
    telling = beside.join(documents, "term").filter(F.col("both") >= DISCLOSES * F.col("documents")).select("term").distinct()
    # outer: a plain explode would have the words extracted twice
    places = words.select("doc_id", "text_hash", F.explode_outer("terms").alias("term"))
    return places.join(saved(telling, "telling-words"), "term", "left_semi")


def personal_spans(docs: DataFrame) -> DataFrame:
    """``row`` and ``spans`` for every row: personal data and the terms that disclose it."""
    found = saved(entities(docs), "personal-data")
    terms = disclosing_terms(docs, found).groupBy("doc_id", "text_hash").agg(F.collect_set("term").alias("terms"))
    terms = saved(terms, "telling-terms")

    def keyed(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed({"doc_id": f"{prefix}_id", "text_hash": f"{prefix}_hash"})

    def same(prefix: str) -> Column:
        return F.col("doc_id").eqNullSafe(F.col(f"{prefix}_id")) & (F.col("text_hash") == F.col(f"{prefix}_hash"))

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    placed = texts.join(keyed(terms, "t"), same("t")).select(
        "doc_id", "text_hash", named(matches(F.col("text"), pattern), "term", len(PATTERNS)).alias("places")).distinct()

    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    plain = F.transform("found", lambda s: F.struct(s["order"], s["kind"], s["start"], s["end"]))
    none = F.array().cast("array<struct<order:int,kind:string,start:int,end:int>>")
    found = found.select("doc_id", "text_hash", plain.alias("found"))
    rows = rows.join(keyed(found, "f"), same("f"), "left").join(keyed(placed, "p"), same("p"), "left")
    return rows.select("row", F.concat(F.coalesce("found", none), F.coalesce("places", none)).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data and disclosing terms in every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = personal_spans(docs)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return rows.select("row.doc_id", *map(count, PATTERNS), digest_of(listed(base, "order", "start")).alias("base_sha256"),
                       F.array_join(listed(F.col("spans"), "order", "start"), ",").alias("spans"))


def sanitised(docs: DataFrame) -> DataFrame:
    """All rows with personal data replaced by its kind, and disclosing terms by a general word."""
    mark = lambda kind: F.when(kind == "term", F.lit("someone")).otherwise(F.concat(F.lit("<"), kind, F.lit(">")))
    text = F.when(F.size("spans") > 0, replaced(F.col("row.text"), F.col("spans"), mark)).otherwise(F.col("row.text"))
    return personal_spans(docs).select(F.col("row").withField("text", text).alias("row")).select("row.*")
