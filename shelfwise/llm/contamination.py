"""Find and remove passages of test items in training documents.

Test items become windows of ten normalised words. Every window holds a whole
aligned block of half its length, wherever it starts, so it is enough to look
up one block hash in five words instead of one window a word: the document's
blocks are matched against the hash set of the items' blocks, which Spark
broadcasts while it is small, and only the windows around a match are
compared word by word.

Defined cases: a null or empty text has no words and no hits; a test item of
fewer than ten words is one window; an item without words matches nothing; an
item without id marks its words as hit but can't be listed; repeated rows get
equal results. Documents are told apart by id and text, so a repeated id is
no problem. Columns of the input may have any names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import ascii_lower, digest_of, saved, table

WINDOW = 10
#: Words are ASCII letters and digits, and every other character from 0x80 on.
WORD = r"[a-z0-9\x80-\x{10FFFF}]+"
#: One character of a word in a text that still has its capitals, and one between words.
LETTER, GAP = r"[a-zA-Z0-9\x80-\x{10FFFF}]", r"[^a-zA-Z0-9\x80-\x{10FFFF}]"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0))


def _gram(words: Column, start: Column, length: Column | int) -> Column:
    """``length`` words from the zero-based ``start``, joined by spaces."""
    return F.array_join(F.slice(words, start + 1, length), " ")


def block_length(window: int) -> int:
    """The longest block that lies whole and aligned in every window of this length."""
    return (window + 1) // 2


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct ``(item_id, length, gram)``: all windows of every test item."""
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(0), F.size("words") - length)
    return (
        items.withColumn("length", length)
        .withColumn("grams", F.transform(starts, lambda i: _gram(F.col("words"), i, F.col("length"))))
        .select("item_id", "length", F.explode_outer("grams").alias("gram"))
        .distinct()
    )


def _blocks(words: Column, size: int, longest: int) -> Column:
    """The aligned blocks of ``size`` words, each with its hash and all words that a window around it can hold."""
    before = longest - size

    def block(i: Column) -> Column:
        start = F.greatest(i * size - before, F.lit(0))
        return F.struct(
            F.lit(size).alias("size"),
            F.xxhash64(_gram(words, i * size, size)).alias("hash"),
            (i * size).alias("at"),
            start.alias("start"),
            _gram(words, start, i * size + longest - start).alias("around"),
        )

    count = F.floor(F.size(words) / size).cast("int")
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1), block))


def hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document with a test passage: ``doc_id``, ``text_hash``, ``spans`` of word positions (end exclusive), ``items``."""
    windows = saved(item_windows(benchmark), "test-windows")
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())  # ten values at most
    longest = {block_length(n): n for n in lengths}
    size = F.floor((F.col("length") + 1) / 2).cast("int")
    inner = F.transform(
        F.sequence(F.lit(0), F.col("length") - size), lambda i: F.xxhash64(_gram(F.split("gram", " "), i, size)))
    seeds = saved(windows.select(size.alias("size"), F.explode_outer(inner).alias("hash")).distinct(), "test-blocks")

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
    blocks = F.concat(*[F.coalesce(_blocks(F.col("words"), s, n), F.array()) for s, n in longest.items()]) if longest else (
        F.array(F.struct(F.lit(0).alias("size"), F.lit(0).cast("long").alias("hash"), F.lit(0).alias("at"),
                         F.lit(0).alias("start"), F.lit("").alias("around"))))
    found = (
        texts.withColumn("blocks", blocks)
        # outer: for a plain explode Spark also filters on the array's size, which computes it a second time
        .select("doc_id", "text_hash", F.explode_outer("blocks").alias("b"))
        .select("doc_id", "text_hash", "b.*")
        .join(seeds, ["size", "hash"], "left_semi")
    )

    around = F.split("around", " ")

    def near(length: int) -> Column:
        """The windows of this length around the block."""
        first = F.greatest(F.col("at") - length + F.col("size"), F.lit(0)) - F.col("start")
        last = F.least(F.col("at") - F.col("start"), F.size(around) - length)
        windows_at = F.transform(F.sequence(first, F.greatest(last, first)), lambda i: F.struct(
            (F.col("start") + i).alias("start"), (F.col("start") + i + length).alias("end"),
            _gram(around, i, length).alias("gram")))
        return F.when((F.col("size") == block_length(length)) & (last >= first), windows_at)

    none = F.array().cast("array<struct<start:int,end:int,gram:string>>")
    candidates = found.withColumn("near", F.concat(none, *[F.coalesce(near(n), none) for n in lengths]))
    return (
        candidates.select("doc_id", "text_hash", F.explode_outer("near").alias("w"))
        .select("doc_id", "text_hash", F.struct("w.start", "w.end").alias("span"), "w.gram")
        .join(windows.select("gram", "item_id"), "gram")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("span").alias("spans"), F.collect_set("item_id").alias("items"))
        .withColumn("spans", F.array_sort("spans"))
    )


def _covered(spans: Column) -> Column:
    """Words in the union of sorted spans."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))
    step = lambda a, x: F.struct(
        F.greatest(a["upto"], x["end"]).alias("upto"),
        (a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(a["upto"], x["start"]))).alias("n"))
    return F.aggregate(spans, start, step, lambda a: a["n"])


def _matched(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    found = found.withColumnsRenamed({"doc_id": "of_id", "text_hash": "of_hash"})
    same = docs["row.doc_id"].eqNullSafe(found.of_id) & (docs.text_hash == found.of_hash)
    return docs.join(found, same, how)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, hit words and matching test items of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = hits(docs, table(spark, tables_dir, "benchmark"))
    rows = docs.select(
        F.struct("doc_id").alias("row"), F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(LETTER + "+")), F.lit(0)).cast("long").alias("n_words"))
    items = F.array_sort(F.transform(F.coalesce("items", F.array().cast("array<bigint>")), lambda i: i.cast("string")))
    n_hit = F.coalesce(_covered(F.col("spans")), F.lit(0).cast("long"))
    return _matched(rows, found, "left").select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        digest_of(items).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def without_test_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no test passage."""
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    return _matched(rows, hits(docs, benchmark), "left_anti").select("row.*")


def without_test_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All rows of ``docs``, with the words of test passages, and what stands before each, cut from ``text``."""
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    pieces = F.regexp_extract_all("row.text", F.lit(f"{GAP}*{LETTER}+"), F.lit(0))
    start = F.struct(F.lit(0).alias("upto"), F.array().cast("array<string>").alias("kept"))
    step = lambda a, x: F.struct(
        F.greatest(a["upto"], x["end"]).alias("upto"),
        F.concat(a["kept"], F.slice(F.col("pieces"), a["upto"] + 1, F.greatest(x["start"] - a["upto"], F.lit(0)))).alias("kept"))
    rest = F.aggregate("spans", start, step, lambda a: F.concat(
        a["kept"], F.slice(F.col("pieces"), a["upto"] + 1, F.size("pieces"))))
    cut = F.concat(F.array_join(rest, ""), F.regexp_extract("row.text", f"{GAP}*$", 0))
    found = _matched(rows, hits(docs, benchmark), "left").withColumn("pieces", F.when(F.col("spans").isNotNull(), pieces))
    text = F.when(F.col("spans").isNotNull(), cut).otherwise(F.col("row.text"))
    return found.select(F.col("row").withField("text", text).alias("row")).select("row.*")
