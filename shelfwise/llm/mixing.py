"""Mix sources to target weights.

Every source has a target in words. The documents of a source are taken in
whole epochs first; what is left of the target is filled by weighted sampling
without replacement after Efraimidis and Spirakis: a document's key is an
exponential variate divided by its quality weight, and the documents with the
smallest keys are taken until their words reach the rest.

No source is ever sorted whole. Keys fall into ``SLICES`` ranges; the words of
each range are summed, and only the one range in which a source's budget ends
is put in order. A source that holds a third of all documents costs one task
a few thousandth of its rows.

Defined cases: a null or empty text has size 0 and takes nothing; a null
source is a source of its own, last in order; keys come from a hash of id and
text, so that reruns agree, and equal documents tie without harm; a source
without words has target 0. Columns of the input may have any names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import WORD, saved, table

#: Weights of the sources in order, repeating, and the words of the mix as a share of all words.
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
#: No source is repeated more often than this.
MOST_EPOCHS = 2.0
SLICES = 4096
SEED = 20


def quality_weight(text: Column, words: Column) -> Column:
    """From 1 for running text down to 0.05, falling with the symbols a word."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0))
    return F.greatest(F.lit(0.05), 1.0 / (1.0 + 5.0 * symbols / F.greatest(words, F.lit(1))))


def keyed(docs: DataFrame, *keep: str) -> DataFrame:
    """``row``, ``source``, ``size`` in words and the sampling key ``order_key``."""
    row = F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns])
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id", "text"), 11)
    uniform = (bits + 0.5) / float(2**53)
    return (
        docs.select(row.alias("row"), "source", size.alias("size"), uniform.alias("u"), F.col("text").alias("of_text"))
        .withColumn("order_key", -F.log("u") / quality_weight(F.col("of_text"), F.col("size")))
        .drop("u", "of_text")
    )


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` from one row per source with ``source_size``.

    Targets share ``SHARE`` of all words by weight. A source whose target
    would exceed ``MOST_EPOCHS`` times its size stops there, and the others
    share the excess: in order of size per weight, the sources up to some
    point are full, and one common level per unit of weight serves the rest.
    The table has one row per source, so its windows stay small.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    place = (F.row_number().over(in_order) - 1) % len(WEIGHTS)
    most = MOST_EPOCHS * F.col("source_size")
    by_need = Window.orderBy("need", F.col("source").isNull(), "source")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", F.element_at(weights, (place + 1).cast("int")))
        .withColumn("need", most / F.col("weight"))
        .withColumn("full_before", F.coalesce(F.sum(most).over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (SHARE * F.sum("source_size").over(everything) - F.col("full_before")) / F.col("weight_left"))
        # the first source that the level does not fill sets the level for all behind it
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("need"), F.struct("need", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least(most, F.col("level") * F.col("weight")).alias("target"))
    )


def _slice(key: Column) -> Column:
    """Keys are near exponential, so this spreads them evenly; it keeps their order."""
    return F.floor((1.0 - F.exp(-key / 2.0)) * SLICES).cast("int")


def _of_source(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    right = right.withColumnRenamed("source", "of")
    return left.join(right, left.source.eqNullSafe(right.of), how).drop("of")


def source_cuts(rows: DataFrame) -> DataFrame:
    """Per source its target, the whole ``epochs`` in it, and where the sampled rest ends: in slice ``last``, at key ``cut``.

    ``rows`` are those of ``keyed``; they are read twice.
    """
    rows = rows.select("source", "size", "order_key", _slice(F.col("order_key")).alias("slice"))
    slices = saved(rows.groupBy("source", "slice").agg(F.sum("size").alias("words")), "mix-slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")))
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    targets = saved(targets.withColumn("epochs", epochs), "mix-targets")
    rest = F.col("target") - F.col("epochs") * F.col("source_size")

    upto = Window.partitionBy("source").orderBy("slice")
    before = F.sum("words").over(upto) - F.col("words")
    ends = _of_source(slices.withColumn("before", before), targets.withColumn("rest", rest)).filter(
        (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
    ends = saved(ends.select("source", F.col("slice").alias("last"), "before", "rest"), "mix-ends")

    in_order = Window.partitionBy("source").orderBy("order_key", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2
    taken = _of_source(rows, ends, "inner").filter(F.col("slice") == F.col("last")).withColumn("middle", middle)
    cuts = taken.filter(F.col("middle") <= F.col("rest")).groupBy("source").agg(F.max("order_key").alias("cut"))
    return saved(_of_source(_of_source(targets, ends.select("source", "last")), cuts), "mix-cuts")


def copies(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``rows`` of ``keyed`` with the columns of their source and ``copies``, how often the mix takes the document."""
    at = _slice(F.col("order_key"))
    sampled = (at < F.col("last")) | ((at == F.col("last")) & (F.col("order_key") <= F.col("cut")))
    return _of_source(rows, cuts).withColumn(
        "copies", (F.col("epochs") + F.coalesce(sampled, F.lit(False)).cast("int")).cast("int"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    rows = saved(keyed(table(spark, tables_dir, "documents"), "doc_id"), "mix-sizes")
    return copies(rows, source_cuts(rows)).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken."""
    keys = saved(keyed(docs, "doc_id"), "mix-sizes")
    return copies(keyed(docs), source_cuts(keys)).filter("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
