"""Quality rules whose thresholds follow each language and source.

A fixed cutoff that suits news rejects half of a source that writes in
lists. Here the upper limit of every measure comes from the corpus itself:
one pass sketches the measures of each (language, source) group in mergeable
KLL quantile sketches, a second one joins the limits back and filters.

A source that is largely junk would set itself a limit that lets all of it
pass. So no limit exceeds the bound of its language: the median of what its
sources would each allow, with more room than a source gets by its own measures.
Each source with enough documents to judge by has one vote, however large it is.
Only a language's single source has no other to be bounded by. ``losing_sources``
names the sources that lose most of their documents, for someone to look at.

``with_counts`` adds the measures' counts, ``sketches`` makes a small table
that can be stored and merged with those of other runs, ``limits`` turns
sketches into limits and ``judged`` joins and decides.

Defined cases: a null or empty text has no words and fails the base rule; a
null language or source is a group of its own; a group of few documents takes
the limits of its language, then those of the corpus; repeated rows are judged
alike. Columns of the input may have any names.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfwise.llm.common import python_ready, saved, table, utf8

WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_stutters")

#: Measure: its count, what the count is divided by, and the least distance that its limit
#: keeps from the upper quartile, so that a group of very similar documents rejects no small difference.
MEASURES = {
    "symbols": ("n_symbols", "n_words", 0.15),
    "marks": ("n_marks", "n_words", 0.6),
    "capitals": ("n_capitals", "word_chars", 0.25),
    "stutters": ("n_stutters", "n_words", 0.15),
}
#: How many quartile distances above the upper quartile a limit lies.
SPREAD = 6.0
#: How many times the least distance a language's bound keeps from the upper quartile, so that a source
#: which writes in lists or tables among sources of prose keeps its own limit.
ROOM = 3.0
#: A group with fewer documents takes the limits of the next wider group.
LEAST_DOCUMENTS = 100

_SPACES = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_CAPITALS = bytes(range(65, 91))
_FACTORS = np.random.default_rng(8).integers(1, 2**62, WINDOW, np.int64) | 1


def repeated_words(words: list[bytes], hashes: np.ndarray) -> int:
    """Words that lie in a window of eight words found at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    windows = sum(hashes[i : i + n] * _FACTORS[i] for i in range(WINDOW))
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    found = [tuple(words[i : i + WINDOW]) for i in starts.tolist()]
    times = Counter(found)
    edges = np.zeros(len(words) + 1, np.int64)
    sure = starts[[times[w] > 1 for w in found]]
    edges[sure] += 1
    edges[sure + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def text_counts(text: bytes) -> tuple[int, ...]:
    """The counts of one UTF-8 text, in the order of ``COUNTS``."""
    words = text.split()
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    without = lambda chars: len(text) - len(text.translate(None, chars))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.decode("utf-8", "replace")) - without(_SPACES),
        without(_SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words, hashes),
        without(_MARKS),
        without(_CAPITALS),
        int(np.count_nonzero(hashes[1:] == hashes[:-1])),
    )


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def counts_of(texts: pa.Array) -> pa.Array:
    rows = [text_counts(t) for start in range(0, len(texts), 256) for t in utf8(texts.slice(start, 256))]
    columns = zip(*rows, strict=True) if rows else [[]] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(COUNTS))


def with_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """``row`` (the columns in ``keep``, else all), ``lang``, ``source`` and ``n``, the counts of the text."""
    python_ready(docs.sparkSession)
    row = F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns])
    return docs.select(row.alias("row"), "lang", "source", counts_of("text").alias("n"))


def base_failed() -> Column:
    """Too short, or over 30 % of the words in repeated windows."""
    return (F.col("n.n_words") < 20) | (100 * F.col("n.n_repeat_words") > 30 * F.col("n.n_words"))


def _measure(name: str) -> Column:
    count, of, _ = MEASURES[name]
    return F.col(f"n.{count}") / F.nullif(F.col(f"n.{of}"), F.lit(0))


def sketches(counted: DataFrame) -> DataFrame:
    """One row per language and source: its documents and a KLL sketch of every measure."""
    return (
        counted.filter(~base_failed())
        .groupBy("lang", "source")
        .agg(F.count("*").alias("docs"), *[F.kll_sketch_agg_double(_measure(m)).alias(m) for m in MEASURES])
    )


def limits(sketched: DataFrame) -> DataFrame:
    """Upper limits per language and source, from sketches of one or several runs."""
    merged = [F.sum("docs").alias("docs"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]

    def upper(measure: str, room: float = 1.0) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(measure, F.lit(q)) for q in (0.25, 0.75))
        return (high + F.greatest(SPREAD * (high - low), F.lit(room * MEASURES[measure][2]))).alias(measure)

    def level(groups: DataFrame, name: str) -> DataFrame:
        return groups.select(*[c for c in ("lang", "source") if c in groups.columns],
                             F.struct("docs", *[upper(m) for m in MEASURES]).alias(name))

    sources = sketched.groupBy("lang", "source").agg(*merged)
    own = level(sources, "own")
    lang = level(sketched.groupBy("lang").agg(*merged), "wide").withColumnRenamed("lang", "of")
    # of two sources the stricter one counts
    bounds = sources.filter(F.col("docs") >= LEAST_DOCUMENTS).select("lang", *[upper(m, ROOM) for m in MEASURES]).groupBy(F.col("lang").alias("bounded")).agg(
        F.struct(*[F.percentile_approx(m, 0.5).alias(m) for m in MEASURES]).alias("bound"))
    whole = level(sketched.agg(*merged).filter("docs > 0"), "whole").first()
    rest = [float(whole["whole"][m]) if whole else 0.0 for m in MEASURES]

    def chosen(measure: str, value: float) -> Column:
        enough = [F.when(F.col(f"{g}.docs") >= LEAST_DOCUMENTS, F.col(f"{g}.{measure}")) for g in ("own", "wide")]
        return F.least(F.coalesce(*enough, F.lit(value)), F.col(f"bound.{measure}")).alias(f"max_{measure}")

    own = own.join(lang, own.lang.eqNullSafe(lang.of), "left")
    return own.join(bounds, own.lang.eqNullSafe(bounds.bounded), "left").select(
        "lang", "source", *[chosen(m, v) for m, v in zip(MEASURES, rest, strict=True)])


def judged(counted: DataFrame, upper: DataFrame) -> DataFrame:
    """``row``, ``n``, ``base_failed``, the limits and ``kept``: the base rule holds and no measure exceeds its limit."""
    upper = upper.withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    same = counted.lang.eqNullSafe(upper.of_lang) & counted.source.eqNullSafe(upper.of_source)
    within = [F.coalesce(_measure(m) <= F.col(f"max_{m}"), F.lit(True)) for m in MEASURES]
    kept = ~base_failed()
    for rule in within:
        kept = kept & rule
    return counted.join(upper, same, "left").select(
        "row", "n", base_failed().alias("base_failed"), kept.alias("kept"), *[f"max_{m}" for m in MEASURES])


def losing_sources(verdicts: DataFrame) -> DataFrame:
    """``lang, source, docs, kept`` of the sources that keep less than half of the documents judged by their measures."""
    judged_by_measures = verdicts.filter("NOT base_failed").select("row.lang", "row.source", F.col("kept").cast("int").alias("kept"))
    counts = judged_by_measures.groupBy("lang", "source").agg(F.count("*").alias("docs"), F.sum("kept").alias("kept"))
    return counts.filter(2 * F.col("kept") < F.col("docs"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, limits and verdict of every document."""
    counted = saved(with_counts(table(spark, tables_dir, "documents"), "doc_id"), "quality-counts")
    verdicts = judged(counted, saved(limits(saved(sketches(counted), "quality-sketches")), "quality-limits"))
    return verdicts.select("row.doc_id", "n.*", "base_failed", "kept", *[f"max_{m}" for m in MEASURES])


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with the columns they came with.

    The counts are taken twice, once for the limits and once for the
    verdicts, so that no text is copied or shuffled.
    """
    counted = with_counts(docs)
    upper = saved(limits(saved(sketches(counted), "quality-sketches")), "quality-limits")
    return judged(counted, upper).filter("kept").select("row.*")
