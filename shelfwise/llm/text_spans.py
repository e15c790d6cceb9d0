"""Places of pattern matches in texts, with Spark's own functions.

Positions count code points from 0; ends are exclusive. Spark returns the
matches of a pattern and the text between them, so a match begins where the
pieces before it end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: Column | str) -> Column:
    """``start, end, value`` of the leftmost matches that don't overlap; an empty array if there are none."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    gaps = F.split(text, pattern, -1)
    pieces = F.zip_with(F.slice(gaps, 1, F.size(gaps) - 1), values, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    return F.when(F.regexp_like(text, pattern), F.aggregate(pieces, begin, step, lambda d: d["found"])).otherwise(
        F.array().cast(SPANS))


def named(spans: Column, kind: str, order: int) -> Column:
    """The spans with the name of their kind and its place in the order of kinds."""
    return F.transform(spans, lambda s: F.struct(
        F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def listed(spans: Column, *by: str) -> Column:
    """``kind:start:end`` of each span, sorted by these fields."""
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(
        *[s[c].alias(c) for c in by], F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text"))))
    return F.transform(keyed, lambda s: s["text"])


def replaced(text: Column, spans: Column, mark) -> Column:
    """``text`` with each span replaced by ``mark(kind)``; overlapping spans are replaced together, by the mark of the first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        new = F.struct(s["end"].alias("at"), F.concat(done["text"], between, mark(s["kind"])).alias("text"))
        longer = F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["text"].alias("text"))
        return F.when(s["start"] >= done["at"], new).otherwise(longer)

    return F.aggregate(ordered, begin, step, lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.length(text))))
