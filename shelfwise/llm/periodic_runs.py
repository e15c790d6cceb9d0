"""Find stretches of text that repeat themselves, and keep one repetition of each.

A run is a stretch of words with a period: every word equals the one a period
later, at least four times over. Comparing every word with every later one
takes too long, so runs are found by minimizers at several scales. Inside a run
the same windows come again one period later, and with them their minima. So at
each scale the least hash of every window of word groups is marked, and two
equal marks in a row give a period to try. The words on both sides decide how
far it reaches. Groups as long as the longest period of a scale come again only
after a whole period, so no run is missed. Periods too short for that are found
by comparing each word with the one that far ahead.

``with_runs`` lists the runs, ``run_report`` describes each text by its runs,
and ``without_repetitions`` cuts all but the first period of each run.

Defined cases: a null or empty text has no words and no runs; repeated rows get
equal results; no row is dropped. Columns of the input may have any names.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shelfwise.llm.common import python_ready, utf8
from shelfwise.llm.shingles import mix

#: A run has at least this many words and repeats its period this many times.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Longest period found by comparing words directly; a power of two.
DIRECT = 8
#: Words whose texts are searched together, unless a single text has more.
TOGETHER = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
_RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])
_FOUND = StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(_RUN)), StructField("kept", StringType())])


def extremes(values: np.ndarray, width: int, of: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` values in a row, from running extremes of aligned blocks."""
    blocks = np.concatenate((values, np.repeat(values[-1:], -len(values) % width))).reshape(-1, width)
    ahead = of.accumulate(blocks, axis=1).ravel()
    back = of.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return of(back[:count], ahead[width - 1 : width - 1 + count])


def minimizer_pairs(groups: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of minimizers and the distance to the next equal one; ties all count, so that equal windows mark equal places."""
    least = extremes(groups, width, np.minimum)
    edge = np.zeros(width - 1, groups.dtype)
    places = np.flatnonzero(extremes(np.concatenate((edge, least, edge)), width, np.maximum) == groups)
    places = places[np.argsort(groups[places], kind="stable")]
    equal = groups[places[1:]] == groups[places[:-1]]
    return places[:-1][equal], np.diff(places)[equal]


def _reach(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The stretch around ``at`` in which every word equals the one a period later."""
    ends = []
    for one, other in ((words[at:-period], words[at + period :]), (words[:at][::-1], words[period : at + period][::-1])):
        done, step = 0, 64
        while done < len(one):
            differ = np.flatnonzero(one[done : done + step] != other[done : done + step])
            if len(differ):
                done += int(differ[0])
                break
            done, step = min(done + step, len(one)), 2 * step
        ends.append(done)
    return at - ends[1], at + ends[0]


def _smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether no divisor of the period is one, too. Shorter periods of a run always divide longer ones."""
    rest, divisor = period, 2
    while rest > 1:
        if rest % divisor == 0:
            shorter = period // divisor
            if np.array_equal(words[start : start + period], words[start + shorter : start + shorter + period]):
                return False
            rest //= divisor
        else:
            divisor = divisor + 1 if divisor * divisor <= rest else rest
    return True


def find_runs(words: np.ndarray, upto: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs in ``words``.

    ``words`` holds the numbers of the words of several texts, the longest text
    first, each followed by a number of its own; ``upto`` has their lengths.
    """
    found: list[tuple[int, int, int]] = []
    ends = np.cumsum(upto + 1)

    def add(start: int, end: int, period: int) -> None:
        length = end - start + period
        if length >= max(LEAST_WORDS, LEAST_TIMES * period) and _smallest(words, start, period):
            found.append((start, length, period))

    for period in range(1, DIRECT + 1):
        same = np.concatenate(([False], words[period:] == words[:-period], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, stops = edges[::2], edges[1::2]
        enough = stops - starts + period >= max(LEAST_WORDS, LEAST_TIMES * period)
        for start, stop in zip(starts[enough].tolist(), stops[enough].tolist(), strict=True):
            add(start, stop, period)

    groups, size = mix(words.astype(np.uint64) * _ODD), 1
    while True:
        # texts too short for the scale's periods are left out; they stand at the end
        texts = int(np.count_nonzero(upto >= LEAST_TIMES * (size + 1)))
        if not texts:
            return found
        groups = groups[: ends[texts - 1]]
        groups = mix(groups[:-size] * _ODD + groups[size:])
        size *= 2
        if size <= DIRECT:
            continue
        places, gaps = minimizer_pairs(groups, size // 2)
        fits = (gaps > size // 2) & (gaps <= size)
        places, gaps = places[fits], gaps[fits]
        order, last, reached = np.lexsort((places, gaps)), 0, 0
        for at, period in zip(places[order].tolist(), gaps[order].tolist(), strict=True):
            if period == last and at < reached:
                continue
            start, reached = _reach(words, at, period)
            last = period
            add(start, reached, period)


def _searched(texts: list[bytes]) -> list[tuple[int, list[tuple[int, int, int]], bytes]]:
    """Words, runs and the text without repetitions, for each text."""
    split = [t.split() for t in texts]
    order = sorted(range(len(split)), key=lambda i: -len(split[i]))
    numbers: defaultdict[object, int] = defaultdict(count().__next__)
    coded = [n for i in order for n in (*map(numbers.__getitem__, split[i]), numbers[i])]
    lengths = np.array([len(split[i]) for i in order])
    begins = np.cumsum(lengths + 1) - lengths - 1
    runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
    for start, length, period in find_runs(np.array(coded), lengths):
        text = int(np.searchsorted(begins, start, "right")) - 1
        runs[order[text]].append((start - int(begins[text]), length, period))
    rows = []
    for words, own in zip(split, runs, strict=True):
        own.sort(key=lambda r: (r[0], r[2]))
        n = len(words)
        if own:
            kept = np.ones(n, bool)
            for start, length, period in own:
                kept[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        rows.append((n, own, b" ".join(words)))
    return rows


@F.arrow_udf(_FOUND)
def runs_of(texts: pa.Array) -> pa.Array:
    rows, part, size = [], [], 0
    for text in utf8(texts):
        part.append(text)
        size += len(text) // 6
        if size > TOGETHER:
            rows += _searched(part)
            part, size = [], 0
    rows += _searched(part) if part else []
    lists = [[dict(zip(_RUN.names, run, strict=True)) for run in runs] for _, runs, _ in rows]
    run = pa.list_(pa.struct([(c, pa.int64()) for c in _RUN.names]))
    return pa.StructArray.from_arrays(
        [pa.array([r[0] for r in rows], pa.int64()), pa.array(lists, run), pa.array([r[2] for r in rows], pa.binary()).cast(pa.string())],
        names=_FOUND.names)


def with_runs(docs: DataFrame, *keep: str) -> DataFrame:
    """``row`` (the columns in ``keep``, else all) and ``found``: number of words, runs by start, and the words that stay."""
    python_ready(docs.sparkSession)
    row = F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns])
    return docs.select(row.alias("row"), runs_of("text").alias("found"))


def _text(run: Column) -> Column:
    return F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its number of runs, the longest one, and digests of all runs and of the words that stay."""
    # of equally long runs the first, then the one of shorter period
    longest = F.array_max(F.transform("found.runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("shorter"))))
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return with_runs(docs, "doc_id").withColumn("longest", longest).select(
        "row.doc_id", F.size("found.runs").cast("long").alias("n_runs"),
        (-F.col("longest.back")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("found.runs", _text), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("found.kept").cast("binary"), 256).alias("collapsed_sha256"))


def without_repetitions(docs: DataFrame) -> DataFrame:
    """All rows of ``docs``; in texts with runs, the words that stay are joined by single spaces."""
    text = F.when(F.size("found.runs") > 0, F.col("found.kept")).otherwise(F.col("row.text"))
    return with_runs(docs).select(F.col("row").withField("text", text).alias("row")).select("row.*")
