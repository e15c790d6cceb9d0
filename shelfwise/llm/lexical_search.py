"""Rank documents for queries by the words that they share, without scoring them all.

``write_index`` turns documents into posting lists. Each task writes shards of
its own: a row per term with the documents that hold it, and a row without term
that lists the shard's documents and their lengths. Nothing is shuffled.

``ranked`` searches the index. What a term adds to a document's score, its
impact, is known before the search, so every posting list gets a sparse table
that answers in one step which impact is the greatest among any documents in a
row. For a query, the sum of these answers over its terms bounds the score of
every document in an interval. The search opens the intervals with the highest
bounds first, scores the document with the greatest impact in each and goes on
with what lies left and right of it, until no bound reaches the documents found
so far. A task keeps its best documents from shard to shard, so later shards are
soon done.

Only postings of query terms reach the search. Queries are dealt into blocks of
bounded size, each searched by tasks of its own.

Defined cases: a null or empty text has no terms, matches nothing and isn't
counted; a document without id is ranked after others of equal score; repeated
documents are ranked one by one; queries without id are dropped, since nothing
could name their results; a repeated query id stands for all its texts
together. Columns of the inputs may have any names.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from shelfwise.llm.common import ascii_lower, python_ready, saved, table, utf8
from shelfwise.session import work_dir

#: Documents returned for each query.
BEST = 10
#: Words in a shard; one is closed with the document that exceeds it.
SHARD_WORDS = 1 << 20
#: Queries searched together, and intervals opened together for one of them.
BLOCK, TOGETHER = 1000, 32

#: Terms are ASCII letters and digits, and every other character from 0x80 on.
TERM = r"[a-z0-9\x80-\x{10FFFF}]+"
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

INDEX = StructType([StructField("shard", LongType()), StructField("term", StringType()),
                    StructField("docs", ArrayType(LongType())), StructField("times", ArrayType(LongType()))])
_RANKED = StructType([StructField("item_id", LongType()), StructField("doc_id", LongType()), StructField("score", LongType())])


def _shard_rows(number: int, ids: list, texts: list[list[int]], terms: list[bytes]) -> pa.RecordBatch:
    """The index rows of one shard; documents are numbered in the order of their ids."""
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0))
    sizes = np.array([len(texts[i]) for i in order])
    coded = np.concatenate([np.array(texts[i]) for i in order])
    pairs, times = np.unique(coded * len(ids) + np.repeat(np.arange(len(ids)), sizes), return_counts=True)
    lists = np.searchsorted(pairs, np.arange(len(terms) + 1) * len(ids))
    offsets = pa.array(np.concatenate(([0], lists + len(ids))), pa.int32())
    docs = pa.concat_arrays([pa.array([ids[i] for i in order], pa.int64()), pa.array(pairs % len(ids), pa.int64())])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(terms) + 1, number)), pa.array([None, *terms], pa.binary()).cast(pa.string()),
         pa.ListArray.from_arrays(offsets, docs),
         pa.ListArray.from_arrays(offsets, pa.array(np.concatenate((sizes, times)), pa.int64()))], names=INDEX.names)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    ids, texts, size = [], [], 0
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"]), strict=True):
            coded = list(map(numbers.__getitem__, text.translate(_TERM_BYTES).split()))
            if coded:
                ids.append(doc_id)
                texts.append(coded)
                size += len(coded)
            if size > SHARD_WORDS:
                yield _shard_rows(number, ids, texts, list(numbers))
                number, ids, texts, size = number + 1, [], [], 0
                numbers = defaultdict(count().__next__)
    if ids:
        yield _shard_rows(number, ids, texts, list(numbers))


def write_index(docs: DataFrame, path: str) -> None:
    """Write the posting lists of ``docs(doc_id, text)`` to a new folder."""
    python_ready(docs.sparkSession)
    docs.select("doc_id", "text").mapInArrow(_indexed, INDEX).write.parquet(path)


def query_terms(queries: DataFrame, blocks: int) -> DataFrame:
    """``block, term, items``: the distinct terms of ``queries(item_id, text)`` and who asks for them."""
    terms = F.array_distinct(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(TERM), F.lit(0)))
    asked = queries.filter("item_id IS NOT NULL").select("item_id", F.explode(terms).alias("term")).distinct()
    return asked.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block"), "term").agg(F.collect_list("item_id").alias("items"))


class SparseTable:
    """Which of any values in a row is the greatest, from the answers for all stretches of 1, 2, 4 ... values."""

    def __init__(self, values: np.ndarray, longest: int):
        self.values, self.levels = values, [np.arange(len(values), dtype=np.int32)]
        size = 1
        while 2 * size <= longest:
            one, other = self.levels[-1][:-size], self.levels[-1][size:]
            self.levels.append(np.where(values[one] >= values[other], one, other))
            size *= 2
        self.flat = np.concatenate(self.levels)
        self.begins = np.cumsum([0, *map(len, self.levels)])

    def greatest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The places of the greatest values of non-empty stretches."""
        level = np.frexp(end - start)[1] - 1
        begins = self.begins[level]
        one, other = self.flat[begins + start], self.flat[begins + end - (1 << level)]
        return np.where(self.values[one] >= self.values[other], one, other)


class Shard:
    """The impacts of one shard's postings, all lists in a row."""

    def __init__(self, n_docs: int, lists: list[tuple[np.ndarray, np.ndarray]]):
        self.n_docs = n_docs
        # list number and document in one sorted number, so that one search finds any place in any list
        self.keys = np.concatenate([i * n_docs + docs for i, (docs, _) in enumerate(lists)])
        self.table = SparseTable(np.concatenate([impacts for _, impacts in lists]), max(len(d) for d, _ in lists))

    def bounds(self, bases: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval of documents: the sum of its greatest impacts, and the document with the greatest of them."""
        start, end = (np.searchsorted(self.keys, bases + side[:, None]) for side in (low, high))
        filled = end > start
        at = np.zeros(start.shape, np.int64)
        at[filled] = self.table.greatest(start[filled], end[filled])
        impacts = np.where(filled, self.table.values[at], 0)
        best = impacts.argmax(axis=1)
        rows = np.arange(len(low))
        return impacts.sum(axis=1), self.keys[at[rows, best]] - bases[best]

    def scores(self, bases: np.ndarray, docs: np.ndarray) -> np.ndarray:
        wanted = bases + docs[:, None]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.table.values[at], 0).sum(axis=1)

    def search(self, lists: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The best documents by these lists, and their scores, highest first; those below ``floor`` may be missing."""
        bases = lists * self.n_docs
        low, high = np.array([0]), np.array([self.n_docs])
        bound, peak = self.bounds(bases, low, high)
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        while len(low):
            first = np.argsort(-bound, kind="stable")
            first, later = first[:TOGETHER], first[TOGETHER:]
            docs = np.concatenate((docs, peak[first]))
            scores = np.concatenate((scores, self.scores(bases, peak[first])))
            best = np.lexsort((docs, -scores))[:BEST]
            docs, scores = docs[best], scores[best]
            new_low = np.concatenate((low[first], peak[first] + 1))
            new_high = np.concatenate((peak[first], high[first]))
            some = new_high > new_low
            new_low, new_high = new_low[some], new_high[some]
            new_bound, new_peak = self.bounds(bases, new_low, new_high)
            low, high = np.concatenate((low[later], new_low)), np.concatenate((high[later], new_high))
            bound, peak = np.concatenate((bound[later], new_bound)), np.concatenate((peak[later], new_peak))
            open_ = bound >= max(floor, 1)
            if len(docs) == BEST:
                # an equal score only counts for a document that stands before the last one found
                open_ &= (bound > scores[-1]) | ((bound == scores[-1]) & (low < docs[-1]))
            low, high, bound, peak = low[open_], high[open_], bound[open_], peak[open_]
        return docs, scores


def _search(n_texts: int, n_words: int):
    """Searches shards that come row by row; ``n_texts`` and ``n_words`` describe the whole index."""

    def searched(rows: list[tuple], best: dict[int, list]) -> None:
        (ids, sizes, *_), *postings = rows
        norm = 8 * (10 + 90 * sizes * n_texts // n_words)
        lists, asked = [], defaultdict(list)
        for i, (docs, times, weight, items) in enumerate(postings):
            lists.append((docs, weight * (1_000_000_000 * times // (1000 * times + norm[docs]))))
            for item in items:
                asked[item].append(i)
        if not lists:
            return
        shard = Shard(len(ids), lists)
        for item, wanted in asked.items():
            found = best[item]
            docs, scores = shard.search(np.array(wanted), found[-1][0] if len(found) == BEST else 0)
            found += [(s, ids[d]) for d, s in zip(docs.tolist(), scores.tolist(), strict=True) if s > 0]
            found.sort(key=lambda f: (-f[0], f[1] is None, f[1] or 0))
            del found[BEST:]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list] = defaultdict(list)
        shard, rows = None, []
        for batch in batches:
            keys = zip(batch["block"].to_pylist(), batch["shard"].to_pylist(), strict=True)
            for i, key in enumerate(keys):
                if key != shard:
                    if rows:
                        searched(rows, best)
                    shard, rows = key, []
                docs = batch["docs"][i].values
                rows.append((docs.to_numpy() if rows else docs.to_pylist(), batch["times"][i].values.to_numpy(),
                             batch["weight"][i].as_py(), batch["items"][i].as_py()))
        if rows:
            searched(rows, best)
        out = [(item, doc, score) for item, found in best.items() for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(3)], names=_RANKED.names)

    return search


def _weight(n_texts: int) -> Column:
    return F.floor(1000 * F.log((2 * n_texts + 2) / (2 * F.col("held") + 1)))


def ranked(queries: DataFrame, path: str) -> DataFrame:
    """``item_id, rank, doc_id, score``: the best documents of the index at ``path`` for each of ``queries(item_id, text)``."""
    spark = queries.sparkSession
    python_ready(spark)
    index = spark.read.schema(INDEX).parquet(path)
    texts = index.filter("term IS NULL")
    n_texts, n_words = texts.agg(F.sum(F.size("docs")), F.sum(F.aggregate("times", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    blocks = queries.count() // BLOCK + 1
    terms = saved(query_terms(queries, blocks), "query-terms")
    held = index.join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum(F.size("docs")).alias("held"))
    terms = saved(terms.join(held, "term").withColumn("weight", _weight(n_texts or 0)), "weighted-terms")

    postings = index.join(terms, "term").select("block", "shard", "term", "docs", "times", "weight", "items")
    heads = texts.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "shard", "term", "docs", "times",
        F.lit(None).cast("long").alias("weight"), F.lit(None).cast("array<bigint>").alias("items"))
    # the row that lists a shard's documents comes before its postings
    dealt = heads.union(postings).repartition("block", "shard").sortWithinPartitions("block", "shard", F.isnotnull("term"))
    found = dealt.mapInArrow(_search(n_texts or 0, n_words or 1), _RANKED)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= BEST).select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents for every test item, from a new index of all documents."""
    path = f"{work_dir(spark, 'search-index')}/index"
    write_index(table(spark, tables_dir, "documents"), path)
    return ranked(table(spark, tables_dir, "benchmark"), path)
