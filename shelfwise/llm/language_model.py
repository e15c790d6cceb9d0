"""Score texts with a hashed maximum-entropy language model.

The probability of a word is factored through a class: frequent words have a
class of their own, the others share one by the hash of their ending. A
softmax over classes weighs three hashed features of the words before: the
last word, the last two, and the last but one (a skip). Within its class a
word has its smoothed share of the training counts, which is the maximum-
entropy solution for a feature that fires on the word alone.

``word_counts`` counts all training words. ``trained`` makes one distributed
round of gradient updates: every task starts from the class frequencies,
descends on its own documents, and the tasks' weights are averaged, each
feature weighted by how often a task saw it. ``scored`` applies the model in
numpy batches. The counts of the ``HEAD`` most frequent words are sent to all
tasks; those of all others, whose number grows with the corpus, come from a
join, so that no word is left out.

Defined cases: a null or empty text is one end token; an unknown word has
count 0 and half a count of probability; repeated rows are scored alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

from shelfwise.llm.common import python_ready, saved, table, utf8

#: The end of a text; no word is empty.
END = b""
HEAD = 200_000
#: Classes: the end, then the most frequent words, then the rest by their last letters.
CLASSES, OWN_CLASS = 32, 12
FEATURES, TEMPLATES = 1 << 13, 3
STEP, RATE = 16_384, 0.3
#: Features that are averaged together, and words that a task remembers or counts before it hands them on.
BLOCK, REMEMBERED = 256, 400_000

_COUNTS = StructType([StructField("word", BinaryType()), StructField("n", LongType())])
_BLOCKS = StructType([StructField("block", IntegerType()), StructField("seen", BinaryType()), StructField("weights", BinaryType())])
_SCORES = StructType([
    StructField("part", IntegerType()), StructField("row", LongType()), StructField("doc_id", LongType()),
    StructField("held_out", BooleanType()), StructField("n_tokens", LongType()), StructField("head_known", LongType()),
    StructField("head_log", DoubleType()), StructField("class_log", DoubleType()),
    StructField("tail", ArrayType(BinaryType())), StructField("tail_n", ArrayType(IntegerType()))])


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flushed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=_COUNTS.names)

    for batch in batches:
        for text in utf8(batch["text"]):
            counts.update(tokens(text))
            if len(counts) > REMEMBERED:
                yield flushed()
                counts.clear()
    yield flushed()


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts, counted in the tasks before anything is shuffled."""
    return texts.select("text").mapInArrow(_count, _COUNTS).groupBy("word").agg(F.sum("n").alias("n"))


class Codes(dict):
    """Word to a number that holds its hash and, in the lowest bits, its class."""

    def __init__(self, frequent: tuple[bytes, ...]):
        self.own = {END: 0} | {w: i + 1 for i, w in enumerate(frequent)}

    def __missing__(self, word: bytes) -> int:
        shared = OWN_CLASS + xxhash.xxh32_intdigest(word[-2:]) % (CLASSES - OWN_CLASS)
        code = (xxhash.xxh3_64_intdigest(word) >> 6 << 5) | self.own.get(word, shared)
        self[word] = code
        return code

    def of(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Class of each token, and its feature numbers, one column for each template."""
        if len(self) > REMEMBERED:
            self.clear()
        lengths = np.array([len(t) for t in texts])
        codes = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64, lengths.sum())
        place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        last = np.where(place > 0, np.roll(codes, 1), 1)
        before = np.where(place > 1, np.roll(codes, 2), 1)
        mixed = [last, last * 3 + before * 0x5851F42D4C957F2D, before * 7]
        mixed = [((m * -0x61C8864680B583EB) >> 20) % FEATURES + i * FEATURES for i, m in enumerate(mixed)]
        return codes & (CLASSES - 1), np.stack(mixed, axis=1)


@lru_cache(maxsize=1)
def codes_for(frequent: tuple[bytes, ...]) -> Codes:
    """One for each Python worker, which runs many tasks."""
    return Codes(frequent)


@dataclass
class Model:
    frequent: tuple[bytes, ...]
    head: dict
    prior: np.ndarray
    weights: np.ndarray

    def class_log(self, features: np.ndarray) -> np.ndarray:
        """Log probabilities of all classes for each row of features."""
        logits = self.prior + self.weights[features[:, 0]] + self.weights[features[:, 1]] + self.weights[features[:, 2]]
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def descend(model: Model, seen: np.ndarray, classes: np.ndarray, features: np.ndarray) -> None:
    """One gradient step on these tokens; a feature's step shrinks with the square root of how often it was seen."""
    error = np.exp(model.class_log(features))
    error[np.arange(len(classes)), classes] -= 1
    for column in features.T:
        order = np.argsort(column, kind="stable")
        used, starts, counts = np.unique(column[order], return_index=True, return_counts=True)
        seen[used] += counts
        model.weights[used] -= RATE * np.add.reduceat(error[order], starts, axis=0) / np.sqrt(seen[used])[:, None]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Documents of about ``STEP`` tokens at a time."""
    for batch in batches:
        first, texts, size = 0, [], 0
        for i, text in enumerate(utf8(batch["text"])):
            texts.append(tokens(text))
            size += len(texts[-1])
            if size >= STEP or i == batch.num_rows - 1:
                yield batch.slice(first, i + 1 - first), texts
                first, texts, size = i + 1, [], 0


def _pieces(length: int) -> Iterator[slice]:
    """Slices of ``STEP`` tokens, so that a very long text needs no more memory than others."""
    return (slice(i, i + STEP) for i in range(0, length, STEP))


def trained(texts: DataFrame, frequent: tuple[bytes, ...], prior: np.ndarray) -> np.ndarray:
    """The averaged weights after every task has descended on its documents."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, rows = codes_for(frequent), TEMPLATES * FEATURES
        model = Model(frequent, {}, prior, np.zeros((rows, CLASSES), np.float32))
        seen = np.zeros(rows, np.float32)
        for _, words in _groups(batches):
            classes, features = codes.of(words)
            for part in _pieces(len(classes)):
                descend(model, seen, classes[part], features[part])
        model.weights *= seen[:, None]
        cut = range(0, rows, BLOCK)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(cut)), pa.int32()), pa.array([seen[i : i + BLOCK].tobytes() for i in cut], pa.binary()),
             pa.array([model.weights[i : i + BLOCK].tobytes() for i in cut], pa.binary())], names=_BLOCKS.names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for block, *both in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                arrays = [np.frombuffer(b, np.float32).astype(np.float64) for b in both]
                sums[block] = [a + b for a, b in zip(sums[block], arrays, strict=True)] if block in sums else arrays
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), *[pa.array([s[i].astype(np.float32).tobytes() for s in sums.values()], pa.binary()) for i in (0, 1)]],
            names=_BLOCKS.names)

    parts = texts.select("text").mapInArrow(fit, _BLOCKS)
    # a table of fixed size, whatever the corpus
    summed = parts.repartition("block").mapInArrow(add, _BLOCKS).orderBy("block").toArrow()
    weights = np.concatenate([np.frombuffer(w, np.float32) for w in summed["weights"].to_pylist()]).reshape(-1, CLASSES)
    seen = np.concatenate([np.frombuffer(s, np.float32) for s in summed["seen"].to_pylist()])
    return weights / np.maximum(seen, 1)[:, None]


def class_sizes(counts: DataFrame, frequent: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Training tokens and distinct words of each class."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, both = Codes(frequent), np.zeros((2, CLASSES))
        for batch in batches:
            classes = np.fromiter((codes[w] & (CLASSES - 1) for w in batch["word"].to_pylist()), np.int64, batch.num_rows)
            codes.clear()
            both += [np.bincount(classes, batch["n"].to_numpy(), CLASSES), np.bincount(classes, minlength=CLASSES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES), pa.int32()), *map(pa.array, both)], names=["class", "n", "words"])

    kind = StructType([StructField("class", IntegerType()), StructField("n", DoubleType()), StructField("words", DoubleType())])
    rows = counts.mapInArrow(sizes, kind).groupBy("class").agg(F.sum("n"), F.sum("words")).orderBy("class").collect()
    found = {r[0]: r[1:] for r in rows}
    both = np.array([found.get(c, (0.0, 0.0)) for c in range(CLASSES)])
    return both[:, 0], both[:, 1]


def head_of(counts: DataFrame) -> dict:
    """The most frequent words with their counts, at most ``HEAD``: all words above some count, or none of equal count."""
    by_count = counts.groupBy("n").agg(F.count("*").alias("words"))
    upto = F.sum("words").over(Window.orderBy(F.desc("n")))
    least = by_count.withColumn("upto", upto).filter(F.col("upto") <= HEAD).agg(F.min("n")).first()[0]
    if least is None:
        return {}
    rows = counts.filter(F.col("n") >= least).toArrow()
    return dict(zip(rows["word"].to_pylist(), rows["n"].to_pylist(), strict=True))


def _score(shared, log_sizes: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row, part = shared.value, 0, TaskContext.get().partitionId()
        codes, head = codes_for(model.frequent), model.head
        for batch, texts in _groups(batches):
            classes, features = codes.of(texts)
            logs = np.concatenate([model.class_log(features[p])[np.arange(len(classes[p])), classes[p]] for p in _pieces(len(classes))])
            ends = np.cumsum([len(t) for t in texts])
            class_log = np.add.reduceat(logs / np.log(10) - log_sizes[classes], np.r_[0, ends[:-1]])
            known, sums, tails = [], [], []
            for words in texts:
                found = list(map(head.get, words))
                tail = Counter(w for w, n in zip(words, found, strict=True) if n is None)
                counts = np.array([n for n in found if n is not None], np.float64)
                known.append(len(counts))
                sums.append(float(np.log10(counts + 0.5).sum()))
                tails.append(tail)
            n = len(texts)
            yield pa.RecordBatch.from_arrays([
                pa.array([part] * n, pa.int32()), pa.array(range(row, row + n), pa.int64()), batch["doc_id"], batch["held_out"],
                pa.array([len(t) for t in texts], pa.int64()), pa.array(known, pa.int64()), pa.array(sums, pa.float64()),
                pa.array(class_log, pa.float64()), pa.array([list(t) for t in tails], pa.list_(pa.binary())),
                pa.array([list(t.values()) for t in tails], pa.list_(pa.int32()))], names=_SCORES.names)
            row += n

    return score


def scored(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the rows outside ``held_out`` and score all rows of ``docs(doc_id, text)``."""
    spark = docs.sparkSession
    python_ready(spark)
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.filter(~F.col("held_out"))
    counts = saved(word_counts(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = head_of(counts)
    frequent = tuple(sorted((w for w in head if w != END), key=lambda w: (-head[w], w))[: OWN_CLASS - 1])
    tokens_in, words_in = class_sizes(counts, frequent)
    prior = np.log((tokens_in + 0.5) / (total + 0.5 * CLASSES)).astype(np.float32)
    model = Model(frequent, head, prior, trained(training, frequent, prior))

    log_sizes = np.log10(tokens_in + 0.5 * (words_in + 1))
    rows = saved(docs.mapInArrow(_score(spark.sparkContext.broadcast(model), log_sizes), _SCORES), "text-scores")
    tail = rows.select("part", "row", F.explode(F.arrays_zip("tail", "tail_n")).alias("t")).select(
        "part", "row", F.col("t.tail").alias("word"), F.col("t.tail_n").alias("times"))
    n = F.coalesce("n", F.lit(0))
    rest = tail.join(counts, "word", "left").groupBy("part", "row").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("tail_known"),
        F.sum(F.col("times") * F.log10(n + 0.5)).alias("tail_log"))
    count_log = F.col("head_log") + F.coalesce("tail_log", F.lit(0.0))
    base = count_log - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))
    return rows.drop("tail", "tail_n").join(rest, ["part", "row"], "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("head_known") + F.coalesce("tail_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (count_log + F.col("class_log")).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document; a fifth of the documents is not learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return scored(table(spark, tables_dir, "documents"), held_out)
