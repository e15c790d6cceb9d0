"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up words; a factorization machine also learns which pairs
of terms matter together, through the product of small vectors, so an insult
next to a group's name can count for more than both apart. Terms are the
distinct lower-case words of a text and the first letters of longer ones,
which catch inflected forms. They are hashed into a fixed table, so the model
has the same size for every corpus.

The model is fitted on at most ``LABELLED`` labelled documents, chosen by the
hash of their ids, with both labels equally weighted, and then sent to the tasks that score all
documents.

Defined cases: a null or empty text has no terms and gets the score of the
bias alone; documents without labels, or with a null label, are scored but not
learnt from; without any labelled rows of both kinds all scores are 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shelfwise.llm.common import python_ready, saved, table, utf8

LABELLED = 12_000
TERMS, FACTORS = 1 << 18, 4
STEM = 5
STEPS, BATCH, RATE, DECAY = 600, 256, 0.1, 1e-5
#: A term is used if it is in so many labelled documents.
LEAST_DOCUMENTS = 4
#: Terms whose own share of toxic documents is within so many standard errors of the share among all decay faster:
#: most say nothing and would add noise, but those that matter beside another term are still learnt.
CLEAR_ERRORS, UNCLEAR_DECAY = 4.0, 1e-2

_WORDS = re.compile(r"[^\W\d_]+")


def terms_of(text: bytes) -> np.ndarray:
    """Sorted distinct hashed terms: words, and the stems of those longer than ``STEM``."""
    words = set(_WORDS.findall(text.decode("utf-8", "replace").lower()))
    words |= {w[:STEM] + "-" for w in words if len(w) > STEM}
    hashed = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))
    return np.unique(hashed % np.uint64(TERMS)).astype(np.int64)


@dataclass
class Machine:
    """Bias, one weight and one vector for each term; terms outside ``known`` are left out."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    known: np.ndarray

    def raw(self, terms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each text, and its summed vectors; ``starts`` says where each text's terms begin."""
        vectors = self.vectors[terms]
        summed = _sums(vectors, starts)
        pairs = 0.5 * (summed**2 - _sums(vectors**2, starts)).sum(axis=1)
        return self.bias + _sums(self.weights[terms], starts) + pairs, summed

    def scores(self, texts: list[bytes]) -> np.ndarray:
        found = [t[self.known[t]] for t in map(terms_of, texts)]
        starts = np.cumsum([0, *map(len, found)])
        raw, _ = self.raw(np.concatenate([*found, np.empty(0, np.int64)]), starts)
        return 1.0 / (1.0 + np.exp(-np.clip(raw, -30, 30)))


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums over each run between two starts; an empty run sums to 0."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


def fit(texts: list[np.ndarray], labels: np.ndarray, seed: int = 6) -> Machine:
    """Adagrad on the log loss, both labels weighing the same in total."""
    rng = np.random.default_rng(seed)
    counts = np.bincount(np.concatenate([*texts, np.empty(0, np.int64)]), minlength=TERMS)
    toxic = np.bincount(np.concatenate([*texts, np.empty(0, np.int64)]), np.repeat(labels, [len(t) for t in texts]), TERMS)
    share = labels.mean() if len(labels) else 0.0
    known = counts >= LEAST_DOCUMENTS
    clear = np.abs(toxic - counts * share) >= CLEAR_ERRORS * np.sqrt(counts * share * (1 - share))
    decay = np.where(clear, DECAY, UNCLEAR_DECAY)
    machine = Machine(0.0, np.zeros(TERMS), rng.normal(0, 0.01, (TERMS, FACTORS)), known)
    if len(set(labels.tolist())) < 2:
        machine.bias, machine.vectors = -30.0, np.zeros((TERMS, FACTORS))
        return machine
    texts = [t[known[t]] for t in texts]
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    past_w, past_v, past_b = np.full(TERMS, 1e-3), np.full((TERMS, FACTORS), 1e-3), 1e-3
    for _ in range(-(-STEPS * BATCH // len(texts))):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), BATCH):
            chosen = order[i : i + BATCH]
            terms = np.concatenate([texts[k] for k in chosen])
            lengths = np.array([len(texts[k]) for k in chosen])
            raw, summed = machine.raw(terms, np.cumsum([0, *lengths]))
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) * importance[chosen] / len(chosen)
            used, place = np.unique(terms, return_inverse=True)
            each = np.repeat(error, lengths)
            grad_w = np.bincount(place, each, len(used)) + decay[used] * machine.weights[used]
            slopes = each[:, None] * (np.repeat(summed, lengths, axis=0) - machine.vectors[terms])
            grad_v = np.stack([np.bincount(place, s, len(used)) for s in slopes.T], axis=1) + decay[used, None] * machine.vectors[used]
            past_w[used] += grad_w**2
            past_v[used] += grad_v**2
            past_b += error.sum() ** 2
            machine.weights[used] -= RATE * grad_w / np.sqrt(past_w[used])
            machine.vectors[used] -= 0.1 * RATE * grad_v / np.sqrt(past_v[used])
            machine.bias -= RATE * error.sum() / past_b**0.5
    return machine


def trained(docs: DataFrame, labels: DataFrame) -> Machine:
    """Fit on the texts of at most ``LABELLED`` rows of ``labels(doc_id, toxic)``, those whose ids have the smallest hashes."""
    python_ready(docs.sparkSession)

    @F.arrow_udf("array<bigint>")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([terms_of(t) for t in utf8(texts)], pa.list_(pa.int64()))

    # chosen by id before any text is read, and written, so that Spark sees how short the table is
    chosen = labels.filter(F.col("toxic").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(LABELLED)
    rows = docs.select("doc_id", "text").join(saved(chosen.select("doc_id", "toxic"), "chosen-labels"), "doc_id")
    bounded = rows.select(hashed("text").alias("terms"), "toxic", "doc_id").toArrow().sort_by([("doc_id", "ascending")])
    terms = [np.asarray(t.values, np.int64) for t in bounded["terms"]]
    return fit(terms, bounded["toxic"].to_numpy().astype(np.int64))


def scorer(spark: SparkSession, machine: Machine):
    """A column function from text to the score; the model is sent to each executor once."""
    shared = spark.sparkContext.broadcast(machine)

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared.value.scores(utf8(texts.slice(i, 256))) for i in range(0, len(texts), 256)]
            yield pa.array(np.concatenate([*parts, np.empty(0)]), pa.float64())

    return score


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that never saw a held-out label."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").select("doc_id", "toxic")
    machine = trained(docs, labels.filter(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         scorer(spark, machine)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
