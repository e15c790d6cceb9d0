"""Remove passages that an earlier document already holds, wherever they stand in it.

A passage counts from 13 words on. What earlier documents say is kept in suffix
automata. Such an automaton knows every part of the texts added to it; while a
document streams through it word by word, it tells how many of the last words
stand together in one of these texts. Where that are 13 or more, they go.

One automaton of all texts fits nowhere, and sending every document through the
automata of all others would take time that grows with the square of the
corpus. So texts are dealt into shards by content. Of every window of 13 words,
the group of four words with the least hash is its anchor, and all windows with
one anchor meet in one shard, as the pieces of text that they cover. Equal
windows have equal anchors, so a repeated passage always finds its first place.
A shard's pieces come in the order of their documents: each is compared with
those of the documents before, then added. Only anchors that meet another
document are worth a shard, so these are found first, from their hashes alone.

A group of words that stands in very many documents would fill one shard. Its
windows are dealt by all their words instead, so that only equal ones meet.

Defined cases: a null text or one of fewer than 13 words loses nothing; copies of
a text all lose their words but for that with the smallest id; rows of equal id
don't remove from each other; a row without id stays whole and removes nothing
elsewhere. Columns of the input may have any names.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfwise.llm.common import python_ready, saved, table, utf8
from shelfwise.llm.shingles import mix

#: Words in the shortest passage that is removed, and in an anchor.
LEAST, ANCHOR = 13, 4
#: An anchor with more pieces of text than this has them dealt by whole windows.
FREQUENT = 5_000
#: Pieces handed on at once.
TOGETHER = 10_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ANCHORS = StructType([StructField(c, LongType()) for c in ("anchor", "doc_id")])
#: ``version`` tells texts of the same id apart; ``start`` is the piece's first word.
PIECES = StructType([*_ANCHORS, *[StructField(c, LongType()) for c in ("version", "start")], StructField("piece", StringType())])
SPANS = StructType([StructField(c, LongType()) for c in ("doc_id", "version", "start", "end")])
_CUT = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())])


def anchored(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each stretch of windows with the same anchor: the anchor, its first window and the one after its last."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    groups = np.zeros(len(words) - ANCHOR + 1, np.uint64)
    for i in range(ANCHOR):
        groups = mix(groups * _ODD + hashes[i : i + len(groups)])
    at = np.lib.stride_tricks.sliding_window_view(groups, LEAST - ANCHOR + 1).argmin(axis=1)
    at += np.arange(len(at))
    starts = np.concatenate(([0], np.flatnonzero(np.diff(at)) + 1))
    return groups[at[starts]].view(np.int64), starts, np.append(starts[1:], len(at))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        split = [(d, t.split()) for d, t in zip(batch["doc_id"].to_pylist(), utf8(batch["text"]), strict=True)]
        found = [(d, np.unique(anchored(w)[0])) for d, w in split if len(w) >= LEAST]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([a for _, a in found] or [[]]), pa.int64()),
             pa.array(np.repeat([d for d, _ in found], [len(a) for _, a in found]), pa.int64())], names=_ANCHORS.names)


def _met(sorted_rows: pa.RecordBatch) -> pa.RecordBatch:
    """The rows that share their anchor with the row before or after; at the edges, that may be in another batch."""
    if not sorted_rows.num_rows:
        return sorted_rows
    anchors = sorted_rows["anchor"].to_numpy()
    same = anchors[1:] == anchors[:-1]
    return sorted_rows.filter(pa.array(np.append(True, same) | np.append(same, True)))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done, size = [], 0
        for doc_id, text, shared in zip(batch["doc_id"].to_pylist(), utf8(batch["text"]), batch["shared"], strict=True):
            words = text.split()
            if len(words) < LEAST:
                continue
            anchors, starts, ends = anchored(words)
            meets = np.isin(anchors, shared.values.to_numpy())
            anchors, starts, ends = anchors[meets], starts[meets], ends[meets]
            pieces = [b" ".join(words[s : e + LEAST - 1]) for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
            same = [np.full(len(anchors), n) for n in (doc_id, zlib.crc32(text))]
            done.append(pa.RecordBatch.from_arrays(
                [*map(pa.array, (anchors, *same, starts)), pa.array(pieces, pa.binary()).cast(pa.string())], names=PIECES.names))
            size += len(anchors)
            if size >= TOGETHER:
                yield pa.concat_batches(done)
                done, size = [], 0
        if done:
            yield pa.concat_batches(done)


class SuffixAutomaton:
    """Knows every part of the word sequences added to it."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length, self.last = [-1], [0], 0

    def _state(self, following: dict, link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def add(self, words: list[bytes]) -> None:
        """Add a sequence. What stands at its end equals no word, so that no match runs on into the next one."""
        last = self.last
        for word in (*words, object()):
            new, at = self._state({}, 0, self.length[last] + 1), last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at >= 0:
                old = self.next[at][word]
                if self.length[old] > self.length[at] + 1:
                    # the state also stands for longer parts that don't occur here: split it
                    short = self._state(dict(self.next[old]), self.link[old], self.length[at] + 1)
                    while at >= 0 and self.next[at].get(word) == old:
                        self.next[at][word] = short
                        at = self.link[at]
                    self.link[old] = old = short
                self.link[new] = old
            last = new
        self.last = last

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """After each word, how many of the last words stand together in a sequence."""
        at = length = 0
        for word in words:
            while at and word not in self.next[at]:
                at = self.link[at]
                length = self.length[at]
            if word in self.next[at]:
                at, length = self.next[at][word], length + 1
            yield length


class Shard:
    """Pieces of text under one anchor, which come in the order of their documents."""

    def __init__(self) -> None:
        self.automaton = SuffixAutomaton()
        self.doc_id: int | None = None
        self.own: set[str] = set()
        self.known: set[str] = set()
        self.unread: list[str] = []

    def repeated(self, doc_id: int, piece: str) -> list[list[int]]:
        """The words of ``piece`` in passages of earlier documents, as start and end."""
        if doc_id != self.doc_id:
            self.unread += self.own - self.known
            self.known |= self.own
            self.doc_id, self.own = doc_id, set()
        self.own.add(piece)
        words = piece.split(" ")
        if piece in self.known:
            return [[0, len(words)]]
        while self.unread:
            self.automaton.add(self.unread.pop().split(" "))
        spans: list[list[int]] = []
        for end, length in enumerate(self.automaton.matches(words), 1):
            if length >= LEAST:
                if spans and end - length <= spans[-1][1]:
                    spans[-1][1] = end
                else:
                    spans.append([end - length, end])
        return spans


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    of, shard = None, Shard()
    for batch in batches:
        rows = []
        for anchor, doc_id, version, start, piece in zip(*[c.to_pylist() for c in _met(batch).columns], strict=True):
            if anchor != of:
                of, shard = anchor, Shard()
            rows += [(doc_id, version, start + a, start + b) for a, b in shard.repeated(doc_id, piece)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 4, names=SPANS.names)


def _dealt(pieces: DataFrame, frequent: DataFrame) -> DataFrame:
    """The pieces, with those of ``frequent`` anchors cut into windows under an anchor of their own."""
    words = F.split("piece", " ")

    def window(i: Column) -> Column:
        text = F.array_join(F.slice(words, i + 1, LEAST), " ")
        return F.struct(F.xxhash64(text).alias("anchor"), (F.col("start") + i).alias("start"), text.alias("piece"))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - LEAST), window)
    whole = F.array(F.struct("anchor", "start", "piece"))
    often = frequent.select(F.col("anchor").alias("often"))
    parts = F.explode(F.when(F.col("often").isNotNull(), windows).otherwise(whole)).alias("part")
    return pieces.join(often, F.col("anchor") == F.col("often"), "left").select("doc_id", "version", parts).select(
        "part.anchor", "doc_id", "version", "part.start", "part.piece")


def _joined(spans: Column) -> Column:
    """Spans sorted and joined where they touch."""
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def step(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(span["start"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), none, step)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``of_id, found``: the words of ``docs`` that repeat a passage of a document with a smaller id, by version of the text."""
    python_ready(docs.sparkSession)
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    anchors = texts.mapInArrow(_anchors, _ANCHORS).repartition("anchor").sortWithinPartitions("anchor")
    anchors = saved(anchors.mapInArrow(lambda batches: map(_met, batches), _ANCHORS), "shared-anchors")
    frequent = saved(anchors.groupBy("anchor").count().filter(F.col("count") > FREQUENT), "frequent-anchors")
    shared = anchors.groupBy(F.col("doc_id").alias("in_id")).agg(F.collect_list("anchor").alias("shared"))
    pieces = texts.join(shared, F.col("doc_id") == F.col("in_id")).select("doc_id", "text", "shared").mapInArrow(_pieces, PIECES)
    pieces = _dealt(pieces, frequent)
    found = pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(_repeated, SPANS)
    return found.groupBy(F.col("doc_id").alias("of_id")).agg(F.collect_set(F.struct("version", "start", "end")).alias("found"))


@F.arrow_udf(_CUT)
def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Words, removed words and the words that stay, joined by single spaces."""
    rows = []
    for text, gone in zip(utf8(texts), spans.to_pylist(), strict=True):
        words = text.split()
        n = len(words)
        for span in reversed(gone or []):
            del words[span["start"] : span["end"]]
        rows.append((n, n - len(words), b" ".join(words)))
    counts = [pa.array([r[i] for r in rows], pa.int64()) for i in range(2)]
    return pa.StructArray.from_arrays([*counts, pa.array([r[2] for r in rows], pa.binary()).cast(pa.string())], names=_CUT.names)


def with_passages_cut(docs: DataFrame, *keep: str) -> DataFrame:
    """``row`` (the columns in ``keep``, else all) and ``cut``: number of words, of removed ones, and the text that stays."""
    row = F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row")
    # texts meet their spans by id alone, as they met their anchors, so that Spark can use the same shuffled texts again
    spans = repeated_spans(docs)
    rows = docs.filter("doc_id IS NOT NULL").join(spans, F.col("doc_id") == F.col("of_id"), "left")
    own = F.filter("found", lambda s: s["version"] == F.crc32(F.col("text").cast("binary")))
    rows = rows.select(row, "text", _joined(F.transform(own, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))).alias("spans"))
    whole = docs.filter("doc_id IS NULL").select(row, "text", F.lit(None).cast(rows.schema["spans"].dataType).alias("spans"))
    return rows.unionByName(whole).select("row", cut("text", "spans").alias("cut"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those removed, and a digest of what stays."""
    cut_rows = with_passages_cut(table(spark, tables_dir, "documents"), "doc_id")
    return cut_rows.select("row.doc_id", "cut.n_words", "cut.n_removed", F.sha2(F.col("cut.kept").cast("binary"), 256).alias("kept_sha256"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """All rows of ``docs``; where passages go, the other words of the text are joined by single spaces."""
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept")).otherwise(F.col("row.text"))
    return with_passages_cut(docs).select(F.col("row").withField("text", text).alias("row")).select("row.*")
