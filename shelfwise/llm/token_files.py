"""Token ids of a corpus in compact binary chunks.

``write_ids`` range-partitions the texts by ``doc_id``, encodes them and writes
a table of chunks. A chunk holds the ids of some whole documents in order. Its
ids are cut into blocks of ``BLOCK``; the little-endian bytes of a block are
transposed into byte planes (all lowest bytes, then all second ones, and so
on), which compress far better than whole ids, and every plane is compressed
with zstandard by itself. The columns beside the planes are the chunk index:
which documents, how many ids each, and in what order the chunks follow.
``read_ids`` needs a single row to decode a chunk, so readers share nothing.

The chunks are rows of a Parquet table, because Spark then writes them to any
store and only once, whatever executors are lost on the way.

Defined cases: a null or empty text is only its end id; a row without
``doc_id`` comes first; rows with equal ids are ordered by their text's hash.
Columns of the input may have any names.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer, models

from shelfwise.llm.common import python_ready, table, utf8
from shelfwise.session import work_dir

END = 2
#: Ids to a block, and ids after which a chunk is closed at the next document's end.
BLOCK, CHUNK = 65_536, 1_000_000
#: Bytes of text encoded at once: the more, the more of its words repeat.
GROUP = 2 << 20
#: Words whose ids a worker remembers, about 200 bytes each; as many older ones are kept beside them.
REMEMBERED = 130_000
#: Characters of the longest word that is remembered: text without spaces would fill the memory and never repeat.
LONGEST = 50

#: The published split pattern of byte-level BPE: no merge crosses these pieces.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A text can be cut before the last white space in front of a word: no piece crosses that place.
UNITS = regex.compile(r"\s?\S+|\s+(?!\S)")
#: Texts that can't be cut before every space and line break: those with longer white space, or with the mark of a cut.
CUT = "\0"
UNEVEN = r"[\t-\r\x{85}\pZ]{3}|[\t-\r\x{85}\pZ]{2}$|\x00"
#: Byte-level BPE writes a byte that has no visible character as the next free one from 256 on.
HIDDEN = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
SHOWN = [chr(HIDDEN.get(b, b)) for b in range(256)]

_CHUNK = StructType([
    StructField("part", IntegerType()), StructField("chunk", IntegerType()), StructField("n_ids", LongType()),
    StructField("doc_ids", ArrayType(LongType())), StructField("lengths", ArrayType(LongType())),
    StructField("planes", ArrayType(BinaryType()))])
_READ = StructType([
    StructField("part", IntegerType()), StructField("chunk", IntegerType()), StructField("doc_id", LongType()),
    StructField("before", LongType()), StructField("n_tokens", LongType()), StructField("ids_crc32", LongType())])


class Encoder:
    """Ids of texts as little-endian 32-bit bytes, remembering the words it has seen.

    Words repeat, so each is looked up once for all texts that are encoded
    together, and few lookups need an encoding. A word's key in ``words`` has
    the white space before it. When ``words`` is full, those used since the
    last time are kept. A new word with punctuation takes the ids of its
    letters from the word without it.
    """

    class _Words(dict):
        def __init__(self, model: models.Model, size: int):
            self.model, self.older = model, {}
            self.packed = [i.to_bytes(4, "little") for i in range(size)]

        def __missing__(self, word: str) -> bytes:
            ids = self.older.get(word)
            if ids is None:
                # letters alone are one piece with the space before them
                pieces = [word] if word[0] == " " and word[1:].isalpha() else PIECES.findall(word)
                ids = self.piece(word) if len(pieces) == 1 else b"".join([self[piece] for piece in pieces])
            if len(word) <= LONGEST:
                self[word] = ids
            return ids

        def piece(self, piece: str) -> bytes:
            packed = self.packed
            if piece.isascii() and piece.isprintable():
                shown = piece.replace(" ", SHOWN[32])
            else:
                shown = "".join([SHOWN[b] for b in piece.encode()])
            return b"".join([packed[t.id] for t in self.model.tokenize(shown)])

        def turn(self) -> None:
            if len(self) > REMEMBERED:
                self.older = dict(self)
                self.clear()

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = self._Words(self.tokenizer.model, self.tokenizer.get_vocab_size())

    def __call__(self, text: str) -> bytes:
        return self.together([text])[0]

    def together(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        self.words.turn()
        column = pa.array(texts, pa.large_string())
        uneven = pc.match_substring_regex(column, UNEVEN)
        for token in self.special:
            uneven = pc.or_(uneven, pc.match_substring(column, token))
        cut = pc.if_else(uneven, "", column)
        for space in " \n":
            cut = pc.replace_substring(cut, space, CUT + space)
        cut = pc.split_pattern(cut, CUT)
        offsets, words = cut.offsets, cut.flatten().dictionary_encode()
        del column, cut
        known = [self.words[w] if w else b"" for w in words.dictionary.to_numpy(zero_copy_only=False)]
        ids = pa.ListArray.from_arrays(offsets, pa.array(known, pa.large_binary()).take(words.indices))
        even = pc.binary_join(ids, pa.scalar(b"", pa.large_binary())).to_pylist()
        return [self.alone(t) if odd else i for t, odd, i in zip(texts, uneven.to_pylist(), even, strict=True)]

    def alone(self, text: str) -> bytes:
        """The ids of a text that holds a special token or can't be cut before every space."""
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.words.__getitem__, UNITS.findall(text)))


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> Encoder:
    """One for each Python worker, which runs many tasks."""
    return Encoder(tokenizer_file)


def to_planes(ids: bytes) -> list[bytes]:
    """Compressed byte planes of little-endian 32-bit ids, four for each block."""
    compress = zstandard.ZstdCompressor(level=3).compress
    blocks = (np.frombuffer(ids[i : i + 4 * BLOCK], np.uint8).reshape(-1, 4) for i in range(0, len(ids), 4 * BLOCK))
    return [compress(plane.tobytes()) for block in blocks for plane in block.T]


def from_planes(planes: list[bytes]) -> bytes:
    expand = zstandard.ZstdDecompressor().decompress
    blocks = []
    for i in range(0, len(planes), 4):
        blocks.append(np.stack([np.frombuffer(expand(p), np.uint8) for p in planes[i : i + 4]], axis=1).tobytes())
    return b"".join(blocks)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
    """Document ids and texts in order, about ``GROUP`` bytes of text at a time."""
    doc_ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"]), strict=True):
            doc_ids.append(doc_id)
            texts.append(text.decode("utf-8", "replace"))
            size += len(text)
            if size >= GROUP:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
    if texts:
        yield doc_ids, texts


def _chunks(tokenizer_file: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file), np.array([END], "<u4").tobytes()
        part, chunk = TaskContext.get().partitionId(), 0
        doc_ids, parts, size = [], [], 0

        def row() -> pa.RecordBatch:
            values = [part, chunk, size // 4, doc_ids, [len(p) // 4 for p in parts], to_planes(b"".join(parts))]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, (
                    pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())), strict=True)],
                names=_CHUNK.names)

        for group, texts in _groups(batches):
            for doc_id, ids in zip(group, encode.together(texts), strict=True):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                size += len(parts[-1])
                if size >= 4 * CHUNK:
                    yield row()
                    chunk, doc_ids, parts, size = chunk + 1, [], [], 0
            # workers outlive their tasks, and others need the room
            pa.default_memory_pool().release_unused()
        if parts:
            yield row()

    return write


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            ids, starts = from_planes(row["planes"]), np.cumsum([0, *row["lengths"]])
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts, starts[1:], strict=False)]
            n = len(sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * n, pa.int32()), pa.array([row["chunk"]] * n, pa.int32()),
                 pa.array(row["doc_ids"], pa.int64()), pa.array(starts[:-1], pa.int64()),
                 pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())], names=_READ.names)


def write_ids(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode every text, append the end id and write the chunks in ascending ``doc_id`` order."""
    python_ready(docs.sparkSession)
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("h")).repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id", "h").select("doc_id", "text")
    ordered.mapInArrow(_chunks(tokenizer_file), _CHUNK).write.option("compression", "none").parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the chunks: ``start`` in the whole corpus, ``n_tokens`` and the checksum of its ids."""
    python_ready(spark)
    chunks = spark.read.schema(_CHUNK).parquet(path)
    index = chunks.select("part", "chunk", "n_ids")
    parts = index.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    in_part = F.sum("n_ids").over(Window.partitionBy("part").orderBy("chunk")) - F.col("n_ids")
    starts = index.withColumn("in_part", in_part).join(parts, "part").select(
        "part", "chunk", (F.col("part_start") + F.col("in_part")).alias("chunk_start"))
    return chunks.mapInArrow(_documents, _READ).join(starts, ["part", "chunk"]).select(
        "doc_id", (F.col("chunk_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of ``docs`` to the shared work folder and read them back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = f"{work_dir(docs.sparkSession, 'token-ids')}/chunks"
    write_ids(docs, path, os.path.join(folder, "byte_bpe_50k.json"))
    return read_ids(docs.sparkSession, path)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts, places and checksums of every document, read back from the binary chunks."""
    return tokenized(table(spark, tables_dir, "documents"))
