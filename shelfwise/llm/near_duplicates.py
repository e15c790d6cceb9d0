"""Group documents whose word shingles overlap by 80 % or more.

1. Every text becomes a set of shingles, a digest of that set and the band
   buckets of its SuperMinHash signature. Texts with equal sets are one node.
2. Nodes that share a bucket may be linked. Instead of comparing all pairs in
   a bucket, each node is compared with the bucket's hub, the node that shares
   most buckets with others. Links are confirmed on the full sets.
3. Two nodes that don't both link to their hub can still link to each other.
   Then they either share a shingle that the hub lacks, one of the rarest of
   both, or what each shares with the hub is alone enough for 80 %. Both cases
   are found by joins, and the few pairs are confirmed on the full sets too.
4. Union-find joins the links into groups.

Work grows with the number of nodes in a bucket, not with its square. With 50
bands of 6 places a pair at exactly 0.8 is missed once in four million.

Defined cases: a null text or one without words is in no group but its own;
one of fewer words than a shingle is one shingle; repeated rows are equal texts;
a row without id belongs to its group, but never gives it its id. Where all but
one document of a group are dropped, rows are told apart by id and text, so
that different texts without id or under one id never replace each other; rows
with neither id nor words are all kept. Columns of the input may have any names.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from shelfwise.llm.common import WORD, python_ready, saved, table, utf8
from shelfwise.llm.grouping import components
from shelfwise.llm.shingles import bands, shingle_set, signatures

#: Texts handled at once in a task.
BATCH = 256
#: Words in a shingle: where groups are reported, and where all but one document of a group are dropped.
#: Longer shingles ask for more agreement, since every changed word touches more of them.
REPORTED, DROPPED = 4, 5

_SKETCH = StructType([StructField("doc_id", LongType()), StructField("digest", BinaryType()), StructField("node", BinaryType()),
                      StructField("n_shingles", LongType()), StructField("buckets", ArrayType(LongType()))])
_SETS = StructType([StructField("node", BinaryType()), StructField("shingles", ArrayType(LongType()))])


def digest(text: str) -> Column:
    """128 bits that tell texts apart."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def _slices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            part = batch.slice(start, BATCH)
            yield part, [shingle_set(t, length) for t in utf8(part["text"])]


def _sketch(length: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _slices(batches, length):
            distinct = {xxhash.xxh3_128_digest(s.tobytes()): s for s in sets if len(s)}
            buckets = dict(zip(distinct, bands(signatures(list(distinct.values()))).view("int64"), strict=True)) if distinct else {}
            nodes = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["digest"], pa.array(nodes, pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([buckets.get(n) for n in nodes], pa.list_(pa.int64()))], names=_SKETCH.names)

    return sketch


def _full_sets(length: int):
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[bytes] = set()
        for _, sets in _slices(batches, length):
            distinct = {xxhash.xxh3_128_digest(s.tobytes()): s.view("int64") for s in sets if len(s)}
            distinct = {node: s for node, s in distinct.items() if node not in done}
            done.update(distinct)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(distinct), pa.binary()), pa.array(list(distinct.values()), pa.list_(pa.int64()))], names=_SETS.names)

    return full_sets


def similar(both: Column, one: Column, other: Column) -> Column:
    """Whether sets of these sizes with ``both`` elements in common overlap by 80 %."""
    return 100 * both >= 80 * (one + other - both)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs(a, b)`` with the set sizes, the size of the intersection and the shingles of ``a`` that ``b`` lacks."""
    side = lambda c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", F.size("set_a").alias("size_a"), F.size("set_b").alias("size_b"),
        F.array_except("set_a", "set_b").alias("own"),
    ).withColumn("both", F.col("size_a") - F.size("own"))


def _links(compared: DataFrame) -> DataFrame:
    return compared.filter(similar(F.col("both"), F.col("size_a"), F.col("size_b"))).select("a", "b")


def shared_buckets(sketches: DataFrame) -> DataFrame:
    """``bucket, node, others`` of the buckets with two nodes or more."""
    nodes = sketches.filter("n_shingles > 0").select("node", F.explode_outer("buckets").alias("bucket"))
    nodes = nodes.groupBy("bucket", "node").agg(F.lit(1).alias("one"))
    full = nodes.groupBy("bucket").agg((F.count("*") - 1).alias("others")).filter("others > 0")
    return nodes.join(full, "bucket").select("bucket", "node", "others")


def rare_shingles(members: DataFrame, apart: DataFrame) -> DataFrame:
    """``node, hub, shingle``: of the shingles that a member's hub lacks, those by which it can be found.

    Two sets that overlap by 80 % share one of the rarest fifth of each, in any
    order common to both. So it is enough to join on these, and what all pages
    of one template have in common isn't among them.
    """
    own = members.join(apart.select("hub").distinct(), "hub", "left_semi").select("node", "hub", "size", "own")
    rows = own.select("node", "hub", F.floor(F.col("size") / 5 + 1 - F.size("own")).alias("left"), F.explode("own").alias("shingle"))
    times = rows.groupBy("hub", "shingle").agg(F.count("*").alias("times")).filter("times > 1")
    node = Window.partitionBy("node", "hub")
    met = rows.join(times, ["hub", "shingle"]).withColumn("nth", F.row_number().over(node.orderBy("times", "shingle")))
    # shingles of this member alone come first in the order; they meet nobody, but take their places
    return met.withColumn("met", F.count("*").over(node)).filter("nth <= left + met").select("node", "hub", "shingle")


def node_links(docs: DataFrame, sketches: DataFrame, length: int) -> DataFrame:
    """Enough links ``(a, b)`` between nodes to join every group."""
    shared = saved(shared_buckets(sketches), "shared-buckets")
    weight = shared.groupBy("node").agg(F.sum("others").alias("weight"))
    hubs = shared.join(weight, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node"))["node"].alias("b"))
    pairs = shared.join(hubs, "bucket").select(F.col("node").alias("a"), "b").filter("a <> b").distinct()

    wanted = sketches.join(weight.select("node"), "node", "left_semi").groupBy("node").agg(
        F.min(F.struct("doc_id", "digest")).alias("of")).select(F.col("of.doc_id").alias("of_id"), F.col("of.digest").alias("of_digest"))
    texts = docs.select("doc_id", "text", digest("text").alias("digest"))
    texts = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("digest") == F.col("of_digest")), "left_semi")
    sets = saved(texts.mapInArrow(_full_sets(length), _SETS), "shingle-sets").dropDuplicates(["node"])
    compared = saved(_compared(pairs, sets), "hub-pairs")
    near_hub = saved(_links(compared), "hub-links")

    roots = components(near_hub)
    root = lambda c: roots.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}"))
    members = compared.join(root("a"), "a", "left").join(root("b"), "b", "left").select(
        F.col("a").alias("node"), F.col("b").alias("hub"), F.col("size_a").alias("size"), "both", "own",
        F.coalesce("root_a", "a").alias("root"), F.coalesce("root_b", "b").alias("hub_root"))
    members = saved(members, "hub-members")
    apart = members.filter("root <> hub_root").drop("hub_root")
    others = members.drop("hub_root").withColumnsRenamed({c: f"{c}_2" for c in ("node", "size", "both", "root")})

    rare = rare_shingles(members, apart)
    by_own = apart.select("node", "hub", "root", "size").join(rare, ["node", "hub"]).join(
        others.select("node_2", "hub", "root_2", "size_2").join(rare.withColumnRenamed("node", "node_2"), ["node_2", "hub"]), ["hub", "shingle"])
    by_own = by_own.filter((F.col("root") != F.col("root_2")) & similar(F.least("size", "size_2"), F.col("size"), F.col("size_2")))
    # a smaller member than the hub is needed to reach 80 % through the hub's shingles alone
    least = members.groupBy("hub").agg(F.min("size").alias("least"))
    through = apart.drop("own").join(least, "hub").filter(similar(F.col("both"), F.col("size"), F.col("least"))).join(others.drop("own"), "hub")
    through = through.filter((F.col("root") != F.col("root_2")) & similar(F.least("both", "both_2"), F.col("size"), F.col("size_2")))
    rest = by_own.select("node", "node_2").union(through.select("node", "node_2"))
    rest = saved(rest.select(F.least("node", "node_2").alias("a"), F.greatest("node", "node_2").alias("b")).distinct(), "rest-pairs")
    return near_hub.union(_links(_compared(rest, sets)))


def _members(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, digest, n_shingles, root`` for every row of ``docs``; rows with the same root are a group, those without words have none."""
    python_ready(docs.sparkSession)
    sketches = saved(docs.select("doc_id", "text", digest("text").alias("digest")).mapInArrow(_sketch(length), _SKETCH), "sketches")
    roots = components(node_links(docs, sketches, length))
    rows = sketches.filter("n_shingles > 0").select("doc_id", "digest", "n_shingles", "node").join(roots, "node", "left")
    rows = rows.select("doc_id", "digest", "n_shingles", F.coalesce("root", "node").alias("root"))
    alone = sketches.filter("n_shingles = 0").select("doc_id", "digest", "n_shingles", F.lit(None).cast("binary").alias("root"))
    return saved(rows.union(alone), "grouped")


def grouped(docs: DataFrame, length: int = REPORTED) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``; a group's id is its smallest ``doc_id``."""
    members = _members(docs, length)
    rows = members.filter("root IS NOT NULL")
    first = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = members.filter("root IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return rows.join(first, "root").select("doc_id", "n_shingles", "component_id").union(alone)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document stays."""
    return grouped(table(spark, tables_dir, "documents")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_per_group(docs: DataFrame, length: int = DROPPED) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group, and one of repeated rows."""
    members = _members(docs, length)
    # false sorts before true: a row without id stands for its group only if all lack one
    first = members.filter("root IS NOT NULL").groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "digest")).alias("first"))
    alone = members.filter("root IS NULL AND doc_id IS NOT NULL").select("doc_id", "digest").distinct()
    kept = first.select("first.doc_id", "first.digest").union(alone).toDF("kept_id", "kept_digest")

    unknown = F.col("doc_id").isNull() & ~F.coalesce(F.regexp_like("text", F.lit(WORD)), F.lit(False))
    rows = docs.filter(~unknown).select(F.struct("*").alias("row"), F.col("doc_id").alias("of"), digest("text").alias("h"))
    same = Window.partitionBy("of", "h").orderBy("h")
    chosen = (
        rows.join(kept, F.col("of").eqNullSafe(F.col("kept_id")) & (F.col("h") == F.col("kept_digest")), "left_semi")
        .withColumn("nth", F.row_number().over(same))
        .filter("nth = 1")
        .select("row.*")
    )
    return chosen.union(docs.filter(unknown))
