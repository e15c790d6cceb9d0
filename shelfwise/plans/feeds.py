"""Jobs over the supplier feeds: clean, stack, deduplicate and derive fields.

Each job takes a SparkSession and the folder holding the tables and returns
a lazy DataFrame.  Row-level jobs are a single projection over
``feed_records`` (no shuffle); per-key jobs are one partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import measures
from shelfwise.functions.text import (
    csv_safe,
    file_name_of,
    normalize_image,
    normalize_sku,
    py_strip,
    truncate_text,
    warranty_phrase,
)
from shelfwise.operators import feeds as ops
from shelfwise.operators.links import cut_lineage
from shelfwise.session import work_dir
from shelfwise.sources.tables import read_table


def _manifest(spark, tables_dir):
    return ops.read_manifest(read_table(spark, tables_dir, "feed_sources"))


def stack_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row in one record layout with family, priority and row order.

    The stacked table is written once to the shared work folder and read
    back, so later jobs (gap search, enrichment) share it without recomputing.
    """
    manifest = _manifest(spark, tables_dir)
    stacked = ops.stack_feeds(read_table(spark, tables_dir, "feed_records"), manifest)
    path = work_dir(spark, "stacked_feeds")
    stacked.write.mode("overwrite").partitionBy("family").parquet(path)
    out = spark.read.parquet(path)
    return out.select(*[c for c in stacked.columns])


def normalize_feed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw bakeware key (feeds and master) with its normalised key."""
    raw = (
        read_table(spark, tables_dir, "feed_records").select(F.col("sku").alias("raw_key"))
        .unionByName(read_table(spark, tables_dir, "bake_master").select(F.col("sku").alias("raw_key")))
        .filter(F.col("raw_key").isNotNull())
        .distinct()
    )
    return raw.select("raw_key", normalize_sku(F.col("raw_key")).alias("norm_key"))


def normalize_image_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed row's image link, trimmed, placeholders null, ``//`` links made https."""
    return read_table(spark, tables_dir, "feed_records").select(
        "file_path", "row_ord", normalize_image(F.col("image_link")).alias("image")
    )


def best_record_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised bakeware key, the first feed row with a usable image, else the first row."""
    manifest = _manifest(spark, tables_dir)
    feeds = read_table(spark, tables_dir, "feed_records")
    win = ops.bakeware_winners(feeds, manifest, ["file_path", "row_ord", "feed_name", "image_link", "name"])
    return win.select("key", "file_path", "row_ord", "feed_name", "image_link", "name")


def first_record_per_key(spark: SparkSession, tables_dir: str,
                         feed_names: tuple = ("dishhall", "platewise", "servestock")) -> DataFrame:
    """The first whole tableware feed row per trimmed part number (fields never mixed)."""
    rows = read_table(spark, tables_dir, "feed_records").filter(F.col("feed_name").isin(list(feed_names)))
    key = py_strip(F.col("manufacturer"))
    rows = rows.withColumn("key", F.when(key != "", key))
    win = ops.first_per_key(rows, "key", ["file_path", "row_ord"],
                            ["file_path", "row_ord", "feed_name", "name", "image_link", "material", "color"])
    return win


def prefer_source_per_key(spark: SparkSession, tables_dir: str, token: str = "pastryloft",
                          feed_name: str = "addon_search") -> DataFrame:
    """Per gap-search key, the first row whose source names ``token``, else the first row."""
    rows = (
        read_table(spark, tables_dir, "feed_records")
        .filter((F.col("feed_name") == feed_name) & F.col("sku").isNotNull())
        .withColumn("key", F.col("sku"))
    )
    prefer = F.coalesce(F.col("source").contains(token), F.lit(False))
    return ops.first_per_key(rows, "key", ["row_ord", "file_path"], ["file_path", "row_ord", "source"], prefer=prefer)


def quarantine_uninformative_records(spark: SparkSession, tables_dir: str,
                                     quarantine_path: str | None = None) -> DataFrame:
    """Flag feed rows with neither a key nor an image; rejected rows go to a quarantine table.

    The flags are written once; the quarantine table and the returned flags
    both read that written copy, so the split is computed a single time.
    """
    manifest = _manifest(spark, tables_dir)
    flagged = ops.quarantine(read_table(spark, tables_dir, "feed_records"), manifest)
    path = work_dir(spark, "feed_flags")
    flagged.write.mode("overwrite").parquet(path)
    flagged = spark.read.parquet(path)
    target = quarantine_path or work_dir(spark, "quarantine")
    flagged.filter(~F.col("kept")).drop("kept").write.mode("overwrite").parquet(target)
    return flagged.select("file_path", "row_ord", "feed_name", "kept", "reason")


def kept_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that carry a key or an image, unchanged."""
    manifest = _manifest(spark, tables_dir)
    flagged = ops.quarantine(read_table(spark, tables_dir, "feed_records"), manifest)
    return flagged.filter("kept").drop("kept", "reason")


def detect_key_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each feed header, the column used as the product key."""
    src = read_table(spark, tables_dir, "feed_sources")
    return src.select("feed_name", ops.detect_key_column(F.col("columns")).alias("detected"))


def distinct_keys_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set union of normalised keys of bakeware feeds and snapshots, with how many feeds carry each."""
    manifest = _manifest(spark, tables_dir)
    feed_keys = (
        read_table(spark, tables_dir, "feed_records")
        .filter(F.col("feed_name").isin(ops.feeds_of(manifest, "bakeware")))
        .select("feed_name", "sku")
    )
    snap_keys = read_table(spark, tables_dir, "snapshot_records").select("feed_name", "sku")
    keys = feed_keys.unionByName(snap_keys).select("feed_name", normalize_sku(F.col("sku")).alias("key"))
    return keys.filter(F.col("key").isNotNull()).groupBy("key").agg(
        F.count_distinct("feed_name").alias("sources")
    )


def csv_safe_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and overview made safe for a fully quoted price list."""
    return read_table(spark, tables_dir, "feed_records").select(
        "file_path", "row_ord", csv_safe(F.col("name")).alias("name"), csv_safe(F.col("overview")).alias("overview")
    )


def truncate_overviews(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """Overview with whitespace collapsed, cut to ``n`` characters plus '...' when longer."""
    return read_table(spark, tables_dir, "feed_records").select(
        "file_path", "row_ord", truncate_text(F.col("overview"), n).alias("overview_short")
    )


def warranty_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warranty phrase such as '2 Years Warranty' read from each overview."""
    return read_table(spark, tables_dir, "feed_records").select(
        "file_path", "row_ord", warranty_phrase(F.col("overview")).alias("warranty")
    )


def image_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File name of each usable feed image: the text after the last slash, query kept."""
    return read_table(spark, tables_dir, "feed_records").select(
        "file_path", "row_ord", file_name_of(F.col("image_link")).alias("file_name")
    )


def measures_from_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, width, height, diameter and capacity read from product names."""
    df = read_table(spark, tables_dir, "feed_records")
    name = F.col("name")
    dims = measures.dimensions_cm(name)
    return df.select(
        "file_path",
        "row_ord",
        dims["length"].alias("length"),
        dims["width"].alias("width"),
        dims["height"].alias("height"),
        measures.diameter_or_from_name(F.col("diameter"), name).alias("diameter"),
        measures.capacity_from_text(name).alias("capacity"),
    )


def keyed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stacked feed row with the ``key`` its product is known by, null if it has none, and a usable ``ean``."""
    rows = ops.stack_feeds(read_table(spark, tables_dir, "feed_records"), _manifest(spark, tables_dir))
    key = F.when(F.lower("key") != "not found", F.col("key"))
    ean = py_strip(F.col("ean_code"))
    return rows.withColumns({
        "key": F.when(F.col("family") == "bakeware", normalize_sku(key)).otherwise(key),
        "ean": F.when(ean.rlike("^[0-9]{8,14}$") & ~ean.rlike("^0+$"), ean)})


def recover_keys_by_ean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows without a usable key, each with the key that most rows of the same EAN and family carry.

    ``candidates`` above 1 means that the EAN stands on rows with different keys.
    """
    # a narrow copy, since the rows are read three times
    rows = cut_lineage(keyed_rows(spark, tables_dir).select("file_path", "row_ord", "feed_name", "family", "key", "ean"), "feed_keys")

    donors = rows.filter("key IS NOT NULL AND ean IS NOT NULL").groupBy("family", "ean", "key").agg(F.count("*").alias("n"))
    best = donors.groupBy("family", "ean").agg(
        F.min_by(F.struct("key", "n"), F.struct(-F.col("n"), "key")).alias("best"), F.count("*").alias("candidates"))
    lost = rows.filter("key IS NULL").drop("key")
    # rows without an EAN go past the join, where they would all meet in one task
    matched = lost.filter("ean IS NOT NULL").join(best, ["family", "ean"], "left")
    matched = matched.unionByName(lost.filter("ean IS NULL"), allowMissingColumns=True)
    return matched.select(
        "file_path", "row_ord", "feed_name", "ean", F.col("best.key").alias("recovered_key"),
        F.coalesce("best.n", F.lit(0)).cast("bigint").alias("donors"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"))
