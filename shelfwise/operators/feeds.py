"""Feed operators: stacking, key detection, deduplication and quarantine.

Feeds are the CSV outputs of scrapers, stored one row per CSV row in
``feed_records`` with ``file_path`` and ``row_ord`` fixing their order.
``feed_sources`` is the manifest that says which feeds exist, their family,
priority and key column.  The manifest is small metadata, so it is read on
the driver and turned into literal expressions and pushed-down filters;
feed rows themselves never leave the executors.

"First" is always explicit: every choice between rows is a ``min_by`` over
an order struct, so results never depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import csv_value, has_image, is_blank_or_missing, normalize_sku, py_strip

# Substrings that mark a header as the product-key column (after upper-casing).
KEY_TOKENS = ["MFR", "SKU", "MODEL", "CODE", "型號"]

# All text columns a feed row can carry (the union of every feed layout).
FEED_TEXT_COLUMNS = [
    "sku", "item_sku", "model_number", "manufacturer", "mfr", "name", "category_name",
    "image_link", "overview", "length", "width", "height", "diameter", "volume",
    "volume_capacity", "capacity", "material", "color", "pattern", "shape", "features",
    "edge_style", "ean_code", "barcode", "upc", "upc_barcode", "country_of_origin",
    "hazmat", "oversize", "marketplace_uom", "product_url", "source",
]


@dataclass(frozen=True)
class FeedInfo:
    feed_name: str
    host: str | None
    family: str
    source_rank: int
    record_schema: str
    key_column: str
    expected: bool
    has_snapshot: bool
    columns: tuple


def read_manifest(sources: DataFrame) -> list[FeedInfo]:
    """Collect the feed manifest (one small row per feed) to the driver."""
    rows = sources.orderBy("family", "source_rank", "feed_name").collect()
    return [
        FeedInfo(r.feed_name, r.host, r.family, r.source_rank, r.record_schema, r.key_column,
                 bool(r.expected), bool(r.has_snapshot), tuple(r.columns or ()))
        for r in rows
    ]


def feeds_of(manifest: list[FeedInfo], family: str, exclude: tuple = ()) -> list[str]:
    return [f.feed_name for f in manifest if f.family == family and f.feed_name not in exclude]


def by_feed(manifest: list[FeedInfo], value_of, default=None) -> Column:
    """A CASE over ``feed_name`` built from the manifest."""
    expr = None
    for f in manifest:
        v = value_of(f)
        cond = F.col("feed_name") == f.feed_name
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def key_column_value(manifest: list[FeedInfo]) -> Column:
    """The raw value of each row's own key column."""
    return by_feed(manifest, lambda f: F.col(f.key_column))


def detect_key_column(columns: Column) -> Column:
    """Leftmost header whose upper-cased name contains a key token, else the first."""
    hit = F.filter(columns, lambda c: F.exists(F.array(*[F.lit(t) for t in KEY_TOKENS]),
                                               lambda t: F.upper(c).contains(t)))
    return F.coalesce(F.try_element_at(hit, F.lit(1)), F.try_element_at(columns, F.lit(1)))


def stack_feeds(feeds: DataFrame, manifest: list[FeedInfo]) -> DataFrame:
    """One record layout for every feed row, with family, priority and order.

    Missing cells (null or a CSV null token) become null; whitespace is kept.
    ``key`` is the feed's own key column, trimmed, null if empty.  Capacity
    comes from ``volume_capacity``, else ``capacity``, else ``volume``.
    """
    clean = {c: csv_value(F.col(c)) for c in FEED_TEXT_COLUMNS}
    key_raw = by_feed(manifest, lambda f: clean[f.key_column])
    key = py_strip(key_raw)
    return feeds.select(
        "feed_name",
        by_feed(manifest, lambda f: F.lit(f.family)).alias("family"),
        by_feed(manifest, lambda f: F.lit(f.source_rank)).cast("int").alias("source_rank"),
        "file_path",
        "row_ord",
        F.when(key != "", key).alias("key"),
        clean["name"].alias("name"),
        clean["image_link"].alias("image_link"),
        clean["overview"].alias("overview"),
        clean["length"].alias("length"),
        clean["width"].alias("width"),
        clean["height"].alias("height"),
        clean["diameter"].alias("diameter"),
        F.coalesce(clean["volume_capacity"], clean["capacity"], clean["volume"]).alias("capacity"),
        clean["material"].alias("material"),
        clean["color"].alias("color"),
        clean["pattern"].alias("pattern"),
        clean["ean_code"].alias("ean_code"),
        clean["barcode"].alias("barcode"),
        clean["product_url"].alias("product_url"),
    )


def first_per_key(df: DataFrame, key: str, order: list[str], value_cols: list[str],
                  prefer: Column | None = None) -> DataFrame:
    """Keep one whole row per key: the first by ``order``, or the first preferred one.

    ``prefer`` is a boolean column; rows where it is true win over the rest,
    then ``order`` decides.  Implemented as a partial ``min_by`` aggregate, so
    a hot key is combined map-side and never gathered into one task.
    """
    rank = [(~prefer).alias("_p")] if prefer is not None else []
    ordered = F.struct(*rank, *[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in value_cols])
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(payload, ordered).alias("_w"))
        .select(key, "_w.*")
    )


def bakeware_winners(feeds: DataFrame, manifest: list[FeedInfo], cols: list[str]) -> DataFrame:
    """Per normalised bakeware key, the first feed row with an image, else the first row."""
    rows = feeds.filter(F.col("feed_name").isin(feeds_of(manifest, "bakeware"))).withColumn(
        "source_rank", by_feed(manifest, lambda f: F.lit(f.source_rank))
    ).withColumn("key", normalize_sku(F.col("sku")))
    return first_per_key(rows, "key", ["source_rank", "file_path", "row_ord"], cols,
                         prefer=has_image(F.col("image_link")))


def tableware_rows(feeds: DataFrame, manifest: list[FeedInfo]) -> DataFrame:
    """Tableware feed rows in one layout: part-number key, capacity and barcode unified."""
    rows = feeds.filter(F.col("feed_name").isin(feeds_of(manifest, "tableware")))
    raw_key = F.coalesce(F.col("manufacturer"), F.col("mfr"))
    key = py_strip(csv_value(raw_key))
    return rows.select(
        "*",
        F.when(key != "", key).alias("key"),
        F.coalesce(F.col("volume_capacity"), F.col("capacity")).alias("capacity_value"),
        F.col("upc_barcode").alias("barcode_value"),
    )


def quarantine(feeds: DataFrame, manifest: list[FeedInfo]) -> DataFrame:
    """Flag rows that carry neither a key nor an image as rejected."""
    key = key_column_value(manifest)
    kept = ~is_blank_or_missing(key) | ~is_blank_or_missing(F.col("image_link"))
    kept = F.coalesce(kept, F.lit(False))
    return feeds.select(
        "*",
        kept.alias("kept"),
        F.when(~kept, F.lit("no_key_no_image")).alias("reason"),
    )
