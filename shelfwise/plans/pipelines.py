"""End-to-end jobs: discover product pages, extract feeds, search the gaps and enrich the masters.

The stored crawl is replayed as joins.  Product URLs are discovered from
the links of each shop's listing pages; each URL's latest successful fetch
is selected from narrow columns.  Every shop's profile reads the shop's
product pages where they lie, and only its short records are joined to the
selected ids, so page bodies are never shuffled or copied.  Extracted records take the place of
feed rows: priority comes from the feed manifest and row order from the
page, and the enrichment steps are the same ones the stored feeds use.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import csv_value, has_image, normalize_image, normalize_sku, py_strip
from shelfwise.operators import feeds as ops
from shelfwise.operators.dom_pass import dom_pass
from shelfwise.operators.tables import union_by_name
from shelfwise.plans import catalog, profiles, refresh
from shelfwise.plans.pages import drop_query_fragment, lower_host, url_path
from shelfwise.session import work_dir
from shelfwise.sources import files
from shelfwise.sources.tables import html_pages, read_table

log = logging.getLogger("shelfwise")

# The record profile that reads each shop's product pages.
FEED_PROFILES = {
    "ovenmark": "bake_shop_table",
    "traypoint": "bake_meta_description",
    "moldworks": "bake_chinese_table",
    "pastryloft": "bake_marketplace",
    "dishhall": "ware_table_and_list",
    "platewise": "ware_storefront",
    "servestock": "ware_compare_grid",
    "cuphouse": "ware_vendor_category",
}
# The profile for every other shop of a family.
FAMILY_PROFILES = {"bakeware": "bake_shop_table", "tableware": "ware_basic"}
# Shops whose products come from stored search API payloads rather than product pages.
API_SHOPS = ("bakemart",)


def url_key(u):
    """A URL for matching: scheme and host lower-cased, query and fragment dropped."""
    return lower_host(drop_query_fragment(u))


# Listing pages: category pages (/c/...) and home pages.
def _is_listing(url):
    return url_path(url).startswith("/c/") | url_path(url).isin("", "/")


def discover_product_pages(pages: DataFrame, marker: str = "/product/") -> DataFrame:
    """``page_id`` of the latest status-200 fetch of every product URL a listing page links to.

    ``pages`` holds ``page_id, site, url, status, fetched_at, html``.  Links
    are read from the home and ``/c/`` pages; URLs are matched with scheme and
    host lower-cased and query and fragment dropped.  Only the narrow
    ``(site, url, fetched_at, page_id)`` columns are aggregated.
    """
    listings = html_pages(pages.select("site", "url", "status", "html")).filter(_is_listing(F.col("url")))
    links = dom_pass(listings, ["links"], keep=("site",))
    linked = links.select("site", F.explode("links").alias("l")).filter(
        F.col("l.href").contains(marker) & ~py_strip(F.col("l.href")).startswith("javascript:")
    ).select("site", url_key(F.col("l.abs")).alias("key")).distinct()
    ok = pages.select("page_id", "site", "url", "status", "fetched_at").filter(
        (F.col("status") == 200) & F.col("url").contains(marker))
    latest = ok.groupBy("site", url_key(F.col("url")).alias("key")).agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return latest.join(linked, ["site", "key"], "left_semi").select("page_id")


def latest_ok_pages(spark: SparkSession, tables_dir: str, sites, marker: str = "/product/") -> DataFrame:
    """``(site, key, page_id)`` of the latest status-200 fetch of each product URL."""
    pages = read_table(spark, tables_dir, "web_pages").select("page_id", "site", "url", "status", "fetched_at")
    ok = pages.filter(F.col("site").isin(list(sites)) & (F.col("status") == 200) & F.col("url").contains(marker))
    return ok.groupBy("site", url_key(F.col("url")).alias("key")).agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))


def discovered_ids(spark: SparkSession, tables_dir: str, sites) -> DataFrame:
    """``page_id`` of the latest stored fetch of every discovered product page, written once."""
    pages = read_table(spark, tables_dir, "web_pages").select(
        "page_id", "site", "url", "status", "fetched_at", "html").filter(F.col("site").isin(list(sites)))
    return files_to_table(spark, discover_product_pages(pages), "discovered_pages")


def build_catalog(pages: DataFrame, profile: str, source: str | None = None) -> DataFrame:
    """Discover the product pages of a page table and extract one record per page with a profile.

    ``pages`` is any table of stored fetches (``page_id, site, url, status,
    fetched_at, html``), for example one shop's crawl.  Pages whose extraction
    fails are written to a rejects partition in the checkpoint folder.
    """
    spark = pages.sparkSession
    prof = profiles.PROFILES[profile]
    products = pages.filter((F.col("status") == 200) & F.col("url").contains("/product/")).select(
        "page_id", "site", "url", "html")
    args = []
    if prof.needs_source:
        args.append(source or "")
    if prof.needs_cards:
        args.append(profiles.listing_cards(pages.select("page_id", "url", "status", "html", "fetched_at")))
    records = profiles.split_rejects(spark, prof.fn(products, *args), profile)
    return records.join(discover_product_pages(pages), "page_id", "left_semi")


def _manifest(spark, tables_dir):
    return ops.read_manifest(read_table(spark, tables_dir, "feed_sources"))


def _feed_rows(recs: DataFrame, feed: ops.FeedInfo, order_cols) -> DataFrame:
    """Records in the feed's own column order, tagged with feed name, priority and order."""
    cols = [F.col(c) if c in recs.columns else F.lit(None).cast("string").alias(c) for c in feed.columns]
    return recs.select(
        F.lit(feed.feed_name).alias("feed_name"), F.lit(feed.family).alias("family"),
        F.lit(feed.source_rank).cast("int").alias("source_rank"), F.lit(feed.record_schema).alias("record_schema"),
        F.struct(*order_cols).alias("row_order"), *cols,
    )


def extracted_feeds(spark: SparkSession, tables_dir: str, family: str | None = None) -> DataFrame:
    """Every shop's discovered product pages extracted by its profile, stacked by column name."""
    manifest = _manifest(spark, tables_dir)
    shops = [f for f in manifest if f.host and (family is None or f.family == family)]
    page_shops = [f.feed_name for f in shops if f.feed_name not in API_SHOPS]
    chosen = discovered_ids(spark, tables_dir, page_shops) if page_shops else None
    parts = []
    for f in shops:
        if f.feed_name in API_SHOPS:
            recs = profiles.extract_bake_search_api(spark, tables_dir, f.feed_name)
            parts.append(_feed_rows(recs, f, [F.coalesce(F.col("page_id"), F.lit(-1)).alias("page_id"),
                                              F.col("pos")]))
        else:
            source = f.host[4:] if (f.host or "").startswith("www.") else (f.host or f.feed_name)
            recs = profiles.run_profile(spark, tables_dir, FEED_PROFILES.get(f.feed_name, FAMILY_PROFILES[f.family]), sites=[f.feed_name], source=source)
            recs = recs.join(chosen, "page_id", "left_semi")
            parts.append(_feed_rows(recs, f, [F.col("page_id"), F.lit(0).alias("pos")]))
    return union_by_name(parts)


def catalog_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discover each shop's product pages from its listings and extract one record per page.

    One row per extracted record: feed name, family, priority, record layout,
    the page it came from and the union of the feed layouts' columns. ``pos``
    is the record's place on its page, or the id of its snapshot row.
    """
    out = extracted_feeds(spark, tables_dir)
    return out.select("feed_name", "family", "source_rank", "record_schema",
                      F.col("row_order.page_id").alias("page_id"), F.col("row_order.pos").cast("bigint").alias("pos"),
                      *[c for c in out.columns if c not in ("feed_name", "family", "source_rank", "record_schema",
                                                            "row_order")])


# -- bakeware: crawl, search the gaps, enrich ---------------------------------------------------------
def crawl_search_enrich_bakeware(spark: SparkSession, tables_dir: str, n: int | None = None,
                                 out_path: str | None = None) -> DataFrame:
    """Extract the bakeware shops, stack them as feeds, search the keys none carries, then
    fill the bakeware master from the ranked feeds and report the match rate.

    All missing keys are searched, since the answers are stored pages; ``n`` sets a limit.
    Returns the enriched master with a ``matched`` flag per row.
    """
    feeds = extracted_feeds(spark, tables_dir, "bakeware")
    feeds = files_to_table(spark, feeds, "bakeware_feeds")
    keyed = feeds.withColumn("key", normalize_sku(F.col("sku")))
    master = read_table(spark, tables_dir, "bake_master")
    master_keys = master.select(normalize_sku(F.col("sku")).alias("key")).filter(F.col("key").isNotNull()).distinct()
    missing = master_keys.join(keyed.select("key").filter(F.col("key").isNotNull()), "key", "left_anti")
    gap = refresh.gap_search_rows(spark, tables_dir, n, missing=missing)
    gap_feed = next((f for f in _manifest(spark, tables_dir) if f.feed_name == "addon_search"), None)
    rank = gap_feed.source_rank if gap_feed is not None else 1 << 20
    gap_rows = gap.select(
        F.lit("addon_search").alias("feed_name"), F.lit(rank).cast("int").alias("source_rank"),
        F.struct(F.lit(0).cast("bigint").alias("page_id"), F.lit(0).alias("pos")).alias("row_order"),
        normalize_sku(F.col("sku")).alias("key"), "sku", "name", "image_link", "product_url", "source")
    rows = keyed.unionByName(gap_rows, allowMissingColumns=True)
    rows = rows.withColumn("_ord", F.struct("source_rank", "row_order"))
    win = ops.first_per_key(rows, "key", ["_ord"], catalog.BAKE_TARGETS, prefer=has_image(F.col("image_link")))
    winners = win.select("key", *[(normalize_image(F.col(c)) if c == "image_link" else csv_value(F.col(c))).alias("w_" + c)
                                  for c in catalog.BAKE_TARGETS])
    flagged = catalog.enrich_bakeware(master, winners, flag="matched")
    out = catalog._write_and_read(spark, flagged, "bake_master_crawled", out_path)
    report = out.agg(F.count(F.lit(1)).alias("rows"), F.count_if("matched").alias("matched")).first()
    log.info("bakeware crawl and enrichment: %s rows, %s matched", report.rows, report.matched)
    return out


def files_to_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back (cuts lineage)."""
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -- tableware: traverse, extract, enrich on the exact key ---------------------------------------------
def crawl_enrich_tableware(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Extract the tableware shops into feeds, then fill the tableware master's blank cells from
    the first record per exact trimmed part number (shops in priority order, pages in order)."""
    feeds = files_to_table(spark, extracted_feeds(spark, tables_dir, "tableware"), "tableware_feeds")
    key = py_strip(csv_value(F.coalesce(F.col("manufacturer"), F.col("mfr"))))
    rows = feeds.select(
        "*", F.when(key != "", key).alias("key"),
        F.coalesce(csv_value(F.col("volume_capacity")), csv_value(F.col("capacity"))).alias("capacity_value"),
        F.col("upc_barcode").alias("barcode_value"),
        F.struct("source_rank", "row_order").alias("_ord"),
    )
    value_cols = sorted(set(catalog.WARE_TARGETS.values()))
    win = ops.first_per_key(rows, "key", ["_ord"], value_cols)
    winners = win.select("key", *[csv_value(F.col(c)).alias("w_" + c) for c in value_cols])
    master = read_table(spark, tables_dir, "ware_master")
    return catalog._write_and_read(spark, catalog.enrich_tableware(master, winners), "ware_master_crawled", out_path)


# -- one shop to an inventory workbook ------------------------------------------------------------------
def one_site_item_catalog(spark: SparkSession, tables_dir: str, site: str = "servestock",
                          profile: str = "item_datalayer", out_dir: str | None = None) -> DataFrame:
    """One shop's categories, paginated listings and product pages to the 18-column inventory
    catalog, saved as a workbook; returns the catalog rows."""
    recs = profiles.run_profile(spark, tables_dir, profile, sites=[site])
    rows = recs.join(discovered_ids(spark, tables_dir, [site]), "page_id", "left_semi")
    path = out_dir or work_dir(spark, f"{site}_catalog")
    book = rows.withColumn("workbook", F.lit(site))
    manifest = files.write_group_workbooks(book, path, "workbook", "page_id", columns=profiles.ITEM18)
    written = manifest.collect()
    log.info("%s catalog saved as %s", site, [r.file for r in written])
    return rows


# -- several shops, each owning some columns ----------------------------------------------------------
# Which shop supplies which tableware master columns: the main shop most of them, a second
# volume, pattern and the vendor attributes, a third the barcode.  Each applies even when the others find nothing.
SOURCE_COLUMNS = [
    ("dishhall", "ware_table_and_list", {
        "image_link": "image_link", "overview": "overview", "length": "length", "width": "width",
        "height": "height", "diameter": "diameter", "color": "color", "material": "material",
        "ean_code": "ean_code", "capacity": "volume_capacity"}),
    ("cuphouse", "ware_vendor_full", {"volume": "volume_capacity", "pattern": "pattern", "features": "features",
                                      "shape": "shape", "edge_style": "edge_style"}),
    ("platewise", "ware_storefront", {"barcode": "upc_barcode"}),
]


def _source_values(spark: SparkSession, tables_dir: str, site: str, profile: str, cols: dict) -> DataFrame:
    """One row per part number the shop's latest product page answers: the owned values."""
    latest = latest_ok_pages(spark, tables_dir, [site])
    recs = profiles.run_profile(spark, tables_dir, profile, sites=[site]).join(latest.select("page_id"), "page_id", "left_semi")
    slug = F.upper(F.regexp_extract(F.col("product_url"), profiles.PRODUCT_SLUG, 1))

    def value(f):
        if f not in recs.columns:
            return F.lit(None).cast("string")
        return F.when(~F.col(f).isin("", "N/A"), F.col(f))

    vals = [value(f).alias(f"{site}__{m}") for m, f in cols.items()]
    picked = recs.select(slug.alias("_key"), F.col("page_id"), *vals).filter(F.col("_key") != "")
    # one page per key: the latest fetch was taken per URL; a key has one product URL per shop
    return picked.groupBy("_key").agg(*[F.max_by(c, "page_id").alias(c) for c in picked.columns if c.startswith(site)],
                                      F.lit(True).alias(f"{site}__found"))


def multi_source_lookup(spark: SparkSession, tables_dir: str, sources=SOURCE_COLUMNS) -> DataFrame:
    """Fill tableware master columns from several shops' product pages, each shop owning some
    columns; a shop's values apply whether or not the others found the part number.
    A miss keeps the master's value."""
    master = read_table(spark, tables_dir, "ware_master")
    key = F.upper(py_strip(csv_value(F.col("mfr_catalog_no"))))
    out = master.withColumn("_key", F.when(key != "", key))
    found = []
    for site, profile, cols in sources:
        vals = _source_values(spark, tables_dir, site, profile, cols)
        out = out.join(vals, "_key", "left")
        for m in cols:
            out = out.withColumn(m, F.coalesce(F.col(f"{site}__{m}"), F.col(m)))
        found.append(F.coalesce(F.col(f"{site}__found"), F.lit(False)).alias(f"found_{site}"))
    return out.select(*master.columns, *found)


# -- the first product of each category ------------------------------------------------------------------
# Tableware shops sampled by default.
SAMPLE_SITES = ("dishhall", "platewise", "servestock", "cuphouse")
# The first page of a category listing: /c/NAME, optionally with a trailing slash.
FIRST_LISTING_PATH = r"^/c/[^/]+/?$"


def first_product_per_category(spark: SparkSession, tables_dir: str, sites) -> DataFrame:
    """``(site, category, key)``: the first product linked from each category's latest first page."""
    pages = read_table(spark, tables_dir, "web_pages").select("page_id", "site", "url", "status", "html", "fetched_at")
    listings = html_pages(pages.filter(F.col("site").isin(list(sites)))).filter(
        url_path(F.col("url")).rlike(FIRST_LISTING_PATH))
    cards = dom_pass(listings, ["link_cards"], keep=("page_id", "site", "url", "fetched_at"))
    first = F.get(F.filter("link_cards", lambda c: c["href"].contains("/product/")), 0)
    per_page = cards.select("site", "page_id", "fetched_at", url_key(F.col("url")).alias("category"),
                            url_key(first["abs"]).alias("key")).filter(F.col("key").isNotNull())
    return per_page.groupBy("site", "category").agg(F.max_by("key", F.struct("fetched_at", "page_id")).alias("key"))


def extract_ware_category_sample(spark: SparkSession, tables_dir: str, sites=SAMPLE_SITES) -> DataFrame:
    """A sample record for the first product of each category: code, link, image, overview and
    the attributes named by header cells (height, capacity, colour, material, shape, diameter, features)."""
    firsts = first_product_per_category(spark, tables_dir, sites)
    latest = latest_ok_pages(spark, tables_dir, sites).join(firsts, ["site", "key"])
    pages = profiles.product_pages(spark, tables_dir, sites)
    S = profiles.S
    feats = dom_pass(pages, [
        profiles.SPAN_SKU, profiles.OG_IMAGE, profiles.META_DESC, "ldjson", "th_next",
        profiles.pick("mfr_text", (S("p", classes=("mfr",)),), "text", mode="first"),
        profiles.pick("ids", (S("div", classes=("item-ids",)),), "text", mode="first"),
        profiles.pick("description", (S("div", classes=("description",)),), "text", mode="first"),
        profiles.pick("overview_items", (S("div", id="overview"), S("li")), "text", mode="all"),
    ], keep=("page_id", "site", "url"), errors=True).join(latest.select("page_id", "category"), "page_id")
    p = profiles.jsonld_product(F.col("ldjson"))
    pairs = F.col("th_next")

    def first(label):
        return profiles.nonempty(py_strip(profiles.first_labeled(pairs, label)))

    code = profiles.first_nonempty(F.col("span_sku"), profiles.group(F.col("mfr_text"), profiles.LABELED_CODE),
                                   profiles.mfr_number(F.col("ids")), profiles.jget(p, "$.sku"))
    overview = profiles.first_nonempty(F.col("description"), F.array_join("overview_items", " | "),
                                       F.col("meta_desc"), profiles.jget(p, "$.description"))
    values = {
        "MFR Code": code, "URL": F.col("url"), "Image": profiles.first_nonempty(profiles.ld_image(p), F.col("og_image")),
        "Overview": overview, "Height": first("height"), "Capacity": first("capacity"),
        "Color": F.coalesce(first("colour"), first("color")), "Material": first("material"),
        "Shape": first("shape"), "Diameter": first("diameter"), "Features": first("features"),
    }
    recs = profiles.conform(feats, profiles.SAMPLE11, values, keys=("page_id", "site", "category", "error"))
    return profiles.split_rejects(spark, recs, "ware_category_sample")
