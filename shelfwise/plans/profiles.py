"""Record extraction profiles: one shop's product pages to one fixed-layout record each.

A profile is configuration over the shared building blocks: a single DOM
pass that reads only the raw matches the profile needs (own texts,
attributes, table rows, JSON-LD blocks), then one ``select`` of built-in
expressions that chooses between fallbacks, parses identifiers, measures
and stock signals, and conforms the result to the record layout with
``N/A`` for missing values.

Every profile takes a pages DataFrame (``page_id, site, url, html``) so a
pipeline can hand it a pre-filtered, site-partitioned page table; the
``extract_*`` jobs read the stored pages of the profile's default shops.
Pages on which a rule raised are written to a rejects table and dropped,
never silently mixed into the output.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import dom
from shelfwise.functions.measures import CAPACITY, DIMS_CM, DIMS_VI, NUMBER_CM
from shelfwise.functions.text import collapse_ws, csv_safe, normalize_image, py_strip, truncate_text, warranty_phrase
from shelfwise.operators.dom_pass import Feature, dom_pass, pick, resolve
from shelfwise.plans.pages import datalayer_product, jsonld_items, last_of_type, last_wins
from shelfwise.session import work_dir
from shelfwise.sources.tables import html_pages, read_table

log = logging.getLogger("shelfwise")
S = dom.Step

# -- record layouts ------------------------------------------------------------------------------
# Column lists of the record layouts the scrapers write, in output order.
BAKE17 = ["sku", "name", "image_link", "overview", "length", "width", "height", "diameter", "volume",
          "material", "color", "pattern", "ean_code", "barcode", "upc", "product_url", "source"]
BAKE16 = [c for c in BAKE17 if c != "upc"]
WARE21 = ["name", "item_sku", "model_number", "manufacturer", "image_link", "overview", "material", "color",
          "pattern", "length", "width", "height", "volume_capacity", "diameter", "country_of_origin",
          "upc_barcode", "ean_code", "hazmat", "oversize", "marketplace_uom", "product_url"]
VENDOR15 = ["category_name", "product_url", "image_link", "mfr", "overview", "length", "width", "height",
            "capacity", "diameter", "features", "edge_style", "color", "shape", "material"]
VENDOR18 = ["name", "category_name", "manufacturer", "image_link", "overview", "length", "width", "height",
            "diameter", "volume_capacity", "material", "color", "shape", "pattern", "features", "edge_style",
            "country_of_origin", "product_url"]
BRAND14 = ["product_url", "mfr", "image_link", "overview", "material", "pattern", "length", "width", "height",
           "volume", "diameter", "color", "ean_code", "barcode"]
SAMPLE11 = ["MFR Code", "URL", "Image", "Overview", "Height", "Capacity", "Color", "Material", "Shape",
            "Diameter", "Features"]
PRICE3 = ["Item Description", "Item No.", "List Price"]
ITEM18 = ["Item No.", "Mfr Catalog No.", "Group Name", "Ecom Picture Name", "SAP Picture", "Inactive",
          "Indent Item", "# In Stock", "Production Date", "Item Description", "Stock Description", "Warranty",
          "Serial Managed", "# List Price", "Main Category", "Sub1 Category", "Sub2 Category", "Short Description"]

LAYOUTS = {"BAKE17": BAKE17, "BAKE16": BAKE16, "WARE21": WARE21, "VENDOR15": VENDOR15, "VENDOR18": VENDOR18,
           "BRAND14": BRAND14, "SAMPLE11": SAMPLE11, "PRICE3": PRICE3, "ITEM18": ITEM18}

# Bakeware specification labels, English and Chinese, per record field; the first present wins.
BAKE_SPEC_LABELS = {
    "length": ["Length", "長度", "長"],
    "width": ["Width", "寬度", "寬"],
    "height": ["Height", "高度", "高"],
    "diameter": ["Diameter", "直徑"],
    "volume": ["Volume", "Capacity", "容量"],
    "material": ["Material", "材料", "材質"],
    "color": ["Color", "Colour", "顏色"],
    "pattern": ["Pattern", "花紋"],
    "ean_code": ["EAN", "EAN Code"],
    "barcode": ["Barcode", "條碼"],
    "upc": ["UPC"],
}

# Tableware specification labels (lower-cased) per record field; the first present wins.
# Length and width stand in for each other, as one shop labels only one of them.
WARE_SPEC_LABELS = {
    "material": ["material"],
    "color": ["colour", "color"],
    "pattern": ["pattern"],
    "length": ["length", "width"],
    "width": ["width", "length"],
    "height": ["height"],
    "volume_capacity": ["capacity", "volume"],
    "diameter": ["diameter", "top diameter"],
    "country_of_origin": ["country of origin", "origin"],
    "upc_barcode": ["barcode", "outer barcode", "upc"],
    "ean_code": ["ean", "ean code"],
    "shape": ["shape"],
    "features": ["features"],
    "edge_style": ["edge style"],
}

# Lower-cased labels of a specification table plus definition list, per record field; the
# first present wins.  The barcode falls back to the EAN.
TABLE_AND_LIST_LABELS = {
    "material": ["material", "material type"],
    "color": ["color", "colour"],
    "pattern": ["pattern", "design"],
    "length": ["length"],
    "width": ["width"],
    "height": ["height", "depth"],
    "volume_capacity": ["capacity", "volume"],
    "diameter": ["diameter"],
    "country_of_origin": ["country of origin", "made in"],
    "upc_barcode": ["upc", "barcode", "ean"],
    "ean_code": ["ean", "ean code"],
    "model_number": ["model"],
    "hazmat": ["hazmat"],
    "oversize": ["oversize"],
    "marketplace_uom": ["uom"],
}

# Text marking a product as unavailable, matched in lower case.
UNAVAILABLE_TEXT = ["unavailable", "out of stock", "discontinued"]

# -- shared expressions ---------------------------------------------------------------------------
def na(c: Column) -> Column:
    """Missing or empty becomes the text N/A."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("N/A"))


def nonempty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def first_nonempty(*cols: Column) -> Column:
    return F.coalesce(*[nonempty(c) for c in cols])


def group(c: Column, pattern: str, i: int = 1) -> Column:
    """A regular-expression group, null when the pattern does not match."""
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, i))


def joined_owns(c: Column, sep: str = " ") -> Column:
    """Direct text nodes trimmed, empty ones dropped, joined; null when there were none."""
    parts = F.filter(F.transform(c, lambda t: py_strip(t)), lambda t: t != "")
    return F.when(F.size(c) > 0, F.array_join(parts, sep))


def cells_of(row: Column, tag: str | None = None) -> Column:
    return row if tag is None else F.filter(row, lambda c: c["tag"] == tag)


def first_own(cells: Column) -> Column:
    """Own text of the first cell that has a direct text node."""
    return F.get(F.filter(cells, lambda c: c["own"].isNotNull()), 0)["own"]


def spec_map_of(pairs: Column, lower: bool = False) -> Column:
    """Label-value pairs with non-empty label and value, as a map where the last label wins."""
    if lower:
        pairs = F.transform(pairs, lambda p: F.struct(F.lower(p["label"]).alias("label"), p["value"].alias("value")))
    kept = F.filter(pairs, lambda p: (p["label"] != "") & (p["value"] != ""))
    return F.map_from_entries(last_wins(kept, "label"))


def th_td_pairs(rows: Column) -> Column:
    """Per row: own text of its header cells against own text of its data cells."""
    return F.transform(rows, lambda r: F.struct(first_own(cells_of(r, "th")).alias("label"),
                                                 first_own(cells_of(r, "td")).alias("value")))


def first_last_pairs(rows: Column) -> Column:
    """Per row: own text of its first cell against own text of its last cell."""
    return F.transform(rows, lambda r: F.struct(
        F.get(r, 0)["own"].alias("label"),
        F.when(F.size(r) > 1, F.try_element_at(r, F.lit(-1))["own"]).alias("value")))


def first_two_pairs(rows: Column, tag: str = "td") -> Column:
    """Per row: the first two own texts of ``tag`` cells."""
    def pair(r):
        owns = F.filter(cells_of(r, tag), lambda c: c["own"].isNotNull())
        return F.struct(F.get(owns, 0)["own"].alias("label"), F.get(owns, 1)["own"].alias("value"))

    return F.transform(rows, pair)


def header_text_pairs(rows: Column) -> Column:
    """Per row: descendant text of its first header cell against its first data cell."""
    return F.transform(rows, lambda r: F.struct(F.get(cells_of(r, "th"), 0)["text"].alias("label"),
                                                 F.get(cells_of(r, "td"), 0)["text"].alias("value")))


def lookup(m: Column, labels: list[str]) -> Column:
    """The value of the first label present in the map."""
    return F.coalesce(*[F.try_element_at(m, F.lit(k)) for k in labels])


def labeled_values(pairs: Column, label: str, case_sensitive: bool = False) -> Column:
    """Values of pairs whose label contains ``label``, in document order."""
    if case_sensitive:
        hits = F.filter(pairs, lambda p: p["label"].contains(label))
    else:
        hits = F.filter(pairs, lambda p: F.lower(p["label"]).contains(label.lower()))
    return F.transform(hits, lambda p: p["value"])


def first_labeled(pairs: Column, label: str, case_sensitive: bool = False) -> Column:
    return F.get(labeled_values(pairs, label, case_sensitive), 0)


def all_labeled(pairs: Column, label: str, sep: str = ", ") -> Column:
    vals = F.filter(labeled_values(pairs, label), lambda v: v.isNotNull() & (v != ""))
    return F.when(F.size(vals) > 0, F.array_join(vals, sep))


def sku_in_title(title: Column, pattern: str = r"(?i)(SN\d+)") -> Column:
    return F.upper(group(title, pattern))


def dims_from_text(c: Column) -> dict:
    """Length, width and height from the first 'N x N x N cm', each as 'N cm'."""
    return {k: F.concat(group(c, DIMS_CM, i), F.lit(" cm")) for k, i in (("length", 1), ("width", 2), ("height", 3))}


def diameter_in(c: Column) -> Column:
    return F.concat(group(c, NUMBER_CM), F.lit(" cm"))


def capacity_in(c: Column) -> Column:
    """A number and volume unit, as 'N unit' (fluid ounces and fractions understood)."""
    return F.when(c.rlike(CAPACITY), F.concat_ws(" ", F.regexp_extract(c, CAPACITY, 1), F.regexp_extract(c, CAPACITY, 2)))


# A number with a short volume unit, read loosely: '12 Large' reads as '12 L'.
LOOSE_VOLUME = r"(?iU)(\d+(?:\.\d+)?\s*(?:cl|ml|l|ltr|oz))"


def missing(c: Column) -> Column:
    return c.isNull() | (c == "") | (c == "N/A")


def image_file_name(c: Column) -> Column:
    """Text after the last slash, query string kept."""
    return F.when(nonempty(c).isNotNull(), F.substring_index(c, "/", -1))


def category_levels(parts: Column) -> dict:
    return {"Main Category": F.get(parts, 0), "Sub1 Category": F.get(parts, 1), "Sub2 Category": F.get(parts, 2)}


def html_crumbs(crumbs: Column, name: Column, home_words=("Home", "Accueil")) -> Column:
    """Breadcrumb texts without home crumbs and without a last crumb contained in the name."""
    n = F.size(crumbs)
    return F.filter(
        crumbs,
        lambda c, i: ~F.exists(F.array(*[F.lit(w) for w in home_words]), lambda w: c.contains(w))
        & ~((i + 1 == n) & F.coalesce(name.contains(c), F.lit(False))),
    )


def jsonld_product(blocks: Column) -> Column:
    """The last JSON-LD Product object of the page, as JSON text."""
    return last_of_type(jsonld_items(blocks), "Product")


def jget(doc: Column, path: str) -> Column:
    return F.get_json_object(doc, path)


def ld_image(p: Column) -> Column:
    img = jget(p, "$.image")
    return F.when(py_strip(img).startswith("["), jget(p, "$.image[0]")).otherwise(img)


def ld_availability(p: Column) -> Column:
    """schema.org availability name of the Product's offer (an object, or a list's first offer)."""
    offers = jget(p, "$.offers")
    av = F.when(py_strip(offers).startswith("["), jget(p, "$.offers[0].availability")).otherwise(
        jget(p, "$.offers.availability"))
    return F.substring_index(av, "/", -1)


def conform(df: DataFrame, layout: list[str], values: dict, keys=("page_id",), missing_token: str | None = "N/A") -> DataFrame:
    """Select ``keys`` then the layout columns in order; absent or empty values become the token."""
    cols = []
    for c in layout:
        v = values.get(c, F.lit(None).cast("string"))
        v = v.cast("string")
        if missing_token is not None:
            v = F.coalesce(F.nullif(v, F.lit("")), F.lit(missing_token))
        cols.append(v.alias(c))
    return df.select(*keys, *cols)


# -- page inputs ------------------------------------------------------------------------------------
def product_pages(spark: SparkSession, tables_dir: str, sites=None, marker: str = "/product/") -> DataFrame:
    """Status-200 product pages of the given shops, else of all: ``page_id, site, url, html``.

    Every such fetch gives a record, also one whose body is empty or not
    HTML (its fields are then missing).  The site, status and URL filters
    reach the Parquet scan; only five columns are read.
    """
    pages = read_table(spark, tables_dir, "web_pages").select("page_id", "site", "url", "status", "html")
    pages = pages.filter((F.col("status") == 200) & F.col("url").contains(marker))
    pages = pages if sites is None else pages.filter(F.col("site").isin(list(sites)))
    return pages.select("page_id", "site", "url", "html")


def shop_source(spark: SparkSession, tables_dir: str, site: str) -> str:
    """The shop's host without a leading www., as written in a feed's source column."""
    row = read_table(spark, tables_dir, "feed_sources").filter(F.col("feed_name") == site).select("host").first()
    host = (row.host if row is not None else None) or site
    return host[4:] if host.startswith("www.") else host


def extract(pages: DataFrame, features: list, keep=("page_id", "site", "url")) -> DataFrame:
    """The DOM pass of a profile, with an ``error`` column for pages where a rule raised."""
    return dom_pass(pages, features, keep=keep, errors=True)


def split_rejects(spark: SparkSession, records: DataFrame, name: str) -> DataFrame:
    """Write the records once; pages whose extraction failed go to a rejects table.

    The write cuts lineage after the Python stage, so later steps and retries
    never parse pages again.  Returns the good records without ``error``.
    """
    path = work_dir(spark, name)
    # one write: good records under rejected=false, failed pages under rejected=true
    flagged = records.withColumn("rejected", F.col("error").isNotNull())
    flagged.write.mode("overwrite").partitionBy("rejected").parquet(path)
    log.info("%s: pages whose extraction failed are in %s/rejected=true", name, path)
    # the schema is given so that a run without any page still reads back as an empty table
    done = spark.read.schema(flagged.schema).parquet(path)
    return done.filter(~F.col("rejected")).drop("error", "rejected")


# -- common rules ---------------------------------------------------------------------------------
OG_IMAGE = pick("og_image", (S("meta", attrs=(("property", "=", "og:image"),)),), "attr:content", resolve_url=True)
TWITTER_IMAGE = pick("twitter_image", (S("meta", attrs=(("name", "=", "twitter:image"),)),), "attr:content",
                     resolve_url=True)
META_DESC = pick("meta_desc", (S("meta", attrs=(("name", "=", "description"),)),), "attr:content")
H1_OWN = pick("h1", (S("h1"),), "own")
TITLE = pick("title", (S("title"),), "own")
SPAN_SKU = pick("span_sku", (S("span", classes=("sku",)),), "own")
STOCK_STRONG = pick("stock_strong", (S("p", classes=("stock",)), S("strong")), "text")


def _wp_images():
    return [
        pick("img_src", (S("img", classes=("wp-post-image",)),), "attr:src", resolve_url=True),
        pick("img_data_src", (S("img", classes=("wp-post-image",)),), "attr:data-src", resolve_url=True),
        pick("gallery_src", (S("figure", classes=("woocommerce-product-gallery__wrapper",)), S("img")), "attr:src",
             resolve_url=True),
    ]


WP_IMAGE_COLS = ["img_src", "img_data_src", "gallery_src", "og_image", "twitter_image"]


# -- bakeware profiles --------------------------------------------------------------------------------
def bake_shop_table(pages: DataFrame, source: str) -> DataFrame:
    """Shop with a th/td attribute table: SKU, title, five image fallbacks, short description."""
    feats = extract(pages, [
        SPAN_SKU, pick("name", (S("h1", classes=("product_title",)),), "own"), *_wp_images(), OG_IMAGE,
        TWITTER_IMAGE,
        pick("short", (S("div", classes=("woocommerce-product-details__short-description",)),), "owns"),
        "rows",
    ])
    specs = spec_map_of(th_td_pairs(F.col("rows")))
    values = {
        "sku": F.col("span_sku"), "name": F.col("name"),
        "image_link": first_nonempty(*[F.col(c) for c in WP_IMAGE_COLS]),
        "overview": joined_owns(F.col("short")),
        "product_url": F.col("url"), "source": F.lit(source),
    }
    exact = {"length": "Length", "width": "Width", "height": "Height", "diameter": "Diameter", "volume": "Volume",
             "material": "Material", "color": "Color", "pattern": "Pattern", "ean_code": "EAN", "barcode": "Barcode",
             "upc": "UPC"}
    values.update({k: F.try_element_at(F.col("specs"), F.lit(v)) for k, v in exact.items()})
    return conform(feats.withColumn("specs", specs), BAKE17, values, keys=("page_id", "error"))


# Vietnamese meta description labels: product code, size and material.
VI_SKU = r"(?U)Mã sản phẩm:\s*(SN\w+)"
VI_MATERIAL = r"(?U)Chất liệu:\s*([^-]+)"
# A product code in a URL: two letters, digits, then word characters.
URL_CODE = r"(?iU)([a-z]{2}\d+\w*)"


def bake_meta_description(pages: DataFrame, source: str) -> DataFrame:
    """SKU, size and material read from a Vietnamese meta description; the URL supplies a missing SKU."""
    feats = extract(pages, [
        META_DESC, pick("h1_title", (S("h1", classes=("title",)),), "own"), H1_OWN,
        pick("large_image", (S("div", classes=("large-image",)), S("img")), "attr:src"),
        pick("photos_image", (S("div", classes=("product-photos",)), S("img")), "attr:src"),
        pick("featured_image", (S("img", classes=("product-featured-media",)),), "attr:src"),
        pick("og_raw", (S("meta", attrs=(("property", "=", "og:image"),)),), "attr:content"),
        pick("tw_raw", (S("meta", attrs=(("name", "=", "twitter:image"),)),), "attr:content"),
        pick("page_base", (S("base"),), "attr:href"),
    ])
    d = F.col("meta_desc")
    sku = F.coalesce(F.when(d.contains("Mã sản phẩm:"), group(d, VI_SKU)), F.upper(group(F.col("url"), URL_CODE)))
    img = first_nonempty(*[F.col(c) for c in ("large_image", "photos_image", "featured_image", "og_raw", "tw_raw")])
    host_root = F.regexp_extract(F.col("url"), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    image = (F.when(img.startswith("//"), F.concat(F.lit("https:"), img))
             .when(img.startswith("/"), F.concat(host_root, img)).otherwise(img))
    dims = {k: F.concat(group(d, DIMS_VI, i), F.lit("cm")) for k, i in (("length", 1), ("width", 2), ("height", 3))}
    values = {
        "sku": sku, "name": first_nonempty(F.col("h1_title"), F.col("h1")), "image_link": image,
        "overview": d, **dims, "material": nonempty(py_strip(group(d, VI_MATERIAL))),
        "product_url": F.col("url"), "source": F.lit(source),
    }
    return conform(feats, BAKE16, values, keys=("page_id", "error"))


def _bake_from_specs(specs: Column) -> dict:
    return {k: lookup(specs, labels) for k, labels in BAKE_SPEC_LABELS.items()}


def bake_chinese_table(pages: DataFrame, source: str) -> DataFrame:
    """Chinese label table read first cell to last cell; SKU from the title, else the first JSON-LD block."""
    feats = extract(pages, [
        H1_OWN, OG_IMAGE, TWITTER_IMAGE,
        pick("alt_image", (S("img", attrs=(("alt", "*=", "product"),)),), "attr:src", resolve_url=True),
        pick("any_image", (S("img"),), "attr:src", resolve_url=True),
        pick("description", (S("div", classes=("description",)),), "text", mode="first"),
        "ldjson", "rows",
    ])
    first_block = F.get(F.col("ldjson"), 0)
    ld_sku = F.when(py_strip(first_block).startswith("{"), jget(first_block, "$.sku"))
    specs = spec_map_of(first_last_pairs(F.col("rows")))
    values = {
        "sku": F.coalesce(sku_in_title(F.col("h1")), ld_sku), "name": F.col("h1"),
        "image_link": first_nonempty(F.col("og_image"), F.col("twitter_image"), F.col("alt_image"), F.col("any_image")),
        "overview": nonempty(F.col("description")),
        **_bake_from_specs(F.col("specs")),
        "product_url": F.col("url"), "source": F.lit(source),
    }
    return conform(feats.withColumn("specs", specs), BAKE17, values, keys=("page_id", "error"))


def bake_marketplace(pages: DataFrame, source: str) -> DataFrame:
    """Marketplace page: SKU only from the title, specifications from the first two data cells."""
    feats = extract(pages, [
        H1_OWN, pick("og_title", (S("meta", attrs=(("property", "=", "og:title"),)),), "attr:content"),
        OG_IMAGE, TWITTER_IMAGE, *_wp_images(),
        pick("description", (S("div", classes=("description",)),), "text", mode="first"),
        "rows",
    ])
    name = first_nonempty(py_strip(F.col("h1")), py_strip(F.col("og_title")))
    specs = spec_map_of(first_two_pairs(F.col("rows")))
    values = {
        "sku": sku_in_title(name), "name": name,
        "image_link": first_nonempty(F.col("og_image"), F.col("twitter_image"), F.col("img_src"), F.col("img_data_src")),
        "overview": nonempty(F.col("description")),
        **_bake_from_specs(F.col("specs")),
        "product_url": F.col("url"), "source": F.lit(source),
    }
    return conform(feats.withColumn("specs", specs), BAKE17, values, keys=("page_id", "error"))


# -- tableware profiles ------------------------------------------------------------------------------
def _ware_values(specs: Column, lower_labels: bool = True) -> dict:
    labels = WARE_SPEC_LABELS if lower_labels else {k: [v.title() for v in vs] for k, vs in WARE_SPEC_LABELS.items()}
    return {k: lookup(specs, v) for k, v in labels.items()}


def ware_alias_table(pages: DataFrame) -> DataFrame:
    """Lower-cased specification labels read through alias lists; overview cut at 500 characters."""
    feats = extract(pages, [H1_OWN, SPAN_SKU, *_wp_images(), OG_IMAGE,
                            pick("description", (S("div", classes=("description",)),), "text", mode="first"), "rows"])
    specs = spec_map_of(header_text_pairs(F.col("rows")), lower=True)
    v = _ware_values(F.col("specs"))
    values = {
        "name": F.col("h1"), "item_sku": F.col("span_sku"), "manufacturer": F.col("span_sku"),
        "image_link": first_nonempty(F.col("img_src"), F.col("img_data_src"), F.col("og_image")),
        "overview": truncate_text(F.col("description"), 500, "..."), **v,
        "product_url": F.substring_index(F.col("url"), "?", 1),
    }
    return conform(feats.withColumn("specs", specs), WARE21, values, keys=("page_id", "error"))


def ware_basic(pages: DataFrame) -> DataFrame:
    """Name, SKU, image and overview only; no specifications."""
    feats = extract(pages, [H1_OWN, SPAN_SKU, OG_IMAGE, META_DESC, "ldjson",
                            pick("description", (S("div", classes=("description",)),), "text", mode="first")])
    p = jsonld_product(F.col("ldjson"))
    sku = first_nonempty(F.col("span_sku"), jget(p, "$.sku"))
    overview = first_nonempty(F.col("description"), F.col("meta_desc"), jget(p, "$.description"))
    values = {
        "name": first_nonempty(F.col("h1"), jget(p, "$.name")), "item_sku": sku, "manufacturer": sku,
        "image_link": first_nonempty(ld_image(p), F.col("og_image")),
        "overview": truncate_text(overview, 500, "..."), "product_url": F.col("url"),
    }
    return conform(feats, WARE21, values, keys=("page_id", "error"))


def ware_header_first(pages: DataFrame) -> DataFrame:
    """Key from JSON-LD; each attribute is the first text after a header cell naming it; real nulls."""
    feats = extract(pages, ["ldjson", "th_next", OG_IMAGE, META_DESC])
    p = jsonld_product(F.col("ldjson"))
    pairs = F.col("th_next")

    def first(label):
        return nonempty(py_strip(first_labeled(pairs, label)))

    values = {
        "product_url": F.col("url"), "mfr": first_nonempty(jget(p, "$.sku"), jget(p, "$.mpn")),
        "image_link": first_nonempty(ld_image(p), F.col("og_image")),
        "overview": first_nonempty(jget(p, "$.description"), F.col("meta_desc")),
        "material": first("material"), "pattern": first("pattern"), "length": first("length"),
        "width": first("width"), "height": first("height"),
        "volume": F.coalesce(first("volume"), first("capacity")), "diameter": first("diameter"),
        "color": F.coalesce(first("colour"), first("color")), "ean_code": first("ean"), "barcode": first("barcode"),
    }
    return conform(feats, BRAND14, values, keys=("page_id", "error"), missing_token=None)


# Label tokens that route a specification row to a field; the first token found wins.
LABEL_TOKENS = [("material", "material"), ("pattern", "pattern code"), ("ean_code", "ean"), ("barcode", "barcode")]


def ware_header_joined(pages: DataFrame) -> DataFrame:
    """Every text after header cells naming an attribute, comma-joined."""
    feats = extract(pages, [H1_OWN, OG_IMAGE, META_DESC, "ldjson", "th_next"])
    p = jsonld_product(F.col("ldjson"))
    pairs = F.transform(F.col("th_next"), lambda x: F.struct(x["label"].alias("label"), py_strip(x["value"]).alias("value")))
    sku = first_nonempty(jget(p, "$.sku"), jget(p, "$.mpn"))
    values = {
        "name": F.col("h1"), "item_sku": sku, "manufacturer": sku,
        "image_link": first_nonempty(ld_image(p), F.col("og_image")),
        "overview": first_nonempty(F.col("meta_desc"), jget(p, "$.description")),
        "material": all_labeled(pairs, "material"), "color": all_labeled(pairs, "colo"),
        "pattern": all_labeled(pairs, "pattern"), "length": all_labeled(pairs, "length"),
        "width": all_labeled(pairs, "width"), "height": all_labeled(pairs, "height"),
        "volume_capacity": all_labeled(pairs, "capacity"), "diameter": all_labeled(pairs, "diameter"),
        "upc_barcode": all_labeled(pairs, "barcode"), "ean_code": all_labeled(pairs, "ean"),
        "product_url": F.col("url"),
    }
    return conform(feats, WARE21, values, keys=("page_id", "error"))


def ware_table_and_list(pages: DataFrame) -> DataFrame:
    """Specification table plus definition list (the list wins); measures fall back to the name."""
    feats = extract(pages, [H1_OWN, SPAN_SKU, *_wp_images(), OG_IMAGE,
                            pick("description", (S("div", classes=("description",)),), "text", mode="first"),
                            "rows", "dl"])
    dt, dd = F.col("dl.dt"), F.col("dl.dd")
    n = F.least(F.size(dt), F.size(dd))
    dl_pairs = F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
        F.get(dt, i).alias("label"), F.get(dd, i).alias("value")))).otherwise(
        F.array().cast("array<struct<label:string,value:string>>"))
    pairs = F.concat(header_text_pairs(F.col("rows")), dl_pairs)
    specs = spec_map_of(pairs, lower=True)
    v = {k: lookup(F.col("specs"), labels) for k, labels in TABLE_AND_LIST_LABELS.items()}
    name = F.col("h1")
    v["diameter"] = F.when(missing(v["diameter"]), diameter_in(name)).otherwise(v["diameter"])
    v["volume_capacity"] = F.when(missing(v["volume_capacity"]), capacity_in(name)).otherwise(v["volume_capacity"])
    values = {
        "name": name, "item_sku": F.col("span_sku"), "manufacturer": F.col("span_sku"),
        "image_link": first_nonempty(F.col("img_src"), F.col("img_data_src"), F.col("og_image")),
        "overview": truncate_text(F.col("description"), 500, "..."), **v, "product_url": F.col("url"),
    }
    return conform(feats.withColumn("specs", specs), WARE21, values, keys=("page_id", "error"))


# The product slug of a product URL, which listings use as the product code.
PRODUCT_SLUG = r"/product/([^/?#]+)"
# An identifier label followed by a colon, as in 'Mfr #: AB-1'.
LABELED_CODE = r"(?U):\s*(\S+)\s*$"


def _listing_cards(spark: SparkSession, tables_dir: str, sites) -> DataFrame:
    """Per product URL, the first listing card of the shops' stored pages pointing at it."""
    pages = read_table(spark, tables_dir, "web_pages").select("page_id", "site", "url", "status", "html", "fetched_at")
    return listing_cards(pages.filter(F.col("site").isin(list(sites))))


def listing_cards(pages: DataFrame) -> DataFrame:
    """Per product URL, the first listing card pointing at it: category, card title and card image.

    ``pages`` holds ``page_id, url, status, html, fetched_at``; its status-200
    ``/c/`` pages are the listings, ordered by fetch time, page and position.
    """
    from shelfwise.plans.pages import drop_query, url_path

    listings = html_pages(pages).filter(url_path(F.col("url")).startswith("/c/"))
    # each card's link, title and image are read inside that card, so they always belong together
    cards = dom_pass(listings, ["cards"], keep=("page_id", "url", "fetched_at"))
    cards = cards.select("page_id", "url", "fetched_at", F.posexplode("cards").alias("pos", "c")).filter(
        F.col("c.href").contains("/product/"))
    category = F.regexp_extract(url_path(F.col("url")), r"^/c/([^/]*)", 1)
    return cards.select(
        drop_query(F.col("c.abs")).alias("product_url"),
        F.struct("fetched_at", "page_id", "pos").alias("o"),
        F.struct(category.alias("category"), F.col("c.title").alias("card_title"),
                 F.col("c.image").alias("image")).alias("v"),
    ).groupBy("product_url").agg(F.min_by("v", "o").alias("card"))


# The popup that holds a product's values; pages have other popups, such as notices.
POPUP = S(classes=("popup",), attrs=(("data-key", "=", "productCard"),))
INFO = S("div", classes=("info-details",))


def parts_feature(name: str, steps: tuple, /, **classes: str) -> Feature:
    """Per element that ``steps`` match, its resolved link and the text of its first part of each class."""
    def text_of(el, cls):
        part = el.find(lambda e: cls in e.classes)
        return part.text() if part is not None else None

    def fn(root, url):
        return [{"link": resolve(url, el.attrs.get("href")), **{k: text_of(el, c) for k, c in classes.items()}}
                for el in dom.select(root, steps)]

    return Feature(name, f"array<struct<link:string,{','.join(f'{k}:string' for k in classes)}>>", fn)


def grid_cards(pages: DataFrame) -> DataFrame:
    """Per product URL, name and code of the first listing card that links to it."""
    entries = parts_feature("cards", (S("a", classes=("product-entry-grid",)),), name="product-entry-name", code="product-entry-code")
    listings = html_pages(pages).filter(~F.col("url").contains("/product/"))
    cards = dom_pass(listings, [entries], keep=("page_id", "fetched_at")).select(
        "page_id", "fetched_at", F.posexplode("cards").alias("pos", "c"))
    return cards.groupBy(F.col("c.link").alias("product_url")).agg(F.min_by(
        F.struct(nonempty(py_strip(F.col("c.name"))).alias("name"), nonempty(py_strip(F.col("c.code"))).alias("code")),
        F.struct("fetched_at", "page_id", "pos")).alias("card"))


def ware_popup_card(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Code and overview are the product popup's first and second value; a missing name or code comes
    from the listing card, and missing measures are read from the title, loosely."""
    feats = extract(pages, [
        pick("title_text", (POPUP, INFO, S(classes=("info-title",)))),
        pick("values", (POPUP, INFO, S(classes=("info-value",), child=True)), "own", mode="all"),
        pick("image", (POPUP, S("img", classes=("info-image-inner",))), "attr:src", resolve_url=True),
        parts_feature("pairs", (POPUP, S(classes=("info-col1",)), S("div", child=True)), label="info-key", value="info-value"),
    ])
    feats = feats.join(cards.withColumnRenamed("product_url", "url"), "url", "left")
    stated = F.filter(F.transform("values", py_strip), lambda v: v != "")
    pairs = F.transform("pairs", lambda p: F.struct(
        py_strip(p["label"]).alias("label"), nonempty(py_strip(p["value"])).alias("value")))
    feats = feats.withColumn("stated", stated).withColumn("kv", spec_map_of(pairs, lower=True))
    kv, title = F.col("kv"), nonempty(py_strip(F.col("title_text")))
    code = F.coalesce(F.get("stated", 0), F.col("card.code"))
    dims = dims_from_text(title)
    values = {
        "name": F.coalesce(title, F.col("card.name")), "item_sku": code, "manufacturer": code,
        "image_link": F.col("image"), "overview": F.get("stated", 1),
        "material": lookup(kv, ["material"]), "color": lookup(kv, ["colour", "color"]), "pattern": lookup(kv, ["pattern"]),
        **{c: F.coalesce(lookup(kv, [c]), dims[c]) for c in ("length", "width", "height")},
        "diameter": F.coalesce(lookup(kv, ["diameter"]), diameter_in(title)),
        "volume_capacity": F.coalesce(lookup(kv, ["volume"]), group(title, LOOSE_VOLUME)),
        "upc_barcode": lookup(kv, ["outer barcode", "barcode"]), "ean_code": lookup(kv, ["ean code", "ean"]),
        "product_url": F.col("url"),
    }
    return conform(feats, WARE21, values, keys=("page_id", "error"))


# Identifier block labels: item number up to the manufacturer label or a pipe, then the catalog number.
ITEM_NO = r"(?U)Item #\s*(.*?)\s*(?:MFR|\||$)"
MFR_NO = r"(?U)MFR\s*:?\s*(.*?)\s*(?:UPC|$)"


def item_number(c: Column) -> Column:
    return nonempty(py_strip(group(c, ITEM_NO)))


def mfr_number(c: Column) -> Column:
    return nonempty(py_strip(F.replace(group(c, MFR_NO), F.lit(":"), F.lit(""))))


def ware_compare_grid(pages: DataFrame) -> DataFrame:
    """Div grid with 'Each Length' style labels; the key is the item number, not the model number."""
    feats = extract(pages, [
        pick("name", (S("h1"),), "text", mode="first"), OG_IMAGE, META_DESC,
        pick("ids", (S("div", classes=("item-ids",)),), "text", mode="first"),
        pick("grid_labels", (S("div", classes=("spec-row",)), S("span", classes=("label",))), "text", mode="all"),
        pick("grid_values", (S("div", classes=("spec-row",)), S("span", classes=("value",))), "text", mode="all"),
    ])
    labels, vals = F.col("grid_labels"), F.col("grid_values")
    n = F.least(F.size(labels), F.size(vals))
    pairs = F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
        F.regexp_replace(F.lower(F.get(labels, i)), r"^each\s+", "").alias("label"), F.get(vals, i).alias("value"))))
    specs = spec_map_of(F.coalesce(pairs, F.array().cast("array<struct<label:string,value:string>>")))
    item = item_number(F.col("ids"))
    v = _ware_values(F.col("specs"))
    values = {
        "name": F.col("name"), "item_sku": item, "model_number": mfr_number(F.col("ids")), "manufacturer": item,
        "image_link": F.col("og_image"), "overview": truncate_text(F.col("meta_desc"), 500, "..."),
        **v, "product_url": F.col("url"),
    }
    return conform(feats.withColumn("specs", specs), WARE21, values, keys=("page_id", "error"))


def _vendor_feats(pages: DataFrame) -> DataFrame:
    return extract(pages, [
        pick("title_text", (S("h1"),), "text", mode="first"), OG_IMAGE,
        pick("any_image", (S("img"),), "attr:src", resolve_url=True),
        pick("mfr_text", (S("p", classes=("mfr",)),), "text", mode="first"),
        pick("overview_items", (S("div", id="overview"), S("li")), "text", mode="all"),
        "th_next",
    ])


def _vendor_values(feats: DataFrame) -> dict:
    pairs = F.col("th_next")

    def first(label):
        return py_strip(first_labeled(pairs, label))

    return {
        "category_name": F.col("card.category"), "product_url": F.col("url"),
        "image_link": first_nonempty(F.col("og_image"), F.col("any_image"), F.col("card.image")),
        "mfr": nonempty(group(F.col("mfr_text"), LABELED_CODE)),
        "overview": nonempty(F.array_join(F.col("overview_items"), " | ")),
        "length": first("length"), "width": first("width"), "height": first("height"),
        "capacity": first("capacity"), "diameter": first("diameter"), "features": first("features"),
        "edge_style": first("edge style"), "color": F.coalesce(first("colour"), first("color")),
        "shape": first("shape"), "material": first("material"), "pattern": first("pattern"),
        "country_of_origin": first("origin"), "name": py_strip(F.col("title_text")),
    }


def ware_vendor_category(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Vendor record carrying its listing category; missing specifications are empty strings."""
    feats = _vendor_feats(pages).withColumn("_u", F.substring_index("url", "?", 1)).join(
        cards.withColumnRenamed("product_url", "_u"), "_u", "left").drop("_u")
    v = _vendor_values(feats)
    return conform(feats, VENDOR15, v, keys=("page_id", "error"), missing_token="")


def ware_vendor_full(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Vendor record with category, name, pattern and country of origin."""
    feats = _vendor_feats(pages).withColumn("_u", F.substring_index("url", "?", 1)).join(
        cards.withColumnRenamed("product_url", "_u"), "_u", "left").drop("_u")
    v = _vendor_values(feats)
    v.update({"manufacturer": v["mfr"], "volume_capacity": v["capacity"]})
    return conform(feats, VENDOR18, v, keys=("page_id", "error"))


# Script variable of a storefront: the JSON object after 'var BCData = '.
BC_DATA = r"(?s)var BCData = (\{.*?\});"


def ware_storefront(pages: DataFrame) -> DataFrame:
    """Case-sensitive labels; key from the specifications, else the SKU, else a script variable."""
    feats = extract(pages, [H1_OWN, SPAN_SKU, OG_IMAGE, META_DESC, "ldjson", "th_next",
                            pick("scripts", (S("script"),), "owns")])
    p = jsonld_product(F.col("ldjson"))
    pairs = F.transform(F.col("th_next"), lambda x: F.struct(x["label"].alias("label"), py_strip(x["value"]).alias("value")))

    def first(label):
        return nonempty(first_labeled(pairs, label, case_sensitive=True))

    script = F.array_join(F.col("scripts"), "\n")
    bc = group(script, BC_DATA)
    key = F.coalesce(first("MPN"), first("Part Number"), first_nonempty(F.col("span_sku"), jget(p, "$.sku")),
                     jget(bc, "$.product_attributes.mpn"))
    values = {
        "name": first_nonempty(F.col("h1"), jget(p, "$.name")), "item_sku": key, "manufacturer": key,
        "model_number": first("Model"),
        "image_link": first_nonempty(ld_image(p), F.col("og_image")),
        "overview": truncate_text(first_nonempty(jget(p, "$.description"), F.col("meta_desc")), 500, "..."),
        "material": first("Material"), "color": F.coalesce(first("Colour"), first("Color")),
        "pattern": first("Pattern"), "length": first("Length"), "width": first("Width"), "height": first("Height"),
        "volume_capacity": F.coalesce(first("Capacity"), first("Volume")),
        "diameter": F.coalesce(first("Diameter"), first("Top")),
        "upc_barcode": first("Barcode"), "ean_code": first("EAN"), "product_url": F.col("url"),
    }
    return conform(feats, WARE21, values, keys=("page_id", "error"))


# -- inventory-item profiles -------------------------------------------------------------------------
def brand_of(name: Column, brands=()) -> Column:
    """The known brand the name contains, else the name's first word."""
    expr = None
    for b in brands:
        cond = name.contains(b)
        expr = F.when(cond, F.lit(b)) if expr is None else expr.when(cond, F.lit(b))
    first_word = F.get(F.split(py_strip(name), r"\s+"), 0)
    return F.coalesce(expr, nonempty(first_word)) if expr is not None else nonempty(first_word)


def strip_label(c: Column, label: str) -> Column:
    return nonempty(py_strip(F.replace(c, F.lit(label), F.lit(""))))


def stock_by_strong(ld_av: Column, ld_level: Column, strong: Column) -> Column:
    """Stock from a JSON-LD availability, else from a bold stock text; inventory level when given."""
    s = py_strip(strong)
    low = F.lower(s)
    desc = (F.when(ld_av == "InStock", F.lit("In Stock")).when(ld_av == "OutOfStock", F.lit("Out of Stock"))
            .when(ld_av == "PreOrder", F.lit("Backorder"))
            .when(low == "in stock", F.lit("In Stock"))
            .when(low.contains("out of stock") | low.contains("backorder") | low.contains("special order"), s))
    level = F.when(nonempty(ld_level).isNotNull() & (ld_level != "0") & (ld_level != "false"), ld_level)
    return F.struct(desc.alias("description"), level.alias("in_stock"), F.lit("No").alias("inactive"))


def stock_by_jsonld(ld_av: Column, page_text: Column) -> Column:
    """In Stock from JSON-LD; out of stock or discontinued from JSON-LD or the page text, then inactive."""
    low = F.lower(page_text)
    unavailable = F.exists(F.array(*[F.lit(w) for w in UNAVAILABLE_TEXT]), lambda w: low.contains(w))
    out = ld_av.isin("OutOfStock", "Discontinued") | F.coalesce(unavailable, F.lit(False))
    return (F.when(ld_av == "InStock", F.struct(F.lit("In Stock").alias("description"),
                                                F.lit(None).cast("string").alias("in_stock"), F.lit("No").alias("inactive")))
            .when(out, F.struct(F.lit("Out of Stock").alias("description"), F.lit("0").alias("in_stock"),
                                F.lit("Yes").alias("inactive"))))


def stock_by_datalayer(dim4: Column, ld_av: Column, meta_av: Column, has_item: Column) -> Column:
    """Data-layer stock text; JSON-LD overrides it only when no item number was found; meta tag last."""
    from_dl = F.when(dim4.isNotNull(), F.when(dim4.contains("In stock"), F.struct(
        dim4.alias("description"), F.lit("In Stock").alias("in_stock"), F.lit("No").alias("inactive"))).otherwise(
        F.struct(dim4.alias("description"), F.lit("0").alias("in_stock"), F.lit("Yes").alias("inactive"))))
    from_ld = (F.when(ld_av == "InStock", F.struct(F.lit("In Stock").alias("description"), F.lit("In Stock").alias("in_stock"),
                                                   F.lit("No").alias("inactive")))
               .when(ld_av == "OutOfStock", F.struct(F.lit("Out of Stock").alias("description"), F.lit("0").alias("in_stock"),
                                                     F.lit("Yes").alias("inactive"))))
    m = F.lower(meta_av)
    from_meta = F.when(m.isNotNull(), F.when(m.contains("instock"), F.struct(
        F.lit("In Stock").alias("description"), F.lit("In Stock").alias("in_stock"), F.lit("No").alias("inactive"))).otherwise(
        F.struct(F.lit("Out of Stock").alias("description"), F.lit("0").alias("in_stock"), F.lit("Yes").alias("inactive"))))
    return F.coalesce(F.when(~has_item, from_ld), from_dl, from_meta)


def stock_by_element(stock_text: Column) -> Column:
    """A stock element containing 'Out of Stock' marks the item inactive with none in stock."""
    t = collapse_ws(stock_text)
    return F.when(t.isNotNull(), F.when(t.contains("Out of Stock"), F.struct(
        t.alias("description"), F.lit("0").alias("in_stock"), F.lit("Yes").alias("inactive"))).otherwise(
        F.struct(t.alias("description"), F.lit(None).cast("string").alias("in_stock"), F.lit("No").alias("inactive"))))


def _item_values(item: Column, mfr: Column, name: Column, image: Column, stock: Column, price: Column,
                 crumbs: Column, short: Column, warranty: Column | None = None) -> dict:
    item_s, mfr_s = F.coalesce(item, mfr), F.coalesce(mfr, item)
    return {
        "Item No.": item_s, "Mfr Catalog No.": mfr_s, "Group Name": brand_of(name),
        "Ecom Picture Name": image, "SAP Picture": image_file_name(image),
        "Inactive": F.coalesce(stock["inactive"], F.lit("No")), "Indent Item": F.lit(None),
        "# In Stock": stock["in_stock"], "Item Description": name, "Stock Description": stock["description"],
        "Warranty": warranty if warranty is not None else F.lit(None), "Serial Managed": F.lit("No"),
        "# List Price": price, **category_levels(crumbs), "Short Description": short,
    }


def item_labeled_ids(pages: DataFrame) -> DataFrame:
    """Identifiers parsed from one text block; description from the short block, else meta, else the long one."""
    feats = extract(pages, [
        pick("name", (S("h1"),), "text", mode="first"), OG_IMAGE, META_DESC, STOCK_STRONG, "ldjson", "breadcrumb",
        pick("ids", (S("div", classes=("item-ids",)),), "text", mode="first"),
        pick("price_text", (S("p"),), "text", mode="all"),
        pick("short", (S("div", classes=("woocommerce-product-details__short-description",)),), "text", mode="first"),
        pick("long", (S("div", classes=("description",)),), "text", mode="first"),
    ])
    p = jsonld_product(F.col("ldjson"))
    name = F.col("name")
    price = F.get(F.filter(F.col("price_text"), lambda t: t.contains("Our Price:")), 0)
    stock = stock_by_strong(ld_availability(p), jget(p, "$.offers.inventoryLevel.value"), F.col("stock_strong"))
    # the short block cut at 500 characters, else the meta description, else the long text cut at 200 with '...'
    long_cut = F.when(nonempty(F.col("long")).isNotNull(), F.concat(F.substring(F.col("long"), 1, 200), F.lit("...")))
    short = F.coalesce(nonempty(F.substring(F.col("short"), 1, 500)), nonempty(py_strip(F.col("meta_desc"))), long_cut)
    crumbs = html_crumbs(F.coalesce(F.col("breadcrumb"), F.array().cast("array<string>")), name)
    v = _item_values(item_number(F.col("ids")), mfr_number(F.col("ids")), name,
                     first_nonempty(ld_image(p), F.col("og_image")), stock, strip_label(price, "Our Price:"),
                     crumbs, short)
    return conform(feats, ITEM18, v, keys=("page_id", "error"))


def item_price_list(pages: DataFrame) -> DataFrame:
    """Title, item number and price, each made safe for a fully quoted CSV."""
    feats = extract(pages, [
        pick("name", (S("h1"),), "text", mode="first"),
        pick("ids", (S("div", classes=("item-ids",)),), "text", mode="first"),
        pick("price_text", (S("p"),), "text", mode="all"),
    ])
    price = F.get(F.filter(F.col("price_text"), lambda t: t.contains("Our Price:")), 0)
    after = F.when(price.isNotNull(), F.substring(price, F.locate("Our Price:", price) + 10, 1 << 20))
    values = {"Item Description": csv_safe(F.col("name")), "Item No.": csv_safe(item_number(F.col("ids"))),
              "List Price": csv_safe(after)}
    return conform(feats, PRICE3, values, keys=("page_id", "error"))


def item_jsonld(pages: DataFrame) -> DataFrame:
    """JSON-LD first, HTML second; warranty from the description; stock from JSON-LD or page text."""
    feats = extract(pages, [
        H1_OWN, SPAN_SKU, OG_IMAGE, *_wp_images(), "ldjson",
        pick("description", (S("div", classes=("description",)),), "text", mode="first"),
        pick("body_text", (S("body"),), "text", mode="first"), "breadcrumb",
    ])
    items = jsonld_items(F.col("ldjson"))
    p = last_of_type(items, "Product")
    bl = last_of_type(items, "BreadcrumbList")
    elems = F.from_json(jget(bl, "$.itemListElement"), "array<struct<position:string,name:string>>")
    typed = F.transform(F.coalesce(elems, F.array().cast("array<struct<position:string,name:string>>")),
                        lambda e: F.struct(e["position"].try_cast("double").alias("pos"), e["name"].alias("name")))
    ld_crumbs = F.transform(F.array_sort(F.filter(typed, lambda e: e["pos"] > 1),
                                         lambda a, b: F.signum(a["pos"] - b["pos"]).cast("int")), lambda e: e["name"])
    name = first_nonempty(jget(p, "$.name"), F.col("h1"))
    description = first_nonempty(jget(p, "$.description"), F.col("description"))
    image = first_nonempty(ld_image(p), F.col("og_image"), F.col("img_src"), F.col("img_data_src"))
    sku = first_nonempty(jget(p, "$.sku"), jget(p, "$.gtin13"), F.col("span_sku"))
    offers = jget(p, "$.offers")
    price = F.when(py_strip(offers).startswith("{"), jget(p, "$.offers.price"))
    stock = stock_by_jsonld(ld_availability(p), F.col("body_text"))
    stock = F.coalesce(stock, F.struct(F.lit(None).cast("string").alias("description"),
                                       F.lit(None).cast("string").alias("in_stock"), F.lit("No").alias("inactive")))
    crumbs = F.when(F.size(ld_crumbs) > 0, ld_crumbs).otherwise(
        html_crumbs(F.coalesce(F.col("breadcrumb"), F.array().cast("array<string>")), name))
    v = _item_values(sku, jget(p, "$.mpn"), name, image, stock, price, crumbs, description,
                     warranty=warranty_phrase(F.concat_ws(" ", description, F.col("body_text"))))
    return conform(feats, ITEM18, v, keys=("page_id", "error"))


def item_datalayer(pages: DataFrame) -> DataFrame:
    """Script data layer first, then JSON-LD, then meta tags."""
    feats = extract(pages, [
        pick("name", (S("h1"),), "text", mode="first"), OG_IMAGE, "ldjson", "breadcrumb",
        pick("scripts", (S("script"),), "owns"),
        pick("meta_av", (S("meta", attrs=(("property", "=", "product:availability"),)),), "attr:content"),
        pick("description", (S("div", classes=("description",)),), "text", mode="first"), META_DESC,
    ])
    script = F.array_join(F.col("scripts"), "\n")
    prod = datalayer_product(script)
    p = jsonld_product(F.col("ldjson"))
    item = jget(prod, "$.id")
    item_or_ld = F.coalesce(item, jget(p, "$.sku"))
    stock = stock_by_datalayer(jget(prod, "$.dimension4"), ld_availability(p), F.col("meta_av"), item.isNotNull())
    stock = F.coalesce(stock, F.struct(F.lit(None).cast("string").alias("description"),
                                       F.lit(None).cast("string").alias("in_stock"), F.lit("No").alias("inactive")))
    category = jget(prod, "$.category")
    crumbs = F.when(category.isNotNull(), F.split(category, "/")).otherwise(
        html_crumbs(F.coalesce(F.col("breadcrumb"), F.array().cast("array<string>")), F.col("name")))
    v = _item_values(item_or_ld, jget(p, "$.mpn"), F.col("name"), first_nonempty(ld_image(p), F.col("og_image")),
                     stock, F.coalesce(jget(prod, "$.price"), jget(p, "$.offers.price")), crumbs,
                     first_nonempty(py_strip(F.col("meta_desc")), F.col("description"), jget(p, "$.description")))
    return conform(feats, ITEM18, v, keys=("page_id", "error"))


# -- stock status by site dialect ----------------------------------------------------------------------
# Which stock signals each shop's pages carry: a bold stock text, JSON-LD offers, a data layer
# or a stock element.
STOCK_DIALECTS = {
    "ovenmark": "strong", "pastryloft": "strong", "dishhall": "strong", "moldworks": "jsonld",
    "platewise": "jsonld", "servestock": "datalayer", "cuphouse": "element", "traypoint": "element",
}


def stock_status_of(pages: DataFrame, dialects: dict = STOCK_DIALECTS) -> DataFrame:
    """Stock description, quantity and inactive flag per product page, read by its shop's dialect."""
    feats = extract(pages, [STOCK_STRONG, "ldjson", pick("scripts", (S("script"),), "owns"),
                            pick("meta_av", (S("meta", attrs=(("property", "=", "product:availability"),)),), "attr:content"),
                            pick("body_text", (S("body"),), "text", mode="first"),
                            pick("stock_text", (S(classes=("stock",)),), "text", mode="first")])
    dialect = F.coalesce(*[F.when(F.col("site") == s, F.lit(d)) for s, d in dialects.items()])
    p = jsonld_product(F.col("ldjson"))
    av = ld_availability(p)
    feats = feats.withColumn("dl", datalayer_product(F.array_join("scripts", "\n")))
    dim4, has_item = jget(F.col("dl"), "$.dimension4"), nonempty(jget(F.col("dl"), "$.id")).isNotNull()
    st = (F.when(dialect == "strong", stock_by_strong(av, jget(p, "$.offers.inventoryLevel.value"), F.col("stock_strong")))
          .when(dialect == "jsonld", stock_by_jsonld(av, F.col("body_text")))
          .when(dialect == "datalayer", stock_by_datalayer(dim4, av, F.col("meta_av"), has_item))
          .when(dialect == "element", stock_by_element(F.col("stock_text"))))
    return feats.select(
        "page_id", "site", dialect.alias("dialect"),
        na(st["description"]).alias("stock_description"), na(st["in_stock"]).alias("in_stock"),
        F.coalesce(st["inactive"], F.lit("No")).alias("inactive"), "error",
    )


# -- profile registry ---------------------------------------------------------------------------------
@dataclass(frozen=True)
class Profile:
    """A record profile: the function, its record layout, the shops it reads by default,
    and whether it needs the listing cards that link to each product."""

    fn: Callable
    layout: str
    sites: tuple
    needs_source: bool = False
    needs_cards: bool = False


PROFILES = {
    "bake_shop_table": Profile(bake_shop_table, "BAKE17", ("ovenmark",), needs_source=True),
    "bake_meta_description": Profile(bake_meta_description, "BAKE16", ("traypoint",), needs_source=True),
    "bake_chinese_table": Profile(bake_chinese_table, "BAKE17", ("moldworks",), needs_source=True),
    "bake_marketplace": Profile(bake_marketplace, "BAKE17", ("pastryloft",), needs_source=True),
    "ware_alias_table": Profile(ware_alias_table, "WARE21", ("dishhall",)),
    "ware_basic": Profile(ware_basic, "WARE21", ("platewise",)),
    "ware_header_first": Profile(ware_header_first, "BRAND14", ("platewise",)),
    "ware_header_joined": Profile(ware_header_joined, "WARE21", ("platewise",)),
    "ware_table_and_list": Profile(ware_table_and_list, "WARE21", ("dishhall",)),
    "ware_compare_grid": Profile(ware_compare_grid, "WARE21", ("servestock",)),
    "ware_vendor_category": Profile(ware_vendor_category, "VENDOR15", ("cuphouse",), needs_cards=True),
    "ware_vendor_full": Profile(ware_vendor_full, "VENDOR18", ("cuphouse",), needs_cards=True),
    "ware_storefront": Profile(ware_storefront, "WARE21", ("platewise",)),
    "item_labeled_ids": Profile(item_labeled_ids, "ITEM18", ("servestock",)),
    "item_price_list": Profile(item_price_list, "PRICE3", ("servestock",)),
    "item_jsonld": Profile(item_jsonld, "ITEM18", ("moldworks",)),
    "item_datalayer": Profile(item_datalayer, "ITEM18", ("servestock",)),
}


def run_profile(spark: SparkSession, tables_dir: str, name: str, pages: DataFrame | None = None,
                sites=None, source: str | None = None) -> DataFrame:
    """Extract one record per product page with a profile, rejects written aside.

    ``pages`` defaults to the stored product pages of the profile's shops;
    ``source`` (the shop's host for the source column) is read from the feed
    manifest when not given.
    """
    prof = PROFILES[name]
    sites = tuple(sites or prof.sites)
    if pages is None:
        pages = product_pages(spark, tables_dir, sites)
    args = []
    if prof.needs_source:
        args.append(source or shop_source(spark, tables_dir, sites[0]))
    if prof.needs_cards:
        args.append(_listing_cards(spark, tables_dir, sites))
    return split_rejects(spark, prof.fn(pages, *args), name)


def _job(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return run_profile(spark, tables_dir, name)

    job.__name__ = f"extract_{name}"
    job.__doc__ = f"Records of the default shops' product pages, extracted with the {name} profile."
    return job


extract_bake_shop_table = _job("bake_shop_table")
extract_bake_meta_description = _job("bake_meta_description")
extract_bake_chinese_table = _job("bake_chinese_table")
extract_bake_marketplace = _job("bake_marketplace")
extract_ware_alias_table = _job("ware_alias_table")
extract_ware_basic = _job("ware_basic")
extract_ware_header_first = _job("ware_header_first")
extract_ware_header_joined = _job("ware_header_joined")
extract_ware_table_and_list = _job("ware_table_and_list")


def extract_ware_popup_card(spark: SparkSession, tables_dir: str, site: str = "glassden") -> DataFrame:
    """Records of a shop that shows its products in popups, from its stored pages."""
    pages = read_table(spark, tables_dir, "shop_pages").filter(F.col("site") == site)
    products = pages.filter((F.col("status") == 200) & F.col("url").contains("/product/")).select("page_id", "site", "url", "html")
    return split_rejects(spark, ware_popup_card(products, grid_cards(pages)), "ware_popup_card")


extract_ware_compare_grid = _job("ware_compare_grid")
extract_ware_vendor_category = _job("ware_vendor_category")
extract_ware_vendor_full = _job("ware_vendor_full")
extract_item_labeled_ids = _job("item_labeled_ids")
def extract_item_price_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Title, item number and price per product page, also saved as a fully quoted price list CSV."""
    from shelfwise.sources import files

    records = run_profile(spark, tables_dir, "item_price_list")
    path = out_dir or work_dir(spark, "price_list")
    files.write_quoted_csv(records, path, order=["page_id"], columns=PRICE3)
    log.info("price list saved in %s", path)
    return records
extract_item_jsonld = _job("item_jsonld")
extract_item_datalayer = _job("item_datalayer")


def stock_status(spark: SparkSession, tables_dir: str, dialects: dict = STOCK_DIALECTS) -> DataFrame:
    """Stock description, quantity and inactive flag of every product page of the listed shops."""
    pages = product_pages(spark, tables_dir, list(dialects))
    return split_rejects(spark, stock_status_of(pages, dialects), "stock_status")


# -- bakeware search API -------------------------------------------------------------------------------
def api_image(c: Column) -> Column:
    """Image of an API item: protocol-relative links and bare hosts get https:; empty is missing."""
    t = normalize_image(c)
    return (F.when(t.startswith("//"), F.concat(F.lit("https:"), t))
            .when(t.rlike(r"^[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+/"), F.concat(F.lit("https://"), t))
            .otherwise(t))


def _site_root(spark: SparkSession, tables_dir: str, site: str) -> str:
    return "https://" + shop_source(spark, tables_dir, site)


def search_api_records(spark: SparkSession, tables_dir: str, site: str = "bakemart") -> DataFrame:
    """Records of one shop's stored search API payloads and saved search pages, before any fallback.

    API items give name, image, link and description; saved pages give one
    record per result anchor.  SKUs are read from the title; records with
    neither a SKU nor an image are left out.
    """
    from shelfwise.plans.pages import api_items
    from shelfwise.sources.tables import is_json_body

    root = _site_root(spark, tables_dir, site)
    web = read_table(spark, tables_dir, "web_pages").select("page_id", "site", "url", "status", "html").filter(
        (F.col("site") == site) & (F.col("status") == 200) & F.col("html").isNotNull())
    payloads = web.filter(is_json_body(F.col("html")) & F.try_parse_json("html").isNotNull())
    items = payloads.select("page_id", "url", F.posexplode(api_items(F.col("html"))).alias("pos", "item"))
    m = F.from_json("item", "map<string,string>")
    from_api = items.select("page_id", "url", "pos", m.alias("m")).select(
        "page_id", F.col("pos").cast("bigint").alias("pos"), F.lit("api").alias("origin"),
        first_nonempty(F.col("m")["name"], F.col("m")["title"]).alias("name"),
        api_image(first_nonempty(F.col("m")["image_uri"], F.col("m")["image"], F.col("m")["image_url"])).alias("image"),
        first_nonempty(F.col("m")["url"], F.col("m")["pdp_url"]).alias("link"),
        first_nonempty(F.col("m")["description"], F.col("m")["category"]).alias("description"),
    )
    saved = html_pages(web).filter(F.col("url").contains("/search"))
    cards = dom_pass(saved, ["cards"], keep=("page_id",))
    from_pages = cards.select("page_id", F.posexplode("cards").alias("pos", "c")).select(
        "page_id", F.col("pos").cast("bigint").alias("pos"), F.lit("saved_page").alias("origin"),
        py_strip(F.coalesce(F.col("c.h3"), F.col("c.title"))).alias("name"), api_image(F.col("c.image")).alias("image"),
        F.col("c.abs").alias("link"), F.lit(None).cast("string").alias("description"),
    )
    recs = from_api.unionByName(from_pages)
    link = F.col("link")
    product_url = (F.when(link.startswith("http"), link).when(link.startswith("/"), F.concat(F.lit(root), link))
                   .otherwise(link))
    sku = F.upper(group(F.col("name"), r"(?iU)(SN\w+)"))
    out = recs.select(
        "page_id", "pos", "origin", sku.alias("sku"), "name", F.col("image").alias("image_link"),
        F.col("description").alias("overview"), product_url.alias("product_url"),
    )
    return out.filter(F.col("sku").isNotNull() | F.col("image_link").isNotNull())


def listing_failed(spark: SparkSession, tables_dir: str, sites) -> DataFrame:
    """Shops with at least one failed listing or API fetch: an error status, an empty body,
    broken JSON or a payload with no items."""
    from shelfwise.plans.pages import api_items
    from shelfwise.sources.tables import is_json_body

    web = read_table(spark, tables_dir, "web_pages").select("site", "url", "status", "html").filter(
        F.col("site").isin(list(sites)) & ~F.col("url").contains("/product/"))
    html = F.col("html")
    items = api_items(html)
    bad = ((F.col("status") >= 400) | html.isNull() | (py_strip(html) == "")
           | (is_json_body(html) & (F.try_parse_json(html).isNull() | (F.size(F.coalesce(items, F.array())) == 0))))
    return web.groupBy("site").agg(F.bool_or(F.coalesce(bad, F.lit(False))).alias("failed")).filter("failed").select("site")


def with_snapshot_fallback(spark: SparkSession, tables_dir: str, records: DataFrame, site: str, layout=BAKE17) -> DataFrame:
    """Add the shop's saved snapshot rows once when any of its listing fetches failed."""
    failed = listing_failed(spark, tables_dir, [site])
    snaps = read_table(spark, tables_dir, "snapshot_records").filter(F.col("feed_name") == site)
    # at most one row per shop, so the semi-join side is bounded by the shop count
    snaps = snaps.join(F.broadcast(failed.withColumnRenamed("site", "feed_name")), "feed_name", "left_semi")
    snap_rows = snaps.select(
        F.lit(None).cast("bigint").alias("page_id"), F.col("snapshot_id").alias("pos"),
        F.lit("snapshot").alias("origin"), "sku", "name", "image_link", "overview", "product_url",
    )
    return records.unionByName(snap_rows)


def extract_bake_search_api(spark: SparkSession, tables_dir: str, site: str = "bakemart") -> DataFrame:
    """Bakeware records from stored search API payloads or saved search pages, plus the
    shop's snapshot once if any of its listing fetches failed; in the 17-column layout."""
    recs = with_snapshot_fallback(spark, tables_dir, search_api_records(spark, tables_dir, site), site)
    values = {c: F.col(c) for c in ("sku", "name", "image_link", "overview", "product_url")}
    values["source"] = F.lit(shop_source(spark, tables_dir, site))
    return conform(recs, BAKE17, values, keys=("origin", "page_id", "pos"))
