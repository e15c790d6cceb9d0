"""Extraction jobs: stored pages to links, cards, specifications and JSON fields.

Every job filters and projects ``web_pages`` first (so the Parquet scan
reads only the columns and statuses it needs), runs the DOM pass for just
the features it uses, and finishes with built-in expressions: array
functions for per-page dedup and ordering, ``from_json`` /
``get_json_object`` for embedded JSON and regular expressions for text.
Per-page work never shuffles; only cross-page dedup or joins do.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwise.functions.text import py_strip
from shelfwise.operators.dom_pass import dom_pass, numbers_as_text
from shelfwise.session import ship_package, work_dir
from shelfwise.sources.tables import html_pages, is_json_body, read_table


def _pages(spark, tables_dir, cols=("page_id", "url", "html", "status")):
    return read_table(spark, tables_dir, "web_pages").select(*cols)


def html_features(spark: SparkSession, tables_dir: str, features, keep=("page_id",), where: Column | None = None):
    """Run the DOM pass over status-200 HTML pages (optionally filtered further)."""
    extra = [c for c in keep if c not in ("page_id", "url", "html", "status")]
    pages = html_pages(_pages(spark, tables_dir, ("page_id", "url", "html", "status", *extra)))
    if where is not None:
        pages = pages.filter(where)
    return dom_pass(pages, features, keep=keep)


# The link index of each table folder, by session.
_LINK_INDEXES: dict = {}
_LINKS = "page_id bigint, url string, pos int, href string, abs string, cls string, rel string"
_FILES = "file string, modified timestamp, part string"


def page_links_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per a-with-href of every status-200 HTML page: ``page_id, url, pos, href, abs, cls, rel``.

    The link-graph jobs (discovery, frontier, walks, listings) all start from
    this table. It is an index that grows by page file: each call parses the
    files that are new or changed since the last one, adds their links as a
    part of their own, and then lists the files with that part. Links count
    only if their file is listed with its present time, so those of changed or
    deleted files, and of a part that was never finished, drop out.
    """
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"))
    if key not in _LINK_INDEXES:
        path = work_dir(spark, "page_links")
        spark.createDataFrame([], _FILES).write.parquet(f"{path}/files")
        spark.createDataFrame([], f"{_LINKS}, {_FILES}").write.parquet(f"{path}/links")
        _LINK_INDEXES[key] = path
    path = _LINK_INDEXES[key]
    named = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("modified")]
    pages = read_table(spark, tables_dir, "web_pages")
    # reads no page, only the files' names and times
    present = pages.select(*named).distinct()
    new = [r.file for r in present.join(spark.read.schema(_FILES).parquet(f"{path}/files"), ["file", "modified"], "left_anti").collect()]
    if new:
        part = uuid.uuid4().hex
        # a filter on file names prunes the scan
        src = html_pages(pages.select("page_id", "url", "html", "status", *named).filter(F.col("_metadata.file_path").isin(new)))
        feats = dom_pass(src, ["links"], keep=("page_id", "url", "file", "modified"))
        rows = feats.select("page_id", "url", "file", "modified", F.posexplode("links").alias("pos", "l")).select(
            "page_id", "url", F.col("pos").cast("int").alias("pos"), "l.href", "l.abs", "l.cls", "l.rel", "file", "modified", F.lit(part).alias("part"))
        rows.write.mode("append").parquet(f"{path}/links")
        present.filter(F.col("file").isin(new)).withColumn("part", F.lit(part)).write.mode("append").parquet(f"{path}/files")
    listed = spark.read.schema(_FILES).parquet(f"{path}/files").join(present, ["file", "modified"], "left_semi")
    links = spark.read.schema(f"{_LINKS}, {_FILES}").parquet(f"{path}/links")
    return links.join(listed, ["file", "modified", "part"], "left_semi").select("page_id", "url", "pos", "href", "abs", "cls", "rel")


def last_wins(arr: Column, key: str) -> Column:
    """Drop array elements whose ``key`` appears again later (the last one wins)."""
    return F.filter(
        arr,
        lambda x, i: ~F.exists(F.slice(arr, i + 2, F.greatest(F.size(arr), F.lit(1))), lambda y: y[key] == x[key])
        | (i + 1 == F.size(arr)),
    )


def spec_pairs(rows: Column) -> Column:
    """Label-value pairs of table rows with at least two cells, in document order."""
    return F.transform(
        F.filter(rows, lambda r: r["ncells"] >= 2),
        lambda r: F.struct(r["label"].alias("label"), r["value"].alias("value")),
    )


def drop_query(url: Column) -> Column:
    return F.substring_index(url, "?", 1)


def drop_query_fragment(url: Column) -> Column:
    return F.substring_index(F.substring_index(url, "#", 1), "?", 1)


def lower_host(url: Column) -> Column:
    """The URL with its scheme and host in lower case."""
    root = F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    return F.concat(F.lower(root), F.substring(url, F.length(root) + 1, 1 << 30))


def url_path(url: Column) -> Column:
    """The path of an absolute URL (without query or fragment)."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)


def url_host(url: Column) -> Column:
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?([^:/?#]*)", 1)


# -- links and cards -------------------------------------------------------------------
def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per link of every stored HTML page, with its raw and resolved target."""
    links = page_links_table(spark, tables_dir)
    t = py_strip(F.col("href"))
    unusable = (t == "") | t.startswith("javascript:") | t.startswith("#")
    return links.select(
        "page_id", "pos", "href", F.when(~unusable, F.col("abs")).alias("dst_url"), F.col("cls").alias("link_class"),
    )


def extract_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product or search-result card, with title, link and image read inside it."""
    feats = html_features(spark, tables_dir, ["cards"])
    return feats.select("page_id", F.posexplode("cards").alias("pos", "c")).select(
        "page_id", F.col("pos").cast("int"), F.col("c.title").alias("title"),
        F.col("c.href").alias("href"), F.col("c.image").alias("image"),
    )


# -- specifications --------------------------------------------------------------------
def extract_spec_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-value pairs from every table row of each page; a repeated label's last row wins."""
    feats = html_features(spark, tables_dir, ["spec_rows"])
    pairs = last_wins(spec_pairs(F.col("spec_rows")), "label")
    return feats.select("page_id", F.explode(pairs).alias("p")).select(
        "page_id", F.col("p.label").alias("label"), F.col("p.value").alias("value")
    )


def extract_definition_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dt and dd texts paired by position; a repeated label's last pair wins."""
    feats = html_features(spark, tables_dir, ["dl"])
    dt, dd = F.col("dl.dt"), F.col("dl.dd")
    n = F.least(F.size(dt), F.size(dd))
    pairs = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(F.get(dt, i).alias("label"), F.get(dd, i).alias("value"), i.alias("pos")),
    )
    pairs = F.when(n > 0, pairs).otherwise(F.array())
    kept = last_wins(pairs, "label")
    return feats.select("page_id", F.explode(kept).alias("p")).select(
        "page_id", F.col("p.label").alias("label"), F.col("p.value").alias("value"), F.col("p.pos").cast("int").alias("pos")
    )


def extract_labeled_value(spark: SparkSession, tables_dir: str, label: str = "Diameter") -> DataFrame:
    """Values after header cells whose text contains ``label``: the first, and all comma-joined."""
    feats = html_features(spark, tables_dir, ["th_next"])
    hits = F.filter("th_next", lambda x: F.lower(x["label"]).contains(label.lower()))
    values = F.transform(hits, lambda x: x["value"])
    return feats.select("page_id", values.alias("v")).filter(F.size("v") > 0).select(
        "page_id", F.get("v", 0).alias("first_value"), F.array_join("v", ", ").alias("all_values")
    )


def classify_spec_labels(spark: SparkSession, tables_dir: str,
                         rules=(("material", "material"), ("pattern", "pattern code"), ("ean", "ean"), ("barcode", "barcode"))) -> DataFrame:
    """Route specification rows to fields by label tokens; per field the last row wins."""
    feats = html_features(spark, tables_dir, ["spec_rows"])

    def route(p):
        low = F.lower(p["label"])
        expr = None
        for field, token in rules:
            expr = F.when(low.contains(token), F.lit(field)) if expr is None else expr.when(low.contains(token), F.lit(field))
        return F.struct(expr.alias("field"), p["value"].alias("value"))

    routed = F.transform(spec_pairs(F.col("spec_rows")), route)
    out = feats.select("page_id", routed.alias("r")).filter(F.exists("r", lambda r: r["field"].isNotNull()))
    def last_for(field):
        return F.try_element_at(F.filter("r", lambda r: r["field"] == field), F.lit(-1))["value"]

    return out.select("page_id", *[last_for(field).alias(field) for field, _ in rules])


# Specification fields and the label aliases that supply them, first present wins.
SPEC_ALIASES = {
    "material": ["material", "材質"],
    "color": ["colour", "color", "顏色"],
    "length": ["length", "長", "width"],
    "width": ["width", "寬", "length"],
    "height": ["height", "高"],
    "diameter": ["diameter", "top diameter", "直徑"],
    "capacity": ["capacity", "容量"],
}


def spec_map(rows: Column, lower: bool = True) -> Column:
    """Specification rows as a map, labels optionally lower-cased, later labels winning."""
    pairs = spec_pairs(rows)
    if lower:
        pairs = F.transform(pairs, lambda p: F.struct(F.lower(p["label"]).alias("label"), p["value"].alias("value")))
    pairs = F.filter(last_wins(pairs, "label"), lambda p: p["label"].isNotNull())
    return F.map_from_entries(pairs)


def lookup_aliases(m: Column, aliases: list[str]) -> Column:
    """The value of the first alias present as a key (an empty value counts)."""
    expr = None
    for a in aliases:
        cond = F.map_contains_key(m, F.lit(a))
        expr = F.when(cond, F.element_at(m, F.lit(a))) if expr is None else expr.when(cond, F.element_at(m, F.lit(a)))
    return expr


def spec_lookup(spark: SparkSession, tables_dir: str, aliases: dict = SPEC_ALIASES) -> DataFrame:
    """Fields read from each page's lower-cased specification map by ordered aliases."""
    feats = html_features(spark, tables_dir, ["spec_rows"])
    m = feats.select("page_id", spec_map(F.col("spec_rows")).alias("m")).filter(F.size("m") > 0)
    return m.select("page_id", *[lookup_aliases(F.col("m"), a).alias(k) for k, a in aliases.items()])


# -- JSON-LD, data layers and comment JSON --------------------------------------------------
def jsonld_items(blocks: Column) -> Column:
    """Items of all valid JSON-LD blocks in order: a list's items, an @graph's items, or the object."""
    def items(b):
        t = py_strip(b)
        graph = F.get_json_object(b, "$.@graph")
        return (
            F.when(F.try_parse_json(b).isNull(), F.array().cast("array<string>"))
            .when(t.startswith("["), F.from_json(b, "array<string>"))
            .when(graph.isNotNull() & py_strip(graph).startswith("["), F.from_json(graph, "array<string>"))
            .otherwise(F.array(b))
        )

    return F.flatten(F.transform(blocks, lambda b: F.coalesce(items(b), F.array().cast("array<string>"))))


def last_of_type(items: Column, type_name: str) -> Column:
    return F.try_element_at(F.filter(items, lambda i: F.get_json_object(i, "$.@type") == type_name), F.lit(-1))


def jsonld_values(product: Column) -> Column:
    """Name, image, identifiers, price and availability of a JSON-LD Product, as text."""
    def g(path):
        return F.get_json_object(product, path)

    image, offers, avail = g("$.image"), g("$.offers"), g("$.offers.availability")
    offer_obj = offers.isNotNull() & py_strip(offers).startswith("{")
    return F.struct(
        g("$.name").alias("name"),
        F.when(py_strip(image).startswith("["), g("$.image[0]")).otherwise(image).alias("image"),
        F.coalesce(g("$.sku"), g("$.gtin13")).alias("sku"),
        g("$.mpn").alias("mpn"),
        g("$.description").alias("description"),
        F.when(offer_obj, g("$.offers.price")).alias("price"),
        F.when(offer_obj & avail.isNotNull(), F.substring_index(avail, "/", -1)).alias("availability"),
    )


def extract_jsonld_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, image, identifiers, price and availability from each page's last JSON-LD Product."""
    feats = html_features(spark, tables_dir, ["ldjson"])
    p = feats.select("page_id", last_of_type(jsonld_items(F.col("ldjson")), "Product").alias("p")).filter(
        F.col("p").isNotNull()
    )
    return p.select("page_id", jsonld_values(F.col("p")).alias("v")).select("page_id", "v.*")


def extract_jsonld_breadcrumbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category path from the last JSON-LD BreadcrumbList, by position, first crumb dropped."""
    feats = html_features(spark, tables_dir, ["ldjson"])
    bl = feats.select("page_id", last_of_type(jsonld_items(F.col("ldjson")), "BreadcrumbList").alias("b")).filter(
        F.col("b").isNotNull()
    )
    elems = F.from_json(F.get_json_object("b", "$.itemListElement"), "array<struct<position:string,name:string>>")
    typed = F.transform(
        F.coalesce(elems, F.array().cast("array<struct<position:string,name:string>>")),
        lambda e: F.struct(e["position"].try_cast("double").alias("pos"), e["name"].alias("name")),
    )
    kept = F.transform(
        F.array_sort(F.filter(typed, lambda e: e["pos"] > 1), lambda a, b: F.signum(a["pos"] - b["pos"]).cast("int")),
        lambda e: e["name"],
    )
    return bl.select("page_id", kept.alias("crumbs")).select(
        "page_id", "crumbs", F.get("crumbs", 0).alias("main"), F.get("crumbs", 1).alias("sub1"), F.get("crumbs", 2).alias("sub2")
    )


def extract_html_breadcrumbs(spark: SparkSession, tables_dir: str, home_words=("Home", "Accueil")) -> DataFrame:
    """Category levels from HTML breadcrumbs, dropping home crumbs and a last crumb naming the product."""
    feats = html_features(spark, tables_dir, ["breadcrumb", "h1"]).filter(F.col("breadcrumb").isNotNull())
    crumbs = F.col("breadcrumb")
    n = F.size(crumbs)
    kept = F.filter(
        crumbs,
        lambda c, i: ~F.exists(F.array(*[F.lit(w) for w in home_words]), lambda w: c.contains(w))
        & ~((i + 1 == n) & F.coalesce(F.col("h1").contains(c), F.lit(False))),
    )
    return feats.select("page_id", kept.alias("k")).select(
        "page_id", F.get("k", 0).alias("main"), F.get("k", 1).alias("sub1"), F.get("k", 2).alias("sub2")
    )


# The data-layer script variable: the JSON array body after 'var dlObjects=['.
DATALAYER = r"(?s)var dlObjects=\[(.*?)\];"


@F.arrow_udf(StringType())
def _numbers_as_text(docs: pa.Array) -> pa.Array:
    return pa.array([None if d is None else numbers_as_text(d) for d in docs.to_pylist()], pa.string())


def datalayer_product(text: Column) -> Column:
    """The first product of the data-layer variable in ``text``, as JSON text with its numbers as strings."""
    arr = F.when(text.rlike(DATALAYER), F.concat(F.lit("["), F.regexp_extract(text, DATALAYER, 1), F.lit("]")))
    arr = _numbers_as_text(arr)
    items = F.when(F.try_parse_json(arr).isNotNull(), F.from_json(arr, "array<string>"))
    products = F.transform(items, lambda i: F.get_json_object(i, "$.ecommerce.detail.products[0]"))
    return F.try_element_at(F.filter(products, lambda p: p.isNotNull()), F.lit(1))


def extract_datalayer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product id, stock text, price and category from the dlObjects script variable.

    The array body is cut out with a regular expression, so no page is parsed.
    """
    ship_package(spark)
    pages = html_pages(_pages(spark, tables_dir)).filter(F.col("html").contains("var dlObjects=["))
    out = pages.select("page_id", datalayer_product(F.col("html")).alias("p")).filter(F.col("p").isNotNull())
    def g(k):
        return F.get_json_object("p", f"$.{k}")

    return out.select(
        "page_id", g("id").alias("id"), g("dimension4").alias("dimension4"), g("price").alias("price"),
        g("category").alias("category"), F.coalesce(g("dimension4").contains("In stock"), F.lit(False)).alias("in_stock"),
    )


def extract_comment_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects with name, description and url found depth-first in JSON inside HTML comments."""
    feats = html_features(spark, tables_dir, ["comment_objects"])
    return feats.select("page_id", F.posexplode("comment_objects").alias("ord", "o")).select(
        "page_id", F.col("ord").cast("int"), "o.name", "o.description", "o.url"
    )


def api_items(body: Column) -> Column:
    """Items of a stored search payload: ``data`` if non-empty, else ``products``."""
    parsed = F.from_json(body, "struct<data:array<string>,products:array<string>>")
    data = parsed["data"]
    return F.when(F.size(F.coalesce(data, F.array())) > 0, data).otherwise(parsed["products"])


def first_nonempty(m: Column, keys: list[str]) -> Column:
    return F.coalesce(*[F.nullif(F.element_at(m, F.lit(k)), F.lit("")) for k in keys])


def extract_api_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product item of each stored JSON search payload."""
    pages = _pages(spark, tables_dir).filter(
        (F.col("status") == 200) & is_json_body(F.col("html")) & F.try_parse_json("html").isNotNull()
    )
    items = pages.select("page_id", F.posexplode(api_items(F.col("html"))).alias("pos", "item"))
    m = F.from_json("item", "map<string,string>")
    img = first_nonempty(F.col("m"), ["image_uri", "image", "image_url"])
    return items.select("page_id", F.col("pos").cast("int"), m.alias("m")).select(
        "page_id",
        "pos",
        first_nonempty(F.col("m"), ["name", "title"]).alias("name"),
        F.when(img.startswith("//"), F.concat(F.lit("https:"), img)).otherwise(img).alias("image"),
        first_nonempty(F.col("m"), ["url", "pdp_url"]).alias("url"),
        first_nonempty(F.col("m"), ["description", "category"]).alias("description"),
    )


# -- text patterns on pages -----------------------------------------------------------------
# Vietnamese product description labels: product code, size, material.
VI_SKU = r"(?U)Mã sản phẩm:\s*(SN\w+)"
VI_DIMS = r"(?U)Kích thước:\s*(\d+)x(\d+)x(\d+)\s*cm"
VI_MATERIAL = r"(?U)Chất liệu:\s*([^-]+)"


def vietnamese_meta_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU, size and material parsed from Vietnamese meta descriptions."""
    from shelfwise.functions import dom
    from shelfwise.operators.dom_pass import rule_feature

    desc = rule_feature("desc", (dom.Step("meta", attrs=(("name", "=", "description"),)),), "attr:content")
    feats = html_features(spark, tables_dir, [desc]).filter(F.col("desc").isNotNull())
    d = F.col("desc")

    def grp(p, i, suffix=None):
        v = F.regexp_extract(d, p, i)
        v = F.when(v != "", v)
        return F.concat(v, F.lit(suffix)) if suffix else v

    return feats.select(
        "page_id",
        grp(VI_SKU, 1).alias("sku"),
        grp(VI_DIMS, 1, "cm").alias("length"),
        grp(VI_DIMS, 2, "cm").alias("width"),
        grp(VI_DIMS, 3, "cm").alias("height"),
        F.nullif(py_strip(grp(VI_MATERIAL, 1)), F.lit("")).alias("material"),
    )


def labeled_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item number and manufacturer number parsed from an identifier text block."""
    feats = html_features(spark, tables_dir, ["item_ids"]).filter(F.col("item_ids").isNotNull())
    t = F.col("item_ids")
    after_item = F.when(t.contains("Item #"), F.substring(t, F.locate("Item #", t) + 6, 1 << 30))
    item = py_strip(F.regexp_replace(after_item, r"(?s)(MFR|\|).*$", ""))
    after_mfr = F.when(t.contains("MFR"), F.substring(t, F.locate("MFR", t) + 3, 1 << 30))
    mfr = py_strip(F.replace(F.regexp_replace(after_mfr, r"(?s)UPC.*$", ""), F.lit(":"), F.lit("")))
    return feats.select("page_id", F.nullif(item, F.lit("")).alias("item_no"), F.nullif(mfr, F.lit("")).alias("mfr_no"))


def sku_from_titles(spark: SparkSession, tables_dir: str, sites=("pastryloft", "moldworks", "bakemart")) -> DataFrame:
    """Product code (SN plus word characters) from each marketplace page's h1, else its title."""
    feats = html_features(spark, tables_dir, ["h1", "title"], where=F.col("site").isin(list(sites)),
                          keep=("page_id", "site"))
    text = F.coalesce(F.col("h1"), F.col("title"))
    sku = F.regexp_extract(text, r"(?iU)(SN\w+)", 1)
    return feats.filter(text.isNotNull()).select("page_id", F.upper(F.nullif(sku, F.lit(""))).alias("sku"))
