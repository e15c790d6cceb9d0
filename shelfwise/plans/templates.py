"""Record profiles of shops with a page template of their own.

Each reads what its shop's pages carry: microdata, a storefront's classed
specification cells and script variable, or running text with labels. Records
come in the layouts of ``plans.profiles``; pages on which a rule fails go to a
rejects table.

``search_result_records`` reads only the pages that stored searches led to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import dom
from shelfwise.functions.markup import labeled_text, product_properties, script_value
from shelfwise.functions.text import collapse_ws, py_strip, truncate_text
from shelfwise.operators.dom_pass import Feature, dom_pass, pick, rule_feature
from shelfwise.plans.pages import drop_query_fragment, lower_host
from shelfwise.plans.profiles import (
    H1_OWN, ITEM18, LABEL_TOKENS, WARE21, _item_values, _vendor_feats, _vendor_values, conform, extract, first_labeled,
    first_nonempty, jget, lookup, nonempty, product_pages, split_rejects, stock_by_element,
)
from shelfwise.sources.tables import html_pages, read_table

S = dom.Step


def shop_product_pages(spark: SparkSession, tables_dir: str, site: str) -> DataFrame:
    """Status-200 product pages of one of the shops with a template of their own."""
    pages = read_table(spark, tables_dir, "shop_pages").filter((F.col("site") == site) & (F.col("status") == 200))
    return pages.filter(F.col("url").contains("/product/")).select("page_id", "site", "url", "html")


def _lines(texts: Column, sep: str) -> Column:
    return nonempty(F.array_join(texts, sep))


def _all_texts(name: str, steps: tuple) -> Feature:
    """Every text inside the first match, trimmed, in document order; null without a match."""
    def fn(root, url):
        found = dom.select(root, steps)
        if not found:
            return None
        texts = []
        stack = [found[0]]
        while stack:
            node = stack.pop()
            if isinstance(node, dom.Element):
                stack.extend(reversed(node.children))
            elif not isinstance(node, dom.Comment) and node.strip():
                texts.append(node.strip())
        return texts

    return Feature(name, "array<string>", fn)


# -- microdata ---------------------------------------------------------------------------------
MICRODATA = Feature("microdata", "map<string,string>", lambda root, url: list(product_properties(root).items()))


def microdata_items(pages: DataFrame) -> DataFrame:
    """Inventory items: SKU from microdata, part number from a table, description of several lines."""
    feats = extract(pages, [
        MICRODATA, "th_next",
        pick("name", (S("h1", classes=("page-title",)),), "text", mode="first"), pick("title", (S("title"),), "text", mode="first"),
        pick("price", (S("span", classes=("price",)),), "text", mode="first"),
        pick("stock_level", (S("span", classes=("stock-level",)),), "text", mode="first"),
        pick("stock", (S("div", classes=("stock",)),), "text", mode="first"),
        pick("crumbs", (S("div", classes=("breadcrumbs",)), S("li")), "text", mode="all"),
        _all_texts("description", (S(id="product_description"), S("div", classes=("description",)))),
        _all_texts("tab", (S(id="product_description"),)),
        pick("overview", (S("div", classes=("product-info-overview",)),), "text", mode="first"),
        pick("image", (S("img", classes=("gallery-placeholder__image",)),), "attr:src"),
        pick("gallery", (S("div", classes=("gallery-placeholder",)), S("img")), "attr:src"),
    ])
    prop = lambda name: py_strip(F.try_element_at("microdata", F.lit(name)))
    name = first_nonempty(py_strip("name"), py_strip(F.substring_index("title", "|", 1)), prop("name"))
    part = first_nonempty(py_strip(first_labeled(F.col("th_next"), "Manufacturer Part Number")), prop("mpn"))
    tab = F.filter("tab", lambda t: t != "Product Description")
    short = first_nonempty(_lines(F.col("description"), "\n"), _lines(tab, "\n"), py_strip("overview"), prop("description"))
    # the first two crumbs are the home page and the shop
    crumbs = F.transform(F.slice(F.coalesce("crumbs", F.array()), 3, 3), lambda c: py_strip(c))
    none = F.lit(None).cast("string")
    stock = F.coalesce(stock_by_element(F.coalesce("stock_level", "stock")), F.struct(
        none.alias("description"), none.alias("in_stock"), F.lit("No").alias("inactive")))
    values = _item_values(nonempty(prop("sku")), part, name, first_nonempty("image", "gallery", prop("image")), stock,
                          first_nonempty(py_strip("price"), prop("offers.price")), crumbs, short)
    return conform(feats, ITEM18, values, keys=("page_id", "error"))


def extract_item_microdata(spark: SparkSession, tables_dir: str, site: str = "cakeporter") -> DataFrame:
    """Inventory items of a shop whose product pages carry microdata."""
    return split_rejects(spark, microdata_items(shop_product_pages(spark, tables_dir, site)), "item_microdata")


# -- storefront ----------------------------------------------------------------------------------
def _classed_pairs(name: str, label: str, value: str) -> Feature:
    """Per table row: the text of its first cell of each class."""
    def fn(root, url):
        rows = []
        for row in dom.select(root, (S("tr"),)):
            cells = [next(iter(dom.select(row, (S("td", classes=(c,)),))), None) for c in (label, value)]
            if all(cells):
                rows.append({"label": cells[0].own_text(), "value": cells[1].own_text()})
        return rows

    return Feature(name, "array<struct<label:string,value:string>>", fn)


def _script_variable(name: str) -> Feature:
    def fn(root, url):
        scripts = (t for e in dom.select(root, (S("script"),)) for t in e.own_texts())
        return next((v for v in (script_value(t, name) for t in scripts) if v), None)

    return Feature("script_value", "string", fn)


def storefront_records(pages: DataFrame) -> DataFrame:
    """Tableware records: labels in their exact case; the key from them, else the SKU, else a script variable."""
    feats = extract(pages, [
        _classed_pairs("specs", "productView-specifications_title", "productView-specifications_value"), _script_variable("BCData"),
        pick("name", (S("h1", classes=("productView-title",)),), "own"), H1_OWN,
        pick("og_title", (S("meta", attrs=(("property", "=", "og:title"),)),), "attr:content"),
        pick("image", (S("img", classes=("productView-image--default",)),), "attr:src", resolve_url=True),
        pick("og_image", (S("meta", attrs=(("property", "=", "og:image"),)),), "attr:content", resolve_url=True),
        _all_texts("description", (S("div", classes=("productView-description",)),)),
        pick("spans", (S("span"),), "text", mode="all"), pick("sku", (S("span", classes=("product_sku",)),), "own"),
    ])
    trimmed = F.transform("specs", lambda p: F.struct(py_strip(p["label"]).alias("label"), py_strip(p["value"]).alias("value")))
    kept = F.filter(trimmed, lambda p: (p["label"] != "") & (p["value"] != ""))

    def first(*labels: str) -> Column:
        # of a repeated label the last row counts
        return F.coalesce(*[F.try_element_at(F.filter(kept, lambda p: p["label"] == x), F.lit(-1))["value"] for x in labels])

    # the SKU stands in the span after the one that says so
    after = F.filter(F.transform("spans", lambda s, i: F.when(s.contains("SKU:"), F.get("spans", i + 1))), lambda s: s.isNotNull())
    sku = first_nonempty(py_strip(F.get(after, 0)), py_strip("sku"))
    script = F.when(F.try_parse_json("script_value").isNotNull(), jget(F.col("script_value"), "$.product_attributes.mpn"))
    values = {
        "name": first_nonempty(py_strip("name"), py_strip("og_title"), py_strip("h1")), "item_sku": sku,
        "model_number": first("Model"), "manufacturer": first_nonempty(first("MFR", "Manufacturer Code", "Mfr"), sku, script),
        "image_link": first_nonempty("image", "og_image"),
        "overview": truncate_text(_lines(F.col("description"), " "), 500, "..."),
        "material": first("Material"), "color": first("Color"), "pattern": first("Pattern"), "length": first("Length"),
        "width": first("Width"), "height": first("Height"), "volume_capacity": first("Volume", "Capacity"),
        "diameter": first("Diameter"), "country_of_origin": first("Country of Origin"),
        "upc_barcode": first("Barcode", "UPC", "Barcode/EAN"), "ean_code": first("EAN Code", "EAN", "EAN13"),
        "hazmat": first("Hazmat"), "oversize": first("Oversize"), "marketplace_uom": first("UOM"), "product_url": F.col("url"),
    }
    return conform(feats, WARE21, values, keys=("page_id", "error"))


def extract_ware_storefront(spark: SparkSession, tables_dir: str, site: str = "mugbarn") -> DataFrame:
    """Tableware records of a storefront's product pages."""
    return split_rejects(spark, storefront_records(shop_product_pages(spark, tables_dir, site)), "ware_storefront")


# -- running text --------------------------------------------------------------------------------
TEXT_LABELS = ["Product Code", "Item", "Colour", "Color", "Pack size"]


def running_text_records(pages: DataFrame) -> DataFrame:
    """Tableware records: code, name and colour from running text, table rows routed by tokens in their labels."""
    feats = extract(pages, [
        rule_feature("attributes", (S(id="attributes"),), "texts"), "rows",
        pick("name", (S(id="productTop"), S("h1")), "own"),
        pick("image", (S(classes=("owl-carousel", "gallery")), S("a", classes=("thumbnail",))), "attr:href", resolve_url=True),
        pick("overview", (S(id="longDescription"), S(classes=("wysiwyg",)), S("p")), "owns"),
    ])
    text = labeled_text(F.array_join(F.transform("attributes", lambda t: collapse_ws(t)), "\n"), TEXT_LABELS)
    pairs = F.transform("rows", lambda r: F.struct(F.lower(F.get(r, 0)["own"]).alias("label"), py_strip(F.get(r, 1)["own"]).alias("value")))
    pairs = F.filter(pairs, lambda p: (p["label"] != "") & (p["value"] != ""))

    def routed(field: str) -> Column:
        """The last row whose label has this field's token and none of an earlier field."""
        tokens = [t for _, t in LABEL_TOKENS]
        at = [f for f, _ in LABEL_TOKENS].index(field)
        fits = lambda p: p["label"].contains(tokens[at]) & ~F.exists(F.array(*map(F.lit, tokens[:at])).cast("array<string>"), lambda t: p["label"].contains(t))
        return F.try_element_at(F.filter(pairs, fits), F.lit(-1))["value"]

    feats = feats.withColumn("labels", text)
    label = lambda *names: lookup(F.col("labels"), list(names))
    # a code has no spaces
    code = F.substring_index(label("Product Code"), " ", 1)
    parts = F.filter(F.transform("overview", lambda t: py_strip(t)), lambda t: t != "")
    values = {
        "name": first_nonempty(py_strip("name"), label("Item")), "item_sku": code, "manufacturer": code,
        "image_link": F.col("image"), "overview": _lines(parts, " "), "color": label("Colour", "Color"),
        "material": routed("material"), "pattern": routed("pattern"), "ean_code": routed("ean_code"),
        "upc_barcode": routed("barcode"), "product_url": F.col("url"),
    }
    return conform(feats, WARE21, values, keys=("page_id", "error"))


def extract_ware_attribute_text(spark: SparkSession, tables_dir: str, site: str = "claybrook") -> DataFrame:
    """Tableware records of a shop that describes its products in running text."""
    return split_rejects(spark, running_text_records(shop_product_pages(spark, tables_dir, site)), "ware_attribute_text")


# -- search results --------------------------------------------------------------------------------
def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored searches with a page, and what was searched for."""
    web = read_table(spark, tables_dir, "web_pages").select("page_id", "site", "url", "final_url", "status", "fetched_at", "html")
    query = F.try_url_decode(F.regexp_extract("url", r"[?&](?:q|query|keyword)=([^&#]*)", 1))
    return html_pages(web).filter(F.col("url").contains("/search?")).withColumn("searched", query)


def searched_products(searches: DataFrame) -> DataFrame:
    """``target, searched``: the product URLs that searches list, with what the latest of these searches was for."""
    links = dom_pass(searches, ["links"], keep=("page_id", "url", "fetched_at", "searched"))
    found = links.select("page_id", "fetched_at", "searched", F.explode("links").alias("link")).filter(F.col("link.abs").contains("/product/"))
    return found.groupBy(lower_host(drop_query_fragment(F.col("link.abs"))).alias("target")).agg(
        F.max_by("searched", F.struct("fetched_at", "page_id")).alias("searched"))


def search_result_records(pages: DataFrame) -> DataFrame:
    """Tableware records of ``pages`` with a column ``searched``: one vendor number fills all three identifier columns.

    The number is the page's own, else the one searched for.
    """
    feats = _vendor_feats(pages).withColumn("card", F.lit(None).cast("struct<category:string,image:string>"))
    asked = pages.select(F.col("page_id").alias("of"), "searched")
    feats = feats.join(asked, F.col("page_id") == F.col("of"))
    v = _vendor_values(feats)
    number = first_nonempty(v["mfr"], F.col("searched"))
    same = ("name", "image_link", "overview", "material", "color", "pattern", "length", "width", "height", "diameter", "country_of_origin")
    values = {c: v[c] for c in same} | {
        "item_sku": number, "model_number": number, "manufacturer": number, "volume_capacity": v["capacity"], "product_url": F.col("url")}
    return conform(feats, WARE21, values, keys=("page_id", "error"))


def extract_ware_search_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the product pages that stored searches found, whatever shop they are from.

    A search for a single product often lands on its page, which is then what
    was stored for it. The other pages are those that searches list.
    """
    searches = _searches(spark, tables_dir)
    landed = searches.filter(F.col("final_url").contains("/product/")).select(
        "page_id", "site", F.col("final_url").alias("url"), "html", "searched")
    pages = product_pages(spark, tables_dir)
    # ids and URLs meet first, so that only the bodies of found pages reach the DOM pass
    found = pages.select("page_id", lower_host(drop_query_fragment(F.col("url"))).alias("target")).join(
        searched_products(searches), "target").select(F.col("page_id").alias("of"), "searched")
    listed = pages.join(found, F.col("page_id") == F.col("of")).select(*landed.columns)
    return split_rejects(spark, search_result_records(landed.unionByName(listed)), "ware_search_result")
