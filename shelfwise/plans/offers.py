"""What the shops ask for their products: price and stock over time, and the cheapest shop.

Offers come from the data-layer variable of a product page or, without one,
from its last JSON-LD Product.  Pages are read where they lie; everything
after that works on a few short columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import py_strip
from shelfwise.operators.dom_pass import dom_pass
from shelfwise.operators.links import cut_lineage
from shelfwise.plans.pages import datalayer_product, jsonld_items, jsonld_values, last_of_type
from shelfwise.plans.pipelines import url_key
from shelfwise.session import ship_package, work_dir
from shelfwise.sources.tables import html_pages, read_table


def plain_number(text: Column) -> Column:
    """A plain decimal number; anything else is null."""
    t = py_strip(text)
    return F.when(t.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), t.try_cast("double"))


def page_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored fetch of a product page that states an offer: part number, price and stock text."""
    ship_package(spark)
    pages = html_pages(read_table(spark, tables_dir, "web_pages").select(
        "page_id", "site", "url", "status", "fetched_at", "html")).filter(F.col("url").contains("/product/"))
    pages = pages.withColumn("layer", F.when(F.col("html").contains("var dlObjects=["), F.col("html")))
    pages = pages.withColumn("layer", datalayer_product(F.col("layer")))
    keep = ("page_id", "site", "url", "fetched_at", "layer")
    found = dom_pass(pages, ["ldjson"], keep=keep).withColumn("ld", last_of_type(jsonld_items(F.col("ldjson")), "Product"))
    ld, layer = jsonld_values(F.col("ld")), lambda k: F.get_json_object("layer", f"$.{k}")

    def either(from_layer: Column, from_ld: Column) -> Column:
        return F.when(F.col("layer").isNotNull(), from_layer).otherwise(from_ld)

    return found.select(
        "page_id", "site", "url", "fetched_at",
        either(layer("id"), F.coalesce(ld["mpn"], ld["sku"])).alias("part_no"),
        plain_number(either(layer("price"), ld["price"])).alias("price"),
        either(layer("dimension4"), ld["availability"]).alias("stock"))


def price_stock_history(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Periods in which a product page kept its price and stock text, from all its stored fetches.

    The order of arrival doesn't matter, since periods follow the fetch times.
    The history is written as a table.
    """
    seen = page_offers(spark, tables_dir).filter(F.col("price").isNotNull() | F.col("stock").isNotNull())
    in_order = Window.partitionBy("product_url").orderBy("fetched_at", "page_id")
    now = F.struct("price", "stock")
    seen = seen.withColumn("product_url", url_key(F.col("url"))).withColumn("now", now)
    starts = (~F.col("now").eqNullSafe(F.lag("now").over(in_order))).cast("int")
    numbered = seen.withColumn("starts", starts).withColumn(
        "period_no", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    first = F.struct("fetched_at", "page_id")
    periods = numbered.groupBy("product_url", "period_no").agg(
        F.min_by("site", first).alias("site"), F.first("price").alias("price"), F.first("stock").alias("stock"),
        F.min("fetched_at").alias("valid_from"), F.count("*").alias("fetches"))
    valid_to = F.lead("valid_from").over(Window.partitionBy("product_url").orderBy("period_no"))
    path = out_path or work_dir(spark, "price_stock_history")
    periods.select("product_url", "period_no", "site", "price", "stock", "valid_from", valid_to.alias("valid_to"),
                   "fetches").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def compare_shop_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per part number the shops' current prices: how many, the lowest with its shop, and the highest."""
    offers = page_offers(spark, tables_dir).withColumn("part_no", F.upper(py_strip(F.col("part_no"))))
    offers = offers.filter((F.col("part_no") != "") & (F.col("price") > 0))
    current = offers.groupBy("part_no", "site").agg(F.max_by("price", F.struct("fetched_at", "page_id")).alias("price"))
    lowest, highest = F.col("low.price"), F.col("highest_price")
    return current.groupBy("part_no").agg(
        F.count("*").alias("shops"), F.min(F.struct("price", "site")).alias("low"), F.max("price").alias("highest_price"),
    ).select("part_no", "shops", lowest.alias("lowest_price"), F.col("low.site").alias("cheapest_site"), "highest_price",
             (100 * (highest - lowest) / highest).alias("saving_pct"))


def marketplace_feed_with_fallback(spark: SparkSession, tables_dir: str, site: str = "pastryloft",
                                   out_dir: str | None = None) -> DataFrame:
    """A marketplace shop's feed from its product pages, with saved searches and snapshots if listings failed.

    A listing failed if a fetch of it had an error or shows no product.  The
    rows are also written as a feed file in the bakeware layout.
    """
    from shelfwise.functions.urls import resolve_url
    from shelfwise.operators.dom_pass import pick
    from shelfwise.plans.pages import url_path
    from shelfwise.plans.profiles import BAKE17, OG_IMAGE, S, nonempty
    from shelfwise.sources import files

    web = read_table(spark, tables_dir, "web_pages").filter(F.col("site") == site).select(
        "page_id", "url", "status", "fetched_at", "html")
    ok, latest = web.filter("status = 200"), F.struct("fetched_at", "page_id")
    filled = lambda c: nonempty(py_strip(c))

    og_title = pick("og_title", (S("meta", attrs=(("property", "=", "og:title"),)),), "attr:content")
    image = pick("img", (S("img"),), "attr:src", resolve_url=True)
    pages = dom_pass(ok.filter(F.col("url").contains("/product/")), ["h1", og_title, OG_IMAGE, image],
                     keep=("page_id", "url", "fetched_at"))
    pages = pages.groupBy("url").agg(F.max_by(F.struct(
        F.coalesce(filled(F.col("h1")), F.col("og_title")).alias("name"),
        F.coalesce(filled(F.col("og_image")), F.col("img")).alias("image")), latest).alias("p"))
    rows = pages.select(F.col("url").alias("record_ref"), F.lit("page").alias("origin"), "p.name",
                        F.col("p.image").alias("image_link"), F.col("url").alias("product_url"))

    listings = dom_pass(web.filter(url_path(F.col("url")).startswith("/c/")), ["links"], keep=("status",))
    shows_products = F.exists("links", lambda a: a["href"].contains("/product/"))
    if not listings.filter((F.col("status") != 200) | ~F.coalesce(shows_products, F.lit(False))).isEmpty():
        searches = dom_pass(ok.filter(F.col("url").contains("/search?")), ["cards"], keep=("page_id", "url", "fetched_at"))
        searches = searches.groupBy("url").agg(F.max_by(F.struct("page_id", "cards"), latest).alias("s"))
        cards = searches.select("url", "s.page_id", F.posexplode("s.cards").alias("pos", "c")).filter("c.href IS NOT NULL")
        saved = cards.select(
            F.concat_ws("#", "page_id", "pos").alias("record_ref"), F.lit("saved_page").alias("origin"), F.col("c.title").alias("name"),
            resolve_url(F.col("url"), F.col("c.image")).alias("image_link"), F.col("c.abs").alias("product_url"))
        snapshots = read_table(spark, tables_dir, "snapshot_records").filter(F.col("feed_name") == site).select(
            F.concat(F.lit("snapshot#"), "snapshot_id").alias("record_ref"), F.lit("snapshot").alias("origin"), "name",
            "image_link", "product_url")
        rows = rows.unionByName(saved).unionByName(snapshots)

    known = lambda c: F.when(filled(F.col(c)).isNotNull(), F.col(c)).otherwise(F.lit("N/A")).alias(c)
    sku = F.upper(nonempty(F.regexp_extract("name", r"(?i)SN[0-9]+", 0)))
    rows = cut_lineage(rows.select("record_ref", "origin", F.coalesce(sku, F.lit("N/A")).alias("sku"),
                                   *map(known, ("name", "image_link", "product_url"))), "marketplace_feed")
    feed = rows.select("record_ref", *[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in BAKE17])
    files.write_feed_csv(feed, out_dir or work_dir(spark, "marketplace_csv"), BAKE17, ["record_ref"])
    return rows
