"""Record profiles against expected records written out by hand for made-up pages."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from conftest import write_tables
from pyspark.sql import functions as F

from shelfwise.functions import dom
from shelfwise.operators.dom_pass import Feature, dom_pass, pick
from shelfwise.plans import pipelines, profiles

PAGES_SCHEMA = ("page_id long, run_id long, site string, url string, final_url string, status int, "
                "fetched_at timestamp, html string")
SOURCES_SCHEMA = ("feed_name string, host string, family string, source_rank int, record_schema string, "
                  "key_column string, expected boolean, has_snapshot boolean, columns array<string>")
T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def page(pid, url, html, site="ovenmark", status=200, minutes=0):
    return (pid, 1, site, url, url, status, T0 + dt.timedelta(minutes=minutes), html)


# Made-up shop pages.  The first has every field; the second exercises the fallbacks:
# an empty image src, a relative data-src, a repeated label, a whitespace-only cell and
# a header cell whose text sits inside a child element.
SHOP_FULL = (
    "<html><head><meta property='og:image' content='https://cdn.example.com/og.jpg'></head><body>"
    "<h1 class='product_title'>  Tart Ring 20 cm </h1><img class='wp-post-image' src='/media/t.jpg'>"
    "<span class='sku'> SN101 </span>"
    "<div class='woocommerce-product-details__short-description'> first line <br>second<br> </div>"
    "<table class='shop_attributes'><tr><th>Length</th><td>20 cm</td></tr><tr><th>Color</th><td>Red</td></tr>"
    "<tr><th>Height</th><td></td></tr><tr><th>UPC</th><td>0123</td></tr></table></body></html>"
)
SHOP_FALLBACK = (
    "<html><head><meta name='twitter:image' content='https://cdn.example.com/tw.jpg'></head><body>"
    "<h1 class='product_title'><b>Bold</b></h1><img class='wp-post-image' src='' data-src='img/x.jpg'>"
    "<table><tr><th>Material</th><td>Steel</td></tr><tr><th>Material</th><td>Iron</td></tr>"
    "<tr><th>Width</th><td>   </td></tr><tr><th><span>Pattern</span></th><td>Dots</td></tr></table></body></html>"
)
LISTING = "<html><body><a href='/product/sn101/'>a</a><a href='/product/sn102/?ref=x'>b</a></body></html>"


def shop_tables(spark, folder):
    pages = [
        page(1, "https://www.ovenmark.example.com/product/sn101/", SHOP_FULL),
        page(2, "https://www.ovenmark.example.com/product/sn102/", SHOP_FALLBACK),
        page(3, "https://www.ovenmark.example.com/product/sn103/", None, status=404),
        page(4, "https://www.ovenmark.example.com/c/pans", LISTING),
        page(5, "https://www.ovenmark.example.com/product/sn101/", SHOP_FULL.replace("SN101", "SN101-OLD"), minutes=-5),
    ]
    sources = [("ovenmark", "www.ovenmark.example.com", "bakeware", 1, "BAKE17", "sku", True, False,
                profiles.BAKE17)]
    return write_tables(spark, folder, web_pages=(pages, PAGES_SCHEMA), feed_sources=(sources, SOURCES_SCHEMA))


def test_shop_table_profile(spark, table_dir):
    d = shop_tables(spark, table_dir)
    got = {r.page_id: r.asDict() for r in profiles.extract_bake_shop_table(spark, d).collect()}
    assert set(got) == {1, 2, 5}
    a = got[1]
    assert a["sku"] == "SN101" and a["name"] == "Tart Ring 20 cm"
    assert a["image_link"] == "https://www.ovenmark.example.com/media/t.jpg"
    assert a["overview"] == "first line second"
    assert (a["length"], a["color"], a["height"], a["upc"], a["width"]) == ("20 cm", "Red", "N/A", "0123", "N/A")
    assert a["product_url"] == "https://www.ovenmark.example.com/product/sn101/"
    assert a["source"] == "ovenmark.example.com"
    b = got[2]
    # an element child is not own text; an empty src falls through to data-src, resolved
    assert b["sku"] == "N/A" and b["name"] == "N/A"
    assert b["image_link"] == "https://www.ovenmark.example.com/product/sn102/img/x.jpg"
    assert b["overview"] == "N/A"
    # the last repeated label wins; whitespace-only and child-element cells are not values
    assert (b["material"], b["width"], b["pattern"]) == ("Iron", "N/A", "N/A")
    assert list(got[1].keys()) == ["page_id", *profiles.BAKE17]


def test_rejects_are_split_out(spark, table_dir):
    d = shop_tables(spark, table_dir)
    pages = profiles.product_pages(spark, d, ["ovenmark"])

    def explode_on_tart(root, url):
        if "Tart" in (root.find(lambda e: e.tag == "h1").text()):
            raise ValueError("made-up failure")
        return "ok"

    feats = dom_pass(pages, [Feature("probe", "string", explode_on_tart)], keep=("page_id",), errors=True)
    kept = profiles.split_rejects(spark, feats, "probe_test")
    assert sorted(r.page_id for r in kept.collect()) == [2]
    assert profiles.split_rejects(spark, feats.filter("page_id < 0"), "probe_empty").count() == 0
    errors = {r.page_id: r.error for r in feats.collect()}
    assert errors[2] is None and errors[1].startswith("probe: ValueError")


def test_pick_modes(spark, table_dir):
    html = "<div class='a'></div><div class='a'>x<b>y</b>z</div><div class='a' data-k=''>w</div>"
    root = dom.parse_html(html)
    steps = (dom.Step("div", classes=("a",)),)
    assert pick("f", steps, "own", "first").fn(root, None) is None
    assert pick("f", steps, "own", "found").fn(root, None) == "x"
    assert pick("f", steps, "owns").fn(root, None) == ["x", "z", "w"]
    assert pick("f", steps, "text", "all").fn(root, None) == ["", "x y z", "w"]
    assert pick("f", steps, "attr:data-k", "found").fn(root, None) == ""


def test_stock_dialects(spark):
    rows = [("InStock", None, None), (None, None, "in stock"), (None, None, "Special order"), ("PreOrder", "4", None)]
    df = spark.createDataFrame(rows, "av string, level string, strong string")
    got = [tuple(r) for r in df.select(profiles.stock_by_strong(F.col("av"), F.col("level"), F.col("strong")).alias("s"))
           .select("s.description", "s.in_stock", "s.inactive").collect()]
    assert got == [("In Stock", None, "No"), ("In Stock", None, "No"), ("Special order", None, "No"),
                   ("Backorder", "4", "No")]
    df = spark.createDataFrame([("In stock",), ("Out of stock",), (None,)], "d string")
    got = [tuple(r) if r is not None else None for r in df.select(profiles.stock_by_datalayer(
        F.col("d"), F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(True)).alias("s")).select(
        "s.description", "s.in_stock", "s.inactive").collect()]
    assert got == [("In stock", "In Stock", "No"), ("Out of stock", "0", "Yes"), (None, None, None)]


def test_loose_measures_from_titles(spark):
    # the loose volume rule reads a fraction's last part, as the shop scripts did
    df = spark.createDataFrame([("Mug (12 Large)",), ("Tray 30 x 20 x 5 cm",), ("Bowl (8 3/4 Oz)",)], "t string")
    got = df.select(profiles.group(F.col("t"), profiles.LOOSE_VOLUME).alias("v"), profiles.diameter_in(F.col("t")).alias("d"),
                    profiles.capacity_in(F.col("t")).alias("c")).collect()
    assert [tuple(r) for r in got] == [("12 L", None, None), (None, "5 cm", None), ("4 Oz", None, "8 3/4 Oz")]


def test_discovery_takes_latest_fetch_of_linked_pages(spark, table_dir):
    d = shop_tables(spark, table_dir)
    found = pipelines.discovered_ids(spark, d, ["ovenmark"])
    # sn102 is linked with a query string; sn101 has two fetches, the later one wins; sn103 failed
    assert sorted(r.page_id for r in found.collect()) == [1, 2]


def test_catalog_from_pages_extracts_each_discovered_page_once(spark, table_dir):
    d = shop_tables(spark, table_dir)
    got = {r.page_id: r for r in pipelines.catalog_from_pages(spark, d).collect()}
    assert set(got) == {1, 2}
    assert got[1].feed_name == "ovenmark" and got[1].sku == "SN101" and got[1].source_rank == 1
    assert got[2].material == "Iron"


def test_catalog_from_pages_takes_snapshot_ids_beyond_32_bits(spark, sf0001, table_dir):
    for name, site in (("web_pages", "site"), ("feed_sources", "feed_name"), ("snapshot_records", "feed_name")):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet").filter(f"{site} = 'bakemart'")
        if name == "snapshot_records":
            rows = rows.withColumn("snapshot_id", rows.snapshot_id + 5_000_000_000)
            want = {r.snapshot_id for r in rows.collect()}
        if name == "web_pages":  # every fetch failed, so the shop's snapshot takes their place
            rows = rows.withColumn("status", F.lit(500))
        rows.write.parquet(f"{table_dir}/{name}.parquet")
    got = pipelines.catalog_from_pages(spark, table_dir).filter("page_id = -1").collect()
    assert {r.pos for r in got} == want and len(got) == len(want) > 0


# Made-up tableware shop pages for the multi-shop lookup: the main shop gives most columns,
# a second shop volume and pattern, a third the barcode.
DISH = ("<html><body><h1 class='product_title'>Plate 20 cm</h1><span class='sku'>AB-1</span>"
        "<img class='wp-post-image' src='https://cdn.example.com/ab-1.jpg'>"
        "<div class='description'><p>Round plate</p></div>"
        "<table class='shop_attributes'><tr><th>Material</th><td>Porcelain</td></tr>"
        "<tr><th>Capacity</th><td>25 cl</td></tr></table></body></html>")
CUP = ("<html><body><h1 class='page-header'>Plate</h1><p class='mfr'>Mfr #: AB-1</p>"
       "<table class='specs'><tr><th>Pattern</th><td>Dots</td></tr><tr><th>Capacity</th><td>30 cl</td></tr></table>"
       "</body></html>")
PLATE = ("<html><body><h1>Plate</h1><table><tr><th>Barcode</th><td>0123</td></tr></table>"
         "<script type='application/ld+json'>{\"@type\": \"Product\", \"sku\": \"CD-2\"}</script></body></html>")
MASTER_SCHEMA = ("row_id long, item_no string, mfr_catalog_no string, group_name string, item_description string, "
                 "image_link string, overview string, length string, width string, height string, capacity string, "
                 "volume string, diameter string, color string, material string, ean_code string, barcode string, "
                 "pattern string, features string, shape string, edge_style string")


def test_multi_source_lookup_applies_each_shop(spark, table_dir):
    pages = [
        page(1, "https://www.dishhall.example.com/product/ab-1/", DISH, site="dishhall"),
        page(2, "https://cuphouse.example.com/product/ab-1/", CUP, site="cuphouse"),
        page(3, "https://platewise.example.com/product/cd-2/", PLATE, site="platewise"),
    ]
    blank = [None] * 16
    master = [(1, "1", " ab-1 ", "g", "d", *blank), (2, "2", "CD-2", "g", "d", *blank),
              (3, "3", None, "g", "d", *blank)]
    master[0] = master[0][:5] + ("old.jpg",) + master[0][6:]
    d = write_tables(spark, table_dir, web_pages=(pages, PAGES_SCHEMA), ware_master=(master, MASTER_SCHEMA))
    got = {r.row_id: r for r in pipelines.multi_source_lookup(spark, d).collect()}
    a, b, c = got[1], got[2], got[3]
    assert (a.image_link, a.material, a.capacity) == ("https://cdn.example.com/ab-1.jpg", "Porcelain", "25 cl")
    assert (a.pattern, a.volume) == ("Dots", "30 cl")
    assert (a.found_dishhall, a.found_cuphouse, a.found_platewise) == (True, True, False)
    # the barcode shop applies although the main shop found nothing for this key
    assert (b.barcode, b.found_dishhall, b.found_platewise) == ("0123", False, True)
    assert c.image_link is None and not (c.found_dishhall or c.found_cuphouse or c.found_platewise)


def test_every_profile_returns_its_layout(spark, sf0001):
    for name, prof in profiles.PROFILES.items():
        df = profiles.run_profile(spark, sf0001, name)
        assert df.columns == ["page_id", *profiles.LAYOUTS[prof.layout]], name
        assert df.count() == profiles.product_pages(spark, sf0001, prof.sites).count(), name


BAKE_MASTER_SCHEMA = ("row_id long, sku string, product_name string, brand string, category string, image_link string, "
                      "overview string, length string, width string, height string, volume string, diameter string, "
                      "color string, material string, ean_code string, pattern string, barcode string, "
                      "product_url string, source string")
# Made-up search page of a shop: two result cards, the second one naming the key.
SEARCH = ("<html><body><div class='results'>"
          "<div class='search-result'><a href='/product/sn9/'><h3>SN9 Other</h3></a><img src='https://cdn.example.com/o.jpg'></div>"
          "<div class='search-result'><a href='/product/sn2/'><h3>SN2 Cake Ring</h3></a>"
          "<img src='https://cdn.example.com/sn2.jpg'></div></div></body></html>")


def test_crawl_search_enrich_bakeware_end_to_end(spark, table_dir):
    pages = [
        page(1, "https://www.ovenmark.example.com/product/sn101/", SHOP_FULL),
        page(4, "https://www.ovenmark.example.com/c/pans", LISTING),
        page(8, "https://pastryloft.example.com/search?q=SN2", SEARCH, site="pastryloft"),
    ]
    sources = [
        ("ovenmark", "www.ovenmark.example.com", "bakeware", 1, "BAKE17", "sku", True, False, profiles.BAKE17),
        ("addon_search", None, "bakeware", 6, "BAKE17", "sku", False, False, profiles.BAKE17),
    ]
    blank = [None] * 14
    master = [(1, " sn101 ", "Ring", "B", "c", *blank), (2, "SN2", "Cake ring", "B", "c", *blank),
              (3, "SN3", "None found", "B", "c", *blank), (4, None, "No key", "B", "c", *blank)]
    master[1] = master[1][:6] + ("Old text",) + master[1][7:]
    d = write_tables(spark, table_dir, web_pages=(pages, PAGES_SCHEMA), feed_sources=(sources, SOURCES_SCHEMA),
                     bake_master=(master, BAKE_MASTER_SCHEMA))
    got = {r.row_id: r for r in pipelines.crawl_search_enrich_bakeware(spark, d).collect()}
    a, b, c, n = got[1], got[2], got[3], got[4]
    # filled from the extracted shop page; the key is written back unchanged
    assert a.matched and a.sku == " sn101 " and a.length == "20 cm" and a.source == "ovenmark.example.com"
    assert a.image_link == "https://www.ovenmark.example.com/media/t.jpg"
    # no shop page carries SN2: the stored search finds the card naming it
    assert b.matched and b.image_link == "https://cdn.example.com/sn2.jpg" and b.source == "pastryloft"
    assert b.product_url == "https://pastryloft.example.com/product/sn2/" and b.overview == "Old text"
    assert not c.matched and c.image_link is None
    assert not n.matched


def test_build_catalog_on_a_page_table(spark, table_dir):
    d = shop_tables(spark, table_dir)
    pages = spark.read.parquet(f"{d}/web_pages.parquet")
    got = {r.page_id: r for r in pipelines.build_catalog(pages, "bake_shop_table", "shop.example.com").collect()}
    assert set(got) == {1, 2}
    assert got[1].sku == "SN101" and got[1].source == "shop.example.com"


def test_price_list_csv_round_trip(spark, sf0001):
    import csv
    import glob

    out = tempfile.mkdtemp(prefix="shelfwise-prices-")
    records = sorted(profiles.extract_item_price_list(spark, sf0001, out_dir=out).collect(), key=lambda r: r.page_id)
    (part,) = glob.glob(f"{out}/part-*.csv")
    with open(part, newline="", encoding="utf-8") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == profiles.PRICE3
    assert rows[1:] == [[r[c] for c in profiles.PRICE3] for r in records]
    assert all(line.startswith('"') for line in open(part, encoding="utf-8"))
