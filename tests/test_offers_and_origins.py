"""Offers, recovered keys and the origin of filled cells, on small made-up tables with known answers."""

from __future__ import annotations

import json
import logging
import os
import tempfile

from conftest import write_tables
from pyspark.sql import functions as F
from test_pages_brute_force import PAGES_SCHEMA, page

from shelfwise.operators.tables import positions
from shelfwise.plans import feeds, offers, pages, profiles
from shelfwise.streaming import pages as streams

SHOP = "https://shop.example.com"


def offer(price, stock, code="AB-1"):
    """A made-up product page; the price is written into the JSON as it is."""
    return (f'<script type="application/ld+json">{{"@type": "Product", "mpn": "{code}", "offers": '
            f'{{"price": {price}, "availability": "https://schema.org/{stock}"}}}}</script>')


def test_json_numbers_keep_their_text(spark, table_dir):
    layer = '<script>var dlObjects=[{"a": 1}, {"ecommerce": {"detail": {"products": [{"id": 7, "price": 24.50}]}}}];</script>'
    rows = [page(1, f"{SHOP}/product/a/", offer("24.50", "InStock")), page(2, f"{SHOP}/product/b/", offer("1e3", "InStock")),
            page(3, f"{SHOP}/product/c/", layer)]
    write_tables(spark, table_dir, web_pages=(rows, PAGES_SCHEMA))
    assert {r.page_id: r.price for r in pages.extract_jsonld_product(spark, table_dir).collect()} == {1: "24.50", 2: "1e3"}
    assert [(r.page_id, r.id, r.price) for r in pages.extract_datalayer(spark, table_dir).collect()] == [(3, "7", "24.50")]


def test_nested_table_rows_stay_in_document_order(spark, table_dir):
    html = ("<table><tr><td>Size</td><td>1</td></tr><tr><td><table><tr><td>Size</td><td>2</td></tr></table></td></tr>"
            "<tr><td>Size</td><td>3</td></tr></table>")
    write_tables(spark, table_dir, web_pages=([page(1, f"{SHOP}/a", html)], PAGES_SCHEMA))
    assert [(r.label, r.value) for r in pages.extract_spec_table(spark, table_dir).collect()] == [("Size", "3")]


def test_history_follows_fetch_times_and_keeps_returning_values_apart(spark, table_dir):
    seen = [("5", "InStock", 0), ("5.0", "InStock", 1), ("6", "InStock", 2), ("5", "InStock", 3)]
    rows = [page(i, f"{SHOP.upper().replace('HTTPS', 'https')}/product/a/?v={i}", offer(p, s), minutes=m)
            for i, (p, s, m) in enumerate(seen)]
    write_tables(spark, table_dir, web_pages=(rows[::-1], PAGES_SCHEMA))
    got = offers.price_stock_history(spark, table_dir).orderBy("period_no").collect()
    assert [(r.product_url, r.period_no, r.price, r.fetches) for r in got] == [
        (f"{SHOP}/product/a/", 1, 5.0, 2), (f"{SHOP}/product/a/", 2, 6.0, 1), (f"{SHOP}/product/a/", 3, 5.0, 1)]
    assert [r.valid_to for r in got] == [got[1].valid_from, got[2].valid_from, None]


def test_cheapest_shop_by_latest_offer(spark, table_dir):
    rows = [page(1, f"{SHOP}/product/a/", offer("1", "InStock"), site="b"), page(2, f"{SHOP}/product/a/", offer("8", "InStock", " ab-1 "), site="b", minutes=1),
            page(3, f"{SHOP}/product/b/", offer("8", "InStock"), site="a"), page(4, f"{SHOP}/product/c/", offer("10", "InStock"), site="c"),
            page(5, f"{SHOP}/product/d/", offer("0", "InStock"), site="d")]
    write_tables(spark, table_dir, web_pages=(rows, PAGES_SCHEMA))
    assert [tuple(r) for r in offers.compare_shop_prices(spark, table_dir).collect()] == [("AB-1", 3, 8.0, "a", 10.0, 20.0)]


def test_keys_recovered_by_the_most_frequent_donor(spark, sf0001):
    got = feeds.recover_keys_by_ean(spark, sf0001).collect()
    rows = feeds.stack_feeds(spark, sf0001).collect()
    donors = {}
    from shelfwise.functions.text import normalize_sku
    raw = sorted({r.key for r in rows if r.key and r.family == "bakeware"})
    norm = {r.k: r.n for r in spark.createDataFrame([(k,) for k in raw], "k string").select("k", normalize_sku(F.col("k")).alias("n")).collect()}
    lost = 0
    for r in rows:
        key = None if r.key is None or r.key.lower() == "not found" else norm[r.key] if r.family == "bakeware" else r.key
        ean = (r.ean_code or "").strip()
        good = ean.isascii() and ean.isdigit() and 8 <= len(ean) <= 14 and ean.strip("0")
        lost += key is None
        if key is not None and good:
            counts = donors.setdefault((r.family, ean), {})
            counts[key] = counts.get(key, 0) + 1
    assert len(got) == lost
    family = {r.feed_name: r.family for r in rows}
    for r in got:
        counts = donors.get((family[r.feed_name], r.ean), {})
        best = min(counts, key=lambda k: (-counts[k], k)) if counts else None
        assert (r.recovered_key, r.donors, r.candidates) == (best, counts.get(best, 0), len(counts))


def test_popup_values_and_listing_fallback(spark, table_dir):
    popup = ("<div class='popup' data-key='notice'><div class='info-details'><div class='info-value'>OK</div></div></div>"
             "<div class='popup' data-key='productCard'><div class='info-details'>{}<div class='info-col1'>"
             "<div><span class='info-key'>Colour </span></div><div><span class='info-key'>Material</span><span class='info-value'>Clay</span></div>"
             "</div></div></div>")
    full = "<div class='info-title'>Bowl 9 cm</div><div class='info-value'>AB-1</div><div class='info-value'>A bowl</div>"
    grid = ("<a class='product-entry-grid' href='/product/1/'><span class='product-entry-name'>Cup</span></a>"
            "<a class='product-entry-grid' href='/product/2/'><span class='product-entry-name'>Jug</span><span class='product-entry-code'>AB-2</span></a>")
    rows = [page(1, f"{SHOP}/product/1/", popup.format(full), site="glassden"), page(2, f"{SHOP}/product/2/", popup.format(""), site="glassden"),
            page(3, f"{SHOP}/products?page=1", grid, site="glassden")]
    write_tables(spark, table_dir, shop_pages=(rows, PAGES_SCHEMA))
    got = {r.page_id: (r.name, r.item_sku, r.overview, r.material, r.color, r.diameter)
           for r in profiles.extract_ware_popup_card(spark, table_dir).collect()}
    assert got == {1: ("Bowl 9 cm", "AB-1", "A bowl", "Clay", "N/A", "9 cm"), 2: ("Jug", "AB-2", "N/A", "Clay", "N/A", "N/A")}


def test_positions_on_a_wide_table(spark):
    wide = spark.range(1_000_000).select(F.xxhash64("id").alias("k"), *[F.rand(i).alias(f"c{i}") for i in range(4)])
    placed = positions(wide, "k", partitions=7)
    assert placed.agg(F.count_distinct("pos"), F.min("pos"), F.max("pos")).first()[:] == (1_000_000, 1, 1_000_000)


def test_each_new_url_is_written_once(spark, table_dir):
    link = "<a href='/product/{}/'>x</a>".format
    for i, html in enumerate([link(1), link(1) + link(2), link(2) + link(1) + link(3), json.dumps({"a": link(4)})]):
        # later files hold earlier fetches, so the earliest page of a URL changes
        write_tables(spark, table_dir, **{f"web_pages_{i}": ([page(i, f"{SHOP}/", html, minutes=-i)], PAGES_SCHEMA)})
    out = tempfile.mkdtemp(prefix="shelfwise-links-")
    for _ in range(2):
        got = {r.product_url: r.first_page_id for r in streams.new_product_links_stream(spark, table_dir, out, max_files=1).collect()}
    assert got == {f"{SHOP}/product/1/": 2, f"{SHOP}/product/2/": 2, f"{SHOP}/product/3/": 2, f"{SHOP}/product/4/": 3}
    assert sorted(r.product_url for r in spark.read.parquet(f"{out}/new_urls").collect()) == sorted(got)
