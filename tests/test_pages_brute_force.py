"""Page extraction jobs against straightforward Python over made-up pages."""

from __future__ import annotations

import datetime as dt
import json

from conftest import write_tables

from shelfwise.plans import crawl, pages

PAGES_SCHEMA = ("page_id long, run_id long, site string, url string, final_url string, status int, "
                "fetched_at timestamp, html string")
T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def page(pid, url, html, status=200, site="shop", minutes=0, final_url=None):
    return (pid, 1, site, url, final_url or url, status, T0 + dt.timedelta(minutes=minutes), html)


# Made-up product pages: duplicate labels, a cut-off page, JSON-LD in several shapes.
PRODUCT = ("<html><head><title>Mold | Shop</title><meta property='og:image' content='https://cdn.example.com/m.jpg'>"
           "<script type='application/ld+json'>{\"@graph\": [{\"@type\": \"Product\", \"name\": \"Old\"}]}</script>"
           "<script type='application/ld+json'>[{\"@type\": \"Product\", \"name\": \"Mold\", \"image\": [\"a.jpg\", \"b.jpg\"],"
           " \"gtin13\": 123, \"offers\": {\"price\": 12.5, \"availability\": \"https://schema.org/InStock\"}},"
           " {\"@type\": \"BreadcrumbList\", \"itemListElement\": [{\"position\": 2, \"name\": \"Pans\"},"
           " {\"position\": 1, \"name\": \"Home\"}, {\"position\": 3, \"name\": \"Molds\"}]}]</script>"
           "<script type='application/ld+json'>{broken</script></head><body>"
           "<ul class='breadcrumb'><li>Home</li><li>Pans</li><li>Mold</li></ul><h1>Mold</h1>"
           "<table><tr><th>Material</th><td>Steel</td></tr><tr><td>Colour</td><td>Red</td></tr>"
           "<tr><th>Material</th><td>Iron</td></tr><tr><td>lonely</td></tr><tr><th>Top Diameter</th><td>20 cm</td></tr></table>"
           "<dl><dt>A</dt><dt>B</dt><dd>1</dd><dd>2</dd><dd>3</dd></dl>"
           "<a href='/product/x/?ref=1'>x</a><a href='javascript:void(0)'>j</a><a href=' /product/x/#top'>x2</a>"
           "<a href='/c/pans'>cat</a><a rel='next' href='/c/pans/page/2/'>next</a></body></html>")
CUT = "<html><body><table><tr><th>Size</th><td>9 cm</td></tr></table><a href='/product/y/'>y</a><a href='/pro"
API = json.dumps({"data": [], "products": [{"title": "P", "image_url": "//cdn.example.com/p.jpg", "pdp_url": "/p/1",
                                             "description": "", "category": "pans"}, {"name": "", "url": ""}]})


def make_pages(spark, folder):
    rows = [
        page(1, "https://shop.example.com/product/m/", PRODUCT),
        page(2, "https://shop.example.com/product/cut/", CUT),
        page(3, "https://api.shop.example.com/v1/search?page=1", API),
        page(4, "https://shop.example.com/product/gone/", None, status=404),
        page(5, "https://shop.example.com/api-broken", '{"data": [', minutes=1),
    ]
    return write_tables(spark, folder, web_pages=(rows, PAGES_SCHEMA))


def test_spec_table_last_wins(spark, table_dir):
    d = make_pages(spark, table_dir)
    got = {(r.page_id, r.label): r.value for r in pages.extract_spec_table(spark, d).collect()}
    assert got == {(1, "Material"): "Iron", (1, "Colour"): "Red", (1, "Top Diameter"): "20 cm", (2, "Size"): "9 cm"}
    looked = {r.page_id: r.asDict() for r in pages.spec_lookup(spark, d).collect()}
    assert looked[1]["material"] == "Iron" and looked[1]["diameter"] == "20 cm" and looked[1]["color"] == "Red"


def test_definition_list_pairs_by_position(spark, table_dir):
    d = make_pages(spark, table_dir)
    got = sorted((r.label, r.value, r.pos) for r in pages.extract_definition_list(spark, d).collect())
    assert got == [("A", "1", 0), ("B", "2", 1)]


def test_jsonld_product_and_breadcrumbs(spark, table_dir):
    d = make_pages(spark, table_dir)
    prod = pages.extract_jsonld_product(spark, d).collect()
    assert len(prod) == 1
    p = prod[0]
    assert (p.name, p.image, p.sku, p.price, p.availability) == ("Mold", "a.jpg", "123", "12.5", "InStock")
    crumbs = pages.extract_jsonld_breadcrumbs(spark, d).collect()[0]
    assert crumbs.crumbs == ["Pans", "Molds"] and crumbs.sub2 is None
    html_crumbs = pages.extract_html_breadcrumbs(spark, d).collect()[0]
    assert (html_crumbs.main, html_crumbs.sub1) == ("Pans", None)


def test_api_items(spark, table_dir):
    d = make_pages(spark, table_dir)
    got = sorted(tuple(r) for r in pages.extract_api_products(spark, d).collect())
    assert got == [(3, 0, "P", "https://cdn.example.com/p.jpg", "/p/1", "pans"), (3, 1, None, None, None, None)]


def test_links_and_product_links(spark, table_dir):
    d = make_pages(spark, table_dir)
    links = pages.extract_links(spark, d).collect()
    by_page = {}
    for r in links:
        by_page.setdefault(r.page_id, []).append((r.pos, r.href, r.dst_url))
    assert by_page[2] == [(0, "/product/y/", "https://shop.example.com/product/y/")]
    assert by_page[1][1] == (1, "javascript:void(0)", None)
    prods = sorted((r.page_id, r.dst_url, r.pos) for r in crawl.product_links(spark, d).collect())
    assert prods == [(1, "https://shop.example.com/product/x/", 0), (2, "https://shop.example.com/product/y/", 0)]


def test_frontier(spark, table_dir):
    d = make_pages(spark, table_dir)
    got = sorted(tuple(r) for r in crawl.frontier_urls(spark, d).collect())
    assert got == [("https://shop.example.com/product/x/", 1), ("https://shop.example.com/product/y/", 1)]
