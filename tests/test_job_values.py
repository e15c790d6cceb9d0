"""Values of crawl, profiling and text jobs, on pages and rows made up for the tests."""

from __future__ import annotations

import pytest
from conftest import write_tables
from test_pages_brute_force import PAGES_SCHEMA, page

from shelfwise.plans import crawl, pages, reports

HOST = "https://shop.example.com"
SOURCES = ("feed_name string, host string, family string, source_rank int, record_schema string, key_column string, "
           "expected boolean, has_snapshot boolean, columns array<string>")


@pytest.fixture()
def tables(spark, table_dir):
    def write(*rows, **others):
        return write_tables(spark, table_dir, web_pages=(list(rows), PAGES_SCHEMA), **others)

    return write


def test_links_in_allowed_domains(spark, tables):
    links = "".join(f"<a href='{u}'>x</a>" for u in (
        "/a", "https://SUB.shop.example.com/b", "https://notshop.example.com/c", "https://eu.shop.example.com.evil.example/d"))
    source = lambda name, host: (name, host, "bakeware", 1, "BAKE17", "sku", True, False, ["sku"])
    folder = tables(page(1, f"{HOST}/", links), feed_sources=([source("shop", "www.shop.example.com"), source("sub", "sub.shop.example.com"), source("none", None)], SOURCES))
    got = {(r.pos, r.site) for r in crawl.links_in_allowed_domains(spark, folder).collect()}
    assert got == {(0, "shop"), (1, "sub")}


def test_fixed_levels(spark, tables):
    link = lambda *urls: "".join(f"<a class='product-link' href='{u}'>x</a>" for u in urls)
    folder = tables(page(1, f"{HOST}/", link("/c/a", "/about")), page(2, f"{HOST}/c/a", link("/product/p?x=1", "/c/b")), page(3, f"{HOST}/c/b", link("/product/q")))
    assert {(r.url[len(HOST):], r.level) for r in crawl.traverse_levels(spark, folder).collect()} == {("/", 0), ("/c/a", 1), ("/product/p", 2)}


def test_landing_pages(spark, tables):
    results = "<div class='search-result'><a href='/product/b/'>B</a></div><div class='search-result'><a href='/product/c/'>C</a></div>"
    folder = tables(
        page(1, f"{HOST}/search?q=1", "<img class='wp-post-image' src='a.jpg'>", final_url=f"{HOST}/product/a/"), page(2, f"{HOST}/search?q=2", results),
        page(3, f"{HOST}/search?q=3", "<p>nothing</p>"), page(4, f"{HOST}/product/b/", "<h1>B</h1>"))
    got = {(r.search_url[-1], r.landing_url[-2], r.landed, r.stored) for r in crawl.resolve_landing_page(spark, folder).collect()}
    assert got == {("1", "a", True, False), ("2", "b", False, True)}


def test_class_names_and_selectors(spark, tables):
    folder = tables(page(1, f"{HOST}/product/1", "<h1 class='product_title big'> A  b </h1><i class='Item'></i>"),
                    page(2, f"{HOST}/product/2", "<h1 class='product_title'>C</h1><dl><dt>x</dt></dl>"), page(3, f"{HOST}/c/1", "<dl><dt>x</dt></dl>"))
    assert [(r.class_name, r.pages) for r in crawl.class_vocabulary(spark, folder).collect()] == [("Item", 1), ("product_title", 2)]
    got = {r.rule: (r.matched, r.sample) for r in crawl.selector_coverage(spark, folder).collect()}
    assert got["h1.product_title"] == (2, "A b") and got["dl dt"] == (1, "x") and got["span.sku"] == (0, None) and len(got) == 6


def test_json_profile(spark, tables):
    script = lambda text: f'<script type="application/ld+json">{text}</script>'
    folder = tables(page(1, f"{HOST}/1", script('{"a": [{"b": 1}, {"b": 2}]}') + script("{broken")), page(2, f"{HOST}/2", '{"a": [1, 2, 3]}'), page(3, f"{HOST}/3", '{"a": '))
    got = {r.path: (r.docs, r.max_array) for r in crawl.json_profile(spark, folder).collect()}
    assert got["#invalid"] == (2, None)
    (root,) = [v for k, v in got.items() if k.endswith("a")]
    (nested,) = [v for k, v in got.items() if k.endswith("b")]
    assert root == (2, 3) and nested[0] == 1


def test_first_categories(spark, tables):
    comment = lambda *names: "<!-- " + str([{"name": n, "description": "d", "url": f"/c/{n}"} for n in names]).replace("'", '"') + " -->"
    folder = tables(page(1, f"{HOST}/1", comment("c", "a", "c"), minutes=5), page(2, f"{HOST}/2", comment("b", "a")))
    got = [(r["rank"], r.name) for r in crawl.first_categories(spark, folder, n=2).collect()]
    assert got == [(1, "b"), (2, "a")]


def test_table_profile(spark, table_dir):
    write_tables(spark, table_dir, feed_records=([("f", 2, "late", None), ("f", 1, "", None), ("e", 9, "first", None)], "file_path string, row_ord long, name string, sku string"))
    got = {r.column_name: (r.pos, r.type, r.rows, r.non_null, r.sample) for r in reports.table_profile(spark, table_dir).collect()}
    assert got == {"file_path": (1, "string", 3, 3, "e"), "row_ord": (2, "bigint", 3, 3, "9"), "name": (3, "string", 3, 3, "first"), "sku": (4, "string", 3, 0, "[EMPTY]")}


def test_labels_identifiers_and_title_codes(spark, tables):
    rows = "".join(f"<tr><th>{a}</th><td>{b}</td></tr>" for a, b in (
        ("Top Diameter", "9 cm"), ("diameter", "8 cm"), ("Material", "Tin"), ("Base material", "Zinc"), ("Pattern", "no"), ("Cleaning", "by hand"), ("Barcode", "01")))
    folder = tables(page(1, f"{HOST}/product/1", f"<h1>Pan sn12b x</h1><div class='item-ids'>Item # 123 | MFR: AB-9 UPC 5</div><table>{rows}</table>", site="moldworks"),
                    page(2, f"{HOST}/product/2", "<title>SN7</title><div class='item-ids'>MFR AB</div>", site="moldworks"), page(3, f"{HOST}/3", "<h1>none</h1>", site="moldworks"))
    assert [tuple(r) for r in pages.extract_labeled_value(spark, folder).collect()] == [(1, "9 cm", "9 cm, 8 cm")]
    assert [tuple(r) for r in pages.classify_spec_labels(spark, folder).collect()] == [(1, "Zinc", None, "by hand", "01")]
    assert sorted(map(tuple, pages.labeled_identifiers(spark, folder).collect())) == [(1, "123", "AB-9"), (2, None, "AB")]
    assert sorted(map(tuple, pages.sku_from_titles(spark, folder).collect())) == [(1, "SN12B"), (2, "SN7"), (3, None)]
