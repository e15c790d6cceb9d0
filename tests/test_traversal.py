"""Link traversal on made-up link graphs against a brute-force Python walk."""

from __future__ import annotations

from collections import deque

from conftest import write_tables
from test_pages_brute_force import PAGES_SCHEMA, page

from shelfwise.plans import crawl

HOST = "https://shop.example.com"


def listing(links, next_href=None):
    body = "".join(f"<a class='product-link' href='{h}'>x</a>" for h in links)
    if next_href:
        body += f"<a rel='next' href='{next_href}'>next</a>"
    return f"<html><body>{body}</body></html>"


def graph_pages():
    return [
        page(1, f"{HOST}/", listing(["/c/a", "/c/b"])),
        page(2, f"{HOST}/c/a", listing(["/c/b", "/product/p1/?x=1"], "/c/a/page/2/")),
        page(3, f"{HOST}/c/b", listing(["/c/a", "/c/c", "/product/p2/"])),  # cycle a <-> b
        page(4, f"{HOST}/c/c", listing(["/c/missing", "/product/p3/"])),
        page(5, f"{HOST}/c/a/page/2/", listing(["/product/p4/"], "/c/a/page/3/")),
        page(6, f"{HOST}/c/a/page/3/", listing([], "/c/a/page/2/")),  # loops back
        page(7, f"{HOST}/c/a/page/3/", listing([]), status=500, minutes=-5),  # older failed fetch
    ]


def brute_closure(pages_rows):
    stored = {r[3]: r for r in pages_rows}
    out = {}
    q = deque([(f"{HOST}/", 0)])
    seen = {f"{HOST}/": 0}
    import re
    while q:
        u, d = q.popleft()
        for h in re.findall(r"href='([^']*)'", stored[u][7]):
            if h.startswith("/c/"):
                v = HOST + h
                if v in stored and v not in seen:
                    seen[v] = d + 1
                    q.append((v, d + 1))
    for u, d in seen.items():
        out[u] = ("category", d)
    for u, d in seen.items():
        for h in re.findall(r"href='([^']*)'", stored[u][7]):
            if "/product/" in h:
                v = HOST + h.split("?")[0]
                if v not in out or out[v][1] > d + 1:
                    out[v] = ("product", d + 1)
    return out


def test_category_closure_handles_cycles(spark, table_dir):
    rows = graph_pages()
    write_tables(spark, table_dir, web_pages=(rows, PAGES_SCHEMA))
    got = {r.url: (r.kind, r.depth) for r in crawl.category_closure(spark, table_dir).collect()}
    assert got == brute_closure(rows[:6])


def test_follow_next_stops_on_loop(spark, table_dir):
    write_tables(spark, table_dir, web_pages=(graph_pages(), PAGES_SCHEMA))
    got = sorted((r.start_url, r.url, r.step) for r in crawl.follow_next_links(spark, table_dir).collect())
    assert (f"{HOST}/c/a", f"{HOST}/c/a/page/3/", 2) in got
    assert [g for g in got if g[0] == f"{HOST}/c/a"] == [
        (f"{HOST}/c/a", f"{HOST}/c/a", 0), (f"{HOST}/c/a", f"{HOST}/c/a/page/2/", 1), (f"{HOST}/c/a", f"{HOST}/c/a/page/3/", 2)]


def test_pages_until_empty(spark, table_dir):
    write_tables(spark, table_dir, web_pages=(graph_pages(), PAGES_SCHEMA))
    got = sorted((r.category_url, r.page_no, r.links) for r in crawl.pages_until_empty(spark, table_dir).collect())
    assert (f"{HOST}/c/a", 1, 1) in got and (f"{HOST}/c/a", 2, 1) in got
    assert all(not (c == f"{HOST}/c/a" and n == 3) for c, n, _ in got)


def test_listing_page_seeds(spark, table_dir):
    write_tables(spark, table_dir, web_pages=(graph_pages(), PAGES_SCHEMA))
    got = {(r.category_url, r.page_no): (r.url, r.outcome) for r in crawl.listing_page_seeds(spark, table_dir).collect()}
    a = f"{HOST}/c/a"
    assert got[(a, 1)] == (a, "ok")
    assert got[(a, 3)] == (f"{a}/page/3/", "ok")
    assert got[(a, 4)] == (f"{a}/page/4/", "not_stored")
    assert got[(f"{HOST}/c/b", 2)] == (f"{HOST}/c/b/page/2/", "not_stored")
    assert (a, 5) not in got
    capped = crawl.listing_page_seeds(spark, table_dir, last_page=2)
    assert capped.filter(capped.category_url == a).count() == 2


def test_a_stray_page_number_adds_no_seeds(spark, table_dir):
    rows = [page(i, f"{HOST}/c/pans{path}", "<p>x</p>") for i, path in enumerate(("", "/page/2/", "/page/2147483647/", "/page/99999999999/"))]
    write_tables(spark, table_dir, web_pages=(rows, PAGES_SCHEMA))
    got = sorted((r.page_no, r.outcome) for r in crawl.listing_page_seeds(spark, table_dir).collect())
    assert got == [(1, "ok"), (2, "ok"), (3, "not_stored")]


def test_listing_context_names_come_from_latest_fetch(spark, table_dir):
    cards = ("<html><body><a class='product-link' href='/product/p1/?ref=a'><span class='title'>Card One</span></a>"
             "<a class='product-link' href='/product/p2/'><span class='title'>Card Two</span></a></body></html>")
    rows = [
        page(1, f"{HOST}/c/pans", cards),
        page(2, f"{HOST}/c/pans/page/2/", cards, minutes=5),
        page(3, f"{HOST}/product/p1/", "<html><body><h1>Old One</h1></body></html>", minutes=-10),
        page(4, f"{HOST}/product/p1/", None, status=404),
        page(5, f"{HOST}/product/p2/", "<html><body><h1>Two <b>New</b></h1></body></html>"),
        page(6, f"{HOST}/product/p3/", "<html><body><h1>Unlinked</h1></body></html>"),
    ]
    write_tables(spark, table_dir, web_pages=(rows, PAGES_SCHEMA))
    got = {r.product_url: (r.category, r.card_title, r.name) for r in crawl.carry_listing_context(spark, table_dir).collect()}
    assert got == {
        f"{HOST}/product/p1/": ("pans", "Card One", "Card One"),
        f"{HOST}/product/p2/": ("pans", "Card Two", "Two New"),
    }


def test_link_table_follows_a_rewritten_page_table(spark, table_dir):
    from shelfwise.plans import pages

    write_tables(spark, table_dir, web_pages=(graph_pages(), PAGES_SCHEMA))
    first = pages.extract_links(spark, table_dir).count()
    again = pages.extract_links(spark, table_dir).count()
    rows = [page(1, f"{HOST}/", listing(["/c/a"]))]
    write_tables(spark, table_dir, web_pages=(rows, PAGES_SCHEMA))
    after = pages.extract_links(spark, table_dir).count()
    assert first == again and after == 1
