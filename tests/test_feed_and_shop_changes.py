"""Linked product keys, feed contributions, delisted products and the feed of master changes against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

import pytest
from conftest import write_tables
from pyspark.sql import functions as F
from shelfwise.plans import crawl, feeds, products
from shelfwise.streaming import master_changes, pages

PAGE = "page_id long, run_id long, site string, url string, final_url string, status int, fetched_at timestamp, html string"


def groups_of(ties):
    """Node -> smallest node of its group, by a plain search."""
    nodes_of, ties_of = defaultdict(set), defaultdict(set)
    for node, tie in ties:
        nodes_of[tie].add(node)
        ties_of[node].add(tie)
    root = {}
    for start in sorted(ties_of):
        todo = [] if start in root else [start]
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo += [n for t in ties_of[node] for n in nodes_of[t]]
    return root


def test_keys_that_share_eans_have_one_main_key(spark, sf0001, table_dir):
    """Every seventh row gets a made-up misspelt key, so that its EAN links both spellings."""
    rows = spark.read.parquet(f"{sf0001}/feed_records.parquet")
    rows.withColumn("sku", F.when(F.col("row_ord") % 7 == 0, F.concat("sku", F.lit("X"))).otherwise(F.col("sku"))).write.parquet(f"{table_dir}/feed_records.parquet")
    spark.read.parquet(f"{sf0001}/feed_sources.parquet").write.parquet(f"{table_dir}/feed_sources.parquet")
    keyed = feeds.keyed_rows(spark, table_dir).filter("key IS NOT NULL").collect()
    count = Counter((r.family, r.key) for r in keyed)
    root = groups_of([((r.family, r.key), (r.family, r.ean or f"none {r.key}")) for r in keyed])
    members = defaultdict(list)
    for node in count:
        members[root[node]].append(node)
    main = {r: min(nodes, key=lambda n: (-count[n], n))[1] for r, nodes in members.items()}
    want = {(*n, main[root[n]], len(members[root[n]]), count[n]) for n in count}
    assert {tuple(r) for r in products.link_product_keys(spark, table_dir).collect()} == want
    assert any(w[3] > 1 for w in want)


def page(n, day, url, status=200, html=None):
    return (n, 1, "ovenmark", url, url, status, datetime(2026, 4, day), html)


def test_delisted_products(spark, table_dir):
    shop = "https://ovenmark.example.com"
    link = lambda *names: "<html>" + "".join(f'<a href="/product/{n}?ref=1#top">x</a>' for n in names) + "</html>"
    web = [
        page(1, 1, f"{shop}/c/pans", html=link("kept", "dropped", "gone", "moved")),
        page(2, 2, "https://OVENMARK.example.com/c/pans", html=link("kept", "gone")),
        page(3, 3, f"{shop}/c/pans", html="<html>blocked</html>"),
        page(4, 3, f"{shop}/c/pans", 403),
        page(5, 1, f"{shop}/c/closed", html=link("closed", "kept")),
        page(6, 4, f"{shop}/c/closed", 404),
        page(7, 2, f"{shop}/search?q=1", html=link("searched")),
        page(8, 1, f"{shop}/product/gone", html="<html></html>"),
        page(9, 5, "https://OVENMARK.EXAMPLE.COM/product/gone", 410),
        page(10, 5, f"{shop}/product/kept", 500),
    ]
    other = [page(11, 6, f"{shop}/products?page=1", html=link("moved"))]
    write_tables(spark, table_dir, web_pages=(web, PAGE), shop_pages=(other, PAGE))
    got = {r.product_url.rsplit("/", 1)[1]: (r.last_listed_at.day, r.listed_now, r.page_status, r.delisted)
           for r in crawl.delisted_products(spark, table_dir).collect()}
    assert got == {"kept": (2, True, 500, False), "dropped": (1, False, None, True), "gone": (2, True, 410, True),
                   "moved": (6, True, None, False), "closed": (1, False, None, True)}


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0)])
def test_changes_sum_up_to_the_refreshed_master(spark, sf0001, table_dir, order):
    """Pages arrive in four files, in either order; the feed is stopped after two of them."""
    stored = spark.read.parquet(f"{sf0001}/web_pages.parquet")
    part = F.ntile(4).over(pages_in_time())
    stored.withColumn("part", part).write.partitionBy("part").parquet(f"{table_dir}/parts")
    spark.read.parquet(f"{sf0001}/ware_master.parquet").write.parquet(f"{table_dir}/ware_master.parquet")
    for n, i in enumerate(order):
        spark.read.schema(stored.schema).parquet(f"{table_dir}/parts/part={i + 1}").coalesce(1).write.mode("append").parquet(f"{table_dir}/web_pages.parquet")
        if n % 2:
            got = master_changes.master_change_feed(spark, table_dir, f"{table_dir}/feed", max_files=1)
    master = {r.row_id: r for r in spark.read.parquet(f"{table_dir}/ware_master.parquet").collect()}
    columns = ["image_link", *master_changes.REFRESH_FIELDS]
    want = {(r.row_id, c, master[r.row_id][c], r[c]) for r in pages.resumable_refresh_stream(spark, table_dir).collect()
            for c in columns if r[c] != master[r.row_id][c]}
    rows = got.collect()
    assert {tuple(r)[:4] for r in rows} == want and len(rows) == len(want) > 0
    latest = {r.page_id for r in stored.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")).collect()}
    assert {r.page_id for r in rows} <= latest


def pages_in_time():
    from pyspark.sql import Window

    return Window.orderBy("fetched_at", "page_id")
