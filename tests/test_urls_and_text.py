"""URL and text column functions against the standard library on made-up inputs."""

from __future__ import annotations

import csv
import glob
import os
import re
import tempfile
from urllib.parse import quote_plus, urljoin

from pyspark.sql import functions as F

from shelfwise.functions import text, urls

BASES = [
    "https://shop.example.com/c/pans/page/2/",
    "https://shop.example.com/product/x",
    "https://shop.example.com",
    "https://shop.example.com/a/b/c?q=1#frag",
]
HREFS = [
    "/product/p1/", "product/p2", "../up", "./here", "../../../../deep", "?page=3", "#top", "",
    "//cdn.example.com/i.jpg", "https://other.example.net/z", " /spaced/ ", "a//b/../c", "..", ".",
    "/a/./b/../c/", "q?x=1#y", "javascript:void(0)", "mailto:x@example.com",
]


def test_resolve_url_matches_urljoin(spark):
    rows = [(b, h) for b in BASES for h in HREFS]
    df = spark.createDataFrame(rows, "base string, href string")
    got = {(r.base, r.href): r.u for r in df.select("base", "href", urls.resolve_url(F.col("base"), F.col("href")).alias("u")).collect()}
    for b, h in rows:
        assert got[(b, h)] == urljoin(b, h.strip()), (b, h)


def test_resolve_url_prefix_and_drop_query(spark):
    df = spark.createDataFrame([("https://s.example.com/p/q", "/img/a.jpg?v=2"), ("https://s.example.com/p/q", "img/b.jpg")],
                               "base string, href string")
    got = [r.u for r in df.select(urls.resolve_url(F.col("base"), F.col("href"), mode="prefix").alias("u")).collect()]
    assert got == ["https://s.example.com/img/a.jpg?v=2", "https://s.example.com/img/b.jpg"]
    got = [r.u for r in df.select(urls.resolve_url(F.col("base"), F.col("href"), drop_query=True).alias("u")).collect()]
    assert got == ["https://s.example.com/img/a.jpg", "https://s.example.com/p/img/b.jpg"]


def test_seed_and_lookup_urls(spark):
    seeds = spark.createDataFrame([("https://s.example.com/c/x?page=%d", "https://s.example.com/c/x")],
                                  "template string, first string")
    got = [r.url for r in urls.seed_page_urls(seeds, 1, 3, first_page_col="first").orderBy("page_no").collect()]
    assert got == ["https://s.example.com/c/x", "https://s.example.com/c/x?page=2", "https://s.example.com/c/x?page=3"]
    got = [r.url for r in urls.seed_page_urls(seeds, 1, 3, page_size=80).orderBy("page_no").collect()]
    assert got[2].endswith("page=160")
    keys = spark.createDataFrame([("SN 10*1~",)], "key string")
    got = urls.key_lookup_urls(keys, "https://s.example.com/search?q={key}").first().url
    assert got == "https://s.example.com/search?q=" + quote_plus("SN 10*1~")


def test_text_helpers(spark):
    df = spark.createDataFrame([("Ref. 12-345 | Brand X", "a\n \nb\nc",
                                 "<h2>Dionysus</h2><body>\nl0\nl1\n</body>",
                                 "Product Code: AB12 Colour: Blue")], "t string, lines string, page string, attrs string")
    r = df.select(text.digits_only(F.col("t")).alias("d"), text.flatten_lines(F.col("lines"), ", ").alias("f1"),
                  text.flatten_lines(F.col("lines")).alias("f2"), text.title_parts(F.col("t"), "Brand").alias("tp"),
                  text.text_between(F.col("page"), "<h2>", "</h2>").alias("between"),
                  text.text_between(F.col("page"), "<body>", "</body>", line=2).alias("line"),
                  text.labeled_attributes(F.col("attrs")).alias("la"),
                  text.strip_label(F.lit("x Our Price:  $5 "), "Our Price:", keep_after=True).alias("price")).first()
    assert r.d == "12345"
    assert r.f1 == "a, b, c" and r.f2 == "a |   | b | c"
    assert (r.tp.name, r.tp.brand) == ("Ref. 12-345", "Ref.")
    assert r.between == "Dionysus" and r.line == "l1"
    # the labels run on text with tags removed, so a value runs to the end of the text
    assert (r.la.code, r.la.item, r.la.colour) == ("AB12", None, "Blue")
    assert r.price == "$5"
