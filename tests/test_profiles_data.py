"""Two more record profiles on the stored sf0.01 pages against plain regular expressions.

The stored shop pages use regular markup, so each field is read with a
pattern written from the page layout; nothing here shares code with the DOM pass.
"""

from __future__ import annotations

import html as htmlmod
import os
import re
from urllib.parse import urljoin

import duckdb

from shelfwise.plans import profiles


def stored_pages(folder, site):
    return duckdb.sql(
        f"SELECT page_id, url, html FROM read_parquet('{folder}/web_pages.parquet') "
        f"WHERE site = '{site}' AND status = 200 AND url LIKE '%/product/%' AND html IS NOT NULL "
        "AND NOT regexp_matches(html, '^\\s*\\{')").fetchall()


def first_group(pattern, text, flags=0):
    m = re.search(pattern, text or "", flags)
    return m.group(1) if m else None


def na(v):
    return "N/A" if v is None or v == "" else v


def test_meta_description_profile_fills_the_layout(spark):
    """Two pages made up for the test: one with a full description, one whose URL must supply the code."""
    full = ('<head><meta name="description" content="Mã sản phẩm: SN4410 - Kích thước: 30x20x5 cm - Chất liệu: Nhôm - khay">'
            '<meta property="og:image" content="//img.example.com/a.jpg"></head><h1>Khay nướng</h1>')
    rows = [(1, "shop", "https://shop.example.com/product/khay", full), (2, "shop", "https://shop.example.com/product/sn77b", "<h1>Khuôn</h1>")]
    got = profiles.bake_meta_description(spark.createDataFrame(rows, "page_id long, site string, url string, html string"), "shop")
    fields = ("sku", "name", "image_link", "length", "width", "height", "material")
    assert {r.page_id: tuple(r[f] for f in fields) for r in got.collect()} == {
        1: ("SN4410", "Khay nướng", "https://img.example.com/a.jpg", "30cm", "20cm", "5cm", "Nhôm"),
        2: ("SN77B", "Khuôn", "N/A", "N/A", "N/A", "N/A", "N/A"),
    }


def test_marketplace_profile_on_stored_pages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {"length": ["Length", "長度", "長"], "width": ["Width", "寬度", "寬"], "height": ["Height", "高度", "高"],
              "material": ["Material", "材料", "材質"], "color": ["Color", "Colour", "顏色"], "ean_code": ["EAN", "EAN Code"],
              "barcode": ["Barcode", "條碼"]}
    want = {}
    for pid, url, page in stored_pages(folder, "pastryloft"):
        name = first_group(r"<h1[^>]*>([^<]*)<", page)
        name = htmlmod.unescape(name).strip() if name is not None else None
        sku = first_group(r"(SN\d+)", name or "", re.I)
        specs = {}
        for row in re.findall(r"<tr>(.*?)</tr>", page, re.S):
            cells = [htmlmod.unescape(c).strip() for c in re.findall(r"<td>([^<]+)</td>", row)]
            if len(cells) >= 2 and cells[0] and cells[1]:
                specs[cells[0]] = cells[1]
        rec = {"sku": na(sku.upper() if sku else None), "name": na(name)}
        for field, names in labels.items():
            rec[field] = na(next((specs[n] for n in names if n in specs), None))
        want[pid] = rec
    got = {r.page_id: r.asDict() for r in profiles.extract_bake_marketplace(spark, folder).collect()}
    assert set(got) == set(want)
    bad = [(p, f, got[p][f], v) for p, rec in want.items() for f, v in rec.items() if got[p][f] != v]
    assert bad == []


def test_stock_status_from_bold_stock_text(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    want = {}
    for site in ("ovenmark", "pastryloft", "dishhall"):
        for pid, url, page in stored_pages(folder, site):
            strong = first_group(r'<p class="stock"><strong>([^<]*)</strong>', page)
            text = htmlmod.unescape(strong).strip() if strong is not None else None
            low = (text or "").lower()
            if "application/ld+json" in page:
                continue
            if low == "in stock":
                desc = "In Stock"
            elif any(w in low for w in ("out of stock", "backorder", "special order")):
                desc = text
            else:
                desc = None
            want[pid] = (na(desc), "N/A", "No")
    got = {r.page_id: (r.stock_description, r.in_stock, r.inactive)
           for r in profiles.stock_status(spark, folder).collect() if r.page_id in want}
    assert got == want


def test_stock_status_from_the_data_layer(spark, data_root):
    import json

    folder = os.path.join(data_root, "sf0.01")
    want = {}
    for pid, url, page in stored_pages(folder, "servestock"):
        m = re.search(r"var dlObjects=\[(.*?)\];", page, re.S)
        dim4 = None
        if m:
            try:
                items = json.loads("[" + m.group(1) + "]")
                dim4 = items[0]["ecommerce"]["detail"]["products"][0].get("dimension4")
            except (ValueError, LookupError, TypeError, AttributeError):
                dim4 = None
        if dim4 is None:
            continue
        want[pid] = (dim4, "In Stock", "No") if "In stock" in dim4 else (dim4, "0", "Yes")
    got = {r.page_id: (r.stock_description, r.in_stock, r.inactive)
           for r in profiles.stock_status(spark, folder).collect() if r.page_id in want}
    assert got == want and len(want) > 0
