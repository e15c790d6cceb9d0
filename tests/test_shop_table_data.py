"""The shop-table profile on the stored sf0.01 pages against plain regular expressions.

The stored shop pages use regular markup, so each field can be read with a
pattern written directly from the page layout; this shares no code with the
DOM pass.
"""

from __future__ import annotations

import html as htmlmod
import os
import re
from urllib.parse import urljoin

import duckdb
import pytest

from shelfwise.plans import profiles


def _own(pattern, page):
    m = re.search(pattern, page, re.S)
    if not m:
        return None
    text = htmlmod.unescape(m.group(1)).strip()
    return text or None


def expected_records(folder):
    rows = duckdb.sql(
        f"SELECT page_id, url, html FROM read_parquet('{folder}/web_pages.parquet') "
        "WHERE site = 'ovenmark' AND status = 200 AND url LIKE '%/product/%'").fetchall()
    out = {}
    for pid, url, page in rows:
        page = page or ""
        rec = {"sku": _own(r'<span class="sku">([^<]*)<', page),
               "name": _own(r'<h1 class="product_title">([^<]*)<', page)}
        image = None
        for pat in (r'<img class="wp-post-image" src="([^"]*)"', r'<img class="wp-post-image"[^>]*data-src="([^"]*)"',
                    r'<meta property="og:image" content="([^"]*)"'):
            m = re.search(pat, page)
            if m and m.group(1):
                image = urljoin(url, htmlmod.unescape(m.group(1)))
                break
        rec["image_link"] = image
        m = re.search(r'<div class="woocommerce-product-details__short-description">(.*?)</div>', page, re.S)
        if m:
            parts = [htmlmod.unescape(t).strip() for t in re.split(r"<br\s*/?>", m.group(1))]
            rec["overview"] = " ".join(t for t in parts if t) or None
        else:
            rec["overview"] = None
        specs = {}
        for th, td in re.findall(r"<tr><th>([^<]*)</th><td>([^<]*)</td></tr>", page):
            th, td = htmlmod.unescape(th).strip(), htmlmod.unescape(td).strip()
            if th and td:
                specs[th] = td
        for field, label in (("length", "Length"), ("width", "Width"), ("height", "Height"), ("diameter", "Diameter"),
                             ("volume", "Volume"), ("material", "Material"), ("color", "Color"),
                             ("pattern", "Pattern"), ("ean_code", "EAN"), ("barcode", "Barcode"), ("upc", "UPC")):
            rec[field] = specs.get(label)
        out[pid] = {k: (v if v is not None else "N/A") for k, v in rec.items()}
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_shop_table_profile_on_stored_pages(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    want = expected_records(folder)
    got = {r.page_id: r.asDict() for r in profiles.extract_bake_shop_table(spark, folder).collect()}
    assert set(got) == set(want)
    fields = list(next(iter(want.values())))
    mismatches = [(pid, f, got[pid][f], want[pid][f]) for pid in want for f in fields if got[pid][f] != want[pid][f]]
    assert mismatches == []
    assert all(r["source"] == "ovenmark.example.com" for r in got.values())
