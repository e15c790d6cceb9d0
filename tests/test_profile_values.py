"""Values of record profiles, on pages made up for the tests."""

from __future__ import annotations

from conftest import write_tables
from test_pages_brute_force import PAGES_SCHEMA, page

from shelfwise.plans import pipelines, profiles

PAGES = "page_id long, site string, url string, html string"
URL = "https://shop.example.com/product/p"


def ld(text):
    return f'<script type="application/ld+json">{text}</script>'


def table(*rows):
    return "<table>" + "".join(f"<tr><th>{a}</th><td>{b}</td></tr>" for a, b in rows) + "</table>"


def record(spark, profile, html, fields, *args):
    (r,) = profile(spark.createDataFrame([(1, "shop", URL, html)], PAGES), *args).collect()
    assert r.error is None
    return tuple(r[f] for f in fields)


def test_alias_table(spark):
    html = ('<h1>Cup</h1><span class="sku">AB-1</span><meta property="og:image" content="/o.jpg">'
            f'<div class="description">{"x" * 600}</div>' + table(("MATERIAL", "Clay"), ("Color", "Red"), ("Colour", "Blue"), ("Width", "9 cm"), ("Volume", "2 l")))
    got = record(spark, profiles.ware_alias_table, html, ("name", "item_sku", "manufacturer", "material", "color", "length", "width", "volume_capacity", "image_link", "height"))
    assert got == ("Cup", "AB-1", "AB-1", "Clay", "Blue", "9 cm", "9 cm", "2 l", "https://shop.example.com/o.jpg", "N/A")
    assert record(spark, profiles.ware_alias_table, html, ("overview",)) == ("x" * 500 + "...",)


def test_basic_record(spark):
    html = "<h1></h1>" + ld('{"@type": "Product", "name": "Bowl", "sku": "B-7", "image": ["i.jpg"], "description": "round"}')
    fields = ("name", "item_sku", "manufacturer", "image_link", "overview", "material")
    assert record(spark, profiles.ware_basic, html + table(("Material", "Clay")), fields) == ("Bowl", "B-7", "B-7", "i.jpg", "round", "N/A")


def test_first_and_joined_header_values(spark):
    html = "<h1>Jug</h1>" + ld('{"@type": "Product", "mpn": "J-1"}') + table(
        ("Material", " Tin "), ("Base material", "Zinc"), ("Capacity", "1 l"), ("Colour", "Red"), ("EAN", "012"))
    first = record(spark, profiles.ware_header_first, html, ("mfr", "material", "volume", "color", "ean_code", "barcode", "overview"))
    assert first == ("J-1", "Tin", "1 l", "Red", "012", None, None)
    joined = record(spark, profiles.ware_header_joined, html, ("name", "item_sku", "material", "volume_capacity", "color", "ean_code", "pattern"))
    assert joined == ("Jug", "J-1", "Tin, Zinc", "1 l", "Red", "012", "N/A")


def test_compare_grid(spark):
    row = lambda a, b: f'<div class="spec-row"><span class="label">{a}</span><span class="value">{b}</span></div>'
    html = ('<h1>Pan <b>9</b></h1><div class="item-ids">Item # 77-A | MFR: CG-9 UPC 012</div>'
            + row("Each Length", "30 cm") + row("Each Height", "5 cm") + row("Material", "Steel") + row("material", "Iron"))
    got = record(spark, profiles.ware_compare_grid, html, ("item_sku", "model_number", "manufacturer", "length", "height", "material", "diameter"))
    assert got == ("77-A", "CG-9", "77-A", "30 cm", "5 cm", "Iron", "N/A")


def test_vendor_category(spark):
    pages = [page(1, "https://shop.example.com/c/cups", "<div class='product-card'><a class='product-link' href='/product/p?x=1'><span class='title'>P</span></a></div>"),
             page(2, URL, "<h1>P</h1><p class='mfr'>MFR #: V-2</p><div id='overview'><ul><li>a</li><li>b</li></ul></div>" + table(("Shape", "Round")))]
    web = spark.createDataFrame(pages, PAGES_SCHEMA)
    (r,) = profiles.ware_vendor_category(web.filter("page_id = 2").select("page_id", "site", "url", "html"), profiles.listing_cards(web)).collect()
    assert (r.mfr, r.overview, r.shape, r.material) == ("V-2", "a | b", "Round", "")


def test_chinese_table(spark):
    html = ("<h1>圓形蛋糕模</h1>" + ld('{"sku": "SN55"}') + "<img src='/a.jpg'><div class='description'>好</div><table><tr><td>長度</td><td>-</td><td>30 cm</td></tr>"
            "<tr><td>材質</td><td>鋁</td></tr><tr><td>Material</td><td></td></tr><tr><td>顏色</td></tr></table>")
    got = record(spark, profiles.bake_chinese_table, html, ("sku", "name", "image_link", "length", "material", "color", "overview", "source"), "s.example")
    assert got == ("SN55", "圓形蛋糕模", "https://shop.example.com/a.jpg", "30 cm", "鋁", "N/A", "好", "s.example")
    assert record(spark, profiles.bake_chinese_table, "<h1>模 sn7 x</h1>" + ld('{"sku": "SN55"}'), ("sku",), "s") == ("SN7",)


ITEM = ("Item No.", "Mfr Catalog No.", "Item Description", "# List Price", "Stock Description", "# In Stock", "Inactive", "Main Category", "Sub1 Category", "Short Description")


def test_labelled_ids(spark):
    html = ("<h1>Whisk 9</h1><div class='item-ids'>Item # 12 | MFR: W-1 UPC 3</div><p>Our Price: $5.00</p><p class='stock'><strong>Out of stock</strong></p>"
            "<ul class='breadcrumb'><li>Home</li><li>Tools</li><li>Whisk</li></ul><meta name='description' content=' short '>")
    got = record(spark, profiles.item_labeled_ids, html, ITEM)
    assert got == ("12", "W-1", "Whisk 9", "$5.00", "Out of stock", "N/A", "No", "Tools", "N/A", "short")
    only = record(spark, profiles.item_labeled_ids, "<h1>X</h1><div class='item-ids'>MFR: W-1</div>", ITEM[:2])
    assert only == ("W-1", "W-1")


def test_item_from_jsonld(spark):
    product = '{"@type": "Product", "name": "Mold", "gtin13": "99", "description": "with 2 year warranty", "offers": {"price": "7.10", "availability": "https://schema.org/%s"}}'
    crumbs = '{"@type": "BreadcrumbList", "itemListElement": [{"position": 3, "name": "B"}, {"position": 1, "name": "Home"}, {"position": 2, "name": "A"}]}'
    got = record(spark, profiles.item_jsonld, ld(product % "OutOfStock") + ld(crumbs), (*ITEM, "Warranty"))
    assert got == ("99", "99", "Mold", "7.10", "Out of Stock", "0", "Yes", "A", "B", "with 2 year warranty", "2 Year Warranty")
    assert record(spark, profiles.item_jsonld, ld(product % "InStock"), ITEM[4:7]) == ("In Stock", "N/A", "No")


def test_item_from_data_layer_keeps_the_price_as_written(spark):
    script = ('<script>var dlObjects=[{"event": "x"}, {"ecommerce": {"detail": {"products": [{"id": "D-1", "price": 24.50, '
              '"category": "Pans/Round", "dimension4": "In stock"}]}}}];</script>')
    got = record(spark, profiles.item_datalayer, f"<h1>Pan</h1>{script}<div class='description'>flat</div>", ITEM)
    assert got == ("D-1", "D-1", "Pan", "24.50", "In stock", "In Stock", "No", "Pans", "Round", "flat")


def test_category_sample_takes_the_first_product(spark, table_dir):
    links = "<a class='product-link' href='/product/{0}/'><span class='title'>x</span></a><a class='product-link' href='/product/z/'><span class='title'>z</span></a>"
    host = "https://shop.example.com"
    rows = [page(1, f"{host}/c/cups", links.format("a"), site="cuphouse"), page(2, f"{host}/c/pans/", links.format("b"), site="cuphouse"),
            *[page(10 + i, f"{host}/product/{p}/", f"<p class='mfr'>MFR #: {p}-1</p>" + table(("Height", f"{i} cm")), site="cuphouse") for i, p in enumerate("abz")]]
    write_tables(spark, table_dir, web_pages=(rows, PAGES_SCHEMA))
    got = {r.page_id: (r["MFR Code"], r.Height, r.Material) for r in pipelines.extract_ware_category_sample(spark, table_dir).collect()}
    assert got == {10: ("a-1", "0 cm", "N/A"), 11: ("b-1", "1 cm", "N/A")}
