"""Records of shops with their own page template. All pages are made up for the tests."""

from __future__ import annotations

from shelfwise.functions import dom, markup
from shelfwise.plans import templates

PAGES = "page_id long, site string, url string, html string"


def records(spark, profile, *pages, fields):
    rows = [(i, "shop", f"https://shop.example.com/product/p{i}", html) for i, html in enumerate(pages)]
    got = {r.page_id: r for r in profile(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(r.error is None for r in got.values())
    return [tuple(got[i][f] for f in fields) for i in range(len(pages))]


def test_properties_belong_to_their_own_item():
    page = """<meta itemprop="site" content="Shop"><div itemscope itemtype="https://schema.org/Product">
      <div itemprop="isRelatedTo" itemscope itemtype="https://schema.org/Product"><b itemprop="sku">OTHER</b></div>
      <b itemprop="sku"> A1 </b><img itemprop="image photo" src="/a.jpg">
      <p itemprop="offers" itemscope itemtype="https://schema.org/Offer"><i itemprop="price" content="24.50">24,50</i></p></div>
      <div itemscope itemtype="https://schema.org/Product"><b itemprop="sku">NEXT</b></div>"""
    found = markup.product_properties(dom.parse_html(page))
    assert {k: v.strip() for k, v in found.items()} == {
        "sku": "A1", "image": "/a.jpg", "photo": "/a.jpg", "offers.price": "24.50", "isRelatedTo.sku": "OTHER"}
    assert markup.product_properties(dom.parse_html('<b itemprop="sku">B2</b><i itemprop=name>Cup</i>')) == {"sku": "B2", "name": "Cup"}


def test_script_value_ends_at_its_own_bracket():
    text = 'var BCData = {"a": "x};", /* } */ "b": [1, {"c": \'}\'}], "d": "\\"}"}; var other = {};'
    assert markup.script_value(text, "BCData") == text[13 : text.index("; var other")]
    assert markup.script_value(text, "other") == "{}"
    assert markup.script_value("var BCData = {", "BCData") is None and markup.script_value("var x = 1", "x") is None


def test_labelled_text_ends_at_the_next_label(spark):
    rows = [("PRODUCT CODE:AB-1 Item: Tray: large Colour: Blue Rim\nPack size: 12",), ("Subitem: x Item:\nColour : red",), (None,), ("",)]
    df = spark.createDataFrame(rows, "t string").select(markup.labeled_text("t", templates.TEXT_LABELS).alias("m"))
    assert [r.m for r in df.collect()] == [
        {"Product Code": "AB-1", "Item": "Tray: large", "Colour": "Blue Rim", "Pack size": "12"}, {"Colour": "red"}, {}, {}]


def test_microdata_items(spark):
    full = """<title>T | Shop</title><h1 class="page-title"><span> Pan 32 cm </span></h1><div class="breadcrumbs"><ul><li>Home</li>
      <li>Shop</li><li>Tins</li><li>Round</li></ul></div><div itemprop="sku">SN1</div><span class="price">$7.50</span>
      <div class="stock">Out of  Stock</div><div class="gallery-placeholder"><img src="https://c.example.com/m/a.jpg"></div>
      <div id="product_description"><div class="description"><p>One</p><p>Two <b>three</b></p></div></div>
      <table><tr><th>Manufacturer Part Number</th><td> CP-1 </td></tr></table>"""
    bare = "<title>Mold 5 | Shop</title><table><tr><th>Manufacturer Part Number</th><td>CP-2</td></tr></table><div class='product-info-overview'> short </div>"
    fields = ("Item No.", "Mfr Catalog No.", "Item Description", "# List Price", "Stock Description", "# In Stock", "Inactive",
              "Main Category", "Sub1 Category", "Sub2 Category", "Short Description", "SAP Picture")
    assert records(spark, templates.microdata_items, full, bare, fields=fields) == [
        ("SN1", "CP-1", "Pan 32 cm", "$7.50", "Out of Stock", "0", "Yes", "Tins", "Round", "N/A", "One\nTwo\nthree", "a.jpg"),
        ("CP-2", "CP-2", "Mold 5", "N/A", "N/A", "N/A", "No", "N/A", "N/A", "N/A", "short", "N/A")]


def test_storefront_records(spark):
    row = lambda a, b: f'<tr><td class="productView-specifications_title">{a}</td><td class="productView-specifications_value">{b}</td></tr>'
    script = '<script>var BCData = {"note": "a};b", "product_attributes": {"mpn": "WX-1"}};</script>'
    first = f"""<h1 class="productView-title">Bowl</h1><img class="productView-image--default" src="/m/b.jpg"><table>{row('Material', 'Glass')}
      {row('MATERIAL', 'Steel')}{row('Capacity', '8 oz')}{row('UPC', '0123')}</table>{script}"""
    second = f"<meta property='og:title' content='Mug'><span>SKU:</span><span> M-2 </span><table>{row('MFR', 'F-9')}</table>{script}"
    broken = "<h1>Cup</h1><script>var BCData = {\"a\" 1, \"product_attributes\": {\"mpn\": \"Z\"}};</script>"
    fields = ("name", "item_sku", "manufacturer", "material", "volume_capacity", "upc_barcode", "image_link")
    assert records(spark, templates.storefront_records, first, second, broken, fields=fields) == [
        ("Bowl", "N/A", "WX-1", "Glass", "8 oz", "0123", "https://shop.example.com/m/b.jpg"),
        ("Mug", "M-2", "F-9", "N/A", "N/A", "N/A", "N/A"), ("Cup", "N/A", "N/A", "N/A", "N/A", "N/A", "N/A")]


def test_running_text_records(spark):
    page = """<div id="productTop"></div><div class="owl-carousel gallery"><a class="thumbnail" href="/m/t.jpg">Large</a></div>
      <div id="attributes">PRODUCT CODE:BQ-1<br>Item: Tray 24 cm Colour: Blue Rim</div><div id="longDescription"><div class="wysiwyg"><p> One</p><p>two </p></div></div>
      <table><tr><td>Base material</td><td>Glass</td></tr><tr><td>Material</td><td>Clay</td></tr><tr><td>Pattern</td><td>No</td></tr>
      <tr><td>Pattern Code</td><td>P7</td></tr><tr><td>Outer Barcode</td><td>0044</td></tr></table>"""
    fields = ("name", "item_sku", "manufacturer", "color", "material", "pattern", "upc_barcode", "ean_code", "overview", "image_link")
    assert records(spark, templates.running_text_records, page, "<p>x</p>", fields=fields) == [
        ("Tray 24 cm", "BQ-1", "BQ-1", "Blue Rim", "Clay", "P7", "0044", "N/A", "One two", "https://shop.example.com/m/t.jpg"),
        ("N/A",) * 10]


def test_only_found_pages_give_search_results(spark, table_dir):
    at = "timestamp '2026-03-0{} 00:00:00'"
    row = lambda i, url, final, day, html: (
        f"({i}L, 'shop', 'https://s.example.com{url}', 'https://s.example.com{final}', 200, {at.format(day)}, '{html}')")
    rows = ", ".join([
        row(1, "/search?q=SN%201", "/search?q=SN%201", 1, '<a href="/product/a/?x=1">A</a><a href="/product/b/">B</a>'), row(2, "/search?q=SN2", "/product/d/", 2, "<h1>D</h1>"),
        row(3, "/product/a/", "/product/a/", 1, "<h1>A</h1>"), row(4, "/product/b/", "/product/b/", 1, '<h1>B</h1><p class="mfr">MFR: QQ-2</p>'),
        row(5, "/product/c/", "/product/c/", 1, "<h1>C</h1>")])
    spark.sql(f"SELECT * FROM VALUES {rows} AS t(page_id, site, url, final_url, status, fetched_at, html)").write.parquet(f"{table_dir}/web_pages.parquet")
    got = {r.page_id: (r.name, r.item_sku, r.model_number, r.manufacturer) for r in templates.extract_ware_search_result(spark, table_dir).collect()}
    assert got == {2: ("D", "SN2", "SN2", "SN2"), 3: ("A", "SN 1", "SN 1", "SN 1"), 4: ("B", "QQ-2", "QQ-2", "QQ-2")}
