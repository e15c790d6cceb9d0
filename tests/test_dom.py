"""The executor-side HTML tree on untidy markup (pages made up for the tests)."""

from shelfwise.functions import dom
from shelfwise.operators import dom_pass as dp


def test_text_and_entities():
    root = dom.parse_html("<div class='a b'> Caf&eacute; <b> x </b><script>var s='</p>';</script>\n</div>")
    div = root.find(lambda e: e.tag == "div")
    assert div.text() == "Café x"
    assert div.classes == ["a", "b"]
    assert div.own_text() == "Café"


def test_unclosed_cells_and_items():
    html = "<table><tr><th>Material<td>Steel<tr><th>Colour<td>Red</table><ul><li>a<li>b</ul><dl><dt>L<dd>1<dt>W<dd>2</dl>"
    root = dom.parse_html(html)
    rows = dp._spec_rows(root, "https://x.example.com/")
    assert [(r["label"], r["value"]) for r in rows] == [("Material", "Steel"), ("Colour", "Red")]
    assert [li.text() for li in root.iter() if li.tag == "li"] == ["a", "b"]
    assert dp._dl(root, None) == {"dt": ["L", "W"], "dd": ["1", "2"]}


def test_cut_off_page_keeps_earlier_links():
    root = dom.parse_html('<a href="/a">A</a><p><a href="/b">B</a><a href="/c')
    links = dp._links(root, "https://shop.example.com/c/x")
    assert [l["abs"] for l in links] == ["https://shop.example.com/a", "https://shop.example.com/b"]


def test_cards_and_style_image():
    html = ('<div class="search-result"><a href="/p/1"><h3> SN1 Mold </h3></a>'
            '<div style="background-image:url(&quot;https://cdn.example.com/1.jpg&quot;)"></div></div>'
            '<div class="product-card"><a href="/p/2"><span class="title">Two</span></a><img src="" data-src="/2.jpg"></div>')
    cards = dp._cards(dom.parse_html(html), "https://shop.example.com/search?q=SN1")
    assert [(c["title"], c["href"], c["image"]) for c in cards] == [
        ("SN1 Mold", "/p/1", "https://cdn.example.com/1.jpg"), ("Two", "/p/2", "/2.jpg")]


def test_comment_objects_depth_first():
    html = '<!--{"a": [{"name": "X", "description": "d", "url": "/c/x/", "sub": {"name": 1}}, {"b": {"name": "Y", "description": null, "url": "/c/y"}}]}--><!--not json-->'
    objs = dp._comment_objects(dom.parse_html(html), "https://s.example.com/")
    assert [(o["name"], o["abs"]) for o in objs] == [("X", "https://s.example.com/c/x/"), ("Y", "https://s.example.com/c/y")]


def test_json_paths():
    paths = dp.json_paths({"data": [{"a": 1}, {"a": 2, "b": {"c": 3}}], "n": []})
    assert paths == {"$": None, "data": 2, "data.a": None, "data.b": None, "data.b.c": None, "n": 0}


def test_rules_as_data():
    root = dom.parse_html('<div id="x"><span class="sku">A1</span></div><span class="sku">B2</span>')
    steps = (dom.Step("div", id="x"), dom.Step("span", classes=("sku",), child=True))
    assert [e.text() for e in dom.select(root, steps)] == ["A1"]


def test_card_image_takes_first_src_then_first_data_src():
    html = ("<div class='product-card'><img data-src='/lazy.jpg'><img src='/real.jpg'></div>"
            "<div class='product-card'><img src=''><img data-src='/lazy2.jpg'></div>"
            "<div class='product-card'><img src='' data-src=''></div>")
    cards = dp._cards(dom.parse_html(html), "https://shop.example.com/")
    assert [c["image"] for c in cards] == ["/real.jpg", "/lazy2.jpg", None]


def test_unknown_sections_and_deep_nesting_keep_the_rest_of_the_page():
    page = "<a href='1'>one</a><![foo[x]]><a href='2'>two</a>" + "<span>" * 3000 + "deep"
    root = dom.parse_html(page)
    assert root.text() == "one two deep"
    assert dom.comments(root)
