"""The DOM pass: one Python stage that parses each page once.

``dom_pass(pages, [...features])`` runs ``mapInArrow`` over ``(url, html)``
plus any pass-through columns, parses every page into a tree
(:mod:`shelfwise.functions.dom`) and returns one typed column per requested
feature: raw matches such as link lists, table rows, card fields or JSON-LD
blocks.  Everything after it is ordinary Spark expressions.

Filter and project before calling it: Catalyst cannot push predicates
through ``mapInArrow``, so the caller selects only the pages and columns it
needs and the Parquet scan prunes the rest.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from typing import Callable, Iterable, Sequence
from urllib.parse import urljoin

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from shelfwise.functions import dom
from shelfwise.session import ship_package


@dataclass(frozen=True)
class Feature:
    """A named value read from a parsed page: its Spark type and a function."""

    name: str
    ddl: str
    fn: Callable  # (root: dom.Element, url: str | None) -> python value


def resolve(base: str | None, href: str | None) -> str | None:
    """Standard relative URL resolution of a trimmed href; None if impossible."""
    if base is None or href is None:
        return None
    try:
        return urljoin(base, href.strip())
    except ValueError:
        return None


# -- built-in features ----------------------------------------------------------------
def _links(root, url):
    out = []
    for a in root.iter():
        if a.tag == "a" and "href" in a.attrs:
            href = a.attrs["href"]
            out.append(
                {
                    "href": href,
                    "abs": resolve(url, href),
                    "cls": a.attrs.get("class"),
                    "rel": a.attrs.get("rel"),
                }
            )
    return out


_STYLE_URL = re.compile(r"url\(([^)]*)\)")


def _style_image(style: str) -> str | None:
    m = _STYLE_URL.search(style)
    if not m:
        return None
    v = m.group(1).strip()
    for q in ("&quot;", '"', "'"):
        if v.startswith(q):
            v = v[len(q):]
        if v.endswith(q):
            v = v[: -len(q)]
    v = v.strip()
    return v or None


def _card_fields(card, url):
    title = None
    for el in card.iter():
        if el.tag == "h3" or (el.tag == "span" and "title" in el.classes):
            title = el.text()
            break
    first_a = card.find(lambda e: e.tag == "a" and "href" in e.attrs)
    href = first_a.attrs["href"] if first_a is not None else None
    image = None
    for el in [card, *card.iter()]:
        style = el.attrs.get("style")
        if style and "url(" in style:
            image = _style_image(style)
            if image:
                break
    if image is None:
        # the first src any img carries, else the first data-src; empty values count as absent
        imgs = [e for e in card.iter() if e.tag == "img"]
        for attr in ("src", "data-src"):
            values = [e.attrs[attr] for e in imgs if attr in e.attrs]
            if values and values[0]:
                image = values[0]
                break
    h3 = card.find(lambda e: e.tag == "h3")
    return {"title": title, "href": href, "abs": resolve(url, href), "image": image,
            "cls": card.attrs.get("class"), "tag": card.tag, "h3": h3.text() if h3 is not None else None}


def _cards(root, url):
    return [
        _card_fields(el, url)
        for el in root.iter()
        if {"product-card", "search-result"} & set(el.classes)
    ]


def _product_link_cards(root, url):
    out = []
    for a in root.iter():
        if a.tag == "a" and "product-link" in a.classes:
            t = a.find(lambda e: e.tag == "span" and "title" in e.classes)
            href = a.attrs.get("href")
            out.append({"href": href, "abs": resolve(url, href) if href is not None else None,
                        "title": t.text() if t is not None else None})
    return out


def _in_table(el):
    while el is not None and el.tag != "table":
        el = el.parent
    return el is not None


def _spec_rows(root, url):
    """Every table row in document order; rows of a nested table stand where it stands."""
    out = []
    for tr in root.iter():
        if tr.tag != "tr" or not _in_table(tr):
            continue
        cells = [c for c in tr.element_children() if c.tag in ("th", "td")]
        ths = [c for c in cells if c.tag == "th"]
        tds = [c for c in cells if c.tag == "td"]
        if ths:
            label_el, value_el = ths[0], (tds[0] if tds else None)
        else:
            label_el, value_el = (tds[0] if tds else None), (tds[1] if len(tds) > 1 else None)
        out.append(
            {
                "ncells": len(cells),
                "has_th": bool(ths),
                "label": label_el.text() if label_el is not None else None,
                "value": value_el.text() if value_el is not None else None,
                "label_own": label_el.own_text() if label_el is not None else None,
                "value_own": value_el.own_text() if value_el is not None else None,
                "last": cells[-1].text() if cells else None,
            }
        )
    return out


def _rows(root, url):
    """Every table row in document order with its cells (own and descendant text)."""
    out = []
    for tr in root.iter():
        if tr.tag == "tr":
            out.append([
                {"tag": c.tag, "own": c.own_text(), "text": c.text()}
                for c in tr.iter() if c.tag in ("th", "td")
            ])
    return out


def _dl(root, url):
    dts, dds = [], []
    for el in root.iter():
        if el.tag == "dt":
            dts.append(el.text())
        elif el.tag == "dd":
            dds.append(el.text())
    return {"dt": dts, "dd": dds}


def _th_next(root, url):
    out = []
    for el in root.iter():
        if el.tag == "th":
            sib = el.next_element_sibling()
            out.append({"label": el.text(), "value": sib.text() if sib is not None else None})
    return out


def numbers_as_text(body: str) -> str:
    """A JSON document with its numbers as strings, written as they were; text that isn't JSON as it is."""
    try:
        return json.dumps(json.loads(body, parse_float=str, parse_int=str), ensure_ascii=False)
    except (ValueError, RecursionError):
        return body


def _ldjson(root, url):
    """JSON-LD blocks; Spark's JSON functions would rewrite numbers such as 24.50, so they become text."""
    return [
        numbers_as_text("".join(el.own_texts()))
        for el in root.iter()
        if el.tag == "script" and (el.attrs.get("type") or "").strip().lower() == "application/ld+json"
    ]


def _breadcrumb(root, url):
    ul = root.find(lambda e: e.tag == "ul" and "breadcrumb" in e.classes)
    if ul is None:
        return None
    return [li.text() for li in ul.iter() if li.tag == "li"]


def _first_text(tag):
    def fn(root, url):
        el = root.find(lambda e: e.tag == tag)
        return el.text() if el is not None else None

    return fn


def _meta(root, url):
    out = []
    for el in root.iter():
        if el.tag == "meta":
            key = el.attrs.get("property") or el.attrs.get("name")
            if key is not None:
                out.append({"key": key, "content": el.attrs.get("content")})
    return out


def _classes(root, url):
    return [el.attrs["class"] for el in root.iter() if "class" in el.attrs]


def _walk_objects(value, keys, out):
    """Depth-first: emit objects holding all ``keys``; do not descend into them."""
    if isinstance(value, dict):
        if all(k in value for k in keys):
            out.append(value)
            return
        for v in value.values():
            _walk_objects(v, keys, out)
    elif isinstance(value, list):
        for v in value:
            _walk_objects(v, keys, out)


def _json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False)


def _comment_objects(root, url):
    out = []
    for c in dom.comments(root):
        # the comment's inner text: '<!--' and '-->' (4 and 3 characters) removed
        try:
            doc = json.loads(c)
        except ValueError:
            continue
        found: list = []
        _walk_objects(doc, ("url", "description", "name"), found)
        for o in found:
            link = _json_text(o["url"])
            out.append({"name": _json_text(o["name"]), "description": _json_text(o["description"]),
                        "url": link, "abs": resolve(url, link)})
    return out


def _search_target(root, url):
    div = root.find(lambda e: e.tag == "div" and "search-result" in e.classes)
    if div is None:
        return None
    a = div.find(lambda e: e.tag == "a" and "href" in e.attrs)
    return resolve(url, a.attrs["href"]) if a is not None else None


def _has_wp_image(root, url):
    return root.find(lambda e: e.tag == "img" and "wp-post-image" in e.classes) is not None


def _item_ids(root, url):
    el = root.find(lambda e: "item-ids" in e.classes)
    return " ".join(el.text().split()) if el is not None else None


def json_paths(doc) -> dict:
    """Key paths of a JSON document with the largest array length at each.

    The root is ``$``; object keys join with ``.``; arrays are passed through,
    so their items' keys extend the parent path.  Values are ``None`` when the
    path never held an array.
    """
    paths: dict = {}

    def visit(v, path):
        cur = paths.setdefault(path, None)
        if isinstance(v, list):
            paths[path] = max(cur or 0, len(v))
            for item in v:
                visit(item, path)
        elif isinstance(v, dict):
            for k, item in v.items():
                visit(item, k if path == "$" else path + "." + k)

    visit(doc, "$")
    return paths


def _ldjson_profile(root, url):
    out = []
    for body in _ldjson(root, url):
        out.append(_profile_doc(body))
    return out


def _profile_doc(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return {"valid": False, "paths": []}
    return {"valid": True, "paths": [{"path": p, "max_array": n} for p, n in json_paths(doc).items()]}


FEATURES: dict[str, Feature] = {
    f.name: f
    for f in [
        Feature("links", "array<struct<href:string,abs:string,cls:string,rel:string>>", _links),
        Feature("cards", "array<struct<title:string,href:string,abs:string,image:string,cls:string,tag:string,h3:string>>",
                _cards),
        Feature("link_cards", "array<struct<href:string,abs:string,title:string>>", _product_link_cards),
        Feature(
            "spec_rows",
            "array<struct<ncells:int,has_th:boolean,label:string,value:string,"
            "label_own:string,value_own:string,last:string>>",
            _spec_rows,
        ),
        Feature("dl", "struct<dt:array<string>,dd:array<string>>", _dl),
        Feature("rows", "array<array<struct<tag:string,own:string,text:string>>>", _rows),
        Feature("th_next", "array<struct<label:string,value:string>>", _th_next),
        Feature("ldjson", "array<string>", _ldjson),
        Feature("breadcrumb", "array<string>", _breadcrumb),
        Feature("h1", "string", _first_text("h1")),
        Feature("title", "string", _first_text("title")),
        Feature("meta", "array<struct<key:string,content:string>>", _meta),
        Feature("classes", "array<string>", _classes),
        Feature("comment_objects", "array<struct<name:string,description:string,url:string,abs:string>>",
                _comment_objects),
        Feature("search_target", "string", _search_target),
        Feature("has_wp_image", "boolean", _has_wp_image),
        Feature("item_ids", "string", _item_ids),
        Feature(
            "ldjson_profile",
            "array<struct<valid:boolean,paths:array<struct<path:string,max_array:bigint>>>>",
            _ldjson_profile,
        ),
    ]
}


def probe_feature(name: str, steps: tuple, what: str = "text") -> Feature:
    """Whether a rule matches, and its first match's whitespace-collapsed text or attribute."""

    def fn(root, url):
        found = dom.select(root, steps)
        if not found:
            return {"found": False, "sample": None}
        v = dom.take(found[0], what)
        return {"found": True, "sample": " ".join(v.split()) if isinstance(v, str) else v}

    return Feature(name, "struct<found:boolean,sample:string>", fn)


def rule_feature(name: str, steps: tuple, what: str = "text", mode: str = "first") -> Feature:
    """A feature from a structural rule (a tuple of :class:`dom.Step`).

    ``what`` is ``text``, ``own``, ``texts`` or ``attr:NAME``; ``mode`` is
    ``first`` (the first match, null if none) or ``all`` (every match).
    """
    elem_type = "array<string>" if what == "texts" else "string"

    def fn(root, url):
        found = dom.select(root, steps)
        if mode == "first":
            return dom.take(found[0], what) if found else None
        return [dom.take(e, what) for e in found]

    return Feature(name, elem_type if mode == "first" else f"array<{elem_type}>", fn)


def pick(name: str, steps: tuple, what: str = "own", mode: str = "found", resolve_url: bool = False) -> Feature:
    """A value read through a structural rule, the way a CSS query reads it.

    ``what`` is ``own`` (first direct text node, trimmed), ``text``
    (descendant text), ``owns`` (every direct text node) or ``attr:NAME``.
    ``mode`` is ``first`` (the first match's value), ``found`` (the first
    value any match has, like taking the first result of ``::text`` or
    ``::attr()``) or ``all`` (every match's value; ``owns`` flattens).
    With ``resolve_url`` non-empty values are resolved against the page URL.
    """
    if what == "owns":
        ddl = "array<string>"
    else:
        ddl = "string" if mode != "all" else "array<string>"

    def value(el):
        if what == "owns":
            return el.own_texts()
        return dom.take(el, what)

    def fix(v, url):
        if resolve_url and isinstance(v, str) and v != "":
            try:
                return urljoin(url or "", v)
            except ValueError:
                return v
        return v

    def fn(root, url):
        found = dom.select(root, steps)
        if what == "owns":
            return [t for e in found for t in e.own_texts()]
        if mode == "first":
            return fix(value(found[0]), url) if found else None
        if mode == "found":
            for e in found:
                v = value(e)
                if v is not None:
                    return fix(v, url)
            return None
        return [fix(value(e), url) for e in found]

    return Feature(name, ddl, fn)


# Pages handled per step of the DOM pass; see ``slices``.
SLICE_ROWS = 256


def slices(batches):
    """Arrow batches cut into slices of at most ``SLICE_ROWS`` rows (zero-copy).

    Only one slice's page bodies are ever held as Python strings, whatever
    batch size the session's Arrow settings hand to the stage.
    """
    for whole in batches:
        for start in range(0, whole.num_rows, SLICE_ROWS):
            yield whole.slice(start, SLICE_ROWS)


# Session setting: how many tasks parse pages. Unset, each input split is one task and no page moves.
PARSE_TASKS = "spark.shelfwise.parseTasks"


def spread(df: DataFrame) -> DataFrame:
    """The input as it is split, or over as many tasks as the session's ``PARSE_TASKS`` asks for.

    Set it for a table that lies in fewer row groups than there are cores.
    """
    tasks = df.sparkSession.conf.get(PARSE_TASKS, None)
    return df.repartition(int(tasks)) if tasks and not df.isStreaming else df


def dom_pass(
    pages: DataFrame,
    features: Iterable,
    keep: Sequence[str] = ("page_id",),
    url_col: str = "url",
    html_col: str = "html",
    errors: bool = False,
) -> DataFrame:
    """Parse each page once and return ``keep`` columns plus one column per feature.

    ``features`` holds built-in feature names or :class:`Feature` objects.
    A feature that raises yields null.  With ``errors`` an ``error`` column
    names the first feature that raised on the page and why, so callers can
    route failed pages to a rejects table instead of losing them silently.
    """
    feats = [FEATURES[f] if isinstance(f, str) else f for f in features]
    ship_package(pages.sparkSession)
    keep = list(keep)
    src = spread(pages.select(*keep, *[c for c in (url_col, html_col) if c not in keep]))
    keep_fields = [src.schema[k] for k in keep]
    out_schema = StructType(
        keep_fields + [StructField(f.name, _parse_datatype_string(f.ddl), True) for f in feats]
        + ([StructField("error", _parse_datatype_string("string"), True)] if errors else [])
    )

    from pyspark.sql.pandas.types import to_arrow_type

    arrow_types = [to_arrow_type(field.dataType) for field in out_schema.fields[len(keep):]]

    def run(batches):
        import pyarrow as pa

        for batch in slices(batches):
            urls = batch.column(url_col).to_pylist()
            htmls = batch.column(html_col).to_pylist()
            values = [[] for _ in feats]
            failures = []
            for url, html in zip(urls, htmls):
                failure = None
                try:
                    root = dom.parse_html(html)
                except Exception as exc:
                    root, failure = dom.parse_html(None), f"parser: {type(exc).__name__}: {exc}"
                for i, f in enumerate(feats):
                    try:
                        values[i].append(f.fn(root, url))
                    except Exception as exc:
                        values[i].append(None)
                        if failure is None:
                            failure = f"{f.name}: {type(exc).__name__}: {exc}"
                failures.append(failure)
            if errors:
                values.append(failures)
            arrays = [batch.column(k) for k in keep]
            arrays += [pa.array(v, type=t) for v, t in zip(values, arrow_types)]
            names = [*keep, *[f.name for f in feats]] + (["error"] if errors else [])
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return src.mapInArrow(run, out_schema)


def json_profile_pass(docs: DataFrame, keep: Sequence[str], body_col: str = "body") -> DataFrame:
    """Parse JSON bodies in Python and return validity plus key paths per body."""
    ship_package(docs.sparkSession)
    src = docs.select(*keep, body_col)
    ddl = "struct<valid:boolean,paths:array<struct<path:string,max_array:bigint>>>"
    out_schema = StructType([src.schema[k] for k in keep] + [StructField("profile", _parse_datatype_string(ddl))])

    from pyspark.sql.pandas.types import to_arrow_type

    t = to_arrow_type(out_schema.fields[-1].dataType)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            vals = [_profile_doc(b) if b is not None else None for b in batch.column(body_col).to_pylist()]
            arrays = [batch.column(k) for k in keep] + [pa.array(vals, type=t)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, "profile"])

    return src.mapInArrow(run, out_schema)
