"""Structured data that pages carry in attributes, script variables and running text.

``microdata`` reads item properties by their scopes, ``script_value`` cuts a
script variable at its own closing bracket, and ``labeled_text`` cuts running
text at its labels.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions import dom

# Attributes that hold a property's value in place of the element's text.
VALUE_ATTRS = {"meta": "content", "a": "href", "link": "href", "area": "href", "img": "src", "source": "src",
               "audio": "src", "video": "src", "iframe": "src", "time": "datetime", "data": "value", "object": "data"}


def microdata(root: dom.Element) -> list[dict]:
    """The page's items in document order, each with ``type``, ``within`` and ``props``.

    A property belongs to the nearest element around it that opens a scope, not
    to every item above. The first item is the page itself: it has the
    properties outside of all scopes. ``within`` is the number of the item whose
    property an item is, under ``as``; both are None for items of their own.
    """
    items = [{"type": "", "within": None, "as": None, "props": {}}]
    scope = {id(root): 0}
    for el in root.iter():
        owner = scope.get(id(el.parent), 0)
        name = el.get("itemprop")
        if el.get("itemscope") is None:
            scope[id(el)] = owner
            if name:
                value = el.get("content")
                if value is None:
                    attr = VALUE_ATTRS.get(el.tag)
                    value = el.get(attr) if attr and el.get(attr) is not None else el.text()
                for prop in name.split():
                    items[owner]["props"].setdefault(prop, []).append(value)
        else:
            scope[id(el)] = len(items)
            items.append({"type": (el.get("itemtype") or "").rstrip("/").rsplit("/", 1)[-1], "props": {},
                          "within": owner if name else None, "as": name})
    return items


def product_properties(root: dom.Element) -> dict[str, str]:
    """The first value of each property of the page's product, those of its parts as ``part.property``.

    The product is the first item of that type which isn't part of another one
    (such as a related product), else the page itself.
    """
    items = microdata(root)
    chosen = next((i for i, item in enumerate(items) if item["type"] == "Product" and not item["within"]), 0)
    paths, found = {chosen: ""}, {}
    for i, item in enumerate(items[chosen:], chosen):
        if i != chosen and item["within"] in paths:
            paths[i] = f"{paths[item['within']]}{item['as']}."
        if i in paths:
            for name, values in item["props"].items():
                found.setdefault(paths[i] + name, values[0])
    return found


_TOKEN = re.compile(r"""[{}\[\]]|"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|//[^\n]*|/\*.*?\*/""", re.S)


def script_value(text: str, name: str) -> str | None:
    """The object or list assigned to a script variable, up to the bracket that closes it.

    Brackets inside texts and comments don't count. None if the variable is
    missing, holds something else or never ends.
    """
    start = re.search(rf"\b{re.escape(name)}\s*=\s*(?=[{{\[])", text)
    if start is None:
        return None
    depth = 0
    for token in _TOKEN.finditer(text, start.end()):
        if token[0] in "{[":
            depth += 1
        elif token[0] in "}]":
            depth -= 1
            if depth == 0:
                return text[start.end() : token.end()]
    return None


def labeled_text(text: Column, labels: list[str]) -> Column:
    """A map from each of ``labels``, as given, to the text after it and its colon.

    A value ends at a line break or where the next of the labels begins. Labels
    match in any case; of a repeated one the first value counts. Blank values are left out.
    """
    names = "|".join(map(re.escape, labels))
    begin = r"(?<![\p{L}\p{N}])"
    pattern = F.lit(rf"(?iu){begin}({names})\s*:[^\S\n]*([^\n]*?)(?=\s*{begin}(?:{names})\s*:|\s*\n|\s*$)")
    pairs = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(1)).alias("label"), F.regexp_extract_all(text, pattern, F.lit(2)).alias("value"))
    first = lambda x: F.get(F.filter(pairs, lambda p: (F.lower(p["label"]) == x.lower()) & (p["value"] != "")), 0)["value"]
    return F.map_filter(F.create_map(*[c for x in labels for c in (F.lit(x), first(x))]), lambda _, v: v.isNotNull())
