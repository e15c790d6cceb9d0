"""Column functions for cleaning keys, images and free text.

Every function takes and returns ``pyspark.sql.Column`` and compiles to
built-in expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard CSV missing-value tokens (the pandas ``read_csv`` defaults):
# a cell holding exactly one of these counts as missing.
CSV_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Upper-cased key placeholders that mean "no key".
KEY_PLACEHOLDERS = ["", "N/A", "NAN", "NONE"]
# Upper-cased image placeholders that mean "no image".
IMAGE_PLACEHOLDERS = ["", "N/A", "NONE", "NAN"]

# Product-key pattern for bakeware keys: SN, digits, then letters, digits, dashes.
SKU_PATTERN = r"(?U)SN\d+[A-Z0-9-]*"

# Unicode whitespace as Python's str.strip() sees it (includes \x1c-\x1f).
_WS = r"[\s\x1c-\x1f]"


def lit_str(value) -> Column:
    return F.lit(value).cast("string")


def py_strip(c: Column) -> Column:
    """Trim Unicode whitespace at both ends, like Python's ``str.strip()``."""
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def is_whitespace_only(c: Column) -> Column:
    """True for strings that are empty or only Unicode whitespace."""
    return c.rlike(rf"(?U)^{_WS}*$")


def is_csv_missing(c: Column) -> Column:
    """Null, or exactly one of the standard CSV missing tokens."""
    return c.isNull() | c.isin(CSV_NULL_TOKENS)


def csv_value(c: Column) -> Column:
    """The cell as a CSV reader would see it: missing tokens become null."""
    return F.when(~is_csv_missing(c), c)


def is_blank_or_missing(c: Column) -> Column:
    """Missing (null or CSV token) or only whitespace."""
    return is_csv_missing(c) | is_whitespace_only(c)


def collapse_ws(c: Column) -> Column:
    """Runs of whitespace (line breaks included) become one space; trimmed."""
    return py_strip(F.regexp_replace(c, rf"(?U){_WS}+", " "))


def normalize_sku(c: Column, pattern: str = SKU_PATTERN) -> Column:
    """Normalise a raw product key.

    Trim, upper-case, null for empty or placeholder keys, drop ASCII spaces,
    then keep the first match of ``pattern`` or else the whole value.
    """
    up = F.upper(py_strip(c))
    v = F.when(~up.isin(KEY_PLACEHOLDERS), F.replace(up, F.lit(" "), F.lit("")))
    return F.coalesce(F.regexp_substr(v, F.lit(pattern)), v)


def normalize_image(c: Column) -> Column:
    """Trim; placeholders become null; protocol-relative links get ``https:``."""
    t = py_strip(c)
    usable = t.isNotNull() & ~F.upper(t).isin(IMAGE_PLACEHOLDERS)
    return F.when(usable, F.when(t.startswith("//"), F.concat(F.lit("https:"), t)).otherwise(t))


def has_image(c: Column) -> Column:
    """The value survives ``normalize_image``."""
    return normalize_image(c).isNotNull()


def is_usable_image_url(c: Column) -> Column:
    """Trimmed, not a null token in any case, starting with ``http`` or ``//``."""
    t = py_strip(c)
    bad = F.lower(t).isin(["", "n/a", "nan", "none", "null", "not found"])
    return F.coalesce(~bad & (t.startswith("http") | t.startswith("//")), F.lit(False))


def truncate_text(c: Column, n: int = 500, ellipsis: str = "...") -> Column:
    """Collapse whitespace; cut to ``n`` characters plus ``ellipsis`` only if longer."""
    t = collapse_ws(c)
    return F.when(F.length(t) > n, F.concat(F.substring(t, 1, n), F.lit(ellipsis))).otherwise(t)


def csv_safe(c: Column) -> Column:
    """Collapse whitespace, turn double quotes into single ones, empty into N/A."""
    t = F.replace(collapse_ws(c), F.lit('"'), F.lit("'"))
    return F.when(t.isNull() | (t == ""), F.lit("N/A")).otherwise(t)


def file_name_of(c: Column) -> Column:
    """Text after the last slash, query string kept; null for placeholders."""
    ok = c.isNotNull() & (c != "") & ~F.upper(py_strip(c)).isin(["N/A", "NONE", "NAN"])
    return F.when(ok, F.substring_index(c, "/", -1))


def warranty_phrase(c: Column) -> Column:
    """First 'N year(s)/month(s) warranty' phrase, each word capitalised.

    Spacing is kept as found; digits stay glued to a following unit, which is
    capitalised on its own ('2years warranty' gives '2Years Warranty').
    """
    pat = r"(?iU)(\d+)(\s*)((?:year|month)s?)(\s+)warranty"
    num, sp1, unit, sp2 = (F.regexp_extract(c, pat, i) for i in (1, 2, 3, 4))
    found = F.regexp_extract(c, pat, 0) != ""
    return F.when(found, F.concat(num, sp1, title_word(unit), sp2, F.lit("Warranty")))


def title_word(c: Column) -> Column:
    """Upper-case the first letter, lower-case the rest."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def digits_only(c: Column) -> Column:
    """The digits of a reference string such as 'Ref. 12-345'; null when it has none."""
    return F.nullif(F.regexp_replace(c, r"[^0-9]", ""), F.lit(""))


def flatten_lines(c: Column, sep: str = " | ") -> Column:
    """Line breaks become ``sep``.  With ``sep=', '`` a spacer line holding only a
    non-breaking space is swallowed, so list items join cleanly."""
    if sep.strip() == ",":
        c = F.replace(c, F.lit("\n\u00a0\n"), F.lit(sep))
    return F.replace(c, F.lit("\n"), F.lit(sep))


def title_parts(title: Column, brand: str | None = None) -> Column:
    """``struct(name, brand)`` from a page title: the name is the text before the first
    pipe, trimmed; the brand is ``brand`` when the name contains it, else the name's first word."""
    name = py_strip(F.substring_index(title, "|", 1))
    first_word = F.get(F.split(name, " "), 0)
    b = F.when(name.contains(brand), F.lit(brand)).otherwise(first_word) if brand else first_word
    return F.struct(F.nullif(name, F.lit("")).alias("name"), b.alias("brand"))


def text_between(c: Column, start: str, end: str, line: int | None = None) -> Column:
    """The text between the first ``start`` marker and the first ``end`` marker after the
    document start, or only its line number ``line`` (0-based); null when a marker is missing."""
    s = F.locate(start, c)
    e = F.locate(end, c)
    body = F.when((s > 0) & (e > 0), F.substring(c, s + len(start), F.greatest(e - s - len(start), F.lit(0))))
    if line is None:
        return body
    return F.get(F.split(body, "\n"), line)


# Running-text attribute labels: product code, item name and colour (each up to a '<br' or the end).
LABELED_ATTRIBUTES = {
    "code": r"(?iU)Product Code:\s*(\S+)",
    "item": r"(?iU)Item:\s*(.+?)(?=<br|$)",
    "colour": r"(?iU)Colour:\s*(.+?)(?=<br|$)",
    "material": r"(?U)Chất liệu:\s*([^-]+)",
}


def labeled_attributes(c: Column) -> Column:
    """``struct(code, item, colour, material)`` read from running text with labels."""
    def grab(p):
        v = F.regexp_extract(c, p, 1)
        return F.nullif(py_strip(v), F.lit(""))

    code = F.replace(F.replace(grab(LABELED_ATTRIBUTES["code"]), F.lit("\n"), F.lit("")), F.lit("<br"), F.lit(""))
    return F.struct(code.alias("code"), grab(LABELED_ATTRIBUTES["item"]).alias("item"),
                    grab(LABELED_ATTRIBUTES["colour"]).alias("colour"),
                    grab(LABELED_ATTRIBUTES["material"]).alias("material"))


def strip_label(c: Column, label: str, keep_after: bool = False) -> Column:
    """Remove a label such as 'Our Price:'.  With ``keep_after`` only the text after the
    label is kept (collapsed), and text without the label passes through unchanged."""
    if not keep_after:
        return py_strip(F.replace(c, F.lit(label), F.lit("")))
    pos = F.locate(label, c)
    return F.when(pos > 0, collapse_ws(F.substring(c, pos + len(label), 1 << 30))).otherwise(c)
