"""URL column functions: relative resolution, page-number seeds and per-key lookup URLs.

All are built-in expressions (regular expressions and higher-order array
functions), so link tables can be resolved and generated without a Python
stage.  ``resolve_url`` follows the standard library's ``urljoin`` for
http(s) bases: the same merge of base and reference, the same dot-segment
removal and the same treatment of empty, query-only and fragment-only
references.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.-]*):"
_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"
_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"
_REF_PATH = r"^([^?#]*)"
_REF_TAIL = r"^[^?#]*(.*)$"


def _clean(c: Column) -> Column:
    """Trim spaces and control characters at both ends and drop tabs and line breaks."""
    return F.regexp_replace(F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", ""), r"[\t\r\n]", "")


def remove_dot_segments(segments: Column) -> Column:
    """Resolve '.' and '..' in a list of path segments; a trailing dot segment keeps a trailing slash."""
    empty = F.array().cast("array<string>")
    resolved = F.aggregate(
        segments, empty,
        lambda acc, seg: F.when(seg == "..", F.when(F.size(acc) > 0, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc))
        .when(seg == ".", acc)
        .otherwise(F.concat(acc, F.array(seg))),
    )
    last = F.element_at(segments, -1)
    return F.when(last.isin(".", ".."), F.concat(resolved, F.array(F.lit("")))).otherwise(resolved)


def resolve_url(base: Column, href: Column, mode: str = "standard", drop_query: bool = False) -> Column:
    """Resolve ``href`` against the page URL ``base``.

    ``mode='standard'`` is relative-reference resolution; ``mode='prefix'``
    joins the site root and the href with one slash, the simple prefixing
    some shops need.  With ``drop_query`` the href loses its query string
    (and fragment) first.  A null href gives null.
    """
    h = _clean(href)
    if drop_query:
        h = F.substring_index(F.substring_index(h, "#", 1), "?", 1)
    b = _clean(base)
    scheme = F.regexp_extract(b, _SCHEME, 1)
    authority = F.regexp_extract(b, _AUTHORITY, 1)
    root = F.concat(scheme, F.lit("://"), authority)
    if mode == "prefix":
        return F.when(h.rlike(_SCHEME + "//"), h).otherwise(
            F.concat(root, F.lit("/"), F.regexp_replace(h, "^/+", "")))
    bpath = F.regexp_extract(b, _PATH, 1)
    rpath = F.regexp_extract(h, _REF_PATH, 1)
    rtail = F.regexp_extract(h, _REF_TAIL, 1)

    def join_path(segs: Column) -> Column:
        p = F.array_join(remove_dot_segments(segs), "/")
        return F.when(p == "", F.lit("/")).otherwise(p)

    abs_path = join_path(F.split(rpath, "/"))
    base_dir = F.split(F.regexp_replace(bpath, "[^/]*$", ""), "/")
    merged = F.concat(F.slice(base_dir, 1, F.greatest(F.size(base_dir) - 1, F.lit(0))), F.split(rpath, "/"))
    n = F.size(merged)
    merged = F.filter(merged, lambda x, i: (i == 0) | (i == n - 1) | (x != ""))
    rel_path = join_path(merged)
    with_slash = F.when(rel_path.startswith("/"), rel_path).otherwise(F.concat(F.lit("/"), rel_path))
    return (
        F.when(href.isNull(), F.lit(None).cast("string"))
        .when(h == "", b)
        .when(h.rlike(_SCHEME), h)
        .when(h.startswith("//"), F.concat(scheme, F.lit(":"), h))
        .when(h.startswith("/"), F.concat(root, F.when(abs_path.startswith("/"), abs_path)
                                          .otherwise(F.concat(F.lit("/"), abs_path)), rtail))
        .when(h.startswith("?"), F.concat(root, bpath, h))
        .when(h.startswith("#"), F.concat(F.substring_index(b, "#", 1), h))
        .otherwise(F.concat(root, with_slash, rtail))
    )


def seed_page_urls(seeds: DataFrame, first: int, last: int, template_col: str = "template",
                   page_size: int | None = None, first_page_col: str | None = None) -> DataFrame:
    """One listing URL per seed and page number from ``first`` to ``last``.

    The seed's template takes the page number, or the offset
    ``(page - 1) * page_size`` when a page size is given, through
    ``format_string`` (``%d``).  With ``first_page_col`` page 1 uses that
    column's URL instead, for shops whose first page has its own address.
    """
    pages = seeds.select("*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("page_no"))
    value = f"(page_no - 1) * {int(page_size)}" if page_size else "page_no"
    url = F.expr(f"format_string(`{template_col}`, {value})")
    if first_page_col is not None:
        url = F.when((F.col("page_no") == 1) & F.col(first_page_col).isNotNull(), F.col(first_page_col)).otherwise(url)
    return pages.withColumn("url", url)


def form_encode(c: Column) -> Column:
    """Form-encode text the way ``quote_plus`` does (space as '+', '~' kept, '*' encoded)."""
    encoded = F.url_encode(c)
    return F.replace(F.replace(encoded, F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))


def key_lookup_urls(keys: DataFrame, template: str, key_col: str = "key", encode: bool = True) -> DataFrame:
    """A search or product URL per key: ``template`` with ``{key}`` replaced, form-encoded or raw."""
    value = form_encode(F.col(key_col)) if encode else F.col(key_col)
    prefix, _, suffix = template.partition("{key}")
    return keys.withColumn("url", F.concat(F.lit(prefix), value, F.lit(suffix)))
