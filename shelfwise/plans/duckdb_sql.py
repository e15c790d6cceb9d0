"""Reference SQL (DuckDB dialect) for the feed, catalog and report jobs.

Each constant states, over the raw tables registered as views under their
own names, what the job of the same name returns.  The SQL shares no code
with the Spark jobs; tests run both and compare rows.
"""

from __future__ import annotations

from shelfwise.functions.text import CSV_NULL_TOKENS

# Unicode whitespace as Python's str.strip() sees it, in RE2 syntax.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in CSV_NULL_TOKENS)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _blank(x: str) -> str:
    return f"regexp_matches({x}, '^{_WS}*$')"


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({_TOKENS}))"


def _csv(x: str) -> str:
    return f"(CASE WHEN {_missing(x)} THEN NULL ELSE {x} END)"


def _norm_sku(x: str) -> str:
    up = f"upper({_strip(x)})"
    v = f"(CASE WHEN {up} IN ('', 'N/A', 'NAN', 'NONE') THEN NULL ELSE replace({up}, ' ', '') END)"
    return f"coalesce(nullif(regexp_extract({v}, 'SN[0-9]+[A-Z0-9-]*'), ''), {v})"


def _norm_image(x: str) -> str:
    t = _strip(x)
    return (f"(CASE WHEN {t} IS NULL OR upper({t}) IN ('', 'N/A', 'NONE', 'NAN') THEN NULL "
            f"WHEN starts_with({t}, '//') THEN 'https:' || {t} ELSE {t} END)")


def _collapse(x: str) -> str:
    return _strip(f"regexp_replace({x}, '{_WS}+', ' ', 'g')")


_BAKE_FEEDS = "(SELECT feed_name FROM feed_sources WHERE family = 'bakeware')"
_WARE_FEEDS = "(SELECT feed_name FROM feed_sources WHERE family = 'tableware')"

NORMALIZE_FEED_KEYS_SQL = f"""
SELECT raw_key, {_norm_sku('raw_key')} AS norm_key
FROM (SELECT DISTINCT sku AS raw_key FROM (SELECT sku FROM feed_records UNION ALL SELECT sku FROM bake_master)
      WHERE sku IS NOT NULL)
"""

NORMALIZE_IMAGE_LINKS_SQL = f"""
SELECT file_path, row_ord, {_norm_image('image_link')} AS image FROM feed_records
"""

BEST_RECORD_PER_KEY_SQL = f"""
WITH r AS (
  SELECT f.*, s.source_rank, {_norm_sku('f.sku')} AS key
  FROM feed_records f JOIN feed_sources s USING (feed_name) WHERE s.family = 'bakeware'),
w AS (
  SELECT *, row_number() OVER (PARTITION BY key
      ORDER BY ({_norm_image('image_link')} IS NULL), source_rank, file_path, row_ord) AS rn
  FROM r WHERE key IS NOT NULL)
SELECT key, file_path, row_ord, feed_name, image_link, name FROM w WHERE rn = 1
"""

FIRST_RECORD_PER_KEY_SQL = f"""
WITH r AS (
  SELECT *, nullif({_strip('manufacturer')}, '') AS key FROM feed_records
  WHERE feed_name IN ('dishhall', 'platewise', 'servestock')),
w AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY file_path, row_ord) AS rn FROM r WHERE key IS NOT NULL)
SELECT key, file_path, row_ord, feed_name, name, image_link, material, color FROM w WHERE rn = 1
"""

PREFER_SOURCE_PER_KEY_SQL = """
WITH w AS (
  SELECT sku AS key, file_path, row_ord, source,
         row_number() OVER (PARTITION BY sku
             ORDER BY (NOT coalesce(contains(source, 'pastryloft'), false)), row_ord, file_path) AS rn
  FROM feed_records WHERE feed_name = 'addon_search' AND sku IS NOT NULL)
SELECT key, file_path, row_ord, source FROM w WHERE rn = 1
"""

MISSING_KEYS_SQL = f"""
WITH fk AS (
  SELECT DISTINCT {_norm_sku('sku')} AS k FROM feed_records
  WHERE feed_name IN {_BAKE_FEEDS} AND feed_name <> 'addon_search'),
mk AS (SELECT {_norm_sku('sku')} AS k FROM bake_master)
SELECT k AS key, count(*) AS master_rows FROM mk
WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM fk WHERE k IS NOT NULL)
GROUP BY k
"""

SEARCH_WORKLIST_SQL = f"""
WITH m AS ({MISSING_KEYS_SQL}),
k AS (SELECT key, row_number() OVER (ORDER BY key) AS rank FROM m ORDER BY key LIMIT 120),
shops(shop, host) AS (VALUES ('pastryloft', 'pastryloft.example.com'),
                             ('moldworks', 'shop.moldworks.example.com'),
                             ('bakemart', 'bakemart.example.com'))
SELECT key, shop, 'https://' || host || '/search?q=' || replace(url_encode(key), '%20', '+') AS url,
       CAST(rank AS INTEGER) AS rank
FROM k, shops
"""

MATCH_SUMMARY_SQL = f"""
WITH fk AS (SELECT DISTINCT {_norm_sku('sku')} AS k FROM feed_records WHERE feed_name IN {_BAKE_FEEDS}),
fkn AS (SELECT k FROM fk WHERE k IS NOT NULL),
mk AS (SELECT {_norm_sku('sku')} AS k FROM bake_master),
tk AS (SELECT DISTINCT k FROM mk WHERE k IS NOT NULL)
SELECT
  (SELECT count(*) FROM mk) AS total_rows,
  (SELECT count(*) FROM mk WHERE k IN (SELECT k FROM fkn)) AS matched_rows,
  (SELECT count(*) FROM mk WHERE k IS NULL OR k NOT IN (SELECT k FROM fkn)) AS unmatched_rows,
  (SELECT count(*) FROM fkn) AS existing_keys,
  (SELECT count(*) FROM tk) AS target_keys,
  (SELECT count(*) FROM tk WHERE k NOT IN (SELECT k FROM fkn)) AS missing_keys
"""

_BAKE_MASTER_COLS = ["row_id", "sku", "product_name", "brand", "category", "image_link", "overview", "length",
                     "width", "height", "volume", "diameter", "color", "material", "ean_code", "pattern",
                     "barcode", "product_url", "source"]
_BAKE_TARGETS = _BAKE_MASTER_COLS[5:]

FILL_BLANK_CELLS_SQL = "SELECT row_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR {_blank(c)} THEN 'n/a' ELSE {c} END AS {c}" for c in _BAKE_MASTER_COLS[1:]
) + " FROM bake_master"


def _bake_value(c: str) -> str:
    return _norm_image(c) if c == "image_link" else _csv(c)


ENRICH_BAKEWARE_CATALOG_SQL = f"""
WITH r AS (
  SELECT f.*, s.source_rank, {_norm_sku('f.sku')} AS key
  FROM feed_records f JOIN feed_sources s USING (feed_name) WHERE s.family = 'bakeware'),
w AS (
  SELECT *, row_number() OVER (PARTITION BY key
      ORDER BY ({_norm_image('image_link')} IS NULL), source_rank, file_path, row_ord) AS rn
  FROM r WHERE key IS NOT NULL),
win AS (SELECT key, {", ".join(f"{_bake_value(c)} AS w_{c}" for c in _BAKE_TARGETS)} FROM w WHERE rn = 1),
m AS (SELECT *, {_norm_sku('sku')} AS mkey FROM bake_master)
SELECT m.row_id,
  {", ".join(f"{_csv('m.' + c)} AS {c}" for c in _BAKE_MASTER_COLS[1:5])},
  {", ".join(f"CASE WHEN win.key IS NOT NULL AND {_missing('m.' + c)} THEN win.w_{c} ELSE {_csv('m.' + c)} END AS {c}"
             for c in _BAKE_TARGETS)}
FROM m LEFT JOIN win ON m.mkey = win.key
"""

_WARE_MASTER_COLS = ["row_id", "item_no", "mfr_catalog_no", "group_name", "item_description", "image_link",
                     "overview", "length", "width", "height", "capacity", "volume", "diameter", "color",
                     "material", "ean_code", "barcode", "pattern", "features", "shape", "edge_style"]
_WARE_TARGETS = {"image_link": "image_link", "overview": "overview", "length": "length", "width": "width",
                 "height": "height", "capacity": "capacity_value", "diameter": "diameter", "color": "color",
                 "material": "material", "ean_code": "ean_code", "barcode": "upc_barcode", "pattern": "pattern"}

_WARE_WINNERS = f"""
r AS (
  SELECT *, nullif({_strip(_csv('coalesce(manufacturer, mfr)'))}, '') AS key,
         coalesce(volume_capacity, capacity) AS capacity_value
  FROM feed_records WHERE feed_name IN {_WARE_FEEDS}),
w AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY file_path, row_ord) AS rn FROM r WHERE key IS NOT NULL),
win AS (SELECT key, {", ".join(f"{_csv(f)} AS w_{m}" for m, f in _WARE_TARGETS.items())} FROM w WHERE rn = 1),
m AS (SELECT *, nullif({_strip(_csv('mfr_catalog_no'))}, '') AS mkey FROM ware_master)
"""

ENRICH_TABLEWARE_CATALOG_SQL = f"""
WITH {_WARE_WINNERS}
SELECT m.row_id, {_csv('m.item_no')} AS item_no, m.mkey AS mfr_catalog_no,
  {_csv('m.group_name')} AS group_name, {_csv('m.item_description')} AS item_description,
  {", ".join(
      (f"CASE WHEN win.key IS NOT NULL AND ({_missing('m.' + c)} OR {_blank('m.' + c)}) THEN win.w_{c} "
       f"ELSE {_csv('m.' + c)} END AS {c}") if c in _WARE_TARGETS else f"{_csv('m.' + c)} AS {c}"
      for c in _WARE_MASTER_COLS[5:])}
FROM m LEFT JOIN win ON m.mkey = win.key
"""

COLUMN_FILL_COUNTS_SQL = f"""
WITH {_WARE_WINNERS},
j AS (SELECT * FROM m JOIN win ON m.mkey = win.key)
{" UNION ALL ".join(
    f"SELECT '{c}' AS target, count(*) FILTER (WHERE NOT {_missing('w_' + c)}) AS available, "
    f"count(*) FILTER (WHERE NOT {_missing('w_' + c)} AND ({_missing(c)} OR {_blank(c)})) AS filled FROM j"
    for c in _WARE_TARGETS)}
"""

DETECT_KEY_COLUMN_SQL = """
SELECT feed_name,
  coalesce(list_filter(columns, lambda c: contains(upper(c), 'MFR') OR contains(upper(c), 'SKU')
       OR contains(upper(c), 'MODEL') OR contains(upper(c), 'CODE') OR contains(upper(c), '型號'))[1], columns[1])
  AS detected
FROM feed_sources
"""

DISTINCT_KEYS_UNION_SQL = f"""
WITH k AS (
  SELECT feed_name, {_norm_sku('sku')} AS key FROM feed_records WHERE feed_name IN {_BAKE_FEEDS}
  UNION ALL SELECT feed_name, {_norm_sku('sku')} FROM snapshot_records)
SELECT key, count(DISTINCT feed_name) AS sources FROM k WHERE key IS NOT NULL GROUP BY key
"""

CSV_SAFE_TEXT_SQL = f"""
SELECT file_path, row_ord,
  coalesce(nullif(replace({_collapse('name')}, '"', ''''), ''), 'N/A') AS name,
  coalesce(nullif(replace({_collapse('overview')}, '"', ''''), ''), 'N/A') AS overview
FROM feed_records
"""

TRUNCATE_OVERVIEWS_SQL = f"""
SELECT file_path, row_ord,
  CASE WHEN length({_collapse('overview')}) > 500 THEN substring({_collapse('overview')}, 1, 500) || '...'
       ELSE {_collapse('overview')} END AS overview_short
FROM feed_records
"""

_WARRANTY = r"([0-9]+)(\s*)((?:[Yy][Ee][Aa][Rr]|[Mm][Oo][Nn][Tt][Hh])[Ss]?)(\s+)[Ww][Aa][Rr][Rr][Aa][Nn][Tt][Yy]"

WARRANTY_PHRASES_SQL = f"""
SELECT file_path, row_ord,
  CASE WHEN regexp_matches(overview, '{_WARRANTY}') THEN
    regexp_extract(overview, '{_WARRANTY}', 1) || regexp_extract(overview, '{_WARRANTY}', 2)
    || upper(substring(regexp_extract(overview, '{_WARRANTY}', 3), 1, 1))
    || lower(substring(regexp_extract(overview, '{_WARRANTY}', 3), 2))
    || regexp_extract(overview, '{_WARRANTY}', 4) || 'Warranty' END AS warranty
FROM feed_records
"""

IMAGE_FILE_NAMES_SQL = f"""
SELECT file_path, row_ord,
  CASE WHEN image_link IS NULL OR image_link = '' OR upper({_strip('image_link')}) IN ('N/A', 'NONE', 'NAN') THEN NULL
       ELSE regexp_extract(image_link, '([^/]*)$', 1) END AS file_name
FROM feed_records
"""

_DIMS = r"(?i)([0-9]+(?:\.[0-9]+)?)\s*x\s*([0-9]+(?:\.[0-9]+)?)\s*x\s*([0-9]+(?:\.[0-9]+)?)\s*cm"
_CM = r"(?i)([0-9]+(?:\.[0-9]+)?)\s*cm"
_CAP = r"(?i)([0-9]+(?:\.[0-9]+)?(?:\s*[0-9]+/[0-9]+)?)\s*(cl|ml|oz|fl\s*oz)"

MEASURES_FROM_NAMES_SQL = f"""
SELECT file_path, row_ord,
  nullif(regexp_extract(name, '{_DIMS}', 1), '') || ' cm' AS length,
  nullif(regexp_extract(name, '{_DIMS}', 2), '') || ' cm' AS width,
  nullif(regexp_extract(name, '{_DIMS}', 3), '') || ' cm' AS height,
  CASE WHEN diameter IS NULL OR diameter IN ('', 'N/A', 'nan')
       THEN nullif(regexp_extract(name, '{_CM}', 1), '') || ' cm' ELSE diameter END AS diameter,
  nullif(regexp_extract(name, '{_CAP}', 1), '') || ' ' || regexp_extract(name, '{_CAP}', 2) AS capacity
FROM feed_records
"""

STACK_FEEDS_SQL = f"""
SELECT f.feed_name, s.family, s.source_rank, f.file_path, f.row_ord,
  nullif({_strip(f"CASE s.key_column WHEN 'sku' THEN {_csv('f.sku')} WHEN 'manufacturer' THEN {_csv('f.manufacturer')} "
                 f"WHEN 'mfr' THEN {_csv('f.mfr')} END")}, '') AS key,
  {", ".join(f"{_csv('f.' + c)} AS {c}" for c in ["name", "image_link", "overview", "length", "width", "height", "diameter"])},
  coalesce({_csv('f.volume_capacity')}, {_csv('f.capacity')}, {_csv('f.volume')}) AS capacity,
  {", ".join(f"{_csv('f.' + c)} AS {c}" for c in ["material", "color", "pattern", "ean_code", "barcode", "product_url"])}
FROM feed_records f LEFT JOIN feed_sources s USING (feed_name)
"""

_KEY_VALUE = "CASE s.key_column WHEN 'sku' THEN f.sku WHEN 'manufacturer' THEN f.manufacturer WHEN 'mfr' THEN f.mfr END"

QUARANTINE_UNINFORMATIVE_RECORDS_SQL = f"""
WITH k AS (SELECT f.*, {_KEY_VALUE} AS kv FROM feed_records f LEFT JOIN feed_sources s USING (feed_name)),
flag AS (SELECT *, coalesce(NOT ({_missing('kv')} OR {_blank('kv')}) OR NOT ({_missing('image_link')} OR {_blank('image_link')}), false) AS kept FROM k)
SELECT file_path, row_ord, feed_name, kept, CASE WHEN kept THEN NULL ELSE 'no_key_no_image' END AS reason FROM flag
"""

SOURCE_SUMMARY_SQL = f"""
WITH k AS (
  SELECT f.feed_name, {_KEY_VALUE} AS kv FROM feed_records f LEFT JOIN feed_sources s USING (feed_name)),
u AS (SELECT feed_name, CASE WHEN kv IS NOT NULL AND {_strip('kv')} <> '' AND kv <> 'N/A' THEN kv END AS kv FROM k)
SELECT feed_name, count(*) AS rows, count(DISTINCT kv) AS distinct_keys FROM u GROUP BY ROLLUP (feed_name)
"""

SOURCE_STATUS_SQL = """
WITH c AS (SELECT feed_name, count(*) AS n FROM feed_records GROUP BY feed_name),
o AS (SELECT DISTINCT feed_name FROM crawl_runs WHERE output_exists),
e AS (
  SELECT s.feed_name, coalesce(c.n, 0) AS rows,
    CASE WHEN coalesce(c.n, 0) > 0 THEN 'working' WHEN o.feed_name IS NOT NULL THEN 'empty' ELSE 'missing' END AS status
  FROM feed_sources s LEFT JOIN c USING (feed_name) LEFT JOIN o ON o.feed_name = s.feed_name WHERE s.expected)
SELECT feed_name, status, rows, CAST(NULL AS BIGINT) AS working_feeds FROM e
UNION ALL
SELECT 'TOTAL', NULL, coalesce(sum(rows), 0), count(*) FILTER (WHERE status = 'working') FROM e
"""

RUN_SUMMARY_SQL = """
WITH l AS (
  SELECT run_id, feed_name, rows, bytes, seconds,
    CASE WHEN output_exists AND coalesce(readable, false) THEN 'SUCCESS'
         WHEN output_exists THEN 'ERROR'
         WHEN contains(coalesce(log, ''), 'ERROR') OR contains(coalesce(log, ''), 'Exception') THEN 'FAILED'
         ELSE 'NO OUTPUT' END AS outcome
  FROM crawl_runs)
SELECT run_id, feed_name, outcome,
  sum(rows) OVER () AS total_rows, sum(bytes) OVER () AS total_bytes, sum(seconds) OVER () AS total_seconds,
  bool_and(outcome = 'SUCCESS') OVER () AS all_passed
FROM l
"""

COMPLETION_RATE_SQL = f"""
WITH c AS (
  SELECT feed_name, count(*) AS rows,
    count(*) FILTER (WHERE NOT {_missing('image_link')} AND NOT {_blank('image_link')}) AS populated
  FROM feed_records GROUP BY feed_name)
SELECT feed_name, populated, rows - populated AS empty,
  CAST(round(CAST(populated AS DECIMAL(18, 6)) * 100 / rows, 1) AS DOUBLE) AS pct
FROM c
"""

_USABLE = (f"coalesce(NOT lower({_strip('image_link')}) IN ('', 'n/a', 'nan', 'none', 'null', 'not found') "
           f"AND (starts_with({_strip('image_link')}, 'http') OR starts_with({_strip('image_link')}, '//')), false)")

IMAGE_COVERAGE_SQL = f"""
SELECT 'feed_records' AS table_name, feed_name, count(*) AS rows, count(*) FILTER (WHERE {_USABLE}) AS with_image
FROM feed_records GROUP BY feed_name
UNION ALL
SELECT 'bake_master', NULL, count(*), count(*) FILTER (WHERE {_USABLE}) FROM bake_master
UNION ALL
SELECT 'ware_master', NULL, count(*), count(*) FILTER (WHERE {_USABLE}) FROM ware_master
"""

PAGE_DIAGNOSTICS_SQL = """
SELECT page_id, site, status, coalesce(length(html), 0) AS n_chars,
  coalesce(contains(lower(html), 'captcha') OR contains(lower(html), 'robot'), false) AS blocked,
  coalesce(contains(html, 'window.__') OR contains(html, '__NEXT_DATA__') OR length(html) < 1000, true) AS shell,
  coalesce(contains(lower(html), 'product'), false) AS has_product
FROM web_pages
"""

ROUTE_BY_STATUS_SQL = """
SELECT page_id, url, status,
  CASE WHEN status = 200 THEN 'extract'
       WHEN status IN (408, 429, 500, 502, 503, 504, 522, 524) THEN 'retry'
       WHEN status >= 400 THEN 'failed' ELSE 'skip' END AS route
FROM web_pages
"""

RESUME_FROM_OFFSET_SQL = """
SELECT row_id, rank() OVER (ORDER BY row_id) AS pos, rank() OVER (ORDER BY row_id) > 2150 AS processed
FROM ware_master
"""

# Numbered listing URLs per stored category up to one past its highest stored page, with outcome.
LISTING_PAGE_SEEDS_SQL = r"""
WITH latest AS (
  SELECT url, arg_max(status, (fetched_at, page_id)) AS status
  FROM web_pages GROUP BY url
),
cats AS (
  SELECT DISTINCT url AS category_url, regexp_replace(url, '/$', '') AS base
  FROM latest
  WHERE regexp_matches(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '^/c/[^/]+/?$')
),
numbered AS (
  SELECT DISTINCT regexp_extract(url, '^(.*)/page/(\d+)/$', 1) AS base,
         TRY_CAST(regexp_extract(url, '^(.*)/page/(\d+)/$', 2) AS BIGINT) AS n
  FROM latest WHERE regexp_extract(url, '^(.*)/page/(\d+)/$', 1) <> ''
),
paged AS (
  SELECT base, max(n) AS max_n
  FROM (SELECT base, n, row_number() OVER (PARTITION BY base ORDER BY n) AS nth FROM numbered WHERE n >= 2)
  WHERE n = nth + 1 GROUP BY base
),
seeds AS (
  SELECT c.category_url, c.base, s.page_no
  FROM cats c LEFT JOIN paged p USING (base),
       LATERAL (SELECT unnest(generate_series(1, coalesce(p.max_n, 1) + 1)) AS page_no) s
)
SELECT category_url, CAST(page_no AS INTEGER) AS page_no,
       CASE WHEN page_no = 1 THEN category_url ELSE base || '/page/' || page_no || '/' END AS url,
       CASE WHEN l.status IS NULL THEN 'not_stored' WHEN l.status = 200 THEN 'ok' ELSE 'failed' END AS outcome
FROM seeds s
LEFT JOIN latest l ON l.url = CASE WHEN s.page_no = 1 THEN s.category_url ELSE s.base || '/page/' || s.page_no || '/' END
"""

# One row per item of each stored JSON search payload: data if non-empty, else products.
EXTRACT_API_PRODUCTS_SQL = r"""
WITH payloads AS (
  SELECT page_id, html FROM web_pages
  WHERE status = 200 AND html IS NOT NULL AND regexp_matches(html, '^\s*\{') AND json_valid(html)
),
arrays AS (
  SELECT page_id,
         CASE WHEN json_type(html, '$.data') = 'ARRAY' AND json_array_length(html, '$.data') > 0
              THEN json_extract(html, '$.data') ELSE json_extract(html, '$.products') END AS arr
  FROM payloads
),
items AS (
  SELECT page_id, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS pos, arr
  FROM arrays WHERE json_type(arr) = 'ARRAY'
),
fields AS (
  SELECT page_id, pos, json_extract(arr, '$[' || pos || ']') AS item FROM items
)
SELECT page_id, CAST(pos AS INTEGER) AS pos,
       coalesce(nullif(json_extract_string(item, '$.name'), ''), nullif(json_extract_string(item, '$.title'), '')) AS name,
       CASE WHEN img LIKE '//%' THEN 'https:' || img ELSE img END AS image,
       coalesce(nullif(json_extract_string(item, '$.url'), ''), nullif(json_extract_string(item, '$.pdp_url'), '')) AS url,
       coalesce(nullif(json_extract_string(item, '$.description'), ''),
                nullif(json_extract_string(item, '$.category'), '')) AS description
FROM (
  SELECT *, coalesce(nullif(json_extract_string(item, '$.image_uri'), ''), nullif(json_extract_string(item, '$.image'), ''),
                     nullif(json_extract_string(item, '$.image_url'), '')) AS img
  FROM fields
)
"""

# Product id, stock text, price and category from the first data-layer item with product detail.
EXTRACT_DATALAYER_SQL = r"""
WITH pages AS (
  SELECT page_id, '[' || regexp_extract(html, '(?s)var dlObjects=\[(.*?)\];', 1) || ']' AS arr
  FROM web_pages
  WHERE status = 200 AND html IS NOT NULL AND NOT regexp_matches(html, '^\s*\{')
    AND regexp_matches(html, '(?s)var dlObjects=\[(.*?)\];')
),
valid AS (SELECT * FROM pages WHERE json_valid(arr) AND json_type(arr) = 'ARRAY'),
items AS (
  SELECT page_id, pos, json_extract(arr, '$[' || pos || '].ecommerce.detail.products[0]') AS p
  FROM (SELECT page_id, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS pos FROM valid)
),
firsts AS (
  SELECT page_id, arg_min(p, pos) AS p FROM items WHERE p IS NOT NULL AND json_type(p) <> 'NULL' GROUP BY page_id
)
SELECT page_id, json_extract_string(p, '$.id') AS id, json_extract_string(p, '$.dimension4') AS dimension4,
       json_extract_string(p, '$.price') AS price, json_extract_string(p, '$.category') AS category,
       coalesce(contains(json_extract_string(p, '$.dimension4'), 'In stock'), false) AS in_stock
FROM firsts
"""

# Feed rows of the snapshot shops, plus each snapshot row once for shops with a failed fetch.
SNAPSHOT_FALLBACK_SQL = r"""
WITH failed AS (
  SELECT DISTINCT site AS feed_name FROM web_pages
  WHERE site IN ('pastryloft', 'bakemart') AND (
    status >= 400
    OR (status = 200 AND (html IS NULL OR html = ''))
    OR (status = 200 AND regexp_matches(html, '^\s*\{') AND (
        NOT json_valid(html)
        OR (coalesce(CASE WHEN json_type(html, '$.data') = 'ARRAY' THEN json_array_length(html, '$.data') END, 0) = 0
            AND coalesce(CASE WHEN json_type(html, '$.products') = 'ARRAY' THEN json_array_length(html, '$.products') END, 0) = 0)))
  )
)
SELECT feed_name, 'feed' AS origin, file_path || '#' || CAST(row_ord AS VARCHAR) AS record_ref,
       sku, name, image_link, product_url
FROM feed_records WHERE feed_name IN ('pastryloft', 'bakemart')
UNION ALL
SELECT feed_name, 'snapshot', 'snapshot#' || CAST(snapshot_id AS VARCHAR), sku, name, image_link, product_url
FROM snapshot_records WHERE feed_name IN (SELECT feed_name FROM failed)
"""

# Rows written per feed CSV: every feed that has rows.
WRITE_FEED_FILES_SQL = "SELECT feed_name, count(*) AS rows FROM feed_records GROUP BY feed_name"

# Records written as JSON Lines per feed.
WRITE_JSON_RECORDS_SQL = "SELECT feed_name, count(*) AS records FROM snapshot_records GROUP BY feed_name"

# Rows saved per group workbook of the tableware master (null is its own group).
WRITE_GROUP_WORKBOOKS_SQL = "SELECT group_name, count(*) AS rows FROM ware_master GROUP BY group_name"

# Per site: fetches, blocked pages, script-rendered shells and pages mentioning products.
PAGE_DIAGNOSTICS_BY_SITE_SQL = f"""
SELECT site, count(*) AS pages, count(*) FILTER (WHERE blocked) AS blocked,
       count(*) FILTER (WHERE shell) AS shells, count(*) FILTER (WHERE has_product) AS with_product
FROM ({PAGE_DIAGNOSTICS_SQL}) GROUP BY site
"""
