"""Crawl jobs: product discovery, link traversal, landing pages and page profiling.

The crawl itself happened earlier; these jobs replay its decisions over the
stored pages.  Links come out of the DOM pass once per job, are exploded
to one row per link (a narrow step), and joined to the stored-URL set.
Only the small ``(url, fetched_at, page_id)`` projection is shuffled to
find each URL's latest fetch; page bodies never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions import dom
from shelfwise.functions.text import py_strip
from shelfwise.operators import feeds as feed_ops
from shelfwise.operators.dom_pass import dom_pass, json_profile_pass, probe_feature
from shelfwise.operators.links import breadth_first, cut_lineage, follow_chain
from shelfwise.operators.tables import union_by_name
from shelfwise.plans.pages import drop_query, drop_query_fragment, lower_host, page_links_table, url_host, url_path
from shelfwise.sources.tables import html_pages, is_json_body, latest_page_ids, read_table

# Category listing paths: /c/NAME, optionally with a trailing slash.
CATEGORY_PATH = r"^/c/[^/]+/?$"
# Home pages: scheme, host and a bare slash.
HOME_URL = r"^https://[^/]+/$"


def _web(spark, tables_dir, *cols):
    return read_table(spark, tables_dir, "web_pages").select(*cols)


def _latest(spark, tables_dir) -> DataFrame:
    """``(page_id, url, status)`` of each URL's latest fetch."""
    pages = _web(spark, tables_dir, "page_id", "url", "status", "fetched_at")
    return pages.join(latest_page_ids(pages).select("page_id"), "page_id", "left_semi").select("page_id", "url", "status")


def _page_links(spark, tables_dir, where=None, keep=("page_id", "url")) -> DataFrame:
    """One row per a-with-href of status-200 HTML pages: page columns, pos, href, abs, cls, rel.

    The common case (no page filter, page id and url kept) reads the shared
    link table, so the pages are parsed once for all link jobs.
    """
    if where is None and set(keep) <= {"page_id", "url"}:
        return page_links_table(spark, tables_dir).select(*keep, "pos", "href", "abs", "cls", "rel")
    pages = html_pages(_web(spark, tables_dir, "page_id", "url", "html", "status", *[k for k in keep if k not in ("page_id", "url")]))
    if where is not None:
        pages = pages.filter(where)
    feats = dom_pass(pages, ["links"], keep=keep)
    return feats.select(*keep, F.posexplode("links").alias("pos", "l")).select(
        *keep, F.col("pos").cast("int").alias("pos"), "l.href", "l.abs", "l.cls", "l.rel"
    )


def _usable_href(href):
    t = py_strip(href)
    return (t != "") & ~t.startswith("javascript:")


# -- product discovery ---------------------------------------------------------------
def product_links(spark: SparkSession, tables_dir: str, cap: int = 200, marker: str = "/product/") -> DataFrame:
    """Distinct product links per page: the first ``cap`` by position, then repeats removed.

    The per-page cap is the crawler's link budget per listing page.  All work
    is per page on the link array, so it never shuffles.
    """
    pages = html_pages(_web(spark, tables_dir, "page_id", "url", "html", "status"))
    feats = dom_pass(pages, ["links"])
    indexed = F.transform("links", lambda l, i: F.struct(
        i.alias("pos"), drop_query_fragment(l["abs"]).alias("u"), l["href"].alias("href")))
    wanted = F.filter(indexed, lambda x: _usable_href(x["href"]) & x["u"].contains(marker))
    capped = F.slice(wanted, 1, cap)
    first = F.filter(capped, lambda x, i: ~F.exists(F.slice(capped, 1, i), lambda y: y["u"] == x["u"]))
    return feats.select("page_id", F.explode(first).alias("x")).select(
        "page_id", F.col("x.u").alias("dst_url"), F.col("x.pos").cast("int").alias("pos")
    )


def links_in_allowed_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links whose host is a listed shop host (``www.`` dropped) or one of its subdomains.

    The host list is the feed manifest (one row per shop), matched in-row as
    a literal array, so no join is needed.
    """
    manifest = feed_ops.read_manifest(read_table(spark, tables_dir, "feed_sources"))
    allowed = [
        (f.feed_name, f.host[4:] if f.host.startswith("www.") else f.host)
        for f in manifest if f.host
    ]
    hosts = F.array(*[F.struct(F.lit(n).alias("site"), F.lit(h.lower()).alias("host")) for n, h in allowed])
    links = _page_links(spark, tables_dir, keep=("page_id", "url"))
    host = F.lower(url_host(F.col("abs")))
    match = F.filter(hosts, lambda a: (host == a["host"]) | host.endswith(F.concat(F.lit("."), a["host"])))
    best = F.array_sort(match, lambda a, b: F.length(b["host"]) - F.length(a["host"]))
    return links.select("page_id", "pos", F.col("abs").alias("dst_url"), F.get(best, 0)["site"].alias("site")).filter(
        F.col("site").isNotNull()
    )


def frontier_urls(spark: SparkSession, tables_dir: str, marker: str = "/product/") -> DataFrame:
    """Linked product URLs with no stored fetch, and how many pages link to each."""
    links = _page_links(spark, tables_dir).filter(F.col("href").contains(marker) & F.col("abs").isNotNull())
    linked = links.select("page_id", drop_query_fragment(F.col("abs")).alias("url")).groupBy("url").agg(
        F.count_distinct("page_id").alias("referrers")
    )
    stored = _web(spark, tables_dir, "url").distinct()
    return linked.join(stored, "url", "left_anti").select("url", F.col("referrers").cast("bigint"))


def carry_listing_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each linked product page with the category and card title of the first card pointing to it."""
    pages = html_pages(_web(spark, tables_dir, "page_id", "url", "html", "status", "fetched_at"))
    listings = pages.filter(url_path(F.col("url")).startswith("/c/"))
    cards = dom_pass(listings, ["link_cards"], keep=("page_id", "url", "fetched_at"))
    cards = cards.select("page_id", "url", "fetched_at", F.posexplode("link_cards").alias("pos", "c")).filter(
        F.col("c.href").contains("/product/")
    )
    category = F.regexp_extract(url_path(F.col("url")), r"^/c/([^/]*)", 1)
    first = cards.select(
        drop_query(F.col("c.abs")).alias("product_url"),
        F.struct("fetched_at", "page_id", "pos").alias("o"),
        F.struct(category.alias("category"), F.col("c.title").alias("card_title")).alias("v"),
    ).groupBy("product_url").agg(F.min_by("v", "o").alias("v"))
    # the name comes from the latest fetch of each product page, when that fetch is a status-200 page
    fetches = _web(spark, tables_dir, "page_id", "url", "status", "fetched_at")
    latest = latest_page_ids(fetches)
    # parsed where they lie; only the short names are joined
    products = html_pages(_web(spark, tables_dir, "page_id", "url", "html", "status")).filter(
        F.col("url").contains("/product/"))
    h1 = dom_pass(products, ["h1"], keep=("page_id", "url")).join(latest.select("page_id"), "page_id", "left_semi")
    # rows only for product URLs with at least one status-200 fetch
    stored_ok = fetches.filter(F.col("status") == 200).select(F.col("url").alias("product_url")).distinct()
    return (
        first.join(stored_ok, "product_url")
        .join(h1.select(F.col("url").alias("product_url"), F.col("h1")), "product_url", "left")
        .select("product_url", "v.category", "v.card_title", F.coalesce("h1", "v.card_title").alias("name"))
    )


# -- traversal ---------------------------------------------------------------------------
def follow_next_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Walk each category's rel=next chain from its first page until no stored next page remains."""
    latest = _latest(spark, tables_dir)
    ok_latest = latest.filter(F.col("status") == 200)
    links = _page_links(spark, tables_dir).join(ok_latest.select("page_id"), "page_id", "left_semi")
    first_next = links.filter(F.col("rel") == "next").groupBy("url").agg(F.min_by("abs", "pos").alias("next_url"))
    valid = first_next.join(ok_latest.select(F.col("url").alias("next_url")), "next_url", "left_semi")
    starts = latest.filter(url_path(F.col("url")).rlike(CATEGORY_PATH) & ~F.col("url").contains("/page/")).select(
        F.col("url").alias("start_url")
    ).distinct()
    walked = follow_chain(starts, valid)
    return walked.select("start_url", "url", F.col("step").cast("int"))


def category_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category pages reachable from each home page (fewest hops) and the products they list."""
    latest = _latest(spark, tables_dir)
    stored = latest.select(F.col("url").alias("dst")).distinct()
    ok_latest = latest.filter(F.col("status") == 200)
    # one DOM pass; the link table is written once and read by every round
    links = cut_lineage(_page_links(spark, tables_dir).join(ok_latest.select("page_id"), "page_id", "left_semi")
                 .select("url", "abs"))
    cat_edges = (
        links.filter(url_path(F.col("abs")).startswith("/c/") & (F.lower(url_host("abs")) == F.lower(url_host("url"))))
        .select(F.col("url").alias("src"), F.col("abs").alias("dst"))
        .join(stored, "dst", "left_semi")
        .distinct()
    )
    seeds = latest.filter(F.col("url").rlike(HOME_URL)).select(F.col("url").alias("seed"), F.col("url").alias("node"))
    expand = ok_latest.select(F.col("url").alias("node"))
    # links are followed only within the seed's host
    seed_host = F.lower(url_host(F.col("seed")))
    reached = breadth_first(seeds, cat_edges, expand)
    reached = reached.filter(F.lower(url_host(F.col("node"))) == seed_host)
    cats = reached.select("seed", F.col("node").alias("url"), "depth")
    prods = (
        links.filter(drop_query(F.col("abs")).contains("/product/"))
        .select(F.col("url").alias("src"), drop_query(F.col("abs")).alias("purl"))
        .join(cats.withColumnRenamed("url", "src"), "src")
        .groupBy("seed", "purl").agg((F.min("depth") + 1).alias("depth"))
    )
    return cats.select(F.col("seed").alias("seed_url"), "url", F.lit("category").alias("kind"), F.col("depth").cast("int")).unionByName(
        prods.select(F.col("seed").alias("seed_url"), F.col("purl").alias("url"), F.lit("product").alias("kind"), F.col("depth").cast("int"))
    )


def traverse_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-depth walk: home pages, their category links, then those pages' product links."""
    latest = _latest(spark, tables_dir)
    ok_latest = latest.filter(F.col("status") == 200)
    sites = _web(spark, tables_dir, "page_id", "site")
    level0 = ok_latest.filter(F.col("url").rlike(HOME_URL)).join(sites, "page_id").select("page_id", "url", "site")
    links = _page_links(spark, tables_dir).join(ok_latest.select("page_id"), "page_id", "left_semi")
    l1 = (
        links.filter(F.coalesce(F.array_contains(F.split("cls", r"\s+"), "product-link"), F.lit(False)))
        .filter(url_path(F.col("abs")).startswith("/c/"))
        .join(level0.select("page_id", "site"), "page_id")
        .groupBy(F.col("abs").alias("url")).agg(F.min("site").alias("site"))
    )
    l1_pages = ok_latest.join(l1, "url").select("page_id", "site")
    l2 = (
        links.filter(F.col("href").contains("/product/"))
        .join(l1_pages, "page_id")
        .groupBy(drop_query(F.col("abs")).alias("url")).agg(F.min("site").alias("site"))
    )
    return (
        level0.select("url", F.lit(0).alias("level"), "site").distinct()
        .unionByName(l1.select("url", F.lit(1).alias("level"), "site"))
        .unionByName(l2.select("url", F.lit(2).alias("level"), "site"))
    )


def pages_until_empty(spark: SparkSession, tables_dir: str, last_page: int = 861, marker: str = "/product/") -> DataFrame:
    """Numbered listing pages of each category in order, up to the first without product links.

    Page numbers come from the stored URLs themselves, so no page list is
    generated; a page counts when it is stored with status 200 and links to
    a product, and the run stops at the first number that does not count.
    """
    latest = _latest(spark, tables_dir)
    cats = latest.filter(url_path(F.col("url")).rlike(CATEGORY_PATH)).select(
        F.col("url").alias("category_url"), F.regexp_replace("url", "/$", "").alias("base")
    ).distinct()
    paged = latest.select(
        "page_id", "url", "status",
        F.regexp_extract("url", r"^(.*)/page/(\d+)/$", 1).alias("base"),
        F.regexp_extract("url", r"^(.*)/page/(\d+)/$", 2).alias("n"),
    ).filter(F.col("base") != "")
    numbered = (
        paged.join(cats, "base").select("category_url", F.col("n").try_cast("int").alias("page_no"), "page_id", "url", "status")
        .filter((F.col("page_no") >= 2) & (F.col("page_no") <= last_page))
        .unionByName(cats.join(latest.withColumnRenamed("url", "category_url"), "category_url").select(
            "category_url", F.lit(1).alias("page_no"), "page_id", F.col("category_url").alias("url"), "status"))
    )
    links = _page_links(spark, tables_dir).filter(F.col("href").contains(marker))
    counts = links.groupBy("page_id").agg(F.count_distinct(drop_query(F.col("abs"))).alias("links"))
    counted = numbered.filter(F.col("status") == 200).join(counts, "page_id")
    w = Window.partitionBy("category_url").orderBy("page_no")
    return (
        counted.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == F.col("page_no"))
        .select("category_url", F.col("page_no").cast("int"), "url", F.col("links").cast("bigint"))
    )


# How the shops link their listings, where it isn't by next-page links.
LISTING_RULES = {"ovenmark": "numbered", "traypoint": "numbered", "pastryloft": "numbered", "cuphouse": "categories"}


def discover_product_pages(spark: SparkSession, tables_dir: str, rules: dict = LISTING_RULES) -> DataFrame:
    """Every shop's product URLs, found on the listing pages that its way of linking leads to.

    ``listings`` counts the listing URLs that link to a product, ``stored``
    says whether a good fetch of it exists.
    """
    shops = [f.feed_name for f in feed_ops.read_manifest(read_table(spark, tables_dir, "feed_sources")) if f.host]
    reached = {
        "numbered": pages_until_empty(spark, tables_dir),
        "categories": category_closure(spark, tables_dir).filter("kind = 'category'"),
        "next": follow_next_links(spark, tables_dir),
    }
    listings = union_by_name([df.select("url", F.lit(rule).alias("rule")).distinct() for rule, df in reached.items()])
    rule_of = F.coalesce(*[F.when(F.col("site") == s, F.lit(r)) for s, r in rules.items()], F.lit("next"))
    pages = _web(spark, tables_dir, "page_id", "site", "url", "status", "fetched_at").filter(F.col("site").isin(shops))
    latest = pages.groupBy("site", "url").agg(
        F.max_by(F.struct("page_id", "status"), F.struct("fetched_at", "page_id")).alias("last"))
    latest = latest.filter("last.status = 200").select("site", "url", "last.page_id", rule_of.alias("rule"))
    listings = latest.join(listings, ["url", "rule"]).select("site", "page_id", F.col("url").alias("listing"))

    links = _page_links(spark, tables_dir, keep=("page_id",)).filter(F.col("href").contains("/product/") & F.col("abs").isNotNull())
    found = links.select("page_id", lower_host(drop_query_fragment(F.col("abs"))).alias("product_url")).join(listings, "page_id")
    found = found.groupBy("site", "product_url").agg(F.count_distinct("listing").alias("listings"))
    stored = _web(spark, tables_dir, "url", "status").filter("status = 200").select(
        lower_host(drop_query_fragment(F.col("url"))).alias("product_url")).distinct().withColumn("stored", F.lit(True))
    return found.join(stored, "product_url", "left").select(
        "site", "product_url", "listings", F.coalesce("stored", F.lit(False)).alias("stored"))


def delisted_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product that a listing page ever linked to, and whether its shop has dropped it since.

    A product is delisted when no current listing links to it any more, or when
    its own page is gone (404 or 410). Only fetches that hold product links
    count as listings, so blocked and empty pages delist nothing.
    """
    columns = ["page_id", "site", "url", "status", "fetched_at", "html"]
    pages = read_table(spark, tables_dir, "web_pages").select(*columns).unionByName(
        read_table(spark, tables_dir, "shop_pages").select(*columns))
    at = F.struct("fetched_at", "page_id")
    last = cut_lineage(pages.groupBy(lower_host(F.col("url")).alias("url")).agg(F.max_by("status", at).alias("page_status")), "last_status")

    listings = html_pages(pages).filter(~F.col("url").contains("/product/") & ~F.col("url").contains("/search"))
    links = F.filter("links", lambda l: l["href"].contains("/product/") & l["abs"].isNotNull())
    products = F.array_distinct(F.transform(links, lambda l: lower_host(drop_query_fragment(l["abs"]))))
    listings = dom_pass(listings, ["links"], keep=("page_id", "site", "url", "fetched_at")).select(
        "page_id", "site", lower_host(F.col("url")).alias("url"), "fetched_at", products.alias("products")).filter(F.size("products") > 0)
    listings = cut_lineage(listings, "listing_fetches")

    gone = F.col("page_status").isin(404, 410)
    current = listings.groupBy("site", "url").agg(F.max(at)["page_id"].alias("page_id")).join(last.filter(gone), "url", "left_anti")
    listed = listings.join(current.select("page_id", F.lit(True).alias("current")), "page_id", "left").select(
        "site", "fetched_at", "current", F.explode("products").alias("product_url"))
    listed = listed.groupBy("site", "product_url").agg(
        F.max("fetched_at").alias("last_listed_at"), F.coalesce(F.bool_or("current"), F.lit(False)).alias("listed_now"))
    return listed.join(last.withColumnRenamed("url", "product_url"), "product_url", "left").select(
        "site", "product_url", "last_listed_at", "listed_now", "page_status",
        (~F.col("listed_now") | F.coalesce(gone, F.lit(False))).alias("delisted"))


def resolve_landing_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stored search, the product page to read: itself if it landed, else its first result."""
    latest = _latest(spark, tables_dir)
    searches = html_pages(_web(spark, tables_dir, "page_id", "url", "final_url", "html", "status")).filter(
        F.col("url").contains("/search?")
    )
    feats = dom_pass(searches, ["has_wp_image", "search_target"], keep=("page_id", "url", "final_url")).join(
        latest.select("page_id"), "page_id", "left_semi")
    landed = F.coalesce(~F.col("final_url").contains("search") & F.col("has_wp_image"), F.lit(False))
    target = F.when(landed, F.col("final_url")).otherwise(F.col("search_target"))
    resolved = feats.select(F.col("url").alias("search_url"), target.alias("landing_url"), landed.alias("landed")).filter(
        F.col("landing_url").isNotNull()
    )
    ok_urls = _web(spark, tables_dir, "url", "status").filter(F.col("status") == 200).select(
        F.col("url").alias("landing_url")).distinct().withColumn("stored", F.lit(True))
    return resolved.join(ok_urls, "landing_url", "left").select(
        "search_url", "landing_url", "landed", F.coalesce("stored", F.lit(False)).alias("stored")
    )


# -- vocabulary and profiles --------------------------------------------------------------
def class_vocabulary(spark: SparkSession, tables_dir: str, n: int = 20, tokens=("product", "item")) -> DataFrame:
    """The first ``n`` distinct CSS class names (code-point order) mentioning product or item."""
    pages = _web(spark, tables_dir, "page_id", "url", "html").filter(F.col("html").isNotNull())
    feats = dom_pass(pages, ["classes"])
    names = feats.select("page_id", F.explode("classes").alias("c")).select(
        "page_id", F.explode(F.split(F.col("c"), r"(?U)[\s\x1c-\x1f]+")).alias("class_name")
    ).filter(F.col("class_name") != "")
    low = F.lower("class_name")
    hits = names.filter(F.exists(F.array(*[F.lit(t) for t in tokens]), lambda t: low.contains(t)))
    counts = hits.groupBy("class_name").agg(F.count_distinct("page_id").cast("bigint").alias("pages"))
    return counts.orderBy(F.col("class_name").cast("binary")).limit(n)


def first_categories(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` distinct category URLs met in comment JSON, in fetch and page order."""
    pages = html_pages(_web(spark, tables_dir, "page_id", "url", "html", "status", "fetched_at"))
    feats = dom_pass(pages, ["comment_objects"], keep=("page_id", "fetched_at"))
    objs = feats.select("page_id", "fetched_at", F.posexplode("comment_objects").alias("ord", "o"))
    firsts = objs.groupBy(F.col("o.abs").alias("url")).agg(
        F.min_by("o.name", F.struct("fetched_at", "page_id", "ord")).alias("name"),
        F.min(F.struct("fetched_at", "page_id", "ord")).alias("o"),
    ).filter(F.col("url").isNotNull())
    top = firsts.orderBy("o").limit(n)
    return top.select(F.row_number().over(Window.orderBy("o")).cast("int").alias("rank"), "url", "name")


# Candidate selector rules compared across sites: name -> (steps, what to read).
SELECTOR_RULES = {
    "h1.product_title": ((dom.Step("h1", classes=("product_title",)),), "text"),
    "span.sku": ((dom.Step("span", classes=("sku",)),), "text"),
    "table tr th": ((dom.Step("table"), dom.Step("tr"), dom.Step("th")), "text"),
    "dl dt": ((dom.Step("dl"), dom.Step("dt")), "text"),
    "meta[property=og:image]": ((dom.Step("meta", attrs=(("property", "=", "og:image"),)),), "attr:content"),
    "script[type=application/ld+json]": ((dom.Step("script", attrs=(("type", "=", "application/ld+json"),)),), "text"),
}


def selector_coverage(spark: SparkSession, tables_dir: str, rules: dict = SELECTOR_RULES) -> DataFrame:
    """Per site and candidate rule: product pages matched and the first page's sample."""
    pages = html_pages(_web(spark, tables_dir, "page_id", "url", "html", "status", "site")).filter(
        F.col("url").contains("/product/")
    )
    feats = [probe_feature(f"r{i}", steps, what) for i, (steps, what) in enumerate(rules.values())]
    probed = dom_pass(pages, feats, keep=("page_id", "site"))
    per_rule = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"r{i}.found").alias("found"), F.col(f"r{i}.sample").alias("sample"))
        for i, name in enumerate(rules)
    ])
    long = probed.select("page_id", "site", F.explode(per_rule).alias("p"))
    found = F.col("p.found")
    return long.groupBy("site", F.col("p.rule").alias("rule")).agg(
        F.count_if(found).cast("bigint").alias("matched"),
        F.substring(F.min_by(F.when(found, F.col("p.sample")), F.when(found, F.col("page_id"))), 1, 60).alias("sample"),
    )


def json_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key paths, document counts, largest arrays and parse failures of embedded JSON per site."""
    web = _web(spark, tables_dir, "page_id", "url", "html", "status", "site")
    html_docs = dom_pass(html_pages(web), ["ldjson_profile"], keep=("page_id", "site")).select(
        "site", F.explode("ldjson_profile").alias("profile")
    )
    bodies = web.filter((F.col("status") == 200) & is_json_body(F.col("html"))).withColumnRenamed("html", "body")
    api_docs = json_profile_pass(bodies, keep=("page_id", "site")).select("site", "profile")
    docs = html_docs.unionByName(api_docs)
    paths = docs.filter("profile.valid").select("site", F.explode("profile.paths").alias("p")).groupBy(
        "site", F.col("p.path").alias("path")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("docs"), F.max("p.max_array").cast("bigint").alias("max_array"))
    invalid = docs.groupBy("site").agg(
        F.lit("#invalid").alias("path"),
        F.count_if(~F.col("profile.valid")).cast("bigint").alias("docs"),
        F.lit(None).cast("bigint").alias("max_array"),
    )
    return paths.unionByName(invalid)


def snapshot_fallback(spark: SparkSession, tables_dir: str, shops=("pastryloft", "bakemart")) -> DataFrame:
    """A shop's feed rows, plus its saved snapshot rows once if any of its fetches failed."""
    web = _web(spark, tables_dir, "site", "status", "html").filter(F.col("site").isin(list(shops)))
    html = F.col("html")
    api = is_json_body(html)
    parsed = F.from_json(html, "struct<data:array<string>,products:array<string>>")
    empty_lists = (F.size(F.coalesce(parsed["data"], F.array())) == 0) & (
        F.size(F.coalesce(parsed["products"], F.array())) == 0)
    bad = (
        (F.col("status") >= 400)
        | ((F.col("status") == 200) & (html.isNull() | (html == "")))
        | ((F.col("status") == 200) & api & (F.try_parse_json(html).isNull() | empty_lists))
    )
    failed = web.groupBy("site").agg(F.bool_or(F.coalesce(bad, F.lit(False))).alias("failed")).filter("failed")
    feeds = read_table(spark, tables_dir, "feed_records").filter(F.col("feed_name").isin(list(shops))).select(
        "feed_name", F.lit("feed").alias("origin"),
        F.concat(F.col("file_path"), F.lit("#"), F.col("row_ord").cast("string")).alias("record_ref"),
        "sku", "name", "image_link", "product_url",
    )
    # one row per failing shop, at most len(shops) rows
    snaps = read_table(spark, tables_dir, "snapshot_records").filter(F.col("feed_name").isin(list(shops))).join(
        F.broadcast(failed.select(F.col("site").alias("feed_name"))), "feed_name", "left_semi"
    ).select(
        "feed_name", F.lit("snapshot").alias("origin"),
        F.concat(F.lit("snapshot#"), F.col("snapshot_id").cast("string")).alias("record_ref"),
        "sku", "name", "image_link", "product_url",
    )
    return feeds.unionByName(snaps)


def listing_page_seeds(spark: SparkSession, tables_dir: str, last_page: int | None = None) -> DataFrame:
    """Numbered listing URLs of every stored category, each marked with its stored outcome.

    Page 1 is the category URL itself and page ``n`` is ``<category>/page/n/``;
    the range runs to ``last_page``, or by default to one past the last page up to
    which all are stored (the next page a crawl would request). A stray URL with a
    huge page number adds no seeds.
    ``outcome`` is ``ok``, ``failed`` (latest fetch not status 200) or ``not_stored``.
    """
    from shelfwise.functions.urls import seed_page_urls

    latest = _latest(spark, tables_dir)
    paged = latest.select(
        F.regexp_extract("url", r"^(.*)/page/(\d+)/$", 1).alias("base"),
        F.regexp_extract("url", r"^(.*)/page/(\d+)/$", 2).alias("n"),
    ).filter(F.col("base") != "").select("base", F.col("n").try_cast("bigint").alias("n")).filter("n >= 2").distinct()
    # in an unbroken run from page 2 on, the k-th page is number k + 1
    nth = F.row_number().over(Window.partitionBy("base").orderBy("n"))
    paged = paged.withColumn("nth", nth).filter("n = nth + 1").groupBy("base").agg(F.max("nth").alias("more"))
    cats = latest.filter(url_path(F.col("url")).rlike(CATEGORY_PATH)).select(
        F.col("url").alias("category_url"), F.regexp_replace("url", "/$", "").alias("base")).distinct()
    cats = cats.join(paged, "base", "left").select(
        "category_url", F.concat(F.col("base"), F.lit("/page/%d/")).alias("template"),
        (F.coalesce("more", F.lit(0)) + 1).alias("max_n"))
    if last_page is None:
        seeds = cats.select("*", F.explode(F.sequence(F.lit(1), F.col("max_n") + 1)).alias("page_no")).withColumn(
            "url", F.when(F.col("page_no") == 1, F.col("category_url")).otherwise(
                F.expr("format_string(template, page_no)")))
    else:
        seeds = seed_page_urls(cats, 1, last_page, "template", first_page_col="category_url")
    outcome = F.when(F.col("status").isNull(), F.lit("not_stored")).when(F.col("status") == 200, F.lit("ok")).otherwise(
        F.lit("failed"))
    return seeds.join(latest.select("url", "status"), "url", "left").select(
        "category_url", F.col("page_no").cast("int"), "url", outcome.alias("outcome"))
