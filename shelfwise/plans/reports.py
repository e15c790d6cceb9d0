"""Reports: feed volumes, source and run status, coverage and table profiles.

Each report is one aggregation pass (partial aggregates, so map-side
combine absorbs hot feeds or sites); totals are computed as a separate
one-row aggregate and attached with a broadcast of that single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import is_csv_missing, is_usable_image_url, is_whitespace_only, py_strip
from shelfwise.operators import feeds as ops
from shelfwise.session import work_dir
from shelfwise.sources.tables import read_table

# HTTP statuses worth fetching again later.
RETRY_STATUSES = [408, 429, 500, 502, 503, 504, 522, 524]


def _attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row (a broadcast of that single row)."""
    return df.join(F.broadcast(totals.withColumn("_one", F.lit(1))), F.lit(1) == F.col("_one")).drop("_one")


def source_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct raw keys per feed, plus a total row (feed_name null).

    A ``rollup`` gives the per-feed rows and the grand total in one pass; the
    total's distinct count spans all feeds.
    """
    manifest = ops.read_manifest(read_table(spark, tables_dir, "feed_sources"))
    feeds = read_table(spark, tables_dir, "feed_records")
    key = ops.key_column_value(manifest)
    usable = key.isNotNull() & (py_strip(key) != "") & (key != "N/A")
    keyed = feeds.select("feed_name", F.when(usable, key).alias("_key"))
    return keyed.rollup("feed_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("_key").cast("bigint").alias("distinct_keys"),
    )


def source_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each expected feed working, empty or missing, with a TOTAL row."""
    expected = read_table(spark, tables_dir, "feed_sources").filter("expected").select("feed_name")
    counts = read_table(spark, tables_dir, "feed_records").groupBy("feed_name").agg(F.count(F.lit(1)).alias("n"))
    with_output = (
        read_table(spark, tables_dir, "crawl_runs").filter("output_exists")
        .select("feed_name").distinct().withColumn("_out", F.lit(True))
    )
    rows = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    per_feed = expected.join(counts, "feed_name", "left").join(with_output, "feed_name", "left").select(
        "feed_name",
        F.when(rows > 0, "working").when(F.col("_out").isNotNull(), "empty").otherwise("missing").alias("status"),
        rows.alias("rows"),
        F.lit(None).cast("bigint").alias("working_feeds"),
    )
    total = per_feed.agg(
        F.lit("TOTAL").alias("feed_name"),
        F.lit(None).cast("string").alias("status"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(F.col("status") == "working").cast("bigint").alias("working_feeds"),
    )
    return per_feed.unionByName(total)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each crawl run SUCCESS, ERROR, FAILED or NO OUTPUT, with totals on every row."""
    runs = read_table(spark, tables_dir, "crawl_runs")
    log = F.coalesce(F.col("log"), F.lit(""))
    outcome = (
        F.when(F.col("output_exists") & F.coalesce(F.col("readable"), F.lit(False)), "SUCCESS")
        .when(F.col("output_exists"), "ERROR")
        .when(log.contains("ERROR") | log.contains("Exception"), "FAILED")
        .otherwise("NO OUTPUT")
    )
    labelled = runs.select("run_id", "feed_name", outcome.alias("outcome"), "rows", "bytes", "seconds")
    totals = labelled.agg(
        F.sum("rows").cast("bigint").alias("total_rows"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.sum("seconds").cast("double").alias("total_seconds"),
        F.coalesce(F.bool_and(F.col("outcome") == "SUCCESS"), F.lit(True)).alias("all_passed"),
    )
    return _attach_totals(labelled.select("run_id", "feed_name", "outcome"), totals)


def completion_rate(spark: SparkSession, tables_dir: str, column: str = "image_link") -> DataFrame:
    """Populated and empty rows of a feed column per feed, and the populated percentage."""
    c = F.col(column)
    populated = ~is_csv_missing(c) & ~is_whitespace_only(c)
    agg = read_table(spark, tables_dir, "feed_records").groupBy("feed_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(populated).alias("populated")
    )
    pct = F.round((F.col("populated") * 100).cast("decimal(38,6)") / F.col("rows"), 1).cast("double")
    return agg.select(
        "feed_name",
        F.col("populated").cast("bigint"),
        (F.col("rows") - F.col("populated")).cast("bigint").alias("empty"),
        F.when(F.col("rows") > 0, pct).alias("pct"),
    )


def image_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and rows with a usable image link, per feed and for each master catalog."""
    def counts(df, table, by_feed):
        g = df.groupBy("feed_name") if by_feed else df.groupBy()
        out = g.agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(is_usable_image_url(F.col("image_link"))).cast("bigint").alias("with_image"),
        )
        if not by_feed:
            out = out.withColumn("feed_name", F.lit(None).cast("string"))
        return out.select(F.lit(table).alias("table_name"), "feed_name", "rows", "with_image")

    return (
        counts(read_table(spark, tables_dir, "feed_records"), "feed_records", True)
        .unionByName(counts(read_table(spark, tables_dir, "bake_master"), "bake_master", False))
        .unionByName(counts(read_table(spark, tables_dir, "ware_master"), "ware_master", False))
    )


def table_profile(spark: SparkSession, tables_dir: str, table: str = "feed_records") -> DataFrame:
    """Per column: position, Spark type, row and non-null counts and a first sample value."""
    df = read_table(spark, tables_dir, table)
    order = F.struct("file_path", "row_ord") if {"file_path", "row_ord"} <= set(df.columns) else None
    aggs = [F.count(F.lit(1)).alias("_rows")]
    fields = df.schema.fields
    for i, f in enumerate(fields):
        text = F.col(f.name).cast("string")
        ok = text.isNotNull() & (text != "")
        aggs.append(F.count(F.col(f.name)).alias(f"n{i}"))
        key = F.when(ok, order if order is not None else F.lit(0))
        aggs.append(F.min_by(F.when(ok, text), key).alias(f"s{i}"))
    wide = df.agg(*aggs)
    parts = ", ".join(f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', n{i}, s{i}" for i, f in enumerate(fields))
    long = wide.selectExpr("_rows", f"stack({len(fields)}, {parts}) as (pos, column_name, type, non_null, sample)")
    return long.select(
        F.col("pos").cast("int"),
        "column_name",
        "type",
        F.col("_rows").cast("bigint").alias("rows"),
        F.col("non_null").cast("bigint"),
        F.coalesce(F.substring("sample", 1, 60), F.lit("[EMPTY]")).alias("sample"),
    )


def page_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag block pages, script-rendered shells and size for every stored fetch.

    Counts per site are the same columns aggregated; see :func:`page_diagnostics_by_site`.
    """
    pages = read_table(spark, tables_dir, "web_pages")
    html = F.col("html")
    low = F.lower(html)
    n = F.coalesce(F.length(html), F.lit(0)).cast("bigint")
    return pages.select(
        "page_id",
        "site",
        "status",
        n.alias("n_chars"),
        F.coalesce(low.contains("captcha") | low.contains("robot"), F.lit(False)).alias("blocked"),
        F.coalesce(html.contains("window.__") | html.contains("__NEXT_DATA__") | (n < 1000), F.lit(True)).alias("shell"),
        F.coalesce(low.contains("product"), F.lit(False)).alias("has_product"),
    )


def page_diagnostics_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: fetches, blocked pages, shells and pages mentioning products."""
    return page_diagnostics(spark, tables_dir).groupBy("site").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if("blocked").alias("blocked"),
        F.count_if("shell").alias("shells"),
        F.count_if("has_product").alias("with_product"),
    )


def route_by_status(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route every fetch to extract, retry, failed or skip by HTTP status.

    Failed fetches are written to a rejects table and retry URLs to a retry
    list; the routes are written once and both outputs read that copy.
    """
    pages = read_table(spark, tables_dir, "web_pages").select("page_id", "url", "status")
    s = F.col("status")
    route = (
        F.when(s == 200, "extract").when(s.isin(RETRY_STATUSES), "retry").when(s >= 400, "failed").otherwise("skip")
    )
    base = out_dir or work_dir(spark, "routes")
    routed = pages.select("page_id", "url", "status", route.alias("route"))
    routed.write.mode("overwrite").parquet(f"{base}/routes")
    routed = spark.read.parquet(f"{base}/routes")
    routed.filter(F.col("route") == "failed").write.mode("overwrite").parquet(f"{base}/rejects")
    routed.filter(F.col("route") == "retry").select("url").distinct().write.mode("overwrite").parquet(f"{base}/retry")
    return routed
