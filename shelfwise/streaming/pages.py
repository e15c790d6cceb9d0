"""Structured Streaming jobs over arriving page fetches.

``new_product_links_stream`` keeps, per product URL, the earliest fetch
that links to it; ``resumable_refresh_stream`` keeps, per product page URL,
its latest fetch and refreshes the tableware master from it.  Both are
stateful streaming aggregations (state in the checkpoint), so rows that
arrive late still land on the right answer, and both write each
micro-batch's changed keys with ``foreachBatch`` into a folder named by the
batch id, overwriting it: a replayed batch rewrites the same folder, so
restarts neither lose nor duplicate results.  The final table is the
per-key reduction of all batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.dom_pass import dom_pass
from shelfwise.plans.pages import drop_query_fragment
from shelfwise.plans.refresh import DISHHALL_PRODUCT_URL, apply_refresh, header_specs, og_image
from shelfwise.session import work_dir
from shelfwise.sources.tables import read_table


# Page files read in one micro-batch.
FILES_PER_BATCH = 1000


def page_stream(spark: SparkSession, tables_dir: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """``web_pages`` read as a stream of files (schema taken from the stored table)."""
    files = f"{tables_dir.rstrip('/')}/web_pages*.parquet"
    schema = spark.read.parquet(files).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(files)


def _batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return write


def _run(query_df: DataFrame, write, checkpoint: str, once: bool = True):
    writer = query_df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    q = writer.trigger(availableNow=True).start() if once else writer.start()
    q.awaitTermination()
    return q


# -- first links -----------------------------------------------------------------------
def first_link_updates(pages: DataFrame, marker: str = "/product/") -> DataFrame:
    """Per resolved product URL, the earliest (fetched_at, page_id) linking to it, and whether this micro-batch met it first."""
    ok = pages.filter((F.col("status") == 200) & F.col("html").isNotNull())
    links = dom_pass(ok, ["links"], keep=("page_id", "url", "fetched_at"))
    found = links.select("page_id", "fetched_at", F.current_timestamp().alias("batch_time"), F.explode("links").alias("l"))
    return found.filter(F.col("l.href").contains(marker)).groupBy(drop_query_fragment(F.col("l.abs")).alias("product_url")).agg(
        F.min(F.struct("fetched_at", "page_id")).alias("first"),
        # the time is the same for a whole micro-batch, also when it is replayed
        (F.min("batch_time") == F.max("batch_time")).alias("new"),
    )


def _new_url_writer(base: str):
    """Write a batch's changed URLs under ``batches`` and those seen for the first time under ``new_urls``.

    The stream's state knows which URLs are new, so no batch reads what
    earlier ones wrote. A replayed batch rewrites its own folders, so it
    neither loses nor repeats a URL.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{base}/batches/batch={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        new = batch.sparkSession.read.schema(batch.schema).parquet(folder).filter("new")
        new.select("product_url", "first").write.mode("overwrite").parquet(f"{base}/new_urls/batch={batch_id}")

    return write


def new_product_links_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Each product URL once, with the first stored page that links to it, read as a stream.

    ``new_urls`` in the output folder receives each URL once, as it arrives.  A
    page that was fetched earlier may still arrive later, so the earliest page
    of each URL is kept apart, in ``batches``, and returned.
    """
    base = out_dir or work_dir(spark, "new_links_stream")
    _run(first_link_updates(page_stream(spark, tables_dir, max_files)), _new_url_writer(base), f"{base}/checkpoint")
    return first_links_table(spark, f"{base}/batches")


def first_links_table(spark: SparkSession, batches_dir: str) -> DataFrame:
    updates = spark.read.parquet(batches_dir)
    best = updates.groupBy("product_url").agg(F.min("first").alias("first"))
    return best.select("product_url", F.col("first.page_id").alias("first_page_id"),
                       F.col("first.fetched_at").alias("first_seen"))


# -- resumable refresh ----------------------------------------------------------------------
def latest_page_updates(pages: DataFrame, prefix: str = DISHHALL_PRODUCT_URL) -> DataFrame:
    """Per product page URL, its latest fetch with the specs read from it (null when not 200)."""
    shop = pages.filter(F.col("url").startswith(prefix))
    ok = shop.filter((F.col("status") == 200) & F.col("html").isNotNull())
    parsed = dom_pass(ok, ["spec_rows", "meta"], keep=("page_id", "url", "status", "fetched_at")).select(
        "page_id", "url", "status", "fetched_at",
        header_specs(F.col("spec_rows")).alias("specs"), og_image(F.col("meta")).alias("og_image"),
    )
    failed = shop.filter(~((F.col("status") == 200) & F.col("html").isNotNull())).select(
        "page_id", "url", "status", "fetched_at",
        F.lit(None).cast("map<string,string>").alias("specs"), F.lit(None).cast("string").alias("og_image"),
    )
    fetches = parsed.unionByName(failed)
    return fetches.groupBy("url").agg(
        F.max_by(F.struct("status", "specs", "og_image"), F.struct("fetched_at", "page_id")).alias("v"),
        F.max(F.struct("fetched_at", "page_id")).alias("at"),
    )


def latest_pages_table(spark: SparkSession, batches_dir: str) -> DataFrame:
    updates = spark.read.parquet(batches_dir)
    latest = updates.groupBy("url").agg(F.max_by("v", "at").alias("v"))
    return latest.filter(F.col("v.status") == 200).select(
        "url", F.lit(True).alias("found"), F.col("v.specs").alias("specs"), F.col("v.og_image").alias("og_image")
    )


# Parts of the refreshed master that are written on their own.
BUCKETS = 64


def write_changed_buckets(rows: DataFrame, key: str, base: str, buckets: int = BUCKETS) -> DataFrame:
    """Bring the table at ``base`` up to ``rows``, writing only the buckets of keys whose rows differ; returns the table.

    A digest of every bucket stands beside the table. It is written last, so
    buckets of a run that was stopped are written again by the next one.
    """
    spark = rows.sparkSession
    placed = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    digest = F.concat_ws(":", F.count("*"), F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]).cast("decimal(38,0)")))
    # one row a bucket
    present = {r.bucket: r.digest for r in placed.groupBy("bucket").agg(digest.alias("digest")).collect()}
    known, schema = f"{base}/digests", "bucket int, digest string, run timestamp"
    spark.createDataFrame([], schema).write.mode("append").parquet(known)
    last = spark.read.schema(schema).parquet(known).groupBy("bucket").agg(F.max_by("digest", "run").alias("digest"))
    seen = {r.bucket: r.digest for r in last.collect()}
    changed = [b for b, d in present.items() if seen.get(b) != d]
    if changed or not seen:
        placed.filter(F.col("bucket").isin(changed)).repartition("bucket").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{base}/refreshed")
        done = spark.createDataFrame([(b, present[b]) for b in changed], "bucket int, digest string")
        done.withColumn("run", F.current_timestamp()).write.mode("append").parquet(known)
    # a bucket whose keys have all gone keeps its old files
    return spark.read.schema(placed.schema).parquet(f"{base}/refreshed").filter(F.col("bucket").isin(list(present))).drop("bucket")


def resumable_refresh_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Refresh the tableware master from product pages read as a stream, resumable by checkpoint.

    Each run writes only the parts of the refreshed master in which a row changed.
    """
    base = out_dir or work_dir(spark, "refresh_stream")
    _run(latest_page_updates(page_stream(spark, tables_dir, max_files)), _batch_writer(f"{base}/batches"), f"{base}/checkpoint")
    master = read_table(spark, tables_dir, "ware_master")
    return write_changed_buckets(apply_refresh(master, latest_pages_table(spark, f"{base}/batches")), "mfr_catalog_no", base)
