"""Reading the stored tables: pages, feeds, sources, masters, runs, snapshots.

Every reader takes the folder holding ``<name>.parquet`` and returns a lazy
DataFrame; callers select columns and filters so the Parquet scan prunes
and pushes them down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "web_pages", "feed_records", "feed_sources", "bake_master", "ware_master",
    "crawl_runs", "snapshot_records",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def html_pages(pages: DataFrame) -> DataFrame:
    """Status-200 fetches with an HTML body (not a JSON payload)."""
    return pages.filter(
        (F.col("status") == 200) & F.col("html").isNotNull() & ~is_json_body(F.col("html"))
    )


def is_json_body(c):
    """The body, trimmed, starts with '{' (a stored JSON payload)."""
    return c.rlike(r"(?U)^[\s\x1c-\x1f]*\{")


def ok_pages(pages: DataFrame) -> DataFrame:
    """Status-200 fetches with a non-null body."""
    return pages.filter((F.col("status") == 200) & F.col("html").isNotNull())


def latest_page_ids(pages: DataFrame) -> DataFrame:
    """``(url, page_id)`` of the latest fetch of each URL (by fetched_at, then page_id).

    Computed from three narrow columns with a partial aggregate, so the page
    bodies are never shuffled; join the result to already-extracted features.
    """
    return pages.groupBy("url").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )
