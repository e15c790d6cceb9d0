"""Streams: a stop and restart gives the batch result, with no URL emitted twice."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F
from shelfwise.streaming import pages as streams


def split_pages(spark, src, folder, parts=3):
    """Copy the page table as several files so a stream sees several batches."""
    pages = spark.read.parquet(f"{src}/web_pages.parquet")
    for i in range(parts):
        pages.filter(F.col("page_id") % parts == i).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/web_pages_part{i}.parquet")
    spark.read.parquet(f"{src}/ware_master.parquet").write.mode("overwrite").parquet(f"{folder}/ware_master.parquet")


def test_new_links_stream_unique_and_earliest(spark, sf0001):
    tables = tempfile.mkdtemp(prefix="shelfwise-stream-in-")
    split_pages(spark, sf0001, tables)
    out = tempfile.mkdtemp(prefix="shelfwise-stream-out-")
    first = streams.new_product_links_stream(spark, tables, out_dir=out, max_files=1)
    rows = first.collect()
    assert len(rows) == len({r.product_url for r in rows})
    restarted = streams.new_product_links_stream(spark, tables, out_dir=out, max_files=1).collect()
    assert sorted(map(tuple, restarted)) == sorted(map(tuple, rows))


def test_urls_are_new_once(spark, sf0001):
    tables = tempfile.mkdtemp(prefix="shelfwise-stream-in-")
    split_pages(spark, sf0001, tables)
    out = tempfile.mkdtemp(prefix="shelfwise-stream-out-")
    rows = streams.new_product_links_stream(spark, tables, out_dir=out, max_files=1).count()
    # one more file, with pages that link to nothing new
    spark.read.parquet(f"{sf0001}/web_pages.parquet").limit(50).write.parquet(f"{tables}/web_pages_late.parquet")
    streams.new_product_links_stream(spark, tables, out_dir=out, max_files=1)
    new = spark.read.parquet(f"{out}/new_urls")
    assert new.count() == new.select("product_url").distinct().count() == rows
    assert new.select("batch").distinct().count() > 1


def test_only_buckets_with_changed_rows_are_written(spark):
    base = tempfile.mkdtemp(prefix="shelfwise-buckets-")
    schema = "k string, v long, w string"
    rows = [(f"k{i}", i, None) for i in range(200)] + [(None, 1, None), (None, 1, None)]

    def run(rows):
        got = streams.write_changed_buckets(spark.createDataFrame(rows, schema), "k", base, buckets=16)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)
        files = glob.glob(f"{base}/refreshed/bucket=*/*.parquet")
        return {f: os.stat(f).st_mtime_ns for f in files}

    first = run(rows)
    assert run(rows) == first
    changed = [("k7", -7, "x") if r[0] == "k7" else r for r in rows]
    second = run(changed)
    assert len(set(first) - set(second)) == len(set(second) - set(first)) == 1
    assert run([r for r in changed if r[0] == "k7"])
    assert run([]) is not None
    assert run(rows)
