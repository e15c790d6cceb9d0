"""Consolidated attributes and duplicate catalog rows against plain versions on the stored tables."""

from __future__ import annotations

from collections import Counter, defaultdict

from conftest import write_tables
from pyspark.sql import functions as F

from shelfwise.functions.text import CSV_NULL_TOKENS
from shelfwise.plans import feeds, products

NO_VALUE = {t.lower() for t in CSV_NULL_TOKENS}


def test_attributes_are_those_most_feeds_agree_on(spark, sf0001, table_dir):
    """The stored feeds agree, so every third row gets a made-up colour in one of two spellings."""
    rows = spark.read.parquet(f"{sf0001}/feed_records.parquet")
    other = F.when(F.col("row_ord") % 2 == 0, "Teal").otherwise("TEAL ")
    rows.withColumn("color", F.when(F.col("row_ord") % 3 == 0, other).otherwise(F.col("color"))).write.parquet(f"{table_dir}/feed_records.parquet")
    spark.read.parquet(f"{sf0001}/feed_sources.parquet").write.parquet(f"{table_dir}/feed_sources.parquet")
    spelt, carriers = defaultdict(Counter), defaultdict(set)
    for r in feeds.keyed_rows(spark, table_dir).filter("key IS NOT NULL").collect():
        for a in products.ATTRIBUTES:
            value = (r[a] or "").strip()
            if value.lower() not in NO_VALUE | {"not found"}:
                spelt[r.family, r.key, a, value.lower()][value] += 1
                carriers[r.family, r.key, a, value.lower()].add(r.feed_name)
    choices = defaultdict(list)
    for (*product, folded), names in carriers.items():
        counts = spelt[*product, folded]
        choices[tuple(product)].append((-len(names), -counts.total(), folded, min(counts, key=lambda v: (-counts[v], v)), names))
    want = {(*product, min(c)[3], -min(c)[0], len(set().union(*[x[4] for x in c])), len(c)) for product, c in choices.items()}
    got = products.consolidate_product_attributes(spark, table_dir, table_dir)
    assert {tuple(r) for r in got.collect()} == want and any(w[-1] > 1 for w in want)
    written = spark.read.parquet(f"{table_dir}/products")
    assert written.count() == len({w[:2] for w in want})


def test_duplicate_master_rows(spark, table_dir):
    bake = [(3, "sn1 ", "Red", None), (1, "Brand SN1", " red", "a"), (2, "SN1", "N/A", "B"), (4, "SN2", "x", "y"), (5, "n/a", "x", "y"), (6, "N/A", "x", "z"), (7, None, "", ""), (8, None, "", "")]
    ware = [(1, "ab-1", "x"), (2, " AB-1 ", "X "), (3, "  ", "y"), (4, " ", "z")]
    write_tables(spark, table_dir, bake_master=(bake, "row_id long, sku string, color string, brand string"),
                 ware_master=(ware, "row_id long, mfr_catalog_no string, material string"))
    got = sorted(map(tuple, products.find_duplicate_master_rows(spark, table_dir).collect()))
    assert got == [("bakeware", "SN1", [1, 2, 3], ["brand"]), ("tableware", "AB-1", [1, 2], [])]
