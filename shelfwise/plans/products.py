"""One view of each product across feeds and catalogs.

``consolidate_product_attributes`` lets the feeds vote on every attribute of a
product. ``find_duplicate_master_rows`` lists catalog rows that stand for one
product, with the columns to reconcile before they are merged.
``link_product_keys`` groups the keys under which feeds carry one product.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import CSV_NULL_TOKENS, normalize_sku, py_strip
from shelfwise.operators.links import cut_lineage, linked_groups
from shelfwise.plans.feeds import keyed_rows
from shelfwise.session import work_dir
from shelfwise.sources.tables import read_table

log = logging.getLogger("shelfwise")

ATTRIBUTES = ["material", "color", "pattern", "length", "width", "height", "diameter", "capacity", "ean_code", "barcode"]
NO_VALUE = sorted({t.lower() for t in CSV_NULL_TOKENS})


def stated(c: Column, *more: str) -> Column:
    """The trimmed value; null for blanks and, in any case, the missing tokens and those in ``more``."""
    text = py_strip(c)
    return F.when(~F.lower(text).isin(*NO_VALUE, *more), text)


def consolidate_product_attributes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per product and attribute, the value that most feeds agree on, its votes and how many values were to choose from.

    A feed has one vote for each value it carries, however often. Equal votes
    are decided by rows, then by the value. The consolidated catalog, one row
    per product with a column for each attribute, is written to ``out_dir``.
    """
    rows = keyed_rows(spark, tables_dir).filter("key IS NOT NULL")
    cells = F.array(*[F.struct(F.lit(a).alias("attribute"), stated(F.col(a), "not found").alias("value")) for a in ATTRIBUTES])
    cells = rows.select("family", "key", "feed_name", F.explode(cells).alias("cell")).select("family", "key", "feed_name", "cell.*")
    product = ["family", "key", "attribute"]
    # sets of feeds are as small as the feed list
    spelt = cells.filter("value IS NOT NULL").groupBy(*product, "value").agg(
        F.count("*").alias("rows"), F.collect_set("feed_name").alias("feeds"))
    values = spelt.groupBy(*product, F.lower("value").alias("folded")).agg(
        F.min_by("value", F.struct(-F.col("rows"), "value")).alias("value"), F.sum("rows").alias("rows"),
        F.array_distinct(F.flatten(F.collect_list("feeds"))).alias("feeds"))
    order = F.struct(-F.size("feeds"), -F.col("rows"), "folded")
    chosen = values.groupBy(*product).agg(
        F.min_by(F.struct("value", F.size("feeds").alias("votes")), order).alias("best"),
        F.size(F.array_distinct(F.flatten(F.collect_list("feeds")))).cast("bigint").alias("feeds"), F.count("*").alias("choices"))
    chosen = cut_lineage(chosen.select(*product, "best.value", F.col("best.votes").cast("bigint").alias("votes"), "feeds", "choices"), "attribute_votes")

    path = out_dir or work_dir(spark, "consolidated_catalog")
    one_of = [F.max(F.when(F.col("attribute") == a, F.col("value"))).alias(a) for a in ATTRIBUTES]
    chosen.groupBy("family", "key").agg(*one_of).write.parquet(f"{path}/products")
    log.info("consolidated catalog saved in %s/products", path)
    return chosen


def duplicate_rows(master: DataFrame, catalog: str, key: Column, key_column: str) -> DataFrame:
    """``catalog, key, row_ids, conflicts`` for every key on more than one row of ``master``."""
    others = sorted(c for c in master.columns if c not in ("row_id", key_column))
    # two different values exist where the least isn't the greatest
    value = lambda c: F.lower(stated(F.col(c)))
    differs = [F.when(F.min(value(c)) != F.max(value(c)), F.lit(c)) for c in others]
    grouped = master.withColumn("_key", F.when(stated(F.col(key_column)).isNotNull(), F.nullif(key, F.lit("")))).filter("_key IS NOT NULL").groupBy("_key")
    return grouped.agg(F.array_sort(F.collect_list("row_id")).alias("row_ids"), F.array_compact(F.array(*differs)).alias("conflicts")).filter(
        F.size("row_ids") > 1).select(F.lit(catalog).alias("catalog"), F.col("_key").alias("key"), "row_ids", "conflicts")


def find_duplicate_master_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of both master catalogs that share a product key, and the columns in which they disagree."""
    bake, ware = read_table(spark, tables_dir, "bake_master"), read_table(spark, tables_dir, "ware_master")
    return duplicate_rows(bake, "bakeware", normalize_sku(F.col("sku")), "sku").unionByName(
        duplicate_rows(ware, "tableware", F.upper(py_strip(F.col("mfr_catalog_no"))), "mfr_catalog_no"))


def link_product_keys(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every feed key with the main key of its product: keys whose rows share EANs stand for one product.

    The main key is the one on most rows, so a misspelt key finds the right
    master row through it. The mapping is written as a table.
    """
    # a narrow copy: finding keys, filtering and counting at once is too much code for Spark to compile
    keyed = cut_lineage(keyed_rows(spark, tables_dir).select("family", "key", "ean"), "feed_keys").filter("key IS NOT NULL")
    carried = cut_lineage(keyed.groupBy("family", "key", "ean").agg(F.count("*").alias("rows")), "keys_by_ean")
    node = F.struct("family", "key").alias("node")
    # an EAN under a single key links nothing
    shared = carried.filter("ean IS NOT NULL").groupBy("family", "ean").count().filter("count > 1")
    groups = linked_groups(carried.join(shared, ["family", "ean"], "left_semi").select(node, F.struct("family", "ean").alias("tie")))
    keys = carried.groupBy("family", "key").agg(F.sum("rows").alias("key_rows")).withColumn("node", node)
    keys = keys.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = keys.groupBy("root").agg(
        F.min_by("key", F.struct(-F.col("key_rows"), "key")).alias("main_key"), F.count("*").alias("group_keys"))
    path = f"{out_dir or work_dir(spark, 'product_keys')}/keys"
    keys.join(main, "root").select("family", "key", "main_key", "group_keys", "key_rows").write.parquet(path)
    return spark.read.parquet(path)
