"""A feed of the master cells that arriving product pages change.

Other systems take these small updates instead of the whole catalog. Spark's
keyed state holds, for each product page, the latest fetch and the values that
it gives the master. A fetch that is newer than the state moves it on, so a
page that arrives late changes nothing. Each step saves the cells that it
changes, in a folder named by the step, and a step that is repeated after a
stop writes the same folder again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfwise.operators.dom_pass import dom_pass
from shelfwise.plans.refresh import DISHHALL_PRODUCT_URL, REFRESH_FIELDS, header_specs, lookup_url, og_image
from shelfwise.session import work_dir
from shelfwise.sources.tables import read_table
from shelfwise.streaming.pages import FILES_PER_BATCH, _run, page_stream

#: What a fetch says: its time in microseconds, its id, and a JSON object of master columns and values.
_FETCH = "fetched bigint, page_id bigint, values string"
_MOVED = f"url string, {_FETCH}, before string"
#: A page that moved on: what it gives the master now and what it gave before.
MOVES = "url string, fetched bigint, page_id bigint, after map<string,string>, before map<string,string>"


def _newest(key: tuple, fetches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Move a page's state on to its newest fetch; one row if there is one newer than the state."""
    known = state.get if state.exists else (-(1 << 63), 0, "{}")
    newest = max([tuple(known), *(row for part in fetches for row in part[["fetched", "page_id", "values"]].itertuples(index=False, name=None))],
                 key=lambda fetch: fetch[:2])
    if newest[:2] != tuple(known)[:2]:
        newest = (int(newest[0]), int(newest[1]), newest[2])
        state.update(newest)
        yield pd.DataFrame([(key[0], *newest, known[2])], columns=["url", "fetched", "page_id", "values", "before"])


def page_moves(pages: DataFrame, prefix: str = DISHHALL_PRODUCT_URL) -> DataFrame:
    """Per step and product page with a newer fetch: the values that it gives the master, and those before it."""
    shop = pages.filter(F.col("url").startswith(prefix)).withColumn("fetched", F.unix_micros("fetched_at"))
    good = (F.col("status") == 200) & F.col("html").isNotNull()
    parsed = dom_pass(shop.filter(good), ["spec_rows", "meta"], keep=("page_id", "url", "fetched")).select(
        "url", "fetched", "page_id", header_specs(F.col("spec_rows")).alias("specs"), og_image(F.col("meta")).alias("image"))
    entry = lambda column, value: F.struct(F.lit(column).alias("column"), value.alias("value"))
    stated = [F.when(F.map_contains_key("specs", F.lit(label)), entry(column, F.element_at("specs", F.lit(label))))
              for column, label in REFRESH_FIELDS.items()]
    image = F.when(F.col("image").isNotNull(), entry("image_link", F.col("image")))
    values = F.to_json(F.map_from_entries(F.array_compact(F.array(image, *stated))))
    # a page that is gone gives no values, so the master's own ones hold again
    failed = shop.filter(~F.coalesce(good, F.lit(False))).select("url", "fetched", "page_id", F.lit("{}").alias("values"))
    fetches = parsed.select("url", "fetched", "page_id", values.alias("values")).unionByName(failed)
    moved = fetches.groupBy("url").applyInPandasWithState(_newest, _MOVED, _FETCH, "update", GroupStateTimeout.NoTimeout)
    given = lambda c: F.from_json(c, "map<string,string>")
    return moved.select("url", "fetched", "page_id", given("values").alias("after"), given("before").alias("before"))


def changed_cells(moves: DataFrame, master: DataFrame) -> DataFrame:
    """The master cells whose value differs before and after ``moves``."""
    rows = master.withColumn("url", lookup_url(F.col("mfr_catalog_no"))).join(moves, "url")

    def cell(column: str):
        value = lambda given: F.when(F.map_contains_key(given, F.lit(column)), F.element_at(given, F.lit(column))).otherwise(F.col(column))
        changed = ~value("after").eqNullSafe(value("before"))
        return F.when(changed, F.struct(F.lit(column).alias("column_name"), value("before").alias("old_value"), value("after").alias("new_value")))

    cells = F.array_compact(F.array(*[cell(c) for c in ("image_link", *REFRESH_FIELDS)]))
    return rows.select("row_id", "url", "fetched", "page_id", F.explode(cells).alias("cell")).select(
        "row_id", "url", "cell.*", "fetched", "page_id")


def master_change_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """The tableware master's cells that product pages have changed, each with its old and new value and the fetch behind it.

    ``changes`` in the output folder receives each step's changes as they come.
    The result sums them up: a cell that was changed back gives no row.
    """
    base = out_dir or work_dir(spark, "master_changes")
    master = read_table(spark, tables_dir, "ware_master").select("row_id", "mfr_catalog_no", "image_link", *REFRESH_FIELDS)

    def save(batch: DataFrame, step: int) -> None:
        # written first, since the state gives a step's moves only once
        moves = f"{base}/moves/step={step}"
        batch.write.mode("overwrite").parquet(moves)
        changes = changed_cells(batch.sparkSession.read.schema(MOVES).parquet(moves), master)
        changes.write.mode("overwrite").parquet(f"{base}/changes/step={step}")

    _run(page_moves(page_stream(spark, tables_dir, max_files)), save, f"{base}/checkpoint")
    in_time = F.struct("fetched", "page_id")
    # the last fetch may confirm a value that an earlier one brought
    last = spark.read.parquet(f"{base}/moves").groupBy("url").agg(F.max(in_time)["page_id"].alias("page_id"))
    cells = spark.read.parquet(f"{base}/changes").groupBy("row_id", "url", "column_name").agg(
        F.min_by("old_value", in_time).alias("old_value"), F.max_by("new_value", in_time).alias("new_value"))
    return cells.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).join(last, "url").select(
        "row_id", "column_name", "old_value", "new_value", "page_id")
