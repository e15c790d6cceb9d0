"""Generic table operators: positions, per-group limits, take-while and unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.operators.links import cut_lineage


def positions(df: DataFrame, order_col: str, name: str = "pos", partitions: int | None = None) -> DataFrame:
    """1-based position of each row in ``order_col`` order, computed in parallel.

    Rows are range-partitioned on the order column; each partition numbers its
    own rows, and a prefix sum over the per-partition counts (one small row per
    partition) shifts them.  No task ever sees the whole table.  The ranges are
    sampled, so the ranged rows are written once and counted and numbered from
    that copy.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    parted = cut_lineage(df.repartitionByRange(n, order_col).withColumn("_pid", F.spark_partition_id()), "ranged")
    counts = parted.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_base")
    )
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(order_col))
    # offsets holds one row per partition, a size fixed by the partition count
    return (
        parted.withColumn("_local", local)
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_base") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_base")
    )


def limit_per_group(df: DataFrame, by: list[str], order: list[Column], n: int) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``.

    Spark plans a ``row_number() <= n`` filter with a partial group limit
    before the shuffle, so even a group holding a third of all rows sends
    at most ``n`` rows per input partition across the network.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def take_while(df: DataFrame, by: list[str], order: list[Column], cond: Column) -> DataFrame:
    """Keep each group's rows up to (not including) the first row failing ``cond``.

    A null ``cond`` fails.  The first failing position per group is a
    partial ``min`` aggregate, so no group is ever gathered into one task;
    rows are then kept by comparing with that position.
    """
    pos = F.struct(*order)
    stops = df.filter(~F.coalesce(cond, F.lit(False))).groupBy(*by).agg(F.min(pos).alias("_stop"))
    stops = stops.select(*[F.col(b).alias(f"_by{i}") for i, b in enumerate(by)], "_stop")
    # null group keys form a group of their own, so the join is null-safe
    match = [F.col(b).eqNullSafe(F.col(f"_by{i}")) for i, b in enumerate(by)]
    return (
        df.withColumn("_pos", pos).join(stops, match, "left")
        .filter(F.col("_stop").isNull() | (F.col("_pos") < F.col("_stop")))
        .drop("_pos", "_stop", *[f"_by{i}" for i in range(len(by))])
    )


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; absent columns become null; duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
