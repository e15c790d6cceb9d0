"""Helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root, ship_package, work_dir

#: Rows handed to Python at once, and bytes of a written row group: whole texts are long, and a task holds several of each.
ARROW_ROWS, ROW_GROUP = 1000, 32 << 20
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that lost executors cost no recomputation."""
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/table"
    df.write.options(**{"parquet.block.size": ROW_GROUP, **options}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def python_ready(spark: SparkSession) -> None:
    """Make this package importable in Python tasks and the checkpoint folder known, and keep the session's Arrow batches small."""
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= ARROW_ROWS:
        spark.conf.set(rows, str(ARROW_ROWS))
    checkpoint_root(spark)
    ship_package(spark)


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text of an Arrow batch; null counts as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, lower))


def digest_of(parts: Column) -> Column:
    """Lower-case hex SHA-256 of an array of strings joined by commas."""
    return F.sha2(F.array_join(parts, ",").cast("binary"), 256)
