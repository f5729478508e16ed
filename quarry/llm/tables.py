"""Stored intermediate tables and row identity."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.storage import new_location

#: Most rows, and most bytes, that Python gets at a time while a table is written.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000, "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared storage folder and read again, so that lost executors cost no recomputation.

    While it is written, Python gets small batches (``BATCH_LIMITS``), since rows may hold
    long texts; the session's settings are put back afterwards.
    """
    spark, path = df.sparkSession, new_location(df.sparkSession, name)
    usual = {setting: spark.conf.get(setting) for setting in BATCH_LIMITS}
    try:
        for setting, most in BATCH_LIMITS.items():
            spark.conf.set(setting, str(most))
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for setting, value in usual.items():
            spark.conf.set(setting, value)
    return spark.read.schema(df.schema).parquet(path)


def identified(df: DataFrame) -> DataFrame:
    """``df`` with ``_row``, which tells its rows apart even where all their values are equal.

    It is the row's place in its file, so it is the same each time the rows are read. Rows
    that don't come straight from files are stored first.
    """
    try:
        return df.withColumn("_row", F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")))
    except AnalysisException:
        return identified(stored(df, "rows"))


def broadcast_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """A stored table of short rows, marked for broadcasting if it has at most ``rows`` rows.

    Joining row identities with whole documents then moves no text; larger tables are joined
    by a shuffle.
    """
    return F.broadcast(df) if df.count() <= rows else df


def in_order(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """``df`` stored in the order of ``columns`` (nulls first), with each row's place.

    ``_at`` ascends in that order and grows by one from row to row within a ``_part``, a run of
    rows that one task wrote. A group of rows with equal values may span several parts, so its
    size doesn't matter.
    """
    placed = df.repartitionByRange(*columns).sortWithinPartitions(*columns).withColumn("_at", F.monotonically_increasing_id())
    return stored(placed.withColumn("_part", F.shiftright("_at", 33)), name)
