"""Exact global positions, and from them mini-batches, without a single-partition sort.

Rows are first cut into buckets that are monotone in the sort order (ranges of the
sort key), each bucket is numbered by a window partitioned by bucket, and the
bucket sizes, a table of at most ``groups x buckets`` rows, are turned into
offsets. A row's position is its bucket's offset plus its place in the bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.draws import draw

# Rows per bucket aimed at when numbering rows, and the most buckets of an ordered numbering.
ROWS_PER_BUCKET = 200_000
MAX_BUCKETS = 4096


def number_rows(df: DataFrame, groups: Sequence[str], bucket: Column, order: Sequence[str]) -> DataFrame:
    """Adds ``pos``, the 0-based place of each row in ``order`` within ``groups``.

    ``bucket`` must not decrease along ``order`` within a group.
    """
    local = df.withColumn("_b", bucket).withColumn(
        "_local", F.row_number().over(Window.partitionBy(*groups, "_b").orderBy(*order)) - 1)
    sizes = local.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_size").over(
            Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(offsets.select(*groups, "_b", "_off"), [*groups, "_b"])
            .withColumn("pos", (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_b", "_local", "_off"))


def shuffled_batches(rows: DataFrame, epochs: int = 50, seed: int = 123, batch_size: int = 128) -> DataFrame:
    """``epoch, id, batch_id, pos_in_batch`` for every epoch and row.

    Each epoch orders the rows by the hashed draw of ``seed:epoch:shuffle:id``,
    ties by id. The draws are uniform, so their top bits give evenly filled buckets;
    the number of bits grows with the row count.
    """
    # Enough buckets per epoch for about ROWS_PER_BUCKET rows each (2^bits of them).
    bits = min(16, max(0, math.ceil(math.log2(max(1.0, rows.count() / ROWS_PER_BUCKET)))))
    per_epoch = rows.select("id", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    keyed = per_epoch.withColumn("_key", draw(seed, F.col("epoch"), "shuffle", F.col("id")))
    bucket = F.shiftright(F.col("_key"), 32 - bits)
    numbered = number_rows(keyed, ["epoch"], bucket, ["_key", "id"])
    return numbered.select(F.col("epoch").cast("int"), "id",
                           F.floor(F.col("pos") / batch_size).cast("int").alias("batch_id"),
                           (F.col("pos") % batch_size).cast("int").alias("pos_in_batch"))


def ordered_positions(rows: DataFrame, key: str = "id") -> DataFrame:
    """Adds ``pos``, the 0-based place of each row in ascending ``key`` order.

    Bucket bounds are approximate quantiles of the key, as many as the row count
    needs (at most ``MAX_BUCKETS - 1`` numbers reach the driver); rows find their
    bucket by binary search. The positions themselves are exact.
    """
    n = rows.count()
    buckets = int(min(MAX_BUCKETS, max(1, -(-n // ROWS_PER_BUCKET))))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(rows.approxQuantile(key, probs, 1.0 / (4 * buckets)))) if probs else []
    if bounds:
        splits = [float("-inf"), *bounds, float("inf")]
        keyed = rows.withColumn("_k", F.col(key).cast("double"))
        keyed = Bucketizer(splits=splits, inputCol="_k", outputCol="_g_b").transform(keyed).drop("_k")
        bucket = F.col("_g_b")
    else:
        keyed, bucket = rows, F.lit(0)
    numbered = number_rows(keyed.withColumn("_g", F.lit(0)), ["_g"], bucket, [key])
    return numbered.drop("_g", "_g_b")


def ordered_batches(rows: DataFrame, batch_size: int = 100) -> DataFrame:
    """``id, batch_id, pos_in_batch``: batches of ``batch_size`` in id order."""
    pos = ordered_positions(rows.select("id"))
    return pos.select("id", F.floor(F.col("pos") / batch_size).cast("int").alias("batch_id"),
                      (F.col("pos") % batch_size).cast("int").alias("pos_in_batch"))
