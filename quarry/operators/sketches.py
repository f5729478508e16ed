"""Bounded-memory summaries from Spark's own sketches: frequent items and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values whose counts a sketch follows: estimates are then off by less than 0.05% of all rows.
TRACKED = 10_000


def frequent_items(df: DataFrame, col: str, k: int, tracked: int = TRACKED) -> DataFrame:
    """``item, est_n, total``: the ``k`` most frequent values of ``col`` with estimated counts, in one pass.

    ``total`` is the number of non-NULL values.
    """
    top = F.expr(f"approx_top_k({col}, {k}, {tracked})")
    found = df.filter(F.col(col).isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return found.select("total", F.inline("top").alias("item", "est_n")).select("item", "est_n", "total")


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01, eps: float = 0.0005) -> DataFrame:
    """``item, est_n, share`` for values whose estimated share is at least ``share - eps``.

    With an error of at most ``eps``, every value with an exact share of at least ``share``
    is reported, and none below ``share - 2 * eps``.
    """
    estimated = F.col("est_n") / F.col("total")
    return (frequent_items(df, col, int(1 / (share - eps)) + 1).filter(estimated >= share - eps)
            .select("item", "est_n", estimated.alias("share")))


def approx_distinct(df: DataFrame, group: str, col: str, rsd: float = 0.01) -> DataFrame:
    """``group, est``: HyperLogLog++ estimate of distinct non-NULL ``col`` values per group."""
    return df.groupBy(group).agg(F.approx_count_distinct(col, rsd).alias("est"))
