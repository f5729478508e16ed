"""Repeatable pseudo-random draws that do not depend on partitioning or retries.

A draw is the integer value of the first eight hex digits of the MD5 of the text
``seed:epoch:purpose:id``; a retried or repartitioned task computes the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int | Column, epoch: int | Column, purpose: str, id_col: Column) -> Column:
    """BIGINT in ``[0, 2^32)`` for ``seed:epoch:purpose:id``."""
    text = F.concat_ws(":", F.lit(seed).cast("string") if not isinstance(seed, Column) else seed.cast("string"),
                       F.lit(epoch).cast("string") if not isinstance(epoch, Column) else epoch.cast("string"),
                       F.lit(purpose), id_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
