"""Evaluating costly per-row expressions exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, keep: list[str], exprs: dict[str, Column]) -> DataFrame:
    """``keep`` columns plus ``exprs``, each computed once per row.

    The expressions are produced by a one-row generator. Catalyst does not push
    later filters on generated columns below a generator, so a filter on a parsed
    field is evaluated on the parsed value instead of being rewritten into a second
    copy of the whole parse; filters on ``keep`` columns still move below it.
    """
    fields = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(fields)))
