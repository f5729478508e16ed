"""Mix sources to target weights by repeating documents.

Each source's words are counted, a target is dealt to every source by weight, and target
over size is the source's repetition rate. A document is emitted floor(rate) times, plus
once more with a probability equal to the rate's fraction, decided by a hash-seeded draw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^ \t-\r]+"
GOLDEN = 0.6180339887498949


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than space and ``\\t`` to ``\\r``; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Deal ``share`` times the total size to the sources by weight: adds ``_target``.

    ``sizes`` has one row per source (``_source``, ``_size``). In the order of their names,
    null last, sources take the weights in turn. No target exceeds ``most`` times its
    source's size; what is cut off goes to the others by weight. So a target is the smaller
    of that cap and weight times one common level, which is found by going through the
    sources in the order in which they reach their caps.
    """
    everything = Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("_source").asc_nulls_last())
    filling = Window.partitionBy(F.lit(0)).orderBy("_full_at", "_place")
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    filled = (
        sizes.withColumn("_place", F.row_number().over(by_name) - 1)
        .withColumn("_weight", F.element_at(cycle, F.col("_place") % len(weights) + 1))
        .withColumn("_cap", F.col("_size") * most)
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_total", F.sum("_size").over(everything) * share)
        .withColumn("_spent", F.coalesce(F.sum("_cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", (F.col("_total") - F.col("_spent")) / F.col("_open"))
    )
    level = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_place", "_level"))).over(everything)["_level"]
    return filled.withColumn("_target", F.least(F.col("_cap"), F.coalesce(level * F.col("_weight"), F.col("_cap")))).select("_source", "_docs", "_size", "_target")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    text: str = "text",
    source: str = "source",
    group_rows: int = 200_000,
) -> DataFrame:
    """Every document with ``_words, _source_words, _target, _copies`` beside its own columns.

    ``_copies`` is how often the mix takes the document. Draws are not independent: within
    groups of about ``group_rows`` documents of a source, documents are taken in the order
    of their size and neighbours get complementary draws, so that the copies of long
    documents even out and a source comes near its target. Each draw alone is still uniform.

    Reruns give the same copies, whatever the partitioning. A null text has 0 words. A null
    source is a source of its own. Column names beginning with an underscore are reserved.
    """
    rows = docs.withColumn("_words", word_count(text)).withColumn("_key", F.xxhash64(F.lit(seed), F.col(text), *(F.col(c) for c in docs.columns if c in ("doc_id",))))
    sizes = rows.groupBy(F.col(source).alias("_source")).agg(F.sum("_words").alias("_size"), F.count("*").alias("_docs"))
    dealt = source_targets(sizes, weights, share, most)
    joined = rows.join(dealt, F.col(source).eqNullSafe(F.col("_source")), "left")
    rate = F.when(F.col("_size") > 0, F.col("_target") / F.col("_size")).otherwise(F.lit(0.0))
    groups = F.ceil(F.col("_docs") / group_rows)
    group = F.pmod(F.col("_key"), F.greatest(groups, F.lit(1)))
    order = Window.partitionBy("_source", "_group").orderBy(F.desc("_words"), "_key")
    start = F.pmod(F.xxhash64(F.lit(seed), "_source", "_group"), F.lit(1 << 20)) / float(1 << 20)
    draw = start + F.row_number().over(order) * GOLDEN
    return (
        joined.withColumn("_group", group)
        .withColumn("_rate", rate)
        .withColumn("_draw", draw - F.floor(draw))
        .withColumn("_copies", (F.floor("_rate") + (F.col("_draw") < F.col("_rate") - F.floor("_rate")).cast("long")).cast("long"))
        .withColumn("_source_words", F.col("_size").cast("long"))
        .select(*docs.columns, "_words", "_source_words", "_target", "_copies")
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of ``mix_sources`` as often as it is taken, with its own columns."""
    own = [c for c in mixed.columns if c not in ("_words", "_source_words", "_target", "_copies")]
    return mixed.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).select(*own)
