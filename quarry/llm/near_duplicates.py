"""Near-duplicate documents: a Jaccard join on word shingles with vertical partitioning.

The global order of shingles (their hashes) is cut into fragments. A document's set falls
into one segment per fragment; for a pair of documents the segments' overlaps are counted
fragment by fragment and summed.

Only pairs that can link are counted, and groups of copies are never expanded into pairs:

1. Equal texts become one text.
2. Texts that agree on a band of fragment minima form a list. Its head is the member that
   meets most texts in all of its lists: among changed copies of one text, the one closest to
   what they have in common, so nearly all that link with any link with it. Each text is compared
   with one head, the one it shares most lists with, and linked texts become components.
3. Pairs of different components remain. They share a list's neighbourhood, so they are
   found by the exact prefix rule there: with rare shingles first, texts that link share a
   shingle among the first quarter of each, at places that leave enough to share. For any two
   components few pairs are compared first, and all others only if those don't join them.

A pair is missed in step 2 with a probability under 0.00001, which is that of 32 bands
failing at a similarity of exactly 0.75; all counts are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import LongType

from quarry.llm.components import connected_components
from quarry.llm.tables import broadcast_if_small, identified, stored
from quarry.llm.words import distinct_shingles, mixed, slices

BANDS, BAND_ROWS = 32, 4
#: From this size on, one hash order gives all minima; below it, each minimum has an order of its own.
LARGE = 512
FRAGMENTS = 8
#: Fine fragments for the bound on a pair's overlap.
BINS = 64
#: Pairs that are compared for any two components, round by round, before all others are.
FEW = (1, 8)
_ORDERS = mixed(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _bands(minima: np.ndarray, kind: int) -> np.ndarray:
    """A key for every band of each text's minima (texts x BANDS)."""
    key = np.full((len(minima), BANDS), kind, np.uint64) * np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        key = mixed(key + minima[:, k::BAND_ROWS])
    return key


def band_keys(hashes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Band keys of each text, from its ascending shingle hashes.

    A text whose size is near LARGE gets both kinds of keys, so two texts that link always
    have a kind in common.
    """
    sizes = np.diff(starts)
    keys: list[list[np.ndarray]] = [[] for _ in sizes]
    small = np.flatnonzero((sizes > 0) & (sizes < LARGE * 4 / 3))
    if len(small):
        own = np.concatenate([hashes[starts[i] : starts[i + 1]] for i in small]).astype(np.uint64)
        at = np.r_[0, np.cumsum(sizes[small])][:-1]
        minima = np.empty((len(small), len(_ORDERS)), np.uint64)
        short = (own >> np.uint64(32)).astype(np.uint32) ^ own.astype(np.uint32)
        for k, order in enumerate(_ORDERS):
            minima[:, k] = np.minimum.reduceat(short * np.uint32(order & np.uint64(0xFFFFFFFF)) ^ np.uint32(order >> np.uint64(32)), at)
        for i, key in zip(small.tolist(), _bands(minima, 0), strict=True):
            keys[i].append(key)
    large = np.flatnonzero(sizes >= LARGE)
    if len(large):
        cuts = np.arange(len(_ORDERS), dtype=np.uint64) * np.uint64(2**64 // len(_ORDERS))
        minima = np.zeros((len(large), len(_ORDERS)), np.uint64)
        for row, i in enumerate(large.tolist()):
            own = hashes[starts[i] : starts[i + 1]]
            at = np.searchsorted(own, cuts)
            filled = at < np.r_[at[1:], len(own)]
            minima[row, filled] = own[at[filled]]
        for i, key in zip(large.tolist(), _bands(minima, 1), strict=True):
            keys[i].append(key)
    return [np.concatenate(k) if k else np.zeros(0, np.uint64) for k in keys]


def _signature(n: int):
    @F.arrow_udf("struct<n: bigint, bands: array<bigint>>")
    def signature(texts: pa.Array) -> pa.Array:
        sizes, lists = [], []
        for part in slices(texts):
            hashes, starts = distinct_shingles(part, n)
            sizes.append(np.diff(starts))
            lists += band_keys(hashes, starts)
        values = np.concatenate(lists).view(np.int64) if lists else np.zeros(0, np.int64)
        bands = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([len(x) for x in lists])].astype(np.int32)), pa.array(values))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes) if sizes else np.zeros(0, np.int64)), bands], ["n", "bands"])

    return signature


def _segments(n: int):
    @F.arrow_udf("array<array<bigint>>")
    def segments(texts: pa.Array) -> pa.Array:
        cuts = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64(2**64 // FRAGMENTS)
        inner, values = [np.zeros(1, np.int64)], []
        for part in slices(texts):
            hashes, starts = distinct_shingles(part, n)
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                inner.append(np.diff(np.r_[0, np.searchsorted(hashes[a:b], cuts), b - a]))
            values.append(hashes)
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(inner)).astype(np.int32)), pa.array(np.concatenate(values).view(np.int64) if values else np.zeros(0, np.int64)))
        return pa.ListArray.from_arrays(pa.array((np.arange(len(texts) + 1) * FRAGMENTS).astype(np.int32)), lists)

    return segments


@F.arrow_udf(LongType())
def _common(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many hashes two segments share."""
    out = np.zeros(len(left), np.int64)
    a_all, b_all = left.flatten().to_numpy(), right.flatten().to_numpy()
    a_at = np.r_[0, np.cumsum(left.value_lengths().to_numpy())]
    b_at = np.r_[0, np.cumsum(right.value_lengths().to_numpy())]
    for i in range(len(left)):
        both = np.concatenate([a_all[a_at[i] : a_at[i + 1]], b_all[b_at[i] : b_at[i + 1]]])
        both.sort()
        out[i] = np.count_nonzero(both[1:] == both[:-1])
    return pa.array(out)


def _linked(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose summed overlaps reach the similarity."""
    # few pairs are broadcast, so that only their own segments are shuffled
    pairs = broadcast_if_small(stored(pairs.select("a", "b"), "compared"))
    left = segments.select(F.col("id").alias("a"), "fragment", F.col("n").alias("n_a"), F.col("hashes").alias("in_a"))
    right = segments.select(F.col("id").alias("b"), "fragment", F.col("n").alias("n_b"), F.col("hashes").alias("in_b"))
    return (
        left.join(pairs, "a")
        .join(right.join(pairs, "b"), ["a", "b", "fragment"])
        .select("a", "b", "n_a", "n_b", _common("in_a", "in_b").alias("common"))
        .groupBy("a", "b")
        .agg(F.sum("common").alias("common"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
        .where(F.expr(f"100 * common >= {percent} * (n_a + n_b - common)"))
        .select("a", "b")
    )


def _most_promising(pairs: DataFrame, groups: list[str], most: int) -> DataFrame:
    """Of each group of ``pairs`` (``a``, ``b``, ``agree``) the ``most`` that agree most often."""
    order = Window.partitionBy(*groups).orderBy(F.desc("agree"), "a", "b")
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")


def _between(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose texts are in different components, with these: ``low`` and ``high``."""
    for side in ("a", "b"):
        own = components.select(F.col("node").alias(side), F.col("component").alias(f"in_{side}"))
        pairs = pairs.join(own, side, "left").withColumn(f"in_{side}", F.coalesce(f"in_{side}", side))
    return pairs.where("in_a <> in_b").select("a", "b", "agree", F.least("in_a", "in_b").alias("low"), F.greatest("in_a", "in_b").alias("high"))


def _across(texts: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``texts`` (``id``, ``component``) of different components that may link: ``a, b, agree``.

    Found by the prefix rule, then held against a bound on their overlap: in each of ``BINS``
    fine fragments they share at most the smaller of their numbers of shingles that other
    texts have too.
    """
    rows = segments.join(texts, "id").select("id", "component", "n", F.explode("hashes").alias("shingle"))
    by_component = rows.groupBy("shingle", "component").agg(F.count("*").alias("count"))
    shingles = by_component.groupBy("shingle").agg(F.sum("count").alias("texts"), F.max(F.struct("count", "component")).alias("most"), F.count("*").alias("components"))
    counted = rows.join(shingles, "shingle")
    place = F.row_number().over(Window.partitionBy("id").orderBy("texts", "shingle")) - 1
    bins = counted.where("texts > 1").groupBy("id", F.pmod("shingle", F.lit(BINS)).cast("int").alias("bin")).agg(F.count("*").cast("int").alias("count"))
    filled = F.map_from_entries(F.collect_list(F.struct("bin", "count")))
    shared = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda k: F.coalesce(F.try_element_at("filled", k), F.lit(0)))
    profiles = bins.groupBy("id").agg(filled.alias("filled")).select("id", shared.alias("shared"))
    prefix = (
        counted.withColumn("left_over", F.col("n") - place)
        .where(F.expr(f"components > 1 and 100 * left_over >= {percent} * n"))
        .join(profiles, "id")
        .select("shingle", "id", "component", "n", "left_over", "shared", F.col("most.component").alias("main"))
    )
    # a list's largest component is met only by the list's other texts
    x, y = prefix.where("component <> main").alias("x"), prefix.alias("y")
    needed = f"{percent} * (x.n + y.n)"
    most = "aggregate(zip_with(x.shared, y.shared, (p, q) -> least(p, q)), 0L, (total, k) -> total + k)"
    enough = f"x.component <> y.component and {100 + percent} * least(x.left_over, y.left_over) >= {needed} and {100 + percent} * {most} >= {needed}"
    return x.join(y, F.expr(f"x.shingle = y.shingle and {enough}")).groupBy(F.expr("least(x.id, y.id) as a"), F.expr("greatest(x.id, y.id) as b")).agg(F.count("*").alias("agree"))


def near_duplicate_components(docs: DataFrame, n: int = 5, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's component of near duplicates: ``_row, key, n_shingles, component_id, _component``.

    Two documents link when their sets of distinct ``n``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more. ``component_id`` is the smallest key that links
    lead to, the document's own included; null keys count as larger than all others. Keys may
    be null or repeated, so only ``_component`` tells components apart (null without shingles).

    A text of fewer than ``n`` words has one shingle, of all its words. A null text, or one
    without words, has none and links with nothing, equal ones included. Every row of
    ``docs`` gives one row, repeated rows too; ``_row`` is its identity (see
    ``tables.identified``), and other columns are left out.
    """
    source = identified(docs)
    name = F.struct(F.xxhash64(text).alias("x"), F.xxhash64(F.lit(1), F.col(text)).alias("y"))
    signed = stored(source.select("_row", F.col(key).alias("key"), name.alias("name"), _signature(n)(text).alias("s")).select("_row", "key", "name", "s.*"), "signatures")
    texts = stored(
        signed.where("n > 0").groupBy("name").agg(F.first("n").alias("n"), F.first("bands").alias("bands"), F.min("_row").alias("_row")).withColumn("id", F.monotonically_increasing_id()),
        "texts",
    )
    keys = texts.select("id", "n", F.explode("bands").alias("band"))
    sizes = keys.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    listed = stored(keys.join(sizes, "band").select("band", "id", "n", "size"), "lists")
    company = listed.groupBy("id").agg(F.sum("size").alias("company"))
    heads = listed.join(company, "id").groupBy("band").agg(F.max_by(F.struct("id", "n"), F.struct("company", "id")).alias("first"))
    chosen = stored(texts.join(listed.select("id").distinct(), "id", "left_semi").select("id", "n", "_row"), "chosen")
    cut = source.select("_row", text).join(broadcast_if_small(chosen), "_row").select("id", "n", F.posexplode(_segments(n)(text)).alias("fragment", "hashes"))
    segments = stored(cut, "segments")

    near = f"100 * least(n, first.n) >= {percent} * greatest(n, first.n)"
    stars = listed.join(heads, "band").where(f"id <> first.id and {near}").groupBy(F.col("first.id").alias("a"), F.col("id").alias("b")).agg(F.count("*").alias("agree"))
    links = stored(_linked(_most_promising(stars, ["b"], 1), segments, percent), "pairs")
    found = connected_components(links)
    placed = listed.join(found.withColumnRenamed("node", "id"), "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    divided = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("band")
    open_texts = stored(placed.join(divided, "band", "left_semi").select("id", "component").distinct(), "open")
    across = stored(_across(open_texts, segments, percent), "across")
    for most in FEW:
        few = _most_promising(_between(across, found), ["low", "high"], most)
        links = links.unionByName(stored(_linked(few, segments, percent), "pairs"))
        found = connected_components(links)
    links = links.unionByName(_linked(_between(across, found), segments, percent))
    groups = connected_components(links).withColumnRenamed("node", "id")

    named = texts.select("name", "id").join(groups, "id", "left").select("name", F.coalesce("component", "id").alias("group"))
    members = signed.where("n > 0").select("key", "name").join(named, "name").groupBy("group").agg(F.min("key").alias("component_id"))
    answer = named.join(members, "group").select("name", "component_id", F.col("group").alias("_component"))
    return (
        signed.select("_row", "key", "n", F.when(F.col("n") > 0, F.col("name")).alias("name"))
        .join(answer, "name", "left")
        .select(
            "_row",
            F.col("key").alias(key),
            F.col("n").alias("n_shingles"),
            F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"),
            "_component",
        )
    )


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without near duplicates: of each component the row with the smallest key stays, of rows with equal keys one."""
    source = identified(docs)
    found = stored(near_duplicate_components(source.drop("_row"), **options), "components").where("n_shingles > 0")
    key = options.get("key", "doc_id")
    best = found.groupBy("_component").agg(F.min(F.struct(F.col(key).isNull(), F.col(key), F.col("_row"))).alias("best")).select("best._row")
    dropped = stored(found.select("_row").join(best, "_row", "left_anti"), "dropped")
    return source.join(broadcast_if_small(dropped), "_row", "left_anti").drop("_row")
