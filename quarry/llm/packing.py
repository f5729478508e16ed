"""Pack tokenised documents into training sequences of a fixed window.

Documents are cut into whole windows first. What is left of each document is packed by
non-negative least squares: shallow combinations of lengths that fill a window are
enumerated, how often to use each is solved against the histogram of lengths, the solution
is rounded, and whatever it leaves over is packed greedily, one piece after the other.

Planning sees lengths only; token ids move once, to be cut. Lengths are counted in units,
so a combination overfills its window slightly; its last piece is cut there and the
overhang joins the left-overs. These are laid end to end and cut at every window, and the
last, incomplete window is split into sequences whose lengths are powers of two. So no
sequence needs padding.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import identified, stored

#: How the byte-level BPE vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Runs of white space (as ``\s`` above) so long that splitting them by pattern would fail.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
#: Running totals are taken within this many hashed groups, then across them on the driver.
GROUPS = 1024


@lru_cache(maxsize=2)
def _encoding(ranks_file: str):
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(text: str, ranks_file: str) -> list[int]:
    """The ids of a text of any length.

    A long run of white space is one unit of the vocabulary's split, but for its last character
    if more text follows, so it can be encoded by itself with the same ids.
    """
    encoding, ids, at = _encoding(ranks_file), [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoding.encode(text[at : run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all")


def tokenised(docs: DataFrame, ranks_file: str, last_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``_row, key, n, ids``: each document's token count and its ids, compressed 32-bit integers.

    ``last_id`` ends every document. A null text counts as empty.
    """

    @F.arrow_udf("struct<n: bigint, ids: binary>")
    def encoded(texts: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd")
        sizes, packed = [], []
        for value in texts:
            ids = token_ids(value.as_py() or "", ranks_file)
            ids.append(last_id)
            sizes.append(len(ids))
            packed.append(codec.compress(np.array(ids, "<u4").tobytes(), asbytes=True))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())], ["n", "ids"])

    return identified(docs).select("_row", F.col(key).alias("key"), encoded(text).alias("t")).select("_row", "key", "t.n", "t.ids")


def combinations(units: int, depth: int = 3) -> list[tuple[int, ...]]:
    """All ways to write ``units`` as a sum of 2 to ``depth`` descending positive lengths."""

    def parts(rest: int, most: int, left: int) -> Iterator[tuple[int, ...]]:
        if rest <= most:
            yield (rest,)
        if left > 1:
            for first in range(min(most, rest - 1), 0, -1):
                for others in parts(rest - first, first, left - 1):
                    yield (first, *others)

    return [c for c in parts(units, units - 1, depth) if len(c) > 1]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the smallest ``|a x - b|``, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(3 * a.shape[1]):
        gradient = np.where(free, -np.inf, a.T @ (b - a @ x))
        if gradient.max() <= tolerance:
            break
        free[gradient.argmax()] = True
        while free.any():
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            negative = free & (trial <= 0)
            if not negative.any():
                x = trial
                break
            step = np.min(x[negative] / np.maximum(x[negative] - trial[negative], 1e-300))
            x += step * (trial - x)
            free &= x > 1e-12
            x[~free] = 0
    return x


def plan_windows(histogram: np.ndarray, depth: int = 3) -> list[tuple[tuple[int, ...], int]]:
    """Which combinations of lengths to use and how often, for ``histogram[length in units]`` pieces.

    Never uses more pieces of a length than there are.
    """
    ways = combinations(len(histogram), depth)
    uses = np.zeros((len(histogram), len(ways)))
    for k, way in enumerate(ways):
        for length in way:
            uses[length, k] += 1
    repeats = nonnegative_least_squares(uses, histogram.astype(float))
    left, plan = histogram.astype(np.int64).copy(), []
    for k in np.argsort(-repeats, kind="stable"):
        needs = uses[:, k].astype(np.int64)
        times = int(min(round(repeats[k]), (left[needs > 0] // needs[needs > 0]).min()))
        if times > 0:
            left -= times * needs
            plan.append((ways[k], times))
    return plan


def _running(rows: DataFrame, groups: list[str], amounts: dict[str, str], order: list[str]) -> tuple[DataFrame, list]:
    """Adds, for each amount, its total over all rows before this one; also returns the groups' totals.

    ``groups`` must take few values: their totals go through the driver.
    """
    totals = sorted(rows.groupBy(*groups).agg(*(F.sum(a).alias(a) for a in amounts)).collect(), key=lambda r: tuple(r[g] for g in groups))
    before, bases = dict.fromkeys(amounts, 0), []
    for total in totals:
        bases.append((*(total[g] for g in groups), *before.values()))
        before = {a: v + total[a] for a, v in before.items()}
    names = [f"_base_{a}" for a in amounts]
    schema = ", ".join([*(f"{g} bigint" for g in groups), *(f"{x} bigint" for x in names)])
    within = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.join(F.broadcast(rows.sparkSession.createDataFrame(bases, schema)), groups)
    return joined.select("*", *((F.coalesce(F.sum(a).over(within), F.lit(0)) + F.col(b)).alias(name) for (a, name), b in zip(amounts.items(), names, strict=True))).drop(*names), totals


def pack_documents(
    docs: DataFrame, ranks_file: str, window: int = 2048, unit: int = 32, last_id: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of documents in sequences: ``key, start, length, ids, doc_tokens, sequence_id, offset``.

    ``start`` counts the document's ids before the piece, ``offset`` the sequence's; ``ids``
    holds the piece's ids as little-endian unsigned 32-bit integers. Every id of every
    document lies in exactly one piece, every sequence is filled without gaps, and its length
    is ``window`` or a smaller power of two. Repeated rows and null keys are documents of
    their own; a null text is a document of ``last_id`` alone. ``window`` must be a power of
    two and a multiple of ``unit``.
    """
    tokens = stored(tokenised(docs, ranks_file, last_id, key, text), "tokens")
    rest = F.col("n") % window
    lengths = tokens.select(
        "_row",
        F.floor(F.col("n") / window).alias("whole"),
        rest.alias("rest"),
        F.floor(rest / unit).alias("units"),
        F.pmod(F.xxhash64("_row"), F.lit(GROUPS)).alias("part"),
        F.lit(1).cast("long").alias("one"),
    )
    ranked, totals = _running(lengths, ["units", "part"], {"one": "rank", "whole": "whole_before"}, ["_row"])
    histogram = np.zeros(window // unit, np.int64)
    first_rank: dict[int, int] = {}
    seen = 0
    for total in totals:
        first_rank.setdefault(total["units"], seen)
        seen += total["one"]
        histogram[total["units"]] += total["one"]
    histogram[0] = 0

    slots, used, planned = [], dict(first_rank), 0
    for way, times in plan_windows(histogram):
        for slot, length in enumerate(way):
            slots.append((length, used[length], used[length] + times, planned, slot))
            used[length] += times
        planned += times
    spark = docs.sparkSession
    slot_table = F.broadcast(spark.createDataFrame(slots, "units bigint, low bigint, high bigint, first bigint, slot int"))
    placed = stored(
        ranked.where("rest > 0").alias("r").join(slot_table.alias("s"), F.expr("r.units = s.units and rank >= low and rank < high"), "left")
        .select("_row", F.expr(f"whole * {window}").alias("start"), "rest", (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "slot"),
        "lengths",
    )
    in_window = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    fitted = (
        placed.where("sequence_id is not null")
        .withColumn("offset", F.coalesce(F.sum("rest").over(in_window), F.lit(0)))
        .withColumn("length", F.greatest(F.lit(0), F.least("rest", F.lit(window) - F.col("offset"))))
    )
    over = fitted.where("length < rest").select("_row", (F.col("start") + F.col("length")).alias("start"), (F.col("rest") - F.col("length")).alias("length"))
    loose = over.unionByName(placed.where("sequence_id is null").select("_row", "start", F.col("rest").alias("length")))
    loose = loose.withColumn("part", F.pmod(F.xxhash64("_row"), F.lit(GROUPS)))
    laid, sums = _running(loose, ["part"], {"length": "at"}, ["_row", "start"])
    stream = sum(s["length"] for s in sums)

    ends, at, number = [], stream - stream % window, planned + stream // window
    for power in range(window.bit_length() - 2, -1, -1):
        if stream % window >> power & 1:
            ends.append((at, at + (1 << power), number))
            at, number = at + (1 << power), number + 1
    box = lambda low, high, name: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"), name.cast("long").alias("sequence_id"))
    whole_box = F.transform(
        F.sequence(F.floor(F.col("at") / window), F.floor((F.col("at") + F.col("length") - 1) / window)),
        lambda w: box(w * window, (w + 1) * window, w + planned),
    )
    boxes = F.concat(F.filter(whole_box, lambda b: b["high"] <= stream), *([F.array(*(box(*map(F.lit, e)) for e in ends))] if ends else []))
    low, high = F.greatest("at", "box.low"), F.least(F.col("at") + F.col("length"), F.col("box.high"))
    streamed = laid.withColumn("box", F.explode(boxes)).where(high > low).select(
        "_row", (F.col("start") + low - F.col("at")).alias("start"), (high - low).alias("length"), "box.sequence_id", (low - F.col("box.low")).alias("offset")
    )
    pieces = fitted.where("length > 0").select("_row", "start", "length", "sequence_id", "offset").unionByName(streamed)
    cuts = pieces.groupBy("_row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("cuts"))
    windows = ranked.select("_row", "whole", (F.col("whole_before") + number).alias("first_whole"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc, n, packed, whole, first, own in zip(*(batch[c] for c in ("key", "n", "ids", "whole", "first_whole", "cuts")), strict=True):
                doc, n = doc.as_py(), n.as_py()
                ids = codec.decompress(packed.as_buffer(), 4 * n, asbytes=True)
                for start, length, sequence, offset in [
                    *((k * window, window, first.as_py() + k, 0) for k in range(whole.as_py())),
                    *(tuple(c.values()) for c in own.as_py() or ()),
                ]:
                    rows.append((doc, start, length, ids[4 * start : 4 * (start + length)], n, sequence, offset))
                size += len(ids)
                if size > 4_000_000:
                    yield _pieces(rows, batch.schema.field("key").type, names)
                    rows, size = [], 0
            if rows:
                yield _pieces(rows, batch.schema.field("key").type, names)

    names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kind = tokens.schema["key"].dataType.simpleString()
    schema = f"`{key}` {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    whole = tokens.join(windows.join(cuts, "_row", "left"), "_row")
    return whole.select("key", "n", "ids", "whole", "first_whole", "cuts").mapInArrow(cut, schema)


def _pieces(rows: list[tuple], kind: pa.DataType, names: list[str]) -> pa.RecordBatch:
    kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
