"""Exact duplicates by counting quotient filters.

Every text gets a 64-bit fingerprint. Each partition counts its fingerprints in a quotient
filter: the leading bits (the quotient) name a run, the rest (the remainder) is kept in the
run in ascending order with its count, so nothing of the fingerprint is lost. Runs with the
same quotient merge across partitions by their sorted remainders. Only fingerprints whose
merged count is above one are verified, by length and SHA-256 of the texts' bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import broadcast_if_small, identified, stored

#: Fingerprints that a run holds on average.
RUN_LENGTH = 2048


def normalised(text: str) -> Column:
    """The text without space and ``\\t`` to ``\\r``; null: empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), " \t\n\x0b\x0c\r", "")


def _runs(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct remainders and their summed counts."""
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    starts = np.flatnonzero(np.r_[True, remainders[1:] != remainders[:-1]]) if len(remainders) else np.zeros(0, np.int64)
    return remainders[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def repeated_fingerprints(prints: DataFrame, quotient_bits: int) -> DataFrame:
    """Fingerprints (column ``print``, long) that occur more than once in ``prints``."""
    rest = np.uint64(64 - quotient_bits)

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, counts = _runs(batch["print"].to_numpy().view(np.uint64), np.ones(len(batch), np.int64))
            quotients = own >> rest
            starts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]]) if len(own) else np.zeros(0, np.int64)
            ends = pa.array(np.r_[starts, len(own)].astype(np.int32))
            remainders = (own << np.uint64(quotient_bits) >> np.uint64(quotient_bits)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(quotients[starts].view(np.int64)), pa.ListArray.from_arrays(ends, pa.array(remainders)), pa.ListArray.from_arrays(ends, pa.array(counts))],
                ["quotient", "remainders", "counts"],
            )

    def merged(run: pa.Table) -> pa.Table:
        remainders, counts = (np.concatenate([c.flatten().to_numpy() for c in run[name].chunks]) for name in ("remainders", "counts"))
        remainders, counts = _runs(remainders.view(np.uint64), counts)
        quotient = np.uint64(run["quotient"][0].as_py())
        return pa.table({"print": (remainders[counts > 1] | quotient << rest).view(np.int64)})

    parts = prints.select("print").mapInArrow(filters, "quotient bigint, remainders array<bigint>, counts array<bigint>")
    return parts.groupBy("quotient").applyInArrow(merged, "print bigint")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's group of equal texts: ``_row, key, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical without white space (null: empty). Of each group
    the row with the longest original text stays; of equally long ones that with the
    smallest key (null last), and of fully repeated rows one. Every row of ``docs`` gives one
    row; ``_row`` is its identity (see ``tables.identified``), other columns are left out.
    """
    clean = F.col("clean")
    prints = stored(
        identified(docs)
        .select("_row", F.col(key).alias("key"), F.coalesce(F.length(text), F.lit(0)).alias("chars"), normalised(text).alias("clean"))
        .select("_row", "key", "chars", F.octet_length(clean).alias("bytes"), F.xxhash64(clean).alias("print"), F.unhex(F.sha2(clean, 256)).alias("digest")),
        "fingerprints",
    )
    rows = prints.count()
    bits = min(40, max(4, int(np.ceil(np.log2(max(rows, 1) / RUN_LENGTH + 1)))))
    repeated = repeated_fingerprints(prints, bits)
    first = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("key").isNull().alias("unnamed"), F.col("key"), F.col("_row"))).alias("first")
    groups = prints.join(repeated, "print", "left_semi").groupBy("print", "bytes", "digest").agg(first, F.count("*").alias("size"))
    found = prints.join(groups, ["print", "bytes", "digest"], "left")
    alone = F.col("first").isNull()
    return found.select(
        "_row",
        F.col("key").alias(key),
        F.when(alone, F.col("key")).otherwise(F.col("first.key")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("first._row") == F.col("_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    source = identified(docs)
    dropped = stored(exact_duplicates(source.drop("_row"), key, text).where("not kept").select("_row"), "dropped")
    return source.join(broadcast_if_small(dropped), "_row", "left_anti").drop("_row")
