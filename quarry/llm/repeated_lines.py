"""Removal of lines that many documents share, such as menus and licence notes.

Line hashes are kept in sorted runs on several levels. Documents come in batches, latest
first: each batch's hashes are merged against the runs, which tells the new ones from those
that later documents hold already, and then stored as a run of their own. Runs of one level
are compacted into one of the next level as soon as there are enough of them.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from quarry.llm.tables import identified, stored
from quarry.storage import bucketed_table, new_name

SPACES = " \t\n\x0b\x0c\r"
KEPT = StructType([StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())])


def line_key(line: str, chars: int) -> bytes | None:
    """A hash of the line without outer white space and upper-case ``A-Z``; None if it has fewer than ``chars`` characters."""
    line = line.strip(SPACES)
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= chars else None


def _keys(chars: int):
    @F.arrow_udf(ArrayType(BinaryType()))
    def keys(texts: pa.Array) -> pa.Array:
        return pa.array([list({key for line in (text.as_py() or "").split("\n") if (key := line_key(line, chars))}) for text in texts], pa.list_(pa.binary()))

    return keys


def _kept(chars: int):
    @F.arrow_udf(KEPT)
    def kept(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        columns: tuple[list, list, list] = ([], [], [])
        for text, keys in zip(texts, dropped, strict=True):
            text, keys = text.as_py() or "", set(keys.as_py() or ())
            lines = text.split("\n")
            stay = [line for line in lines if line_key(line, chars) not in keys] if keys else lines
            for column, value in zip(columns, ("\n".join(stay), len(lines), len(lines) - len(stay)), strict=True):
                column.append(value)
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())], KEPT.names)

    return kept


class LineRuns:
    """Which lines the documents so far hold: ``line``, ``docs`` (how many have it) and ``latest`` (the first that brought it).

    A run holds every line once. ``fanout`` runs of one level become one run of the next, so
    ``n`` batches leave about ``fanout * log(n)`` runs, and a line is rewritten ``log(n)`` times.
    """

    def __init__(self, fanout: int = 3, buckets: int = 32):
        self.fanout, self.buckets, self.levels = fanout, buckets, []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Take in a batch's ``line``, ``docs`` and ``latest``; lines that the runs hold only add to their count."""
        for run in self.runs():
            held = run.select("line", F.lit(True).alias("held"))
            lines = lines.join(held, "line", "left").withColumn("latest", F.when(F.col("held").isNull(), F.col("latest"))).drop("held")
        self._store(lines, 0)

    def merged(self, runs: list[DataFrame]) -> DataFrame:
        """The lines of several runs, each once."""
        # Spark takes a union of bucketed tables for bucketed and would count each table by itself
        return reduce(DataFrame.unionByName, runs).repartition("line").groupBy("line").agg(F.sum("docs").alias("docs"), F.max("latest").alias("latest"))

    def _store(self, lines: DataFrame, level: int) -> None:
        run = lines.sparkSession.table(bucketed_table(lines, new_name("line_run"), "line", self.buckets))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            together, self.levels[level] = self.levels[level], []
            self._store(self.merged(together), level + 1)


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", documents: int = 5, chars: int = 40, batches: int = 4) -> DataFrame:
    """``_row, key, text, n_lines, n_dropped``: each document without lines that at least ``documents`` rows hold.

    Lines count as equal if they are so without outer white space and with ``A-Z`` in lower
    case; those of fewer than ``chars`` characters always stay. A repeated line stays in the
    row with the largest key (null is the smallest; of rows with one key, in one of them). A
    null text is one empty line. ``key`` is a number; ``_row`` is a row's identity (see
    ``tables.identified``), other columns are left out. Documents are taken in ``batches`` of
    about equal size.
    """
    source = identified(docs).select("_row", F.col(key).alias("key"), F.col(text).alias("text"))
    lines = stored(source.select("_row", "key", _keys(chars)("text").alias("lines")).where("size(lines) > 0"), "lines")
    bounds = lines.agg(F.percentile_approx("key", [n / batches for n in range(1, batches)], 1000)).first()[0] or []
    runs, above = LineRuns(), F.lit(True)
    for bound in [*sorted(set(bounds), reverse=True), None]:
        here = F.coalesce(F.col("key") > bound, F.lit(False)) if bound is not None else F.lit(True)
        held = lines.where(above & here).select(F.struct("key", "_row").alias("doc"), F.explode("lines").alias("line"))
        runs.add(held.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc").alias("latest")))
        above = ~here
    repeated = stored(runs.merged(runs.runs()).where(F.col("docs") >= documents).select("line", F.col("latest._row").alias("latest")), "repeated")
    held = lines.select("_row", F.explode("lines").alias("line"))
    dropped = stored(held.join(repeated, "line").where("_row <> latest").groupBy("_row").agg(F.collect_list("line").alias("dropped")), "dropped")
    # merged at every size: whether Spark may broadcast what is dropped should not change the plan
    return source.join(dropped.hint("merge"), "_row", "left").select("_row", F.col("key").alias(key), _kept(chars)("text", "dropped").alias("kept")).select("_row", key, F.col("kept.text").alias(text), "kept.n_lines", "kept.n_dropped")
