"""Text log files that are still being written to, read piece by piece as they grow.

Every run notes what was added to each file as *pieces*: byte ranges with the number of the
first line that ends there. Pieces are counted and read in parallel, so one file that grows by
a terabyte is spread over the cluster, and nothing that was read before is read again. A line
belongs to the piece in which its end lies, so a piece may begin or end anywhere: inside a
line, a character or a pair of carriage return and line feed.

Files may only grow. They are opened with ``pyarrow.fs`` (local and shared folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIECE_BYTES = 32 << 20
BLOCK = 1 << 20
PIECE_SCHEMA = "file_name STRING, start BIGINT, end BIGINT, lines_before BIGINT, lines BIGINT"
#: Ends of lines: a line feed after a carriage return belongs to the end that the latter made.
LINE_END = re.compile(rb"\r|(?<!\r)\n")
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def open_file(file_name: str) -> pa.NativeFile:
    """The file of a URI as Spark writes it, for reading at any place."""
    parts = urlsplit(file_name)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem().open_input_file(unquote(parts.path))
    system, path = fs.FileSystem.from_uri(file_name)
    return system.open_input_file(path)


def _blocks(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """The bytes from ``start`` to ``end`` in blocks, each after the byte before it (none at a file's start)."""
    for at in range(start, end, BLOCK):
        before = min(at, 1)
        yield before, file.read_at(min(BLOCK, end - at) + before, at - before)


def count_line_ends(file: pa.NativeFile, start: int, end: int) -> int:
    return sum(sum(1 for _ in LINE_END.finditer(data, before)) for before, data in _blocks(file, start, end))


def _line_start(file: pa.NativeFile, at: int) -> bytes:
    """What stands before ``at`` of the line that goes on there."""
    found = b""
    while at > 0:
        size = min(at, 1 << 16)
        data = file.read_at(size, at - size)
        last = max(data.rfind(b"\r"), data.rfind(b"\n"))
        if last >= 0:
            return data[last + 1 :] + found
        found, at = data + found, at - size
    return found


def lines_ending_in(file: pa.NativeFile, start: int, end: int) -> Iterator[str]:
    """The lines whose ends lie from ``start`` to ``end``, without their ends."""
    parts = [_line_start(file, start)]
    first = len(parts[0]) == start
    for before, data in _blocks(file, start, end):
        at = before
        if data[:before] == b"\r" and data[before : before + 1] == b"\n":
            at += 1
        for found in LINE_END.finditer(data, before):
            line = b"".join([*parts, data[at : found.start()]])
            yield (line.removeprefix(BYTE_ORDER_MARK) if first else line).decode("utf-8", "replace")
            parts, first, at = [], False, found.end()
            if data[found.start() : at + 1] == b"\r\n":
                at += 1
        parts.append(data[at:])


def _dealt(pieces: DataFrame) -> DataFrame:
    """``pieces`` dealt evenly to about three tasks a core.

    A piece is much work for a short row. Without a given number of partitions, Spark would
    merge them for their few bytes and leave all pieces to one task.
    """
    return pieces.repartition(3 * pieces.sparkSession.sparkContext.defaultParallelism)


def new_pieces(spark: SparkSession, folder: str, known: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """What the files in ``folder`` and the folders inside it have beyond the ``known`` pieces, as further pieces."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    files = listed.select(F.col("_metadata.file_path").alias("file_name"), "length")
    done = known.groupBy("file_name").agg(F.max("end").alias("done"), F.sum("lines").alias("lines_done"))
    grown = (files.join(done, "file_name", "left").fillna(0, ["done", "lines_done"]).filter("length > done")
             .select("file_name", "length", "lines_done", F.explode(F.sequence("done", F.col("length") - 1, F.lit(piece_bytes))).alias("start"))
             .select("file_name", "start", F.least("length", F.col("start") + piece_bytes).alias("end"), "lines_done"))

    @F.arrow_udf("bigint")
    def counted(names: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        counts = []
        for name, start, end in zip(names.to_pylist(), starts.to_pylist(), ends.to_pylist(), strict=True):
            with open_file(name) as file:
                counts.append(count_line_ends(file, start, end))
        return pa.array(counts, pa.int64())

    counts = _dealt(grown).withColumn("lines", counted("file_name", "start", "end"))
    earlier = Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("file_name", "start", "end", (F.col("lines_done") + F.coalesce(F.sum("lines").over(earlier), F.lit(0))).alias("lines_before"), "lines")


def note_growth(spark: SparkSession, folder: str, pieces: str, piece_bytes: int = PIECE_BYTES) -> None:
    """Append what was added to the files in ``folder`` to the table of pieces stored at ``pieces``.

    The pieces of one file are written by one task, so a run that breaks off notes all of a
    file's growth or none of it, and the next run goes on from there.
    """
    spark.createDataFrame([], PIECE_SCHEMA).write.mode("append").parquet(pieces)
    known = spark.read.schema(PIECE_SCHEMA).parquet(pieces)
    new_pieces(spark, folder, known, piece_bytes).repartition("file_name").write.mode("append").parquet(pieces)


def piece_lines(pieces: DataFrame) -> DataFrame:
    """``file_name, line_no, value``: the lines that end in each piece, numbered from 1 within their file."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batch.to_pylist():
                with open_file(piece["file_name"]) as file:
                    number, values, size = piece["lines_before"], [], 0
                    for value in lines_ending_in(file, piece["start"], piece["end"]):
                        values.append(value)
                        size += len(value)
                        if size > BLOCK or len(values) >= 10_000:
                            yield _numbered(piece["file_name"], number, values)
                            number, values, size = number + len(values), [], 0
                    yield _numbered(piece["file_name"], number, values)

    return _dealt(pieces).mapInArrow(read, "file_name STRING, line_no BIGINT, value STRING")


def _numbered(file_name: str, before: int, values: list[str]) -> pa.RecordBatch:
    numbers = pa.array(range(before + 1, before + 1 + len(values)), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([file_name] * len(values), pa.string()), numbers, pa.array(values, pa.string())], ["file_name", "line_no", "value"])
