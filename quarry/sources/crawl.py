"""Crawler log lines to typed entries.

Input is a DataFrame with ``file_name, line_no, value`` (one row per log line, as
written by the crawler). The grammar is ``LEVEL, TIMESTAMP, CLIENT -- STAGE: MESSAGE``.
All parsing is native column expressions evaluated in the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.staging import compute_once
from quarry.functions.text import LOG_STAGE_SEPARATOR, log_head_parts, parse_log_timestamp

LOG_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

ENTRY_FIELDS = ("debug_level", "timestamp", "download_id", "retrieval_stage", "rest")

ENTRY_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("debug_level", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("download_id", T.StringType()),
    T.StructField("retrieval_stage", T.StringType()),
    T.StructField("rest", T.StringType()),
])

# Levels the strict loader keeps, case-sensitive.
STRICT_LEVELS = ("DEBUG", "INFO", "WARN")


def read_log_files(spark, path: str) -> DataFrame:
    """Raw log files as ``file_name, line_no, value, file_path``, with 1-based line numbers per file.

    Files of the same name in different folders are told apart by ``file_path``. Folders
    are read with all folders inside them.

    Files are read in splits like any text input, so a large file is spread over
    many tasks. A line's number is its place within its split plus the line
    counts of the file's earlier splits (:func:`quarry.operators.batching.number_rows`).
    """
    from quarry.operators.batching import number_rows

    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value", F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_order"))
    numbered = number_rows(lines, ["file_path"], F.col("_block"), ["_order"])
    return numbered.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value", "file_path")


def with_pieces(lines: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus ``_p``, the pieces of each line's ``value`` (see :func:`log_pieces`).

    The head split and the split of its fourth part are computed in two stages, so
    each runs once per line.
    """
    head = compute_once(lines, keep, {"_h": log_head_parts(F.col("value"))})
    h = F.col("_h")
    tail = F.split(F.get(h, 3), LOG_STAGE_SEPARATOR, 2)
    return compute_once(head, keep, {"_p": F.when(F.size(h) == 4, F.concat(F.slice(h, 1, 3), tail)).otherwise(h)})


def with_timestamp(pieces: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus ``_p`` and ``_ts``, the parsed instant of the second piece."""
    return compute_once(pieces, [*keep, "_p"], {"_ts": parse_log_timestamp(F.get("_p", 1))})


def split_fields(lines: DataFrame) -> DataFrame:
    """Non-empty lines with their five raw pieces and how many were found (1 to 5)."""
    staged = with_pieces(lines.filter(F.col("value") != ""), ["file_name", "line_no"])
    return (
        staged.select("file_name", "line_no",
                *[F.get("_p", i).alias(n) for i, n in
                  enumerate(("f_level", "f_time", "f_client", "f_stage", "f_rest"))],
                F.size("_p").alias("n_fields"))
    )


def parse_entries(lines: DataFrame) -> DataFrame:
    """Typed entries, one per non-empty line; a malformed line becomes all-NULL fields.

    Malformed means fewer than five fields or a timestamp that is not a valid
    ``yyyy-MM-ddTHH:mm:ss`` instant with a UTC offset. Such rows are kept so that
    they can be counted; ``file_name`` and ``line_no`` are always copied.
    """
    keep = ["file_name", "line_no"]
    staged = with_timestamp(with_pieces(lines.filter(F.col("value") != ""), keep), keep)
    ok = (F.size("_p") == 5) & F.col("_ts").isNotNull()
    return staged.select(
        "file_name", "line_no",
        F.when(ok, F.get("_p", 0)).alias("debug_level"),
        F.when(ok, F.col("_ts")).alias("timestamp"),
        F.when(ok, F.get("_p", 2)).alias("download_id"),
        F.when(ok, F.get("_p", 3)).alias("retrieval_stage"),
        F.when(ok, F.get("_p", 4)).alias("rest"),
    )


def malformed_flag(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, value, empty, malformed`` for every line."""
    keep = ["file_name", "line_no", "value"]
    staged = with_timestamp(with_pieces(lines, keep), keep)
    return staged.select(*keep, (F.col("value") == "").alias("empty"),
                         ((F.col("value") != "") & ~((F.size("_p") == 5) & F.col("_ts").isNotNull())).alias("malformed"))


def strict_entries(lines: DataFrame) -> DataFrame:
    """Five-field DEBUG, INFO and WARN lines with the timestamp kept as unchecked text."""
    staged = with_pieces(lines.filter(F.col("value") != ""), ["file_name", "line_no"])
    return (
        staged.filter((F.size("_p") == 5) & F.get("_p", 0).isin(*STRICT_LEVELS))
        .select("file_name", "line_no", *[F.get("_p", i).alias(n) for i, n in enumerate(ENTRY_FIELDS)])
    )


def normalize_entries(entries: DataFrame) -> DataFrame:
    """Drop the `fetcher-` prefix of the client and the `.rb` suffix of the stage, once each."""
    return entries.withColumns({
        "download_id": F.regexp_replace("download_id", r"\Afetcher-", ""),
        "retrieval_stage": F.regexp_replace("retrieval_stage", r"\.rb\z", ""),
    })


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``: rows sharing a position are copies of one line."""
    return lines.dropDuplicates(["file_name", "line_no"])
