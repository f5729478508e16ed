"""Streaming jobs over arriving crawler log files (Parquet files of ``file_name, line_no, value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.repos import DEFAULT_MARKER
from quarry.operators.logs import repo_mentions
from quarry.sources import crawl, growing
from quarry.sources.tables import stream_path
from quarry.storage import new_location
from quarry.streaming.common import current_result, run_to_end, start_update_stream


def log_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int = 100) -> DataFrame:
    """Raw log lines of the Parquet files named like ``pattern`` arriving in ``folder``."""
    return (spark.readStream.schema(crawl.LOG_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("pathGlobFilter", pattern).parquet(folder))


def start_ingest(spark: SparkSession, folder: str, location: str, pattern: str = "*.parquet",
                 available_now: bool = True):
    """Starts appending parsed entries of arriving files to ``location/entries``.

    The Parquet file sink commits each batch exactly once through its metadata log,
    so restarts neither lose nor duplicate lines. A second query records the
    malformed lines of each of its batches in ``location/batch_counts``; a replayed
    batch repeats its identical row, which readers take once.
    """
    entries = crawl.parse_entries(log_stream(spark, folder, pattern))
    w = (entries.writeStream.format("parquet").option("path", f"{location}/entries")
         .option("checkpointLocation", f"{location}/checkpoint_entries"))
    q1 = (w.trigger(availableNow=True) if available_now else w).start()

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.agg(F.count(F.lit(1)).alias("lines"), F.count_if("malformed").alias("malformed"),
                   F.count_if("empty").alias("empty"))
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(f"{location}/batch_counts"))
    flags = crawl.malformed_flag(log_stream(spark, folder, pattern))
    w2 = flags.writeStream.foreachBatch(count_batch).option("checkpointLocation", f"{location}/checkpoint_counts")
    q2 = (w2.trigger(availableNow=True) if available_now else w2).start()
    return q1, q2


def read_ingested(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(crawl.ENTRY_SCHEMA).parquet(f"{location}/entries")


def crawl_log_stream_ingest(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Ingest the crawler log as a stream into the typed log table and return the table."""
    location = location or new_location(spark, "crawl_log_stream")
    for q in start_ingest(spark, stream_path(data_dir, "crawl_log"), location):
        run_to_end(q)
    return read_ingested(spark, location)


def ingest_growing_logs(spark: SparkSession, folder: str, location: str) -> DataFrame:
    """Take what was added to the text log files in ``folder`` into the typed log table at ``location``; returns the table.

    Run it again whenever the files have grown. What was added is noted first
    (:func:`quarry.sources.growing.note_growth`), then a stream parses the pieces not parsed yet.
    So a run that broke off loses and repeats nothing, and a run without new bytes changes
    nothing. A line counts once its end has arrived. ``file_name`` is a file's full path.
    """
    growing.note_growth(spark, folder, f"{location}/pieces")
    pieces = spark.readStream.schema(growing.PIECE_SCHEMA).parquet(f"{location}/pieces")
    entries = crawl.parse_entries(growing.piece_lines(pieces))
    run_to_end(entries.writeStream.format("parquet").option("path", f"{location}/entries")
               .option("checkpointLocation", f"{location}/checkpoint_entries").trigger(availableNow=True).start())
    return read_ingested(spark, location)


def window_counts(entries: DataFrame, minutes: int = 10, watermark: str | None = None) -> DataFrame:
    """Lines per event-time window, client and level.

    Without ``watermark`` every row counts however late it arrives, so every
    window's count stays in the stream's state. With a watermark such as
    ``"2 days"``, windows older than it are finalised and dropped from the state,
    and rows arriving later than that are ignored.
    """
    w = F.window("timestamp", f"{minutes} minutes")
    if watermark is not None:
        entries = entries.withWatermark("timestamp", watermark)
    return (entries.filter(F.col("timestamp").isNotNull())
            .groupBy(w.alias("w"), "download_id", "debug_level").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "download_id", "debug_level", "n"))


def log_window_counts(spark: SparkSession, data_dir: str, location: str | None = None,
                      watermark: str | None = None) -> DataFrame:
    """Streaming count of log lines per client and level in ten-minute windows."""
    location = location or new_location(spark, "log_window_counts")
    entries = crawl.parse_entries(log_stream(spark, stream_path(data_dir, "crawl_log")))
    run_to_end(start_update_stream(window_counts(entries, watermark=watermark), location))
    return current_result(spark, location, ["window_start", "download_id", "debug_level"]).select(
        "window_start", "window_end", "download_id", "debug_level", "n")


def first_sightings(mentions: DataFrame) -> DataFrame:
    """Per repository: earliest time, the smallest client seen then, and the number of mentions."""
    return (mentions.filter(F.col("repo").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("repo").agg(F.min(F.struct("timestamp", "download_id")).alias("first"),
                                 F.count(F.lit(1)).alias("mentions"))
            .select("repo", F.col("first.timestamp").alias("first_seen"),
                    F.col("first.download_id").alias("first_client"), "mentions"))


def repo_first_seen(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Streaming record of when and by which client each repository was first seen."""
    location = location or new_location(spark, "repo_first_seen")
    entries = crawl.parse_entries(log_stream(spark, stream_path(data_dir, "crawl_log")))
    mentions = repo_mentions(entries, DEFAULT_MARKER, True)
    run_to_end(start_update_stream(first_sightings(mentions), location))
    return current_result(spark, location, ["repo"]).select("repo", "first_seen", "first_client", "mentions")
