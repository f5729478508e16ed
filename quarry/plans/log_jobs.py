"""Crawler log jobs over a data folder holding ``crawl_log`` (``file_name, line_no, value``).

Each job takes ``(spark, data_dir, ...parameters)`` and returns a DataFrame.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.repos import DEFAULT_MARKER, repo_positional
from quarry.functions.text import parse_log_timestamp
from quarry.operators import index as idx
from quarry.operators import logs as L
from quarry.operators import sketches
from quarry.sources import crawl
from quarry.sources.tables import read_table, table_path
from quarry.storage import new_location

log = logging.getLogger(__name__)

DEFAULT_CLIENT = "fetcher-7"


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_log")


def _entries(spark, data_dir) -> DataFrame:
    return crawl.parse_entries(log_lines(spark, data_dir))


def _mentions(spark, data_dir, first_word_fallback=True, marker=DEFAULT_MARKER) -> DataFrame:
    return L.repo_mentions(_entries(spark, data_dir), marker, first_word_fallback)


# ------------------------------------------------------------------ parsing


def crawl_log_ingest(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Parse the raw log into the typed five-field table, keeping malformed lines as all-NULL rows.

    Writes the typed table and the number of malformed lines per file under a new
    folder, and returns the stored table.
    """
    lines = log_lines(spark, data_dir).select(*[F.col(f.name).cast(f.dataType) for f in crawl.LOG_LINE_SCHEMA])
    return _stored_entries(lines, location or new_location(spark, "crawl_log"))


def log_folder_ingest(spark: SparkSession, path: str, location: str | None = None) -> DataFrame:
    """Parse all text files in the folder ``path``, and in the folders inside it, into the typed log table.

    As :func:`crawl_log_ingest`, but ``file_name`` is a file's full path, so files of the
    same name in different folders stay apart.
    """
    lines = crawl.read_log_files(spark, path).select(F.col("file_path").alias("file_name"), "line_no", "value")
    return _stored_entries(lines, location or new_location(spark, "crawl_log"))


def _stored_entries(lines: DataFrame, location: str) -> DataFrame:
    """Store the typed entries of ``lines`` and each file's number of malformed ones; returns the entries."""
    crawl.parse_entries(lines).write.parquet(f"{location}/entries")
    # Malformed lines are the stored all-NULL rows; counting them reads two columns, not the log again.
    stored = lines.sparkSession.read.schema(crawl.ENTRY_SCHEMA).parquet(f"{location}/entries")
    (stored.groupBy("file_name")
     .agg(F.count_if(F.col("debug_level").isNull()).alias("malformed"), F.count(F.lit(1)).alias("entries"))
     .write.parquet(f"{location}/malformed_per_file"))
    return stored


def split_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw level, time, client, stage and message texts of each non-empty line."""
    return crawl.split_fields(log_lines(spark, data_dir))


def parse_log_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time text of each line and the UTC instant it names, NULL when malformed."""
    return (crawl.split_fields(log_lines(spark, data_dir)).filter(F.col("n_fields") >= 2)
            .select("file_name", "line_no", F.col("f_time").alias("ts_text"),
                    parse_log_timestamp(F.col("f_time")).alias("ts")))


def log_scan_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed DEBUG, INFO and WARN lines as five text fields, time unchecked."""
    return crawl.strict_entries(log_lines(spark, data_dir))


def extract_repo_names(spark: SparkSession, data_dir: str, marker: str = DEFAULT_MARKER,
                       first_word_fallback: bool = True) -> DataFrame:
    """The repository each repository-related message names."""
    return _mentions(spark, data_dir, first_word_fallback, marker)


def extract_repo_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repository at fixed `/` positions of each message."""
    return L.positional_repos(_entries(spark, data_dir))


def normalize_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed entries with short client and stage names."""
    return crawl.normalize_entries(_entries(spark, data_dir))


def malformed_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, empty, malformed and repeated lines."""
    return L.malformed_line_summary(crawl.malformed_flag(log_lines(spark, data_dir)))


def log_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (file, line number): lines written twice are kept once."""
    return crawl.dedup_lines(log_lines(spark, data_dir))


# ------------------------------------------------------------------ analytics


def client_repo_count(spark: SparkSession, data_dir: str, client: str = DEFAULT_CLIENT,
                      first_word_fallback: bool = True) -> DataFrame:
    """Distinct repositories one client touched, by scanning the parsed log."""
    return L.client_repo_count(_mentions(spark, data_dir, first_word_fallback), client)


def repos_per_client(spark: SparkSession, data_dir: str, first_word_fallback: bool = True) -> DataFrame:
    """Distinct repositories and repository-related lines of every client."""
    return L.repos_per_client(_mentions(spark, data_dir, first_word_fallback))


def client_repo_groups(spark: SparkSession, data_dir: str, client: str = DEFAULT_CLIENT) -> DataFrame:
    """One client's entries grouped by the repository at fixed URL positions."""
    pos = L.positional_repos(_entries(spark, data_dir)).filter(F.col("download_id") == client)
    return L.repo_groups(pos)


def level_counts_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per client and level."""
    return L.level_counts_by_client(_entries(spark, data_dir))


def stage_error_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per stage and the shares of errors and warnings."""
    return L.stage_error_share(_entries(spark, data_dir))


def client_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each client's sessions, separated by quiet gaps longer than ``gap_minutes``."""
    return L.client_sessions(_entries(spark, data_dir), gap_minutes * 60)


def approx_top_clients(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Clients writing at least ``share`` of all parsed lines, with estimated counts, in one pass."""
    hh = sketches.heavy_hitters(_entries(spark, data_dir), "download_id", share)
    return hh.select(F.col("item").alias("client"), "est_n", "share")


def approx_distinct_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct repositories of every client."""
    mentions = _mentions(spark, data_dir).filter(F.col("download_id").isNotNull())
    return (sketches.approx_distinct(mentions, "download_id", "repo")
            .select(F.col("download_id").alias("client"), F.col("est").cast("bigint").alias("est_repos")))


# ------------------------------------------------------------------ record index


def build_record_index(spark: SparkSession, data_dir: str, field: str = "download_id",
                       index: str | None = None, n_buckets: int = idx.DEFAULT_BUCKETS) -> str:
    """Store the index of the parsed log on ``field``; returns its table name."""
    idx.check_field(field)
    return idx.build_record_index(_entries(spark, data_dir), field, index, n_buckets)


def current_record_index(spark: SparkSession, data_dir: str, field: str) -> str:
    """The table of the index on ``field``; it is built only if the log changed since the last time."""
    idx.check_field(field)
    return idx.current_index(spark, f"record_index_{field}", table_path(data_dir, "crawl_log"),
                             lambda index: build_record_index(spark, data_dir, field, index))


def record_index(spark: SparkSession, data_dir: str, field: str = "download_id") -> DataFrame:
    """Build and store the index on ``field``, then return its flat rows."""
    return spark.table(build_record_index(spark, data_dir, field))


def record_index_lookup(spark: SparkSession, data_dir: str, field: str = "download_id",
                        keys: Sequence = (DEFAULT_CLIENT,), index: str | None = None) -> DataFrame:
    """Entries stored under the listed keys of the index on ``field``."""
    return idx.record_lookup(spark, index or current_record_index(spark, data_dir, field), keys)


def client_repo_count_indexed(spark: SparkSession, data_dir: str, client: str = DEFAULT_CLIENT,
                              first_word_fallback: bool = True, index: str | None = None) -> DataFrame:
    """Distinct repositories of one client, read from the stored index on ``download_id``."""
    entries = idx.record_lookup(spark, index or current_record_index(spark, data_dir, "download_id"), [client])
    return L.client_repo_count(L.repo_mentions(entries, DEFAULT_MARKER, first_word_fallback), client)


# ------------------------------------------------------------------ the report jobs


def client_repo_report(spark: SparkSession, data_dir: str, client: str = DEFAULT_CLIENT) -> DataFrame:
    """The log query job: one client's distinct repositories by full scan and through the index.

    Parses the log, stores the index on ``download_id``, answers both ways and
    checks that they agree. Scan, index build and lookup are timed separately.
    """
    timings = {}
    t0 = time.perf_counter()
    by_scan = client_repo_count(spark, data_dir, client).first()["repos"]
    timings["scan_s"] = time.perf_counter() - t0
    t0 = time.perf_counter()
    index = build_record_index(spark, data_dir, "download_id")
    timings["index_build_s"] = time.perf_counter() - t0
    t0 = time.perf_counter()
    by_index = client_repo_count_indexed(spark, data_dir, client, index=index).first()["repos"]
    timings["index_lookup_s"] = time.perf_counter() - t0
    if by_scan != by_index:
        raise AssertionError(f"scan found {by_scan} repositories, the index {by_index}")
    log.info("client repo report timings: %s", timings)
    return spark.createDataFrame([(client, by_scan, by_index)],
                                 "client STRING, repos_by_scan BIGINT, repos_by_index BIGINT")


def strict_log_report(spark: SparkSession, data_dir: str, client: str = DEFAULT_CLIENT) -> DataFrame:
    """The strict log job: one client's strict entries grouped by positional repository.

    Counts and logs how many non-empty lines the strict loader dropped.
    """
    lines = log_lines(spark, data_dir)
    strict = crawl.strict_entries(lines)
    well_formed = (F.col("n_fields") == 5) & F.col("f_level").isin(*crawl.STRICT_LEVELS)
    counts = crawl.split_fields(lines).agg(F.count(F.lit(1)).alias("nonempty"), F.count_if(well_formed).alias("kept")).first()
    log.info("strict loader dropped %d of %d non-empty lines", counts["nonempty"] - counts["kept"], counts["nonempty"])
    pos = (strict.filter(F.col("download_id") == client)
           .select(repo_positional(F.col("rest")).alias("repo_pos")))
    return L.repo_groups(pos)


def stage_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request durations reported by each retrieval stage: count, mean, percentiles, maximum."""
    return L.stage_latency_stats(_entries(spark, data_dir))


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed log entries, computed on read without storing them."""
    return _entries(spark, data_dir)


def client_error_bursts(spark: SparkSession, data_dir: str, minutes: int = 10, factor: float = 3.0,
                        min_errors: int = 2) -> DataFrame:
    """Ten-minute windows where a client's share of ERROR lines is far above its own overall share."""
    return L.client_error_bursts(_entries(spark, data_dir), minutes, factor, min_errors)


def api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawler's API requests as a typed table."""
    return L.api_requests(_entries(spark, data_dir))


def crawl_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories whose requests have been failing since their last success."""
    return L.retry_list(_entries(spark, data_dir))
