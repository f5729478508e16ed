"""Questions over parsed crawler log entries.

Entries have the columns of :data:`quarry.sources.crawl.ENTRY_SCHEMA`. Counting
questions are single ``groupBy`` plans with map-side combining, so a client that
writes a third of all lines costs one partial row per task, not a hot shuffle key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.staging import compute_once
from quarry.functions.repos import DEFAULT_MARKER, mentions_repository, repo_positional, with_repo_name


def repo_mentions(entries: DataFrame, marker: str = DEFAULT_MARKER, first_word_fallback: bool = True) -> DataFrame:
    """Repository-related entries with the repository they name (``repo``, possibly NULL)."""
    rows = (entries.filter(F.col("rest").isNotNull() & mentions_repository(F.col("rest")))
            .select("file_name", "line_no", "download_id", "timestamp", "rest"))
    return with_repo_name(rows, "rest", "repo", marker, first_word_fallback).drop("rest")


def positional_repos(entries: DataFrame) -> DataFrame:
    """``file_name, line_no, download_id, repo_pos`` for entries with a message."""
    return (entries.filter(F.col("rest").isNotNull())
            .select("file_name", "line_no", "download_id", repo_positional(F.col("rest")).alias("repo_pos")))


def client_repo_count(mentions: DataFrame, client: str) -> DataFrame:
    """One row ``client, repos``: distinct non-NULL repositories of one client (0 if unknown)."""
    return (mentions.filter(F.col("download_id") == F.lit(client))
            .agg(F.count_distinct("repo").alias("repos"))
            .select(F.lit(client).alias("client"), "repos"))


def repos_per_client(mentions: DataFrame) -> DataFrame:
    """``client, lines, repos`` for every client with a repository-related line."""
    return (mentions.filter(F.col("download_id").isNotNull())
            .groupBy(F.col("download_id").alias("client"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("repo").alias("repos")))


def repo_groups(positional: DataFrame) -> DataFrame:
    """``repo, n`` over rows with a non-empty positional repository."""
    return (positional.filter(F.col("repo_pos") != "")
            .groupBy(F.col("repo_pos").alias("repo")).agg(F.count(F.lit(1)).alias("n")))


def level_counts_by_client(entries: DataFrame) -> DataFrame:
    """``download_id, debug_level, n``; NULLs (malformed rows) form their own group."""
    return entries.groupBy("download_id", "debug_level").agg(F.count(F.lit(1)).alias("n"))


def stage_error_share(entries: DataFrame) -> DataFrame:
    """Per stage: lines, ERROR and WARN lines, and their shares (levels compared exactly)."""
    return (entries.filter(F.col("retrieval_stage").isNotNull())
            .groupBy("retrieval_stage")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("debug_level") == "ERROR").alias("errors"),
                 F.count_if(F.col("debug_level") == "WARN").alias("warnings"))
            .withColumn("error_share", F.col("errors") / F.col("lines"))
            .withColumn("warn_share", F.col("warnings") / F.col("lines")))


def client_sessions(entries: DataFrame, gap_seconds: int = 30 * 60, chunk_seconds: int = 86400) -> DataFrame:
    """Sessions of each client: maximal runs whose consecutive lines are at most ``gap_seconds`` apart.

    A busy client would put all of its lines in one window partition, so the work
    is split by time: lines are first counted per distinct instant, sessions are
    found inside each (client, chunk of ``chunk_seconds``) in parallel, and then the
    per-chunk sessions, far fewer than lines, are stitched across chunk borders
    with the same gap rule. The result equals a single ordered pass per client.
    """
    per_instant = (entries.filter(F.col("download_id").isNotNull() & F.col("timestamp").isNotNull())
                   .groupBy(F.col("download_id").alias("client"), F.col("timestamp").alias("ts"))
                   .agg(F.count(F.lit(1)).alias("lines")))
    secs = F.unix_micros("ts")
    per_instant = per_instant.withColumn("us", secs).withColumn(
        "chunk", F.floor(F.col("us") / F.lit(chunk_seconds * 1_000_000)))
    w = Window.partitionBy("client", "chunk").orderBy("us")
    gap_us = gap_seconds * 1_000_000
    starts = per_instant.withColumn(
        "new", F.coalesce((F.col("us") - F.lag("us").over(w)) > gap_us, F.lit(True)).cast("int"))
    local = (starts.withColumn("sid", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("client", "chunk", "sid")
             .agg(F.min("us").alias("start_us"), F.max("us").alias("end_us"), F.sum("lines").alias("lines")))
    w2 = Window.partitionBy("client").orderBy("start_us")
    stitched = local.withColumn(
        "new", F.coalesce((F.col("start_us") - F.lag("end_us").over(w2)) > gap_us, F.lit(True)).cast("int"))
    stitched = stitched.withColumn("gid", F.sum("new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return (stitched.groupBy("client", "gid")
            .agg(F.min("start_us").alias("s"), F.max("end_us").alias("e"), F.sum("lines").alias("lines"))
            .select("client", F.timestamp_micros("s").alias("session_start"),
                    F.timestamp_micros("e").alias("session_end"), F.col("lines").cast("bigint").alias("lines")))


def malformed_line_summary(flags: DataFrame) -> DataFrame:
    """Per file: lines, empty lines, malformed non-empty lines, and repeated positions."""
    per_pos = flags.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.count_if("empty").alias("empty"),
        F.count_if("malformed").alias("malformed"))
    return per_pos.groupBy("file_name").agg(
        F.sum("copies").cast("bigint").alias("lines"), F.sum("empty").cast("bigint").alias("empty"),
        F.sum("malformed").cast("bigint").alias("malformed"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated"))


# Request durations written in messages, e.g. `Total: 250 ms` or `Time: 236 ms`.
DURATION = r"(?:Total|Time): ([0-9]+) ms"


def stage_latency_stats(entries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per stage: lines that report a duration, and the mean, median, 90th and 99th percentile and maximum.

    Percentiles are approximate (``percentile_approx``, relative rank error about
    ``1 / accuracy``); counts, means and maxima are exact.
    """
    ms = F.regexp_extract("rest", DURATION, 1)
    timed = (entries.filter(F.col("retrieval_stage").isNotNull() & F.col("rest").rlike(DURATION))
             .select("retrieval_stage", ms.cast("bigint").alias("ms")))
    q = F.percentile_approx("ms", [0.5, 0.9, 0.99], accuracy)
    return (timed.groupBy("retrieval_stage")
            .agg(F.count(F.lit(1)).alias("timed_lines"), F.avg("ms").alias("mean_ms"), q.alias("q"),
                 F.max("ms").alias("max_ms"))
            .select("retrieval_stage", "timed_lines", "mean_ms", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"), "max_ms"))


def client_error_bursts(entries: DataFrame, minutes: int = 10, factor: float = 3.0, min_errors: int = 2) -> DataFrame:
    """Windows in which a client's share of ERROR lines is at least ``factor`` times its overall share.

    Lines are counted per client and tumbling event-time window (map-side
    combined); a client's overall share is summed from its windows, so the raw
    lines are aggregated once. Windows need at least ``min_errors`` errors.
    """
    per_window = (entries.filter(F.col("download_id").isNotNull() & F.col("timestamp").isNotNull())
                  .groupBy(F.col("download_id").alias("client"), F.window("timestamp", f"{minutes} minutes").alias("w"))
                  .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("debug_level") == "ERROR").alias("errors")))
    per_client = per_window.groupBy("client").agg(
        (F.sum("errors") / F.sum("lines")).alias("client_share"))
    return (per_window.join(per_client, "client")
            .withColumn("share", F.col("errors") / F.col("lines"))
            .filter((F.col("errors") >= min_errors) & (F.col("share") >= F.lit(factor) * F.col("client_share")))
            .select("client", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "lines", "errors", "share", "client_share"))


REQUEST_OUTCOMES = {"Successful request. ": True, "Failed request. ": False}


def api_requests(entries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """API requests reported in log messages, with outcome, URL, status, remaining quota and duration.

    A message is an outcome and a list of ``name: value`` parts; the first value of a name
    counts. Access tokens and addresses are left out. ``keep`` names more columns to copy.
    """
    good, bad = REQUEST_OUTCOMES
    copied = ["file_name", "line_no", "download_id", "timestamp", *keep]
    rest = F.col("rest")
    told = entries.filter(rest.startswith(good) | rest.startswith(bad))
    parts = compute_once(told, copied, {
        "succeeded": rest.startswith(good),
        "_parts": F.split(F.regexp_replace(rest, r"\A(Successful|Failed) request\. ", ""), ", ")})

    def value(name: str):
        first = F.get(F.filter("_parts", lambda p: p.startswith(f"{name}: ")), F.lit(0))
        return F.substring(first, len(name) + 3, 2 ** 31 - 1)

    def number(text, kind: str):
        return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast(kind))

    return parts.select(
        *copied, "succeeded", value("URL").alias("url"), number(value("Status code"), "int").alias("status_code"),
        number(value("Remaining"), "bigint").alias("remaining"),
        number(F.regexp_replace(value("Total"), r" ms\z", ""), "bigint").alias("total_ms"))


def retry_list(entries: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """``repo, failures, first_failed_at, last_failed_at, status_code``: repositories failing since their last success.

    Failures at the time of the last success are still open. Requests are first totalled per
    repository and second, so a repository that is asked for constantly stays small.
    """
    requests = api_requests(entries.filter(F.col("rest").contains(marker)), ("rest",)).dropDuplicates(["file_name", "line_no"])
    named = with_repo_name(requests, "rest", "repo", marker).filter(F.col("repo").isNotNull())
    moments = named.groupBy("repo", "timestamp").agg(
        F.count_if("succeeded").alias("successes"), F.count_if(~F.col("succeeded")).alias("failures"),
        F.min(F.when(~F.col("succeeded"), F.col("status_code"))).alias("code"))
    last = moments.filter("successes > 0").groupBy("repo").agg(F.max("timestamp").alias("succeeded_at"))
    return (moments.filter("failures > 0").join(last, "repo", "left")
            .filter("succeeded_at is null or timestamp >= succeeded_at")
            .groupBy("repo").agg(
                F.sum("failures").alias("failures"), F.min("timestamp").alias("first_failed_at"),
                F.max("timestamp").alias("last_failed_at"), F.max_by("code", "timestamp").alias("status_code")))
