"""Stored inverted indexes: movie to raters, and log-field value to log entries.

A lazy ``groupBy`` is not an index: a lookup on it is planned as a filtered scan of
everything. Here an index is a table of the session's catalogue with one flat row per
posting, bucketed and sorted by key. Spark knows that layout, so a lookup that filters on
the key reads only the key's bucket and, by the sorting, only its share of the files. Flat
rows also mean that a hot key (one movie with a tenth of all ratings, one log level)
spreads over many files instead of forming one giant array; the array form is produced
only on request, per key.

An index lives as long as the catalogue does: with a persistent one, other sessions see it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.storage import bucketed_table, dealt_to_buckets, input_state, new_name

DEFAULT_BUCKETS = 64
FIRST_BATCH = "first"


def current_index(spark: SparkSession, name: str, path: str, build: Callable[[str], str]) -> str:
    """The index over the table at ``path``: the known one while the table's files stay as they were, or else a new one.

    ``build`` stores an index under the table name that it is given.
    """
    index = f"{name}_{input_state(spark, path)}"
    return index if spark.catalog.tableExists(index) else build(index)


def lookup(spark: SparkSession, index: str, key: str, keys: Sequence) -> DataFrame:
    """Rows of ``index`` whose ``key`` is one of ``keys``; ``None`` finds rows whose key is NULL.

    Repeated keys are looked up once.
    """
    wanted = dict.fromkeys(keys)
    found = F.col(key).isin([k for k in wanted if k is not None])
    return spark.table(index).filter(found | F.col(key).isNull() if None in wanted else found)


def as_arrays(flat: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Array form ``key, out, n`` of flat postings: values sorted ascending, repeats kept."""
    return flat.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(out),
                                 F.count(F.lit(1)).alias("n"))


# ------------------------------------------------------------- posting index


def build_posting_index(ratings: DataFrame, index: str | None = None, n_buckets: int = DEFAULT_BUCKETS) -> str:
    """Store the movie-to-raters index of ``ratings``, one flat row per rating; returns its table name.

    ``batch`` tells which increment a row came with (``append_postings``).
    """
    flat = ratings.select("movie_id", "user_id", F.lit(FIRST_BATCH).alias("batch"))
    return bucketed_table(flat, index or new_name("posting_index"), "movie_id", n_buckets, ["user_id"], "batch")


def has_increments(spark: SparkSession, index: str) -> bool:
    """Whether anything was merged into a posting index since it was built."""
    return not spark.table(index).filter(F.col("batch") != FIRST_BATCH).isEmpty()


def posting_arrays(spark: SparkSession, index: str) -> DataFrame:
    """``movie_id, postings, n`` for every movie of a stored posting index."""
    return as_arrays(spark.table(index), "movie_id", "user_id", "postings")


def posting_lookup(spark: SparkSession, index: str, movie_ids: Sequence[int]) -> DataFrame:
    """``movie_id, user_id`` rows stored under the listed movies, repeats kept."""
    return lookup(spark, index, "movie_id", [int(m) for m in movie_ids]).select("movie_id", "user_id")


def posting_preview(spark: SparkSession, index: str, n: int = 5) -> DataFrame:
    """Array form of the ``n`` smallest movie ids of a stored posting index."""
    flat = spark.table(index)
    first = flat.select("movie_id").distinct().orderBy("movie_id").limit(n)
    # The broadcast side holds at most n keys.
    chosen = flat.join(F.broadcast(first), "movie_id", "left_semi")
    return as_arrays(chosen, "movie_id", "user_id", "postings").orderBy("movie_id")


def _fingerprint(df: DataFrame) -> str:
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.coalesce(F.sum(F.xxhash64(*df.columns) % F.lit(1 << 40)), F.lit(0)).alias("h")).first()
    return f"{row['n']}-{row['h']}"


def append_postings(spark: SparkSession, index: str, ratings: DataFrame, batch_name: str) -> bool:
    """Merge new ratings into a stored posting index without rebuilding it; returns whether rows were added.

    An increment becomes a partition of its own, named after it and its content, so merging
    the same one again does nothing, while new content under a used name, or equal content
    under a new one, is merged. A partition appears as a whole or not at all: a merge that
    broke off can be repeated.
    """
    flat = ratings.select("movie_id", "user_id")
    batch = f"{batch_name} {_fingerprint(flat)}"
    known = spark.table(index)
    if known.filter(F.col("batch") == batch).limit(1).count():
        return False
    n_buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").filter("col_name = 'Num Buckets'").first()["data_type"])
    rows = dealt_to_buckets(flat.withColumn("batch", F.lit(batch)), "movie_id", n_buckets, ["user_id"])
    mode, usual = "spark.sql.sources.partitionOverwriteMode", spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    # In this mode Spark moves the new partition in place when all of it is written, and touches no other.
    spark.conf.set(mode, "dynamic")
    try:
        rows.select(known.columns).write.insertInto(index, overwrite=True)
    finally:
        spark.conf.set(mode, usual)
    return True


# ------------------------------------------------------------- record index

RECORD_FIELDS = ("debug_level", "timestamp", "download_id", "retrieval_stage", "rest")


def check_field(field: str) -> str:
    if field not in RECORD_FIELDS:
        raise ValueError(f"cannot index on {field!r}; choose one of {', '.join(RECORD_FIELDS)}")
    return field


def record_key(field: str):
    """The index key of an entry: the field's text; an instant as ``yyyy-MM-dd HH:mm:ss`` UTC."""
    check_field(field)
    if field == "timestamp":
        # Shift the session-zone rendering to UTC wall-clock time before formatting.
        return F.date_format(F.to_utc_timestamp(F.col("timestamp"), F.current_timezone()),
                             "yyyy-MM-dd HH:mm:ss")
    return F.col(field)


def build_record_index(entries: DataFrame, field: str, index: str | None = None,
                       n_buckets: int = DEFAULT_BUCKETS) -> str:
    """Store parsed log entries under the value of ``field`` (``index_key``), one row per entry; returns the table name."""
    check_field(field)
    flat = entries.select(record_key(field).cast("string").alias("index_key"), *entries.columns)
    return bucketed_table(flat, index or new_name(f"record_index_{field}"), "index_key", n_buckets, ["file_name", "line_no"])


def record_lookup(spark: SparkSession, index: str, keys: Sequence) -> DataFrame:
    """Entries stored under ``keys`` (``None`` for malformed entries)."""
    return lookup(spark, index, "index_key", keys)
