"""Ratings jobs over a data folder holding ``movie_lines``, ``user_lines`` and ``rating_lines``.

Each job takes ``(spark, data_dir, ...parameters)`` and returns a DataFrame. The
raw tables hold one text line per row, exactly as in the `::` files; the typed
readers of :mod:`quarry.sources.dat` parse them inside the scan.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import index as idx
from quarry.operators import ratings as R
from quarry.operators import recommendations, sketches, upsert
from quarry.sources import dat
from quarry.sources.tables import read_table, table_path
from quarry.storage import new_location

log = logging.getLogger(__name__)

DEFAULT_MOVIES = (2858, 356, 2329)


def movie_lines(spark, data_dir):
    return read_table(spark, data_dir, "movie_lines")


def user_lines(spark, data_dir):
    return read_table(spark, data_dir, "user_lines")


def rating_lines(spark, data_dir):
    return read_table(spark, data_dir, "rating_lines")


def _ratings(spark, data_dir) -> DataFrame:
    return dat.valid_ratings(rating_lines(spark, data_dir))


def _movies(spark, data_dir) -> DataFrame:
    return dat.distinct_movies(movie_lines(spark, data_dir))


# ------------------------------------------------------------------ ingest


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: all lines, non-empty lines and lines that parse as records."""
    def counts(name, valid):
        return read_table(spark, data_dir, name).agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.col("value") != "").alias("nonempty"),
            F.count_if(valid).alias("parsed")).select(F.lit(name).alias("table_name"), "*")
    return (counts("movie_lines", dat.is_valid_movie_line(F.col("value")))
            .unionByName(counts("user_lines", dat.is_valid_user_line(F.col("value"))))
            .unionByName(counts("rating_lines", dat.is_valid_rating_line(F.col("value")))))


def dat_ingest(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Load the three `::` files into typed tables, quarantining every rejected line.

    Writes ``movies``, ``users`` and ``ratings`` with declared schemas, a
    ``quarantine`` of rejected lines with reasons, and per-file counts of input,
    valid and rejected lines, all under a new folder. Returns the stored ratings.
    """
    location = location or new_location(spark, "dat_ingest")
    sources = {
        "movies": (movie_lines(spark, data_dir), dat.parse_movies, dat.movie_reject_reason),
        "users": (user_lines(spark, data_dir), dat.parse_users, dat.user_reject_reason),
        "ratings": (rating_lines(spark, data_dir), dat.parse_ratings, dat.rating_reject_reason),
    }
    quarantined = None
    for name, (lines, parse, reason) in sources.items():
        parse(lines).write.parquet(f"{location}/{name}")
        q = dat.quarantine(lines, reason(F.col("value")), name)
        quarantined = q if quarantined is None else quarantined.unionByName(q)
    quarantined.write.parquet(f"{location}/quarantine")
    counts = None
    for name, (lines, _, _) in sources.items():
        c = lines.agg(F.count(F.lit(1)).alias("input")).select(F.lit(name).alias("source"), "input")
        counts = c if counts is None else counts.unionByName(c)
    rejected = spark.read.parquet(f"{location}/quarantine").groupBy("source").agg(F.count(F.lit(1)).alias("rejected"))
    (counts.join(rejected, "source", "left").fillna(0, ["rejected"])
     .withColumn("valid", F.col("input") - F.col("rejected"))
     .coalesce(1).write.parquet(f"{location}/counts"))
    return spark.read.parquet(f"{location}/ratings")


# ------------------------------------------------------------------ counts and top-k


def distinct_movie_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct movies with at least one valid rating."""
    return R.distinct_movie_count(_ratings(spark, data_dir))


def genre_movie_count(spark: SparkSession, data_dir: str, genre: str = "Comedy") -> DataFrame:
    """Distinct movies of a genre, by whole-field equality and by list membership."""
    return R.genre_movie_count(dat.parse_movies(movie_lines(spark, data_dir)), genre)


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings per user."""
    return R.ratings_per_user(_ratings(spark, data_dir))


def star_counts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-star and all valid ratings per user."""
    return R.star_counts_per_user(_ratings(spark, data_dir))


def user_rating_total(spark: SparkSession, data_dir: str, user: int = 1) -> DataFrame:
    """Valid ratings of one user."""
    return R.user_rating_total(_ratings(spark, data_dir), user)


def rating_sum_by_title(spark: SparkSession, data_dir: str, genre: str = "Comedy") -> DataFrame:
    """Sum and number of ratings per title of a genre."""
    return R.rating_sum_by_title(_ratings(spark, data_dir), _movies(spark, data_dir), genre)


def top_title_in_genre(spark: SparkSession, data_dir: str, genre: str = "Comedy", metric: str = "sum",
                       k: int = 1) -> DataFrame:
    """The genre's title with the largest rating sum (or count), and that score."""
    return R.top_title_in_genre(_ratings(spark, data_dir), _movies(spark, data_dir), genre, metric, k)


def most_active_user(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The user with the most valid ratings."""
    return R.most_active_user(_ratings(spark, data_dir), k)


def top_five_star_user(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The user with the most five-star ratings, with that user's total."""
    return R.top_five_star_user(_ratings(spark, data_dir), k)


def join_movie_ratings(spark: SparkSession, data_dir: str, genre: str = "Comedy") -> DataFrame:
    """Valid ratings of a genre's movies with their titles."""
    return R.join_movie_ratings(_ratings(spark, data_dir), _movies(spark, data_dir), genre)


def users_rated_all(spark: SparkSession, data_dir: str, movies: Sequence[int] = DEFAULT_MOVIES) -> DataFrame:
    """Distinct users who rated every listed movie, by scanning the ratings."""
    return R.users_rated_all(_ratings(spark, data_dir), movies)


def users_rated_at_least(spark: SparkSession, data_dir: str, movies: Sequence[int] = DEFAULT_MOVIES,
                         m: int = 2) -> DataFrame:
    """Users who rated at least m of the listed movies."""
    return R.users_rated_at_least(_ratings(spark, data_dir), movies, m)


def movie_pair_overlap(spark: SparkSession, data_dir: str, movies: Sequence[int] = DEFAULT_MOVIES) -> DataFrame:
    """Common and combined raters, and Jaccard similarity, of each pair of listed movies."""
    return R.movie_pair_overlap(_ratings(spark, data_dir), movies)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters, mean and title of every rated movie."""
    return R.movie_rating_stats(_ratings(spark, data_dir), dat.parse_movies(movie_lines(spark, data_dir)))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies, ratings and mean rating per genre of the genre lists."""
    return R.genre_rating_stats(_ratings(spark, data_dir), dat.parse_movies(movie_lines(spark, data_dir)))


def user_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ratings and rated movies, the most active user, and the five-star leader."""
    return R.user_activity_summary(_ratings(spark, data_dir))


# ------------------------------------------------------------------ posting index


def build_posting_index(spark: SparkSession, data_dir: str, index: str | None = None,
                        n_buckets: int = idx.DEFAULT_BUCKETS) -> str:
    """Store the movie-to-raters index of the valid ratings; returns its table name."""
    return idx.build_posting_index(_ratings(spark, data_dir), index, n_buckets)


def current_posting_index(spark: SparkSession, data_dir: str) -> str:
    """The posting index's table; it is built only if the ratings changed, or something was merged in, since the last time."""
    known = idx.current_index(spark, "posting_index", table_path(data_dir, "rating_lines"),
                              lambda index: build_posting_index(spark, data_dir, index))
    return build_posting_index(spark, data_dir) if idx.has_increments(spark, known) else known


def posting_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the posting index, then return it as ``movie_id, postings, n``."""
    return idx.posting_arrays(spark, build_posting_index(spark, data_dir))


def index_lookup(spark: SparkSession, data_dir: str, keys: Sequence[int] = (2858,),
                 index: str | None = None) -> DataFrame:
    """Postings of the listed movies, read from the stored index."""
    return idx.posting_lookup(spark, index or current_posting_index(spark, data_dir), keys)


def users_rated_all_indexed(spark: SparkSession, data_dir: str, movies: Sequence[int] = DEFAULT_MOVIES,
                            index: str | None = None) -> DataFrame:
    """Distinct users in the postings of every listed movie, read from the stored index."""
    return R.users_rated_all(idx.posting_lookup(spark, index or current_posting_index(spark, data_dir), movies), movies)


def index_preview(spark: SparkSession, data_dir: str, n: int = 5, index: str | None = None) -> DataFrame:
    """The first n movies of the stored posting index with their postings."""
    return idx.posting_preview(spark, index or current_posting_index(spark, data_dir), n)


def posting_index_append(spark: SparkSession, data_dir: str, cutoff: str = "2030-04-01 00:00:00") -> DataFrame:
    """Build the index from ratings before ``cutoff`` (UTC), then merge the rest in.

    The later ratings, those without a time included, are appended as one
    increment; merging it a second time would do nothing.
    """
    typed = dat.parse_ratings(rating_lines(spark, data_dir))
    before = F.col("rated_at") < F.to_timestamp(F.lit(cutoff + "Z"), "yyyy-MM-dd HH:mm:ssX")
    index = idx.build_posting_index(typed.filter(before))
    idx.append_postings(spark, index, typed.filter(~before | F.col("rated_at").isNull()), f"ratings from {cutoff}")
    return idx.posting_arrays(spark, index)


# ------------------------------------------------------------------ current ratings


def ratings_upsert(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Merge the ratings file into a current-ratings table keyed by user and movie."""
    location = location or new_location(spark, "current_ratings")
    upsert.merge_ratings(spark, location, dat.parse_ratings(rating_lines(spark, data_dir)))
    return upsert.current_ratings(spark, location)


# ------------------------------------------------------------------ the report job


def ratings_report(spark: SparkSession, data_dir: str, genre: str = "Comedy",
                   movies: Sequence[int] = DEFAULT_MOVIES) -> DataFrame:
    """The ratings report: line counts, genre size, top title, and users who rated all of ``movies``.

    The last answer is computed by scanning the ratings and through the stored
    posting index, and the two must agree. The scan, the index build and the
    lookup are timed separately, and the timings logged.
    """
    ratings = _ratings(spark, data_dir)
    mv = _movies(spark, data_dir)
    timings = {}

    t0 = time.perf_counter()
    by_scan = R.users_rated_all(ratings, movies).first()["users"]
    timings["scan_s"] = time.perf_counter() - t0

    t0 = time.perf_counter()
    index = build_posting_index(spark, data_dir)
    timings["index_build_s"] = time.perf_counter() - t0

    t0 = time.perf_counter()
    by_index = R.users_rated_all(idx.posting_lookup(spark, index, movies), movies).first()["users"]
    timings["index_lookup_s"] = time.perf_counter() - t0
    if by_scan != by_index:
        raise AssertionError(f"scan found {by_scan} users, the index {by_index}")
    log.info("ratings report timings: %s", timings)

    lines_n = (movie_lines(spark, data_dir).agg(F.count(F.lit(1)).alias("n")).first()["n"],
               user_lines(spark, data_dir).agg(F.count(F.lit(1)).alias("n")).first()["n"])
    comedy = R.genre_movies(mv, genre).agg(F.count_distinct("movie_id").alias("n")).first()["n"]
    top = R.top_title_in_genre(ratings, mv, genre).first()
    row = (lines_n[0], lines_n[1], comedy, top["title"] if top else None, top["score"] if top else None, by_scan)
    return spark.createDataFrame(
        [row], "movie_lines_n BIGINT, user_lines_n BIGINT, comedy_movies BIGINT, top_title STRING, "
               "top_score BIGINT, users_all_given BIGINT")


# ------------------------------------------------------------------ sketches


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct raters of every rated movie, in bounded memory per movie."""
    est = sketches.approx_distinct(_ratings(spark, data_dir), "movie_id", "user_id")
    return est.select("movie_id", F.col("est").cast("bigint").alias("est_raters"))


def approx_top_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most-rated movies by estimated count, from one bounded-memory pass."""
    est = sketches.frequent_items(_ratings(spark, data_dir), "movie_id", k)
    order = [F.desc("est_n"), F.asc("movie_id")]
    top = est.select(F.col("item").alias("movie_id"), "est_n").orderBy(*order).limit(k)
    return R.with_place(top, order).select("place", "movie_id", "est_n")


def genre_top_titles(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k titles with the largest rating sum in every genre."""
    return R.genre_top_titles(_ratings(spark, data_dir), _movies(spark, data_dir), k)


def delimited_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings ``user_id, movie_id, rating, rated_at`` read from the rating lines, without storing them."""
    return dat.parse_ratings(rating_lines(spark, data_dir))


def users_rated_all_intersect(spark: SparkSession, data_dir: str,
                              movies: Sequence[int] = DEFAULT_MOVIES) -> DataFrame:
    """Users who rated every listed movie, as the intersection of each movie's set of raters."""
    return R.users_rated_all_intersect(_ratings(spark, data_dir), movies)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``user_id, movie_id`` pairs of the valid ratings."""
    return _ratings(spark, data_dir).select("user_id", "movie_id").distinct()


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's number and share of ratings per genre."""
    return R.user_genre_affinity(_ratings(spark, data_dir), dat.parse_movies(movie_lines(spark, data_dir)))


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every rated movie, the k movies whose raters overlap most with its own."""
    return recommendations.similar_movies(_ratings(spark, data_dir), k)


def movie_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every user, the k unrated movies that share most raters with the movies they rated."""
    current = upsert.latest_versions(dat.parse_ratings(rating_lines(spark, data_dir)).distinct())
    titles = dat.parse_movies(movie_lines(spark, data_dir)).groupBy("movie_id").agg(F.min("title").alias("title"))
    return recommendations.recommendations(current, similar_movies(spark, data_dir), titles, k)


def audience_report(spark: SparkSession, data_dir: str, text_files: bool = False) -> DataFrame:
    """Raters, ratings and mean rating per genre, gender and age group.

    With ``text_files``, the folder holds ``movies.dat``, ``users.dat`` and ``ratings.dat``
    (files or folders of them) instead of the tables of lines.
    """
    if text_files:
        movies, users, ratings = (dat.read_lines(spark, f"{data_dir.rstrip('/')}/{n}.dat") for n in ("movies", "users", "ratings"))
    else:
        movies, users, ratings = (read(spark, data_dir) for read in (movie_lines, user_lines, rating_lines))
    return R.audience(dat.valid_ratings(ratings), dat.parse_movies(movies), dat.user_profiles(users))


def missing_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie and user ids that ratings refer to but the movies and users files lack."""
    return R.missing_references(_ratings(spark, data_dir), dat.parse_movies(movie_lines(spark, data_dir)),
                                dat.parse_users(user_lines(spark, data_dir)))
