"""Readers for the `::`-separated movies, users and ratings files.

Each reader takes a DataFrame of raw lines (one ``value`` column, as produced by
``spark.read.text`` or a table of lines) and returns typed rows. Validation is a
column expression, so a reader and its quarantine are two filters over one scan.
A line is split on the literal ``::`` with no quoting and no trimming of text
fields; numeric fields are decimal integers with optional blanks around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.staging import compute_once
from quarry.functions.text import dat_fields, decimal_int, epoch_seconds_ts, field


def read_lines(spark, path: str) -> DataFrame:
    """One row per line of a text file or folder of text files."""
    return spark.read.text(path)


# ---------------------------------------------------------------- ratings


def _with_parts(lines: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus ``_parts``, the `::` fields of ``value``, split once per line."""
    return compute_once(lines, keep, {"_parts": dat_fields(F.col("value"))})


def _rating_columns(value: Column, parts: Column | None = None) -> dict[str, Column]:
    parts = dat_fields(value) if parts is None else parts
    return {
        "n_fields": F.size(parts),
        "user_id": decimal_int(field(parts, 0)),
        "movie_id": decimal_int(field(parts, 1)),
        "rating_raw": decimal_int(field(parts, 2)),
        "rated_at": epoch_seconds_ts(field(parts, 3)),
    }


def rating_reject_reason(value: Column) -> Column:
    """Why a ratings line is rejected, NULL when it is a valid rating."""
    c = _rating_columns(value)
    return (
        F.when(value == "", F.lit("empty line"))
        .when(c["n_fields"] < 3, F.lit("fewer than three fields"))
        .when(c["user_id"].isNull(), F.lit("user id is not an integer"))
        .when(c["movie_id"].isNull(), F.lit("movie id is not an integer"))
        .when(c["rating_raw"].isNull(), F.lit("rating is not an integer"))
        .when(~c["rating_raw"].between(1, 5), F.lit("rating outside 1 to 5"))
    )


def parse_ratings(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed ratings ``user_id, movie_id, rating, rated_at``; invalid lines are dropped.

    A valid line has at least three fields, the first three decimal integers and a
    rating from 1 to 5. ``rated_at`` is the fourth field read as epoch seconds when it
    is an integer, else NULL. Repeated lines are kept.
    """
    c = _rating_columns(F.col("value"), F.col("_parts"))
    staged = compute_once(_with_parts(lines, list(keep)), list(keep), {"_n": c["n_fields"], "user_id": c["user_id"],
                                              "movie_id": c["movie_id"], "_r": c["rating_raw"],
                                              "rated_at": c["rated_at"]})
    return (
        staged.filter((F.col("_n") >= 3) & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
                & F.col("_r").between(1, 5))
        .select(*keep, "user_id", "movie_id", F.col("_r").cast("int").alias("rating"), "rated_at")
    )


def valid_ratings(lines: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating`` of the valid rating lines."""
    return parse_ratings(lines).select("user_id", "movie_id", "rating")


# ---------------------------------------------------------------- movies


def movie_reject_reason(value: Column) -> Column:
    parts = dat_fields(value)
    return (
        F.when(value == "", F.lit("empty line"))
        .when(F.size(parts) < 3, F.lit("fewer than three fields"))
        .when(decimal_int(field(parts, 0)).isNull(), F.lit("movie id is not an integer"))
    )


def parse_movies(lines: DataFrame) -> DataFrame:
    """Typed movies ``movie_id, title, genres``, title and genres exactly as written.

    Needs at least three fields and an integer id. Repeated lines are kept; callers
    that count movies deduplicate.
    """
    parts = F.col("_parts")
    staged = compute_once(_with_parts(lines, []), [], {"_n": F.size(parts), "movie_id": decimal_int(field(parts, 0)),
                                      "title": field(parts, 1), "genres": field(parts, 2)})
    return (
        staged.filter((F.col("_n") >= 3) & F.col("movie_id").isNotNull())
        .drop("_n")
    )


def distinct_movies(lines: DataFrame) -> DataFrame:
    """Movies of the distinct valid movie lines."""
    return parse_movies(lines.distinct())


# ---------------------------------------------------------------- users


def user_reject_reason(value: Column) -> Column:
    parts = dat_fields(value)
    return (
        F.when(value == "", F.lit("empty line"))
        .when(decimal_int(field(parts, 0)).isNull(), F.lit("user id is not an integer"))
    )


def parse_users(lines: DataFrame) -> DataFrame:
    """Typed users ``user_id, gender, age, occupation, zip``; missing fields are NULL."""
    parts = F.col("_parts")
    staged = compute_once(_with_parts(lines, []), [], {"user_id": decimal_int(field(parts, 0)), "gender": field(parts, 1),
                                      "age": decimal_int(field(parts, 2)).try_cast("int"),
                                      "occupation": decimal_int(field(parts, 3)).try_cast("int"),
                                      "zip": field(parts, 4)})
    return (
        staged.filter(F.col("user_id").isNotNull())
    )


def quarantine(lines: DataFrame, reason: Column, source: str) -> DataFrame:
    """Rejected lines of one file with their text and the reason."""
    return (
        lines.select(F.lit(source).alias("source"), F.col("value"), reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def is_valid_movie_line(value: Column) -> Column:
    return movie_reject_reason(value).isNull()


def is_valid_user_line(value: Column) -> Column:
    return user_reject_reason(value).isNull()


def is_valid_rating_line(value: Column) -> Column:
    return rating_reject_reason(value).isNull()


def user_profiles(lines: DataFrame) -> DataFrame:
    """Distinct ``user_id, gender, age`` of the user lines, gender and age as written."""
    parts = F.col("_parts")
    return (_with_parts(lines, [])
            .select(decimal_int(field(parts, 0)).alias("user_id"), field(parts, 1).alias("gender"), field(parts, 2).alias("age"))
            .filter(F.col("user_id").isNotNull()).distinct())
