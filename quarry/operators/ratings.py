"""Questions over typed ratings and movies.

Inputs are the typed frames of :mod:`quarry.sources.dat`: ratings with
``user_id, movie_id, rating`` and movies with ``movie_id, title, genres``.
Aggregations are ordinary ``groupBy`` plans, so Spark combines on the map side
before shuffling; a hot movie or user therefore costs one partial row per task.
Where a question only needs per-movie totals, ratings are pre-aggregated per
movie before any join with movies, so the join never sees raw rating rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ids(movie_ids: Sequence[int]) -> list[int]:
    ids = sorted({int(m) for m in movie_ids})
    if not ids:
        raise ValueError("the list of movie ids is empty")
    return ids


def genre_movies(movies: DataFrame, genre: str = "Comedy", match: str = "exact") -> DataFrame:
    """``movie_id, title`` of one genre, a row for each of ``movies``.

    ``match="exact"`` compares the whole genres field; ``match="any"`` looks for the
    genre among its ``|``-separated pieces. Case and blanks matter in both.
    """
    if match == "exact":
        cond = F.col("genres") == F.lit(genre)
    elif match == "any":
        cond = F.array_contains(F.split("genres", r"\|"), genre)
    else:
        raise ValueError(f"unknown match mode {match!r}")
    return movies.filter(cond).select("movie_id", "title")


def genre_movie_count(movies: DataFrame, genre: str = "Comedy") -> DataFrame:
    """Two rows, ``genre, mode, movies``: distinct ids by exact genre field and by membership."""
    pieces = F.split("genres", r"\|")
    return movies.agg(
        F.count_distinct(F.when(F.col("genres") == genre, F.col("movie_id"))).alias("exact"),
        F.count_distinct(F.when(F.array_contains(pieces, genre), F.col("movie_id"))).alias("any"),
    ).select(F.lit(genre).alias("genre"),
             F.explode(F.array(
                 F.struct(F.lit("exact").alias("mode"), F.col("exact").alias("movies")),
                 F.struct(F.lit("any").alias("mode"), F.col("any").alias("movies")))).alias("r")
             ).select("genre", "r.mode", "r.movies")


def join_movie_ratings(ratings: DataFrame, movies: DataFrame, genre: str = "Comedy") -> DataFrame:
    """Every valid rating of a genre movie with the movie's title.

    Inner join on ``movie_id``: unrated movies and ratings of other movies drop out;
    an id with two different movie lines yields one row per line.
    """
    gm = genre_movies(movies, genre)
    return ratings.join(gm, "movie_id").select("user_id", "movie_id", "title", "rating")


def _per_movie(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        F.sum("rating").alias("score"), F.count(F.lit(1)).alias("n"))


def rating_sum_by_title(ratings: DataFrame, movies: DataFrame, genre: str = "Comedy", match: str = "exact") -> DataFrame:
    """``title, score, n``: sum and number of ratings per title of a genre's movies.

    Movies sharing a title add into one row. Ratings are totalled per movie first,
    so the join with movies handles one row per movie instead of every rating.
    """
    gm = genre_movies(movies, genre, match)
    return (
        _per_movie(ratings).join(gm, "movie_id")
        .groupBy("title").agg(F.sum("score").cast("bigint").alias("score"), F.sum("n").cast("bigint").alias("n"))
    )


def with_place(top: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of an already-limited top-k frame from 1 in ``order``."""
    return top.withColumn("place", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_title_in_genre(ratings: DataFrame, movies: DataFrame, genre: str = "Comedy",
                       metric: str = "sum", k: int = 1, match: str = "exact") -> DataFrame:
    """``place, title, score``: the k titles of a genre with the largest score.

    ``match`` is that of :func:`genre_movies`.

    ``metric="sum"`` scores a title by the sum of its rating values, ``"count"`` by
    the number of its ratings. Ties go to the smaller title by code points.
    """
    if metric not in ("sum", "count"):
        raise ValueError(f"unknown metric {metric!r}")
    scored = rating_sum_by_title(ratings, movies, genre, match)
    scored = scored.select("title", F.col("score" if metric == "sum" else "n").alias("score"))
    order = [F.desc("score"), F.asc("title")]
    top = scored.orderBy(*order).limit(k)
    return with_place(top, order).select("place", "title", "score")


def ratings_per_user(ratings: DataFrame) -> DataFrame:
    """``user_id, n``: number of ratings by each user, repeats included."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def star_counts_per_user(ratings: DataFrame) -> DataFrame:
    """``user_id, five_star, total`` for each user with a rating."""
    return ratings.groupBy("user_id").agg(
        F.count_if(F.col("rating") == 5).alias("five_star"), F.count(F.lit(1)).alias("total"))


def user_rating_total(ratings: DataFrame, user: int = 1) -> DataFrame:
    """One row ``user_id, n`` for one user; 0 for an unknown user."""
    return ratings.agg(F.count_if(F.col("user_id") == F.lit(user).cast("bigint")).alias("n")).select(
        F.lit(user).cast("bigint").alias("user_id"), "n")


def most_active_user(ratings: DataFrame, k: int = 1) -> DataFrame:
    """``place, user_id, n``: the k users with most ratings, ties to the smaller id."""
    order = [F.desc("n"), F.asc("user_id")]
    top = ratings_per_user(ratings).orderBy(*order).limit(k)
    return with_place(top, order).select("place", "user_id", "n")


def top_five_star_user(ratings: DataFrame, k: int = 1) -> DataFrame:
    """``place, user_id, five_star, total``: the k users with most five-star ratings."""
    order = [F.desc("five_star"), F.asc("user_id")]
    top = star_counts_per_user(ratings).orderBy(*order).limit(k)
    return with_place(top, order).select("place", "user_id", "five_star", "total")


def distinct_movie_count(ratings: DataFrame) -> DataFrame:
    """One row ``movies``: distinct movie ids with a rating."""
    return ratings.agg(F.count_distinct("movie_id").alias("movies"))


def listed_movies_rated(ratings: DataFrame, movie_ids: Sequence[int]) -> DataFrame:
    """``user_id, rated``: which of the listed movies each user rated, ascending.

    One shuffle with map-side combining; a user's array is no longer than the list.
    """
    return (ratings.filter(F.col("movie_id").isin(_ids(movie_ids)))
            .groupBy("user_id").agg(F.sort_array(F.collect_set("movie_id")).alias("rated")))


def users_rated_all(ratings: DataFrame, movie_ids: Sequence[int] = (2858, 356, 2329)) -> DataFrame:
    """One row ``users``: distinct users who rated every listed movie.

    Several ratings of one movie count once; repeats in the list count once.
    """
    return listed_movies_rated(ratings, movie_ids).agg(F.count_if(F.size("rated") == len(_ids(movie_ids))).alias("users"))


def users_rated_all_intersect(ratings: DataFrame, movie_ids: Sequence[int] = (2858, 356, 2329)) -> DataFrame:
    """The same answer as :func:`users_rated_all`, as an intersection of per-movie user sets."""
    from functools import reduce
    ids = _ids(movie_ids)
    sets = [ratings.filter(F.col("movie_id") == F.lit(i).cast("bigint")).select("user_id") for i in ids]
    return reduce(DataFrame.intersect, sets).agg(F.count(F.lit(1)).alias("users"))


def users_rated_at_least(ratings: DataFrame, movie_ids: Sequence[int] = (2858, 356, 2329),
                         m: int = 2) -> DataFrame:
    """``user_id, matched``: users who rated at least ``m`` distinct listed movies."""
    ids = _ids(movie_ids)
    if not 1 <= m <= len(ids):
        raise ValueError("m must be between 1 and the number of listed movies")
    return (listed_movies_rated(ratings, ids).select("user_id", F.size("rated").cast("bigint").alias("matched"))
            .filter(F.col("matched") >= m))


def movie_pair_overlap(ratings: DataFrame, movie_ids: Sequence[int] = (2858, 356, 2329)) -> DataFrame:
    """``movie_a, movie_b, common, either, jaccard`` for each unordered pair of listed movies.

    Users are reduced to the set of listed movies they rated, and equal sets are
    counted, so pairs are made once per set and not once per user.
    """
    ids = _ids(movie_ids)
    sets = listed_movies_rated(ratings, ids).groupBy("rated").agg(F.count(F.lit(1)).alias("users"))
    movies = sets.sparkSession.createDataFrame([(i,) for i in ids], "movie_id BIGINT")
    one = sets.select(F.explode("rated").alias("movie_id"), "users").groupBy("movie_id").agg(F.sum("users").alias("n"))
    one = movies.join(one, "movie_id", "left").select("movie_id", F.coalesce("n", F.lit(0)).alias("n"))
    both = (sets.select(F.explode("rated").alias("movie_a"), "rated", "users")
            .select("movie_a", F.explode("rated").alias("movie_b"), "users").filter("movie_a < movie_b")
            .groupBy("movie_a", "movie_b").agg(F.sum("users").alias("common")))
    a = one.select(F.col("movie_id").alias("movie_a"), F.col("n").alias("n_a"))
    b = one.select(F.col("movie_id").alias("movie_b"), F.col("n").alias("n_b"))
    out = (a.join(b, F.col("movie_a") < F.col("movie_b")).join(both, ["movie_a", "movie_b"], "left")
           .withColumn("common", F.coalesce("common", F.lit(0)).cast("bigint"))
           .withColumn("either", (F.col("n_a") + F.col("n_b") - F.col("common")).cast("bigint")))
    return out.select("movie_a", "movie_b", "common", "either",
                      F.when(F.col("either") > 0, F.col("common") / F.col("either")).alias("jaccard"))


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``movie_id, title, n, raters, mean`` for every rated movie.

    The title is the smallest of the id's titles by code points, NULL without a movie line.
    """
    stats = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("raters"),
        F.avg("rating").alias("mean"))
    titles = movies.groupBy("movie_id").agg(F.min("title").alias("title"))
    return stats.join(titles, "movie_id", "left").select("movie_id", "title", "n", "raters", "mean")


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct ``movie_id, genre`` pairs, empty pieces of the genre list dropped."""
    return (movies.select("movie_id", F.explode(F.split("genres", r"\|")).alias("genre"))
            .filter(F.col("genre") != "").distinct())


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``genre, movies, ratings, mean``: each movie counted under every genre of its list."""
    per_movie = _per_movie(ratings)
    return (
        movie_genres(movies).join(per_movie, "movie_id", "left")
        .groupBy("genre").agg(
            F.count(F.lit(1)).alias("movies"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("ratings"),
            (F.sum("score") / F.sum("n")).alias("mean"))
    )


def user_activity_summary(ratings: DataFrame) -> DataFrame:
    """One row: number of ratings, of rated movies, the most active user and the five-star leader.

    Per-user and per-movie aggregates are stacked and folded by one global aggregate;
    ties go to the smaller user id, and empty input gives 0 and NULLs.
    """
    users = star_counts_per_user(ratings).select(
        F.lit("u").alias("kind"), "user_id", F.col("total").alias("n"), "five_star")
    movies = ratings.select("movie_id").distinct().select(
        F.lit("m").alias("kind"), F.lit(None).cast("bigint").alias("user_id"),
        F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("bigint").alias("five_star"))
    stacked = users.unionByName(movies)
    is_u = F.col("kind") == "u"
    active = F.min_by(F.when(is_u, F.struct((-F.col("n")).alias("k"), F.col("user_id").alias("u"),
                                            F.col("n").alias("n"))),
                      F.when(is_u, F.struct(-F.col("n"), F.col("user_id"))))
    star = F.min_by(F.when(is_u, F.struct(F.col("user_id").alias("u"), F.col("five_star").alias("s"),
                                          F.col("n").alias("t"))),
                    F.when(is_u, F.struct(-F.col("five_star"), F.col("user_id"))))
    return stacked.agg(
        F.coalesce(F.sum(F.when(is_u, F.col("n"))), F.lit(0)).cast("bigint").alias("ratings_n"),
        F.count_if(F.col("kind") == "m").alias("movies_rated"),
        active.alias("a"), star.alias("s"),
    ).select("ratings_n", "movies_rated", F.col("a.u").alias("active_user"), F.col("a.n").alias("active_n"),
             F.col("s.u").alias("star_user"), F.col("s.s").alias("star_n"), F.col("s.t").alias("star_total"))


def genre_top_titles(ratings: DataFrame, movies: DataFrame, k: int = 3) -> DataFrame:
    """``genre, place, title, score``: the k titles with the largest rating sum in every genre.

    A movie counts under each genre of its list; titles shared by several ids are
    merged. Ratings are totalled per movie before the join, and the ranking window
    is per genre over one row per title.
    """
    per_title = (movie_genres(movies).join(genre_movies_titles(movies), "movie_id")
                 .join(_per_movie(ratings), "movie_id")
                 .groupBy("genre", "title").agg(F.sum("score").cast("bigint").alias("score")))
    w = Window.partitionBy("genre").orderBy(F.desc("score"), F.asc("title"))
    return (per_title.withColumn("place", F.row_number().over(w).cast("int")).filter(F.col("place") <= k)
            .select("genre", "place", "title", "score"))


def genre_movies_titles(movies: DataFrame) -> DataFrame:
    """Distinct ``movie_id, title`` pairs."""
    return movies.select("movie_id", "title").distinct()


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``user_id, genre, n, share``: each user's ratings per genre and their share of all the user's ratings.

    A rating counts under every genre of its movie; ratings of movies without a
    movie line count only in the user's total. Ratings are first counted per user
    and movie, so the join with genres sees one row per pair, and the per-user
    totals are a separate map-side-combined aggregate.
    """
    pairs = ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("k"))
    per_genre = (pairs.join(movie_genres(movies), "movie_id")
                 .groupBy("user_id", "genre").agg(F.sum("k").cast("bigint").alias("n")))
    totals = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    return (per_genre.join(totals, "user_id")
            .select("user_id", "genre", "n", (F.col("n") / F.col("total")).alias("share")))


def audience(ratings: DataFrame, movies: DataFrame, profiles: DataFrame) -> DataFrame:
    """``genre, gender, age, raters, ratings, mean``: who rates the movies of each genre.

    ``profiles`` holds distinct ``user_id, gender, age``. A rating counts under each genre of
    its movie and each profile of its user; users without a profile have NULL gender and age.
    Ratings are totalled per user and genre before profiles are joined, so every joined row
    is one rater.
    """
    pairs = ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    per_user = (pairs.join(movie_genres(movies), "movie_id").groupBy("user_id", "genre")
                .agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    return (per_user.join(profiles, "user_id", "left").groupBy("genre", "gender", "age")
            .agg(F.count(F.lit(1)).alias("raters"), F.sum("n").alias("ratings"),
                 (F.sum("total") / F.sum("n")).alias("mean")))


def missing_references(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """``kind, id, ratings``: movie and user ids of ratings that ``movies`` or ``users`` lack."""
    named = F.array(F.struct(F.lit("movie").alias("kind"), F.col("movie_id").alias("id")),
                    F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("id")))
    used = ratings.select(F.inline(named)).groupBy("kind", "id").agg(F.count(F.lit(1)).alias("ratings"))
    known = (movies.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"))
             .unionByName(users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"))))
    return used.join(known, ["kind", "id"], "left_anti")
