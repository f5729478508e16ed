"""Ratings jobs on small hand-built `::` files, and the equalities between scan and index answers."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import index as idx
from quarry.operators import ratings as R
from quarry.sources import dat

# Made-up movie and rating lines for the test; two ids share a title, one movie is unrated,
# one rating names an unknown movie, and user 3 rates movie 356 twice.
MOVIES = ["2858::Alpha (1999)::Comedy|Drama", "356::Beta, The (1994)::Comedy", "2329::Gamma: Part II (1998)::Drama",
          "10::Twin (2000)::Comedy", "11::Twin (2000)::Comedy", "12::Unrated (2001)::Comedy"]
RATINGS = ["1::2858::5::1001", "1::356::1::1002", "1::2329::5::1003", "1::10::4::1004", "2::2858::3::1005",
           "2::356::2::1006", "2::2329::4::1007", "2::11::5::1008", "2::356::1::1009", "3::356::1::1010",
           "3::2858::2::1011", "3::356::2::1012", "4::99::3::1013"]
# Lines that must be rejected or handled specially (also made up).
DIRTY = ["", "5::1::4.5::1", "5::1", " 6 ::1::3::x", "7::1::0::1", "7::1::6::1", "8:1:3:1", "9::1::3::1::extra"]


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value STRING")


@pytest.fixture(scope="module")
def ratings(spark):
    return dat.valid_ratings(lines(spark, RATINGS))


@pytest.fixture(scope="module")
def movies(spark):
    return dat.distinct_movies(lines(spark, MOVIES))


def test_rating_validation(spark):
    got = dat.parse_ratings(lines(spark, RATINGS + DIRTY)).collect()
    assert len(got) == len(RATINGS) + 2
    extra = {(r.user_id, r.movie_id, r.rating) for r in got if r.user_id in (6, 9)}
    assert extra == {(6, 1, 3), (9, 1, 3)}
    assert [r.rated_at for r in got if r.user_id == 6] == [None]
    reasons = dat.quarantine(lines(spark, RATINGS + DIRTY), dat.rating_reject_reason(F.col("value")), "r")
    assert reasons.count() == len(DIRTY) - 2


def test_genre_counts(spark):
    got = {r.mode: r.movies for r in R.genre_movie_count(dat.parse_movies(lines(spark, MOVIES))).collect()}
    assert got == {"exact": 4, "any": 5}


def test_counts_and_top_k(ratings, movies):
    assert ratings.count() == 13
    assert R.distinct_movie_count(ratings).first().movies == 6
    sums = {r.title: r.score for r in R.rating_sum_by_title(ratings, movies).collect()}
    assert sums == {"Twin (2000)": 9, "Beta, The (1994)": 7}
    top = R.top_title_in_genre(ratings, movies).collect()
    assert [(r.place, r.title, r.score) for r in top] == [(1, "Twin (2000)", 9)]
    by_count = R.top_title_in_genre(ratings, movies, metric="count").first()
    assert (by_count.title, by_count.score) == ("Beta, The (1994)", 5)
    assert R.most_active_user(ratings).first().asDict() == {"place": 1, "user_id": 2, "n": 5}
    assert R.top_five_star_user(ratings).first().asDict() == {"place": 1, "user_id": 1, "five_star": 2, "total": 4}
    assert R.user_rating_total(ratings, 4).first().n == 1
    assert R.user_rating_total(ratings, 404).first().n == 0


def test_all_of_answers_agree(spark, ratings):
    ids = [2858, 356, 2329]
    assert R.users_rated_all(ratings, ids).first().users == 2
    assert R.users_rated_all_intersect(ratings, ids).first().users == 2
    location = idx.build_posting_index(ratings, n_buckets=4)
    assert R.users_rated_all(idx.posting_lookup(spark, location, ids), ids).first().users == 2
    assert R.users_rated_all(ratings, [2858, 2858, 356]).first().users == 3
    assert R.users_rated_all(ratings, [2858, 777]).first().users == 0
    with pytest.raises(ValueError):
        R.users_rated_all(ratings, [])
    at_least = {r.user_id: r.matched for r in R.users_rated_at_least(ratings, ids, 2).collect()}
    assert at_least == {1: 3, 2: 3, 3: 2}


def test_pair_overlap(ratings):
    got = {(r.movie_a, r.movie_b): (r.common, r.either) for r in R.movie_pair_overlap(ratings).collect()}
    assert got == {(356, 2329): (2, 3), (356, 2858): (3, 3), (2329, 2858): (2, 3)}


def test_posting_index_is_a_multiset_of_the_input(spark, ratings):
    location = idx.build_posting_index(ratings, n_buckets=4)
    arrays = {r.movie_id: r.postings for r in idx.posting_arrays(spark, location).collect()}
    assert arrays[356] == [1, 2, 2, 3, 3]
    exploded = sorted((m, u) for m, us in arrays.items() for u in us)
    assert exploded == sorted((r.movie_id, r.user_id) for r in ratings.collect())
    assert idx.posting_lookup(spark, location, [99, 99, 12345]).count() == 1


def test_lookup_reads_one_bucket(spark, ratings):
    location = idx.build_posting_index(ratings, n_buckets=8)
    # The plan names the buckets only where it reads them one by one, which Spark leaves for plain filters.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    plan = idx.posting_lookup(spark, location, [356])._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of 8" in plan
    assert "PushedFilters" in plan and "movie_id" in plan


def test_append_is_idempotent(spark, ratings):
    location = idx.build_posting_index(ratings.filter(F.col("user_id") < 3), n_buckets=4)
    rest = ratings.filter(F.col("user_id") >= 3)
    assert idx.append_postings(spark, location, rest, "late")
    assert not idx.append_postings(spark, location, rest, "late")
    assert spark.table(location).count() == ratings.count()
