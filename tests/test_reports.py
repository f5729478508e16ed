"""Hand-worked answers of the recommendation, reference, request and set-up reports. All rows are made up."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import evaluation, images, logs, ratings
from quarry.plans import ratings_jobs, training_jobs
from quarry.sources import crawl
from quarry.sources.tables import read_table


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def rated(spark):
    # movie 1: users 1 2 3; movie 2: users 1 2; movie 3: users 3 4; movie 4: user 9 alone
    data = [(1, 1, 5), (1, 1, 5), (2, 1, 4), (3, 1, 3), (1, 2, 2), (2, 2, 5), (3, 3, 4), (4, 3, 1), (9, 4, 5)]
    return spark.createDataFrame(data, "user_id BIGINT, movie_id BIGINT, rating INT")


def test_recommendations_make_no_row_per_pair_of_ratings(spark, sf001):
    found = ratings_jobs.movie_recommendations(spark, sf001)
    assert "Join [user_id" not in found._jdf.queryExecution().toString()
    assert found.groupBy("user_id").agg(F.max("place").alias("most")).agg(F.max("most")).first()[0] == 10


def test_audience_and_missing_references(spark, rated):
    movies = spark.createDataFrame([(1, "One", "Drama|War"), (2, "Two", "Drama"), (2, "Two", "Drama")], "movie_id BIGINT, title STRING, genres STRING")
    profiles = spark.createDataFrame([(1, "F", "25"), (2, "F", "25")], "user_id BIGINT, gender STRING, age STRING")
    got = rows(ratings.audience(rated, movies, profiles), "genre", F.desc("gender"))
    assert got == [("Drama", "F", "25", 2, 5, 21 / 5), ("Drama", None, None, 1, 1, 3.0),
                   ("War", "F", "25", 2, 3, 14 / 3), ("War", None, None, 1, 1, 3.0)]
    assert rows(ratings.missing_references(rated, movies, profiles), "kind", "id") == [
        ("movie", 3, 2), ("movie", 4, 1), ("user", 3, 2), ("user", 4, 1), ("user", 9, 1)]


def test_audience_report_from_text_files(spark, sf001, tmp_path):
    for table, name in (("movie_lines", "movies"), ("user_lines", "users"), ("rating_lines", "ratings")):
        read_table(spark, sf001, table).write.text(f"{tmp_path}/{name}.dat")
    order = ("genre", "gender", "age")
    expected = rows(ratings_jobs.audience_report(spark, sf001), *order)
    assert expected and rows(ratings_jobs.audience_report(spark, str(tmp_path), text_files=True), *order) == expected


def log(spark, *messages):
    lines = [("a.log", i, f"INFO, 2030-01-01T00:00:{second:02d}Z, fetcher-1 -- api_client.rb: {text}")
             for i, (second, text) in enumerate(messages, 1)]
    return crawl.parse_entries(spark.createDataFrame(lines, "file_name STRING, line_no BIGINT, value STRING"))


def test_api_requests(spark):
    entries = log(spark, (0, "Successful request. URL: https://x/a?b=1: 2, Remaining: 12, Remaining: 13, Total: 7 ms"),
                  (1, "Failed request. Status code: 4x4, Access: secret, Total: 99999999999999999999 ms"), (2, "A Failed request. URL: y"))
    got = rows(logs.api_requests(entries).drop("file_name", "download_id", "timestamp"), "line_no")
    assert got == [(1, True, "https://x/a?b=1: 2", None, 12, 7), (2, False, None, None, None, None)]


def test_retry_list(spark):
    url = "URL: https://api.gitforge.example/repos/"
    entries = log(spark, (5, f"Successful request. {url}o/a/commits?x=1"), (4, f"Failed request. {url}o/a/commits?x=1"), (5, f"Failed request. {url}o/a/commits?x=1, Status code: 500"),
                  (9, f"Failed request. {url}o/a/issues?page=2, Status code: 404"), (9, f"Failed request. {url}o/a/commits?x=1, Status code: 403"),
                  (1, f"Failed request. {url}o/b"), (2, f"Successful request. {url}o/b"), (3, f"Failed request. {url}O/b"))
    at = lambda s: dt.datetime(2030, 1, 1, 0, 0, s)
    got = logs.retry_list(entries.union(entries))
    assert rows(got, "repo") == [("O/b", 1, at(3), at(3), None), ("o/a", 3, at(5), at(9), 403)]


def test_channel_statistics(spark):
    one, two = [0, 255, 51] * 1024, [255, 255, 51] * 1024
    pictures = spark.createDataFrame([(one,), (two,)], "pixels ARRAY<INT>")
    got = rows(images.channel_statistics(pictures), "channel")
    assert [c for c, _, _ in got] == [0, 1, 2]
    assert [v for r in got for v in r[1:]] == pytest.approx([0.5, 0.5, 1, 0, 0.2, 0])
    assert rows(images.channel_statistics(pictures.limit(0)), "channel") == [(c, None, None) for c in range(3)]


def test_setup_comparison(spark):
    runs = spark.createDataFrame([("b", "sgd", True, 80.0, False), ("a", "sgd", True, 80.0, True), ("c", "sgd", True, None, False), ("d", "adam", True, None, True)],
                                 "run_id STRING, optimizer STRING, full_finetune BOOLEAN, best_accuracy DOUBLE, diverged BOOLEAN")
    assert rows(evaluation.setup_comparison(runs), "optimizer") == [("adam", True, 1, 1, None, None, None), ("sgd", True, 3, 1, 80.0, 80.0, "a")]


def test_trained_model_report_matches_training(spark, sf001):
    report = training_jobs.trained_model_report(spark, sf001, epochs=2).groupBy("kind").agg(
        (100 * F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))) / F.sum("n")).alias("accuracy"))
    got = {r.kind: r.accuracy for r in report.collect()}
    history = {r.epoch: r.test_accuracy for r in training_jobs.fit_history(spark, sf001, epochs=2).collect()}
    assert got == pytest.approx({"last": history[1], "best": max(history.values())})


def test_picture_classifier(spark, sf001):
    truth = read_table(spark, sf001, "images").select("id", "label")
    got = training_jobs.picture_classifier(spark, sf001).join(truth, "id").filter("label between 0 and 9")
    assert got.agg(F.avg((F.col("label") == F.col("prediction")).cast("int"))).first()[0] >= 0.9
