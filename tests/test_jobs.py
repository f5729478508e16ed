"""Whole jobs over the sf0.01 tables where the answer is a bound, a round trip or held-out accuracy."""

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import model
from quarry.plans import image_jobs, log_jobs, ratings_jobs, training_jobs
from quarry.sources import dat
from quarry.sources.tables import read_table


def test_distinct_raters_within_bound(spark, sf001):
    est = {r.movie_id: r.est_raters for r in ratings_jobs.approx_distinct_raters(spark, sf001).collect()}
    ratings = dat.valid_ratings(read_table(spark, sf001, "rating_lines"))
    exact = {r.movie_id: r.n for r in ratings.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= max(0.05 * exact[m], 2) for m in exact)


def test_top_movies_within_bound(spark, sf001):
    got = ratings_jobs.approx_top_movies(spark, sf001, k=10).collect()
    ratings = dat.valid_ratings(read_table(spark, sf001, "rating_lines"))
    n = ratings.count()
    exact = {r.movie_id: r["count"] for r in ratings.groupBy("movie_id").count().collect()}
    assert [r.place for r in got] == list(range(1, 11))
    assert all(abs(r.est_n - exact[r.movie_id]) <= 0.001 * n for r in got)
    kth = sorted(exact.values(), reverse=True)[9]
    must = {m for m, c in exact.items() if c > kth + 0.002 * n}
    assert must <= {r.movie_id for r in got}


def test_distinct_repos_within_bound(spark, sf001):
    est = {r.client: r.est_repos for r in log_jobs.approx_distinct_repos(spark, sf001).collect()}
    exact = {r.client: r.repos for r in log_jobs.repos_per_client(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[c] - exact[c]) <= max(0.05 * exact[c], 2) for c in exact)


def test_top_clients_bounds(spark, sf001):
    got = {r.client: r.est_n for r in log_jobs.approx_top_clients(spark, sf001).collect()}
    counts = {r.download_id: r.n for r in log_jobs.level_counts_by_client(spark, sf001)
              .filter(F.col("download_id").isNotNull()).groupBy("download_id").agg(F.sum("n").alias("n")).collect()}
    n = sum(counts.values())
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)


def test_every_client_counts_the_same_by_scan_and_index(spark, sf001):
    location = log_jobs.build_record_index(spark, sf001, "download_id")
    clients = [r.client for r in log_jobs.repos_per_client(spark, sf001).collect()][:5]
    for c in clients:
        for fallback in (True, False):
            a = log_jobs.client_repo_count(spark, sf001, c, fallback).first().repos
            b = log_jobs.client_repo_count_indexed(spark, sf001, c, fallback, index=location).first().repos
            assert a == b


def test_classifier_beats_the_floor(spark, sf001):
    preds = training_jobs.feature_classifier(spark, sf001)
    feats = read_table(spark, sf001, "image_features").filter((F.col("split") == "test") & model.has_features())
    assert preds.count() == feats.count()
    joined = preds.join(feats.filter(F.col("label").isNotNull()).select("id", "label"), "id")
    right = joined.filter(F.col("prediction") == F.col("label")).count()
    assert right / joined.count() >= 0.9


def test_saved_checkpoint_scores_the_same_after_reload(spark, sf001):
    saved = training_jobs.checkpoint_sink(spark, sf001, epochs=2, run_id="t")
    kinds = {r.kind for r in saved.collect()}
    assert "last" in kinds
    last = saved.filter("kind = 'last'").withColumn("trainable", F.lit(True))
    layers = model.load_model(last.withColumn("run_id", F.lit("t")), "t")
    feats = read_table(spark, sf001, "image_features").filter(F.size("features") == 512).limit(20)
    a = np.array([r.logits for r in model.score(feats, layers).orderBy("id").collect()])
    x = np.array([r.features for r in feats.orderBy("id").collect()], dtype=np.float64)
    assert np.allclose(a, model.forward(layers, x)[0])


def test_reports_agree_internally(spark, sf001):
    r = ratings_jobs.ratings_report(spark, sf001).first()
    assert r.users_all_given == ratings_jobs.users_rated_all(spark, sf001).first().users
    c = log_jobs.client_repo_report(spark, sf001).first()
    assert c.repos_by_scan == c.repos_by_index
    assert image_jobs.label_counts(spark, sf001).count() == 20


def test_second_save_of_a_run_replaces_its_rows(spark, sf001):
    from quarry.storage import new_location
    location = new_location(spark, "test_models")
    training_jobs.checkpoint_sink(spark, sf001, epochs=1, run_id="a", location=location)
    training_jobs.checkpoint_sink(spark, sf001, epochs=1, run_id="b", location=location)
    again = training_jobs.checkpoint_sink(spark, sf001, epochs=2, run_id="a", location=location)
    assert {r.epoch for r in again.filter("kind = 'last'").collect()} == {1}
    models = training_jobs.saved_models(spark, location)
    assert models.filter("run_id = 'a'").count() == again.count()
    assert models.filter("run_id = 'b'").count() > 0
