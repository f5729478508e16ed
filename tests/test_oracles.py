"""Every job with reference SQL returns the same rows as DuckDB over the same sf0.01 tables."""

import os

import pytest

from oracle_check import assert_same, duck
from quarry.plans import image_jobs, image_sql, log_jobs, log_sql, ratings_jobs, ratings_sql
from quarry.streaming import logs as log_streams
from quarry.streaming import ratings as rating_streams

CASES = [
    *[(getattr(ratings_jobs, n), getattr(ratings_sql, n.upper() + "_SQL")) for n in (
        "record_count", "dat_ingest", "distinct_movie_count", "genre_movie_count", "ratings_per_user",
        "star_counts_per_user", "user_rating_total", "rating_sum_by_title", "top_title_in_genre",
        "most_active_user", "top_five_star_user", "join_movie_ratings", "users_rated_all",
        "users_rated_at_least", "movie_pair_overlap", "movie_rating_stats", "genre_rating_stats",
        "user_activity_report", "posting_index", "index_lookup", "index_preview", "ratings_upsert",
        "ratings_report", "genre_top_titles", "delimited_scan", "users_rated_all_intersect", "distinct_rows",
        "user_genre_affinity")],
    (ratings_jobs.users_rated_all_indexed, ratings_sql.USERS_RATED_ALL_SQL),
    (ratings_jobs.posting_index_append, ratings_sql.POSTING_INDEX_SQL),
    (rating_streams.rating_stream_counts, ratings_sql.RATING_STREAM_COUNTS_SQL),
    *[(getattr(log_jobs, n), getattr(log_sql, n.upper() + "_SQL")) for n in (
        "split_log_fields", "parse_log_timestamps", "log_scan_strict", "crawl_log_ingest",
        "extract_repo_names", "extract_repo_positional", "normalize_log_fields", "malformed_line_summary",
        "log_line_dedup", "client_repo_count", "client_repo_count_indexed", "client_repo_report",
        "repos_per_client", "client_repo_groups", "strict_log_report", "level_counts_by_client",
        "stage_error_share", "client_sessions", "record_index", "record_index_lookup", "log_scan",
        "client_error_bursts")],
    *[(getattr(log_streams, n), getattr(log_sql, n.upper() + "_SQL")) for n in (
        "crawl_log_stream_ingest", "log_window_counts", "repo_first_seen")],
    *[(getattr(image_jobs, n), getattr(image_sql, n.upper() + "_SQL")) for n in (
        "labelled_scan", "label_counts", "random_flip", "random_crop", "to_tensor", "normalize_channels",
        "prepare_images", "shuffled_batches", "ordered_batches", "score_logits", "predict_class",
        "cross_entropy", "accuracy", "example_predictions", "confusion_counts", "confusion_matrix",
        "per_class_accuracy", "parameter_histograms", "epoch_loss", "progress_log", "best_epoch",
        "run_summary", "run_history_build", "label_names")],
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


@pytest.mark.parametrize("job,sql", [
    (ratings_jobs.ratings_report, ratings_sql.RATINGS_REPORT_SQL),
    (ratings_jobs.ratings_upsert, ratings_sql.RATINGS_UPSERT_SQL),
    (log_jobs.crawl_log_ingest, log_sql.CRAWL_LOG_INGEST_SQL),
    (log_jobs.extract_repo_names, log_sql.EXTRACT_REPO_NAMES_SQL),
    (log_jobs.malformed_line_summary, log_sql.MALFORMED_LINE_SUMMARY_SQL),
    (image_jobs.labelled_scan, image_sql.LABELLED_SCAN_SQL),
    (image_jobs.epoch_loss, image_sql.EPOCH_LOSS_SQL),
    (image_jobs.run_summary, image_sql.RUN_SUMMARY_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no table copy with odd rows")
    assert_same(job(spark, odd), duck(odd), sql)
