"""Tables stored as folders, empty and odd input, and stores that take increments and corrections."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators import index as idx
from quarry.operators import ratings as R
from quarry.plans import image_jobs, ratings_jobs
from quarry.plans.training_jobs import MODEL_SCHEMA, saved_models
from quarry.sources import dat
from quarry.streaming import logs as log_streams
from quarry.streaming import ratings as rating_streams


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value STRING")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name, job", [
    ("crawl_log", log_streams.crawl_log_stream_ingest), ("crawl_log", log_streams.log_window_counts),
    ("crawl_log", log_streams.repo_first_seen), ("rating_lines", rating_streams.rating_stream_counts)])
def test_streams_read_tables_stored_as_folders(spark, tmp_path, data_root, name, job):
    table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = rows(job(spark, str(tmp_path)))
    assert found and found == rows(job(spark, f"{data_root}/sf0.001"))


def test_increments_are_never_dropped(spark, tmp_path):
    ratings = dat.parse_ratings(lines(spark, "1::10::5::0", "2::10::4::0"))
    more = dat.parse_ratings(lines(spark, "3::10::5::0"))
    location = idx.build_posting_index(ratings, n_buckets=4)
    assert idx.append_postings(spark, location, more, "day 1")
    assert not idx.append_postings(spark, location, more, "day 1")
    assert idx.append_postings(spark, location, ratings, "day 1")
    assert idx.append_postings(spark, location, more, "day 2")
    assert [r.postings for r in idx.posting_arrays(spark, location).collect()] == [[1, 1, 2, 2, 3, 3]]


def test_rows_of_a_broken_merge_stay_unseen(spark):
    ratings = dat.parse_ratings(lines(spark, "1::10::5::0"))
    index = idx.build_posting_index(ratings, n_buckets=4)
    folder = spark.sql(f"DESCRIBE EXTENDED {index}").filter("col_name = 'Location'").first().data_type
    # what a merge leaves behind if it stops before its end
    ratings.select("movie_id", "user_id").write.parquet(f"{folder}/.spark-staging-made-up/batch=unfinished")
    spark.catalog.refreshTable(index)
    assert spark.table(index).count() == 1
    assert idx.append_postings(spark, index, ratings, "unfinished") and spark.table(index).count() == 2


def test_time_out_of_range_is_null(spark):
    found = dat.parse_ratings(lines(spark, "1::2::3::99999999999999", "1::2::4::-99999999999999", "1::2::5::60")).orderBy("rating").collect()
    assert [r.rated_at for r in found] == [None, None, dt.datetime.fromtimestamp(60)]


def test_user_fields_out_of_range_are_null(spark, tmp_path):
    """One odd user line neither ends the ingest nor gets lost."""
    for name, values in {"movie_lines": ["1::Moon::Drama"], "user_lines": ["7::F::99999999999::99999999999::0", "8::M::25::3::1"], "rating_lines": ["7::1::5::0", "9::1::4::0"]}.items():
        lines(spark, *values).write.parquet(str(tmp_path / f"{name}.parquet"))
    ratings_jobs.dat_ingest(spark, str(tmp_path), str(tmp_path / "typed"))
    assert rows(spark.read.parquet(str(tmp_path / "typed/users"))) == [(7, "F", None, None, "0"), (8, "M", 25, 3, "1")]
    assert [r[1] for r in rows(ratings_jobs.missing_references(spark, str(tmp_path)))] == [9]


def test_corrected_history_replaces_the_stored_value(spark, tmp_path):
    history = lambda *r: spark.createDataFrame(r, "run_id STRING, epoch INT, accuracy DOUBLE")
    location, keys = str(tmp_path / "history"), ["run_id", "epoch"]
    first = history(("r", 0, 10.0), ("r", 1, float("nan")), ("r", 2, None))
    assert image_jobs.append_history(spark, location, first, keys) == 3
    assert image_jobs.append_history(spark, location, first, keys) == 0
    assert image_jobs.append_history(spark, location, history(("r", 0, 55.0)), keys) == 1
    stored = image_jobs.read_history(spark, location, first.schema, keys)
    assert {r.epoch: r.accuracy for r in stored.where("epoch <> 1").collect()} == {0: 55.0, 2: None}


def test_run_ids_stay_text(spark, tmp_path):
    model = spark.createDataFrame([("last", 0, 0, 0, [1.0], 0.0, 1, "007")], MODEL_SCHEMA)
    model.write.partitionBy("run_id").parquet(str(tmp_path / "models"))
    assert saved_models(spark, str(tmp_path / "models")).first().run_id == "007"


def test_long_lists_of_movies(spark):
    ids = list(range(1, 66))
    ratings = dat.parse_ratings(lines(spark, *(f"7::{m}::5::0" for m in ids), *(f"8::{m}::5::0" for m in ids[1:]), "8::2::1::0"))
    assert R.users_rated_all(ratings, ids).first().users == 1
    assert rows(R.users_rated_at_least(ratings, ids, 64)) == [(7, 65), (8, 64)]
    pairs = {(r.movie_a, r.movie_b): (r.common, r.either, r.jaccard) for r in R.movie_pair_overlap(ratings, [*ids, 99]).collect()}
    assert len(pairs) == 66 * 65 // 2
    assert (pairs[1, 2], pairs[2, 3], pairs[1, 99]) == ((1, 2, 0.5), (2, 2, 1.0), (0, 1, 0.0))


def test_each_line_of_a_movie_counts(spark):
    movies = dat.distinct_movies(lines(spark, "1::Old Moon::Comedy", "1::Old Moon::Comedy", "1::Old Moon::Comedy::x", "2::Sea::Comedy|Drama"))
    ratings = dat.valid_ratings(lines(spark, "5::1::4::0", "5::2::5::0", "6::2::5::0"))
    assert rows(R.join_movie_ratings(ratings, movies)) == [(5, 1, "Old Moon", 4)] * 2
    assert rows(R.rating_sum_by_title(ratings, movies)) == [("Old Moon", 8, 2)]
    assert rows(R.top_title_in_genre(ratings, movies, match="any")) == [(1, "Sea", 10)]


def test_split_is_filtered_before_scoring(spark, data_root, capsys):
    image_jobs.accuracy(spark, f"{data_root}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert plan.index("MapInArrow") < plan.index("Filter", plan.index("MapInArrow")) and "EqualTo(split,test)" in plan
    assert ratings_jobs.users_rated_all(spark, f"{data_root}/sf0.001").where(F.col("users") >= 0).count() == 1


def test_indexes_are_used_again_until_their_input_changes(spark, tmp_path):
    lines(spark, "1::10::5::0", "2::10::4::0").write.parquet(str(tmp_path / "rating_lines.parquet"))
    first = ratings_jobs.current_posting_index(spark, str(tmp_path))
    assert ratings_jobs.current_posting_index(spark, str(tmp_path)) == first
    lines(spark, "3::10::5::0").write.mode("append").parquet(str(tmp_path / "rating_lines.parquet"))
    second = ratings_jobs.current_posting_index(spark, str(tmp_path))
    assert second != first
    assert rows(ratings_jobs.index_lookup(spark, str(tmp_path), [10])) == [(10, 1), (10, 2), (10, 3)]
    # an index that took increments no longer shows the table alone
    idx.append_postings(spark, second, dat.parse_ratings(lines(spark, "4::10::5::0")), "day 2")
    assert ratings_jobs.current_posting_index(spark, str(tmp_path)) not in (first, second)
