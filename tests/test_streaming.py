"""Streaming jobs resume after a stop without losing or double counting rows."""

from pyspark.sql import functions as F

from quarry.sources import crawl, dat
from quarry.storage import new_location
from quarry.streaming import logs as log_streams
from quarry.streaming import ratings as rating_streams
from quarry.streaming.common import current_result, run_to_end, start_update_stream

# Made-up log lines for the test, one of them malformed.
LINES = [
    "INFO, 2030-01-01T00:01:00+00:00, fetcher-1 -- store.rb: Repo a/b exists",
    "WARN, 2030-01-01T00:02:00Z, fetcher-2 -- api_client.rb: Failed. URL: https://api.gitforge.example/repos/c/d?page=2",
    "INFO, not a time, fetcher-1 -- store.rb: Repo x/y exists",
    "DEBUG, 2030-01-01T00:15:00+00:00, fetcher-1 -- store.rb: Repo a/b exists",
]


def write_file(spark, folder, name, rows):
    spark.createDataFrame(rows, crawl.LOG_LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_ingest_survives_a_restart(spark, tmp_path):
    src = str(tmp_path / "incoming")
    location = new_location(spark, "test_stream_ingest")
    write_file(spark, src, "part1", [("a.log", 1, LINES[0]), ("a.log", 2, LINES[1]), ("a.log", 2, LINES[1])])
    for q in log_streams.start_ingest(spark, src + "/*", location):
        run_to_end(q)
    # The job stops; more files arrive; the job starts again on the same folders.
    write_file(spark, src, "part2", [("b.log", 1, LINES[2]), ("b.log", 2, LINES[3]), ("b.log", 3, "")])
    for q in log_streams.start_ingest(spark, src + "/*", location):
        run_to_end(q)
    for q in log_streams.start_ingest(spark, src + "/*", location):
        run_to_end(q)
    got = log_streams.read_ingested(spark, location)
    assert got.count() == 5
    assert got.filter(F.col("debug_level").isNull()).count() == 1
    counts = spark.read.parquet(f"{location}/batch_counts").dropDuplicates(["batch_id"])
    assert counts.agg(F.sum("malformed")).first()[0] == 1


def test_running_totals_resume(spark, tmp_path):
    src = str(tmp_path / "ratings")
    location = new_location(spark, "test_rating_stream")
    # Made-up rating lines in two arriving files.
    spark.createDataFrame([("1::10::5::100",), ("2::10::3",), ("bad",)], "value STRING").coalesce(1).write.parquet(f"{src}/f1")
    lines = spark.readStream.schema(rating_streams.LINE_SCHEMA).parquet(src + "/*")
    run_to_end(start_update_stream(rating_streams.movie_totals(dat.parse_ratings(lines)), location))
    spark.createDataFrame([("3::10::4::50",), ("3::11::1::10",)], "value STRING").coalesce(1).write.parquet(f"{src}/f2")
    lines = spark.readStream.schema(rating_streams.LINE_SCHEMA).parquet(src + "/*")
    run_to_end(start_update_stream(rating_streams.movie_totals(dat.parse_ratings(lines)), location))
    got = {r.movie_id: (r.n, r.rating_sum) for r in current_result(spark, location, ["movie_id"]).collect()}
    assert got == {10: (3, 12), 11: (1, 1)}


def test_window_counts_and_first_sightings(spark, tmp_path):
    src = str(tmp_path / "logs")
    write_file(spark, src, "p", [("a.log", i + 1, v) for i, v in enumerate(LINES)])
    entries = crawl.parse_entries(log_streams.log_stream(spark, src + "/*", "*.parquet"))
    location = new_location(spark, "test_windows")
    run_to_end(start_update_stream(log_streams.window_counts(entries), location))
    got = {(str(r.window_start), r.download_id, r.debug_level): r.n
           for r in current_result(spark, location, ["window_start", "download_id", "debug_level"]).collect()}
    assert got == {("2030-01-01 00:00:00", "fetcher-1", "INFO"): 1, ("2030-01-01 00:00:00", "fetcher-2", "WARN"): 1,
                   ("2030-01-01 00:10:00", "fetcher-1", "DEBUG"): 1}
