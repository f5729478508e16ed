"""Reading raw text files: `::` files line by line, log files with their line numbers."""

from quarry.plans import log_jobs
from quarry.sources import crawl, dat


def test_dat_text_file_round_trip(spark, tmp_path):
    # Made-up ratings file with an empty line and a bad line.
    path = tmp_path / "ratings.dat"
    path.write_text("1::10::5::100\n\n2::10::x::5\n3::11::4::7\n")
    lines = dat.read_lines(spark, str(path))
    assert lines.count() == 4
    got = sorted((r.user_id, r.movie_id, r.rating) for r in dat.valid_ratings(lines).collect())
    assert got == [(1, 10, 5), (3, 11, 4)]


def test_log_files_keep_their_line_numbers(spark, tmp_path):
    # Made-up log files; the second has an empty line in the middle.
    (tmp_path / "crawl-1.log").write_text(
        "INFO, 2030-01-01T00:00:01Z, fetcher-1 -- a.rb: Repo x/y exists\nWARN, bad, fetcher-1 -- a.rb: m\n")
    (tmp_path / "crawl-2.log").write_text("DEBUG, 2030-01-01T00:00:02Z, fetcher-2 -- b.rb: m\n\nERROR, 2030-01-01T00:00:03Z, fetcher-2 -- b.rb: e")
    lines = crawl.read_log_files(spark, str(tmp_path / "*.log"))
    rows = sorted((r.file_name, r.line_no, r.value) for r in lines.collect())
    assert [(f, n) for f, n, _ in rows if _ != ""] == [("crawl-1.log", 1), ("crawl-1.log", 2), ("crawl-2.log", 1),
                                                       ("crawl-2.log", 3)]
    entries = {(r.file_name, r.line_no): r.debug_level for r in crawl.parse_entries(lines).collect()}
    assert entries[("crawl-1.log", 2)] is None and entries[("crawl-2.log", 3)] == "ERROR"


def test_line_numbers_hold_across_file_splits(spark, tmp_path):
    # Made-up log file large enough to be read in several splits.
    lines = [f"INFO, 2030-01-01T00:00:00Z, fetcher-1 -- a.rb: line {i} " + "x" * 50 for i in range(20000)]
    (tmp_path / "big.log").write_text("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        df = crawl.read_log_files(spark, str(tmp_path / "big.log"))
        assert spark.read.text(str(tmp_path / "big.log")).rdd.getNumPartitions() > 1
        got = {r.line_no: r.value for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == {i + 1: v for i, v in enumerate(lines)}


def test_files_of_one_name_in_different_folders(spark, tmp_path):
    for folder, text in (("a", "first\nsecond\n"), ("b/c", "\nthird\n")):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "crawl.log").write_text(text)
    got = sorted((r.file_path.removesuffix("/crawl.log")[-1], r.line_no, r.value) for r in crawl.read_log_files(spark, str(tmp_path)).collect())
    assert got == [("a", 1, "first"), ("a", 2, "second"), ("c", 1, ""), ("c", 2, "third")]


def test_log_folders_become_one_typed_table(spark, tmp_path):
    # Made-up log files of the same name.
    for folder, text in (("a", "INFO, 2030-01-01T00:00:01+00:00, fetcher-1 -- a.rb: m\n\nbad\n"), ("b/c", "bad\r\nWARN, 2030-01-01T00:00:02+00:00, fetcher-2 -- b.rb: n: o\n")):
        (tmp_path / "logs" / folder).mkdir(parents=True)
        (tmp_path / "logs" / folder / "crawl.log").write_bytes(text.encode())
    entries = log_jobs.log_folder_ingest(spark, str(tmp_path / "logs"), str(tmp_path / "stored"))
    got = sorted((r.file_name.split("/")[-2], r.line_no, r.debug_level, r.download_id, r.rest) for r in entries.collect())
    assert got == [("a", 1, "INFO", "fetcher-1", "m"), ("a", 3, None, None, None), ("c", 1, None, None, None), ("c", 2, "WARN", "fetcher-2", "n: o")]
    counts = spark.read.parquet(str(tmp_path / "stored" / "malformed_per_file")).collect()
    assert sorted((r.file_name.split("/")[-2], r.malformed, r.entries) for r in counts) == [("a", 1, 2), ("c", 1, 2)]
