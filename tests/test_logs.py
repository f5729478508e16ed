"""Crawler log parsing and analytics on small hand-built log lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.repos import repo_name, repo_positional
from quarry.functions.text import parse_log_timestamp
from quarry.operators import index as idx
from quarry.operators import logs as L
from quarry.operators import sketches
from quarry.sources import crawl

MARK = "github.com/repos/"

# Made-up crawler log lines for the test. Line 9 has a bad time, 10 has no `: `,
# 11 is empty and 12 is junk.
LOG = [
    "INFO, 2017-03-23T10:00:01+00:00, ghtorrent-22 -- api_client.rb: OK. URL: https://api.github.com/repos/acme/tool/issues?page=1, Remaining: 42",
    "DEBUG, 2017-03-23T10:00:02+00:00, ghtorrent-22 -- store.rb: Repo acme/tool exists",
    "WARN, 2017-03-23T10:00:03Z, ghtorrent-22 -- api_client.rb: Failed. URL: https://api.github.com/repos/solo?page=2",
    "ERROR, 2017-03-23T12:00:04+02, ghtorrent-22 -- retriever.rb: Repo beta/lib missing",
    "DEBUG, 2017-03-23T10:00:05+00:00, ghtorrent-22 -- retriever.rb: Fetching repos of u1",
    "DEBUG, 2017-03-23T10:00:06+00:00, ghtorrent-22 -- retriever.rb: Unknown Repo",
    "INFO, 2017-03-23T10:00:07+00:00, ghtorrent-22 -- store.rb: User u1 exists",
    "INFO, 2017-03-23T10:00:08+00:00, ghtorrent-2 -- store.rb: Repo other/x exists",
    "INFO, yesterday, ghtorrent-22 -- store.rb: Repo bad/time exists",
    "INFO, 2017-03-23T10:00:10+00:00, ghtorrent-22 -- no stage separator",
    "",
    "garbage",
]


def log_df(spark, values, file_name="a.log"):
    return spark.createDataFrame([(file_name, i + 1, v) for i, v in enumerate(values)], crawl.LOG_LINE_SCHEMA)


@pytest.fixture(scope="module")
def entries(spark):
    return crawl.parse_entries(log_df(spark, LOG))


def test_entries_keep_malformed_rows_as_nulls(entries):
    rows = {r.line_no: r for r in entries.collect()}
    assert len(rows) == 11
    assert [n for n, r in rows.items() if r.debug_level is None] == [9, 10, 12]
    utc = dt.datetime(2017, 3, 23, 10, 0)
    assert [rows[n].timestamp for n in range(1, 9)] == [utc.replace(second=s) for s in range(1, 9)]
    assert rows[1].rest.startswith("OK. URL") and rows[1].retrieval_stage == "api_client.rb"


def test_timestamp_forms(spark):
    # Made-up timestamp texts, valid and malformed.
    cases = {"2030-01-01T05:30:00+05:30": dt.datetime(2030, 1, 1), "2030-01-01T05:30:00+0530": dt.datetime(2030, 1, 1),
             "2030-01-01T02:00:00+02": dt.datetime(2030, 1, 1), "2030-01-01T00:00:00Z": dt.datetime(2030, 1, 1),
             "2029-12-31T19:00:00-05:00": dt.datetime(2030, 1, 1), "2030-02-30T00:00:00Z": None,
             "2030-13-01T00:00:00Z": None, "2030-01-01T00:00:00.5Z": None, "2030-01-01T00:00:00Zx": None,
             "2030-01-01T00:00:00": None, "": None, "words": None}
    df = spark.createDataFrame([(k,) for k in cases], "t STRING").select("t", parse_log_timestamp(F.col("t")).alias("ts"))
    assert {r.t: r.ts for r in df.collect()} == cases


def test_field_split_counts_pieces(spark):
    # Made-up lines with later separators that must stay in the message.
    df = crawl.split_fields(log_df(spark, ["A, B -- C: D, E -- F: G", "only", "A, B", ", x -- y"]))
    got = {r.line_no: (r.f_level, r.f_time, r.f_client, r.f_stage, r.f_rest, r.n_fields) for r in df.collect()}
    assert got[1] == ("A", "B", "C: D", "E -- F", "G", 5)
    assert got[2] == ("only", None, None, None, None, 1)
    assert got[3] == ("A", "B", None, None, None, 2)
    assert got[4] == ("", "x", "y", None, None, 3)


def test_repo_names(entries):
    mentions = {r.line_no: r.repo for r in L.repo_mentions(entries, MARK).collect()}
    assert mentions == {1: "acme/tool", 2: "acme/tool", 3: "solo", 4: "beta/lib", 5: "Fetching", 6: None, 8: "other/x"}
    off = {r.line_no: r.repo for r in L.repo_mentions(entries, MARK, first_word_fallback=False).collect()}
    assert off[5] is None


def test_repo_name_edge_cases(spark):
    # Made-up messages covering the URL rules.
    cases = {"x https://h/repos/?x": "", "x https://h/repos/": None, "x https://h/repos/a/b, Remaining: 1": "a/b, Remaining: 1",
             "x https://h/repos///": None, "x https://h/repos/?": None, "x https://h/repos/a//": "a",
             "x https://h/repos/a/b/c?d": "a/b", "Repo": None, "a Repo b Repo c": "b", " lead": ""}
    df = spark.createDataFrame([(k,) for k in cases], "rest STRING")
    got = {r.rest: r.repo for r in df.select("rest", repo_name(F.col("rest"), "h/repos/").alias("repo")).collect()}
    assert got == cases


def test_positional_repo(spark):
    cases = {"Failed request. URL: https://h/repos/o/r/pulls/1?x": "o/r", "URL: https://h/repos/o?page=2, Remaining: 9": "o",
             "no slashes": ""}
    df = spark.createDataFrame([(k,) for k in cases], "rest STRING")
    assert {r.rest: r.p for r in df.select("rest", repo_positional(F.col("rest")).alias("p")).collect()} == cases


def test_client_count_by_scan_and_index_agree(spark, entries):
    location = idx.build_record_index(entries, "download_id", n_buckets=4)
    for fallback, expected in ((True, 4), (False, 3)):
        scan = L.client_repo_count(L.repo_mentions(entries, MARK, fallback), "ghtorrent-22").first().repos
        looked_up = idx.record_lookup(spark, location, ["ghtorrent-22"])
        by_index = L.client_repo_count(L.repo_mentions(looked_up, MARK, fallback), "ghtorrent-22").first().repos
        assert scan == by_index == expected
    sizes = {r.index_key: r.n for r in spark.table(location).groupBy("index_key").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert sizes == {"ghtorrent-22": 7, "ghtorrent-2": 1, None: 3}
    assert idx.record_lookup(spark, location, [None]).count() == 3
    with pytest.raises(ValueError):
        idx.check_field("level")


def test_strict_loader_and_positional_groups(spark):
    strict = crawl.strict_entries(log_df(spark, LOG))
    assert sorted(r.line_no for r in strict.collect()) == [1, 2, 3, 5, 6, 7, 8, 9]
    pos = L.positional_repos(crawl.parse_entries(log_df(spark, LOG))).filter(F.col("download_id") == "ghtorrent-22")
    assert {r.repo: r.n for r in L.repo_groups(pos).collect()} == {"acme/tool": 1, "solo": 1}


def test_normalize_touches_only_prefix_and_suffix(spark):
    e = spark.createDataFrame([("f", 1, "INFO", None, "fetcher-fetcher-7", "a.rb.rb", "x.rb")], crawl.ENTRY_SCHEMA)
    r = crawl.normalize_entries(e).first()
    assert (r.download_id, r.retrieval_stage, r.rest) == ("fetcher-7", "a.rb", "x.rb")


def test_quality_summary_and_dedup(spark):
    rows = [("a.log", 1, LOG[0]), ("a.log", 1, LOG[0]), ("a.log", 2, ""), ("a.log", 3, "garbage"), ("b.log", 1, LOG[1])]
    df = spark.createDataFrame(rows, crawl.LOG_LINE_SCHEMA)
    got = {r.file_name: (r.lines, r.empty, r.malformed, r.repeated)
           for r in L.malformed_line_summary(crawl.malformed_flag(df)).collect()}
    assert got == {"a.log": (4, 1, 1, 1), "b.log": (1, 0, 0, 0)}
    assert crawl.dedup_lines(df).count() == 4


def test_sessions_split_on_gaps_across_chunks(spark):
    base = dt.datetime(2030, 1, 1, 23, 50)
    times = [base, base + dt.timedelta(minutes=20), base + dt.timedelta(minutes=20),
             base + dt.timedelta(minutes=45), base + dt.timedelta(hours=2)]
    e = spark.createDataFrame([("f", i, "INFO", t, "c1", "s.rb", "m") for i, t in enumerate(times)], crawl.ENTRY_SCHEMA)
    got = sorted((r.session_start, r.session_end, r.lines) for r in L.client_sessions(e, 30 * 60, 3600).collect())
    assert got == [(times[0], times[3], 4), (times[4], times[4], 1)]


def test_heavy_hitters_bounds(spark):
    # Made-up skewed client column: one client has a third of the rows.
    values = ["hot"] * 3000 + [f"c{i % 50}" for i in range(6000)] + [f"rare{i}" for i in range(30)]
    df = spark.createDataFrame([(v,) for v in values], "client STRING").repartition(7)
    n = len(values)
    got = {r.item: r.est_n for r in sketches.heavy_hitters(df, "client", 0.01).collect()}
    exact = {v: values.count(v) for v in set(values)}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_stage_latency_counts_and_percentiles(spark):
    # Made-up messages carrying request durations.
    rows = [("f", i, "INFO", dt.datetime(2030, 1, 1), "c", "api.rb" if i % 2 else "db.rb",
             f"Success. Total: {i * 10} ms" if i % 3 else f"Done. Time: {i} ms") for i in range(1, 301)]
    rows.append(("f", 999, "INFO", dt.datetime(2030, 1, 1), "c", "api.rb", "no duration here"))
    df = spark.createDataFrame(rows, crawl.ENTRY_SCHEMA)
    got = {r.retrieval_stage: r for r in L.stage_latency_stats(df).collect()}
    for stage in ("api.rb", "db.rb"):
        values = sorted(i * 10 if i % 3 else i for i in range(1, 301) if (stage == "api.rb") == bool(i % 2))
        r = got[stage]
        assert r.timed_lines == len(values) and r.max_ms == values[-1]
        assert abs(r.mean_ms - sum(values) / len(values)) < 1e-9
        assert values[int(0.5 * len(values)) - 1] <= r.p50_ms <= values[int(0.5 * len(values)) + 1]


def test_error_bursts_flag_only_hot_windows(spark):
    # Made-up activity: client c1 logs steadily with rare errors, then a burst of errors.
    base = dt.datetime(2030, 1, 1)
    rows = [("f", i, "ERROR" if i % 40 == 0 else "INFO", base + dt.timedelta(minutes=i), "c1", "s.rb", "m")
            for i in range(200)]
    rows += [("f", 1000 + i, "ERROR", base + dt.timedelta(minutes=300, seconds=i), "c1", "s.rb", "m") for i in range(4)]
    got = L.client_error_bursts(spark.createDataFrame(rows, crawl.ENTRY_SCHEMA)).collect()
    assert [(str(r.window_start), r.lines, r.errors) for r in got] == [("2030-01-01 05:00:00", 4, 4)]
