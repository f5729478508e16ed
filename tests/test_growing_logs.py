"""Log files read while they grow give the rows of complete files."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.plans import log_jobs
from quarry.sources import crawl, growing
from quarry.storage import new_location
from quarry.streaming import logs as log_streams

# Made-up log content with every kind of line end, empty lines, wide characters and a bad line.
CONTENT = (
    "﻿INFO, 2030-01-01T00:00:01+00:00, fetcher-1 -- a.rb: grün 漢字\r\n\r\n\nWARN, 2030-01-01T00:00:02+00:00, fetcher-2 -- b.rb: n: o\r"
    "bad line\n\n\rDEBUG, 2030-01-01T00:00:03+00:00, fetcher-1 -- a.rb: 🙂\r\n"
).encode()


def rows(entries):
    return sorted(map(tuple, entries.collect()), key=str)


@pytest.mark.parametrize("seed", range(20))
def test_lines_of_pieces_cut_anywhere(tmp_path, seed, monkeypatch):
    draw = random.Random(seed)
    monkeypatch.setattr(growing, "BLOCK", draw.randint(1, 9))
    content = "".join(draw.choice(["\r", "\n", "\r\n", "a", "é", "bc"]) for _ in range(60)).encode() + b"\n"
    (tmp_path / "x.log").write_bytes(content)
    cuts = sorted({0, len(content), *(draw.randrange(len(content)) for _ in range(8))})
    with growing.open_file(str(tmp_path / "x.log")) as file:
        found = [list(growing.lines_ending_in(file, a, b)) for a, b in zip(cuts, cuts[1:])]
        counts = [growing.count_line_ends(file, a, b) for a, b in zip(cuts, cuts[1:])]
    assert [line for piece in found for line in piece] == content.decode().replace("\r\n", "\n").replace("\r", "\n").split("\n")[:-1]
    assert counts == [len(piece) for piece in found]


def test_ten_arrivals_equal_one_read(spark, tmp_path):
    location, folder = new_location(spark, "test_growing"), tmp_path / "logs"
    files = {folder / "a" / "crawl.log": CONTENT * 3, folder / "b c" / "crawl.log": CONTENT[3:]}
    for arrival in range(10):
        for path, content in files.items():
            size = len(content) // 10
            path.parent.mkdir(parents=True, exist_ok=True)
            with path.open("ab") as file:
                file.write(content[arrival * size : (arrival + 1) * size if arrival < 9 else None])
        if arrival == 4:  # a run that breaks off after noting what was added
            growing.note_growth(spark, str(folder), f"{location}/pieces")
            continue
        entries = log_streams.ingest_growing_logs(spark, str(folder), location)
    whole = log_jobs.log_folder_ingest(spark, str(folder), new_location(spark, "test_whole"))
    assert rows(entries) == rows(whole) and whole.count() == 16
    assert rows(log_streams.ingest_growing_logs(spark, str(folder), location)) == rows(whole)


def test_one_large_growth_is_read_in_pieces(spark, tmp_path):
    (tmp_path / "x.log").write_bytes(b"".join(b"line %d\n" % i for i in range(5000)))
    pieces = growing.new_pieces(spark, str(tmp_path), spark.createDataFrame([], growing.PIECE_SCHEMA), piece_bytes=1000)
    assert pieces.count() > 40
    got = {r.line_no: r.value for r in growing.piece_lines(pieces).collect()}
    assert got == {r.line_no: r.value for r in crawl.read_log_files(spark, str(tmp_path)).collect()}


def test_pieces_are_read_by_several_tasks(spark, tmp_path):
    (tmp_path / "x.log").write_bytes(b"".join(b"line %d\n" % i for i in range(5000)))
    pieces = growing.new_pieces(spark, str(tmp_path), spark.createDataFrame([], growing.PIECE_SCHEMA), piece_bytes=1000)
    tasks = growing.piece_lines(pieces).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks >= min(spark.sparkContext.defaultParallelism, 10)
