"""Removal of repeated lines against a plain count."""

import re
from collections import defaultdict

import pytest

from quarry.llm.repeated_lines import LineRuns, without_repeated_lines

SCHEMA = "doc_id long, text string, _kept string, n_lines long"
WHITE = "[\x20\x09-\x0d]+"


def plain(rows, documents=5, chars=40):
    def key(line):
        line = re.sub(f"^{WHITE}|{WHITE}$", "", line)
        return re.sub("[A-Z]", lambda m: m[0].lower(), line) if len(line) >= chars else None

    holders = defaultdict(set)
    for n, (doc_id, text) in enumerate(rows):
        for line in (text or "").split("\n"):
            holders[key(line)].add((doc_id is not None, doc_id or 0, n))
    out = []
    for n, (doc_id, text) in enumerate(rows):
        lines = (text or "").split("\n")
        stay = [line for line in lines if key(line) is None or len(holders[key(line)]) < documents or max(holders[key(line)])[2] == n]
        out.append((doc_id, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return out


@pytest.mark.parametrize("batches", [1, 7])
def test_lines_equal_a_plain_count(spark, batches):
    menu, note = "Home | News | Sport | Weather | About this site", "é" * 39 + "Ü"
    rows = [(n, f"{menu if n % 2 else menu.upper()}\r\nText {n}\n{'  ' + note if n % 3 == 0 else ''}\n\t{menu}" + ("\n" + "four times " * 5 if n < 4 else "")) for n in range(40)]
    rows += [(100, None), (101, ""), (102, "é" * 39), (None, menu), (103, "\n" * 5), (104, ("x" * 50 + "\n") * 9), (105, "word " * 200_000 + "\n" + note)]
    frame = spark.createDataFrame([(*row, "", 0) for row in rows], SCHEMA).repartition(3)
    found = [tuple(r)[1:] for r in without_repeated_lines(frame, batches=batches).collect()]
    assert sorted(found, key=str) == sorted(plain(rows), key=str)


def test_rows_of_equal_ids_keep_one_line(spark):
    line = "the same line of more than forty characters"
    found = without_repeated_lines(spark.createDataFrame([(1, line, "", 0)] * 6, SCHEMA)).collect()
    assert sorted(r.n_dropped for r in found) == [0, 1, 1, 1, 1, 1]
    assert without_repeated_lines(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_runs_are_compacted(spark):
    runs = LineRuns(fanout=2, buckets=4)
    for batch in range(7, 0, -1):
        lines = [(bytes([line]), 1, batch) for line in range(batch, 9)]
        runs.add(spark.createDataFrame(lines, "line binary, docs long, latest int"))
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    merged = {r.line[0]: (r.docs, r.latest) for r in runs.merged(runs.runs()).collect()}
    assert merged == {line: (min(line, 7), min(line, 7)) for line in range(1, 9)}
