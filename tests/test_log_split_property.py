"""Splitting log lines equals a direct restatement of the split rule on random lines."""

import random
import re

import pytest

from quarry.sources import crawl

PIECES = [", ", " -- ", ": ", "a", "b", " ", "-", ",", ":", "--"]


def expected_pieces(value: str) -> list[str]:
    head = re.split(", | -- ", value, maxsplit=3)
    if len(head) == 4:
        return head[:3] + head[3].split(": ", 1)
    return head


@pytest.mark.parametrize("seed", [1, 2])
def test_split_matches_the_rule(spark, seed):
    rnd = random.Random(seed)
    # Made-up log lines assembled at random from separators and letters.
    lines = ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(1, 14))) for _ in range(2000)]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], crawl.LOG_LINE_SCHEMA)
    got = {r.line_no: r for r in crawl.split_fields(df).collect()}
    for i, v in enumerate(lines):
        want = expected_pieces(v)
        r = got[i]
        pieces = [r.f_level, r.f_time, r.f_client, r.f_stage, r.f_rest][:r.n_fields]
        assert pieces == want, v
