"""Repository extraction equals a direct restatement of its rules on random messages."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.functions.repos import repo_name, with_repo_name

MARK = "h/repos/"
PIECES = ["a", "b", "/", "?", " ", "Repo", MARK, "x"]


def split_dropping_trailing_empties(text: str, sep: str) -> list[str]:
    """Split on a literal separator; trailing empty pieces are dropped, but empty text gives one piece."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def expected(rest: str, fallback: bool = True):
    try:
        if MARK in rest:
            after = split_dropping_trailing_empties(rest, MARK)[1]
            path = split_dropping_trailing_empties(split_dropping_trailing_empties(after, "?")[0], "/")
            if len(path) == 1:
                return path[0]
            if len(path) > 1:
                return path[0] + "/" + path[1]
            return None
        words = split_dropping_trailing_empties(rest, " ")
        if "Repo" not in words and not fallback:
            return None
        idx = words.index("Repo") if "Repo" in words else -1
        return words[idx + 1]
    except IndexError:
        return None


def random_messages(seed: int, n: int = 2000) -> list[str]:
    rnd = random.Random(seed)
    return [" ", "  ", "Repo", "Repo ", " Repo", MARK, MARK + "?", MARK + MARK + "a"] + [
        "".join(rnd.choice(PIECES) for _ in range(rnd.randint(1, 12))) for _ in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_repo_names_match_the_rules(spark, seed):
    # Made-up messages assembled at random from URL and word pieces.
    df = spark.createDataFrame([(m,) for m in random_messages(seed)], "rest STRING")
    for fallback in (True, False):
        by_column = df.select("rest", repo_name(F.col("rest"), MARK, fallback).alias("repo")).collect()
        staged = with_repo_name(df, "rest", "repo", MARK, fallback).collect()
        for rows in (by_column, staged):
            wrong = [(r.rest, r.repo) for r in rows if r.repo != expected(r.rest, fallback)]
            assert not wrong, wrong[:5]
