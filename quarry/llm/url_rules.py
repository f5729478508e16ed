"""Allow and block URLs by many wildcard rules at once.

All rules are matched together by one bit-parallel Shift-And automaton: every rule owns a
run of bits in a row of 64-bit words, a set bit says how far the rule has matched, and one
shift and two masks per character advance all rules over a whole batch of URLs.

A rule is matched against the canonical URL: lower-case host, then path, without scheme,
query and fragment. In a rule ``*`` stands for any run of characters but ``/`` (so it stays
within the host or one folder) and ``**`` for any run.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words that betray an unwanted site when its host name holds them.
UNWANTED_HOSTS = ("*casino**", "*adult-**", "*porn**", "*cheap-pills**", "*free-bets**", "*spam-farm**")


def site_globs(site: str) -> tuple[str, str]:
    """The globs of a ``host/path`` rule: the host itself and all its subdomains, paths from there on."""
    host, _, path = site.partition("/")
    return f"{host}/{path}**", f"*.{host}/{path}**"


class GlobAutomaton:
    """Masks of the Shift-And automaton for a list of globs."""

    def __init__(self, globs: Sequence[str]):
        steps: list[tuple[int, str]] = []  # the byte that leads to a state (-1: a glob's start) and the gap after it
        self.ends: list[int] = []
        for glob in globs:
            steps.append((-1, ""))
            for k, literal in enumerate(glob.replace("**", "\0").replace("*", "\1").encode()):
                if literal < 2:
                    steps[-1] = (steps[-1][0], "any" if literal == 0 else steps[-1][1] or "segment")
                else:
                    steps.append((literal, ""))
            self.ends.append(len(steps) - 1)
        words = max(1, -(-len(steps) // 64))
        self.start = np.zeros(words, np.uint64)
        self.step = np.zeros((256, words), np.uint64)
        self.stay = np.zeros((256, words), np.uint64)
        for state, (literal, gap) in enumerate(steps):
            word, bit = state // 64, np.uint64(1) << np.uint64(state % 64)
            if literal < 0:
                self.start[word] |= bit
            else:
                self.step[literal, word] |= bit
            if gap:
                self.stay[:, word] |= bit
            if gap == "segment":
                self.stay[ord("/"), word] &= ~bit

    def matches(self, urls: pa.Array) -> np.ndarray:
        """Which URL (row) matches which glob (column). Null counts as empty."""
        texts = [(x or "").encode() for x in urls.to_pylist()]
        order = np.argsort([-len(x) for x in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order], np.int64)
        data = np.frombuffer(b"".join(texts[i] for i in order), np.uint8)
        begins = np.cumsum(lengths) - lengths
        active = np.tile(self.start, (len(texts), 1))
        for place in range(int(lengths[0]) if len(lengths) else 0):
            count = int(np.searchsorted(-lengths, -place, side="left"))  # longer URLs come first
            letters = data[begins[:count] + place]
            now = active[:count]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            active[:count] = (moved & self.step[letters]) | (now & self.stay[letters])
        found = np.empty((len(texts), len(self.ends)), bool)
        for k, end in enumerate(self.ends):
            found[order, k] = (active[:, end // 64] >> np.uint64(end % 64)) & np.uint64(1)
        return found


def judge_urls(
    pages: DataFrame,
    block: Sequence[str],
    allow: Sequence[str],
    unwanted: Sequence[str] = UNWANTED_HOSTS,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """The verdict on every page's URL: ``key, host, path, rule, verdict``.

    ``block`` and ``allow`` hold ``host/path`` rules, which fit the host and all its
    subdomains where the URL's path starts with the rule's. The longest rule that fits
    decides (of equally long ones, the first of ``block``, then of ``allow``). A URL that no
    rule fits is blocked if it matches a glob of ``unwanted``, else allowed, with a null
    rule. A null URL, or one without ``://``, has an empty host and path. Every row of
    ``pages`` gives one row; other columns are left out.
    """
    sites = [*((x, "block") for x in block), *((x, "allow") for x in allow)]
    ranked = sorted(range(len(sites)), key=lambda i: -len(sites[i][0]))
    automaton = GlobAutomaton([g for i in ranked for g in site_globs(sites[i][0])] + list(unwanted))

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def judged(urls: pa.Array) -> pa.Array:
        found = automaton.matches(urls)
        split = 2 * len(sites)
        fits = np.column_stack([found[:, :split:2] | found[:, 1:split:2], np.ones(len(found), bool)]).argmax(axis=1)
        unwanted_site = found[:, split:].any(axis=1)
        rules = [sites[ranked[i]] if i < len(sites) else (None, "block" if bad else "allow") for i, bad in zip(fits.tolist(), unwanted_site.tolist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array([r for r, _ in rules], pa.string()), pa.array([v for _, v in rules], pa.string())], ["rule", "verdict"])

    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    split_url = pages.select(
        F.col(key),
        F.translate(F.coalesce(F.regexp_extract(url, parts, 1), F.lit("")), UPPER, LOWER).alias("host"),
        F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")).alias("path"),
    )
    return split_url.withColumn("judged", judged(F.concat("host", "path"))).select(key, "host", "path", "judged.rule", "judged.verdict")
