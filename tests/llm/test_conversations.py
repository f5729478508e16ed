"""Repair of conversations against a plain search over every way to edit them."""

import hashlib
import sys
from functools import lru_cache

import numpy as np
import pytest

from quarry.llm.conversations import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"
SPACES = " \t\n\x0b\x0c\r"
LEGAL = {"su", "ua", "au"}


def plain_repair(rows):
    """Report and repaired lines of one conversation, from rows in order."""
    seen, marked = set(), []
    for role, text in rows:
        core = (text or "").rstrip(SPACES)
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else ""
        seen.add((role, text))
        marked.append((role or "", text, fault))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    full = {"u": "user", "a": "assistant"}

    @lru_cache(None)
    def best(at, last, inserted=0):
        ways = []
        if at == len(marked) and last in ("", "a"):
            ways.append((0, "", ()))
        if inserted < 3:
            ways += [(3 + c, "I" + e, (full[r] + ":",) + t) for r in follows[last][-1:] for c, e, t in [best(at, r, inserted + 1)]]
        if at < len(marked):
            role, text, fault = marked[at]
            cost, edits, turns = best(at + 1, last)
            ways.append((4 + cost, "D" + edits, turns))
            if fault in ("", "truncated"):
                extra = 3 if fault else 0
                if role[:1] and role[:1] in follows[last]:
                    cost, edits, turns = best(at + 1, role[0])
                    ways.append((extra + cost, "K" + edits, (f"{role}:{text}",) + turns))
                new = follows[last][-1]
                cost, edits, turns = best(at + 1, new)
                ways.append((3 + extra + cost, "R" + edits, (f"{full[new]}:{text}",) + turns))
        return min(ways) if ways else (10**9, "", ())

    cost, audit, lines = best(0, "")
    roles = [role[:1] for role, _, _ in marked]
    counts = [sum(fault == kind for _, _, fault in marked) for kind in ("blank", "duplicate", "truncated")]
    return (*counts, sum(a + b not in LEGAL for a, b in zip(roles, roles[1:])), cost, audit), lines


def made_up_conversations():
    """Turns made up for the test: every kind of fault, odd values, and one long conversation."""
    draws = np.random.default_rng(5)
    texts = ["Hello.", "Why?", "cut off", " \n", "", "Yes!", "No. ", "and then"]
    rows = []
    for conv in range(120):
        for turn in range(int(draws.integers(1, 9))):
            role = draws.choice(["user", "assistant", "system", "tool"], p=[0.45, 0.4, 0.1, 0.05])
            rows.append((conv, turn * int(draws.integers(1, 3)), str(role), str(draws.choice(texts)) if draws.random() < 0.5 else f"Turn {turn}."))
    rows = [row for n, row in enumerate(rows) if (row[0], row[1]) not in {(r[0], r[1]) for r in rows[:n]}]
    rows += [(500, n, "user" if n % 3 else "assistant", f"Part {n // 2}" + "." * (n % 5 > 0)) for n in range(400)]
    rows += [(None, 0, "user", "Null id."), (None, 1, "assistant", "Same group."), (600, None, "user", "First."), (600, 3, "assistant", None), (600, 5, None, "No role.")]
    return rows


@pytest.mark.parametrize("partitions", [1, 40])
def test_repairs_equal_a_plain_search(spark, partitions):
    sys.setrecursionlimit(20_000)  # the plain search goes as deep as a conversation is long
    rows = made_up_conversations()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions == 1)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)  # many parts cut the long conversation
    try:
        report, repaired = repair_conversations(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA))
        found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
        digests = dict(conversation_digests(repaired).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    by_conv = {}
    for conv, turn, role, text in rows:
        by_conv.setdefault(conv, []).append((turn, role, text))
    assert set(found) == set(by_conv)
    for conv, own in by_conv.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0))
        turns = [t for t, _, _ in own if t is not None]
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        expected, lines = plain_repair([(role, text) for _, role, text in own])
        assert found[conv] == (gaps, *expected), conv
        assert digests.get(conv, hashlib.sha256().hexdigest()) == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_no_turns(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.isEmpty() and repaired.isEmpty() and conversation_digests(repaired).isEmpty()
