"""Log timestamp parsing equals a direct restatement of its rule on random texts."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from quarry.functions.text import parse_log_timestamp

SHAPE = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}(?::?\d{2})?)")


def expected(text: str):
    m = SHAPE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, off = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    if off == "Z":
        minutes = 0
    else:
        digits = off[1:].replace(":", "")
        minutes = int(digits[:2]) * 60 + (int(digits[2:]) if len(digits) > 2 else 0)
        if int(digits[:2]) > 18 or (len(digits) > 2 and int(digits[2:]) > 59) or minutes > 18 * 60:
            return None
        minutes = -minutes if off[0] == "-" else minutes
    return local - dt.timedelta(minutes=minutes)


def random_text(rnd: random.Random) -> str:
    base = (f"{rnd.randint(1999, 2031):04d}-{rnd.randint(0, 13):02d}-{rnd.randint(0, 32):02d}"
            f"T{rnd.randint(0, 25):02d}:{rnd.randint(0, 61):02d}:{rnd.randint(0, 61):02d}")
    offset = rnd.choice(["Z", "+00:00", "+05:30", "-03:00", "+02", "-11", "+0530", "-0945", "+14:00",
                         "+5", "+05:3", "Z0", "", ".5Z", "+05:30x", "z", "+19:00", "-18:00"])
    return base + offset


def test_timestamps_match_the_rule(spark):
    rnd = random.Random(7)
    # Made-up timestamp texts, most of them valid in shape and many impossible as dates.
    texts = [random_text(rnd) for _ in range(4000)]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = df.select("t", F.unix_micros(parse_log_timestamp(F.col("t"))).alias("us")).collect()
    epoch = dt.datetime(1970, 1, 1)
    for r in got:
        want = expected(r.t)
        want_us = None if want is None else (want - epoch) // dt.timedelta(microseconds=1)
        assert r.us == want_us, r.t
