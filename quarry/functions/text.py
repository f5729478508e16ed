"""Column expressions for the raw text inputs: `::` records and crawler log lines.

Everything here builds native Spark expressions, so parsing stays inside
whole-stage code generation and runs as part of the scan that reads the lines.
Regular expressions use ``\\z`` rather than ``$`` because Java's ``$`` also
matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer, optionally signed, with blanks (spaces or tabs) around it.
DECIMAL_INT = r"\A[ \t]*([+-]?[0-9]+)[ \t]*\z"

# The separator of the `::` files, taken literally (it has no regex meaning).
DAT_SEPARATOR = "::"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799

# Log grammar: `LEVEL, TIMESTAMP, CLIENT -- STAGE: MESSAGE`.
LOG_HEAD_SEPARATOR = ", | -- "
LOG_STAGE_SEPARATOR = ": "

# A log timestamp: seconds precision, then `Z`, `+HH:MM`, `+HHMM` or `+HH` (or minus).
LOG_TS_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
LOG_TS_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"


def decimal_int(c: Column) -> Column:
    """BIGINT value of a decimal integer text, blanks around it allowed; NULL otherwise."""
    return F.when(c.rlike(DECIMAL_INT), F.regexp_extract(c, DECIMAL_INT, 1).try_cast("bigint"))


def dat_fields(value: Column) -> Column:
    """Fields of a `::` line; no quoting, no trimming, trailing empty fields kept."""
    return F.split(value, DAT_SEPARATOR)


def field(parts: Column, i: int) -> Column:
    """Zero-based field of a split line, NULL when the line is shorter."""
    return F.get(parts, i)


def epoch_seconds_ts(c: Column) -> Column:
    """Instant of an integer epoch-seconds text, NULL when it is not an integer or outside years 1 to 9999."""
    seconds = decimal_int(c)
    return F.timestamp_seconds(F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds))


def log_head_parts(value: Column) -> Column:
    """First split of a log line: at most four parts on `, ` or ` -- `, leftmost first."""
    return F.split(value, LOG_HEAD_SEPARATOR, 4)


def log_pieces(value: Column) -> Column:
    """All pieces of a log line: the head parts, the fourth split once more at its first `: `."""
    head = log_head_parts(value)
    tail = F.split(F.get(head, 3), LOG_STAGE_SEPARATOR, 2)
    return F.when(F.size(head) == 4, F.concat(F.slice(head, 1, 3), tail)).otherwise(head)


def parse_log_timestamp(text: Column) -> Column:
    """UTC instant of `yyyy-MM-ddTHH:mm:ss` plus an offset; NULL for anything malformed.

    The offset forms `+HH` and `+HHMM` are rewritten to `+HH:MM` so that one strict
    pattern reads all of them; the strict resolver rejects impossible dates.
    """
    normal = F.regexp_replace(
        F.regexp_replace(text, r"([+-][0-9]{2})([0-9]{2})\z", "$1:$2"),
        r"([+-][0-9]{2})\z",
        "$1:00",
    )
    return F.when(text.rlike(LOG_TS_SHAPE), F.try_to_timestamp(normal, F.lit(LOG_TS_PATTERN)))


def quote_regex(text: str) -> str:
    """A regular expression that matches `text` literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"
