"""Repository names in crawler log messages, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import quote_regex

DEFAULT_MARKER = "gitforge.example/repos/"


def mentions_repository(rest: Column) -> Column:
    """Messages that concern repositories: they contain `Repo` or `repos` (case-sensitive)."""
    return rest.contains("Repo") | rest.contains("repos")


def _repo_from_url(rest: Column, marker: str) -> Column:
    # Text after the first marker, up to a second one. When nothing but empty
    # pieces follow the first marker there is no such text.
    parts = F.split(rest, quote_regex(marker))
    later = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1)))
    after = F.when(F.exists(later, lambda p: p != ""), F.get(parts, 1))
    # Cut at the first `?`; a text made only of `?` names nothing.
    cut = (
        F.when(after == "", F.lit(""))
        .when(F.regexp_replace(after, r"\?", "") == "", F.lit(None).cast("string"))
        .otherwise(F.substring_index(after, "?", 1))
    )
    # Drop trailing empty path pieces; one piece is the name, more give owner/name.
    stripped = F.regexp_replace(cut, "/+\\z", "")
    pieces = F.split(stripped, "/")
    return (
        F.when(cut.isNull(), F.lit(None).cast("string"))
        .when(~cut.contains("/"), cut)
        .when(stripped == "", F.lit(None).cast("string"))
        .when(F.size(pieces) == 1, stripped)
        .otherwise(F.concat_ws("/", F.get(pieces, 0), F.get(pieces, 1)))
    )


def _repo_after_word(rest: Column, first_word_fallback: bool) -> Column:
    # Words on single spaces, trailing empty words dropped; a text of spaces has no words.
    trimmed = F.regexp_replace(rest, " +\\z", "")
    words = F.when(trimmed != "", F.split(trimmed, " "))
    pos = F.array_position(words, "Repo")
    # array_position is one-based, so it is the zero-based index of the next word;
    # 0 (absent) selects the first word.
    named = F.get(words, pos.cast("int"))
    if first_word_fallback:
        return named
    return F.when(pos > 0, named)


def repo_name(rest: Column, marker: str = DEFAULT_MARKER, first_word_fallback: bool = True) -> Column:
    """Repository a message refers to: from an API URL after `marker`, else the word after `Repo`.

    Without an exact `Repo` word the message's first word is taken when
    `first_word_fallback` is set, which matches how the log job has always counted.
    """
    return F.when(
        rest.contains(marker), _repo_from_url(rest, marker)
    ).otherwise(_repo_after_word(rest, first_word_fallback))


def with_repo_name(df: DataFrame, rest: str = "rest", out: str = "repo", marker: str = DEFAULT_MARKER,
                   first_word_fallback: bool = True) -> DataFrame:
    """``df`` plus ``out``, the repository named by column ``rest`` (see :func:`repo_name`).

    The same rule as :func:`repo_name`, computed in successive projections so that
    each intermediate text is evaluated once per row rather than once per use.
    """
    r = F.col(rest)
    parts = F.split(r, quote_regex(marker))
    staged = df.withColumns({
        "_has": r.contains(marker),
        "_parts": parts,
        "_words": F.when(F.regexp_replace(r, " +\\z", "") != "",
                         F.split(F.regexp_replace(r, " +\\z", ""), " ")),
    })
    later = F.slice("_parts", 2, F.greatest(F.size("_parts") - 1, F.lit(1)))
    staged = staged.withColumn("_after", F.when(F.col("_has") & F.exists(later, lambda p: p != ""),
                                                F.get("_parts", 1)))
    after = F.col("_after")
    staged = staged.withColumn("_cut", F.when(after == "", F.lit(""))
                               .when(F.regexp_replace(after, r"\?", "") == "", F.lit(None).cast("string"))
                               .otherwise(F.substring_index(after, "?", 1)))
    staged = staged.withColumn("_stripped", F.regexp_replace("_cut", "/+\\z", ""))
    staged = staged.withColumn("_pieces", F.split("_stripped", "/"))
    cut, stripped, pieces = F.col("_cut"), F.col("_stripped"), F.col("_pieces")
    from_url = (F.when(cut.isNull(), F.lit(None).cast("string"))
                .when(~cut.contains("/"), cut)
                .when(stripped == "", F.lit(None).cast("string"))
                .when(F.size(pieces) == 1, stripped)
                .otherwise(F.concat_ws("/", F.get(pieces, 0), F.get(pieces, 1))))
    pos = F.array_position("_words", "Repo")
    named = F.get("_words", pos.cast("int"))
    from_word = named if first_word_fallback else F.when(pos > 0, named)
    return (staged.withColumn(out, F.when(F.col("_has"), from_url).otherwise(from_word))
            .drop("_has", "_parts", "_words", "_after", "_cut", "_stripped", "_pieces"))


def repo_positional(rest: Column) -> Column:
    """Zero-based `/` pieces 4 and 5 of a message joined by `/`, cut at the first `?`.

    Does not check that the message holds a repository URL; empty when there is no piece 4.
    """
    return F.substring_index(F.array_join(F.slice(F.split(rest, "/"), 5, 2), "/"), "?", 1)
