"""Language identification by error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier tells, from a
text's letter trigrams, whether the text's language has that bit set. A text gets the
language whose codeword is nearest to the classifiers' answers, each answer weighted by how
clearly its classifier separates the languages; so single wrong answers are outvoted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import slices, text_bytes

BUCKETS = 1 << 14
UNKNOWN = "und"
#: How much nearer the nearest codeword must be than the next for a clear answer.
SURE = 0.1
_FOLDED = np.zeros(256, np.uint32)
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


def trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash bucket for the trigram around each letter byte, and where each text's begin.

    Characters that aren't letters count as a blank; ASCII and Latin-1 capitals as small letters.
    """
    data, offsets = text_bytes(texts)
    x = _FOLDED[data]
    if len(x) > 1:
        x[1:] += np.uint32(32) * ((data[:-1] == 0xC3) & (data[1:] < 0x9F) & (data[1:] >= 0x80))
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    edges = offsets[1:-1]
    before[edges[edges < len(x)]] = 0
    after[edges[edges > 0] - 1] = 0
    letters = np.flatnonzero(x)
    code = (before[letters] * np.uint32(0x9E3779B1)) ^ (x[letters] * np.uint32(0x85EBCA77)) ^ (after[letters] * np.uint32(0xC2B2AE3D))
    code ^= code >> np.uint32(15)
    code *= np.uint32(0x2C1B3C6D)
    return (code >> np.uint32(18)).astype(np.int64), np.searchsorted(letters, offsets)


def codewords(count: int, seed: int = 7) -> np.ndarray:
    """A codeword of +1 and -1 for each of ``count`` languages, one column per bit.

    Up to 6 languages: every way to split them in two. More: random even splits.
    """
    if count < 2:
        return np.ones((count, 0))
    if count <= 6:
        bits = [[1 if split >> k & 1 else -1 for k in range(count)] for split in range(1, 1 << (count - 1))]
        return np.array(bits, float).T
    draws = np.random.default_rng(seed).random((int(10 * np.ceil(np.log2(count))), count))
    return np.where(draws.argsort(axis=1).argsort(axis=1) < count / 2, 1.0, -1.0).T


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  # trigram bucket x bit
    middle: np.ndarray
    spread: np.ndarray


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from all rows of ``docs`` that have a language.

    Spark counts the trigrams of each language; only these counts, languages times
    ``BUCKETS`` at most, reach the driver.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            named = batch["lang"].to_pylist()
            at = 0
            for part in slices(batch["text"]):
                buckets, starts = trigram_buckets(part)
                own = named[at : at + len(part)]
                at += len(part)
                known = {x: k for k, x in enumerate(dict.fromkeys(own))}
                place = np.repeat([known[x] for x in own], np.diff(starts))
                counts = np.bincount(place * BUCKETS + buckets, minlength=len(known) * BUCKETS).reshape(-1, BUCKETS)
                for x, k in known.items():
                    totals[x] = totals.get(x, 0) + counts[k]
        for x, counts in totals.items():
            filled = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([x] * len(filled), pa.string()), pa.array(filled), pa.array(counts[filled].astype(np.int64))], ["lang", "bucket", "count"])

    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    found = rows.mapInArrow(counted, "lang string, bucket bigint, count bigint").groupBy("lang", "bucket").agg(F.sum("count").alias("count")).toPandas()
    languages = sorted(found["lang"].unique())
    share = np.full((len(languages), BUCKETS), 0.5)
    np.add.at(share, ([languages.index(x) for x in found["lang"]], found["bucket"].to_numpy(int)), found["count"].to_numpy(float))
    share /= share.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.zeros((BUCKETS, codes.shape[1]))
    for bit in range(codes.shape[1]):
        weights[:, bit] = np.log(share[codes[:, bit] > 0].mean(axis=0)) - np.log(share[codes[:, bit] < 0].mean(axis=0))
    usual = share @ weights  # each language's usual answer to each bit
    low = np.where(codes > 0, usual, np.inf).min(axis=0, initial=np.inf)
    high = np.where(codes < 0, usual, -np.inf).max(axis=0, initial=-np.inf)
    return LanguageModel(languages, codes, weights.astype(np.float32), (low + high) / 2, np.maximum((low - high) / 2, 1e-6))


def _judged(docs: DataFrame, model: LanguageModel, text: str, sure: float) -> DataFrame:
    """``docs`` with ``_readable`` and ``_answer`` (``lang``, ``score``, ``ambiguous``)."""
    reliability = model.spread / model.spread.sum() if len(model.spread) else model.spread

    @F.arrow_udf("struct<lang: string, score: double, ambiguous: boolean>")
    def decoded(texts: pa.Array) -> pa.Array:
        answers = [np.zeros((0, len(model.middle)))]
        for part in slices(texts):
            buckets, starts = trigram_buckets(part)
            sums = np.zeros((len(part), len(model.middle)))
            filled = np.flatnonzero(np.diff(starts))
            if len(filled) and len(model.middle):
                sums[filled] = np.add.reduceat(model.weights[buckets], starts[filled], axis=0) / np.diff(starts)[filled, None]
            answers.append(sums)
        answer = np.clip((np.concatenate(answers) - model.middle) / model.spread, -2, 2)
        loss = np.maximum(0, 1 - answer[:, None, :] * model.codes[None]) @ reliability if len(model.middle) else np.zeros((len(texts), len(model.languages)))
        best = loss.argmin(axis=1)
        nearness = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
        ranked = np.sort(loss, axis=1)
        unsure = ranked[:, 1] - ranked[:, 0] < sure if len(model.languages) > 1 else np.zeros(len(texts), bool)
        return pa.StructArray.from_arrays([pa.array(np.array(model.languages, object)[best], pa.string()), pa.array(1 / nearness.sum(axis=1)), pa.array(unsure)], ["lang", "score", "ambiguous"])

    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        answer = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    else:
        answer = decoded(text)
    return docs.withColumn("_readable", readable).withColumn("_answer", answer)


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text", sure: float = SURE) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` in place of columns of these names.

    ``ambiguous`` is set where the second nearest codeword is nearly as near (by ``sure``).
    A text that is null or has no letter is ``und``, with score 0 and flagged.
    """
    return _judged(docs, model, text, sure).withColumns(
        {
            "lang_pred": F.when(F.col("_readable"), F.col("_answer.lang")).otherwise(UNKNOWN),
            "score": F.when(F.col("_readable"), F.col("_answer.score")).otherwise(0.0),
            "ambiguous": ~F.col("_readable") | F.col("_answer.ambiguous"),
        }
    ).drop("_readable", "_answer")


def in_known_language(docs: DataFrame, model: LanguageModel, text: str = "text", sure: float = SURE) -> DataFrame:
    """The rows of ``docs`` whose text is readable and clearly in one of the model's languages.

    A model without languages can't judge, so all readable rows stay.
    """
    clear = "_readable and not _answer.ambiguous" if model.languages else "_readable"
    return _judged(docs, model, text, sure).where(clear).drop("_readable", "_answer")
