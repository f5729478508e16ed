"""Corpus jobs over the tables ``documents``, ``pages`` and ``embeddings`` of a data folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.backoff import backoff_scores
from quarry.llm.exact_dedup import exact_duplicates
from quarry.llm.language import fit_languages, predict_languages
from quarry.llm.mixing import mix_sources
from quarry.llm.near_duplicates import near_duplicate_components
from quarry.llm.neighbours import nearest_neighbours
from quarry.llm.packing import pack_documents
from quarry.llm.page_text import page_texts
from quarry.llm.pseudonyms import pseudonymise
from quarry.llm.repeated_lines import without_repeated_lines
from quarry.llm.url_rules import judge_urls
from quarry.sources.tables import read_table

BLOCKED_SITES = ("net/", "example.com/de/")
ALLOWED_SITES = ("example.net/en/", "org/fr/")


def ranks_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens: one row per piece, with a CRC-32 of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), ranks_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return page_texts(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of 150% of the corpus takes, by source weights 3, 1, 2."""
    mixed = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id", F.col("_words").alias("size"), F.col("_source_words").alias("source_size"), F.col("_target").alias("target"), (F.col("_words") * F.col("_copies")).alias("taken")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its equal texts."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).drop("_row")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, data_dir, "pages"), BLOCKED_SITES, ALLOWED_SITES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of them, told by a hash of the id, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    return predict_languages(docs.drop("lang"), fit_languages(docs.where("not held_out"))).drop("text")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every 20th one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every document's words follow each other, judged by all other documents."""
    return backoff_scores(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of documents that share three quarters of their 5-word shingles."""
    return near_duplicate_components(read_table(spark, data_dir, "documents")).drop("_row", "_component")


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: bytes = b"") -> DataFrame:
    """Every document with its personal numbers and dates replaced by pseudonyms.

    ``key`` is the secret; by default it is read from ``PSEUDONYM_KEY``. Where that is unset too,
    a new one is drawn and forgotten, so pseudonyms link values within this result only.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key or os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses because others repeat them, and a digest of the text that stays."""
    kept = without_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
