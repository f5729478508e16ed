"""Language-model scores of documents by stupid backoff, computed relationally.

The model is the corpus itself: counts of all its words and word pairs, each document's own
ones left out. A word's score after the word before it is count(pair) / count(word before),
or, where no other document has the pair, ``BACKOFF`` times the word's share of all words. A
document's score is the mean logarithm over its words.

The most frequent words' counts are broadcast. Word pairs and all other words are counted per
block of neighbouring documents first. A block's distinct ones are dealt to partitions by
their hash, as one packed row per block and partition, where their counts over all blocks are
summed. The sums return to the block in the same order, without the hashes, and meet its
compressed texts there. So every word and pair is sent once per block, however rare or common it
is, and what is shuffled grows in proportion to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import identified, stored
from quarry.llm.words import hashed_ngrams, hashed_words, mixed, slices

BACKOFF = 0.4
#: Words per block and per partition of the counts, on average.
BLOCK_WORDS, PART_WORDS = 1_000_000, 2_000_000
#: Most rows and bytes of text per block; a text that could exceed this share of a block is one of its own.
BLOCK_ROWS, BLOCK_BYTES = 1 << 14, 1 << 28
#: Bytes of text after which a block's words are counted, which bounds the memory for long texts.
RUN_BYTES = 16_000_000
#: Bits that tell the hashes within a partition apart.
HASH_BITS = 48


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """``word`` (hash) and ``count`` over all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch[0], 16_000_000):
                words, counts = np.unique(hashed_words(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])

    return docs.select(text).mapInArrow(counted, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


class Vocabulary:
    """Words with their counts."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]

    def __call__(self, words: np.ndarray) -> np.ndarray:
        """Each word's count, 0 if it isn't listed."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], 0)


def frequent_words(counts: DataFrame, most: int) -> Vocabulary:
    """At most ``most`` of the words, the most frequent ones."""
    sizes = counts.groupBy(F.least("count", F.lit(1_000_000)).alias("count")).agg(F.count("*").alias("words")).orderBy(F.desc("count")).collect()
    least, words = 0, 0
    for row in sizes:
        words += row["words"]
        if words > most:
            least = row["count"] + 1
            break
    known = counts.where(F.col("count") >= least).toArrow()
    return Vocabulary(known["word"].to_numpy().view(np.uint64), known["count"].to_numpy())


def _times(doc: np.ndarray, *words: np.ndarray) -> np.ndarray:
    """For every place the number of places with its document and words."""
    key = mixed(doc.astype(np.uint64) + np.uint64(1))
    for word in words:
        key = mixed(key + word)
    _, group, times = np.unique(key, return_inverse=True, return_counts=True)
    return times[group]


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed: all lowest bytes first, then all second ones, and so on."""
    planes = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return pa.Codec("zstd").compress(planes.tobytes(), asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.Codec("zstd").decompress(data, 8 * size, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<i8").reshape(-1)


def _runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[int, int, pa.Table]]:
    """File, block and rows of neighbouring texts of one block, cut after about ``most`` bytes."""
    held, size, last = [], 0, None
    for batch in batches:
        if not len(batch):
            continue
        files, blocks = batch["file"].to_numpy(), batch["block"].to_numpy()
        cuts = (np.flatnonzero((files[1:] != files[:-1]) | (blocks[1:] != blocks[:-1])) + 1).tolist()
        for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            own = int(files[a]), int(blocks[a])
            if held and (own != last or size > most):
                yield *last, pa.Table.from_batches(held)
                held, size = [], 0
            last = own
            held.append(batch.slice(a, b - a))
            size += held[-1].nbytes
    if held:
        yield *last, pa.Table.from_batches(held)


def backoff_scores(docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: int = 1_000_000) -> DataFrame:
    """``key, n_words, score`` for every row of ``docs``; other columns are left out.

    ``score`` is the mean natural logarithm per word, and null for a text that is null or
    has no words. A document's own words and pairs don't count for itself; a word that no other
    document has counts as seen once. The counts of at most ``vocabulary`` words are broadcast
    to the workers (16 bytes each); the result doesn't depend on it.
    """
    source = identified(docs)
    # words seen only once share the row without a word
    counts = stored(word_counts(source, text).groupBy(F.when(F.col("count") > 1, F.col("word")).alias("word")).agg(F.sum("count").alias("count")), "words")
    total = counts.agg(F.sum("count")).first()[0] or 0
    shared = docs.sparkSession.sparkContext.broadcast(frequent_words(counts.where("word is not null"), vocabulary))
    rows = min(BLOCK_ROWS, max(1, BLOCK_WORDS * source.count() // max(total, 1)))
    parts, run_bytes = max(1, -(-total // PART_WORDS)), RUN_BYTES
    spare = np.uint64(max(0, 64 - HASH_BITS - (parts - 1).bit_length()))
    low = float(np.log(BACKOFF / max(total, 1)))

    def terms(texts: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
        """All words, where each text's begin, their texts, their counts if broadcast, the places of pairs, and hashes of all that is to be counted."""
        found = [hashed_words(part) for chunk in texts.chunks for part in slices(chunk)]
        words, sizes = np.concatenate([w for w, _ in found]), np.concatenate([np.diff(s) for _, s in found])
        doc, known = np.repeat(np.arange(len(sizes)), sizes), shared.value(words)
        pair = np.flatnonzero(doc[1:] == doc[:-1])
        return words, np.r_[0, np.cumsum(sizes)], doc, known, pair, np.r_[hashed_ngrams(words, 2)[pair], words[known == 0]] >> spare

    def block_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, block, run in _runs(batches, run_bytes):
            term, times = np.unique(terms(run["text"])[-1], return_counts=True)
            if not len(term):
                continue
            part = ((term << spare >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
            steps = np.diff(term, prepend=term[:1])
            first, last = run["at"][0].as_py(), run["at"][-1].as_py()
            packs = []
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                steps[a] = 0
                own = steps[a:b]
                packs.append((int(part[a]), file, block, first, last, b - a, int(term[a].view(np.int64)), own.astype("<u4").tobytes(), _packed(own >> np.uint64(32)), _packed(times[a:b])))
            names = ["part", "file", "block", "first", "last", "size", "least", "steps", "high_steps", "times"]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*packs, strict=True)], names)

    def summed(packs: pa.Table) -> pa.Table:
        """The same packs with the counts over all blocks."""
        term, times = [], []
        for pack in packs.select(["size", "least", "steps", "high_steps", "times"]).to_pylist():
            steps = np.frombuffer(pack["steps"], "<u4") + (_unpacked(pack["high_steps"], pack["size"]) << 32)
            term.append(np.cumsum(steps) + pack["least"])
            times.append(_unpacked(pack["times"], pack["size"]))
        _, group = np.unique(np.concatenate(term), return_inverse=True)
        sums = np.bincount(group, weights=np.concatenate(times)).astype(np.int64)[group]
        ends = np.cumsum([len(x) for x in term])[:-1]
        return packs.select(["part", "file", "block", "first", "last", "size"]).append_column("counts", pa.array([_packed(x) for x in np.split(sums, ends)], pa.binary()))

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, block, run in _runs(batches, run_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, run.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(run.combine_chunks())
            yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([block]), pa.array([sink.getvalue().to_pybytes()])], ["file", "block", "texts"])

    def scored(texts: pa.Table, packs: pa.Table) -> pa.Table:
        """Number of words and score of each text of a block."""
        out = [pa.table({name: pa.array([], kind) for name, kind in (("file", pa.int64()), ("at", pa.int64()), ("n", pa.int64()), ("score", pa.float64()))})]
        block = pa.concat_tables(pa.ipc.open_stream(x).read_all() for x in texts["texts"].to_pylist()).sort_by("at")
        packs, places = packs.sort_by([("first", "ascending"), ("part", "ascending")]), block["at"].to_numpy()
        for first, last in sorted(set(zip(packs["first"].to_pylist(), packs["last"].to_pylist(), strict=True))):
            start = int(np.searchsorted(places, first))
            run = block.slice(start, int(np.searchsorted(places, last, side="right")) - start)
            own = packs.filter(pc.equal(packs["first"], first))
            sums = np.concatenate([_unpacked(x, n) for x, n in zip(own["counts"].to_pylist(), own["size"].to_pylist(), strict=True)])
            words, starts, doc, count, pair, term = terms(run["text"])
            found = sums[np.unique(term, return_inverse=True)[1]]
            count[count == 0] = found[len(pair) :]
            others = np.log(np.maximum(count - _times(doc, words), 1))
            logs, pairs = others + low, found[: len(pair)] - _times(doc[pair], words[pair], words[pair + 1])
            pair, pairs = pair[pairs > 0], pairs[pairs > 0]
            logs[pair + 1] = np.log(pairs) - others[pair]
            n, some = np.diff(starts), np.flatnonzero(np.diff(starts))
            means = np.add.reduceat(logs, starts[some]) / n[some]
            out.append(pa.table([run["file"].take(some), run["at"].take(some), pa.array(n[some]), pa.array(means)], ["file", "at", "n", "score"]))
        return pa.concat_tables(out)

    block = F.when(F.octet_length(text) > BLOCK_BYTES // rows, -1 - F.col("_row.at")).otherwise(F.floor(F.col("_row.at") / rows))
    texts = source.select("_row.file", block.alias("block"), "_row.at", F.col(text).alias("text"))
    packs = texts.mapInArrow(block_counts, "part bigint, file bigint, block bigint, first bigint, last bigint, size bigint, least bigint, steps binary, high_steps binary, times binary")
    sums = packs.groupBy("part").applyInArrow(summed, "part bigint, file bigint, block bigint, first bigint, last bigint, size bigint, counts binary")
    blocks = texts.mapInArrow(compressed, "file bigint, block bigint, texts binary")
    scores = blocks.groupBy("file", "block").cogroup(sums.groupBy("file", "block")).applyInArrow(scored, "file bigint, at bigint, n bigint, score double")
    keys = source.select("_row.file", "_row.at", key)
    return keys.join(scores, ["file", "at"], "left").select(key, F.coalesce("n", F.lit(0)).cast("bigint").alias("n_words"), "score")
