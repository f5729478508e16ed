"""Corpus operators against brute force, exact round trips and held-out rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import backoff, jobs, near_duplicates, packing
from quarry.llm.backoff import backoff_scores
from quarry.llm.components import connected_components
from quarry.llm.exact_dedup import exact_duplicates, without_duplicates
from quarry.llm.language import fit_languages, in_known_language, predict_languages
from quarry.llm.mixing import mix_sources, repeated
from quarry.llm.near_duplicates import near_duplicate_components, one_of_each
from quarry.llm.neighbours import nearest_neighbours
from quarry.llm.packing import combinations, nonnegative_least_squares, pack_documents, plan_windows, token_ids
from quarry.llm.page_text import _Page, page_texts
from quarry.llm.pseudonyms import account_valid, luhn_valid, permuted, personal_values, pseudonym, pseudonymise
from quarry.llm.url_rules import GlobAutomaton, judge_urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rank int"
WORDS = "[^\x20\x09-\x0d]+"


def base_text(words=60, seed=0):
    draws = np.random.default_rng(seed).integers(0, 5000, words)
    return " ".join(f"w{x}" for x in draws)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, odd and repeated rows, and an extra column."""
    text = base_text(200)
    near = [" ".join([*text.split()[:k], f"new{k}", *text.split()[k + 1 :]]) for k in range(0, 40, 4)]
    rows = [(i, t) for i, t in enumerate([text, text + " ", "\t" + text, *near, base_text(200, 1), None, "", " \n", "one two", "One  two", "x" * 50_000, "a b c d e"])]
    rows += [(3, near[0]), (3, near[0]), (None, text), (None, None)]
    return spark.createDataFrame([(i, t, "en", "s1" if (i or 0) % 2 else None, len(t or ""), 1) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingle_set(text, n=5):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(WORDS, text or "")]
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_components(rows):
    sets = [shingle_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 4 * min(len(sets[i]), len(sets[j])) >= 3 * max(len(sets[i]), len(sets[j])):
                both = len(sets[i] & sets[j])
                if 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
                    old, new = group[i], group[j]
                    group = [new if g == old else g for g in group]
    least = defaultdict(lambda: None)
    for g, (key, _) in zip(group, rows, strict=True):
        if key is not None and (least[g] is None or key < least[g]):
            least[g] = key
    return Counter((key, len(s), least[g]) for (key, _), s, g in zip(rows, sets, group, strict=True))


def test_near_duplicates_match_brute_force(spark, docs, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    for source in (docs, table):
        rows = [(r.doc_id, r.text) for r in source.select("doc_id", "text").collect()]
        found = near_duplicate_components(source).select("doc_id", "n_shingles", "component_id").collect()
        assert Counter(map(tuple, found)) == brute_components(rows)


def test_a_large_group_of_near_copies_takes_few_comparisons(spark, monkeypatch):
    draw, words = np.random.default_rng(3), base_text(150, 1).split()
    rows = []
    for key in range(400):  # made-up copies with two words changed in each, so not all of them link directly
        copy = list(words)
        for place in draw.choice(len(copy), 2, replace=False):
            copy[place] = f"changed{key}"
        rows.append((key, " ".join(copy)))
    compared, linked = [], near_duplicates._linked

    def counted(pairs, *others):
        compared.append(pairs.count())
        return linked(pairs, *others)

    monkeypatch.setattr(near_duplicates, "_linked", counted)
    found = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_components(rows)
    assert sum(compared) < 2 * len(rows)


def test_unequally_changed_copies_leave_few_pairs_to_the_prefix_rule(spark, monkeypatch):
    draw, words = np.random.default_rng(4), base_text(150, 1).split()
    rows = []
    for key in range(400):  # made-up copies with one to eight words changed; those with many link with few others or none
        copy = list(words)
        for place in draw.choice(len(copy), 8 - key % 8, replace=False):
            copy[place] = f"changed{key}"
        rows.append((key, " ".join(copy)))
    shared, across = [], near_duplicates._across

    def counted(*args):
        pairs = across(*args)
        shared.append(pairs.agg(F.sum("agree")).first()[0] or 0)
        return pairs

    monkeypatch.setattr(near_duplicates, "_across", counted)
    found = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_components(rows)
    assert sum(shared) < 10 * len(rows)


def test_one_row_of_each_near_duplicate_group_stays(docs, empty):
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.text and shingle_set(r.text)) == [0, 13, 17, 19, 20]
    assert one_of_each(empty).count() == 0


def test_different_texts_under_null_and_equal_keys_stay(spark):
    texts = [base_text(50, seed) for seed in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (7, texts[5]), (None, texts[0] + " "), (8, texts[3] + " ")]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text.strip() for r in kept) == sorted(texts)
    assert [r.doc_id for r in kept if r.text.strip() == texts[3]] == [7]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 100)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {**dict.fromkeys(range(1, 61), 1), 90: 90, 100: 90}
    assert connected_components(links.limit(0)).count() == 0


def test_exact_duplicates_match_grouping(spark, docs, sf001, empty):
    for source in (docs, spark.read.parquet(f"{sf001}/documents.parquet")):
        rows = source.collect()
        groups = defaultdict(list)
        for r in rows:
            groups[re.sub("[\x20\x09-\x0d]", "", r.text or "")].append((-len(r.text or ""), r.doc_id is None, r.doc_id))
        expected = Counter()
        for text, members in groups.items():
            first = min(members, key=lambda m: (m[0], m[1], m[2] or 0))
            digest = hashlib.sha256(text.encode()).hexdigest()
            expected.update((m[2], first[2], len(members), digest) for m in members)
        found = exact_duplicates(source).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
        assert sum(r.kept for r in found) == len(groups)
        assert all(r.doc_id == r.keep_id for r in found if r.kept)
    assert without_duplicates(docs).columns == docs.columns
    assert exact_duplicates(empty).count() == 0


def test_packing_round_trip(spark, docs, sf001, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    extra = spark.createDataFrame([(900, "ends <|endoftext|> here\r\n\n  x", "en", "s", 3, 1)], DOCS)
    for source in (docs.unionByName(extra), spark.read.parquet(f"{sf001}/documents.parquet").limit(400)):
        source = source.persist()
        pieces = pack_documents(source, jobs.ranks_file()).collect()
        sequences = defaultdict(list)
        for p in pieces:
            assert len(p.ids) == 4 * p.length > 0
            sequences[p.sequence_id].append((p.offset, p.length))
        for parts in sequences.values():
            end = 0
            for offset, length in sorted(parts):
                assert offset == end
                end += length
            assert end == 2048 or end < 2048 and end & (end - 1) == 0
        expected = Counter()
        for r in source.select("doc_id", "text").collect():
            expected.update([(r.doc_id, np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes())])
        by_doc = defaultdict(list)
        for p in pieces:
            by_doc[p.doc_id].append((p.start, p.ids))
        single = {k for (k, _), n in expected.items() if n == 1 and sum(x == k for x, _ in expected) == 1}
        assert len(single) > 10
        for key, ids in expected:
            if key in single:
                assert b"".join(x for _, x in sorted(by_doc[key])) == ids
        assert sum(len(ids) * n for (_, ids), n in expected.items()) == sum(len(p.ids) for p in pieces)
    assert pack_documents(empty, jobs.ranks_file()).count() == 0


def test_ids_of_very_long_runs(monkeypatch):
    ranks = jobs.ranks_file()
    for blanks in (" " * 2_000_000, "\n" * 2_000_000):
        assert len(token_ids(f"a{blanks}b", ranks)) > 2
    texts = [f"{a}{run}{b}" for a in ("", "x", "it's") for run in (" " * 40, " \n" * 15, "\u3000" * 11 + "\t") for b in ("", "y", "'s", "\x1c.")]
    plain = [token_ids(text, ranks) for text in texts]
    monkeypatch.setattr(packing, "LONG_BLANKS", re.compile(packing.LONG_BLANKS.pattern.replace("100000", "10")))
    assert [token_ids(text, ranks) for text in texts] == plain


def test_packing_plan():
    a, x = np.array([[1.0, 2, 0], [0, 1, 1], [1, 0, 3]]), np.array([2.0, 0, 5])
    assert np.allclose(nonnegative_least_squares(a, a @ x), x)
    assert set(combinations(6)) == {(5, 1), (4, 2), (4, 1, 1), (3, 3), (3, 2, 1), (2, 2, 2)}
    histogram = np.random.default_rng(0).integers(0, 1000, 64)
    histogram[0] = 0
    used = np.zeros(64, int)
    for way, times in plan_windows(histogram):
        assert sum(way) == 64
        for length in way:
            used[length] += times
    assert (used <= histogram).all()
    assert used.sum() > 0.8 * histogram.sum()


def test_mix_comes_near_targets(spark, docs, sf001, empty):
    mixed = mix_sources(spark.read.parquet(f"{sf001}/documents.parquet"))
    rows = mixed.collect()
    sources = sorted({r.source for r in rows}, key=lambda s: (s is None, s))
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in rows:
        assert r._words == len(re.findall(WORDS, r.text or "")) and 0 <= r._copies <= 2
        sizes[r.source] += r._words
        taken[r.source] += r._words * r._copies
        largest[r.source] = max(largest[r.source], r._words)
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sources)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:  # deal out by weight, fix those above twice their size, deal the rest again
        rest = total - sum(2 * sizes[s] for s in full)
        level = rest / sum(weight[s] for s in sources if s not in full)
        over = {s for s in sources if s not in full and level * weight[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    for r in rows:
        assert r._target == pytest.approx(2 * sizes[r.source] if r.source in full else level * weight[r.source])
    for s in sources:
        assert abs(taken[s] - (2 * sizes[s] if s in full else level * weight[s])) <= 1.5 * largest[s]
    again = mix_sources(spark.read.parquet(f"{sf001}/documents.parquet").repartition(5))
    assert Counter((r.doc_id, r._copies) for r in again.collect()) == Counter((r.doc_id, r._copies) for r in rows)
    assert repeated(mix_sources(docs)).columns == docs.columns
    assert mix_sources(empty).count() == 0


def test_languages_of_held_out_documents(spark, docs, empty, sf001):
    rows = jobs.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held = [r for r in rows if r.held_out and r.lang]
    assert len(held) > 100 and sum(r.lang == r.lang_pred for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)
    model = fit_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    found = {r.text: r.lang_pred for r in predict_languages(docs, model).collect()}
    assert found[None] == found[""] == found[" \n"] == "und" != found["one two"]
    assert {r.lang_pred for r in predict_languages(docs, fit_languages(empty)).collect()} == {"und"}
    assert predict_languages(empty, model).count() == 0


def test_readable_documents_stay_without_labelled_ones(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = in_known_language(unlabelled, fit_languages(unlabelled))
    assert kept.columns == docs.columns
    assert kept.count() == sum(bool(re.search("[a-z]", r.text or "")) for r in docs.collect()) > 10


def test_urls_match_plain_rules(spark, sf001):
    odd = ["http://NET/x", "https://a.b.Net/", "http://net?x", "http://notnet/", "x.net/", None, "", "://org/fr/", "a://m.example.com:80/de/", "http://example.com/de", "http://x/y.net/z"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(odd)], "page_id long, url string, host string")
    pages = pages.unionByName(spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url", F.lit("x").alias("host")))
    rules = {"net/": "block", "example.com/de/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    urls = {r.page_id: r.url for r in pages.where("page_id < 11").collect()}
    for r in judge_urls(pages, jobs.BLOCKED_SITES, jobs.ALLOWED_SITES).collect():
        fits = [x for x in rules if (r.host == x.split("/")[0] or r.host.endswith("." + x.split("/")[0])) and r.path.startswith("/" + x.split("/", 1)[1])]
        assert r.rule == max(fits, key=len, default=None), (r, urls)
        assert r.verdict == rules[r.rule] if r.rule else r.verdict in ("allow", "block")


def test_automaton_matches_regular_expressions():
    import pyarrow as pa

    rng = np.random.default_rng(3)
    globs = ["".join(rng.choice(list("ab/"), rng.integers(1, 5))) for _ in range(30)]
    globs = [g[:k] + star + g[k:] for g in globs for k, star in ((1, "*"), (0, "**"), (len(g), "**"), (1, ""))]
    texts = ["".join(rng.choice(list("ab/"), rng.integers(0, 9))) for _ in range(200)]
    found = GlobAutomaton(globs).matches(pa.array(texts))
    for k, glob in enumerate(globs):
        pattern = re.compile("".join(".*" if p == "**" else "[^/]*" if p == "*" else re.escape(p) for p in re.split(r"(\*\*?)", glob)))
        assert found[:, k].tolist() == [bool(pattern.fullmatch(t)) for t in texts], glob


def test_neighbours_match_brute_force(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding")
    nan, same = float("nan"), [0.5] * 64
    odd = [(1000 + i, v) for i, v in enumerate([None, [], [0.0] * 64, [nan] * 64, [None] * 64, [1.0, 2.0], [3.0, 1.0], *[same] * 30])] + [(None, same), (1010, same)]
    vectors = table.unionByName(spark.createDataFrame(odd, "vec_id long, embedding array<float>"))
    found = defaultdict(list)
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    rows = {r.vec_id: np.array(r.embedding, float) for r in vectors.collect() if r.vec_id is not None and r.embedding and None not in r.embedding}
    rows = {k: v for k, v in rows.items() if np.isfinite(v).all() and v.any()}
    for query in (k for k in rows if k % 20 == 0):
        scores = sorted((-(v * rows[query]).sum(), k) for k, v in rows.items() if k != query and len(v) == len(rows[query]))[:20]
        assert [k for k, _ in found[query]] == [k for _, k in scores]
        assert np.allclose([s for _, s in found[query]], [-s for s, _ in scores], rtol=1e-12)
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_backoff_scores_match_counts(docs, empty):
    rows = [(r.doc_id, [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(WORDS, r.text or "")]) for r in docs.collect()]
    single, pairs = Counter(w for _, t in rows for w in t), Counter(p for _, t in rows for p in zip(t, t[1:]))
    total, expected = sum(single.values()), []
    for key, words in rows:
        own, own_words = Counter(zip(words, words[1:])), Counter(words)
        logs = []
        for k, word in enumerate(words):
            pair = (words[k - 1], word) if k else None
            others = pairs[pair] - own[pair] if pair else 0
            logs.append(np.log(others / (single[words[k - 1]] - own_words[words[k - 1]])) if others else np.log(0.4 * max(single[word] - own_words[word], 1) / total))
        expected.append((key, len(words), np.mean(logs) if logs else None))
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    found = sorted(map(tuple, backoff_scores(docs).collect()), key=order)
    for got, want in zip(found, sorted(expected, key=order), strict=True):
        assert got[:2] == want[:2] and (got[2] == want[2] or got[2] == pytest.approx(want[2], rel=1e-9))
    assert backoff_scores(empty).count() == 0


def test_backoff_scores_do_not_depend_on_the_broadcast_words(spark, docs):
    draws = np.random.default_rng(5).zipf(1.3, (40, 80)) % 300
    rows = [(i, " ".join(f"w{x}" for x in row)) for i, row in enumerate(draws)]
    source = docs.select("doc_id", "text").where("doc_id < 5").unionByName(spark.createDataFrame(rows, "doc_id long, text string").withColumn("doc_id", F.col("doc_id") + 100))
    full, few, none = ({r.doc_id: r.score for r in backoff_scores(source, vocabulary=most).collect()} for most in (1_000_000, 20, 0))
    assert few == pytest.approx(full, rel=1e-5) and none == pytest.approx(full, rel=1e-5)


def test_words_seen_once_are_not_stored_for_scores(spark, monkeypatch):
    tables, stored = {}, backoff.stored

    def kept(df, name):
        tables[name] = stored(df, name)
        return tables[name]

    monkeypatch.setattr(backoff, "stored", kept)
    rows = [(i, f"common rare{i // 2} once{i} common") for i in range(40)]
    found = backoff_scores(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary=1)
    assert found.count() == 40
    # the common word, the 20 words that two texts share, and one row for all words seen once; none per text
    assert {name: table.count() for name, table in tables.items()} == {"words": 22}
    assert [r["count"] for r in tables["words"].where("word is null").collect()] == [40]


def test_backoff_scores_do_not_depend_on_blocks_and_partitions(spark, monkeypatch):
    draws = np.random.default_rng(6).zipf(1.3, (60, 80)) % 300
    rows = [(i, " ".join(f"w{x}" for x in row[: 5 + i]) if i % 7 else None) for i, row in enumerate(draws)]
    rows += [(100, "w1 w2 " * 1000)]
    source = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    found = lambda: {r.doc_id: 1.0 if r.score is None else r.score for r in backoff_scores(source, vocabulary=20).collect()}
    whole = found()
    # many blocks in several runs, many partitions, and the long text in a block of its own
    for name, value in {"BLOCK_WORDS": 400, "PART_WORDS": 100, "RUN_BYTES": 100, "BLOCK_BYTES": 10_000}.items():
        monkeypatch.setattr(backoff, name, value)
    assert len(whole) == 61 and found() == pytest.approx(whole, rel=1e-9)


def test_backoff_scores_shuffle_little_where_most_words_are_rare(spark, sf001):
    path, setting = f"{sf001}/documents.parquet", "spark.sql.autoBroadcastJoinThreshold"
    folders = (os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp")).split(",")
    shuffled = lambda: {p: p.stat().st_size for folder in folders for p in Path(folder).glob("blockmgr-*/*/shuffle_*.data")}
    before, usual = shuffled(), spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # joins as on large tables
    try:
        scores = backoff_scores(spark.read.parquet(path), vocabulary=100).collect()
    finally:
        spark.conf.set(setting, usual)
    assert len(scores) == spark.read.parquet(path).count()
    size = sum(p.stat().st_size for p in [Path(path), *Path(path).rglob("*.parquet")] if p.is_file())
    assert 0 < sum(n for p, n in shuffled().items() if p not in before) < 4 * size


def test_backoff_scores_count_all_repeats_of_a_pair(spark):
    rows = [(1, "a b " * 40_000), (2, "a b")]
    found = {r.doc_id: r.score for r in backoff_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    alone = lambda others: np.log(0.4 * others / 80_002)
    assert found[1] == pytest.approx(alone(1) / 2, rel=1e-5)  # every "b" is certain after "a"
    assert found[2] == pytest.approx(alone(40_000) / 2, rel=1e-5)


def test_a_repeated_junk_word_scores_below_ordinary_text(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").where("length(text) > 200")
    found = {r.doc_id: r.score for r in backoff_scores(texts.unionByName(spark.createDataFrame([(-1, "xqzzv " * 5000)], "doc_id long, text string"))).collect()}
    assert found[-1] <= min(found.values())


# Invented personal data, in formats that the operator knows.
PRIVATE = ["4111 1111 1111 1111", "4111-1111-1111-1111", "DE89 3704 0044 0532 0130 00", "2031-02-28", "28.02.2031", "2/28/2031", "192.0.2.17", "+1 (017) 555-0100"]


def test_pseudonyms_keep_format_and_links(spark, empty):
    text = "Pay " + ", then ".join(PRIVATE) + " to ann.lee7@example.org now; 4111111111111112 and 2031-02-30 and 1.2.3.400 stay."
    rows = spark.createDataFrame([(1, text, 5), (2, "x " + PRIVATE[0], 5), (3, None, 5), (4, "", 5)], "doc_id long, text string, pseudonyms int")
    found = {r.doc_id: r for r in pseudonymise(rows, b"key").collect()}
    new = found[1].text
    assert re.sub(r"\d", "9", new.split("ann")[0].split(" to ")[0])[:23] == "Pay 9999 9999 9999 9999"
    assert not any(p in new for p in [*PRIVATE, "ann.lee7"]) and new.endswith("@example.org now; 4111111111111112 and 2031-02-30 and 1.2.3.400 stay.")
    values = [new[p.start : p.start + p.length] for p in found[1].pseudonyms]
    assert len(values) == 9 and luhn_valid(values[0]) and account_valid(values[2])
    assert values[0].replace(" ", "") == values[1].replace("-", "") and found[2].text == "x " + values[0]
    year, month, day = values[3].split("-")
    assert values[4] == f"{day}.{month}.{year}"
    assert (found[3].text, found[3].pseudonyms, found[4].text) == (None, [], "")
    assert pseudonym("card", PRIVATE[0], b"other") != values[0]
    assert pseudonymise(empty, b"key").count() == 0
    for size in (1, 2, 10, 97, 1000):
        assert sorted(permuted(x, size, b"key", "test") for x in range(size)) == list(range(size))


@pytest.mark.parametrize(
    ("text", "values"),  # invented numbers
    [
        ("4111 1111 1111 1111 12/27", ["4111 1111 1111 1111"]),
        ("4111 1111 1111 1111 123", ["4111 1111 1111 1111"]),
        ("4111111111111111 123", ["4111111111111111"]),
        ("no 12 4111 1111 1111 1111.", ["4111 1111 1111 1111"]),
        ("1234 4111 1111 1111 1111", ["4111 1111 1111 1111"]),
        ("411111 1111111111 12/27", ["411111 1111111111"]),
        ("GB82 WEST 1234 5698 7654 32 BIC", ["GB82 WEST 1234 5698 7654 32"]),
        ("AT61 1904 3002 3457 3201 BIC", ["AT61 1904 3002 3457 3201"]),
        ("AT61 1904 3002 3457 3201 BANK OF X", ["AT61 1904 3002 3457 3201"]),
        ("call +14155550123 now", ["+14155550123"]),
        ("+49 30 12345678, +44 20 7946 0958", ["+49 30 12345678", "+44 20 7946 0958"]),
        ("555 010 0123 2024", ["555 010 0123"]),
        ("67 413 000 people, 120 000 000 euros, 1.234.567 and ZIP 12345-6789 stay", []),
        ("4111 1111 1111 1112 and 4111 1111 1111 1112 12/27 stay", []),
        ("DE88 3704 0044 0532 0130 00 and 2031-02-30 and 10.200.300.400 stay", []),
    ],
)
def test_personal_values_next_to_other_words(text, values):
    assert [text[start:end] for _, start, end, _ in personal_values(text, b"key")] == values


def test_pseudonyms_link_values_across_formats():
    account = pseudonym("account", "DE89 3704 0044 0532 0130 00", b"key")
    assert re.sub("[0-9]", "9", account) == "DE99 9999 9999 9999 9999 99" and account_valid(account)
    assert account.replace(" ", "") == pseudonym("account", "DE89370400440532013000", b"key")
    name = pseudonym("email", "Ann.Lee", b"key")
    assert name.lower() == pseudonym("email", "ann.lee", b"key") and name.istitle()
    assert re.fullmatch("[1-9][0-9]?/[1-9][0-9]?/[0-9]{4}", pseudonym("date", "2/8/2031", b"key"))
    arabic = pseudonym("phone", "٠١٧ ٥٥٥ ٠١٠٠", b"key")
    assert re.fullmatch("[٠-٩]{3} [٠-٩]{3} [٠-٩]{4}", arabic)
    assert "".join(str(int(c)) if c.isdigit() else c for c in arabic) == pseudonym("phone", "017 555 0100", b"key")


def test_pseudonyms_need_a_key(docs):
    with pytest.raises(ValueError, match="key"):
        pseudonymise(docs, b"")


def test_telephone_numbers_match_across_formats():
    assert pseudonym("phone", "+1 415 555 0123", b"key").replace(" ", "") == pseudonym("phone", "+14155550123", b"key")


def test_page_text_without_templates(spark, sf001):
    frame = "<nav><a>Home</a></nav><div>All rights &amp; wrongs</div><form>Search</form>{}<div class='side-bar'><p>Most read</p></div><footer>f</footer>"
    pages = [(i, f"http://A.example/{i}", frame.format(f"<div><h1>T{i}</h1><p>Text  {i}<br>more &lt;b&gt;</p><p>Same line</p></div>")) for i in range(20)]
    pages += [(20, None, None), (21, "x", ""), (22, "http://b.example/", "<article><p>One<p>two <b>three</b></p><div class=comments>no</div></article>out<script>x('</p>')</script>")]
    pages += [(23, "http://a.example/copy", pages[0][2])] * 3
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "T3\nText 3 more <b>"  # nothing marks the article here, so a line on every page is template
    assert (found[20], found[21], found[22]) == ("", "", "One\ntwo three")
    assert found[23] == found[0]

    table = spark.read.parquet(f"{sf001}/pages.parquet")
    found = {r.page_id: r for r in page_texts(table).collect()}
    for r in table.collect():
        inner = re.search("<article>(.*)</article>", r.html, re.S)[1]
        lines = [" ".join(re.sub("<[^>]*>", " ", x).split()) for x in re.split("</?(?:p|h1)>", inner)]
        assert found[r.page_id].text == "\n".join(filter(None, lines)).replace("&quot;", '"').replace("&amp;", "&")
        assert found[r.page_id].n_chars == len(found[r.page_id].text)


def test_passages_that_few_pages_or_near_copies_share_stay(spark):
    body = "<div><p>Shared</p>body</div>"
    pages = [(i, f"http://copies.example/{i}", f"<article><h1>Headline {i}</h1>{body}</article>") for i in range(12)]
    heading = lambda i: "<h2>Summary</h2>" if i < 110 and i % 11 == 0 else ""
    pages += [(100 + i, f"http://large.example/{i}", f"<div>Slogan</div>{heading(i)}<p>Text {i}</p>") for i in range(120)]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Headline {i}\nShared\nbody" for i in range(12))
    assert found[100] == "Summary\nText 0" and found[101] == "Text 1"


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<html><head><title>t</title><meta name=a><body><p>One</p></body></html>", ["One"]),
        ("<head><title>t</title><p>One</p><p>Two</p>", ["One", "Two"]),
        ("<head><title>t</title>One<p>Two</p>", ["One", "Two"]),
        ("<head><style>p {}</style></head><body><p>One</p>", ["One"]),
        ("<div class='page has-sidebar'><main class=with-comments><p>One</p></main></div>", ["One"]),
        ("<article class='no-sidebar'><p>One</p><div class='box comments'>no</div></article>", ["One"]),
        ("<div class=sidebar><p>Menu</p><main><p>One</p><nav>no</nav></main></div>", ["One"]),
        ("<form><article class=sponsored><p>One</p></article></form>", ["One"]),
        ("<main><div class=sidebar><article><p>One</p></article></div></main>", ["One"]),
        ("<main><article><p>One</p></article><div id=comments><article>no</article></div></main>", ["One"]),
        ("<div>One</div><aside>no</aside>", ["One"]),
        ("<body><form><header>no</header><div><h1>One</h1><p>Two</p></div><footer>no</footer></form>", ["One", "Two"]),
        ("<article><p>One <math><mi>x</mi></math></p></article>", ["One x"]),
        ("<article><p>One</p><ul class=comment-list><li>no</ul><div class='related-posts'>no</div><div id=cookie_banner>no</div></article>", ["One"]),
    ],
)
def test_article_in_odd_layouts_stays(html, lines):
    assert [line for line, _ in _Page(html).lines()] == lines
