"""Near duplicates, mixing, packing, URL rules and the pipeline on rows made up
for the tests, against plain comparisons of everything with everything."""

import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from seqmark.llm.components import connected_components
from seqmark.llm.mixing import mix_sources, repeat_documents
from seqmark.llm.near_texts import _meetings, band_keys, band_shape, near_duplicates, shingle_sets, sketches
from seqmark.llm.near_vectors import near_vectors
from seqmark.llm.packing import best_fit, pack_documents
from seqmark.llm.text import word_count
from seqmark.llm.url_rules import build_cascade, judge_urls
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def roots(n, linked):
    """Smallest member of every component, by spreading until nothing changes."""
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(n):
                if linked[i][j] and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def near_copies(n_groups, copies, seed):
    """Texts of 60 words with a growing number of words changed."""
    dice = random.Random(seed)
    texts = []
    for g in range(n_groups):
        words = [f"w{dice.randrange(5000)}" for _ in range(60)]
        for c in range(copies):
            words = list(words)
            for _ in range(dice.randrange(3)):
                words[dice.randrange(60)] = f"x{dice.randrange(5000)}"
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block", [1_000_000, 200])
def test_near_texts_equal_a_full_comparison(spark, block):
    texts = near_copies(6, 12, 3) + [None, "", " \n", "Two words", "two  words", "two", "one", "ONE", "one\u00a0", "x " * 500]
    sets = [set(map(int, s)) for s in shingle_sets(texts, 3)]
    linked = [[bool(a and b) and 100 * len(a & b) >= 85 * len(a | b) for b in sets] for a in sets]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, root string")
    found = {r.doc_id: r for r in near_duplicates(spark, docs, 3, 85, block_shingles=block).collect()}
    assert [found[i].component_id for i in range(len(texts))] == roots(len(texts), linked)
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_pairs_at_the_least_similarity_share_a_band():
    assert band_shape(80) == (42, 6) and band_shape(85) == (32, 8)
    numbers = np.random.default_rng(1).integers(0, 2**63, (3000, 100), dtype=np.uint64)
    a, b = (band_keys(sketches(list(numbers[:, part])), 80) for part in (slice(0, 90), slice(10, 100)))
    assert (a == b).any(1).all()


def test_meetings_of_a_group_with_few_links_stay_small(spark):
    rows = [(i, 1, 10, i % 10, i, 10) for i in range(1000)]  # 10 blocks of 1,000 shingles, no text linked
    members = spark.createDataFrame(rows, "doc_id long, group long, blocks long, block long, root long, size long")
    met = _meetings(members, members.filter("doc_id > 0"), 1000).toPandas()
    tasks = met.groupby(["group", "block", "part"])
    assert tasks["size"].sum().max() <= 3000
    pairs = {(g, h) for _, t in tasks for g in t.doc_id[t.guest] for h in t.doc_id[~t.guest]}
    assert pairs == {(g, h) for g in range(1, 1000) for h in range(1000) if g % 10 != h % 10}


def test_near_texts_of_an_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    assert near_duplicates(spark, docs.limit(0)).count() == 0
    assert sorted(r.component_id for r in near_duplicates(spark, docs).collect()) == [1, 1, 1]


def test_rows_without_an_id_link_with_nothing(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (4, "a b c d e f"), (None, None), (4, "other text")]
    found = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found if r.doc_id) == [(3, 3, True), (4, 3, False), (4, 4, True)]
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)] * 2
    vectors = spark.createDataFrame([(None, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [1.0, 0.1]), (None, None)], "vec_id long, embedding array<double>")
    found = near_vectors(spark, vectors).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in found} == {(None, 0, None, True), (3, 1, 3, True), (4, 1, 3, False)}


def test_sketches_agree_as_often_as_sets_are_similar():
    numbers = np.random.default_rng(0).integers(0, 2**63, 1500, dtype=np.uint64)
    a, b = np.sort(numbers[:1000]), np.sort(numbers[500:])
    found = sketches([a, b, a[:1], a[:0]], 1024)
    assert abs((found[0] == found[1]).mean() - 1 / 3) < 0.06
    assert (found[:3] != np.uint64(2**64 - 1)).all()


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 130)}}
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 150, "slice_rows": 100, "shard_rows": 20}])
def test_near_vectors_equal_a_full_comparison(spark, sizes):
    dice = np.random.default_rng(5)
    centres = dice.normal(size=(40, 16))
    rows = [c + dice.normal(size=16) * s for c in centres for s in (0, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 2, 3)]
    rows += [rows[3], rows[3] * 1e-200, [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, None, [], [1.0]]
    good = [i for i, r in enumerate(rows[:-6])]
    unit = np.array(rows[:-6], float)
    unit /= np.abs(unit).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    frame = spark.createDataFrame([(i, None if r is None else [None if x is None else float(x) for x in r])
                                   for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_vectors(spark, frame, **sizes).collect()}
    assert len(found) == len(rows)
    assert [found[i].n_links for i in good] == linked.sum(1).tolist()
    assert [found[i].component_id for i in good] == roots(len(good), linked.tolist())
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(len(good), len(rows)))
    assert near_vectors(spark, frame.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    dice = random.Random(2)
    rows = [(i, "w " * dice.randrange(1, 60), "en", s, 0) for i, s in enumerate(["a"] * 900 + ["b"] * 300 + ["c"] * 30 + [None] * 200)]
    rows += [(5000, None, "en", "a", 0), (5001, "", "en", "d", 0)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("TARGET", F.lit("other"))
    found = mix_sources(spark, docs, word_count(F.col("text"))).collect()
    assert len(found) == len(rows)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    # By code point: a, b, c, d, null weigh 5, 2, 1, 5, 2; c and d reach their limit.
    assert target["c"] == 3 * size["c"] and target["d"] == 0
    assert target["a"] / target["b"] == pytest.approx(2.5) and target["b"] == pytest.approx(target[None])
    assert all(abs(taken[s] - target[s]) <= max(0.01 * target[s], 3) for s in size)
    again = mix_sources(spark, docs.repartition(7), word_count(F.col("text"))).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in found}
    assert mix_sources(spark, docs.limit(0), word_count(F.col("text"))).count() == 0
    repeated = repeat_documents(mix_sources(spark, spark.createDataFrame(rows, DOCS), word_count(F.col("text"))))
    assert repeated.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert repeated.count() == sum(r.copies for r in found)


def test_best_fit_takes_the_tightest_compatible_sequence():
    # After 6 and 5 the rooms are 4 and 5; the 4 fits the first, unless it meets its group there.
    assert [b for b, _ in best_fit([6, 5, 4], ["a", "b", "c"], [1, 2, 3], 10)] == [0, 1, 0]
    assert [b for b, _ in best_fit([6, 5, 4], ["a", "b", "c"], [1, 2, 1], 10)] == [0, 1, 1]
    assert best_fit([], [], [], 10) == []


def test_packed_sequences_hold_every_word_once(spark):
    dice = random.Random(4)
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(dice.choice([1, 5, 40, 99, 100, 101, 350]))), "en", dice.choice("aaaab"), 0)
            for i in range(300)]
    rows += [(1000 + i, "same text again", "en", "a", 0) for i in range(40)] + [(2000, None, None, None, None), (2001, " ", "", "", 0)]
    found = pack_documents(spark.createDataFrame(rows, DOCS), capacity=100, shard_rows=150).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        texts[r.doc_id].append((r.piece, r.text))
        if r.sequence_id:
            sequences[r.sequence_id].append(r)
    for i, text, *_ in rows:
        assert [t for _, t in sorted(texts[i])] == [None] if text is None else "".join(t for _, t in sorted(texts[i])) == text
    for parts in sequences.values():
        parts.sort(key=lambda r: r.slot)
        assert [r.slot for r in parts] == list(range(len(parts)))
        assert [r.start for r in parts] == [sum(p.n_words for p in parts[:k]) for k in range(len(parts))]
        assert sum(r.n_words for r in parts) <= 100
        assert sum(r.text == "same text again" for r in parts) <= 1
    assert pack_documents(spark.createDataFrame([], DOCS)).count() == 0


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")]


def naive_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, "allow")


def test_url_verdicts_equal_a_scan_of_the_rules(spark):
    urls = [None, "", "no scheme/", "http://", "http://ORG/", "http://org", "http://a.b.Example.org/es/x?y#z", "http://example.org/en/19",
            "https://xexample.org/es/", "http://a.com/de/", "http://a.com/de", "http://a.com?x=/de/", "ftp://É.com/de/\nx", "http://x.net/a://b.org/"]
    urls += [f"http://h{i}.example.{t}/{p}/{i}" for i in range(300) for t, p in (("org", "en"), ("com", "de"), ("net", "fr"))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("Host", F.lit(1)).withColumn("keys", F.lit(2))
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    judged = judge_urls(spark, pages, rules)
    assert judged.columns == ["page_id", "url", "keys", "host", "path", "rule", "verdict"]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert [found[i] for i in range(len(urls))] == [naive_verdict(u) for u in urls]
    assert judge_urls(spark, pages, rules.limit(0)).filter("rule is not null or verdict != 'allow'").count() == 0
    assert judge_urls(spark, pages.limit(0), rules).count() == 0


def test_cascade_is_exact_over_its_keys(spark):
    keys = spark.range(6000).selectExpr("cast(id as string) as key", "id % 20 = 0 as listed")
    cascade = build_cascade(keys.filter("listed").select("key"), keys.filter("not listed").select("key"))
    assert len(cascade.levels) > 1
    assert keys.filter(cascade.holds(F.col("key")) != F.col("listed")).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, sf001):
    dice = random.Random(6)
    clean = [(i, " ".join(f"{dice.choice('bcdfg')}{dice.choice('aeiou')}{dice.randrange(10**6)}x" for _ in range(50)), "en", "s", 10)
             for i in range(40)]
    odd = [(100, None, "en", "s", None), (101, "123 456", None, None, 7), (102, clean[0][1] + " more", "en", "t", 1), (0, clean[0][1], "en", "s", 10)]
    docs = spark.createDataFrame(clean + odd, DOCS)
    nameless = spark.createDataFrame([(None, clean[5][1], "en", "s", 10)], DOCS)
    assert corpus_pipeline.without_near_duplicates(spark, docs.limit(9).union(nameless), sf001).filter("doc_id is null").count() == 1
    kept = corpus_pipeline.in_a_language(spark, docs, sf001)
    assert {r.doc_id for r in kept.collect()} == {*range(40), 102}
    kept = corpus_pipeline.without_near_duplicates(spark, kept, sf001)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(40))
    assert kept.columns == docs.columns
    kept = corpus_pipeline.without_personal_data(spark, kept, sf001)
    assert kept.schema == docs.schema and kept.count() == 40
    assert corpus_pipeline.mixed(spark, kept, sf001).columns == docs.columns


def test_pipeline_runs_over_given_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        assert corpus_pipeline.run(spark, folder).filter("sequence_id is not null").count() > 0
