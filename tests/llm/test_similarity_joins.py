"""Joins by similarity against comparing all pairs."""

import numpy as np
import pytest

import corpus_pipeline
from voltaic.llm import components, embedding_dedup, ngram_join


def components_of(n, linked):
    label = list(range(n))
    for _ in range(n):
        new = [min([label[i], *(label[j] for j in linked[i])]) for i in range(n)]
        if new == label:
            return label
        label = new
    return label


def test_smallest_reachable_on_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, j) for j in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (200, 201)]
    got = {r.node: r.component for r in components.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {j: 100 for j in range(101, 160)} | {201: 200}


@pytest.mark.parametrize("short_list", [100, 4])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, short_list):
    """Also with nearly every shared list treated as too long to compare pair by pair."""
    monkeypatch.setattr(ngram_join, "SHORT_LIST", short_list)
    rng = np.random.default_rng(4)
    words = np.array([f"w{i}" for i in range(3000)])
    texts = [None, "", "a", "A", "b c", "B  c"]
    for _ in range(6):
        base = rng.choice(words, 80)
        for _ in range(14):
            copy = base.copy()
            copy[rng.choice(80, rng.integers(0, 6), replace=False)] = rng.choice(words, 1)
            texts.append(" ".join(copy[:80 - rng.integers(0, 5)]))
    texts += texts[10:14]
    ids = rng.permutation(len(texts)).tolist()
    rows = [(i, t, 1) for i, t in zip(ids, texts)] + [(None, texts[20], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    got = ngram_join.similar_groups(docs, "doc_id", "text", width=3, percent=80).collect()
    assert len(got) == len(rows) and [r.component_id for r in got if r.doc_id is None] == [None]

    def grams(text):
        w = (text or "").lower().split()
        return {tuple(w[k:k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())

    text_of = dict(zip(ids, texts))
    sets = [grams(text_of[i]) for i in range(len(texts))]
    linked = [[j for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 80 * len(a | b)] for a in sets]
    label = components_of(len(texts), linked)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), label[i]) for i in range(len(texts))}
    assert ngram_join.similar_groups(docs.limit(0), "doc_id", "text").count() == 0


@pytest.mark.parametrize("block", [1024, 3])
def test_near_vectors_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(6)
    rows = []
    for label in (1, 2):
        for _ in range(12):
            centre = rng.normal(size=16)
            rows += [((centre + rng.normal(size=16) * 0.02 * k).tolist(), label) for k in range(8)]
    rows += [(rows[3][0], 1), (rows[3][0], 1), (rows[3][0], 2), (rows[3][0], None), (None, 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([None, 1.0], 1)]
    table = spark.createDataFrame([(i, v, lab, "x") for i, (v, lab) in enumerate(rows)], "vec_id long, embedding array<double>, label int, node string")
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(table, "vec_id", "embedding", "label").collect()}
    assert len(got) == len(rows)
    unit = [np.array(v) / np.linalg.norm(v) if v and None not in v and np.isfinite(v).all() and any(v) else None for v, _ in rows]
    linked = [[j for j in range(len(rows)) if j != i and rows[i][1] is not None and rows[i][1] == rows[j][1] and unit[i] is not None
               and unit[j] is not None and unit[i] @ unit[j] >= 0.93] for i in range(len(rows))]
    found, all_ = sum(r.n_links for r in got.values()), sum(map(len, linked))
    assert all(got[i].n_links <= len(linked[i]) for i in got) and found >= 0.9 * all_
    label = components_of(len(rows), linked)
    assert np.mean([got[i].component_id == label[i] for i in got]) >= 0.9
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert embedding_dedup.near_vectors(table.limit(0), "vec_id", "embedding", "label").count() == 0


def test_links_of_a_group_with_a_third_of_the_vectors(spark):
    rng = np.random.default_rng(8)
    centre = rng.normal(size=32)
    vectors = np.concatenate([rng.normal(size=(1600, 32)), centre + 0.2 * rng.normal(size=(800, 32))])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(table, "vec_id", "embedding", "label").collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93).sum(1) - 1
    assert linked.sum() > 400_000 and all(r.n_links <= linked[i] for i, r in got.items())
    assert sum(r.n_links for r in got.values()) >= 0.9 * linked.sum()
    assert {got[i].component_id for i in range(1600, 2400)} == {1600}


def test_near_copies_are_removed_by_row_where_ids_repeat(spark):
    copy, other, third = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    rows = [(7, copy), (7, copy), (5, copy), (7, other), (None, third), (9, third), (None, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, copy), (7, other), (9, third), (None, None)], key=str)


def test_near_copies_are_removed_by_id_where_ids_are_unique(spark):
    copy, other = (" ".join(f"{w}{i}" for i in range(40)) for w in "ab")
    rows = [(7, copy, 1), (5, copy + " end", 2), (6, other, 3), (8, copy, 4), (9, None, 5), (10, None, 6)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string, component_id int"), "").collect()
    assert sorted(map(tuple, kept)) == [rows[1], rows[2], rows[4], rows[5]]


def test_pairs_grow_with_the_documents_on_a_shared_template(spark, monkeypatch):
    """Variants of one page aren't linked with each other, yet share most of their n-grams."""
    monkeypatch.setattr(ngram_join, "SHORT_LIST", 10)
    compared = []
    count_overlaps = ngram_join._count_overlaps
    monkeypatch.setattr(ngram_join, "_count_overlaps", lambda pairs, sets: compared.append(pairs.count()) or count_overlaps(pairs, sets))
    words = lambda name, n: [f"{name}{k}" for k in range(n)]
    n = 240
    rows = [(i, " ".join(words("page", 150) + words(f"v{i % 4}x", 60) + words(f"own{i}x", 3))) for i in range(n)]
    got = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 4 for i in range(n)}
    assert sum(compared) <= 10 * n


def test_candidates_grow_with_the_documents_in_a_group_of_near_copies(spark, monkeypatch):
    """Pairs that share a rare n-gram are few even where all documents of a group do."""
    tried = []
    can_be_linked = ngram_join._can_be_linked
    monkeypatch.setattr(ngram_join, "_can_be_linked", lambda pairs, *more: tried.append(pairs.count()) or can_be_linked(pairs, *more))

    def candidates(n: int) -> int:
        tried.clear()
        words = [f"w{i}" for i in range(120)]
        texts = [(i, " ".join([*words[:i], f"own{i}", *words[i + 1:]])) for i in range(n)]  # made up for this test
        groups = ngram_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id", "text", width=3, percent=80)
        assert {r.component_id for r in groups.collect()} == {0}
        return sum(tried)

    assert candidates(90) < 3 * candidates(45)


def test_only_shared_ngrams_are_looked_at_again(spark):
    sets = spark.createDataFrame([(5, [1, 2, 3]), (1 << 40, [2, 9]), (7, [2, 3, 8]), (8, [4])], "row long, rare array<long>")
    found = ngram_join._shared_ngrams(sets, 64).collect()
    assert sorted((r.row, r.at, r.listed) for r in found) == [(5, 1, 3), (5, 2, 2), (7, 0, 3), (7, 1, 2), (1 << 40, 0, 3)]
    assert len({(r.gram, r.centre) for r in found}) == 2


def test_sketches_rule_out_long_sets_and_keep_linked_ones_of_other_sizes(spark):
    grams = np.random.default_rng(3).integers(0, 1 << 62, 20_000)
    sets = {1: grams[:6500], 2: grams[3000:9500], 3: grams[10_000:11_000], 4: grams[10_000:11_060]}
    assert len(ngram_join._sketch(sets[3])) < len(ngram_join._sketch(sets[4]))
    sketches = spark.createDataFrame([(i, 0, ngram_join._sketch(x).tolist()) for i, x in sets.items()], "doc long, key long, sketch array<long>")
    pairs = [(a, 0, len(sets[a]), b, 0, len(sets[b])) for a, b in ((1, 2), (3, 4), (4, 3))]
    pairs = spark.createDataFrame(pairs, "a long, ka long, na long, b long, kb long, nb long")
    left = ngram_join._can_be_linked(pairs, sketches, 80).collect()
    assert sorted((r.a, r.b) for r in left) == [(3, 4), (4, 3)] and all(50 <= r.apart <= 60 for r in left)


def test_texts_in_question_are_not_shuffled_to_find_repeated_ones(spark):
    rows = [(row, doc, 5, part, [row]) for row, doc in ((1, 7), (2, 7), (3, 8)) for part in range(2)]
    fragments = spark.createDataFrame(rows, "row long, doc long, key long, fragment int, grams array<long>")
    once = ngram_join._once(fragments)
    assert sorted((r.row, r.fragment) for r in once.collect()) == [(1, 0), (1, 1), (3, 0), (3, 1)]


def test_no_step_of_the_search_is_one_large_plan(spark, monkeypatch):
    """All shuffles of a plan may run at once, and Spark's driver keeps track of each of their tasks."""
    shuffles = {}

    def stored(df, name, store=ngram_join.stored):
        shuffles[name] = max(shuffles.get(name, 0), df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return store(df, name)

    for module in (ngram_join, components):
        monkeypatch.setattr(module, "stored", stored)
    monkeypatch.setattr(ngram_join, "SHORT_LIST", 4)
    rng = np.random.default_rng(4)
    texts = []
    for _ in range(3):
        page = np.array([f"w{i}" for i in rng.integers(0, 3000, 80)])
        for _ in range(14):
            copy = page.copy()
            copy[rng.choice(80, rng.integers(0, 6), replace=False)] = "other"
            texts.append((len(texts), " ".join(copy)))
    ngram_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id", "text", width=3, percent=80)
    assert "ngram-lists" in shuffles and "ngram-overlaps" in shuffles
    assert max(shuffles.values()) <= 8, shuffles
