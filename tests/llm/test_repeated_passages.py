"""Removal of repeated passages against comparing all windows."""

import numpy as np

from voltaic.llm import repeated_passages
from voltaic.llm.words import mix

SCHEMA = "doc_id long, text string, n_words int"


def brute(rows, window):
    """Per row the words left, with every window of every text looked up."""
    lead = {}
    for doc, text in rows:
        words = (text or "").split()
        for k in range(len(words) - window + 1):
            if doc is not None:
                key = tuple(words[k:k + window])
                lead[key] = min(lead.get(key, doc), doc)
    out = []
    for doc, text in rows:
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - window + 1):
            if doc is not None and lead[tuple(words[k:k + window])] < doc:
                gone |= set(range(k, k + window))
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def made_up_texts(rng, window):
    """Texts that share passages of all lengths around ``window``, at any place, with runs and periods."""
    vocab = np.array([f"w{i}" for i in range(400)])
    shared = [rng.choice(vocab, window + d) for d in (-1, 0, 1, 7, 40)]
    shared += [np.array(["x"] * (window + 9)), np.array(["ab", "ba"] * window), np.array((["x"] * 9 + ["y"]) * 9)]
    texts = [None, "", "one", "A a"]
    for _ in range(60):
        parts = [rng.choice(vocab, rng.integers(0, 30))]
        for _ in range(rng.integers(0, 4)):
            passage = shared[rng.integers(len(shared))]
            parts += [passage[rng.integers(0, 3):], rng.choice(vocab, rng.integers(0, 9))]
        texts.append(" ".join(np.concatenate(parts)))
    near = texts[-1].split()
    texts += [texts[20], texts[20], texts[20].replace(" ", "\n"), " ".join(near[:40] + ["Neu"] + near[41:])]
    return texts


def test_equals_comparing_all_windows(spark):
    rng = np.random.default_rng(11)
    for window in (12, 50):
        texts = made_up_texts(rng, window)
        ids = (rng.permutation(len(texts)) * 3).tolist()
        rows = [*zip(ids, texts), (None, texts[30]), (ids[40], texts[40]), (ids[41], texts[42])]
        docs = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
        got = repeated_passages.remove_repeats(docs, "doc_id", "text", window)
        got = sorted(((r.doc_id, r.n_words, r.n_removed, r.kept.decode()) for r in got.collect()), key=str)
        assert got == brute(rows, window)
        assert sum(r[2] for r in got) > 1000


def test_no_documents(spark):
    assert repeated_passages.remove_repeats(spark.createDataFrame([], SCHEMA), "doc_id", "text").count() == 0


def test_a_passage_is_folded_alike_in_any_text():
    """Symbols whose words lie within a passage are the same wherever it stands."""
    rng = np.random.default_rng(3)
    words = mix(rng.integers(0, 40, 3000).astype(np.uint64))
    passage = words[500:560]

    def inner(codes, at):
        symbol, low, high = repeated_passages.fold(codes, np.array([0, len(codes)]))
        within = (low >= at) & (high <= at + 60)
        return set(zip(symbol[within].tolist(), (low[within] - at).tolist(), (high[within] - at).tolist()))

    expected = inner(words, 500)
    assert len(expected) > 3
    for at in (1, 7, 900):
        other = mix(rng.integers(0, 40, 1000).astype(np.uint64) + np.uint64(at))
        assert inner(np.concatenate([other[:at], passage, other[at:]]), at) == expected
