"""Token alignment against encoding every text whole and comparing all token ends."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from voltaic.llm import token_alignment
from voltaic.llm.runs import vocabulary

SCHEMA = "doc_id long, text string, n_a int"


def brute(texts):
    """Per text its counts and digest, from the tokens of the whole text."""
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    bytes_a, bytes_b = token_alignment._token_bytes(tokenizer, pieces)
    groups = []
    for text in texts:
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        if any(b"".join(t[i] for i in ids) != (" " + text).encode() for t, ids in ((bytes_a, a), (bytes_b, b)) if text):
            a = b = []
        ends = [np.cumsum([len(t[i]) for i in ids]).tolist() for t, ids in ((bytes_a, a), (bytes_b, b))]
        own, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            k, m = ends[0].index(end) + 1, ends[1].index(end) + 1
            own.append((a[i:k], b[j:m]))
            i, j = k, m
        groups.append(own)
    links = [Counter((x, y) for a, b in own for x in a for y in b) for own in groups]
    count = Counter(pair for own in links for pair in own)
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    out = []
    for own, pairs in zip(groups, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        out.append((
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), sum(pairs.values()),
            sum(n for p, n in pairs.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in pairs.items()),
            hashlib.sha256(text.encode()).hexdigest() if own else ""))
    return out


TEXTS = [
    None, "", " ", "a", "  two  spaces ", "line\n\nbreaks\r\n\tand tabs \n", "it's the cats' <|endoftext|> </s> <s>", "Grüße aus Köln, façade à côté",
    "Привет, мир! Это проверка.", "日本語のテキスト と 空白", "no break　wide  em", "the mark ▁ itself", "▁x", "x\x00y \x01", "👩‍👩‍👧 emoji 🎉🎉",
    "f(x) = {a: [1, 2]};\r\n", "the end of the line", "The End of the Line ", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "1234567890 12 1 000",
]


@pytest.mark.parametrize("range_bytes", [1 << 16, 16])
def test_equals_whole_texts(spark, range_bytes):
    """Also with nearly every text cut into ranges of a few bytes."""
    rng = np.random.default_rng(12)
    words = [w for t in TEXTS if t for w in t.split()]
    texts = TEXTS + [" ".join(rng.choice(words, rng.integers(3, 60))) for _ in range(30)] + ["the end of the line"]
    docs = spark.createDataFrame([(i if i else None, t, 0) for i, t in enumerate(texts)], SCHEMA)
    got = token_alignment.align_tokens(
        docs, "doc_id", "text", vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"), range_bytes).collect()
    got = {r.doc_id or 0: tuple(r)[1:] for r in got}
    assert [got[i] for i in range(len(texts))] == brute(texts)


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert token_alignment.align_tokens(empty, "doc_id", "text", vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")).count() == 0


def test_fragments_join_in_any_order():
    """Joining is associative, whatever bytes the text is cut at."""
    text = " ".join(t for t in TEXTS if t and "▁" not in t)
    size = len(text.encode()) + 1
    aligner = token_alignment.Aligner(vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    cuts = [0, *sorted(np.random.default_rng(1).choice(np.arange(1, size), 9, replace=False).tolist()), size]
    parts = [aligner.fragment(text, low, high)[0] for low, high in zip(cuts, cuts[1:])]
    whole, _ = aligner.fragment(text, 0, size)
    join = token_alignment.join
    assert any(len(p.a_cuts) == 0 or p.a_cuts[-1] < len(p.a) for p in parts)
    for joined in (join(parts), join([join(parts[:4]), join(parts[4:])]), join([parts[0], join([join(parts[1:3]), join(parts[3:])])])):
        assert joined.packed() == whole.packed()


@pytest.fixture
def aligner():
    return token_alignment.Aligner(vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def test_words_are_encoded_once_whatever_follows_them(aligner):
    """Signs after a word don't make it a new one to encode."""
    class Counted:
        read = 0

        def encode(self, text):
            Counted.read += len(text)
            return pieces.encode(text)

        def __getattr__(self, name):
            return getattr(pieces, name)

    pieces, aligner.pieces = aligner.pieces, Counted()
    words = ["".join(w) for w in np.random.default_rng(5).choice(list("abcdefgh"), (500, 12))]
    text = " ".join(w + end for end in ("", ",", ".", "!", ");", ":") for w in words)
    found, good = aligner.align(pa.array([text]))
    assert good.all() and found.a.flat.tolist() == aligner.tokenizer.encode(" " + text, add_special_tokens=False).ids
    assert Counted.read < 2 * sum(map(len, words))


@pytest.mark.parametrize("letters_apart", [True, False])
def test_forgotten_words_are_learned_again(aligner, monkeypatch, letters_apart):
    """Words of several batches stay known when others are forgotten, with vocabularies of either kind."""
    monkeypatch.setattr(token_alignment, "KEPT_WORDS", 20)
    aligner.letters_apart &= letters_apart
    texts = [f"the end, it's {t}" for t in TEXTS if t] * 2
    got = [aligner.summarize(pa.array([t])) for t in texts]
    assert [(*(c[0].as_py() for c in columns[:4]), columns[4][0].as_py()) for columns in got] == [(*r[:4], r[6]) for r in brute(texts)]
