"""Alignment of two tokenizers' tokens over whole texts.

Both tokenizers cut the same bytes, each in its own way. Where a token of both
ends at one byte, everything before it is settled, so the tokens of a text fall
into *groups* between such common ends.

A :class:`Fragment` holds the tokens of any range of bytes with the common ends
among them: tokens before the first one are its open beginning, tokens after
the last one its open end, and the groups between are closed. Joining the
fragments of neighbouring ranges closes the group at the seam; the operation is
associative, so it doesn't matter in which order or on which machine they are
joined. Short texts are put together from what is known of their words, each of
which a worker process aligns once. Long ones are cut into ranges of bytes that go to
different tasks and are joined as a tree.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.storage import small_slices, stored
from voltaic.llm.words import Words
from voltaic.runtime import bounded_broadcast, checkpoint_root

#: Texts of more bytes are cut into ranges of this size.
RANGE_BYTES = 1 << 16
#: Fragments joined at a time.
FAN_IN = 8
#: Distinct words that a worker process keeps, and how many new ones are encoded in one call.
KEPT_WORDS = 400_000
WORDS_AT_ONCE = 100
#: Pairs of ids that are sent to all executors; more are joined by a shuffle.
SENT_PAIRS = 1_000_000
_TEXT_SLICE = 2 << 20


@dataclass
class Fragment:
    """Token ids of a range of bytes, and after how many tokens of each kind both end together."""

    a: np.ndarray
    b: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray

    def packed(self) -> list[bytes]:
        return [x.astype(np.int32).tobytes() for x in (self.a, self.b, self.a_cuts, self.b_cuts)]

    @staticmethod
    def unpacked(row: dict) -> "Fragment":
        return Fragment(*(np.frombuffer(row[k], np.int32) for k in ("a", "b", "a_cuts", "b_cuts")))


def join(parts: list[Fragment]) -> Fragment:
    """The fragment of neighbouring ranges, in order."""
    a_before, b_before = (np.cumsum([0] + [len(x) for x in each[:-1]]) for each in ([p.a for p in parts], [p.b for p in parts]))
    return Fragment(
        np.concatenate([p.a for p in parts]), np.concatenate([p.b for p in parts]),
        np.concatenate([p.a_cuts + n for p, n in zip(parts, a_before)]), np.concatenate([p.b_cuts + n for p, n in zip(parts, b_before)]))


@dataclass
class _Lists:
    """Lists of numbers in a row; list ``i`` is ``flat[first[i]:first[i + 1]]``."""

    flat: np.ndarray
    first: np.ndarray

    @staticmethod
    def none() -> "_Lists":
        return _Lists(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def take(self, which: np.ndarray) -> "_Lists":
        size = np.diff(self.first)[which]
        ends = np.concatenate([[0], np.cumsum(size)])
        return _Lists(self.flat[np.repeat(self.first[which] - ends[:-1], size) + np.arange(ends[-1])], ends)

    def merge(self, groups: np.ndarray) -> "_Lists":
        """Neighbouring lists as one; group ``i`` has the lists ``groups[i]:groups[i + 1]``."""
        return _Lists(self.flat, self.first[groups])

    def plus(self, other: "_Lists") -> "_Lists":
        return _Lists(np.concatenate([self.flat, other.flat]), np.concatenate([self.first, other.first[1:] + self.first[-1]]))


@dataclass
class Aligned:
    """Tokens of several texts, and how many tokens of each kind every group has."""

    a: _Lists
    b: _Lists
    group_a: _Lists
    group_b: _Lists

    def each(self, change) -> "Aligned":
        return Aligned(*(change(x) for x in (self.a, self.b, self.group_a, self.group_b)))

    def plus(self, other: "Aligned") -> "Aligned":
        return Aligned(self.a.plus(other.a), self.b.plus(other.b), self.group_a.plus(other.group_a), self.group_b.plus(other.group_b))

    def counts(self) -> np.ndarray:
        """The number of A tokens, B tokens and groups of each text."""
        return np.stack([np.diff(x.first) for x in (self.a, self.b, self.group_a)], 1)


def _token_bytes(tokenizer, pieces) -> tuple[list[bytes], list[bytes]]:
    """What every id stands for: byte-level symbols decoded, and pieces with their mark as a space."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbol = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    a = [b""] * (max(tokenizer.get_vocab(with_added_tokens=False).values()) + 1)
    for text, i in tokenizer.get_vocab(with_added_tokens=False).items():
        a[i] = bytes(symbol.get(c, 0) for c in text)
    b = [bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
         for i in range(pieces.vocab_size())]
    return a, b


#: Ends of words before which a space begins a new token in both tokenizers: visible ASCII, and two-byte letters.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = True
_OPENS_LETTER = np.zeros(256, bool)
_OPENS_LETTER[0xC3:0xE0] = True


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where both tokenizers surely begin a token: at spaces that follow a visible character."""
    before = _VISIBLE[data[:-1]]
    before[1:] |= (data[1:-1] >= 0x80) & _OPENS_LETTER[data[:-2]]
    return np.flatnonzero((data[1:] == 32) & before) + 1


_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_NO_LETTER = ~_LETTER
_NO_LETTER[128:] = False
#: A letter and then any other ASCII character.
_PAST_LETTER = re.compile(rb"[A-Za-z][\x00-@\[-`{-\x7f]")


class Aligner:
    """Encodes and aligns texts word by word; a word includes the space before it.

    What follows the last of some letters (signs, digits, line breaks) is a word of
    its own, so that fewer words are distinct. A vocabulary with tokens that hold
    both is used without that.
    """

    def __init__(self, byte_level_path: str, pieces_path: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(byte_level_path)
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.bytes_a, self.bytes_b = _token_bytes(self.tokenizer, self.pieces)
        self.size_a, self.size_b = (np.array([len(x) for x in each]) for each in (self.bytes_a, self.bytes_b))
        self.summary = Summary(len(self.bytes_a), len(self.bytes_b))
        added = self.tokenizer.get_added_tokens_decoder()
        usual = [x for i, x in enumerate(self.bytes_a) if i not in added]
        usual += [x for i, x in enumerate(self.bytes_b) if not (self.pieces.is_control(i) or self.pieces.is_unknown(i))]
        self.letters_apart = not any(map(_PAST_LETTER.search, usual))
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.known, self.links = Aligned(*(_Lists.none() for _ in range(4))), _Lists.none()
        self.written: list[bytes] = []
        self.good = self.again = np.zeros(0, bool)

    def align(self, texts: pa.Array) -> tuple[Aligned, np.ndarray]:
        """The aligned tokens of a space and each text, and whether both tokenizers give back its bytes.

        A null or empty text has no tokens.
        """
        which, first = self._words(texts)
        return self.known.each(lambda x: x.take(which).merge(first)), self._all_good(which, first)

    def summarize(self, texts: pa.Array) -> list[pa.Array]:
        """The summary of a space and each text, put together from those of its words."""
        which, first = self._words(texts)
        counts = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(self.known.counts()[which], 0)])[first]
        written = list(map(self.written.__getitem__, which.tolist()))
        whole = (b"".join(written[i:j]) for i, j in zip(first[:-1].tolist(), first[1:].tolist()))
        return self.summary(np.diff(counts, axis=0), self.links.take(which).merge(first), whole, self._all_good(which, first))

    def _all_good(self, which: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(~self.good[which])])[first]) == 0

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Places of all words among the known ones, and where each text's words start (and the last end)."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, "")).cast(pa.large_string())
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
        at = at - at[0]
        begins = np.zeros(len(raw), bool)
        begins[at[:-1][np.diff(at) > 0]] = True
        if len(raw) > 1:
            begins[word_starts(raw)] = True
            if self.letters_apart:
                begins[1:] |= _LETTER[raw[:-1]] & _NO_LETTER[raw[1:]]
        start = np.flatnonzero(begins)
        words = Words(raw, start, np.append(start[1:], len(raw))[:len(start)], np.searchsorted(start, at))
        return self._places(words), words.first

    def _places(self, words: Words) -> np.ndarray:
        distinct, first, which = np.unique(words.hashes(fold_case=False), return_index=True, return_inverse=True)
        if len(self.keys) > KEPT_WORDS:
            self._forget()
        new = ~np.isin(distinct, self.keys, assume_unique=True)
        self.again[self.place[np.searchsorted(self.keys, distinct[~new])]] = True
        if new.any():
            data, at = words.data.tobytes(), first[new]
            order = self._learn([data[i:j] for i, j in zip(words.start[at].tolist(), words.end[at].tolist())])
            keys = np.concatenate([self.keys, distinct[new][order]])
            place = np.concatenate([self.place, np.arange(len(self.keys), len(keys))])
            order = np.argsort(keys)
            self.keys, self.place = keys[order], place[order]
        return self.place[np.searchsorted(self.keys, distinct)][which]

    def _forget(self) -> None:
        """Keep the words that came in more than one batch, or none if those are too many."""
        kept = self.again[self.place]
        if 2 * kept.sum() > KEPT_WORDS:
            kept[:] = False
        place = self.place[kept]
        self.keys, self.place = self.keys[kept], np.arange(len(place))
        self.known, self.links, self.good = self.known.each(lambda x: x.take(place)), self.links.take(place), self.good[place]
        self.written, self.again = [self.written[k] for k in place.tolist()], np.zeros(len(place), bool)

    def _learn(self, words: list[bytes]) -> np.ndarray:
        """Align words that are new, and return the order in which they are known from now on."""
        ends = np.array([w[-1] for w in words], np.uint8)
        # A word that ends in white space can't stand before another one.
        alone = ~_VISIBLE[ends] & ~((ends >= 0x80) & _OPENS_LETTER[np.array([w[-2] if len(w) > 1 else 0 for w in words], np.uint8)])
        letters = np.array([self.letters_apart and w[:1] == b" " and w[1:].isalpha() for w in words])
        kind = np.where(alone, 2, np.where(letters, 0, 1))
        order, upto = np.argsort(kind, kind="stable"), np.cumsum(np.bincount(kind, minlength=3)).tolist()
        # A word without a space of its own stands after a letter, as it does in its text.
        before = [b"" if words[k][:1] == b" " else b" a" for k in order.tolist()]
        words = [words[k] for k in order.tolist()]
        ids_a, ids_b, good = [], [], []
        for k, (low, high) in enumerate(zip([0, *upto], upto)):
            size = 1 if k == 2 else WORDS_AT_ONCE
            for i in range(low, high, size):
                j = min(i + size, high)
                for a, b, n, fine in self._encode([x + w for x, w in zip(before[i:j], words[i:j])], k == 0):
                    ids_a += a
                    ids_b += b
                    good += [fine] * n
        a, b, good = np.array(ids_a, np.int32), np.array(ids_b, np.int32), np.array(good)
        a_end, b_end = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        common = np.intersect1d(a_end, b_end, assume_unique=True)
        cuts = [np.searchsorted(x, common, "right") for x in (a_end, b_end)]
        sizes = np.array([[len(x), len(w)] for x, w in zip(before, words)]) * good[:, None]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        found = Aligned(
            _Lists(a, np.searchsorted(a_end, ends, "right")), _Lists(b, np.searchsorted(b_end, ends, "right")),
            *(_Lists(np.diff(c, prepend=0).astype(np.int32), np.searchsorted(common, ends, "right")) for c in cuts))
        found = found.each(lambda x: x.take(np.arange(1, 2 * len(words), 2)))
        self.known, self.links = self.known.plus(found), self.links.plus(self.summary.links(found))
        self.written += self.summary.written(found)
        self.good, self.again = np.append(self.good, good), np.append(self.again, np.zeros(len(words), bool))
        return order

    def _encode(self, words: list[bytes], letters: bool) -> Iterator[tuple[list[int], list[int], int, bool]]:
        """Ids of both kinds, for how many words, and whether they give back their bytes; all words are one text unless that fails."""
        whole = b"".join(words)
        if letters:
            # Spaces and letters need no splitting, and tokens don't reach past a word.
            a = [t.id for t in self.merges.tokenize(whole.decode().replace(" ", "Ġ"))]
        else:
            a = self.tokenizer.encode(whole.decode(), add_special_tokens=False).ids
        # The model puts the first space there itself, except before an empty text.
        b = self.pieces.encode(whole[1:].decode()) or [self.pieces.piece_to_id("▁")]
        if all(b"".join(map(known.__getitem__, ids)) == whole for known, ids in ((self.bytes_a, a), (self.bytes_b, b))):
            yield a, b, len(words), True
        elif len(words) == 1:
            yield [], [], 1, False
        else:
            half = len(words) // 2
            yield from self._encode(words[:half], letters)
            yield from self._encode(words[half:], letters)

    def fragment(self, text: str, low: int, high: int) -> tuple[Fragment, bool]:
        """The tokens of a space and ``text`` that end after byte ``low``, up to ``high``."""
        found, good = self.align(pa.array([text]))
        if not good[0]:
            return Fragment(*(np.zeros(0, np.int32) for _ in range(4))), False
        ends = [np.cumsum(size[ids.flat]) for size, ids in ((self.size_a, found.a), (self.size_b, found.b))]
        inside = [np.searchsorted(e, [low, high], "right") for e in ends]
        cuts = [np.cumsum(g.flat) for g in (found.group_a, found.group_b)]
        some = (ends[0][cuts[0] - 1] > low) & (ends[0][cuts[0] - 1] <= high)
        a, b = (x.flat[i:j] for x, (i, j) in zip((found.a, found.b), inside))
        return Fragment(a, b, cuts[0][some] - inside[0][0], cuts[1][some] - inside[1][0]), True


@lru_cache(maxsize=1)
def shared_aligner(byte_level_path: str, pieces_path: str) -> Aligner:
    """The aligner of a worker process; its tasks share it and the words it knows."""
    return Aligner(byte_level_path, pieces_path)


def _digits(n: int) -> np.ndarray:
    """The decimal digits of 0 to ``n - 1``, padded with zero bytes in front."""
    width = len(str(max(n - 1, 0)))
    return np.frombuffer("".join(str(i).rjust(width, "\0") for i in range(n)).encode(), np.uint8).reshape(n, width)


class Summary:
    """Counts, a digest of the groups, and the linked id pairs of aligned texts."""

    def __init__(self, n_a: int, n_b: int):
        self.n_a, self.n_b = n_a, n_b
        self.digits = _digits(max(n_a, n_b))

    def __call__(self, counts: np.ndarray, links: _Lists, written: Iterable[bytes], good: np.ndarray) -> list[pa.Array]:
        kept = good & (counts[:, 2] > 0)
        n_links = np.diff(links.first) * kept
        text = np.repeat(np.arange(len(kept)), np.diff(links.first))
        space = self.n_a * self.n_b
        codes = text * space + links.flat
        codes, times = np.unique(codes if kept.all() else codes[kept[text]], return_counts=True)
        text, pairs = np.divmod(codes, space)
        one, other = np.divmod(pairs, self.n_b)
        at = pa.array(np.searchsorted(text, np.arange(len(kept) + 1)).astype(np.int32))
        digests = [hashlib.sha256(memoryview(w)[:-1]).hexdigest() if k else "" for w, k in zip(written, kept.tolist())]
        return [*(pa.array(n * kept) for n in counts.T), pa.array(n_links), pa.array(digests, pa.string()),
                pa.ListArray.from_arrays(at, pa.array(one << 32 | other)), pa.ListArray.from_arrays(at, pa.array(times.astype(np.int32)))]

    def links(self, found: Aligned) -> _Lists:
        """A number for each linked pair of tokens."""
        size_a, size_b = found.group_a.flat.astype(np.int64), found.group_b.flat.astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(size_a * size_b)])
        group = np.repeat(np.arange(len(size_a)), size_a * size_b)
        k = np.arange(ends[-1]) - ends[group]
        one = found.a.flat[(np.cumsum(size_a) - size_a)[group] + k // size_b[group]]
        other = found.b.flat[(np.cumsum(size_b) - size_b)[group] + k % size_b[group]]
        return _Lists(one.astype(np.int64) * self.n_b + other, ends[found.group_a.first])

    def written(self, found: Aligned) -> list[bytes]:
        """Each text's groups, written as ``a1,a2|b1;a3|b2,b3;``."""
        size_a, size_b = found.group_a.flat.astype(np.int64), found.group_b.flat.astype(np.int64)
        end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
        width = self.digits.shape[1]
        out = np.zeros((len(found.a.flat) + len(found.b.flat), width + 1), np.uint8)
        for ids, place in ((found.a.flat, np.arange(len(found.a.flat)) + np.repeat(end_b - size_b, size_a)),
                           (found.b.flat, np.arange(len(found.b.flat)) + np.repeat(end_a, size_b))):
            out[place, :width] = self.digits[ids]
        out[:, width] = ord(",")
        out[end_a + end_b - size_b - 1, width] = ord("|")
        out[end_a + end_b - 1, width] = ord(";")
        shown = out != 0
        ends = np.concatenate([[0], np.cumsum(shown.sum(1))])[found.a.first + found.b.first].tolist()
        flat = out[shown].tobytes()
        return [flat[i:j] for i, j in zip(ends[:-1], ends[1:])]


_SUMMARY = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
_NAMES = ["row", "doc_id", *(c.split()[0] for c in _SUMMARY.split(", "))]
_FRAGMENT = "a binary, b binary, a_cuts binary, b_cuts binary, good boolean"


def _short_texts(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(*paths)
        for batch in small_slices(batches, "text", _TEXT_SLICE):
            columns = aligner.summarize(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *columns], _NAMES)

    return docs.mapInArrow(read, f"row long, doc_id long, {_SUMMARY}")


def _byte_ranges(docs: DataFrame, size: int) -> DataFrame:
    """Long texts as ranges of bytes, each with the text around it up to the next safe start of a token."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            for row, doc, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text"))):
                data = b" " + text.encode()
                safe = np.concatenate([[0], word_starts(np.frombuffer(data, np.uint8)), [len(data)]])
                for part, low in enumerate(range(0, len(data), size)):
                    high = min(low + size, len(data))
                    start, end = safe[np.searchsorted(safe, low, "right") - 1], safe[np.searchsorted(safe, high)]
                    yield pa.RecordBatch.from_pylist([{
                        "row": row, "doc_id": doc, "part": part, "low": int(low - start), "high": int(high - start),
                        "text": data[start + 1:end].decode()}], schema)

    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("text", pa.string())])
    return docs.mapInArrow(cut, "row long, doc_id long, part long, low long, high long, text string")


def _long_texts(docs: DataFrame, paths: tuple[str, str], size: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(*paths)
        for batch in batches:
            for r in batch.to_pylist():
                found, good = aligner.fragment(r["text"], r["low"], r["high"])
                yield as_batch([(r["row"], r["doc_id"], r["part"], *found.packed(), good)])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                parts = sorted(r["parts"], key=lambda p: p["part"])
                whole = join([Fragment.unpacked(p) for p in parts])
                yield as_batch([(r["row"], r["doc_id"], r["above"], *whole.packed(), all(p["good"] for p in parts))])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = shared_aligner(*paths).summary
        for batch in batches:
            for r in batch.to_pylist():
                x = Fragment.unpacked(r)
                one = lambda values: _Lists(values, np.array([0, len(values)]))
                found = Aligned(one(x.a), one(x.b), *(one(np.diff(c, prepend=0)) for c in (x.a_cuts, x.b_cuts)))
                columns = summary(found.counts(), summary.links(found), summary.written(found), np.array([r["good"]]))
                yield pa.RecordBatch.from_arrays([pa.array([r["row"]]), pa.array([r["doc_id"]], pa.int64()), *columns], _NAMES)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()] * 4 + [pa.bool_()])],
            ["row", "doc_id", "part", "a", "b", "a_cuts", "b_cuts", "good"])

    schema = f"row long, doc_id long, part long, {_FRAGMENT}"
    ranges = _byte_ranges(docs, size)
    # Ranges of one text go to different tasks.
    parts = stored(ranges.repartition("row", "part").mapInArrow(encode, schema), "fragments")
    most = parts.agg(F.max("part")).head()[0] or 0
    while most:
        near = parts.groupBy("row", "doc_id", F.expr(f"part div {FAN_IN}").alias("above")).agg(
            F.collect_list(F.struct("part", "a", "b", "a_cuts", "b_cuts", "good")).alias("parts"))
        parts, most = stored(near.mapInArrow(combine, schema), "fragments"), most // FAN_IN
    return parts.mapInArrow(finish, f"row long, doc_id long, {_SUMMARY}")


def align_tokens(docs: DataFrame, id_col: str, text_col: str, byte_level_path: str, pieces_path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """How two tokenizers' tokens match in every text, and how usual its matches are in the corpus.

    ``byte_level_path`` is a byte-level BPE (A), ``pieces_path`` a sentencepiece
    model without normalization that puts a space before a text (B); both
    read a space and the text. All A and B tokens of one group are linked. The
    count of a pair of ids is the number of rows that hold it linked.

    Returns for each row ``doc_id, n_a, n_b, n_groups, n_links``; ``n_best``, links
    whose count is the highest of their A id; ``count_sum`` over all links; and
    ``groups_sha256``, a digest of the ids by group. A text that is null or empty,
    or whose bytes a tokenizer doesn't give back, has zeros and an empty digest.
    Ids may repeat or be null. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    paths = (byte_level_path, pieces_path)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    # Even numbers for short texts and odd ones for long texts.
    short, long = (docs.where(c).withColumn("row", F.monotonically_increasing_id() * 2 + i) for i, c in enumerate((~is_long, is_long)))
    found = stored(_short_texts(short, paths).unionByName(_long_texts(long, paths, range_bytes)), "aligned")
    counts = found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    counts = stored(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    best = counts.groupBy("a").agg(F.max("count").alias("best"))
    counts = stored(counts.join(best, "a").select("pair", "count", (F.col("count") == F.col("best")).cast("long").alias("is_best")), "ranked-pairs")
    links = found.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    sums = links.join(bounded_broadcast(counts, SENT_PAIRS), "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("is_best")).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return found.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")

