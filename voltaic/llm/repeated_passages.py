"""Passages that repeat across documents, found by recompression.

Comparing every window of 50 words of a corpus would shuffle one row per word.
Instead each text is folded in rounds: runs of equal symbols get one name, then
pairs of neighbours do. A name is a hash of what it stands for, so the same
passage is folded alike in every document, whatever task works on it, except
near its ends, where the words around it matter. For every symbol the words its
making depended on are kept; a symbol whose words all lie within a window is
therefore found in every copy of that window.

Each window is filed under the smallest such symbol. Neighbouring windows share
it, so a document has one *stretch* of windows for some 15 words. Only stretches
whose symbol occurs in several documents are looked at again: if all of them
read the same, the first document keeps its words and the others lose them;
otherwise their windows are compared one by one. The result is the same as that
of comparing all windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.storage import small_slices, stored
from voltaic.llm.words import find_words, mix
from voltaic.runtime import checkpoint_root

ROUNDS = 4
_BASE = 0x2545F4914F6CDD1D  # odd, so it has an inverse modulo 2**64
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: A number of its own for each round.
_TURN = mix(np.arange(64, dtype=np.uint64) * _A)


class _Passages:
    """Hashes of any run of words of a batch, from running sums."""

    def __init__(self, codes: np.ndarray):
        power, inverse = (np.full(len(codes) + 1, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        power[0] = inverse[0] = 1
        self.inverse = np.multiply.accumulate(inverse)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * np.multiply.accumulate(power)[:-1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64) * _A)


def fold(codes: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fold the words of a batch of texts; text ``i`` has the words ``first[i]:first[i + 1]``.

    Returns the symbols left and, for each, the range of words that its making
    depended on. Both ends of the ranges ascend. A range that reaches past its
    text belongs to a symbol that other texts need not share.
    """
    begin = first[:-1][np.diff(first) > 0]
    symbol, low, high = codes, np.arange(len(codes)), np.arange(1, len(codes) + 1)
    wall = np.zeros(len(codes) + 1, bool)  # a text starts here
    wall[begin] = wall[-1] = True
    low[begin] -= 1
    high[np.flatnonzero(wall[1:])] += 1
    for turn in range(1, rounds + 1):
        # Runs: a run ends where its neighbours differ, so it depends on them too.
        head = np.flatnonzero(np.concatenate([[True], symbol[1:] != symbol[:-1]]) | wall[:-1])
        after = np.append(head[1:], len(symbol))
        size = (after - head).astype(np.uint64)
        low = np.where(wall[head], low[head], low[head - 1])
        high = np.where(wall[after], high[after - 1], high[np.minimum(after, len(high) - 1)])
        symbol = np.where(size > 1, mix(symbol[head] * _A + size * _B + _TURN[turn]), symbol[head])
        wall = np.append(wall[head], True)
        # Pairs: half of all symbols open a pair, the others close one.
        opens = np.append(mix(symbol ^ _TURN[turn]) & np.uint64(1) == 0, False)
        paired = opens[:-1] & ~opens[1:] & ~wall[1:]
        closed = np.concatenate([[False], paired[:-1]])
        ahead = np.append(np.arange(1, len(symbol)), len(symbol) - 1)
        high = np.where(opens[:-1] & ~wall[1:], high[ahead], high)
        low = np.where(opens[:-1] | wall[:-1], low, low[np.arange(len(low)) - 1])
        symbol = np.where(paired, mix(symbol * _A + mix(symbol[ahead] ^ _TURN[turn])), symbol)
        symbol, low, high, wall = symbol[~closed], low[~closed], high[~closed], np.append(wall[:-1][~closed], True)
    return symbol, low, high


def _smallest(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest of ``values[start:end]`` for each range; none may be empty."""
    out = np.empty(len(start), values.dtype)
    level = np.frexp((end - start).astype(float))[1] - 1
    table = values
    for k in range(int(level.max(initial=-1)) + 1):
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(table[start[at]], table[end[at] - (1 << k)])
        table = np.minimum(table[:-(1 << k)], table[1 << k:]) if len(table) > 1 << k else table
    return out


def stretches(codes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """All windows of a batch, as runs of neighbours filed under one symbol.

    Returns ``text, symbol, start, end, content`` of each run: its windows
    start at the words ``start`` to ``end - 1`` of the batch, and ``content`` is a
    hash of all words they cover.
    """
    starts = np.arange(len(codes))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = starts[starts + window <= first[1:][text]]
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none, none, none.astype(np.uint64)
    passage = _Passages(codes)
    symbol, low, high = fold(codes, first)
    fits = high - low <= window
    symbol, low, high = symbol[fits], low[fits], high[fits]
    inside = (low >= 0) & (high <= len(codes))
    names = np.zeros(len(symbol), np.uint64)
    names[inside] = mix(passage(low[inside], high[inside]) + symbol[inside])
    a, b = np.searchsorted(low, starts, "left"), np.searchsorted(high, starts + window, "right")
    under = passage(starts, starts + window)  # of a window that holds no whole symbol
    some = np.flatnonzero(b > a)
    under[some] = _smallest(names, a[some], b[some])
    text = text[starts]
    new = np.flatnonzero(np.concatenate([[True], (under[1:] != under[:-1]) | (text[1:] != text[:-1])]))
    start, end = starts[new], starts[np.append(new[1:], len(starts)) - 1] + 1
    return text[new], under[new], start, end, passage(start, end - 1 + window)


def _list_of(kinds: dict[str, pa.DataType], lengths: np.ndarray, *columns: np.ndarray) -> pa.Array:
    rows = pa.StructArray.from_arrays([pa.array(c).cast(k) for c, k in zip(columns, kinds.values())], list(kinds))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), rows)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _stretches_of(docs: DataFrame, window: int) -> DataFrame:
    """Per document its number of words, a hash of them, and its stretches."""
    kinds = {"symbol": pa.int64(), "start": pa.int32(), "end": pa.int32(), "content": pa.int64()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            words = find_words(batch.column("text"))
            codes = words.hashes(fold_case=False)
            text, symbol, start, end, content = stretches(codes, words.first, window)
            base = words.first[text]
            runs = _list_of(kinds, np.bincount(text, minlength=batch.num_rows), _signed(symbol), start - base, end - base, _signed(content))
            whole = [_Passages(c)(words.first[:-1], words.first[1:]) for c in (codes, mix(codes + _B))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(words.counts()), *(pa.array(_signed(w)) for w in whole), runs],
                ["doc_id", "text_key", "n_words", "code", "code2", "runs"])

    return docs.mapInArrow(read, "doc_id long, text_key long, n_words long, code long, code2 long, "
                                 "runs array<struct<symbol: long, start: int, end: int, content: long>>")


def _windows_of(docs: DataFrame, window: int) -> DataFrame:
    """A row for each window of the documents' ``runs``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            words = find_words(batch.column("text"))
            passage = _Passages(words.hashes(fold_case=False))
            runs = batch.column("runs")
            doc = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
            symbol, start, end = (runs.flatten().field(k).to_numpy() for k in ("symbol", "start", "end"))
            size = (end - start).astype(np.int64)
            each = np.repeat(np.arange(len(size)), size)
            at = np.arange(len(each)) - np.repeat(np.cumsum(size) - size, size) + start[each]
            begin = at + words.first[doc[each]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc[each])), batch.column("text_key").take(pa.array(doc[each])),
                 pa.array(symbol[each]), pa.array(_signed(passage(begin, begin + window))), pa.array(at.astype(np.int32))],
                ["doc_id", "text_key", "symbol", "content", "start"])

    return docs.mapInArrow(read, "doc_id long, text_key long, symbol long, content long, start int")


def repeated_ranges(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, text_key, start, end``: words of ``docs`` that an earlier document also has.

    ``docs`` has ``doc_id, text_key, text``. Ranges may overlap. Documents with the
    same word sequence are settled first, so a text repeated a million times is
    folded but never compared again.
    """
    marked = stored(_stretches_of(docs.where("doc_id is not null"), window), "stretches").where(F.col("n_words") >= window)
    same = ["n_words", "code", "code2"]
    first = stored(marked.groupBy(*same).agg(F.min("doc_id").alias("doc_id")), "first-of-equal-texts")
    copies = marked.join(first, ["doc_id", *same], "left_anti").select(
        "doc_id", "text_key", F.lit(0).alias("start"), F.col("n_words").cast("int").alias("end"))
    runs = marked.join(first, ["doc_id", *same], "left_semi").select("doc_id", "text_key", F.inline("runs"))
    kinds = runs.groupBy("symbol", "content").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last"))
    shared = kinds.groupBy("symbol").agg(F.min("lead").alias("lead"), F.max("last").alias("last"), F.count("*").alias("kinds"))
    # Stored before they are joined, so that Spark can split the rows of a very common symbol over tasks.
    shared = stored(shared.where("lead < last"), "shared-symbols")
    found = stored(runs.join(shared, "symbol"), "shared-stretches")
    alike = found.where("kinds = 1 and doc_id > lead").select("doc_id", "text_key", "start", (F.col("end") - 1 + window).alias("end"))
    unlike = found.where("kinds > 1").groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("symbol", "start", "end")).alias("runs"))
    windows = stored(_windows_of(docs.join(unlike, ["doc_id", "text_key"]), window), "windows")
    leads = windows.groupBy("symbol", "content").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last"))
    again = windows.join(stored(leads.where("lead < last"), "shared-windows"), ["symbol", "content"]).where("doc_id > lead").select(
        "doc_id", "text_key", "start", (F.col("start") + window).alias("end"))
    return copies.unionByName(alike).unionByName(again)


def _kept_words(text: bytes | None, ranges: list[dict] | None) -> tuple[int, int, bytes]:
    words = (text or b"").split()
    kept, at = [], 0
    for r in sorted(ranges or [], key=lambda r: r["start"]):
        kept += words[at:r["start"]]
        at = max(at, r["end"])
    kept += words[at:]
    return len(words), len(words) - len(kept), b" ".join(kept)


def remove_repeats(docs: DataFrame, id_col: str, text_col: str, window: int = 50) -> DataFrame:
    """Remove words that lie in a run of ``window`` words which a document with a smaller id also has.

    Words are separated by ASCII white space and compared unchanged. Repeats are
    judged on the texts as given, not on what is left of them. Returns for each
    row ``doc_id, n_words, n_removed, kept`` (the words left, joined by a space,
    as UTF-8 bytes). A null text has no words. Rows with one id don't remove
    each other's words, and a row without an id keeps all of its own and
    removes none. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    ranges = repeated_ranges(docs, window).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            rows = [_kept_words(t, r) for t, r in zip(texts, batch.column("ranges").to_pylist())]
            n, removed, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(ranges, ["doc_id", "text_key"], "left").select("doc_id", "text", "ranges").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept binary")
