"""Packing token sequences of documents into fixed windows with little padding.

Only longer documents are cut. The plan of which lengths share a window is made
from the number of pieces of each length, so it has the same size for any
corpus: first combinations of one, two or three lengths that fill a gap
exactly, found by hashed sums, as often as there are pieces for them; then
best fit for what is left. Pieces then take their places by their rank among
the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.ranks import with_rank
from voltaic.llm.storage import small_slices, stored
from voltaic.llm.token_ids import word_tokenizer
from voltaic.runtime import checkpoint_root

Pattern = tuple[int, list[tuple[int, int]]]


def _pairs_by_sum(have: np.ndarray, total: int) -> tuple[int, int] | None:
    """Two lengths with pieces left that add up to ``total``, the larger one as large as can be."""
    if total < 2:
        return None
    longer = np.arange(total - 1, (total - 1) // 2, -1)
    fits = np.flatnonzero((have[longer] > 0) & (have[total - longer] > (longer == total - longer)))
    return (int(longer[fits[0]]), int(total - longer[fits[0]])) if len(fits) else None


def _exact_fill(have: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three lengths with pieces left that fill ``gap`` exactly."""
    if have[gap] > 0:
        return [gap]
    pair = _pairs_by_sum(have, gap)
    if pair:
        return list(pair)
    for one in np.flatnonzero(have[:gap])[::-1].tolist():
        have[one] -= 1
        pair = _pairs_by_sum(have, gap - one)
        have[one] += 1
        if pair:
            return [one, *pair]
    return None


def plan_windows(counts: np.ndarray, window: int) -> list[Pattern]:
    """Which lengths share a window: ``(windows, [(length, pieces in each), ...])``.

    ``counts[n]`` is the number of pieces of length ``n``, 1 to ``window``. Every
    piece is in exactly one pattern.
    """
    have = counts.astype(np.int64).copy()
    out: list[Pattern] = []

    def take(lengths: list[int]) -> None:
        each = {n: lengths.count(n) for n in lengths}
        times = min(int(have[n]) // k for n, k in each.items())
        for n, k in each.items():
            have[n] -= times * k
        out.append((times, list(each.items())))

    if have[window]:
        take([window])
    for length in range(window - 1, 0, -1):
        while have[length]:
            have[length] -= 1
            rest = _exact_fill(have, window - length)
            have[length] += 1
            if rest is None:
                break
            take([length, *rest])
    for length in range(window - 1, 0, -1):  # best fit for lengths that nothing completes
        while have[length]:
            lengths, gap = [length], window - length
            have[length] -= 1
            while gap and len(fitting := np.flatnonzero(have[:gap + 1])):
                best = int(fitting[-1])
                copies = min(int(have[best]), gap // best)
                lengths += [best] * copies
                have[best] -= copies
                gap -= best * copies
            for n in lengths:
                have[n] += 1
            take(lengths)
    return out


class _Places:
    """Window and offset of a piece by its length and its rank among pieces of that length."""

    def __init__(self, patterns: list[Pattern], window: int):
        by_length: dict[int, list[tuple[int, int, int, int]]] = {}
        used = np.zeros(window + 1, np.int64)
        base = 0
        for times, parts in patterns:
            offset = 0
            for length, copies in parts:
                by_length.setdefault(length, []).append((int(used[length]), base, copies, offset))
                used[length] += times * copies
                offset += length * copies
            base += times
        self.by_length = {n: np.array(rows, np.int64).T for n, rows in by_length.items()}

    def __call__(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        window, offset = np.empty_like(rank), np.empty_like(rank)
        for n in np.unique(length).tolist():
            rows = length == n
            first, base, copies, start = self.by_length[n]
            k = np.searchsorted(first, rank[rows], "right") - 1
            past = rank[rows] - first[k]
            window[rows] = base[k] + past // copies[k]
            offset[rows] = start[k] + past % copies[k] * n
        return window, offset


def token_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer_path: str, window: int) -> DataFrame:
    """Each text's token ids, ended by id 0, cut into pieces of at most ``window`` ids.

    Returns ``doc_id, piece, start, length, ids_crc32``. A null or empty text
    has the closing id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in small_slices(batches, "text"):
            ids, at = tokenizer.encode(batch.column("text"))
            rows = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(0)).astype("<u4")
                for start in range(0, len(own), window):
                    piece = own[start:start + window]
                    rows.append((doc, start // window, start, len(piece), zlib.crc32(piece.tobytes())))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, id_col: str, text_col: str, tokenizer_path: str, window: int = 2048) -> DataFrame:
    """Pack all documents into few sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32`` (of
    its ids as little-endian unsigned 32-bit integers), ``sequence_id`` and
    ``offset``, its place in the sequence. Pieces of a sequence follow each
    other without gaps. A null id or a repeated row is packed like any other
    row; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    pieces = stored(token_pieces(docs, id_col, text_col, tokenizer_path, window), "token-pieces")
    counts = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[row["length"]] = row["count"]
    places = docs.sparkSession.sparkContext.broadcast(_Places(plan_windows(counts, window), window))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rank = batch.column("rank").to_numpy()
                sequence, offset = places.value(batch.column("length").to_numpy(), rank)
                yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], [
                    *batch.schema.names[:5], "sequence_id", "offset"])

    ranked = with_rank(pieces, ["length"], F.xxhash64("doc_id", "piece"), "ids_crc32")
    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
