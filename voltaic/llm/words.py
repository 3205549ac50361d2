"""Words of whole texts, found and hashed a batch at a time.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z in its hash. All of these are
single bytes in UTF-8, so the work is done on the bytes of an Arrow batch
without decoding any text and without a Python loop over words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit (splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_EXACT_VALUE = _BYTE_VALUE.copy()
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64
_BLOCK = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, _BLOCK)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _BLOCK)


@dataclass
class Words:
    """Words of a batch of texts, in order; ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        """A 64-bit hash of each word, A-Z taken as a-z unless ``fold_case`` is off."""
        values = _BYTE_VALUE if fold_case else _EXACT_VALUE
        out = np.empty(len(self.start), np.uint64)
        lo = 0
        while lo < len(out):
            # Whole words within one block of bytes; a longer word gets a block of its own.
            at = int(self.start[lo])
            hi = max(lo + 1, int(np.searchsorted(self.end, at + _BLOCK, "right")))
            size = int(self.end[hi - 1]) - at
            power, inverse = (_POWER, _INVERSE) if size <= _BLOCK else (
                _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size))
            total = np.zeros(size + 1, np.uint64)
            np.cumsum(values[self.data[at:at + size]] * power[:size], out=total[1:])
            s, e = self.start[lo:hi] - at, self.end[lo:hi] - at
            out[lo:hi] = (total[e] - total[s]) * inverse[s]
            lo = hi
        return mix(out)


def find_words(texts: pa.Array) -> Words:
    """The words of every text of an Arrow string array; a null text has none."""
    if pa.types.is_large_string(texts.type):
        kind = np.int64
    else:
        texts, kind = texts.cast(pa.string()), np.int32
    n = len(texts)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, np.zeros(1, np.int64))
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    at = at - at[0]
    inside = ~_SPACE[raw]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # A word also ends with its text, even where the next text begins with a word.
    edge = at[1:-1]
    edge = edge[(edge > 0) & (edge < len(raw))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(raw, start, end, np.searchsorted(start, at))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words gives one hash of its whole word sequence, a text
    without words none.
    """
    words = find_words(texts)
    h = words.hashes()
    joined = np.zeros(max(len(h) - width + 1, 0), np.uint64)
    for k in range(width):
        joined = mix(joined + h[k:k + len(joined)] * np.uint64(2 * k + 1))
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(joined[a:b - width + 1]))
        elif b > a:
            x = np.array([b - a], np.uint64)
            for v in h[a:b]:
                x = mix(x + v)
            out.append(x)
        else:
            out.append(np.zeros(0, np.uint64))
    return out
