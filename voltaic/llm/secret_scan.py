"""Secrets in texts: a keyword automaton, patterns anchored at its hits, and checksums.

The automaton reads a text once for all keywords. A pattern runs only where one
of its keywords starts, so most texts meet no pattern at all. Tokens that carry
a checksum count only if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.storage import small_slices

_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_digits(text: str) -> str:
    """CRC-32 of a token's random part in six base-62 digits, as token issuers append it."""
    value, out = zlib.crc32(text.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = _DIGITS[digit] + out
    return out


@dataclass(frozen=True)
class Kind:
    """A kind of secret: what may start it, its pattern, and what a match must fulfil."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    holds: Callable[[re.Match], bool]


def _checked(match: re.Match) -> bool:
    return checksum_digits(match[1][:-6]) == match[1][-6:]


KINDS = (
    Kind("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"), re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        lambda m: len(m[2]) >= 8),
    Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    Kind("hex", (), re.compile(r"[0-9a-f]{32,}"), lambda m: True),
    # Access tokens of code hosts and package registries: 30 random characters and a checksum.
    Kind("checked", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), re.compile(
        r"(?:gh[pousr]|npm)_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), _checked),
)
_LONG_HEX = 32
_HEX = np.zeros(256, bool)
_HEX[list(b"0123456789abcdef")] = True


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for i, kind in enumerate(KINDS):
        for word in kind.keywords:
            found.add_word(word, (i, len(word)))
    found.make_automaton()
    return found


def spans_of(text: str, automaton: ahocorasick.Automaton, long_hex: bool = True) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of the secrets of one text in order, in code points."""
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only
    starts: dict[int, list[int]] = {}
    for last, (kind, size) in automaton.iter(lowered):
        starts.setdefault(kind, []).append(last + 1 - size)
    out = []
    for kind, places in starts.items():
        done = 0
        for start in sorted(places):
            # A match that fails its check still uses up its characters.
            if start >= done and (m := KINDS[kind].pattern.match(text, start)):
                done = m.end()
                if KINDS[kind].holds(m):
                    out.append((start, kind, done))
    if long_hex:
        out += [(m.start(), 2, m.end()) for m in KINDS[2].pattern.finditer(text)]
    return sorted(out)


def _has_long_hex(texts: pa.Array) -> np.ndarray:
    """Which texts of a batch have a run of hexadecimal digits as long as a key."""
    filled = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = filled.buffers()
    at = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    other = np.concatenate([[-1], np.flatnonzero(~_HEX[raw]), [len(raw)]])
    runs = np.flatnonzero(np.diff(other) > _LONG_HEX)
    out = np.zeros(len(filled), bool)
    for a, b in zip(other[runs] + 1 + at[0], other[runs + 1] + at[0]):  # a run may go on in the next texts
        out[np.searchsorted(at, a, "right") - 1:np.searchsorted(at, b, "left")] = True
    return out


def find_secrets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The secrets of every text: ``doc_id`` and ``spans``, an array of ``kind, start, end``.

    Spans are in code points with an exclusive end, by start and then in the
    order of ``KINDS``; spans of one kind don't overlap. Null and empty texts
    have none. Every input row gives one row; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in small_slices(batches, "text"):
            texts = batch.column("text")
            spans = [
                [{"kind": KINDS[k].name, "start": a, "end": b} for a, k, b in spans_of(text or "", automaton, bool(long_hex))]
                for text, long_hex in zip(texts.to_pylist(), _has_long_hex(texts))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def hide_secrets(texts: pa.Array, mask: str = "[secret]") -> pa.Array:
    """The texts with every secret replaced by ``mask``; overlapping ones count as one."""
    automaton, out = _automaton(), []
    for text, long_hex in zip(texts.to_pylist(), _has_long_hex(texts)):
        done, kept = 0, []
        for a, _, b in spans_of(text or "", automaton, bool(long_hex)):
            if b > done:
                kept += [text[done:a], mask] if a >= done else []
                done = b
        out.append("".join(kept) + text[done:] if done else text)
    return pa.array(out, pa.string())
