"""Token counts of greedy longest-match word pieces, without building the pieces.

The vocabulary is a trie whose nodes know where matching goes on when no longer
piece fits (the failure link) and how many pieces that settles. A word is read
once, character by character, and only the counts are added up.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.storage import small_slices
from voltaic.llm.words import find_words

WORD_END = "</w>"
#: Parts of a text that are split on their own: contractions, letters, single digits, other signs.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Distinct words whose counts a task keeps at a time.
KEPT_WORDS = 1_000_000


class PieceCounter:
    """Counts greedy longest-match pieces in time linear in the word's length.

    ``pieces`` are strings; one that ends with ``</w>`` matches only the end of a
    word. Where the last greedy piece has no such form, it alone is split so that
    the word ends in the longest piece that has one. A word that can't be covered
    so counts as one unknown piece.
    """

    def __init__(self, pieces: list[str]):
        self.end = "\u0100"  # no byte
        self.next: list[dict[str, int]] = [{}]
        whole, self.depth = [False], [0]
        for piece in pieces:
            node = 0
            for c in piece.removesuffix(WORD_END) + self.end * piece.endswith(WORD_END):
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                    self.depth.append(self.depth[node] + 1)
                node = self.next[node][c]
            whole[node] = node > 0
        self.whole = whole
        self.endings: dict[str, int] = {}
        # fail[v]: the node for what remains of v's string after its greedy pieces; -1 if none fits.
        self.fail, self.popped = [-1] * len(whole), [0] * len(whole)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for c, node in self.next[parent].items():
                queue.append(node)
                if whole[node]:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                at, popped = self.fail[parent], self.popped[parent]
                while at >= 0 and c not in self.next[at]:
                    popped += self.popped[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[node], self.popped[node] = self.next[at][c], popped

    def _greedy(self, text: str) -> list[str] | None:
        """Greedy pieces of a text that doesn't end a word; None if they don't cover it."""
        out, start = [], 0
        while start < len(text):
            node, longest = 0, start
            for at in range(start, len(text)):
                node = self.next[node].get(text[at], -1)
                if node < 0:
                    break
                if self.whole[node]:
                    longest = at + 1
            if longest == start:
                return None
            out.append(text[start:longest])
            start = longest
        return out

    def _ends_word(self, text: str) -> bool:
        node = 0
        for c in text + self.end:
            node = self.next[node].get(c, -1)
            if node < 0:
                return False
        return True

    def _split_ending(self, text: str) -> int:
        """Number of pieces at the end of a word whose last greedy piece must be split; 0 if it can't be."""
        if text not in self.endings:
            self.endings[text] = 0
            *before, last = self._greedy(text) or [""]
            for cut in range(1, len(last)):
                head = self._greedy(last[:cut])
                if head and self._ends_word(last[cut:]):
                    self.endings[text] = len(before) + len(head) + 1
                    break
        return self.endings[text]

    def count(self, word: str) -> int:
        """Number of pieces of one word; 0 for an empty one."""
        if not word:
            return 0
        node = total = 0
        for c in word:
            while c not in self.next[node]:
                total += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = self.next[node][c]
        settled, rest = total, word[len(word) - self.depth[node]:]
        while node >= 0 and self.end not in self.next[node]:
            total += self.popped[node]
            node = self.fail[node]
        if node >= 0:
            return total + 1
        ending = self._split_ending(rest)
        return settled + ending if ending else 1


def read_pieces(path: str) -> list[str]:
    """The pieces of a tokenizer file, its byte alphabet turned back into text where it is text."""
    with open(path, encoding="utf-8") as f:
        pieces = list(json.load(f)["model"]["vocab"])
    # Printable bytes stand for themselves, the others for code points from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    back = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    out = []
    for piece in pieces:
        end = WORD_END * piece.endswith(WORD_END)
        try:
            out.append(bytes(back[c] for c in piece.removesuffix(WORD_END)).decode("latin-1") + end)
        except KeyError:
            continue
    return out


def count_pieces(docs: DataFrame, id_col: str, text_col: str, vocabulary_path: str) -> DataFrame:
    """Words and word pieces of every text: ``doc_id, n_words, n_tokens``.

    Texts are lower-cased and cut at white space and into ``PARTS``; each part is
    matched in UTF-8 bytes against the pieces of the vocabulary file. Null and
    empty texts count 0. Every input row gives one row; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(read_pieces(vocabulary_path))
        known: dict[int, int] = {}
        for batch in small_slices(batches, "text"):
            words = find_words(batch.column("text"))
            distinct, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
            if len(known) > KEPT_WORDS:
                known.clear()
            data, each = words.data, np.zeros(len(distinct) + 1, np.int64)
            for i, (key, a, b) in enumerate(zip(distinct.tolist(), words.start[first].tolist(), words.end[first].tolist())):
                if key not in known:
                    parts = PARTS.findall(data[a:b].tobytes().decode().lower())
                    known[key] = sum(counter.count(p.encode().decode("latin-1")) for p in parts)
                each[i] = known[key]
            total = np.concatenate([[0], np.cumsum(each[which])])[words.first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts()), pa.array(np.diff(total))], ["doc_id", "n_words", "n_tokens"])

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(count, "doc_id long, n_words long, n_tokens long")
