"""Token ids of whole texts with a vocabulary that drops white space."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from voltaic.llm.words import Words, find_words

#: Distinct words whose ids a task keeps at a time.
KEPT_WORDS = 400_000
#: Words encoded in one call, and the control character that separates them there.
WORDS_AT_ONCE = 1000
MARK = "\x01"

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_CLOSING = np.zeros(256, bool)
_CLOSING[list(b",.;:!?*$%#&")] = True
_MOST_CLOSING = 4


def _split_closing_signs(words: Words) -> Words:
    """Make the signs after a word's last letter a word of their own, so that fewer words are distinct."""
    at = words.end.copy()
    for _ in range(_MOST_CLOSING):
        at -= _CLOSING[words.data[at - 1]] & (at - 1 > words.start)
    cut = (at < words.end) & _LETTER[words.data[at - 1]]
    before = np.concatenate([[0], np.cumsum(cut)])
    return Words(
        words.data, np.sort(np.concatenate([words.start, at[cut]])), np.sort(np.concatenate([words.end, at[cut]])),
        words.first + before[words.first])


class WordTokenizer:
    """Encodes texts word by word and looks every distinct word up once.

    Right for tokenizers that drop white space and never join what it
    separates, nor a letter and a sign, and that treat A-Z as a-z: the ids of a
    text are then those of its words in order.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        (self.mark,) = self._ids(MARK)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.start = self.size = np.zeros(0, np.int64)
        self.table = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids start (and the last end)."""
        words = _split_closing_signs(find_words(texts))
        distinct, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.keys) > KEPT_WORDS:
            self._forget()
        new = first[~np.isin(distinct, self.keys, assume_unique=True)]
        if len(new):
            self._learn(distinct[~np.isin(distinct, self.keys, assume_unique=True)], words, new)
        place = np.searchsorted(self.keys, distinct)
        size = self.size[place][which]
        ends = np.concatenate([[0], np.cumsum(size)])
        # Gather the ids of every word: its place in the table plus 0, 1, 2, ...
        at = np.repeat(self.start[place][which] - ends[:-1], size) + np.arange(ends[-1])
        return self.table[at], ends[words.first]

    def _learn(self, keys: np.ndarray, words: Words, new: np.ndarray) -> None:
        data = words.data.tobytes()
        texts = [data[a:b].decode() for a, b in zip(words.start[new].tolist(), words.end[new].tolist())]
        tables, sizes = [self.table], []
        for at in range(0, len(texts), WORDS_AT_ONCE):
            # Many words go to the tokenizer as one text; a word that holds the mark goes alone.
            some = texts[at:at + WORDS_AT_ONCE]
            alone = {i: self._ids(w) for i, w in enumerate(some) if MARK in w}
            ids = np.array(self._ids(f" {MARK} ".join("" if i in alone else w for i, w in enumerate(some))), np.uint32)
            marks = np.flatnonzero(ids == self.mark)
            size = np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1
            ids = np.delete(ids, marks)
            for i, own in alone.items():
                ids = np.insert(ids, int(size[:i].sum()), own)
                size[i] = len(own)
            tables.append(ids)
            sizes.append(size)
        size = np.concatenate(sizes)
        start = len(self.table) + np.cumsum(size) - size
        self.table = np.concatenate(tables)
        keys, start, size = (np.concatenate(x) for x in ((self.keys, keys), (self.start, start), (self.size, size)))
        order = np.argsort(keys)
        self.keys, self.start, self.size = keys[order], start[order], size[order]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a worker process; its tasks share it, so its memory doesn't grow with their number."""
    return WordTokenizer(path)
