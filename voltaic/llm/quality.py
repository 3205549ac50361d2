"""Text quality by a vote of the nearest labelled texts in a latent-semantic space.

Terms are pairs of neighbouring characters, with rare characters folded into
classes, and words that repeat the one just before. So a text's terms show its
words, its typography and its monotony. Their
weights come from all documents, the latent space and the voters from a
bounded sample of labelled ones. Every document is compared with every voter
by exact cosines, one block of documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.storage import small_slices
from voltaic.llm.words import find_words

#: Most labelled documents that vote; they are chosen by a hash of their ids.
VOTERS = 2000
#: Dimensions of the latent space.
DIMENSIONS = 48
#: Neighbours that vote on a document.
NEIGHBOURS = 7

_CLASSES = 64
#: The last terms stand for repeated words: they spread over several, so that they weigh as much as a habit of spelling.
_REPEATS = 32
_TERMS = _CLASSES * _CLASSES + _REPEATS


def _character_classes() -> np.ndarray:
    """Class of each byte: letters and ASCII signs apart, capitals, digits and other scripts together."""
    out = np.zeros(256, np.int64)
    out[97:123] = np.arange(1, 27)
    out[65:91], out[48:58], out[128:192], out[192:256] = 27, 28, 29, 30
    signs = [b for b in range(33, 127) if not chr(b).isalnum()]
    out[signs] = np.arange(31, 31 + len(signs))
    out[10] = 63
    return out


_CLASS = _character_classes()


def term_counts(texts: pa.Array) -> np.ndarray:
    """Counts of all terms, a row for each text; a null text has none."""
    filled = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = filled.buffers()
    at = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    raw = _CLASS[np.frombuffer(data, np.uint8)[at[0]:at[-1]]] if data is not None else np.zeros(0, np.int64)
    pairs = raw[:-1] * _CLASSES + raw[1:]
    out = np.zeros((len(filled), _TERMS), np.float32)
    for i, (a, b) in enumerate(zip((at[:-1] - at[0]).tolist(), (at[1:] - at[0]).tolist())):
        if b - a > 1:
            out[i] = np.bincount(pairs[a:b - 1], minlength=_TERMS)
    words = find_words(texts)
    h = words.hashes()
    same = np.concatenate([[0], np.cumsum(h[1:] == h[:-1]), [0]])[:len(h) + 1]
    filled_texts = np.flatnonzero(words.counts())
    out[filled_texts, -_REPEATS:] = (same[words.first[filled_texts + 1] - 1] - same[words.first[filled_texts]])[:, None]
    return out


@dataclass
class Model:
    """Term weights, the map into the latent space, and the labelled vectors in it."""

    weight: np.ndarray
    space: np.ndarray
    voters: np.ndarray
    labels: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.log1p(counts) * self.weight) @ self.space)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Mean label of the nearest voters, weighted by similarity; the mean of all for an empty text."""
        usual = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(counts), usual)
        likeness = self.vectors(counts) @ self.voters.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(likeness, near, 1), 0) ** 4
        total = votes.sum(1)
        score = np.where(total > 0, (votes * self.labels[near]).sum(1) / np.where(total > 0, total, 1), usual)
        return np.clip(score.astype(float), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(size > 0, size, 1)


def _main_directions(square: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a positive semidefinite matrix, largest first, and their vectors.

    A full decomposition of a large matrix takes several times its memory.
    Here a few more vectors than wanted are turned towards the largest values
    until what is left to correct is below rounding of the single-precision rows.
    """
    size = 4 * wanted
    if len(square) <= 2 * size:
        value, vectors = np.linalg.eigh(square)
        return value[::-1][:wanted], vectors[:, ::-1][:, :wanted]
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(len(square), size)))[0]
    for _ in range(200):
        turned = square @ basis
        value, inner = np.linalg.eigh(basis.T @ turned)
        value, inner = value[::-1][:wanted], inner[:, ::-1][:, :wanted]
        if np.linalg.norm(turned @ inner - (basis @ inner) * value) <= 1e-9 * max(value[0], 1e-9):
            break
        basis = np.linalg.qr(turned)[0]
    return value, basis @ inner


def _document_counts(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents, and in how many of them each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(_TERMS, np.int64), 0
        for batch in small_slices(batches, "text", 1 << 20):
            total += (term_counts(batch.column("text")) > 0).sum(0)
            rows += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([rows]), pa.array([total], pa.list_(pa.int64()))], ["rows", "counts"])

    parts = docs.select("text").mapInArrow(count, "rows long, counts array<long>")
    total = parts.select("rows", F.posexplode("counts").alias("term", "n")).groupBy("term").agg(F.sum("n").alias("n"), F.sum("rows").alias("rows"))
    out, rows = np.zeros(_TERMS, np.int64), 0
    for row in total.collect():  # a row for each term
        out[row["term"]], rows = row["n"], row["rows"]
    return rows, out


def fit(docs: DataFrame, labelled: DataFrame) -> Model:
    """Fit the vote on documents ``(doc_id, text)`` and labels ``(doc_id, label)`` of 0 or 1.

    Term weights use all documents. Of the labels, at most ``VOTERS`` vote.
    """
    rows, having = _document_counts(docs)
    weight = np.log((1 + rows) / (1 + having)).astype(np.float32) + 0.1
    chosen = labelled.where("doc_id is not null and label in (0, 1)").dropDuplicates(["doc_id"]).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(VOTERS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text", 1 << 20):
            counts = [x.tobytes() for x in term_counts(batch.column("text")).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(counts, pa.binary())], ["doc_id", "label", "counts"])

    picked = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    sample = sorted(picked.mapInArrow(count, "doc_id long, label int, counts binary").toLocalIterator(), key=lambda r: (r["doc_id"], r["counts"]))
    if not sample:
        return Model(weight, np.zeros((_TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    labels = np.array([r["label"] for r in sample], np.float32)
    matrix = np.empty((len(sample), _TERMS), np.float32)
    for i, r in enumerate(sample):
        matrix[i] = _unit(np.log1p(np.minimum(np.frombuffer(r["counts"], np.float16).astype(np.float32), 60_000))[None] * weight)
    del sample
    # The right singular vectors, from the smaller matrix of inner products.
    value, left = _main_directions((matrix @ matrix.T).astype(np.float64), DIMENSIONS)
    kept = value > 1e-6
    space = (matrix.T @ (left[:, kept] / np.sqrt(value[kept]))).astype(np.float32)
    return Model(weight, space, _unit(matrix @ space), labels)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``threshold`` or more."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    labelled = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    model = docs.sparkSession.sparkContext.broadcast(fit(texts, labelled.where(~held_out())))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, text_col, 1 << 20):
            yield batch.filter(pa.array(_scores(model.value, batch.column(text_col)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def _scores(model: Model, texts: pa.Array) -> np.ndarray:
    return np.concatenate([model.score(term_counts(texts.slice(at, 512))) for at in range(0, len(texts), 512)])


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, threshold: float = 0.3) -> DataFrame:
    """Score every text: ``doc_id, held_out, score, predicted``.

    ``labels`` has ``id_col`` and ``label_col`` (1: good, 0: bad; others and
    nulls are ignored). Labels of held-out ids are never used. ``score`` lies
    between 0 and 1; ``predicted`` is 1 from ``threshold`` on. Texts without
    terms get the usual score. Every input row gives one row; other columns are
    ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    labelled = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labelled.where(~held_out())))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text", 1 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(model.value, batch.column("text")))], ["doc_id", "score"])

    scored = docs.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
