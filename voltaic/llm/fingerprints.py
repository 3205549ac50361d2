"""SimHash fingerprints of texts, and all fingerprints within a Hamming radius.

Each run of three words votes on every bit of a 128-bit fingerprint with the
sign of its own hash, once for each time it occurs. Two fingerprints that
differ in at most r bits agree in at least one of r + 1 blocks. One table for
each block, with that block put first as the key, so finds all of them.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.storage import SLICE_BYTES, small_slices, stored
from voltaic.llm.words import find_words, mix
from voltaic.runtime import checkpoint_root

BITS = 128
#: Words in a term.
WIDTH = 3
#: Ranges of ids for each shuffle partition when texts are put in order.
RANGES_PER_PARTITION = 4


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of 16 bytes for each text; all zero for a text without words."""
    words = find_words(texts)
    h = words.hashes()
    terms = h.copy()
    for k in range(1, WIDTH):
        terms[:len(h) - k] = mix(terms[:len(h) - k] + h[k:] * np.uint64(2 * k + 1)) if len(h) > k else terms[:0]
    out = np.zeros((len(texts), BITS // 8), np.uint8)
    for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        if a == b:
            continue
        own = terms[a:b - WIDTH + 1] if b - a >= WIDTH else h[a:b]
        votes = np.zeros(BITS, np.int64)
        for at in range(0, len(own), 4096):
            part = own[at:at + 4096]
            both = np.stack([part, mix(part + np.uint64(1))], 1)
            votes += np.unpackbits(both.view(np.uint8), axis=1).sum(0, dtype=np.int64)
        out[i] = np.packbits(2 * votes > len(own))
    return out


def _halves(fingerprint: Column) -> tuple[Column, Column]:
    """The fingerprint's hexadecimal digits as two integers."""
    part = [F.conv(F.substring(fingerprint, at, 16), 16, -10).cast("long") for at in (1, 17)]
    return part[0], part[1]


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints given as hexadecimal strings."""
    (a1, a2), (b1, b2) = _halves(a), _halves(b)
    return 1 - (F.bit_count(a1.bitwiseXOR(b1)) + F.bit_count(a2.bitwiseXOR(b2))) / F.lit(float(BITS))


def near_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """How many other distinct fingerprints lie within ``radius`` bits of each.

    ``prints`` has a column ``fingerprint`` of hexadecimal strings; repeats
    count once. Returns ``fingerprint, n_near`` for those that have any.
    """
    digits = BITS // 4 // (radius + 1)
    high, low = _halves(F.col("fingerprint"))
    block = [F.substring("fingerprint", 1 + i * digits, digits) for i in range(radius + 1)]
    tables = prints.select("fingerprint").where("fingerprint is not null").distinct().select(
        "fingerprint", high.alias("high"), low.alias("low"), F.posexplode(F.array(*block)).alias("place", "block"))
    a = tables.select("place", "block", *(F.col(c).alias(f"{c}_a") for c in ("fingerprint", "high", "low")))
    b = tables.select("place", "block", *(F.col(c).alias(f"{c}_b") for c in ("fingerprint", "high", "low")))
    apart = "bit_count(high_a ^ high_b) + bit_count(low_a ^ low_b)"
    # A pair that agrees in several blocks counts in the first.
    earlier = " and ".join(
        f"(place <= {i} or substring(fingerprint_a, {1 + i * digits}, {digits}) != substring(fingerprint_b, {1 + i * digits}, {digits}))"
        for i in range(radius))
    pairs = a.join(b, ["place", "block"]).where(f"fingerprint_a < fingerprint_b and {apart} <= {radius} and {earlier}")
    ends = pairs.select(F.explode(F.array("fingerprint_a", "fingerprint_b")).alias("fingerprint"))
    return ends.groupBy("fingerprint").agg(F.count("*").alias("n_near"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next``, the text of the following row by ascending id; after the last, the first.

    Both texts are given compressed, as :func:`zlib.compress` does, which halves
    what is shuffled. Rows go to ranges of ids, each with a copy of the row that
    starts the next range, so texts are shuffled once and no task holds more
    than a range. Null ids come first; rows of one id have a fixed order.
    """
    spark = docs.sparkSession
    parts = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = [i / parts for i in range(parts)]
    place = F.coalesce("doc_id", F.lit(-(1 << 63))).alias("place")
    row = docs.select(place).agg(F.percentile_approx("place", at, 10 * parts).alias("starts"), F.min("place").alias("first")).first()
    starts = sorted({*(row["starts"] or []), row["first"] or 0})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array(starts, np.int64)
        for batch in small_slices(batches, "text"):
            ids = batch.column("place").to_numpy()
            texts = pa.array([zlib.compress((t or "").encode(), 4) for t in batch.column("text").to_pylist()], pa.binary())
            part = np.searchsorted(edges, ids, "right") - 1
            opens = np.flatnonzero(edges[part] == ids)
            rows = pa.RecordBatch.from_arrays([batch.column("doc_id"), texts, batch.column("place")], ["doc_id", "text", "place"])
            for some, to, copy in ((rows, part, False), (rows.take(pa.array(opens)), (part[opens] - 1) % len(edges), True)):
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array(to), pa.array(np.full(len(to), copy))], [*some.schema.names, "part", "copy"])

    dealt = docs.select("doc_id", "text", place).mapInArrow(deal, "doc_id long, text binary, place long, part long, copy boolean")
    order = Window.partitionBy("part").orderBy("copy", "place", "text")
    return dealt.withColumn("next", F.lead("text").over(order)).where("not copy").select("doc_id", "text", "next")


def edited_fingerprints(docs: DataFrame, id_col: str, text_col: str, radius: int = 3) -> DataFrame:
    """Fingerprint every text and a half-replaced edition of it.

    The edition has the last half of the code points (rounded down) replaced by
    as many from the start of the next text by id. Returns one row per input
    row: ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint``,
    ``near_edited`` and ``near_next`` (share of equal bits with the edition's
    and the next text's fingerprints) and ``n_near``, the other distinct
    fingerprints within ``radius`` bits. Null texts are empty; an empty text's
    fingerprint is all zero. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text", SLICE_BYTES // 4):
            texts, following = ([zlib.decompress(t).decode() for t in batch.column(c).to_pylist()] for c in ("text", "next"))
            half = [len(t) // 2 for t in texts]
            edited = [t[:len(t) - h] + n[:h] for t, n, h in zip(texts, following, half)]
            prints = [[x.tobytes().hex() for x in fingerprints(pa.array(column, pa.string()))] for column in (texts, edited, following)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                *map(pa.array, prints)], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"])

    marked = stored(with_next_text(docs).mapInArrow(
        mark, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string"),
        "fingerprints")
    return marked.join(near_fingerprints(marked, radius), "fingerprint", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"), F.coalesce("n_near", F.lit(0)).alias("n_near"))
