"""From raw documents to training sequences: clean, deduplicate, redact, mix and pack.

Every stage takes ``(spark, docs, data_dir)`` and returns a table that is written
before the next one reads it, so a run can go on from any stage. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm import mixing, ngram_join, packing, quality, secret_scan
from voltaic.llm.runs import vocabulary
from voltaic.llm.storage import small_slices, stored
from voltaic.runtime import bounded_broadcast, checkpoint_root
from voltaic.sources.tables import read_table

#: Most decisions on documents that are sent to all executors; more are joined by a shuffle.
SENT_DECISIONS = 500_000


def drop_bad_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that a classifier trained on the labelled ones finds good."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"), "doc_id", "text", "quality")


def _keyed(docs: DataFrame) -> tuple[DataFrame, bool]:
    """Each document as ``key`` and ``row``, a struct of all its columns, and whether the keys are its ids.

    Where ids repeat or are null, rows get a key of their own, for which the
    documents are stored once more. Columns of any name are so kept apart from
    those that a stage adds.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    if docs.agg(F.count("*") == F.count_distinct("doc_id")).head()[0]:
        return docs.select(F.col("doc_id").cast("long").alias("key"), row), True
    return stored(docs.select(F.monotonically_increasing_id().alias("key"), row), "keyed-documents"), False


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Rows are told apart by a key of their own where ids repeat or are null.
    """
    rows, by_id = _keyed(docs)
    groups = ngram_join.similar_groups(rows.select("key", "row.text"), "key", "text", width=5, percent=80)
    groups = stored(groups.select(F.col("doc_id").alias("key"), "component_id"), "near-groups")
    others = groups.where("key != component_id")
    if by_id:
        copies = others.select("key")
    else:
        # Members other than the one whose key names the group, and that one.
        members = others.unionByName(others.select(F.col("component_id").alias("key"), "component_id").distinct())
        members = members.join(rows.select("key", "row.doc_id"), "key")
        first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).getField("key").alias("first"))
        copies = stored(members.join(first, "component_id").where("key != first").select("key"), "near-copies")
    return rows.join(bounded_broadcast(copies, SENT_DECISIONS), "key", "left_anti").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), secret_scan.hide_secrets(batch.column(at)).cast(batch.schema.field(at).type))

    return docs.mapInArrow(redact, docs.schema).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their shares of the mix; those without words stay."""
    rows, _ = _keyed(docs)
    taken = mixing.mix(rows.select("key", "row.text", "row.source"), "key", "text", "source").where("size > 0")
    times = taken.select(F.col("doc_id").alias("key"), F.expr("cast(taken div size as int)").alias("times")).where("times != 1")
    times = bounded_broadcast(stored(times, "repeats"), SENT_DECISIONS)
    rows = rows.join(times, "key", "left")
    return rows.select("row", F.explode(F.expr("array_repeat(0, coalesce(times, 1))"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2,048."""
    return packing.pack(docs, "doc_id", "text", vocabulary())


STAGES = [
    ("quality", drop_bad_texts),
    ("near_copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each over the stored result of the one before."""
    checkpoint_root(spark)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
