"""The corpus operators over stored tables: one function of (spark, data folder) per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm import (
    conversations, embedding_dedup, fingerprints, html_text, mixing, ngram_join, packing, piece_counts, prefix_trie, quality,
    repeated_passages, secret_scan, storage, token_alignment, url_filter,
)
from voltaic.sources.tables import read_table

#: Rules for URLs by host and start of the path.
URL_RULES = [
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
]


def vocabulary(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 90 % or more."""
    return ngram_join.similar_groups(read_table(spark, data_dir, "documents"), "doc_id", "text", width=3, percent=90)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document, to size a corpus before tokenizing it."""
    return piece_counts.count_pieces(read_table(spark, data_dir, "documents"), "doc_id", "text", vocabulary())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half passes over all sources takes."""
    return mixing.mix(read_table(spark, data_dir, "documents"), "doc_id", "text", "source")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how well they tell an edited text from another one."""
    return fingerprints.edited_fingerprints(read_table(spark, data_dir, "documents"), "doc_id", "text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages a crawl may keep, judged by their URLs."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), "page_id", "url", URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"), "page_id", "url", "html")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return embedding_dedup.near_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the basic kinds' spans, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"), "doc_id", "text")
    written = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    basic = "filter(spans, s -> s.kind in ('assign', 'access', 'hex'))"
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select(
        "doc_id", *counts, F.sha2(F.expr(written.format(basic)), 256).alias("base_sha256"), F.expr(written.format("spans")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return quality.score_quality(docs, labels, "doc_id", "text", "quality")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of at most 2,048 ids with little padding."""
    return packing.pack(read_table(spark, data_dir, "documents"), "doc_id", "text", vocabulary())


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses when passages of 50 words stay only where they come first."""
    left = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"), "doc_id", "text", window=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, to carry a model from one to the other."""
    return token_alignment.align_tokens(
        read_table(spark, data_dir, "documents"), "doc_id", "text", vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The beginnings that conversations share, and what keeping each of them once would save.

    A conversation's first turns, up to five, are those of its hundred's first
    conversation, as in dialogues that start from one template.
    """
    own = storage.stored(conversations.turn_sequences(read_table(spark, data_dir, "conversations")), "conversations")
    template, length = F.col("seq_id") - F.col("seq_id") % 100, F.crc32(F.col("seq_id").cast("string").cast("binary")) % 6
    trie = prefix_trie.prefix_trie(conversations.graft(own, template, length))
    return trie.select(
        F.col("seq_id").alias("conv_id"), "depth", F.col("parent_seq").alias("parent_conv_id"), F.col("n_seqs").alias("n_convs"),
        "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), F.lower(F.hex("ends")).alias("ends_sha256"))
