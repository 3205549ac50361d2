"""Mixing sources to target weights with whole documents.

Every source has a budget of words. Whole passes over the source are taken
first. What is left is less than one pass: documents are counted by their exact
length, an even share of every length is taken, and a bounded knapsack over
the remaining lengths closes the gap, so that the words taken meet the budget
exactly wherever the lengths allow it. Which documents of a length are taken
follows a seeded hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.ranks import with_rank
from voltaic.llm.storage import small_slices, stored
from voltaic.llm.words import find_words
from voltaic.runtime import checkpoint_root

#: Largest gap, in words, that the knapsack closes; greater ones are filled greedily first.
KNAPSACK_WORDS = 1 << 16


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many documents of each size to take so that their words add up to ``budget``.

    ``sizes`` are distinct and positive, ``counts`` says how many documents have
    each. The sum never exceeds the budget, and is the nearest that the
    knapsack reaches.
    """
    total = int(sizes @ counts)
    if budget >= total:
        return counts.copy()
    taken = np.minimum(np.floor(counts * (budget / total)).astype(np.int64), counts)
    gap = budget - int(sizes @ taken)
    order = np.random.default_rng(seed).permutation(len(sizes))
    while gap > KNAPSACK_WORDS:  # one more of every size that fits, in random order
        before = gap
        for i in order.tolist():
            if taken[i] < counts[i] and sizes[i] <= gap:
                taken[i] += 1
                gap -= int(sizes[i])
            if gap <= KNAPSACK_WORDS:
                break
        if gap == before:
            break
    gap = min(gap, KNAPSACK_WORDS)
    reached = np.zeros(gap + 1, bool)
    reached[0] = True
    by = np.full(gap + 1, -1)  # the part that first reached a sum
    parts: list[tuple[int, int]] = []
    for i in order.tolist():
        copies, left = 1, min(int(counts[i] - taken[i]), gap // int(sizes[i]))
        while left > 0 and not reached[gap]:
            copies = min(copies, left)
            step = copies * int(sizes[i])
            new = np.flatnonzero(reached[:gap + 1 - step] & ~reached[step:]) + step
            by[new] = len(parts)
            reached[new] = True
            parts.append((i, copies))
            left -= copies
            copies *= 2
        if reached[gap]:
            break
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, copies = parts[by[at]]
        taken[i] += copies
        at -= copies * int(sizes[i])
    return taken


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words; a target above ``most`` times its source's words
    stops there and the excess goes to the others by weight.
    """
    order = F.col("source").asc_nulls_last()
    placed = stored(
        sources.repartitionByRange(order).sortWithinPartitions(order)
        .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)),
        "sources")
    before, first = {}, 0
    for row in placed.groupBy("part").count().orderBy("part").collect():  # a row for each partition
        before[row["part"]] = first
        first += row["count"]
    if not before:
        return placed.select("source", "source_size", F.lit(0.0).alias("target"))
    place = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))[F.col("part")] + F.col("at")
    weight = F.array(*(F.lit(float(w)) for w in weights))[(place % len(weights)).cast("int")]
    placed = placed.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    budget, full, level = None, -1, 0.0
    while True:
        open_ = F.col("cap") > level * F.col("weight")
        row = placed.agg(
            F.sum("source_size").alias("words"), F.sum(F.when(open_, F.col("weight"))).alias("open"),
            F.sum(F.when(~open_, F.col("cap"))).alias("capped"), F.count(F.when(~open_, 1)).alias("full")).first()
        budget = share * row["words"]
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (budget - (row["capped"] or 0.0)) / row["open"]
    return placed.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def mix(
    docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5, most: float = 2.0, seed: int = 0,
) -> DataFrame:
    """Choose how often a mix of all sources takes each document.

    Returns per input row ``doc_id, size`` (words: runs of anything but ASCII
    white space), ``source_size, target`` (of its source, in words) and
    ``taken``, the words that the mix takes of it, repeats counted. Null and
    empty texts have size 0. Rows with a null source form a source. Reruns
    choose alike. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            size = pa.array(find_words(batch.column("text")).counts())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), size], ["doc_id", "source", "size"])

    docs = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).cast("string").alias("text"))
    sized = stored(docs.mapInArrow(count, "doc_id long, source string, size long"), "document-sizes")
    lengths = stored(sized.groupBy("source", "size").count(), "lengths")
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
    targets = source_targets(sources, weights, share, most).withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        budget = round(rows["target"].iloc[0]) - int(rows["passes"].iloc[0] * rows["source_size"].iloc[0])
        rows = rows.sort_values("size")
        rows["extra"] = fit_budget(rows["size"].to_numpy(), rows["count"].to_numpy(), budget, seed)
        return rows[["source", "size", "extra"]]

    # A group holds one row for each length that occurs in the source, not its documents.
    named = targets.withColumnRenamed("source", "name")
    joined = lengths.where("size > 0").join(named, F.col("source").eqNullSafe(F.col("name")))
    chosen = joined.groupBy("source").applyInPandas(fit, "source string, size long, extra long")
    chosen = stored(chosen, "lengths-taken").select(F.col("source").alias("of"), F.col("size").alias("length"), "extra")
    ranked = with_rank(sized, ["source", "size"], F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    plan = lengths.select("source", "size").join(named, F.col("source").eqNullSafe(F.col("name"))).join(
        chosen, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")), "left")
    plan = stored(plan.select(
        F.col("source").alias("_source"), F.col("size").alias("_size"), "source_size", "target", "passes",
        F.coalesce("extra", F.lit(0)).alias("extra")), "lengths-planned")
    return ranked.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * (F.col("passes") + (F.col("rank") < F.col("extra")).cast("int"))).cast("long").alias("taken"))
