"""Conversations as sequences of turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.prefix_trie import step


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``seq_id, steps``: the turns of each conversation in order, without their texts.

    ``turns`` has ``conv_id, turn, role, text``. A null turn number comes first;
    turns of one number follow each other by role, then by a hash of the text.
    A null role or text counts as empty. Rows without a conversation are left out.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    one = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", said[0].alias("role"), step(said, F.char_length(said[1])).alias("step"))
    steps = F.transform(F.array_sort(F.collect_list("one")), lambda x: x["step"])
    return turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("seq_id"), one.alias("one")).groupBy("seq_id").agg(steps.alias("steps"))


def graft(sequences: DataFrame, source: Column, length: Column) -> DataFrame:
    """Replace the first ``length`` elements of each sequence by those of the sequence ``source``.

    Of a shorter source all elements are taken, of a missing one none.
    """
    wanted = sequences.select("seq_id", "steps", source.alias("source"), length.cast("int").alias("length"))
    sources = wanted.select("source").distinct()
    heads = sequences.join(sources, F.col("seq_id") == F.col("source"), "left_semi").select(F.col("seq_id").alias("source"), F.col("steps").alias("head"))
    rest = F.slice("steps", F.col("length") + 1, F.size("steps"))
    start = F.coalesce(F.slice("head", 1, "length"), F.slice("steps", 1, 0))
    return wanted.join(heads, "source", "left").select("seq_id", F.concat(start, rest).alias("steps"))

