"""Row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which a group is cut before its rows are numbered.
SLOTS = 1024


def with_rank(df: DataFrame, group: list[str], order: Column, tie: str) -> DataFrame:
    """Add ``rank``, from 0, to the rows of each group in the order of a 64-bit hash.

    A group is cut by the leading bits of the hash and each part is numbered
    alone, after the sizes of the parts before it; so a group that holds most
    rows still spreads over tasks. ``tie`` orders rows of equal hash. Null
    group values form a group.
    """
    df = df.withColumn("_order", order).withColumn("_slot", F.shiftrightunsigned("_order", 54).cast("int"))
    sizes = df.groupBy(*group, "_slot").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(*group).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.withColumn("_before", F.coalesce(before, F.lit(0)))
    sizes = sizes.select(F.col("_slot").alias("_part"), "_before", *(F.col(g).alias(f"_g{i}") for i, g in enumerate(group)))
    same = F.col("_slot") == F.col("_part")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    own = F.row_number().over(Window.partitionBy(*group, "_slot").orderBy("_order", tie)) - 1
    joined = df.join(sizes, same).withColumn("rank", F.col("_before") + own)
    return joined.select(*(c for c in df.columns if c not in ("_order", "_slot")), "rank")
