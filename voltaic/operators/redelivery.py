"""What a re-delivered weekly file changes against the rows it replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.runtime import bounded_broadcast
from voltaic.schema import DOUBLE_COLUMNS, NATURAL_KEY
from voltaic.sources.landing import land_lines


def redelivery_changes(lines: DataFrame, pings: DataFrame) -> DataFrame:
    """Per re-delivered file and signal: keys before and after, and common keys whose reading differs.

    A file's latest delivery is compared with the one before it, or with its
    stored ``pings``. The first row of each key counts on either side. All
    signals are compared in one aggregate by key, which each task begins
    before the shuffle.
    """
    deliveries = lines.groupBy("source_path").agg(F.first("source_file").alias("source_file"), F.max("received_at").alias("received_at"))
    latest = Window.partitionBy("source_file").orderBy(F.desc("received_at"), F.desc("source_path"))
    # One row for each delivery.
    age = deliveries.select("source_path", "source_file", F.row_number().over(latest).alias("age"), F.count("*").over(Window.partitionBy("source_file")).alias("known"))
    recent = bounded_broadcast(age.where("age <= 2").select("source_path", "age"))
    landed = land_lines(lines.join(recent, "source_path", "left_semi")).rows.join(recent, "source_path")
    sent = landed.select("source_file", "age", F.col("line_no").alias("place"), *NATURAL_KEY, *DOUBLE_COLUMNS)
    once = bounded_broadcast(age.where("age = 1 and known = 1").select("source_file"))
    stored = pings.join(once, "source_file", "left_semi").select("source_file", F.lit(2).alias("age"), F.col("load_seq").alias("place"), *NATURAL_KEY, *DOUBLE_COLUMNS)

    row = F.struct("place", *DOUBLE_COLUMNS)
    keys = sent.unionByName(stored).groupBy("source_file", *NATURAL_KEY).agg(
        F.min(F.when(F.col("age") == 1, row)).alias("after"), F.min(F.when(F.col("age") == 2, row)).alias("before"))
    both = F.col("after").isNotNull() & F.col("before").isNotNull()
    counts = keys.groupBy("source_file").agg(
        F.count("before").alias("n_before"), F.count("after").alias("n_after"), F.count_if(both).alias("n_common"),
        *(F.count_if(both & ~F.col(f"after.{c}").eqNullSafe(F.col(f"before.{c}"))).alias(c) for c in DOUBLE_COLUMNS))
    changed = F.array(*(F.struct(F.lit(c).alias("column_name"), F.coalesce(c, F.lit(0)).alias("n_changed")) for c in DOUBLE_COLUMNS))
    total = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return age.where("age = 1").select("source_file").join(counts, "source_file", "left").select(
        "source_file", total("n_before"), total("n_after"), total("n_common"), F.inline(changed)).select(
        "source_file", "column_name", "n_before", "n_after", "n_common", "n_changed")
