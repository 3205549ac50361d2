"""Physical range rules: one ``(column_name, min_value, max_value)`` row per check.

Rules are a small configuration table. They are turned into Column
expressions on the driver, so they are collected once; their number is
bounded by the number of columns that can be scored times the repeats a
user writes, never by the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.schema import DOUBLE_COLUMNS


@dataclass(frozen=True)
class RangeRule:
    position: int
    column: str
    min_value: float | None
    max_value: float | None


def load_rules(rules: DataFrame) -> list[RangeRule]:
    """Rules that name a double data column, in table order, repeats kept."""
    rows = (
        rules.filter(F.col("column_name").isin(*DOUBLE_COLUMNS))
        .select("column_name", F.col("min_value").cast("double"), F.col("max_value").cast("double"))
        .collect()
    )
    return [RangeRule(i, r[0], r[1], r[2]) for i, r in enumerate(rows)]


def rules_validation(rules: DataFrame) -> DataFrame:
    """One verdict per rule row: unknown_column, no_bounds, inverted or ok."""
    known = F.col("column_name").isin(*DOUBLE_COLUMNS)
    lo, hi = F.col("min_value"), F.col("max_value")
    verdict = (
        F.when(~known | F.col("column_name").isNull(), F.lit("unknown_column"))
        .when(lo.isNull() & hi.isNull(), F.lit("no_bounds"))
        .when(lo.isNotNull() & hi.isNotNull() & (lo > hi), F.lit("inverted"))
        .otherwise(F.lit("ok"))
    )
    w = Window.partitionBy("column_name")
    return rules.select(
        F.col("column_name").cast("string").alias("column_name"),
        lo.cast("double").alias("min_value"),
        hi.cast("double").alias("max_value"),
        verdict.alias("verdict"),
        F.count(F.lit(1)).over(w).cast("bigint").alias("n_same_column"),
    )


# SQL stating the expected result over ``dq_rules`` (DuckDB dialect), used by the tests.
RULES_VALIDATION_SQL = f"""
SELECT column_name, min_value, max_value,
  CASE WHEN column_name IS NULL OR column_name NOT IN ({", ".join(repr(c) for c in DOUBLE_COLUMNS)}) THEN 'unknown_column'
       WHEN min_value IS NULL AND max_value IS NULL THEN 'no_bounds'
       WHEN min_value > max_value THEN 'inverted'
       ELSE 'ok' END AS verdict,
  count(*) OVER (PARTITION BY column_name) AS n_same_column
FROM dq_rules
"""
