"""Ordered scans over groups of any size.

Sessionization, late-ping detection and dropout runs all look at the
previous or next row of a group (a trip, or a trip within one file) in some
order, or keep a running count along it. A plain window puts each group in
one task, so a single huge group would be sorted and scanned by one core.

Here each group is cut into *chunks* by a range of its order key (time for
sessions, load position for quality). Rows are partitioned by
``(group, chunk)``, windows run inside each chunk, and the chunk boundaries
are stitched through a small per-chunk summary: the previous chunk's last
row, the next chunk's first row and the running totals of earlier chunks.
The summary has one row per chunk, so it stays tiny next to the rows, and
joining it back matches the rows' existing partitioning: the full rows are
shuffled once, and each stitching pass re-reads only the order columns.

The same plan runs for every size of group: a group within one chunk has
nothing to stitch.

Group columns are packed into one struct column, so NULL group keys are
ordinary values (they compare equal) in windows, aggregates and joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = "_grp"
CHUNK = "_chunk"
# Chunk number given to rows whose order key is NULL: they sort after every chunk.
NULL_CHUNK = 1 << 62


def chunk_of(col: Column, width: int) -> Column:
    """Chunk number of an order key: ``floor(key / width)``, NULL keys in a last chunk."""
    return F.coalesce(F.floor(col / F.lit(width)).cast("bigint"), F.lit(NULL_CHUNK).cast("bigint"))


@dataclass
class ChunkedOrder:
    """How rows are grouped, chunked and ordered.

    ``group``: columns naming a group; ``chunk``: chunk expression (a range
    of the order key, so chunks follow the order); ``order``: sort order
    inside a group (must be total); ``last_key``: a column whose maximum in
    a chunk picks the chunk's last row in ``order`` (and minimum its first).
    """

    group: list[str]
    chunk: Column
    order: list[Column]
    last_key: Column

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the group and chunk columns, unless ``df`` already carries them.

        The first window over them makes Spark hash-partition the rows by
        ``(group, chunk)`` - the one shuffle - and every later window,
        per-chunk aggregate and stitching join reuses that partitioning. A
        frame that already carries the columns (for instance a checkpointed
        silver) keeps its partitioning and is not shuffled again.
        """
        if GROUP in df.columns and CHUNK in df.columns:
            return df
        return df.withColumn(GROUP, F.struct(*[F.col(c) for c in self.group])).withColumn(CHUNK, self.chunk)

    def window(self, sub: list[str] | None = None) -> Window:
        return Window.partitionBy(GROUP, CHUNK, *(sub or [])).orderBy(*self.order)

    def chunk_window(self, sub: list[str] | None = None) -> Window:
        return Window.partitionBy(GROUP, *(sub or [])).orderBy(CHUNK)


def with_prev_next(
    df: DataFrame,
    spec: ChunkedOrder,
    prev_cols: list[str],
    next_cols: list[str],
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """Add ``_prev_<c>``, ``_next_<c>`` (values of the neighbouring rows in
    order within the group) and ``_cum_<name>`` (running sums up to and
    including the row) on a frame made by ``spec.prepare``.
    """
    sums = sums or {}
    w = spec.window()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.select(
        "*",
        (F.row_number().over(w) == 1).alias("_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
        *[F.lag(c).over(w).alias(f"_lp_{c}") for c in prev_cols],
        *[F.lead(c).over(w).alias(f"_ln_{c}") for c in next_cols],
        *[F.sum(e).over(running).alias(f"_lc_{n}") for n, e in sums.items()],
    )
    aggs = [F.lit(0).alias("_dummy")]
    if prev_cols:
        aggs.append(F.max_by(F.struct(*prev_cols), spec.last_key).alias("_lastrow"))
    if next_cols:
        aggs.append(F.min_by(F.struct(*next_cols), spec.last_key).alias("_firstrow"))
    aggs += [F.sum(e).alias(f"_tot_{n}") for n, e in sums.items()]
    per_chunk = df.groupBy(GROUP, CHUNK).agg(*aggs)
    cw = spec.chunk_window()
    before = cw.rowsBetween(Window.unboundedPreceding, -1)
    stitched = per_chunk.select(
        GROUP,
        CHUNK,
        *([F.lag("_lastrow").over(cw).alias("_pl")] if prev_cols else []),
        *([F.lead("_firstrow").over(cw).alias("_nf")] if next_cols else []),
        *[F.coalesce(F.sum(f"_tot_{n}").over(before), F.lit(0)).alias(f"_pre_{n}") for n in sums],
    )
    joined = local.join(stitched, [GROUP, CHUNK], "left")
    out = joined.select(
        *df.columns,
        *[F.when(F.col("_first"), F.col(f"_pl.{c}")).otherwise(F.col(f"_lp_{c}")).alias(f"_prev_{c}") for c in prev_cols],
        *[F.when(F.col("_last"), F.col(f"_nf.{c}")).otherwise(F.col(f"_ln_{c}")).alias(f"_next_{c}") for c in next_cols],
        *[(F.col(f"_pre_{n}") + F.col(f"_lc_{n}")).alias(f"_cum_{n}") for n in sums],
    )
    return out
