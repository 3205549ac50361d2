"""Near-duplicate embeddings by their nearest reference points, verified by cosine.

A vector is described by the reference points (pivots) nearest to it, in order.
Inverted lists hold the vectors of a label by the pairs of pivots they share;
vectors with enough shared pivots are compared exactly. A long list is cut into
blocks that are compared two at a time, each pair of blocks as a task of its
own. A block gives back counts and a few links that join what belongs together,
never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.components import smallest_reachable
from voltaic.llm.storage import stored
from voltaic.runtime import checkpoint_root

#: Reference points, chosen from the vectors by a hash of their values.
PIVOTS = 256
#: Cosine from which a vector is too close to a pivot to be one too. A large group
#: of near copies would else hold many pivots, and its members few in common.
CLOSE = 0.8
#: Vectors that are looked at for pivots at a time.
DRAWN = 2048
#: Nearest pivots that describe a vector; two vectors are compared if they share two of them.
DESCRIBING = 6
#: Vectors of a list that a task compares with as many others.
BLOCK = 1024


def _links_of(like: np.ndarray) -> np.ndarray:
    """For a table of linked (row, column) flags, a label per row and column that is equal within a component."""
    rows, cols = like.shape
    row = np.arange(rows)
    while True:
        col = np.where(like, row[:, None], rows).min(0)
        new = np.minimum(row, np.where(like, col[None, :], rows).min(1))
        new = new[new]  # labels are rows, so they can be followed
        if (new == row).all():
            return np.concatenate([row, col])
        row = new


def _share_earlier(near: np.ndarray, pivots: tuple[int, int]) -> np.ndarray:
    """For each vector, which pivots other than these two come before the second of them."""
    out = np.zeros((len(near), pivots[1] + 1), np.float32)
    row, col = np.nonzero((near < pivots[1]) & (near != pivots[0]))
    out[row, near[row, col]] = 1
    return out


def compare_block(
    node: np.ndarray, copies: np.ndarray, side: np.ndarray, unit: np.ndarray, near: np.ndarray, pivots: tuple[int, int], within: bool, least: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the two sides of a block, or within its only side.

    Returns for each linked vector its id, to how many copies it is linked, and
    one vector of its component. A pair that shares further pivots counts only
    where ``pivots`` are the first two it shares.
    """
    order = np.argsort(node)
    a = order[side[order] == 0]
    b = a if within else order[side[order] == 1]
    like = unit[a] @ unit[b].T >= least
    if within:
        np.fill_diagonal(like, False)
    if not like.any():
        return node[:0], copies[:0], node[:0]
    earlier = _share_earlier(near, pivots)
    like &= earlier[a] @ earlier[b].T == 0
    label = node[a][np.minimum(_links_of(like), len(a) - 1)]  # those of unlinked columns are dropped below
    mine, theirs = like @ copies[b], copies[a] @ like
    if within:
        theirs = theirs[:0]
    links, nodes = np.concatenate([mine, theirs]), np.concatenate([node[a], node[b][:len(theirs)]])
    return nodes[links > 0], links[links > 0], label[:len(links)][links > 0]


def _compare_lists(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Compare each block of rows that follow each other with the same key."""
    key = ["label", "size", "pair", "i", "j"]
    left = None
    for batch in chain(batches, [None]):
        table = pa.Table.from_batches([x for x in (left, batch) if x is not None and x.num_rows]) if left or batch else None
        if table is None or not table.num_rows:
            continue
        keys = np.stack([table[c].to_numpy().astype(np.int64) for c in key], 1)
        starts = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1])
        # The last block may go on in the next batch.
        ends = np.concatenate([starts[1:], [len(keys)]]) if batch is None else starts[1:]
        columns = [table[c].to_numpy() for c in ("node", "copies", "side")]
        units, near = table["unit"].to_pylist(), np.array(table["near"].to_pylist(), np.int64).reshape(len(keys), -1)
        found = [
            compare_block(*(c[a:b] for c in columns), np.frombuffer(b"".join(units[a:b])).reshape(b - a, -1), near[a:b],
                          divmod(int(keys[a, 2]), PIVOTS), keys[a, 3] == keys[a, 4], least)
            for a, b in zip(starts.tolist(), ends.tolist()) if b - a > 1]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)], ["node", "links", "other"])
        left = None if batch is None else table.slice(int(starts[-1])).combine_chunks().to_batches()[0]


def _unit(vector: list[float]) -> np.ndarray:
    v = np.array(vector, np.float64)
    v = v / np.abs(v).max()
    return v / np.linalg.norm(v)


def spread_pivots(vectors: DataFrame, size: int) -> np.ndarray:
    """Up to ``PIVOTS`` unit vectors in hash order, leaving out any that is close to one before it.

    ``vectors`` has the columns ``vector``, all of ``size`` components, and ``node``.
    Each turn draws from those that are close to no pivot yet, until none is left.
    """
    points = np.empty((0, size))
    rest = vectors.select("vector", "node")
    while True:
        drawn = rest.orderBy(F.xxhash64("vector"), "node").limit(DRAWN).collect()
        for row in drawn:
            unit = _unit(row["vector"])
            if len(points) < PIVOTS and not (points @ unit >= CLOSE).any():
                points = np.vstack([points, unit])
        if len(drawn) < DRAWN or len(points) == PIVOTS:
            return points
        taken = vectors.sparkSession.sparkContext.broadcast(points)

        def far(batches: Iterator[pa.RecordBatch], taken=taken) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not (taken.value @ _unit(v.as_py()) >= CLOSE).any() for v in batch.column("vector")], pa.bool_()))

        rest = vectors.select("vector", "node").mapInArrow(far, "vector array<double>, node long")


def near_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, least: float = 0.93) -> DataFrame:
    """Group vectors of one label whose cosine is ``least`` or more.

    Returns one row per input row: ``vec_id, n_links`` (other vectors linked to
    it), ``component_id`` (smallest id reachable over links, its own included)
    and ``kept``, whether it is that one. Cosines are computed in double
    precision. Vectors with a null label, and vectors that are null, zero or
    have null or non-finite components, link with nothing; so do vectors of
    different lengths. A row with a null id links with nothing and has no
    component. Other columns are ignored. Nearly all linked pairs are found:
    those of which both vectors have two describing pivots in common.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite, F.lit(False))
    # Equal vectors of a label are one from here on, under their smallest id.
    distinct = rows.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct-vectors")
    size = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    points = spark.sparkContext.broadcast(spread_pivots(distinct.where(F.size("vector") == size), size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, near = [], []
            for vector in batch.column("vector"):
                v = _unit(vector.as_py())
                units.append(v.tobytes())
                close = points.value[:, :len(v)] @ v if len(v) <= size else np.zeros(len(points.value))
                near.append(np.sort(np.argsort(-close, kind="stable")[:DESCRIBING]))
            pairs = [[int(a) * PIVOTS + int(b) for a, b in combinations(x, 2)] or [0] for x in near]
            yield pa.RecordBatch.from_arrays([
                batch.column("label"), batch.column("node"), batch.column("copies"), pa.array(units, pa.binary()),
                pa.array(near, pa.list_(pa.int64())), pa.array(pairs, pa.list_(pa.int64()))],
                ["label", "node", "copies", "unit", "near", "pairs"])

    described = stored(distinct.mapInArrow(
        describe, "label long, node long, copies long, unit binary, near array<long>, pairs array<long>"), "described-vectors")
    length = F.length("unit")
    listed = described.select("label", length.alias("size"), "node", F.explode("pairs").alias("pair"))
    lists = listed.groupBy("label", "size", "pair").agg(F.count("*").alias("listed")).where("listed > 1")
    lists = lists.withColumn("blocks", F.ceil(F.col("listed") / BLOCK).cast("int"))
    members = described.withColumn("size", length).withColumn("pair", F.explode("pairs")).drop("pairs").join(lists, ["label", "size", "pair"])
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = members.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.withColumn("i", F.least("own", "with")).withColumn("j", F.greatest("own", "with")).withColumn(
        "side", (F.col("own") > F.col("with")).cast("int"))

    keys = ["label", "size", "pair", "i", "j"]
    blocks = members.select(*keys, "side", "node", "copies", "unit", "near").repartition(*keys).sortWithinPartitions(*keys)
    found = stored(blocks.mapInArrow(lambda rows: _compare_lists(rows, least), "node long, links long, other long"), "vector-links")
    groups = smallest_reachable(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct.select("label", "vector", "node", "copies").join(counts, "node", "left").join(groups, "node", "left").select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"), F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    own_id = F.coalesce("component", "vec_id")
    joined = rows.withColumn("usable", usable).join(
        nodes, F.col("usable") & (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")), "left")
    return joined.select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), own_id).alias("component_id"), F.coalesce(F.col("vec_id") == own_id, F.lit(True)).alias("kept"))
