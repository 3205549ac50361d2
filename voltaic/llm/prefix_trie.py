"""The trie of all sequences of a table: which beginnings they share, and how often.

Sequences are put in order, so that those with a common beginning stand side by
side. The length of the beginning that two neighbours share is an edge between
them. Edges are taken from the longest to the shortest and join their
neighbours in a union-find forest: each joint is a node where sequences part,
and between two joints every length is a node with the same members.

Each range of the order is worked on by a task of its own. Only nodes at its
edges can reach into the next range; all that is kept of them is a row of
partial sums, and these rows are added up across ranges. So a beginning that a
third of all sequences share is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.storage import stored
from voltaic.llm.words import mix
from voltaic.runtime import bounded_broadcast, checkpoint_root

_STEP = "struct<code: long, code2: long, size: long>"
_BASES = (0x5851F42D4C957F2D, 0x2545F4914F6CDD1D)
_NODE = "key long, key2 long, depth long, seq_id long, n_seqs long, n_children long, n_leaves long, saved long"
_PLACE = "part long, is_open boolean, parent_key long, parent_key2 long, parent_seq long, parent_open boolean"


def step(parts: list[Column], size: Column) -> Column:
    """One element of a sequence: a 128-bit code of ``parts``, and what sharing it saves."""
    return F.struct(F.xxhash64(*parts).alias("code"), F.xxhash64(F.lit(1), *parts).alias("code2"), size.cast("long").alias("size"))


def shared_lengths(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many leading rows of ``codes`` each sequence shares with the one before it; the first shares -1."""
    size = np.diff(first)
    out = np.full(len(size), -1)
    out[1:] = 0
    alive, depth = np.arange(1, len(size)), 0
    while len(alive):
        alive = alive[np.minimum(size[alive], size[alive - 1]) > depth]
        alive = alive[(codes[first[alive] + depth] == codes[first[alive - 1] + depth]).all(1)]
        depth += 1
        out[alive] = depth
    return out


class _Forest:
    """Union-find over neighbours; a component is a run of rows that share their first ``top`` elements."""

    def __init__(self, ids: np.ndarray, size: np.ndarray, shared: np.ndarray, saved: np.ndarray, leaf: np.ndarray):
        n = len(ids)
        self.root = list(range(n))
        self.first, self.last, self.top = list(range(n)), list(range(n)), size.tolist()
        self.low_id, self.leaves = ids.tolist(), leaf.astype(int).tolist()
        self.saved, self.kids, self.below = [0] * n, [0] * n, [[] for _ in range(n)]
        self.chains: list[list[int]] = []
        for k in (np.argsort(-shared[1:], kind="stable") + 1).tolist():
            self._join(k, int(shared[k]), int(saved[k]), int(size[k]) > shared[k])
        self._close(self._find(0), -1)

    def _find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = i = self.root[self.root[i]]
        return i

    def _close(self, c: int, depth: int) -> None:
        """Note the nodes of a component that are deeper than ``depth``; all of them have the same members."""
        if self.top[c] > depth:
            for child in self.below[c]:
                self.chains[child][-1] = len(self.chains)
            self.chains.append([self.first[c], self.last[c], depth + 1, self.top[c], self.low_id[c], self.saved[c], self.kids[c], self.leaves[c], -1])
            self.below[c], self.kids[c], self.top[c] = [len(self.chains) - 1], 0, depth

    def _join(self, k: int, depth: int, saved: int, parts: bool) -> None:
        a, b = self._find(k - 1), self._find(k)
        self._close(a, depth)
        self._close(b, depth)
        if len(self.below[a]) < len(self.below[b]):
            a, b = b, a
        self.root[b] = a
        self.first[a], self.last[a] = min(self.first[a], self.first[b]), max(self.last[a], self.last[b])
        self.low_id[a] = min(self.low_id[a], self.low_id[b])
        self.leaves[a] += self.leaves[b]
        self.saved[a] += self.saved[b] + saved
        self.kids[a] += self.kids[b] + parts
        self.below[a] += self.below[b]


def nodes_of_range(part: int, ids: np.ndarray, steps: np.ndarray, first: np.ndarray, before: bool, after: bool) -> pa.RecordBatch:
    """All nodes of a range of ordered sequences, those that may go on in other ranges as partial sums.

    ``steps`` has a row ``code, code2, size`` for each element. ``before`` and
    ``after`` tell whether the first and the last sequence belong to the ranges
    around this one.
    """
    length = np.diff(first)
    shared = shared_lengths(steps[:, :2], first)
    own = slice(int(before), len(ids) - int(after))
    next_shared = np.append(shared[1:], -1)[own]
    sizes = np.concatenate([[0], np.cumsum(steps[:, 2])])
    saved = np.where(shared > 0, sizes[first[:-1] + np.maximum(shared, 0)] - sizes[first[:-1]], 0)[own]
    ids, length, begin, shared = ids[own], length[own], first[:-1][own], shared[own]
    forest = _Forest(ids, length, shared, saved, next_shared < length)
    head, tail, low, top, seq, inner, kids, leaves, above = np.array(forest.chains, np.int64).T

    # Keys of all beginnings: sums weighted by place, so each follows from the one before.
    place = np.arange(len(steps)) - np.repeat(first[:-1], np.diff(first))
    keys = []
    for column, base in enumerate(_BASES):
        power = np.full(int(place.max(initial=0)) + 1, base, np.uint64)
        sums = np.zeros(len(steps) + 1, np.uint64)
        np.cumsum(mix(np.ascontiguousarray(steps[:, column]).view(np.uint64)) * np.multiply.accumulate(power)[place], out=sums[1:])
        keys.append(lambda row, depth, sums=sums: mix(sums[begin[row] + depth] - sums[begin[row]] + depth.astype(np.uint64)).view(np.int64))

    chain = np.repeat(np.arange(len(head)), top - low + 1)
    depth = np.arange(len(chain)) - np.repeat(np.cumsum(top - low + 1) - (top - low + 1), top - low + 1) + low[chain]
    one, last, at_top = head[chain], tail[chain], depth == top[chain]

    def is_open(one, last, depth):
        return ((one == 0) & (shared[0] >= depth)) | ((last == len(ids) - 1) & (next_shared[-1] >= depth))

    # The edge that joins a range to the one before it counts for the nodes that it runs through.
    joined = shared[one] >= depth
    n = last - one + 1
    above_size = np.where(depth > 0, sizes[begin[one] + np.maximum(depth - 1, 0)] - sizes[begin[one]], 0)
    savings = inner[chain] + joined * saved[one] - (n - 1 + joined) * above_size
    children = np.where(at_top, kids[chain], 0) + ((shared[one] <= depth) & (length[one] > depth))
    up = np.where(depth > low[chain], chain, above[chain])
    parent = np.maximum(depth - 1, 0)

    same = np.append((shared[1:] == length[1:]) & (length[1:] == length[:-1]), False)
    run_end = np.flatnonzero(~same)
    stop = run_end[np.searchsorted(run_end, one)] + 1
    open_ = is_open(one, last, depth)
    ends = [",".join(map(str, ids[i:j].tolist())).encode() if e else b"" for i, j, e in zip(one.tolist(), stop.tolist(), (at_top & (length[one] == depth)).tolist())]
    columns = {
        "key": keys[0](one, depth), "key2": keys[1](one, depth), "depth": depth, "seq_id": seq[chain], "n_seqs": n,
        "n_children": children, "n_leaves": leaves[chain], "saved": savings, "part": np.full(len(n), part), "is_open": open_,
        "parent_key": keys[0](one, parent), "parent_key2": keys[1](one, parent),
        "parent_seq": pa.array(seq[up], mask=depth == 0), "parent_open": is_open(head[up], tail[up], depth - 1) & (depth > 0),
        # Ids of sequences that end here: a digest, or the ids themselves where others may follow.
        "ends": pa.array([e if o else hashlib.sha256(e).digest() for e, o in zip(ends, open_.tolist())], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(columns)


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each range; its rows arrive in order, in one or more batches."""
    pieces = (batch.slice(i, n) for batch in batches for i, n in _runs(batch.column("part").to_numpy()))
    for part, rows in groupby(pieces, lambda b: b.column("part")[0].as_py()):
        table = pa.Table.from_batches(list(rows)).combine_chunks()
        place, steps = table["place"].to_numpy(), table["steps"].combine_chunks()
        first = np.concatenate([[0], np.cumsum(steps.value_lengths().to_numpy())])
        flat = steps.flatten()
        columns = np.stack([flat.field(k).to_numpy() for k in ("code", "code2", "size")], 1) if len(flat) else np.zeros((0, 3), np.int64)
        yield nodes_of_range(part, table["seq_id"].to_numpy(), columns, first, place[0] < 0, place[-1] > 0)


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    at = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])) if len(values) else np.zeros(1, int)
    return list(zip(at[:-1].tolist(), np.diff(at).tolist()))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes whose partial sums arrive in the order of their ranges."""
    rows = ((batch.schema, r) for batch in batches for r in batch.to_pylist())
    for _, parts in groupby(rows, lambda x: (x[1]["depth"], x[1]["key"], x[1]["key2"])):
        total, digest, some = None, hashlib.sha256(), False
        for schema, r in parts:
            if r["ends"]:
                digest.update(b"," * some + r["ends"])
                some = True
            if total is None:
                total = r
                continue
            total["seq_id"] = min(total["seq_id"], r["seq_id"])
            for name in ("n_seqs", "n_children", "n_leaves", "saved"):
                total[name] += r[name]
        yield pa.RecordBatch.from_pylist([total | {"ends": digest.digest()}], schema)


def _in_ranges(sequences: DataFrame) -> DataFrame:
    """Ordered sequences with their range, and in each range its neighbours at both ends."""
    ordered = sequences.repartitionByRange("steps", "seq_id").withColumn("part", F.spark_partition_id().cast("long"))
    ordered = stored(ordered.withColumn("place", F.lit(0)), "ordered-sequences")
    row = F.struct("steps", "seq_id")
    ends = ordered.groupBy("part").agg(F.min(row).alias("first"), F.max(row).alias("last"))  # one row for each range
    near = Window.orderBy("part")
    ends = ends.select("part", F.lag("last").over(near).alias("before"), F.lead("first").over(near).alias("after"))
    around = [ends.where(f"{c} is not null").select(f"{c}.seq_id", f"{c}.steps", "part", F.lit(p).alias("place")) for c, p in (("before", -1), ("after", 1))]
    rows = ordered.select("seq_id", "steps", "part", "place").unionByName(around[0]).unionByName(around[1])
    return rows.repartition("part").sortWithinPartitions("part", "place", "steps", "seq_id")


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """Every distinct beginning of the sequences, from the empty one to whole sequences.

    ``sequences`` has ``seq_id`` (whole numbers, each once) and ``steps``, an array
    of :func:`step`. Returns for each beginning: ``seq_id``, the smallest of the
    sequences that begin so; ``depth``, its length; ``parent_seq``, the ``seq_id``
    of the beginning that is one shorter; ``n_seqs``; ``n_children``, the ways it
    goes on; ``n_leaves``, beginnings below it (or itself) that don't go on;
    ``saved``, the size of all elements from its last one on that need not be kept
    twice; ``ends``, a SHA-256 digest of the ids of sequences that end here, joined
    by commas in ascending order. A table without sequences has no beginnings.

    A sequence must fit into the memory of a task, at 24 bytes for an element.
    """
    checkpoint_root(sequences.sparkSession)
    schema = f"{_NODE}, {_PLACE}, ends binary"
    found = stored(_in_ranges(sequences.select("seq_id", "steps")).mapInArrow(_ranges, schema), "trie-nodes")
    partial = found.where("is_open").repartition("key", "key2").sortWithinPartitions("depth", "key", "key2", "part")
    whole = stored(partial.mapInArrow(_merged, schema), "trie-joints")
    nodes = found.where("not is_open").unionByName(whole)
    # Only nodes at the edges of ranges have parts elsewhere: at most two sequences' length for each range.
    parents = bounded_broadcast(whole.select(F.col("key").alias("parent_key"), F.col("key2").alias("parent_key2"), F.col("seq_id").alias("_seq")))
    below = nodes.where("parent_open").join(parents, ["parent_key", "parent_key2"]).withColumn("parent_seq", F.col("_seq")).drop("_seq")
    return nodes.where("not parent_open").unionByName(below).select(
        "seq_id", "depth", "parent_seq", "n_seqs", "n_children", "n_leaves", "saved", "ends")
