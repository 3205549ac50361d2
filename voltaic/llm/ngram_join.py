"""Similarity join of documents by the Jaccard similarity of their word n-grams.

The n-grams of the corpus get one global order, rare ones first. Cutting that
order into fragments partitions every document vertically: overlaps of a pair
are counted fragment by fragment and summed per pair.

Only pairs that share one of their first (rarest) n-grams can be similar
enough, so these are the candidates. Most rare n-grams occur in one document
only. Packed fingerprints of a few bytes find the others, and no more than
those are looked at again. Every list of documents that share an n-gram has a
centre, the same one for most lists of a group of near copies. All documents
are compared with their centres first, which joins such a group at once; what
is left are pairs between different components.

Where very many documents share an n-gram, comparing all of them would grow
with the square of their number. They are compared with the centre only. Two documents that are
both linked to the centre are in one component whatever their own similarity.
Any other linked pair must share an n-gram in which both differ from the
centre, so the search goes on among these few differences, again with a centre
for each long list. A list whose documents have come to lie in one component,
but for a few, has few pairs left and is decided at once. No link between
components is lost. Should a further search have to compare over half as many
documents with centres as the one before, its lists are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.components import smallest_reachable
from voltaic.llm.storage import small_slices, stored
from voltaic.llm.words import mix, shingle_sets
from voltaic.runtime import bounded_broadcast, checkpoint_root

#: The order of n-grams follows document counts kept in this many (a power of two) hashed counters.
COUNTER_BITS = 18
#: Parts into which the order of n-grams is cut.
FRAGMENTS = 8
#: A list of documents sharing an n-gram is compared pair by pair if it has no more than half this many pairs for each document.
SHORT_LIST = 100
#: Most documents whose ids are sent to all executors to pick their texts; more are joined by a shuffle.
PICKED_IDS = 500_000

#: What documents of a list have in common.
SHARED = ["context", "context_key", "gram"]
#: Fewest 64-bit words of the parity sketch that rules out pairs before their sets are compared.
SKETCH_WORDS = 32
#: With how many others a document is compared in each turn; the last turn, 0, compares all that are left.
TURNS = (1, 50, 0)
#: Context of the first search, over all documents.
WHOLE = -(1 << 62)
#: About how many n-grams are searched for shared ones at once, and into how many parts they are cut at least.
SEARCHED_AT_ONCE = 1 << 19
FEWEST_PARTS = 64

_COUNTER_BLOCKS = 64
_SUMMED_AT_ONCE = 128


def _count_ngrams(docs: DataFrame, width: int) -> np.ndarray:
    """In how many documents the n-grams of each hashed counter occur, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in small_slices(batches, "text"):
            grams = np.concatenate(shingle_sets(batch.column("text"), width))
            total += np.bincount((grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        blocks = [x.tobytes() for x in total.reshape(_COUNTER_BLOCKS, -1)]
        part = [TaskContext.get().partitionId()] * _COUNTER_BLOCKS
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(_COUNTER_BLOCKS), pa.int64()), pa.array(part, pa.int64()), pa.array(blocks, pa.binary())],
            ["block", "part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros((1 << COUNTER_BITS) // _COUNTER_BLOCKS, np.int64)
        for x in table["counts"]:
            total += np.frombuffer(x.as_py(), np.int64)
        return table.slice(0, 1).set_column(2, "counts", pa.array([total.tobytes()], pa.binary()))

    schema = "block long, part long, counts binary"
    left = docs.rdd.getNumPartitions()
    counts = docs.select("text").mapInArrow(count, schema)
    while True:  # a tree of sums: no task adds more than a fixed number of partial counts
        counts = counts.withColumn("part", F.floor(F.col("part") / _SUMMED_AT_ONCE)).groupBy("block", "part").applyInArrow(add, schema)
        left = -(-left // _SUMMED_AT_ONCE)
        if left <= 1:
            break
    out = np.zeros((_COUNTER_BLOCKS, (1 << COUNTER_BITS) // _COUNTER_BLOCKS), np.int64)
    for row in counts.collect():  # a fixed number of rows of a fixed size
        out[row.block] += np.frombuffer(row.counts, np.int64)
    return out.ravel()


class _Order:
    """The global order: n-grams as integers that grow with their counter's document count."""

    def __init__(self, counts: np.ndarray):
        by_count = np.argsort(counts, kind="stable")
        self.rank = np.empty(len(counts), np.uint64)
        self.rank[by_count] = np.arange(len(counts), dtype=np.uint64)
        mass = np.cumsum(counts[by_count])
        cuts = np.searchsorted(mass, mass[-1] * np.arange(1, FRAGMENTS) / FRAGMENTS)
        self.cuts = (cuts.astype(np.int64) << (63 - COUNTER_BITS))

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        low = np.uint64(63 - COUNTER_BITS)
        rank = self.rank[(grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
        code = (rank << low) | ((grams & np.uint64((1 << (64 - COUNTER_BITS)) - 1)) >> np.uint64(1))
        return np.sort(code.astype(np.int64))


def _set_key(codes: np.ndarray) -> int:
    return int(mix(codes.view(np.uint64)).sum(dtype=np.uint64).astype(np.int64)) if len(codes) else 0


def _second_key(codes: np.ndarray) -> int:
    return int(mix(codes.view(np.uint64) ^ np.uint64(0x6A09E667F3BCC909)).sum(dtype=np.uint64).astype(np.int64)) if len(codes) else 0


def _sketch(codes: np.ndarray) -> np.ndarray:
    """For each of a number of classes, whether the set has an odd number of n-grams in it.

    A difference between two sets changes one class, so their sketches never
    differ in more bits than the sets have differences. There are at least two
    classes for each n-gram, as a full sketch would rule out nothing. Their
    number is a power of two, so a larger sketch folds to the size of a smaller one.
    """
    classes = max(64 * SKETCH_WORDS, 1 << (2 * len(codes)).bit_length())
    odd = np.bincount(codes & (classes - 1), minlength=classes) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profiles(docs: DataFrame, width: int, percent: int, order) -> DataFrame:
    """Per document: a number for its row, size of its set, two hashes of the set, its rarest n-grams and its sketch."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in small_slices(batches, "text"):
            sets = [order.value(x) for x in shingle_sets(batch.column("text"), width)]
            # A partner misses at most n - ceil(percent/100 * n) n-grams, so it has one of the next.
            rare = [x[:len(x) + percent * len(x) // -100 + 1] if len(x) else x for x in sets]
            row += len(sets)
            yield pa.RecordBatch.from_arrays([
                pa.array(range(row - len(sets), row), pa.int64()), batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(map(_set_key, sets), pa.int64()),
                pa.array(map(_second_key, sets), pa.int64()), pa.array(rare, pa.list_(pa.int64())),
                pa.array(map(_sketch, sets), pa.list_(pa.int64()))],
                ["row", "doc_id", "n", "k1", "k2", "rare", "sketch"])

    return docs.mapInArrow(profile, "row long, doc_id long, n long, k1 long, k2 long, rare array<long>, sketch array<long>")


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    """One of the ``profiles`` for each set of n-grams, the one with the smallest id, as ``doc`` and ``key``."""
    filled = profiles.where("doc_id is not null and n > 0")
    repeated = filled.groupBy("k1", "k2").agg(F.min(F.struct("doc_id", "row")).getField("row").alias("first"), F.count("*").alias("times"))
    copies = filled.select("k1", "k2", "row").join(repeated.where("times > 1"), ["k1", "k2"]).where("row != first").select("row")
    # Only the rows to leave out are sent, so the n-grams of the others stay where they are.
    sets = filled.join(bounded_broadcast(stored(copies, "ngram-copies")), "row", "left_anti")
    return sets.withColumnsRenamed({"doc_id": "doc", "k1": "key"})


def _packed(x: np.ndarray) -> bytes:
    """Integers as bytes, the lowest byte of all first: the many zeros of small numbers then compress to nothing."""
    return x.view(np.uint8).reshape(len(x), -1).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _shared_ngrams(sets: DataFrame, parts: int) -> DataFrame:
    """Where each rare n-gram that several sets have stands in them, with the number of these sets and their centre.

    N-grams are told apart by fingerprints of 32 bits in each of ``parts``
    parts. Two that agree by chance only make a pair of documents that is then
    compared in vain.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("rare")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            grams = mix(lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64))
            rows = np.repeat(batch.column("row").to_numpy(zero_copy_only=False), sizes)
            at = np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            part = (grams >> np.uint64(32)).astype(np.int64) & (parts - 1)
            order = np.lexsort((rows, part))
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            found = [(i, order[a:b]) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([
                pa.array([i for i, _ in found], pa.int32()),
                pa.array([grams[x].astype(np.uint32).tobytes() for _, x in found], pa.binary()),
                pa.array([_packed(np.diff(rows[x], prepend=0)) for _, x in found], pa.binary()),
                pa.array([_packed(at[x]) for _, x in found], pa.binary())],
                ["part", "grams", "steps", "places"])

    def search(table: pa.Table) -> pa.Table:
        grams = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["grams"]])
        rows = np.concatenate([np.cumsum(_unpacked(x.as_py(), np.int64)) for x in table["steps"]])
        at = np.concatenate([_unpacked(x.as_py(), np.int64) for x in table["places"]])
        # Ordered by a hash of the row, so that lists with many documents in common have the same centre.
        order = np.lexsort((mix(rows.view(np.uint64)), grams))
        grams, rows, at = grams[order], rows[order], at[order]
        first = np.flatnonzero(np.diff(grams.astype(np.int64), prepend=-1))
        listed = np.diff(first, append=len(grams))
        centre, listed = np.repeat(rows[first], listed), np.repeat(listed, listed)
        shared = listed > 1
        names = grams[shared].astype(np.int64) | table["part"][0].as_py() << 32
        return pa.table({"row": rows[shared], "gram": names, "at": at[shared], "listed": listed[shared], "centre": centre[shared]})

    posted = sets.select("row", "rare").mapInArrow(post, "part int, grams binary, steps binary, places binary")
    return posted.groupBy("part").applyInArrow(search, "row long, gram long, at long, listed long, centre long")


def _fragments(docs: DataFrame, width: int, order) -> DataFrame:
    """The n-gram sets of documents, one row for each fragment of the order. ``row`` tells documents with one id apart."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in small_slices(batches, "text"):
            for doc, grams in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), width)):
                codes = order.value(grams)
                parts = np.split(codes, np.searchsorted(codes, order.value.cuts))
                yield pa.RecordBatch.from_arrays([
                    pa.array([row] * FRAGMENTS, pa.int64()), pa.array([doc] * FRAGMENTS, pa.int64()), pa.array([_set_key(codes)] * FRAGMENTS, pa.int64()),
                    pa.array(range(FRAGMENTS), pa.int32()), pa.array(parts, pa.list_(pa.int64()))],
                    ["row", "doc", "key", "fragment", "grams"])
                row += 1

    return docs.mapInArrow(cut, "row long, doc long, key long, fragment int, grams array<long>")


def _once(fragments: DataFrame) -> DataFrame:
    """The fragments of one row for each id and set. Only numbers are shuffled to find repeated ones, not the sets."""
    rows = fragments.where("fragment = 0").groupBy("doc", "key").agg(F.min("row").alias("first"), F.count("*").alias("times"))
    repeated = stored(rows.where("times > 1").drop("times"), "ngram-repeated")
    if repeated.isEmpty():
        return fragments
    return fragments.join(bounded_broadcast(repeated), ["doc", "key"], "left").where("first is null or row = first").drop("first")


def _beside(pairs: DataFrame, rows: DataFrame, value: str, *more: str) -> DataFrame:
    """``pairs`` with ``left`` and ``right``, the ``value`` that ``rows`` has for their documents, for each of ``more``.

    The pairs are sent to the rows of their first documents, which then move
    once, to the second ones. Rows of documents in no pair stay where they are.
    Too many pairs to send them to all executors are joined by a shuffle.
    """
    if pairs.count() > PICKED_IDS:
        ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "ngram-ids")
        rows = rows.join(bounded_broadcast(ids), "doc", "left_semi")
    else:
        pairs = F.broadcast(pairs)
    seconds = bounded_broadcast(pairs.select(F.col("b").alias("doc"), F.col("kb").alias("key")).distinct(), PICKED_IDS)
    left = rows.select(F.col("doc").alias("a"), F.col("key").alias("ka"), *more, F.col(value).alias("left")).join(pairs, ["a", "ka"])
    right = rows.join(seconds, ["doc", "key"], "left_semi").select(F.col("doc").alias("b"), F.col("key").alias("kb"), *more, F.col(value).alias("right"))
    return left.join(right, ["b", "kb", *more])


def _count_overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add to ``pairs`` the size of the overlap, and for centres the rarest differences.

    Each fragment of a pair is one row, so a pair of long texts spreads over tasks.
    """
    both = _beside(pairs, sets, "grams", "fragment")
    differ = F.array_sort(F.concat(F.array_except("left", "right"), F.array_except("right", "left")))
    partial = both.select(
        *pairs.columns, "fragment", F.size(F.array_intersect("left", "right")).cast("long").alias("common"),
        F.when(F.col("to_centre"), differ).alias("differ"))
    return partial.groupBy(*pairs.columns).agg(
        F.sum("common").alias("common"),
        F.array_sort(F.collect_list(F.when(F.col("to_centre"), F.struct("fragment", "differ")))).alias("parts"))


def _centre_pairs(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each document with the centres of its lists, where their sizes let them be similar enough."""
    pairs = shared.where("row != centre").select("row", "centre").distinct()
    a, b = (sets.selectExpr(f"row {row}", f"doc {x}", f"key k{x}", f"n n{x}") for row, x in (("row", "a"), ("centre", "b")))
    return pairs.join(a, "row").join(b, "centre").where(f"100 * least(na, nb) >= {percent} * greatest(na, nb)").select("a", "ka", "na", "b", "kb", "nb")


def _shared_lists(rows: DataFrame) -> DataFrame:
    """The rows whose n-gram also leads a document of another component in the same context."""
    spread = rows.groupBy(*SHARED).agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return stored(rows.join(spread.where("low != high").select(*SHARED), SHARED, "left_semi"), "ngram-lists")


def _pairs_of(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs that share an n-gram and can still be similar enough by their sizes and its place."""
    a = lists.select(*SHARED, *(F.col(c).alias(f"{c}_a") for c in ("doc", "key", "n", "size", "at", "component")))
    b = lists.select(*SHARED, *(F.col(c).alias(f"{c}_b") for c in ("doc", "key", "n", "size", "at", "component")))
    # The overlap still possible from the shared n-gram on must reach what the similarity asks for.
    enough = (f"2 * {100 + percent} * least(size_a - at_a, size_b - at_b)"
              f" >= {100 + percent} * (size_a + size_b) - {100 - percent} * (n_a + n_b)")
    pairs = a.join(b, SHARED).where(
        f"doc_a < doc_b and component_a != component_b and 100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b) and {enough}")
    return pairs.selectExpr("doc_a a", "key_a ka", "n_a na", "doc_b b", "key_b kb", "n_b nb").distinct()


def _can_be_linked(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs with ``apart``, the differences that their sketches show, without those that show too many."""
    pairs = stored(pairs, "ngram-candidates")
    both = _beside(pairs, sketches, "sketch").withColumn("words", F.least(F.size("left"), F.size("right")))
    left, right = (F.when(F.size(x) == F.col("words"), F.col(x)).otherwise(F.expr(
        f"transform(sequence(0, words - 1), i -> aggregate(sequence(i, size({x}) - 1, words), 0L, (all, j) -> all ^ {x}[j]))")) for x in ("left", "right"))
    apart = F.expr("aggregate(zip_with(left, right, (x, y) -> bit_count(x ^ y)), 0, (total, x) -> total + x)")
    return both.withColumns({"left": left, "right": right}).withColumn("apart", apart).where(
        f"{100 + percent} * apart <= {100 - percent} * (na + nb)").select(*pairs.columns, "apart")


def _join_components(labels: DataFrame, pairs: DataFrame, fragments: DataFrame, linked: Column) -> DataFrame:
    """Component labels after all ``pairs`` are decided.

    A pair within one component needs no comparison. So every document is
    compared with a few others first, the likeliest ones; most others then
    lie in its component. The last turn compares all pairs that are left.
    """
    for turn in TURNS:
        known = labels.select("node", "component")
        own = pairs.join(known.toDF("a", "_a"), "a", "left").join(known.toDF("b", "_b"), "b", "left").where(
            "coalesce(_a, a) != coalesce(_b, b)").select(*pairs.columns)
        by_a, by_b = (F.row_number().over(Window.partitionBy(c).orderBy("apart", "a", "b", "ka", "kb")) for c in ("a", "b"))
        pairs = stored(own.withColumn("turn", F.least(by_a, by_b) if turn else F.lit(0)), "ngram-pairs")
        now = pairs.where(F.col("turn") <= turn).drop("turn")
        if pairs.isEmpty():
            break
        compared = _count_overlaps(now.withColumn("to_centre", F.lit(False)), fragments).where(linked)
        labels = smallest_reachable(known.toDF("a", "b").unionByName(compared.select("a", "b")))
        pairs = pairs.where(F.col("turn") > turn).drop("turn")
    return labels


def _long_lists(lists: DataFrame) -> DataFrame:
    """Lists with too many pairs across components, each with its centre, the first document by a hash of its id."""
    centre = F.min(F.struct(F.xxhash64("doc").alias("order"), "doc", "key", "n")).alias("centre")
    parts = lists.groupBy(*SHARED, "component").agg(F.count("*").alias("part"), centre)
    return parts.groupBy(*SHARED).agg(
        F.sum("part").alias("listed"), F.sum(F.col("part") * F.col("part")).alias("within"), F.min("centre").alias("centre"),
    ).where(F.col("listed") * F.col("listed") - F.col("within") > SHORT_LIST * F.col("listed")).select(*SHARED, "centre")


def _stars(lists: DataFrame, long_lists: DataFrame) -> DataFrame:
    """The documents of long lists with their centre. Lists with the same centre go on together."""
    return lists.join(long_lists, SHARED).where(F.col("doc") != F.col("centre.doc")).selectExpr(
        "doc a", "key ka", "n na", "centre.doc b", "centre.key kb", "centre.n nb", "true to_centre").distinct()


def _with_component(rows: DataFrame, doc: str, labels: DataFrame) -> DataFrame:
    return rows.drop("component").join(labels.toDF(doc, "component"), doc, "left").withColumn("component", F.coalesce("component", doc))


def _differences(compared: DataFrame, percent: int) -> DataFrame:
    """Rows for the next search: documents by the rarest of their differences from a centre."""
    own = f"({100 + percent} * size + {100 - percent} * (nb - na))"
    rows = compared.where("to_centre").selectExpr(
        "b context", "kb context_key", "a doc", "ka key", "na n", "na + nb - 2 * common size", "linked", "component", "nb", "na",
        "flatten(transform(parts, x -> x.differ)) differ")
    # A document linked to the centre needs a partner that isn't, which shares about half its
    # differences; any other one may miss as many as the similarity allows.
    kept = F.when(F.col("linked"), F.expr(f"size - greatest(0, floor({own} / {2 * (100 + percent)}))")).otherwise(
        F.expr(f"floor(n * {100 - percent} / {percent}) + 1"))
    rows = rows.withColumn("kept", kept).where("kept > 0").drop("na", "nb").withColumn("gram", F.explode("differ")).drop("differ")
    # What sets the centre apart is a difference of all the others: rare is what few of them have.
    context = ["context", "context_key"]
    counts = rows.groupBy(*context, "gram").agg(F.count("*").alias("having"))
    rarest = Window.partitionBy(*context, "doc", "key").orderBy("having", "gram")
    rows = rows.join(counts, [*context, "gram"]).withColumn("at", F.row_number().over(rarest) - 1)
    return rows.where("at < kept").select(*context, "doc", "key", "n", "size", "component", "at", "gram")


def similar_groups(docs: DataFrame, id_col: str, text_col: str, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by the Jaccard similarity of their sets of ``width``-word n-grams.

    Two documents are linked when the intersection of their sets has at least
    ``percent`` per cent of the size of the union. Returns one row per input
    row: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the
    smallest id reachable over links. Words are runs of anything but ASCII
    white space, with A-Z as a-z; a text of fewer words has its whole word
    sequence as its only n-gram.

    A null text, or one without words, is linked with nothing. A row with a
    null id is returned with a null component and links nothing. Rows that
    repeat an id are grouped each by its own text. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    counts = _count_ngrams(docs, width)
    order = spark.sparkContext.broadcast(_Order(counts))
    profiles = stored(_profiles(docs, width, percent, order), "ngram-profiles")
    linked = F.expr(f"{100 + percent} * common >= {percent} * (na + nb)")

    def likely(pairs: DataFrame) -> DataFrame:
        return stored(_can_be_linked(pairs, sets.select("doc", "key", "sketch"), percent), "ngram-pairs")

    def fragments_of(pairs: DataFrame) -> DataFrame:
        ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ngram-ids")
        return _once(stored(_fragments(docs.join(bounded_broadcast(ids, PICKED_IDS), "doc_id", "left_semi"), width, order), "ngram-fragments"))

    # Documents with equal sets are one from here on, under their smallest id.
    sets = _distinct_sets(profiles)
    searched = int(counts.sum()) * (100 - percent) // 100
    parts = max(FEWEST_PARTS, 1 << (searched // SEARCHED_AT_ONCE).bit_length())
    shared = stored(_shared_ngrams(sets, parts), "ngram-shared")
    known = bounded_broadcast(sets.select("row", "doc", "key", "n"), PICKED_IDS)
    pairs = likely(_centre_pairs(shared, known, percent))
    labels = smallest_reachable(pairs.select("a", "b").where("false"))
    labels = _join_components(labels, pairs, fragments_of(pairs), linked)

    lists = shared.join(known, "row").select(
        F.lit(WHOLE).cast("long").alias("context"), F.lit(0).cast("long").alias("context_key"), "doc", "key", "n",
        F.col("n").alias("size"), "at", "gram", "listed")
    lists = stored(_with_component(lists, "doc", labels), "ngram-lists")
    long_lists = stored(_long_lists(lists.where(F.col("listed") > SHORT_LIST)), "ngram-long-lists")
    pairs = likely(_pairs_of(lists.join(long_lists, SHARED, "left_anti"), percent))
    stars = stored(_stars(lists, long_lists), "ngram-stars")
    fragments = fragments_of(pairs.select("a", "b").unionByName(stars.select("a", "b")))
    left = None
    while not stars.isEmpty():
        compared = stored(_count_overlaps(stars, fragments).withColumn("linked", linked), "ngram-overlaps")
        labels = smallest_reachable(labels.toDF("a", "b").unionByName(compared.where("linked").select("a", "b")))
        # Many lists now lie in one component but for a few documents, and have few pairs left.
        lists = stored(_with_component(lists.join(long_lists, SHARED, "left_semi"), "doc", labels), "ngram-lists")
        still_long = stored(_long_lists(lists), "ngram-long-lists")
        further = stored(_stars(lists, still_long).select("a", "ka", "b", "kb"), "ngram-further")
        n_left = further.count()
        done = not n_left or left is not None and 2 * n_left > left
        pairs = pairs.unionByName(likely(_pairs_of(lists if done else lists.join(still_long, SHARED, "left_anti"), percent)))
        if done:
            break
        left = n_left
        # Both steps read their input several times. In one plan all of it would run at once, many times over.
        apart = stored(_with_component(compared.join(further, ["a", "ka", "b", "kb"], "left_semi"), "a", labels), "ngram-apart")
        lists = _shared_lists(stored(_differences(apart, percent), "ngram-differences"))
        long_lists = stored(_long_lists(lists), "ngram-long-lists")
        pairs = pairs.unionByName(likely(_pairs_of(lists.join(long_lists, SHARED, "left_anti"), percent)))
        stars = stored(_stars(lists, long_lists), "ngram-stars")
    labels = _join_components(labels, pairs.distinct(), fragments, linked)
    groups = sets.select(F.col("key").alias("k1"), "k2", F.col("doc").alias("node")).join(labels, "node", "left").select(
        "k1", "k2", F.coalesce("component", "node").alias("component"))
    rows = profiles.select("doc_id", "n", "k1", "k2").join(groups, ["k1", "k2"], "left")
    return rows.select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
