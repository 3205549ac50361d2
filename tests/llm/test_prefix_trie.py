"""The trie of conversations against one built from every beginning of every conversation."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest

from voltaic.llm import runs

SCHEMA = "conv_id long, turn int, role string, text string, seq_id int"


def brute(rows):
    """All nodes with their values, from the rows of a table of conversations."""
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(x)] for c, x in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, x in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        full = tuple(own.get(c - c % 100, [])[:h] + x[h:])
        for d in range(len(full) + 1):
            members[full[:d]].append(c)
        ends[full].append(c)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = sum(len(n) == len(node) + 1 for n in below)
        leaves = sum(not any(m[:len(n)] == n and len(m) > len(n) for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children, leaves, saved, digest))
    return out, len(members)


@pytest.mark.parametrize("ranges", ["one", "several"])
def test_equals_all_beginnings(spark, tmp_path, ranges):
    """Also when conversations with one beginning, or wholly equal ones, lie in several ranges."""
    rng = np.random.default_rng(13)
    # Made-up chat turns, some without a number, role or text.
    said = ["hi", "hello", "", None, "what is Spark?", "grüezi", "an engine"]
    rows = []
    for conv in [*range(0, 60), *range(100, 130), *range(205, 230), 1000, 10101]:
        same = conv % 3 == 0
        for turn in range(3 if same else int(rng.integers(1, 9))):
            word = said[turn] if same else said[rng.integers(len(said))]
            rows.append((conv, turn if turn or same else None, ["user", None, "assistant"][turn % 3], word, 0))
    rows += [rows[5], rows[5], (None, 1, "user", "nobody's", 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    frame.write.parquet(str(tmp_path / "conversations.parquet"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", ranges == "one")
    try:
        got = [tuple(r) for r in runs.conversation_trie(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected, n = brute(rows)
    assert len(got) == n and set(got) == expected


def test_no_conversations(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "conversations.parquet"))
    assert runs.conversation_trie(spark, str(tmp_path)).count() == 0
