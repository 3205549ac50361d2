"""Landing of delivered CSV logs: binding by name, parsing, quarantine, line numbers."""

import os
import zlib

from voltaic.operators import ingest
from voltaic.schema import CSV_HEADERS


def _write(path, lines, crlf=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    end = "\r\n" if crlf else "\n"
    with open(path, "w", newline="") as fh:
        for line in lines:
            fh.write(line + end)


def _row(**vals):
    base = dict.fromkeys(CSV_HEADERS, "NaN")
    base.update(vals)
    return base


def _line(row, headers=CSV_HEADERS):
    return ",".join(row[h] for h in headers)


def test_deliveries_are_checked_against_the_manifest(spark):
    """Made-up deliveries: one of each verdict, and a short one that was sent again whole."""
    sent = {"1/A": ["x", "y"], "2/A": ["x", "y"], "1/B": ["x", "y"], "1/C": ["é"], "1/D": ["x"], "1/E": [None]}
    got = {"1/A": ["x"], "2/A": ["x", "y"], "1/B": ["x"], "1/C": ["e"], "1/F": ["z"]}
    manifest = [(k, len(v), sum(zlib.crc32(x.encode()) for x in v if x)) for k, v in sent.items()] * 2 + [("1/B", None, None)]
    lines = spark.createDataFrame([(k, x) for k, v in got.items() for x in v], "source_path string, line string")
    out = ingest.verify_deliveries(lines, spark.createDataFrame(manifest, "source_path string, sent_lines long, sent_crc long")).collect()
    assert {r.source_path: (r.received_lines, r.sent_lines, r.verdict, r.resend) for r in out} == {
        "1/A": (1, 2, "short", False), "2/A": (2, 2, "intact", False), "1/B": (1, 2, "short", True), "1/C": (1, 1, "altered", True),
        "1/D": (0, 1, "not_received", True), "1/E": (0, 1, "not_received", True), "1/F": (1, None, "unannounced", False)}
