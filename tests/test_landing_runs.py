"""Landing jobs against a plain re-parse of the delivered lines, and the merge laws."""

import datetime
import math
import re

import pandas as pd

from voltaic.plans import runs
from voltaic.schema import CSV_HEADERS, DATA_COLUMN_TYPES, DATA_COLUMNS
from voltaic.sources.tables import read_table

INTEGRAL = re.compile(r"^[+-]?[0-9]+(\.0*)?$")


def _parse(text, kind):
    t = text.strip()
    if t in ("NaN", ""):
        return None
    if kind in ("bigint", "int"):
        return int(t.split(".")[0]) if INTEGRAL.match(t) else None
    if "_" in t:
        return None
    try:
        return float(t)
    except ValueError:
        return None


def _expected_rows(lines: pd.DataFrame) -> dict:
    out = {}
    for path, g in lines.groupby("source_path"):
        g = g.sort_values("line_no")
        header = [h.strip() for h in g.iloc[0]["line"].rstrip("\r").split(",")]
        for line_no, line in zip(g["line_no"].iloc[1:], g["line"].iloc[1:]):
            line = line[:-1] if line.endswith("\r") else line
            if line == "":
                continue
            fields = line.split(",")
            if len(fields) != len(header):
                continue
            byname = dict(zip(header, fields))
            vals = []
            for (name, dtype), h in zip(DATA_COLUMN_TYPES, CSV_HEADERS):
                vals.append(_parse(byname[h], dtype.simpleString()) if h in byname else None)
            out[(path, int(line_no))] = vals
    return out


def _eq(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def test_landing_equals_plain_parse(spark, sf_dir):
    lines = read_table(spark, sf_dir, "ping_lines").toPandas()
    want = _expected_rows(lines)
    got = {(r.source_path, r.line_no): [r[c] for c in DATA_COLUMNS] for r in runs.land_weekly_logs(spark, sf_dir).collect()}
    assert set(got) == set(want)
    bad = [k for k in want if not all(_eq(a, b) for a, b in zip(got[k], want[k]))]
    assert not bad, (bad[:3], [(got[k], want[k]) for k in bad[:1]])


def test_reject_accounting_adds_up(spark, sf_dir):
    acc = runs.reject_accounting(spark, sf_dir).toPandas()
    lines = read_table(spark, sf_dir, "ping_lines").groupBy("source_path").count().toPandas()
    merged = acc.merge(lines, on="source_path")
    assert (merged["n_lines"] == merged["count"]).all()
    assert (merged["n_rejects"] == (merged["n_lines"] - 1 - merged["n_rows"]).clip(lower=0)).all()


def test_dev_sample_is_a_prefix_subset(spark, sf_dir):
    sample = runs.dev_sample_landing(spark, sf_dir)
    full = runs.land_weekly_logs(spark, sf_dir)
    paths = sorted(r[0] for r in full.select("source_path").distinct().collect())
    assert sorted(r[0] for r in sample.select("source_path").distinct().collect()) == paths[:3]
    keys = ["source_path", "line_no"]
    assert sample.select(*keys).exceptAll(full.select(*keys)).count() == 0
