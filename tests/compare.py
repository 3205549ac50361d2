"""Row-set comparison of a Spark result with a DuckDB query stating the expected result over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["pings", "ping_lines", "fleet_ice_hev", "fleet_phev_ev", "dq_rules"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", v)
    if isinstance(v, bool):
        return ("3bool", v)
    if isinstance(v, int):
        return ("2num", float(v))
    if hasattr(v, "isoformat"):
        return ("4time", str(pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)))
    if isinstance(v, (list, tuple)):
        return ("5list", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return ("5list", tuple(_norm(x) for x in v.tolist()))
    if v is pd.NaT:
        return ("0null",)
    return ("6str", str(v))


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "2num":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "5list":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return a == b


def rows_of(records) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in records)


def diff_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> str | None:
    """None when equal as multisets (floats within ``rel``), else a description of the difference."""
    cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()])
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    raw = res.fetchall()
    if [c.lower() for c in names] != [c.lower() for c in cols]:
        return f"columns differ: spark {cols} vs sql {names}"
    want = rows_of(raw)
    if len(got) != len(want):
        return f"row count {len(got)} vs {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b, rel) for a, b in zip(g, w))]
    if bad:
        return f"{len(bad)} rows differ, first: {bad[0]}"
    return None
