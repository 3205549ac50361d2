"""Queries whose result SQL cannot state exactly, checked against brute-force versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltaic.functions.bands import temp_band
from voltaic.operators import reports
from voltaic.plans import runs
from voltaic.plans.fleet import FleetTables
from voltaic.plans.jobs import rerun_layer
from voltaic.plans.layers import MissingInput, TableStore
from voltaic.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, sf_dir):
    return FleetTables.from_dir(spark, sf_dir)


def test_position_sample_draws_distinct_eligible_pings(spark, tables):
    bronze = tables.bronze
    eligible = bronze.filter(
        F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180) & ~F.isnan("lat") & ~F.isnan("lon")
    )
    n_eligible = eligible.count()
    n = 500
    a = reports.position_sample(bronze, n=n, seed=7).collect()
    b = reports.position_sample(bronze, n=n, seed=7).collect()
    c = reports.position_sample(bronze, n=n, seed=8).collect()
    assert len(a) == min(n, n_eligible)
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)
    pool = {}
    for r in eligible.select("lon", "lat").collect():
        pool[(r.lon, r.lat)] = pool.get((r.lon, r.lat), 0) + 1
    used = {}
    for r in a:
        used[(r.lon, r.lat)] = used.get((r.lon, r.lat), 0) + 1
    assert all(pool.get(k, 0) >= v for k, v in used.items())
    everything = reports.position_sample(bronze, n=n_eligible + 10, seed=7).count()
    assert everything == n_eligible


def test_position_sample_is_uniform_over_load_order(spark, tables):
    # Half of the eligible pings by load position should hold about half of the sample.
    bronze = tables.bronze.filter(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    median = bronze.approxQuantile("load_seq", [0.5], 0.0)[0]
    early = bronze.filter(F.col("load_seq") <= median)
    n = 2000
    sample = reports.position_sample(bronze, n=n, seed=3)
    hits = sample.join(early.select("lon", "lat").distinct(), ["lon", "lat"], "left_semi").count()
    assert abs(hits / n - early.count() / bronze.count()) < 0.08


def test_layer_rerun_fails_on_missing_input(spark, tables, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(MissingInput):
        rerun_layer(store, "energy", tables.vehicles, tables.rules)
    with pytest.raises(MissingInput):
        rerun_layer(store, "export", tables.vehicles, tables.rules)
    assert not (tmp_path / "store").exists() or not any((tmp_path / "store").iterdir())


def test_layer_rerun_equals_full_run(spark, tables, tmp_path):
    from voltaic.plans import layers

    store = TableStore(spark, str(tmp_path / "store"))
    layers.quality_layer(store, tables.rules, bronze=tables.bronze)
    layers.sessionize_layer(store, bronze=tables.bronze)
    first = layers.battery_gold_layer(store, tables.vehicles).collect()
    again = rerun_layer(store, "energy", tables.vehicles, tables.rules).collect()
    assert first == again
    card = store.read("pipeline_health")
    assert card.exceptAll(tables.scorecard).count() == 0 and tables.scorecard.exceptAll(card).count() == 0


def test_cross_file_payload_comparison_edge_cases(spark):
    from voltaic.operators.ingest import cross_file_duplicates
    from voltaic.schema import BRONZE_COLUMNS, bronze_schema

    nan = float("nan")

    def ping(seq, file, trip, speed, oat):
        r = dict.fromkeys(BRONZE_COLUMNS)
        r.update(load_seq=seq, source_file=file, veh_id=1, trip=trip, ts_ms=0, speed_kmh=speed, oat_c=oat)
        return tuple(r[c] for c in BRONZE_COLUMNS)

    rows = [
        ping(1, "a", 1, nan, 1.0), ping(2, "b", 1, nan, 1.0),  # NaN equals NaN: same payload
        ping(3, "a", 2, None, 1.0), ping(4, "b", 2, 5.0, 1.0),  # NULL against a value: differs
        ping(5, "b", 3, 5.0, 1.0), ping(6, "a", 3, 5.0, 2.0),  # another column differs
        ping(7, "a", 4, 5.0, 1.0), ping(8, "a", 4, 6.0, 1.0),  # one file only: not listed
    ]
    got = {r.trip: (r.payload_differs, r.first_file, r.n_rows, r.n_files)
           for r in cross_file_duplicates(spark.createDataFrame(rows, bronze_schema())).collect()}
    assert got == {1: (False, "a", 2, 2), 2: (True, "a", 2, 2), 3: (True, "b", 2, 2)}


def test_configured_rules_ignore_files_and_repeated_rules(spark, sf_dir, tmp_path):
    """The same pings dealt over other files, and every rule given twice, change nothing."""
    moved = str(tmp_path)
    for name in ("pings", "fleet_ice_hev", "fleet_phev_ev", "dq_rules"):
        table = read_table(spark, sf_dir, name)
        table = table.withColumn("source_file", F.concat(F.lit("F"), F.col("load_seq") % 7)) if name == "pings" else table
        (table.unionByName(table) if name == "dq_rules" else table).write.parquet(f"{moved}/{name}.parquet")
    rows = runs.efficiency_by_configured_rules(spark, sf_dir).collect()
    assert rows and runs.efficiency_by_configured_rules(spark, moved).collect() == rows
