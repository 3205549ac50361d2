"""Sessions, energy and load-order checks against a ping-by-ping replay, whatever the size of the chunks."""

import os
from collections import Counter

import pytest

from tests import replay
from voltaic.plans import runs
from voltaic.plans.fleet import FleetTables
from voltaic.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def pings(spark, tables_dir):
    return [r.asDict() for r in read_table(spark, tables_dir, "pings").collect()]


@pytest.fixture(scope="module")
def labelled(pings):
    return replay.label_sessions(pings)


def test_cabin_climate_by_band_equals_the_replay(spark, tables_dir, labelled):
    t = FleetTables.from_dir(spark, tables_dir)
    copies = Counter(r.veh_id for r in t.vehicles.where("engine_type in ('EV', 'PHEV')").collect())
    by_session = {}
    for p in labelled:
        for name in ("oat_c", "heater_w", "ac_kw"):
            by_session.setdefault(p["session_key"], {}).setdefault(name, []).extend([p[name]] * copies[p["veh_id"]] if p[name] is not None else [])
    with_battery = {p["session_key"] for p in labelled if copies[p["veh_id"]]}
    temperature = [sum(v["oat_c"]) / len(v["oat_c"]) if v["oat_c"] else None for k, v in by_session.items() if k in with_battery]
    got = t.hvac.collect()
    assert sum(r.n_sessions for r in got) == len(temperature)
    assert next((r.n_sessions for r in got if r.temp_band.startswith("1.")), 0) == sum(x is not None and x < 0 for x in temperature)


def test_a_trip_that_never_ends_is_rebuilt_like_any_other(spark, tables_dir):
    table = read_table(spark, tables_dir, "recorder_pings")
    plain = replay.summaries(replay.label_sessions([r.asDict() for r in table.collect()]))
    got = {(r.session_key, r.source_file): r.n_pings for r in FleetTables(spark, table).summary.collect() if r.session_key}
    assert got == {k: s["n_pings"] for k, s in plain.items()}


def test_cleaned_pings_equal_the_replay(spark, tables_dir, labelled):
    got = runs.mask_out_of_range(spark, tables_dir)
    expected = {p["load_seq"]: [p[c] for c in got.columns] for p in labelled}
    rows = got.collect()
    assert len(rows) == len(expected) and all(repr(list(r)) == repr(expected[r.load_seq]) for r in rows)


def test_trips_and_bands_add_up_sessions(spark, tables_dir):
    """Sessions per trip and means per temperature band, counted one by one."""
    trips = Counter((r.veh_id, r.trip) for r in runs.session_summary(spark, tables_dir).collect())
    assert {(r.veh_id, r.trip): (r.n_sessions, r.verdict) for r in runs.trip_validation(spark, tables_dir).collect()} == {
        k: (n, "matches_trip" if n == 1 else "trip_split_by_gap") for k, n in trips.items()}
    bands = {}
    for r in runs.session_efficiency(spark, tables_dir).collect():
        if r.distance_km > 0.5 and (r.soc_drop_pct or 0) > 0:
            t = r.avg_oat_c
            bands.setdefault(5 if t is None else 1 + sum(t >= edge for edge in (0, 10, 20, 30)), []).append(r)
    got = {int(r.temp_band[0]): r for r in runs.efficiency_by_temp(spark, tables_dir).collect()}
    assert got.keys() == bands.keys()
    for band, rows in bands.items():
        assert got[band].n_sessions == len(rows)
        for mean, column, digits in (("avg_wh_per_km", "wh_per_km", 1), ("avg_soc_pct_per_km", "soc_pct_per_km", 3), ("avg_distance_km", "distance_km", 2)):
            known = [r[column] for r in rows if r[column] is not None]
            assert got[band][mean] == (pytest.approx(sum(known) / len(known), abs=0.51 * 10**-digits) if known else None)


def test_worst_checks_rank_the_scorecard(spark, tables_dir):
    rates = {}
    for r in runs.quality_scorecard(spark, tables_dir).collect():
        if r.check_category in ("range_violation", "duplicate_key", "out_of_order") and r.flagged_pct is not None:
            rates.setdefault((r.check_category, r.check_name), []).append(r.flagged_pct)
    means = sorted(((-round(sum(v) / len(v), 3), *k) for k, v in rates.items() if sum(v) > 0))[:5]
    got = [(r.check_category, r.check_name, r.pct) for r in runs.worst_checks(spark, tables_dir).collect()]
    assert [g[:2] for g in got] == [m[1:] for m in means] and [g[2] for g in got] == pytest.approx([-m[0] for m in means], abs=0.0011)
