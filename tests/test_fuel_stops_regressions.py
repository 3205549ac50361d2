"""Fuel use, stops between trips and quality regressions against plain Python."""

import math
import os
from collections import defaultdict
from statistics import mean, median

import pytest

from tests import replay
from voltaic.plans import runs
from voltaic.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def labelled(spark, tables_dir):
    return replay.label_sessions([r.asDict() for r in read_table(spark, tables_dir, "pings").collect()])


def finite(x):
    return x is not None and math.isfinite(x)


def close(values):
    return tuple(pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v for v in values)


def flow(p):
    if p["fuel_rate_lph"] is not None and 0 <= p["fuel_rate_lph"] <= 100:
        return p["fuel_rate_lph"]
    if finite(p["maf_g_s"]) and p["maf_g_s"] >= 0:
        trims = sum(p[c] for c in ("stft_b1", "ltft_b1") if finite(p[c]))
        return p["maf_g_s"] * 3600 / (14.7 * 745) * (1 + trims / 100)
    return None


def test_fuel_use_equals_the_replay(spark, tables_dir, labelled):
    types = defaultdict(set)
    for r in runs.vehicle_dimension(spark, tables_dir).where("engine_type is not null").collect():
        types[r.veh_id].add(r.engine_type)
    km = defaultdict(float)
    for r in runs.session_path_distance(spark, tables_dir).collect():
        km[r.session_key] += r.distance_km
    sessions = defaultdict(list)
    for p in labelled:
        if p["session_key"] is not None:
            sessions[p["session_key"]].append(p)
    groups = defaultdict(list)
    for key, pings in sessions.items():
        flows = [(flow(p), p["dt_ms"]) for p in pings]
        if km[key] > 0.5 and any(f is not None for f, _ in flows):
            litres = sum(f * dt / 3.6e6 for f, dt in flows if f is not None and dt is not None)
            oat = [p["oat_c"] for p in pings if p["oat_c"] is not None]
            t = mean(oat) if oat and all(map(math.isfinite, oat)) else 99
            band = next((b for edge, b in ((0, "1. < 0C"), (10, "2. 0-10C"), (20, "3. 10-20C"), (30, "4. 20-30C")) if t < edge), "5. 30C+")
            for kind in types[pings[0]["veh_id"]] or {"UNKNOWN"}:
                groups[kind, band].append((litres, km[key]))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in runs.fuel_use_by_temp(spark, tables_dir).collect()}
    assert groups and got == {k: close((len(v), sum(x for x, _ in v), sum(d for _, d in v), mean(100 * x / d for x, d in v))) for k, v in groups.items()}


def test_stops_equal_the_replay(spark, tables_dir, labelled):
    sizes = defaultdict(list)
    for r in read_table(spark, tables_dir, "fleet_phev_ev").collect():
        sizes[r.veh_id] += [r.battery_kwh] if finite(r.battery_kwh) else []
    trips = defaultdict(list)
    for p in labelled:
        if p["veh_id"] in sizes and p["veh_id"] is not None and p["trip"] is not None and p["ts_ms"] is not None:
            trips[p["veh_id"], p["trip"]].append(p)
    by_vehicle = defaultdict(list)
    for (vehicle, trip), pings in trips.items():
        pings.sort(key=lambda p: p["ts_ms"])
        read = [(p["day_num"], p["hv_soc_pct"]) for p in pings if p["hv_soc_pct"] is not None and finite(p["day_num"])]
        places = [(p["lat"], p["lon"]) for p in pings if None not in (p["lat"], p["lon"])] or [(None, None)]
        if read:
            by_vehicle[vehicle].append((read[0][0], trip, read[0], read[-1], places[-1]))
    expected = {}
    for vehicle, rows in by_vehicle.items():
        rows.sort(key=lambda r: r[:2])
        for (_, trip, _, (day, soc), place), (_, after, (to_day, to_soc), _, _) in zip(rows, rows[1:]):
            if to_day > day:
                kwh = (to_soc - soc) / 100 * max(sizes[vehicle]) if sizes[vehicle] else None
                expected[vehicle, trip] = close((after, day, to_day, 24 * (to_day - day), to_soc - soc, kwh, *place))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in runs.parking_stops(spark, tables_dir).collect()}
    assert expected and got == expected


def regressions(rows):
    """From ``(file, category, name, week, value)``, what the weeks before say about each value."""
    out = {}
    for file, *check, week, value in rows:
        before = [v for _, *c, w, v in rows if c == check and 7 <= (week - w).days <= 56]
        base = median(before) if before else None
        spread = median(abs(v - base) for v in before) if before else None
        worse = len(before) >= 4 and value - base - 5 * spread - 0.1 > 1e-9
        out[(file, *check)] = (week, value, len(before), base, spread, worse)
    return out


def test_regressions_equal_a_plain_comparison(spark, tables_dir):
    weeks = {r.source_file: r.week for r in runs.weekly_volume(spark, tables_dir).collect()}
    values = defaultdict(list)
    for r in runs.quality_scorecard(spark, tables_dir).where("metric_value is not null").collect():
        if weeks[r.source_file]:
            values[r.source_file, r.check_category, r.check_name].append(r.metric_value)
    expected = regressions([(*k, weeks[k[0]], max(v)) for k, v in values.items()])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in runs.quality_regressions(spark, tables_dir).collect()}
    assert got == {k: close(v) for k, v in expected.items()}
