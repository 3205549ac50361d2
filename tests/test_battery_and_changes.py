"""Dropout filling, battery capacity, routes, re-deliveries and publishing against plain Python."""

import math
import os
from collections import defaultdict

import pytest

from tests import replay
from voltaic.operators import filling
from voltaic.plans import runs
from voltaic.plans.fleet import FleetTables
from voltaic.sources.tables import read_table

SIGNALS = ["speed_kmh", "rpm", "oat_c", "hv_soc_pct"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def labelled(spark, tables_dir):
    return replay.label_sessions([r.asDict() for r in read_table(spark, tables_dir, "pings").collect()])


def same(a, b):
    return a == b or (a is not None and b is not None and (math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (a != a and b != b)))


@pytest.mark.parametrize("chunk_ms, gap_ms", [(997, 30_000), (filling.CHUNK_MS, 30_000), (filling.CHUNK_MS, 0)])
def test_short_dropouts_are_filled(spark, tables_dir, labelled, chunk_ms, gap_ms):
    sessions = defaultdict(list)
    for p in labelled:
        if p["ts_ms"] is not None:
            sessions[p["veh_id"], p["trip"], p["session_idx"]].append(p)
    expected = {p["load_seq"]: [p[c] for c in SIGNALS] + [0] for p in labelled}
    for pings in sessions.values():
        for i, c in enumerate(SIGNALS):
            known = [p for p in pings if p[c] is not None]
            for a, b in zip(known, known[1:]):
                if b["ts_ms"] - a["ts_ms"] <= gap_ms:
                    for p in pings[pings.index(a) + 1:pings.index(b)] if pings.index(b) - pings.index(a) > 1 else []:
                        share = (p["ts_ms"] - a["ts_ms"]) / (b["ts_ms"] - a["ts_ms"])
                        expected[p["load_seq"]][i] = a[c] + (b[c] - a[c]) * share
                        expected[p["load_seq"]][-1] += 1
    got = filling.fill_short_dropouts(FleetTables.from_dir(spark, tables_dir).silver, gap_ms, chunk_ms).collect()
    assert len(got) == len(expected)
    for r in got:
        assert all(same(a, b) for a, b in zip([*(r[c] for c in SIGNALS), r.n_filled], expected[r.load_seq])), r
    assert (sum(r.n_filled for r in got) > 0) == (gap_ms > 0)


def plain_sessions(labelled, batteries):
    """Net energy, day, charge used and both places of every battery vehicle's session."""
    out = {}
    for p in labelled:
        if p["session_key"] is None or p["veh_id"] not in batteries:
            continue
        s = out.setdefault(p["session_key"], {"veh": p["veh_id"], "wh": 0.0, "days": [], "charge": [], "places": []})
        factors = (p["hv_voltage_v"], p["hv_current_a"], p["dt_ms"])
        if all(f is not None and math.isfinite(f) for f in factors):
            s["wh"] -= factors[0] * factors[1] * factors[2] / 3.6e6
        if p["day_num"] is not None and math.isfinite(p["day_num"]):
            s["days"].append(p["day_num"])
        if p["ts_ms"] is not None and p["hv_soc_pct"] is not None:
            s["charge"].append(p["hv_soc_pct"])
        if None not in (p["ts_ms"], p["lat"], p["lon"]):
            s["places"].append((math.floor(20 * p["lat"]), math.floor(20 * p["lon"])))
    return out


def test_capacity_and_routes_equal_the_replay(spark, tables_dir, labelled):
    rated = defaultdict(list)
    for r in read_table(spark, tables_dir, "fleet_phev_ev").collect():
        rated[r.veh_id].append(r.battery_kwh)
    found = plain_sessions(labelled, rated)
    periods = defaultdict(lambda: [0, 0.0, 0.0])
    for s in found.values():
        drop = s["charge"][0] - s["charge"][-1] if s["charge"] else 0
        if drop > 0 and s["days"]:
            each = periods[s["veh"], math.floor((min(s["days"]) - 1) / 28)]
            each[0], each[1], each[2] = each[0] + 1, each[1] + s["wh"], each[2] + drop
    got = {(r.veh_id, r.period): r for r in runs.battery_capacity_trend(spark, tables_dir).collect()}
    assert got.keys() == periods.keys() and got
    for (veh, period), (n, wh, drop) in periods.items():
        r, first = got[veh, period], periods[veh, min(p for v, p in periods if v == veh)]
        sizes = [x for x in rated[veh] if x is not None and math.isfinite(x)]
        assert r.n_sessions == n and r.rated_kwh == max(sizes, default=None) and r.capacity_kwh == pytest.approx(wh / drop / 10)
        assert r.pct_of_first == (pytest.approx(100 * (wh / drop) / (first[1] / first[2])) if first[1] else None)

    km = defaultdict(float)
    for r in runs.session_path_distance(spark, tables_dir).collect():
        km[r.session_key] += r.distance_km
    routes = defaultdict(lambda: [0, set(), 0.0, 0.0])
    for key, s in found.items():
        if km[key] > 0.5:
            each = routes[(*s["places"][0], *s["places"][-1]) if s["places"] else (None,) * 4]
            each[0], each[2], each[3] = each[0] + 1, each[2] + km[key], each[3] + s["wh"]
            each[1].add(s["veh"])
    rows = runs.route_energy_ranking(spark, tables_dir).collect()
    assert {tuple(r)[:6]: (pytest.approx(r.distance_km), pytest.approx(r.wh_per_km)) for r in rows} == {
        (*route, n, len(v)): (d, wh / d) for route, (n, v, d, wh) in routes.items()}
    assert [r.wh_per_km for r in rows] == sorted((r.wh_per_km for r in rows), reverse=True)
