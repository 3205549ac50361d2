"""Plain Python replay of trips, ping by ping, to compare the session results with."""

from __future__ import annotations

import math
from collections import defaultdict

BOUNDS = {"lat": 90, "lon": 180}
POSITIVE = {"speed_kmh": 200, "hv_soc_pct": 100, "hv_voltage_v": 500}
PAUSE_MS = 30_000


def _late(value) -> tuple:
    return (value is None, value or 0)


def _clean(ping: dict) -> dict:
    out = dict(ping)
    for name, most in BOUNDS.items():
        if out[name] is not None and not abs(out[name]) <= most:
            out[name] = None
    for name, most in POSITIVE.items():
        if out[name] is not None and not 0 <= out[name] <= most:
            out[name] = None
    return out


def label_sessions(pings: list[dict]) -> list[dict]:
    """Cleaned first copies of all pings with ``session_idx``, ``session_key`` and ``dt_ms``."""
    trips = defaultdict(dict)
    for ping in sorted(pings, key=lambda p: p["load_seq"]):
        trips[ping["veh_id"], ping["trip"]].setdefault(ping["ts_ms"], _clean(ping))
    out = []
    for (vehicle, trip), by_time in trips.items():
        session, last = 0, None
        for time in sorted(by_time, key=_late):
            ping = by_time[time]
            gap = None if last is None or time is None or last["ts_ms"] is None else time - last["ts_ms"]
            if gap is not None and gap > PAUSE_MS:
                session += 1
            elif last is not None:
                last["dt_ms"] = gap
            key = None if vehicle is None or trip is None else f"{vehicle}-{trip}-{session}"
            ping |= {"session_idx": session, "session_key": key, "dt_ms": None}
            out.append(ping)
            last = ping
    return out


def _km(a: dict, b: dict) -> float:
    """Great-circle distance by the straight line between the two points."""
    if None in (a["lat"], a["lon"], b["lat"], b["lon"]):
        return 0.0
    return 6371.0 * 2 * math.asin(min(1.0, math.dist(_point(a), _point(b)) / 2))


def _point(ping: dict) -> tuple[float, float, float]:
    lat, lon = math.radians(ping["lat"]), math.radians(ping["lon"])
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def summaries(labelled: list[dict]) -> dict[tuple, dict]:
    """Unrounded totals of every session with a key, by session and file."""
    out: dict[tuple, dict] = {}
    last = None
    for ping in labelled:
        if ping["session_key"] is None:
            last = None
            continue
        s = out.setdefault((ping["session_key"], ping["source_file"]), {"n_pings": 0, "km": 0.0, "moving": 0, "idle": 0, "times": [], "charge": []})
        s["n_pings"] += 1
        s["km"] += _km(last, ping) if last and last["session_key"] == ping["session_key"] else 0.0
        moving = ping["speed_kmh"] is not None and (ping["speed_kmh"] > 3)
        s["moving" if moving else "idle"] += ping["dt_ms"] or 0
        if ping["ts_ms"] is not None:
            s["times"].append(ping["ts_ms"])
            if ping["hv_soc_pct"] is not None:
                s["charge"].append(ping["hv_soc_pct"])
        last = ping
    return out


def energy(labelled: list[dict], copies: dict[int, int]) -> dict[str, tuple[float, float]]:
    """Watt-hours drawn from and returned to the pack by session; ``copies``: how often a battery vehicle is listed."""
    out: dict[str, list[float]] = {}
    for ping in labelled:
        times, volts, amps = copies.get(ping["veh_id"], 0), ping["hv_voltage_v"], ping["hv_current_a"]
        if times and volts is not None and amps is not None and ping["session_key"]:
            both = out.setdefault(ping["session_key"], [0.0, 0.0])
            both[volts * amps > 0] += times * abs(volts * amps) * (ping["dt_ms"] or 0) / 3.6e6
    return {k: tuple(v) for k, v in out.items()}


def missing_runs(pings: list[dict], signal: str) -> dict[tuple, int]:
    """Length of each run of pings without ``signal``, by file, trip and first load position."""
    out, open_ = {}, {}
    for ping in sorted(pings, key=lambda p: p["load_seq"]):
        group = (ping["source_file"], ping["veh_id"], ping["trip"])
        if ping[signal] is not None:
            open_.pop(group, None)
        else:
            run = open_.setdefault(group, (*group, ping["load_seq"]))
            out[run] = out.get(run, 0) + 1
    return out


def late_pings(pings: list[dict]) -> dict[str, int]:
    """Per file, pings with an earlier time than the ping loaded before them in their trip."""
    out, last = defaultdict(int), {}
    for ping in sorted(pings, key=lambda p: p["load_seq"]):
        before = last.get((ping["veh_id"], ping["trip"]))
        out[ping["source_file"]] += before is not None and ping["ts_ms"] is not None and ping["ts_ms"] < before
        last[ping["veh_id"], ping["trip"]] = ping["ts_ms"]
    return dict(out)
