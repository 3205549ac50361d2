"""Seven pings of one EV trip with every layer's values worked out by hand."""

import pytest
from voltaic.schema import bronze_schema
from voltaic.sources.rules import RangeRule

RULES = [
    RangeRule(0, "speed_kmh", 0.0, 200.0),
    RangeRule(1, "hv_soc_pct", 0.0, 100.0),
    RangeRule(2, "hv_voltage_v", 0.0, 500.0),
    RangeRule(3, "hv_current_a", -600.0, 600.0),
    RangeRule(4, "rpm", 0.0, 8000.0),
    RangeRule(5, "oat_c", -50.0, 60.0),
    RangeRule(6, "fuel_rate_lph", 0.0, 100.0),
    RangeRule(7, "abs_load_pct", 0.0, 100.0),
]

# (load_seq, ts_ms, lat, speed, oat, voltage, current, soc, heater)
PINGS = [
    (1, 0, 42.00, 0.0, -5.0, 360.0, -50.0, None, 1500.0),
    (2, 10000, 42.01, 50.0, -5.0, 360.0, -100.0, 80.0, 1500.0),
    (3, 10000, 42.01, 60.0, -5.0, 360.0, -100.0, 80.0, 1500.0),
    (4, 50000, 42.03, 250.0, -5.0, 360.0, 20.0, 78.0, 1500.0),
    (5, 20000, 42.02, 3.0, -5.0, 360.0, 10.0, 79.0, 1500.0),
    (6, 80001, 42.04, None, None, 900.0, -10.0, 120.0, 0.0),
    (7, 81001, 42.04, None, None, 360.0, -10.0, None, 0.0),
]


@pytest.fixture(scope="module")
def bronze(spark):
    rows = []
    for seq, ts, lat, speed, oat, volt, cur, soc, heat in PINGS:
        r = {f.name: None for f in bronze_schema().fields}
        r.update(
            load_seq=seq, source_file="F_240101_week.csv", day_num=1.0 + ts / 8.64e7, veh_id=1, trip=1,
            ts_ms=ts, lat=lat, lon=-83.0, speed_kmh=speed, oat_c=oat, hv_voltage_v=volt,
            hv_current_a=cur, hv_soc_pct=soc, heater_w=heat,
        )
        rows.append(tuple(r[f.name] for f in bronze_schema().fields))
    return spark.createDataFrame(rows, bronze_schema())


@pytest.fixture(scope="module")
def vehicles(spark):
    return spark.createDataFrame([(1, "EV", "Car", 3000.0)], "veh_id bigint, engine_type string, vehicle_class string, weight double")


def test_duration_on_an_edge_counts_in_the_bin_that_starts_there(spark):
    from voltaic.operators import reports

    rows = [(60.0 * m,) for m in (0.0, 40.5, 108.0)]
    bins = reports.duration_histogram(spark.createDataFrame(rows, "duration_s double")).collect()
    assert [r.lo for r in bins if r.n] == [0.0, 40.5, bins[-1].lo]
