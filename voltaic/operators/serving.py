"""The serving fact table: every session with vehicle attributes and battery efficiency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.runtime import bounded_broadcast
from voltaic.schema import SUMMARY_COLUMNS
from voltaic.sources.vehicles import VEHICLE_DIMENSION_SQL as _DIM_SQL

FACT_ENERGY_COLUMNS = [
    "discharge_wh",
    "regen_wh",
    "net_consumed_wh",
    "soc_drop_pct",
    "soc_pct_per_km",
    "wh_per_km",
]
FACT_COLUMNS = [*SUMMARY_COLUMNS, "engine_type", "vehicle_class", "weight", *FACT_ENERGY_COLUMNS]


def session_fact(sessions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Session summaries with vehicle attributes and, where it exists, their energy and efficiency.

    ``sessions`` comes from :func:`voltaic.operators.energy.with_efficiency`.
    Every match yields a row: a vehicle listed twice doubles its sessions, and
    each of a session's rows, one for each file, meets the energy of all of
    them. NULL keys never match.
    """
    same = Window.partitionBy("session_key", "veh_id", "trip")
    energy = F.collect_list(F.when(F.col("has_energy"), F.struct(*FACT_ENERGY_COLUMNS))).over(same)
    rows = sessions.select(*SUMMARY_COLUMNS, energy.alias("energy"))
    rows = rows.select(*SUMMARY_COLUMNS, F.explode_outer("energy").alias("energy")).select(*SUMMARY_COLUMNS, "energy.*")
    dim = bounded_broadcast(vehicles.select("veh_id", "engine_type", "vehicle_class", "weight"))
    return rows.join(dim, "veh_id", "left").select(*FACT_COLUMNS)


# SQL stating the expected result (DuckDB dialect), used by the tests, over the stored tables and the
# results ``session_summary`` and ``session_efficiency``.

SESSION_FACT_SQL = f"""
SELECT s.*, v.engine_type, v.vehicle_class, v.weight,
  e.discharge_wh, e.regen_wh, e.net_consumed_wh, e.soc_drop_pct, e.soc_pct_per_km, e.wh_per_km
FROM session_summary s
LEFT JOIN ({_DIM_SQL}) v ON v.veh_id = s.veh_id
LEFT JOIN session_efficiency e ON e.session_key = s.session_key
"""
