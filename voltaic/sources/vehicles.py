"""The vehicle dimension, stacked from two differently headed workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VEHICLE_COLUMNS = ["veh_id", "engine_type", "vehicle_class", "weight"]


def _align(df: DataFrame, type_column: str) -> DataFrame:
    return df.select(
        F.col("veh_id").cast("bigint").alias("veh_id"),
        F.col(type_column).cast("string").alias("engine_type"),
        F.col("vehicle_class").cast("string").alias("vehicle_class"),
        F.trim(F.col("generalized_weight").cast("string")).try_cast("double").alias("weight"),
    )


def vehicle_dimension(ice_hev: DataFrame, phev_ev: DataFrame) -> DataFrame:
    """One row per workbook row, repeats kept.

    The combustion/hybrid workbook names its drivetrain column
    ``vehicle_type``; the plug-in workbook names it ``engine_type``. Text is
    kept exactly as given; the weight class is trimmed and read as a number,
    NULL when it is not one (such as ``NO DATA``).
    """
    return _align(ice_hev, "vehicle_type").unionByName(_align(phev_ev, "engine_type"))


def battery_vehicles(vehicles: DataFrame) -> DataFrame:
    """Dimension rows of plug-in hybrid and electric vehicles."""
    return vehicles.filter(F.col("engine_type").isin("PHEV", "EV") & F.col("veh_id").isNotNull())


# SQL stating the expected stacked dimension (DuckDB dialect), used by the tests.
VEHICLE_DIMENSION_SQL = """
SELECT CAST(veh_id AS BIGINT) AS veh_id, vehicle_type AS engine_type, vehicle_class,
       TRY_CAST(trim(generalized_weight) AS DOUBLE) AS weight
FROM fleet_ice_hev
UNION ALL
SELECT CAST(veh_id AS BIGINT), engine_type, vehicle_class, TRY_CAST(trim(generalized_weight) AS DOUBLE)
FROM fleet_phev_ev
"""
