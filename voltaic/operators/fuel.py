"""Fuel use of sessions, from the reported rate or else from the air that the engine takes in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.bands import temp_band
from voltaic.functions.numeric import is_finite
from voltaic.operators.energy import MIN_DISTANCE_KM, MS_PER_HOUR
from voltaic.operators.sessions import DEFAULT_GAP_MS, session_summary, silver_pings
from voltaic.runtime import bounded_broadcast

MAX_RATE_LPH = 100.0
#: Grams of air burnt with a gram of petrol, and grams of petrol in a litre.
AIR_PER_FUEL = 14.7
GRAMS_PER_LITRE = 745.0


def fuel_flow_lph() -> Column:
    """Litres per hour at a ping, NULL where neither a plausible rate nor an air flow is known.

    Fuel trims correct the air-based figure; a missing one counts as zero.
    """
    rate, air = F.col("fuel_rate_lph"), F.col("maf_g_s")
    trim = sum((F.when(is_finite(F.col(c)), F.col(c)).otherwise(0.0) for c in ("stft_b1", "ltft_b1")), F.lit(0.0))
    from_air = air * 3600 / F.lit(AIR_PER_FUEL * GRAMS_PER_LITRE) * (1 + trim / 100)
    return F.when(rate.between(0.0, MAX_RATE_LPH), rate).when(is_finite(air) & (air >= 0), from_air)


def fuel_sessions(pings: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Litres, kilometres and mean outside temperature of each session with a known fuel flow.

    The flow takes the place of the reported rate before pings are cleaned, so
    the sessions need no second look at the raw pings.
    """
    silver = silver_pings(pings.withColumn("fuel_rate_lph", fuel_flow_lph()), gap_ms, keep_chunks=True)
    litres = F.col("fuel_rate_lph") * F.coalesce("dt_ms", F.lit(0)) / F.lit(MS_PER_HOUR)
    totals = session_summary(silver, more={
        "litres": F.sum(litres), "n_flows": F.count("fuel_rate_lph"), "sum_oat_c": F.sum("oat_c"), "n_oat_c": F.count("oat_c")})
    return totals.where("session_key is not null").groupBy("session_key", "veh_id").agg(
        F.sum("litres").alias("litres"), F.sum("distance_km").alias("distance_km"),
        F.try_divide(F.sum("sum_oat_c"), F.sum("n_oat_c")).alias("oat_c"), F.sum("n_flows").alias("n_flows"),
    ).where("n_flows > 0").drop("n_flows")


def fuel_use_by_temp(sessions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Fuel per kilometre by drivetrain and outside-temperature band.

    A vehicle listed under several drivetrains counts under each of them, one
    that isn't listed under ``UNKNOWN``.
    """
    types = bounded_broadcast(vehicles.where("engine_type is not null").select("veh_id", "engine_type").distinct())
    rows = sessions.where(F.col("distance_km") > MIN_DISTANCE_KM).join(types, "veh_id", "left")
    return rows.groupBy(F.coalesce("engine_type", F.lit("UNKNOWN")).alias("engine_type"), temp_band("oat_c").alias("temp_band")).agg(
        F.count("*").alias("n_sessions"), F.sum("litres").alias("litres"), F.sum("distance_km").alias("distance_km"),
        F.avg(100 * F.col("litres") / F.col("distance_km")).alias("avg_l_per_100km"))
