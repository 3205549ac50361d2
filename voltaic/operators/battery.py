"""Battery capacity over time, the energy that routes take, and charge gained between trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.numeric import is_finite
from voltaic.operators.energy import MIN_DISTANCE_KM, MS_PER_HOUR
from voltaic.runtime import bounded_broadcast

DAYS_PER_PERIOD = 28
CELLS_PER_DEGREE = 20


def trip_ends() -> dict[str, Column]:
    """Aggregates over a session's pings: net energy, first day, and charge and place at both ends.

    Each can be merged, so a session across files adds up its rows.
    """
    factors = [F.col(c) for c in ("hv_voltage_v", "hv_current_a", "dt_ms")]
    all_finite = is_finite(factors[0]) & is_finite(factors[1]) & factors[2].isNotNull()
    wh = F.when(all_finite, -factors[0] * factors[1] * factors[2] / F.lit(MS_PER_HOUR)).otherwise(F.lit(0.0))
    charge = F.when(F.col("ts_ms").isNotNull() & F.col("hv_soc_pct").isNotNull(), F.struct("ts_ms", "hv_soc_pct"))
    placed = F.col("ts_ms").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    place = F.when(placed, F.struct("ts_ms", "lat", "lon"))
    return {
        "net_wh": F.sum(wh),
        "first_day": F.min(F.when(is_finite(F.col("day_num")), F.col("day_num"))),
        "charge_from": F.min(charge),
        "charge_to": F.max(charge),
        "place_from": F.min(place),
        "place_to": F.max(place),
    }


def battery_sessions(totals: DataFrame, batteries: DataFrame) -> DataFrame:
    """Whole sessions of the vehicles in ``batteries``, whose repeated entries count once.

    ``totals`` is a session summary made with :func:`trip_ends`.
    """
    listed = bounded_broadcast(batteries.select("veh_id").distinct())
    rows = totals.where("session_key is not null").join(listed, "veh_id", "left_semi")
    return rows.groupBy("session_key", "veh_id").agg(
        F.sum("distance_km").alias("distance_km"), F.sum("net_wh").alias("net_wh"),
        *(F.min(c).alias(c) for c in ("first_day", "charge_from", "place_from")), *(F.max(c).alias(c) for c in ("charge_to", "place_to")))


def _rated(batteries: DataFrame) -> DataFrame:
    """Each listed vehicle once, with the largest size given for its pack."""
    return batteries.groupBy("veh_id").agg(F.max(F.when(is_finite(F.col("battery_kwh")), F.col("battery_kwh"))).alias("rated_kwh"))


def capacity_trend(sessions: DataFrame, batteries: DataFrame) -> DataFrame:
    """Usable pack capacity per vehicle and four weeks, against its rated size and its first period.

    Energy drawn for each percent of charge, over all sessions that used
    charge, tells the capacity. ``sessions`` comes from :func:`battery_sessions`.
    """
    drop = F.col("charge_from.hv_soc_pct") - F.col("charge_to.hv_soc_pct")
    used = sessions.withColumn("drop", drop).where("drop > 0 and first_day is not null")
    period = F.floor((F.col("first_day") - 1) / F.lit(DAYS_PER_PERIOD)).cast("bigint")
    per_period = used.groupBy("veh_id", period.alias("period")).agg(
        F.count("*").alias("n_sessions"), (F.sum("net_wh") / F.sum("drop") / 10).alias("capacity_kwh"))
    first = F.first("capacity_kwh").over(Window.partitionBy("veh_id").orderBy("period"))
    return per_period.withColumn("pct_of_first", F.try_divide(F.col("capacity_kwh") * 100, first)).join(bounded_broadcast(_rated(batteries)), "veh_id", "left").select(
        "veh_id", "period", "n_sessions", "capacity_kwh", "rated_kwh", "pct_of_first")


def route_energy(sessions: DataFrame) -> DataFrame:
    """Routes between cells of a grid, those that take most energy per kilometre first.

    Direction matters. A session without a position keeps a NULL route.
    """
    cell = lambda end, c: F.floor(F.col(f"place_{end}.{c}") * CELLS_PER_DEGREE).cast("bigint").alias(f"{end}_{c}_cell")
    return (
        sessions.where(F.col("distance_km") > MIN_DISTANCE_KM)
        .groupBy(*(cell(end, c) for end in ("from", "to") for c in ("lat", "lon")))
        .agg(
            F.count("*").alias("n_sessions"),
            F.count_distinct("veh_id").alias("n_vehicles"),
            F.sum("distance_km").alias("distance_km"),
            (F.sum("net_wh") / F.sum("distance_km")).alias("wh_per_km"),
        )
        .orderBy(F.desc("wh_per_km"))
    )


def parking_stops(silver: DataFrame, batteries: DataFrame) -> DataFrame:
    """Where and how long battery vehicles stood between two trips, and the charge they gained there.

    Trips are reduced to their first and last reading of the charge before a
    vehicle's trips are put in order; trips without a reading are passed over.
    """
    reading = F.when(F.col("hv_soc_pct").isNotNull() & is_finite(F.col("day_num")), F.struct("ts_ms", "day_num", "hv_soc_pct"))
    place = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("ts_ms", "lat", "lon"))
    rated = bounded_broadcast(_rated(batteries))
    trips = (
        silver.where("trip is not null and ts_ms is not null").join(rated.select("veh_id"), "veh_id", "left_semi")
        .groupBy("veh_id", "trip").agg(F.min(reading).alias("first"), F.max(reading).alias("last"), F.max(place).alias("place"))
        .where("first is not null")
    )
    following = F.lead(F.struct("trip", "first")).over(Window.partitionBy("veh_id").orderBy("first.day_num", "trip"))
    gain = F.col("next.first.hv_soc_pct") - F.col("last.hv_soc_pct")
    return trips.withColumn("next", following).where("next.first.day_num > last.day_num").join(rated, "veh_id", "left").select(
        "veh_id", F.col("trip").alias("trip_before"), F.col("next.trip").alias("trip_after"),
        F.col("last.day_num").alias("from_day"), F.col("next.first.day_num").alias("to_day"),
        (24 * (F.col("next.first.day_num") - F.col("last.day_num"))).alias("parked_h"),
        gain.alias("soc_gain_pct"), (gain / 100 * F.col("rated_kwh")).alias("energy_kwh"), "place.lat", "place.lon")
