"""Entry functions: each takes ``(spark, data_dir)`` and returns one result table.

``data_dir`` holds the stored tables ``pings`` (bronze), ``ping_lines``
(delivered log lines), ``fleet_ice_hev`` and ``fleet_phev_ev`` (vehicle
workbooks) and ``dq_rules``. Every function reads those tables whole and
returns a lazy DataFrame; nothing is collected except the range rules, a
small configuration table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import battery, energy, filling, fuel, ingest, quality, redelivery, reports, sessions
from voltaic.plans.fleet import FleetTables
from voltaic.runtime import scratch_dir
from voltaic.sources.rules import rules_validation as _rules_validation
from voltaic.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str) -> FleetTables:
    return FleetTables.from_dir(spark, data_dir)


def _pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pings")


# ingest and vehicles


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_summary(_pings(spark, data_dir))


def approx_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.approx_ingest_summary(_pings(spark, data_dir))


def vehicle_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).vehicles


def fleet_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.fleet_mix(_tables(spark, data_dir).vehicles)


def duplicate_vehicle_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.duplicate_vehicle_entries(_tables(spark, data_dir).vehicles)


def unknown_vehicle_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ingest.unknown_vehicle_pings(t.bronze, t.vehicles)


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.cross_file_duplicates(_pings(spark, data_dir))


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.weekly_volume(_pings(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.late_deliveries(read_table(spark, data_dir, "ping_lines"), _pings(spark, data_dir))


def rules_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rules_validation(read_table(spark, data_dir, "dq_rules"))


# quality


def null_rate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_rate_checks(_pings(spark, data_dir))


def range_violation_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.range_violation_checks(t.bronze, t.rules)


def duplicate_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_key_checks(_pings(spark, data_dir))


def out_of_order_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.out_of_order_checks(t.bronze)


def null_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.null_runs(t.bronze)


def dropout_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.dropout_stats(t.bronze)


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).scorecard


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_score(_tables(spark, data_dir).scorecard)


def quality_score_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_score_by_file(_tables(spark, data_dir).scorecard)


def worst_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.worst_checks(_tables(spark, data_dir).scorecard)


def signal_coverage_by_drivetrain(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.signal_coverage_by_drivetrain(t.bronze, t.vehicles)


def top_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_null_columns(quality.null_rate_checks(_pings(spark, data_dir)))


def violation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.violation_ranking(quality.range_violation_checks(t.bronze, t.rules))


def null_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.null_rate_matrix(quality.null_rate_checks(_pings(spark, data_dir)))


# sessions


def dedup_first_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sessions.dedup_first(t.bronze)


def mask_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sessions.mask_out_of_range(sessions.dedup_first(t.bronze))


def silver_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).silver


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).summary


def session_path_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_path_distance(_tables(spark, data_dir).summary)


def moving_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.moving_idle_time(_tables(spark, data_dir).summary)


def session_soc_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_soc_endpoints(_tables(spark, data_dir).summary)


def trip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).validation


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.split_summary(_tables(spark, data_dir).validation)


def trip_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.trip_rollup(_tables(spark, data_dir).summary)


def session_gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sessions.session_gap_sensitivity(t.bronze)


def sessions_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sessions_per_trip(_tables(spark, data_dir).validation)


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duration_histogram(_tables(spark, data_dir).summary)


# energy


def battery_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).battery


def session_energy_integral(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.session_energy_integral(_tables(spark, data_dir).battery)


def session_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).efficiency


def band_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.band_sessions(_tables(spark, data_dir).efficiency)


def efficiency_by_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).by_temp


def hvac_by_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).hvac


def hvac_share_by_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return energy.hvac_share_by_temp(t.battery, t.efficiency)


def vehicle_efficiency_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.vehicle_efficiency_by_band(_tables(spark, data_dir).efficiency)


def efficiency_by_drivetrain(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).by_drivetrain


def cold_weather_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return energy.cold_weather_penalty(t.by_temp, t.by_drivetrain)


def energy_soc_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.energy_soc_agreement(_tables(spark, data_dir).efficiency)


def wh_per_km_quantiles_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.wh_per_km_quantiles_by_band(_tables(spark, data_dir).efficiency)


def range_model_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.range_model_by_temperature(_tables(spark, data_dir).efficiency)


def efficiency_vs_heater(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.efficiency_vs_heater(t.by_temp, t.hvac)


def energy_vs_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.energy_vs_distance(_tables(spark, data_dir).efficiency)


def showcase_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).showcase()


def discharge_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.discharge_curve(t.silver, t.showcase())


def position_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.position_sample(_pings(spark, data_dir))


# serving


def session_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).fact


def fleet_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fleet_daily_distance(_tables(spark, data_dir).fact)


# layer jobs over the stored bronze (the ``pings`` table), writing to a fresh
# folder under the session's shared checkpoint root


def _store(spark: SparkSession, name: str):
    from voltaic.plans.layers import TableStore
    from voltaic.runtime import scratch_dir

    return TableStore(spark, scratch_dir(spark, name))


def quality_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    from voltaic.plans import layers

    t = _tables(spark, data_dir)
    return layers.quality_layer(_store(spark, "quality"), t.rules, bronze=t.bronze)


def sessionize_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    from voltaic.plans import layers

    return layers.sessionize_layer(_store(spark, "sessions"), bronze=_pings(spark, data_dir))


def battery_gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    from voltaic.plans import layers

    t = _tables(spark, data_dir)
    store = _store(spark, "energy")
    layers.sessionize_layer(store, bronze=t.bronze)
    return layers.battery_gold_layer(store, t.vehicles)


def serving_export(spark: SparkSession, data_dir: str) -> DataFrame:
    from voltaic.plans import layers

    t = _tables(spark, data_dir)
    store = _store(spark, "export")
    layers.quality_layer(store, t.rules, bronze=t.bronze)
    layers.sessionize_layer(store, bronze=t.bronze)
    layers.battery_gold_layer(store, t.vehicles)
    return layers.serving_export(store, t.vehicles)


def restart_from_stored_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bronze, then rerun the quality layer alone from what is stored, as after a stop."""
    from voltaic.plans.bronze import write_bronze
    from voltaic.plans.jobs import rerun_layer

    t = _tables(spark, data_dir)
    store = _store(spark, "restart")
    write_bronze(store, t.bronze)
    return rerun_layer(store, "quality", t.vehicles, t.rules)


def chart_data_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    from voltaic.plans.jobs import chart_data_refresh as refresh

    return refresh(_store(spark, "charts"), _tables(spark, data_dir))


def hot_trip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of trial recorders, one of which never ends its trip and sends most pings."""
    return FleetTables(spark, read_table(spark, data_dir, "recorder_pings")).summary


def efficiency_by_configured_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline with the rule file's bounds, whole sessions, and unknown temperatures apart."""
    t = _tables(spark, data_dir)
    position = {c: sessions.CLEAN_BOUNDS[c] for c in ("lat", "lon")}
    possible = quality.possible_readings(t.rules)
    for column, ok in sessions.within_bounds(position).items():
        possible[column] = possible.get(column, F.lit(True)) & ok
    silver = sessions.silver_pings(t.bronze, keep_chunks=True, possible=possible)
    totals = sessions.session_summary(silver, by_file=False, more=energy.session_sums())
    rated = energy.with_efficiency(totals, t.vehicles).where("has_energy")
    return energy.efficiency_by_temp(rated, null_label="6. unknown")


def fill_short_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session-labelled pings with sensor dropouts of up to 30 s interpolated."""
    return filling.fill_short_dropouts(_tables(spark, data_dir).silver)


def _battery_sessions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    batteries = read_table(spark, data_dir, "fleet_phev_ev")
    totals = sessions.session_summary(_tables(spark, data_dir).stepped_silver, more=battery.trip_ends())
    return battery.battery_sessions(totals, batteries), batteries


def battery_capacity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable pack capacity of every battery vehicle, period by period."""
    return battery.capacity_trend(*_battery_sessions(spark, data_dir))


def route_energy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes of battery vehicles by the energy they take per kilometre."""
    return battery.route_energy(_battery_sessions(spark, data_dir)[0])


def parking_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops of battery vehicles between trips, with the charge gained."""
    return battery.parking_stops(_tables(spark, data_dir).silver, read_table(spark, data_dir, "fleet_phev_ev"))


def fuel_use_by_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel per kilometre by drivetrain and outside temperature."""
    return fuel.fuel_use_by_temp(fuel.fuel_sessions(_pings(spark, data_dir)), _tables(spark, data_dir).vehicles)


def quality_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality checks of every weekly file against the weeks before."""
    return quality.quality_regressions(_tables(spark, data_dir).scorecard)


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each re-delivered weekly file changes, signal by signal."""
    return redelivery.redelivery_changes(read_table(spark, data_dir, "ping_lines"), _pings(spark, data_dir))


def versioned_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the serving tables in two published versions: before and after new deliveries."""
    from voltaic.plans.bronze import merge_lines, read_bronze
    from voltaic.plans.publish import Publisher

    store = _merged(spark, data_dir, "publish")
    first = _tables(spark, data_dir)
    merge_lines(store, read_table(spark, data_dir, "ping_lines"))
    second = FleetTables(spark, read_bronze(store), first.vehicles, first.rules)
    publisher = Publisher(store)
    versions = [publisher.publish({
        "session_fact": t.fact, "vehicle_dimension": t.vehicles, "quality_layer": t.scorecard,
        "efficiency_by_temp": t.by_temp, "hvac_by_temp": t.hvac}) for t in (first.kept(), second.kept())]
    counts = [
        table.agg(F.lit(v).alias("version"), F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for v in versions for name, table in publisher.read(v).items()]
    return reduce(DataFrame.unionByName, counts)


# landing of delivered lines


def verify_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery checked against the sender's manifest, and which ones to send again."""
    return ingest.verify_deliveries(read_table(spark, data_dir, "ping_lines"), read_table(spark, data_dir, "delivery_manifest"))


def land_weekly_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every delivered line."""
    from voltaic.plans import jobs

    return jobs.land_weekly_logs(read_table(spark, data_dir, "ping_lines"), _store(spark, "land"))


def dev_sample_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the first three deliveries, for a development run."""
    from voltaic.plans import jobs

    return jobs.dev_sample_landing(read_table(spark, data_dir, "ping_lines"), _store(spark, "sample"))


def reject_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, accepted rows and rejects per delivery."""
    from voltaic.sources.landing import land_lines

    return land_lines(read_table(spark, data_dir, "ping_lines")).accounting


def _merged(spark: SparkSession, data_dir: str, name: str):
    from voltaic.plans.bronze import write_bronze

    store = _store(spark, name)
    write_bronze(store, _pings(spark, data_dir))
    return store


def bronze_redelivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pings after the delivered files replaced their earlier versions."""
    from voltaic.plans.bronze import merge_lines, read_bronze
    from voltaic.schema import DATA_COLUMNS

    store = _merged(spark, data_dir, "upsert")
    merge_lines(store, read_table(spark, data_dir, "ping_lines"))
    return read_bronze(store).select("source_file", *DATA_COLUMNS)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline efficiency after new deliveries went through all layers."""
    from voltaic.plans import jobs

    t = _tables(spark, data_dir)
    return jobs.full_refresh(_merged(spark, data_dir, "refresh"), read_table(spark, data_dir, "ping_lines"), t.vehicles, t.rules)


# streams over the stored tables


def _incoming(spark: SparkSession, data_dir: str, name: str) -> str:
    """A folder in which a table's rows have arrived as files, for a stream to read."""
    folder = scratch_dir(spark, f"incoming-{name}")
    read_table(spark, data_dir, name).write.parquet(folder)
    return folder


def stream_land_weekly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of each file's latest delivery, landed as a stream."""
    from voltaic.streaming.landing import LANDED_SCHEMA, land_stream

    lines = spark.readStream.schema(read_table(spark, data_dir, "ping_lines").schema).parquet(_incoming(spark, data_dir, "ping_lines"))
    return land_stream(lines, _store(spark, "land-stream")).selectExpr(*(c.split()[0] for c in LANDED_SCHEMA.split(", ")))


def stream_land_weekly_files_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of each file's latest unbroken delivery, landed by a stream that stops midway.

    The lines arrive in two lots, several files each, that begin and end in the middle of deliveries.
    """
    from voltaic.streaming.deliveries import CheckedLanding

    lines, arrivals = read_table(spark, data_dir, "ping_lines"), scratch_dir(spark, "arriving-lines")
    landing = CheckedLanding(_store(spark, "checked-landing"), read_table(spark, data_dir, "delivery_manifest"))
    stop = F.xxhash64("source_path") % 50 + F.lit(60)
    for lot in (F.col("line_no") <= stop, F.col("line_no") > stop):
        lines.where(lot).repartition(2, "line_no").write.mode("append").parquet(arrivals)
        landing.run(spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(arrivals))
    return landing.rows()


def _ping_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from voltaic.streaming.trips import ping_stream

    return ping_stream(spark, _incoming(spark, data_dir, "pings"))


def streaming_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session summary, kept current while pings stream in."""
    from voltaic.streaming import jobs

    return jobs.session_summary_stream(spark, _ping_stream(spark, data_dir), scratch_dir(spark, "stream-summary"))


def streaming_session_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery energy and efficiency per session, kept current while pings stream in."""
    from voltaic.streaming import jobs

    t = _tables(spark, data_dir)
    return jobs.session_energy_stream(spark, _ping_stream(spark, data_dir), t.vehicles, scratch_dir(spark, "stream-energy"))


def streaming_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-file quality scorecard, kept current while pings stream in."""
    from voltaic.streaming import jobs

    return jobs.file_quality_stream(spark, _ping_stream(spark, data_dir), _tables(spark, data_dir).rules, scratch_dir(spark, "stream-quality"))


def dropout_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long sensor dropouts, found while pings stream in."""
    from voltaic.streaming import jobs

    return jobs.dropout_alert_stream(spark, _ping_stream(spark, data_dir), scratch_dir(spark, "stream-alerts"))
