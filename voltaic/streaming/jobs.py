"""Streaming jobs over pings arriving as files.

Each job keeps its tables exactly equal to the batch layer's tables over all
pings received so far, however the stream was cut into micro-batches and
however often it was stopped and restarted (see ``voltaic.streaming.trips``).
The batch operators recompute the trips that a batch touched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import energy, quality, sessions
from voltaic.schema import EFFICIENCY_COLUMNS, SCORECARD_COLUMNS, SUMMARY_COLUMNS
from voltaic.sources.rules import RangeRule
from voltaic.streaming.trips import DEFAULT_BUCKETS, UpsertLog, _path_exists, run_trip_stream

SUMMARY_SCHEMA = (
    "session_key string, source_file string, veh_id bigint, trip int, session_idx bigint, start_day double, "
    "end_day double, duration_s double, n_pings bigint, distance_km double, moving_s double, idle_s double, "
    "avg_speed_kmh double, avg_oat_c double, soc_start double, soc_end double"
)
RUNS_SCHEMA = "source_file string, signal string, veh_id bigint, trip int, first_load_seq bigint, run_len bigint"
PARTS_SCHEMA = "source_file string, signal string, veh_id bigint, trip int, n_runs bigint, sum_len bigint, max_len bigint"


def session_summary_stream(
    spark: SparkSession, source: DataFrame, work_dir: str, n_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Keep the session summary current; returns the summary after all available input."""
    log = UpsertLog(spark, os.path.join(work_dir, "session_summary"))

    def recompute(rows: DataFrame, batch: DataFrame, batch_id: int) -> None:
        silver = sessions.silver_pings(rows, keep_chunks=True)
        log.write(sessions.session_summary(silver), batch, batch_id)

    run_trip_stream(spark, source, work_dir, recompute, n_buckets)
    return log.read(SUMMARY_SCHEMA).select(*SUMMARY_COLUMNS)


def session_energy_stream(
    spark: SparkSession,
    source: DataFrame,
    vehicles: DataFrame,
    work_dir: str,
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Keep per-session battery energy and efficiency current."""
    log = UpsertLog(spark, os.path.join(work_dir, "session_efficiency"))

    def recompute(rows: DataFrame, batch: DataFrame, batch_id: int) -> None:
        totals = sessions.session_summary(sessions.silver_pings(rows, keep_chunks=True), more=energy.session_sums())
        eff = energy.with_efficiency(totals, vehicles).where("has_energy")
        log.write(eff.select(*EFFICIENCY_COLUMNS, "trip"), batch, batch_id)

    run_trip_stream(spark, source, work_dir, recompute, n_buckets)
    schema = (
        "session_key string, veh_id bigint, trip int, engine_type string, avg_oat_c double, distance_km double, "
        "duration_s double, soc_start double, soc_end double, soc_drop_pct double, discharge_wh double, "
        "regen_wh double, net_consumed_wh double, soc_pct_per_km double, wh_per_km double"
    )
    return log.read(schema).select(*EFFICIENCY_COLUMNS)


def file_quality_stream(
    spark: SparkSession,
    source: DataFrame,
    rules: list[RangeRule],
    work_dir: str,
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Keep the per-file scorecard current.

    Per batch, mergeable counts are recomputed for the touched trips (per
    file and trip), so late pings whose predecessor arrived earlier and
    dropout runs spanning batches are counted as in one pass. The scorecard
    table is then rebuilt from the merged counts, which are far smaller than
    the pings, and replaced.
    """
    counts_log = UpsertLog(spark, os.path.join(work_dir, "quality_counts"))
    drop_log = UpsertLog(spark, os.path.join(work_dir, "dropout_parts"))
    card_path = os.path.join(work_dir, "pipeline_health")
    count_cols = quality.count_columns(rules) + ["n_dup"]
    counts_schema = "source_file string, veh_id bigint, trip int, " + ", ".join(f"{c} bigint" for c in count_cols)

    def finalize() -> DataFrame:
        counts = counts_log.read(counts_schema).groupBy("source_file").agg(*[F.sum(c).alias(c) for c in count_cols])
        dropout = quality.dropout_stats_from_parts(drop_log.read(PARTS_SCHEMA))
        return quality.scorecard_from_counts(counts, dropout, rules).select(*SCORECARD_COLUMNS)

    def recompute(rows: DataFrame, batch: DataFrame, batch_id: int) -> None:
        counts = quality.file_counts(rows, rules, extra_keys=["veh_id", "trip"])
        parts = quality.dropout_parts(quality.null_runs(rows), extra_keys=["veh_id", "trip"])
        counts_log.write(counts, batch, batch_id)
        drop_log.write(parts, batch, batch_id)
        finalize().write.mode("overwrite").parquet(card_path)

    run_trip_stream(spark, source, work_dir, recompute, n_buckets)
    return spark.read.parquet(card_path)


def dropout_alert_stream(
    spark: SparkSession,
    source: DataFrame,
    work_dir: str,
    min_len: int = 100,
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Alert once per sensor dropout that reaches ``min_len`` pings; keep run lengths current.

    Alerts go to an ``alerts`` table partitioned by batch: a run is alerted
    in the first batch where it reaches ``min_len``, and a replayed batch
    rewrites its own partition, so no run alerts twice. Returns the current
    long runs with their latest lengths.
    """
    log = UpsertLog(spark, os.path.join(work_dir, "long_runs"))
    alerts_path = os.path.join(work_dir, "alerts")

    def recompute(rows: DataFrame, batch: DataFrame, batch_id: int) -> None:
        long_runs = quality.null_runs(rows).filter(F.col("run_len") >= min_len)
        if _path_exists(spark, alerts_path):
            seen = (
                spark.read.schema(RUNS_SCHEMA + ", _batch bigint")
                .parquet(alerts_path)
                .filter(F.col("_batch") != batch_id)
                .select("signal", "first_load_seq")
            )
            fresh = long_runs.join(seen, ["signal", "first_load_seq"], "left_anti")
        else:
            fresh = long_runs
        # Cut the lineage to the alerts table before writing into it.
        fresh = fresh.checkpoint(eager=True)
        (
            fresh.withColumn("_batch", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch")
            .parquet(alerts_path)
        )
        log.write(long_runs, batch, batch_id)

    run_trip_stream(spark, source, work_dir, recompute, n_buckets)
    return log.read(RUNS_SCHEMA).select("source_file", "signal", "veh_id", "trip", "first_load_seq", "run_len")
