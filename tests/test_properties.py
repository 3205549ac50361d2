"""Laws that must hold on the real tables, whatever their contents."""

from pyspark.sql import functions as F

from voltaic.operators import ingest
from voltaic.plans.fleet import FleetTables


def test_session_laws(spark, sf_dir):
    t = FleetTables.from_dir(spark, sf_dir)
    silver_n = t.silver.count()
    assert t.summary.agg(F.sum("n_pings")).first()[0] == silver_n
    dup = ingest.ingest_summary(t.bronze).first()
    assert silver_n + dup.n_dup_keys == dup.n_rows
    # Sessions entirely in one file with no NULL time: moving + idle = duration within 0.1 s.
    one_file = t.summary.groupBy("session_key").count().filter("count = 1").select("session_key")
    no_null_ts = t.silver.groupBy("session_key").agg(F.count_if(F.col("ts_ms").isNull()).alias("n")).filter("n = 0")
    s = t.summary.join(one_file, "session_key").join(no_null_ts.select("session_key"), "session_key")
    bad = s.filter(F.abs(F.col("moving_s") + F.col("idle_s") - F.col("duration_s")) > 0.1000001).count()
    assert bad == 0


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    t = FleetTables.from_dir(spark, sf_dir)
    a = t.summary.collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = FleetTables.from_dir(spark, sf_dir).summary.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_approx_counts_within_five_percent(spark, sf_dir):
    t = FleetTables.from_dir(spark, sf_dir)
    approx = ingest.approx_ingest_summary(t.bronze).first()
    exact_keys = t.bronze.select("veh_id", "trip", "ts_ms").distinct().count()
    exact_veh = t.bronze.filter("veh_id IS NOT NULL").select("veh_id").distinct().count()
    assert abs(approx.approx_distinct_keys - exact_keys) <= 0.05 * exact_keys
    assert abs(approx.approx_distinct_vehicles - exact_veh) <= 0.05 * exact_veh
