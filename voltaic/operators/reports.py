"""Datasets behind the report charts, returned as DataFrames.

Each is a small aggregate or filter over a layer table. Where a chart needs
a global statistic (histogram bounds), it enters as a scalar subquery that
Spark evaluates once, not through a join with every row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.functions.numeric import round_half_away
from voltaic.functions.numeric import sql_round as _r
from voltaic.operators.quality import NULL_RATE_CHECKS_SQL, RANGE_VIOLATION_CHECKS_SQL
from voltaic.operators.serving import SESSION_FACT_SQL
from voltaic.schema import DATA_COLUMNS


def _null_rates(card: DataFrame) -> DataFrame:
    return card.filter(F.col("check_category") == "null_rate")


def top_null_columns(card: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` columns with the highest mean null rate across files."""
    return (
        _null_rates(card)
        .groupBy("check_name")
        .agg(round_half_away(F.avg("flagged_pct"), 1).alias("pct"))
        .orderBy(F.desc("pct"), "check_name")
        .limit(k)
    )


def violation_ranking(card: DataFrame) -> DataFrame:
    """Every range-checked signal by mean violation rate, unrounded, highest first."""
    return (
        card.filter(F.col("check_category") == "range_violation")
        .groupBy("check_name")
        .agg(F.avg("flagged_pct").alias("pct"))
        .orderBy(F.desc_nulls_last("pct"), "check_name")
    )


def sessions_per_trip(validation: DataFrame, cap: int = 5) -> DataFrame:
    """Trips by rebuilt session count; ``cap`` stands for ``cap`` or more."""
    return (
        validation.groupBy(F.least(F.col("n_sessions"), F.lit(cap)).cast("bigint").alias("sessions_per_trip"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("sessions_per_trip")
    )


def duration_histogram(summary: DataFrame, bins: int = 40, max_s: float = 7200.0) -> DataFrame:
    """Histogram of session durations from 0 to ``max_s`` seconds, in minutes, all bins listed.

    Bin ``k`` covers ``[lo + (k-1)w, lo + kw)`` with the last bin closed; a
    single bin holds everything when all durations are equal.
    """
    taken = summary.filter(F.col("duration_s").between(0.0, max_s)).select(
        (F.col("duration_s") / F.lit(60.0)).alias("m")
    )
    bounds = taken.agg(F.min("m").alias("lo_all"), F.max("m").alias("hi_all"))
    lo, hi = bounds.select("lo_all").scalar(), bounds.select("hi_all").scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((F.col("m") - lo) / width).cast("int") + 1
    # Rounding can put a value on an edge into the neighbouring bin; the edges as returned decide.
    up = (F.col("m") >= lo + raw * width).cast("int")
    down = (F.col("m") < lo + (raw - 1) * width).cast("int")
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw + up - down, F.lit(bins)))
    counts = taken.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.filter(F.col("lo_all").isNotNull()).select(
        "lo_all",
        "hi_all",
        F.explode(F.sequence(F.lit(1), F.when(F.col("hi_all") == F.col("lo_all"), 1).otherwise(bins))).alias("bin"),
    )
    w = (F.col("hi_all") - F.col("lo_all")) / F.lit(float(bins))
    single = F.col("hi_all") == F.col("lo_all")
    edges = grid.select(
        "bin",
        F.when(single, F.col("lo_all")).otherwise(F.col("lo_all") + (F.col("bin") - 1) * w).alias("lo"),
        F.when(single, F.col("lo_all"))
        .when(F.col("bin") == bins, F.col("hi_all"))
        .otherwise(F.col("lo_all") + F.col("bin") * w)
        .alias("hi"),
    )
    # The grid has at most ``bins`` rows.
    return (
        edges.join(F.broadcast(counts), "bin", "left")
        .select(F.col("bin").cast("int"), "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
        .orderBy("bin")
    )


def efficiency_vs_heater(by_temp: DataFrame, hvac: DataFrame) -> DataFrame:
    """Charge per km beside heater power per band (bands from either side)."""
    return (
        by_temp.select("temp_band", "avg_soc_pct_per_km")
        .join(hvac.select("temp_band", "avg_heater_kw"), "temp_band", "full")
        .orderBy("temp_band")
    )


def null_rate_matrix(card: DataFrame) -> DataFrame:
    """File-by-column matrix of null rates, sorted by file."""
    return (
        _null_rates(card)
        .groupBy("source_file")
        .pivot("check_name", DATA_COLUMNS)
        .agg(F.first("flagged_pct"))
        .select("source_file", *[F.col(c).cast("double") for c in DATA_COLUMNS])
        .orderBy("source_file")
    )


def position_sample(bronze: DataFrame, n: int = 60_000, seed: int = 17) -> DataFrame:
    """A uniform sample without replacement of ``min(n, eligible)`` valid GPS positions.

    Each eligible ping gets a pseudo-random number from a seeded hash of its
    load position; the sample is the ``n`` smallest. To keep the final top-n
    small on any cluster, rows are first thinned by a threshold that keeps
    about ``n`` plus a generous margin in expectation; if the margin ever
    falls short, the threshold is raised until it does not, so the result
    is always exactly the ``n`` smallest.
    """
    lat, lon = F.col("lat"), F.col("lon")
    eligible = bronze.filter(
        lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0) & ~F.isnan(lat) & ~F.isnan(lon)
    ).select("load_seq", "lon", "lat")
    # Low 53 bits of a seeded 64-bit hash, scaled to a uniform double in [0, 1).
    u = F.xxhash64(F.col("load_seq"), F.lit(seed)).bitwiseAND(F.lit(2**53 - 1)).cast("double") / F.lit(float(2**53))
    keyed = eligible.withColumn("_u", u)
    total = eligible.count()
    if total <= n:
        return keyed.select("lon", "lat")
    frac = min(1.0, (n + 10.0 * math.sqrt(n) + 1000.0) / total)
    while True:
        cand = keyed.filter(F.col("_u") < F.lit(frac))
        if frac >= 1.0 or cand.count() >= n:
            break
        frac = min(1.0, frac * 2.0)
    return cand.orderBy("_u", "load_seq").limit(n).select("lon", "lat")


def energy_vs_distance(eff: DataFrame) -> DataFrame:
    return eff.filter(
        F.col("distance_km").between(0.5, 40.0)
        & F.col("net_consumed_wh").between(0.0, 8000.0)
        & (F.col("soc_drop_pct") > 0)
    ).select("distance_km", "net_consumed_wh", "avg_oat_c")


def showcase_session(
    summary: DataFrame,
    eff: DataFrame,
    min_km: float = 5.0,
    min_drop: float = 8.0,
    min_pings: int = 200,
) -> DataFrame:
    """The EV session with the most pings among long ones with a clear charge drop; maybe none."""
    s = summary.filter((F.col("distance_km") > min_km) & (F.col("n_pings") > min_pings)).select(
        "session_key", "n_pings"
    )
    e = eff.filter((F.col("engine_type") == "EV") & (F.col("soc_drop_pct") > min_drop)).select("session_key")
    return s.join(e, "session_key").orderBy(F.desc("n_pings"), "session_key").limit(1).select("session_key")


def discharge_curve(silver: DataFrame, pick: DataFrame) -> DataFrame:
    """SOC readings of the picked session in time order; minutes count from the trip's start."""
    # ``pick`` has at most one row.
    return (
        silver.join(F.broadcast(pick), "session_key", "left_semi")
        .filter(F.col("hv_soc_pct").isNotNull())
        .orderBy(F.col("ts_ms").asc_nulls_last(), "load_seq")
        .select((F.col("ts_ms") / F.lit(60000.0)).alias("minutes"), "hv_soc_pct")
    )


def fleet_daily_distance(fact: DataFrame) -> DataFrame:
    """Sessions, distance, moving and total time per study day and drivetrain."""
    return (
        fact.filter(F.col("start_day").isNotNull())
        .groupBy(F.floor("start_day").cast("bigint").alias("day"), "engine_type")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("distance_km").alias("distance_km"),
            F.sum("moving_s").alias("moving_s"),
            F.sum("duration_s").alias("duration_s"),
        )
    )


# SQL stating the expected chart datasets (DuckDB dialect), used by the tests.

TOP_NULL_COLUMNS_SQL = f"""
SELECT check_name, {_r("avg(flagged_pct)", 1)} AS pct FROM ({NULL_RATE_CHECKS_SQL})
GROUP BY check_name ORDER BY pct DESC, check_name LIMIT 12
"""

VIOLATION_RANKING_SQL = f"""
SELECT check_name, avg(flagged_pct) AS pct FROM ({RANGE_VIOLATION_CHECKS_SQL})
GROUP BY check_name ORDER BY pct DESC NULLS LAST, check_name
"""

NULL_RATE_MATRIX_SQL = f"""
SELECT source_file, {", ".join(f"max(flagged_pct) FILTER (WHERE check_name = '{c}') AS {c}" for c in DATA_COLUMNS)}
FROM ({NULL_RATE_CHECKS_SQL}) GROUP BY source_file ORDER BY source_file
"""

SESSIONS_PER_TRIP_SQL = f"""
SELECT least(n_sessions, 5) AS sessions_per_trip, count(*) AS n FROM trip_validation
GROUP BY 1 ORDER BY 1
"""

DURATION_HISTOGRAM_SQL = """
WITH taken AS (SELECT duration_s / 60.0e0 AS m FROM session_summary WHERE duration_s BETWEEN 0 AND 7200),
span AS (SELECT min(m) AS a, max(m) AS z FROM taken),
edges AS (
  SELECT k AS bin, a + (k - 1) * ((z - a) / 40.0e0) AS lo, CASE WHEN k = 40 THEN z ELSE a + k * ((z - a) / 40.0e0) END AS hi
  FROM span, range(1, 41) t(k) WHERE z > a
  UNION ALL SELECT 1, a, z FROM span WHERE z = a
)
SELECT CAST(bin AS INTEGER) AS bin, lo, hi, count(m) AS n
FROM edges LEFT JOIN taken ON m >= lo AND (m < hi OR m = hi AND hi = (SELECT z FROM span))
GROUP BY ALL ORDER BY bin
"""

EFFICIENCY_VS_HEATER_SQL = f"""
SELECT coalesce(e.temp_band, h.temp_band) AS temp_band, e.avg_soc_pct_per_km, h.avg_heater_kw
FROM efficiency_by_temp e FULL OUTER JOIN hvac_by_temp h ON e.temp_band = h.temp_band
ORDER BY 1
"""

SHOWCASE_SESSION_SQL = f"""
SELECT s.session_key FROM session_summary s JOIN session_efficiency e ON e.session_key = s.session_key
WHERE e.engine_type = 'EV' AND s.distance_km > 5 AND e.soc_drop_pct > 8 AND s.n_pings > 200
ORDER BY s.n_pings DESC, s.session_key LIMIT 1
"""

DISCHARGE_CURVE_SQL = f"""
SELECT ts_ms / 60000.0e0 AS minutes, hv_soc_pct FROM silver_pings
WHERE session_key IN ({SHOWCASE_SESSION_SQL}) AND hv_soc_pct IS NOT NULL
ORDER BY ts_ms NULLS LAST, load_seq
"""

FLEET_DAILY_DISTANCE_SQL = f"""
SELECT CAST(floor(start_day) AS BIGINT) AS day, engine_type, count(*) AS n_rows, sum(distance_km) AS distance_km,
  sum(moving_s) AS moving_s, sum(duration_s) AS duration_s
FROM ({SESSION_FACT_SQL}) WHERE start_day IS NOT NULL GROUP BY 1, 2
"""
