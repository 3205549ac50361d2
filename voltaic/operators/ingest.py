"""Load reports over bronze and the vehicle dimension.

Counts of distinct values are computed as two-level aggregates (group by the
value, then count groups) rather than ``count(DISTINCT ...)`` beside other
aggregates, which would make Spark expand every row once per distinct
expression. Each level combines map-side, so a heavily repeated key or a
vehicle with a large share of pings is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.runtime import bounded_broadcast
from voltaic.schema import DATA_COLUMNS, NATURAL_KEY
from voltaic.sources.vehicles import VEHICLE_DIMENSION_SQL

WEEK_IN_NAME = r"([0-9]{6})_week"
# log2 of the HyperLogLog register count: 2^16 registers, about 0.4% relative error.
HLL_LG_K = 16


def ingest_summary(bronze: DataFrame) -> DataFrame:
    """Rows, distinct files and rows beyond the first per natural key (NULL parts are values)."""
    per_key = bronze.groupBy(*NATURAL_KEY).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("k").alias("kind"), "n"
    )
    per_file = bronze.groupBy("source_file").agg(F.lit(0).cast("bigint").alias("n")).select(
        F.lit("f").alias("kind"), "n"
    )
    both = per_key.unionByName(per_file)
    n_rows = F.coalesce(F.sum(F.when(F.col("kind") == "k", F.col("n"))), F.lit(0)).cast("bigint")
    n_keys = F.count_if(F.col("kind") == "k")
    return both.agg(
        n_rows.alias("n_rows"),
        F.count_if(F.col("kind") == "f").alias("n_files"),
        (n_rows - n_keys).alias("n_dup_keys"),
    )


def approx_ingest_summary(bronze: DataFrame) -> DataFrame:
    """Exact rows and files; HyperLogLog estimates of distinct keys and vehicles.

    Sketches are built per file and merged, so the estimate never needs the
    keys in one place."""
    key = F.struct(
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in NATURAL_KEY],
        *[F.col(c).isNull().alias(f"{c}_null") for c in NATURAL_KEY],
    )
    per_file = bronze.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_agg(F.xxhash64(key), HLL_LG_K).alias("keys"),
        F.hll_sketch_agg(F.col("veh_id"), HLL_LG_K).alias("vehs"),
    )
    return per_file.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("keys")), F.lit(0)).cast("double").alias(
            "approx_distinct_keys"
        ),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("vehs")), F.lit(0)).cast("double").alias(
            "approx_distinct_vehicles"
        ),
    )


def cross_file_duplicates(bronze: DataFrame) -> DataFrame:
    """Natural keys found in two or more files, and whether their payloads differ.

    Repeated keys are rare, so a narrow count per key (combined map-side)
    first finds the keys loaded more than once, and only their rows are
    compared. Those keys meet the pings through a row-count-checked
    broadcast of a struct key, in which NULL parts match as values. Payloads
    (the non-key data columns) are compared as structs, where NULL equals
    NULL and NaN equals NaN; they differ when the smallest and largest
    payload of a key differ.
    """
    key = F.struct(*NATURAL_KEY).alias("_k")
    repeated = (
        bronze.groupBy(*NATURAL_KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= 2)
        .select(key)
    )
    rows = bronze.select(key, "source_file", "load_seq", *DATA_COLUMNS).join(
        bounded_broadcast(repeated), "_k", "left_semi"
    )
    payload = F.struct(*[c for c in DATA_COLUMNS if c not in NATURAL_KEY])
    per_file = rows.groupBy(*NATURAL_KEY, "source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("load_seq").alias("first_seq"),
        F.min(payload).alias("lo"),
        F.max(payload).alias("hi"),
    )
    per_key = per_file.groupBy(*NATURAL_KEY).agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_files"),
        F.min_by("source_file", "first_seq").alias("first_file"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return per_key.filter(F.col("n_files") >= 2).select(
        *NATURAL_KEY,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        "n_files",
        "first_file",
        (~F.col("lo").eqNullSafe(F.col("hi"))).alias("payload_differs"),
    )


def fleet_mix(vehicles: DataFrame) -> DataFrame:
    """Dimension rows per drivetrain, largest first (repeats count)."""
    return (
        vehicles.groupBy("engine_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.col("engine_type").asc_nulls_last())
    )


def duplicate_vehicle_entries(vehicles: DataFrame) -> DataFrame:
    """Vehicles listed more than once, with their distinct drivetrains."""
    return (
        vehicles.groupBy("veh_id")
        .agg(F.count(F.lit(1)).alias("n_entries"), F.array_sort(F.collect_set("engine_type")).alias("engine_types"))
        .filter(F.col("n_entries") >= 2)
        .withColumn("conflicting", F.size("engine_types") > 1)
    )


def unknown_vehicle_pings(bronze: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per file: pings whose vehicle is not in the dimension, such vehicles, and NULL-vehicle pings.

    Pings are reduced to one row per (file, vehicle) before meeting the dimension.
    """
    per_vehicle = bronze.groupBy("source_file", "veh_id").agg(F.count(F.lit(1)).alias("n"))
    known = vehicles.select("veh_id").where(F.col("veh_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    j = per_vehicle.join(known, "veh_id", "left")
    unknown = F.col("veh_id").isNotNull() & F.col("_known").isNull()
    return j.groupBy("source_file").agg(
        F.coalesce(F.sum(F.when(unknown, F.col("n"))), F.lit(0)).cast("bigint").alias("n_unknown_rows"),
        F.count_if(unknown).alias("n_unknown_vehicles"),
        F.coalesce(F.sum(F.when(F.col("veh_id").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias(
            "n_null_vehicle_rows"
        ),
    )


def week_of_file(name_col) -> F.Column:
    """Monday of the week written as ``yymmdd`` right before ``_week`` in a log file name."""
    digits = F.regexp_extract(name_col, WEEK_IN_NAME, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyMMdd"))


def weekly_volume(bronze: DataFrame) -> DataFrame:
    """Pings per file, dated by the week in its name, sorted by week (NULL last)."""
    return (
        bronze.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("pings"))
        .withColumn("week", week_of_file(F.col("source_file")))
        .orderBy(F.col("week").asc_nulls_last(), "source_file")
    )


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivered file: ``source_path, source_file, received_at``."""
    return lines.groupBy("source_path").agg(
        F.first("source_file").alias("source_file"), F.max("received_at").alias("received_at")
    )


def late_deliveries(lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """Every delivered file with its delay after the end of its week and whether it re-delivers."""
    d = deliveries(lines)
    week = week_of_file(F.col("source_file"))
    w = Window.partitionBy("source_file").orderBy(F.col("received_at").asc(), F.col("source_path").asc())
    stored = bronze.groupBy("source_file").agg(F.lit(True).alias("_stored"))
    week_end_s = (F.unix_date(F.col("week_start")) + F.lit(7)).cast("double") * F.lit(86400.0)
    hours = (F.unix_micros(F.col("received_at")) / F.lit(1e6) - week_end_s) / F.lit(3600.0)
    return (
        d.withColumn("week_start", week)
        .withColumn("delivery_no", F.row_number().over(w).cast("int"))
        .join(stored, "source_file", "left")
        .select(
            "source_path",
            "source_file",
            "week_start",
            "received_at",
            hours.alias("hours_after_week"),
            "delivery_no",
            ((F.col("delivery_no") > 1) | F.col("_stored").isNotNull()).alias("redelivery"),
        )
    )


def verify_deliveries(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Check what arrived of every delivery against what its sender announced.

    ``lines`` are delivered lines, ``manifest`` has ``source_path, sent_lines,
    sent_crc`` (sum of the CRC-32 of all sent lines). The verdict is
    ``unannounced``, ``not_received``, ``intact``, ``short`` (fewer lines than
    sent) or ``altered``. ``resend`` tells which deliveries are needed again:
    those that are incomplete or changed while no intact one has the same file
    name. Repeated manifest rows count once.
    """
    received = lines.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("received_lines"), F.sum(F.crc32(F.col("line").cast("binary"))).alias("received_crc")
    )
    announced = manifest.where("source_path is not null").groupBy("source_path").agg(
        F.max("sent_lines").alias("sent_lines"), F.collect_set(F.struct("sent_lines", "sent_crc")).alias("sent"), F.lit(True).alias("known")
    )
    both = received.join(announced, "source_path", "full").withColumn("received_lines", F.coalesce("received_lines", F.lit(0)))
    intact = F.exists("sent", lambda m: (m["sent_lines"] == F.col("received_lines")) & (m["sent_crc"] == F.col("received_crc")))
    verdict = (
        F.when(F.col("known").isNull(), "unannounced")
        .when(F.col("received_lines") == 0, "not_received")
        .when(intact, "intact")
        .when(F.col("received_lines") < F.col("sent_lines"), "short")
        .otherwise("altered")
    )
    judged = both.withColumn("verdict", verdict).withColumn("file", F.substring_index("source_path", "/", -1))
    whole = judged.where("verdict = 'intact'").select("file", F.lit(True).alias("whole")).distinct()
    missing = F.col("verdict").isin("not_received", "short", "altered") & F.col("whole").isNull()
    return judged.join(whole, "file", "left").select("source_path", "received_lines", "sent_lines", "verdict", missing.alias("resend"))


# SQL stating the expected results over the stored tables (DuckDB dialect), used by the tests.

INGEST_SUMMARY_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
  count(*) - count(DISTINCT (veh_id, trip, ts_ms)) AS n_dup_keys
FROM pings
"""

WEEKLY_VOLUME_SQL = """
SELECT source_file, count(*) AS pings,
  TRY_CAST(try_strptime(regexp_extract(source_file, '([0-9]{6})_week', 1), '%y%m%d') AS DATE) AS week
FROM pings GROUP BY source_file ORDER BY week NULLS LAST, source_file
"""

UNKNOWN_VEHICLE_PINGS_SQL = """
WITH known AS (SELECT DISTINCT veh_id FROM fleet_ice_hev UNION SELECT DISTINCT veh_id FROM fleet_phev_ev)
SELECT p.source_file,
  count(*) FILTER (WHERE p.veh_id IS NOT NULL AND k.veh_id IS NULL) AS n_unknown_rows,
  count(DISTINCT p.veh_id) FILTER (WHERE p.veh_id IS NOT NULL AND k.veh_id IS NULL) AS n_unknown_vehicles,
  count(*) FILTER (WHERE p.veh_id IS NULL) AS n_null_vehicle_rows
FROM pings p LEFT JOIN known k ON p.veh_id = k.veh_id
GROUP BY p.source_file
"""

FLEET_MIX_SQL = f"""
SELECT engine_type, count(*) AS n FROM ({VEHICLE_DIMENSION_SQL}) GROUP BY engine_type ORDER BY n DESC
"""

DUPLICATE_VEHICLE_ENTRIES_SQL = f"""
SELECT veh_id, count(*) AS n_entries,
  coalesce(list_sort(list_distinct(list(engine_type) FILTER (WHERE engine_type IS NOT NULL))), []) AS engine_types,
  len(coalesce(list_distinct(list(engine_type) FILTER (WHERE engine_type IS NOT NULL)), [])) > 1 AS conflicting
FROM ({VEHICLE_DIMENSION_SQL}) GROUP BY veh_id HAVING count(*) >= 2
"""

_PAYLOAD = ", ".join(c for c in DATA_COLUMNS if c not in NATURAL_KEY)

CROSS_FILE_DUPLICATES_SQL = f"""
SELECT veh_id, trip, ts_ms, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
  arg_min(source_file, load_seq) AS first_file,
  count(DISTINCT ({_PAYLOAD})) > 1 AS payload_differs
FROM pings GROUP BY veh_id, trip, ts_ms HAVING count(DISTINCT source_file) >= 2
"""

LATE_DELIVERIES_SQL = """
WITH d AS (
  SELECT source_path, any_value(source_file) AS source_file, max(received_at) AS received_at
  FROM ping_lines GROUP BY source_path
), w AS (
  SELECT *, TRY_CAST(try_strptime(regexp_extract(source_file, '([0-9]{6})_week', 1), '%y%m%d') AS DATE) AS week_start
  FROM d
)
SELECT source_path, source_file, week_start, received_at,
  (epoch_us(received_at) / 1e6 - (CAST(week_start - DATE '1970-01-01' AS BIGINT) + 7) * 86400.0) / 3600.0
    AS hours_after_week,
  CAST(row_number() OVER (PARTITION BY source_file ORDER BY received_at, source_path) AS INTEGER) AS delivery_no,
  row_number() OVER (PARTITION BY source_file ORDER BY received_at, source_path) > 1
    OR source_file IN (SELECT source_file FROM pings) AS redelivery
FROM w
"""
