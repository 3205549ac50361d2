"""Column names and types shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Natural key of a ping; it is not enforced by the data.
NATURAL_KEY = ["veh_id", "trip", "ts_ms"]
TRIP_KEY = ["veh_id", "trip"]

# The 22 data columns of a bronze ping, in table order, with their types.
DATA_COLUMN_TYPES: list[tuple[str, T.DataType]] = [
    ("day_num", T.DoubleType()),
    ("veh_id", T.LongType()),
    ("trip", T.IntegerType()),
    ("ts_ms", T.LongType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("speed_kmh", T.DoubleType()),
    ("maf_g_s", T.DoubleType()),
    ("rpm", T.DoubleType()),
    ("abs_load_pct", T.DoubleType()),
    ("oat_c", T.DoubleType()),
    ("fuel_rate_lph", T.DoubleType()),
    ("ac_kw", T.DoubleType()),
    ("ac_w", T.DoubleType()),
    ("heater_w", T.DoubleType()),
    ("hv_current_a", T.DoubleType()),
    ("hv_soc_pct", T.DoubleType()),
    ("hv_voltage_v", T.DoubleType()),
    ("stft_b1", T.DoubleType()),
    ("stft_b2", T.DoubleType()),
    ("ltft_b1", T.DoubleType()),
    ("ltft_b2", T.DoubleType()),
]
DATA_COLUMNS = [name for name, _ in DATA_COLUMN_TYPES]
DOUBLE_COLUMNS = [n for n, t in DATA_COLUMN_TYPES if isinstance(t, T.DoubleType)]

# CSV header names of the weekly logs, in the same order as DATA_COLUMNS.
CSV_HEADERS = [
    "DayNum",
    "VehId",
    "Trip",
    "Timestamp(ms)",
    "Latitude[deg]",
    "Longitude[deg]",
    "Vehicle Speed[km/h]",
    "MAF[g/sec]",
    "Engine RPM[RPM]",
    "Absolute Load[%]",
    "OAT[DegC]",
    "Fuel Rate[L/hr]",
    "Air Conditioning Power[kW]",
    "Air Conditioning Power[Watts]",
    "Heater Power[Watts]",
    "HV Battery Current[A]",
    "HV Battery SOC[%]",
    "HV Battery Voltage[V]",
    "Short Term Fuel Trim Bank 1[%]",
    "Short Term Fuel Trim Bank 2[%]",
    "Long Term Fuel Trim Bank 1[%]",
    "Long Term Fuel Trim Bank 2[%]",
]
HEADER_TO_COLUMN = dict(zip(CSV_HEADERS, DATA_COLUMNS))

BRONZE_COLUMNS = ["load_seq", "source_file", *DATA_COLUMNS]

# Columns that cleaning drops: engine-only signals no later layer reads.
UNUSED_AFTER_CLEANING = ["maf_g_s", "ac_w", "stft_b1", "stft_b2", "ltft_b1", "ltft_b2"]
CLEAN_COLUMNS = [c for c in BRONZE_COLUMNS if c not in UNUSED_AFTER_CLEANING]
SILVER_COLUMNS = [*CLEAN_COLUMNS, "session_idx", "session_key", "dt_ms"]

SESSION_GROUP = ["session_key", "source_file", "veh_id", "trip", "session_idx"]

SCORECARD_COLUMNS = [
    "source_file",
    "check_category",
    "check_name",
    "n_total",
    "n_flagged",
    "flagged_pct",
    "metric_value",
]

SUMMARY_COLUMNS = [
    *SESSION_GROUP,
    "start_day",
    "end_day",
    "duration_s",
    "n_pings",
    "distance_km",
    "moving_s",
    "idle_s",
    "avg_speed_kmh",
    "avg_oat_c",
    "soc_start",
    "soc_end",
]

EFFICIENCY_COLUMNS = [
    "session_key",
    "veh_id",
    "engine_type",
    "avg_oat_c",
    "distance_km",
    "duration_s",
    "soc_start",
    "soc_end",
    "soc_drop_pct",
    "discharge_wh",
    "regen_wh",
    "net_consumed_wh",
    "soc_pct_per_km",
    "wh_per_km",
]

# Signals whose dropouts (runs of missing readings) are tracked.
DROPOUT_SIGNALS = ["speed_kmh", "rpm", "oat_c", "hv_soc_pct"]

BATTERY_ENGINE_TYPES = ["PHEV", "EV"]


def bronze_schema() -> T.StructType:
    """Schema of a stored bronze table (pings)."""
    fields = [
        T.StructField("load_seq", T.LongType()),
        T.StructField("source_file", T.StringType()),
    ]
    fields += [T.StructField(n, t) for n, t in DATA_COLUMN_TYPES]
    return T.StructType(fields)
