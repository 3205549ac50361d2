"""Whole jobs over paths: landing runs, the full refresh and single-layer reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.plans import layers
from voltaic.plans.bronze import merge_lines, read_bronze
from voltaic.plans.layers import TableStore
from voltaic.sources.landing import land_lines
from voltaic.sources.rules import RangeRule

LAYERS = ["quality", "sessions", "energy", "export"]


def land_weekly_logs(lines: DataFrame, store: TableStore) -> DataFrame:
    """Land all delivered lines as the new bronze; return the landed rows.

    ``lines`` come from :func:`voltaic.sources.landing.read_delivery_lines`, or from
    a table of such lines.
    """
    return layers.write_landing(store, land_lines(lines))


def dev_sample_landing(lines: DataFrame, store: TableStore, n: int | None = 3) -> DataFrame:
    """Land only the first ``n`` deliveries in path order (all when ``n`` is 0 or None).

    The stored bronze is replaced, not appended to.
    """
    if n:
        first = lines.select("source_path").distinct().orderBy("source_path").limit(n)
        lines = lines.join(F.broadcast(first), "source_path", "left_semi")
    return layers.write_landing(store, land_lines(lines))


def full_refresh(
    store: TableStore,
    lines: DataFrame,
    vehicles: DataFrame,
    rules: list[RangeRule],
) -> DataFrame:
    """Merge new deliveries into bronze, then rebuild every later layer; return the headline table."""
    merge_lines(store, lines)
    bronze = read_bronze(store)
    layers.quality_layer(store, rules, bronze)
    layers.sessionize_layer(store, bronze=bronze)
    by_temp = layers.battery_gold_layer(store, vehicles)
    layers.serving_export(store, vehicles)
    return by_temp


def rerun_layer(
    store: TableStore,
    layer: str,
    vehicles: DataFrame,
    rules: list[RangeRule],
    bronze: DataFrame | None = None,
) -> DataFrame:
    """Rebuild one layer from the stored outputs of the layers before it.

    Only that layer's tables are overwritten; a missing stored input raises
    :class:`voltaic.plans.layers.MissingInput` before anything is written.
    """
    if layer == "quality":
        return layers.quality_layer(store, rules, bronze)
    if layer == "sessions":
        return layers.sessionize_layer(store, bronze=bronze)
    if layer == "energy":
        return layers.battery_gold_layer(store, vehicles)
    if layer == "export":
        for name in ("session_totals", "pipeline_health", "gold_efficiency_by_temp", "gold_hvac_by_temp"):
            store.read(name)
        return layers.serving_export(store, vehicles)
    raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")


def chart_datasets(tables) -> dict[str, DataFrame]:
    """The nine chart datasets over one set of layer tables (a ``FleetTables``)."""
    from voltaic.operators import ingest, quality, reports

    card, showcase = tables.scorecard, tables.showcase()
    return {
        "top_null_columns": reports.top_null_columns(card),
        "violation_ranking": reports.violation_ranking(card),
        "sessions_per_trip": reports.sessions_per_trip(tables.validation),
        "duration_histogram": reports.duration_histogram(tables.summary),
        "efficiency_vs_heater": reports.efficiency_vs_heater(tables.by_temp, tables.hvac),
        "efficiency_by_drivetrain": tables.by_drivetrain,
        "null_rate_matrix": reports.null_rate_matrix(card),
        "position_sample": reports.position_sample(tables.bronze),
        "energy_vs_distance": reports.energy_vs_distance(tables.efficiency),
        "discharge_curve": reports.discharge_curve(tables.silver_of(showcase), showcase),
        "weekly_volume": ingest.weekly_volume(tables.bronze),
        "worst_checks": quality.worst_checks(card),
    }


def chart_data_refresh(store: TableStore, tables) -> DataFrame:
    """Write every chart dataset under ``charts/`` and return their names and row counts."""
    spark = store.spark
    out = []
    for name, df in chart_datasets(tables.kept()).items():
        written = store.write(f"charts/{name}", df)
        out.append((name, written.count()))
    return spark.createDataFrame(out, "dataset string, n_rows bigint").orderBy(F.col("dataset"))
