"""Layer jobs: each reads stored tables, writes its own, and can rerun alone.

Layers and the tables they own:

* ``bronze``   - ``bronze`` (partitioned by ``source_file``), ``deliveries``,
  ``quarantine``, ``landing_report``
* ``quality``  - ``dq_structural``, ``dq_dropout``, ``pipeline_health``
  (+ CSV), ``dq_summary``, ``worst_checks``
* ``sessions`` - ``silver``, ``session_totals``, ``silver_sessions``, ``silver_trip_validation``,
  ``split_summary``
* ``energy``   - ``gold_session_energy``, ``gold_efficiency_by_temp`` (+ CSV),
  ``gold_hvac_by_temp``
* ``export``   - ``serving/session_fact``, ``serving/vehicles``,
  ``serving/pipeline_health``, ``serving/efficiency_by_temp``,
  ``serving/hvac_by_temp`` and CSV copies

Each layer reads only the stored outputs of the layers before it (never the
CSV files) and overwrites only its own tables. Writing a layer's tables also
cuts the lineage, so a later layer starts from a short plan. The vehicle
dimension is rebuilt from the workbooks on every run.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import energy, quality, serving, sessions
from voltaic.operators.ingest import ingest_summary
from voltaic.schema import EFFICIENCY_COLUMNS, SILVER_COLUMNS, SUMMARY_COLUMNS
from voltaic.sources.landing import Landed
from voltaic.sources.rules import RangeRule


class MissingInput(RuntimeError):
    """A layer's stored input table does not exist."""


class TableStore:
    """Parquet tables (and CSV copies) under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def exists(self, name: str) -> bool:
        """Whether the table's folder exists (tables written per partition carry no root marker)."""
        jvm = self.spark.sparkContext._jvm
        jsc = self.spark.sparkContext._jsc
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p.getFileSystem(jsc.hadoopConfiguration()).exists(p)

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise MissingInput(f"stored table {name!r} is missing under {self.root}")
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """A headed CSV copy in one file; only for report-sized tables."""
        df.coalesce(1).write.mode("overwrite").option("header", True).csv(self.path(name + "_csv"))


def _stored_bronze(store: TableStore) -> DataFrame:
    from voltaic.plans.bronze import read_bronze

    return read_bronze(store)


def quality_layer(store: TableStore, rules: list[RangeRule], bronze: DataFrame | None = None) -> DataFrame:
    """Scorecard of bronze with its structural, dropout and score side tables.

    ``bronze`` defaults to the stored bronze table.
    """
    bronze = _stored_bronze(store) if bronze is None else bronze
    q = quality.QualityResult(bronze, rules)
    counts = store.write("dq_counts", q.counts)
    store.write("dq_structural", quality_structural(counts))
    dropout = store.write("dq_dropout", q.dropout)
    card = store.write("pipeline_health", quality.scorecard_from_counts(counts, dropout, rules))
    store.write_csv("pipeline_health", card)
    store.write("dq_summary", quality.quality_score(card))
    store.write("worst_checks", quality.worst_checks(card))
    return card


def quality_structural(counts: DataFrame) -> DataFrame:
    return counts.select(
        "source_file",
        "n_rows",
        F.col("n_dup").cast("bigint").alias("n_dup_key"),
        F.col("n_late").alias("n_out_of_order"),
    )


def sessionize_layer(
    store: TableStore, gap_ms: int = sessions.DEFAULT_GAP_MS, bronze: DataFrame | None = None
) -> DataFrame:
    """Silver pings, the session summary, trip validation and the split headline."""
    bronze = _stored_bronze(store) if bronze is None else bronze
    # Silver with its trip partitioning and path steps feeds both the stored table and
    # the summary; it is kept for the job so the pings are shuffled once.
    rich = sessions.silver_pings(bronze, gap_ms, keep_chunks=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.write("silver", rich.select(*SILVER_COLUMNS))
        totals = store.write("session_totals", sessions.session_summary(rich, more=energy.session_sums()))
    finally:
        rich.unpersist()
    summary = store.write("silver_sessions", totals.select(*SUMMARY_COLUMNS))
    validation = store.write("silver_trip_validation", sessions.trip_validation(summary))
    store.write("split_summary", sessions.split_summary(validation))
    return summary


def battery_gold_layer(store: TableStore, vehicles: DataFrame) -> DataFrame:
    """Session energy and efficiency, and the efficiency and HVAC tables by band."""
    totals = store.read("session_totals")
    rated = energy.with_efficiency(totals, vehicles).where("has_energy")
    eff = store.write("gold_session_energy", rated.select(*EFFICIENCY_COLUMNS))
    by_temp = store.write("gold_efficiency_by_temp", energy.efficiency_by_temp(eff))
    store.write_csv("gold_efficiency_by_temp", by_temp.orderBy("temp_band"))
    store.write("gold_hvac_by_temp", energy.hvac_by_temp(totals, vehicles))
    return by_temp.orderBy("temp_band")


def serving_export(store: TableStore, vehicles: DataFrame) -> DataFrame:
    """Serving copies for dashboards; every table is overwritten whole."""
    rated = energy.with_efficiency(store.read("session_totals"), vehicles)
    card = store.read("pipeline_health")
    by_temp = store.read("gold_efficiency_by_temp")
    hvac = store.read("gold_hvac_by_temp")
    fact = store.write("serving/session_fact", serving.session_fact(rated, vehicles))
    store.write("serving/vehicles", vehicles)
    store.write("serving/pipeline_health", card)
    store.write("serving/efficiency_by_temp", by_temp)
    store.write("serving/hvac_by_temp", hvac)
    store.write_csv("serving/pipeline_health", card)
    store.write_csv("serving/efficiency_by_temp", by_temp.orderBy("temp_band"))
    return fact


def write_landing(store: TableStore, landed: Landed) -> DataFrame:
    """Store landed rows (replacing bronze whole), quarantine, accounting and a report.

    Returns the landed rows with their provenance columns, read back.
    """
    from voltaic.plans.bronze import read_bronze, write_bronze

    rows = store.write("landed", landed.rows)
    write_bronze(store, rows)
    store.write("quarantine", landed.quarantine)
    acc = store.write("landing_accounting", landed.accounting)
    store.write("landing_report", landing_report(read_bronze(store), acc))
    return rows


def landing_report(bronze: DataFrame, accounting: DataFrame) -> DataFrame:
    """Rows, files, duplicate keys and rejects of one landing run, as one row."""
    rejects = accounting.select(F.coalesce(F.sum("n_rejects"), F.lit(0)).cast("bigint")).scalar()
    return ingest_summary(bronze).withColumn("n_rejects", rejects)
