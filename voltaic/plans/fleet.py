"""All layer tables over one bronze frame, built lazily and shared.

Accessing ``silver`` then ``summary`` then ``efficiency`` composes one plan;
Spark's exchange reuse lets the trip-partitioned session chain be computed
once per action even when several tables read it. A job that writes
several tables, each with an action of its own, takes them from ``kept()``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import energy, quality, reports, serving, sessions
from voltaic.runtime import scratch_dir
from voltaic.schema import EFFICIENCY_COLUMNS, SUMMARY_COLUMNS, TRIP_KEY
from voltaic.sources.rules import RangeRule, load_rules
from voltaic.sources.tables import read_table
from voltaic.sources.vehicles import vehicle_dimension


class FleetTables:
    """Lazily derived tables of the quality, session, energy and serving layers."""

    def __init__(
        self,
        spark: SparkSession,
        bronze: DataFrame,
        vehicles: DataFrame | None = None,
        rules: list[RangeRule] | None = None,
        gap_ms: int = sessions.DEFAULT_GAP_MS,
    ):
        self.spark = spark
        self.bronze = bronze
        self._vehicles = vehicles
        self._rules = rules
        self.gap_ms = gap_ms

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, **kw) -> "FleetTables":
        """Tables over ``pings``, the two workbooks and ``dq_rules`` stored under ``data_dir``."""
        bronze = read_table(spark, data_dir, "pings")
        vehicles = vehicle_dimension(
            read_table(spark, data_dir, "fleet_ice_hev"), read_table(spark, data_dir, "fleet_phev_ev")
        )
        t = cls(spark, bronze, vehicles, **kw)
        t._rules_dir = data_dir
        return t

    @property
    def vehicles(self) -> DataFrame:
        if self._vehicles is None:
            raise ValueError("no vehicle dimension given")
        return self._vehicles

    @cached_property
    def rules(self) -> list[RangeRule]:
        if self._rules is not None:
            return self._rules
        return load_rules(read_table(self.spark, self._rules_dir, "dq_rules"))

    def kept(self) -> "FleetTables":
        """The same tables over session totals and a scorecard that are computed and stored now.

        Whatever is written from them afterwards reads a row for each session
        or check, and not the pings again.
        """
        tables = FleetTables(self.spark, self.bronze, self._vehicles, self.rules, self.gap_ms)
        for name in ("totals", "scorecard"):
            path = scratch_dir(self.spark, name)
            getattr(self, name).write.parquet(path)
            setattr(tables, name, self.spark.read.parquet(path))
        return tables

    # quality layer
    @cached_property
    def quality(self) -> quality.QualityResult:
        return quality.QualityResult(self.bronze, self.rules)

    @cached_property
    def scorecard(self) -> DataFrame:
        return self.quality.scorecard

    # session layer
    @cached_property
    def silver(self) -> DataFrame:
        return sessions.silver_pings(self.bronze, self.gap_ms)

    @cached_property
    def stepped_silver(self) -> DataFrame:
        """Silver that keeps each ping's path step, so a summary needs no further window."""
        return sessions.silver_pings(self.bronze, self.gap_ms, keep_chunks=True)

    @cached_property
    def totals(self) -> DataFrame:
        """The session summary with the sums that energy and climate figures need, in one pass over the pings."""
        return sessions.session_summary(self.stepped_silver, more=energy.session_sums())

    @property
    def summary(self) -> DataFrame:
        return self.totals.select(*SUMMARY_COLUMNS)

    @cached_property
    def validation(self) -> DataFrame:
        return sessions.trip_validation(self.summary)

    # energy layer
    @cached_property
    def battery(self) -> DataFrame:
        return energy.battery_pings(self.silver, self.vehicles)

    @cached_property
    def rated_sessions(self) -> DataFrame:
        return energy.with_efficiency(self.totals, self.vehicles)

    @property
    def efficiency(self) -> DataFrame:
        return self.rated_sessions.where("has_energy").select(*EFFICIENCY_COLUMNS)

    @cached_property
    def by_temp(self) -> DataFrame:
        return energy.efficiency_by_temp(self.efficiency)

    @cached_property
    def hvac(self) -> DataFrame:
        return energy.hvac_by_temp(self.totals, self.vehicles)

    @cached_property
    def by_drivetrain(self) -> DataFrame:
        return energy.efficiency_by_drivetrain(self.spark, self.efficiency)

    # serving layer
    @cached_property
    def fact(self) -> DataFrame:
        return serving.session_fact(self.rated_sessions, self.vehicles)

    def silver_of(self, picked: DataFrame) -> DataFrame:
        """Silver pings of all trips with one of the few sessions ``picked``, made from the pings of these trips alone."""
        trips = self.summary.join(F.broadcast(picked), "session_key", "left_semi").select(*TRIP_KEY).distinct()
        return sessions.silver_pings(self.bronze.join(F.broadcast(trips), TRIP_KEY, "left_semi"), self.gap_ms)

    def showcase(self, **kw) -> DataFrame:
        return reports.showcase_session(self.summary, self.efficiency, **kw)
