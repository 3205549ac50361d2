"""Plan shape: no Python evaluation, few passes over the pings, pruned scans."""

import pytest
from pyspark.sql import functions as F

from voltaic.plans.fleet import FleetTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _shuffles(df, column: str) -> int:
    """How many shuffles in the plan carry ``column``."""
    todo, found = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        if node.nodeName() == "Exchange":
            found += f"{column}#" in node.output().mkString(",")
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
    return found


def test_silver_reads_the_pings_twice_at_most(spark, sf_dir, no_aqe):
    """Once for the rows and once for what each chunk of a trip tells its neighbours."""
    silver = FleetTables.from_dir(spark, sf_dir).silver
    plan = _plan(silver)
    assert plan.count("FileScan parquet") <= 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Sensor readings are shuffled by key, to drop copies, and by trip.
    assert _shuffles(silver, "rpm") <= 2


@pytest.mark.parametrize("table", ["summary", "efficiency", "fact"])
def test_session_tables_share_one_pass(spark, sf_dir, no_aqe, table):
    """Pings without a vehicle or trip form a sequence of their own; only they are read again."""
    plan = _plan(getattr(FleetTables.from_dir(spark, sf_dir), table))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "ts_ms" in line]
    whole = [line for line in scans if "IsNull(veh_id)" not in line]
    assert len(whole) <= 2 and len(scans) <= 6


def test_scans_read_only_needed_columns(spark, sf_dir):
    t = FleetTables.from_dir(spark, sf_dir)
    plan = _plan(t.bronze.groupBy("source_file").count())
    assert "ReadSchema: struct<source_file:string>" in plan


def test_tables_written_one_by_one_read_the_pings_once(spark, sf_dir):
    """Every table from ``kept()`` starts from stored sessions and checks."""
    plain = FleetTables.from_dir(spark, sf_dir)
    kept = plain.kept()
    for name in ("fact", "by_temp", "hvac", "by_drivetrain", "validation", "scorecard"):
        assert not [f for f in getattr(kept, name).inputFiles() if "pings" in f], name
    assert sorted(kept.by_temp.collect()) == sorted(plain.by_temp.collect())


def test_silver_of_a_session_needs_only_its_trip(spark, sf_dir):
    tables = FleetTables.from_dir(spark, sf_dir)
    picked = tables.summary.where("session_key is not null").orderBy(F.desc("n_pings")).limit(1).select("session_key").localCheckpoint()
    of_session = lambda silver: sorted(silver.join(picked, "session_key", "left_semi").select("load_seq", "session_key", "dt_ms").collect(), key=str)
    found = tables.silver_of(picked)
    assert found.select("veh_id", "trip").distinct().count() == 1
    assert of_session(found) == of_session(tables.silver)
