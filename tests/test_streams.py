"""Each streaming job's final table equals its batch table over the whole input."""

import zlib

import pytest
from pyspark.sql import functions as F
from voltaic.plans import runs
from voltaic.runtime import scratch_dir
from voltaic.sources.tables import read_table
from voltaic.streaming import jobs
from voltaic.streaming.trips import ping_stream

PAIRS = {
    "streaming_session_summary": runs.session_summary,
    "streaming_session_energy": runs.session_efficiency,
    "streaming_file_quality": runs.quality_scorecard,
}


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_stream_equals_batch(spark, sf_dir, name):
    assert _same(getattr(runs, name)(spark, sf_dir), PAIRS[name](spark, sf_dir))


def test_stream_resumes_after_a_stop(spark, sf_dir):
    """Stop after half of the pings, add the rest, restart on the same folder: same final table."""
    source, work = scratch_dir(spark, "resume-source"), scratch_dir(spark, "resume-work")
    pings = read_table(spark, sf_dir, "pings")
    middle = pings.approxQuantile("load_seq", [0.5], 0.01)[0]
    for half in (F.col("load_seq") < middle, F.col("load_seq") >= middle):
        pings.filter(half).repartition(2).write.mode("append").parquet(source)
        final = jobs.session_summary_stream(spark, ping_stream(spark, source, 1), work, 8)
    assert _same(final, runs.session_summary(spark, sf_dir))
