"""voltaic: a PySpark engine for vehicle-fleet telemetry.

It lands weekly CSV ping logs into a typed bronze table, scores their quality
against configurable range rules, rebuilds driving sessions from pauses in
time, integrates battery energy per session, and reports efficiency by outside
temperature. Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so the same code runs on a laptop or a cluster.

Subpackages:

* ``voltaic.sources``   - readers: stored tables, CSV landing, vehicles, rules
* ``voltaic.functions`` - column expressions (rounding, haversine, bands, casts)
* ``voltaic.operators`` - quality, sessions, energy, fleet, reports, serving
* ``voltaic.plans``     - layer jobs that persist tables and can rerun alone
* ``voltaic.streaming`` - Structured Streaming versions of the layer jobs
"""

__all__ = ["schema"]
