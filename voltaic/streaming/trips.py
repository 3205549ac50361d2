"""Incremental maintenance of trip-scoped results over a stream of pings.

Every session, energy and quality result depends only on the pings of one
``(veh_id, trip)``. A streaming job therefore:

1. appends each micro-batch to a *state table* of pings seen so far,
   partitioned by a hash bucket of the trip and by batch id (a replayed
   batch overwrites its own partitions, so replays never double rows);
2. finds the trips the batch touched and recomputes exactly those trips from
   all their stored pings, with the same batch operators as the layer jobs,
   so late and re-sent pings are merged as if the table had been whole;
3. appends the recomputed rows, tagged with the batch id, to an *upsert
   log*; a reader takes, for every trip, the rows of the latest batch that
   touched it (merge on read).

Offsets are checkpointed by Structured Streaming, so a stopped job resumes
at the first unprocessed batch. The final table does not depend on where
batch boundaries fell, because every trip's rows are always recomputed
from all of its pings.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.schema import BRONZE_COLUMNS, bronze_schema

BATCH = "_batch"
BUCKET = "_bucket"
DEFAULT_BUCKETS = 64


# The unit of recomputation: a trip, except that every ping with a NULL
# vehicle or trip belongs to one shared unit, because such pings form one
# sequence for distances and must be recomputed together.
UNIT_KEY = ["_uveh", "_utrip"]
UNIT_SCHEMA = "_uveh bigint, _utrip int, _batch bigint"


def with_unit(df: DataFrame) -> DataFrame:
    both = F.col("veh_id").isNotNull() & F.col("trip").isNotNull()
    return df.withColumn("_uveh", F.when(both, F.col("veh_id"))).withColumn("_utrip", F.when(both, F.col("trip")))


def trip_bucket(n_buckets: int) -> F.Column:
    """Stable bucket of a recomputation unit (NULL parts hash consistently)."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in UNIT_KEY]), F.lit(n_buckets)).cast("int")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class TripState:
    """Pings seen so far, partitioned by trip bucket and batch."""

    def __init__(self, spark: SparkSession, root: str, n_buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = os.path.join(root, "state_pings")
        self.n_buckets = n_buckets
        # Stored pings lie under their bucket, so a restart must use the same number of buckets.
        kept = os.path.join(root, "state_buckets")
        if not _path_exists(spark, kept):
            spark.range(n_buckets, n_buckets + 1).write.parquet(kept)
        elif (before := spark.read.schema("id long").parquet(kept).first()[0]) != n_buckets:
            raise ValueError(f"the stored state has {before} buckets, not {n_buckets}")

    def append(self, batch: DataFrame, batch_id: int) -> None:
        (
            with_unit(batch.select(*BRONZE_COLUMNS))
            .withColumn(BUCKET, trip_bucket(self.n_buckets))
            .drop(*UNIT_KEY)
            .withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET, BATCH)
            .parquet(self.path)
        )

    def touched_rows(self, batch: DataFrame) -> DataFrame:
        """All stored pings of the trips present in ``batch``.

        Bucket pruning skips the state of untouched buckets; the semi-join
        then keeps only the touched trips.
        """
        units = with_unit(batch).select(*UNIT_KEY).distinct().withColumn(BUCKET, trip_bucket(self.n_buckets))
        buckets = [r[0] for r in units.select(BUCKET).distinct().collect()]  # at most n_buckets values
        stored = with_unit(self.spark.read.parquet(self.path).filter(F.col(BUCKET).isin(buckets)))
        cond = [stored[c].eqNullSafe(units[c]) for c in UNIT_KEY] + [stored[BUCKET] == units[BUCKET]]
        return stored.join(units, cond, "left_semi").select(*BRONZE_COLUMNS)


class UpsertLog:
    """Results per trip, appended per batch; readers see the latest batch of each trip."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.touched_path = path + "_trips"

    def write(self, rows: DataFrame, batch: DataFrame, batch_id: int) -> None:
        """Record ``rows`` (carrying ``veh_id`` and ``trip``) as the state of the batch's units."""
        units = with_unit(batch).select(*UNIT_KEY).distinct()
        for df, p in ((with_unit(rows), self.path), (units, self.touched_path)):
            (
                df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH)
                .parquet(p)
            )

    def read(self, schema: str | None = None) -> DataFrame:
        if not _path_exists(self.spark, self.touched_path):
            if schema is None:
                raise FileNotFoundError(self.path)
            return self.spark.createDataFrame([], schema)
        touched = self.spark.read.schema(UNIT_SCHEMA).parquet(self.touched_path)
        w = Window.partitionBy(*UNIT_KEY)
        latest = touched.withColumn("_last", F.max(BATCH).over(w)).filter(F.col(BATCH) == F.col("_last")).drop(
            "_last"
        )
        if not _path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            # Batches may have written no rows, leaving nothing to infer a schema from.
            reader = reader.schema(f"{schema}, {UNIT_SCHEMA}")
        rows = reader.parquet(self.path)
        cond = [rows[c].eqNullSafe(latest[c]) for c in UNIT_KEY] + [rows[BATCH] == latest[BATCH]]
        return rows.join(latest, cond, "left_semi").drop(BATCH, *UNIT_KEY)


def ping_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pings arriving as Parquet files in ``source_dir`` (bronze schema, fixed)."""
    r = spark.readStream.schema(bronze_schema())
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


def run_trip_stream(
    spark: SparkSession,
    source: DataFrame,
    work_dir: str,
    recompute: Callable[[DataFrame, DataFrame, int], None],
    n_buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True,
) -> None:
    """Drive ``recompute(touched_pings, batch, batch_id)`` over a ping stream.

    ``work_dir`` holds the stream checkpoint and the state table; rerunning
    with the same ``work_dir`` resumes. With ``available_now`` the call
    returns once every available file has been processed.
    """
    state = TripState(spark, work_dir, n_buckets)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        state.append(batch, batch_id)
        recompute(state.touched_rows(batch), batch, batch_id)

    w = source.writeStream.foreachBatch(on_batch).option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    q = w.start()
    if available_now:
        q.awaitTermination()
