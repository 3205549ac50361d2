"""Continuous landing of weekly CSV deliveries.

Delivered files are read as a text stream with a fixed one-column schema,
in the order they arrived (file modification time). Each micro-batch is
landed exactly like a batch landing run - line numbers rebuilt per file
split, fields bound by header name, malformed lines quarantined - and then
merged per weekly file: a file's rows always come from its latest delivery.
The merge records which delivery each file came from, so replaying a batch
after a stop changes nothing, and a delivery that arrives weeks late is
landed like any other.

Files must appear in the landing folder whole (written elsewhere and moved
in), as with any file stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.plans.bronze import merge_lines, read_current
from voltaic.plans.layers import TableStore
from voltaic.schema import DATA_COLUMN_TYPES
from voltaic.sources.landing import lines_from_scan

LANDED_TABLE = "landed"
LANDED_SCHEMA = "source_path string, source_file string, line_no bigint, " + ", ".join(
    f"{name} {kind.simpleString()}" for name, kind in DATA_COLUMN_TYPES
)


def delivery_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text lines of delivered ``.csv`` files with their file metadata, as a stream."""
    r = (
        spark.readStream.schema("value string")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
    )
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.text(landing_root).select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def land_stream(source: DataFrame, store: TableStore, landing_root: str | None = None, available_now: bool = True) -> DataFrame:
    """Run the landing stream into ``store``; return the landed rows of each file's latest delivery.

    ``source`` streams text lines of files under ``landing_root``, as
    :func:`delivery_stream` gives them, or without a root numbered lines with the
    columns of ``LINE_COLUMNS``. A delivery must arrive whole in one batch.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if landing_root is not None:
            batch = lines_from_scan(batch.withColumn("mid", F.monotonically_increasing_id()), landing_root)
        merge_lines(store, batch, LANDED_TABLE)

    w = source.writeStream.foreachBatch(on_batch).option("checkpointLocation", os.path.join(store.root, "_landing_checkpoint"))
    q = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()
    if available_now:
        q.awaitTermination()
    return read_current(store, LANDED_TABLE, LANDED_SCHEMA)
