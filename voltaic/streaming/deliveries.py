"""Landing of deliveries that arrive in pieces, checked against the sender's manifest.

A delivery's lines may be spread over many batches, and the stream may stop
between any two of them. Each batch stores its lines under its own number and
looks again at the deliveries it touched: one that matches the manifest, or that
nobody announced, is landed whole in place of what it had landed before; a
broken one is noted and lands nothing. What a file's rows are follows from the
notes alone, so it doesn't matter where the stream stopped, and a batch that is
repeated after a stop overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.operators.ingest import verify_deliveries
from voltaic.plans.bronze import DELIVERY, latest_deliveries, write_by_delivery
from voltaic.plans.layers import TableStore
from voltaic.runtime import bounded_broadcast
from voltaic.sources.landing import land_lines
from voltaic.streaming.landing import LANDED_SCHEMA

LINE_SCHEMA = "source_path string, source_file string, line_no bigint, line string, received_at timestamp"
NOTE_SCHEMA = "source_path string, source_file string, received_at timestamp, received_lines bigint, sent_lines bigint, broken boolean"


class CheckedLanding:
    """A stream of delivered lines, landed into tables of ``store``.

    ``landed`` and ``quarantine`` hold rows and rejected lines by delivery,
    ``notes`` what is known of each delivery after each batch.
    """

    def __init__(self, store: TableStore, manifest: DataFrame):
        self.store, self.manifest = store, manifest

    def run(self, lines: DataFrame) -> None:
        """Land all lines that are available and stop; a later call goes on from there."""
        query = lines.writeStream.foreachBatch(self._on_batch).option("checkpointLocation", self.store.path("progress"))
        query.trigger(availableNow=True).start().awaitTermination()

    def _on_batch(self, batch: DataFrame, number: int) -> None:
        self.store.write(f"arrived/batch={number}", batch.select(*(c.split()[0] for c in LINE_SCHEMA.split(", "))), ["source_path"])
        arrived = self.store.spark.read.schema(f"{LINE_SCHEMA}, batch long").parquet(self.store.path("arrived"))
        touched = bounded_broadcast(arrived.where(F.col("batch") == number).select("source_path").distinct())
        # Lines are stored by delivery, so only files of these deliveries are read. A line sent twice counts once.
        lines = arrived.where(F.col("batch") <= number).join(touched, "source_path", "left_semi").dropDuplicates(["source_path", "line_no"])
        found = verify_deliveries(lines, self.manifest.join(touched, "source_path", "left_semi"))
        known = lines.groupBy("source_path").agg(F.first("source_file").alias("source_file"), F.max("received_at").alias("received_at"))
        broken = ~F.col("verdict").isin("intact", "unannounced")
        notes = known.join(found, "source_path").select("source_path", "source_file", "received_at", "received_lines", "sent_lines", broken.alias("broken"))
        pending = self.store.write(f"pending/batch={number}", notes)
        landed = land_lines(lines.join(bounded_broadcast(pending.where("not broken").select("source_path")), "source_path", "left_semi"))
        for name, rows in (("landed", landed.rows.drop("load_seq")), ("quarantine", landed.quarantine)):
            write_by_delivery(self.store, name, rows.withColumn(DELIVERY, F.col("source_path")), "dynamic")
        # The notes come last: until then readers go by those of the batches before.
        self.store.write(f"notes/batch={number}", pending)

    def deliveries(self) -> DataFrame:
        """Every delivery as it stands after the last batch that touched it."""
        notes = self.store.spark.read.schema(f"{NOTE_SCHEMA}, batch long").parquet(self.store.path("notes"))
        fields = [c.split()[0] for c in NOTE_SCHEMA.split(", ")]
        last = notes.groupBy("source_path").agg(F.max_by(F.struct(*fields[1:]), "batch").alias("last"))
        return last.select("source_path", "last.*")

    def broken(self) -> DataFrame:
        """Deliveries to be sent again, with the lines received and announced."""
        return self.deliveries().where("broken").select("source_path", "received_lines", "sent_lines")

    def rows(self) -> DataFrame:
        """Each file's rows from its latest delivery that isn't broken."""
        current = latest_deliveries(self.deliveries().where("not broken")).select(F.col("source_path").alias("_path"))
        stored = self.store.spark.read.schema(f"{LANDED_SCHEMA}, {DELIVERY} string").parquet(self.store.path("landed"))
        return stored.join(bounded_broadcast(current), F.col(DELIVERY) == F.col("_path"), "left_semi").drop(DELIVERY)
