"""Filling short sensor dropouts by interpolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.schema import DROPOUT_SIGNALS

MAX_GAP_MS = 30_000
CHUNK_MS = 1 << 22
_SESSION = ["veh_id", "trip", "session_idx"]
_KEYS = ["load_seq", "source_file", "veh_id", "trip", "ts_ms", "session_idx", "session_key"]


def fill_short_dropouts(silver: DataFrame, max_gap_ms: int = MAX_GAP_MS, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Session-labelled pings with missing readings put on the line between their neighbours.

    A run of missing readings is filled if the readings around it lie at most
    ``max_gap_ms`` apart; longer runs, and runs at either end of a session, stay
    empty. ``n_filled`` counts the signals filled in a ping.

    Sessions of any length are cut into chunks of time. As only readings
    within ``max_gap_ms`` matter, a ping near the end of its chunk is also
    sent to the next one, and no chunk has to ask another.
    """
    signals = DROPOUT_SIGNALS
    pings = silver.select(*_KEYS, *signals)
    timed = pings.where("ts_ms is not null")
    chunk = lambda shift: F.floor((F.col("ts_ms") + F.lit(shift)) / F.lit(chunk_ms))
    spread = timed.withColumn("_home", chunk(0)).withColumn("_chunk", F.explode(F.sequence(chunk(-max_gap_ms), chunk(max_gap_ms))))
    part = Window.partitionBy(*_SESSION, "_chunk")
    # Both look back over what came so far; a frame that looks ahead would read the rest again for every ping.
    past, future = part.orderBy("ts_ms"), part.orderBy(F.desc("ts_ms"))
    reading = {c: F.when(F.col(c).isNotNull(), F.struct(F.col("ts_ms").alias("t"), F.col(c).alias("v"))) for c in signals}
    known = spread.withColumns({f"_from_{c}": F.last(r, ignorenulls=True).over(past) for c, r in reading.items()})
    known = known.withColumns({f"_to_{c}": F.last(r, ignorenulls=True).over(future) for c, r in reading.items()}).where("_chunk = _home")
    values, filled = {}, F.lit(0)
    for c in signals:
        a, b = F.col(f"_from_{c}"), F.col(f"_to_{c}")
        short = F.col(c).isNull() & F.coalesce(b["t"] - a["t"] <= F.lit(max_gap_ms), F.lit(False))
        values[c] = F.when(short, a["v"] + (b["v"] - a["v"]) * (F.col("ts_ms") - a["t"]) / (b["t"] - a["t"])).otherwise(F.col(c))
        filled = filled + short.cast("int")
    done = known.select(*_KEYS, *(v.alias(c) for c, v in values.items()), filled.alias("n_filled"))
    return done.unionByName(pings.where("ts_ms is null").withColumn("n_filled", F.lit(0)))
