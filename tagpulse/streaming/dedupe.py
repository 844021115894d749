"""Dropping re-sent payloads from a topic stream.

Each micro-batch is deduplicated with the bucketed batch rule (``operators.dedupe.drop_resent``)
against its own rows plus the copies remembered from earlier micro-batches.

The memory is incremental: every micro-batch writes only its own summary, one row per payload
it holds (the digest and the latest copy's timestamp, topic, partition and offset), plus a
small clock listing the micro-batches whose latest record time is still inside the window of
the largest record time seen (a record-time watermark).  A micro-batch reads only the summaries
of those live batches, drops copies older than the watermark, keeps only the payloads it holds
itself, and never rewrites what earlier batches wrote.  So each micro-batch writes in
proportion to its own size, reads one window of summaries, and lists no folder of batches that
have left the window; a replayed batch reads exactly the same memory again.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagpulse.operators.dedupe import drop_resent, payload_digest
from tagpulse.streaming.runner import CATCH_UP, batch_path, read_batch, read_batches, write_batch

# Per payload and micro-batch: its digest and the position of its latest copy in that batch.
SEEN_SCHEMA = T.StructType(
    [
        T.StructField("_key", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)
# Micro-batches still inside the window after a batch: each one's latest record time in
# microseconds.  One row per trigger within the window, whatever the data volume.
CLOCK_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("last", T.LongType())])


def live_summaries(spark: SparkSession, seen_root: str, live: list[tuple[int, int]], window_micros: int) -> DataFrame:
    """Payload summaries of the ``live`` micro-batches (pairs of batch id and latest record time)
    whose copies are no older than the latest record time minus the window."""
    horizon = max(last for _, last in live)
    seen = spark.read.schema(SEEN_SCHEMA).parquet(*[batch_path(seen_root, b) for b, _ in live])
    # A literal bound, so it reaches the parquet scan as a pushed filter.
    return seen.where(F.col("timestamp") >= F.timestamp_micros(F.lit(horizon - window_micros)))


def start_drop_resent(
    records: DataFrame,
    out: str,
    checkpoint: str,
    within_seconds: int = 24 * 3600,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep topic records that are not re-sends of a payload seen within ``within_seconds``
    before them; kept rows go to ``out/kept/batch_id=N``.

    Within a micro-batch the rule is exact.  Across micro-batches a copy is compared with the
    first and last copy in each minute of the earlier ones still inside the record-time watermark.
    """
    columns = records.columns
    kept_root = os.path.join(out, "kept")
    seen_root, clock_root = os.path.join(out, "state", "seen"), os.path.join(out, "state", "clock")
    window_micros = within_seconds * 1_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = (
            batch.withColumn("_remembered", F.lit(False))
            .withColumn("_key", payload_digest(F.col("value")))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        clock = read_batch(spark, clock_root, batch_id - 1, CLOCK_SCHEMA) if batch_id else None
        live = [(r["batch_id"], r["last"]) for r in clock.collect()] if clock is not None else []
        rows = batch
        seen = None
        if live:
            seen = live_summaries(spark, seen_root, live, window_micros)
        elif batch_id and clock is None:
            # No clock for the previous batch: fall back to every earlier summary.
            seen = read_batches(spark, seen_root, SEEN_SCHEMA).where(F.col("batch_id") < batch_id).drop("batch_id")
        if seen is not None:
            # Only payloads this batch holds matter; AQE broadcasts the key side when it is small.
            seen = seen.join(batch.select("_key").where(F.col("_key").isNotNull()), "_key", "left_semi")
            remembered = seen.select(
                *[
                    F.col(c) if c in SEEN_SCHEMA.fieldNames() else F.lit(None).cast(records.schema[c].dataType).alias(c)
                    for c in columns
                ],
                F.lit(True).alias("_remembered"),
                "_key",
            )
            rows = remembered.unionByName(batch)
        kept = drop_resent(rows, within_seconds, key="_key").where(~F.col("_remembered")).select(*columns)
        write_batch(kept, kept_root, batch_id)
        # The first and last copy of each minute tell whether any copy lies within the window before a row.
        place = F.struct("timestamp", "topic", "partition", "offset")
        minutes = batch.where(F.col("_key").isNotNull()).groupBy("_key", F.date_trunc("minute", "timestamp"))
        summary = minutes.agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
        summary = summary.select("_key", F.explode(F.array_distinct(F.array("_first", "_last"))).alias("_end")).select("_key", "_end.*")
        write_batch(summary, seen_root, batch_id)
        last = batch.agg(F.max(F.unix_micros("timestamp"))).first()[0]
        if last is not None:
            live = [*live, (batch_id, last)]
        if live:
            horizon = max(x for _, x in live)
            live = [(b, x) for b, x in live if x >= horizon - window_micros]
        write_batch(spark.createDataFrame(live, CLOCK_SCHEMA), clock_root, batch_id, files=1)
        batch.unpersist()

    return (
        records.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or CATCH_UP))
        .start()
    )
