"""Auditing topic partitions for lost records, which a consumer that tolerates loss never reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets that one group of a window covers; a long partition is spread over many groups.
CHUNK = 1 << 20
PARTITION = ("topic", "partition")


def audit_offsets(envelope: DataFrame, out: str) -> DataFrame:
    """One row per topic partition with its offset range and its present, missing and copied records.

    Each unbroken run of missing offsets is written to ``out/gaps`` as ``topic``, ``partition``,
    ``first_missing`` and ``last_missing``; the folder must not exist yet.  Offsets before a partition's
    first record don't count as missing.  Gaps inside a chunk of offsets come from the record before,
    gaps between chunks from a summary with one row per chunk.
    """
    chunk = (*PARTITION, "chunk")
    offsets = envelope.select(*PARTITION, "offset", F.floor(F.col("offset") / CHUNK).alias("chunk"))
    present = offsets.repartition(*chunk).groupBy(*chunk, "offset").agg(F.count("*").alias("n_rows"))
    present = present.withColumn("previous", F.lag("offset").over(Window.partitionBy(*chunk).orderBy("offset")))
    chunks = present.groupBy(*chunk).agg(
        F.min("offset").alias("offset"),
        F.max("offset").alias("last"),
        F.count("*").alias("n_records"),
        F.sum("n_rows").alias("n_rows"),
    )
    linked = chunks.withColumn("previous", F.lag("last").over(Window.partitionBy(*PARTITION).orderBy("chunk")))
    steps = present.select(*PARTITION, "offset", "previous").unionByName(linked.select(*PARTITION, "offset", "previous"))
    gaps = steps.where("offset - previous > 1").select(
        *PARTITION, (F.col("previous") + 1).alias("first_missing"), (F.col("offset") - 1).alias("last_missing")
    )
    path = os.path.join(out, "gaps")
    gaps.write.parquet(path)
    n_gaps = envelope.sparkSession.read.parquet(path).groupBy(*PARTITION).agg(F.count("*").alias("n_gaps"))
    totals = chunks.groupBy(*PARTITION).agg(
        F.min("offset").alias("first_offset"),
        F.max("last").alias("last_offset"),
        F.sum("n_records").alias("n_records"),
        F.sum("n_rows").alias("n_rows"),
    )
    return totals.join(n_gaps, list(PARTITION), "left").select(
        *PARTITION,
        "first_offset",
        "last_offset",
        "n_records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_records")).alias("n_missing"),
        F.coalesce("n_gaps", F.lit(0)).cast("long").alias("n_gaps"),
        (F.col("n_rows") - F.col("n_records")).alias("n_copies"),
    )
