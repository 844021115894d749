"""Carrying the last seen field values forward across the micro-batches of a topic stream.

Each micro-batch is filled with the chunked batch operator (``operators.fill.carry_forward``),
seeded with the last non-null values per topic partition from earlier batches.  Those values
are a small state table (one row per partition) written per batch id, so a replayed batch reads
the same seed again.  Filled rows go to ``batch_id=N`` folders that are written once, so a
downstream stream reading the folder sees every row exactly once.  Everything runs in the JVM
and no partition is ever gathered into one task.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagpulse.operators.fill import carry_forward
from tagpulse.schemas import FLAT_COLUMNS
from tagpulse.sources.tables import file_stream_options
from tagpulse.streaming.runner import CATCH_UP, read_batch, write_batch

# Order value of the seed row: before every real offset.
_SEED_ORDER = -(2**63)


def start_carry_forward(
    rows: DataFrame,
    out: str,
    checkpoint: str,
    columns: Sequence[str] = FLAT_COLUMNS,
    keys: Sequence[str] = ("topic", "partition"),
    order: str = "offset",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Fill nulls in ``columns`` from the last earlier non-null value of the same ``keys``, in
    ``order``, across micro-batches.  Writes ``out/filled/batch_id=N`` (the batch's rows,
    filled) and ``out/last/batch_id=N`` (last non-null values per key after batch N)."""
    columns = list(columns)
    keys = list(keys)
    filled_root, last_root = os.path.join(out, "filled"), os.path.join(out, "last")
    last_schema = T.StructType(
        [rows.schema[k] for k in keys] + [T.StructField(c, rows.schema[c].dataType) for c in columns]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("_seed", F.lit(False)).persist(StorageLevel.MEMORY_AND_DISK)
        seeded = batch
        last = read_batch(spark, last_root, batch_id - 1, last_schema) if batch_id else None
        if last is not None:
            seed = last.select(
                *[
                    F.col(c) if c in keys or c in columns
                    else (F.lit(_SEED_ORDER) if c == order else F.lit(None)).cast(rows.schema[c].dataType).alias(c)
                    for c in rows.columns
                ],
                F.lit(True).alias("_seed"),
            )
            seeded = seed.unionByName(batch)
        filled = carry_forward(seeded, columns, keys, order)
        write_batch(filled.where(~F.col("_seed")).drop("_seed"), filled_root, batch_id)
        latest = seeded.groupBy(*keys).agg(
            *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in columns]
        )
        write_batch(latest, last_root, batch_id, files=1)
        batch.unpersist()

    return (
        rows.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


def filled_stream(spark, out: str, schema: T.StructType) -> DataFrame:
    """The rows ``start_carry_forward`` filled, read as a stream of its batch folders."""
    return spark.readStream.schema(schema).options(**file_stream_options()).option("recursiveFileLookup", "true").parquet(os.path.join(out, "filled"))
