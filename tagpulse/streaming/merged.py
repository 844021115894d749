"""Tables that a stream keeps current by merging rows of one key.

Each micro-batch adds its rows as changes under ``root/changes/batch_id=N``.  ``merge`` turns any rows of
one key into a single row, whatever their order and grouping, so the table is always the merge of all
changes.  Once the changes since the last merged copy have grown to half its size, the next copy is
written to ``root/merged/batch_id=N``: a row is rewritten a logarithmic number of times, and readers merge only
the latest copy and what came after it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.streaming.runner import batch_path, read_batch, read_batches, write_batch

Merge = Callable[[DataFrame], DataFrame]


def _batches(spark: SparkSession, root: str) -> dict[int, int]:
    """Bytes in each batch folder under ``root``, by batch id."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    folders = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith("batch_id=")]
    return {int(f.getName().split("=")[1]): fs.getContentSummary(f).getLength() for f in folders}


def read_merged(spark: SparkSession, root: str, schema: T.StructType, merge: Merge, before: int | None = None) -> DataFrame:
    """The table as it stood ``before`` a micro-batch, or as it is now."""
    copies = [n for n in _batches(spark, os.path.join(root, "merged")) if before is None or n < before]
    last = max(copies, default=-1)
    rows = read_batches(spark, os.path.join(root, "changes"), schema).where(F.col("batch_id") > last)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    rows = rows.drop("batch_id")
    if copies:
        rows = rows.unionByName(read_batch(spark, os.path.join(root, "merged"), last, schema))
    return merge(rows)


def add_changes(changes: DataFrame, root: str, batch_id: int, merge: Merge) -> None:
    """Add a micro-batch's rows; a replayed batch changes nothing."""
    spark, schema = changes.sparkSession, changes.schema
    write_batch(merge(changes), os.path.join(root, "changes"), batch_id)
    copies = _batches(spark, os.path.join(root, "merged"))
    last = max(copies, default=-1)
    later = [size for n, size in _batches(spark, os.path.join(root, "changes")).items() if n > last]
    if len(later) > 1 and sum(later) * 2 > copies.get(last, 0):
        merge_now(spark, root, schema, merge)


def merge_now(spark: SparkSession, root: str, schema: T.StructType, merge: Merge) -> DataFrame:
    """Write a merged copy of everything so far, and return it as a plain table."""
    last = max(_batches(spark, os.path.join(root, "changes")), default=None)
    if last is None:
        return spark.createDataFrame([], schema)
    write_batch(read_merged(spark, root, schema, merge, before=last + 1), os.path.join(root, "merged"), last)
    return spark.read.schema(schema).parquet(batch_path(os.path.join(root, "merged"), last))
