"""Running checkpointed streaming queries and keeping idempotent per-batch outputs.

``foreachBatch`` may replay a micro-batch after a failure.  Every per-batch output goes to
its own ``batch_id=N`` folder, which appears only once it is whole.  A replay that finds it leaves it
as it is: the replayed batch has the same input and state, so its output would be the same.
Nothing is ever deleted.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagpulse.sources.tables import is_directory, write_folder

# Run until every record available at start is processed, then stop.
CATCH_UP = {"availableNow": True}


def every(seconds: float) -> dict:
    """Trigger that starts a micro-batch every ``seconds`` (for example 60 for staging files)."""
    return {"processingTime": f"{seconds} seconds"}


def sink_console(
    stream: DataFrame, checkpoint: str, mode: str = "update", trigger: dict | None = None, rows: int = 2**31 - 1
) -> StreamingQuery:
    """Print each micro-batch's rows untruncated, for watching a stream by hand: all, or the first ``rows``."""
    return (
        stream.writeStream.format("console")
        .outputMode(mode)
        .option("truncate", "false")
        .option("numRows", str(rows))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or every(5)))
        .start()
    )


def print_rows(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Print every row of each micro-batch, whole and once, and keep the printed rows in ``out/batch_id=N``.

    Rows are fetched one partition at a time, so a large micro-batch never sits in memory as a whole.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)
        printed = read_batch(batch.sparkSession, out, batch_id, batch.schema)
        for row in printed.toLocalIterator():
            print(*(f"{name}={value!r}" for name, value in row.asDict().items()), flush=False)

    return stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(**(trigger or every(5))).start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Block until ``query`` stops; a failed query raises its error here."""
    query.awaitTermination()
    return query


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int, files: int | None = None) -> None:
    """Write one micro-batch's rows to ``root/batch_id=N`` once; a replay finds the folder and
    leaves it unchanged."""
    path = batch_path(root, batch_id)
    if not is_directory(df.sparkSession, path):
        write_folder(df.coalesce(files) if files else df, path)


def _is_missing(error: AnalysisException) -> bool:
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_batch(spark: SparkSession, root: str, batch_id: int, schema: T.StructType) -> DataFrame | None:
    """Rows written for one batch, or None when that batch wrote nothing."""
    try:
        return spark.read.schema(schema).parquet(batch_path(root, batch_id))
    except AnalysisException as error:
        if not _is_missing(error):
            raise
        return None


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All per-batch rows under ``root`` with their ``batch_id``; empty when none exist."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(root)
    except AnalysisException as error:
        if not _is_missing(error):
            raise
        return spark.createDataFrame([], full)


def sink_parquet(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to parquet files through the exactly-once file sink."""
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or CATCH_UP))
        .start()
    )
