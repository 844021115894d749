"""Streaming tag trends: running counts, running and per-batch rankings, daily rankings and
a bounded-memory heavy-hitter estimate.

Running counts live in Spark's checkpointed state store (one row per tag, never expired).
Each micro-batch emits only the tags it changed (update mode), and the ranking is refreshed
from those changes alone: counts only grow, so a tag that did not change this batch and was
outside the previous top k cannot enter it.  The new top k is therefore the top k of the
previous ranking plus the changed tags, and no batch rescans the whole vocabulary.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagpulse.operators.trends import tag_counts, top_tags, top_tags_per_group
from tagpulse.schemas import RANKING_SCHEMA
from tagpulse.streaming.merged import add_changes, read_merged
from tagpulse.streaming.runner import CATCH_UP, read_batch, read_batches, write_batch

COUNT_SCHEMA = T.StructType([T.StructField("tag", T.StringType()), T.StructField("n", T.LongType())])
DAY_COUNT_SCHEMA = T.StructType([T.StructField("day", T.DateType()), *COUNT_SCHEMA.fields])
DAY_RANKING_SCHEMA = T.StructType([T.StructField("day", T.DateType()), *RANKING_SCHEMA.fields])


def _start(frame: DataFrame, mode: str, handler, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (
        frame.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


def _last_batch_rows(frame: DataFrame) -> DataFrame:
    """Rows of the highest ``batch_id`` only; the literal prunes the folders of all others."""
    last = frame.agg(F.max("batch_id")).first()[0]
    return frame.where(F.col("batch_id") == F.lit(last).cast("long"))


# ---------------------------------------------------------------------------------------------
# Running counts and running top k


def _largest_counts(counts: DataFrame) -> DataFrame:
    """The current count per tag; counts only grow."""
    return counts.groupBy("tag").agg(F.max("n").alias("n"))


def start_running_counts(
    tokens: DataFrame, out: str, checkpoint: str, k: int | None = 5, trigger: dict | None = None
) -> StreamingQuery:
    """Count ``tag`` occurrences since the stream started and keep the top ``k`` current.

    Adds the tags whose count changed, with new totals, to the merged table ``out/counts``
    and, when ``k`` is set, ``out/ranking/batch_id=N`` (the top k after batch N).
    """
    counts = tag_counts(tokens)
    counts_root, ranking_root = os.path.join(out, "counts"), os.path.join(out, "ranking")

    def handle(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        add_changes(updated, counts_root, batch_id, _largest_counts)
        if not k:
            return
        changed = read_batch(spark, os.path.join(counts_root, "changes"), batch_id, COUNT_SCHEMA)
        previous = read_batch(spark, ranking_root, batch_id - 1, RANKING_SCHEMA) if batch_id else None
        if previous is None and batch_id:
            # No ranking recorded for the previous batch: rebuild it from every count update.
            previous = final_counts(spark, out)
        candidates = changed if previous is None else changed.unionByName(previous.select("tag", "n"))
        current = candidates.groupBy("tag").agg(F.max("n").alias("n"))
        write_batch(top_tags(current, k), ranking_root, batch_id, files=1)

    return _start(counts, "update", handle, checkpoint, trigger)


def final_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current running count per tag: its total from the latest batch that changed it."""
    return read_merged(spark, os.path.join(out, "counts"), COUNT_SCHEMA, _largest_counts)


def final_ranking(spark: SparkSession, out: str) -> DataFrame:
    """The running top k after the last micro-batch."""
    rankings = read_batches(spark, os.path.join(out, "ranking"), RANKING_SCHEMA)
    return _last_batch_rows(rankings).select("rank", "tag", "n")


# ---------------------------------------------------------------------------------------------
# One ranking per micro-batch


def start_per_batch_top_tags(
    tokens: DataFrame, out: str, checkpoint: str, k: int = 5, trigger: dict | None = None
) -> StreamingQuery:
    """Rank only the tokens that arrived in each micro-batch; ``out/batch_id=N`` holds batch
    N's top ``k``.  Replays overwrite their own batch, so each ranking covers its batch once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(top_tags(tag_counts(batch), k), out, batch_id, files=1)

    return _start(tokens, "append", handle, checkpoint, trigger)


def per_batch_rankings(spark: SparkSession, out: str) -> DataFrame:
    """Every per-batch ranking: (batch_id, rank, tag, n)."""
    return read_batches(spark, out, RANKING_SCHEMA).select("batch_id", "rank", "tag", "n")


def start_interval_trends(
    tokens: DataFrame, out: str, checkpoint: str, k: int = 5, trigger: dict | None = None
) -> StreamingQuery:
    """``start_per_batch_top_tags`` that also keeps every interval's counts, so they can be added up.

    Writes ``out/counts/batch_id=N`` and ``out/ranking/batch_id=N``.
    """
    counts_root, ranking_root = os.path.join(out, "counts"), os.path.join(out, "ranking")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(tag_counts(batch), counts_root, batch_id)
        counts = read_batch(batch.sparkSession, counts_root, batch_id, COUNT_SCHEMA)
        write_batch(top_tags(counts, k), ranking_root, batch_id, files=1)

    return _start(tokens, "append", handle, checkpoint, trigger)


def ranking_of_all_intervals(spark: SparkSession, out: str, k: int = 5) -> DataFrame:
    """The top ``k`` over all intervals that ``start_interval_trends`` has written: (rank, tag, n)."""
    counts = read_batches(spark, os.path.join(out, "counts"), COUNT_SCHEMA)
    return top_tags(counts.groupBy("tag").agg(F.sum("n").alias("n")), k)


# ---------------------------------------------------------------------------------------------
# Daily rankings by event time


# Largest arrival time seen so far, in microseconds since the epoch.
HORIZON_SCHEMA = T.StructType([T.StructField("horizon", T.LongType())])
_ARRIVED = [T.StructField("arrived", T.TimestampType()), T.StructField("last_arrival", T.TimestampType())]
_ARRIVAL_COUNT_SCHEMA = T.StructType([*DAY_COUNT_SCHEMA.fields, *_ARRIVED])


def _latest_counts(counts: DataFrame, after: int | None = None) -> DataFrame:
    """The latest count per creation day, tag and arrival day; only of days ``after`` one, when given."""
    if after is not None:
        counts = counts.where(F.unix_date("day") > after)
    return counts.groupBy("day", "tag", "arrived").agg(F.max("n").alias("n"), F.max("last_arrival").alias("last_arrival")).select(
        *_ARRIVAL_COUNT_SCHEMA.fieldNames()
    )


def _ranked_days(counts: DataFrame, k: int) -> DataFrame:
    return top_tags_per_group(counts.groupBy("day", "tag").agg(F.sum("n").alias("n")), ("day",), k)


def _last_closed_day(spark: SparkSession, out: str, lateness_days: int, before: int | None = None) -> tuple[int | None, int | None]:
    """The horizon up to a batch, and the last day (since the epoch) that it closes."""
    horizons = read_batches(spark, os.path.join(out, "horizon"), HORIZON_SCHEMA)
    if before is not None:
        horizons = horizons.where(F.col("batch_id") < before)
    horizon = horizons.agg(F.max("horizon")).first()[0]
    return horizon, None if horizon is None else horizon // 86_400_000_000 - 1 - lateness_days


def start_daily_top_tags(
    tokens: DataFrame,
    out: str,
    checkpoint: str,
    k: int = 5,
    lateness_days: int = 1,
    disorder: str = "1 day",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Top ``k`` tokens per ``day`` (a column of ``tokens``), from a stream whose rows also carry
    their arrival time ``record_time``.

    Rows are expected to have passed the lateness rule already (arrival less than ``lateness_days``
    after creation), so day D is closed once an arrival reaches D + 1 + ``lateness_days`` days.  Creation
    times close nothing, because posts can be dated ahead of their arrival.

    The state store counts by arrival day as well, under a watermark on arrival, so it forgets each
    arrival day ``disorder`` after its end.  Every batch adds the counts it changed to ``out/counts``.  A day's
    ranking is written once, to ``out/closed/batch_id=N``, by the batch that closes it; then its counts go too.
    """
    counts = (
        tokens.withWatermark("record_time", disorder)
        .groupBy(F.window("record_time", "1 day").alias("window"), "day", "tag")
        .agg(F.count(F.lit(1)).alias("n"), F.max("record_time").alias("last_arrival"))
        .select("day", "tag", "n", F.col("window.start").alias("arrived"), "last_arrival")
    )
    counts_root, closed_root, horizon_root = (os.path.join(out, p) for p in ("counts", "closed", "horizon"))

    def handle(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        horizon, closed = _last_closed_day(spark, out, lateness_days, before=batch_id)

        def open_counts(rows: DataFrame) -> DataFrame:
            return _latest_counts(rows, after=closed)

        add_changes(updated, counts_root, batch_id, open_counts)
        changed = read_batch(spark, os.path.join(counts_root, "changes"), batch_id, _ARRIVAL_COUNT_SCHEMA)
        latest = changed.agg(F.max(F.unix_micros("last_arrival"))).first()[0]
        if latest is None or (horizon is not None and latest <= horizon):
            return
        closing = latest // 86_400_000_000 - 1 - lateness_days
        if closed is None or closing > closed:
            known = read_merged(spark, counts_root, _ARRIVAL_COUNT_SCHEMA, open_counts, before=batch_id + 1)
            write_batch(_ranked_days(known.where(F.unix_date("day") <= closing), k), closed_root, batch_id)
        write_batch(spark.createDataFrame([(latest,)], HORIZON_SCHEMA), horizon_root, batch_id, files=1)

    return _start(counts, "update", handle, checkpoint, trigger)


def daily_rankings(spark: SparkSession, out: str, k: int = 5, lateness_days: int = 1) -> DataFrame:
    """Every day's ranking, (day, rank, tag, n): closed days as written, open ones as they stand."""
    _, closed = _last_closed_day(spark, out, lateness_days)
    still_open = read_merged(spark, os.path.join(out, "counts"), _ARRIVAL_COUNT_SCHEMA, lambda rows: _latest_counts(rows, after=closed))
    written = read_batches(spark, os.path.join(out, "closed"), DAY_RANKING_SCHEMA)
    return written.select("day", "rank", "tag", "n").unionByName(_ranked_days(still_open, k))


# ---------------------------------------------------------------------------------------------
# Heavy hitters with bounded memory

SUMMARY_SCHEMA = T.StructType([T.StructField("tag", T.StringType()), T.StructField("c", T.LongType())])
TOTALS_SCHEMA = T.StructType([T.StructField("total", T.LongType())])


def start_heavy_hitters(
    tokens: DataFrame,
    out: str,
    checkpoint: str,
    capacity: int = 2000,
    k: int = 5,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Track frequent tags with a mergeable Misra-Gries summary of ``capacity`` counters.

    Per micro-batch the batch's tokens are counted exactly (a distributed aggregate) and merged
    with the previous summary: counts are added, the (capacity+1)-th largest count is
    subtracted from all, and only positive counters stay.  The kept state is at most
    ``capacity`` rows whatever the vocabulary.  Each count undercounts by at most
    (total - sum of counters) / (capacity + 1), which is added back to give an estimate that
    never undercounts and overcounts by at most total / (capacity + 1).
    Writes ``out/summary``, ``out/totals`` and ``out/ranking`` per batch.
    """
    roots = {name: os.path.join(out, name) for name in ("summary", "totals", "ranking")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        summary = read_batch(spark, roots["summary"], batch_id - 1, SUMMARY_SCHEMA) if batch_id else None
        totals = read_batch(spark, roots["totals"], batch_id - 1, TOTALS_SCHEMA) if batch_id else None
        weighted = batch.select("tag", F.lit(1).cast("long").alias("c"))
        if summary is not None:
            weighted = weighted.unionByName(summary)
        # The merged counts are read twice (top counters and the token total); keep them
        # (spilling to disk if needed) so the micro-batch is read from its source once.
        merged = weighted.groupBy("tag").agg(F.sum("c").alias("c")).persist(StorageLevel.MEMORY_AND_DISK)
        top = merged.orderBy(F.col("c").desc(), F.col("tag").desc()).limit(capacity + 1).persist()
        # One scalar: the (capacity+1)-th largest count, or 0 when fewer counters exist.
        size, smallest = top.agg(F.count(F.lit(1)), F.min("c")).first()
        cut = smallest if size > capacity else 0
        kept = top.select("tag", (F.col("c") - F.lit(cut)).alias("c")).where(F.col("c") > 0)
        write_batch(kept, roots["summary"], batch_id, files=1)
        previous_kept = summary.agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0] if summary is not None else 0
        previous_total = totals.first()["total"] if totals is not None else 0
        total = previous_total + merged.agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0] - previous_kept
        top.unpersist()
        merged.unpersist()
        write_batch(spark.createDataFrame([(total,)], TOTALS_SCHEMA), roots["totals"], batch_id, files=1)
        ranking = heavy_hitter_ranking(read_batch(spark, roots["summary"], batch_id, SUMMARY_SCHEMA), total, capacity, k)
        write_batch(ranking, roots["ranking"], batch_id, files=1)

    return _start(tokens, "append", handle, checkpoint, trigger)


def heavy_hitter_ranking(summary: DataFrame, total: int, capacity: int, k: int = 5) -> DataFrame:
    """Top ``k`` tags by estimated count from a summary and the running token total."""
    kept = summary.agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0]
    err = (total - kept) // (capacity + 1)
    estimates = summary.select("tag", (F.col("c") + F.lit(err)).alias("n"))
    return top_tags(estimates, k).withColumnRenamed("n", "n_est")


def heavy_hitter_final(spark: SparkSession, out: str) -> DataFrame:
    """The estimated top k after the last micro-batch: (rank, tag, n_est)."""
    schema = T.StructType([*RANKING_SCHEMA.fields[:2], T.StructField("n_est", T.LongType())])
    rankings = read_batches(spark, os.path.join(out, "ranking"), schema)
    return _last_batch_rows(rankings).select("rank", "tag", "n_est")
