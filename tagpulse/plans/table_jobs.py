"""Streaming jobs that keep one clean table current, whatever arrives late, twice or out of order.

Each job reads its landed table as a stream, merges every micro-batch into its table, and returns the
table after the last record.  With the same ``work`` folder, a rerun goes on from the last record read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import upkeep
from tagpulse.sources.feed import landed_feed_stream
from tagpulse.sources.tables import read_table, stream_table, work_dir, write_folder
from tagpulse.sources.topic import landed_topic_stream
from tagpulse.streaming import delays
from tagpulse.streaming.merged import add_changes, merge_now, read_merged
from tagpulse.streaming.runner import CATCH_UP, run_to_end


def _run(stream: DataFrame, handle, root: str) -> None:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(root, "checkpoint"))
    run_to_end(writer.trigger(**CATCH_UP).start())


def current_feed_posts(spark: SparkSession, base_dir: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Feed posts that still exist, each as it landed last.

    A delete notice removes its post whether it lands before or after it; a deleted post never comes back.
    """
    root = work or work_dir(spark, "current_feed_posts")
    table = os.path.join(root, "posts")
    changes = upkeep.post_changes(landed_feed_stream(spark, base_dir, max_files=files_per_batch))
    _run(changes, lambda batch, n: add_changes(batch, table, n, upkeep.merge_posts), root)
    posts = merge_now(spark, table, changes.schema, upkeep.merge_posts).where("NOT deleted")
    columns = ("line_id", "landed_at", "created_at", "text", "screen_name", "location", "user_lang", "hashtags")
    return posts.select("id", *[f"post.{c}" for c in columns])


def tag_sessions(
    spark: SparkSession, base_dir: str, gap: float = 1800, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Each tag's spells of activity on the feed: series of uses at most ``gap`` seconds apart.

    The stream keeps a table of distinct uses.  Each run writes the sessions anew from it, so a late post extends
    or joins the sessions it belongs to.
    """
    root = work or work_dir(spark, "tag_sessions")
    table = os.path.join(root, "uses")
    uses = upkeep.tag_uses(landed_feed_stream(spark, base_dir, max_files=files_per_batch))
    _run(uses, lambda batch, n: add_changes(batch, table, n, DataFrame.distinct), root)
    sessions = upkeep.tag_sessions(merge_now(spark, table, uses.schema, DataFrame.distinct), gap)
    path = os.path.join(root, "sessions", uuid.uuid4().hex)
    write_folder(sessions, path)
    return spark.read.schema(sessions.schema).parquet(path)


def post_archive(spark: SparkSession, base_dir: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Every distinct post ever sent on the topic, with how often and when it was sent.

    A record counts once however often it lands: the offsets read so far are kept as bitmaps, one bit per
    record, and each micro-batch looks up only those of its own stretches of the topic.
    """
    root = work or work_dir(spark, "post_archive")
    archive, offsets = os.path.join(root, "archive"), os.path.join(root, "offsets")
    records = landed_topic_stream(spark, base_dir, max_files=files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = upkeep.offset_bitmaps(batch)
        known = read_merged(batch.sparkSession, offsets, seen.schema, upkeep.merge_bitmaps, before=batch_id)
        new = upkeep.unseen(upkeep.sent_posts(batch), known)
        add_changes(upkeep.archive_changes(new), archive, batch_id, upkeep.merge_archive)
        # Written last: a batch that is cut short before is counted afresh.
        add_changes(seen, offsets, batch_id, upkeep.merge_bitmaps)

    _run(records, handle, root)
    schema = upkeep.archive_changes(upkeep.sent_posts(records)).schema
    return merge_now(spark, archive, schema, upkeep.merge_archive)


def publishing_delay(
    spark: SparkSession, base_dir: str, limit: float = 3600, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """How long each search result takes to reach the topic, in milliseconds; null if no message comes within ``limit`` seconds.

    The job joins both tables as streams.  A result is written as missing once its limit has passed; results
    that are still waiting when the job stops are returned as missing too, until a later run finds their message.
    """
    root = work or work_dir(spark, "publishing_delay")
    table = os.path.join(root, "sent")
    results = read_table(spark, base_dir, "search_results")
    fetched = stream_table(spark, base_dir, "search_results", results.schema, files_per_batch)
    records = landed_topic_stream(spark, base_dir, "published_records", files_per_batch)
    sent = delays.sent_within(fetched, records, limit)
    _run(sent, lambda batch, n: add_changes(batch, table, n, delays.merge_sent), root)
    found = merge_now(spark, table, sent.schema, delays.merge_sent)
    micros = F.unix_micros("sent_at") - F.unix_micros("fetched_at")
    joined = results.select("fetch_id", "fetched_at").join(found, "fetch_id", "left")
    return joined.select("fetch_id", "sent_at", F.floor(micros / 1000).alias("delay_ms"))
