"""Streaming jobs over the landed topic, feed and search tables.

Each job reads its table as a file stream (the stand-in for a live topic or landing folder),
runs a checkpointed query until every available record is processed, and returns what the
query wrote.  Checkpoints and outputs go to the ``work`` folder when one is given, so a rerun
with the same folder resumes from its checkpoint and processes only new records; otherwise
each run gets a fresh folder under the session's checkpoint directory.  Either way the state
lives in checkpointed storage and survives the loss of executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.functions.tags import extract_hashtags
from tagpulse.functions.time import utc_day, utc_minute_label
from tagpulse.operators.filters import search_hashtag, search_keyword
from tagpulse.operators.records import decode_json, decode_kv, flatten_posts
from tagpulse.operators.trends import explode_runs, tag_counts, top_tags
from tagpulse.plans.feed_jobs import feed_messages, ingested_posts, language_feed_of
from tagpulse.plans.trending import (
    RUNNING_NEEDLES,
    located_tagged_posts,
    running_tokens,
    squash_tokens,
)
from tagpulse.schemas import ENVELOPE_SCHEMA, FLAT_COLUMNS
from tagpulse.sources.feed import landed_feed_stream
from tagpulse.sources.staging import read_staged, stage_rows
from tagpulse.sources.tables import stream_table, table_path, work_dir
from tagpulse.sources.topic import landed_topic_stream, read_topic
from tagpulse.streaming import trends
from tagpulse.streaming.runner import CATCH_UP, every, print_rows, read_batches, run_to_end, sink_parquet
from tagpulse.streaming.dedupe import start_drop_resent
from tagpulse.streaming.sinks import start_publish, start_routed
from tagpulse.streaming.fill import filled_stream, start_carry_forward

KEYS = ("topic", "partition", "offset")


def _dirs(spark: SparkSession, job: str, work: str | None = None) -> tuple[str, str]:
    """Output and checkpoint folders: under ``work`` when given (a rerun with the same folder
    resumes from the checkpoint and adds only new records), else a fresh folder."""
    root = work or work_dir(spark, job)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


# ---------------------------------------------------------------------------------------------
# Running counts and rankings


def running_tag_counts_of(
    spark: SparkSession, envelope_stream: DataFrame, job: str = "running_tag_counts", work: str | None = None
) -> DataFrame:
    """Run the running counts over a stream of topic envelopes and return the final counts."""
    out, checkpoint = _dirs(spark, job, work)
    run_to_end(trends.start_running_counts(squash_tokens(envelope_stream), out, checkpoint, k=None))
    return trends.final_counts(spark, out)


def running_tag_counts(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Running count of every squash token since the stream started (final state)."""
    return running_tag_counts_of(spark, landed_topic_stream(spark, base_dir), work=work)


def running_trending_tags_of(
    spark: SparkSession,
    envelope_stream: DataFrame,
    needles=RUNNING_NEEDLES,
    k: int = 5,
    job: str = "running_trending_tags",
    work: str | None = None,
) -> DataFrame:
    """Run the running top ``k`` over a stream of topic envelopes and return the final ranking."""
    out, checkpoint = _dirs(spark, job, work)
    run_to_end(trends.start_running_counts(running_tokens(envelope_stream, needles), out, checkpoint, k=k))
    return trends.final_ranking(spark, out)


def running_trending_tags(spark: SparkSession, base_dir: str, k: int = 5, work: str | None = None) -> DataFrame:
    """Running top ``k`` squash tokens of ``key:value`` posts tagged Omicron/omicron."""
    return running_trending_tags_of(spark, landed_topic_stream(spark, base_dir), RUNNING_NEEDLES, k, work=work)


def running_trending_tags_filled(
    spark: SparkSession, base_dir: str, k: int = 5, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """``running_trending_tags`` with missing fields inherited from the partition's last record.

    Two checkpointed queries: the first fills fields per partition, seeded from the last values
    of earlier micro-batches, and lands the filled records once per batch; the second runs the
    running ranking over what the first landed.
    """
    root = work or work_dir(spark, "running_trending_tags_filled")
    fill_out = os.path.join(root, "fill")
    # Only the tag field feeds the ranking, so only it is decoded and carried forward.
    source = landed_topic_stream(spark, base_dir, max_files=files_per_batch)
    posts = decode_kv(source, "segment", keep=KEYS, columns=("hashtags",))
    run_to_end(start_carry_forward(posts, fill_out, os.path.join(root, "fill_checkpoint"), columns=("hashtags",)))
    filled = filled_stream(spark, fill_out, posts.schema)
    out = os.path.join(root, "out")
    tokens = running_tokens(None, RUNNING_NEEDLES, kv_posts=filled)
    run_to_end(trends.start_running_counts(tokens, out, os.path.join(root, "rank_checkpoint"), k=k))
    return trends.final_ranking(spark, out)


def per_batch_top_tags(spark: SparkSession, base_dir: str, k: int = 5, files_per_batch: int | None = None, work: str | None = None) -> DataFrame:
    """One top-``k`` ranking per micro-batch of newly arrived records: (batch_id, rank, tag, n)."""
    out, checkpoint = _dirs(spark, "per_batch_top_tags", work)
    posts = located_tagged_posts(
        landed_topic_stream(spark, base_dir, max_files=files_per_batch), columns=("location", "hashtags")
    )
    tokens = explode_runs(posts, "hashtags")
    run_to_end(trends.start_per_batch_top_tags(tokens, out, checkpoint, k))
    return trends.per_batch_rankings(spark, out)


def windowed_trending_tags(spark: SparkSession, base_dir: str, k: int = 5, work: str | None = None) -> DataFrame:
    """Top ``k`` tokens per UTC creation day among located Omicron posts; records arriving
    24 hours or more after their creation minute are late and ignored."""
    out, checkpoint = _dirs(spark, "windowed_trending_tags", work)
    posts = located_tagged_posts(landed_topic_stream(spark, base_dir), columns=("created_date", "location", "hashtags"))
    created = F.when(
        F.col("created_date").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"),
        F.try_to_timestamp(F.concat(F.col("created_date"), F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm Z")),
    )
    timely = posts.withColumn("created_ts", created).where(
        F.col("created_ts").isNotNull()
        & (F.col("record_time") < F.col("created_ts") + F.expr("INTERVAL 24 HOURS"))
    )
    dated = timely.withColumn("day", utc_day(F.col("created_ts")))
    tokens = explode_runs(dated, "hashtags", keep=("day", "record_time"))
    run_to_end(trends.start_daily_top_tags(tokens, out, checkpoint, k))
    return trends.daily_rankings(spark, out, k)


def approx_trending_tags(spark: SparkSession, base_dir: str, k: int = 5, capacity: int = 2000, work: str | None = None) -> DataFrame:
    """Estimated running top ``k`` squash tokens from a bounded Misra-Gries summary."""
    out, checkpoint = _dirs(spark, "approx_trending_tags", work)
    tokens = running_tokens(landed_topic_stream(spark, base_dir), RUNNING_NEEDLES)
    run_to_end(trends.start_heavy_hitters(tokens, out, checkpoint, capacity, k))
    return trends.heavy_hitter_final(spark, out)


# ---------------------------------------------------------------------------------------------
# CSV staging


def stage_located_tags_to(
    spark: SparkSession, base_dir: str, folder: str, checkpoint: str, trigger: dict | None = None
) -> None:
    """Stage located Omicron posts into CSV files in ``folder``.

    The job catches up with every record available now and stops.  A long-running
    deployment starts ``sources.staging.stage_rows`` with its default trigger of one
    micro-batch a minute (``streaming.runner.every(60)``) instead.
    """
    posts = located_tagged_posts(landed_topic_stream(spark, base_dir), columns=("location", "hashtags"))
    staged = posts.select("location", "hashtags", utc_minute_label(F.col("record_time")).alias("minute"))
    run_to_end(stage_rows(staged, folder, checkpoint, trigger=trigger or CATCH_UP))


def _staged(spark: SparkSession, base_dir: str, job: str, work: str | None = None) -> str:
    out, checkpoint = _dirs(spark, job, work)
    stage_located_tags_to(spark, base_dir, out, checkpoint)
    return out


def stage_located_tags(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Located Omicron posts streamed into headerless CSV staging files; returns the staged rows."""
    return read_staged(spark, _staged(spark, base_dir, "stage_located_tags", work))


def rank_staged_tags(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` run tokens across every staged CSV file."""
    staged = read_staged(spark, _staged(spark, base_dir, "rank_staged_tags"))
    return top_tags(tag_counts(explode_runs(staged, "hashtags")), k)


def source_csv_dir(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the ``*.csv`` files in a staging folder (sink manifests are ignored)."""
    return read_staged(spark, _staged(spark, base_dir, "source_csv_dir"))


def sink_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows appended to CSV files by the checkpointed sink, read back."""
    return read_staged(spark, _staged(spark, base_dir, "sink_csv"))


# ---------------------------------------------------------------------------------------------
# Topic ingestion


def source_topic(
    spark: SparkSession,
    base_dir: str,
    topic: str = "posts",
    start: str = "earliest",
    fail_on_loss: bool = False,
    work: str | None = None,
) -> DataFrame:
    """Records of one topic read as a stream from ``start``, landed with checkpointed offsets."""
    out, checkpoint = _dirs(spark, "source_topic", work)
    records = read_topic(
        spark,
        topic,
        location=table_path(base_dir, "topic_records"),
        start=start,
        fail_on_loss=fail_on_loss,
        stream=True,
        start_offsets=os.path.join(os.path.dirname(out), "start_offsets"),
    )
    run_to_end(sink_parquet(records, out, checkpoint))
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(out)


def ingest_topic_records(spark: SparkSession, base_dir: str, topic: str = "posts", work: str | None = None) -> DataFrame:
    """Live-topic records decoded and landed with their record time; undecodable payloads keep
    their raw bytes."""
    out, checkpoint = _dirs(spark, "ingest_topic_records", work)
    records = read_topic(spark, topic, location=table_path(base_dir, "topic_records"), stream=True)
    decoded = decode_json(records.withColumn("raw_value", F.col("value")), keep=("partition", "offset", "raw_value"))
    landed = decoded.select(
        "partition",
        "offset",
        "record_time",
        (~F.col("corrupt")).alias("decoded"),
        "created_date",
        "username",
        "location",
        "hashtags",
        "text",
        F.when(F.col("corrupt"), F.col("raw_value")).alias("raw"),
    )
    run_to_end(sink_parquet(landed, out, checkpoint))
    return spark.read.schema(landed.schema).parquet(out)


def decoded_posts_feed(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Every topic record decoded, with the creation day and the record time, untruncated."""
    out, checkpoint = _dirs(spark, "decoded_posts_feed", work)
    decoded = decode_json(landed_topic_stream(spark, base_dir), keep=KEYS)
    feed = decoded.select(
        *KEYS,
        "created_date",
        F.try_to_date(F.substring("created_date", 1, 10), "yyyy-MM-dd").alias("created_day"),
        "username",
        "location",
        "hashtags",
        "text",
        "record_time",
    )
    run_to_end(sink_parquet(feed, out, checkpoint))
    return spark.read.schema(feed.schema).parquet(out)


def sink_console(spark: SparkSession, base_dir: str, interval: float | None = None, work: str | None = None) -> DataFrame:
    """Print every topic record decoded and in full, and return the printed rows.

    The job prints what is there and stops; with ``interval`` (seconds, for example 5) it first goes on
    printing what arrives until it is stopped.
    """
    out, checkpoint = _dirs(spark, "sink_console", work)
    rows = decode_json(landed_topic_stream(spark, base_dir), keep=()).select(*FLAT_COLUMNS, "record_time")
    run_to_end(print_rows(rows, out, checkpoint, every(interval) if interval else CATCH_UP))
    return read_batches(spark, out, rows.schema).drop("batch_id")


def stream_dedupe_posts(spark: SparkSession, base_dir: str, within_hours: int = 24, work: str | None = None) -> DataFrame:
    """Topic records minus re-sends of a payload seen within the previous ``within_hours``."""
    out, checkpoint = _dirs(spark, "stream_dedupe_posts", work)
    run_to_end(start_drop_resent(landed_topic_stream(spark, base_dir), out, checkpoint, within_hours * 3600))
    return read_batches(spark, os.path.join(out, "kept"), ENVELOPE_SCHEMA).drop("batch_id")


# ---------------------------------------------------------------------------------------------
# Feed ingestion and publishing


def language_feed(spark: SparkSession, base_dir: str, lang: str = "en", work: str | None = None) -> DataFrame:
    """``(text, 1)`` for every English-author feed post with a text key, streamed."""
    out, checkpoint = _dirs(spark, "language_feed", work)
    pairs = language_feed_of(landed_feed_stream(spark, base_dir), lang)
    run_to_end(sink_parquet(pairs, out, checkpoint))
    return spark.read.schema(pairs.schema).parquet(out)


def source_raw_posts(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Every landed feed line, streamed and landed unchanged with its source file."""
    out, checkpoint = _dirs(spark, "source_raw_posts", work)
    lines = landed_feed_stream(spark, base_dir).select("source_file", "value")
    run_to_end(sink_parquet(lines, out, checkpoint))
    return spark.read.schema(lines.schema).parquet(out)


def ingest_raw_posts(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Feed lines landed as parsed posts, with non-object lines routed to a quarantine table;
    returns both tables together."""
    out, checkpoint = _dirs(spark, "ingest_raw_posts", work)
    posts = ingested_posts(landed_feed_stream(spark, base_dir))
    routes = {"posts": F.col("corrupt").isNull(), "quarantine": F.col("corrupt").isNotNull()}
    run_to_end(start_routed(posts, routes, out, checkpoint))
    parts = [read_batches(spark, os.path.join(out, name), posts.schema).drop("batch_id") for name in routes]
    return parts[0].unionByName(parts[1])


def _published(spark: SparkSession, out: str, schema) -> DataFrame:
    return read_batches(spark, os.path.join(out, "published"), schema).drop("batch_id")


def publish_feed_posts(spark: SparkSession, base_dir: str, topic: str = "posts", work: str | None = None) -> DataFrame:
    """Feed posts tagged 'omicron' (any case) published as flat JSON messages; returns the
    published flat rows."""
    out, checkpoint = _dirs(spark, "publish_feed_posts", work)
    flat = feed_messages(landed_feed_stream(spark, base_dir))
    run_to_end(start_publish(flat, "line_id", topic, out, checkpoint, "json"))
    return _published(spark, out, flat.schema)


def _search_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    schema = spark.read.parquet(table_path(base_dir, "search_results")).schema
    return stream_table(spark, base_dir, "search_results", schema)


def _search_posts(spark: SparkSession, base_dir: str, wire_format: str) -> DataFrame:
    """The flat posts that the producer of ``wire_format`` publishes, with their ``fetch_id``."""
    results = _search_stream(spark, base_dir).withColumn("tags", extract_hashtags(F.col("entities")))
    chosen = search_hashtag(results, "#omicron") if wire_format == "json" else search_keyword(results, "omicron")
    return flatten_posts(chosen, keep=("fetch_id",))


def publish_posts_of(
    spark: SparkSession, base_dir: str, wire_format: str, topic: str = "posts", work: str | None = None
) -> tuple[DataFrame, str]:
    """Publish selected search results in ``wire_format``; returns the published rows and the
    output folder."""
    out, checkpoint = _dirs(spark, f"publish_posts_{wire_format}", work)
    flat = _search_posts(spark, base_dir, wire_format)
    run_to_end(start_publish(flat, "fetch_id", topic, out, checkpoint, wire_format))
    return _published(spark, out, flat.schema), out


def publish_posts_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search results tagged 'omicron' (any case) flattened and published as JSON messages."""
    return publish_posts_of(spark, base_dir, "json")[0]


def publish_posts_kv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search results mentioning the word 'omicron' flattened and published as key:value text."""
    return publish_posts_of(spark, base_dir, "kv")[0]


def live_hashtag_trends(
    spark: SparkSession,
    base_dir: str,
    k: int = 5,
    topic: str = "posts",
    servers: str | None = None,
    interval: float | None = None,
    work: str | None = None,
) -> DataFrame:
    """Publish searched posts to a topic and rank the tags that arrive on it, interval by interval.

    Two checkpointed queries meet only at the topic: on the broker ``servers``, or landed in the
    work folder.  Both first catch up.  With ``interval`` (seconds, for example 60) they then go on,
    with one ranking per interval, until either is stopped.  Returns the ranking over all intervals.
    """
    root = work or work_dir(spark, "live_hashtag_trends")
    published, ranked = os.path.join(root, "topic"), os.path.join(root, "trends")

    def publish(trigger: dict):
        flat = _search_posts(spark, base_dir, "json")
        return start_publish(flat, "fetch_id", topic, published, os.path.join(root, "publish_checkpoint"), "json", servers, trigger)

    def rank(trigger: dict):
        landed = None if servers else os.path.join(published, "records")
        posts = located_tagged_posts(
            read_topic(spark, topic, servers=servers, location=landed, stream=True), columns=("location", "hashtags")
        )
        checkpoint = os.path.join(root, "trends_checkpoint")
        return trends.start_interval_trends(explode_runs(posts, "hashtags"), ranked, checkpoint, k, trigger)

    run_to_end(publish(CATCH_UP))
    run_to_end(rank(CATCH_UP))
    if interval:
        running = [publish(every(interval)), rank(every(interval))]
        try:
            while not any(query.awaitTermination(1) for query in running):  # raises a failed query's error
                pass
        finally:
            for query in running:
                query.stop()
    return trends.ranking_of_all_intervals(spark, ranked, k)


def sink_topic(spark: SparkSession, base_dir: str, topic: str = "posts") -> DataFrame:
    """The topic records written by the JSON publish job: (key, value, topic)."""
    _, out = publish_posts_of(spark, base_dir, "json", topic)
    schema = T.StructType([f for f in ENVELOPE_SCHEMA.fields if f.name in ("key", "value", "topic")])
    return read_batches(spark, os.path.join(out, "records"), schema).select("key", "value", "topic")
