"""Batch jobs over landed topic records (``topic_records``).

Every job takes ``(spark, base_dir)``, reads the whole landed table under ``base_dir`` and
returns a DataFrame.  The same compositions run on a live topic through ``tagpulse.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.functions.time import utc_day, utc_minute_label
from tagpulse.operators import filters, records, trends
from tagpulse.operators.dedupe import drop_resent, payload_digest
from tagpulse.operators.fill import carry_forward
from tagpulse.operators.offsets import audit_offsets
from tagpulse.operators.validate import route_validated, route_wire_formats
from tagpulse.plans.trending import (
    TRACKED_TAG,
    located_tag_tokens,
    located_tagged_posts,
    run_tokens,
    squash_tokens,
    trending_tags as trending_tags_of,
)
from tagpulse.sources.tables import work_dir
from tagpulse.sources.topic import landed_topic

KEYS = ("topic", "partition", "offset")


def decode_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic record decoded with the five-field JSON schema, record time and corrupt flag."""
    return records.decode_json(landed_topic(spark, base_dir), keep=KEYS).select(
        *KEYS, "record_time", "created_date", "username", "location", "hashtags", "text", "corrupt"
    )


def project_tag_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location, rendered tags and record minute of every decoded JSON post."""
    posts = records.json_posts(landed_topic(spark, base_dir), keep=KEYS)
    return records.project_tag_location(posts, keep=KEYS)


def filter_has_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded JSON posts whose rendered tag list is not empty."""
    posts = records.json_posts(landed_topic(spark, base_dir), keep=KEYS)
    return filters.filter_has_tags(posts).select(*KEYS, "hashtags")


def filter_tag_contains(spark: SparkSession, base_dir: str, needle: str = TRACKED_TAG) -> DataFrame:
    """Decoded JSON posts whose rendered tag list contains ``needle`` (case-sensitive)."""
    posts = records.json_posts(landed_topic(spark, base_dir), keep=KEYS)
    return filters.filter_tag_contains(posts, needle).select(*KEYS, "hashtags")


def filter_has_location(spark: SparkSession, base_dir: str, missing=("",)) -> DataFrame:
    """Decoded JSON posts whose location is neither null nor one of ``missing``."""
    posts = records.json_posts(landed_topic(spark, base_dir), keep=KEYS)
    return filters.filter_has_location(posts, missing).select(*KEYS, "location")


def tokenize_tag_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per ASCII-alphanumeric run (lowercased) in every decoded post's tag list."""
    return run_tokens(landed_topic(spark, base_dir), keep=KEYS)


def tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every run token over all decoded JSON posts."""
    return trends.tag_counts(run_tokens(landed_topic(spark, base_dir)))


def rank_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tag count ranked by count, then tag, descending."""
    return trends.rank_tags(tag_counts(spark, base_dir))


def top_tags(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The first ``k`` ranked tag counts."""
    return trends.top_tags(tag_counts(spark, base_dir), k)


def trending_tags(spark: SparkSession, base_dir: str, needle: str = TRACKED_TAG, k: int = 5) -> DataFrame:
    """Top ``k`` tokens among located JSON posts whose tag list contains ``needle``."""
    return trending_tags_of(landed_topic(spark, base_dir), (needle,), k)


def trending_tags_deduped(spark: SparkSession, base_dir: str, needle: str = TRACKED_TAG, k: int = 5) -> DataFrame:
    """``trending_tags`` after dropping records whose payload was already sent within the
    previous 24 hours, so a post re-sent by a re-polling producer counts once per day.

    Copies of a payload all pass the post filters or all fail, so the filters run first and only
    the tags and a digest of the remaining payloads are shuffled.
    """
    order = ("timestamp", *KEYS)
    posts = located_tagged_posts(landed_topic(spark, base_dir), (needle,), keep=("value", *order), columns=())
    posts = posts.select(*order, "hashtags", payload_digest(F.col("value")).alias("_key"))
    return trends.top_tags(trends.tag_counts(trends.explode_runs(drop_resent(posts, key="_key"), "hashtags")), k)


def trending_tags_any_case(spark: SparkSession, base_dir: str, needle: str = TRACKED_TAG, k: int = 5) -> DataFrame:
    """``trending_tags`` with the needle matched ignoring case."""
    return trending_tags_of(landed_topic(spark, base_dir), (needle,), k, ignore_case=True)


def top_tags_per_location(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` tokens per author location among located tracked posts."""
    tokens = located_tag_tokens(landed_topic(spark, base_dir), by=("location",))
    return trends.top_tags_per_group(trends.tag_counts(tokens, by=("location",)), ("location",), k)


def top_tags_per_minute(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` tokens per record minute among located tracked posts (the trend-chart series)."""
    tokens = located_tag_tokens(landed_topic(spark, base_dir), by=("minute",))
    return trends.top_tags_per_group(trends.tag_counts(tokens, by=("minute",)), ("minute",), k)


def decode_kv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic record decoded as ``key:value`` text the way the running consumer reads it."""
    return records.decode_kv(landed_topic(spark, base_dir), "segment", keep=KEYS)


def decode_kv_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic record decoded as ``key:value`` text keeping whole values."""
    return records.decode_kv(landed_topic(spark, base_dir), "full", keep=KEYS)


def filter_tag_contains_any(
    spark: SparkSession, base_dir: str, needles=("Omicron", "omicron"), ignore_case: bool = False
) -> DataFrame:
    """``key:value`` posts whose tag field contains any needle."""
    posts = records.decode_kv(landed_topic(spark, base_dir), "segment", keep=KEYS)
    return filters.filter_tag_contains(posts, needles, ignore_case).select(*KEYS, "hashtags")


def tokenize_tag_squash(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per comma piece of every ``key:value`` tag field, squashed to ASCII alphanumerics."""
    return squash_tokens(landed_topic(spark, base_dir), keep=KEYS)


def carry_forward_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """``key:value``-decoded fields with each missing field inherited from the last earlier
    record of the same topic partition that had it."""
    posts = records.decode_kv(landed_topic(spark, base_dir), "segment", keep=KEYS)
    return carry_forward(posts)


def approx_distinct_tags(spark: SparkSession, base_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct run tokens per UTC day of record time (HyperLogLog++,
    combined map-side, so one hot day costs one sketch per task)."""
    tokens = run_tokens(landed_topic(spark, base_dir), keep=("record_time",))
    return tokens.groupBy(utc_day(F.col("record_time")).alias("day")).agg(
        F.approx_count_distinct("tag", relative_error).cast("long").alias("distinct_est")
    )


def split_wire_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wire format of every topic record: json, kv, tombstone or corrupt.  Each record is written to
    the table of its format, decoded, or quarantined, in a new folder under the checkpoint root."""
    return route_wire_formats(landed_topic(spark, base_dir), work_dir(spark, "split_wire_formats"))


def validate_flat_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every single-object JSON post checked against the flat wire format, with the first
    failing check as ``reason``.  Valid and quarantined posts are written to a table each, in a new
    folder under the checkpoint root."""
    return route_validated(landed_topic(spark, base_dir), work_dir(spark, "validate_flat_posts"))


def utc_hour_label(hours_since_epoch):
    """``yyyy-MM-dd HH:00`` for an hour number counted from the epoch."""
    return F.concat(F.substring(utc_minute_label(F.timestamp_seconds(hours_since_epoch * 3600)), 1, 13), F.lit(":00"))


def hourly_tag_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run-token counts per UTC hour of record time, with the count of the hour before and the
    change, so rising tags stand out.

    Counts are combined map-side per (tag, hour); the window then orders each tag's hours,
    at most one row per hour, so even the tracked tag is a small group.
    """
    tokens = run_tokens(landed_topic(spark, base_dir), keep=("record_time",))
    hour_start = F.floor(F.unix_micros(F.col("record_time")) / F.lit(3_600_000_000))
    counts = tokens.groupBy("tag", hour_start.alias("_hour")).agg(F.count(F.lit(1)).alias("n"))
    by_tag = Window.partitionBy("tag").orderBy("_hour")
    previous_n = F.when(F.lag("_hour").over(by_tag) == F.col("_hour") - 1, F.lag("n").over(by_tag)).otherwise(F.lit(0))
    return counts.select(
        "tag",
        utc_hour_label(F.col("_hour")).alias("hour"),
        "n",
        previous_n.cast("long").alias("previous_n"),
        (F.col("n") - previous_n).cast("long").alias("change"),
    )


def topic_loss_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offsets missing from each topic partition.  Each run of missing offsets is also written to a
    table in a new folder under the checkpoint root."""
    return audit_offsets(landed_topic(spark, base_dir), work_dir(spark, "topic_loss_audit"))
