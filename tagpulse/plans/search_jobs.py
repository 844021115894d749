"""Batch jobs over search results (``search_results``): flattening, encoding and publishing.

Each search returns the newest matches, so a post appears once per fetch; jobs keep every
fetch unless they say otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.tags import extract_hashtags as tags_of
from tagpulse.functions.tags import render_tag_list as render
from tagpulse.functions.text import stringify_field as stringify
from tagpulse.functions.text import truncate_text as truncate
from tagpulse.functions.time import normalize_timestamp as normalize
from tagpulse.functions.time import utc_minute_label
from tagpulse.operators import filters, influence, records, trends
from tagpulse.operators.dedupe import first_fetch_per_post
from tagpulse.sources.tables import read_table

FLAT = ("created_date", "username", "location", "hashtags", "text")


def _results(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_results")


def flatten_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every search result reduced to the five flat strings the producers publish."""
    return records.flatten_posts(_results(spark, base_dir), keep=("fetch_id",))


def extract_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain tag lists (order, case and repeats kept; empty when absent)."""
    return _results(spark, base_dir).select("fetch_id", tags_of(F.col("entities")).alias("tags"))


def render_tag_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag lists rendered as ``['a', 'b']`` or ``[]``."""
    return _results(spark, base_dir).select(
        "fetch_id", render(tags_of(F.col("entities"))).alias("hashtags")
    )


def minute_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creation time floored to its UTC minute, as ``yyyy-MM-dd HH:mm``."""
    return _results(spark, base_dir).select("fetch_id", utc_minute_label(F.col("created_at")).alias("minute"))


def truncate_text(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """Post text cut to its first ``n`` code points."""
    return _results(spark, base_dir).select("fetch_id", truncate(F.col("text"), n).alias("text"))


def stringify_field(spark: SparkSession, base_dir: str, null_as: str = "None") -> DataFrame:
    """Author fields forced to text, null written as ``null_as``."""
    return _results(spark, base_dir).select(
        "fetch_id",
        stringify(F.col("user.screen_name"), null_as).alias("username"),
        stringify(F.col("user.location"), null_as).alias("location"),
    )


def normalize_timestamps(texts: DataFrame) -> DataFrame:
    """Reprint (fetch_id, raw) second-precision timestamp text zero-padded as ``normalized``;
    text that is not a valid ``y-M-d H:m:s`` date and time gives null."""
    return texts.select("fetch_id", "raw", normalize(F.col("raw")).alias("normalized"))


def search_keyword(spark: SparkSession, base_dir: str, term: str = "omicron") -> DataFrame:
    """Results whose text holds ``term`` as a whole word, ignoring case."""
    return filters.search_keyword(_results(spark, base_dir), term).select("fetch_id", "id")


def search_hashtag(spark: SparkSession, base_dir: str, tag: str = "#omicron") -> DataFrame:
    """Results carrying ``tag`` as a whole tag, ignoring case."""
    results = _results(spark, base_dir).withColumn("tags", tags_of(F.col("entities")))
    return filters.search_hashtag(results, tag).select("fetch_id", "id")


def encode_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every result flattened and encoded as a UTF-8 JSON payload."""
    return records.encode_json(flatten_posts(spark, base_dir), keep=("fetch_id",))


def encode_kv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every result flattened and encoded as a ``key:value`` payload."""
    return records.encode_kv(flatten_posts(spark, base_dir), keep=("fetch_id",))


def json_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened results encoded as JSON and decoded back with the fixed schema."""
    payloads = encode_json(spark, base_dir)
    parsed = records.parse_once(payloads, records.parse_flat_json(F.col("value")), ["fetch_id"])
    return parsed.select("fetch_id", *records.flat_fields(F.col("_parsed"))[:5])


def kv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened results encoded as ``key:value`` text and decoded back in full mode."""
    return records.decode_kv(encode_kv(spark, base_dir), mode="full", keep=("fetch_id",))


def dedupe_refetched_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per post: its first fetch and how many times it was fetched."""
    return first_fetch_per_post(_results(spark, base_dir))


def refetch_location_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts whose author location differs between fetches: the number of fetches and of
    distinct locations (a missing location counts as one), and the locations seen at the first
    and the last fetch (ordered by fetch time, then fetch id)."""
    results = _results(spark, base_dir)
    location = F.col("user.location")
    order = F.struct("fetched_at", "fetch_id")
    summary = results.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_distinct(F.coalesce(location, F.lit("\u0000"))).alias("n_locations"),
        F.min_by(F.struct(location.alias("v")), order).alias("_first"),
        F.max_by(F.struct(location.alias("v")), order).alias("_last"),
    )
    return summary.where(F.col("n_locations") > 1).select(
        "id",
        "n_fetches",
        "n_locations",
        F.col("_first.v").alias("first_location"),
        F.col("_last.v").alias("last_location"),
    )


def related_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags used together in searched posts, each post counted once however often it was fetched."""
    return trends.related_tags(_results(spark, base_dir).select("id", tags_of(F.col("entities")).alias("tags")))


def repost_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts scored by how far reposting leads back to them, directly and through other accounts."""
    results = _results(spark, base_dir).select(F.col("user.screen_name").alias("author"), "text")
    return influence.link_influence(influence.repost_links(results))


def untagged_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many posts name each tag in their text without carrying it."""
    return trends.untagged_mentions(_results(spark, base_dir).select("id", "text", tags_of(F.col("entities")).alias("tags")))
