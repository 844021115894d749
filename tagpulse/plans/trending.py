"""Trend pipelines composed from the operators, shared by batch jobs and stream batches."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.filters import (
    filter_has_location,
    filter_has_tags,
    filter_tag_contains,
    filter_tags_longer_than,
)
from tagpulse.functions.time import utc_minute_label
from tagpulse.operators.records import decode_kv, json_posts
from tagpulse.operators.trends import explode_runs, explode_squash, tag_counts, top_tags
from tagpulse.schemas import FLAT_COLUMNS

TRACKED_TAG = "Omicron"
# Needles of the running consumer: the tracked tag in title case and lower case.
RUNNING_NEEDLES = ("Omicron", "omicron")


def located_tagged_posts(
    envelope: DataFrame,
    needles: str | Iterable[str] = (TRACKED_TAG,),
    ignore_case: bool = False,
    missing: Iterable[str] = ("",),
    keep: Sequence[str] = (),
    columns: Sequence[str] = FLAT_COLUMNS,
) -> DataFrame:
    """JSON posts that carry a tag list containing a needle and a non-missing location.

    Output: ``keep`` columns, ``record_time`` and the flat ``columns`` (location and
    hashtags are always decoded).
    """
    posts = json_posts(envelope, keep, columns=tuple({*columns, "location", "hashtags"}))
    posts = filter_has_tags(posts)
    posts = filter_tag_contains(posts, needles, ignore_case)
    return filter_has_location(posts, missing)


def located_tag_tokens(
    envelope: DataFrame,
    needles: str | Iterable[str] = (TRACKED_TAG,),
    ignore_case: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run tokens of qualifying located posts, one row per occurrence, with ``by`` columns.

    ``by`` may name flat columns or ``minute`` (the record time's UTC minute).
    """
    posts = located_tagged_posts(envelope, needles, ignore_case, columns=("location", "hashtags"))
    if "minute" in by:
        posts = posts.withColumn("minute", utc_minute_label(F.col("record_time")))
    return explode_runs(posts, "hashtags", keep=by)


def trending_tags(
    envelope: DataFrame,
    needles: str | Iterable[str] = (TRACKED_TAG,),
    k: int = 5,
    ignore_case: bool = False,
) -> DataFrame:
    """Top ``k`` run tokens among located JSON posts whose tag list contains a needle.

    Parse, filter, tokenize and count run in one stage per task; the only shuffle is the
    partial-then-final count by tag, and the top-k merge moves k rows per task.
    """
    return top_tags(tag_counts(located_tag_tokens(envelope, needles, ignore_case)), k)


def run_tokens(envelope: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Run tokens of every decoded JSON post with a tag list, no other filter."""
    posts = json_posts(envelope, keep, columns=("hashtags",))
    return explode_runs(posts.where(F.col("hashtags").isNotNull()), "hashtags", keep)


def running_tokens(
    envelope: DataFrame,
    needles: Iterable[str] = RUNNING_NEEDLES,
    ignore_case: bool = False,
    kv_posts: DataFrame | None = None,
) -> DataFrame:
    """Squash tokens of the running consumer: ``key:value`` posts (segment mode) whose tag
    field is longer than two code points and contains a needle; one row per occurrence."""
    posts = kv_posts if kv_posts is not None else decode_kv(envelope, "segment", keep=(), columns=("hashtags",))
    posts = filter_tags_longer_than(posts, 2)
    posts = filter_tag_contains(posts, needles, ignore_case)
    return explode_squash(posts, "hashtags")


def squash_tokens(envelope: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Squash tokens of every ``key:value``-decoded payload with a tag field, no other filter."""
    posts = decode_kv(envelope, "segment", keep, columns=("hashtags",))
    return explode_squash(posts.where(F.col("hashtags").isNotNull()), "hashtags", keep)
