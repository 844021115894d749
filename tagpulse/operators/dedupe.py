"""Removing repeated posts.

The search client returns the newest matches on every call, so one post comes back in many
fetches; producers re-send the same payload.  Both dedupes are expressed with partial
aggregates or bucketed windows so that one very frequent post never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_fetch_per_post(results: DataFrame) -> DataFrame:
    """One row per post ``id``: the earliest fetch (ties by smallest ``fetch_id``) and the
    number of fetches.

    ``min_by`` and ``count`` are combined map-side, so a post fetched millions of times
    still sends one partial row per task through the shuffle.
    """
    first = F.min_by(
        F.struct("fetch_id", "fetched_at", "query", F.col("user.location").alias("location")),
        F.struct("fetched_at", "fetch_id"),
    )
    return (
        results.groupBy("id")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("n_fetches"))
        .select("id", "first.fetch_id", "first.fetched_at", "first.query", "first.location", "n_fetches")
    )


def payload_digest(value: Column) -> Column:
    """SHA-256 of the payload bytes (32 bytes): the grouping key for copies of one payload, so
    shuffles and state carry 32 bytes per record instead of the whole payload."""
    return F.unhex(F.sha2(value, 256))


def drop_resent(
    records: DataFrame,
    within_seconds: int = 24 * 3600,
    bucket_seconds: int = 60,
    order: tuple[str, ...] = ("timestamp", "topic", "partition", "offset"),
    key: str | None = None,
) -> DataFrame:
    """Drop records whose exact payload was already sent within ``within_seconds`` before.

    Rows are ordered by ``order``.  A row is a re-send when an earlier row has a byte-identical
    ``value`` and a timestamp at most ``within_seconds`` before its own; earlier rows count
    whether kept or dropped.  Null values are always kept; of identical duplicate rows one is kept.

    The check only needs the closest earlier copy.  Copies are grouped by (payload digest, time
    bucket of ``bucket_seconds``): inside a bucket the previous copy comes from a window, and for
    the first copy of a bucket from the latest copy in earlier buckets, found on a per-bucket
    summary that is combined map-side.  A payload re-sent very often is thus spread over many
    buckets instead of one task.  ``key`` names a precomputed digest column (rows with a null
    key are always kept); by default the digest of ``value`` is used.
    """
    columns = [c for c in records.columns if c != "_key"]
    keyed = records if key else records.withColumn("_key", payload_digest(F.col("value")))
    if key and key != "_key":
        keyed = keyed.withColumnRenamed(key, "_key")
    # A row without a payload is always kept.  It is keyed by its own position, so such rows
    # never gather in one group (only identical duplicate rows share a key).
    own_key = payload_digest(F.encode(F.concat_ws("\u0000", F.lit("no payload"), *[F.col(c).cast("string") for c in order]), "UTF-8"))
    micros = F.unix_micros(F.col(order[0]))
    keyed = (
        keyed.withColumn("_always", F.col("_key").isNull())
        .withColumn("_key", F.coalesce(F.col("_key"), own_key))
        .withColumn("_t", micros)
        .withColumn("_bucket", F.floor(micros / F.lit(bucket_seconds * 1_000_000)))
    )
    in_bucket = Window.partitionBy("_key", "_bucket").orderBy(*[F.col(c) for c in ("_t", *order[1:])])
    with_prev = keyed.withColumn("_prev", F.lag("_t").over(in_bucket))
    # The per-bucket summary reads only the key columns again and is combined map-side, so a
    # payload copied millions of times in one bucket still sends one row per task.
    summary = keyed.groupBy("_key", "_bucket").agg(F.max("_t").alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("_key", "_bucket", F.max("_last").over(earlier).alias("_carry"))
    joined = with_prev.join(carry, ["_key", "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    resent = ~F.col("_always") & prev.isNotNull() & (F.col("_t") - prev <= F.lit(within_seconds * 1_000_000))
    return joined.where(~resent).select(*columns)
