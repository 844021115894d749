"""Changes to tables that streams keep current, and how rows of one key merge.

Every merge gives the same row whatever the order and grouping of its input, and repeated input adds
nothing, so late, re-sent and replayed rows do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.json import member_string
from tagpulse.functions.time import parse_created_at
from tagpulse.operators.records import (
    ENVELOPE_KEYS,
    RAW_COLUMNS,
    decode_raw_posts,
    flat_fields,
    kv_fields,
    parse_flat_json,
    parse_kv,
    parse_once,
)
from tagpulse.operators.validate import wire_format
from tagpulse.schemas import FLAT_COLUMNS

# ---------------------------------------------------------------------------------------------
# Feed posts that still exist


def post_changes(lines: DataFrame) -> DataFrame:
    """What each feed line says about a post: ``id``, ``deleted`` and ``post``.

    A delete notice names a post that is gone; any other object with an integer id, unless it is a limit
    notice, is a version of that post.  Other lines say nothing.
    """
    rows = decode_raw_posts(lines, keep=("line_id", "landed_at"), columns=(*RAW_COLUMNS, "integer_id"))
    post = F.struct(
        "landed_at",
        "line_id",
        parse_created_at(F.col("created_at")).alias("created_at"),
        member_string(F.col("text")).alias("text"),
        "screen_name",
        "location",
        member_string(F.col("user_lang")).alias("user_lang"),
        "hashtags",
    )
    gone = F.col("deleted_id").isNotNull()
    is_post = F.col("integer_id").isNotNull() & F.col("delete").isNull() & F.col("limit").isNull()
    return rows.where(gone | is_post).select(
        F.coalesce("deleted_id", "integer_id").alias("id"), gone.alias("deleted"), F.when(~gone, post).alias("post")
    )


def merge_posts(changes: DataFrame) -> DataFrame:
    """One row per id: whether it is gone, and if not, its version that landed last."""
    latest = F.max_by("post", F.struct("post.landed_at", "post.line_id"))
    merged = changes.groupBy("id").agg(F.max("deleted").alias("deleted"), latest.alias("post"))
    return merged.select("id", "deleted", F.when(~F.col("deleted"), F.col("post")).alias("post"))


# ---------------------------------------------------------------------------------------------
# Spells of activity per tag


def tag_uses(lines: DataFrame) -> DataFrame:
    """``tag``, ``id`` and ``at`` for each tag that a post with a readable creation time carries, in lower case."""
    posts = decode_raw_posts(lines, keep=(), columns=("integer_id", "created_at", "hashtags")).select("integer_id", parse_created_at(F.col("created_at")).alias("at"), "hashtags")
    uses = posts.where("integer_id IS NOT NULL AND at IS NOT NULL").select(F.explode("hashtags").alias("tag"), F.col("integer_id").alias("id"), "at")
    return uses.select(F.lower("tag").alias("tag"), "id", "at").where("tag <> ''")


def tag_sessions(uses: DataFrame, gap: float) -> DataFrame:
    """Series of uses of one tag that lie at most ``gap`` seconds apart: ``tag``, ``started_at``, ``ended_at`` and ``n_posts``.

    Each tag's uses are put in order one day at a time, so a very common tag is no single group; a summary
    of one row per tag and day tells which days go on with an earlier session.
    """
    micros = F.unix_micros("at")
    timed = uses.select("tag", "id", micros.alias("at"), F.floor(micros / 86_400_000_000).alias("day"))
    in_order = Window.partitionBy("tag", "day").orderBy("at")
    before = F.lag("at").over(in_order)
    # The first use of a day is judged by the summary.
    starts = timed.withColumn("starts", F.coalesce(F.col("at") - before > gap * 1_000_000, F.lit(False)).cast("long"))
    days = starts.groupBy("tag", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum("starts").alias("inside"))
    by_day = Window.partitionBy("tag").orderBy("day")
    fresh = F.coalesce(F.col("first") - F.lag("last").over(by_day) > gap * 1_000_000, F.lit(True)).cast("long")
    days = days.withColumn("fresh", fresh)
    base = F.sum(F.col("inside") + F.col("fresh")).over(by_day) - F.col("inside")
    numbered = starts.join(days.select("tag", "day", base.alias("base")), ["tag", "day"])
    numbered = numbered.withColumn("session", F.col("base") + F.sum("starts").over(in_order))
    sessions = numbered.groupBy("tag", "session").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count_distinct("id").alias("n_posts"))
    return sessions.select("tag", F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"), "n_posts")


# ---------------------------------------------------------------------------------------------
# Archive of all posts sent

CHUNK = 32_768  # offsets in one bitmap


def sent_posts(envelope: DataFrame) -> DataFrame:
    """The flat post in each topic record of either wire format, with the record's place and time.

    Records that hold no post, or one without any field, are left out.
    """
    keep = [*ENVELOPE_KEYS, "timestamp"]
    formats = wire_format(envelope)
    both = F.struct(
        F.when(F.col("format") == "json", parse_flat_json(F.col("value"))).alias("json"),
        F.when(F.col("format") == "kv", parse_kv(F.col("value"), "full")).alias("kv"),
    )
    parsed = parse_once(formats, both, keep)
    from_json, from_kv = flat_fields(F.col("_parsed.json")), kv_fields(F.col("_parsed.kv"), "full")
    fields = [F.coalesce(a, b).alias(name) for name, a, b in zip(FLAT_COLUMNS, from_json[:5], from_kv, strict=True)]
    return parsed.select(*keep, *fields).where(F.coalesce(*FLAT_COLUMNS).isNotNull())


def offset_bitmaps(records: DataFrame) -> DataFrame:
    """The offsets in ``records`` as one bitmap per ``CHUNK`` offsets of a topic partition."""
    chunked = records.withColumn("chunk", F.floor(F.col("offset") / CHUNK))
    seen = F.bitmap_construct_agg(F.pmod("offset", F.lit(CHUNK)))
    return chunked.groupBy("topic", "partition", "chunk").agg(seen.alias("seen"))


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """One bitmap per chunk with every offset seen."""
    return bitmaps.groupBy("topic", "partition", "chunk").agg(F.bitmap_or_agg("seen").alias("seen"))


def unseen(records: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The rows of ``records`` whose offset is in none of ``bitmaps``, once each."""
    records = records.dropDuplicates(list(ENVELOPE_KEYS)).withColumn("chunk", F.floor(F.col("offset") / CHUNK))
    joined = records.join(bitmaps, ["topic", "partition", "chunk"], "left")
    place = F.pmod("offset", F.lit(CHUNK)).cast("int")
    byte = F.conv(F.hex(F.substring("seen", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_seen = F.coalesce(F.getbit(byte, F.pmod(place, F.lit(8))) == 1, F.lit(False))
    return joined.where(~is_seen).drop("chunk", "seen")


def archive_changes(records: DataFrame) -> DataFrame:
    """Posts of ``sent_posts`` rows, each of which counts once: how often and when each was sent."""
    return records.select(
        *FLAT_COLUMNS, F.lit(1).cast("long").alias("n_sent"), F.col("timestamp").alias("first_sent"), F.col("timestamp").alias("last_sent")
    )


def merge_archive(changes: DataFrame) -> DataFrame:
    """One row per distinct post, compared exactly; null equals null."""
    return changes.groupBy(*FLAT_COLUMNS).agg(
        F.sum("n_sent").alias("n_sent"), F.min("first_sent").alias("first_sent"), F.max("last_sent").alias("last_sent")
    )
