"""Tag counting and ranking.

Counting is one hash aggregate with a map-side partial count, so a tag carried by most posts
(the tracked topic tag) is combined inside each task before the shuffle and never piles up
in one reducer.  Top-k uses ``orderBy().limit()``, which Spark plans as a per-partition
bounded heap plus a final merge of k rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.tags import NOT_TOKEN_CHAR_PATTERN, TOKEN_RUN_PATTERN
from tagpulse.schemas import RANKING_SCHEMA
from tagpulse.sources.tables import checkpoint_root


def explode_tokens(df: DataFrame, tokens: Column, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token in the array ``tokens``, in order, with the ``keep`` columns."""
    return df.select(*keep, F.explode(tokens).alias("tag"))


def explode_runs(df: DataFrame, column: str = "hashtags", keep: Sequence[str] = ()) -> DataFrame:
    """One row per run token of ``column`` (see ``functions.tags.tag_runs``).

    Runs are exploded first and lowercased as a plain column afterwards, which keeps the work
    in generated code instead of a per-element lambda; the runs are ASCII, so the result is
    the same.
    """
    runs = F.regexp_extract_all(F.col(column), F.lit(TOKEN_RUN_PATTERN), 0)
    return df.select(*keep, F.explode(runs).alias("_run")).select(*keep, F.lower("_run").alias("tag"))


def explode_squash(df: DataFrame, column: str = "hashtags", keep: Sequence[str] = ()) -> DataFrame:
    """One row per squash token of ``column`` (see ``functions.tags.tag_squash``): comma pieces,
    exactly-empty ones dropped, lowercased, then stripped to ASCII letters and digits."""
    pieces = F.array_remove(F.split(F.col(column), ","), "")
    return df.select(*keep, F.explode(pieces).alias("_piece")).select(
        *keep, F.regexp_replace(F.lower("_piece"), NOT_TOKEN_CHAR_PATTERN, "").alias("tag")
    )


def tag_counts(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per tag (and per ``by`` group): one row per distinct tag, ``n`` >= 1."""
    return tokens.groupBy(*by, "tag").agg(F.count(F.lit(1)).alias("n"))


def rank_order(count_col: str = "n") -> list[Column]:
    """The ranking order: count descending, then tag descending in code-point order."""
    return [F.col(count_col).desc(), F.col("tag").desc()]


def rank_tags(counts: DataFrame, count_col: str = "n") -> DataFrame:
    """All tags ranked 1..N with no gaps or shared ranks (count desc, tag desc).

    A global ``row_number`` would pull every tag into one task.  Instead the counts are
    range-partitioned and sorted in rank order, numbered inside each partition, and shifted
    by the sizes of the partitions before them; only a table of one row per partition is
    broadcast.  The numbered rows are checkpointed so both passes see the same layout.
    """
    checkpoint_root(counts.sparkSession)
    order = rank_order(count_col)
    numbered = (
        counts.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            "tag",
            count_col,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_id"),
        )
        .checkpoint()
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_size"), F.min("_id").alias("_first"))
        .select("_part", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    )
    rank = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return numbered.join(F.broadcast(offsets), "_part").select(
        rank.cast("int").alias("rank"), "tag", count_col
    )


def top_tags(counts: DataFrame, k: int = 5, count_col: str = "n") -> DataFrame:
    """The first ``k`` ranked tags with rank 1..k; ties at the cut are not extended.

    ``limit`` runs first as a bounded top-k, so numbering touches only k rows.
    """
    top = counts.orderBy(*rank_order(count_col)).limit(k)
    window = Window.orderBy(*rank_order(count_col))
    return top.select(F.row_number().over(window).cast("int").alias("rank"), "tag", count_col)


def top_tags_per_group(counts: DataFrame, by: Sequence[str], k: int = 5, count_col: str = "n") -> DataFrame:
    """Top ``k`` tags within each ``by`` group, rank 1..k per group.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so at
    most k rows per group and task cross the network even when one group is huge.
    """
    window = Window.partitionBy(*by).orderBy(*rank_order(count_col))
    ranked = counts.withColumn("rank", F.row_number().over(window).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*by, "rank", "tag", count_col)


def related_tags(tagged: DataFrame) -> DataFrame:
    """Pairs of different tags that share a post, with the posts of each tag and of both.

    ``tagged`` has a post ``id`` and its ``tags``; an id may repeat.  Tags are compared in lower case,
    and empty and null tags add nothing.  ``overlap`` is the share of posts with either tag that have both.
    Repeats are dropped before a post's tags are gathered, so a post fetched very often is no large group.
    """
    single = tagged.select("id", F.explode("tags").alias("tag")).select("id", F.lower("tag").alias("tag"))
    single = single.where("tag <> ''").distinct()
    posts = single.groupBy("tag").agg(F.count("*").alias("n"))
    together = single.groupBy("id").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    firsts = together.select("tags", F.posexplode("tags").alias("at", "tag_a"))
    later = F.slice("tags", F.col("at") + 2, F.size("tags"))
    pairs = firsts.select("tag_a", F.explode(later).alias("tag_b")).groupBy("tag_a", "tag_b").agg(F.count("*").alias("n_both"))
    for side in ("a", "b"):
        pairs = pairs.join(posts.select(F.col("tag").alias(f"tag_{side}"), F.col("n").alias(f"n_{side}")), f"tag_{side}")
    overlap = F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))
    return pairs.select("tag_a", "tag_b", "n_both", "n_a", "n_b", overlap.alias("overlap"))


WORD = r"[\p{L}\p{N}_]+"


def untagged_mentions(posts: DataFrame) -> DataFrame:
    """Per tag, the posts that carry it, those that only have it as a word of their text, and the share of these.

    ``posts`` has a post ``id``, its ``tags`` and ``text``; an id may repeat, and then counts once with the tags and words
    of all its rows.  Tags and words are compared in lower case.  Only words that are somebody's tag are
    kept before anything is shuffled by post.
    """
    tagged = posts.select("id", F.explode("tags").alias("tag")).select("id", F.lower("tag").alias("tag")).where("tag <> ''").distinct()
    carried = tagged.groupBy("tag").agg(F.count("*").alias("n_tagged"))
    words = posts.select("id", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("tag"))
    named = words.select("id", F.lower("tag").alias("tag")).join(carried.select("tag"), "tag", "left_semi").distinct()
    missed = named.join(tagged, ["id", "tag"], "left_anti").groupBy("tag").agg(F.count("*").alias("n_untagged"))
    counts = carried.join(missed, "tag", "left").select("tag", "n_tagged", F.coalesce("n_untagged", F.lit(0)).alias("n_untagged"))
    return counts.withColumn("missed", F.col("n_untagged") / (F.col("n_tagged") + F.col("n_untagged")))
