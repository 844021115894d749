"""Tag bursts: the hours in which a tag takes an unusually large share of all posts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def best_runs(hours: list[int], uses: list[int], posts: list[int], upto: list[int], share: float, price: float) -> list[tuple[int, int]]:
    """The unbroken runs of hours with the greatest sum of gains, less ``price`` for each run.

    Lists hold the hours in which the tag is used: its ``uses``, all ``posts`` of the hour, and all posts ``upto`` its
    end.  An hour gains ``uses * ln(2) - posts * share``, so hours between them only cost.  Two states are followed:
    inside a run and outside.  Of equal sums the one with fewer hours wins.  Runs are returned as first and last
    place in the lists.
    """
    # Each state is (sum, -hours, runs), with runs as nested pairs (earlier runs, first, last).
    outside, inside = (0.0, 0, None), None
    for i, hour in enumerate(hours):
        gain = uses[i] * math.log(2) - posts[i] * share
        entered = (outside[0] - price + gain, outside[1] - 1, (outside[2], i, i))
        if inside is not None:
            between = (upto[i] - posts[i] - upto[i - 1]) * share
            earlier, first, _ = inside[2]
            stayed = (inside[0] - between + gain, inside[1] - (hour - hours[i - 1]), (earlier, first, i))
            entered = max(entered, stayed, key=lambda state: state[:2])
        inside = entered
        outside = max(outside, inside, key=lambda state: state[:2])
    runs, chain = [], outside[2]
    while chain:
        chain, first, last = chain
        runs.append((first, last))
    return runs[::-1]


def tag_bursts(posts: DataFrame) -> DataFrame:
    """``tag``, ``start_hour``, ``end_hour``, ``n_posts`` and ``strength`` of each burst in ``posts(post_id, created_at, hashtags)``.

    A post counts once however often its row repeats, and its tags once each, in lower case; empty and null
    tags add nothing.  The bursting hours of a tag are those of ``best_runs``, with the logarithm of the number of
    hours from the first post to the last as price of a run.  A tag's hours come together in one row, which is
    bounded by that number; posts are counted before.
    """
    hour = F.floor(F.unix_micros("created_at") / (HOUR * 1_000_000))
    single = posts.select("post_id", hour.alias("hour"), "hashtags").dropDuplicates(["post_id"])
    hourly = single.groupBy("hour").agg(F.count("*").alias("posts"))
    # One row per hour, so a window over all of them is small.
    hourly = hourly.withColumn("upto", F.sum("posts").over(Window.partitionBy(F.lit(0)).orderBy("hour")))
    period = hourly.agg(F.sum("posts").alias("all_posts"), F.log(F.max("hour") - F.min("hour") + 1).alias("price"))

    tags = F.array_distinct(F.transform("hashtags", lambda t: F.lower(t)))
    used = single.select("hour", F.explode(tags).alias("tag")).where("tag <> ''").groupBy("tag", "hour").agg(F.count("*").alias("uses"))
    series = used.join(hourly, "hour").groupBy("tag").agg(
        F.sum("uses").alias("n"), F.array_sort(F.collect_list(F.struct("hour", "uses", "posts", "upto"))).alias("hours")
    )
    # Without enough uses in all, no run is worth its price.
    series = series.join(F.broadcast(period)).where(F.col("n") * math.log(2) > F.col("price"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tag, share, price, hours in zip(*[batch.column(c) for c in ("tag", "share", "price", "hours")], strict=True):
                columns = [hours.values.field(c).to_pylist() for c in ("hour", "uses", "posts", "upto")]
                at, uses, posts, upto = columns
                for first, last in best_runs(*columns, share.as_py(), price.as_py()):
                    n = sum(uses[first : last + 1])
                    strength = n * math.log(2) - (upto[last] - upto[first] + posts[first]) * share.as_py()
                    rows.append((tag.as_py(), at[first], at[last], n, strength))
            kinds = {"tag": pa.string(), "first": pa.int64(), "last": pa.int64(), "n_posts": pa.int64(), "strength": pa.float64()}
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    bursts = series.select("tag", (F.col("n") / F.col("all_posts")).alias("share"), "price", "hours")
    bursts = bursts.mapInArrow(found, "tag string, first long, last long, n_posts long, strength double")
    start, end = (F.timestamp_seconds(F.col(c) * HOUR).alias(f"{name}_hour") for c, name in (("first", "start"), ("last", "end")))
    return bursts.select("tag", start, end, "n_posts", "strength")
