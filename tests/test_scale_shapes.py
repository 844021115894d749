"""Plan shapes and the split-up algorithms that keep hot keys from landing in one task."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tagpulse.operators.fill import carry_forward
from tagpulse.operators.records import decode_kv
from tagpulse.operators.trends import rank_tags
from tagpulse.plans.trending import trending_tags
from tagpulse.schemas import FLAT_COLUMNS
from tagpulse.sources.topic import landed_topic
from tagpulse.streaming import delays


def test_trending_plan_has_one_exchange_and_no_python(spark, data_dir):
    plan = trending_tags(landed_topic(spark, os.path.join(data_dir, "sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    # Only the payload column is read from the landed table.
    assert "ReadSchema: struct<value:binary>" in plan


def test_chunked_carry_forward_matches_one_window(spark, data_dir):
    posts = decode_kv(landed_topic(spark, os.path.join(data_dir, "sf0.01")))
    window = Window.partitionBy("topic", "partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    simple = posts.select(
        "topic", "partition", "offset", *[F.last(c, ignorenulls=True).over(window).alias(c) for c in FLAT_COLUMNS]
    )
    chunked = carry_forward(posts, chunk=37)  # many small chunks, so carries cross chunk borders
    assert sorted(map(tuple, chunked.collect()), key=repr) == sorted(map(tuple, simple.collect()), key=repr)


def test_distributed_rank_matches_global_order(spark):
    counts = spark.range(0, 5000).select(
        F.concat(F.lit("t"), (F.col("id") * 7919 % 5000).cast("string")).alias("tag"),
        (F.col("id") % 37).alias("n"),
    ).repartition(13)
    ranked = [(r["rank"], r["tag"], r["n"]) for r in rank_tags(counts).collect()]
    expected = sorted(((r["tag"], r["n"]) for r in counts.collect()), key=lambda x: (x[1], x[0]), reverse=True)
    assert sorted(ranked) == [(i + 1, t, n) for i, (t, n) in enumerate(expected)]


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_memory_reads_only_live_batches_within_the_window(spark, scratch):
    import datetime as dt

    from tagpulse.streaming.dedupe import SEEN_SCHEMA, live_summaries
    from tagpulse.streaming.runner import batch_path

    root = os.path.join(scratch, "seen")
    day = dt.datetime(2024, 1, 1)
    for b in range(4):
        rows = [(bytes([b]), day + dt.timedelta(hours=12 * b), "posts", 0, b)]
        spark.createDataFrame(rows, SEEN_SCHEMA).write.parquet(batch_path(root, b))
    hour = 3_600_000_000
    start = int(day.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    # Batches 2 and 3 are live; the latest record is at hour 36, so the window starts at hour 12.
    seen = live_summaries(spark, root, [(2, start + 24 * hour), (3, start + 36 * hour)], 24 * hour)
    folders = {os.path.basename(os.path.dirname(f)) for f in seen.inputFiles()}
    assert folders == {"batch_id=2", "batch_id=3"}
    assert "GreaterThanOrEqual(timestamp" in seen._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["offset"] for r in seen.collect()) == [2, 3]


def test_messages_are_parsed_once_for_the_delay(spark, data_dir):
    records = spark.read.parquet(os.path.join(data_dir, "sf0.001", "published_records.parquet"))
    plan = delays.message_keys(records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 2
