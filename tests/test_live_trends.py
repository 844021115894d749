"""The two live jobs joined by a topic, and outputs left behind by an interrupted write."""

import os
import re
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from tagpulse.plans import stream_jobs
from tagpulse.schemas import RANKING_SCHEMA
from tagpulse.streaming.runner import batch_path, read_batches, write_batch

SEARCH = "fetch_id long, created_at timestamp, text string, user struct<screen_name: string, location: string, lang: string>, entities struct<hashtags: array<struct<text: string>>>"


def _land(spark, folder, posts):
    rows = [(i, None, "t", ("ann", place, "en"), ([(t,) for t in tags],)) for i, place, tags in posts]
    spark.createDataFrame(rows, SEARCH).coalesce(1).write.mode("append").parquet(os.path.join(folder, "search_results.parquet"))


def test_live_trends_count_each_message_once_over_restarts(spark, scratch):
    base, work = os.path.join(scratch, "landed"), os.path.join(scratch, "work")
    _land(spark, base, [(1, "Rome", ["Omicron", "Big_Tag"]), (2, None, ["Omicron"]), (3, "", ["Omicron"]), (4, "Rome", ["omicron"])])
    first = stream_jobs.live_hashtag_trends(spark, base, work=work).collect()
    assert [tuple(r) for r in first] == [(1, "omicron", 2), (2, "tag", 1), (3, "big", 1)]
    _land(spark, base, [(5, "Oslo", ["Omicron", "tag"]), (1, "Rome", ["Omicron", "Big_Tag"])])
    again = stream_jobs.live_hashtag_trends(spark, base, work=work).collect()
    assert [tuple(r) for r in again] == [(1, "omicron", 4), (2, "tag", 3), (3, "big", 2)]
    intervals = read_batches(spark, os.path.join(work, "trends", "ranking"), RANKING_SCHEMA).where("rank = 1").orderBy("batch_id")
    assert [r.n for r in intervals.collect()] == [2, 2]


def test_live_trends_keep_running_until_stopped(spark, scratch):
    base, work = os.path.join(scratch, "landed"), os.path.join(scratch, "work")
    _land(spark, base, [(1, "Rome", ["Omicron"])])
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(stream_jobs.live_hashtag_trends, spark, base, interval=1, work=work)
        added, limit = False, time.time() + 90
        while time.time() < limit and not job.done():
            counts = read_batches(spark, os.path.join(work, "trends", "ranking"), RANKING_SCHEMA)
            total = counts.where("tag = 'omicron'").groupBy().sum("n").first()[0]
            if total == 1 and not added:
                _land(spark, base, [(2, "Oslo", ["Omicron"])])
                added = True
            if total == 2 and len(spark.streams.active) == 2:
                break
            time.sleep(1)
        for query in spark.streams.active:
            query.stop()
        assert [tuple(r) for r in job.result(60).collect()] == [(1, "omicron", 2)]


def test_live_trends_equal_a_count_over_the_published_posts(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    counts = Counter()
    for r in stream_jobs.publish_posts_json(spark, base).collect():
        if "Omicron" in r.hashtags and r.location:
            counts.update(t.lower() for t in re.findall("[A-Za-z0-9]+", r.hashtags))
    top = sorted(counts.items(), key=lambda c: (c[1], c[0]), reverse=True)[:5]
    assert [(r.tag, r.n) for r in stream_jobs.live_hashtag_trends(spark, base).orderBy("rank").collect()] == top


def test_leftovers_of_an_interrupted_write_are_not_read(spark, scratch):
    rows = spark.range(3)
    write_batch(rows, scratch, 0)
    # What a crash between writing and renaming leaves behind.
    folder, name = os.path.split(batch_path(scratch, 1))
    rows.write.parquet(os.path.join(folder, f".{name}-0123"))
    write_batch(rows, scratch, 1)
    assert read_batches(spark, scratch, rows.schema).count() == 6
