"""Streams keep what arrives late: old-dated files, and re-sends older than the newest copy."""

import datetime as dt
import os

import pyarrow.parquet as pq

from tagpulse.plans.stream_jobs import source_raw_posts, stream_dedupe_posts
from tagpulse.schemas import ENVELOPE_SCHEMA, FEED_LINE_SCHEMA


def land(df, folder, name, age_days=0):
    """Add one parquet file to a landed table, dated ``age_days`` ago."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(df.toArrow(), path)
    then = dt.datetime.now().timestamp() - age_days * 86_400
    os.utime(path, (then, then))


def test_a_file_dated_before_the_last_batch_is_read(spark, scratch):
    table, work = os.path.join(scratch, "feed_lines.parquet"), os.path.join(scratch, "work")
    stamp = dt.datetime(2024, 3, 6)
    for name, age_days in (("first", 0), ("late", 30)):
        lines = spark.createDataFrame([(1, stamp, "f", name)], FEED_LINE_SCHEMA)
        land(lines, table, f"{name}.parquet", age_days)
        found = source_raw_posts(spark, scratch, work=work)
    assert sorted(r["value"] for r in found.collect()) == ["first", "late"]


def test_a_resend_between_earlier_copies_is_dropped(spark, scratch):
    table, work = os.path.join(scratch, "topic_records.parquet"), os.path.join(scratch, "work")
    start = dt.datetime(2024, 3, 6)
    for batch, hours in enumerate([(0, 10), (5,)]):
        rows = [(None, b"same", "posts", 0, hour, start + dt.timedelta(hours=hour), 0) for hour in hours]
        land(spark.createDataFrame(rows, ENVELOPE_SCHEMA), table, f"{batch}.parquet")
        kept = stream_dedupe_posts(spark, scratch, work=work)
    assert [r["offset"] for r in kept.collect()] == [0]
