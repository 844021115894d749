"""Tables kept current by streams: late, repeated and re-ordered rows, and restarts.

All feed lines and posts are made up for the tests.
"""

import datetime as dt
import itertools
import json
import os

import pytest
from pyspark.sql import functions as F

from tagpulse.operators.records import encode_json, encode_kv
from tagpulse.plans import stream_jobs, table_jobs
from tagpulse.schemas import ENVELOPE_SCHEMA, FEED_LINE_SCHEMA, FLAT_COLUMNS
from tagpulse.streaming import trends
from tagpulse.streaming.merged import add_changes, merge_now, read_merged

START = dt.datetime(2024, 3, 1)


def land(spark, base, table, rows, schema):
    """Append one file of rows to a landed table."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(base, f"{table}.parquet"))


def line(n, value):
    return n, START + dt.timedelta(minutes=n), "f", value if isinstance(value, str) else json.dumps(value)


def post(post_id, text, **more):
    return {"id": post_id, "text": text, "created_at": "Fri Mar 01 08:44:04 +0000 2024", "user": {"screen_name": "ann", "lang": "en"}, **more}


def gone(post_id):
    return {"delete": {"status": {"id": post_id}}}


LINES = [
    line(1, post(10, "first version")),
    line(2, gone(11)),
    line(3, post(12, "stays", entities={"hashtags": [{"text": "Tag"}]})),
    line(4, post(11, "deleted before it landed")),
    line(5, post(10, "second version")),
    line(6, post(2**62 + 1, "large id")),
    line(7, gone(2**62)),
    line(8, post(13, "deleted later")),
    line(9, post("14", "an id that is text")),
    line(10, {"limit": {"track": 5}, "id": 15}),
    line(11, "not json"),
    line(12, gone(13)),
    line(13, json.dumps(post(16, "two objects")) + json.dumps(gone(16))),
]
CURRENT = {(10, "second version", 5), (12, "stays", 3), (2**62 + 1, "large id", 6), (16, "two objects", 13)}


@pytest.mark.parametrize("order", ["reversed", "mixed"])
def test_current_posts_over_restarts(spark, scratch, order):
    lines = {"reversed": LINES[::-1], "mixed": LINES[7:] + LINES[:7] + LINES[3:9]}[order]
    work = os.path.join(scratch, "work")
    for part in itertools.batched(lines, 7):
        land(spark, scratch, "feed_lines", part, FEED_LINE_SCHEMA)
        posts = table_jobs.current_feed_posts(spark, scratch, work=work)
    assert {(r["id"], r["text"], r["line_id"]) for r in posts.collect()} == CURRENT
    assert posts.where("id = 12").first()["hashtags"] == ["Tag"]
    assert posts.count() == len(CURRENT)
    # With nothing new, nothing changes; one run over all files gives the same.
    assert table_jobs.current_feed_posts(spark, scratch, work=work).count() == len(CURRENT)
    whole = table_jobs.current_feed_posts(spark, scratch, files_per_batch=1)
    assert {(r["id"], r["text"], r["line_id"]) for r in whole.collect()} == CURRENT


def test_archive_counts_each_record_once(spark, scratch):
    flat = spark.createDataFrame(
        [("2024-03-01 10:07", "u", None if i % 3 else "Lima", "['a']", f"text {i % 4}") for i in range(12)],
        ", ".join(f"{c} string" for c in FLAT_COLUMNS),
    ).fillna("None")
    values = [r["value"] for r in encode_json(flat).collect()] + [r["value"] for r in encode_kv(flat).collect()]
    values += [None, b"{}", b"junk", b"\xff"]
    offsets = [0, 1, 7, 8, 32_767, 32_768, 32_769, 2**40, *range(100, 100 + len(values) - 8)]
    rows = [(None, v, "posts", i % 2, o, START + dt.timedelta(minutes=i), 0) for i, (o, v) in enumerate(zip(offsets, values, strict=True))]
    batches = [rows[:9], rows[5:20] + rows[5:7], rows[:3] + rows[18:], rows[::-1]]
    work = os.path.join(scratch, "work")
    for batch in batches:
        land(spark, scratch, "topic_records", batch, ENVELOPE_SCHEMA)
        archive = table_jobs.post_archive(spark, scratch, work=work)
    expected = {}
    for (_, value, _, _, _, at, _), fields in zip(rows, [*flat.collect(), *flat.collect()], strict=False):
        expected.setdefault(tuple(fields), []).append(at)
    found = {tuple(r)[:5]: tuple(r)[5:] for r in archive.collect()}
    assert found == {post: (len(times), min(times), max(times)) for post, times in expected.items()}
    whole = table_jobs.post_archive(spark, scratch, files_per_batch=1)
    assert {tuple(r)[:5]: tuple(r)[5:] for r in whole.collect()} == found


def test_merged_copies_and_replays(spark, scratch):
    def merge(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    root = os.path.join(scratch, "table")
    for batch_id in range(4):
        rows = merge(spark.createDataFrame([(k, 1) for k in range(batch_id + 1)], "k int, n long"))
        for _ in range(2):  # the second time is a replay
            add_changes(rows, root, batch_id, merge)
        expected = {k: batch_id + 1 - k for k in range(batch_id + 1)}
        assert dict(read_merged(spark, root, rows.schema, merge).collect()) == expected
    assert dict(read_merged(spark, root, rows.schema, merge, before=3).collect()) == {0: 3, 1: 2, 2: 1}
    assert dict(merge_now(spark, root, rows.schema, merge).collect()) == expected
    assert len(os.listdir(os.path.join(root, "merged"))) < 7


def test_closed_days_leave_state_and_counts(spark, scratch):
    def token(day, tag, hour):  # hours since START of the record time
        return START.date() + dt.timedelta(days=day), tag, START + dt.timedelta(hours=hour)

    # The third batch closes the first two days; "ahead" is dated long after its arrival.
    batches = [
        [token(0, "a", 1), token(0, "a", 2), token(9, "ahead", 3)],
        [token(0, "b", 30), token(1, "b", 40), token(0, "a", 31)],
        [token(3, "c", 75), token(3, "c", 76), token(4, "d", 97)],
        [token(4, "d", 100), token(0, "straggler", 101), token(9, "ahead", 102)],
    ]
    landing, out, checkpoint = (os.path.join(scratch, name) for name in ("landing", "out", "checkpoint"))
    schema = "day date, tag string, record_time timestamp"
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(landing)
        query = trends.start_daily_top_tags(spark.readStream.schema(schema).parquet(landing), out, checkpoint)
        query.awaitTermination()
    found = {(r["day"].day, r["rank"], r["tag"], r["n"]) for r in trends.daily_rankings(spark, out).collect()}
    assert found == {(1, 1, "a", 3), (1, 2, "b", 1), (2, 1, "b", 1), (4, 1, "c", 2), (5, 1, "d", 2), (10, 1, "ahead", 2)}
    closed = spark.read.parquet(os.path.join(out, "closed")).where("rank = 1")
    # Each closed day is written once, both by the same batch.
    assert sorted(r["day"].day for r in closed.collect()) == [1, 2]
    assert closed.select("batch_id").distinct().count() == 1
    state = spark.read.format("statestore").load(checkpoint).select("key.*")
    assert state.agg(F.min("window.start")).first()[0] >= START + dt.timedelta(days=2)


def test_sessions_join_when_a_late_post_fills_the_gap(spark, scratch):
    def tagged(post_id, minute, *tags):
        at = f"Fri Mar 01 {minute // 60 % 24:02}:{minute % 60:02}:00 +0000 2024" if minute < 1440 else f"2024-03-02T{minute // 60 - 24:02}:{minute % 60:02}Z"
        return {"id": post_id, "created_at": at, "entities": {"hashtags": [{"text": t} for t in tags]}}

    posts = [
        tagged(1, 0, "a", "A", "b"), tagged(2, 30, "a"), tagged(3, 61, "a"), tagged(3, 62, "a"), tagged(4, 1430, "A"),
        tagged(5, 1445, "a", ""), tagged(6, 200, "b"), tagged("7", 45, "a"), tagged(8, 230, "b"), {"id": 9, "created_at": "?"},
    ]
    lines = [line(i, post) for i, post in enumerate(posts)]
    land(spark, scratch, "feed_lines", lines, FEED_LINE_SCHEMA)
    work = os.path.join(scratch, "work")

    def sessions():
        rows = table_jobs.tag_sessions(spark, scratch, work=work).collect()
        return {(r["tag"], *[int((r[c] - START).total_seconds() // 60) for c in ("started_at", "ended_at")], r["n_posts"]) for r in rows}

    rest = {("a", 1430, 1445, 2), ("b", 0, 0, 1), ("b", 200, 230, 2)}
    assert sessions() == {("a", 0, 30, 2), ("a", 61, 62, 1)} | rest
    land(spark, scratch, "feed_lines", [line(50, tagged(10, 40, "a")), *lines[:3]], FEED_LINE_SCHEMA)
    assert sessions() == {("a", 0, 62, 4)} | rest


def test_delays_over_restarts(spark, scratch):
    def result(fetch_id, minute, text):
        user = {"screen_name": "ann", "location": None, "lang": "en"}
        at = START + dt.timedelta(minutes=minute)
        return {"fetch_id": fetch_id, "fetched_at": at, "created_at": START, "text": text, "user": user, "entities": {"hashtags": []}}

    schema = (
        "fetch_id long, fetched_at timestamp, created_at timestamp, text string, user struct<screen_name: string, location: string, lang: string>, "
        "entities struct<hashtags: array<struct<text: string>>>"
    )
    results = [result(1, 0, "one"), result(2, 5, "one"), result(3, 6, "two"), result(4, 7, "three"), result(5, 8, "four"), result(6, 300, "five")]

    def message(text, minute, kv=False, extra=""):
        fields = {"Created_date": "2024-03-01 00:00", "Username": "ann", "User_location": "None", "Hashtags": "[]", "Text": text}
        value = "\n".join(f"{k}:{v}" for k, v in fields.items()) + "\n\n" if kv else json.dumps(fields | ({"x": extra} if extra else {}), indent=1)
        return None, value.encode(), "posts_search", 0, minute, START + dt.timedelta(minutes=minute), 0

    messages = [
        message("one", 4), message("one", 64), message("two", 6, kv=True), message("three", 68), message("four", 9, extra="y"),
        (None, None, "posts_search", 0, 99, START, 0), message("five", 301),
    ]
    work = os.path.join(scratch, "work")
    for part in (slice(0, 3), slice(3, None)):
        land(spark, scratch, "search_results", results[part], schema)
        land(spark, scratch, "published_records", messages[part], ENVELOPE_SCHEMA)
        delays = table_jobs.publishing_delay(spark, scratch, work=work)
    minutes = {r["fetch_id"]: r["delay_ms"] and r["delay_ms"] // 60_000 for r in delays.collect()}
    assert minutes == {1: 4, 2: 59, 3: 0, 4: None, 5: None, 6: 1}


def test_every_record_is_printed_whole(spark, scratch, capsys):
    values = [b'{"Text": "' + b"long " * 100 + b'"}', b"junk", None]
    rows = [(None, v, "posts", 0, i, START, 0) for i, v in enumerate(values)] * 2
    land(spark, scratch, "topic_records", rows, ENVELOPE_SCHEMA)
    assert stream_jobs.sink_console(spark, scratch).count() == 6
    printed = capsys.readouterr().out
    assert printed.count("long " * 100) == 2 and printed.count("record_time=") == 6
