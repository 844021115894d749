"""Lost offsets, tags used together and routed records, on small hand-written tables."""

import os

from tagpulse.operators.offsets import CHUNK, audit_offsets
from tagpulse.operators.trends import related_tags
from tagpulse.operators.validate import route_validated, route_wire_formats

ENVELOPE = "topic string, partition int, offset long, timestamp timestamp, value binary"


def test_lost_offsets_within_and_between_chunks(spark, scratch):
    held = [5, 6, 6, 9, CHUNK - 1, 3 * CHUNK, 3 * CHUNK + 1]
    rows = [("posts", 0, o, None, None) for o in held] + [("posts", 1, 7, None, b"x")]
    audit = audit_offsets(spark.createDataFrame(rows, ENVELOPE), scratch)
    last = 3 * CHUNK + 1
    assert sorted(tuple(r) for r in audit.collect()) == [
        ("posts", 0, 5, last, 6, last - 5 + 1 - 6, 3, 1),
        ("posts", 1, 7, 7, 1, 0, 0, 0),
    ]
    gaps = spark.read.parquet(os.path.join(scratch, "gaps")).orderBy("first_missing").collect()
    assert [tuple(r)[2:] for r in gaps] == [(7, 8), (10, CHUNK - 2), (CHUNK, 3 * CHUNK - 1)]


def test_lost_offsets_of_an_empty_topic(spark, scratch):
    assert audit_offsets(spark.createDataFrame([], ENVELOPE), scratch).collect() == []


def test_related_tags_count_each_post_once(spark):
    rows = [(1, ["B", "a", "a"]), (1, ["b", None, ""]), (2, ["A", "b", "c"]), (3, ["a"]), (4, None)]
    got = related_tags(spark.createDataFrame(rows, "id long, tags array<string>")).collect()
    assert sorted(tuple(r) for r in got) == [("a", "b", 2, 3, 2, 2 / 3), ("a", "c", 1, 3, 1, 1 / 3), ("b", "c", 1, 2, 1, 0.5)]


def test_each_record_is_written_to_the_table_of_its_format(spark, scratch):
    values = [b'{"Text":"a"}', b"Text:b\n\n", None, b"junk", b'{"Text":"a"}{}', b"\xff"]
    records = spark.createDataFrame([("posts", 0, i, None, v) for i, v in enumerate(values)], ENVELOPE)
    routed = route_wire_formats(records, scratch)
    formats = ["json", "kv", "tombstone", "corrupt", "corrupt", "corrupt"]
    assert [r["format"] for r in routed.orderBy("offset").collect()] == formats
    texts = [spark.read.parquet(os.path.join(scratch, name)).first()["text"] for name in ("json", "kv")]
    assert texts == ["a", "b"]


def test_posts_that_break_the_format_are_quarantined_with_a_reason(spark, scratch):
    def post(tags, text="t", more=""):
        return f'{{"Created_date":"2022-01-28 10:07","Username":"u","User_location":"l","Hashtags":"{tags}","Text":"{text}"{more}}}'

    long_list = "[" + ", ".join(["'tag'"] * 20_000) + "]"
    cases = [
        (post(long_list), None),
        (post("['a']\\n"), "bad_hashtags"),
        (post("[]", "x" * 101), "long_text"),
        (post("[]", more=',"Other":1'), "extra_field"),
        ('{"Text":"t"}', "missing_field"),
    ]
    records = spark.createDataFrame([("posts", 0, i, None, v.encode()) for i, (v, _) in enumerate(cases)], ENVELOPE)
    checked = route_validated(records, scratch).orderBy("offset").collect()
    assert [(r["valid"], r["reason"]) for r in checked] == [(reason is None, reason) for _, reason in cases]
    assert spark.read.parquet(os.path.join(scratch, "clean")).count() == 1
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() == 4
