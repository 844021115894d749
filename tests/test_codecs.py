"""Record codecs and column functions on small hand-built rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.functions import (
    contains_any,
    has_tag,
    normalize_timestamp,
    parse_created_at,
    render_tag_list,
    tag_runs,
    tag_squash,
    truncate_text,
    utc_minute_label,
)
from tagpulse.operators import filters, records
from tagpulse.schemas import ENVELOPE_SCHEMA


def envelope(spark, payloads):
    rows = [
        (None, p if p is None or isinstance(p, bytes) else p.encode("utf-8"), "posts", 0, i, dt.datetime(2024, 1, 1, 10, 9, 29), 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


def test_render_tag_list(spark):
    assert one(spark, render_tag_list, ["Spark", "Big_Data"], "array<string>") == "['Spark', 'Big_Data']"
    assert one(spark, render_tag_list, [], "array<string>") == "[]"
    assert one(spark, render_tag_list, None, "array<string>") == "[]"


def test_tokenizers_keep_their_step_order(spark):
    rendered = "['Big_Data', 'Données', '東京']"
    assert one(spark, tag_runs, rendered) == ["big", "data", "donn", "es"]
    assert one(spark, tag_squash, rendered) == ["bigdata", "donnes", ""]
    assert one(spark, lambda c: tag_squash(c, drop_empty=True), rendered) == ["bigdata", "donnes"]
    assert one(spark, tag_runs, "['Spark', 'spark']") == ["spark", "spark"]


def test_needle_tests(spark):
    def contains(value, needles, ignore_case=False):
        return one(spark, lambda c: contains_any(c, needles, ignore_case), value)

    assert contains("['spark']", ["Spark"]) is False
    assert contains("['spark']", ["Spark", "spark"]) is True
    assert contains("['SPARK']", ["Spark", "spark"]) is False
    assert contains("['PySpark']", ["Spark"]) is True
    assert contains("['SPARK']", ["spark"], ignore_case=True) is True

    def tagged(tags, tag):
        return one(spark, lambda c: has_tag(c, tag), tags, "array<string>")

    assert tagged(["SPARK"], "#spark") is True
    assert tagged(["PySpark"], "spark") is False
    assert tagged([], "spark") is False
    assert tagged(None, "spark") is False


def test_whole_word_search(spark):
    texts = ["#omicron now", "OMICRON!", "(Omicron)", "omicron_wave", "omicrons", "Omicrón", None, "omicron"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    kept = [r["text"] for r in filters.search_keyword(df, "omicron").collect()]
    assert sorted(kept) == sorted(["#omicron now", "OMICRON!", "(Omicron)", "omicron"])
    # Pattern characters in the term are literal.
    df = spark.createDataFrame([("a c++ b",), ("a cxx b",)], "text string")
    assert [r["text"] for r in filters.search_keyword(df, "c++").collect()] == ["a c++ b"]


def test_truncate_counts_code_points(spark):
    emoji = "\U0001F600" * 101
    assert one(spark, truncate_text, emoji) == "\U0001F600" * 100
    assert one(spark, truncate_text, "short") == "short"


def test_time_labels_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = dt.datetime(2024, 3, 10, 7, 30, 59, tzinfo=dt.timezone.utc)  # 02:30 local does not exist
        df = spark.createDataFrame([(ts,)], "ts timestamp")
        assert df.select(utc_minute_label(F.col("ts"))).first()[0] == "2024-03-10 07:30"
        raw = spark.createDataFrame([("Sun Mar 10 07:30:59 +0000 2024",), ("2024-03-10T07:30:59.123456Z",), ("bad",)], "s string")
        parsed = [r[0] for r in raw.select(F.unix_micros(parse_created_at(F.col("s")))).collect()]
        base = int(ts.timestamp()) * 1_000_000
        assert parsed == [base, base + 123_000, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_normalize_timestamp(spark):
    values = {"2024-1-2 3:4:5": "2024-01-02 03:04:05", "bad": None, "": None, "2024-13-01 00:00:00": None, "2024-02-30 1:1:1": None}
    df = spark.createDataFrame([(k,) for k in values], "s string")
    got = {r[0]: r[1] for r in df.select("s", normalize_timestamp(F.col("s"))).collect()}
    assert got == values


def test_json_decode_marks_undecodable_payloads(spark):
    # Made-up payloads for the test, corrupted on purpose: cut-off JSON, invalid UTF-8 and so on.
    payloads = [
        '{"Created_date": "2024-01-01 10:07", "Username": "u", "User_location": null, "Hashtags": ["a", "b"], "Text": 5}',
        "Created_date:2024-01-01 10:07\nUsername:u\n\n",
        '{"Created_date": "2024-01-01',
        "null",
        "",
        "[1, 2]",
        None,
        b"\xff\xfe{}",
        "{'Username': 'single quotes are not JSON'}",
        "{}",
    ]
    rows = records.decode_json(envelope(spark, payloads)).orderBy("offset").collect()
    assert [r["corrupt"] for r in rows] == [False, True, True, True, True, True, True, True, True, False]
    first = rows[0]
    assert (first["location"], first["hashtags"], first["text"]) == (None, '["a","b"]', "5")
    assert all(r["username"] is None for r in rows[1:])


def test_json_round_trip_keeps_every_character(spark):
    # Made-up text for the test.
    text = 'é "quoted" line\nnext \\ back \U0001F600 東京'
    flat = spark.createDataFrame([("2024-01-01 10:07", "u", "  padded, x ", "['a']", text)], "created_date string, username string, location string, hashtags string, text string")
    value = records.encode_json(flat)
    decoded = records.decode_json(value.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "value" else F.col("value") for f in ENVELOPE_SCHEMA]), keep=())
    row = decoded.first()
    assert (row["location"], row["text"], row["corrupt"]) == ("  padded, x ", text, False)


def test_kv_segment_and_full_modes(spark):
    # Made-up key:value posts for the test; the second hides a tag line inside its text.
    sample = "Created_date:2024-01-01 10:07\nUsername:user_8\nUser_location:Lima\nHashtags:['Spark', 'Big_Data']\nText:RT @user_2: hello\n\n"
    override = "Created_date:2024-01-01 10:07\nUsername:u\nUser_location:Lima\nHashtags:['Real']\nText:first line\nHashtags:spark\n\n"
    env = envelope(spark, [sample, override, None, '{"Hashtags": "x"}'])
    seg = records.decode_kv(env, "segment").orderBy("offset").collect()
    full = records.decode_kv(env, "full").orderBy("offset").collect()
    assert seg[0]["created_date"] == "2024-01-01 10" and seg[0]["text"] == "RT @user_2"
    assert full[0]["created_date"] == "2024-01-01 10:07" and full[0]["text"] == "RT @user_2: hello"
    assert seg[1]["hashtags"] == "spark" and full[1]["hashtags"] == "['Real']"
    assert full[1]["text"] == "first line\nHashtags:spark"
    assert all(v is None for v in seg[2][3:]) and all(v is None for v in seg[3][3:])


def test_kv_encode_then_full_decode_is_exact(spark):
    flat = spark.createDataFrame(
        [("2024-01-01 10:07", "u", "Lima: Peru", "['a:b']", "text: with\nnew lines\n")],
        "created_date string, username string, location string, hashtags string, text string",
    )
    payload = records.encode_kv(flat)
    env = payload.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "value" else F.col("value") for f in ENVELOPE_SCHEMA])
    row = records.decode_kv(env, "full", keep=()).first()
    assert tuple(row) == tuple(flat.first())


def test_location_filter_keeps_none_and_blanks(spark):
    df = spark.createDataFrame([("None",), ("",), (" ",), (None,)], "location string")
    assert sorted(r[0] for r in filters.filter_has_location(df).collect()) == [" ", "None"]
    assert [r[0] for r in filters.filter_has_location(df, ["", "None"]).collect()] == [" "]


def test_flatten_posts_stringifies_nulls(spark):
    schema = T.StructType(
        [
            T.StructField("created_at", T.TimestampType()),
            T.StructField("text", T.StringType()),
            T.StructField("user", T.StructType([T.StructField("screen_name", T.StringType()), T.StructField("location", T.StringType())])),
            T.StructField("entities", T.StructType([T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())])))])),
        ]
    )
    ts = dt.datetime(2024, 1, 1, 10, 7, 59, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, "hi", None, None), (ts, "yo", ("u", ""), ([("A",), ("A",)],))], schema)
    rows = records.flatten_posts(df).collect()
    assert tuple(rows[0]) == ("2024-01-01 10:07", "None", "None", "[]", "hi")
    assert tuple(rows[1]) == ("2024-01-01 10:07", "u", "", "['A', 'A']", "yo")


@pytest.mark.parametrize("ignore_case,expected", [(False, 1), (True, 2)])
def test_filter_tag_contains_case(spark, ignore_case, expected):
    df = spark.createDataFrame([("['Omicron']",), ("['OMICRON']",), (None,)], "hashtags string")
    assert filters.filter_tag_contains(df, "Omicron", ignore_case).count() == expected
