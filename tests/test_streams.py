"""Streaming jobs: running results equal batch results, restarts neither lose nor repeat rows."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from tagpulse.operators.records import encode_kv
from tagpulse.plans.trending import running_tokens
from tagpulse.schemas import ENVELOPE_SCHEMA
from tagpulse.sources.staging import read_staged, stage_rows
from tagpulse.streaming import trends
from tagpulse.streaming.runner import CATCH_UP, run_to_end


def kv_envelopes(spark, tag_lists, first_offset=0):
    flat = spark.createDataFrame(
        [("2024-01-01 10:07", "u", "Lima", tags, "t") for tags in tag_lists],
        "created_date string, username string, location string, hashtags string, text string",
    )
    values = [r["value"] for r in encode_kv(flat).collect()]
    rows = [(None, v, "posts", 0, first_offset + i, dt.datetime(2024, 1, 1, 10, 9), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def land(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def stream_of(spark, folder):
    return spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(folder)


def test_per_batch_and_running_scopes(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(kv_envelopes(spark, ["['Omicron', 'a']", "['Omicron', 'a']"]), landing, "b0")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_to_end(trends.start_running_counts(running_tokens(stream_of(spark, landing)), out, ckpt, k=5))
    land(kv_envelopes(spark, ["['Omicron', 'a']", "['Omicron', 'b']"], 2), landing, "b1")
    run_to_end(trends.start_running_counts(running_tokens(stream_of(spark, landing)), out, ckpt, k=5))
    counts = {r["tag"]: r["n"] for r in trends.final_counts(spark, out).collect()}
    assert counts == {"omicron": 4, "a": 3, "b": 1}
    ranking = [(r["rank"], r["tag"], r["n"]) for r in trends.final_ranking(spark, out).collect()]
    assert sorted(ranking) == [(1, "omicron", 4), (2, "a", 3), (3, "b", 1)]

    per_out, per_ckpt = os.path.join(scratch, "per"), os.path.join(scratch, "per_ckpt")
    run_to_end(trends.start_per_batch_top_tags(running_tokens(stream_of(spark, landing)), per_out, per_ckpt))
    per = trends.per_batch_rankings(spark, per_out).collect()
    assert sorted((r["batch_id"], r["tag"], r["n"]) for r in per) == [
        (0, "a", 2), (0, "omicron", 2), (1, "a", 1), (1, "b", 1), (1, "omicron", 2)
    ]


def test_running_counts_equal_batch_counts_over_restarts(spark, data_dir, scratch):
    records = spark.read.parquet(os.path.join(data_dir, "sf0.001", "topic_records.parquet"))
    landing = os.path.join(scratch, "landing")
    parts = records.randomSplit([1.0, 1.0, 1.0], seed=7)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, part in enumerate(parts):
        land(part, landing, f"part{i}")
        run_to_end(trends.start_running_counts(running_tokens(stream_of(spark, landing)), out, ckpt, k=5))
    # Rerunning with nothing new changes nothing.
    run_to_end(trends.start_running_counts(running_tokens(stream_of(spark, landing)), out, ckpt, k=5))
    expected = running_tokens(records).groupBy("tag").count().collect()
    got = trends.final_counts(spark, out).collect()
    assert sorted((r["tag"], r["n"]) for r in got) == sorted((r["tag"], r["count"]) for r in expected)
    top = [(r["tag"], r["n"]) for r in trends.final_ranking(spark, out).orderBy("rank").collect()]
    exact = sorted(((r["tag"], r["count"]) for r in expected), key=lambda x: (x[1], x[0]), reverse=True)[:5]
    assert top == exact


def test_csv_staging_round_trip_is_exact(spark, scratch):
    # Made-up staging rows for the test, with the awkward values CSV must survive.
    rows = [
        ("  padded  ", "['a', 'b']", "2024-01-01 10:07"),
        ("comma, city", 'say "hi"', "2024-01-01 10:08"),
        ("line\nbreak", "['東京']", "2024-01-01 10:09"),
        ("", "['x']", "2024-01-01 10:10"),
        (None, "['y']", None),
        ("\\N literal-looking", "[]", "2024-01-01 10:11"),
    ]
    source = os.path.join(scratch, "src")
    spark.createDataFrame(rows, "location string, hashtags string, minute string").write.parquet(source)
    stream = spark.readStream.schema("location string, hashtags string, minute string").parquet(source)
    folder = os.path.join(scratch, "staged")
    run_to_end(stage_rows(stream, folder, os.path.join(scratch, "ckpt"), trigger=CATCH_UP))
    run_to_end(stage_rows(stream, folder, os.path.join(scratch, "ckpt"), trigger=CATCH_UP))
    with open(os.path.join(folder, "notes.txt"), "w") as handle:
        handle.write("not staging data\n")
    # The second run finds nothing new, and the stray text file is not read.
    back = [tuple(r) for r in read_staged(spark, folder).collect()]
    assert sorted(back, key=repr) == sorted(rows, key=repr)


def land_by_record_time(spark, data_dir, folder, parts=3, tables="sf0.01"):
    """Topic records split into ``parts`` files by record time, as a live topic delivers them."""
    records = spark.read.parquet(os.path.join(data_dir, tables, "topic_records.parquet"))
    ordered = records.withColumn("_s", F.unix_micros("timestamp"))
    cuts = ordered.approxQuantile("_s", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *cuts, None]
    for i in range(parts):
        part = ordered
        if edges[i] is not None:
            part = part.where(F.col("_s") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("_s") <= edges[i + 1])
        land(part.drop("_s"), folder, f"part{i}")
    return records


def test_multi_batch_streams_match_single_batch(spark, data_dir, scratch):
    from tagpulse.plans.stream_jobs import running_trending_tags_of
    from tagpulse.plans.trending import located_tagged_posts
    from tagpulse.functions.tags import tag_runs
    from tagpulse.functions.time import utc_day
    from tagpulse.operators.trends import explode_tokens

    landing = os.path.join(scratch, "landing")
    records = land_by_record_time(spark, data_dir, landing)

    def daily(stream_df, name):
        posts = located_tagged_posts(stream_df)
        created = F.try_to_timestamp(F.concat(F.col("created_date"), F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm Z"))
        timely = posts.withColumn("created_ts", F.when(F.col("created_date").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"), created)).where(
            F.col("created_ts").isNotNull() & (F.col("record_time") < F.col("created_ts") + F.expr("INTERVAL 24 HOURS"))
        )
        dated = timely.withColumn("day", utc_day(F.col("created_ts")))
        tokens = explode_tokens(dated, tag_runs(F.col("hashtags")), keep=("day", "record_time"))
        out = os.path.join(scratch, name)
        run_to_end(trends.start_daily_top_tags(tokens, out, os.path.join(scratch, name + "_ckpt")))
        return sorted(map(tuple, trends.daily_rankings(spark, out).collect()))

    multi = daily(stream_of(spark, landing), "multi")
    single_dir = os.path.join(scratch, "single")
    land(records, single_dir, "all")
    single = daily(stream_of(spark, single_dir), "single")
    assert multi == single and len(multi) > 0

    many = running_trending_tags_of(spark, stream_of(spark, landing), job="multi_running").collect()
    one = running_trending_tags_of(spark, stream_of(spark, single_dir), job="single_running").collect()
    assert sorted(map(tuple, many)) == sorted(map(tuple, one))

    hh_out = os.path.join(scratch, "hh")
    run_to_end(trends.start_heavy_hitters(running_tokens(stream_of(spark, landing)), hh_out, os.path.join(scratch, "hh_ckpt"), capacity=30))
    exact = {r["tag"]: r["count"] for r in running_tokens(records).groupBy("tag").count().collect()}
    total = sum(exact.values())
    for r in trends.heavy_hitter_final(spark, hh_out).collect():
        assert exact[r["tag"]] <= r["n_est"] <= exact[r["tag"]] + total / 31


def test_source_topic_latest_and_resume(spark, data_dir, scratch):
    from tagpulse.plans import stream_jobs

    base = os.path.join(data_dir, "sf0.001")
    assert stream_jobs.source_topic(spark, base, start="latest").count() == 0
    first = stream_jobs.source_topic(spark, base, work=os.path.join(scratch, "w")).count()
    # The same work folder resumes from its checkpoint: nothing is read twice.
    again = stream_jobs.source_topic(spark, base, work=os.path.join(scratch, "w")).count()
    expected = spark.read.parquet(os.path.join(base, "topic_records.parquet")).where("topic = 'posts'").count()
    assert first == again == expected


def test_console_sink_runs_every_row(spark, scratch):
    from tagpulse.streaming.runner import sink_console

    source = os.path.join(scratch, "src")
    spark.createDataFrame([("a" * 60,), ("b",)], "text string").write.parquet(source)
    stream = spark.readStream.schema("text string").parquet(source)
    query = run_to_end(sink_console(stream, os.path.join(scratch, "ckpt"), mode="append", trigger=CATCH_UP))
    assert sum(p["numInputRows"] for p in query.recentProgress) == 2


def test_filled_ranking_over_several_batches(spark, data_dir, scratch):
    """Fields carried across micro-batches give the same ranking as one pass in offset order."""
    import duckdb

    from tagpulse.plans.reference_sql import RUNNING_TRENDING_TAGS_FILLED
    from tagpulse.plans.stream_jobs import running_trending_tags_filled

    table = os.path.join(data_dir, "sf0.01", "topic_records.parquet")
    records = spark.read.parquet(table)
    cuts = records.approxQuantile("offset", [1 / 3, 2 / 3], 0.0)
    landing = os.path.join(scratch, "landing")
    edges = [None, *cuts, None]
    for i in range(3):
        part = records
        if edges[i] is not None:
            part = part.where(F.col("offset") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("offset") <= edges[i + 1])
        part.coalesce(1).write.mode("append").parquet(os.path.join(landing, "topic_records.parquet"))
    got = running_trending_tags_filled(spark, landing, work=os.path.join(scratch, "work"), files_per_batch=1)
    fill_batches = os.listdir(os.path.join(scratch, "work", "fill", "last"))
    assert len([b for b in fill_batches if b.startswith("batch_id=")]) == 3
    con = duckdb.connect()
    con.execute(f"CREATE VIEW topic_records AS SELECT * FROM read_parquet('{table}')")
    assert sorted(map(tuple, got.collect())) == sorted(con.execute(RUNNING_TRENDING_TAGS_FILLED).fetchall())


def test_published_messages_match_published_rows(spark, data_dir, scratch):
    from tagpulse.operators.records import decode_json, decode_kv
    from tagpulse.plans.stream_jobs import publish_posts_of
    from tagpulse.streaming.runner import read_batches
    from pyspark.sql import types as T

    base = os.path.join(data_dir, "sf0.001")
    schema = T.StructType([f for f in ENVELOPE_SCHEMA.fields if f.name in ("key", "value", "topic")])
    for wire in ("json", "kv"):
        rows, out = publish_posts_of(spark, base, wire, work=os.path.join(scratch, wire))
        records = read_batches(spark, os.path.join(out, "records"), schema)
        assert records.where("key IS NOT NULL OR topic <> 'posts'").count() == 0
        envelope = records.select(
            *[F.col(f.name) if f.name in ("key", "value", "topic") else F.lit(None).cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA]
        )
        decoded = decode_json(envelope, keep=()) if wire == "json" else decode_kv(envelope, "full", keep=())
        flat = ["created_date", "username", "location", "hashtags", "text"]
        got = sorted(map(tuple, decoded.select(*flat).collect()))
        want = rows.select(*flat)
        if wire == "kv":
            # Only a location holding a newline differs: full mode keeps its first line.
            want = want.withColumn("location", F.split("location", "\n").getItem(0))
        assert got == sorted(map(tuple, want.collect()))


def test_staging_on_a_fixed_interval(spark, scratch):
    from tagpulse.streaming.runner import every

    source = os.path.join(scratch, "src")
    spark.createDataFrame([("Lima", "['Omicron']", "2024-01-01 10:07")], "location string, hashtags string, minute string").write.parquet(source)
    stream = spark.readStream.schema("location string, hashtags string, minute string").parquet(source)
    folder = os.path.join(scratch, "staged")
    query = stage_rows(stream, folder, os.path.join(scratch, "ckpt"), trigger=every(1))
    query.processAllAvailable()
    query.stop()
    assert [tuple(r) for r in read_staged(spark, folder).collect()] == [("Lima", "['Omicron']", "2024-01-01 10:07")]


def resent_model(rows, within):
    """Plain-Python statement of the re-send rule: order by (timestamp, topic, partition,
    offset); drop a row when any earlier row has the same non-null value at most ``within``
    before it."""
    order = sorted(rows, key=lambda r: (r[5], r[2], r[3], r[4]))
    kept = []
    for i, row in enumerate(order):
        earlier = order[:i]
        if row[1] is None or not any(o[1] == row[1] and row[5] - within <= o[5] <= row[5] for o in earlier):
            kept.append(row)
    return kept


def test_stream_dedupe_over_several_batches_matches_the_rule(spark, scratch):
    from tagpulse.streaming.dedupe import start_drop_resent
    from tagpulse.streaming.runner import read_batches

    t0 = dt.datetime(2024, 1, 1)
    hour = dt.timedelta(hours=1)

    def row(value, at, offset, partition=0):
        return (None, value, "posts", partition, offset, at, 0)

    # Made-up payloads, one landed file per micro-batch in record-time order.
    batches = [
        [
            row(b"a", t0, 0),
            row(b"a", t0 + hour, 1),
            row(None, t0 + 2 * hour, 2),
            row(None, t0 + 2 * hour, 2),
            row(b"b", t0 + 3 * hour, 0, partition=1),
            row(b"c", t0 + 4 * hour, 3),
            row(b"c", t0 + 4 * hour, 3),
        ],
        [
            row(b"c", t0 + 20 * hour, 4),
            row(b"a", t0 + 25 * hour, 5),
            row(b"b", t0 + 27 * hour + dt.timedelta(seconds=1), 1, partition=1),
        ],
        [
            row(b"d", t0 + 50 * hour, 9),
            row(b"c", t0 + 50 * hour, 8),
            row(b"a", t0 + 49 * hour, 6),
            row(b"d", t0 + 50 * hour, 7),
            row(None, t0 + 51 * hour, 10),
        ],
        # Landed after a restart: d exactly 24 hours after its last copy, c 25 hours after.
        [
            row(b"d", t0 + 74 * hour, 11),
            row(b"c", t0 + 75 * hour, 12),
        ],
    ]
    landing = os.path.join(scratch, "landing")
    for i, rows in enumerate(batches[:3]):
        land(spark.createDataFrame(rows, ENVELOPE_SCHEMA), landing, f"b{i}")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_to_end(start_drop_resent(stream_of(spark, landing), out, ckpt))
    # After batch 2 (latest record at hour 51) only batches ending within 24 hours stay live.
    clock = spark.read.parquet(os.path.join(out, "state", "clock", "batch_id=2"))
    assert sorted(r["batch_id"] for r in clock.collect()) == [1, 2]
    land(spark.createDataFrame(batches[3], ENVELOPE_SCHEMA), landing, "b3")
    run_to_end(start_drop_resent(stream_of(spark, landing), out, ckpt))
    got = [tuple(r) for r in read_batches(spark, os.path.join(out, "kept"), ENVELOPE_SCHEMA).drop("batch_id").collect()]
    want = resent_model([r for rows in batches for r in rows], 24 * hour)
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert [r[1] for r in sorted(want, key=lambda r: (r[5], r[4]))] == [b"a", None, None, b"b", b"c", b"b", b"d", b"c", None, b"c"]
    # Each micro-batch wrote only its own summary.
    seen = spark.read.parquet(os.path.join(out, "state", "seen"))
    assert sorted(r["batch_id"] for r in seen.groupBy("batch_id").count().collect()) == [0, 1, 2, 3]
    clock = spark.read.parquet(os.path.join(out, "state", "clock", "batch_id=3"))
    assert sorted(r["batch_id"] for r in clock.collect()) == [2, 3]


@pytest.mark.parametrize("tables, parts", [("sf0.01", 3), ("odd", 4)])
def test_stream_dedupe_by_record_time_equals_batch_dedupe(spark, data_dir, scratch, tables, parts):
    from tagpulse.operators.dedupe import drop_resent
    from tagpulse.streaming.dedupe import start_drop_resent
    from tagpulse.streaming.runner import read_batches

    landing = os.path.join(scratch, "landing")
    records = land_by_record_time(spark, data_dir, landing, parts, tables)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_to_end(start_drop_resent(stream_of(spark, landing), out, ckpt))
    got = read_batches(spark, os.path.join(out, "kept"), ENVELOPE_SCHEMA).drop("batch_id")
    want = drop_resent(records)
    assert got.count() == want.count() < records.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
