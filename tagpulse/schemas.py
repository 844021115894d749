"""Schemas shared by the batch and streaming jobs.

Columns are snake_case inside the library; the capitalised names exist only on the wire.
"""

from pyspark.sql import types as T

# The five flat post fields, in wire order, as (wire name, column name).
FLAT_FIELDS = (
    ("Created_date", "created_date"),
    ("Username", "username"),
    ("User_location", "location"),
    ("Hashtags", "hashtags"),
    ("Text", "text"),
)
WIRE_NAMES = tuple(wire for wire, _ in FLAT_FIELDS)
FLAT_COLUMNS = tuple(col for _, col in FLAT_FIELDS)

# Column that receives the raw text of a payload that is not a JSON object.
CORRUPT_FIELD = "_corrupt_record"

# Fixed schema of a flat JSON post; every field is read as text.
FLAT_JSON_SCHEMA = T.StructType(
    [T.StructField(wire, T.StringType()) for wire in WIRE_NAMES]
    + [T.StructField(CORRUPT_FIELD, T.StringType())]
)

# Spark's topic (Kafka) record envelope.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Landed feed lines, one raw post JSON string per row.
FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Members read from a raw post, all as text whose first character tells the kind of value
# (see functions.json.mark_kinds), so no value of an unexpected type spoils the post.
RAW_POST_MEMBERS = ("id", "created_at", "text", "user", "entities", "lang", "delete", "limit")

# Headerless staging CSV rows.
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("hashtags", T.StringType()),
        T.StructField("minute", T.StringType()),
    ]
)

# A ranking of tag counts.
RANKING_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)
