"""Publishing delay: search results joined with the messages that carry them on the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.json import is_single_json_object, mark_kinds, member_string, utf8_text
from tagpulse.operators.records import encode_kv, flatten_posts, parse_once
from tagpulse.schemas import FLAT_COLUMNS, WIRE_NAMES


def _fields_key(fields: list[Column]) -> Column:
    """A digest of five strings; null if one is missing."""
    whole = F.to_json(F.array(*fields))
    return F.when(F.array_size(F.array_compact(F.array(*fields))) == len(fields), F.sha2(F.concat(F.lit("json"), whole), 256))


def message_keys(records: DataFrame) -> DataFrame:
    """What each record carries as ``sent_key``, and its timestamp as ``sent_at``.

    Keys are equal for JSON objects with the same five strings, else for equal bytes.
    """
    text = utf8_text(F.col("value"))
    members = F.from_json(mark_kinds(text), "map<string,string>")
    parsed = F.struct(members.alias("members"), is_single_json_object(text).alias("is_object"))
    rows = parse_once(records, parsed, ["value", "timestamp"])
    members = F.col("_parsed.members")
    strings = [member_string(F.try_element_at(members, F.lit(f"'{name}"))) for name in WIRE_NAMES]
    as_json = F.when(F.col("_parsed.is_object") & (F.size(members) == len(WIRE_NAMES)), _fields_key(strings))
    return rows.select(F.coalesce(as_json, F.sha2("value", 256)).alias("sent_key"), F.col("timestamp").alias("sent_at"))


def awaited(results: DataFrame) -> DataFrame:
    """``fetch_id``, ``fetched_at`` and the ``key`` of each message that would carry a search result, one per wire format."""
    flat = flatten_posts(results, keep=("fetch_id", "fetched_at"))
    flat = parse_once(flat, F.struct(*FLAT_COLUMNS), ["fetch_id", "fetched_at"]).select("fetch_id", "fetched_at", "_parsed.*")
    coded = encode_kv(flat, keep=("fetch_id", "fetched_at", *FLAT_COLUMNS))
    keys = F.array(_fields_key([F.col(c) for c in FLAT_COLUMNS]), F.sha2("value", 256))
    return coded.select("fetch_id", "fetched_at", F.explode(keys).alias("key"))


def sent_within(results: DataFrame, records: DataFrame, limit: float = 3600, disorder: str = "1 hour") -> DataFrame:
    """``fetch_id`` and ``sent_at`` for each message that carries a search result and is stamped within ``limit`` seconds.

    Both inputs may be streams.  A result without a message comes with a null ``sent_at`` once its limit has passed;
    until then it waits in the state store, and so do messages that may still meet a result.  Rows may
    land out of order by up to ``disorder``.
    """
    results = awaited(results.withWatermark("fetched_at", disorder))
    records = message_keys(records.where(F.col("value").isNotNull()).withWatermark("timestamp", disorder))
    in_time = F.expr(f"sent_at >= fetched_at AND sent_at <= fetched_at + INTERVAL '{limit}' SECOND")
    return results.join(records, (F.col("key") == F.col("sent_key")) & in_time, "left_outer").select("fetch_id", "sent_at")


def merge_sent(rows: DataFrame) -> DataFrame:
    """The earliest message per search result."""
    return rows.groupBy("fetch_id").agg(F.min("sent_at").alias("sent_at"))
