"""Sorting topic records by wire format and checking flat JSON posts against the format.

Both producers share one topic, so a consumer first tells JSON posts from ``key:value`` text,
tombstones and junk, and routes each kind to its decoder or to a quarantine table.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.functions.json import STRICT_JSON, is_single_json_object
from tagpulse.operators.records import ENVELOPE_KEYS, decode_json, decode_kv, parse_once
from tagpulse.schemas import WIRE_NAMES

KV_LINE = f"(?md)^({'|'.join(WIRE_NAMES)}):"
# One or more single-quoted items (no single quote inside) joined by ', ', or an empty list.
# Possessive, so that a list of any length is matched without backtracking.
RENDERED_TAGS = r"^\[(?:'[^']*+'(?:, '[^']*+')*+)?\]\z"
MINUTE_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}\z"
TEXT_LIMIT = 100


def wire_format(envelope: DataFrame) -> DataFrame:
    """Add ``format``: ``tombstone`` (null value), ``corrupt`` (invalid UTF-8), ``json`` (exactly
    one JSON object), ``kv`` (some line starts with a flat field key), else ``corrupt``."""
    text = envelope["value"].cast("string")
    return envelope.withColumn(
        "format",
        F.when(F.col("value").isNull(), "tombstone")
        .when(~F.is_valid_utf8(text), "corrupt")
        .when(is_single_json_object(text), "json")
        .when(text.rlike(KV_LINE), "kv")
        .otherwise("corrupt"),
    )


def route_wire_formats(envelope: DataFrame, out: str) -> DataFrame:
    """Write each record to the table of its format and return every record's key and ``format``.

    ``out/json`` and ``out/kv`` hold the decoded posts, ``out/tombstone`` the keys of deleted ones, and
    ``out/quarantine`` the corrupt records with their envelope.  The folders must not exist yet, so a rerun
    can neither duplicate nor replace earlier output.
    """
    formatted = wire_format(envelope).persist()
    keys = [*ENVELOPE_KEYS, "timestamp"]

    def of(name: str) -> DataFrame:
        return formatted.where(F.col("format") == name)

    tables = {
        "json": decode_json(of("json")).drop("corrupt"),
        "kv": decode_kv(of("kv"), "full", keep=keys),
        "tombstone": of("tombstone").select(keys),
        "quarantine": of("corrupt"),
    }
    spark, found = envelope.sparkSession, []
    for name, rows in tables.items():
        path = os.path.join(out, name)
        rows.write.parquet(path)
        label = "corrupt" if name == "quarantine" else name
        found.append(spark.read.parquet(path).select(*ENVELOPE_KEYS, F.lit(label).alias("format")))
    formatted.unpersist()
    return reduce(DataFrame.unionByName, found)


_TYPED_SCHEMA = T.StructType([T.StructField(w, T.VariantType()) for w in WIRE_NAMES])


def validate(envelope: DataFrame) -> DataFrame:
    """Check single-object JSON payloads against the flat wire format.

    ``reason`` is the first failing check: ``missing_field`` (a field absent, null or not a
    string), ``bad_created_date`` (not a real ``yyyy-MM-dd HH:mm``), ``bad_hashtags`` (not a
    rendered list), ``long_text`` (over 100 code points), ``extra_field`` (any other key).
    ``valid`` is true when all pass.  Other records are not returned.
    """
    text = envelope["value"].cast("string")
    candidates = envelope.where(F.is_valid_utf8(text) & is_single_json_object(text))
    parsed = parse_once(
        candidates,
        F.struct(
            F.from_json(F.col("value").cast("string"), _TYPED_SCHEMA, STRICT_JSON).alias("fields"),
            F.json_object_keys(F.col("value").cast("string")).alias("keys"),
        ),
        [c for c in envelope.columns],
    )
    fields = F.col("_parsed.fields")

    def as_string(wire: str):
        return F.when(F.schema_of_variant(fields.getField(wire)) == "STRING", F.variant_get(fields.getField(wire), "$", "string"))

    missing = F.exists(F.array(*[as_string(w).isNull() for w in WIRE_NAMES]), lambda x: x)
    created = as_string("Created_date")
    real_minute = created.rlike(MINUTE_TEXT) & F.try_to_timestamp(
        F.concat(created, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm Z")
    ).isNotNull()
    extra = F.exists(F.col("_parsed.keys"), lambda k: ~k.isin(list(WIRE_NAMES)))
    text_field = as_string("Text")
    reason = (
        F.when(missing, "missing_field")
        .when(~real_minute, "bad_created_date")
        .when(~as_string("Hashtags").rlike(RENDERED_TAGS), "bad_hashtags")
        .when(F.length(text_field) > TEXT_LIMIT, "long_text")
        .when(extra, "extra_field")
    )
    return parsed.select(*envelope.columns, reason.alias("reason")).withColumn("valid", F.col("reason").isNull())


def route_validated(envelope: DataFrame, out: str) -> DataFrame:
    """Write valid posts to ``out/clean`` and invalid ones, with reason and envelope, to
    ``out/quarantine``; return every checked record's key, ``valid`` and ``reason``.  The folders must
    not exist yet."""
    checked = validate(envelope).persist()
    clean, quarantine = os.path.join(out, "clean"), os.path.join(out, "quarantine")
    checked.where("valid").drop("reason", "valid").write.parquet(clean)
    checked.where("NOT valid").write.parquet(quarantine)
    checked.unpersist()
    read = envelope.sparkSession.read
    valid = read.parquet(clean).select(*ENVELOPE_KEYS, F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    return valid.unionByName(read.parquet(quarantine).select(*ENVELOPE_KEYS, "valid", "reason"))


__all__ = ["route_validated", "route_wire_formats", "validate", "wire_format"]
