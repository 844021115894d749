"""Record codecs and projections: flat posts on the wire and raw posts from the feed.

Two producers share one topic.  One writes each flat post as a UTF-8 JSON object, the other as
five ``key:value`` lines ending in a blank line.  Decoders here turn whole tables or streams of
topic envelopes into columns, never failing on a payload they cannot read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.functions.json import STRICT_JSON, mark_kinds, member_string, member_text, utf8_text
from tagpulse.functions.tags import extract_hashtags, render_tag_list
from tagpulse.functions.text import stringify_field, truncate_text
from tagpulse.functions.time import utc_minute_label
from tagpulse.schemas import (
    CORRUPT_FIELD,
    FLAT_COLUMNS,
    FLAT_FIELDS,
    FLAT_JSON_SCHEMA,
    RAW_POST_MEMBERS,
    WIRE_NAMES,
)

ENVELOPE_KEYS = ("topic", "partition", "offset")


# ---------------------------------------------------------------------------------------------
# JSON flat posts


def _flat_schema(columns: Sequence[str]) -> T.StructType:
    wanted = {wire for wire, col in FLAT_FIELDS if col in columns}
    return T.StructType([f for f in FLAT_JSON_SCHEMA.fields if f.name in wanted])


def parse_flat_json(payload: Column, mode: str = "PERMISSIVE", columns: Sequence[str] = FLAT_COLUMNS) -> Column:
    """Raw parse of payload bytes with the fixed flat schema (see ``flat_fields``).

    Only the fields behind ``columns`` are converted; the rest of the object is still checked
    to be JSON.  The payload is parsed as the items of a list, which shows text after the first
    object: exactly one JSON object gives a list of one post, anything else null or another list.
    ``mode='FAILFAST'`` raises on malformed JSON instead.
    """
    listed = F.concat(F.lit("["), utf8_text(payload), F.lit("]"))
    return F.from_json(listed, T.ArrayType(_flat_schema(columns)), {"mode": mode, **STRICT_JSON})


def flat_fields(parsed: Column, columns: Sequence[str] = FLAT_COLUMNS) -> list[Column]:
    """The five flat columns and ``corrupt`` from ``parse_flat_json``.

    Each field is text: absent or JSON null gives null; another non-string value gives its
    compact JSON text.  ``corrupt`` is true, with all fields null, when the payload is null,
    not valid UTF-8, or not exactly one JSON object (``key:value`` text, cut-off JSON, arrays, ``null``,
    empty).
    """
    ok = F.coalesce((F.size(parsed) == 1) & parsed.getItem(0).isNotNull(), F.lit(False))
    fields = [F.when(ok, parsed.getItem(0).getField(wire)).alias(col) for wire, col in FLAT_FIELDS if col in columns]
    return [*fields, (~ok).alias("corrupt")]


def parse_once(df: DataFrame, parsed: Column, keep: Sequence[str | Column], name: str = "_parsed") -> DataFrame:
    """Evaluate an expensive parse once per row as column ``name``.

    The value goes through a one-element generator, which the optimizer never inlines, so
    later projections and filters read the parsed struct instead of re-running the parser.
    """
    return df.select(*keep, F.inline(F.array(F.struct(parsed.alias(name)))))


def decode_json(
    envelope: DataFrame,
    keep: Sequence[str] = ENVELOPE_KEYS,
    mode: str = "PERMISSIVE",
    columns: Sequence[str] = FLAT_COLUMNS,
) -> DataFrame:
    """Decode topic payloads with the fixed five-field flat schema.

    Output: ``keep`` columns, ``record_time`` (the topic timestamp), the flat ``columns`` (all
    five by default) and ``corrupt``.  One row per input row; each payload is parsed exactly once.
    """
    keep = [c for c in keep if c != "record_time"]
    parsed = parse_once(
        envelope, parse_flat_json(F.col("value"), mode, columns), [*keep, F.col("timestamp").alias("record_time")]
    )
    return parsed.select(*keep, "record_time", *flat_fields(F.col("_parsed"), columns))


def json_posts(envelope: DataFrame, keep: Sequence[str] = ENVELOPE_KEYS, columns: Sequence[str] = FLAT_COLUMNS) -> DataFrame:
    """Decoded JSON posts only: rows whose payload yields a post."""
    return decode_json(envelope, keep, columns=columns).where(~F.col("corrupt")).drop("corrupt")


def encode_json(flat: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Encode the five flat columns as one UTF-8 JSON object per row in ``value``.

    Keys are the wire names; null fields are written as JSON null rather than omitted.
    """
    obj = F.struct(*[F.col(col).alias(wire) for wire, col in FLAT_FIELDS])
    value = F.encode(F.to_json(obj, {"ignoreNullFields": "false"}), "UTF-8")
    return flat.select(*keep, value.alias("value"))


# ---------------------------------------------------------------------------------------------
# key:value flat posts

_KV_KEY_ALTERNATION = "|".join(WIRE_NAMES)
# Segment mode: a line 'KEY:seg2[:...]' assigns seg2, the text up to the next colon.
_KV_SEGMENT_PATTERN = f"(?md)^({_KV_KEY_ALTERNATION}):([^:\\n]*)"
# Full mode: a line 'KEY:rest' assigns the whole rest of the line.
_KV_LINE_PATTERN = f"(?md)^({'|'.join(WIRE_NAMES[:-1])}):(.*)$"
# Full mode text: everything after the first line starting 'Text:' to the end of the payload.
_KV_TEXT_PATTERN = "(?s)(?:^|\\n)Text:(.*)"


def _pick(keys: Column, values: Column, key: str, last: bool) -> Column:
    pairs = F.zip_with(keys, values, lambda k, v: F.struct(k.alias("k"), v.alias("v")))
    hits = F.filter(pairs, lambda p: p.getField("k") == F.lit(key))
    return F.try_element_at(hits, F.lit(-1 if last else 1)).getField("v")


def parse_kv(payload: Column, mode: str = "segment", columns: Sequence[str] = FLAT_COLUMNS) -> Column:
    """Raw ``key:value`` matches of payload bytes, to be read with ``kv_fields``.

    ``mode='segment'`` reads like the running consumer: lines split at newlines, each line
    split at every colon; a line with two or more segments sets ``segment1`` to ``segment2``
    and the last such line per key wins (``10:07`` becomes ``10``).

    ``mode='full'`` keeps whole values: the first line starting ``KEY:`` wins with every
    further colon kept, and ``Text`` takes the rest of the payload minus one trailing pair of
    newlines.

    Only the keys behind ``columns`` are extracted.  With one or two keys each is one regex
    scan; with more, two scans collect every key and value at once.  Null or invalid UTF-8
    payloads, and keys never assigned, give null fields.
    """
    if mode not in ("segment", "full"):
        raise ValueError(f"unknown key:value mode {mode!r}; use 'segment' or 'full'")
    text = utf8_text(payload)
    wanted = [(wire, col) for wire, col in FLAT_FIELDS if col in columns]
    parts = []
    if mode == "full" and any(col == "text" for _, col in wanted):
        body = F.try_element_at(F.regexp_extract_all(text, F.lit(_KV_TEXT_PATTERN), 1), F.lit(1))
        parts.append(F.regexp_replace(body, "\\n\\n\\z", "").alias("body"))
        wanted = [(w, c) for w, c in wanted if c != "text"]
    if len(wanted) <= 2:
        for wire, col in wanted:
            pattern = f"(?md)^{wire}:([^:\\n]*)" if mode == "segment" else f"(?md)^{wire}:(.*)$"
            found = F.regexp_extract_all(text, F.lit(pattern), 1)
            parts.append(F.try_element_at(found, F.lit(-1 if mode == "segment" else 1)).alias(col))
        return F.struct(*parts) if parts else F.struct(F.lit(None).alias("_none"))
    pattern = F.lit(_KV_SEGMENT_PATTERN if mode == "segment" else _KV_LINE_PATTERN)
    keys = F.regexp_extract_all(text, pattern, 1)
    values = F.regexp_extract_all(text, pattern, 2)
    return F.struct(keys.alias("keys"), values.alias("values"), *parts)


def kv_fields(parsed: Column, mode: str = "segment", columns: Sequence[str] = FLAT_COLUMNS) -> list[Column]:
    """The requested flat columns from a ``parse_kv`` struct (same ``mode`` and ``columns``)."""
    wanted = [(wire, col) for wire, col in FLAT_FIELDS if col in columns]
    scanned = [(w, c) for w, c in wanted if not (mode == "full" and c == "text")]
    out = []
    for wire, col in wanted:
        if mode == "full" and col == "text":
            out.append(parsed.getField("body").alias("text"))
        elif len(scanned) <= 2:
            out.append(parsed.getField(col).alias(col))
        else:
            keys, values = parsed.getField("keys"), parsed.getField("values")
            out.append(_pick(keys, values, wire, last=(mode == "segment")).alias(col))
    return out


def decode_kv(
    envelope: DataFrame,
    mode: str = "segment",
    keep: Sequence[str] = ENVELOPE_KEYS,
    columns: Sequence[str] = FLAT_COLUMNS,
) -> DataFrame:
    """Decode ``key:value`` payloads into the flat ``columns`` (all five by default), one row
    per input row."""
    parsed = parse_once(envelope, parse_kv(F.col("value"), mode, columns), keep)
    return parsed.select(*keep, *kv_fields(F.col("_parsed"), mode, columns))


def encode_kv(flat: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Encode the five flat columns as ``key:value`` lines ending in two newlines (UTF-8).

    Values are written unescaped, so newlines and colons inside them stay as they are.
    A null field is written as ``None``.
    """
    lines = [F.concat(F.lit(f"{wire}:"), F.coalesce(F.col(col), F.lit("None"))) for wire, col in FLAT_FIELDS]
    body = F.concat(F.concat_ws("\n", *lines), F.lit("\n\n"))
    return flat.select(*keep, F.encode(body, "UTF-8").alias("value"))


# ---------------------------------------------------------------------------------------------
# Projections


def flatten_posts(
    posts: DataFrame,
    keep: Sequence[str] = (),
    text_limit: int = 100,
    null_as: str = "None",
) -> DataFrame:
    """Reduce nested posts (``created_at``, ``user``, ``entities``, ``text``) to the five flat strings.

    ``created_date`` is the creation time floored to its UTC minute; author fields are forced
    to text with null written ``null_as``; tags are rendered as ``['a', 'b']``; text keeps its
    first ``text_limit`` code points.
    """
    return posts.select(
        *keep,
        utc_minute_label(F.col("created_at")).alias("created_date"),
        stringify_field(F.col("user.screen_name"), null_as).alias("username"),
        stringify_field(F.col("user.location"), null_as).alias("location"),
        render_tag_list(extract_hashtags(F.col("entities"))).alias("hashtags"),
        truncate_text(F.col("text"), text_limit).alias("text"),
    )


def project_tag_location(posts: DataFrame, keep: Sequence[str] = ENVELOPE_KEYS) -> DataFrame:
    """Location, rendered tags and the topic record time cut to its UTC minute."""
    return posts.select(
        *keep,
        "location",
        "hashtags",
        utc_minute_label(F.col("record_time")).alias("minute"),
    )


# ---------------------------------------------------------------------------------------------
# Raw nested posts from the feed


# Marked members of the nested objects of a raw post.
_USER = "`'screen_name` string, `'location` string, `'lang` string"
_ENTITIES = "`'hashtags` array<struct<`'text`: string>>"
_DELETE = "`'status` struct<`'id`: string>"


# The member of a raw post that each decoded column comes from.
_RAW_COLUMNS = {
    "id": "id",
    "created_at": "created_at",
    "text": "text",
    "screen_name": "user",
    "location": "user",
    "user_lang": "user",
    "hashtags": "entities",
    "lang": "lang",
    "delete": "delete",
    "limit": "limit",
    "deleted_id": "delete",
    "integer_id": "id",
}
RAW_COLUMNS = tuple(c for c in _RAW_COLUMNS if c != "integer_id")


def decode_raw_posts(
    lines: DataFrame, keep: Sequence[str] = ("line_id", "value"), columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Parse raw post lines (``value``) into columns, one row per line.

    A line is judged by the JSON object it starts with; text after that object is ignored.  Blank,
    cut-off and non-object lines are ``corrupt``, with every other column null.  A member of an
    unexpected type never spoils its post: it is read as text, or as null where it has no such form.

    ``text``, ``user_lang``, ``delete`` and ``limit`` are marked members, null only when absent; read
    them with ``member_string``, ``member_text`` and ``member_is_null``.  ``id`` and ``deleted_id`` are
    integers (``integer_id``, given on request, only when sent as one), ``created_at`` is a string, ``hashtags`` lists ``entities.hashtags[].text``
    in order, with null for a tag that is no string.  Only the members behind ``columns`` are converted.
    """
    wanted = [name for name in RAW_POST_MEMBERS if name in {_RAW_COLUMNS[c] for c in columns}]
    names = [*(f"'{name}" for name in wanted), CORRUPT_FIELD]
    top = T.StructType([T.StructField(name, T.StringType()) for name in names])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, **STRICT_JSON}
    parsed = parse_once(lines, F.from_json(mark_kinds(F.col("value")), top, options), keep)
    post = F.col("_parsed")
    ok = F.coalesce(post.isNotNull() & post.getField(CORRUPT_FIELD).isNull(), F.lit(False))
    members = {name: F.when(ok, post.getField(f"'{name}")) for name in wanted}
    inner = {
        "user": lambda user: F.from_json(user, _USER).alias("author"),
        "entities": lambda entities: F.from_json(entities, _ENTITIES).getField("'hashtags").getField("'text").alias("tags"),
        "delete": lambda notice: F.from_json(notice, _DELETE).getField("'status").getField("'id").alias("deleted"),
    }
    nested = F.struct(
        (~ok).alias("corrupt"),
        *[member.alias(name) for name, member in members.items()],
        *[parse(members[name]) for name, parse in inner.items() if name in members],
    )
    row = parse_once(parsed, nested, keep, "_post").select(*keep, "_post.*")
    decoded = {
        "id": lambda: member_text(F.col("id")).try_cast("long"),
        "created_at": lambda: member_string(F.col("created_at")),
        "screen_name": lambda: member_text(F.col("author").getField("'screen_name")),
        "location": lambda: member_text(F.col("author").getField("'location")),
        "user_lang": lambda: F.col("author").getField("'lang"),
        "hashtags": lambda: F.transform("tags", member_string),
        "lang": lambda: member_text(F.col("lang")),
        "deleted_id": lambda: member_text(F.col("deleted")).try_cast("long"),
        "integer_id": lambda: F.when(F.col("id").rlike(r"^=-?\d+\z"), F.substr("id", F.lit(2)).try_cast("long")),
    }
    outputs = [(decoded[c]() if c in decoded else F.col(c)).alias(c) for c in _RAW_COLUMNS if c in columns]
    return row.select(*keep, *outputs, "corrupt")
