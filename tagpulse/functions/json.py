"""Helpers for judging JSON payloads with Spark's own parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parser options that accept standard JSON only.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON white space: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"


def utf8_text(payload: Column) -> Column:
    """Payload bytes as text, or null when the bytes are null or not valid UTF-8."""
    text = payload.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def is_single_json_object(text: Column) -> Column:
    """True when ``text``, trimmed of JSON white space, is exactly one JSON object.

    Spark's parser stops after the first value, so the text is also parsed wrapped in
    brackets: two concatenated objects then fail, and one object gives a one-element list.
    """
    trimmed = F.trim(text, F.lit(JSON_WHITESPACE))
    as_list = F.from_json(F.concat(F.lit("["), trimmed, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    return F.coalesce(
        trimmed.endswith("}") & (F.size(as_list) == 1) & as_list.getItem(0).isNotNull(),
        F.lit(False),
    )


# A JSON string with its content as group 1, and a number, true, false or null.
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_LITERAL = r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null)(?![\w.+-])"
_BETWEEN = r'(?:"(?:[^"\\]++|\\.)*+"|[\s{}\[\]:,]++)*+'


def mark_kinds(json: Column) -> Column:
    """JSON text whose strings start with ``'`` and whose other plain values are strings after ``=``.

    ``{"a": 1.50, "b": "x"}`` becomes ``{"'a": "=1.50", "'b": "'x"}``.  Read with string fields, each member
    then shows whether it is absent, null, a string or another value, and numbers stay as sent.
    """
    strings = F.regexp_replace(json, f"(?s){_STRING}", "\"'$1\"")
    return F.regexp_replace(strings, f"(?s)\\G({_BETWEEN})({_LITERAL})", "$1\"=$2\"")


def member_string(member: Column) -> Column:
    """A marked member's value when it is a JSON string, else null."""
    return F.when(member.startswith("'"), F.substr(member, F.lit(2)))


def member_is_null(member: Column) -> Column:
    """True when a marked member is JSON null, false for other values, null when it is absent."""
    return member == F.lit("=null")


def _join_surrogates(json: Column) -> Column:
    """JSON text with escaped surrogate pairs, which Spark's writer makes, as plain characters."""
    pair = r"\\u[dD][89abAB]\w\w\\u[dD][c-fC-F]\w\w"
    pieces = F.regexp_extract_all(json, F.lit(rf"(?s)(?:{pair})++|(?:[^\\]++|(?!{pair})\\.)++"), F.lit(0))
    utf16 = F.transform(
        pieces,
        lambda p: F.when(p.rlike(f"^{pair}"), F.decode(F.unhex(F.replace(p, F.lit("\\u"), F.lit(""))), "UTF-16BE")).otherwise(p),
    )
    return F.array_join(utf16, "")


def member_text(member: Column, null_as: str | None = None) -> Column:
    """A marked member as text: a string as is, JSON null as ``null_as``, anything else as its
    compact JSON text with keys and numbers as sent.  An absent member gives null."""
    # Only an opening quote can stand before a mark without a backslash.
    plain = F.regexp_replace(member, r'(?<!\\)"=([^"]*+)"', "$1")
    return (
        F.when(member_is_null(member), F.lit(null_as).cast("string"))
        .when(member.startswith("'") | member.startswith("="), F.substr(member, F.lit(2)))
        .otherwise(_join_surrogates(F.regexp_replace(plain, r"""(?<!\\)"'""", '"')))
    )
