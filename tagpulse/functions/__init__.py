"""Column expressions shared by the batch and streaming jobs."""

from tagpulse.functions.json import (
    is_single_json_object,
    utf8_text,
    member_is_null,
    member_string,
    member_text,
)
from tagpulse.functions.tags import (
    contains_any,
    extract_hashtags,
    has_tag,
    render_tag_list,
    tag_runs,
    tag_squash,
)
from tagpulse.functions.text import contains_word, stringify_field, truncate_text, whole_word_pattern
from tagpulse.functions.time import (
    normalize_timestamp,
    parse_created_at,
    utc_day,
    utc_minute_label,
    utc_second_label,
)

__all__ = [
    "contains_any",
    "contains_word",
    "extract_hashtags",
    "has_tag",
    "is_single_json_object",
    "normalize_timestamp",
    "render_tag_list",
    "stringify_field",
    "tag_runs",
    "tag_squash",
    "truncate_text",
    "utc_day",
    "utc_minute_label",
    "utc_second_label",
    "utf8_text",
    "member_is_null",
    "member_string",
    "member_text",
    "whole_word_pattern",
]
