"""Row filters over flat and raw posts.

Each returns the input rows that pass, duplicates included, so filters compose freely and
Catalyst can merge them and move them next to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.json import member_string
from tagpulse.functions.tags import contains_any, has_tag
from tagpulse.functions.text import contains_word

EMPTY_TAG_LIST = "[]"


def filter_has_tags(posts: DataFrame, column: str = "hashtags") -> DataFrame:
    """Drop posts whose rendered tag list is null or exactly ``[]``."""
    return posts.where(F.col(column).isNotNull() & (F.col(column) != EMPTY_TAG_LIST))


def filter_tags_longer_than(posts: DataFrame, n: int = 2, column: str = "hashtags") -> DataFrame:
    """Keep posts whose tag field is longer than ``n`` code points (``[]`` fails)."""
    return posts.where(F.length(F.col(column)) > n)


def filter_tag_contains(
    posts: DataFrame,
    needles: str | Iterable[str] = ("Omicron",),
    ignore_case: bool = False,
    column: str = "hashtags",
) -> DataFrame:
    """Keep posts whose rendered tag list contains any needle as a substring.

    The test is case-sensitive by default: with ``Omicron``, ``OmicronWave`` passes and
    ``omicron``, ``OMICRON``, ``Omicrón`` fail.  It may match across a tag boundary.
    """
    if isinstance(needles, str):
        needles = (needles,)
    return posts.where(F.coalesce(contains_any(F.col(column), needles, ignore_case), F.lit(False)))


def filter_has_location(
    posts: DataFrame, missing: Iterable[str] = ("",), column: str = "location"
) -> DataFrame:
    """Drop posts whose location is null or exactly one of ``missing``.

    The text ``None`` (a stringified null), blanks and padded names pass by default.
    """
    missing = list(missing)
    test = F.col(column).isNotNull()
    if missing:
        test = test & ~F.col(column).isin(missing)
    return posts.where(test)


def search_keyword(posts: DataFrame, term: str = "omicron", column: str = "text") -> DataFrame:
    """Keep posts whose text contains ``term`` as a whole word, ignoring case."""
    return posts.where(contains_word(F.col(column), term))


def search_hashtag(posts: DataFrame, tag: str = "#omicron", column: str = "tags") -> DataFrame:
    """Keep posts that carry ``tag`` as a whole tag, ignoring case; a leading ``#`` is dropped."""
    return posts.where(has_tag(F.col(column), tag))


def filter_user_lang(raw: DataFrame, lang: str = "en") -> DataFrame:
    """Keep raw posts whose author's declared language equals ``lang`` exactly.

    ``user.lang`` must exist and be the string ``lang``; case and white space count.
    The post's own language is not consulted.
    """
    return raw.where(member_string(F.col("user_lang")) == F.lit(lang))


def filter_has_text(raw: DataFrame) -> DataFrame:
    """Keep raw posts that have a top-level ``text`` key, whatever its value."""
    return raw.where(~F.col("corrupt") & F.col("text").isNotNull())
