"""Column expressions over tag lists and rendered tag text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make up a trend token: ASCII letters and digits.
TOKEN_RUN_PATTERN = "[a-zA-Z0-9]+"
NOT_TOKEN_CHAR_PATTERN = "[^a-z0-9]"


def extract_hashtags(entities: Column) -> Column:
    """Tag strings of ``entities.hashtags[].text`` in stored order, case and repeats kept.

    A null ``entities`` or ``hashtags`` gives an empty list. Tags never come from the post body.
    """
    return F.coalesce(entities.getField("hashtags").getField("text"), F.array().cast("array<string>"))


def render_tag_list(tags: Column) -> Column:
    """Render a tag list the way the producers send it: ``['a', 'b']``, or ``[]`` when empty.

    Each tag is wrapped in single quotes with no escaping; a null tag prints as ``None``.
    """
    quoted = F.transform(
        F.coalesce(tags, F.array().cast("array<string>")),
        lambda t: F.coalesce(F.concat(F.lit("'"), t, F.lit("'")), F.lit("None")),
    )
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def tag_runs(rendered: Column) -> Column:
    """Array of trend tokens: maximal runs of ASCII letters and digits, lowercased after extraction.

    ``Big_Data`` gives ``big``, ``data``; ``Omicrón`` gives ``omicr``, ``n``; a CJK tag gives nothing.
    """
    return F.transform(F.regexp_extract_all(rendered, F.lit(TOKEN_RUN_PATTERN), 0), F.lower)


def tag_squash(rendered: Column, drop_empty: bool = False) -> Column:
    """Array of tokens from splitting at commas, lowercasing, then deleting non-ASCII-alphanumerics.

    Pieces that are exactly empty before cleaning are dropped.  A piece that becomes empty
    after cleaning is kept as ``''`` unless ``drop_empty`` is set.  ``Big_Data`` gives ``bigdata``.
    """
    pieces = F.array_remove(F.split(rendered, ","), "")
    tokens = F.transform(pieces, lambda p: F.regexp_replace(F.lower(p), NOT_TOKEN_CHAR_PATTERN, ""))
    if drop_empty:
        tokens = F.array_remove(tokens, "")
    return tokens


def contains_any(rendered: Column, needles: Iterable[str], ignore_case: bool = False) -> Column:
    """True when ``rendered`` contains any needle as a substring (null when ``rendered`` is null).

    With ``ignore_case`` both sides are compared lowercased.
    """
    needles = list(needles)
    if not needles:
        raise ValueError("at least one needle is required")
    subject = F.lower(rendered) if ignore_case else rendered
    test = None
    for needle in needles:
        term = subject.contains(needle.lower() if ignore_case else needle)
        test = term if test is None else (test | term)
    return test


def has_tag(tags: Column, tag: str) -> Column:
    """True when some tag equals ``tag`` as a whole tag, ignoring case; a leading ``#`` is dropped."""
    wanted = tag[1:] if tag.startswith("#") else tag
    return F.coalesce(F.exists(tags, lambda t: F.lower(t) == F.lower(F.lit(wanted))), F.lit(False))
