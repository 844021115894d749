"""Column expressions over post text and author fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that may not touch a whole-word match: a Unicode letter, digit or underscore.
WORD_CHAR_CLASS = r"[\p{L}\p{N}_]"


def truncate_text(text: Column, n: int = 100) -> Column:
    """First ``n`` Unicode code points of ``text``; shorter text is unchanged and null stays null."""
    return F.substring(text, 1, n)


def stringify_field(value: Column, null_as: str = "None") -> Column:
    """Force a field to text, writing null as ``null_as`` like the producers do."""
    return F.coalesce(value.cast("string"), F.lit(null_as))


def _literal_regex(term: str) -> str:
    # Java regex quoting: everything between \Q and \E is literal.
    return r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"


def whole_word_pattern(term: str) -> str:
    """Java regex matching ``term`` literally, ignoring case, as a whole word."""
    return f"(?iu)(?<!{WORD_CHAR_CLASS}){_literal_regex(term)}(?!{WORD_CHAR_CLASS})"


def contains_word(text: Column, term: str) -> Column:
    """True when ``text`` contains ``term`` as a whole word, ignoring case; null text never matches."""
    return F.coalesce(text.rlike(whole_word_pattern(term)), F.lit(False))
