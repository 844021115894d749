"""Secrets in text: fixed patterns, and strings too random to be language.

The second kind slides a window over each candidate string and measures its Shannon entropy against
a threshold for the string's character class.  Moving the window changes the counts of two
characters, so the entropy follows from the last one.  Everything is built from SQL functions.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.columns import ROW, nest, unnest

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"


class CharacterClass(NamedTuple):
    """Strings of one alphabet, and the entropy in bits from which a window of them looks random."""

    name: str
    alphabet: str
    window: int
    threshold: float


# In windows of these lengths random hex has about 3.5 bits and random base 64 about 4.5; words joined without spaces stay below the limits.
CLASSES = (
    CharacterClass("random_hex", "0123456789abcdefABCDEF", 24, 3.1),
    CharacterClass("random_text", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=", 32, 4.0),
)

# Strings that look random but are public: UUIDs, checksums named as such, and documentation keys.
ALLOWED = (
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
    r"(?:sha(?:1|256|384|512)|md5)-[A-Za-z0-9+/=]+",
    r".*EXAMPLE(?:KEY)?",
)

SPAN = "array<struct<start int, stop int, kind string, value string>>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``(start, stop, value)``; positions count code points from 0.

    The text between the matches gives their places, because ``split`` and
    ``regexp_extract_all`` find the same ones.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    located = F.aggregate(
        F.arrays_zip(found.alias("value"), F.slice(between, 1, F.size(found)).alias("gap")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda acc, m: F.struct(
            (acc["at"] + m["gap"] + F.length(m["value"])).alias("at"),
            F.concat(acc["starts"], F.array(acc["at"] + m["gap"])).alias("starts"),
        ),
        lambda acc: acc["starts"],
    )
    spans = F.zip_with(
        located, found, lambda s, v: F.struct(s.alias("start"), (s + F.length(v)).alias("stop"), v.alias("value"))
    )
    # Most texts hold no match: those are read once and never split.
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start int, stop int, value string>>"))


def random_stretch(value: Column, kind: CharacterClass) -> Column:
    """From the first to the last window of ``value`` with at least ``kind.threshold`` bits, as
    ``(first, last)`` code points; ``first`` is -1 when no window has.

    The state is a count for each character and the sum of ``n * log2(n)`` over the counts, from
    which a window of ``w`` characters has ``log2(w) - sum / w`` bits.
    """
    w = kind.window
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(w + 2)])
    place = lambda at: F.instr(F.lit(kind.alphabet), F.substring(value, at, F.lit(1)))
    count = lambda counts, at: F.element_at(counts, at)

    def step(acc: Column, i: Column) -> Column:
        # i is the 1-based place of the character that enters; the one w places before it leaves.
        enters, leaves = place(i), F.when(i > w, place(i - w)).otherwise(0)
        moved = F.transform(
            acc["counts"],
            lambda n, k: n + F.when(k + 1 == enters, 1).otherwise(0) - F.when(k + 1 == leaves, 1).otherwise(0),
        )
        same = enters == leaves
        up = count(acc["counts"], enters)
        down = count(acc["counts"], F.greatest(leaves, F.lit(1)))
        gain = F.element_at(weight, up + 2) - F.element_at(weight, up + 1)
        loss = F.when(leaves > 0, F.element_at(weight, down + 1) - F.element_at(weight, F.greatest(down, F.lit(1)))).otherwise(0.0)
        total = acc["total"] + F.when(same, 0.0).otherwise(gain - loss)
        random = (i >= w) & (math.log2(w) - total / w >= kind.threshold)
        return F.struct(
            moved.alias("counts"),
            total.alias("total"),
            F.when(random & (acc["first"] < 0), i - w).otherwise(acc["first"]).alias("first"),
            F.when(random, i).otherwise(acc["last"]).alias("last"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), len(kind.alphabet)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(-1).alias("first"),
        F.lit(-1).alias("last"),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.length(value)), start, step, lambda acc: F.struct(acc["first"].alias("first"), acc["last"].alias("last"))
    )


def _typed(spans: Column, kind: str) -> Column:
    return F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.lit(kind).alias("kind"), s["value"].alias("value"))
    )


def _random_spans(text: Column, kind: CharacterClass, allowed: tuple[str, ...]) -> Column:
    letters = kind.alphabet.replace("-", r"\-")
    candidates = matches(text, f"[{letters}]{{{kind.window},}}")
    if allowed:
        pattern = "^(?:" + "|".join(allowed) + ")$"
        candidates = F.filter(candidates, lambda s: ~s["value"].rlike(pattern))
    measured = F.transform(candidates, lambda s: F.struct(s.alias("span"), random_stretch(s["value"], kind).alias("at")))
    return F.transform(
        F.filter(measured, lambda m: m["at"]["first"] >= 0),
        lambda m: F.struct(
            (m["span"]["start"] + m["at"]["first"]).alias("start"),
            (m["span"]["start"] + m["at"]["last"]).alias("stop"),
            F.lit(kind.name).alias("kind"),
            F.substring(m["span"]["value"], m["at"]["first"] + 1, m["at"]["last"] - m["at"]["first"]).alias("value"),
        ),
    )


def scan_secrets(
    documents: DataFrame, text: str = "text", classes: tuple[CharacterClass, ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED
) -> DataFrame:
    """Each input row with ``secrets``: ``start``, ``stop`` (code points, end exclusive), ``kind`` and ``value``.

    ``assign`` is a value of at least 6 characters set to a name such as ``password``; ``access`` an
    access key id of at least 20; ``hex`` a run of at least 24 lower-case hex digits.  The character
    classes add their random strings unless ``allowed`` matches the whole string.  Spans are ordered
    by start, then kind in that order.  A null or empty text has none; all input columns are kept,
    except one named ``secrets``.
    """
    kinds = ["assign", "access", "hex", *[c.name for c in classes]]
    body = F.coalesce(documents[text].cast("string"), F.lit(""))
    rows = nest(documents, body=body)
    found = rows.select(
        ROW,
        _typed(
            F.filter(matches(F.col("body"), ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], f"^{ASSIGN}$", 2)) >= 6), "assign"
        ).alias("assign"),
        _typed(matches(F.col("body"), ACCESS), "access").alias("access"),
        _typed(matches(F.col("body"), HEX), "hex").alias("hex"),
        *[_random_spans(F.col("body"), c, allowed).alias(c.name) for c in classes],
    )
    order = F.array(*[F.lit(k) for k in kinds])
    ranked = F.transform(
        F.concat(*kinds),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["stop"].alias("stop"), s["kind"].alias("kind"), s["value"].alias("value")),
    )
    spans = F.transform(
        F.array_sort(ranked),
        lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"), s["value"].alias("value")),
    )
    return unnest(found, documents.columns, secrets=spans)


def redact(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask`` and ``n_chars`` counted anew.

    Overlapping spans are masked as one.  Rows without secrets come back unchanged, and none is dropped.
    """
    text = F.col("text").cast("string")
    scanned = scan_secrets(documents)
    # Between two masks stays the text from the furthest end so far to the next start.
    masked = F.aggregate(
        "secrets",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["stop"]).alias("at"),
            F.when(
                (s["start"] >= acc["at"]),
                F.concat(acc["kept"], F.array(F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask))),
            )
            .otherwise(acc["kept"])
            .alias("kept"),
        ),
        lambda acc: F.concat(F.array_join(acc["kept"], ""), F.substring(text, acc["at"] + 1, F.length(text))),
    )
    clean = F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))
    changed = scanned.withColumn("text", clean)
    if "n_chars" in documents.columns:
        counted = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
        changed = changed.withColumn("n_chars", counted)
    return changed.select(documents.columns)
