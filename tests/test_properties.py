"""Property tests: codec round trips and tokenizers against small plain-Python models."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagpulse.functions.tags import tag_runs, tag_squash
from tagpulse.operators import records
from tagpulse.schemas import ENVELOPE_SCHEMA, FLAT_COLUMNS

FLAT = "created_date string, username string, location string, hashtags string, text string"
# Arbitrary text, including quotes, backslashes, colons, newlines, emoji and CJK.
any_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
one_line = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\n"), max_size=30)


def as_envelope(df):
    return df.select(*[F.col("value") if f.name == "value" else F.lit(None).cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(any_text, any_text, any_text, any_text, any_text), min_size=1, max_size=8))
def test_json_round_trip(spark, rows):
    flat = spark.createDataFrame(rows, FLAT)
    decoded = records.decode_json(as_envelope(records.encode_json(flat)), keep=()).select(*FLAT_COLUMNS, "corrupt")
    assert sorted(tuple(r)[:5] for r in decoded.collect()) == sorted(rows)
    assert not any(r["corrupt"] for r in decoded.collect())


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(one_line, one_line, one_line, one_line, any_text), min_size=1, max_size=8))
def test_kv_full_round_trip(spark, rows):
    # A field line that itself starts a later key would be read as that key; the encoder's
    # own lines always come first, so only Text may hold any text.
    flat = spark.createDataFrame(rows, FLAT)
    decoded = records.decode_kv(as_envelope(records.encode_kv(flat)), "full", keep=())
    assert sorted(tuple(r) for r in decoded.collect()) == sorted(rows)


def runs_model(text):
    return [m.lower() for m in re.findall("[a-zA-Z0-9]+", text)]


def squash_model(text):
    return [re.sub("[^a-z0-9]", "", piece.lower()) for piece in text.split(",") if piece != ""]


@settings(max_examples=15, deadline=None)
@given(st.lists(any_text, min_size=1, max_size=10))
def test_tokenizers_match_models(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "h string")
    got = df.select("h", tag_runs(F.col("h")).alias("runs"), tag_squash(F.col("h")).alias("squash")).collect()
    for row in got:
        assert row["runs"] == runs_model(row["h"])
        assert row["squash"] == squash_model(row["h"])
