"""Raw feed lines with members of unexpected types, checked against hand-written rows."""

import pytest
from tagpulse.operators.records import decode_raw_posts

# All lines are made up for these tests.
ODD_MEMBERS = [
    ('{"id":"12","text":"a"}', 12, "a"),
    ('{"id":123456789012345678901234567890,"text":"a"}', None, "a"),
    ('{"id":1.5,"text":"a","user":"bob"}', None, "a"),
    ('{"id":7,"text":"a","entities":{"hashtags":"x"}}', 7, "a"),
    ('{"id":7,"text":{"k":1,"k":2}}', 7, '{"k":1,"k":2}'),
    ('{"id":7,"text": {"b": 1.50, "a": "x \\"=5 , y", "n": null, "c": [true, -2e10]}} tail', 7,
     '{"b":1.50,"a":"x \\"=5 , y","n":null,"c":[true,-2e10]}'),
    ('{"id":7,"text":{"e":"😷 \\\\ud83d\\\\ude37 \\ud83d\\ude37\\n"}}', 7, '{"e":"😷 \\\\ud83d\\\\ude37 😷\\n"}'),
    ('{"id":7,"text":12.0}', 7, "12.0"),
    ('{"id":7,"text":"=12"}', 7, "=12"),
    ('{"id":7,"text":"null"}', 7, "null"),
    ('{"id":7,"text":null}', 7, "null"),
    ('{"id":7,"text":""}{"id":8}', 7, ""),
    ('{"id":7,"text":"it\'s \\\\"}', 7, "it's \\"),
    ('  {"id":7,"text":"$1 \\u00e9"}', 7, "$1 é"),
]
BROKEN = ["", " ", None, "null", "12", '"text"', "[1]", '{"id":7', '{"id":07}', '{"id":1.}', '{"text":tru}', '{"text":"a', "{'text':'a'}"]


@pytest.fixture(scope="module")
def posts(spark):
    rows = [(i, line) for i, (line, _, _) in enumerate(ODD_MEMBERS)]
    return spark.createDataFrame(rows, "line_id long, value string")


def test_lines_that_start_with_no_object_are_corrupt(spark):
    lines = spark.createDataFrame([(i, line) for i, line in enumerate(BROKEN)], "line_id long, value string")
    got = decode_raw_posts(lines, keep=("line_id",)).collect()
    assert len(got) == len(BROKEN)
    for row in got:
        assert row["corrupt"] and [v for k, v in row.asDict().items() if k not in ("line_id", "corrupt")] == [None] * 11
