"""Rows are picked by a list of ids, and most others are left out before any join."""

from tagpulse.llm import listed_ids


def test_listed_rows_are_found_and_left_out(spark):
    rows = spark.createDataFrame([(i, f"row {i}") for i in [*range(-500, 500), 7, None]], "own_id long, text string")
    ids = spark.createDataFrame([(i,) for i in [-500, -3, 7, 7, 499, 10**12]], "doc_id long")
    found = [r["own_id"] for r in listed_ids.possibly_listed(rows, "own_id", ids).collect()]
    assert {-500, -3, 7, 499} <= set(found) and found.count(7) == 2 and len(found) < 20
    left = [r["own_id"] for r in listed_ids.without_listed(rows, "own_id", ids).collect()]
    assert sorted(left, key=str) == sorted([i for i in [*range(-500, 500), None] if i not in (-500, -3, 7, 499)], key=str)
    assert listed_ids.without_listed(rows, "own_id", ids.limit(0)).count() == 1002
    # Rows are not shuffled to be compared with the list.
    plan = listed_ids.possibly_listed(rows, "own_id", ids)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
