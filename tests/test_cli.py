"""The command-line runner finds every job and writes results."""

import os

from tagpulse.__main__ import main


def test_main_writes_parquet(spark, data_dir, scratch):
    out = os.path.join(scratch, "top")
    assert main(["top_tags", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
