"""Batch jobs over posts of the parsed live feed (``parsed_posts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import bursts, threads
from tagpulse.sources.tables import read_table, work_dir


def tag_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """When tags flare up: runs of hours in which a tag takes an unusually large share of posts."""
    return bursts.tag_bursts(read_table(spark, base_dir, "parsed_posts"))


def post_threads(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Whole discussions with their size and accounts; each post's thread is written to ``out/posts``."""
    return threads.write_threads(read_table(spark, base_dir, "parsed_posts"), out or work_dir(spark, "post_threads"))
