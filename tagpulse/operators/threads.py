"""Discussions: posts put together by the replies that link them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.components import connected_components


def write_threads(posts: DataFrame, out: str) -> DataFrame:
    """Write the thread of every post of ``posts`` to the new folder ``out/posts``, and return one row per thread.

    ``posts`` has ``post_id``, ``created_at``, ``screen_name`` and ``reply_to``.  Posts are in one thread if replies link them, through
    any number of others and in either direction; answered ids without a row link too.  Returns ``thread_id`` (the
    smallest post id), the numbers of posts, accounts (in lower case) and absent ids, and the first and last creation time.
    """
    spark = posts.sparkSession
    single = posts.select("post_id", "created_at", F.lower("screen_name").alias("account"), "reply_to").dropDuplicates(["post_id"])
    linked = connected_components(single.where("reply_to IS NOT NULL").select(F.col("post_id").alias("a"), F.col("reply_to").alias("b")))
    joined = single.select("post_id", "created_at", "account").join(linked, F.col("post_id") == F.col("node"), "full")
    # A thread is known by its smallest id, which may be an absent one, until its posts are counted.
    members = joined.select("post_id", "created_at", "account", F.coalesce("component", "post_id").alias("component"))
    path = os.path.join(out, "members")
    members.write.parquet(path)
    members = spark.read.parquet(path)
    threads = members.groupBy("component").agg(
        F.min("post_id").alias("thread_id"),
        F.count("post_id").alias("n_posts"),
        F.count_if(F.col("post_id").isNull()).alias("n_absent"),
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("last_at"),
    )
    # Accounts are made distinct first, so a very long thread is no single group of names.
    accounts = members.where("account IS NOT NULL").select("component", "account").distinct().groupBy("component").agg(F.count("*").alias("n_accounts"))
    threads.join(accounts, "component", "left").write.parquet(os.path.join(out, "threads"))
    threads = spark.read.parquet(os.path.join(out, "threads"))
    placed = members.where("post_id IS NOT NULL").join(threads.select("component", "thread_id"), "component")
    placed.select("post_id", "thread_id").write.parquet(os.path.join(out, "posts"))
    return threads.select("thread_id", "n_posts", F.coalesce("n_accounts", F.lit(0)).alias("n_accounts"), "n_absent", "started_at", "last_at")
