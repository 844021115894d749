"""Influence of accounts, by following reposts back to the accounts they come from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.sources.tables import work_dir

REPOST = r"\ART @([A-Za-z0-9_]+):"


def repost_links(posts: DataFrame) -> DataFrame:
    """Distinct links ``(source, target)`` from the ``author`` of each repost to the account it names.

    Accounts are in lower case.  Posts without an author and reposts of oneself give no link.
    """
    links = posts.select(F.lower("author").alias("source"), F.lower(F.regexp_extract("text", REPOST, 1)).alias("target"))
    return links.where("source <> '' AND target <> '' AND source <> target").distinct()


def link_influence(links: DataFrame, follow: float = 0.85, tolerance: float = 1e-5, steps_per_write: int = 5) -> DataFrame:
    """``account``, ``n_reposters`` and ``influence`` for every account of distinct ``links(source, target)``.

    Influence is an account's share of visits in an endless walk that follows a random link of the
    current account with probability ``follow``, and otherwise, or without a link, jumps to any account.
    As every jump is to all accounts alike, an account's visits are in proportion to one visit of its own plus
    what arrives through links; the sum over longer and longer paths is taken until no account grows by
    more than ``tolerance`` in a step.  Shares add up to 1; without links there are no rows.
    """
    spark = links.sparkSession
    root = work_dir(spark, "influence")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(root, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    links = stored(links, "links")
    degrees = links.groupBy("source").agg((F.lit(follow) / F.count("*")).alias("share"))
    shares = stored(links.join(degrees, "source"), "shares")
    sources = links.select(F.col("source").alias("account"), F.lit(0).cast("long").alias("n"))
    counted = sources.unionByName(links.select(F.col("target").alias("account"), F.lit(1).cast("long").alias("n")))
    accounts = stored(counted.groupBy("account").agg(F.sum("n").alias("n_reposters")), "accounts")

    one = F.lit(1.0)
    visits = accounts.select("account", one.alias("arriving"), one.alias("visits"))
    step, growth = 0, 1.0
    while growth > tolerance:
        for _ in range(steps_per_write):
            passed = visits.where("arriving > 0").join(shares, F.col("account") == F.col("source"))
            passed = passed.select(F.col("target").alias("account"), (F.col("arriving") * F.col("share")).alias("arriving"), F.lit(0.0).alias("visits"))
            both = visits.select("account", F.lit(0.0).alias("arriving"), "visits").unionByName(passed)
            both = both.groupBy("account").agg(F.sum("arriving").alias("arriving"), F.sum("visits").alias("visits"))
            visits = both.select("account", "arriving", (F.col("visits") + F.col("arriving")).alias("visits"))
        step += 1
        visits = stored(visits, f"visits-{step}")
        growth = visits.agg(F.max(F.col("arriving") / F.col("visits"))).first()[0] or 0.0
    total = visits.agg(F.sum("visits").alias("total"))
    shared = visits.join(F.broadcast(total)).select("account", (F.col("visits") / F.col("total")).alias("influence"))
    return accounts.join(shared, "account").select("account", "n_reposters", "influence")
