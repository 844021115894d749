"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.sources.tables import work_dir


def _shape(edges: DataFrame) -> tuple:
    """Row count and order-free checksum, equal only for equal edge sets but for a hash collision."""
    mixed = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges(a, b)``.

    Nodes are integers.  Each round links every node's larger neighbours, then its smaller ones, to
    the smallest it knows, so long chains shrink quickly and a hub's edges stay one row each.  Rounds
    are written under the session's checkpoint folder: lineage stays short and survives lost
    executors.  Null ends, loops and repeated edges add nothing; an empty table gives no rows.
    """
    spark = edges.sparkSession
    root = work_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(root, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    a, b = F.col("a").cast("long"), F.col("b").cast("long")
    stars = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    stars = stored(stars, "edges")
    before, step = None, 0
    while (shape := _shape(stars)) != before:
        before, step = shape, step + 1
        # Larger neighbours of a node move to the smallest of the node and its neighbours.
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            stars.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        moved = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        moved = stored(moved.distinct(), f"large-{step}")
        # Then a node and its smaller neighbours move to the smallest of those.
        least = moved.groupBy("high").agg(F.min("low").alias("least"))
        tied = moved.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        stars = stored(tied.unionByName(least.select("high", F.col("least").alias("low"))).distinct(), f"small-{step}")
    roots = stars.select(F.col("low").alias("node")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
