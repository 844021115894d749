"""Carrying the last seen field values forward within a topic partition.

The running consumer keeps one field dictionary for its whole life, so a record that lacks a
key shows the value from the last record that had it.  In batch this is a "last non-null
value so far" scan per (topic, partition) in offset order.  One partition may hold a large
share of all records, so the scan is split into offset chunks: each chunk is filled on its
own, and the first rows of a chunk take the last values of the chunks before it, found on a
small per-chunk summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.schemas import FLAT_COLUMNS

DEFAULT_CHUNK = 1 << 20


def carry_forward(
    rows: DataFrame,
    columns: Sequence[str] = FLAT_COLUMNS,
    keys: Sequence[str] = ("topic", "partition"),
    order: str = "offset",
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Replace each null in ``columns`` by the last non-null value of that column among earlier
    rows (by ``order``) with the same ``keys``; with none, it stays null.

    Work per task is bounded by ``chunk`` offsets, however large one partition is.
    """
    chunked = rows.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))
    inside = (
        Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = chunked.select(
        *[c for c in chunked.columns if c not in columns],
        *[F.last(c, ignorenulls=True).over(inside).alias(c) for c in columns],
    )
    summary = chunked.groupBy(*keys, "_chunk").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in columns]
    )
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, "_chunk", *[F.last(c, ignorenulls=True).over(before).alias(f"_in_{c}") for c in columns]
    )
    filled = local.join(carry, [*keys, "_chunk"], "left")
    return filled.select(
        *[c for c in rows.columns if c not in columns],
        *[F.coalesce(F.col(c), F.col(f"_in_{c}")).alias(c) for c in columns],
    ).select(*rows.columns)
