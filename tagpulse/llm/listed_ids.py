"""Joining wide rows with a list of ids without moving the rows that the list doesn't name."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.sources.tables import work_dir

BITS = 2**25


def _place(id_: Column) -> Column:
    return F.pmod(F.xxhash64(id_.cast("long")), F.lit(BITS))


def _marked(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` with ``may_match``, which is true wherever ``column`` is one of ``ids``, and by chance for a few others.

    Every task gets one bit per hash value, so what is sent has an upper limit however long the list is.
    """
    places = ids.select(_place(F.col(ids.columns[0])).alias("place"))
    bits = places.groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 AS int)))").alias("bits"))
    place = _place(F.col(column))
    found = rows.withColumn("word", F.floor(place / 64)).join(F.broadcast(bits), "word", "left")
    return found.withColumn("may_match", F.coalesce(F.getbit("bits", (place % 64).cast("int")) == 1, F.lit(False))).drop("word", "bits")


def possibly_listed(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """All ``rows`` whose ``column`` is one of ``ids``, a table of one column, and a few others."""
    return _marked(rows, column, ids).where("may_match").drop("may_match")


def without_listed(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``column`` is null or none of ``ids``, a table of one column."""
    path = os.path.join(work_dir(rows.sparkSession, "listed-ids"), "ids")
    ids.select(F.col(ids.columns[0]).alias("listed_id")).write.parquet(path)
    ids = rows.sparkSession.read.parquet(path)
    marked = _marked(rows, column, ids)
    checked = marked.where("may_match").join(ids, F.col(column) == F.col("listed_id"), "left_anti")
    return marked.where("NOT may_match").unionByName(checked).drop("may_match")
