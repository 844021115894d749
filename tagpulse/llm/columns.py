"""Carrying a caller's whole rows through an operator that needs columns of its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "input_row"


def nest(df: DataFrame, **own: Column) -> DataFrame:
    """The input's rows as one struct column, beside the operator's ``own`` columns.

    Inside the struct the caller's columns cannot clash with names the operator uses.
    """
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias(ROW), *[v.alias(k) for k, v in own.items()])


def unnest(df: DataFrame, columns: list[str], **own: Column) -> DataFrame:
    """The caller's ``columns`` again, followed by ``own``; an own column replaces a caller's column of its name."""
    taken = {k.lower() for k in own}
    kept = [F.col(ROW)[c].alias(c) for c in columns if c.lower() not in taken]
    return df.select(*kept, *[v.alias(k) for k, v in own.items()])
