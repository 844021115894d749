"""Headerless CSV staging files of (location, hashtags, minute).

Options are set on both sides so that values survive exactly: blanks are not trimmed,
quotes are escaped by doubling, values may hold newlines, and null is written as an escape
token distinct from the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.schemas import STAGING_SCHEMA
from tagpulse.sources.tables import file_stream_options

NULL_TOKEN = "\\N"

WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "pathGlobFilter": "*.csv",
    "encoding": "UTF-8",
    "lineSep": "\n",  # else a carriage return inside a value is taken for a line end
}


def _escaped(name: str) -> Column:
    """Text that reads like the null token gets one more backslash in front."""
    return F.when(F.col(name).rlike(r"^\\+N\z"), F.concat(F.lit("\\"), name)).otherwise(F.col(name)).alias(name)


def _unescaped(name: str) -> Column:
    return F.when(F.col(name).rlike(r"^\\{2,}N\z"), F.substr(name, F.lit(2))).otherwise(F.col(name)).alias(name)


def read_staged(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Every ``*.csv`` file in ``folder`` as rows of (location, hashtags, minute); other files
    (sink manifests, logs) are ignored."""
    reader = spark.readStream.options(**file_stream_options()) if stream else spark.read
    rows = reader.schema(STAGING_SCHEMA).options(**READ_OPTIONS).csv(folder)
    return rows.select(*[_unescaped(c) for c in rows.columns])


def stage_rows(rows: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None):
    """Append (location, hashtags, minute) rows to headerless CSV files in ``folder``.

    The file sink commits each micro-batch in its manifest and the checkpoint records the
    source position, so a restart neither loses nor repeats rows.  Returns the started query.
    """
    return (
        rows.select(*[_escaped(c) for c in ("location", "hashtags", "minute")])
        .writeStream.format("csv")
        .outputMode("append")
        .options(**WRITE_OPTIONS)
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "60 seconds"}))  # staging runs once a minute by default
        .start()
    )


def write_staged_batch(rows: DataFrame, folder: str) -> None:
    """Append a batch of staging rows to ``folder`` with the same CSV options."""
    rows.select(*[_escaped(c) for c in ("location", "hashtags", "minute")]).write.mode("append").options(**WRITE_OPTIONS).csv(folder)
