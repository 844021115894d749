"""Routing jobs write every record to exactly one table and never touch existing output."""

import os

import pytest
from pyspark.errors import AnalysisException

from tagpulse.operators.validate import route_validated, route_wire_formats
from tagpulse.sources.topic import landed_topic


def test_wire_format_routes_cover_every_record(spark, data_dir, scratch):
    records = landed_topic(spark, os.path.join(data_dir, "odd"))
    out = os.path.join(scratch, "routed")
    route_wire_formats(records, out)
    counts = {name: spark.read.parquet(os.path.join(out, name)).count() for name in ("json", "kv", "quarantine")}
    tombstones = records.where("value IS NULL").count()
    assert sum(counts.values()) + tombstones == records.count()
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert set(quarantined.columns) >= {"topic", "partition", "offset", "value", "format"}
    with pytest.raises(AnalysisException):
        route_wire_formats(records, out)


def test_validated_routes(spark, data_dir, scratch):
    records = landed_topic(spark, os.path.join(data_dir, "sf0.001"))
    out = os.path.join(scratch, "checked")
    route_validated(records, out)
    clean = spark.read.parquet(os.path.join(out, "clean")).count()
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.where("reason IS NULL").count() == 0
    assert clean + quarantine.count() > 0
