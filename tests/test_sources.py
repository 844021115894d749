"""Sources: broker options, landed JSON-lines files, and the work-area rules."""

import os

import pytest

from tagpulse.sources import kafka_options, read_topic
from tagpulse.sources.tables import checkpoint_root, work_dir


def test_kafka_options_subscribe_to_one_topic():
    opts = kafka_options("broker:9092", "posts")
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "posts",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert kafka_options("b", "t", "latest", True)["failOnDataLoss"] == "true"
    with pytest.raises(ValueError):
        kafka_options("b", "t", "middle")


def test_read_topic_needs_a_transport(spark):
    with pytest.raises(ValueError):
        read_topic(spark, "posts")


def test_work_dirs_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first != second
    assert first.startswith(root) and second.startswith(root)
