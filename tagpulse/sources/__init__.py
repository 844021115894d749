"""Sources and sinks: topic envelopes, raw feed lines, CSV staging folders and landed tables."""
from tagpulse.sources.staging import read_staged, stage_rows, write_staged_batch
from tagpulse.sources.tables import checkpoint_root, read_table, table_path, work_dir
from tagpulse.sources.topic import (
    kafka_options,
    landed_topic,
    landed_topic_stream,
    read_topic,
    to_topic_records,
    write_topic,
)

__all__ = [
    "checkpoint_root",
    "kafka_options",
    "landed_topic",
    "landed_topic_stream",
    "read_staged",
    "read_table",
    "read_topic",
    "stage_rows",
    "table_path",
    "to_topic_records",
    "work_dir",
    "write_staged_batch",
    "write_topic",
]
