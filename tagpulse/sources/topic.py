"""Topic source and sink.

On a cluster the topic is read with Spark's Kafka connector.  Without a broker the same
records can be landed as parquet files holding Spark's topic envelope
(key, value, topic, partition, offset, timestamp, timestampType), read as a batch table or as
a file stream.  Both paths give identical columns, so every job runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.schemas import ENVELOPE_SCHEMA
from tagpulse.sources.tables import file_stream_options, is_directory, stream_table, table_path, write_folder

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA]


def kafka_options(
    servers: str, topic: str, start: str = "earliest", fail_on_loss: bool = False
) -> dict[str, str]:
    """Options for Spark's Kafka source subscribed to exactly one topic."""
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": start,
        "failOnDataLoss": str(fail_on_loss).lower(),
    }


def _landed_dir_and_filter(location: str) -> tuple[str, str | None]:
    # A file stream needs a folder; a single landed file is read through a name filter.
    if location.endswith(".parquet") and not location.endswith("/"):
        folder, name = location.rsplit("/", 1)
        return folder, name
    return location, None


def _end_offsets(spark: SparkSession, location: str, topic: str, kept: str | None = None) -> dict[int, int]:
    """Latest offset per partition of ``topic`` in landed envelopes (one row per partition), or those
    that an earlier start wrote to the folder ``kept``."""
    ends = spark.read.parquet(location).where(F.col("topic") == topic).groupBy("partition").agg(F.max("offset").alias("end"))
    if kept:
        if not is_directory(spark, kept):
            write_folder(ends.coalesce(1), kept)
        ends = spark.read.schema("partition int, end long").parquet(kept)
    rows = ends.collect()
    return {r["partition"]: r["end"] for r in rows}


def read_topic(
    spark: SparkSession,
    topic: str = "posts",
    *,
    servers: str | None = None,
    location: str | None = None,
    start: str = "earliest",
    fail_on_loss: bool = False,
    stream: bool = False,
    max_per_trigger: int | None = None,
    start_offsets: str | None = None,
) -> DataFrame:
    """Records of one topic as envelope rows, from a broker or from landed envelope files.

    ``start='latest'`` skips every record already present: on a broker it starts at the end
    offsets; on landed files it keeps only offsets above each partition's current end.
    Keep those ends with the stream's checkpoint by naming a folder there in ``start_offsets``: a
    restart then goes on from the first start, and records that landed in between are read.
    Gaps in offsets never fail the job unless ``fail_on_loss`` is set (broker only).
    """
    if servers:
        opts = kafka_options(servers, topic, start, fail_on_loss)
        if stream:
            reader = spark.readStream.format("kafka").options(**opts)
            if max_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
            return reader.load()
        if start == "latest":
            raise ValueError("a batch read of a broker has nothing after its latest offsets; use start='earliest' or a stream")
        opts["endingOffsets"] = "latest"
        return spark.read.format("kafka").options(**opts).load()
    if not location:
        raise ValueError("give either servers (a broker) or location (landed envelopes)")
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    if stream:
        folder, name = _landed_dir_and_filter(location)
        if name and is_directory(spark, location):
            folder, name = location, None
        reader = spark.readStream.schema(ENVELOPE_SCHEMA).options(**file_stream_options(max_per_trigger))
        if name:
            reader = reader.option("pathGlobFilter", name)
        records = reader.parquet(folder)
    else:
        records = spark.read.parquet(location).select(*ENVELOPE_COLUMNS)
    records = records.where(F.col("topic") == topic)
    if start == "latest":
        ends = _end_offsets(spark, location, topic, start_offsets)
        if ends:
            end_map = F.create_map(*[x for p, e in ends.items() for x in (F.lit(p), F.lit(e))])
            records = records.where(F.col("offset") > F.coalesce(end_map[F.col("partition")], F.lit(-1)))
    return records


def landed_topic(spark: SparkSession, base_dir: str, table: str = "topic_records") -> DataFrame:
    """Every landed topic record (all topics), as a batch table."""
    return spark.read.parquet(table_path(base_dir, table)).select(*ENVELOPE_COLUMNS)


def landed_topic_stream(
    spark: SparkSession, base_dir: str, table: str = "topic_records", max_files: int | None = None
) -> DataFrame:
    """Every landed topic record (all topics), as a file stream."""
    return stream_table(spark, base_dir, table, ENVELOPE_SCHEMA, max_files)


def to_topic_records(messages: DataFrame, topic: str) -> DataFrame:
    """Keyless topic records (key, value, topic) for encoded messages in ``value``; a
    ``headers`` column, when present, is kept."""
    extra = ["headers"] if "headers" in messages.columns else []
    return messages.select(
        F.lit(None).cast("binary").alias("key"), F.col("value"), F.lit(topic).alias("topic"), *extra
    )


def write_topic(
    messages: DataFrame,
    topic: str,
    checkpoint: str,
    *,
    servers: str | None = None,
    location: str | None = None,
    trigger: dict | None = None,
):
    """Publish keyless messages (a ``value`` column) to one topic as a checkpointed stream.

    With ``servers`` the records go to the broker; with ``location`` they land as parquet
    files of (key, value, topic) through the exactly-once file sink.  Returns the started query.
    """
    records = to_topic_records(messages, topic)
    writer = records.writeStream.option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True})
    )
    if servers:
        return writer.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).start()
    if not location:
        raise ValueError("give either servers (a broker) or location (landed records)")
    return writer.format("parquet").option("path", location).start()
