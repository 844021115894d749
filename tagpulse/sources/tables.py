"""Landed tables and the job work area."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed parquet table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


# A file stream otherwise ignores files dated over a week before the newest one it has read.
KEEP_OLD_FILES = {"maxFileAge": "36500d"}

# Bytes of files in one micro-batch, so that a first run over a long backlog does not take it whole.
BATCH_BYTES = 16 * 2**30


def file_stream_options(max_files: int | None = None) -> dict[str, str]:
    """Options of every file stream: read each landed file, in micro-batches of bounded size."""
    size = {"maxFilesPerTrigger": str(max_files)} if max_files else {"maxBytesPerTrigger": str(BATCH_BYTES)}
    return {**KEEP_OLD_FILES, **size}


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def write_folder(df: DataFrame, path: str) -> None:
    """Write ``df`` as parquet so that ``path`` appears only once it is whole.

    The rows go to a hidden folder beside it, which is then renamed; if another run was faster,
    its folder stands.
    """
    folder, name = os.path.split(path.rstrip("/"))
    # Spark's readers skip names with a leading dot, but not "_key=value", which may be a partition.
    hidden = os.path.join(folder, f".{name}-{uuid.uuid4().hex}")
    df.write.parquet(hidden)
    to_path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = to_path(path).getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(to_path(path)) and not fs.rename(to_path(hidden), to_path(path)):
        raise OSError(f"cannot move finished rows to {path}")


def stream_table(
    spark: SparkSession, base_dir: str, name: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """A landed parquet table read as a file stream: new files are picked up as they land.

    The table may be a folder of part files (read as it is) or a single file, which a file
    stream can only watch through its parent folder and a name filter.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema).options(**file_stream_options(max_files))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Without the setting, the folder is ``/tmp/tagpulse`` on Hadoop's default file system, whatever
    the master is, and is then recorded as the session's checkpoint directory.  A cluster whose
    default file system is each machine's own disk has no shared folder to fall back on, so there
    the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jvm = sc._jvm
        fs = jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration())
        if fs.getScheme() == "file" and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = jvm.org.apache.hadoop.fs.Path("/tmp/tagpulse").makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` (checkpoints, staged files, outputs) under the
    checkpoint root.  Each call names a fresh folder, so runs never see each other's files."""
    return os.path.join(checkpoint_root(spark), "jobs", f"{job}-{uuid.uuid4().hex[:12]}")
