"""From a raw document table to packed training sequences, in five stages.

Each stage reads what the one before kept and returns a DataFrame; ``run`` writes every stage's
result as parquet under the session's checkpoint folder before the next begins, so a lost executor
costs no more than the stage it worked on.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import jobs, minhash, mixing, packing, quality, secret_scan
from tagpulse.llm.tokens import default_tokenizer
from tagpulse.sources.tables import read_table, work_dir

# Blocks of the source mix that are packed together: enough to fill sequences well, few enough to keep the mix.
STRETCH_BLOCKS = 16


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose language model score is far from trusted text."""
    return quality.drop_low_quality(docs, jobs.trusted_documents(read_table(spark, sf_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return minhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; every document stays."""
    return secret_scan.redact(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents into the order of the source mix; ``turn`` and ``place`` keep it."""
    own = [c for c in docs.columns if c.lower() not in ("turn", "place")]
    return mixing.mix_sources(docs).orderBy("turn", "place").select(*own, "turn", "place")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences, which follow the source mix stretch by stretch."""
    return packing.pack_documents(docs, default_tokenizer(), stretch=F.floor(F.col("turn") / STRETCH_BLOCKS))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("mixing", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir`` and return the packed pieces."""
    root = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(root, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def source_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the first three stages do to each source: documents rejected, found to be duplicates, and masked.

    Every count comes with its share of the source's documents.  Documents without a source are a group of their own.
    """
    root = work_dir(spark, "source-report")
    docs = read_table(spark, sf_dir, "documents")

    def counted(df: DataFrame, sign: dict[str, int]) -> DataFrame:
        counts = df.groupBy("source").agg(F.count("*").alias("n"))
        names = ("n_documents", "n_rejected", "n_duplicates", "n_masked")
        return counts.select("source", *[(F.col("n") * sign.get(name, 0)).alias(name) for name in names])

    parts = [counted(docs, {"n_documents": 1, "n_rejected": 1})]
    for (name, stage), sign in zip(STAGES[:2], ({"n_rejected": -1, "n_duplicates": 1}, {"n_duplicates": -1}), strict=True):
        path = os.path.join(root, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        parts.append(counted(docs, sign))
    parts.append(counted(secret_scan.scan_secrets(docs).where(F.size("secrets") > 0), {"n_masked": 1}))
    rows = reduce(DataFrame.unionByName, parts)
    kinds = ("rejected", "duplicates", "masked")
    totals = rows.groupBy("source").agg(*[F.sum(c).alias(c) for c in ("n_documents", *[f"n_{kind}" for kind in kinds])])
    return totals.select("*", *[(F.col(f"n_{kind}") / F.col("n_documents")).alias(f"share_{kind}") for kind in kinds])
