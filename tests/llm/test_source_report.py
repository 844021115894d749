"""The report per source agrees with the stages it describes."""

import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_report_adds_up(spark, data_dir, scratch):
    landed, base = os.path.join(data_dir, "sf0.001"), scratch
    docs = spark.read.parquet(os.path.join(landed, "documents.parquet"))
    # Every fifth text gets a credential made up for the test.
    secret = F.concat("text", F.lit(" password = made-up-for-this-test"))
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 5 == 0, secret).otherwise(F.col("text")))
    docs.write.parquet(os.path.join(base, "documents.parquet"))
    spark.read.parquet(os.path.join(landed, "labels.parquet")).write.parquet(os.path.join(base, "labels.parquet"))
    good = corpus_pipeline.keep_good_text(spark, docs, base)
    single = corpus_pipeline.keep_one_of_each(spark, good, base)
    masked = corpus_pipeline.mask_secrets(spark, single, base).where(F.col("text").contains("[secret]"))
    all_of, after_quality, after_copies, with_mask = (Counter(r["source"] for r in df.select("source").collect()) for df in (docs, good, single, masked))
    rows = corpus_pipeline.source_quality_report(spark, base).collect()
    assert {r["source"] for r in rows} == set(all_of)
    for r in rows:
        n, kept, left = all_of[r["source"]], after_quality[r["source"]], after_copies[r["source"]]
        assert (r["n_documents"], r["n_rejected"], r["n_duplicates"], r["n_masked"]) == (n, n - kept, kept - left, with_mask[r["source"]])
        assert r["share_rejected"] == (n - kept) / n
    assert sum(r["n_duplicates"] for r in rows) > 0 and sum(r["n_masked"] for r in rows) > 0


def test_mixing_replaces_clashing_columns(spark):
    docs = spark.createDataFrame([(i, "text", "ab"[i % 2], 7, "x") for i in range(6)], "doc_id long, text string, source string, turn int, Place string")
    mixed = corpus_pipeline.mix_by_source(spark, docs, "")
    assert mixed.columns == ["doc_id", "text", "source", "turn", "place"] and mixed.count() == 6
