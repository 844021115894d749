"""End-to-end jobs of the training-data operators: ``(spark, base_dir) -> DataFrame`` over the landed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import (
    alignment,
    grammar,
    lexical_search,
    minhash,
    mixing,
    packing,
    passages,
    quality,
    repeated_bytes,
    secret_scan,
    vector_dedup,
    vector_search,
    words,
)
from tagpulse.llm.tokens import default_tokenizer, tokenizer_file
from tagpulse.sources.tables import read_table, work_dir


def token_grammars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids as grammars in ``doc_id`` order, then read every document back.

    ``start`` counts the ids of all documents before this one; ``ids_crc32`` covers the ids as read.
    """
    path = work_dir(spark, "token-grammars")
    grammar.write_grammar(read_table(spark, base_dir, "documents"), path, default_tokenizer())
    return grammar.read_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), default_tokenizer())


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets per document: counts by pattern, all spans, and a digest of the pattern spans.

    A span reads ``kind:start:end``; spans are joined by commas, in order of start and kind.
    """
    scanned = secret_scan.scan_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    patterns = ["assign", "access", "hex"]

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    return scanned.select(
        "doc_id",
        *[count(k) for k in patterns],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(patterns))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest embeddings to every embedding whose id is divisible by 100."""
    vectors = read_table(spark, base_dir, "embeddings")
    return vector_search.search(vectors, F.col("vec_id") % 100 == 0)


def linked_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links of at least 0.93 cosine between equally labelled embeddings, with one row kept per component."""
    return vector_dedup.link_vectors(read_table(spark, base_dir, "embeddings"))


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words per document, and how many go because an earlier document holds the same 50 words in a row."""
    documents = read_table(spark, base_dir, "documents")
    text = words.words(F.col("text"))
    whole = documents.select(
        "doc_id",
        F.md5("text").alias("text_md5"),
        F.size(text).cast("long").alias("n_words"),
        F.sha2(F.array_join(text, " "), 256).alias("whole_sha256"),
    )
    cut = passages.shortened_documents(documents).select("doc_id", "text_md5", "n_removed", F.sha2("kept", 256).alias("cut_sha256"))
    return whole.join(cut, ["doc_id", "text_md5"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"),
    )


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by weighted shared terms."""
    return lexical_search.search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def repeated_bytes_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes per document, and how many go because 200 bytes around them occur elsewhere too."""
    documents = read_table(spark, base_dir, "documents")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    whole = documents.select(
        "doc_id", F.md5(text).alias("text_md5"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole_sha256")
    )
    cut = repeated_bytes.shortened_texts(documents)
    cut = cut.select("text_md5", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("cut_sha256"))
    return whole.join(cut, "text_md5", "left").select(
        "doc_id",
        "n_bytes",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_removed", "n_spans")],
        F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"),
    )


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary fall together in every document."""
    files = [tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align_documents(read_table(spark, base_dir, "documents"), *files)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to, and which document stands for it."""
    groups = minhash.duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", "group_id", (F.col("doc_id") == F.col("group_id")).alias("kept"))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled as good and not toxic."""
    return labels.where("quality = 1 AND toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of each document under its language's model of trusted text, and whether it passes."""
    labels = read_table(spark, base_dir, "labels")
    return quality.score_quality(read_table(spark, base_dir, "documents"), trusted_documents(labels))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in a mix of the sources, each weighted by the square root of its size."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents").select("doc_id", "source"))
