"""Text quality by a character language model: interpolated modified Kneser-Ney over four-grams.

Each language has its own model, trained on all of its trusted text but a held-out fifth.  The counts stay sharded: joins
of four-grams with their counts and contexts give every four-gram of the corpus its log-probability,
and a document's perplexity follows from those.  A document is rejected when its perplexity exceeds
what is usual, for its length, among trusted documents of its language that the model was not trained on.

A four-gram is one 64-bit integer of four UTF-16 units, the last in the lowest bits, so its shorter
endings are masks and its context is a shift.  Three zero units stand before each text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.columns import ROW, nest, unnest
from tagpulse.llm.listed_ids import without_listed
from tagpulse.sources.tables import work_dir

ORDER = 4

# Values of the ``trusted`` column.
TRAINED, HELD_OUT = 1, 2

# Differences by chance shrink with a text's length; from about this many units on, those of subject and style remain.
SETTLED_UNITS = 3000

# Documents whose four-grams are counted together in a task's memory.
COUNTED_ROWS = 1000


def four_grams(text: str | None) -> np.ndarray:
    """One packed four-gram per UTF-16 unit of ``text``, ending there."""
    units = np.frombuffer(("\0\0\0" + (text or "")).encode("utf-16-le", "surrogatepass"), "<u2").astype(np.uint64)
    pairs = units[:-1] << np.uint64(16) | units[1:]
    return pairs[:-2] << np.uint64(32) | pairs[2:]


def _distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams = np.sort(grams)
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1]))) if len(grams) else np.empty(0, int)
    return grams[first].view(np.int64), np.diff(np.append(first, len(grams)))


def _ending(gram: Column, order: int) -> Column:
    return gram if order == ORDER else gram.bitwiseAND(F.lit((1 << 16 * order) - 1))


def count_four_grams(documents: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and ``n``, its count in the text trained on, for every four-gram of ``documents(lang, trusted, text)``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few rows at a time: every unit of their text takes eight bytes, several times over while they are sorted.
        for batch in (whole.slice(at, COUNTED_ROWS) for whole in batches for at in range(0, whole.num_rows, COUNTED_ROWS)):
            held: dict[tuple, list[np.ndarray]] = {}
            for lang, trusted, text in zip(*[batch.column(c) for c in ("lang", "trusted", "text")], strict=True):
                held.setdefault((lang.as_py(), trusted.as_py()), []).append(four_grams(text.as_py()))
            for (lang, trusted), parts in held.items():
                grams, n = _distinct(np.concatenate(parts))
                columns = [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n if trusted == TRAINED else 0 * n)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])

    found = documents.select("lang", "trusted", "text").mapInArrow(counted, "lang string, gram long, n long")
    return found.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def log_probabilities(grams: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and the natural ``logp`` of its last unit after the other three, from ``count_four_grams``.

    Four-grams count as often as they occur, shorter ones by how many different units come before
    them.  Discounts for counts of 1, 2 and more are estimated for each language and order.
    """
    seen = grams.where("n > 0")
    orders = F.explode(F.array(*[
        F.struct(F.lit(k).alias("order"), _ending(F.col("gram"), k).alias("ending"), _ending(F.col("gram"), k + 1).alias("longer"))
        for k in range(1, ORDER)
    ]))
    shorter = seen.select("lang", orders.alias("o")).select("lang", "o.*").distinct().groupBy("lang", "order", "ending").agg(F.count("*").alias("n"))
    counts = seen.select("lang", F.lit(ORDER).alias("order"), F.col("gram").alias("ending"), "n").unionByName(shorter)

    def having(n: int) -> Column:
        return F.count_if(F.col("n") == n).cast("double")

    totals = counts.groupBy("lang", "order").agg(*[having(n).alias(f"n{n}") for n in (1, 2, 3, 4)], F.count("*").alias("types"))
    share = F.col("n1") / F.greatest(F.col("n1") + 2 * F.col("n2"), F.lit(1.0))
    # Counts of counts can be missing in small corpora: then half of each count is held back.
    discounts = totals.select("lang", "order", "types", *[
        F.when((F.col(f"n{k}") > 0) & (F.col(f"n{k + 1}") > 0), F.greatest(k - (k + 1) * share * F.col(f"n{k + 1}") / F.col(f"n{k}"), F.lit(0.0)))
        .otherwise(k / 2).alias(f"d{k}")
        for k in (1, 2, 3)
    ])
    taken = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    held = counts.join(discounts, ["lang", "order"]).select("lang", "order", "ending", "n", taken.alias("discount"), "types")
    contexts = held.groupBy("lang", "order", F.shiftrightunsigned("ending", 16).alias("context")).agg(
        F.sum("n").alias("total"), F.sum("discount").alias("freed")
    )
    symbols = totals.where("order = 1").select("lang", (F.col("types") + 1).alias("symbols"))
    endings = F.explode(F.array(*[
        F.struct(F.lit(k).alias("order"), _ending(F.col("gram"), k).alias("ending")) for k in range(1, ORDER + 1)
    ]))
    asked = grams.select("lang", "gram", endings.alias("o")).select("lang", "gram", "o.*")
    asked = asked.withColumn("context", F.shiftrightunsigned("ending", 16))
    parts = asked.join(held.select("lang", "order", "ending", (F.col("n") - F.col("discount")).alias("left")), ["lang", "order", "ending"], "left")
    parts = parts.join(contexts, ["lang", "order", "context"], "left")
    steps = parts.groupBy("lang", "gram").agg(F.sort_array(F.collect_list(F.struct("order", "left", "total", "freed"))).alias("steps"))
    # An unseen context leaves the shorter ending's probability as it is.
    chance = F.aggregate(
        "steps",
        1.0 / F.col("symbols"),
        lambda p, s: F.when(s["total"].isNull(), p).otherwise((F.coalesce(s["left"], F.lit(0.0)) + s["freed"] * p) / s["total"]),
    )
    return steps.join(symbols, "lang").select("lang", "gram", F.ln(chance).alias("logp"))


def _scored_by_lookup(documents: DataFrame, model: pa.Table) -> DataFrame:
    """Mean log-probability and length in units per document, with the whole model in each task."""
    tables = {}
    for lang in model["lang"].unique().to_pylist():
        own = model.filter(pa.compute.equal(model["lang"], lang)).sort_by("gram")
        tables[lang] = (own["gram"].to_numpy(), own["logp"].to_numpy().astype(np.float32))
    shared = documents.sparkSession.sparkContext.broadcast(tables)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means, units = [], []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                text = text.as_py()
                asked = np.sort(four_grams(text).view(np.int64))
                units.append(len(asked))
                grams, logp = shared.value.get(lang, (None, None))
                if not text or grams is None:
                    means.append(None)
                else:
                    means.append(float(logp[np.searchsorted(grams, asked)].mean(dtype=np.float64)))
            kept = [batch.column(c) for c in ("doc_id", "lang", "trusted")]
            found = [pa.array(means, pa.float64()), pa.array(units, pa.int64())]
            yield pa.RecordBatch.from_arrays([*kept, *found], names=["doc_id", "lang", "trusted", "mean", "units"])

    return documents.mapInArrow(scored, "doc_id long, lang string, trusted int, mean double, units long")


def _scored_by_join(documents: DataFrame, model: DataFrame) -> DataFrame:
    """Mean log-probability and length in units per document, with the model left sharded by four-gram."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, lang, trusted, text in zip(*[batch.column(c) for c in ("doc_id", "lang", "trusted", "text")], strict=True):
                grams, n = _distinct(four_grams(text.as_py()))
                if not len(grams):  # the document still needs a row
                    grams, n = np.zeros(1, np.int64), np.zeros(1, np.int64)
                same = [pa.array([v.as_py()] * len(grams), v.type) for v in (doc_id, lang, trusted)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(grams), pa.array(n)], names=["doc_id", "lang", "trusted", "gram", "times"])

    rows = documents.mapInArrow(listed, "doc_id long, lang string, trusted int, gram long, times long")
    mean = F.try_divide(F.sum(F.col("times") * F.col("logp")), F.sum(F.when(F.col("logp").isNotNull(), F.col("times"))))
    return rows.join(model, ["lang", "gram"], "left").groupBy("doc_id", "lang", "trusted").agg(mean.alias("mean"), F.sum("times").alias("units"))


def _limits(scored: DataFrame, quantile: float) -> DataFrame:
    """``usual`` log-perplexity per language, and the ``quantile`` of the distance from it in units of ``spread``."""
    held_out = scored.where((F.col("trusted") == HELD_OUT) & F.col("level").isNotNull())
    usual = held_out.groupBy("lang").agg(F.percentile_approx("level", 0.5, 100_000).alias("usual"))
    distance = (F.col("level") - F.col("usual")) / F.col("spread")
    return held_out.join(usual, "lang").groupBy("lang", "usual").agg(F.percentile_approx(distance, quantile, 100_000).alias("distance"))


def score_quality(
    documents: DataFrame, trusted_ids: DataFrame, quantile: float = 0.98, lookup_grams: int = 8_000_000, broadcast_ids: int = 2_000_000
) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, its ``limit`` and ``kept`` for ``documents(doc_id, text, lang)``.

    ``trusted_ids(doc_id)`` names trusted documents.  A fifth of them, drawn by hash, is held out from
    training.  ``limit`` lets the ``quantile`` of it pass within a language, and is wider for short texts, whose
    perplexity varies more by chance.  Up to ``lookup_grams`` four-grams the model goes to every task;
    a larger one is joined in shards, with equal results.  A null language counts as one of its own.
    Without evidence a document is kept: when it has no text, or its language no trusted text to train on and to hold out.
    """
    spark = documents.sparkSession
    ids = trusted_ids.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL").distinct().withColumn(
        "trusted", F.when(F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0, HELD_OUT).otherwise(TRAINED)
    )
    if ids.count() <= broadcast_ids:
        ids = F.broadcast(ids)
    docs = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), F.col("text").cast("string"))
    docs = docs.join(ids, "doc_id", "left").select("doc_id", "lang", F.coalesce("trusted", F.lit(0)).alias("trusted"), "text")
    root = work_dir(spark, "quality")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(root, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    model = stored(log_probabilities(stored(count_four_grams(docs), "counts")), "model")
    small = model.count() <= lookup_grams
    scored = stored(_scored_by_lookup(docs, model.toArrow()) if small else _scored_by_join(docs, model), "scores")
    spread = F.sqrt(1 / F.greatest("units", F.lit(1)) + 1 / SETTLED_UNITS)
    scored = scored.select("doc_id", "lang", "trusted", (-F.col("mean")).alias("level"), spread.alias("spread"))
    scored = scored.join(_limits(scored, quantile), "lang", "left")
    # The small addend keeps rounding from rejecting the very document that sets the limit.
    scored = scored.withColumn("limit", F.exp(F.col("usual") + F.col("distance") * F.col("spread") + 1e-9)).withColumn("perplexity", F.exp("level"))
    within = F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True))
    return scored.select("doc_id", F.nullif("lang", F.lit("")).alias("lang"), "perplexity", "limit", within.alias("kept"))


def drop_low_quality(documents: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``documents(doc_id, text, lang, ...)`` without those that ``score_quality`` rejects; rows without an id stay."""
    rejected = score_quality(documents, trusted_ids).where("NOT kept").select("doc_id").distinct()
    rows = nest(documents, own_id=documents["doc_id"].cast("long"))
    return unnest(without_listed(rows, "own_id", rejected), documents.columns)
