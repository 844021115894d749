"""Ranked lexical search over all documents, pruned by the lengths of their impact vectors.

A document is a vector with one impact per query term, a query one with the terms' weights; the
score is their product.  Documents are read in buckets of falling vector length.  By Cauchy-Schwarz
no score exceeds the product of the two lengths, so once a query's best documents are known, whole
buckets fall away.  Inside a bucket the query's heaviest terms bound each document more tightly,
and only those still promising are scored, exactly and in integers.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.sources.tables import work_dir

# UTF-8 bytes outside terms (ASCII other than letters and digits) become blanks, A-Z become a-z.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return (text or b"").translate(_TERM_BYTES).split()


class Searcher:
    """The best ``k`` documents so far for each of some queries, given as arrays of term numbers."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, k: int, heaviest: int = 8):
        self.weights, self.k = weights, k
        self.queries = []
        for query in queries:
            coordinates, repeats = np.unique(query, return_counts=True)
            size = repeats * np.sqrt(weights[coordinates])
            order = np.argsort(-size, kind="stable")
            coordinates, repeats, size = coordinates[order], repeats[order], size[order]
            length, rest = np.sqrt((size**2).sum()), np.sqrt((size[heaviest:] ** 2).sum())
            self.queries.append((coordinates, repeats * weights[coordinates], heaviest, length, rest))
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]

    def add(self, doc_ids: np.ndarray, ends: np.ndarray, coordinates: np.ndarray, impacts: np.ndarray) -> None:
        """Search documents whose impacts lie one after the other, each document's up to its place in ``ends``."""
        owner = np.repeat(np.arange(len(doc_ids)), np.diff(ends, prepend=0))
        lengths = np.sqrt(np.bincount(owner, self.weights[coordinates] * impacts.astype(float) ** 2, len(doc_ids)))
        order = np.argsort(-lengths, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        place = place[owner]
        by_place = np.argsort(place, kind="stable")
        place, coordinates, impacts = place[by_place], coordinates[by_place], impacts[by_place]
        size = min(1024, max(16, 8_000_000 // max(1, len(self.weights))))
        for start in range(0, len(order), size):
            rows = order[start : start + size]
            a, b = np.searchsorted(place, (start, start + len(rows)))
            bucket = np.zeros((len(self.weights), len(rows)), np.int64)
            bucket[coordinates[a:b], place[a:b] - start] = impacts[a:b]
            self._search(doc_ids[rows], lengths[rows], bucket)

    def _search(self, doc_ids: np.ndarray, lengths: np.ndarray, bucket: np.ndarray) -> None:
        for i, (coordinates, factors, heaviest, length, rest) in enumerate(self.queries):
            scores, ids = self.best[i]
            # A little slack, so that rounding in the bounds never loses a document.
            least = scores[-1] * (1 - 1e-9) if len(scores) == self.k else 1
            near = np.count_nonzero(lengths * length >= least)
            if not near:
                continue
            first = bucket[coordinates[:heaviest], :near]
            known = factors[:heaviest] @ first
            if rest:
                squares = self.weights[coordinates[:heaviest]] @ first.astype(float) ** 2
                open_length = np.sqrt(np.maximum(lengths[:near] ** 2 * (1 + 1e-12) - squares, 0))
                promising = np.flatnonzero(known + open_length * rest >= least)
                found = known[promising] + factors[heaviest:] @ bucket[coordinates[heaviest:, None], promising]
            else:
                promising = np.flatnonzero(known >= least)
                found = known[promising]
            promising, found = promising[found > 0], found[found > 0]
            if len(found):
                scores, ids = np.concatenate((scores, found)), np.concatenate((ids, doc_ids[promising]))
                order = np.lexsort((ids, -scores))[: self.k]
                self.best[i] = scores[order], ids[order]


def search(documents: DataFrame, items: DataFrame, k: int = 20, block_items: int = 1000) -> DataFrame:
    """The ``k`` best of ``documents(doc_id, text)`` for each row of ``items(item_id, text)``.

    Returns ``item_id``, ``rank``, ``doc_id`` and ``score``, best first, equal scores by rising
    ``doc_id``; only scores above 0 count.  A rare term weighs more, repeats within a document add
    less each time, and long documents are held back.  Null texts have no terms, documents without an
    id take no part, and equal items are answered once.  Items are searched ``block_items`` at a time
    (about), each block against all documents, so that memory does not grow with either table.
    """
    spark = documents.sparkSession
    root = work_dir(spark, "lexical-search")
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    blocks = max(1, math.ceil(items.count() / block_items))
    dealt = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    docs = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    parts = []
    for block in range(blocks):
        rows = dealt.where(F.col("block") == block).collect()
        queries = [(r["item_id"], i * blocks + block, terms((r["text"] or "").encode())) for i, r in enumerate(rows)]
        parts.append(_search_block(docs, [q for q in queries if q[2]], k, os.path.join(root, str(block))))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    best_first = Window.partitionBy("item_id", "item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, queries: list[tuple[int, int, list[bytes]]], k: int, path: str) -> DataFrame:
    """Each task's best documents for each query ``(item_id, item, terms)``: ``item_id``, ``item``, ``doc_id`` and ``score``."""
    number = {term: i for i, term in enumerate(sorted({t for *_, query in queries for t in query}))}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held, counts = [], [], []
            for text in batch.column("text"):
                found = terms(text.as_py())
                tally = Counter(map(number.get, found))
                tally.pop(None, None)
                sizes.append(len(found))
                held.append(np.fromiter(tally.keys(), np.int32, len(tally)))
                counts.append(np.fromiter(tally.values(), np.int32, len(tally)))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), *[pa.array(c, pa.list_(pa.int32())) for c in (held, counts)]]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_terms", "terms", "counts"])

    docs.mapInArrow(counted, "doc_id long, n_terms long, terms array<int>, counts array<int>").write.parquet(path)
    vectors = docs.sparkSession.read.parquet(path).where("n_terms > 0")
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held_by = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by.get(i, 0) + 1))) for i in range(len(number))]
    weights = np.array(weights, np.int64)
    numbers = [np.array([number[t] for t in query], np.int64) for *_, query in queries]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(numbers, weights, k)
        for batch in batches:
            held, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy().astype(np.int64)
            ends = held.offsets.to_numpy()[1:].astype(np.int64) - held.offsets[0].as_py()
            length = 75 + 25 * batch.column("n_terms").to_numpy() * n_docs // n_terms
            impacts = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, np.diff(ends, prepend=0)))
            searcher.add(batch.column("doc_id").to_numpy(), ends, held.flatten().to_numpy(), impacts)
        for (item_id, item, _), (scores, ids) in zip(queries, searcher.best, strict=True):
            columns = [np.full(len(ids), item_id), np.full(len(ids), item), ids, scores]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "item", "doc_id", "score"])

    return vectors.mapInArrow(searched, "item_id long, item long, doc_id long, score long")
