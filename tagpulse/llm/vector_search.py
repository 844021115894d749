"""Nearest neighbours through a hierarchical k-means tree searched best bin first.

The tree is fitted on a bounded sample and then every vector is put into a leaf.  A search visits
leaves in the order of a priority queue over the tree.  How many leaves it visits is calibrated:
the exact neighbours of some sample vectors, found among all rows, show how far down that order
neighbours lie.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagpulse.llm.vectors import matrix, usable

FOUND = "query_id long, vec_id long, score double, leaf int"
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()), ("leaf", pa.int32())])
_REACHED = pa.list_(pa.struct([("shelf", pa.int32()), ("visits", pa.list_(pa.int32()))]))


def squared_distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (queries**2).sum(1)[:, None] + (vectors**2).sum(1)[None, :] - 2 * queries @ vectors.T


def k_means(vectors: np.ndarray, k: int, seed: int, rounds: int = 8) -> np.ndarray:
    """Up to ``k`` centres; equal vectors never make two."""
    distinct = np.unique(vectors, axis=0)
    if len(distinct) <= k:
        return distinct
    centres = distinct[np.random.default_rng(seed).choice(len(distinct), k, replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(vectors, centres).argmin(1)
        used = np.unique(nearest)
        centres = np.stack([vectors[nearest == c].mean(0) for c in used])
    return centres


class Tree:
    """Cluster tree; node 0 is the root, ``children`` holds each node's children, and a leaf has none."""

    def __init__(self, sample: np.ndarray, branching: int = 16, leaf_rows: int = 64):
        self.centres: list[np.ndarray] = [sample.mean(0)]
        self.children: list[np.ndarray] = []
        waiting = [sample]
        while len(self.children) < len(self.centres):
            node = len(self.children)
            rows, waiting[node] = waiting[node], None
            centres = k_means(rows, branching, node) if len(rows) > leaf_rows else rows[:0]
            if len(centres) < 2:
                self.children.append(np.empty(0, np.int64))
                continue
            nearest = squared_distances(rows, centres).argmin(1)
            self.children.append(np.arange(len(self.centres), len(self.centres) + len(centres)))
            for c, centre in enumerate(centres):
                self.centres.append(centre)
                waiting.append(rows[nearest == c])
        self.centres = np.stack(self.centres)
        self.leaves = sum(not len(c) for c in self.children)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf that each vector reaches by going to the nearest child."""
        at = np.zeros(len(vectors), np.int64)
        inner = {n for n, c in enumerate(self.children) if len(c)}
        while here := inner.intersection(np.unique(at).tolist()):
            for node in here:
                rows = np.flatnonzero(at == node)
                children = self.children[node]
                at[rows] = children[squared_distances(vectors[rows], self.centres[children]).argmin(1)]
        return at

    def visits(self, query: np.ndarray, most: int, sizes: dict[int, int] | None = None, least_rows: int = 0) -> list[int]:
        """The first ``most`` leaves best bin first: always open the nearest node seen so far.

        With the ``sizes`` of leaves it goes on until those visited hold ``least_rows``.
        """
        near = ((self.centres - query) ** 2).sum(1).tolist()
        queue, order, held = [(0.0, 0)], [], 0
        while queue and (len(order) < most or held < least_rows):
            _, node = heapq.heappop(queue)
            if not len(self.children[node]):
                order.append(node)
                held += sizes.get(node, 0) if sizes else 0
            for child in self.children[node].tolist():
                heapq.heappush(queue, (near[child], child))
        return order


def nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    leaves: np.ndarray,
    k: int,
    visits: list[list[int]] | None = None,
) -> pa.RecordBatch:
    """The ``k`` nearest of ``vectors`` to each query but rows of its own id, ties to the smaller id.

    With ``visits``, each query sees the rows of its own leaves only.  Distances by matrix product pick
    the candidates, with a margin for rounding; those kept are measured again directly.
    """
    found = []
    for at in range(0, len(queries), 512):
        some = queries[at : at + 512]
        rough = squared_distances(some, vectors)
        rough[query_ids[at : at + 512, None] == ids[None, :]] = np.inf
        if visits is not None:
            visited = np.zeros((len(some), leaves.max() + 1), bool)
            for row, own in zip(visited, visits[at : at + 512], strict=True):
                row[[leaf for leaf in own if leaf < len(row)]] = True
            rough[~visited[:, leaves]] = np.inf
        if len(ids) > k:
            margin = 1e-9 * ((some**2).sum(1) + (vectors**2).sum(1).max())
            limit = np.partition(rough, k - 1, axis=1)[:, k - 1] + margin
        else:
            limit = np.full(len(some), np.finfo(float).max)
        for i, query in enumerate(some):
            close = np.flatnonzero((rough[i] <= limit[i]) & (rough[i] < np.inf))
            score = np.sqrt(((vectors[close] - query) ** 2).sum(1))
            best = np.lexsort((ids[close], score))[:k]
            found.append((np.full(len(best), query_ids[at + i]), ids[close[best]], score[best], leaves[close[best]]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0)] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, f.type, safe=False) for c, f in zip(columns, _FOUND, strict=True)], schema=_FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    recall: float = 0.95,
    sample_rows: int = 20_000,
    calibration_rows: int = 200,
    block_rows: int = 8192,
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors(vec_id, embedding)`` by Euclidean distance to each row where ``is_query``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the distance.  Only the tree
    is fitted on a sample, of at most ``sample_rows`` vectors; every row is indexed.  Visits are
    widened until ``calibration_rows`` sample vectors find the share ``recall`` of their true
    neighbours, and for each query until they hold ``k`` other rows.  Vectors that are null, zero, of an
    unusual length, or hold null or non-finite components take no part, nor do rows without an id.
    With fewer than ``k`` other rows all are returned, and an empty table gives none.  An id that several
    rows share is one query, by the smallest of their vectors, and none of them is its own neighbour; for
    other queries each counts.
    """
    spark = vectors.sparkSession
    result = "query_id long, rank int, vec_id long, score double"
    rows = usable(vectors).where(F.col("vec_id").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long"), "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    drawn = rows.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
    if not drawn.num_rows:
        return spark.createDataFrame([], result)
    sample = matrix(drawn["embedding"])
    tree = Tree(sample)
    probe_ids, probes = drawn["vec_id"].to_numpy()[:calibration_rows], sample[:calibration_rows]

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = pa.array(tree.leaf_of(matrix(batch.column("embedding"))), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, leaf], names=[*batch.schema.names, "leaf"])

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = batch.column("leaf").to_numpy()
            yield nearest(probe_ids, probes, batch.column("vec_id").to_numpy(), matrix(batch.column("embedding")), leaves, k)

    index = rows.mapInArrow(indexed, "vec_id long, embedding array<float>, is_query boolean, leaf int")
    truth = _best(index.mapInArrow(probed, FOUND), k).select("query_id", "leaf").collect()
    orders = {i: {leaf: n for n, leaf in enumerate(tree.visits(q, tree.leaves), 1)} for i, q in zip(probe_ids.tolist(), probes, strict=True)}
    needed = sorted(orders[row.query_id][row.leaf] for row in truth)
    visits = needed[min(int(np.ceil(recall * len(needed))), len(needed)) - 1] if needed else 1

    # Neighbouring leaves share a shelf of up to block_rows rows, which one task searches; a larger leaf
    # has a shelf of its own, dealt out in blocks.  One row per leaf comes back here.
    sizes = {row.leaf: row["count"] for row in index.groupBy("leaf").count().collect()}
    shelf_of, filled = {}, [0]
    for leaf in sorted(sizes):
        if filled[-1] and filled[-1] + sizes[leaf] > block_rows:
            filled.append(0)
        shelf_of[leaf] = len(filled) - 1
        filled[-1] += sizes[leaf]
    shelves = F.create_map(*[F.lit(x) for pair in shelf_of.items() for x in pair])
    blocks = F.array(*[F.lit(-(-n // block_rows)) for n in filled])

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("own_rows").to_pylist()
            orders = [tree.visits(q, visits, sizes, k + n) for q, n in zip(matrix(batch.column("embedding")), own, strict=True)]
            reached = []
            for order in orders:
                leaves = {}
                for leaf in order:
                    if leaf in shelf_of:
                        leaves.setdefault(shelf_of[leaf], []).append(leaf)
                reached.append([{"shelf": shelf, "visits": some} for shelf, some in leaves.items()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("query_id"), batch.column("embedding"), pa.array(reached, _REACHED)],
                names=["query_id", "embedding", "reached"],
            )

    asked = rows.where("is_query").groupBy(F.col("vec_id").alias("query_id"))
    asked = asked.agg(F.min("embedding").alias("embedding"), F.count("*").alias("own_rows"))
    queries = asked.mapInArrow(visited, "query_id long, embedding array<float>, reached array<struct<shelf: int, visits: array<int>>>")
    queries = queries.select("query_id", "embedding", F.inline("reached"))
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0), blocks[F.col("shelf")] - 1)))
    dealt = index.withColumn("shelf", shelves[F.col("leaf")])
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), blocks[F.col("shelf")]).cast("int"))

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _FOUND.empty_table()
        candidates, leaves = matrix(left["embedding"]), left["leaf"].to_numpy()
        query_ids, visits = right["query_id"].to_numpy(), right["visits"].to_pylist()
        found = nearest(query_ids, matrix(right["embedding"]), left["vec_id"].to_numpy(), candidates, leaves, k, visits)
        return pa.Table.from_batches([found])

    key = ("shelf", "block")
    found = dealt.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(compared, FOUND)
    return _best(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
