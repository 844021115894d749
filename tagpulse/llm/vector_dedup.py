"""Near-duplicate embeddings through p-stable hashing.

Several hash tables cut random projections of the unit vectors into cells; vectors that share all
cells of one table are compared exactly.  Equal vectors are compared once for all their copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.components import connected_components
from tagpulse.llm.vectors import matrix, usable

_LINKED = pa.schema([("member", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


def _mixed(cells: np.ndarray) -> np.ndarray:
    """One 64-bit hash per row of cell numbers."""
    value = np.full(len(cells), 0x9E3779B97F4A7C15, np.uint64)
    for column in cells.astype(np.int64).view(np.uint64).T:
        value = (value ^ column) * np.uint64(0xBF58476D1CE4E5B9)
        value ^= value >> np.uint64(29)
    return value.view(np.int64)


def _groups(linked: np.ndarray) -> np.ndarray:
    """Lowest row of each row's component under a symmetric link matrix."""
    root = np.arange(len(linked))
    seen = ~linked.any(1)
    for row in np.flatnonzero(~seen):
        edge = np.array([row]) if not seen[row] else np.empty(0, int)
        while len(edge):
            seen[edge] = True
            root[edge] = row
            edge = np.flatnonzero(linked[edge].any(0) & ~seen)
    return root


def compare(members: np.ndarray, copies: np.ndarray, units: np.ndarray, hashes: np.ndarray, part: np.ndarray, table: int, cosine: float) -> pa.RecordBatch | None:
    """Exact links within one cell of ``table``, leaving pairs that share a cell of an earlier table to that one.

    ``part`` splits a crowded cell: when its values differ, only rows of different parts are compared.
    """
    linked = units @ units.T >= cosine
    np.fill_diagonal(linked, False)
    if part.min() != part.max():
        linked &= part[:, None] != part[None, :]
    if linked.any():
        for earlier in range(table):
            linked &= hashes[:, earlier, None] != hashes[None, :, earlier]
    rows = np.flatnonzero(linked.any(1))
    if not len(rows):
        return None
    linked = linked[np.ix_(rows, rows)]
    return pa.RecordBatch.from_arrays(
        [pa.array(members[rows]), pa.array(linked @ copies[rows]), pa.array(members[rows][_groups(linked)])], schema=_LINKED
    )


def link_vectors(
    vectors: DataFrame, cosine: float = 0.93, tables: int = 24, projections: int = 10, width: float = 2.0, cell_rows: int = 2048
) -> DataFrame:
    """Per row of ``vectors(vec_id, embedding, label)``: links to equally labelled vectors, and their component.

    ``n_links`` counts the other vectors found with a cosine of at least ``cosine``;
    ``component_id`` is the smallest ``vec_id`` reachable over links, and ``kept`` marks that row.
    With the default tables a pair at the limit is found with 99 % probability, a closer one more
    surely.  A vector that is null, zero, of an unusual length, or holds null or non-finite
    components, or has no label, links with nothing.  Repeated rows count as vectors of their own.
    """
    dimension_rows = usable(vectors).where("label IS NOT NULL AND vec_id IS NOT NULL")
    # Copies of a vector are linked without comparing them: one row stands for all.
    classes = dimension_rows.groupBy("label", "embedding").agg(F.min("vec_id").cast("long").alias("member"), F.count("*").alias("copies"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = matrix(batch.column("embedding"))
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            random = np.random.default_rng(7)
            lines = random.standard_normal((units.shape[1], tables * projections))
            cells = np.floor((units @ lines) / width + random.random(tables * projections))
            hashes = np.stack([_mixed(c) for c in np.split(cells, tables, axis=1)], axis=1)
            columns = [batch.column(c) for c in ("label", "member", "copies")]
            packed = [pa.array([r.tobytes() for r in m], pa.binary()) for m in (units, hashes)]
            yield pa.RecordBatch.from_arrays(
                [*columns, *packed, pa.array(hashes.tolist(), pa.list_(pa.int64()))], names=["label", "member", "copies", "unit", "hashes", "cells"]
            )

    rows = classes.mapInArrow(hashed, "label int, member long, copies long, unit binary, hashes binary, cells array<long>")
    cells = rows.select("label", "member", "copies", "unit", "hashes", F.posexplode("cells").alias("table", "cell"))
    # Cells with one vector need no comparison; crowded ones are compared in pairs of parts.
    sizes = rows.select("label", F.posexplode("cells").alias("table", "cell")).groupBy("label", "table", "cell").agg(
        F.ceil(F.count("*") / cell_rows).cast("int").alias("parts"), F.count("*").alias("n")
    )
    shared = cells.join(sizes.where("n > 1").drop("n"), ["label", "table", "cell"])
    shared = shared.withColumn("part", F.pmod(F.xxhash64("member"), F.col("parts")).cast("int"))
    shared = shared.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    shared = shared.withColumn("key", F.xxhash64("label", "table", "cell", F.least("part", "other"), F.greatest("part", "other")))
    dealt = shared.select("key", "label", "table", "part", "member", "copies", "unit", "hashes").repartition("key").sortWithinPartitions("key")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            keys = batch.column("key").to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            ends = np.append(starts[1:], len(keys))
            units, hashes = (b"".join(batch.column(c).to_pylist()) for c in ("unit", "hashes"))
            units = np.frombuffer(units, np.float64).reshape(len(keys), -1)
            hashes = np.frombuffer(hashes, np.int64).reshape(len(keys), -1)
            member, copies, part, table = (batch.column(c).to_numpy() for c in ("member", "copies", "part", "table"))
            for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
                if b - a > 1 and (out := compare(member[a:b], copies[a:b], units[a:b], hashes[a:b], part[a:b], int(table[a]), cosine)):
                    yield out

        for batch in batches:
            if not batch.num_rows:
                continue
            # The last cell of a batch may go on in the next one.
            keys = batch.column("key").to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last:
                whole = pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks().to_batches()
                held = []
                for part in whole:
                    yield from groups(part)
            held.append(batch.slice(last))
        if held:
            for part in pa.Table.from_batches(held).combine_chunks().to_batches():
                yield from groups(part)

    found = dealt.mapInArrow(linked, "member long, links long, root long")
    counts = found.groupBy("member").agg(F.sum("links").alias("links"))
    roots = connected_components(found.selectExpr("member AS a", "root AS b")).selectExpr("node AS member", "component")
    classes = classes.join(counts, "member", "left").join(roots, "member", "left")
    known = classes.select(
        "label",
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "member").alias("component_id"),
    )
    plain = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    joined = plain.join(known, ["label", "embedding"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
