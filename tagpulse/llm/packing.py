"""Best-fit-decreasing packing of tokenized documents into fixed-length training sequences.

Documents are tokenized and cut into pieces where they are read, so no text is shuffled.  The pieces
of one stretch of the input are sorted by falling length and placed one by one.  A stretch is an
input split, or what the caller numbers as one: then sequences follow the order of the stretches,
and with it a source mix.  Each stretch leaves at most a few sequences part-filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.tokens import word_ids

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"
STRETCH_BITS = 33  # room for 2^33 sequences in each stretch


class OpenBins:
    """Open sequences by remaining capacity, under a segment tree over the capacities.

    ``fullest(n)`` finds the tightest open sequence that still has room for ``n`` tokens by one
    walk up and one walk down the tree.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [0] * (2 * self.leaves)  # open sequences at or below each node
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.at[room].append(sequence)
        node = room + self.leaves
        while node:
            self.used[node] += 1
            node >>= 1

    def take(self, room: int) -> int:
        node = room + self.leaves
        while node:
            self.used[node] -= 1
            node >>= 1
        return self.at[room].pop()

    def fullest(self, need: int) -> int | None:
        """Smallest remaining capacity of at least ``need`` that an open sequence has, or None."""
        node, used = need + self.leaves, self.used
        if used[node]:
            return need
        while node > 1:
            if not node & 1 and used[node + 1]:  # a right sibling holds larger capacities
                node += 1
                break
            node >>= 1
        else:
            return None
        while node < self.leaves:
            node = 2 * node if used[2 * node] else 2 * node + 1
        return node - self.leaves


def place(lengths: Iterator[int], capacity: int) -> Iterator[tuple[int, int]]:
    """(sequence, offset) of each piece; ``lengths`` come in falling order."""
    bins, opened = OpenBins(capacity), 0
    for length in lengths:
        room = bins.fullest(length)
        if room is None:
            room, sequence = capacity, opened
            opened += 1
        else:
            sequence = bins.take(room)
        if room > length:
            bins.add(room - length, sequence)
        yield sequence, capacity - room


def cut_into_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of at most ``capacity`` ids of ``documents(doc_id, text, stretch)``; only longer documents are cut."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, step = word_ids(tokenizer), 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text, stretch in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("stretch").to_pylist(), strict=True):
                ids = words.encode(text.as_py(), end_id)
                for piece, at in enumerate(range(0, len(ids), step)):
                    cut = ids[at : at + step]
                    rows.append((doc_id, piece, at // 4, len(cut) // 4, zlib.crc32(cut), stretch))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "stretch"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return documents.mapInArrow(pieces, PIECES + ", stretch long")


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, stretch: Column | None = None
) -> DataFrame:
    """Pack every document of ``documents(doc_id, text)`` into sequences of at most ``capacity`` ids.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    the piece), ``length``, ``ids_crc32`` of the piece's ids as little-endian unsigned 32-bit
    integers, ``sequence_id`` and ``offset`` (the piece's place there; sequences have no gaps).

    ``stretch`` numbers the stretches, from 0 to 2^30: a sequence draws on one, and ``sequence_id`` rises with
    it.  By default each input split is a stretch.

    A null or empty text is one piece that holds the end id alone.  Repeated rows are packed once
    each, a null ``doc_id`` is kept, other columns are ignored, and an empty table gives no rows.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def lengths() -> Iterator[tuple[int, int]]:
            for batch in batches:
                held.append(batch)
                yield from zip(batch.column("stretch").to_pylist(), batch.column("length").to_pylist(), strict=True)

        placed = (
            ((own << STRETCH_BITS) + sequence, offset)
            for own, rows in groupby(lengths(), itemgetter(0))
            for sequence, offset in place((length for _, length in rows), capacity)
        )
        for sequence, offset in placed:
            batch = held.pop()
            rest = [next(placed) for _ in range(batch.num_rows - 1)]
            at = np.array([(sequence, offset), *rest], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(at[:, 0]), pa.array(at[:, 1])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    own = F.spark_partition_id() if stretch is None else stretch
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), own.cast("long").alias("stretch"))
    pieces = cut_into_pieces(rows, tokenizer, capacity, end_id)
    if stretch is not None:
        pieces = pieces.repartition("stretch")
    falling = pieces.sortWithinPartitions("stretch", F.desc("length"), "doc_id", "piece", "ids_crc32")
    return falling.mapInArrow(packed, PLACED)
