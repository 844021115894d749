"""Token ids stored as Re-Pair grammars: small files that can be read from any position.

Documents are written in rising ``doc_id`` order.  Each Spark partition is one shard and each row
of the file is one block of a shard: the block's distinct ids, the rules that replace a frequent
pair of symbols by a new symbol, the expansion length of every symbol, and the remaining symbols.
An index of token positions lets a reader expand any range without the rest of the block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tagpulse.llm.tokens import word_ids

SAMPLE = 1024  # symbols between two entries of a block's position index

BLOCK = T.StructType(
    [
        T.StructField("shard", T.IntegerType()),
        T.StructField("start", T.LongType()),  # ids of the shard before this block
        T.StructField("n_tokens", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(T.LongType())),
        T.StructField("doc_lengths", T.ArrayType(T.LongType())),
        *[T.StructField(c, T.BinaryType()) for c in ("alphabet", "rules", "lengths", "symbols", "positions")],
    ]
)


def _separable(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Which of the pairs, most frequent first, cannot overlap an occurrence of an earlier one.

    Two occurrences overlap only when a symbol ends one pair and starts another.
    """
    lefts: set[int] = set()
    rights: set[int] = set()
    chosen = []
    for i, (a, b) in enumerate(zip(left.tolist(), right.tolist(), strict=True)):
        if a not in rights and b not in lefts and (a != b or a not in lefts and a not in rights):
            lefts.add(a)
            rights.add(b)
            chosen.append(i)
    return chosen


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def compress(ids: np.ndarray, min_count: int = 16, rounds: int = 12, batch: int = 4096) -> dict[str, np.ndarray]:
    """Re-Pair: replace frequent pairs by new symbols until none occurs ``min_count`` times.

    Each round replaces up to ``batch`` of the most frequent pairs that cannot overlap.  The count
    of rounds bounds the work; what is left after the last stays as it is, so nothing is lost.

    A replacement never makes two older symbols neighbours, so a pair that is too rare stays too
    rare.  Each round therefore counts only at places whose pair was frequent before or is new.
    """
    seen = np.zeros(int(ids.max(initial=0)) + 1, bool)
    seen[ids] = True
    alphabet = np.flatnonzero(seen)
    symbols = (np.cumsum(seen, dtype=np.uint32) - np.uint32(1))[ids]
    lengths = np.ones(len(alphabet), np.int64)
    rules = np.empty(0, np.uint64)
    countable = np.ones(len(symbols), bool)
    for _ in range(rounds):
        # Pair and place share one 64-bit number, so that one sort groups the places by pair.
        # With 50,000 token ids that holds for blocks of a billion ids; larger ones stay as they are.
        wide, deep = len(lengths).bit_length(), len(symbols).bit_length()
        if len(symbols) < 2 or 2 * wide + deep > 64:
            break
        at = np.flatnonzero(countable[:-1])
        places = symbols[at].astype(np.uint64)
        places <<= wide
        places |= symbols[1:][at]
        places <<= deep
        places |= at.view(np.uint64)
        places.sort()
        pairs = places >> deep
        first = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))[: len(pairs)]
        counts = np.diff(np.append(first, len(pairs)))
        pairs = pairs[first]
        places &= (1 << deep) - 1
        places = places.view(np.int64)
        often = np.flatnonzero(counts >= min_count)
        if not len(often):
            break
        order = often[np.lexsort((pairs[often], -counts[often]))][:batch]
        left, right = (pairs[order] >> wide).astype(np.int64), (pairs[order] & ((1 << wide) - 1)).astype(np.int64)
        chosen = _separable(left, right)
        order, left, right = order[chosen], left[chosen], right[chosen]
        at, rule = places[_ranges(first[order], counts[order])], np.repeat(np.arange(len(order)), counts[order])
        # In a run such as "a a a a" the pairs overlap: keep every second one.
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
        keep = (np.arange(len(at)) - run) % 2 == 0
        at, rule = at[keep], rule[keep]
        countable[:] = False
        countable[places[np.repeat(counts >= min_count, counts)]] = True
        countable[at] = countable[at - 1] = True
        symbols[at] = len(lengths) + rule
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        kept = np.flatnonzero(kept)
        symbols, countable = symbols[kept], countable[kept]
        rules = np.concatenate((rules, left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)))
        lengths = np.concatenate((lengths, lengths[left] + lengths[right]))
    positions = np.concatenate(([0], np.cumsum(lengths[symbols])))[:-1][::SAMPLE]
    return {
        "alphabet": alphabet.astype("<u4"),
        "rules": rules.astype("<u8"),
        "lengths": lengths.astype("<i8"),
        "symbols": symbols.astype("<u4"),
        "positions": positions.astype("<i8"),
    }


def expand(block: dict[str, np.ndarray], start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, expanding only the symbols that cover them."""
    lengths, symbols, positions = block["lengths"], block["symbols"], block["positions"]
    if not len(symbols):
        return np.empty(0, "<u4")
    first = max(int(np.searchsorted(positions, start, "right")) - 1, 0)
    last = len(positions) if stop is None else int(np.searchsorted(positions, stop, "left"))
    part, skipped = symbols[first * SAMPLE : max(last, first) * SAMPLE], start - int(positions[first])
    terminals = len(block["alphabet"])
    rules = block["rules"].astype(np.uint64)
    left, right = (rules >> np.uint64(32)).astype(np.int64), (rules & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Each symbol in use is expanded once; the part then copies the expansions.
    used = np.zeros(len(lengths), bool)
    used[part] = True
    words = np.flatnonzero(used)
    begins = np.zeros(len(lengths), np.int64)
    begins[words] = np.cumsum(lengths[words]) - lengths[words]
    while len(at := np.flatnonzero(words >= terminals)):
        rule = words[at] - terminals
        wide = np.ones(len(words), np.int64)
        wide[at] = 2
        to = np.cumsum(wide) - wide
        out = np.empty(len(words) + len(at), np.int64)
        out[to] = words
        out[to[at]], out[to[at] + 1] = left[rule], right[rule]
        words = out
    ids = block["alphabet"][words][_ranges(begins[part], lengths[part])]
    return ids[skipped : None if stop is None else skipped + max(stop - start, 0)]


def _unpacked(row: dict) -> dict[str, np.ndarray]:
    kinds = {"alphabet": "<u4", "rules": "<u8", "lengths": "<i8", "symbols": "<u4", "positions": "<i8"}
    return {name: np.frombuffer(row[name], kind) for name, kind in kinds.items()}


def write_grammar(
    documents: DataFrame, path: str, tokenizer: str, end_id: int = 1, block_tokens: int = 2_000_000
) -> None:
    """Encode every text of ``documents(doc_id, text)`` and write the grammar table to ``path``, a new folder.

    Each document's ids are followed by ``end_id``.  Documents are ordered by ``doc_id``, null
    first, and rows with equal ids by text.  A null text is empty, and an empty table writes no
    block.  A block closes at ``block_tokens`` ids and always holds whole documents.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, start = word_ids(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        parts: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            row = {"shard": shard, "start": start, "n_tokens": size // 4, "doc_ids": doc_ids}
            row["doc_lengths"] = [len(p) // 4 for p in parts]
            row |= {k: v.tobytes() for k, v in compress(np.frombuffer(b"".join(parts), "<u4")).items()}
            return pa.RecordBatch.from_pylist([row], schema=ARROW_BLOCK)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                doc_ids.append(doc_id)
                parts.append(words.encode(text.as_py(), end_id))
                size += len(parts[-1])
                if size >= 4 * block_tokens:
                    yield block()
                    start += size // 4
                    doc_ids, parts, size = [], [], 0
        if doc_ids:
            yield block()

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = columns.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK).write.parquet(path)


ARROW_BLOCK = pa.schema(
    [
        ("shard", pa.int32()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int64())),
        *[(c, pa.binary()) for c in ("alphabet", "rules", "lengths", "symbols", "positions")],
    ]
)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a grammar table: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (binary, little-endian
    unsigned 32-bit).  ``start`` counts the ids of all documents before it."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = expand(_unpacked(row)).tobytes()
                lengths = np.array(row["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(lengths), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + ends - lengths),
                        pa.array(lengths),
                        pa.array([ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)], pa.binary()),
                    ],
                    names=["shard", "doc_id", "at", "n_tokens", "ids"],
                )

    table = spark.read.schema(BLOCK).parquet(path)
    sizes = table.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    rows = table.mapInArrow(documents, "shard int, doc_id long, at long, n_tokens long, ids binary")
    # One row per task of the write, so its size is bounded and the ids need not move.
    return rows.join(F.broadcast(offsets), "shard").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids")


def read_range(spark: SparkSession, path: str, shard: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of one shard, reading only the blocks that hold them."""
    blocks = spark.read.schema(BLOCK).parquet(path).where(
        (F.col("shard") == shard) & (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    )
    parts = [
        expand(_unpacked(row.asDict()), max(start - row.start, 0), min(stop - row.start, row.n_tokens))
        for row in blocks.orderBy("start").toLocalIterator()
    ]
    return np.concatenate(parts) if parts else np.empty(0, "<u4")


def ids_crc32(ids: bytes) -> int:
    """Unsigned CRC-32 of ids in their stored form."""
    return zlib.crc32(ids)
