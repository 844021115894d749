"""Alignment of two tokenizers' ids over the same texts, and how often ids are linked corpus-wide.

Each tokenizer gives the byte positions at which its tokens end.  Positions where both end cut a text
into groups, and within a group the tokens whose bytes overlap are linked.  No token of either
tokenizer reaches over the start of white space, so each distinct piece between such starts is
aligned once per worker, and texts are put together from aligned pieces.  The same holds for a stop
after a plain word.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.sources.tables import work_dir

# White space as the byte-level tokenizer's split pattern sees it.
_BLANK = r"[^\S\x1c-\x1f]"
_REST = rf"(?:[\S\x1c-\x1f]++|[^\S \n\x1c-\x1f]{_BLANK}*+)*+"
# A blank or line end with the white space after it, then everything up to the next such start; a stop
# right after a plain word starts a piece of its own.
_PIECES = re.compile(rf"[ \n]{_BLANK}*+(?:[A-Za-z]++(?:(?=[.,;:?!])|{_REST})|{_REST})|(?<=[A-Za-z])[.,;:?!]{_REST}")
# Stands between pieces that are encoded together.  No piece holds it, as a line end after a letter starts a new one.
_BETWEEN = "a\na"
# The split pattern of byte-level vocabularies of this kind.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token numbers of both sides whose bytes overlap, in order, and whether both tokens end together there.

    Both arrays hold the rising positions at which tokens end, and end at the same position.
    """
    sides = np.zeros(a_ends[-1] + 1, np.int8)
    sides[a_ends] = 1
    sides[b_ends] += 2
    sides = sides[sides > 0]
    a, b = sides & 1, sides >> 1
    return np.cumsum(a, dtype=np.int64) - a, np.cumsum(b, dtype=np.int64) - b, sides == 3


def _digits(n: int) -> np.ndarray:
    """The decimal digits of the numbers below ``n`` as rows of bytes, with zero bytes after them."""
    texts = np.arange(n).astype(f"S{len(str(n))}")
    return texts.view(np.uint8).reshape(n, -1)


def _byte_letters() -> dict[str, int]:
    """The printable letters that a byte-level vocabulary writes bytes as: itself, or one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class PieceAlignments(dict):
    """Piece of text to ``(groups, links, n_a, n_b, n_groups)``, or None where a tokenizer changes its bytes.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``; ``links`` holds ``a * 2**32 + b`` for each linked pair.  The
    table fills itself and starts afresh at ``limit`` pieces.
    """

    def __init__(self, byte_level: str, sentence_piece: str, limit: int = 500_000):
        super().__init__()
        self.limit = limit
        with open(byte_level, encoding="utf-8") as file:
            vocabulary = json.load(file)
        self.b = sentencepiece.SentencePieceProcessor(model_file=sentence_piece)
        letters = _byte_letters()
        special = {token["content"] for token in vocabulary["added_tokens"]}
        # Ids rise in the order of merging, so they serve as ranks.
        ranks = {bytes(map(letters.get, t)): i for t, i in vocabulary["model"]["vocab"].items() if t not in special}
        self.between = max(ranks.values()) + 1
        self.a = tiktoken.Encoding(byte_level, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_BETWEEN: self.between})
        self.a_bytes = [b""] * self.between
        for token, i in ranks.items():
            self.a_bytes[i] = token
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]
        if any("\n" in name or "▁" in name.lstrip("▁") or re.search("[A-Za-z][.,;:?!]", name) for name in names):
            raise ValueError("the second vocabulary has pieces that reach over the start of white space or a stop")
        self.a_sizes, self.b_sizes = (np.array([len(token) for token in side]) for side in (self.a_bytes, self.b_bytes))
        self.digits = _digits(max(len(self.a_bytes), len(self.b_bytes)))

    def add(self, pieces: list[str]) -> None:
        """Align pieces that the table lacks, all in one go."""
        a = np.array(self.a.encode(_BETWEEN.join(pieces), allowed_special="all"), np.int64)
        a_stops = np.append(np.flatnonzero(a == self.between), len(a)) - np.arange(len(pieces))
        a = a[a != self.between]
        # After a line end, which never joins other characters, a piece is read as inside a text.
        ids_b = [ids[2:] for ids in self.b.encode(["\n" + piece for piece in pieces], num_threads=1)]
        b = np.array([i for ids in ids_b for i in ids], np.int64)
        b_stops = np.cumsum([len(ids) for ids in ids_b])

        whole = "".join(pieces).encode()
        if not all(b"".join([names[i] for i in ids.tolist()]) == whole for names, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            kept = []
            for piece, a1, a2, ids in zip(pieces, [0, *a_stops], a_stops, ids_b, strict=False):
                if b"".join([self.a_bytes[i] for i in a[a1:a2]]) == b"".join([self.b_bytes[i] for i in ids]) == piece.encode():
                    kept.append(piece)
                else:
                    self[piece] = None
            if kept:
                self.add(kept)
            return

        link_a, link_b, cut = align(np.cumsum(self.a_sizes[a]) - 1, np.cumsum(self.b_sizes[b]) - 1)
        links = ((a[link_a] << 32) + b[link_b]).tobytes()
        last_a, last_b = link_a[cut], link_b[cut]
        # Each group lists its ids of the first side, then those of the second.
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        at_a = np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)
        at_b = np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)
        listed = np.zeros((len(a) + len(b), self.digits.shape[1] + 1), np.uint8)
        listed[at_a, :-1], listed[at_b, :-1] = self.digits[a], self.digits[b]
        listed[:, -1] = ord(",")
        listed[at_a[last_a], -1], listed[at_b[last_b], -1] = ord("|"), ord(";")
        written = np.cumsum(np.count_nonzero(listed, axis=1))
        groups = listed[listed > 0].tobytes().decode("ascii")

        n_groups = np.searchsorted(last_a, a_stops)
        stops = (written[a_stops + b_stops - 1], (a_stops + b_stops - n_groups) * 8, a_stops, b_stops, n_groups)
        g1 = l1 = a1 = b1 = n1 = 0
        for piece, g2, l2, a2, b2, n2 in zip(pieces, *(s.tolist() for s in stops), strict=True):
            self[piece] = groups[g1 : g2 - 1], links[l1:l2], a2 - a1, b2 - b1, n2 - n1
            g1, l1, a1, b1, n1 = g2, l2, a2, b2, n2

    def texts(self, texts: list[str | None]) -> Iterator[tuple[str, bytes, int, int, int]]:
        """The alignment of each whole text after one blank; nothing for null, empty and changed texts."""
        texts = [_PIECES.findall(f" {text}") if text else [] for text in texts]
        if len(self) >= self.limit:
            self.clear()
        if new := list(set().union(*texts).difference(self)):
            self.add(new)
        for pieces in texts:
            found = list(map(self.__getitem__, pieces))
            if not found or None in found:
                yield "", b"", 0, 0, 0
            else:
                groups, links, n_a, n_b, n_groups = zip(*found, strict=True)
                yield ";".join(groups), b"".join(links), sum(n_a), sum(n_b), sum(n_groups)
        for piece in new:
            if len(piece) > 64:  # rarely met again
                del self[piece]

    def portions(self, texts: pa.Array, characters: int = 1_000_000) -> Iterator[tuple[str, bytes, int, int, int]]:
        """The same over any number of texts, about so many ``characters`` at a time: new pieces cost less together."""
        held, size = [], 0
        for text in texts:
            held.append(text.as_py())
            size += len(held[-1] or "")
            if size >= characters:
                yield from self.texts(held)
                held, size = [], 0
        yield from self.texts(held)


@lru_cache(maxsize=2)
def piece_alignments(byte_level: str, sentence_piece: str) -> PieceAlignments:
    """This worker's table for two tokenizer files."""
    return PieceAlignments(byte_level, sentence_piece)


_DOCUMENT = {
    **dict.fromkeys(("doc_id", "n_a", "n_b", "n_groups", "n_links"), pa.int64()),
    "groups_sha256": pa.string(),
    **dict.fromkeys(("pairs", "uses"), pa.list_(pa.int32())),
}


def align_documents(documents: DataFrame, byte_level: str, sentence_piece: str, block_links: int = 1_000_000) -> DataFrame:
    """How the tokens of two vocabularies fall together in each row of ``documents(doc_id, text)``.

    ``byte_level`` and ``sentence_piece`` are the vocabulary files.  Returns ``doc_id``, the counts ``n_a``,
    ``n_b``, ``n_groups`` and ``n_links``, ``n_best`` (links whose id pair is linked as often as any of its
    second id), ``count_sum`` (over links, how often their id pair is linked) and ``groups_sha256``.  Null and empty
    texts, and those that a tokenizer doesn't reproduce byte for byte, have zeros and an empty digest.
    Rows with repeated or null ids each give a row.  Documents are held in blocks of about
    ``block_links`` links, and only a block's distinct pairs are counted and looked up.
    """
    spark = documents.sparkSession
    root = work_dir(spark, "alignment")
    fields = pa.schema({"block": pa.int64(), "place": pa.int32(), "pair": pa.int64(), "n": pa.int64(), **_DOCUMENT})

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(root, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    def block(rows: list[tuple], links: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """A row for each distinct pair of the block, then one for each document, so that no row grows with the block."""
        pairs, place, counts = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
        documents, start = [], 0
        for row, own in zip(rows, links, strict=True):
            used, uses = np.unique(place[start : start + len(own)], return_counts=True)
            documents.append((*row, used.astype(np.int32), uses.astype(np.int32)))
            start += len(own)
        name = uuid.uuid4().int >> 65
        listed = {"place": np.arange(len(pairs), dtype=np.int32), "pair": pairs, "n": counts}
        for columns in (listed, dict(zip(_DOCUMENT, zip(*documents, strict=True), strict=True))):
            size = len(next(iter(columns.values())))
            columns["block"] = np.full(size, name)
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in fields], schema=fields)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_alignments(byte_level, sentence_piece)
        rows, links, size = [], [], 0
        for batch in batches:
            for doc_id, (groups, linked, n_a, n_b, n_groups) in zip(batch.column("doc_id").to_pylist(), table.portions(batch.column("text")), strict=True):
                digest = sha256(groups.encode()).hexdigest() if groups else ""
                rows.append((doc_id, n_a, n_b, n_groups, len(linked) // 8, digest))
                links.append(np.frombuffer(linked, np.int64))
                size += len(links[-1]) + 1
                if size >= block_links:
                    yield from block(rows, links)
                    rows, links, size = [], [], 0
        if rows:
            yield from block(rows, links)

    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = "n_a long, n_b long, n_groups long, n_links long"
    schema = f"block long, place int, pair long, n long, doc_id long, {counts}, groups_sha256 string, pairs array<int>, uses array<int>"
    blocks = stored(docs.mapInArrow(aligned, schema), "blocks")

    listed = blocks.where("place IS NOT NULL").select("block", "place", "pair", "n")
    totals = stored(listed.groupBy("pair").agg(F.sum("n").alias("n")), "totals")
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    totals = totals.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(second)))
    known = listed.drop("n").join(totals, "pair").drop("pair")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, values = None, [], []
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            cuts = np.flatnonzero(np.concatenate(([True], blocks[1:] != blocks[:-1], [True]))) if len(blocks) else []
            for start, stop in pairwise(cuts):
                if blocks[start] != block:
                    block, held, values = blocks[start], [], []
                part = batch.slice(start, stop - start)
                # The pairs of a block come first, in order of their places.
                n_pairs = len(part) - part.column("place").null_count
                if n_pairs:
                    held.append([part.column(c).slice(0, n_pairs).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("best", "n")])
                rows = part.slice(n_pairs)
                if not len(rows):
                    continue
                if not values:
                    values = [np.concatenate(v) for v in zip(*held, strict=True)] or [np.empty(0, np.int64)] * 2
                pairs, uses = rows.column("pairs"), rows.column("uses").flatten().to_numpy()
                ends = pairs.offsets.to_numpy() - pairs.offsets[0].as_py()
                pairs = pairs.flatten().to_numpy()
                sums = [np.concatenate(([0], np.cumsum(uses * v[pairs]))) for v in values]
                n_best, count_sum = (pa.array((s[ends[1:]] - s[ends[:-1]]).astype(np.int64)) for s in sums)
                own = [rows.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
                names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
                yield pa.RecordBatch.from_arrays([*own, n_best, count_sum, rows.column("groups_sha256")], names=names)

    aligned_rows = blocks.where("place IS NULL").select("block", "place", *_DOCUMENT)
    joined = aligned_rows.unionByName(known, allowMissingColumns=True).repartition("block")
    joined = joined.sortWithinPartitions("block", F.col("place").asc_nulls_last())
    return joined.mapInArrow(summed, f"doc_id long, {counts}, n_best long, count_sum long, groups_sha256 string")
