"""Removal of long passages that an earlier document already holds, by suffix automata.

The first document with a passage is its reference.  A suffix automaton over the reference's shared
passages travels only to the tasks that read documents holding them, because one over all references
would grow with the corpus.  There each document is streamed through it word by word; wherever
the matching length reaches the limit, the matched words go.

Hashes find out which documents must meet which reference: first of sampled short runs of words,
then, where those repeat, of every window.  The words themselves are compared by the automata.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.columns import ROW, nest
from tagpulse.llm.words import run_hashes, word_hashes, words
from tagpulse.sources.tables import work_dir

ANCHOR = 8  # words in a sampled run


class SuffixAutomaton:
    """All substrings of the word sequences added so far."""

    def __init__(self):
        self.next: list[dict[str, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, sequence: list[str]) -> None:
        last = 0
        for word in sequence:
            last = self._extend(last, word)

    def _extend(self, last: int, word: str) -> int:
        follow, link, length = self.next, self.link, self.length
        if word in follow[last]:
            state = follow[last][word]
            return state if length[state] == length[last] + 1 else self._split(last, word, state)
        new = len(follow)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at >= 0:
            state = follow[at][word]
            link[new] = state if length[state] == length[at] + 1 else self._split(at, word, state)
        return new

    def _split(self, at: int, word: str, state: int) -> int:
        copy = len(self.next)
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(self.length[at] + 1)
        self.link[state] = copy
        while at >= 0 and self.next[at].get(word) == state:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def matching_lengths(self, sequence: list[str]) -> Iterator[int]:
        """For each word, how many words ending there occur in an added sequence."""
        follow, link, length = self.next, self.link, self.length
        at = matched = 0
        for word in sequence:
            while at and word not in follow[at]:
                at = link[at]
                matched = length[at]
            if word in follow[at]:
                at = follow[at][word]
                matched += 1
            yield matched


def covered(lengths: Iterator[int], window: int) -> list[tuple[int, int]]:
    """Maximal spans of words that lie in a match of at least ``window`` words."""
    spans: list[list[int]] = []
    for end, matched in enumerate(lengths, 1):
        if matched >= window:
            if spans and end - window <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - window, end])
    return [(a, b) for a, b in spans]


def _anchor_runs(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The smallest run hash within each window, with the first and last window of each run of equal ones.

    Equal windows have equal anchors, wherever they stand.
    """
    short = run_hashes(hashes, ANCHOR)
    least = np.lib.stride_tricks.sliding_window_view(short, window - ANCHOR + 1).min(1)
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    return least[first].view(np.int64), first, np.append(first[1:], len(least)) - 1


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """``documents(doc_id, text, ...)`` with repeated passages cut from ``text``; all other columns stay.

    See ``shortened_documents`` for what goes.  A text that loses words keeps the others joined by
    single spaces; one that loses none is left exactly as it is.
    """
    cut = shortened_documents(documents, window).select(F.col("doc_id").alias("cut_id"), "text_md5", "kept")
    rows = nest(documents, own_id=documents["doc_id"].cast("long"), md5=F.md5(documents["text"].cast("string")))
    joined = rows.join(cut, (rows["own_id"] == cut["cut_id"]) & (rows["md5"] == cut["text_md5"]), "left")
    text = F.coalesce("kept", F.col(ROW)["text"])
    return joined.select(*[text.alias(c) if c == "text" else F.col(ROW)[c].alias(c) for c in documents.columns])


def shortened_documents(documents: DataFrame, window: int = 50, group_rows: int = 2000) -> DataFrame:
    """The documents of ``documents(doc_id, text)`` that lose words: ``doc_id``, ``text_md5``, ``n_removed`` and ``kept``.

    A word goes when a window of ``window`` consecutive words around it also starts in a document
    with a smaller ``doc_id``.  Windows are judged on the input, not on what is left.  ``kept`` joins
    the remaining words by single spaces.  Null and empty texts have no words, rows without an id
    take no part, and an empty table gives no rows.  An id names one document: rows that repeat it
    never remove each other's words.
    """
    spark = documents.sparkSession
    root = work_dir(spark, "passages")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(root, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = docs.where("doc_id IS NOT NULL")
    # An exact copy loses every word or, below the window, none; only first copies are searched.
    texts = known.select("doc_id", F.md5("text").alias("text_md5"), F.size(words(F.col("text"))).cast("long").alias("n_removed"))
    first = texts.groupBy("text_md5").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = stored(texts.join(first, "text_md5").where("doc_id > first").select("doc_id", "text_md5", "n_removed").distinct(), "copies")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("words")
            flat, ends = column.flatten().to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            parts = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), ends[:-1] - ends[0], ends[1:] - ends[0], strict=True):
                if b - a >= window:
                    anchor, low, high = _anchor_runs(flat[a:b], window)
                    parts.append((anchor, np.full(len(anchor), doc_id), low, high))
            if parts:
                columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "doc_id", "low", "high"])

    hashed = known.select("doc_id", word_hashes(F.col("text")).alias("words"))
    runs = stored(hashed.mapInArrow(anchors, "anchor long, doc_id long, low long, high long"), "anchors")
    runs = runs.join(copies, "doc_id", "left_anti")
    shared = runs.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    ranges = runs.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    # The texts that may repeat something, kept for the later steps.
    involved = stored(known.join(ranges, "doc_id"), "involved")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, row, ranges in zip(*[batch.column(c) for c in ("doc_id", "words", "ranges")], strict=True):
                keys = run_hashes(row.values.to_numpy(zero_copy_only=False), window).view(np.int64)
                at = np.unique(np.concatenate([np.arange(r["low"], r["high"] + 1) for r in ranges.as_py()]))
                at = at[at < len(keys)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at]), pa.array(np.full(len(at), doc_id.as_py())), pa.array(at.astype(np.int32))], names=["key", "doc_id", "at"]
                )

    places = involved.select("doc_id", word_hashes(F.col("text")).alias("words"), "ranges")
    places = places.mapInArrow(windows, "key long, doc_id long, at int")
    owners = places.groupBy("key").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last").drop("last")
    # A reference's own windows are listed too: they make up its automaton.
    listed = places.join(owners, "key").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("at", "owner"))).alias("windows"))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, listed in zip(*[batch.column(c) for c in ("doc_id", "words", "windows")], strict=True):
                text, windows = text.as_py(), listed.values
                at, owner = (windows.field(c).to_numpy() for c in ("at", "owner"))
                starts = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (np.diff(owner) != 0))))
                for a, b in zip(starts.tolist(), [*(starts[1:] - 1).tolist(), len(at) - 1], strict=True):
                    rows.append((int(owner[a]), doc_id.as_py(), int(at[a]), " ".join(text[at[a] : at[b] + window])))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["owner", "doc_id", "at", "span"])

    text_words = involved.select("doc_id", words(F.col("text")).alias("words"))
    passages = text_words.join(listed, "doc_id").mapInArrow(spans, "owner long, doc_id long, at int, span string")
    passages = stored(passages, "spans")
    # A reference that very many documents repeat is handed to several groups of them.
    sizes = passages.groupBy("owner").agg(F.ceil(F.count("*") / group_rows).cast("int").alias("groups"))
    dealt = passages.join(sizes, "owner")
    own = F.sequence(F.lit(0), F.col("groups") - 1)
    other = F.array(F.pmod(F.xxhash64("doc_id"), F.col("groups")).cast("int"))
    dealt = dealt.withColumn("group", F.explode(F.when(F.col("doc_id") == F.col("owner"), own).otherwise(other)))
    dealt = dealt.select("owner", "group", "doc_id", "at", "span").repartition("owner", "group").sortWithinPartitions("owner", "group", "doc_id", "at")

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, automaton = None, SuffixAutomaton()
        for batch in batches:
            rows = []
            for owner, part, doc_id, at, span in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if group != (owner, part):
                    group, automaton = (owner, part), SuffixAutomaton()
                if doc_id == owner:  # the smallest id of its group, so its passages come first
                    automaton.add(span.split(" "))
                else:
                    lengths = automaton.matching_lengths(span.split(" "))
                    rows += [(doc_id, at + a, at + b) for a, b in covered(lengths, window)]
            columns = list(zip(*rows, strict=True)) or [()] * 3
            kinds = (pa.int64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "low", "high"])

    found = dealt.mapInArrow(matched, "doc_id long, low int, high int")
    removed = found.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("removed"))

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_removed, kept = [], []
            for text, spans in zip(batch.column("words"), batch.column("removed"), strict=True):
                text = np.array(text.as_py(), dtype=object)
                gone = np.zeros(len(text), bool)
                for span in spans.as_py():
                    gone[span["low"] : span["high"]] = True
                n_removed.append(int(gone.sum()))
                kept.append(" ".join(text[~gone]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_md5"), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "text_md5", "n_removed", "kept"],
            )

    cut = involved.select("doc_id", F.md5("text").alias("text_md5"), words(F.col("text")).alias("words")).join(removed, "doc_id")
    cut = cut.mapInArrow(rest, "doc_id long, text_md5 string, n_removed long, kept string").dropDuplicates(["doc_id", "text_md5"])
    whole = copies.where(F.col("n_removed") >= window).withColumn("kept", F.lit(""))
    return stored(cut.where("n_removed > 0").unionByName(whole), "shortened")
