"""Removal of long byte strings that occur more than once anywhere, by sorting suffixes.

Every window of ``window`` bytes is looked after by its anchor: the run of ``ANCHOR`` bytes in it with the
smallest hash.  Equal windows have equal anchors at the same distance, so only texts around anchors that
occur more than once are brought together, grouped by anchor.  There the text after each anchor and the
text before it, read backwards, are sorted.  Neighbours in the two orders tell how far the surroundings
of two anchors agree, and so which windows repeat.

Sorting is deep-shallow: a multikey quicksort orders the first bytes, and a blind trie orders each group
that still agrees after them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.words import mixed
from tagpulse.sources.tables import work_dir

ANCHOR = 64  # bytes in an anchor
SLICE = 1 << 20  # bytes hashed at once; below 2**24
_BASE = 0x9E3779B97F4A7C15


def rolling_hashes(data: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """64-bit hash of each run of ``length`` bytes, by the run's first byte."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    values = mixed(np.arange(1, 257, dtype=np.uint64) + np.uint64(seed * 256))
    sums = np.cumsum(values[data] * _powers(_BASE, len(data)), dtype=np.uint64)
    sums[length:] -= sums[:-length].copy()
    # Dividing by the power of its first byte makes a run's hash the same everywhere.
    return mixed(sums[length - 1 :] * _powers(pow(_BASE, -1, 2**64), len(data) - length + 1))


def _powers(base: int, count: int) -> np.ndarray:
    """The powers of an odd number modulo 2**64, from the zeroth."""
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def anchored(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of ``data`` (at most ``SLICE`` of them), its anchor's place; and all runs' hashes."""
    hashes = rolling_hashes(data, ANCHOR)
    # The place in the lower bits makes the first of equal runs the anchor.
    least = (hashes & np.uint64(2**64 - 2**24)) | np.arange(len(hashes), dtype=np.uint64)
    size, count = 1, window - ANCHOR + 1
    while size * 2 <= count:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < count:
        least = np.minimum(least[: len(least) - (count - size)], least[count - size :])
    return (least & np.uint64(2**24 - 1)).astype(np.int64), hashes


def blind_trie_order(strings: list[int], width: int) -> list[int]:
    """The order of equally long strings, given as big-endian integers of ``width`` bytes.

    An inner node is ``(place, children)`` and looks at one byte only; a leaf lists equal strings.
    """
    root: tuple | list = [0]
    for new in range(1, len(strings)):
        own = strings[new]
        # Down to any leaf, looking only at the branching bytes, then back up to where the strings part.
        node = root
        while type(node) is tuple:
            place, children = node
            node = children.get(own >> 8 * (width - 1 - place) & 255) or next(iter(children.values()))
        differing = own ^ strings[node[0]]
        if not differing:
            node.append(new)
            continue
        parting = width - 1 - (differing.bit_length() - 1) // 8
        shift = 8 * (width - 1 - parting)
        other = strings[node[0]] >> shift & 255
        above, node = None, root
        while type(node) is tuple and node[0] < parting:
            above, key = node[1], own >> 8 * (width - 1 - node[0]) & 255
            node = above[key]
        if type(node) is tuple and node[0] == parting:
            node[1][own >> shift & 255] = [new]
        else:
            inner = (parting, {other: node, own >> shift & 255: [new]})
            if above is None:
                root = inner
            else:
                above[key] = inner
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if type(node) is tuple:
            stack.extend(node[1][byte] for byte in sorted(node[1], reverse=True))
        else:
            order += node
    return order


def deep_shallow_order(rows: np.ndarray, shallow: int = 2, few: int = 12) -> np.ndarray:
    """The sorted order of the rows of a byte matrix, whose width is a multiple of eight.

    Eight bytes count as one character of the quicksort, which stops after ``shallow`` of them; what
    still agrees then, and groups of up to ``few`` rows, go to a blind trie.
    """
    characters = rows.view(">u8")
    order, stack = [], [(np.arange(len(rows)), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) <= 1:
            order.append(group)
        elif len(group) <= few or depth == shallow:
            strings = [int.from_bytes(row.tobytes(), "big") for row in rows[group]]
            order.append(group[blind_trie_order(strings, rows.shape[1])])
        else:
            keys = characters[group, depth].astype(np.uint64)
            pivot = np.sort(keys[:: max(1, len(keys) // 8)])[4]
            stack += [(group[keys > pivot], depth), (group[keys == pivot], depth + 1), (group[keys < pivot], depth)]
    return np.concatenate(order) if order else np.empty(0, np.int64)


def _agreeing(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's place in sorted order, and how many leading bytes the row at each place shares with the one before."""
    order = deep_shallow_order(rows)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    ordered = rows[order]
    differs = ordered[1:] != ordered[:-1]
    shared = np.where(differs.any(1), differs.argmax(1), rows.shape[1])
    return place, np.concatenate(([0], shared))


def repeated_windows(contexts: list[bytes], before: np.ndarray, count: np.ndarray, window: int) -> np.ndarray:
    """Which windows of each context occur in another one: a row of flags per context.

    A context holds the ``count`` windows that one anchor looks after; the anchor starts ``before`` bytes
    into the context.  Equal windows are only found around equal anchors.
    """
    reach = window - ANCHOR
    ahead, behind = (np.zeros((len(contexts), -(-n // 8) * 8), np.uint8) for n in (window, reach))
    for i, (context, at) in enumerate(zip(contexts, before.tolist(), strict=True)):
        data = np.frombuffer(context, np.uint8)
        ahead[i, : len(data) - at] = data[at:]
        behind[i, :at] = data[:at][::-1]
    (ahead_place, ahead_shared), (behind_place, behind_shared) = _agreeing(ahead), _agreeing(behind)
    repeated = np.zeros((len(contexts), reach + 1), bool)
    for distance in range(reach + 1):  # from a window's start to its anchor
        own = np.flatnonzero((distance <= before) & (distance > before - count))
        after = np.cumsum(ahead_shared < window - distance)[ahead_place[own]]
        key = np.cumsum(behind_shared < distance)[behind_place[own]] * (len(contexts) + 1) + after
        order = np.argsort(key)
        equal = key[order[1:]] == key[order[:-1]]
        same = own[np.union1d(order[1:][equal], order[:-1][equal])]
        repeated[same, before[same] - distance] = True
    return repeated


def anchor_ranges(texts: list[bytes], window: int) -> pa.Array:
    """For each text, its anchors, the first window that each looks after, their distance, and the number of windows."""
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(texts), np.uint8)
    number = np.repeat(np.arange(len(texts)), lengths)
    parts = [np.empty((5, 0), np.int64)]
    for begin in range(0, len(data) - window + 1, SLICE):
        part = data[begin : begin + SLICE + window - 1]
        anchor, hashes = anchored(part, window)
        owner = number[begin : begin + len(anchor)]
        anchor = np.where(owner == number[begin + window - 1 : begin + window - 1 + len(anchor)], anchor, -1)
        first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        last = np.append(first[1:], len(anchor)) - 1
        inside = anchor[first] >= 0
        first, last = first[inside], last[inside]
        place, owner = anchor[first], owner[first]
        parts.append(np.stack((owner, hashes[place].view(np.int64), first + begin - starts[owner], place - first, last - first + 1)))
    owner, hashes, first, before, count = np.concatenate(parts, 1)
    fields = [pa.array(hashes), *[pa.array(c.astype(np.int32)) for c in (first, before, count)]]
    rows = pa.StructArray.from_arrays(fields, names=["anchor", "first", "before", "count"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()), rows)


def shortened_texts(documents: DataFrame, window: int = 200, group_rows: int = 5000) -> DataFrame:
    """The distinct texts of ``documents(text)`` that lose bytes: ``text_md5``, ``n_removed``, ``spans`` and ``kept``.

    A byte of the UTF-8 text goes when a string of ``window`` bytes around it starts anywhere else too, in
    the same text or in another, also where the two overlap.  Strings are judged on the input, not on
    what is left, and never reach over the end of a text.  ``spans`` lists the maximal removed runs as
    ``(start, stop)``; ``kept`` holds the other bytes, which may cut a character in two.  Null texts are
    empty, and an empty table gives no rows.  An anchor with more than ``group_rows`` surroundings is not
    sorted in one task: each window around it is then settled by a 128-bit hash of its bytes.
    """
    spark = documents.sparkSession
    root = work_dir(spark, "repeated-bytes")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(root, name)
        df.write.parquet(path, compression="zstd")
        return spark.read.parquet(path)

    text = F.coalesce(documents["text"].cast("string"), F.lit(""))
    docs = documents.select(F.monotonically_increasing_id().alias("row"), F.md5(text).alias("text_md5"), text.cast("binary").alias("text"))

    def ranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column("text").to_pylist()
                columns = [part.column("row"), part.column("text_md5"), pa.array([len(t) for t in texts], pa.int64()), anchor_ranges(texts, window)]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "text_md5", "n_bytes", "ranges"])

    place = "anchor: bigint, first: int, before: int, count: int"
    marked = stored(docs.mapInArrow(ranged, f"row long, text_md5 string, n_bytes long, ranges array<struct<{place}>>"), "anchors")
    classes = marked.groupBy("text_md5").agg(F.min("row").alias("row"), F.max("n_bytes").alias("n_bytes"), F.count("*").alias("copies"))
    classes = stored(classes, "classes")
    anchors = marked.select("row", F.inline("ranges"))
    common = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    common = common.select("anchor", (F.col("n") > group_rows).alias("is_hot"))
    places = F.collect_list(F.struct("anchor", "first", "before", "count", "is_hot"))
    listed = anchors.join(common, "anchor").groupBy("row").agg(places.alias("ranges"))
    listed = listed.join(classes.select("row", "text_md5"), "row")
    texts = docs.groupBy("text_md5").agg(F.first("text").alias("text"))
    involved = stored(texts.join(listed, "text_md5"), "involved")
    # The anchors take about a third of the input's size, and no later step reads them.
    anchors_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(root, "anchors"))
    anchors_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(anchors_path, True)

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, ranges in zip(*[batch.column(c) for c in ("row", "text", "ranges")], strict=True):
                text, ranges = text.as_py(), ranges.values
                first, count = (ranges.field(c).to_numpy() for c in ("first", "count"))
                cut = [text[a:b] for a, b in zip(first.tolist(), (first + count + window - 1).tolist(), strict=True)]
                columns = [ranges.field("anchor"), pa.array(np.full(len(first), row.as_py())), *[ranges.field(c) for c in ("first", "before", "count")]]
                columns.append(pa.array(cut, pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "row", "first", "before", "count", "context"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches):
            before, count = (group[c].to_numpy() for c in ("before", "count"))
            repeated = repeated_windows(group["context"].to_pylist(), before, count, window)
            edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (at, start), (_, stop) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            first = group["first"].to_numpy()[at]
            columns = [group["row"].to_numpy()[at], (first + start).astype(np.int32), (first + stop - 1 + window).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "start", "stop"])

    usual = involved.select("row", "text", F.filter("ranges", lambda r: ~r["is_hot"]).alias("ranges")).where("size(ranges) > 0")
    around = usual.mapInArrow(surroundings, "anchor long, row long, first int, before int, count int, context binary")
    around = around.repartition("anchor").sortWithinPartitions("anchor")
    found = stored(around.mapInArrow(compared, "row long, start int, stop int"), "found")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, ranges in zip(*[batch.column(c) for c in ("row", "text", "ranges")], strict=True):
                data = np.frombuffer(text.as_py(), np.uint8)
                first, count = (ranges.values.field(c).to_numpy() for c in ("first", "count"))
                keys, starts = [], []
                for a, n in zip(first.tolist(), count.tolist(), strict=True):
                    part = data[a : a + n + window - 1]
                    keys.append(np.stack([rolling_hashes(part, window, seed) for seed in (1, 2)], 1))
                    starts.append(np.arange(a, a + n, dtype=np.int32))
                # One row for equal windows of a text, with the runs of bytes that they cover.
                keys, starts = np.concatenate(keys).view(np.int64), np.concatenate(starts)
                order = np.lexsort((starts, keys[:, 1], keys[:, 0]))
                keys, starts = keys[order], starts[order]
                new = np.concatenate(([True], (keys[1:] != keys[:-1]).any(1)))
                apart = np.flatnonzero(new | np.concatenate(([True], np.diff(starts) > window)))
                new = np.flatnonzero(new)
                stops = starts[np.append(apart[1:], len(starts)) - 1] + window
                runs = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in (starts[apart], stops)], names=["start", "stop"])
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(apart, np.append(new, len(starts))), pa.int32()), runs)
                columns = [pa.array(np.full(len(new), row.as_py())), pa.array(keys[new, 0]), pa.array(keys[new, 1])]
                columns += [pa.array(np.diff(np.append(new, len(starts)))), runs]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "key", "check", "places", "runs"])

    hot = involved.select("row", "text", F.filter("ranges", lambda r: r["is_hot"]).alias("ranges")).where("size(ranges) > 0")
    hot = stored(hot.mapInArrow(hashed, "row long, key long, check long, places long, runs array<struct<start: int, stop: int>>"), "hot")
    shared = hot.groupBy("key", "check").agg(F.count("*").alias("n")).where("n > 1")
    hot = hot.join(shared, ["key", "check"], "left").where("n > 1 OR places > 1").select("row", F.inline("runs"))
    found = found.unionByName(hot)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, spans in zip(*[batch.column(c) for c in ("text_md5", "text", "spans")], strict=True):
                data = np.frombuffer(text.as_py(), np.uint8)
                start, stop = (spans.values.field(c).to_numpy() for c in ("start", "stop"))
                depth = np.bincount(start, minlength=len(data) + 1) - np.bincount(stop, minlength=len(data) + 1)
                gone = np.cumsum(depth)[:-1] > 0
                edges = np.diff(np.pad(gone, 1).astype(np.int8))
                runs = zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist(), strict=True)
                rows.append((key.as_py(), int(gone.sum()), [{"start": a, "stop": b} for a, b in runs], data[~gone].tobytes()))
            kinds = [pa.string(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])), pa.binary()]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["text_md5", "n_removed", "spans", "kept"])

    # A text that comes up more than once goes whole.
    whole = classes.where((F.col("copies") > 1) & (F.col("n_bytes") >= window))
    spans = found.groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans")).join(whole.select("row"), "row", "left_anti")
    shorter = involved.select("row", "text_md5", "text").join(spans, "row").select("text_md5", "text", "spans")
    shorter = shorter.mapInArrow(cut, "text_md5 string, n_removed long, spans array<struct<start: int, stop: int>>, kept binary")
    all_of_it = F.array(F.struct(F.lit(0).alias("start"), F.col("n_bytes").cast("int").alias("stop")))
    whole = whole.select("text_md5", F.col("n_bytes").alias("n_removed"), all_of_it.alias("spans"), F.lit(b"").alias("kept"))
    return stored(shorter.unionByName(whole), "shortened")


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows, from batches sorted by ``anchor``, that part only between anchors."""
    held, size = [], 0
    for batch in batches:
        keys = batch.column("anchor").to_numpy()
        start = 0
        for cut in (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist() if size + len(keys) >= rows else ():
            if size + cut - start >= rows:
                yield pa.Table.from_batches([*held, batch.slice(start, cut - start)])
                held, size, start = [], 0, cut
        held.append(batch.slice(start))
        size += len(keys) - start
    if size:
        yield pa.Table.from_batches(held)
