"""Near-duplicate documents through ProbMinHash signatures of weighted word shingles.

A shingle of weight ``w`` arrives at random registers as a Poisson process of rate ``w``, and each
register keeps the shingle that came first.  Two documents agree in a register with a probability
equal to their probability Jaccard similarity.  Documents that agree in all registers of a band are
compared exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.columns import nest, unnest
from tagpulse.llm.components import connected_components
from tagpulse.llm.listed_ids import possibly_listed, without_listed
from tagpulse.llm.words import mixed, run_hashes, word_hashes
from tagpulse.sources.tables import work_dir


def shingles(hashes: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words and their counts; a shorter text is one run."""
    runs = run_hashes(hashes, min(size, len(hashes))) if len(hashes) else np.empty(0, np.uint64)
    return np.unique(runs, return_counts=True)


def signatures(documents: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """One row of ``registers`` shingle hashes per document, each of which has at least one shingle.

    All documents are advanced together, one arrival of every shingle at a time.  A shingle stops
    once its next arrival comes later than the last first arrival of its document's registers.
    """
    item = np.concatenate([s for s, _ in documents])
    rate = np.concatenate([n for _, n in documents]).astype(np.float64)
    base = np.repeat(np.arange(len(documents)) * registers, [len(s) for s, _ in documents])
    earliest = np.full(len(documents) * registers, np.inf)
    winner = np.zeros(len(earliest), np.uint64)
    time = np.zeros(len(item))
    arrival, check = 0, 1
    while len(item):
        arrival += 1
        draw = mixed(item + np.uint64(arrival * 0x9E3779B97F4A7C15 % 2**64))
        time -= np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / rate
        register = base + (mixed(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        winner[register[won]] = item[won]
        if arrival >= check:
            check = arrival + max(1, arrival // 8)
            latest = earliest.reshape(-1, registers).max(1)
            going = time < latest[base // registers]
            item, rate, base, time = item[going], rate[going], base[going], time[going]
    return winner.reshape(-1, registers)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted shingle sets.

    It is the sum over shared shingles d of 1 / sum over all e of max(a_e / a_d, b_e / b_d); for equal
    weights this is the plain Jaccard similarity.
    """
    _, left, right = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(left):
        return 0.0
    x, y = a[1][left].astype(float), b[1][right].astype(float)
    only_a, only_b = a[1].sum() - x.sum(), b[1].sum() - y.sum()
    order = np.argsort(y / x, kind="stable")
    x, y = x[order], y[order]
    ratio = y / x
    # Shingles up to d's ratio count by their weight in a, later ones by their weight in b.
    upto = np.searchsorted(ratio, ratio, "right")
    from_a = np.concatenate(([0.0], np.cumsum(x)))[upto] + only_a
    from_b = y.sum() - np.concatenate(([0.0], np.cumsum(y)))[upto] + only_b
    return float((1 / (from_a / x + from_b / y)).sum())


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one ``bucket`` after the other, from batches sorted by it."""
    held, bucket = [], None
    for batch in batches:
        keys = batch.column("bucket").to_numpy()
        cuts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True]))) if len(keys) else []
        for start, stop in pairwise(cuts):
            if held and keys[start] != bucket:
                yield pa.Table.from_batches(held)
                held = []
            bucket = keys[start]
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    bands: int = 40,
    rows: int = 8,
    group_rows: int = 1000,
    group_words: int = 4_000_000,
) -> DataFrame:
    """``doc_id``, ``text_md5`` and ``group_id`` for every row of ``documents(doc_id, text)``.

    Documents are linked when the similarity of their weighted five-word shingles is at least
    ``threshold``; ``group_id`` is the smallest id that links reach.  Equal texts always share a
    group.  With the default bands a pair at a similarity of 0.8 meets with 99.9 % probability, a
    closer one more surely; every pair that meets is settled exactly.  A text without words is
    alone, as is a row without an id, whose group is null.  ``group_rows`` and ``group_words`` bound
    what one task holds of a crowded bucket; more is dealt out over several tasks.
    """
    spark = documents.sparkSession
    root = work_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(root, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs = docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text_md5"), "text")

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingles(row.values.to_numpy(zero_copy_only=False)) for row in part.column("words")]
                full = [i for i, s in enumerate(sets) if len(s[0])]
                if full:
                    found = signatures([sets[i] for i in full], bands * rows)
                    keys = [run_hashes(found[:, b * rows : (b + 1) * rows].ravel(), rows)[::rows] for b in range(bands)]
                    keys = np.stack(keys, 1).view(np.int64)
                    part = part.take(pa.array(full))
                    columns = [part.column("doc_id"), part.column("text_md5"), pa.array(list(keys), pa.list_(pa.int64()))]
                    packed = zip((found >> np.uint64(56)).astype(np.uint8), keys.astype("<i4"), strict=True)
                    columns.append(pa.array([r.tobytes() + k.tobytes() for r, k in packed], pa.binary()))
                    columns.append(pa.array([int(sets[i][1].sum()) for i in full], pa.int64()))
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_md5", "bands", "signature", "n_shingles"])

    hashed = docs.where("doc_id IS NOT NULL").select("doc_id", "text_md5", word_hashes(F.col("text")).alias("words"))
    table = stored(hashed.mapInArrow(signed, "doc_id long, text_md5 string, bands array<long>, signature binary, n_shingles long"), "signatures")
    # One document stands for all with its text.
    classes = stored(table.groupBy("text_md5").agg(F.min("doc_id").alias("first")), "texts")

    def first_of_each(rows: DataFrame) -> DataFrame:
        return rows.join(classes.select("text_md5", F.col("first").alias("doc_id")), ["text_md5", "doc_id"])

    firsts = first_of_each(table.select("doc_id", "text_md5", "bands", "n_shingles")).dropDuplicates(["text_md5"])
    buckets = firsts.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    bucket = Window.partitionBy("band", "key")
    buckets = buckets.withColumn("leader", F.min("doc_id").over(bucket)).withColumn("last", F.max("doc_id").over(bucket))
    members = stored(buckets.where("leader < last").drop("last"), "buckets")
    # Most documents meet no other, so their signatures and texts stay where they are.
    known = first_of_each(possibly_listed(table, "doc_id", members.select("doc_id"))).dropDuplicates(["text_md5"])
    known = stored(known.select("doc_id", "signature"), "known")
    texts = first_of_each(possibly_listed(docs, "doc_id", members.select("doc_id")))
    texts = stored(texts.select("doc_id", "text").dropDuplicates(["doc_id"]), "known-texts")

    def verified(near: DataFrame, name: str) -> DataFrame:
        """Of the stored ``near(doc_id, leader)``, the pairs whose texts are similar enough."""
        # Each leader's text comes first in its group and is held while the others pass by.
        sizes = near.groupBy("leader").agg(F.ceil(F.count("*") / group_rows).cast("int").alias("groups"))
        own = sizes.select("leader", F.col("leader").alias("doc_id"), F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"))
        dealt = near.join(sizes, "leader").select("leader", "doc_id", F.pmod(F.xxhash64("doc_id"), "groups").cast("int").alias("group"))
        read = dealt.unionByName(own).join(texts, "doc_id")
        read = read.withColumn("is_member", F.col("doc_id") != F.col("leader"))
        read = read.repartition("leader", "group").sortWithinPartitions("leader", "group", "is_member")
        return stored(read.select("leader", "group", "doc_id", word_hashes(F.col("text")).alias("words")).mapInArrow(compared, "a long, b long"), name)

    registers = bands * rows
    # Seven standard deviations below the threshold: an estimate that no similar pair falls under.
    least = threshold - 7 * (threshold * (1 - threshold) / registers) ** 0.5

    def unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Short forms of the registers and band keys, one row per document."""
        packed = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, registers + 4 * bands)
        return packed[:, :registers], packed[:, registers:].view("<i4")

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (unpacked(batch.column(c))[0] for c in ("doc_id_signature", "leader_signature"))
            close = pa.array((left == right).mean(1) >= least)
            yield batch.select(["doc_id", "leader"]).filter(close)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, held = None, None
        for batch in batches:
            found = []
            for key, doc_id, row in zip(*[batch.column(c) for c in ("leader", "doc_id", "words")], strict=True):
                key, doc_id = key.as_py(), doc_id.as_py()
                own = shingles(row.values.to_numpy(zero_copy_only=False))
                if key == doc_id:
                    leader, held = key, own
                elif leader == key and similarity(own, held) >= threshold:
                    found.append((doc_id, key))
            columns = list(zip(*found, strict=True)) or [(), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])

    # First each document meets the smallest of each bucket, so a group of copies costs one comparison each.
    pairs = members.where("doc_id <> leader").select("doc_id", "leader").distinct()
    sides = [known.select(F.col("doc_id").alias(c), F.col("signature").alias(f"{c}_signature")) for c in ("doc_id", "leader")]
    near = pairs.join(sides[0], "doc_id").join(sides[1], "leader").mapInArrow(promising, "doc_id long, leader long")
    links = verified(stored(near, "near"), "links")

    # Then those that buckets still hold in separate groups meet within tasks.
    def apart(groups: DataFrame, name: str) -> DataFrame:
        """Documents beside others of their buckets that are in other components, one ``bucket`` per task's share.

        Buckets with the same largest component hold much the same documents, so they are joined into
        one block, where each document stands once, unless that would send more rows than the buckets
        do.  Crowded blocks are dealt out in pairs of parts.
        """
        placed = members.join(groups.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
        placed = placed.where("doc_id <> leader").withColumn("component", F.coalesce("component", "doc_id"))
        placed = stored(placed.drop("leader"), f"{name}-placed")
        load = F.ceil(F.greatest(F.count("*") / group_rows, F.sum("n_shingles") / group_words)).cast("int")
        shares = placed.groupBy("band", "key", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("words"))
        several = shares.groupBy("band", "key").agg(
            F.max_by("component", F.struct("n", "component")).alias("largest"),
            (F.sum("n") * F.ceil(F.greatest(F.sum("n") / group_rows, F.sum("words") / group_words))).alias("rows_apart"),
            F.count("*").alias("components"),
        )
        several = several.where("components > 1").drop("components")
        once = placed.join(several.drop("rows_apart"), ["band", "key"]).groupBy("largest", "doc_id", "component", "n_shingles")
        once = stored(once.agg(F.collect_list(F.struct("band", "key")).alias("met")), f"{name}-met")
        joined = once.groupBy("largest").agg((F.count("*") * load).alias("rows_joined"))
        joined = joined.join(several.groupBy("largest").agg(F.sum("rows_apart").alias("rows_apart")), "largest")
        once = once.join(joined.select("largest", (F.col("rows_joined") <= F.col("rows_apart")).alias("is_joined")), "largest")
        whole = F.array(F.struct(F.xxhash64("largest").alias("block"), F.col("met.band").alias("bands")))
        single = F.transform("met", lambda m: F.struct(F.xxhash64(m["band"], m["key"]).alias("block"), F.array(m["band"]).alias("bands")))
        rest = once.select("doc_id", "component", "n_shingles", F.inline(F.when(F.col("is_joined"), whole).otherwise(single)))
        rest = stored(rest, f"{name}-blocks")
        rest = rest.join(rest.groupBy("block").agg(load.alias("parts")), "block")
        rest = rest.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int")).join(known, "doc_id")
        rest = rest.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        rest = rest.withColumn("bucket", F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other")))
        rest = rest.select("bucket", "part", "bands", "doc_id", "component", "signature")
        return rest.repartition("bucket").sortWithinPartitions("bucket")

    def candidates(bucket: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """A row, rows of other components that may be similar, closest first, and which of those are in the largest component.

        A pair comes up only where the first band that it shares was dealt, and rows of one part only
        where that part is alone.
        """
        components, part = bucket["component"].to_numpy(), bucket["part"].to_numpy()
        registered, keys = unpacked(bucket["signature"])
        dealt = np.zeros((bucket.num_rows, bands), bool)
        for row, some in zip(dealt, bucket["bands"].to_pylist(), strict=True):
            row[some] = True
        names, sizes = np.unique(components, return_counts=True)
        in_largest = components == names[sizes.argmax()]
        across = part.min() != part.max()
        # Members of the largest component are already linked, so only the others look around.
        for i in np.flatnonzero(~in_largest).tolist():
            met = (components != components[i]) & (in_largest | (np.arange(len(components)) < i))
            others = np.flatnonzero(met & (part != part[i]) if across else met)
            same = keys[others] == keys[i]
            others = others[same.any(1) & dealt[i, same.argmax(1)]]
            shared = (registered[others] == registered[i]).mean(1)
            others = others[np.argsort(-shared, kind="stable")][: np.count_nonzero(shared >= least)]
            if len(others):
                yield i, others, in_largest[others]

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _buckets(batches):
            ids = bucket["doc_id"].to_numpy()
            pairs = [(ids[i], ids[o[side][0]]) for i, o, large in candidates(bucket) for side in (large, ~large) if side.any()]
            if pairs:
                ends = np.array(pairs)
                yield pa.RecordBatch.from_arrays([pa.array(ends.max(1)), pa.array(ends.min(1))], names=["doc_id", "leader"])

    def with_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _buckets(batches):
            needed = np.zeros(bucket.num_rows, bool)
            for i, others, _ in candidates(bucket):
                needed[i] = needed[others] = True
            yield from bucket.drop_columns("signature").filter(pa.array(needed)).to_batches()

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _buckets(batches):
            ids, component = bucket["doc_id"].to_numpy(), bucket["component"].to_numpy().copy()
            sets = [shingles(row.values.to_numpy(zero_copy_only=False)) for row in bucket["words"]]
            found = []
            for i, others, _ in candidates(bucket):
                for j in others.tolist():
                    # Once two components are linked here, their other pairs have nothing to add.
                    if component[i] != component[j] and similarity(sets[i], sets[j]) >= threshold:
                        found.append((ids[i], ids[j]))
                        component[component == component[j]] = component[i]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.array(found).T], names=["a", "b"])

    # A document first meets only its closest there, which joins most of a large group at little cost.
    near = apart(connected_components(links), "near").mapInArrow(closest, "doc_id long, leader long")
    links = links.unionByName(verified(stored(near.distinct(), "closest"), "closest-links"))
    # Whatever is still apart is settled where it meets, so no pairs are written out.
    schema = "bucket long, part int, bands array<int>, doc_id long, component long"
    rest = stored(apart(connected_components(links), "last").mapInArrow(with_candidates, schema), "remaining")
    # Texts are shuffled as they are, because like texts compress well beside each other.
    rest = rest.join(texts, "doc_id").join(known, "doc_id").repartition("bucket").sortWithinPartitions("bucket")
    rest = rest.withColumn("words", word_hashes(F.col("text"))).drop("text")
    links = links.unionByName(stored(rest.mapInArrow(settled, "a long, b long"), "remaining-links"))
    groups = connected_components(links)

    by_text = classes.join(groups.withColumnRenamed("node", "first"), "first", "left")
    by_text = by_text.select("text_md5", F.coalesce("component", "first").alias("group_id"))
    return docs.select("doc_id", "text_md5").join(by_text, "text_md5", "left").select(
        "doc_id", "text_md5", F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("group_id")
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents(doc_id, text, ...)`` with the first document of each group; see ``duplicate_groups``.

    Rows without an id and texts without words all stay.  An id names one document: its rows stay or go together.
    """
    groups = duplicate_groups(documents)
    gone = groups.where("doc_id <> group_id").select("doc_id").distinct()
    rows = nest(documents, own_id=documents["doc_id"].cast("long"))
    return unnest(without_listed(rows, "own_id", gone), documents.columns)
