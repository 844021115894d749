"""Interleaving sources at target weights, by proportionate-fair scheduling.

Documents of a source form blocks of equal size, and each slot of the mix takes one block.  A source
with weight ``w`` releases its block ``k`` at slot ``floor(k / w)`` and must have placed it before slot
``ceil((k + 1) / w)``.  Taking the released block with the earliest deadline meets them all, so at any
point of the mix a source is less than one block away from its share, until it is used up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagpulse.llm.columns import ROW, nest, unnest


def _key(source: Column) -> Column:
    """A join key that tells a null source from an empty one."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def tempered_weights(documents: DataFrame, power: float = 0.5) -> DataFrame:
    """``source`` and ``weight``: document counts to ``power``, so that small sources weigh more than their size."""
    return documents.groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def schedule(sources: DataFrame, frame: int = 1000) -> DataFrame:
    """``key``, ``number`` (from 0), ``slot``, ``turn``, ``release`` and ``deadline`` of every block of ``sources(key, weight, blocks)``.

    ``turn`` counts the slots taken before.  What a source has placed is carried through the whole mix, so nothing is rounded.
    The sources, which are few, meet in one row; blocks are placed ``frame`` at a time to keep the growing lists short.
    """
    listed = sources.agg(F.array_sort(F.collect_list(F.struct("key", "weight", "blocks"))).alias("sources"))
    total = F.aggregate("sources", F.lit(0.0), lambda t, s: t + s["weight"])
    listed = listed.select("sources", total.alias("total"), F.aggregate("sources", F.lit(0).cast("long"), lambda n, s: n + s["blocks"]).alias("blocks"))

    def block(source: Column, number: Column, weight: Column, blocks: Column) -> Column:
        return F.struct(
            F.ceil((number + 1) * F.col("total") / weight).alias("deadline"),
            source.alias("source"),
            F.floor(number * F.col("total") / weight).alias("release"),
            number.alias("number"),
            weight.alias("weight"),
            blocks.alias("blocks"),
        )

    def place(state: Column, _: Column) -> Column:
        def take(now: Column) -> Column:
            return _let(F.array_min(F.filter(state["next"], lambda x: x["release"] <= now)), lambda chosen: put(now, chosen))

        def put(now: Column, chosen: Column) -> Column:
            following = F.transform(
                state["next"],
                lambda x: F.when(x["source"] == chosen["source"], block(x["source"], x["number"] + 1, x["weight"], x["blocks"])).otherwise(x),
            )
            placed = F.struct(*[chosen[c].alias(c) for c in ("source", "number", "release", "deadline")], now.alias("slot"))
            return F.struct(
                (now + 1).alias("slot"),
                F.filter(following, lambda x: x["number"] < x["blocks"]).alias("next"),
                F.concat(state["order"], F.array(placed)).alias("order"),
            )

        # Slots of used-up sources are passed over when no other block is released.
        return _let(F.greatest(state["slot"], F.array_min(state["next"]["release"])), take)

    nothing = F.array().cast("array<struct<source:int,number:bigint,release:bigint,deadline:bigint,slot:bigint>>")

    def place_frame(state: Column, first: Column) -> Column:
        turns = F.sequence(first, F.least(first + frame, F.col("blocks")) - 1)
        start = F.struct(state["slot"].alias("slot"), state["next"].alias("next"), nothing.alias("order"))
        return _let(
            F.aggregate(turns, start, place),
            lambda s: F.struct(s["slot"].alias("slot"), s["next"].alias("next"), F.concat(state["order"], s["order"]).alias("order")),
        )

    zero = F.lit(0).cast("long")
    first = F.transform("sources", lambda s, i: block(i, zero, s["weight"], s["blocks"]))
    start = F.struct(zero.alias("slot"), first.alias("next"), nothing.alias("order"))
    order = F.aggregate(F.sequence(zero, F.col("blocks") - 1, F.lit(frame).cast("long")), start, place_frame, lambda s: s["order"])
    placed = listed.where("blocks > 0").select("sources", F.posexplode(order).alias("turn", "block"))
    key = F.element_at("sources", F.col("block.source") + 1)["key"]
    return placed.select(key.alias("key"), F.col("turn").cast("long").alias("turn"), *[F.col(f"block.{c}") for c in ("number", "slot", "release", "deadline")])


def mix_sources(
    documents: DataFrame, weights: DataFrame | None = None, block_rows: int = 64, slots: int = 1000, bucket_rows: int = 4096
) -> DataFrame:
    """Every row of ``documents(doc_id, source, ...)`` with its place in the mix: ``slot``, then ``place`` within it.

    ``weights(source, weight)`` default to ``tempered_weights``.  Also returned are the block's number
    within its source, the slots at which it is released and due, and its ``turn``: how many blocks come before it.  Within a source, documents come
    in an order drawn by hash.  No row is dropped or repeated: once a source is used up its slots stay
    empty, and the others keep their proportions to each other.  A null source is one of its own, a
    source without a positive weight takes about one slot in ``slots``, and an empty table gives no rows.
    """
    weights = tempered_weights(documents) if weights is None else weights
    named = documents.select("source").distinct().join(weights.select(F.col("source").alias("s"), "weight"), F.col("source").eqNullSafe(F.col("s")), "left")
    weights = named.groupBy("source").agg(F.greatest(F.coalesce(F.max("weight"), F.lit(0)), F.lit(0)).cast("double").alias("weight"))
    # Rows are numbered in buckets, so that no task has to order a whole source.
    buckets = max(1, -(-documents.count() // bucket_rows))
    draw = F.xxhash64(documents["doc_id"])
    rows = nest(documents, doc_id=documents["doc_id"], key=_key(documents["source"]), draw=draw, bucket=F.pmod(draw, F.lit(buckets)))
    sizes = documents.select(_key(F.col("source")).alias("key"), F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket"))
    sizes = sizes.groupBy("key", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("key", "bucket", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # A source without a weight gets a small one; the others keep their proportions to each other.
    least = weights.agg(F.coalesce(F.nullif(F.sum("weight"), F.lit(0.0)) / slots, F.lit(1.0)).alias("least"))
    weights = weights.crossJoin(F.broadcast(least)).select(
        _key(F.col("source")).alias("key"), F.when(F.col("weight") > 0, F.col("weight")).otherwise(F.col("least")).alias("weight")
    )
    blocks = sizes.groupBy("key").agg(F.ceil(F.sum("n") / block_rows).alias("blocks"))
    order = schedule(weights.join(blocks, "key"))
    # Each bucket gets the places of the few blocks it has rows of, so that whole rows are shuffled once.
    reached = F.sequence(F.floor(F.col("before") / block_rows), F.floor((F.col("before") + F.col("n") - 1) / block_rows))
    met = offsets.select("key", "bucket", "before", F.explode(reached).alias("number")).join(order, ["key", "number"])
    place = F.struct("number", "slot", "turn", "release", "deadline")
    offsets = met.groupBy("key", "bucket", "before").agg(F.array_sort(F.collect_list(place)).alias("blocks"))
    within = F.row_number().over(Window.partitionBy("key", "bucket").orderBy("draw", "doc_id")) - 1
    placed = rows.withColumn("within", within).join(offsets, ["key", "bucket"]).withColumn("n", F.col("before") + F.col("within"))
    own = F.floor(F.col("n") / block_rows) - F.floor(F.col("before") / block_rows)
    placed = placed.withColumn("block", F.element_at("blocks", (own + 1).cast("int")))
    return unnest(
        placed,
        documents.columns,
        slot=F.col("block.slot"),
        place=(F.col("n") % block_rows).cast("int"),
        block=F.col("block.number"),
        release=F.col("block.release"),
        deadline=F.col("block.deadline"),
        turn=F.col("block.turn"),
    )
