"""Proportional stratified interleaving: shards that each hold the mixture of the whole.

The rows of each source are shuffled by a seeded hash and ranked.  A rank divided
by the source's size is a fraction between 0 and 1; sorted by it, every stretch of
rows holds the sources in proportion.  That order is cut into equal shards.

Ranks over all rows need no single task.  Rows are dealt into ranges of the value
they are sorted by, ranked inside each range, and moved up by the number of rows in
the ranges before.  With about sqrt(rows) ranges, neither a range nor the list of
ranges grows large, whatever share of the rows one source holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F


def interleave(rows: DataFrame, shards: int, source: str = "source", key: str = "doc_id",
               seed: int = 17) -> DataFrame:
    """Adds shard (0 to shards - 1) and slot (0, 1, ... in each shard) to every row.

    Shards differ by at most one row.  The key sets the shuffled order; rows with
    equal keys stay separate rows.  NULL is a source of its own.  Columns already
    named shard or slot are replaced; all others stay.  An empty table stays empty.
    """
    total = rows.count()
    ranges = max(1, math.isqrt(total))
    held = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    drawn = rows.select(
        F.struct(*held).alias("row"), F.coalesce(F.xxhash64(source), F.lit(0)).alias("source"),
        F.col(source).isNull().alias("unnamed"), F.xxhash64(F.lit(seed), key).alias("draw"), F.col(key).alias("key"))
    drawn = drawn.withColumn("part", _part((F.col("draw") / 2.0**64) + 0.5, ranges))

    sizes = drawn.groupBy("source", "unnamed", "part").agg(F.count("*").alias("n"))
    by_source = Window.partitionBy("source", "unnamed")
    sizes = sizes.select(
        F.col("source").alias("s"), F.col("unnamed").alias("u"), F.col("part").alias("p"),
        (F.sum("n").over(by_source.orderBy("part")) - F.col("n")).alias("before"),
        F.sum("n").over(by_source).alias("size"))
    inside = Window.partitionBy("source", "unnamed", "part").orderBy("draw", "key")
    ranked = drawn.withColumn("rank", F.row_number().over(inside)).join(
        sizes, (F.col("source") == F.col("s")) & (F.col("unnamed") == F.col("u")) & (F.col("part") == F.col("p")))
    # Each source starts at its own place before its first step, so small ones spread as well.
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 20)
    ranked = ranked.select("row", "source", "draw", "key",
                           ((F.col("before") + F.col("rank") - 1 + start) / F.col("size")).alias("fraction"))
    ranked = ranked.withColumn("stretch", _part(F.col("fraction"), ranges))

    stretches = ranked.groupBy("stretch").agg(F.count("*").alias("n"))
    stretches = stretches.select(F.col("stretch").alias("t"), (
        F.sum("n").over(Window.orderBy("stretch")) - F.col("n")).alias("before"))
    order = Window.partitionBy("stretch").orderBy("fraction", "source", "draw", "key")
    placed = ranked.withColumn("rank", F.row_number().over(order)).join(
        stretches, F.col("stretch") == F.col("t")).withColumn("place", F.col("before") + F.col("rank") - 1)
    shard = F.expr(f"(place * {shards}) div {max(total, 1)}")
    first = F.expr(f"((place * {shards}) div {max(total, 1)} * {total} + {shards - 1}) div {shards}")
    return placed.select("row.*", shard.cast("int").alias("shard"), (F.col("place") - first).alias("slot"))


def _part(fraction: Column, parts: int) -> Column:
    """Number of the equal part of 0 to 1 that holds the fraction."""
    return F.least(F.floor(fraction * parts), F.lit(parts - 1)).cast("int")
