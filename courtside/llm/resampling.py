"""Importance resampling: draws the documents that most resemble a target collection.

Runs of one to three words are hashed into buckets.  How much more frequent a bucket is
in the target than in the documents is its gain; the gains form one array, and a
document's weight is the sum over its runs.  Adding Gumbel noise, which depends on the
key alone, and taking the highest scores draws without replacement by weight.

The lowest score drawn is found without sorting all documents.  A quantile sketch gives
a bracket around it, exact counts outside show whether it is inside (otherwise the
bracket is widened), and only the bracket is sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from courtside.llm.decontamination import word_array
from courtside.llm.storage import stored

#: The sketch misses a rank by at most one part in so many.
SKETCH_PARTS = 10_000
LONGEST_RUN = 3


def run_buckets(words: Column, buckets: int) -> Column:
    """The bucket of each run of one to three words: a checksum of the words joined by a space."""
    def runs(length: int) -> Column:
        joined = lambda word, i: F.concat(word, *[
            part for k in range(1, length) for part in (F.lit(" "), F.get(words, i + k))])
        return F.transform(words, lambda word, i: (F.crc32(joined(word, i).cast("binary")) % buckets).cast("int"))

    return F.array_compact(F.concat(*[runs(n) for n in range(1, LONGEST_RUN + 1)]))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int) -> list[int]:
    """For each bucket, 1000 times the log of its smoothed share of the target over that of the documents."""
    def counts(runs: DataFrame) -> list[int]:
        # The outer form keeps Spark from testing for empty arrays first, which would split a text once per word.
        found = dict(runs.select(F.explode_outer("runs").alias("bucket")).groupBy("bucket").count().collect())
        return [found.get(b, 0) for b in range(buckets)]

    here, there = counts(docs), counts(target)
    n, m = float(sum(here) + buckets), float(sum(there) + buckets)
    return [math.floor(1000 * math.log((t + 1) * n / ((s + 1) * m))) for s, t in zip(here, there)]


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, key: str = "doc_id", text: str = "text",
             target_text: str = "text", min_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Draws percent of the documents with at least min_words words, by likeness to the target.

    One row per document: the key; n_features (runs of one to three words, repeats
    counted); weight; score (weight plus noise); rank (1, 2, ... by falling score, ties
    to the smaller key; NULL if not drawn).  Words are runs of digits, letters and
    non-ASCII characters, A-Z in lower case; a NULL text has none, and weight 0.  A
    document without a key has no score and is never drawn.  Rows with equal keys are
    separate documents.  Other columns are left out; empty tables are allowed.
    """
    def with_runs(table: DataFrame, *columns: Column, text: str) -> DataFrame:
        words = table.select(*columns, word_array(F.col(text)).alias("words"))
        return words.select(*words.columns, run_buckets(F.col("words"), buckets).alias("runs"))

    read = with_runs(docs, F.col(key).alias("key"), text=text)
    gains = bucket_gains(read, with_runs(target, text=target_text), buckets)
    gain = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<bigint>")  # folded into one constant
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")).cast("binary"), 256), 1, 8),
                  16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 2.0**32)))
    weight = F.aggregate("runs", F.lit(0).cast("bigint"), lambda total, bucket: total + F.get(gain, bucket))
    scored = stored(read.select(
        "key", F.size("runs").cast("bigint").alias("n_features"), weight.alias("weight"),
        (F.size("words") >= min_words).alias("eligible")).withColumn("score", F.col("weight") + noise))

    eligible = scored.where("eligible and key is not null")
    wanted = eligible.count() * percent // 100
    best = F.lit(False)
    if wanted:
        score, name = last_drawn(eligible, wanted)
        best = F.coalesce(F.col("eligible") & (
            (F.col("score") > score) | ((F.col("score") == score) & (F.col("key") <= name))), F.lit(False))
    drawn = ranked(scored.where(best)).withColumn("rank", F.expr(f"if(rank <= {wanted}, rank, null)"))
    return drawn.unionByName(scored.where(~best), allowMissingColumns=True).select(
        F.col("key").alias(key), "n_features", "weight", "score", "rank")


def last_drawn(rows: DataFrame, wanted: int) -> tuple[int, object]:
    """Score and key of the row in place wanted, by falling score and rising key."""
    total, share = rows.count(), 1 / SKETCH_PARTS
    while True:
        middle = 1 - wanted / total
        ends = [max(middle - share, 0.0), min(middle + share, 1.0)]
        low, high = rows.select(F.percentile_approx("score", ends, SKETCH_PARTS)).first()[0]
        above, inside = rows.select(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            bracket = rows.where(F.col("score").between(low, high))
            found = ranked(bracket).where(F.col("rank") == wanted - above).first()
            return found.score, found.key
        share *= 8


def ranked(rows: DataFrame) -> DataFrame:
    """Adds rank (1, 2, ...) by falling score and rising key, with no task holding more than a range of rows."""
    sort = [F.desc("score"), F.asc("key")]
    ordered = stored(rows.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn(
        "place", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("part", F.shiftright("place", 33))
    sizes = ordered.groupBy("part").agg((F.max("place") + 1).alias("end"), F.count("*").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("end")).alias("moved"))
    return ordered.join(before, "part").withColumn("rank", F.col("place") + F.col("moved") + 1).drop("part", "place", "moved")
