"""Benchmark decontamination with a positional inverted index of the training texts.

The index stores, for every word that a benchmark item uses, where it stands in the
training documents.  A phrase of an item is looked up from its two rarest words: both
position lists are moved back by the words' places in the phrase and intersected.
What is left is compared with the document's words, which tells exact occurrences
from passages that only share the rare words at the right distance.

Everything runs as DataFrame expressions; the benchmark's side of each join is
broadcast only if Spark's size estimate allows it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window, functions as F

from courtside.llm.storage import stored

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_array(text: Column) -> Column:
    """The words of a text: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def phrases(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """All phrases of window words of the items, shorter items whole: columns phrase, items."""
    words = benchmark.select(F.col(item).alias("item"), word_array(F.col(text)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return words.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("phrase")).groupBy(
        "phrase").agg(F.collect_set("item").alias("items"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """One row per document: the key; n_words; matches; near_matches.

    matches holds a struct (start, length, items) for every place where window
    consecutive words of an item occur, or a shorter item as a whole; start counts
    words from 0.  near_matches has the same for places that share a phrase's two
    rarest words at their distance, but not all words.  A NULL text has no words, an
    item without words no phrases; without matches the arrays are empty.  Documents
    keep their rows if keys repeat, each with its own matches.  Other columns are
    left out.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sought = stored(phrases(benchmark, item, item_text, window).withColumn("id", F.xxhash64("phrase")))
    terms = sought.select(F.explode("phrase").alias("term")).distinct()
    words = rows.select("key", F.posexplode(word_array(F.col("text"))).alias("position", "term"))
    index = stored(words.join(terms, "term"))

    frequency = index.groupBy("term").count()
    placed = sought.select("id", F.posexplode("phrase").alias("place", "term")).join(frequency, "term")
    rarest = placed.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy("count", "place"))).where(
        "rank <= 2").select("id", "place", "term")
    lists = rarest.join(sought.select("id", F.least(F.size("phrase"), F.lit(2)).alias("lists")), "id")
    aligned = index.join(lists, "term").groupBy("key", "id", (F.col("position") - F.col("place")).alias("start")).agg(
        F.count_distinct("place").alias("found"), F.first("lists").alias("lists"))
    candidates = aligned.where("found = lists and start >= 0").join(sought, "id").groupBy("key").agg(
        F.collect_list(F.struct("start", "phrase", "items")).alias("candidates"))

    joined = rows.join(candidates, "key", "left").select("key", word_array(F.col("text")).alias("words"), F.coalesce(
        "candidates", F.array().cast(candidates.schema["candidates"].dataType)).alias("candidates"))
    same = F.transform("candidates", lambda c: F.struct(
        c["start"].alias("start"), F.size(c["phrase"]).alias("length"), c["items"].alias("items"),
        (F.slice("words", c["start"] + 1, F.size(c["phrase"])) == c["phrase"]).alias("exact")))
    checked = joined.select("key", F.size("words").cast("bigint").alias("n_words"), same.alias("checked"))
    part = lambda exact: F.transform(F.filter("checked", lambda c: c["exact"] == exact), lambda c: c.dropFields("exact"))
    return checked.select(F.col("key").alias(key), "n_words", part(True).alias("matches"), part(False).alias("near_matches"))


def covered_words(matches: Column) -> Column:
    """Number of words inside at least one match."""
    start = F.struct(F.lit(0).cast("bigint").alias("covered"), F.lit(0).cast("bigint").alias("end"))

    def add(state: Column, match: Column) -> Column:
        end = (match["start"] + match["length"]).cast("bigint")
        new = F.greatest(end - F.greatest(match["start"].cast("bigint"), state["end"]), F.lit(0).cast("bigint"))
        return F.struct((state["covered"] + new).alias("covered"), F.greatest(end, state["end"]).alias("end"))

    return F.aggregate(F.array_sort(matches), start, add, lambda state: state["covered"])
