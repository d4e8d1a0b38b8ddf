"""Turns a table of raw documents into packed training sequences, stage by stage.

    import corpus_pipeline
    sequences = corpus_pipeline.run(spark, "hdfs:///corpus")

The folder holds documents.parquet and benchmark.parquet.  Each stage gets the
documents that the one before it kept and is written to the shared folder in
spark.checkpoint.dir, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.llm import decontamination, ngram_join, packing, quality_rules, suffix_dedup
from courtside.llm.queries import tokenizer_file
from courtside.llm.storage import stored


#: A document's own number: its doc_id, or one below all of these if it has none.
ID = "document_number"


def _numbered(docs: DataFrame) -> DataFrame:
    number = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2**62) + F.monotonically_increasing_id())
    return docs.withColumn(ID, number)


def drop_repetitive(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that are too short or mostly repeat themselves."""
    rated = quality_rules.rate_repetition(docs, into="_repetition")
    return rated.where("_repetition.kept").drop("_repetition")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: that with the smallest id."""
    docs = _numbered(docs)
    groups = ngram_join.near_duplicates(docs, ID)
    return docs.join(groups.where(f"{ID} != component_id").select(ID), ID, "left_anti").drop(ID)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages of 50 bytes or more that an earlier document holds; drops documents left empty."""
    others = F.struct(*[c for c in docs.columns if c != "text"])  # safe from columns that the operator adds
    cut = suffix_dedup.cut_repeats(_numbered(docs).select(ID, "text", others.alias("others")), ID, whole_characters=True)
    text = F.col("kept").cast("string")
    changed = {"text": text, "n_chars": F.char_length(text)}
    return cut.where(F.regexp_like(text, F.lit(r"\S"))).select(*[
        (changed[f.name] if f.name in changed else F.col("others")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    docs = _numbered(docs)
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"), ID)
    return docs.join(leaks.where(F.size("matches") > 0).select(ID), ID, "left_anti").drop(ID)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the documents into token sequences; one row per piece of a document."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of the folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
