"""Jobs over a folder of corpus tables: documents, benchmark and pages, each a Parquet dataset.

Every function takes a SparkSession and the folder, and returns one row per
document, page or piece with ids, counts and digests that can be compared between
runs.  The operators themselves return texts, tokens, spans and files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.llm import (
    decontamination, language_id, language_model, license_scan, ngram_join, packing, quality_rules,
    resampling, sharding, suffix_dedup, tight_packing, warc, whitening)
from courtside.llm.storage import shared_folder

TOKENIZER = "byte_bpe_50k.json"
SHARDS = 40


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(key: str, folds: int):
    """A document's fold, by a checksum of its id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def tokenizer_file() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a checksum of each piece."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), tokenizer_file(), plain_markers=False)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_id")


def repetition_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Repetition figures of each document and whether the quality rules keep it."""
    rated = quality_rules.rate_repetition(_table(spark, root, "documents").select("doc_id", "text"))
    return rated.select("doc_id", "repetition.*")


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into 40 shards that each hold the mixture of sources."""
    docs = _table(spark, root, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 16).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    return sharding.interleave(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents").withColumn("held_out", _fold("doc_id", 4) == 2)
    model = language_id.fit_languages(docs.where(~F.col("held_out")))
    found = language_id.identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by at least 85 % common four-word shingles, grouped by reachability."""
    return ngram_join.near_duplicates(_table(spark, root, "documents"), shingle=4, percent=85)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how many words that covers."""
    found = decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    items = F.array_distinct(F.flatten(F.col("matches.items")))
    n_hit = decontamination.covered_words(F.col("matches"))
    names = F.array_sort(F.transform(items, lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", names).cast("binary"), 256).alias("items_sha256"),
                        (F.size("matches") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that an earlier document holds."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    cut = suffix_dedup.cut_repeats(docs)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents under models learned from four fifths of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text", (_fold("doc_id", 5) != 1).alias("training"))
    scored = language_model.score_texts(docs, "training")
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives and read back, with payloads of responses checked anew."""
    warc.register(spark)
    folder = f"{shared_folder(spark)}/archives/{uuid.uuid4().hex}"
    warc.archive_records(_table(spark, root, "pages")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder)
    number = lambda column: F.substring_index(column, ":", -1).cast("bigint")
    response = F.col("record_type") == "response"
    return records.select(
        number("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))


def page_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence of each page: its own, or what most pages of the nearest part of the site state."""
    return license_scan.scan_licenses(_table(spark, root, "pages"), "page_id", "url", "html", licence_file=F.lit(True))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings, in steps of 1/64, whitened to 32 components; one row per vector and component.

    deviation is the squared distance from the mean, times the squared number of vectors;
    NULL where it exceeds a long.  identity_error says how far the covariance of all
    whitened vectors is from the identity.
    """
    vector = F.col("embedding").cast("array<double>")
    steps = F.when(whitening.usable(vector), F.transform(vector, lambda c: F.floor(64 * c) + 1_000_000))
    rows = _table(spark, root, "embeddings").select("vec_id", steps.alias("x")).where("x is not null")
    model = whitening.fit_whitening(rows, "x", components=32)
    sums = F.lit([int(s) for s in model.total]).cast("array<bigint>")
    square = lambda x, s: F.try_multiply(model.n * x - s, model.n * x - s)
    deviation = F.aggregate(F.zip_with("x", sums, square), F.lit(0).cast("bigint"), F.try_add)
    whole = rows.select("vec_id", deviation.alias("deviation"), F.posexplode(
        whitening.whitened(F.col("x"), model)).alias("at", "whitened"))
    explained = F.lit([float(e) for e in model.explained]).cast("array<double>")
    return whole.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(whitening.identity_error(rows, model, "x")).alias("identity_error"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their likeness to the benchmark, and the rank of the 5 % drawn by it."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def tight_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed whole into sequences of at most 1024 tokens, with a checksum of each piece."""
    pieces = tight_packing.pack_tightly(_table(spark, root, "documents"), tokenizer_file(), plain_markers=False)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
