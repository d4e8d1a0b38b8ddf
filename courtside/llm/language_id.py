"""Language identification with a bit-sliced Bloom filter over letter sequences.

Each slot of the filter holds one bit per language.  A sequence of four bytes is
stored in a few hashed slots; the AND of those slots gives every language that
uses the sequence.  A text's share of sequences per language, corrected for the
filter's false positives, decides.

The filter is fitted on a bounded sample of labelled documents.  Its size depends only
on the number of languages, so it is sent to all tasks.  Prediction reads every text whole, in place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from courtside.llm.arrow_text import plain_text, slices, sums, text_bytes

SLICE_BYTES = 2 << 20
GRAM = 4
SLOT_BITS = 20
MIXERS = (0x1E3779B1, 0x25EBCA77, 0x32B2AE3D)  # below 2^30: products with a code fit 64 bits
WORD_BITS = 64
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageFilter:
    """languages: names by bit.  slots: language bits by word and slot.  usual: the commonest language.

    A word holds the bits of WORD_BITS languages; there are as many words as the languages need.
    """

    languages: list[str]
    slots: np.ndarray
    usual: int

    def false_positives(self) -> np.ndarray:
        """Per language, the chance that a sequence it lacks seems present."""
        bits = [np.count_nonzero(self.slots[i // WORD_BITS] & self.slots.dtype.type(1 << i % WORD_BITS))
                for i in range(len(self.languages))]
        return (np.array(bits) / self.slots.shape[1]) ** len(MIXERS)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all four-byte sequences of letters and single spaces, and the offsets of their texts.

    ASCII letters are lower-cased and all other ASCII characters count as a space.
    """
    data, offsets = text_bytes(texts)
    fold = np.arange(256, dtype=np.uint32)
    fold[65:91] += 32
    fold[[i for i in range(128) if not chr(i).isalpha()]] = 32
    # A space before and after each text marks the ends of its first and last words.
    padded = np.full(len(data) + 2 * len(texts), 32, np.uint32)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    padded[np.arange(len(data)) + 2 * rows + 1] = fold[data]
    bounds = offsets + 2 * np.arange(len(offsets))
    n = max(len(padded) - GRAM + 1, 0)
    code, gap = np.zeros(n, np.uint32), np.zeros(n, bool)
    for i in range(GRAM):
        code = code << np.uint32(8) | padded[i:i + n]
    spaces = padded == 32
    for i in range(GRAM - 1):
        gap |= spaces[i:i + n] & spaces[i + 1:i + 1 + n]
    kept = np.flatnonzero(~gap)
    return code[kept], np.searchsorted(kept, bounds)


def slots_of(codes: np.ndarray) -> list[np.ndarray]:
    return [(codes * np.uint32(m)) >> np.uint32(32 - SLOT_BITS) for m in MIXERS]


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  sample_documents: int = 20_000, least_share: float = 0.2) -> LanguageFilter:
    """Learns a filter from about sample_documents labelled documents of each language, or all if fewer.

    The sample is drawn by a hash of the key.  A language uses a sequence if it is
    at least least_share times as frequent there as in the language where it is
    most frequent; that keeps foreign quotations out.  NULL labels and texts are
    left out.  Without any labelled text the filter knows no language.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    known = labelled.groupBy(F.col(lang).alias("lang")).count().orderBy(F.desc("count"), "lang").collect()
    names = sorted(r["lang"] for r in known)
    if not names:
        return LanguageFilter([], np.zeros((1, 1 << SLOT_BITS), np.uint64), 0)
    number = F.create_map(*[F.lit(x) for i, n in enumerate(names) for x in (n, i)])
    share = F.create_map(*[F.lit(x) for r in known for x in (r["lang"], min(1.0, sample_documents / r["count"]))])
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(draw < share[F.col(lang)]).select(number[F.col(lang)].alias("lang"), F.col(text).alias("text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column(0).to_numpy(), plain_text(batch.column(1))
            for a, b in slices(texts, SLICE_BYTES):
                codes, bounds = grams(texts[a:b])
                keys = np.sort(np.repeat(langs[a:b].astype(np.int64), np.diff(bounds)) << 32 | codes)
                starts = np.flatnonzero(np.diff(keys, prepend=-1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((keys[starts] >> 32).astype(np.int32)), pa.array(keys[starts] & 0xFFFFFFFF),
                     pa.array(np.diff(starts, append=len(keys)))], ["lang", "gram", "n"])

    counts = sample.mapInArrow(count, "lang int, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rate = counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))  # a row per language
    used = rate.withColumn("top", F.max("rate").over(Window.partitionBy("gram"))).where(
        F.col("rate") >= least_share * F.col("top"))
    slots = [F.shiftrightunsigned(F.col("gram").cast("bigint") * F.lit(m) % F.lit(1 << 32), 32 - SLOT_BITS)
             for m in MIXERS]
    stored = used.select(
        F.explode(F.array(*slots)).alias("slot"), F.expr(f"lang div {WORD_BITS}").alias("word"),
        F.expr(f"shiftleft(1L, lang % {WORD_BITS})").alias("bit")).groupBy("slot", "word").agg(
        F.bit_or("bit").alias("bits")).toArrow()  # at most one row per slot and word
    table = np.zeros((-(-len(names) // WORD_BITS), 1 << SLOT_BITS), np.uint64)
    table[stored["word"].to_numpy(), stored["slot"].to_numpy()] = stored["bits"].to_numpy().astype(np.uint64)
    return LanguageFilter(names, table, names.index(known[0]["lang"]))


def predict(texts: pa.Array, model: LanguageFilter) -> tuple[np.ndarray, np.ndarray]:
    """Per text of a null-free column, the number of its language and the share of sequences it explains."""
    codes, bounds = grams(texts)
    slots = slots_of(codes)
    size = np.maximum(np.diff(bounds), 1)
    wrong = model.false_positives()
    shares = np.empty((len(model.languages), len(texts)))
    for i in range(len(model.languages)):
        if i % WORD_BITS == 0:
            bits = np.bitwise_and.reduce([model.slots[i // WORD_BITS][s] for s in slots])
        explained = sums((bits >> i % WORD_BITS & 1).astype(np.uint8), bounds) / size
        shares[i] = (explained - wrong[i]) / max(1 - wrong[i], 1e-9)
    best = np.where(shares.max(0) > 0, shares.argmax(0), model.usual)
    return best, np.clip(shares.max(0), 0, 1)


def identify_languages(docs: DataFrame, model: LanguageFilter, text: str = "text",
                       into: str = "language") -> DataFrame:
    """Adds a struct column with lang (a learned name) and score (0 to 1).

    lang is "und" with score 0 for a NULL text, a text without letters, and a model
    without languages.  A text of unknown sequences gets the commonest language with
    score 0; between equal shares the first name decides.  All rows and other columns
    stay; a column already named as into is replaced.
    """
    small = np.uint8 if len(model.languages) <= 8 else np.uint64
    model = LanguageFilter(model.languages, model.slots.astype(small), model.usual)
    names = np.array([*model.languages, UNDETERMINED], object)

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(column: pa.Array) -> pa.Array:
        texts = plain_text(column)
        found, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        if model.languages:
            for a, b in slices(texts, SLICE_BYTES):
                found[a:b], score[a:b] = predict(texts[a:b], model)
        silent = ~pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        found[silent], score[silent] = len(names) - 1, 0
        return pa.StructArray.from_arrays([pa.array(names[found], pa.string()), pa.array(score)], ["lang", "score"])

    return docs.withColumn(into, identify(F.col(text)))
