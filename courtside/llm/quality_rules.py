"""Quality rules on repetition inside a document, found with a suffix array of its words.

The suffixes of a document's word sequence are sorted by prefix doubling.  The
longest common prefix of neighbours in that order gives, for each position, the
longest word sequence starting there that occurs again in the document.  The
union of those spans is the repeated part of the text.  A document is rejected
if too much of it is repeated or if one repeat is too long.

Each task sorts the documents of an Arrow batch slice by slice, so memory is
bounded by the slice size or by the longest single text.  Nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from courtside.llm.arrow_text import plain_text, slices, sums, text_bytes, words

SLICE_BYTES = 4 << 20
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeated_words",
           "longest_repeat"]


@dataclass(frozen=True)
class RepetitionLimits:
    """Bounds that a document must keep.

    min_words: fewer words are rejected.  window, max_window_percent: largest
    share of words in windows of that many words that occur twice or more.
    span, max_span_percent: the same for repeats of at least span words.
    max_repeat: longest allowed repeat, in words.
    """

    min_words: int = 10
    window: int = 5
    max_window_percent: int = 20
    span: int = 25
    max_span_percent: int = 10
    max_repeat: int = 40


def longest_repeats(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest sequence from there that its document holds twice.

    codes numbers the words; rows, in ascending order, numbers their documents.
    Suffixes of different documents are never compared.
    """
    n = len(codes)
    if n == 0:
        return np.zeros(0, np.int64)
    ends = np.searchsorted(rows, rows, side="right")
    key = rows.astype(np.int64) * (int(codes.max()) + 1) + codes
    order = np.argsort(key)
    rank = _ranks(key[order], np.arange(n), order, np.zeros(n, np.int64))
    levels, step = [rank], 1
    open_at = _open(rank[order])
    while len(open_at):
        at = order[open_at]
        ahead = at + step
        following = np.where(ahead < ends[at], rank[np.minimum(ahead, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + following
        sort = np.argsort(key)
        at = at[sort]
        order[open_at] = at
        rank = _ranks(key[sort], open_at, at, rank.copy())
        levels.append(rank)
        step *= 2
        open_at = open_at[_open(rank[at])]
    # Equal ranks on a level mean that as many words are equal: add up from the longest.
    first, second = order[:-1], order[1:]
    alike = np.flatnonzero(levels[0][first] == levels[0][second])
    a, b, common = first[alike], second[alike], np.zeros(len(alike), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        inside = (x < ends[a]) & (y < ends[b])
        same = inside & (levels[level][np.minimum(x, n - 1)] == levels[level][np.minimum(y, n - 1)])
        common += same.astype(np.int64) << level
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def _ranks(keys: np.ndarray, places: np.ndarray, at: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Gives the suffixes at, sorted by keys, the place of the first suffix with an equal key."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    rank[at] = places[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    return rank


def _open(ranks: np.ndarray) -> np.ndarray:
    """Indexes of the suffixes that share their rank with a neighbour."""
    same = ranks[1:] == ranks[:-1]
    shared = np.zeros(len(ranks), bool)
    shared[1:] |= same
    shared[:-1] |= same
    return np.flatnonzero(shared)


def _covered(longest: np.ndarray, least: int, offsets: np.ndarray) -> np.ndarray:
    """Words per document in the union of the repeats of at least that many words."""
    starts = np.flatnonzero(longest >= least)
    change = np.bincount(starts, minlength=len(longest) + 1)
    change -= np.bincount(starts + longest[starts], minlength=len(longest) + 1)
    return sums(np.cumsum(change)[:-1] > 0, offsets)


def _duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Lines per text that hold a word and equal an earlier line of the text."""
    lines = pc.split_pattern(texts, "\n")
    rows = np.repeat(np.arange(len(texts)), np.diff(lines.offsets.to_numpy()))
    coded = lines.flatten().dictionary_encode()
    filled = pc.match_substring_regex(coded.dictionary, r"[^ \t-\r]").to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy()
    keep = filled[codes] if len(codes) else np.zeros(0, bool)
    key = np.sort(rows[keep] * (len(filled) + 1) + codes[keep])
    again = key[1:][key[1:] == key[:-1]]
    return np.bincount(again // (len(filled) + 1), minlength=len(texts))


def measure(texts: pa.Array, limits: RepetitionLimits) -> dict[str, np.ndarray]:
    """The METRICS of each text of a null-free column."""
    data, offsets = text_bytes(texts)
    starts_character = (np.arange(256) & 0xC0) != 0x80
    starts_character[list(WHITE_SPACE)] = False
    flat, rows = words(texts)
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    longest = longest_repeats(flat.dictionary_encode().indices.to_numpy(), rows)
    top = np.zeros(len(texts), np.int64)
    np.maximum.at(top, rows, longest)
    return {
        "n_words": np.diff(bounds),
        "word_chars": sums(starts_character[data], offsets),
        "n_symbols": sums(np.isin(np.arange(256), list(SYMBOLS))[data], offsets),
        "n_dup_lines": _duplicate_lines(texts),
        "n_repeat_words": _covered(longest, limits.window, bounds),
        "repeated_words": _covered(longest, limits.span, bounds),
        "longest_repeat": top,
    }


def rate_repetition(docs: DataFrame, text: str = "text", into: str = "repetition",
                    limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """Adds a struct column with each document's repetition figures and verdict.

    Fields: n_words; word_chars (characters in words); n_symbols; n_dup_lines
    (lines with a word that equal an earlier line); n_repeat_words (words in
    repeated windows); repeated_words (words in repeats of limits.span words or
    more); longest_repeat; base_failed (too short, or too many repeated windows);
    kept.  All other columns and rows stay as they are.  A NULL or empty text has
    no words and is rejected.  A column already named as into is replaced.
    """
    schema = "struct<" + ",".join(f"{name}:bigint" for name in METRICS) + ">"

    @F.arrow_udf(schema)
    def figures(column: pa.Array) -> pa.Array:
        texts = plain_text(column)
        parts = [measure(texts[a:b], limits) for a, b in slices(texts, SLICE_BYTES)]
        columns = [np.concatenate([part[name] for part in parts] or [np.zeros(0)]).astype(np.int64)
                   for name in METRICS]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], METRICS)

    rated = docs.withColumn(into, figures(F.col(text)))
    m = F.col(into)
    words_ = m["n_words"]
    failed = (words_ < limits.min_words) | (100 * m["n_repeat_words"] > limits.max_window_percent * words_)
    kept = (~failed & (100 * m["repeated_words"] <= limits.max_span_percent * words_)
            & (m["longest_repeat"] <= limits.max_repeat))
    return rated.withColumn(into, m.withField("base_failed", failed).withField("kept", kept))
