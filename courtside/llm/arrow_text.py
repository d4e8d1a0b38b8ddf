"""Helpers for text columns inside Arrow tasks: bounded slices, words, sums per document.

A word is a maximal run of bytes other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def plain_text(texts: pa.Array) -> pa.Array:
    """The column with 64-bit offsets and with NULL read as the empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return pc.fill_null(texts.cast(pa.large_string()), "")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a null-free text column, and the n + 1 offsets of its rows in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most max_bytes of text each; a longer text has a range of its own."""
    offsets = text_bytes(texts)[1]
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end
        start = end


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a null-free text column in order, and each one's row number."""
    split = pc.ascii_split_whitespace(texts)
    flat = split.flatten()
    rows = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    filled = pc.not_equal(flat, "")
    return flat.filter(filled), rows[filled.to_numpy(zero_copy_only=False)]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of values between each two neighbouring offsets."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
