"""Token ids of many texts at once, with a vocabulary file of the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from courtside.llm.arrow_text import text_bytes

#: Distinct text pieces whose ids a worker remembers before it starts anew.
KEPT_PIECES = 400_000
#: UTF-8 starts of the white space characters beyond ASCII.
WIDE_SPACE = [b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80"]


class PieceTokenizer:
    """Token ids of texts, by encoding each distinct piece of text once.

    A byte-level BPE vocabulary splits a text before it merges.  Texts are cut
    only where that split always cuts too: before a lone space or line feed
    between visible characters, after such a line feed, and between an ASCII
    letter or digit and ASCII punctuation.  The ids equal those of the whole text.
    With plain_markers, the name of a special token is plain text; otherwise it is that
    token, and stays in one piece.
    """

    def __init__(self, definition: str, plain_markers: bool = True):
        # Spark runs a task on every core already; the library's own threads would only compete with them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain_markers
        self.markers = [] if plain_markers else [
            t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a null-free text column, and the n + 1 offsets of its rows in them."""
        data, offsets = text_bytes(texts)
        cuts = piece_starts(data, offsets)
        for marker in self.markers:
            keep_whole(cuts, data.tobytes(), offsets, marker)
        starts = np.append(np.flatnonzero(cuts), len(data))
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        names = coded.dictionary.to_pylist()
        if len(self.known) > KEPT_PIECES:
            self.known = {}
        known = self.known
        new = [x for x in names if x not in known]
        for x, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[x] = np.array(encoding.ids, "<u4").tobytes()
        values = [known[x] for x in names]
        sizes = np.fromiter(map(len, values), np.int64, len(values)) // 4
        ids = np.frombuffer(b"".join(values), "<u4")
        codes = coded.indices.to_numpy()
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        shift = (np.cumsum(sizes) - sizes)[codes] - (ends - lengths)
        all_ids = ids[np.repeat(shift, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        return all_ids, np.append(0, ends)[np.searchsorted(starts, offsets)]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks the bytes before which a text may be cut without changing its tokens."""
    n = len(data)
    starts = np.zeros(n, bool)
    if n == 0:
        return starts
    ascii_ = np.arange(256)
    space = np.isin(ascii_, [*range(9, 14), *range(28, 33)])[data]
    if (np.isin(ascii_, [x[0] for x in WIDE_SPACE])[data]).any():
        raw = data.tobytes()
        for wide in WIDE_SPACE:
            at = raw.find(wide)
            while at >= 0:
                space[at:at + (2 if wide[0] == 0xC2 else 3)] = True
                at = raw.find(wide, at + 1)
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    visible = ~space
    lone = np.zeros(n, bool)  # white space between visible characters of one text
    lone[1:-1] = space[1:-1] & visible[:-2] & visible[2:] & ~first[1:n - 1] & ~first[2:n]
    feed = lone & (data == 10)
    starts |= feed | (lone & (data == 32))
    starts[1:] |= feed[:-1]
    word = np.isin(ascii_, [*range(48, 58), *range(65, 91), *range(97, 123)])
    mark = (ascii_ > 32) & (ascii_ < 127) & ~word
    starts[1:] |= word[data[:-1]] & mark[data[1:]]
    starts |= first[:n]
    return starts


def keep_whole(cuts: np.ndarray, raw: bytes, offsets: np.ndarray, marker: bytes) -> None:
    """Cuts around each occurrence of the marker in a text, and nowhere inside it."""
    at = raw.find(marker)
    while at >= 0:
        end = at + len(marker)
        if offsets[np.searchsorted(offsets, at, side="right")] < end:  # reaches into the next text
            at = raw.find(marker, at + 1)
            continue
        cuts[at:end + 1] = False
        cuts[[at, *([end] if end < len(cuts) else [])]] = True
        at = raw.find(marker, end)


_loaded: dict[tuple[int, bool], PieceTokenizer] = {}


def worker_tokenizer(definition: str, plain_markers: bool = True) -> PieceTokenizer:
    """This worker's tokenizer, kept from task to task with the pieces it knows."""
    name = hash(definition), plain_markers
    if name not in _loaded:
        _loaded.clear()
        _loaded[name] = PieceTokenizer(definition, plain_markers)
    return _loaded[name]
