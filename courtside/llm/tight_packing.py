"""Best-two-fit packing: whole documents in as few sequences of one size as possible.

A sequence is first filled greedily: the longest waiting document opens it, and the
longest that still fits follows until none does.  If a gap is left, the sequence's
smallest document makes room for two waiting ones that together fill the larger gap
more tightly; this repeats while it helps.  Only documents longer than a sequence are
cut: into full sequences, and a shorter first piece that is packed like a document.

Each partition is packed on its own, so texts are not shuffled.  Tables of many small
partitions are read in fewer, larger ones, as each partition may end with a sequence
that is not full.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from courtside.llm.arrow_text import plain_text, slices
from courtside.llm.tokenizing import worker_tokenizer

SLICE_BYTES = 4 << 20
#: Tokens that wait in a task before sequences are closed; half of them stay for later ones.
WAITING_TOKENS = 16 << 20
#: Documents per partition, at least, while there is more than one partition.
PARTITION_DOCUMENTS = 5000
#: A sequence id is the partition's number, moved by so many bits, and the sequence's number in it.
PARTITION_BITS = 36

PIECES = "piece int, start bigint, length bigint, tokens binary, sequence_id bigint, offset bigint"


class TightPacker:
    """Packs pieces of up to size tokens; a piece is any tuple, known here by its length alone."""

    def __init__(self, size: int):
        self.size, self.tokens = size, 0
        self.waiting: dict[int, list] = defaultdict(list)
        self.lengths: list[int] = []  # lengths with waiting pieces, ascending

    def add(self, length: int, piece: tuple) -> None:
        if not self.waiting[length]:
            insort(self.lengths, length)
        self.waiting[length].append(piece)
        self.tokens += length

    def sequences(self, leave: int = 0) -> Iterator[list[tuple]]:
        """Closes sequences until at most so many tokens wait."""
        while self.tokens > leave:
            held = self._greedy()
            room = self.size - sum(held)
            while room and (pair := self._tighter_pair(room + held[-1], held[-1])):
                freed = held.pop()
                room += freed - sum(pair)
                held = sorted([*held, *pair], reverse=True)
                # The pair leaves the waiting pieces before the freed one returns to them.
                self._reserve(pair)
                self._release(freed)
            yield [self.taken[length].pop() for length in held]

    def _greedy(self) -> list[int]:
        """Lengths of a new sequence, longest first."""
        self.taken: dict[int, list] = defaultdict(list)
        held, room = [], self.size
        while fits := bisect_right(self.lengths, room):
            length = self.lengths[fits - 1]
            self._reserve([length])
            held.append(length)
            room -= length
        return held

    def _reserve(self, lengths: Iterable[int]) -> None:
        for length in lengths:
            self.taken[length].append(self.waiting[length].pop())
            self.tokens -= length
            if not self.waiting[length]:
                del self.lengths[bisect_left(self.lengths, length)]

    def _release(self, length: int) -> None:
        self.add(length, self.taken[length].pop())

    def _tighter_pair(self, room: int, least: int) -> tuple[int, int] | None:
        """The two waiting lengths with the largest sum above least that fits the room."""
        lengths = np.array(self.lengths, np.int64)
        first = lengths[:np.searchsorted(lengths, room // 2, side="right")]
        if not len(first):
            return None
        second = lengths[np.searchsorted(lengths, room - first, side="right") - 1]
        total = first + second
        for i in np.flatnonzero(first == second):
            if len(self.waiting[int(first[i])]) < 2:
                total[i] = 0
        best = int(np.argmax(total))
        return (int(first[best]), int(second[best])) if total[best] > least else None


def pack_tightly(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", end_id: int = 2,
                 size: int = 1024, plain_markers: bool = True) -> DataFrame:
    """Packs all documents into sequences of at most size tokens; one row per piece.

    Columns: the key; piece (0, 1, ... in the document); start and length in the
    document's ids; tokens (the ids as little-endian unsigned 32-bit numbers);
    sequence_id; offset in the sequence.  A document's ids end with end_id.  A NULL or
    empty text has that id alone; equal rows and NULL keys are packed as often as they
    occur; other columns are left out.  An empty table gives no rows.  tokenizer_file is
    read on the driver.  With plain_markers, the name of a special token in a text is
    plain text, otherwise it is that token.  A task holds at most WAITING_TOKENS and the
    longest text in memory.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = pa.schema([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, np.ndarray]]:
        tokenizer = worker_tokenizer(definition, plain_markers)
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), plain_text(batch.column(1))
            for a, b in slices(texts, SLICE_BYTES):
                ids, offsets = tokenizer.ids(texts[a:b])
                for i in range(b - a):
                    yield keys[a + i], np.append(ids[offsets[i]:offsets[i + 1]], np.uint32(end_id))

    def sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
        packer = TightPacker(size)
        for name, ids in documents(batches):
            first = len(ids) % size
            for piece, end in enumerate(range(first or size, len(ids) + 1, size)):
                start = max(end - size, 0)
                row = (name, piece, start, end - start, ids[start:end].tobytes())
                if end - start == size:
                    yield [row]
                else:
                    packer.add(end - start, row)
            if packer.tokens > WAITING_TOKENS:
                yield from packer.sequences(leave=WAITING_TOKENS // 2)
        yield from packer.sequences()

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for number, pieces in enumerate(sequences(batches), TaskContext.get().partitionId() << PARTITION_BITS):
            offset = 0
            for row in pieces:
                yield *row, number, offset
                offset += row[3]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for head in batches:
            for made in batched(placed(chain([head], batches)), 4096):
                name, *rest = zip(*made)
                columns = [pa.array(x, t) for x, t in zip(rest, schema.types)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name, head.schema.field(0).type), *columns], ["key", *schema.names])

    parts = max(1, docs.count() // PARTITION_DOCUMENTS)
    return rows.coalesce(parts).mapInArrow(pack, f"key {kind}, {PIECES}").withColumnRenamed("key", key)
