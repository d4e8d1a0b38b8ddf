"""Hierarchical packing of tokenised documents into training windows of several sizes.

Each document becomes token ids and an end id.  Whole windows are cut from its
front; the remainder is routed to the smallest tier that holds it.  Each tier is
packed into windows of its own size, the longest tier first: its longest remainder
opens a window, and the gap is filled from it and the shorter tiers, largest fitting
remainder first.  When none fits whole, one is cut to fill the gap, so windows are
full.  What is left at the end of a partition goes into one padded window.

Partitions are packed independently in one pass: texts are not shuffled, and only
pools of remainders are held in memory.  The pieces are written to the shared folder
once.  The number of windows that each partition made of each size then places all
windows of one size in a row, which is cut into step groups of near equal size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from courtside.llm.arrow_text import plain_text, slices
from courtside.llm.storage import stored
from courtside.llm.tokenizing import worker_tokenizer

SLICE_BYTES = 4 << 20
POOL_DOCUMENTS = 4096

PIECES = ("start bigint, length bigint, tokens binary, doc_tokens bigint, sequence_id bigint, offset bigint,"
          " window int, number bigint")
#: A sequence id is the partition's number, moved by so many bits, and the sequence's number in it.
PARTITION_BITS = 36


class WindowPacker:
    """Packs documents into windows; pieces come out as rows of PIECES after the document's key."""

    def __init__(self, tiers: list[int], first_id: int):
        self.tiers = sorted(tiers)
        self.window = self.tiers[-1]
        #: By tier, the remainders it is the smallest to hold: tokens left, order, start, document.
        self.pools: list[list[tuple[int, int, int, tuple]]] = [[] for _ in self.tiers]
        self.left = [0] * len(self.tiers)  # tokens in each pool
        self.order, self.next_id = 0, first_id
        self.made = dict.fromkeys(self.tiers, 0)

    def add(self, key, ids: np.ndarray) -> Iterator[tuple]:
        document, start = (key, ids), 0
        while len(ids) - start >= self.window:
            yield from self._close([(document, start, self.window)], self.window)
            start += self.window
        if start < len(ids):
            self._keep(document, start)
        if sum(map(len, self.pools)) >= POOL_DOCUMENTS:
            for tier in reversed(range(len(self.tiers))):
                yield from self._fill(tier, POOL_DOCUMENTS // 8 // len(self.tiers))

    def finish(self) -> Iterator[tuple]:
        for tier in reversed(range(len(self.tiers))):
            yield from self._fill(tier, 0)
            if self.pools[tier]:  # all that is left does not fill one window of this tier
                rest = [x for pool in reversed(self.pools) for x in reversed(pool)]
                yield from self._close([(document, start, n) for n, _, start, document in rest], self.tiers[tier])
                return

    def _keep(self, document: tuple, start: int) -> None:
        self.order += 1
        tokens = len(document[1]) - start
        tier = bisect_left(self.tiers, tokens)
        insort(self.pools[tier], (tokens, self.order, start, document))
        self.left[tier] += tokens

    def _take(self, pieces: list, tier: int, at: int, room: int) -> int:
        tokens, _, start, document = self.pools[tier].pop(at)
        self.left[tier] -= tokens
        used = min(tokens, room)
        pieces.append((document, start, used))
        if used < tokens:
            self._keep(document, start + used)
        return used

    def _fill(self, tier: int, spare: int) -> Iterator[tuple]:
        """Closes full windows of a tier until it has at most spare remainders, or too few tokens are left."""
        size = self.tiers[tier]
        while len(self.pools[tier]) > spare and sum(self.left[:tier + 1]) >= size:
            pieces: list = []
            room = size - self._take(pieces, tier, -1, size)
            while room:
                room -= self._take(pieces, *self._fitting(tier, room), room)
            yield from self._close(pieces, size)

    def _fitting(self, tier: int, room: int) -> tuple[int, int]:
        """Tier and place of the largest remainder up to this tier that fits, or else of the smallest."""
        for shorter in range(min(tier, bisect_left(self.tiers, room)), -1, -1):
            fits = bisect_right(self.pools[shorter], (room, self.order + 1))
            if fits:
                return shorter, fits - 1
        return next(i for i, pool in enumerate(self.pools) if pool), 0

    def _close(self, pieces: list, size: int) -> Iterator[tuple]:
        offset = 0
        for (key, ids), start, length in pieces:
            yield (key, start, length, ids[start:start + length].tobytes(), len(ids), self.next_id, offset,
                   size, self.made[size])
            offset += length
        self.made[size] += 1
        self.next_id += 1


def step_groups(made: list[tuple[int, int, int]], step_tokens: int) -> list[tuple[int, int, int, int, int]]:
    """Rows of partition, window size, windows before it, all windows and step groups of that size.

    made has the number of windows by partition and size.
    """
    rows, total = [], Counter()
    for partition, size, n in sorted(made):
        rows.append((partition, size, total[size]))
        total[size] += n
    return [(partition, size, before, total[size], -(-total[size] // max(step_tokens // size, 1)))
            for partition, size, before in rows]


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                   end_id: int = 1, tiers: tuple[int, ...] = (256, 512, 1024, 2048),
                   step_tokens: int = 1 << 19, plain_markers: bool = True) -> DataFrame:
    """Packs all documents into windows of the tiers' sizes; one row per piece of a document.

    Columns: the key; start and length in the document's ids; tokens (the ids as
    little-endian unsigned 32-bit numbers); doc_tokens (ids of the document with
    its end id); sequence_id; offset in the sequence; window (the sequence's size);
    step_id (sequences of one size that together hold at most step_tokens; the groups
    of one size differ by at most one sequence).  Each id is in exactly one piece.  A NULL or empty text has its end id alone; equal
    rows are packed as often as they occur; other columns are left out.  An empty
    table gives no rows.  tokenizer_file is read on the driver.  With plain_markers, the
    name of a special token in a text is plain text, otherwise it is that token.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                        ("window", pa.int32()), ("number", pa.int64())])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition, plain_markers)
        packer = WindowPacker(list(tiers), TaskContext.get().partitionId() << PARTITION_BITS)
        key_type = None
        for batch in batches:
            key_type = batch.schema.field(0).type
            keys, texts = batch.column(0).to_pylist(), plain_text(batch.column(1))
            for a, b in slices(texts, SLICE_BYTES):
                ids, offsets = tokenizer.ids(texts[a:b])
                made = []
                for i in range(b - a):
                    made += packer.add(keys[a + i], np.append(ids[offsets[i]:offsets[i + 1]], np.uint32(end_id)))
                yield from _batch(made, schema, key_type)
        if key_type is not None:
            yield from _batch(list(packer.finish()), schema, key_type)

    pieces = stored(rows.mapInArrow(pack, f"key {kind}, {PIECES}")).withColumn(
        "partition", F.shiftright("sequence_id", PARTITION_BITS))
    made = pieces.groupBy("partition", "window").agg(F.max("number") + 1).collect()  # a row per partition and size
    groups = docs.sparkSession.createDataFrame(
        step_groups([tuple(r) for r in made], step_tokens),
        "partition bigint, window int, before bigint, total bigint, groups bigint")
    place = F.array_position(F.array(*[F.lit(t) for t in sorted(tiers)]), F.col("window")) - 1
    step = F.expr("(before + number) * groups div total") * len(tiers) + place
    return pieces.join(F.broadcast(groups), ["partition", "window"]).select(
        F.col("key").alias(key), "start", "length", "tokens", "doc_tokens", "sequence_id", "offset", "window",
        step.alias("step_id"))


def _batch(rows: list[tuple], schema: pa.Schema, key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    if rows:
        key, *rest = zip(*rows)
        columns = [pa.array(x, kind) for x, kind in zip(rest, schema.types)]
        yield pa.RecordBatch.from_arrays([pa.array(key, key_type), *columns], ["key", *schema.names])
