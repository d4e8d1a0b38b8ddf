"""Removal of passages that occur in an earlier document, with distributed suffix arrays.

A repeated string of LENGTH bytes is found in three steps.

1. Every window of LENGTH bytes has an anchor: the sequence of ANCHOR bytes in it
   with the smallest hash.  Equal windows have equal anchors.  Neighbouring windows
   mostly share theirs, so anchors are few.  Those seen in one document only are dropped.
2. The fragments of text around the remaining anchors go to the anchor's bucket.
   There a suffix array brings equal windows together: only suffixes smaller than
   their successor are sorted; all others are induced by scanning the buckets of first
   bytes.  Neighbours whose common prefix reaches LENGTH are equal windows, and the
   smallest key among their documents keeps the passage.
   Around a frequent anchor many documents have text of their own.  Its fragments are
   cut into single windows, dealt by a digest of all their bytes: equal ones still meet.
3. The spans found go back to the documents.

Documents are read in parts of bounded size.  A part sends each anchor and each
fragment once, however many of its documents hold it.  Its anchors travel packed, in
one row for each share of all anchors: as rows of their own they would take twice the room.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from courtside.llm.arrow_text import plain_text, slices, text_bytes
from courtside.llm.hashing import mixed

ANCHOR = 20
SLICE_BYTES = 1 << 20
PART_BYTES = 24 << 20
#: An anchor with more bytes of fragments than this is frequent.
BUCKET_BYTES = 2 << 20
#: Buckets of single windows for each bucket of fragments; each byte of text may start a window.
WINDOW_BUCKETS = 2
DIGEST = 16
MULTIPLIER = 0x9E3779B97F4A7C15


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: anchors, rows, first and last window starts."""
    n, size = len(data), min(ANCHOR, length)
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    # Hashes of 1, 2, 4, ... bytes are joined to one of size bytes.
    power, width, joined, done = data.astype(np.uint64) + np.uint64(1), 1, None, 0
    while True:
        if size & width:
            if joined is None:
                joined = power
            else:
                joined = joined[:n - done - width + 1] * np.uint64(pow(MULTIPLIER, width, 1 << 64))
                joined = joined + power[done:done + len(joined)]
            done += width
        if done == size:
            break
        power = power[:-width] * np.uint64(pow(MULTIPLIER, width, 1 << 64)) + power[width:]
        width *= 2
    joined = (joined ^ (joined >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    least, span, wide = joined ^ (joined >> np.uint64(29)), 1, length - size + 1
    while span * 2 <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if wide > span:
        least = np.minimum(least[:span - wide], least[wide - span:])
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    inside = np.flatnonzero(np.arange(len(least)) + length <= offsets[1:][rows])
    if len(inside) == 0:
        return least[:0], rows[:0], inside, inside
    least, rows = least[inside], rows[inside]
    new = np.ones(len(inside), bool)
    new[1:] = (least[1:] != least[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(inside)) - 1
    return least[first], rows[first], inside[first], inside[last]


def content_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes between each first and end, good enough to estimate how many differ."""
    powers = np.full(len(data) + 1, MULTIPLIER, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    total = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], dtype=np.uint64))
    return mixed((total[end] - total[first]) * powers[len(data) - first])


def window_digests(data: np.ndarray, at: np.ndarray, length: int) -> bytes:
    """A digest of DIGEST bytes for each window of length bytes that starts at the given places."""
    value = _words_at(data)
    halves = np.empty((len(at), 2), np.uint64)
    for half in range(2):
        state = np.full(len(at), half + 1, np.uint64)
        for step in [*range(0, length - 7, 8), length - 8]:
            state = mixed(state * np.uint64(MULTIPLIER) + value[at + step])
        halves[:, half] = state
    return halves.tobytes()


def merged_windows(digests: bytes, places: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Of each distinct digest: four of its bytes as a number, the digest, and its places as bytes."""
    low, high = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    order = np.lexsort((low, high))
    low, high = low[order], high[order]
    first = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1])))
    names = np.stack((low[first], high[first]), 1)
    return (low[first] & np.uint64(0xFFFFFFFF), _binaries(np.arange(len(first) + 1) * DIGEST, names),
            _binaries(np.append(first, len(order)) * 16, places[order]))


def cut_out(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes between each first and end, which may overlap."""
    ends = np.append(0, np.cumsum(end - first))
    return _binaries(ends, data[np.repeat(first - ends[:-1], end - first) + np.arange(ends[-1])])


def merged_fragments(found: pa.Table) -> pa.Table:
    """One row for each distinct fragment: its bucket, its bytes, and its places (key and start) as bytes.

    The work is done on columns: objects for each fragment would take many times the room of the text.
    """
    coded = found["fragment"].dictionary_encode()
    code = np.concatenate([c.indices.to_numpy() for c in coded.chunks])
    order = np.argsort(code, kind="stable")
    first = np.flatnonzero(np.diff(code[order], prepend=-1))
    places = np.stack((found["key"].to_numpy()[order], found["start"].to_numpy()[order]), 1)
    return pa.table({"bucket": found["bucket"].to_numpy()[order[first]], "fragment": coded.chunks[-1].dictionary,
                     "places": _binaries(np.append(first, len(order)) * 16, places)})


def _binaries(ends: np.ndarray, values: np.ndarray) -> pa.Array:
    """The bytes of values, cut at the given ends."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [
        None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(values.tobytes())]).cast(pa.binary())


def packed_anchors(anchor: np.ndarray, part: np.ndarray, mark: np.ndarray) -> pa.Table:
    """One row for each run of anchors of one share and part: share, part, anchors, marks.

    The upper half of an anchor is its share, the lower half its name there; a mark is one byte.
    """
    share = (anchor >> np.uint64(32)).astype(np.int32)
    new = np.append(True, (share[1:] != share[:-1]) | (part[1:] != part[:-1]))[:len(anchor)]
    first = np.flatnonzero(new)
    ends = np.append(first, len(anchor))
    return pa.table({"share": share[first], "part": part[first].astype(np.int32),
                     "anchors": _binaries(ends * 4, anchor.astype(np.uint32)), "marks": _binaries(ends, mark.astype(np.uint8))})


def unpacked_anchors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors, parts and marks of packed rows."""
    names, marks = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("anchors", np.uint32), ("marks", np.uint8)))
    times = [len(m) for m in table["marks"].to_pylist()]
    share, part = (np.repeat(table[c].to_numpy(), times) for c in ("share", "part"))
    return share.astype(np.uint64) << np.uint64(32) | names, part, marks


def met_anchors(table: pa.Table, most: int) -> pa.Table:
    """Of one share of the anchors, those of several documents, for each part that has them.

    Frequent ones, with more than most bytes of fragments, are marked.  A part sends an anchor
    once.  Its mark holds the bytes of its fragments, as four times their binary logarithm,
    and in the highest bit whether several documents of the part have it.
    """
    anchor, part, mark = unpacked_anchors(table)
    order = np.argsort(anchor, kind="stable")
    anchor, part, mark = anchor[order], part[order], mark[order]
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    times = np.diff(first, append=len(anchor))
    shared = np.repeat((times > 1) | (np.maximum.reduceat(mark, first) > 127), times)
    frequent = np.repeat(np.add.reduceat(np.exp2((mark & 127).astype(np.float64) / 4), first) > most, times)
    anchor, part, frequent = anchor[shared], part[shared], frequent[shared]
    order = np.argsort(part, kind="stable")
    return packed_anchors(anchor[order], part[order], frequent[order])


def suffix_order(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted positions, sorted by at least the first depth bytes from there (two-stage sorting)."""
    n = len(data)
    change = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    rising = np.append(data[change[:-1]] < data[change[:-1] + 1], False)
    smaller = np.repeat(rising, np.diff(change, prepend=-1))  # than its successor
    # A suffix that is not smaller needs those behind it, up to the next that is.
    direct = np.append(np.flatnonzero(smaller), n)
    needed = np.zeros(n + 1, np.int64)
    np.add.at(needed, wanted, 1)
    np.add.at(needed, np.minimum(direct[np.searchsorted(direct, wanted)], n - 1) + 1, -1)
    needed = np.cumsum(needed)[:n] > 0
    smaller[n - 1] = True  # the last suffix has no successor: it is sorted directly
    first_stage = _sorted_directly(data, np.flatnonzero(needed & smaller), depth)
    induced = needed & ~smaller
    heads = np.searchsorted(data[first_stage], np.arange(257))
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        waves = queues[byte]
        wave = np.concatenate(waves) if waves else np.zeros(0, np.int64)
        bucket = [wave]
        while len(wave):  # longer runs of this byte follow the shorter ones
            before = wave[wave > 0] - 1
            wave = before[induced[before] & (data[before] == byte)]
            bucket.append(wave)
        done = np.concatenate([*bucket, first_stage[heads[byte]:heads[byte + 1]]])
        order.append(done)
        before = done[done > 0] - 1
        before = before[induced[before] & (data[before] > byte)]
        if len(before):
            before = before[np.argsort(data[before], kind="stable")]
            cuts = np.flatnonzero(np.diff(data[before])) + 1
            for group in np.split(before, cuts):
                queues[data[group[0]]].append(group)
        queues[byte] = []
    marked = np.zeros(n, bool)
    marked[wanted] = True
    order = np.concatenate(order)
    return order[marked[order]]


def _words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that sorts like them."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    value = np.zeros(len(data), np.uint64)
    for i in range(8):
        value = value << np.uint64(8) | padded[i:i + len(data)]
    return value


def _sorted_directly(data: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by their next depth bytes; only ties look at the next eight."""
    value = _words_at(data)
    order, place = at[np.argsort(value[at])], np.arange(len(at))
    group, ties = np.zeros(len(at), np.int64), place
    for step in range(0, depth, 8):
        if step:
            key = value[np.minimum(order[ties] + step, len(data) - 1)]
            sort = np.lexsort((key, group))
            order[ties] = order[ties][sort]
            group = group[sort]
        key = value[np.minimum(order[ties] + step, len(data) - 1)]
        new = np.ones(len(ties), bool)
        new[1:] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        number = np.cumsum(new)
        shared = np.bincount(number)[number] > 1
        ties, group = ties[shared], number[shared]
        if len(ties) == 0:
            break
    return order


def _equal_neighbours(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each position's common prefix with the one before it in order reaches length."""
    value, equal = _words_at(data), np.ones(len(order), bool)
    equal[:1] = False
    for step in [*range(0, length - 7, 8), length - 8]:
        key = value[order + step]
        equal[1:] &= key[1:] == key[:-1]
    return equal


def earliest_holders(fragments: list[bytes], keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of the fragments, the smallest key of a fragment that holds it too.

    Returns these keys and the offsets of the fragments' windows in them.
    """
    sizes = np.array([len(f) for f in fragments], np.int64)
    starts = np.cumsum(sizes) - sizes
    windows = sizes - length + 1
    offsets = np.append(0, np.cumsum(windows))
    owner = np.repeat(np.arange(len(fragments)), windows)
    position = starts[owner] + np.arange(offsets[-1]) - offsets[owner]
    data = np.frombuffer(b"".join(fragments), np.uint8)
    order = suffix_order(data, position, length)
    group = np.flatnonzero(~_equal_neighbours(data, order, length))
    window = np.searchsorted(position, order)
    least = np.minimum.reduceat(keys[owner[window]], group)
    holders = np.empty(len(order), np.int64)
    holders[window] = np.repeat(least, np.diff(group, append=len(order)))
    return holders, offsets


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50,
                whole_characters: bool = False) -> DataFrame:
    """All documents with the bytes cut that a document with a smaller key holds as well.

    A byte goes if some string of length bytes around it also starts in a document
    with a smaller key; texts are judged as they came, not as they are after cutting.
    Adds kept (the remaining UTF-8 bytes) and spans, an array of (start, end) byte
    offsets that were cut, sorted and not touching each other; the text column itself
    is left out.  whole_characters also drops what is left of a character cut in half.
    NULL texts count as empty.  Keys must be whole numbers and not NULL; rows with one
    key count as one document.  length must be at least 8.  Other columns stay; those
    named kept or spans are replaced.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "kept", "spans")]
    size = docs.agg(F.sum(F.octet_length(text).cast("bigint"))).first()[0] or 0
    parts, buckets = math.ceil(size / PART_BYTES) or 1, math.ceil(size / BUCKET_BYTES) or 1
    part_of = lambda column: F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
    texts = docs.select(part_of(F.col(key).cast("bigint")).alias("part"), F.col(key).cast("bigint").alias("key"),
                        F.col(text).alias("text"), F.struct(*others).alias("row"))

    def runs(table: pa.Table):
        """Slice by slice: the bytes, document keys, offsets and anchor runs of a part."""
        column, keys = plain_text(table["text"]), table["key"].to_numpy()
        for a, b in slices(column, SLICE_BYTES):
            data, offsets = text_bytes(column[a:b])
            anchor, *rest = anchor_runs(data, offsets, length)
            # There are as many shares as parts, so chance matches of the names stay as rare in a larger corpus.
            yield data, keys[a:b], offsets, (anchor % np.uint64(parts) << np.uint64(32) | anchor >> np.uint64(32), *rest)

    def anchors(table: pa.Table) -> pa.Table:
        found = [(r[0], keys[r[1]], content_hashes(data, r[2], r[3] + length), r[3] - r[2] + length)
                 for data, keys, _, r in runs(table)]
        anchor, owner, content, size = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((content, anchor))
        anchor, owner, content, size = anchor[order], owner[order], content[order], size[order]
        new = np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)]
        size[1:][~new[1:] & (content[1:] == content[:-1])] = 0  # equal fragments are sent once
        first = np.flatnonzero(new)
        if len(first) == 0:
            return packed_anchors(anchor, anchor, anchor)
        several = np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first)
        mark = np.minimum(np.rint(4 * np.log2(np.add.reduceat(size, first))), 127) + 128 * several
        return packed_anchors(anchor[first], np.full(len(first), table["part"][0].as_py()), mark)

    def fragments(table: pa.Table, wanted: pa.Table) -> pa.Table:
        known, _, frequent = unpacked_anchors(wanted)
        order = np.argsort(known)
        known, frequent = known[order], frequent[order] > 0
        whole, single = [], []
        for data, keys, offsets, (anchor, row, first, last) in runs(table) if len(known) else ():
            place = np.minimum(np.searchsorted(known, anchor), len(known) - 1)
            shared, alone = known[place] == anchor, frequent[place]
            keep = shared & ~alone
            whole.append(pa.table({
                "bucket": (mixed(anchor[keep]) % np.uint64(buckets)).astype(np.int32), "key": keys[row[keep]],
                "start": (first - offsets[row])[keep], "fragment": cut_out(data, first[keep], last[keep] + length)}))
            row, first, last = (x[shared & alone] for x in (row, first, last))
            count = last - first + 1
            row = np.repeat(row, count)
            window = np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(row))
            if len(window):
                number, digest, places = merged_windows(
                    window_digests(data, window, length), np.stack((keys[row], window - offsets[row]), 1))
                number = buckets + (number % np.uint64(WINDOW_BUCKETS * buckets)).astype(np.int32)
                single.append(pa.table({"bucket": pa.array(number, pa.int32()), "fragment": digest, "places": places}))
        empty = pa.schema([("bucket", pa.int32()), ("fragment", pa.binary()), ("places", pa.binary())]).empty_table()
        return pa.concat_tables([merged_fragments(pa.concat_tables(whole)) if whole else empty, *single])

    def found_again(table: pa.Table) -> pa.Table:
        coded = table["fragment"].combine_chunks().dictionary_encode()
        codes = coded.indices.to_numpy()
        places = [np.frombuffer(p, np.int64).reshape(-1, 2) for p in table["places"].to_pylist()]
        first_keys = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(first_keys, codes, np.array([p[:, 0].min() for p in places]))
        if table["bucket"][0].as_py() < buckets:
            holders, offsets = earliest_holders(coded.dictionary.to_pylist(), first_keys, length)
        else:  # digests of single windows
            holders, offsets = first_keys, np.arange(len(first_keys) + 1)
        new = np.append(True, holders[1:] != holders[:-1])
        new[offsets[:-1]] = True
        cuts = np.flatnonzero(new)  # stretches of windows of one fragment with one earliest holder
        ends = np.append(cuts[1:], len(holders))
        of = np.searchsorted(offsets, cuts, side="right") - 1
        stretches = np.searchsorted(of, np.arange(len(offsets)))
        # One row for each place of a fragment and each stretch in it.
        sizes = np.array([len(p) for p in places])
        place, code = np.concatenate(places), np.repeat(codes, sizes)
        count = stretches[code + 1] - stretches[code]
        place, code = np.repeat(place, count, 0), np.repeat(code, count)
        stretch = stretches[code] + np.arange(len(code)) - np.repeat(np.cumsum(count) - count, count)
        later = place[:, 0] > holders[cuts[stretch]]
        place, code, stretch = place[later], code[later], stretch[later]
        start = place[:, 1] + cuts[stretch] - offsets[code]
        key_, start, end = _merged(place[:, 0], start, start + ends[stretch] - cuts[stretch] + length - 1)
        return pa.table({"key": key_, "start": start, "end": end})

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        key_, start, end = _merged(*(spans[c].to_numpy() for c in ("key", "start", "end")))
        keys = table["key"].to_numpy()
        low, high = np.searchsorted(key_, keys), np.searchsorted(key_, keys, side="right")
        kept, gone = [], []
        for value, a, b in zip(table["text"].to_pylist(), low.tolist(), high.tolist()):
            raw, at, left = (value or "").encode(), 0, []
            pairs = list(zip(start[a:b].tolist(), end[a:b].tolist()))
            for s, e in pairs:
                left.append(raw[at:s])
                at = e
            rest = b"".join([*left, raw[at:]])
            kept.append(rest.decode("utf-8", "ignore").encode() if whole_characters and pairs else rest)
            gone.append([{"start": s, "end": e} for s, e in pairs])
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"row": table["row"], "kept": pa.array(kept, pa.binary()), "spans": pa.array(gone, spans_type)})

    by_part = texts.groupBy("part")  # one exchange of the texts serves all three passes
    packed, most = "share int, part int, anchors binary, marks binary", BUCKET_BYTES
    shared = by_part.applyInArrow(anchors, packed).groupBy("share").applyInArrow(lambda table: met_anchors(table, most), packed)
    pieces = by_part.cogroup(shared.groupBy("part")).applyInArrow(
        fragments, "bucket int, fragment binary, places binary")
    spans = pieces.groupBy("bucket").applyInArrow(found_again, "key bigint, start bigint, end bigint")
    spans = spans.withColumn("part", part_of(F.col("key")))
    # The row's own type says which columns are never NULL; a type in words would not.
    out = StructType([texts.schema["row"], *StructType.fromDDL("kept binary, spans array<struct<start:bigint,end:bigint>>")])
    done = by_part.cogroup(spans.groupBy("part")).applyInArrow(cut, out)
    return done.select("row.*", "kept", "spans")


def _merged(key: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted spans by key; those that overlap or touch become one."""
    order = np.lexsort((start, key))
    key, start, end = key[order], start[order], end[order]
    if len(key) == 0:
        return key, start, end
    # Moving each key's spans behind all earlier ones makes one running maximum do for all.
    number = np.cumsum(np.append(False, key[1:] != key[:-1])) * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + number)
    first = np.flatnonzero(np.append(True, (start + number)[1:] > reach[:-1]))
    return key[first], start[first], np.maximum.reduceat(end, first)
