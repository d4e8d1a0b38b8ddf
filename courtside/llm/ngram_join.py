"""Exact Jaccard join of texts on word shingles, by PartEnum signatures.

Texts with equal shingle sets form one class, so copies cost nothing further.  Two
similar sets of one size band differ in few elements.  The hashed shingle domain is
cut into more groups than that many differences can touch, so some group is (nearly)
untouched; each class sends a signature per group, and similar classes share several.
How many is known from the sizes, so classes that share fewer are not compared.

The classes of a frequent signature are not paired with each other.  Each is compared
with one of them, the centre, which connects some groups.  Near copies share most of their
signatures, so the other groups overlap: those with one centre are merged into its
neighbourhood, and a class goes there once, not once per signature.  The classes of a
neighbourhood are dealt into slices, and each two slices meet in one task, which counts
the common shingles of all its classes with matrix products.  It returns one link per
class that is connected to another, so no group is expanded into rows of pairs and no
connection is lost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from courtside.llm.arrow_text import plain_text, slices, words
from courtside.llm.components import components
from courtside.llm.hashing import mixed
from courtside.llm.storage import stored

SLICE_BYTES = 4 << 20
#: Sets of one size band differ in size by at most this factor; larger sets get more signatures.
BAND = 1.5
#: Up to so many differences, a group may hold one; beyond, the untouched groups are enough.
FEW = 32
#: Signatures of more classes than this are frequent.
FREQUENT = 16
#: Classes of one slice of a frequent signature.
SLICE = 512
#: Shingles counted in one matrix product.
COLUMNS = 4096
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text, the sorted 64-bit hashes of its distinct shingles of size words.

    ASCII letters are lower-cased.  A text with fewer words has all of them as one shingle.
    """
    found: list[np.ndarray] = []
    for a, b in slices(texts, SLICE_BYTES):
        flat, rows = words(pc.ascii_lower(texts[a:b]))
        coded = flat.dictionary_encode()
        names = np.array(coded.dictionary.to_pylist(), object)
        hashes = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
        word = mixed(hashes)[coded.indices.to_numpy()] if len(names) else hashes
        bounds = np.searchsorted(rows, np.arange(b - a + 1))
        whole = np.zeros(max(len(word) - size + 1, 0), np.uint64)
        for i in range(size):
            whole = whole * MIX + word[i:i + len(whole)]
        whole = mixed(whole)
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start >= size:
                one = np.sort(whole[start:end - size + 1])
                found.append(one[np.concatenate(([True], one[1:] != one[:-1]))])
            else:
                short = np.full(min(end - start, 1), end - start, np.uint64)  # one number, or none
                for w in word[start:end]:
                    short = mixed(short * MIX + w)
                found.append(short)
    return found


def signatures(shingles: np.ndarray, percent: int) -> list[tuple[int, int, np.ndarray]]:
    """Size bands of a set, each with the signatures needed for a match and the set's signatures.

    Any two sets with a Jaccard similarity of percent or more have a band in common in
    which they share at least as many signatures as either of them needs.  A negative need
    stands for a set with many empty parts, which sends signatures of these too: so many are
    shared with others of its kind, while for any other set that one's own need holds.
    """
    size = len(shingles)
    if size == 0:
        return []
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(shingles + MIX))))
    first = int(math.log(size) / math.log(BAND) + 1e-9)
    # A partner may be smaller or larger: this set also joins the band above if one can lie there.
    bands = {first, int(math.log(size * 100 / percent) / math.log(BAND) + 1e-9)}
    found = []
    for band in bands:
        most = BAND ** (band + 1)
        differ = int(2 * most * (100 - percent) / (100 + percent) + 1e-9)
        allowed = 1 if differ < FEW else 0
        # Room for the groups that hold nothing by chance: about a seventh at a similarity of 80.
        spare = 1 + differ // 4 if allowed == 0 else 1 + differ // 16
        groups, parts = differ // (1 + allowed) + 1 + spare, 4 if allowed else 1
        edges = (np.arange(1, groups * parts) * (2.0**64 / (groups * parts))).astype(np.uint64)
        at = np.concatenate(([0], np.searchsorted(shingles, edges), [size]))
        sums, counts = np.diff(total[at]).reshape(groups, parts), np.diff(at).reshape(groups, parts)
        if allowed:  # leave out each part in turn: the one with the difference is among them
            sums, counts = sums.sum(1, keepdims=True) - sums, counts.sum(1, keepdims=True) - counts
        filled = counts > 0
        # One group more than these is untouched, so empty ones say nothing unless there are more.
        empty = int((~filled).any(1).sum())
        need = 1 + spare - empty
        if empty > spare:
            filled[:], need = True, -(1 + spare)
        number = np.arange(groups * parts, dtype=np.uint64).reshape(groups, parts)
        found.append((band, need, mixed(sums + mixed(number * np.uint64(1024) + np.uint64(band)))[filled]))
    return found


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: the key, n_shingles, and component_id.

    Documents are linked if 100 * intersection >= percent * union of their shingle
    sets.  component_id is the smallest key reachable by links.  A NULL text or one
    without words has no shingles and no links.  Rows with equal keys, or without one,
    count as one document each; component_id is NULL where no key is reachable.  Other
    columns are left out; an empty table gives no rows.
    """
    @F.arrow_udf("struct<n:bigint,node:bigint>")
    def describe(column: pa.Array) -> pa.Array:
        sets = shingle_sets(plain_text(column), shingle)
        return pa.StructArray.from_arrays(
            [pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_number, sets), pa.int64())], ["n", "node"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed: set[int] = set()  # copies of one task send their signatures once
        for batch in batches:
            column = plain_text(batch["text"])
            for a, b in slices(column, SLICE_BYTES):
                found = []
                for one in shingle_sets(column[a:b], shingle):
                    node = _number(one)
                    if node not in signed:
                        signed.add(node)
                        found += [(node, *of_band) for of_band in signatures(one, percent)]
                if found:
                    node, band, need, groups = zip(*found)
                    times = [len(g) for g in groups]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(np.array(node, np.int64), times)), pa.array(np.repeat(np.array(band, np.int32), times)),
                         pa.array(np.repeat(np.array(need, np.int32), times)), pa.array(np.concatenate(groups).view(np.int64))],
                        ["node", "band", "need", "group"])

    @F.arrow_udf("struct<node:bigint,set:array<bigint>>")
    def shingles(column: pa.Array) -> pa.Array:
        sets = shingle_sets(plain_text(column), shingle)
        return pa.StructArray.from_arrays([pa.array(map(_number, sets), pa.int64()), _lists(sets)], ["node", "set"])

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    described = stored(texts.select("key", describe("text").alias("set")).select("key", "set.*"))
    classes = stored(described.where("n > 0").groupBy("node").agg(F.min("key").alias("key")))
    signed = texts.select("text").mapInArrow(sign, "node bigint, band int, need int, group bigint")
    shared = _sized(_sized(signed).distinct())  # copies of several tasks meet here
    frequent = F.sum((F.col("size") > FREQUENT).cast("int")).over(Window.partitionBy("node", "band"))
    groups = stored(shared.withColumn("frequent", frequent))
    pairs = stored(_candidates(groups.where(F.col("size") <= FREQUENT)))
    groups = stored(_sized(groups.where((F.col("size") > FREQUENT) & (F.col("frequent") >= F.greatest("need", F.lit(1)))).select("node", "group")))
    compared = groups.select("node").union(pairs.select("node")).union(pairs.select("centre")).distinct()
    # One document of each class gives its set.  Hashing the few keys saves sorting the texts.
    givers = stored(classes.join(compared, "node", "left_semi").select(F.col("key").alias("giver")).distinct())
    sets = _likely(texts, "key", givers, "giver").join(givers.hint("shuffle_hash"), F.col("key").eqNullSafe(F.col("giver")), "left_semi").select(shingles("text").alias("set")).select("set.*")
    sets = stored(sets.dropDuplicates(["node"]) if _repeats(described) else sets)
    links = stored(_similar_pairs(pairs.union(_centred(groups).where("centre != node")).distinct(), sets, percent))
    links = stored(links.union(_connected_in_groups(_neighbourhoods(_unconnected(groups, links)), sets, percent)))
    linked = stored(components(links).join(classes, "node"))
    smallest = linked.groupBy("component").agg(F.min("key").alias("smallest"))
    by_class = classes.join(linked.join(smallest, "component").select("node", "smallest"), "node", "left").select(
        "node", F.coalesce("smallest", "key").alias("component"))
    return described.join(by_class, "node", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.coalesce("component", "key").alias("component_id"))


def _likely(rows: DataFrame, key: str, wanted: DataFrame, name: str) -> DataFrame:
    """The rows whose key is among the wanted ones, and about an eighth of the others.

    A small table of bits, eight for each wanted key, tells them apart where they are
    read, so that the others need not be shuffled.
    """
    words = wanted.count() // 8 + 1
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(64 * words))
    bits = wanted.select(place(name).alias("place")).groupBy(F.expr("place div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
    found = (F.expr("place div 64") == F.col("word")) & F.expr("getbit(bits, cast(place % 64 as int)) = 1")
    return rows.withColumn("place", place(key)).join(F.broadcast(bits), found, "left_semi").drop("place")


def _number(shingles: np.ndarray) -> int | None:
    """The number of the class of texts with these shingles."""
    return int.from_bytes(hashlib.md5(shingles.tobytes()).digest()[:8], "little", signed=True) if len(shingles) else None


def _repeats(described: DataFrame) -> bool:
    """Whether some keys, or missing ones, stand in several rows."""
    return described.groupBy("key").count().where("count > 1").limit(1).count() > 0


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.uint64).view(np.int64)))


def _sized(signed: DataFrame) -> DataFrame:
    """The rows of groups with several members, with their number."""
    return signed.withColumn("size", F.count("*").over(Window.partitionBy("group"))).where("size > 1")


def _candidates(groups: DataFrame) -> DataFrame:
    """Pairs (centre, node) that share enough groups to be similar.

    They may share frequent groups besides.  If both have enough of these to match by
    them alone, any frequent group they share brings them together elsewhere.
    """
    other = groups.select("group", F.col("node").alias("centre"), F.col("need").alias("need_"), F.col("frequent").alias("frequent_"))
    one = F.lit(1)
    elsewhere = (F.col("frequent") >= F.greatest("need", one)) & (F.col("frequent_") >= F.greatest("need_", one))
    # Two negative needs are equal in a band; of one negative and one positive, the positive holds.
    needed = F.abs(F.greatest("need", "need_")) - F.when(elsewhere, 0).otherwise(F.least("frequent", "frequent_"))
    return groups.join(other, "group").where("centre < node").groupBy(
        "centre", "node", "band", needed.alias("needed")).count().where("count >= needed").select("centre", "node").distinct()


def _similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (centre, node) with similar sets, as links (a, b)."""
    common = F.size(F.array_intersect("set", "other"))
    return pairs.join(sets, "node").join(sets.select(F.col("node").alias("centre"), F.col("set").alias("other")), "centre").where(
        100 * common >= percent * (F.size("set") + F.size("other") - common)).select(
        F.col("centre").alias("a"), F.col("node").alias("b"))


def _centred(groups: DataFrame) -> DataFrame:
    """Pairs (centre, node): each node of a group with the one that shares most signatures, itself included."""
    degree = groups.groupBy("node").agg(F.sum("size").alias("degree"))
    centred = groups.join(degree, "node").groupBy("group").agg(F.max(F.struct("degree", "node"))["node"].alias("centre"))
    return groups.join(centred, "group").select("centre", "node").distinct()


def _neighbourhoods(groups: DataFrame) -> DataFrame:
    """The groups with one centre as one group each; nodes that shared a group still do."""
    return _sized(_centred(groups).select(F.col("centre").alias("group"), "node"))


def _unconnected(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups whose nodes the links do not all connect."""
    part = F.coalesce("component", "node")
    parts = groups.join(components(links), "node", "left").groupBy("group").agg(
        F.min(part).alias("first"), F.max(part).alias("last"))
    return groups.join(parts.where("first != last"), "group", "left_semi")


def _connected_in_groups(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar nodes of each group; groups has the columns group, node and size."""
    kind = groups.schema["node"].dataType.simpleString()

    def connect(table: pa.Table) -> pa.Table:
        part = connected_sets(_arrays(table["set"].combine_chunks()), percent)
        linked = np.flatnonzero(part != np.arange(len(part)))
        return pa.table({"a": table["node"].take(part[linked]), "b": table["node"].take(linked)})

    # A node meets each slice of its group in a task of its own.
    slices_ = F.ceil(F.col("size") / SLICE).cast("int")
    dealt = groups.withColumn("slice", F.pmod(F.xxhash64("node"), slices_).cast("int")).select(
        "group", "node", "slice", F.explode(F.sequence(F.lit(0), slices_ - 1)).alias("other"))
    return dealt.join(sets, "node").select(
        "group", F.least("slice", "other").alias("first"), F.greatest("slice", "other").alias("second"), "node", "set").groupBy(
        "group", "first", "second").applyInArrow(connect, f"a {kind}, b {kind}")


def connected_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the first one that it is connected with by similar sets."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[code] > 1
    column = (np.cumsum(seen > 1) - 1)[code[shared]]
    order = np.argsort(column)
    column, owner = column[order], owner[shared][order]
    common = np.diag(np.zeros(len(sets), np.float32))
    cuts = np.searchsorted(column, np.arange(0, column[-1] + 1 + COLUMNS, COLUMNS)) if len(column) else []
    for a, b in zip(cuts[:-1], cuts[1:]):
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owner[a:b], column[a:b] % COLUMNS] = 1
        common += held @ held.T
    similar = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
    part = np.full(len(sets), -1)
    for first in range(len(sets)):
        reached = np.array([first]) if part[first] < 0 else np.zeros(0, np.int64)
        while len(reached):
            part[reached] = first
            reached = np.flatnonzero(similar[reached].any(0) & (part < 0))
    return part


def _arrays(column: pa.Array) -> list[np.ndarray]:
    values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
