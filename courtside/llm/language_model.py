"""Scores of texts under a context-tree-weighted byte model learned from the corpus.

A byte is eight binary decisions, each with a tree of its own over the DEPTH bytes
before it.  A tree's node keeps a Krichevsky-Trofimov estimate of the decision after
its context.  Context-tree weighting mixes the estimates of all depths by how well
each has coded the training texts, so no depth has to be chosen.

Texts are read in parts of bounded size.  A part sends each distinct byte sequence
and word once with its training count, and gets back only the values that its own
texts need, so neither the model nor the vocabulary has to fit into one task.  The
trees are cut below the NEAR bytes next to the decision: tasks weigh the subtrees of
some of these near contexts each, and only a row per subtree goes on to the few nodes
above them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from courtside.llm.arrow_text import plain_text, slices, sums, text_bytes, words
from courtside.llm.hashing import mixed

DEPTH = 5
#: Bytes of context above which the trees are cut.
NEAR = 3
#: Follows each text; no UTF-8 text holds this byte.
END = 255
SLICE_BYTES = 1 << 19
PART_BYTES = 20 << 20
#: Counts of so many slices wait until they are merged.
MERGED_SLICES = 4
#: Tasks that weigh subtrees, for each part of the texts.
TREE_TASKS = 4


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts and their ends behind its DEPTH predecessors, as one number; text offsets."""
    data, offsets = text_bytes(texts)
    gap = DEPTH + 1
    padded = np.zeros(len(data) + gap * len(texts), np.uint64)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    padded[np.arange(len(data)) + gap * rows + DEPTH] = data
    padded[offsets[1:] + gap * np.arange(len(texts)) + DEPTH] = END
    code = np.zeros(max(len(padded) - DEPTH, 0), np.uint64)
    for i in range(gap):
        code = code << np.uint64(8) | padded[i:i + len(code)]
    kept = np.ones(len(code), bool)
    for i in range(DEPTH):  # sequences that reach over the end of a text
        kept[offsets[1:-1] + gap * np.arange(1, len(texts)) - DEPTH + i] = False
    return code[kept], offsets + np.arange(len(offsets))


#: Logarithms of the gamma function at n + 1/2 and n + 1, for counts below the tables' length.
_COUNTS = np.arange(1, 1 << 16)
HALVES = np.append(0, np.cumsum(np.log(_COUNTS - 0.5))) + 0.5 * math.log(math.pi)
WHOLES = np.append(0, np.cumsum(np.log(_COUNTS)))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    total = zeros + ones
    return (_log_gamma(zeros, 0.5, HALVES) + _log_gamma(ones, 0.5, HALVES) - _log_gamma(total, 1.0, WHOLES)
            - math.log(math.pi))


def _log_gamma(count: np.ndarray, more: float, table: np.ndarray) -> np.ndarray:
    value = table[np.minimum(count, len(table) - 1)]
    large = np.flatnonzero(count >= len(table))
    x = count[large] + more
    value[large] = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x)  # Stirling's series
    return value


def weigh(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None, steps: int):
    """Weighs the nodes of trees from given ones up; keys ascend and lose a byte with each of the steps.

    below has the log probabilities of the given nodes' subtrees, or None if they are leaves.
    Returns the keys, counts and log probabilities of the topmost nodes, and for each given
    node a base and a share: the probability of a one is base + share * that of the subtree.
    """
    levels, first = [], np.arange(len(keys))
    total = below
    for step in range(steps + 1):
        if step:
            node = keys >> np.uint64(8)
            new = np.flatnonzero(np.append(True, node[1:] != node[:-1]))[:len(node)]
            keys, first = node[new], first[new]
            zeros, ones, total = (np.add.reduceat(x, new) if len(new) else x for x in (zeros, ones, total))
        elif below is not None:
            continue
        own = log_estimate(zeros, ones)
        stop = np.ones(len(own))
        if total is not None:
            mixed_ = np.logaddexp(own, total) - math.log(2)
            stop, own = np.exp(own - math.log(2) - mixed_), mixed_
        total = own
        levels.append((first, stop, (ones + 0.5) / (zeros + ones + 1.0)))
    size = len(below) if below is not None else len(levels[0][0])
    base, share = np.zeros(size), np.ones(size)
    for first, stop, one in levels:  # from the deepest context up
        stop, one = (np.repeat(x, np.diff(first, append=size)) for x in (stop, one))
        base, share = stop * one + (1 - stop) * base, (1 - stop) * share
    return keys, zeros, ones, total, base, share


def decisions(code: np.ndarray, n: np.ndarray):
    """For each bit of the sequences' last bytes: their order, their bits, nodes, and the nodes' keys and counts.

    A node's key holds the tree, which follows from the bits before, and then the context
    with the byte next to the decision on top.
    """
    byte, before = code & np.uint64(255), (code >> np.uint64(8)).byteswap() >> np.uint64(64 - 8 * DEPTH)
    by_context = np.argsort(before)
    for i in range(8):
        tree = ((byte >> np.uint64(8 - i)) + np.uint64(1 << i)).astype(np.uint8)
        order = by_context[np.argsort(tree[by_context], kind="stable")]
        keys = tree[order].astype(np.uint64) << np.uint64(8 * DEPTH) | before[order]
        bit = (byte[order] >> np.uint64(7 - i)).astype(np.int64) & 1
        new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
        first = np.flatnonzero(new)
        ones = np.add.reduceat(n[order] * bit, first)
        yield order, bit, np.cumsum(new) - 1, keys[first], np.add.reduceat(n[order], first) - ones, ones


def score_texts(docs: DataFrame, training: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its scores; training names a boolean column of documents to learn from.

    Columns: the key and training; n_tokens (words and one end); n_known (tokens seen
    in training); train_tokens; base_score (log10 probability of the tokens under
    smoothed training frequencies); score (log10 probability of the text and its end
    under the byte model); bits_per_byte (its code length).  Words are lower-cased in
    A-Z.  A NULL text counts as empty.  Without training texts all bits are equally
    likely.  Other columns are left out; an empty table gives no rows.
    """
    size = docs.agg(F.sum(F.octet_length(text).cast("bigint"))).first()[0] or 0
    parts = math.ceil(size / PART_BYTES) or 1
    tasks = TREE_TASKS * parts
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("part"), F.col(key).alias("key"),
                        F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))

    def codes(table: pa.Table):
        """Slice by slice: rows, their sequences and words as numbers, and the offsets of both."""
        column = plain_text(table["text"])
        for a, b in slices(column, SLICE_BYTES):
            sequence, at = sequences(column[a:b])
            flat, rows = words(pc.ascii_lower(column[a:b]))
            coded = flat.dictionary_encode()
            hashes = mixed(pd.util.hash_array(np.array(coded.dictionary.to_pylist() or [""], object), categorize=False))
            word = hashes[coded.indices.to_numpy()]
            yield slice(a, b), sequence, at, word, np.searchsorted(rows, np.arange(b - a + 1))

    def count(table: pa.Table) -> pa.Table:
        learn = table["training"].to_numpy()
        found: dict[bool, list] = {False: [], True: []}
        for rows, sequence, at, word, word_at in codes(table):
            for is_word, code, offsets in ((False, sequence, at), (True, word, word_at)):
                used = np.repeat(learn[rows], np.diff(offsets))
                distinct = _counted(code[used], np.ones(np.count_nonzero(used), np.int64))
                other = _counted(code[~used], np.zeros(np.count_nonzero(~used), np.int64))
                found[is_word].append(_counted(*(np.concatenate(x) for x in zip(distinct, other))))
                if len(found[is_word]) > MERGED_SLICES:
                    found[is_word] = [_counted(*(np.concatenate(x) for x in zip(*found[is_word])))]
        out = []
        for is_word, pieces in found.items():
            code, n = _counted(*(np.concatenate(x) for x in zip(*pieces)))
            near = code if is_word else (code >> np.uint64(8)) & np.uint64((1 << 8 * NEAR) - 1)
            near = mixed(near) % np.uint64(tasks)
            out.append(pa.table({"part": np.full(len(code), table["part"][0].as_py(), np.int32), "is_word": np.full(len(code), is_word),
                                 "task": near.astype(np.int32), "code": code.view(np.int64), "n": n}))
        return pa.concat_tables(out)

    def totals(table: pa.Table, words_: bool) -> tuple[np.ndarray, np.ndarray]:
        """The task's distinct words or sequences with their counts over all parts."""
        chosen = table["is_word"].to_numpy() == words_
        return _counted(table["code"].to_numpy()[chosen].view(np.uint64), table["n"].to_numpy()[chosen])

    def subtrees(table: pa.Table) -> pa.Table:
        """A row for each tree and near context: counts and log probability of all below.

        One more row, with tree 0, has the number of words and of distinct words.
        """
        found = [weigh(keys, zeros, ones, None, DEPTH - NEAR)[:4] for *_, keys, zeros, ones in decisions(*totals(table, False))]
        n = totals(table, True)[1]
        found.append((np.zeros(1, np.uint64), *(np.array([x]) for x in (n.sum(), np.count_nonzero(n), 0.0))))
        key_, zeros, ones, total = (np.concatenate(x) for x in zip(*found))
        return pa.table({"tree": (key_ >> np.uint64(8 * NEAR)).astype(np.int32), "near": key_.view(np.int64),
                         "task": np.full(len(key_), table["task"][0].as_py(), np.int32),
                         "zeros": zeros, "ones": ones, "total": total})

    def tops(table: pa.Table) -> pa.Table:
        """How the nodes above change the probabilities of each subtree of one tree."""
        table = (table if table["tree"][0].as_py() else table.slice(0, 0)).sort_by("near")
        *_, base, share = weigh(table["near"].to_numpy().view(np.uint64), *(table[c].to_numpy() for c in ("zeros", "ones", "total")), NEAR)
        return pa.table({"task": table["task"], "near": table["near"], "base": base, "share": share})

    def vocabulary(table: pa.Table) -> pa.Table:
        is_words = table["tree"][0].as_py() == 0
        return pa.table({"words": [pc.sum(table["zeros"]).as_py() * is_words], "distinct": [pc.sum(table["ones"]).as_py() * is_words]})

    def chances(table: pa.Table, above: pa.Table) -> pa.Table:
        """For every part: the count of each of its words, the log probability of each sequence's last byte."""
        above = above.sort_by("near")
        near, base, share = above["near"].to_numpy().view(np.uint64), above["base"].to_numpy(), above["share"].to_numpy()
        code, n = totals(table, False)
        value = np.zeros(len(code))
        for order, bit, node, keys, zeros, ones in decisions(code, n):
            one = weigh(keys, zeros, ones, None, DEPTH - NEAR)[4]
            top = np.searchsorted(near, keys >> np.uint64(8 * (DEPTH - NEAR)))
            one = (base[top] + share[top] * one)[node]
            value[order] += np.log10(np.where(bit == 1, one, 1 - one))
        is_word, wanted = table["is_word"].to_numpy(), table["code"].to_numpy().view(np.uint64)
        found = np.empty(len(wanted))
        found[~is_word] = _at(code, value, wanted[~is_word])
        found[is_word] = _at(*totals(table, True), wanted[is_word])
        return pa.table({"part": table["part"], "is_word": table["is_word"], "code": table["code"], "value": found})

    def score(table: pa.Table, values: pa.Table) -> pa.Table:
        is_word = values["is_word"].to_numpy()
        known = {}
        for which in (False, True):
            code, value = (values[c].to_numpy()[is_word == which] for c in ("code", "value"))
            order = np.argsort(code.view(np.uint64))
            known[which] = code.view(np.uint64)[order], value[order]
        columns = []
        for _, sequence, at, word, word_at in codes(table):
            value, seen = _at(*known[False], sequence), _at(*known[True], word)
            columns.append((_float_sums(value, at), _float_sums(np.log10(seen + 0.5), word_at),
                            np.diff(word_at), sums(seen > 0, word_at), np.diff(at)))
        total, base, n, n_known, n_bytes = (np.concatenate(c) for c in zip(*columns))
        return pa.table({"key": table["key"], "training": table["training"], "n": n, "n_known": n_known.astype(np.int64),
                         "base": base, "score": total, "n_bytes": n_bytes})

    # No use of the counts filters them: so one exchange of the texts and one of the counts serve all passes.
    by_part = texts.groupBy("part")
    by_task = by_part.applyInArrow(count, "part int, is_word boolean, task int, code bigint, n bigint").groupBy("task")
    roots = by_task.applyInArrow(subtrees, "tree int, near bigint, task int, zeros bigint, ones bigint, total double")
    by_tree = roots.groupBy("tree")
    above = by_tree.applyInArrow(tops, "task int, near bigint, base double, share double")
    needed = by_task.cogroup(above.groupBy("task")).applyInArrow(chances, "part int, is_word boolean, code bigint, value double")
    scored = by_part.cogroup(needed.groupBy("part")).applyInArrow(
        score, f"key {kind}, training boolean, n bigint, n_known bigint, base double, score double, n_bytes bigint")

    ends = docs.where(F.col(training)).count()  # each training text ends once
    known = by_tree.applyInArrow(vocabulary, "words bigint, distinct bigint").agg(
        F.sum("words").alias("words"), F.coalesce(F.sum("distinct"), F.lit(0)).alias("distinct"))
    tokens = F.coalesce("words", F.lit(0)) + ends
    smoothed = F.log10(tokens + 0.5 * (F.col("distinct") + (2 if ends else 1)))
    return scored.join(F.broadcast(known)).select(  # one row
        F.col("key").alias(key), F.col("training").alias(training), (F.col("n") + 1).alias("n_tokens"),
        (F.col("n_known") + (1 if ends else 0)).alias("n_known"), tokens.alias("train_tokens"),
        (F.col("base") + math.log10(ends + 0.5) - (F.col("n") + 1) * smoothed).alias("base_score"), "score",
        (-F.col("score") / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"))


def _counted(code: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers in order, with the sum of their counts."""
    if len(n) and n.min() == n.max() <= 1:  # plain occurrences need no order of their counts
        code, each = np.sort(code), int(n[0])
        first = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
        return code[first], np.diff(first, append=len(code)) * each
    order = np.argsort(code)
    code, n = code[order], n[order]
    first = np.flatnonzero(np.append(True, code[1:] != code[:-1])) if len(code) else order
    return code[first], np.add.reduceat(n, first) if len(first) else n


def _at(codes: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of wanted codes; codes ascend and hold all of them."""
    order = np.argsort(wanted)  # searches in ascending order stay in the cache
    found = np.empty(len(wanted))
    found[order] = values[np.searchsorted(codes, wanted[order])]
    return found


def _float_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(values)))
    return total[offsets[1:]] - total[offsets[:-1]]
