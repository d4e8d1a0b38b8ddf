"""Context-tree weighting and word frequencies against plain Python versions."""

import collections
import math
import random
import re
import zlib

import numpy as np
import pytest

from courtside.llm import language_model, queries

SCHEMA = "doc_id bigint, text string, n string"


def contexts(text):
    """Each byte of a text and its end, with the bytes before it, the nearest first."""
    raw = bytes(language_model.DEPTH) + (text or "").encode() + b"\xff"
    for i in range(language_model.DEPTH, len(raw)):
        yield raw[i - language_model.DEPTH:i][::-1], raw[i]


def bits(byte):
    for i in range(8):
        yield (1 << i) + (byte >> 8 - i), byte >> 7 - i & 1


class PlainTrees:
    def __init__(self, texts):
        self.counts = collections.defaultdict(lambda: [0, 0])
        self.children = collections.defaultdict(set)
        self.totals = {}
        for text in texts:
            for context, byte in contexts(text):
                for tree, bit in bits(byte):
                    for depth in range(len(context) + 1):
                        self.counts[tree, context[:depth]][bit] += 1
                        if depth:
                            self.children[tree, context[:depth - 1]].add(context[:depth])

    def own(self, node):
        a, b = self.counts[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def total(self, node):
        if node not in self.totals:
            own = self.own(node)
            if len(node[1]) < language_model.DEPTH:
                below = sum(self.total((node[0], child)) for child in self.children[node])
                own = np.logaddexp(own, below) - math.log(2)
            self.totals[node] = own
        return self.totals[node]

    def one(self, tree, context, depth=0):
        node = tree, context[:depth]
        a, b = self.counts[node]
        estimate = (b + 0.5) / (a + b + 1)
        if depth == language_model.DEPTH:
            return estimate
        stop = math.exp(self.own(node) - math.log(2) - self.total(node))
        return stop * estimate + (1 - stop) * self.one(tree, context, depth + 1)

    def score(self, text):
        ones = ((self.one(tree, context), bit) for context, byte in contexts(text) for tree, bit in bits(byte))
        return sum(math.log10(p if bit else 1 - p) for p, bit in ones)


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("part_bytes", [1 << 26, 700])
def test_all_documents_match_plain_python(spark, tmp_path, monkeypatch, part_bytes):
    monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)
    draw = random.Random(2)
    words = ["".join(draw.choices("abé Z", k=draw.randint(1, 6))) for _ in range(30)]
    texts = dict(enumerate([None, "", "\n", "aaaaaaaaaa", "Zz zZ"] + [" ".join(draw.choices(words, k=12)) for _ in range(45)]))
    spark.createDataFrame([(k, t, "own") for k, t in texts.items()], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    training = {k: t for k, t in texts.items() if zlib.crc32(str(k).encode()) % 5 != 1}
    trees = PlainTrees(training.values())
    seen = collections.Counter(w for t in training.values() for w in [*tokens(t), "the end"])
    n, v = seen.total(), len(seen)
    found = queries.text_scores(spark, str(tmp_path)).collect()
    assert len(found) == len(texts)
    for r in found:
        own = [*tokens(texts[r.doc_id]), "the end"]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id not in training, len(own), sum(seen[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own))
        assert r.score == pytest.approx(trees.score(texts[r.doc_id]))


def test_estimates_of_large_counts():
    counts = np.array([0, 1, 65534, 65535, 65536, 10**9])
    found = language_model.log_estimate(counts, counts[::-1])
    assert found == pytest.approx([math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
                                   for a, b in zip(counts.tolist(), counts[::-1].tolist())], abs=1e-5)  # of terms near 1e10
