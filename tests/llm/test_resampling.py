"""Importance resampling against a plain Python version."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from courtside.llm import queries, resampling

SCHEMA = "doc_id bigint, text string, rank string"


def runs(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    joined = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in joined]


def plain_scores(texts, target):
    here, there = (collections.Counter(b for t in side for b in runs(t)[1]) for side in (texts.values(), target))
    n, m = here.total() + 10_000, there.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((there[b] + 1) * n / ((here[b] + 1) * m)))
    found = {}
    for key, text in texts.items():
        n_words, buckets = runs(text)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        found[key] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words]
    order = sorted((k for k in found if found[k][4] >= 20), key=lambda k: (-found[k][2], k))
    for rank, key in enumerate(order[:len(order) * 5 // 100], 1):
        found[key][3] = rank
    return {key: tuple(row[:4]) for key, row in found.items()}


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdeé1", k=draw.randint(1, 4))) for _ in range(300)]
    texts = [None, "", "?!", "One, two;THREE", "Ünï " * 25, "a b " * 30] + ["same text " * 12] * 50
    texts += [" ".join(draw.choices(words, k=draw.randint(5, 90))) for _ in range(600)]
    return dict(enumerate(texts)), [" ".join(draw.choices(words[:40], k=30)) for _ in range(20)] + [None]


@pytest.mark.parametrize("parts", [10_000, 10**9])  # the second makes brackets too narrow at first
def test_all_documents_match_plain_python(spark, tables, tmp_path, monkeypatch, parts):
    texts, target = tables
    monkeypatch.setattr(resampling, "SKETCH_PARTS", min(parts, 2**31 - 1))
    spark.createDataFrame([(k, t, "own") for k, t in texts.items()], SCHEMA).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(str(i), t) for i, t in enumerate(target)], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    found = queries.benchmark_like_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain_scores(texts, target)


def test_odd_tables(spark, tables):
    nothing = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(nothing, nothing).count() == 0
    rows = [(None, "a b " * 20, "x")] + [(1, "a b " * 20, "x")] * 40
    found = resampling.resample(spark.createDataFrame(rows, SCHEMA), nothing).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2]  # equal rows are drawn one by one
    assert [(r.score, r.rank) for r in found if r.doc_id is None] == [(None, None)]
