"""Whitening against a dense eigendecomposition of the same vectors."""

import math
import random

import numpy as np
import pytest

from courtside.llm import queries, whitening

SCHEMA = "vec_id bigint, embedding array<float>, n string"


def test_rank_one_updates_equal_a_dense_decomposition():
    draw = np.random.default_rng(1)
    rows = np.floor(draw.normal(size=(300, 9)) * 8)
    rows[:, 3], rows[:, 7], rows[100:150] = rows[:, 2], 1, rows[0]  # linked, constant and repeated
    whole, parts = whitening.Spectrum(9), [whitening.Spectrum(9) for _ in range(3)]
    for i, row in enumerate(rows):
        whole.add(row)
        parts[i % 2].add(row)
    merged = parts[0].merge(parts[1]).merge(parts[2])
    expected = np.cov(rows.T, bias=True) * len(rows)
    for found in (whole, whitening.Spectrum.of(merged.state(), 9)):
        assert found.n == 300 and len(found.values) == 7
        assert np.allclose((found.vectors * found.values) @ found.vectors.T, expected, atol=1e-9)
        assert np.allclose(found.vectors.T @ found.vectors, np.eye(7), atol=1e-12)


def test_equal_eigenvalues():
    found = whitening.Spectrum(4)
    for row in [*np.eye(4), *-np.eye(4), *np.eye(4), *-np.eye(4)]:
        found.add(row)
    assert np.allclose((found.vectors * found.values) @ found.vectors.T, 4 * np.eye(4), atol=1e-12)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    made = [(i, [draw.gauss(0, 1 + k / 9) for k in range(40)], "own") for i in range(500)]
    odd = [None, [None] * 40, [math.nan] * 40, [math.inf] + [0.0] * 39, [1.0] * 40, [1.0] * 40, []]
    return made + [(500 + i, v, None) for i, v in enumerate(odd)]


def test_all_embeddings_are_whitened(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).repartition(70).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    kept = {i: v for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    assert len(found) == 32 * len(kept) and {r.vec_id for r in found} == set(kept)
    x = {i: np.array([math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v]) for i, v in kept.items()}
    table = np.array(list(x.values()))
    n, sums = len(table), table.sum(0)
    values, vectors = np.linalg.eigh(np.cov((table - 1_000_000).T, bias=True))
    signs = {}
    for r in found:
        value, vector = values[-r.component], vectors[:, -r.component]
        expected = (x[r.vec_id] - sums / n) @ vector / math.sqrt(value)
        sign = signs.setdefault(r.component, math.copysign(1, expected * r.whitened))
        assert r.whitened == pytest.approx(sign * expected, abs=1e-8)
        assert r.explained == pytest.approx(value / values.sum(), rel=1e-9)
        assert r.n == n and r.deviation == sum(int(d) ** 2 for d in n * x[r.vec_id] - sums)
        assert 0 <= r.identity_error < 1e-9


def test_odd_tables(spark):
    nothing = whitening.fit_whitening(spark.createDataFrame([], SCHEMA))
    assert (nothing.n, len(nothing.components)) == (0, 0)
    table = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [1.0, 2.0], None), (3, [1.0], None), (4, None, None)], SCHEMA)
    model = whitening.fit_whitening(table)
    assert (model.n, len(model.components)) == (2, 0)  # equal vectors do not vary; another width is passed over
    found = table.withColumn("white", whitening.whitened(table.embedding, model)).collect()
    assert [r.white for r in found] == [[], [], None, None]
