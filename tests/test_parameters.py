"""Parameterised forms: round selection, top-k units and the serving queries for chosen ids."""

import pytest

from courtside import jobs
from courtside.plans.warehouse import Warehouse
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse.open(spark, sf_dir("sf0.001"))


def pairs(df):
    return sorted(tuple(r) for r in df.collect())


def test_select_rounds_modes(spark, wh):
    every = pairs(wh.round_keys)
    assert pairs(jobs.select_rounds(spark, wh, incremental=False)) == every
    some = sorted({e for e, _ in every})[:2]
    assert pairs(jobs.select_rounds(spark, wh, incremental=False, editions=some)) == [
        p for p in every if p[0] in some]
    current = {r.current_edition_id for r in wh.feeds["seasons"].select("current_edition_id").collect()}
    assert pairs(jobs.select_rounds(spark, wh)) == [p for p in every if p[0] in current]


def test_best_units_respect_k_and_floor(spark, wh):
    best = jobs.best_net_rating_lineups(spark, wh, k=3, min_possessions=5).collect()
    assert best
    assert all(1 <= r["rank"] <= 3 and r.possessions >= 5 for r in best)
    groups = {}
    for r in best:
        groups.setdefault((r.edition_id, r.competition_id, r.competition_phase), []).append(r)
    for rows in groups.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.net_rating >= b.net_rating for a, b in zip(rows, rows[1:]))
