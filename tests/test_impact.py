"""Adjusted player impact against a dense least-squares solution."""

import random

import numpy as np
import pytest

from courtside import jobs
from courtside.operators.impact import adjusted_player_impact
from courtside.plans.warehouse import Warehouse
from tests.conftest import sf_dir

POSSESSIONS = ("match_id bigint, quarter int, team_id bigint, edition_id bigint, start_time int, score_team_start int,"
               " score_team_end int, player_ids array<bigint>")
STINTS = "match_id bigint, quarter int, team_id bigint, start_time int, end_time int, player_ids array<bigint>"


def dense_solution(rows, penalty):
    """rows: attackers, defenders, points of one season's possessions."""
    players = sorted({p for a, d, _ in rows for p in (*a, *d)})
    n = len(players)
    table = np.zeros((len(rows), 2 * n + 1))
    table[:, -1] = 1
    for i, (attackers, defenders, _) in enumerate(rows):
        table[i, [players.index(p) for p in attackers]] = 1
        table[i, [n + players.index(p) for p in defenders]] = -1
    ridge = np.diag([penalty] * (2 * n) + [0])
    found = np.linalg.solve(table.T @ table + ridge, table.T @ np.array([y for *_, y in rows]))
    used = np.abs(table).sum(0).astype(int)
    return {p: (used[i], used[n + i], 100 * found[i], 100 * found[n + i], 100 * (found[i] + found[n + i]))
            for i, p in enumerate(players)}


@pytest.mark.parametrize("penalty", [1000.0, 0.5])
def test_made_up_possessions_match_a_dense_solution(spark, penalty):
    draw = random.Random(6)
    possessions, stints, rows = [], [], {90: [], 91: []}
    for match in range(60):
        edition, home, away = 90 + match % 2, draw.sample(range(1, 9), 5), draw.sample(range(11, 19), draw.choice([4, 5]))
        stints += [(match, 1, 1, 600, 300, home), (match, 1, 2, 600, 300, away)]
        for start in range(600, 240, -30):  # those that start at 300 or later have no lineup on court
            points = draw.choice([0, 0, 2, 3])
            attacks = draw.random() < 0.5
            lineup = (home if attacks else away) if start > 300 else None
            possessions.append((match, 1, 1 if attacks else 2, edition, start, 10, 10 + points, lineup))
            if start > 300:
                rows[edition].append((home, away, points) if attacks else (away, home, points))
    found = adjusted_player_impact(
        spark.createDataFrame(possessions, POSSESSIONS), spark.createDataFrame(stints, STINTS), penalty).collect()
    expected = {(e, p): v for e, season in rows.items() for p, v in dense_solution(season, penalty).items()}
    assert {(r.edition_id, r.player_id) for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        assert tuple(r)[2:] == pytest.approx(expected[r.edition_id, r.player_id], abs=1e-8)


def test_a_whole_league_matches_a_dense_solution(spark):
    wh = Warehouse.open(spark, sf_dir("sf0.001"))
    stints = {}
    for s in wh.stints.collect():
        stints.setdefault((s.match_id, s.quarter), []).append(s)
    rows = {}
    for p in wh.possession_facts.where("player_ids is not null").collect():
        for s in stints[p.match_id, p.quarter]:
            if s.team_id != p.team_id and s.end_time < p.start_time <= s.start_time:
                rows.setdefault(p.edition_id, []).append((p.player_ids, s.player_ids, p.score_team_end - p.score_team_start))
    found = jobs.adjusted_player_impact(spark, wh).collect()
    expected = {(e, p): v for e, season in rows.items() for p, v in dense_solution(season, 1000).items()}
    assert {(r.edition_id, r.player_id): tuple(r)[2:] for r in found} == {
        key: pytest.approx(v, abs=1e-8) for key, v in expected.items()}
