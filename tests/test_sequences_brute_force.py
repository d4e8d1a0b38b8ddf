"""Possessions and stints against plain per-match loops, on the shipped tables."""

import pytest

from courtside.plans.warehouse import Warehouse
from tests import brute_force
from tests.conftest import sf_dir

COLS = ["match_id", "quarter", "event_order", "seconds_remaining", "play_type_id", "player_id", "team_id",
        "score_home", "score_away"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def wh(request, spark):
    return Warehouse.open(spark, sf_dir(request.param))


def test_possessions_match_loops(wh):
    events = [r.asDict() for r in wh.resolve_events.select(*COLS).collect()]
    want = sorted(brute_force.possessions(events))
    got = sorted(tuple(r) for r in wh.possessions.select(
        "match_id", "quarter", "possession_id", "team_id", "start_time", "end_time", "score_h_start",
        "score_h_end", "score_a_start", "score_a_end", "end_reason").collect())
    assert len(got) > 0
    assert got == want


def test_stints_match_loops(wh):
    events = [r.asDict() for r in wh.resolve_events.select(*COLS).collect()]
    want = sorted(brute_force.stints(events), key=lambda r: (r[0], r[1]))
    got = sorted((tuple(r[:-1]) + (list(r[-1]),) for r in wh.stints.select(
        "match_id", "stint_id", "team_id", "quarter", "start_time", "end_time", "score_h_start",
        "score_h_end", "score_a_start", "score_a_end", "player_ids").collect()), key=lambda r: (r[0], r[1]))
    assert len(got) > 0
    assert got == [tuple(w) for w in want]
