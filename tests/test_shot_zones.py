"""Shot geometry, zones and team zone shooting on shots built by hand.

Positions are millimetres from the basket (editions from 85) or the old
0-100 grid (before 85).  The rows include band edges, the 14 m cut, free
throws with and without a position, a padded code, a code that is not a
number and a shot without a position.
"""

from datetime import datetime

import pytest

from courtside.plans.warehouse import Warehouse
from tests.conftest import make_feeds

F0 = datetime(2026, 1, 11, 8, 0, 0)


def shot(match_id, edition_id, shot_id, play_type, pos_x, pos_y):
    return dict(match_id=match_id, edition_id=edition_id, competition_id=1, shot_id=shot_id,
                play_type=play_type, pos_x=pos_x, pos_y=pos_y, quarter=1, minute=5, second=0,
                score_home=0, score_away=0, player_id=7, is_home=True, fetched_at=F0)


SHOTS = [
    shot(1, 90, "1", "93", 1250.0, 0.0),      # on the restricted edge: lowest zone holding it, 1
    shot(1, 90, "2", "97", 0.0, 2000.0),      # straight to the side: angle 90, lane 4
    shot(1, 90, "3", " 94 ", 7000.0, 0.0),    # padded code, arc three
    shot(1, 90, "4", "93", 15000.0, 0.0),     # beyond 14 m: far court whatever the band
    shot(1, 90, "5", "92", 5000.0, 5000.0),   # free throw with a position: 14
    shot(1, 90, "6", "n/a", 3000.0, 0.0),     # no code: zone from position, not made
    shot(1, 90, "7", "98", None, None),       # no position: no zone
    shot(1, 90, "8", "93", 4500.0, 0.0),      # lane and mid-range edge: lowest, 2
    shot(1, 90, "9", "96", None, None),       # free throw without a position: 14
    shot(1, 90, "10", "93", 1000.0, 1000.0),  # 1414 mm at 45 degrees: lane 4; rounding
    shot(2, 84, "1", "94", 25.0, 50.0),       # old grid: 7000 mm ahead, arc three
]


@pytest.fixture(scope="module")
def wh(spark, feed_schemas):
    return Warehouse(make_feeds(spark, feed_schemas, shots=SHOTS))


def test_zones(wh):
    got = {(r.match_id, r.shot_id): r.zone_id for r in wh.assign_shot_zones.collect()}
    assert got == {(1, "1"): 1, (1, "2"): 4, (1, "3"): 10, (1, "4"): 13, (1, "5"): 14, (1, "6"): 2,
                   (1, "7"): None, (1, "8"): 2, (1, "9"): 14, (1, "10"): 4, (2, "1"): 10}


def test_geometry(wh):
    got = {(r.match_id, r.shot_id): (r.x, r.y, r.distance_mm, r.angle_deg) for r in wh.shot_geometry.collect()}
    assert got[(1, "10")] == (1000.0, 1000.0, 1414.21, 45.0)
    assert got[(1, "2")] == (2000.0, 0.0, 2000.0, 90.0)
    assert got[(2, "1")] == (0.0, 7000.0, 7000.0, 0.0)
    assert got[(1, "7")] == (None, None, None, None)


def test_codes_and_values(wh):
    got = {(r.match_id, r.shot_id): (r.play_type_id, r.is_made, r.shot_value) for r in wh.classify_shots.collect()}
    assert got[(1, "3")] == (94, True, 3)
    assert got[(1, "6")] == (None, False, 2)
    assert got[(1, "9")] == (96, False, 1)


def test_team_zones_vs_league(wh):
    rows = {(r.edition_id, r.zone_id): r for r in wh.team_zones_vs_league.collect()}
    # Edition 90 without match context: one NULL-team group over zones 1-13 (free throws and the
    # shot without a position left out): zones 1, 2, 2, 4, 4, 10, 13.
    assert sorted(rows) == [(84, 10), (90, 1), (90, 2), (90, 4), (90, 10), (90, 13)]
    lane = rows[(90, 2)]
    assert (lane.field_goals_attempted, lane.field_goals_made) == (2, 1)
    assert lane.field_goal_frequency == pytest.approx(2 / 7)
    assert lane.field_goals_pct == pytest.approx(0.5)
    assert lane.league_field_goals_pct == pytest.approx(0.5)
    assert lane.pct_diff == pytest.approx(0.0)
    assert rows[(84, 10)].field_goal_frequency == pytest.approx(1.0)
