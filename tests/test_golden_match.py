"""Possessions, stints and their facts on a match traced by hand."""

import pytest
from pyspark.sql import functions as F

from courtside.plans.warehouse import Warehouse
from tests import golden
from tests.conftest import make_feeds


@pytest.fixture(scope="module")
def wh(spark, feed_schemas):
    return Warehouse(make_feeds(spark, feed_schemas, **golden.feeds()))


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_possessions(wh):
    got = rows(wh.possessions.orderBy("possession_id"), "possession_id", "quarter", "team_id", "start_time",
               "end_time", "score_h_start", "score_a_start", "score_h_end", "score_a_end", "end_reason")
    assert got == [
        (1, 1, 10, 600, 580, 0, 0, 2, 0, 93),
        (2, 1, 20, 580, 558, 2, 0, 2, 0, 104),
        (3, 1, 10, 558, 540, 2, 0, 2, 0, 106),
        (4, 1, 20, 540, 520, 2, 0, 2, 2, 93),
        (5, 1, 10, 520, 520, 2, 2, 2, 3, 92),
        (6, 1, 10, 520, 500, 2, 3, 4, 3, 92),
        (7, 1, 20, 500, 0, 4, 3, 4, 3, 116),
        (8, 2, 20, 600, 590, 4, 3, 4, 6, 94),
        (9, 2, 10, 590, 0, 4, 6, 4, 6, 116),
    ]


def test_openers_and_changes(wh):
    assert sorted(rows(wh.period_openers, "quarter", "team_id")) == [(1, 10), (2, 20)]
    changes = rows(wh.possession_changes.orderBy("event_order"), "event_order", "next_team")
    assert changes == [(12, 20), (15, 10), (18, 20), (19, 10), (21, 10), (23, 20), (26, 10)]


def test_stints(wh):
    got = rows(wh.stints.orderBy("stint_id"), "stint_id", "quarter", "team_id", "start_time", "end_time",
               "player_ids")
    assert got == [
        (1, 1, 10, 600, 550, [1, 2, 3, 4, 5]),
        (2, 1, 10, 550, 0, [1, 2, 3, 4, 6]),
        (3, 1, 20, 600, 0, [11, 12, 13, 14, 15]),
        (4, 2, 20, 600, 0, [11, 12, 13, 14, 15]),
        (5, 2, 10, 600, 0, [1, 2, 3, 4, 6]),
    ]


def test_blocks_and_starters(wh):
    b = wh.substitution_blocks.collect()
    assert [(r.block_no, r.team_id, r.seconds_remaining, r.players_in, r.players_out) for r in b] == [
        (1, 10, 550, [6], [5])]
    assert sorted(rows(wh.starting_lineups, "team_id", "player_ids")) == [
        (10, [1, 2, 3, 4, 5]), (20, [11, 12, 13, 14, 15])]


def test_possession_lineups_attach_start_stint(wh):
    got = dict(rows(wh.possession_lineups, "possession_id", "stint_id"))
    assert got == {1: 1, 2: 3, 3: 1, 4: 3, 5: 2, 6: 2, 7: 3, 8: 4, 9: 5}
    facts = rows(wh.possession_facts.orderBy("possession_id"), "possession_id", "plus_minus", "end_reason_desc")
    assert [f[0] for f in facts] == [1, 2, 3, 4, 6, 7, 8, 9]


def test_lineup_facts(wh):
    got = rows(wh.lineup_facts.orderBy("stint_id"), "stint_id", "offensive_possessions",
               "defensive_possessions", "team_points", "opp_points", "plus_minus")
    assert got == [(1, 1, 1, 2, 0, 2), (2, 1, 2, 2, 2, -1), (3, 3, 3, 2, 4, -1), (4, 1, 1, 3, 0, 3),
                   (5, 1, 1, 0, 3, -3)]


def test_team_ratings(wh):
    got = sorted(rows(wh.team_game_facts, "team_id", "offensive_possessions", "offensive_rating"))
    assert got == [(10, 4, 100.0), (20, 4, 150.0)]


def test_player_on_off_game_and_season(wh):
    onoff = {r.player_id: r.onoff_offensive_rating for r in wh.player_on_off.collect()}
    assert onoff[5] == pytest.approx(100.0)


def test_shooting_profile_keeps_clock_join(wh):
    prof = {r.player_id: r for r in wh.player_shooting_profile.collect()}
    p1, p12 = prof[1], prof[12]
    assert (p1.free_throws_attempted, p1.assisted_field_goals_made, p1.unassisted_field_goals_made) == (4, 1, 4)
    assert (p12.two_pointers_attempted, p12.free_throws_attempted, p12.and_ones) == (2, 2, 2)


def test_corrected_profile_pairs_events_once(wh):
    prof = {r.player_id: r for r in wh.player_shooting_corrected.collect()}
    p1, p12 = prof[1], prof[12]
    assert (p1.free_throws_attempted, p1.assisted_field_goals_made, p1.unassisted_field_goals_made) == (2, 1, 0)
    assert (p12.two_pointers_attempted, p12.free_throws_attempted, p12.and_ones) == (1, 1, 1)


def test_creation_flags_match_each_same_clock_event(wh):
    f = wh.shot_creation_flags.where(F.col("shot_id") == "19").collect()
    assert [(r.event_order, r.is_and_one, r.is_assisted) for r in f] == [(19, True, False)]
    assert wh.shot_creation_flags.where(F.col("shot_id").isin("22", "23")).count() == 4
