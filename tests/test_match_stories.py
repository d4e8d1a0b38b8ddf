"""Game flow, win chances, assists and score checks against plain loops over the staged rows."""

import collections
import itertools

import pytest

from courtside import jobs
from courtside.plans.warehouse import Warehouse
from tests.conftest import sf_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def league(spark, request):
    """The warehouse, its current headers and each match's plays in order."""
    wh = Warehouse.open(spark, sf_dir(request.param))
    plays = collections.defaultdict(list)
    for e in wh.stage_play_by_play.collect():
        plays[e.match_id].append(e)
    for events in plays.values():
        events.sort(key=lambda e: e.event_order)
    return wh, {h.match_id: h for h in wh.stage_match_header.collect()}, plays


def sign(x):
    return (x > 0) - (x < 0)


def flow(events):
    changes = ties = 0
    led = {1: 0, -1: 0, 0: 0}
    home, away, leader = 0, 0, 0
    quarters = {q: list(g) for q, g in itertools.groupby(sorted(events, key=lambda e: e.quarter), lambda e: e.quarter)}
    following = {a.event_order: b for g in quarters.values() for a, b in zip(g, [*g[1:], None])}
    runs, best = {True: None, False: None}, {True: 0, False: 0}
    for e in events:
        now = sign(e.score_home - e.score_away)
        changes += now != 0 and now == -leader
        ties += now == 0 and home != away
        leader = now or leader
        for is_home, own, before, other, other_before in (
                (True, e.score_home, home, e.score_away, away), (False, e.score_away, away, e.score_home, home)):
            if other != other_before:
                runs[is_home] = None
            else:
                low = runs[is_home]
                runs[is_home] = before if low is None else min(low, before)
                best[is_home] = max(best[is_home], own - runs[is_home])
        after = following[e.event_order]
        led[now] += 60 * e.minute + e.second - (60 * after.minute + after.second if after else 0)
        home, away = e.score_home, e.score_away
    margins = [e.score_home - e.score_away for e in events]
    return (events[0].edition_id, changes, ties, max(0, *margins), max(0, *[-m for m in margins]), best[True], best[False],
            led[1], led[-1], led[0])


def test_game_flow(spark, league):
    wh, _, plays = league
    found = {r.match_id: tuple(r)[1:] for r in jobs.game_flow(spark, wh).collect()}
    assert found == {match: flow(events) for match, events in plays.items()}


def test_win_chances(spark, league):
    wh, headers, plays = league
    expected = collections.defaultdict(lambda: [0, 0])
    for match, events in plays.items():
        if match not in headers or headers[match].match_status != "FINALIZED":
            continue
        for minute in range(40):
            seen = [e for e in events if 1 <= e.quarter <= 4
                    and 600 * (4 - e.quarter) + 60 * e.minute + e.second >= 60 * minute]
            if seen:
                state = expected[minute, seen[-1].score_home - seen[-1].score_away]
                state[0] += 1
                state[1] += headers[match].home_score > headers[match].away_score
    found = {(r.minutes_left, r.home_margin): (r.matches, r.home_wins, r.home_win_pct) for r in jobs.win_chances(spark, wh).collect()}
    assert found == {key: (n, won, won / n) for key, (n, won) in expected.items()} and found


def test_assist_network(spark, league):
    wh, _, _ = league
    matches = collections.defaultdict(list)
    for e in wh.resolve_events.collect():
        matches[e.match_id].append(e)
    baskets, pairs = collections.Counter(), collections.defaultdict(lambda: [0, 0])
    for events in matches.values():
        events.sort(key=lambda e: e.event_order)
        for e, after in zip(events, [*events[1:], None]):
            if e.play_type_id not in (93, 94, 100) or e.player_id is None:
                continue
            team = e.edition_id, e.competition_id, e.competition_phase, e.team_id
            baskets[*team, e.player_id] += 1
            if after and after.play_type_id in (107, 108) and None not in (after.player_id, e.team_id) \
                    and after.player_id != e.player_id and after.team_id == e.team_id:
                pair = pairs[*team, after.player_id, e.player_id]
                pair[0] += 1
                pair[1] += 3 if e.play_type_id == 94 else 2
    found = {tuple(r)[:6]: tuple(r)[6:] for r in jobs.assist_network(spark, wh).collect()}
    assert found == {key: (n, points, n / baskets[*key[:4], key[5]]) for key, (n, points) in pairs.items()} and found


def test_scores_of_four_feeds(spark, league):
    wh, headers, plays = league
    box, shots = collections.defaultdict(list), collections.defaultdict(list)
    for line in wh.stage_boxscore.where("quarter = 0").collect():
        box[line.match_id, line.team_id].append(line.points)
    local = {(s.match_id, s.shot_id): s.is_local for s in wh.stage_match_shots.collect()}
    for s in wh.classify_shots.collect():
        shots[s.match_id].append((bool(local[s.match_id, s.shot_id]), s.shot_value if s.is_made else 0))
    expected = {}
    for match, h in headers.items():
        for is_home in (True, False) if h.match_status == "FINALIZED" else ():
            team, score = (h.home_team_id, h.home_score) if is_home else (h.away_team_id, h.away_score)
            last = plays[match][-1] if match in plays else None
            found = [sum(box[match, team]) if (match, team) in box else None,
                     last and (last.score_home if is_home else last.score_away),
                     sum(v for side, v in shots[match] if side == is_home) if match in shots else None]
            expected[match, is_home] = (h.edition_id, team, score, *found, sum(x is not None and x != score for x in found))
    rows = jobs.reconcile_scores(spark, wh).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == expected and len(rows) == len(expected)
