"""A small invented match, traced by hand, used by several tests.

Home is team 10 (players 1-6), away is team 20 (players 11-15).  Rows are
(order, quarter, clock seconds, side, player, play type, home score, away score);
side is True for home, False for away and None when the feed gives none.
"""

from datetime import datetime

MATCH = 1000
EDITION = 90
T0 = datetime(2026, 1, 10, 20, 0, 0)
F0 = datetime(2026, 1, 11, 8, 0, 0)

EVENTS = [
    *[(i, 1, 600, True, i, 599, 0, 0) for i in range(1, 6)],
    *[(i + 5, 1, 600, False, 10 + i, 599, 0, 0) for i in range(1, 6)],
    (11, 1, 600, True, 1, 178, 0, 0),
    (12, 1, 580, True, 1, 93, 2, 0),
    (13, 1, 580, True, 2, 107, 2, 0),
    (14, 1, 560, False, 11, 98, 2, 0),
    (15, 1, 558, True, 3, 104, 2, 0),
    (16, 1, 550, True, 5, 115, 2, 0),
    (17, 1, 550, True, 6, 112, 2, 0),
    (18, 1, 540, True, None, 106, 2, 0),
    (19, 1, 520, False, 12, 93, 2, 2),
    (20, 1, 520, True, 4, 160, 2, 2),
    (21, 1, 520, False, 12, 92, 2, 3),
    (22, 1, 500, True, 1, 92, 3, 3),
    (23, 1, 500, True, 1, 92, 4, 3),
    (24, 1, 0, None, None, 116, 4, 3),
    (25, 2, 600, None, None, 121, 4, 3),
    (26, 2, 590, False, 11, 94, 4, 6),
    (27, 2, 570, True, 6, 97, 4, 6),
    (28, 2, 0, None, None, 116, 4, 6),
]
SHOT_EVENTS = (92, 93, 94, 96, 97, 98, 100, 533)


def side_info(name):
    return (name, name[:3], name[:3].upper(), "#000000", "#ffffff", None, f"Coach {name}", [])


def plays():
    return [dict(match_id=MATCH, edition_id=EDITION, event_order=o, quarter=q, minute=c // 60, second=c % 60,
                 play_type=t, player_id=p, is_home=side, score_home=h, score_away=a, fetched_at=F0)
            for o, q, c, side, p, t, h, a in EVENTS]


def shots():
    return [dict(match_id=MATCH, edition_id=EDITION, competition_id=1, shot_id=str(o), play_type=str(t),
                 pos_x=None if t in (92, 96) else 1000.0, pos_y=None if t in (92, 96) else 0.0,
                 quarter=q, minute=c // 60, second=c % 60, score_home=h, score_away=a, player_id=p,
                 is_home=side, fetched_at=F0)
            for o, q, c, side, p, t, h, a in EVENTS if t in SHOT_EVENTS]


def fixtures():
    return [dict(match_id=MATCH, edition_id=EDITION, competition_id=1, round_id=5, round_number=1,
                 round_type="regular", subphase_id=1, subphase_number=1, week_id=1,
                 match_status="FINALIZED", home_club_id=110, away_club_id=120, home_team_id=10,
                 away_team_id=20, home_wins=0, home_losses=0, away_wins=0, away_losses=0, fetched_at=F0)]


def headers():
    return [dict(match_id=MATCH, edition_id=EDITION, competition_id=1, start_time=T0,
                 match_status="FINALIZED", current_quarter=2, home_score=4, away_score=6, home_bonus=0,
                 away_bonus=0, is_half_time=False, time_left="00:00", has_play_by_play=True,
                 home_team_id=10, home_club_id=110, away_team_id=20, away_club_id=120,
                 home_info=side_info("Home"), away_info=side_info("Away"), arena="Arena", attendance=100,
                 referees=["A", "B"], fetched_at=F0)]


def feeds():
    return dict(plays=plays(), shots=shots(), fixtures=fixtures(), match_headers=headers())
