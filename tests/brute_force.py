"""Straightforward per-match loops over events, used to check the Spark operators.

Events are dicts with match_id, quarter, event_order, seconds_remaining,
play_type_id, player_id, team_id, score_home and score_away.
"""

from collections import defaultdict

BALL = {92, 93, 94, 96, 97, 98, 100, 533, 101, 104, 106, 109}
MADE = {92, 93, 94, 100}
FT = {92, 96}


def by_match_quarter(events):
    out = defaultdict(lambda: defaultdict(list))
    for e in events:
        out[e["match_id"]][e["quarter"]].append(e)
    for m in out.values():
        for q in m.values():
            q.sort(key=lambda e: e["event_order"])
    return out


def two_teams(evs):
    teams = {e["team_id"] for e in evs if e["team_id"] is not None}
    return teams if len(teams) == 2 else None


def possessions(events):
    rows = []
    for match_id, quarters in by_match_quarter(events).items():
        pid = 0
        for q in sorted(quarters):
            evs = quarters[q]
            teams = two_teams(evs)
            if not teams:
                continue
            opener = None
            if q == 1:
                opener = next((e["team_id"] for e in evs if e["play_type_id"] == 178), None)
            if opener is None:
                opener = next((e["team_id"] for e in evs if e["play_type_id"] in BALL), None)
            if opener is None:
                continue
            holder = opener
            start = (evs[0]["seconds_remaining"], evs[0]["score_home"], evs[0]["score_away"])
            for i, e in enumerate(evs):
                nxt = evs[i + 1] if i + 1 < len(evs) else None
                pt, team = e["play_type_id"], e["team_id"]
                other = (teams - {team}).pop() if team in teams else None
                ends, nt = False, None
                if pt in MADE:
                    ft_next = nxt is not None and nxt["play_type_id"] in FT and nxt["team_id"] == team
                    ends, nt = not ft_next, other
                elif pt == 106:
                    ends, nt = True, other
                elif pt == 104:
                    ends, nt = True, team
                if ends:
                    pid += 1
                    rows.append((match_id, q, pid, holder, start[0], e["seconds_remaining"], start[1],
                                 e["score_home"], start[2], e["score_away"], pt))
                    holder = nt
                    start = (e["seconds_remaining"], e["score_home"], e["score_away"])
            if start[0] != 0:
                pid += 1
                last = evs[-1]
                rows.append((match_id, q, pid, holder, start[0], 0, start[1], last["score_home"], start[2],
                             last["score_away"], 116))
    return rows


def stints(events):
    rows = []
    for match_id, quarters in by_match_quarter(events).items():
        sid = 0
        carried = {}
        for q in sorted(quarters):
            evs = quarters[q]
            if not two_teams(evs):
                continue
            order = []
            for e in evs:
                if e["team_id"] is not None and e["team_id"] not in order:
                    order.append(e["team_id"])
            lineup = {}
            for t in order:
                if q == 1:
                    lineup[t] = {e["player_id"] for e in evs
                                 if e["play_type_id"] == 599 and e["team_id"] == t and e["player_id"] is not None}
                else:
                    lineup[t] = set(carried.get(t, set()))
            start = {t: (evs[0]["seconds_remaining"], evs[0]["score_home"], evs[0]["score_away"]) for t in order}
            i = 0
            while i < len(evs):
                e = evs[i]
                if e["play_type_id"] not in (112, 115):
                    i += 1
                    continue
                j = i
                while (j + 1 < len(evs) and evs[j + 1]["play_type_id"] in (112, 115)
                       and evs[j + 1]["team_id"] == e["team_id"]
                       and evs[j + 1]["seconds_remaining"] == e["seconds_remaining"]):
                    j += 1
                t = e["team_id"]
                sid += 1
                s = start[t]
                rows.append((match_id, sid, t, q, s[0], e["seconds_remaining"], s[1], e["score_home"], s[2],
                             e["score_away"], sorted(lineup[t])))
                for op in evs[i:j + 1]:
                    if op["player_id"] is None:
                        continue
                    if op["play_type_id"] == 112:
                        lineup[t].add(op["player_id"])
                    else:
                        lineup[t].discard(op["player_id"])
                start[t] = (e["seconds_remaining"], e["score_home"], e["score_away"])
                i = j + 1
            last = evs[-1]
            for t in order:
                sid += 1
                s = start[t]
                rows.append((match_id, sid, t, q, s[0], 0, s[1], last["score_home"], s[2], last["score_away"],
                             sorted(lineup[t])))
                carried[t] = set(lineup[t])
    return rows
