"""Event-sequence operators: possessions and lineup stints.

A match's events are ordered by event_order (clock values tie, so the clock
never orders).  All work happens per match: the resolved events are hash
partitioned on match_id once, and every window below is partitioned by
match_id plus finer keys, which that one shuffle already satisfies.  A match
is bounded (a game has a few hundred events); the feed's hot test broadcast
is cut down to its first delivery before it gets here.

Quarters are processed only when exactly two non-NULL teams act in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtside.functions import codes
from courtside.operators.conform import RESOLVED_EVENTS_CTES
from courtside.sources.staging import with_ctes

SEQUENCE_COLUMNS = [
    "match_id", "quarter", "event_order", "seconds_remaining", "play_type_id",
    "player_id", "team_id", "score_home", "score_away",
]


def _w_quarter():
    return Window.partitionBy("match_id", "quarter")


def _w_ordered():
    return _w_quarter().orderBy("event_order")


def _w_running():
    return _w_ordered().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _pt() -> Column:
    return F.col("play_type_id")


def quarter_frame(events: DataFrame) -> DataFrame:
    """Events of each match with quarter-level facts attached as window columns.

    Adds: _teams (sorted distinct non-NULL teams), _processed, _lo/_hi (the two
    teams), _first (clock and scores of the quarter's first event), _last_eo and
    _last (scores of its last event), _opener and the next row's type and team.
    """
    # Substitution blocks and the next three events of the match are marked here too: the events
    # are already partitioned by match, so these windows need no shuffle of their own, and every
    # consumer of the shared frame reads the marks instead of re-shuffling all events.
    #
    # Windows in order of events come first.  Those over whole quarters then find their rows together
    # and need no sort, so a task only ever sorts events without the quarter's facts, which are most of a row.
    w_match = Window.partitionBy("match_id").orderBy("event_order")
    ev = events.select(*SEQUENCE_COLUMNS).repartition("match_id").withColumns(
        {f"_match_next{i}": F.lead("play_type_id", i).over(w_match) for i in MATCH_LOOKAHEAD})
    ev = with_blocks(ev.withColumns({
        "_next_pt": F.lead("play_type_id").over(_w_ordered()),
        "_next_team": F.lead("team_id").over(_w_ordered()),
    }))
    pt, eo = _pt(), F.col("event_order")
    teams = F.array_sort(F.collect_set("team_id").over(_w_quarter()))
    jump = F.min_by("team_id", F.when((F.col("quarter") == 1) & (pt == codes.JUMP_BALL_WON), eo)).over(_w_quarter())
    ball = F.min_by("team_id", F.when(pt.isin(*codes.BALL_EVENTS), eo)).over(_w_quarter())
    return ev.withColumns({
        "_teams": teams,
        "_first": F.min_by(F.struct(F.col("seconds_remaining").alias("sr"), F.col("score_home").alias("h"),
                                    F.col("score_away").alias("a")), eo).over(_w_quarter()),
        "_last_eo": F.max(eo).over(_w_quarter()),
        "_last": F.max_by(F.struct(F.col("score_home").alias("h"), F.col("score_away").alias("a")),
                          eo).over(_w_quarter()),
        "_opener": F.coalesce(jump, ball),
    }).withColumns({
        "_processed": F.size("_teams") == 2,
        "_lo": F.try_element_at("_teams", F.lit(1)),
        "_hi": F.try_element_at("_teams", F.lit(-1)),
    })


# How many following events of the match the shot creation flags look at.
MATCH_LOOKAHEAD = (1, 2, 3)


def _ends_possession() -> Column:
    pt = _pt()
    free_throw_follows = F.coalesce(
        F.col("_next_pt").isin(*codes.FREE_THROWS) & (F.col("_next_team") == F.col("team_id")), F.lit(False))
    made = pt.isin(*codes.MADE_FIELD_GOALS, codes.FREE_THROW_MADE)
    return (made & ~free_throw_follows) | (pt == codes.TURNOVER) | (pt == codes.DEFENSIVE_REBOUND)


def _next_holder() -> Column:
    opponent = F.col("_lo") + F.col("_hi") - F.col("team_id")
    return F.when(_pt() == codes.DEFENSIVE_REBOUND, F.col("team_id")).otherwise(opponent)


def period_openers(frame: DataFrame) -> DataFrame:
    """The team with the ball first in each processed quarter."""
    return (frame.where(F.col("_processed") & F.col("_opener").isNotNull())
            .groupBy("match_id", "quarter").agg(F.first("_opener").alias("team_id")))


def possession_changes(frame: DataFrame) -> DataFrame:
    """Events that end a possession, with the team that gets the ball next."""
    return frame.where(F.col("_processed") & _ends_possession()).select(
        "match_id", "quarter", "event_order", "play_type_id", "team_id",
        _next_holder().alias("next_team"))


POSSESSION_COLUMNS = [
    "match_id", "quarter", "possession_id", "team_id", "start_time", "end_time",
    "score_h_start", "score_h_end", "score_a_start", "score_a_end", "end_reason",
]


def build_possessions(frame: DataFrame) -> DataFrame:
    """Cuts every quarter that has an opener into possessions.

    Boundary rows are the possession-ending events plus one closing row per
    quarter at clock 0; each boundary closes the possession opened by the one
    before it (or by the opener at the quarter's first event).
    """
    eo = F.col("event_order")
    change = F.struct(
        F.lit(0).alias("kind"), eo.alias("eo"), F.col("seconds_remaining").alias("end_time"),
        F.col("score_home").alias("h_end"), F.col("score_away").alias("a_end"),
        _pt().alias("end_reason"), _next_holder().alias("next_team"))
    closing = F.struct(
        F.lit(1).alias("kind"), eo.alias("eo"), F.lit(0).alias("end_time"),
        F.col("score_home").alias("h_end"), F.col("score_away").alias("a_end"),
        F.lit(codes.PERIOD_END).alias("end_reason"), F.lit(None).cast("long").alias("next_team"))
    b = (
        frame.where(F.col("_processed") & F.col("_opener").isNotNull())
        .where(_ends_possession() | (eo == F.col("_last_eo")))
        .select("match_id", "quarter", "_opener", "_first", F.explode(F.array_compact(F.array(
            F.when(_ends_possession(), change), F.when(eo == F.col("_last_eo"), closing)))).alias("b"))
        .select("match_id", "quarter", "_opener", "_first", "b.*")
    )
    w = _w_quarter().orderBy("kind", "eo")
    first = F.lag(F.lit(1)).over(w).isNull()
    p = b.withColumns({
        "team_id": F.when(first, F.col("_opener")).otherwise(F.lag("next_team").over(w)),
        "start_time": F.when(first, F.col("_first.sr")).otherwise(F.lag("end_time").over(w)),
        "score_h_start": F.when(first, F.col("_first.h")).otherwise(F.lag("h_end").over(w)),
        "score_a_start": F.when(first, F.col("_first.a")).otherwise(F.lag("a_end").over(w)),
    }).where((F.col("kind") == 0) | (F.col("start_time") != 0))
    wm = Window.partitionBy("match_id").orderBy("quarter", "kind", "eo")
    return p.select(
        "match_id", "quarter", F.row_number().over(wm).cast("long").alias("possession_id"),
        "team_id", F.col("start_time").cast("int").alias("start_time"),
        F.col("end_time").cast("int").alias("end_time"),
        F.col("score_h_start").cast("int").alias("score_h_start"), F.col("h_end").cast("int").alias("score_h_end"),
        F.col("score_a_start").cast("int").alias("score_a_start"), F.col("a_end").cast("int").alias("score_a_end"),
        F.col("end_reason").cast("int").alias("end_reason"),
    )


# ---------------------------------------------------------------- lineups


def starting_lineups(events: DataFrame) -> DataFrame:
    """Each team's starter set from the starter rows of quarter 1."""
    return (
        events.where((F.col("quarter") == 1) & (_pt() == codes.STARTER) & F.col("team_id").isNotNull())
        .groupBy("match_id", "team_id")
        .agg(F.array_sort(F.collect_set("player_id")).alias("player_ids"))
    )


def with_blocks(frame: DataFrame) -> DataFrame:
    """Marks substitution rows with the event_order of their block's first row.

    A block is a maximal run of adjacent substitution rows with one team and
    one clock value; any other row between them starts a new block.  A frame
    that already carries the marks is returned as it is.
    """
    if "_block" in frame.columns:
        return frame
    pt = _pt()
    is_sub = pt.isin(codes.SUB_IN, codes.SUB_OUT)
    prev_sub = F.lag(is_sub).over(_w_ordered())
    same = (F.coalesce(prev_sub, F.lit(False))
            & F.lag("team_id").over(_w_ordered()).eqNullSafe(F.col("team_id"))
            & F.lag("seconds_remaining").over(_w_ordered()).eqNullSafe(F.col("seconds_remaining")))
    start = F.last(F.when(F.col("_new_block"), F.col("event_order")), ignorenulls=True).over(_w_running())
    marked = frame.withColumns({"_is_sub": is_sub, "_new_block": is_sub & ~same})
    return marked.withColumn("_block", F.when(F.col("_is_sub"), start))


def _ordered_players(code: int) -> Column:
    picked = F.when((_pt() == code) & F.col("player_id").isNotNull(),
                    F.struct(F.col("event_order").alias("eo"), F.col("player_id").alias("p")))
    return F.transform(F.array_sort(F.collect_list(picked)), lambda x: x["p"])


def _block_groups(blocked: DataFrame) -> DataFrame:
    eo = F.col("event_order")
    op = F.when(F.col("player_id").isNotNull(),
                F.struct(eo.alias("eo"), _pt().alias("pt"), F.col("player_id").alias("p")))
    return (
        blocked.where(F.col("_is_sub"))
        .groupBy("match_id", "quarter", F.col("_block").alias("first_event_order"))
        .agg(
            F.min_by("team_id", eo).alias("team_id"),
            F.min_by("seconds_remaining", eo).alias("seconds_remaining"),
            F.max(eo).alias("last_event_order"),
            _ordered_players(codes.SUB_IN).alias("players_in"),
            _ordered_players(codes.SUB_OUT).alias("players_out"),
            F.min_by(F.struct(F.col("score_home").alias("h"), F.col("score_away").alias("a")), eo).alias("_scores"),
            F.collect_list(op).alias("_ops"),
            F.first("_processed").alias("_processed"),
            F.first("_first").alias("_first"),
        )
    )


def substitution_blocks(frame: DataFrame) -> DataFrame:
    blocks = _block_groups(with_blocks(frame))
    w = Window.partitionBy("match_id").orderBy("first_event_order")
    return blocks.select(
        "match_id", "quarter", F.row_number().over(w).cast("long").alias("block_no"),
        "team_id", "seconds_remaining", "first_event_order", "last_event_order",
        "players_in", "players_out",
    )


STINT_COLUMNS = [
    "match_id", "stint_id", "team_id", "quarter", "start_time", "end_time",
    "score_h_start", "score_h_end", "score_a_start", "score_a_end", "player_ids",
]

_OP = "struct<eo:bigint,pt:int,p:bigint>"


def build_stints(frame: DataFrame) -> DataFrame:
    """Each team's intervals with an unchanged lineup.

    Stint boundaries are the team's substitution blocks and the end of each
    processed quarter.  A lineup is never folded event by event: a player is
    on court for the team's stints between a block (or the opening starter
    rows) that leaves them in and the next block that takes them out, so each
    player's membership is a range of the team's stint ordinals, expanded
    with sequence() and gathered per stint.  Work is linear in the number of
    (stint, player) pairs.
    """
    blocked = with_blocks(frame)
    blocks = _block_groups(blocked).where(F.col("_processed")).select(
        "match_id", "quarter", "team_id", F.lit(0).alias("kind"),
        F.col("first_event_order").alias("eo"), F.col("seconds_remaining").alias("end_time"),
        F.col("_scores.h").alias("h_end"), F.col("_scores.a").alias("a_end"),
        F.col("_ops").cast(f"array<{_OP}>").alias("ops"), "_first",
    )
    ends = (
        frame.where(F.col("_processed") & F.col("team_id").isNotNull())
        .groupBy("match_id", "quarter", "team_id")
        .agg(F.min("event_order").alias("eo"), F.first("_last").alias("_last"), F.first("_first").alias("_first"))
        .select("match_id", "quarter", "team_id", F.lit(1).alias("kind"), "eo",
                F.lit(0).alias("end_time"), F.col("_last.h").alias("h_end"), F.col("_last.a").alias("a_end"),
                F.array().cast(f"array<{_OP}>").alias("ops"), "_first")
    )
    closings = blocks.unionByName(ends)
    w_tq = Window.partitionBy("match_id", "team_id", "quarter").orderBy("kind", "eo")
    w_t = Window.partitionBy("match_id", "team_id").orderBy("quarter", "kind", "eo")
    first = F.lag(F.lit(1)).over(w_tq).isNull()
    closings = closings.withColumns({
        "j": F.row_number().over(w_t) - 1,
        "start_time": F.when(first, F.col("_first.sr")).otherwise(F.lag("end_time").over(w_tq)),
        "score_h_start": F.when(first, F.col("_first.h")).otherwise(F.lag("h_end").over(w_tq)),
        "score_a_start": F.when(first, F.col("_first.a")).otherwise(F.lag("a_end").over(w_tq)),
    })

    # Player state after each block: the last operation on the player in that block.
    block_ops = (
        closings.where(F.col("kind") == 0)
        .select("match_id", "team_id", "j", F.explode("ops").alias("op"))
        .groupBy("match_id", "team_id", "j", F.col("op.p").alias("player_id"))
        .agg(F.max_by("op.pt", "op.eo").alias("pt"))
        .select("match_id", "team_id", "player_id", (F.col("j") + 1).alias("e"),
                (F.col("pt") == codes.SUB_IN).alias("is_in"))
    )
    starters = (
        frame.where(F.col("_processed") & (F.col("quarter") == 1) & (_pt() == codes.STARTER)
                    & F.col("team_id").isNotNull() & F.col("player_id").isNotNull())
        .select("match_id", "team_id", "player_id").distinct()
        .select("match_id", "team_id", "player_id", F.lit(0).cast("long").alias("e"), F.lit(True).alias("is_in"))
    )
    w_p = Window.partitionBy("match_id", "team_id", "player_id").orderBy("e")
    last_j = closings.groupBy("match_id", "team_id").agg(F.max("j").alias("last_j"))
    ranges = (
        block_ops.unionByName(starters)
        .withColumn("next_e", F.lead("e").over(w_p))
        .where(F.col("is_in"))
        .join(last_j, ["match_id", "team_id"], "inner")
        .select("match_id", "team_id", "player_id", "e",
                F.coalesce(F.col("next_e") - 1, F.col("last_j")).alias("to_j"))
        .where(F.col("e") <= F.col("to_j"))
    )
    lineups = (
        ranges.select("match_id", "team_id", "player_id", F.explode(F.sequence("e", "to_j")).alias("j"))
        .groupBy("match_id", "team_id", "j")
        .agg(F.array_sort(F.collect_list("player_id")).alias("player_ids"))
    )
    wm = Window.partitionBy("match_id").orderBy("quarter", "kind", "eo")
    return (
        closings.join(lineups, ["match_id", "team_id", "j"], "left")
        .select(
            "match_id", F.row_number().over(wm).cast("long").alias("stint_id"), "team_id", "quarter",
            F.col("start_time").cast("int").alias("start_time"), F.col("end_time").cast("int").alias("end_time"),
            F.col("score_h_start").cast("int").alias("score_h_start"), F.col("h_end").cast("int").alias("score_h_end"),
            F.col("score_a_start").cast("int").alias("score_a_start"), F.col("a_end").cast("int").alias("score_a_end"),
            F.coalesce(F.col("player_ids"), F.array().cast("array<bigint>")).alias("player_ids"),
        )
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw feeds stating the sequence rules with
# window functions, quarter by quarter.

# Quarters in which exactly two teams act, with their two teams and boundary events.
PROCESSED_QUARTERS_SQL = ("processed_quarters", """
    SELECT match_id, quarter, min(team_id) AS lo, max(team_id) AS hi,
           arg_min(seconds_remaining, event_order) AS first_sr, arg_min(score_home, event_order) AS first_h,
           arg_min(score_away, event_order) AS first_a, max(event_order) AS last_eo,
           arg_max(score_home, event_order) AS last_h, arg_max(score_away, event_order) AS last_a,
           arg_min(team_id, event_order) FILTER (WHERE quarter = 1 AND play_type_id = 178) AS jump_team,
           arg_min(team_id, event_order) FILTER (WHERE play_type_id IN
               (92, 93, 94, 96, 97, 98, 100, 533, 101, 104, 106, 109)) AS ball_team
    FROM resolved_events GROUP BY match_id, quarter HAVING count(DISTINCT team_id) = 2""")

OPENERS_SQL = ("openers", """
    SELECT match_id, quarter, coalesce(jump_team, ball_team) AS team_id
    FROM processed_quarters WHERE coalesce(jump_team, ball_team) IS NOT NULL""")

CHANGES_SQL = ("changes", """
    SELECT match_id, quarter, event_order, play_type_id, team_id,
           CASE WHEN play_type_id = 104 THEN team_id ELSE lo + hi - team_id END AS next_team,
           seconds_remaining, score_home, score_away
    FROM (SELECT e.*, q.lo, q.hi, lead(e.play_type_id) OVER w AS next_pt, lead(e.team_id) OVER w AS next_tm
          FROM resolved_events e JOIN processed_quarters q ON e.match_id = q.match_id AND e.quarter = q.quarter
          WINDOW w AS (PARTITION BY e.match_id, e.quarter ORDER BY e.event_order))
    WHERE (play_type_id IN (92, 93, 94, 100)
           AND NOT coalesce(next_pt IN (92, 96) AND next_tm = team_id, false))
       OR play_type_id IN (104, 106)""")

POSSESSIONS_SQL = ("possessions", """
    SELECT match_id, quarter,
           row_number() OVER (PARTITION BY match_id ORDER BY quarter, kind, eo) AS possession_id,
           team_id, start_time, end_time, score_h_start, score_h_end, score_a_start, score_a_end, end_reason
    FROM (
        SELECT b.match_id, b.quarter, b.kind, b.eo,
               CASE WHEN lag(b.kind) OVER w IS NULL THEN o.team_id ELSE lag(b.next_team) OVER w END AS team_id,
               CAST(CASE WHEN lag(b.kind) OVER w IS NULL THEN q.first_sr ELSE lag(b.end_time) OVER w END
                    AS INTEGER) AS start_time,
               CAST(b.end_time AS INTEGER) AS end_time,
               CASE WHEN lag(b.kind) OVER w IS NULL THEN q.first_h ELSE lag(b.h_end) OVER w END AS score_h_start,
               b.h_end AS score_h_end,
               CASE WHEN lag(b.kind) OVER w IS NULL THEN q.first_a ELSE lag(b.a_end) OVER w END AS score_a_start,
               b.a_end AS score_a_end, b.end_reason
        FROM (SELECT match_id, quarter, 0 AS kind, event_order AS eo, seconds_remaining AS end_time,
                     score_home AS h_end, score_away AS a_end, play_type_id AS end_reason, next_team
              FROM changes
              UNION ALL
              SELECT match_id, quarter, 1, last_eo, 0, last_h, last_a, 116, NULL FROM processed_quarters) b
        JOIN openers o ON b.match_id = o.match_id AND b.quarter = o.quarter
        JOIN processed_quarters q ON b.match_id = q.match_id AND b.quarter = q.quarter
        WINDOW w AS (PARTITION BY b.match_id, b.quarter ORDER BY b.kind, b.eo))
    WHERE kind = 0 OR start_time <> 0""")
SEQUENCE_CTES = (*RESOLVED_EVENTS_CTES, PROCESSED_QUARTERS_SQL, OPENERS_SQL, CHANGES_SQL)

PERIOD_OPENERS_SQL = with_ctes("SELECT * FROM openers", *SEQUENCE_CTES)

POSSESSION_CHANGES_SQL = with_ctes("""
SELECT match_id, quarter, event_order, play_type_id, team_id, next_team FROM changes""", *SEQUENCE_CTES)

BUILD_POSSESSIONS_SQL = with_ctes("SELECT * FROM possessions", *SEQUENCE_CTES, POSSESSIONS_SQL)

STARTING_LINEUPS_SQL = with_ctes("""
SELECT match_id, team_id,
       coalesce(list_sort(list_distinct(list(player_id) FILTER (WHERE player_id IS NOT NULL))), [])
           AS player_ids
FROM resolved_events WHERE quarter = 1 AND play_type_id = 599 AND team_id IS NOT NULL
GROUP BY match_id, team_id""", *RESOLVED_EVENTS_CTES)

SUBSTITUTION_BLOCKS_SQL = with_ctes("""
SELECT match_id, quarter, row_number() OVER (PARTITION BY match_id ORDER BY min(event_order)) AS block_no,
       arg_min(team_id, event_order) AS team_id, arg_min(seconds_remaining, event_order) AS seconds_remaining,
       min(event_order) AS first_event_order, max(event_order) AS last_event_order,
       coalesce(list(player_id ORDER BY event_order)
                FILTER (WHERE play_type_id = 112 AND player_id IS NOT NULL), []) AS players_in,
       coalesce(list(player_id ORDER BY event_order)
                FILTER (WHERE play_type_id = 115 AND player_id IS NOT NULL), []) AS players_out
FROM (SELECT *, sum(CAST(new_block AS INTEGER)) OVER (PARTITION BY match_id, quarter ORDER BY event_order
                                                      ROWS UNBOUNDED PRECEDING) AS blk
      FROM (SELECT *, is_sub AND NOT (coalesce(prev_sub, false)
                                      AND prev_team IS NOT DISTINCT FROM team_id
                                      AND prev_sr IS NOT DISTINCT FROM seconds_remaining) AS new_block
            FROM (SELECT *, lag(is_sub) OVER w AS prev_sub, lag(team_id) OVER w AS prev_team,
                         lag(seconds_remaining) OVER w AS prev_sr
                  FROM (SELECT *, play_type_id IN (112, 115) AS is_sub FROM resolved_events)
                  WINDOW w AS (PARTITION BY match_id, quarter ORDER BY event_order))))
WHERE is_sub
GROUP BY match_id, quarter, blk""", *RESOLVED_EVENTS_CTES)

# Substitution rows numbered by block (blk) within their quarter.
SUB_ROWS_SQL = ("sub_rows", """
    SELECT *, sum(CAST(new_block AS INTEGER)) OVER (PARTITION BY match_id, quarter ORDER BY event_order
                                                    ROWS UNBOUNDED PRECEDING) AS blk
    FROM (SELECT *, is_sub AND NOT (coalesce(prev_sub, false) AND prev_team IS NOT DISTINCT FROM team_id
                                    AND prev_sr IS NOT DISTINCT FROM seconds_remaining) AS new_block
          FROM (SELECT *, lag(is_sub) OVER w AS prev_sub, lag(team_id) OVER w AS prev_team,
                       lag(seconds_remaining) OVER w AS prev_sr
                FROM (SELECT *, play_type_id IN (112, 115) AS is_sub FROM resolved_events)
                WINDOW w AS (PARTITION BY match_id, quarter ORDER BY event_order)))""")

# Every stint-closing point of a team: its blocks (with who is in and out after them) and quarter ends.
CLOSINGS_SQL = ("closings", """
    SELECT *, row_number() OVER (PARTITION BY match_id, team_id ORDER BY quarter, kind, eo) - 1 AS j
    FROM (
        SELECT b.match_id, b.quarter, 0 AS kind, b.eo, b.team_id, b.end_time, b.h_end, b.a_end,
               coalesce(o.ins, []) AS ins, coalesce(o.outs, []) AS outs
        FROM (SELECT r.match_id, r.quarter, r.blk, min(r.event_order) AS eo,
                     arg_min(r.team_id, r.event_order) AS team_id,
                     arg_min(r.seconds_remaining, r.event_order) AS end_time,
                     arg_min(r.score_home, r.event_order) AS h_end, arg_min(r.score_away, r.event_order) AS a_end
              FROM sub_rows r JOIN processed_quarters q ON r.match_id = q.match_id AND r.quarter = q.quarter
              WHERE r.is_sub GROUP BY r.match_id, r.quarter, r.blk) b
        LEFT JOIN (SELECT match_id, quarter, blk,
                          list(player_id) FILTER (WHERE last_pt = 112) AS ins,
                          list(player_id) FILTER (WHERE last_pt = 115) AS outs
                   FROM (SELECT match_id, quarter, blk, player_id,
                                arg_max(play_type_id, event_order) AS last_pt
                         FROM sub_rows WHERE is_sub AND player_id IS NOT NULL
                         GROUP BY match_id, quarter, blk, player_id)
                   GROUP BY match_id, quarter, blk) o
          ON b.match_id = o.match_id AND b.quarter = o.quarter AND b.blk = o.blk
        UNION ALL
        SELECT e.match_id, e.quarter, 1, min(e.event_order), e.team_id, 0, q.last_h, q.last_a,
               CAST([] AS BIGINT[]), CAST([] AS BIGINT[])
        FROM resolved_events e JOIN processed_quarters q ON e.match_id = q.match_id AND e.quarter = q.quarter
        WHERE e.team_id IS NOT NULL
        GROUP BY e.match_id, e.quarter, e.team_id, q.last_h, q.last_a)""")

# Lineup on court before each closing j of a team, folded closing by closing.
LINEUPS_SQL = ("lineups", """
    SELECT c.match_id, c.team_id, 0 AS j,
           CASE WHEN c.quarter = 1 THEN coalesce(s.player_ids, CAST([] AS BIGINT[]))
                ELSE CAST([] AS BIGINT[]) END AS lineup
    FROM closings c
    LEFT JOIN (SELECT match_id, team_id, list_distinct(list(player_id)) AS player_ids FROM resolved_events
               WHERE quarter = 1 AND play_type_id = 599 AND team_id IS NOT NULL AND player_id IS NOT NULL
               GROUP BY match_id, team_id) s ON c.match_id = s.match_id AND c.team_id = s.team_id
    WHERE c.j = 0
    UNION ALL
    SELECT l.match_id, l.team_id, l.j + 1,
           list_distinct(list_concat(list_filter(l.lineup, lambda x: NOT list_contains(c.outs, x)), c.ins))
    FROM lineups l JOIN closings c ON l.match_id = c.match_id AND l.team_id = c.team_id AND c.j = l.j""")

STINTS_SQL = ("stints", """
    SELECT c.match_id, row_number() OVER (PARTITION BY c.match_id ORDER BY c.quarter, c.kind, c.eo) AS stint_id,
           c.team_id, c.quarter,
           CAST(CASE WHEN lag(c.kind) OVER w IS NULL THEN q.first_sr ELSE lag(c.end_time) OVER w END AS INTEGER)
               AS start_time,
           CAST(c.end_time AS INTEGER) AS end_time,
           CASE WHEN lag(c.kind) OVER w IS NULL THEN q.first_h ELSE lag(c.h_end) OVER w END AS score_h_start,
           c.h_end AS score_h_end,
           CASE WHEN lag(c.kind) OVER w IS NULL THEN q.first_a ELSE lag(c.a_end) OVER w END AS score_a_start,
           c.a_end AS score_a_end, list_sort(l.lineup) AS player_ids
    FROM closings c
    JOIN processed_quarters q ON c.match_id = q.match_id AND c.quarter = q.quarter
    JOIN lineups l ON c.match_id = l.match_id AND c.team_id = l.team_id AND c.j = l.j
    WINDOW w AS (PARTITION BY c.match_id, c.team_id, c.quarter ORDER BY c.kind, c.eo)""")
STINT_CTES = (*SEQUENCE_CTES, POSSESSIONS_SQL, SUB_ROWS_SQL, CLOSINGS_SQL, LINEUPS_SQL, STINTS_SQL)

BUILD_STINTS_SQL = with_ctes("SELECT * FROM stints", *STINT_CTES)
