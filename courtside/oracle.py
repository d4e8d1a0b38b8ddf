"""Reference SQL for DuckDB, keyed by query name.

Each statement is written independently of the Spark code, over the raw
feed tables registered as views under their own names, and lives beside the
code it checks; this module only gathers them.  Tests compare each Spark
query with its statement.
"""

from courtside.operators import aggregates, conform, dims, facts, quality, sequences, shots
from courtside.plans import incremental
from courtside.sources import ingest, landing, staging

ORACLE_SQL: dict[str, str] = {
    "stage_competition": staging.STAGE_COMPETITION_SQL,
    "stage_matchlist": staging.STAGE_MATCHLIST_SQL,
    "stage_match_header": staging.STAGE_MATCH_HEADER_SQL,
    "stage_boxscore": staging.STAGE_BOXSCORE_SQL,
    "stage_play_by_play": staging.STAGE_PLAY_BY_PLAY_SQL,
    "stage_match_shots": staging.STAGE_MATCH_SHOTS_SQL,
    "round_keys": ingest.ROUND_KEYS_SQL,
    "select_rounds": ingest.SELECT_ROUNDS_SQL,
    "played_rounds": ingest.PLAYED_ROUNDS_SQL,
    "match_keys": ingest.MATCH_KEYS_SQL,
    "finalized_matches": ingest.FINALIZED_MATCHES_SQL,
    "ingest_due_payloads": ingest.INGEST_DUE_PAYLOADS_SQL,
    "land_match_payloads": landing.LAND_MATCH_PAYLOADS_SQL,
    "conform_matches": conform.CONFORM_MATCHES_SQL,
    "resolve_events": conform.RESOLVE_EVENTS_SQL,
    "game_boxscore": conform.GAME_BOXSCORE_SQL,
    "latest_teams": conform.LATEST_TEAMS_SQL,
    "roster_spans": conform.ROSTER_SPANS_SQL,
    "roster_roles": conform.ROSTER_ROLES_SQL,
    "latest_rosters": conform.LATEST_ROSTERS_SQL,
    "dim_competitions": dims.DIM_COMPETITIONS_SQL,
    "dim_editions": dims.DIM_EDITIONS_SQL,
    "dim_matches": dims.DIM_MATCHES_SQL,
    "dim_teams": dims.DIM_TEAMS_SQL,
    "dim_rosters": dims.DIM_ROSTERS_SQL,
    "shot_geometry": shots.SHOT_GEOMETRY_SQL,
    "classify_shots": shots.CLASSIFY_SHOTS_SQL,
    "assign_shot_zones": shots.ASSIGN_SHOT_ZONES_SQL,
    "shot_facts": shots.SHOT_FACTS_SQL,
    "shot_creation_flags": shots.SHOT_CREATION_FLAGS_SQL,
    "team_boxscore": facts.TEAM_BOXSCORE_SQL,
    "double_doubles": facts.DOUBLE_DOUBLES_SQL,
    "league_zone_averages": aggregates.LEAGUE_ZONE_AVERAGES_SQL,
    "player_shooting_zones": aggregates.PLAYER_SHOOTING_ZONES_SQL,
    "player_zones_vs_league": aggregates.PLAYER_ZONES_VS_LEAGUE_SQL,
    "clutch_shot_summary": aggregates.CLUTCH_SHOT_SUMMARY_SQL,
    "key_quality_report": quality.KEY_QUALITY_REPORT_SQL,
    "period_openers": sequences.PERIOD_OPENERS_SQL,
    "possession_changes": sequences.POSSESSION_CHANGES_SQL,
    "build_possessions": sequences.BUILD_POSSESSIONS_SQL,
    "starting_lineups": sequences.STARTING_LINEUPS_SQL,
    "substitution_blocks": sequences.SUBSTITUTION_BLOCKS_SQL,
    "build_stints": sequences.BUILD_STINTS_SQL,
    "possession_lineups": facts.POSSESSION_LINEUPS_SQL,
    "stint_possessions": facts.STINT_POSSESSIONS_SQL,
    "possession_facts": facts.POSSESSION_FACTS_SQL,
    "lineup_facts": facts.LINEUP_FACTS_SQL,
    "team_possessions": facts.TEAM_POSSESSIONS_SQL,
    "player_on_court": facts.PLAYER_ON_COURT_SQL,
    "player_on_off": facts.PLAYER_ON_OFF_SQL,
    "team_game_facts": facts.TEAM_GAME_FACTS_SQL,
    "player_game_facts": facts.PLAYER_GAME_FACTS_SQL,
    "player_totals": aggregates.PLAYER_TOTALS_SQL,
    "team_totals": aggregates.TEAM_TOTALS_SQL,
    "season_on_off_corrected": aggregates.SEASON_ON_OFF_CORRECTED_SQL,
    "lineup_subsets": aggregates.LINEUP_SUBSETS_SQL,
    "lineup_combinations": aggregates.LINEUP_COMBINATIONS_SQL,
    "best_net_rating_lineups": aggregates.BEST_NET_RATING_LINEUPS_SQL,
    "incremental_match_refresh": incremental.INCREMENTAL_MATCH_REFRESH_SQL,
    "player_shooting_profile": aggregates.PLAYER_SHOOTING_PROFILE_SQL,
    "player_shooting_corrected": aggregates.PLAYER_SHOOTING_CORRECTED_SQL,
    "team_zones_vs_league": aggregates.TEAM_ZONES_VS_LEAGUE_SQL,
}
