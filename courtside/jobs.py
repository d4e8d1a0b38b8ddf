"""One function per query: each takes a Spark session and the folder holding
the raw feed tables (or an open Warehouse over them), and returns the query's
DataFrame (nothing is collected).

These are the entry points a scheduler or notebook calls; the operators
they compose live in courtside.operators and courtside.sources.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import corrections, serving, standings
from courtside.plans.build import PublishedWarehouse
from courtside.plans.warehouse import Warehouse
from courtside.sources import landing_files
from courtside.sources.tables import read_feed


def _wh(spark: SparkSession, root: str | Warehouse | PublishedWarehouse) -> Warehouse | PublishedWarehouse:
    """The warehouse over the feeds under root; an open one is used as it is, so several queries can
    share its checkpointed inputs or read its stored tables."""
    return Warehouse.open(spark, root) if isinstance(root, str) else root


def stage_competition(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stage_competition

def stage_matchlist(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stage_matchlist

def stage_match_header(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stage_match_header

def stage_boxscore(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stage_boxscore

def stage_play_by_play(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stage_play_by_play

def stage_match_shots(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stage_match_shots

def round_keys(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).round_keys

def played_rounds(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).played_rounds

def match_keys(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).match_keys

def finalized_matches(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).finalized_matches

def ingest_due_payloads(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).ingest_due_payloads

def land_match_payloads(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes the kept load of every payload, partitioned by dataset and edition, under target
    (by default a new run folder in the session's checkpoint folder), and reports per dataset and
    match which load was kept and how many loads arrived."""
    from courtside.sources.landing import write_kept_payloads
    wh = _wh(spark, root)
    write_kept_payloads(wh.feeds, target or _run_folder(spark, "landing"))
    return wh.land_match_payloads

def conform_matches(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).conform_matches

def resolve_events(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).resolve_events

def game_boxscore(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).game_boxscore

def latest_teams(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).latest_teams

def roster_spans(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).roster_spans

def roster_roles(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).roster_roles

def latest_rosters(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).latest_rosters

def shot_geometry(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).shot_geometry

def classify_shots(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).classify_shots

def assign_shot_zones(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).assign_shot_zones

def period_openers(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).period_openers

def possession_changes(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).possession_changes

def starting_lineups(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).starting_lineups

def substitution_blocks(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).substitution_blocks

def shot_creation_flags(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).shot_creation_flags

def possession_lineups(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).possession_lineups

def stint_possessions(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stint_possessions

def dim_competitions(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_competitions

def dim_editions(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_editions

def dim_matches(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_matches

def dim_teams(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_teams

def dim_rosters(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_rosters

def shot_facts(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).shot_facts

def possession_facts(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).possession_facts

def lineup_facts(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).lineup_facts

def team_possessions(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).team_possessions

def team_boxscore(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).team_boxscore

def team_game_facts(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).team_game_facts

def double_doubles(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).double_doubles

def player_on_court(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).player_on_court

def player_on_off(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).player_on_off

def player_game_facts(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).player_game_facts

def player_totals(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).player_totals

def team_totals(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).team_totals

def league_zone_averages(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).league_zone_averages

def player_shooting_profile(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).player_shooting_profile

def player_shooting_zones(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).player_shooting_zones

def lineup_subsets(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).lineup_subsets

def lineup_combinations(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).lineup_combinations

def player_shooting_corrected(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).player_shooting_corrected

def clutch_shot_summary(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).clutch_shot_summary

def season_on_off_corrected(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).season_on_off_corrected

def player_zones_vs_league(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).player_zones_vs_league

def team_zones_vs_league(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).team_zones_vs_league

def key_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).key_quality_report

def build_possessions(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).possessions

def reconcile_scores(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).reconcile_scores

def win_chances(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).win_chances

def game_flow(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).game_flow

def assist_network(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).assist_network

def adjusted_player_impact(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).adjusted_player_impact

def build_stints(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stints


def select_rounds(spark: SparkSession, root: str, incremental: bool = True, editions=()) -> DataFrame:
    """Rounds to crawl; by default the current edition, as a nightly incremental run does."""
    return _wh(spark, root).select_rounds(incremental, editions)


def best_net_rating_lineups(spark: SparkSession, root: str, k: int = 10, min_possessions: int = 0) -> DataFrame:
    return _wh(spark, root).best_net_rating_lineups(k, min_possessions)


# Serving queries.  Given no ids they answer for every id present, which is
# the many-entity form of the same query; pass a list or a DataFrame of ids to
# narrow, and a PublishedWarehouse in place of the folder to read stored tables.

def _ids(df: DataFrame, column: str, ids: serving.Ids | None) -> serving.Ids:
    return df.select(column).where(F.col(column).isNotNull()).distinct() if ids is None else ids


def list_players(spark: SparkSession, root: str) -> DataFrame:
    return serving.list_players(_wh(spark, root).dim_rosters)


def list_teams(spark: SparkSession, root: str) -> DataFrame:
    return serving.list_teams(_wh(spark, root).dim_teams)


def get_player(spark: SparkSession, root: str, player_ids: serving.Ids | None = None) -> DataFrame:
    wh = _wh(spark, root)
    return serving.get_player(wh.dim_rosters, _ids(wh.dim_rosters, "player_id", player_ids))


def get_player_totals(spark: SparkSession, root: str, player_ids: serving.Ids | None = None) -> DataFrame:
    wh = _wh(spark, root)
    return serving.get_player_totals(wh.player_totals, _ids(wh.dim_rosters, "player_id", player_ids))


def get_player_games(spark: SparkSession, root: str, player_ids: serving.Ids | None = None) -> DataFrame:
    wh = _wh(spark, root)
    return serving.get_player_games(wh.player_game_facts, wh.dim_matches,
                                    _ids(wh.dim_rosters, "player_id", player_ids))


def get_player_game_highs(spark: SparkSession, root: str, player_ids: serving.Ids | None = None) -> DataFrame:
    wh = _wh(spark, root)
    return serving.get_player_game_highs(wh.player_game_facts, _ids(wh.dim_rosters, "player_id", player_ids))


def get_player_shooting(spark: SparkSession, root: str, player_ids: serving.Ids | None = None) -> DataFrame:
    wh = _wh(spark, root)
    return serving.get_player_shooting(wh.player_shooting_profile, _ids(wh.dim_rosters, "player_id", player_ids))


def get_player_shooting_zones(spark: SparkSession, root: str, player_ids: serving.Ids | None = None) -> DataFrame:
    wh = _wh(spark, root)
    return serving.get_player_shooting_zones(wh.player_shooting_zones,
                                             _ids(wh.dim_rosters, "player_id", player_ids))


def get_player_lineups(spark: SparkSession, root: str, player_ids: serving.Ids | None = None) -> DataFrame:
    wh = _wh(spark, root)
    return serving.get_player_lineups(wh.full_units, _ids(wh.dim_rosters, "player_id", player_ids))


def get_club(spark: SparkSession, root: str, club_ids: serving.Ids | None = None) -> DataFrame:
    wh = _wh(spark, root)
    return serving.get_club(wh.dim_teams, _ids(wh.dim_teams, "club_id", club_ids))


def get_team_totals(spark: SparkSession, root: str, team_ids: serving.Ids | None = None) -> DataFrame:
    wh = _wh(spark, root)
    return serving.get_team_totals(wh.team_totals, _ids(wh.dim_teams, "team_id", team_ids))


def get_club_games(spark: SparkSession, root: str, club_ids: serving.Ids | None = None) -> DataFrame:
    wh = _wh(spark, root)
    return serving.get_club_games(wh.team_game_facts, wh.dim_matches, _ids(wh.dim_teams, "club_id", club_ids))


def standings_by_round(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return standings.standings_by_round(wh.stage_matchlist, wh.stage_match_header)


def ignored_corrections(spark: SparkSession, root: str) -> DataFrame:
    return corrections.ignored_corrections(_wh(spark, root).feeds)


def landed_boxscore_lines(spark: SparkSession, root: str) -> DataFrame:
    """The typed lines of all raw box-score files."""
    return landing_files.boxscore_lines(landing_files.read_files(spark.read.parquet(f"{root}/landing_files.parquet")))


def landed_match_headers(spark: SparkSession, root: str) -> DataFrame:
    """The typed lines of all raw match-header files."""
    return landing_files.header_lines(landing_files.read_files(spark.read.parquet(f"{root}/landing_files.parquet")))


# Whole-warehouse jobs.  They write under the session's checkpoint folder
# (the shared folder the cluster names), in a new run folder each time.

def _run_folder(spark: SparkSession, kind: str) -> str:
    from courtside.plans import store
    from courtside.plans.session import checkpoint_dir
    return f"{checkpoint_dir(spark).rstrip('/')}/{kind}/run={store.run_id()}"


def _fetched_before(feeds: dict[str, DataFrame], cut: str) -> dict[str, DataFrame]:
    """The feeds as they were at the cut; lookups without a load time are whole."""
    return {name: f.where(F.col("fetched_at") < F.lit(cut).cast("timestamp")) if "fetched_at" in f.columns else f
            for name, f in feeds.items()}


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Builds and publishes every table; one row per stored table with its row count and path."""
    from courtside.plans.build import build_report
    return build_report(spark, root, _run_folder(spark, "warehouse"))


def write_partitioned_tables(spark: SparkSession, root: str) -> DataFrame:
    """Replaces all stored tables in their lasting place; reports table, layer and rows held."""
    from courtside.plans.build import build_report
    return build_report(spark, root).select("table_name", "layer", "rows")


def refresh_season_totals(spark: SparkSession, root: str,
                          cuts: tuple[str, ...] = ("2024-01-01 00:00:00 UTC", "2025-01-01 00:00:00 UTC")) -> DataFrame:
    """Keeps the stored season tables current over several nights, each seeing the rows fetched before
    its cut and the last one all; reports what is stored for each season after each night."""
    from courtside.plans import season_totals
    feeds, target = _wh(spark, root).feeds, _run_folder(spark, "season-totals")
    nights = []
    for night, cut in enumerate([*cuts, None], 1):
        season_totals.refresh(spark, _fetched_before(feeds, cut) if cut else feeds, target)
        nights.append(season_totals.summary(spark, target).select(F.lit(night).alias("night"), "*"))
    return reduce(DataFrame.unionAll, nights)


def incremental_match_refresh(spark: SparkSession, root: str, batches: int = 3) -> DataFrame:
    """Loads the per-match tables in batches cut by fetched_at, reruns the last batch, and
    reports the rows held per table and match."""
    from courtside.plans.incremental import PER_MATCH_TABLES, loaded_rows, refresh
    from courtside.plans.store import BatchStore
    wh = _wh(spark, root)
    arrivals = (wh.feeds["plays"].select("fetched_at").unionByName(wh.feeds["shots"].select("fetched_at"))
                .select(F.unix_micros("fetched_at").alias("t")))
    bounds = arrivals.agg(F.percentile_approx("t", [i / batches for i in range(1, batches)]).alias("q"),
                          F.max("t").alias("hi")).first()
    cuts = sorted(set(bounds["q"])) + [bounds["hi"]]
    store = BatchStore(spark, _run_folder(spark, "incremental"))
    refresh(spark, wh.feeds, store, cuts)
    refresh(spark, wh.feeds, store, cuts)
    unbuilt = Warehouse(wh.feeds, materialize=False)  # only planned, for the columns
    schemas = {name: getattr(unbuilt, attr).schema for name, attr, _ in PER_MATCH_TABLES}
    return loaded_rows(spark, store, schemas)


def load_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Loads all raw match files into typed tables; one row per file with its outcome."""
    return landing_files.load_files(spark.read.parquet(f"{root}/landing_files.parquet"), _run_folder(spark, "landing"))


TEAM_GAME_LINES = [
    "edition_id", "competition_id", "match_id", "team_id", "club_id", "opponent_team_id", "is_home", "points",
    "opponent_points", "seconds", "field_goals_made", "field_goals_attempted", "free_throws_made",
    "free_throws_attempted", "assists", "total_rebounds", "turnovers", "offensive_possessions", "defensive_possessions",
    "effective_field_goals_pct", "true_shooting_pct", "offensive_rating", "defensive_rating", "net_rating",
]


def team_games_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Team game lines with possessions and ratings, built from the raw match files alone."""
    files = spark.read.parquet(f"{root}/landing_files.parquet")
    feeds = landing_files.match_feeds(landing_files.parse_files(files, _run_folder(spark, "landing")))
    lookups = {name: read_feed(spark, root, name) for name in ("seasons", "court_zones", "play_types")}
    return Warehouse({**lookups, **feeds}).team_game_facts.select(*TEAM_GAME_LINES)


def publish_and_serve(spark: SparkSession, root: str, cut: str = "2025-01-01 00:00:00 UTC") -> DataFrame:
    """Publishes the feeds as they were at the cut, then as they are, to one place, and serves team totals after each."""
    from courtside.plans import build
    feeds, target = _wh(spark, root).feeds, _run_folder(spark, "published")
    first = build.publish_and_serve(spark, _fetched_before(feeds, cut), target, 1)
    return first.union(build.publish_and_serve(spark, feeds, target, 2))
