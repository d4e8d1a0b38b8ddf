"""The warehouse: every table of the model, built lazily from the raw feeds.

`Warehouse` holds the eight raw feeds and exposes each derived table as a
cached property, so a query builds exactly the chain of DataFrames it needs
and shared inputs (staged events, match context, possessions, stints) are
built once per Warehouse and reused inside one Spark plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import aggregates, conform, dims, facts, impact, match_stories, quality, sequences, shots
from courtside.sources import ingest, landing, staging
from courtside.plans.session import checkpoint_dir, limit_partitions, planned_partitions, spread_input
from courtside.plans.store import run_id
from courtside.sources.tables import FEEDS, read_feed, table_path


def stored(df: DataFrame) -> DataFrame:
    """df as Parquet in the checkpoint folder: computed once, and later plans know how large it really is."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/shared/run={run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Warehouse:
    """All tables of the model over one set of raw feeds.

    With materialize (the default), the inputs that many tables share - the
    per-match event frame, possessions and stints - are stored as Parquet in the
    session's checkpoint folder the first time they are needed: later plans
    read them back instead of recomputing the chain, lineage stays short,
    and a lost executor costs a re-read rather than a recomputation.
    """

    def __init__(self, feeds: dict[str, DataFrame], materialize: bool = True):
        missing = [f for f in FEEDS if f not in feeds]
        if missing:
            raise ValueError(f"missing feeds: {missing}")
        self.feeds = feeds
        self.materialize = materialize
        spark = next(iter(feeds.values())).sparkSession
        limit_partitions(spark)
        if materialize:
            checkpoint_dir(spark)

    @classmethod
    def open(cls, spark: SparkSession, root: str, materialize: bool = True) -> "Warehouse":
        spread_input(spark, *[table_path(root, name) for name in FEEDS])
        return cls({name: read_feed(spark, root, name) for name in FEEDS}, materialize)

    def _shared(self, df: DataFrame) -> DataFrame:
        """Stores a shared input, computing it once; readers then load only the columns and rows they use."""
        return stored(df) if self.materialize else df

    # ------------------------------------------------------------ raw and lookups
    @cached_property
    def court_zones(self) -> DataFrame:
        return self.feeds["court_zones"]

    @cached_property
    def play_types(self) -> DataFrame:
        return self.feeds["play_types"]

    @cached_property
    def zone_bands(self):
        return shots.zone_bands(self.feeds["court_zones"])

    # ------------------------------------------------------------ staging
    @cached_property
    def stage_competition(self) -> DataFrame:
        return staging.stage_competition(self.feeds["seasons"])

    @cached_property
    def stage_matchlist(self) -> DataFrame:
        return staging.stage_matchlist(self.feeds["fixtures"])

    @cached_property
    def headers_latest(self) -> DataFrame:
        return staging.latest_headers(self.feeds["match_headers"])

    @cached_property
    def stage_match_header(self) -> DataFrame:
        return staging.stage_match_header(self.feeds["match_headers"])

    @cached_property
    def box_first(self) -> DataFrame:
        return staging.first_box_lines(self.feeds["box_lines"])

    @cached_property
    def stage_boxscore(self) -> DataFrame:
        return self.box_first.select(*staging.stage_boxscore(self.feeds["box_lines"]).columns)

    @cached_property
    def stage_play_by_play(self) -> DataFrame:
        return staging.stage_play_by_play(self.feeds["plays"])

    @cached_property
    def stage_match_shots(self) -> DataFrame:
        return staging.stage_match_shots(self.feeds["shots"])

    # ------------------------------------------------------------ ingest selection
    def select_rounds(self, incremental: bool = True, editions=()) -> DataFrame:
        return ingest.select_rounds(self.feeds["seasons"], incremental, editions)

    @cached_property
    def round_keys(self) -> DataFrame:
        return ingest.round_keys(self.feeds["seasons"])

    @cached_property
    def played_rounds(self) -> DataFrame:
        return ingest.played_rounds(self.feeds["fixtures"])

    @cached_property
    def match_keys(self) -> DataFrame:
        return ingest.match_keys(self.feeds["fixtures"])

    @cached_property
    def finalized_matches(self) -> DataFrame:
        return ingest.finalized_matches(self.feeds["match_headers"])

    @cached_property
    def ingest_due_payloads(self) -> DataFrame:
        f = self.feeds
        return ingest.ingest_due_payloads(f["match_headers"], f["box_lines"], f["plays"], f["shots"])

    @cached_property
    def land_match_payloads(self) -> DataFrame:
        return landing.land_match_payloads(self.feeds)

    # ------------------------------------------------------------ conformed
    @cached_property
    def context(self) -> DataFrame:
        return conform.match_context(self.stage_matchlist, self.headers_latest)

    @cached_property
    def conform_matches(self) -> DataFrame:
        return conform.conform_matches(self.stage_matchlist, self.headers_latest)

    @cached_property
    def resolve_events(self) -> DataFrame:
        return conform.resolve_events(self.stage_play_by_play, self.context)

    @cached_property
    def game_boxscore(self) -> DataFrame:
        return conform.game_boxscore(self.box_first, self.context)

    @cached_property
    def latest_teams(self) -> DataFrame:
        return conform.latest_teams(self.headers_latest)

    @cached_property
    def roster_lines(self) -> DataFrame:
        return conform.whole_game_lines(self.box_first, self.headers_latest)

    @cached_property
    def roster_spans(self) -> DataFrame:
        return conform.roster_spans(self.roster_lines)

    @cached_property
    def roster_roles(self) -> DataFrame:
        return conform.roster_roles(self.roster_lines)

    @cached_property
    def latest_rosters(self) -> DataFrame:
        return conform.latest_rosters(self.roster_lines)

    # ------------------------------------------------------------ shots
    @cached_property
    def shot_geometry(self) -> DataFrame:
        return shots.shot_geometry(self.stage_match_shots)

    @cached_property
    def classify_shots(self) -> DataFrame:
        return shots.classify_shots(self.stage_match_shots, self.context)

    @cached_property
    def assign_shot_zones(self) -> DataFrame:
        return shots.with_zone(shots.with_geometry(self.stage_match_shots), self.zone_bands).select(
            "match_id", "shot_id", "zone_id")

    @cached_property
    def shot_facts(self) -> DataFrame:
        return shots.shot_facts(self.stage_match_shots, self.context, self.court_zones, self.zone_bands)

    @cached_property
    def shot_creation_flags(self) -> DataFrame:
        return shots.shot_creation_flags(self.classify_shots, self.sequence_frame)

    # ------------------------------------------------------------ sequences
    @cached_property
    def sequence_frame(self) -> DataFrame:
        return self._shared(sequences.quarter_frame(self.resolve_events))

    @cached_property
    def period_openers(self) -> DataFrame:
        return sequences.period_openers(self.sequence_frame)

    @cached_property
    def possession_changes(self) -> DataFrame:
        return sequences.possession_changes(self.sequence_frame)

    @property
    def possession_rows(self) -> DataFrame:
        """The possessions, not stored: for a single use."""
        return sequences.build_possessions(self.sequence_frame)

    @cached_property
    def possessions(self) -> DataFrame:
        return self._shared(self.possession_rows)

    @cached_property
    def starting_lineups(self) -> DataFrame:
        return sequences.starting_lineups(self.sequence_frame)

    @cached_property
    def substitution_blocks(self) -> DataFrame:
        return sequences.substitution_blocks(self.sequence_frame)

    @property
    def stint_rows(self) -> DataFrame:
        """The stints, not stored: for a single use."""
        return sequences.build_stints(self.sequence_frame)

    @cached_property
    def stints(self) -> DataFrame:
        return self._shared(self.stint_rows)

    # ------------------------------------------------------------ facts
    @cached_property
    def possession_lineups(self) -> DataFrame:
        return facts.possession_lineups(self.possessions, self.stints)

    @cached_property
    def stint_possessions(self) -> DataFrame:
        return facts.stint_possessions(self.stints, self.possessions, self.context)

    @cached_property
    def possession_facts(self) -> DataFrame:
        return facts.possession_facts(self.possessions, self.stints, self.context, self.play_types)

    @cached_property
    def lineup_facts(self) -> DataFrame:
        return facts.lineup_facts(self.stints, self.stint_possessions, self.context)

    @cached_property
    def team_possessions(self) -> DataFrame:
        return facts.team_possessions(self.possessions.where("start_time > end_time"))

    @cached_property
    def team_boxscore(self) -> DataFrame:
        return facts.team_boxscore(self.game_boxscore)

    @cached_property
    def team_game_facts(self) -> DataFrame:
        return facts.team_game_facts(self.conform_matches, self.team_boxscore, self.team_possessions)

    @cached_property
    def double_doubles(self) -> DataFrame:
        return facts.double_doubles(self.game_boxscore)

    @cached_property
    def player_on_court(self) -> DataFrame:
        return facts.player_on_court(self.lineup_facts)

    @cached_property
    def player_on_off(self) -> DataFrame:
        return facts.player_on_off(self.lineup_facts)

    @cached_property
    def player_games_full(self) -> DataFrame:
        return facts.player_game_facts_full(self.game_boxscore, self.conform_matches, self.lineup_facts)

    @cached_property
    def player_game_facts(self) -> DataFrame:
        return self.player_games_full.select(*facts.PLAYER_GAME_COLUMNS)

    # ------------------------------------------------------------ dimensions
    @cached_property
    def dim_competitions(self) -> DataFrame:
        return dims.dim_competitions(self.feeds["seasons"])

    @cached_property
    def dim_editions(self) -> DataFrame:
        return dims.dim_editions(self.feeds["seasons"])

    @cached_property
    def dim_matches(self) -> DataFrame:
        return dims.dim_matches(self.conform_matches)

    @cached_property
    def dim_teams(self) -> DataFrame:
        return dims.dim_teams(self.latest_teams)

    @cached_property
    def dim_rosters(self) -> DataFrame:
        return dims.dim_rosters(self.latest_rosters)

    # ------------------------------------------------------------ aggregates
    @cached_property
    def player_totals(self) -> DataFrame:
        return aggregates.player_totals(self.player_games_full)

    @cached_property
    def season_on_off_corrected(self) -> DataFrame:
        return aggregates.season_on_off_corrected(self.player_games_full)

    @cached_property
    def team_totals(self) -> DataFrame:
        return aggregates.team_totals(self.team_game_facts)

    @cached_property
    def league_zone_averages(self) -> DataFrame:
        return aggregates.league_zone_averages(self.shot_facts, self.court_zones)

    @cached_property
    def player_shooting_zones(self) -> DataFrame:
        return aggregates.player_shooting_zones(self.shot_facts)

    @cached_property
    def player_zones_vs_league(self) -> DataFrame:
        return aggregates.player_zones_vs_league(self.player_shooting_zones, self.league_zone_averages)

    @cached_property
    def team_zones_vs_league(self) -> DataFrame:
        return aggregates.team_zones_vs_league(self.shot_facts, self.league_zone_averages)

    @cached_property
    def clutch_shot_summary(self) -> DataFrame:
        return aggregates.clutch_shot_summary(self.shot_facts)

    @cached_property
    def player_shooting_profile(self) -> DataFrame:
        flags = shots.shot_creation_flags_by_clock(self.classify_shots, self.sequence_frame)
        return aggregates.player_shooting_profile(aggregates.flag_shots(self.shot_facts, flags))

    @cached_property
    def player_shooting_corrected(self) -> DataFrame:
        flags = shots.shot_creation_flags_by_ordinal(self.classify_shots, self.sequence_frame)
        flagged = aggregates.flag_shots(self.shot_facts, flags)
        return aggregates.player_shooting_profile(flagged, creation_excludes_free_throws=True)

    @cached_property
    def lineup_subsets(self) -> DataFrame:
        return aggregates.lineup_subsets(self.lineup_facts)

    @cached_property
    def lineup_combinations(self) -> DataFrame:
        # A stint becomes up to 26 subsets, so stints are dealt out before that, by match and team: subsets are
        # then summed per match where they are made.  The number of partitions is given, as Spark would merge
        # them by the size of the few stints.
        stints = self.lineup_facts.repartition(planned_partitions(self.lineup_facts.sparkSession), "match_id", "team_id")
        return aggregates.lineup_combinations(stints)

    @cached_property
    def full_units(self) -> DataFrame:
        """Season results of whole lineups alone, without their pairs, trios and quartets."""
        return aggregates.lineup_combinations(self.lineup_facts, sizes=())

    def best_net_rating_lineups(self, k: int = 10, min_possessions: int = 0) -> DataFrame:
        return aggregates.best_net_rating_lineups(self.full_units, k, min_possessions)

    @cached_property
    def adjusted_player_impact(self) -> DataFrame:
        return impact.adjusted_player_impact(self.possession_facts, self.stints)

    # ------------------------------------------------------------ match stories
    @cached_property
    def reconcile_scores(self) -> DataFrame:
        return match_stories.reconcile_scores(
            self.stage_match_header, self.stage_boxscore, self.stage_play_by_play, self.stage_match_shots)

    @cached_property
    def win_chances(self) -> DataFrame:
        return match_stories.win_chances(self.stage_match_header, self.stage_play_by_play)

    @cached_property
    def game_flow(self) -> DataFrame:
        return match_stories.game_flow(self.stage_play_by_play)

    @cached_property
    def assist_network(self) -> DataFrame:
        return match_stories.assist_network(self.resolve_events)

    # ------------------------------------------------------------ quality
    @cached_property
    def key_quality_report(self) -> DataFrame:
        return quality.key_quality_report({
            "game_boxscore": (self.game_boxscore, "id"),
            "conform_matches": (self.conform_matches, "match_id"),
            "resolve_events": (self.resolve_events, "id"),
            "latest_rosters": (self.latest_rosters, "id"),
            "classify_shots": (self.classify_shots, "id"),
            "latest_teams": (self.latest_teams, "team_id"),
        })
