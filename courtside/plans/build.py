"""The nightly build: every table of the model written layer by layer.

Each table is published as a new complete version (see plans.store), in
dependency order, several at a time.  Once a table is written, later tables read it back from
storage instead of recomputing it, which keeps every plan short.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.operators.facts import PLAYER_GAME_COLUMNS
from courtside.plans import store
from courtside.plans.session import checkpoint_dir
from courtside.plans.warehouse import Warehouse

#: (table name, layer, Warehouse attribute) by steps.  Tables of one step do not read each other and are
#: written at the same time; those with shared inputs to build come last, so the others are under way by then.
STEPS = [
    [
        ("stage_competition", "staging", "stage_competition"),
        ("stage_matchlist", "staging", "stage_matchlist"),
        ("stage_match_header", "staging", "stage_match_header"),
        ("stage_boxscore", "staging", "stage_boxscore"),
        ("stage_play_by_play", "staging", "stage_play_by_play"),
        ("stage_match_shots", "staging", "stage_match_shots"),
    ],
    [
        ("conform_matches", "intermediate", "conform_matches"),
        ("resolve_events", "intermediate", "resolve_events"),
        ("game_boxscore", "intermediate", "game_boxscore"),
        ("latest_teams", "intermediate", "latest_teams"),
        ("latest_rosters", "intermediate", "latest_rosters"),
        ("classify_shots", "intermediate", "classify_shots"),
        ("dim_competitions", "marts", "dim_competitions"),
        ("dim_editions", "marts", "dim_editions"),
        ("shot_facts", "marts", "shot_facts"),
    ],
    [
        ("dim_matches", "marts", "dim_matches"),
        ("dim_teams", "marts", "dim_teams"),
        ("dim_rosters", "marts", "dim_rosters"),
        ("league_zone_averages", "marts", "league_zone_averages"),
        ("player_shooting_zones", "marts", "player_shooting_zones"),
        ("build_possessions", "intermediate", "possessions"),
        ("build_stints", "intermediate", "stints"),
        ("player_shooting_profile", "marts", "player_shooting_profile"),
    ],
    [
        ("lineup_facts", "marts", "lineup_facts"),
        ("possession_facts", "marts", "possession_facts"),
        ("team_game_facts", "marts", "team_game_facts"),
    ],
    [
        ("player_game_facts", "marts", "player_games_full"),
        ("lineup_combinations", "marts", "lineup_combinations"),
        ("team_totals", "marts", "team_totals"),
    ],
    [("player_totals", "marts", "player_totals")],
]
# player_game_facts is stored with the off-court sums that season on/off needs.
TABLES = [table for step in STEPS for table in step]

#: Tables written at the same time.  One alone leaves cores idle while its last tasks end.
AT_ONCE = 4

#: Tables that later ones read back from storage, so they are not stored twice.
WRITTEN_DIRECTLY = {"possessions": "possession_rows", "stints": "stint_rows"}


def build_warehouse(spark: SparkSession, wh: Warehouse, target: str) -> list[tuple[str, str, int, str]]:
    """Writes every table under target; returns (table, layer, rows, path) in build order.

    Readers move to the new version of all tables at once, when the last one is written.
    """
    version = store.run_id()
    out = []

    def write(df: DataFrame, layer: str, name: str) -> tuple[DataFrame, tuple]:
        path = store.publish(df, target, layer, name, version)
        stored = spark.read.schema(df.schema).parquet(path).select(*df.columns)
        return stored, (name, layer, stored.count(), path, df.schema.json())

    with ThreadPoolExecutor(AT_ONCE) as pool:
        for step in STEPS:
            # Shared inputs are built here, once, while the tables before them are being written.
            running = []
            for name, layer, attr in step:
                df = getattr(wh, WRITTEN_DIRECTLY.get(attr, attr))
                running.append(pool.submit(inheritable_thread_target(spark)(write), df, layer, name))
            for (_, _, attr), table in zip(step, running):
                stored, row = table.result()
                wh.__dict__[attr] = stored
                if attr == "player_games_full":
                    wh.__dict__["player_game_facts"] = stored.select(*PLAYER_GAME_COLUMNS)
                out.append(row)
    store.publish_catalogue(spark, target, version, out)
    return [row[:4] for row in out]


class PublishedWarehouse:
    """The stored tables of one published version, under the names they have in a Warehouse.

    Pass it to the serving queries in place of a Warehouse: they then read the tables they
    answer from, and nothing is built.
    """

    def __init__(self, spark: SparkSession, target: str):
        tables = store.current_tables(spark, target)
        for name, _, attr in TABLES:
            setattr(self, attr, tables[name])
        self.player_game_facts = self.player_games_full.select(*PLAYER_GAME_COLUMNS)
        self.full_units = self.lineup_combinations.where("player_count = 5")


def default_target(spark: SparkSession) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/warehouse"


def build_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    wh = Warehouse.open(spark, root)
    rows = build_warehouse(spark, wh, target or default_target(spark))
    return spark.createDataFrame(rows, "table_name string, layer string, rows bigint, path string")


def publish_and_serve(spark: SparkSession, feeds: dict[str, DataFrame], target: str, version: int) -> DataFrame:
    """Publishes the warehouse over the feeds to a lasting place, then reads the season team totals stored there."""
    build_warehouse(spark, Warehouse(feeds), target)
    return PublishedWarehouse(spark, target).team_totals.select(
        F.lit(version).alias("version"), "edition_id", "competition_id", "competition_phase", "team_id", "games",
        "points", "opponent_points")
