"""Stored season tables of players, teams and lineups, kept current night by night.

A season's totals follow from its own rows alone.  Each refresh compares the number and
a checksum of every season's rows with those of the last one, builds the seasons that
differ, and writes them beside the old files.  A small catalogue, written last, says
which files hold which season; those of all other seasons stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.plans import store
from courtside.plans.warehouse import Warehouse, stored

#: The stored tables and the column that holds a row's points.
TABLES = {"player_totals": "points", "team_totals": "points", "lineup_combinations": "team_points"}
INPUTS = ("fixtures", "match_headers", "box_lines", "plays")
#: What the tables are summed from, each after those it is made of.  More than one table needs it, so it is built once.
SHARED = ("context", "conform_matches", "game_boxscore", "lineup_facts")

SEASONS = "season bigint, rows bigint, checksum bigint, version string"


def season_inputs(feeds: dict[str, DataFrame]) -> DataFrame:
    """Number and checksum of the rows that each season's totals are made of."""
    rows = reduce(DataFrame.unionAll, (
        feeds[name].select("edition_id", F.xxhash64(F.lit(name), "match_id", "fetched_at").alias("row")) for name in INPUTS))
    return rows.where("edition_id is not null").groupBy(F.col("edition_id").alias("season")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor("row").alias("checksum"))


def stored_seasons(spark: SparkSession, base: str) -> dict[int, tuple[int, int, str]]:
    """By season: rows and checksum of its inputs, and the version that holds it."""
    if store.latest_version(spark, base, "catalogue", "seasons") is None:
        return {}
    return {r.season: (r.rows, r.checksum, r.version)
            for r in store.read_published(spark, base, "catalogue", "seasons").collect()}


def refresh(spark: SparkSession, feeds: dict[str, DataFrame], base: str) -> list[int]:
    """Builds the seasons whose rows have changed since the last refresh; returns them."""
    held = stored_seasons(spark, base)
    now = {r.season: (r.rows, r.checksum) for r in season_inputs(feeds).collect()}  # one row per season
    changed = sorted(season for season, inputs in now.items() if held.get(season, ())[:2] != inputs)
    if not changed:
        return []
    version = store.run_id()
    wh = Warehouse({name: f.where(F.col("edition_id").isin(changed)) if name in INPUTS else f for name, f in feeds.items()})
    for name in SHARED:
        setattr(wh, name, stored(getattr(wh, name)))
    for name in TABLES:
        store.clustered_write(getattr(wh, name), f"{base}/{name}/v={version}")
    entries = [(season, *inputs, version if season in changed else held[season][2]) for season, inputs in now.items()]
    store.publish(spark.createDataFrame(entries, SEASONS).coalesce(1), base, "catalogue", "seasons", version)
    return changed


def read(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """A stored table with all its seasons, each in its current version; None if it has no rows."""
    seasons: dict[str, list[int]] = {}
    for season, (_, _, version) in stored_seasons(spark, base).items():
        seasons.setdefault(version, []).append(season)
    paths = [f"{base}/{name}/v={version}/edition_id={season}" for version, held in seasons.items()
             for season in held if f"edition_id={season}" in store.list_dirs(spark, f"{base}/{name}/v={version}")]
    if not paths:
        return None
    table = spark.read.option("basePath", f"{base}/{name}").parquet(*paths).drop("v")
    return table.select(F.col("edition_id").cast("bigint"), *[c for c in table.columns if c != "edition_id"])


def summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, games and points held for each table and season."""
    parts = [spark.createDataFrame([], "table_name string, edition_id bigint, rows bigint, games bigint, points bigint")]
    for name, points in TABLES.items():
        table = read(spark, base, name)
        if table is not None:
            parts.append(table.groupBy(F.lit(name).alias("table_name"), "edition_id").agg(
                F.count(F.lit(1)).alias("rows"), F.sum("games").alias("games"), F.sum(points).alias("points")))
    return reduce(DataFrame.unionAll, parts)
