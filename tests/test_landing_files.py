"""Raw match files, league tables and later deliveries, on small rows made up for these tests."""

from datetime import datetime

from pyspark.sql import functions as F

from courtside import jobs
from courtside.operators import corrections, standings
from courtside.plans.warehouse import Warehouse
from courtside.sources import landing_files, staging
from tests.conftest import make_feeds, sf_dir

BOX = """ {"teamBoxscores": [{"team": {"id": " 7 "}, "statsByPeriods": [{"quarter": 1, "stats": {"players": [
    null, {"points": "5", "isStarted": "true"}, {"points": 5.0}, {"points": 99999999999}]}}]}]}\n"""


def test_files_are_loaded_or_set_aside(spark, tmp_path):
    contents = [BOX, "{}", '{"teamBoxscores": {}}', None, "", "[1]", "{} x", "{}{}", "{}}", '{"teamBoxscores": [']
    rows = [(f"boxscore/ed_1_m_{i}.json", c, None) for i, c in enumerate(contents)] + [("other/x", "{}", None)]
    files = spark.createDataFrame(rows, "file_path string, content string, fetched_at timestamp")
    report = {r.file_path: r for r in landing_files.load_files(files, str(tmp_path)).collect()}
    assert [r.match_id for r in report.values() if r.status == "loaded"] == [0, 1, 2]
    assert report["boxscore/ed_1_m_0.json"].rows == 4 and sum(r.rows for r in report.values()) == 4
    assert report["other/x"].status == "rejected" and report["other/x"].match_id is None
    lines = spark.read.parquet(f"{tmp_path}/boxscore").collect()
    assert sorted((r.team_id, r.quarter, r.points or 0, r.is_starter or False) for r in lines) == [
        (7, 1, 0, False)] * 3 + [(7, 1, 5, True)]
    assert spark.read.parquet(f"{tmp_path}/rejected").count() == 8


def landed(spark, rows):
    return spark.createDataFrame(rows, "file_path string, content string, fetched_at timestamp")


def test_text_that_adds_keys_around_itself_is_rejected(spark):
    """Made up for this test: each text closes the object that it is read in, or repeats one of its keys."""
    texts = ['{"plays": [1]},"more":{"x":1}', '{},"complete":true', '{},"file":{}', '{"plays": [1], "complete": false}']
    report = landing_files.load_report(landing_files.read_files(
        landed(spark, [(f"play_by_play/ed_1_m_{i}", t, None) for i, t in enumerate(texts)])))
    assert [r.status for r in report.sort("match_id").collect()] == ["rejected"] * 3 + ["loaded"]


def test_headers_keep_every_attribute(spark):
    text = """{"competitionId": " 2 ", "start": "2024-03-01T18:30:00+02:00", "isOnHalfTime": "false", "currentHomeScore": "80",
        "currentAwayScore": 7.5, "currentAwayBonus": 3, "teams": {"away": {"id": 5, "fullName": " ÉL ", "logoAlt": "x"}}}"""
    rows = [("match_header/ed_1_m_2.json", text, None), ("match_header/none", '{"start": "soon", "teams": [1]}', None)]
    first, second = landing_files.header_lines(landing_files.read_files(landed(spark, rows))).sort("match_id", ascending=False).collect()
    assert first.match_start_time == datetime(2024, 3, 1, 18, 30) and first.is_on_half_time is False
    assert (first.competition_id, first.current_home_score, first.current_away_score, first.current_away_bonus) == (2, 80, None, 3)
    assert (first.home_team_id, first.away_team_id, first.away_team_full_name, first.away_team_logo_alt) == (None, 5, " ÉL ", "x")
    assert set(second) == {None} and len(second) == 37


def test_landed_files_feed_the_warehouse(spark, tmp_path):
    """The feeds' own rows, written as files and read back, give the same team games."""
    feeds = Warehouse.open(spark, sf_dir("sf0.001")).feeds
    some = [r.match_id for r in feeds["match_headers"].select("match_id").distinct().sort("match_id").limit(12).collect()][1:]
    kept = {name: feeds[name].where(F.col("match_id").isin(some)) for name in ("match_headers", "box_lines", "plays")}
    first = lambda name: staging.first_delivery(kept[name], getattr(staging, {"plays": "PLAY_KEY", "box_lines": "BOX_KEY"}[name]))
    path = lambda dataset: F.format_string(f"{dataset}/ed_%d_m_%d.json", "edition_id", "match_id").alias("file_path")
    team = lambda side: F.struct(F.col(f"{side}_team_id").alias("id"), F.col(f"{side}_club_id").alias("clubId"))
    headers = staging.latest_load(kept["match_headers"]).select(path("match_header"), "fetched_at", F.to_json(F.struct(
        F.col("competition_id").alias("competitionId"), F.col("home_score").alias("currentHomeScore"),
        F.col("away_score").alias("currentAwayScore"), F.struct(team("home").alias("home"), team("away").alias("away")).alias("teams"))))
    counts = [F.col(c).alias(landing_files._camel(c)) for c in landing_files.BOX_COUNTS]
    player = F.struct(F.struct(F.col("player_id").alias("id")).alias("player"), F.col("play_time").alias("playTime"), *counts)
    period = F.struct("quarter", F.struct(F.array(player).alias("players")).alias("stats"))
    boxes = first("box_lines").groupBy(path("boxscore"), "fetched_at").agg(F.to_json(F.struct(F.collect_list(F.struct(
        F.struct(F.col("team_id").alias("id"), F.col("club_id").alias("clubId")).alias("team"),
        F.array(period).alias("statsByPeriods"))).alias("teamBoxscores"))))
    plays = first("plays").groupBy(path("play_by_play"), "fetched_at").agg(F.to_json(F.struct(F.collect_list(F.struct(
        F.col("event_order").alias("order"), F.col("player_id").alias("playerLicenseId"), F.col("play_type").alias("playType"),
        "quarter", "minute", "second", F.col("is_home").alias("local"), F.col("score_home").alias("scoreHome"),
        F.col("score_away").alias("scoreAway"))).alias("plays"))))
    files = headers.union(boxes).union(plays).toDF("file_path", "fetched_at", "content")
    # Made up for this test: later deliveries of details and earlier headers do not count.
    other = files.where("file_path not like 'match_header%'").withColumn("content", F.lit("{}")).withColumn(
        "fetched_at", F.col("fetched_at") + F.expr("interval 1 day"))
    old = files.where("file_path like 'match_header%'").withColumn("content", F.lit("{}")).withColumn(
        "fetched_at", F.col("fetched_at") - F.expr("interval 1 day"))
    again = other.union(old).withColumn("file_path", F.concat("file_path", F.lit(".again")))
    read = landing_files.parse_files(files.union(again), str(tmp_path))
    lookups = {name: feeds[name] for name in ("seasons", "court_zones", "play_types")}
    found = Warehouse({**lookups, **landing_files.match_feeds(read)}).team_game_facts
    fixtures = feeds["match_headers"].join(feeds["fixtures"], "match_id", "left_semi").select("match_id").distinct()
    built = Warehouse(feeds).team_game_facts.where(F.col("match_id").isin(some))
    lines = lambda table: sorted(map(repr, table.join(fixtures, "match_id", "left_semi").select(jobs.TEAM_GAME_LINES).collect()))
    assert lines(found) == lines(built) and lines(found)


def test_resting_teams_stay_in_the_table(spark):
    fixtures = spark.createDataFrame([(1, 1, 1, None, 1), (2, 1, 1, None, 2), (3, 1, 1, None, 3)],
                                     "match_id int, edition_id int, competition_id int, competition_phase string, round_number int")
    headers = spark.createDataFrame([(1, "FINALIZED", 10, 20, 80, 70), (2, "FINALIZED", 30, 10, 60, 60), (3, "PLAYING", 10, 20, 1, 0)],
                                    "match_id int, match_status string, home_team_id int, away_team_id int, home_score int, away_score int")
    found = standings.standings_by_round(fixtures, headers).collect()
    assert sorted((r.round_number, r.rank, r.team_id, r.games, r.wins, r.losses) for r in found) == [
        (1, 1, 10, 1, 1, 0), (1, 2, 20, 1, 0, 1), (2, 1, 10, 2, 1, 0), (2, 2, 30, 1, 0, 0), (2, 3, 20, 1, 0, 1)]


def test_later_deliveries_are_compared_with_the_first(spark, feed_schemas):
    shot = lambda match, day, number, x: {"match_id": match, "fetched_at": datetime(2024, 1, day), "shot_id": number, "pos_x": x}
    feeds = make_feeds(spark, feed_schemas, shots=[
        shot(1, 1, 1, 5.0), shot(1, 1, 1, 5.0), shot(1, 1, 2, None), shot(1, 2, 1, 6.0), shot(1, 2, 2, None), shot(1, 2, 3, 0.0),
        shot(2, 1, 1, 5.0)])
    [row] = corrections.ignored_corrections(feeds).collect()
    assert (row.dataset, row.match_id, row.kept_rows, row.added_rows, row.changed_rows) == ("shots", 1, 2, 1, 1)
