"""Rows move between tasks once, and one match with many deliveries never meets in one task."""

from datetime import datetime, timedelta

import pytest

from courtside.operators import corrections, sequences
from courtside.plans import session as settings
from courtside.plans import store
from courtside.plans.session import PARTITION_SIZE, limit_partitions
from courtside.plans.warehouse import Warehouse
from courtside.sources import staging

from tests.conftest import make_feeds


@pytest.fixture
def no_small_tables(spark):
    """Joins as on tables too large to broadcast unasked."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def feeds(spark, feed_schemas):
    """Made up for these tests: match 1 comes fifty times, match 2 once with a copied row."""
    shot = lambda match, load, number: {
        "match_id": match, "fetched_at": datetime(2024, 1, 1) + timedelta(hours=load), "shot_id": number, "quarter": 1}
    return make_feeds(spark, feed_schemas, shots=[shot(1, load, 1) for load in range(50)] + [shot(2, 3, 1), shot(2, 3, 1), shot(2, 3, 2)])


def test_redelivered_matches_are_compared_where_they_are_read(feeds, no_small_tables):
    found = corrections.ignored_corrections(feeds)
    assert "SortMergeJoin" not in plan(found)
    [row] = found.collect()
    assert (row.match_id, row.kept_rows, row.added_rows, row.changed_rows) == (1, 1, 0, 0)


def test_first_deliveries_are_shuffled_once_by_match(feeds, no_small_tables):
    found = staging.first_delivery(feeds["shots"], staging.SHOT_KEY)
    assert "SortMergeJoin" not in plan(found)
    per_match = found.groupBy("match_id").count()
    assert plan(per_match).count("Exchange hashpartitioning") == plan(found).count("Exchange hashpartitioning") == 2
    assert sorted(map(tuple, per_match.collect())) == [(1, 1), (2, 2)]


def test_events_are_sorted_before_their_rows_grow_wide(spark):
    events = spark.createDataFrame([], ", ".join(f"{c} bigint" for c in sequences.SEQUENCE_COLUMNS))
    sorts = [line for line in plan(sequences.quarter_frame(events)).split("\n") if " Sort [" in line]
    assert len(sorts) == 2


def test_quarter_facts_of_odd_events(spark):
    """Made up for this test: events without a quarter, team or place in the order."""
    rows = [(1, 1, 1, 600, 178, 7, 10, 0, 0), (1, 1, 2, 590, 93, 8, 20, 0, 2), (1, 1, None, 580, 93, 8, 30, 9, 9),
            (1, None, 3, 570, 112, 9, None, 0, 2), (1, 2, 4, 600, 112, 9, None, None, None)]
    events = spark.createDataFrame(rows, ", ".join(f"{c} bigint" for c in sequences.SEQUENCE_COLUMNS))
    frame = sequences.quarter_frame(events).select(
        "event_order", "_teams", "_processed", "_first.sr", "_last_eo", "_last.a", "_opener", "_next_pt", "_block", "_match_next1")
    assert sorted(map(tuple, frame.collect()), key=lambda r: r[0] or 0) == [
        (None, [10, 20, 30], False, 600, 2, 2, 10, 178, None, 178),
        (1, [10, 20, 30], False, 600, 2, 2, 10, 93, None, 93),
        (2, [10, 20, 30], False, 600, 2, 2, 10, None, None, 112),
        (3, [], False, 570, 3, 2, None, None, 3, 112),
        (4, [], False, 600, 4, None, None, None, 4, None),
    ]


def test_lineup_subsets_are_summed_per_match_where_they_are_made(spark, feeds):
    """Made up for this test: lineups of two players, some without a phase, and one without players."""
    warehouse = Warehouse(feeds, materialize=False)
    sums = ["duration_seconds", "team_points", "opp_points", "plus_minus", "offensive_possessions", "defensive_possessions"]
    warehouse.lineup_facts = spark.createDataFrame(
        [(1, 10, None, [7, 8], *[5] * 6), (1, 10, None, [7, 8], *[5] * 6), (2, 10, None, [7, 8], *[5] * 6), (2, 20, "RS", [], *[1] * 6)],
        "match_id bigint, team_id bigint, competition_phase string, player_ids array<bigint>, " + ", ".join(f"{c} bigint" for c in sums)
    ).selectExpr("*", "90L as edition_id", "1L as competition_id", "team_id as club_id")
    found = warehouse.lineup_combinations
    assert plan(found).split("Generate inline")[0].count("Exchange") == 1
    rows = found.select("team_id", "competition_phase", "player_count", "player_ids", "games", "stints", "seconds").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[::2]) == [
        (10, None, 2, [7, 8], 2, 3, 15), (10, None, 5, [7, 8], 2, 3, 15), (20, "RS", 5, [], 1, 1, 1)]


def test_tables_that_lie_by_match_are_written_as_they_lie(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id % 50 as match_id", "id % 3 as edition_id", "id").repartition("match_id")
    context, jobs = spark.sparkContext, {}
    for name, write in (("plain", rows.write.parquet), ("clustered", lambda path: store.clustered_write(rows, path))):
        context.setJobGroup(name, name)
        write(str(tmp_path / name))
        jobs[name] = len(context.statusTracker().getJobIdsForGroup(name))
    context.setJobGroup("tests", "tests")
    assert jobs["clustered"] == jobs["plain"]
    assert spark.read.parquet(str(tmp_path / "clustered")).count() == 1000


def test_partitions_stay_small_unless_the_session_says_otherwise(spark):
    [(key, size)] = PARTITION_SIZE.items()
    session = spark.newSession()
    session.conf.set(key, "32m")
    limit_partitions(session)
    assert session.conf.get(key) == "32m"
    session.conf.unset(key)
    limit_partitions(session)
    assert session.conf.get(key) == size


def test_larger_feeds_are_shuffled_in_more_partitions(spark, feeds, tmp_path, monkeypatch):
    for name, feed in feeds.items():
        feed.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    session, counts = spark.newSession(), []
    for share in (1 << 20, 200, 1 << 20):
        monkeypatch.setattr(settings, "FEED_SHARE", share)
        shots = Warehouse.open(session, str(tmp_path)).stage_match_shots
        counts.append(int(plan(shots).split("Exchange hashpartitioning(match_id#")[1].split(", ")[1].split(")")[0]))
        assert shots.count() == 3
    assert counts[0] == int(session.conf.get("spark.sql.shuffle.partitions"))
    assert counts[1] == counts[2] > 2 * counts[0]
