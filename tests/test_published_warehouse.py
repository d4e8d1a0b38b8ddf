"""One version of all stored tables for every reader, and serving queries that read nothing else."""

import threading

import pytest

from courtside import jobs
from courtside.plans import build, store
from courtside.plans.build import PublishedWarehouse
from courtside.plans.warehouse import Warehouse
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def feeds(spark):
    return Warehouse.open(spark, sf_dir("sf0.001")).feeds


@pytest.fixture(scope="module")
def target(spark, feeds, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("published"))
    build.build_warehouse(spark, Warehouse(feeds), folder)
    return folder


def test_one_player_is_read_from_the_stored_table_alone(spark, feeds, target):
    published = PublishedWarehouse(spark, target)
    player = published.player_totals.selectExpr("max(player_id)").first()[0]
    found = jobs.get_player_totals(spark, published, [player])
    assert found.inputFiles() and all("/marts/player_totals/" in f for f in found.inputFiles())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(player_id), EqualTo(player_id" in plan
    whole = jobs.get_player_totals(spark, Warehouse(feeds))
    assert found.columns == whole.columns
    assert sorted(map(repr, found.collect())) == sorted(map(repr, whole.where(whole.player_id == player).collect()))


def test_every_serving_query_answers_from_stored_tables(spark, feeds, target):
    published, built = PublishedWarehouse(spark, target), Warehouse(feeds)
    for query in (jobs.list_players, jobs.get_player, jobs.get_player_games, jobs.get_player_game_highs,
                  jobs.get_player_shooting_zones, jobs.get_player_lineups, jobs.get_team_totals, jobs.get_club_games):
        stored = query(spark, published)
        assert all(target in f for f in stored.inputFiles())
        assert stored.exceptAll(query(spark, built)).isEmpty() and not stored.isEmpty(), query.__name__


def test_a_stopped_build_leaves_readers_the_old_version(spark, feeds, target, monkeypatch):
    before = {name: table.inputFiles() for name, table in store.current_tables(spark, target).items()}
    publish = store.publish

    def stops(df, base, layer, name, version):
        if name == "stage_play_by_play":
            raise OSError("made up for this test: the build stops here")
        return publish(df, base, layer, name, version)

    monkeypatch.setattr(store, "publish", stops)
    with pytest.raises(OSError):
        build.build_warehouse(spark, Warehouse(feeds), target)
    assert store.latest_version(spark, target, "staging", "stage_matchlist") not in str(before["stage_matchlist"])
    assert {name: table.inputFiles() for name, table in store.current_tables(spark, target).items()} == before


def test_tables_that_do_not_read_each_other_are_written_together(spark, feeds, tmp_path, monkeypatch):
    two = threading.Barrier(2, timeout=60)

    def meets(df, base, layer, name, version):
        two.wait()  # until another table is being written too
        raise OSError("made up for this test: the build stops here")

    monkeypatch.setattr(store, "publish", meets)
    with pytest.raises(OSError):
        build.build_warehouse(spark, Warehouse(feeds), str(tmp_path))
