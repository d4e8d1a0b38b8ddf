"""Season tables kept current over several nights equal a full build, and quiet seasons keep their files."""

from pyspark.sql import functions as F

from courtside.plans import season_totals, store
from courtside.plans.warehouse import Warehouse
from tests.conftest import sf_dir


def test_only_seasons_with_news_are_built_again(spark, tmp_path):
    feeds, base = Warehouse.open(spark, sf_dir("sf0.001")).feeds, str(tmp_path)
    seasons = sorted(r[0] for r in feeds["fixtures"].select("edition_id").distinct().collect())
    early = {name: f.where(F.col("edition_id") < seasons[-1]) if "edition_id" in f.columns and name != "seasons" else f
             for name, f in feeds.items()}
    newest = feeds["fixtures"].agg(F.max("fetched_at")).first()[0]
    late = F.col("fetched_at") == newest  # the only news of its season is a fixture
    season = feeds["fixtures"].where(late).first().edition_id
    first = {**early, "fixtures": early["fixtures"].where(~late)}

    assert season_totals.refresh(spark, first, base) == seasons[:-1]
    files = season_totals.read(spark, base, "player_totals").inputFiles()
    assert season_totals.refresh(spark, feeds, base) == sorted({season, seasons[-1]})
    assert season_totals.refresh(spark, feeds, base) == []

    kept = [f for f in files if f"edition_id={season}/" not in f]
    assert kept and set(kept) <= set(season_totals.read(spark, base, "player_totals").inputFiles())
    whole = Warehouse(feeds)
    for name in season_totals.TABLES:
        stored, built = season_totals.read(spark, base, name), getattr(whole, name)
        assert stored.columns == built.columns
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, built.collect())), name


def test_tables_are_summed_without_reading_the_feeds_again(spark, tmp_path, monkeypatch):
    feeds, read, write = Warehouse.open(spark, sf_dir("sf0.001")).feeds, [], store.clustered_write
    # Made up for this test: box-score lines without a team.
    feeds["box_lines"] = feeds["box_lines"].withColumn("team_id", F.expr("if(player_id % 7 = 0, null, team_id)"))

    def noted(table, path):
        read.extend(table.inputFiles())
        write(table, path)

    monkeypatch.setattr(store, "clustered_write", noted)
    season_totals.refresh(spark, feeds, str(tmp_path))
    assert read and not [f for f in read if any(f"/{name}.parquet" in f for name in season_totals.INPUTS)]
    for name in ("player_totals", "team_totals"):
        held, built = season_totals.read(spark, str(tmp_path), name), getattr(Warehouse(feeds), name)
        assert sorted(map(repr, held.collect())) == sorted(map(repr, built.collect())), name


def test_nothing_to_store(spark, feed_schemas, tmp_path):
    feeds = {name: spark.createDataFrame([], schema) for name, schema in feed_schemas.items()}
    assert season_totals.refresh(spark, feeds, str(tmp_path)) == []
    assert season_totals.summary(spark, str(tmp_path)).count() == 0
