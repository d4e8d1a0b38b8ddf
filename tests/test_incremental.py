"""Nightly batches end with the rows of a full build, in whatever order payloads arrive."""

import tempfile

from pyspark.sql import functions as F

from courtside import jobs
from courtside.plans import incremental
from courtside.plans.incremental import PER_MATCH_TABLES, loaded_rows, refresh
from courtside.plans.store import BatchStore
from courtside.plans.warehouse import Warehouse
from tests.conftest import sf_dir


def test_late_headers_and_a_second_night_lose_no_match(spark):
    feeds = dict(Warehouse.open(spark, sf_dir("sf0.001")).feeds)
    arrived = feeds["plays"].groupBy("match_id").agg(F.min("fetched_at").alias("t"))
    first, last = arrived.agg(F.percentile_approx(F.unix_micros("t"), 0.5), F.max(F.unix_micros("t"))).first()
    end = last + 10**13
    # Made up for this test: every third match gets its headers only after all plays.
    late = F.when(F.col("match_id") % 3 == 0, F.timestamp_micros(F.lit(end - 1))).otherwise(F.col("fetched_at"))
    feeds["match_headers"] = feeds["match_headers"].withColumn("fetched_at", late)
    store = BatchStore(spark, tempfile.mkdtemp(prefix="nights-"))
    assert len(refresh(spark, feeds, store, [first])) == 1
    assert len(refresh(spark, feeds, store, [last, end])) == 2
    assert refresh(spark, feeds, store, [end]) == []

    whole = Warehouse(feeds)
    tables = {name: getattr(whole, attribute) for name, attribute, _ in PER_MATCH_TABLES}
    held = loaded_rows(spark, store, {name: table.schema for name, table in tables.items()})
    expected = {(name, r["match_id"], r["count"]) for name, table in tables.items()
                for r in table.groupBy("match_id").count().collect()}
    assert {tuple(r) for r in held.collect()} == expected


def test_matches_are_built_in_their_batches_alone(spark, monkeypatch):
    stored, shared = [], Warehouse._shared

    def noted(warehouse, table):
        if warehouse.materialize:
            stored.append(table)
        return shared(warehouse, table)

    monkeypatch.setattr(Warehouse, "_shared", noted)
    report = jobs.incremental_match_refresh(spark, sf_dir("sf0.001"), batches=2)
    assert len(stored) == 2 * len(["event frame", "possessions", "stints"])
    assert {r.table_name for r in report.select("table_name").distinct().collect()} == {name for name, _, _ in PER_MATCH_TABLES}


def test_a_batch_finds_its_matches_without_a_shuffle_of_the_feed(spark, tmp_path, monkeypatch):
    feeds, seen = dict(Warehouse.open(spark, sf_dir("sf0.001")).feeds), []
    # Made up for this test: plays without a match or without a time of arrival.
    odd = feeds["plays"].limit(20).withColumns({
        "match_id": F.expr("if(event_order % 2 = 0, null, match_id)"), "fetched_at": F.expr("if(event_order % 2 = 0, fetched_at, null)")})
    feeds["plays"] = feeds["plays"].unionByName(odd)
    end = feeds["plays"].agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    monkeypatch.setattr(incremental, "Warehouse", lambda batch: seen.append(batch) or Warehouse(batch))
    store = BatchStore(spark, str(tmp_path))
    refresh(spark, feeds, store, [end])
    [batch] = seen
    assert "Exchange hashpartitioning" not in batch["plays"]._jdf.queryExecution().executedPlan().toString()
    whole = Warehouse(feeds).possessions
    held = store.read("possessions", whole.schema)
    assert sorted(map(tuple, held.collect())) == sorted(map(tuple, whole.collect()))
