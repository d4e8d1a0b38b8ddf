"""Storage that survives a stopped run: batch commits and versioned publication."""

import os
import tempfile

from courtside.plans import store
from courtside.plans.store import BatchStore


def test_uncommitted_attempt_is_invisible_and_rerun_does_not_duplicate(spark):
    base = tempfile.mkdtemp(prefix="batch-store-")
    bs = BatchStore(spark, base)
    schema = "match_id bigint, edition_id bigint, n int"
    one = spark.createDataFrame([(1, 90, 1), (2, 90, 2)], schema)
    two = spark.createDataFrame([(3, 91, 3)], schema)
    assert bs.commit("000000", {"t": one})
    # A stopped run: the batch's files were written, its commit record never was.
    store.clustered_write(two, f"{base}/t/batch=000001/attempt=stopped")
    assert sorted(r.match_id for r in bs.read("t", one.schema).collect()) == [1, 2]
    assert bs.commit("000001", {"t": two})
    assert not bs.commit("000001", {"t": two})
    assert sorted(r.match_id for r in bs.read("t", one.schema).collect()) == [1, 2, 3]


def test_readers_never_see_a_half_written_version(spark):
    base = tempfile.mkdtemp(prefix="published-")
    df = spark.createDataFrame([(1, 90), (2, 91)], "match_id bigint, edition_id bigint")
    first = store.publish(df, base, "marts", "t", "20260101T000000000000-a")
    # A newer version whose job stopped before its _SUCCESS marker.
    os.makedirs(f"{base}/marts/t/v=20260102T000000000000-b/edition_id=90")
    assert store.latest_version(spark, base, "marts", "t") == first
    assert sorted(r.match_id for r in store.read_published(spark, base, "marts", "t").collect()) == [1, 2]
    listed = sorted(n for n in os.listdir(first) if not n.startswith("."))
    assert listed == ["_SUCCESS", "edition_id=90", "edition_id=91"]


def test_a_batch_reads_no_more_of_the_past_than_the_first_ones(spark, tmp_path):
    context, jobs = spark.sparkContext, []
    row = spark.createDataFrame([(1, 2)], "match_id bigint, n bigint")
    for batch in range(12):
        bs = BatchStore(spark, str(tmp_path))  # as a new run would start
        context.setJobGroup(f"batch {batch}", "one batch")
        total = bs.state("total", row.schema)
        assert len(total.inputFiles()) <= 1
        bs.commit(f"{batch:06d}", {"t": row}, {"total": total.union(row).groupBy("match_id").sum("n").toDF("match_id", "n").coalesce(1)})
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"batch {batch}")))
    context.setJobGroup("tests", "tests")
    assert jobs[2] == jobs[-1]
    assert bs.state("total", row.schema).collect() == [(1, 24)]
    assert bs.read("t", row.schema).count() == 12
