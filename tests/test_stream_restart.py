"""The possession stream stopped and restarted: no lost and no repeated rows.

Deliveries land as files in two steps; the stream runs after each step on
the same checkpoint and output, and once more with nothing new.  Half of the
headers only land before the second step.  The final output equals the batch possessions of each match's first delivery.
"""

import os
import tempfile

from pyspark.sql import functions as F

from courtside.compare import diff
from courtside.operators.sequences import POSSESSION_COLUMNS
from courtside.plans import session as settings
from courtside.plans.warehouse import Warehouse
from courtside.streaming.possessions import start_possession_stream, streamed_possessions
from tests.conftest import sf_dir

POSSESSION_SCHEMA = ("match_id bigint, quarter int, possession_id bigint, team_id bigint, start_time int, "
                     "end_time int, score_h_start int, score_h_end int, score_a_start int, score_a_end int, "
                     "end_reason int")


def test_restart_resumes_without_duplicates(spark):
    root = sf_dir("sf0.001")
    run = tempfile.mkdtemp(prefix="stream-restart-")
    plays = spark.read.parquet(os.path.join(root, "plays.parquet"))
    fixtures = spark.read.parquet(os.path.join(root, "fixtures.parquet"))
    headers = spark.read.parquet(os.path.join(root, "match_headers.parquet"))
    cut = plays.select(F.percentile_approx(F.unix_micros("fetched_at"), 0.5).alias("t")).first()["t"]
    early = F.unix_micros("fetched_at") <= F.lit(cut)
    schema = spark.createDataFrame([], POSSESSION_SCHEMA).schema

    def context():
        return fixtures, spark.read.parquet(f"{run}/headers/*")

    def run_stream():
        q = start_possession_stream(spark, f"{run}/landing/*", plays.schema, context,
                                    f"{run}/output", f"{run}/checkpoint")
        q.awaitTermination()

    odd = F.col("match_id") % 2 == 1
    headers.where(odd).write.parquet(f"{run}/headers/part=0")
    plays.where(early).coalesce(1).write.parquet(f"{run}/landing/part=0")
    run_stream()
    first = streamed_possessions(spark, f"{run}/output", schema).count()
    headers.where(~odd).write.parquet(f"{run}/headers/part=1")
    plays.where(~early).coalesce(1).write.parquet(f"{run}/landing/part=1")
    run_stream()
    run_stream()

    got = [tuple(r) for r in streamed_possessions(spark, f"{run}/output", schema)
           .select(*POSSESSION_COLUMNS).collect()]
    want = [tuple(r) for r in Warehouse.open(spark, root).possessions.select(*POSSESSION_COLUMNS).collect()]
    only_stream, only_batch = diff(got, want)
    assert 0 < first < len(want)
    assert not only_stream and not only_batch


def test_a_header_that_comes_last_releases_its_match(spark, tmp_path):
    root = sf_dir("sf0.001")
    tables = {t: spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("plays", "fixtures", "match_headers")}
    late = tables["plays"].select("match_id").join(tables["match_headers"], "match_id").agg(F.max("match_id")).first()[0]
    schema = spark.createDataFrame([], POSSESSION_SCHEMA).schema

    def run_stream():
        context = lambda: (tables["fixtures"], spark.read.parquet(f"{tmp_path}/headers/*"))
        start_possession_stream(spark, f"{tmp_path}/landing/*", tables["plays"].schema, context, f"{tmp_path}/output",
                                f"{tmp_path}/checkpoint", context_landing=[f"{tmp_path}/headers/*"]).awaitTermination()
        return {r.match_id for r in streamed_possessions(spark, f"{tmp_path}/output", schema).select("match_id").collect()}

    tables["plays"].coalesce(1).write.parquet(f"{tmp_path}/landing/part=0")
    tables["match_headers"].where(F.col("match_id") != late).coalesce(1).write.parquet(f"{tmp_path}/headers/part=0")
    before = run_stream()
    tables["match_headers"].where(F.col("match_id") == late).coalesce(1).write.parquet(f"{tmp_path}/headers/part=1")
    assert before and late not in before
    assert run_stream() == before | {late}


def test_a_stream_shuffles_by_the_size_of_what_has_landed(spark, tmp_path, monkeypatch):
    session, root = spark.newSession(), sf_dir("sf0.001")
    plays, fixtures, headers = (session.read.parquet(f"{root}/{t}.parquet") for t in ("plays", "fixtures", "match_headers"))
    plays.coalesce(1).write.parquet(f"{tmp_path}/landing/part=0")
    monkeypatch.setattr(settings, "FEED_SHARE", 4000)
    start_possession_stream(session, f"{tmp_path}/landing/*", plays.schema, lambda: (fixtures, headers), f"{tmp_path}/output",
                            f"{tmp_path}/checkpoint").awaitTermination()
    planned = session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
    assert int(planned) > int(session.conf.get("spark.sql.shuffle.partitions"))
    assert os.listdir(tmp_path / "output" / "possessions")
