"""Possessions kept current while play-by-play deliveries stream in.

Plays arrive as files in a landing folder, in fetched_at order, each file
holding whole deliveries (all rows of a match with one fetched_at).  Every
micro-batch notes the first delivery of each new match and ignores later ones.
Fixtures and headers are read anew each time.  A match that has both is cut into
possessions with the same operators as the batch warehouse; the plays of the others
are held back and tried again in each later micro-batch.  New fixture and header files
are part of the stream as well, so one that comes last still releases its match.
Possessions, held plays and match ids are committed together to a BatchStore keyed by
the micro-batch id.  The
stream's own checkpoint plus the store's commit records make a restart resume at the
last committed delivery without duplicating rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from courtside.operators import conform, sequences
from courtside.plans.session import limit_partitions, spread_input
from courtside.plans.store import BatchStore
from courtside.sources import staging

SEEN_SCHEMA = "match_id bigint"


def possessions_of(new_plays: DataFrame, fixtures: DataFrame, headers: DataFrame) -> DataFrame:
    ctx = conform.match_context(staging.stage_matchlist(fixtures), staging.latest_headers(headers))
    events = conform.resolve_events(staging.stage_play_by_play(new_plays), ctx)
    return sequences.build_possessions(sequences.quarter_frame(events))


def start_possession_stream(spark: SparkSession, landing: str, plays_schema: StructType,
                            context: Callable[[], tuple[DataFrame, DataFrame]], output: str, checkpoint: str,
                            files_per_trigger: int = 1, available_now: bool = True,
                            context_landing: Iterable[str] = ()) -> StreamingQuery:
    """Starts the stream; with available_now it stops after the files present at start.

    context returns the fixtures and the match headers.  It is called for each
    micro-batch and should read them anew, so that files landed meanwhile are seen.
    context_landing names the folders (or patterns) where their Parquet files land: a new
    file there starts a micro-batch of its own.  Without it, held matches wait for plays.
    A stream keeps its folders when it is restarted from its checkpoint.
    """
    limit_partitions(spark)
    spread_input(spark, landing)
    store = BatchStore(spark, output)
    seen_schema = spark.createDataFrame([], SEEN_SCHEMA).schema

    def process(arrived: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:012d}"
        if store.is_committed(key):
            return
        fixtures, headers = context()
        known = fixtures.select("match_id").join(headers, "match_id", "left_semi").distinct()
        batch = arrived.where("is_play").select(plays_schema.names)
        past = store.state("seen", seen_schema)
        first = batch.groupBy("match_id").agg(F.min("fetched_at").alias("fetched_at")).join(past, "match_id", "left_anti")
        waiting = store.state("held", plays_schema).unionByName(
            batch.join(first, ["match_id", "fetched_at"], "left_semi").select(plays_schema.names))
        ready = waiting.join(known, "match_id", "left_semi")
        store.commit(key, {"possessions": possessions_of(ready, fixtures, headers)}, {
            "seen": past.union(first.select("match_id")),
            "held": waiting.join(known, "match_id", "left_anti"),
        })

    def files(schema: StructType | str, folder: str) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)

    stream = files(plays_schema, landing).withColumn("is_play", F.lit(True))
    for folder in context_landing:
        stream = stream.unionByName(files(SEEN_SCHEMA, folder).withColumn("is_play", F.lit(False)), allowMissingColumns=True)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streamed_possessions(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    return BatchStore(spark, output).read("possessions", schema)
