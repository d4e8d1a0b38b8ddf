"""Incremental load of the per-match tables.

Feeds arrive over time; each run takes the rows that arrived in a window of
fetched_at and appends, for the five per-match tables, only matches never
loaded before.  A match's first delivery of plays (or shots) is noted when it
arrives and loaded in the first batch by whose end the match also has a
fixture and a header; until then it waits.  Later deliveries are ignored, even
while the first one waits.  Batches are committed through BatchStore under
their end time, so a stopped run is resumed by running the same batch again and
a later run with cuts of its own goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.facts import FACT_CTES
from courtside.plans.store import BatchStore
from courtside.plans.warehouse import Warehouse, stored
from courtside.sources.staging import with_ctes

# Per-match tables: (name, Warehouse attribute, feed whose rows bring a match in).
PER_MATCH_TABLES = [
    ("possessions", "possessions", "plays"),
    ("stints", "stints", "plays"),
    ("shot_facts", "shot_facts", "shots"),
    ("possession_facts", "possession_facts", "plays"),
    ("lineup_facts", "lineup_facts", "plays"),
]
DETAIL_FEEDS = ("plays", "shots", "box_lines")
#: The first delivery of every match that has arrived, and whether it is loaded.
MATCHES_SCHEMA = "match_id bigint, fetched_at timestamp, loaded boolean"


def batch_feeds(feeds: dict[str, DataFrame], low, high) -> dict[str, DataFrame]:
    """The feeds as a batch (low, high] sees them; bounds are fetched_at in epoch microseconds.

    Detail payloads are the rows that arrived in the window; fixtures and
    headers are every load up to high, since match context is current state.
    """
    out = dict(feeds)
    t = F.unix_micros("fetched_at")
    window = t <= F.lit(high)
    if low is not None:
        window = window & (t > F.lit(low))
    for name in DETAIL_FEEDS:
        out[name] = feeds[name].where(window)
    for name in ("fixtures", "match_headers"):
        out[name] = feeds[name].where(t <= F.lit(high))
    return out


def refresh_batch(spark: SparkSession, feeds: dict[str, DataFrame], store: BatchStore, batch: str,
                  low, high) -> bool:
    """Appends the batch's new matches to every per-match table; False if it was already committed."""
    if store.is_committed(batch):
        return False
    fb = batch_feeds(feeds, low, high)
    states = {}
    known = fb["fixtures"].select("match_id").join(fb["match_headers"], "match_id", "left_semi").distinct()
    schema = spark.createDataFrame([], MATCHES_SCHEMA).schema
    for source in ("plays", "shots"):
        past = store.state(f"matches_{source}", schema)
        new = (fb[source].groupBy("match_id").agg(F.min("fetched_at").alias("fetched_at"))
               .join(past, "match_id", "left_anti").withColumn("loaded", F.lit(False)))
        # Stored, as every table of the batch asks which matches are ready.  Spark then knows how few they are,
        # and only shuffles the feed to look them up if they are many.
        waiting = stored(past.where("not loaded").unionByName(new).drop("loaded")
                         .join(known.withColumn("known", F.lit(True)), "match_id", "left"))
        ready = waiting.where("known").select("match_id", "fetched_at")
        oldest = ready.agg(F.min(F.unix_micros("fetched_at"))).first()[0]
        arrived = F.col("fetched_at").between(F.timestamp_micros(F.lit(oldest).cast("long")), F.timestamp_micros(F.lit(high)))
        fb[source] = feeds[source].where(arrived).join(ready, ["match_id", "fetched_at"], "left_semi")
        states[f"matches_{source}"] = past.where("loaded").unionByName(
            waiting.select("match_id", "fetched_at", F.col("known").isNotNull().alias("loaded")))
    wh = Warehouse(fb)
    store.commit(batch, {name: getattr(wh, attr) for name, attr, _ in PER_MATCH_TABLES}, states)
    return True


def refresh(spark: SparkSession, feeds: dict[str, DataFrame], store: BatchStore, cuts: list) -> list[str]:
    """Runs the batches ending at each cut (sorted), skipping committed ones."""
    done, low = [], None
    for high in sorted(cuts):
        batch = f"{int(high):020d}"
        if refresh_batch(spark, feeds, store, batch, low, high):
            done.append(batch)
        low = high
    return done


def loaded_rows(spark: SparkSession, store: BatchStore, schemas: dict[str, object]) -> DataFrame:
    """One row per table and match held: how many rows the table holds for the match."""
    out = None
    for name, _, _ in PER_MATCH_TABLES:
        part = (store.read(name, schemas[name]).groupBy("match_id").count()
                .select(F.lit(name).alias("table_name"), "match_id", F.col("count").cast("long").alias("rows")))
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- reference SQL
# Rows per table and match of a full build over each match's first delivery,
# which is what the batched load must hold once every batch has run.
INCREMENTAL_MATCH_REFRESH_SQL = with_ctes("\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, match_id, count(*) AS rows FROM {cte} GROUP BY match_id"
    for name, cte in [("possessions", "possessions"), ("stints", "stints"), ("shot_facts", "shot_fact_rows"),
                      ("possession_facts", "possession_fact_rows"), ("lineup_facts", "lineup_fact_rows")]),
    *FACT_CTES)
