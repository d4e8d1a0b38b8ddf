"""Table storage with all-or-nothing publication, and no deletes.

A published table is a folder of versions, `<base>/<layer>/<name>/v=<run>`.
Spark's output committer writes `_SUCCESS` only when a job has written all
its files, so a reader that picks the newest version holding `_SUCCESS`
never sees a half-written table.  Replacing a table is writing a newer
version; nothing is deleted in place.

Tables that belong together are listed in a catalogue, itself a published
table that is written last.  Readers who start from it see one version of all
tables, also while the next one is being built or if that build stopped.

A batch store keeps append-only tables as committed batches,
`<base>/<table>/batch=<id>/attempt=<uuid>`, and small state tables, which each
batch replaces as a whole.  After its tables, a batch writes the ledger anew: all
committed batches with their attempts.  A batch that is missing there (a stopped
run) is simply written again under a new attempt; readers only read attempts that
the newest ledger names, so a rerun never duplicates rows.  What a batch reads of
the past, the newest ledger and states, is a fixed number of files.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def run_id() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of path (empty if path does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p.suffix("/_SUCCESS"))


def clustered_write(df: DataFrame, path: str) -> None:
    """Writes df partitioned by edition_id (when present) with rows clustered by match_id.

    Each match lies whole in one file, and files are sorted by match.  Most tables are
    built per match, so their rows lie that way already and are written without another
    shuffle.  Tables without matches are cut into ranges of players or else of teams: a
    reader who looks for one of them skips the other files and row groups by their statistics.
    """
    cols = df.columns
    order = next((c for c in ("match_id", "player_id", "team_id") if c in cols), None)
    sort = [c for c in ("edition_id", order) if c in cols]
    out = df.repartition(order) if order == "match_id" else df.repartitionByRange(*sort) if sort else df
    out = out.sortWithinPartitions(*sort) if sort else out
    writer = out.write.mode("errorifexists")
    if "edition_id" in cols:
        writer = writer.partitionBy("edition_id")
    writer.parquet(path)


def publish(df: DataFrame, base: str, layer: str, name: str, version: str) -> str:
    path = f"{base.rstrip('/')}/{layer}/{name}/v={version}"
    clustered_write(df, path)
    return path


def latest_version(spark: SparkSession, base: str, layer: str, name: str) -> str | None:
    root = f"{base.rstrip('/')}/{layer}/{name}"
    for d in reversed(list_dirs(spark, root)):
        if d.startswith("v=") and is_complete(spark, f"{root}/{d}"):
            return f"{root}/{d}"
    return None


def read_published(spark: SparkSession, base: str, layer: str, name: str, schema: StructType | None = None) -> DataFrame:
    """The newest complete version of a table.  An empty table can only be read with its schema."""
    path = latest_version(spark, base, layer, name)
    if path is None:
        raise FileNotFoundError(f"no complete version of {layer}.{name} under {base}")
    return spark.read.schema(schema).parquet(path).select(*schema.names) if schema else spark.read.parquet(path)


CATALOGUE = "table_name string, layer string, rows bigint, path string, columns string"


def publish_catalogue(spark: SparkSession, base: str, version: str, tables: list[tuple]) -> None:
    """Makes these versions of all tables the current ones, in one step; tables has CATALOGUE rows."""
    publish(spark.createDataFrame(tables, CATALOGUE).coalesce(1), base, "catalogue", "tables", version)


def current_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Every table of the current version, by name."""
    listed = read_published(spark, base, "catalogue", "tables").collect()
    schemas = {r.table_name: StructType.fromJson(json.loads(r.columns)) for r in listed}
    return {r.table_name: spark.read.schema(schemas[r.table_name]).parquet(r.path).select(*schemas[r.table_name].names)
            for r in listed}


LEDGER = "number bigint, batch string, attempt string, tables array<string>"


class BatchStore:
    """Append-only tables fed in numbered batches, safe to rerun after a stop."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self._read = ("", [])  # the newest ledger seen, and its rows

    def _ledger(self) -> list:
        """The committed batches, in the order they were committed."""
        for name in reversed(list_dirs(self.spark, f"{self.base}/_ledger")):
            if name == self._read[0]:
                break
            if is_complete(self.spark, f"{self.base}/_ledger/{name}"):
                rows = self.spark.read.schema(LEDGER).json(f"{self.base}/_ledger/{name}").collect()
                self._read = name, sorted(rows, key=lambda r: r.number)
                break
        return self._read[1]

    def committed(self) -> dict[str, str]:
        """batch id -> committed attempt id."""
        return {r.batch: r.attempt for r in self._ledger()}

    def is_committed(self, batch: str) -> bool:
        return batch in self.committed()

    def commit(self, batch: str, tables: dict[str, DataFrame], states: dict[str, DataFrame] | None = None) -> bool:
        """Writes the batch's rows of every table and the new states, then the ledger. False if already committed."""
        if self.is_committed(batch):
            return False
        attempt = uuid.uuid4().hex
        written = {**tables, **(states or {})}
        for name, df in written.items():
            clustered_write(df, f"{self.base}/{name}/batch={batch}/attempt={attempt}")
        past = self._ledger()
        number = past[-1].number + 1 if past else 0
        (self.spark.createDataFrame([*past, (number, batch, attempt, list(written))], LEDGER)
         .coalesce(1).write.mode("errorifexists").json(f"{self.base}/_ledger/n={number:012d}"))
        return True

    def _load(self, name: str, schema: StructType, batches: list) -> DataFrame:
        paths = [f"{self.base}/{name}/batch={r.batch}/attempt={r.attempt}" for r in batches]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.base}/{name}").parquet(*paths).select(
            *[F.col(f.name) for f in schema.fields])

    def read(self, name: str, schema: StructType) -> DataFrame:
        """An append-only table with the rows of all batches."""
        return self._load(name, schema, [r for r in self._ledger() if name in r.tables])

    def state(self, name: str, schema: StructType) -> DataFrame:
        """A state table as the last batch that wrote it left it."""
        return self._load(name, schema, [r for r in self._ledger() if name in r.tables][-1:])
