import os
import tempfile

import pytest

from courtside.plans.session import build_session
from courtside.sources.tables import FEEDS

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(DATA_DIR, sf)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 4, app="courtside-tests",
                      extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="courtside-tests-"),
                             "spark.driver.memory": "6g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def feed_schemas(spark):
    return {name: spark.read.parquet(os.path.join(sf_dir("sf0.001"), f"{name}.parquet")).schema
            for name in FEEDS}


def make_feeds(spark, schemas, **rows):
    """Feeds built from dicts; absent fields are NULL and absent feeds empty.

    court_zones and play_types default to the shipped lookups.
    """
    out = {}
    for name in FEEDS:
        schema = schemas[name]
        if name not in rows and name in ("court_zones", "play_types"):
            out[name] = spark.read.parquet(os.path.join(sf_dir("sf0.001"), f"{name}.parquet"))
            continue
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        out[name] = spark.createDataFrame(data, schema)
    return out
