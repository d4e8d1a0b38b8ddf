"""The nightly build stores every table with exactly the rows its own query returns."""

import os

from courtside import jobs
from courtside.plans.warehouse import Warehouse
from tests.conftest import sf_dir


def test_stored_tables_hold_the_query_rows(spark):
    root = sf_dir("sf0.001")
    report = jobs.build_warehouse(spark, root).collect()
    assert len(report) == 30
    assert {r.layer for r in report} == {"staging", "intermediate", "marts"}
    wh = Warehouse.open(spark, root)
    for r in report:
        assert r.rows == getattr(jobs, r.table_name)(spark, wh).count(), r.table_name
        stored = spark.read.parquet(r.path)
        assert stored.count() == r.rows
        if "edition_id" in stored.columns:
            local = r.path.removeprefix("file:")
            assert any(n.startswith("edition_id=") for n in os.listdir(local)), r.table_name
