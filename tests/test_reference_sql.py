"""Each query with reference SQL gives the same rows in Spark and in DuckDB.

The SQL is written independently of the DataFrame code; both run over the
same feed tables and the results are compared as multisets.  The odd tables
carry NULLs, exact copies, redeliveries and repeated keys.  The queries of
one table set share one Warehouse, as a notebook session would, so shared
inputs are checkpointed once.
"""

import pytest

from courtside import jobs
from courtside.compare import diff, duckdb_rows, spark_rows
from courtside.oracle import ORACLE_SQL
from courtside.plans.warehouse import Warehouse
from tests.conftest import sf_dir

TABLE_SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def warehouses(spark):
    return {t: Warehouse.open(spark, sf_dir(t)) for t in TABLE_SETS}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("tables", TABLE_SETS)
def test_query_matches_reference_sql(spark, warehouses, tables, name):
    got_cols, got = spark_rows(getattr(jobs, name)(spark, warehouses[tables]))
    want_cols, want = duckdb_rows(sf_dir(tables), ORACLE_SQL[name])
    assert got_cols == want_cols
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (
        f"{name}: {sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:2]}; "
        f"{sum(only_sql.values())} only in SQL, e.g. {list(only_sql)[:2]}")


def test_queries_accept_a_folder(spark):
    """The same query run from the folder, opening its own warehouse."""
    root = sf_dir("sf0.001")
    _, got = spark_rows(jobs.lineup_combinations(spark, root))
    _, want = duckdb_rows(root, ORACLE_SQL["lineup_combinations"])
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql
