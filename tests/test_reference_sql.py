import duckdb
import pytest

from reportflow import jobs
from reportflow.operators.sql import available, reference_sql

TABLES = ["credit_records", "offset_nodes", "report_store", "partition_marks"]


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, duck, data_root, sf, name):
    data_dir = f"{data_root}/{sf}"
    for t in TABLES:
        duck.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    want = sorted(tuple(str(v) for v in row) for row in duck.execute(reference_sql(name)).fetchall())
    got = sorted(tuple(str(v) for v in row) for row in getattr(jobs, name)(spark, data_dir).collect())
    assert got == want
