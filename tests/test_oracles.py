"""Each table job against its DuckDB statement, on regular and odd tables."""

import os

import duckdb
import pytest

from rowkeeper.plans import jobs
from rowkeeper.plans.oracles import ORACLES
from tests.bags import assert_same_bag

TABLES = ["departments", "employees", "salaries", "calc_requests", "form_inputs", "roster_lookups", "dump_lines", "request_arrivals"]


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_oracle(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job = getattr(jobs, f"{name}_job")
    got = [tuple(r) for r in job(spark, folder).collect()]
    want = duck_rows(folder, ORACLES[name])
    assert_same_bag(got, want, name)
