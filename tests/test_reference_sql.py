"""Each batch job returns the rows its reference SQL states, on clean and odd data."""

from __future__ import annotations

import pytest

from retailsmith import jobs
from retailsmith.plans.reference_sql import reference_sql
from tests.conftest import data_dir
from tests.duck import connect
from tests.rows import assert_same_rows, duck_rows, spark_rows

WALL_CLOCK = {"_processed_at"}
CASES = sorted(reference_sql().items())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = data_dir(request.param)
    return path, connect(path)


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_job_matches_reference_sql(spark, folder, name, sql):
    path, con = folder
    df = getattr(jobs, name)(spark, path)
    columns = [c for c in df.columns if c not in WALL_CLOCK]
    assert_same_rows(spark_rows(df, columns), duck_rows(con, sql, columns), name)
