"""Each job with reference SQL returns exactly what the SQL returns.

Run on the smallest scale and on the copy of the tables with NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from storeledger.plans.catalog import JOBS
from storeledger.plans.reference_sql import available, reference_sql
from tests.oracle import assert_same, duckdb_over

NAMES = [n for n in available() if n in JOBS]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, folder):
    source = os.path.join(data_root, folder)
    con = duckdb_over(source)
    assert_same(JOBS[name](spark, source), con, reference_sql(name))
