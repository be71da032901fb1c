"""Every report with reference SQL returns exactly what that SQL returns.

The SQL is an independent statement of each report in DuckDB; the Spark job
must match it on the smallest delivery, on the delivery with nulls and
repeated rows, and on the hand-made edge delivery.
"""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck
from tillroll.plans import conformance, measures, quality, tables
from tillroll.plans.oracle import oracle_queries

SQL = oracle_queries()
MODULES = (conformance, measures, quality, tables)
RENAMED = {"assign_location_keys": tables.assign_location_keys_job}


def job(name: str):
    if name in RENAMED:
        return RENAMED[name]
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def test_every_sql_names_a_report():
    for name in SQL:
        assert callable(job(name))


@pytest.fixture(scope="module", params=["smallest", "odd", "edge"])
def delivery(request):
    folder = request.getfixturevalue(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, delivery, name):
    folder, con = delivery
    assert_same_rows(job(name)(spark, folder), con, SQL[name])
