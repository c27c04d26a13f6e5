"""Test each registered query against its reference SQL on realistic, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from flightlake.plans.registry import load_reference_sql, discover_queries
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
REFERENCE_SQL = load_reference_sql()


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    if name in REFERENCE_SQL:
        assert_matches_sql(result_df, REFERENCE_SQL[name], data_dir)
    else:
        # Queries without reference SQL have dedicated tests, so only smoke-test them here.
        result_df.collect()


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases in a thread pool, since a single case leaves most cores idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.originalname == test_query.__name__
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, folder): pool.submit(check, spark, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name, folder):
    outcomes[name, folder].result()


def test_every_reference_sql_statement_has_a_registered_query():
    assert REFERENCE_SQL.keys() <= QUERIES.keys()
