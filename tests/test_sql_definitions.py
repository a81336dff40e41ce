"""Test queries against their SQL definitions on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartlake import settings
from cartlake.registry import QUERIES
from cartlake.session import SQL_DEFAULTS, overridden
from tests.support import (
    LARGE_INPUT_SETTINGS,
    MARKETPLACES,
    SQL,
    assert_schema_contract,
    assert_same_rows,
    collect_dicts,
    run_duckdb_query,
)


@pytest.fixture(scope="module", params=MARKETPLACES)
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def running(request, spark, folder, awkward_dir):
    """Yield futures for the selected queries' results, keyed by query name.

    Queries run concurrently because a single query leaves most cores idle.
    """
    conf = SQL_DEFAULTS | (LARGE_INPUT_SETTINGS if folder == awkward_dir else {})

    def run_query(name):
        session = spark.newSession()
        with overridden(session, conf | {settings.SCHEMA: name}):
            result_df = QUERIES[name](session, folder)
            assert_schema_contract(name, result_df)
            return collect_dicts(result_df)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = sorted({test.callspec.params["name"] for test in selected_tests})
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & SQL.keys()))
def test_query_matches_sql_definition(name, folder, running):
    assert_same_rows(running[name].result(), run_duckdb_query(folder, SQL[name]))
