"""Every query with a SQL equivalent returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from floodgauge.plans import sql
from floodgauge.plans.catalogue import QUERIES
from tests.compare import assert_same_rows, run_sql

SQL_STATEMENTS = sql.load_statements()
DATA_DIR_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected case. Cases run concurrently, as each leaves most cores idle."""
    data_dirs = {
        fixture_name: request.getfixturevalue(fixture_name)
        for fixture_name in DATA_DIR_FIXTURES
    }
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(query_name, fixture_name):
        return QUERIES[query_name](
            spark.newSession(), data_dirs[fixture_name]
        ).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, request, name, folder):
    expected = run_sql(SQL_STATEMENTS[name], request.getfixturevalue(folder))
    assert (
        expected.num_rows > 0 or folder == "empty_dir"
    ), "the input does not exercise the query"
    assert_same_rows(results[name, folder].result(), expected)


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_STATEMENTS.keys()))
def test_query_without_sql_handles_empty_inputs(results, name, folder):
    expected_row_counts = {
        "attack_classifier_metrics": 1,
        "feature_importance": 9,
        "model_vs_rules": 4,
        "stream_progress_metrics": 1,
    }
    assert results[name, folder].result().num_rows == expected_row_counts.get(name, 0)
