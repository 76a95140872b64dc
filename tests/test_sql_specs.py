"""Test that every query with a SQL spec returns the same rows as that spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stockferry.cli.inputs import discover_snapshot_jobs
from stockferry.sql_specs import find_spec_files, render_sql_spec
from tests.support import LARGE_DATA_CONF, assert_matches_sql, settings

QUERIES = {
    name: query
    for name, query in discover_snapshot_jobs().items()
    if name in find_spec_files()
}


def run_selected_comparisons(request, spark, data_dir):
    """Run comparisons concurrently for all selected tests using the fixture; serial runs would leave most cores idle."""

    def compare_with_spec(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), render_sql_spec(name), data_dir
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_with_spec, name) for name in query_names}


@pytest.fixture(scope="module")
def sample_comparisons(request, spark, small_dir):
    return run_selected_comparisons(request, spark, small_dir)


@pytest.fixture(scope="module")
def awkward_comparisons(request, spark, awkward_dir):
    with settings(spark, LARGE_DATA_CONF):
        return run_selected_comparisons(request, spark, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_spec_on_sample_snapshot(sample_comparisons, name):
    sample_comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_spec_on_edge_cases_with_skewed_keys(awkward_comparisons, name):
    awkward_comparisons[name].result()
