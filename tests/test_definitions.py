"""Check the result of every exact query against its SQL definition."""

import itertools
from concurrent.futures import ThreadPoolExecutor

import pytest

from clickdex.plans.catalog import discover_queries
from clickdex.plans.definitions import list_sql_queries, load_query_sql
from tests.support.compare import assert_same_result, run_sql
from tests.support.concurrent import run_concurrently
from tests.support.tables import write_tables

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir, sample_dir):
    """Run the selected queries concurrently on both datasets and yield futures keyed by (name, data directory)."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_query_matches_its_definition.__name__
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        cases = itertools.product(
            dict.fromkeys(selected_names), [awkward_dir, sample_dir]
        )
        yield {
            case: pool.submit(
                lambda name, folder: QUERIES[name](spark, folder).toArrow(), *case
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_its_definition(results, data_dir, name):
    expected = run_sql(data_dir, load_query_sql(name))
    assert expected.num_rows > 0
    assert_same_result(results[name, data_dir].result(), expected)


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    row_counts = run_concurrently(
        lambda query: len(query(spark, data_dir).collect()), QUERIES.values()
    )
    assert dict(zip(QUERIES, row_counts)) == dict.fromkeys(QUERIES, 0)
