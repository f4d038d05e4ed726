"""Test queries against expected rows computed by hand, independently of the reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from markloom.registry import QUERIES
from tests.comparison import assert_same_rows, to_tuples
from tests.made_up import write_tables
from tests.worked_examples import EXAMPLES


def _run_example(spark, name, folder):
    example = EXAMPLES[name]
    result_df = QUERIES[name](spark, write_tables(folder, example.tables))
    return to_tuples(result_df.filter(example.where).selectExpr(*example.columns))


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by query name."""
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(_run_example, spark, name, tmp_path_factory.mktemp(name))
        for name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_rows(outcomes, name):
    assert_same_rows(outcomes[name].result(), EXAMPLES[name].rows)
