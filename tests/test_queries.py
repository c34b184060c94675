"""Tests for the named queries: parity with the DuckDB reference SQL, and empty input."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from webindex.queries.catalog import QUERIES, SQL_STATEMENTS

EMPTY_INPUT_ROW_COUNTS = {"run_stages_with_restart": 4, "rank_round_report": 9}


@pytest.fixture(scope="module")
def start_query(spark):
    """Submit each query once. Planning dominates on small tables, so queries run concurrently."""
    pool = ThreadPoolExecutor(max_workers=4)
    yield cache(
        lambda name, input_dir: pool.submit(
            lambda: QUERIES[name](spark, input_dir).toArrow()
        )
    )
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result_in(request, start_query, name):
    """Return a function that submits all selected cases' queries and awaits this case's result."""

    def get_result(input_dir):
        for item in request.session.items:
            if item.originalname == request.node.originalname:
                start_query(item.callspec.params["name"], input_dir)
        return start_query(name, input_dir).result()

    return get_result


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(result_in, data_dir, name):
    assert_matches_sql(result_in(data_dir), SQL_STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_accepts_empty_tables(result_in, empty_dir, name):
    assert len(result_in(empty_dir)) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in docs] == []
