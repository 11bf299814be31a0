"""Tests that each exact query matches its row-by-row reference implementation and its SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial

import duckdb
import pytest

from leadflow.queries.catalog import all_queries, all_sql
from tests.support.by_hand import ByHand, get_reference_results
from tests.support.made_up import SCHEMAS
from tests.support.rows import assert_same

QUERIES, SQL = all_queries(), all_sql()
EXACT_QUERIES = [name for name in QUERIES if hasattr(ByHand, name)]


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Yield a cached result lookup by query and dataset. Small queries leave most cores idle, so run them concurrently."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        submit_query = cache(partial(pool.submit, run_query))
        for item in request.session.items:
            if item.originalname == "test_result_is_exact":
                submit_query(
                    item.callspec.params["name"],
                    request.getfixturevalue(item.callspec.params["recording"]),
                )
        yield lambda name, data_dir: submit_query(name, data_dir).result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("recording", ["sample_dir", "odd_dir", "empty_dir"])
def test_result_is_exact(result_of, request, recording, name):
    data_dir = request.getfixturevalue(recording)
    result = result_of(name, data_dir)
    assert result.num_rows or recording == "empty_dir"
    assert_same(
        result.to_pylist(),
        list(getattr(get_reference_results(data_dir), name)),
        result.column_names,
    )


@pytest.mark.parametrize("name", SQL)
def test_result_matches_duckdb_sql(result_of, sample_dir, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(SQL[name]).to_arrow_table()
    result = result_of(name, sample_dir)
    assert expected.column_names == result.column_names
    assert_same(result.to_pylist(), expected.to_pylist(), result.column_names)


def test_only_approx_and_model_queries_lack_reference_results():
    inexact_queries = [QUERIES[name] for name in QUERIES.keys() - EXACT_QUERIES]
    assert all(
        query.__name__.startswith("approx_") or query.__module__.endswith(".models")
        for query in inexact_queries
    )
