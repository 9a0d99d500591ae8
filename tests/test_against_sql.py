"""Compare each job's output with an independent DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymill.cli import JOBS
from tallymill.plans.duckdb_sql import has_duckdb_sql
from tests.support import assert_df_equal, run_sql

# Implementation-defined columns (messages, generated ids, example values) are excluded from the comparison.
PARTIAL_STATEMENTS = {
    "market_validate": "validation_issues",
    "source_upsert": "merged_sources",
    "api_field_profile": "field_frequencies",
}
STATEMENTS = {name: name for name in JOBS if has_duckdb_sql(name)} | PARTIAL_STATEMENTS

# Skip streaming jobs on the messy tables; the streaming tests cover those in multiple batches.
CASES = [
    (name, fixture_name)
    for name in STATEMENTS
    for fixture_name in ("small_dir", "messy_dir", "empty_dir")
    if not (name.startswith("stream_") and fixture_name == "messy_dir")
]


def compare(spark, name, data_dir):
    """Assert that the job's output matches its reference query and return the row count."""
    expected = run_sql(STATEMENTS[name], data_dir)
    actual_df = JOBS[name](spark, data_dir)
    assert_df_equal(
        (
            actual_df.select(expected.column_names)
            if name in PARTIAL_STATEMENTS
            else actual_df
        ),
        expected,
    )
    return expected.num_rows


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Submit all selected cases to a thread pool up front, since a single small job leaves most cores idle."""
    selected_cases = (
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(compare, spark, case[0], request.getfixturevalue(case[1]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_query(comparisons, case):
    n_rows = comparisons[case].result()
    assert (
        n_rows or "messy_dir" not in case
    ), "the messy tables must give every job something to find"
