"""Scalability checks on physical plans, including the plans of intermediate writes."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tallymill.cli import JOBS
from tallymill.operators.api_bodies import deduplicate_responses
from tallymill.plans.exchange import jobs as exchange
from tallymill.sources.tables import TableReader
from tests.support import get_plan_text, recorded_plans, make_response, settings

QUERIES = [
    name
    for name, job in JOBS.items()
    if "output_dir" not in inspect.signature(job).parameters
]
WRITING_JOBS = [
    name for name in JOBS if name not in QUERIES and name not in exchange.__all__
]

# Simulate tables that are all too large to broadcast.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Allowed broadcasts: Bloom filters, ID sets and cluster centroids, whose sizes are bounded or checked in code.
BOUNDED_BROADCAST_PATTERN = (
    r"Input \[2\]: \[bloom_word|Input \[1\]: \[(delivery|page|response)_id|.*centre"
)


@pytest.fixture(scope="module")
def plans_of(spark, small_dir):
    @cache
    def get_job_plans(name):
        with settings(spark, NO_BROADCAST_CONF), recorded_plans() as write_plans:
            final_plan = get_plan_text(JOBS[name](spark, small_dir))
        return [*(plan.text for plan in write_plans), final_plan]

    return get_job_plans


def assert_plan_scales(plan):
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
    assert not ("SinglePartition" in plan and "Window" in plan)
    assert [
        side
        for side in re.findall(r"\) BroadcastExchange\n(.*)", plan)
        if not re.match(BOUNDED_BROADCAST_PATTERN, side)
    ] == []


@pytest.mark.parametrize("name", QUERIES)
def test_no_cross_join_unbounded_broadcast_row_udf_or_global_window(plans_of, name):
    for plan in plans_of(name):
        assert_plan_scales(plan)


def test_write_jobs_have_scalable_plans_at_every_step(spark, small_dir):
    with settings(
        spark, NO_BROADCAST_CONF
    ), recorded_plans() as write_plans, ThreadPoolExecutor(4) as pool:
        final_plans = list(
            pool.map(
                lambda name: get_plan_text(JOBS[name](spark, small_dir)), WRITING_JOBS
            )
        )
    assert len(write_plans) > 3 * len(WRITING_JOBS)
    for plan in [*final_plans, *(plan.text for plan in write_plans)]:
        assert_plan_scales(plan)


def test_scans_use_predicate_pushdown_and_column_pruning(plans_of):
    clients_plan, _ = plans_of("client_display_names")
    assert re.search(
        r"PushedFilters: .*EqualTo\(status_code,200\).*EqualTo\(endpoint,/clients\)",
        clients_plan,
    )
    assert re.search(
        r"PushedFilters: .*In\(indicator_code", *plans_of("consistency_check")
    )
    assert "ReadSchema: struct<delivery_id:bigint>\n" in plans_of("structure_check")[-1]


EXPECTED_SCAN_COUNTS = {
    "client_display_names": 1,
    "api_crawl_totals": 1,
    "api_page_gaps": 1,
    "api_envelope_shape": 1,
    "api_schema_drift": 1,
    "api_records_ingest": 1,
    "api_record_changes": 1,
    "api_field_profile": 2,
    "api_collection_profile": 2,
}


@pytest.mark.parametrize("name", EXPECTED_SCAN_COUNTS)
def test_bodies_are_parsed_once_per_scan_without_python_udfs(plans_of, name):
    """Field profiling adds a second scan that fetches the few responses containing its examples by ID."""
    plans = plans_of(name)
    scan_plans = [
        plan
        for plan in plans
        if re.search(r"api_responses\.parquet.*\n(.*\n)?ReadSchema: .*body", plan)
    ]
    assert [
        len(re.findall("ReadSchema: .*,body:string>\n", plan)) for plan in scan_plans
    ] == [1] * EXPECTED_SCAN_COUNTS[name]
    assert "".join(plans).count("parseJson") == EXPECTED_SCAN_COUNTS[
        name
    ] and "Python" not in "".join(plans)
    assert all(
        re.search(r"PushedFilters: .*In\(response_id", plan) for plan in scan_plans[1:]
    )


def test_deduplication_shuffles_only_duplicate_response_bodies(spark, data):
    responses = [
        make_response(number, "/clients", [{"id": number}])
        for number in [*range(500), 7, 7, 9]
    ]
    responses_df = TableReader(spark, data(api_responses=responses)).read(
        "api_responses"
    )
    deduplicated_df = deduplicate_responses(responses_df, responses_df)
    assert sorted(row["response_id"] for row in deduplicated_df.collect()) == list(
        range(500)
    )
    executed_plan = get_plan_text(deduplicated_df)
    (body_stage_id,) = re.findall(
        r"\((\d+)\) ShuffleQueryStage\nOutput .*body#", executed_plan
    )
    assert re.search(
        rf"ShuffleQueryStage \({body_stage_id}\).*rowCount=2\)", executed_plan
    )


def test_field_profile_aggregates_without_sorting(plans_of):
    aggregation_plan, *_ = plans_of("api_field_profile")
    assert "posexplode" in aggregation_plan and "Sort" not in aggregation_plan


@pytest.mark.parametrize(
    "name",
    ["market_validate", "validation_report_text", "validation_summary", "issue_rollup"],
)
def test_validation_scans_market_rows_at_most_twice(plans_of, name):
    assert (
        1
        <= len(re.findall(r"Location: .*market_rows\.parquet", "".join(plans_of(name))))
        <= 2
    )
    assert not any(
        "Expand" in plan
        for plan in plans_of(name)
        if "market_rows" in plan and "tallies" not in plan
    )


def test_top_n_limit_is_applied_before_shuffle(plans_of):
    assert "500, Partial" in plans_of("candidate_sample_bias")[-1]
