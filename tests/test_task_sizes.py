"""Steps that hold roughly one entry per row scale their partition count with the input without changing results."""

import re

import pytest

from tallymill.cli import JOBS
from tallymill.operators import gates
from tallymill.settings import HOT_GROUP_ROWS, TASK_ROWS
from tallymill.sources.tables import TableReader
from tallymill.task_sizes import get_num_partitions
from tests.support import (
    assert_df_equal,
    delivery,
    make_market,
    make_market_rows,
    make_page,
    get_plan_text,
    read_csv,
    recorded_plans,
    collect_sorted_rows,
    make_rule,
    run_sql,
    settings,
    get_partition_counts,
    make_positioned_words,
)

SMALL_TASK_CONF = {TASK_ROWS.key: "10"}


@pytest.fixture
def sixty_rows(data):
    """Create six market files of ten rows each. The last file contains a duplicate key."""
    cells = [("AA", f"code_{number}", 50.0) for number in range(10)]
    files = [
        *(make_market_rows(number, *cells) for number in range(5)),
        make_market_rows(5, ("AA", "code_0", 7.0), *cells[:9]),
    ]
    return data(
        deliveries=list(map(delivery, range(6))),
        market_rows=[row for file in files for row in file],
    )


def verify_job_and_get_plans(spark, job_name, data_dir, conf):
    """Run a job with `conf`, assert that its result matches the reference SQL, and return its query plans."""
    with settings(spark, conf), recorded_plans() as write_plans:
        result_df = JOBS[job_name](spark, data_dir)
        plans = [*(plan.text for plan in write_plans), get_plan_text(result_df)]
        assert_df_equal(result_df, run_sql(job_name, data_dir))
    return plans


def test_partition_count_scales_with_row_count(spark):
    with settings(spark, SMALL_TASK_CONF):
        assert [
            get_num_partitions(spark, n) for n in (0, 10, 11, 2000, 8000, 8001, 10**6)
        ] == [1, 1, 2, 200, 200, 201, 25_000]


def test_border_calibration_bounds_partition_size(spark, data):
    words = [
        word
        for n in range(8)
        for word in make_positioned_words(
            n, "a " * 400, "b " * 225, source_code=f"S{n}"
        )
    ]
    plan = verify_job_and_get_plans(
        spark,
        "column_border_calibration",
        data(page_words=words),
        {TASK_ROWS.key: "1000"},
    )[-1]
    assert sorted(get_partition_counts(plan, "source_code")) == [5, 7, 7]


@pytest.mark.parametrize("hot_group_rows", ["100", "5"])
def test_load_gates_bounds_partition_size(spark, sixty_rows, hot_group_rows):
    (plan,) = verify_job_and_get_plans(
        spark,
        "load_gates",
        sixty_rows,
        SMALL_TASK_CONF | {HOT_GROUP_ROWS.key: hot_group_rows},
    )
    assert get_partition_counts(plan, "delivery_id") == [6]
    assert ("line_no" in plan) == (hot_group_rows == "5")


@pytest.mark.parametrize("hot_group_rows", ["100", "5"])
def test_market_validation_prunes_values_and_notes_before_shuffle(
    spark, data, hot_group_rows
):
    known_gap_note = {"extraction_note": "not in RM"}
    invalid_cells = [
        (None, None, None),
        (None, None, 101.0),
        ("AA", None, None, known_gap_note),
        ("AA", "a", float("nan")),
    ]
    valid_cells = [("AA", f"code_{number}", 50.0) for number in range(12)]
    deliveries = [delivery(1), delivery(2), delivery(3)]
    reader = TableReader(
        spark,
        data(
            deliveries=deliveries,
            market_rows=make_market_rows(1, *invalid_cells)
            + make_market_rows(2, *valid_cells),
        ),
    )
    with settings(spark, SMALL_TASK_CONF | {HOT_GROUP_ROWS.key: hot_group_rows}):
        validation_df = gates.validate_market_files(
            reader.read("deliveries"), reader.read("market_rows")
        )

    (shuffled_columns,) = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: .*REPARTITION_BY_NUM",
        get_plan_text(validation_df),
    )
    assert (
        "indicator_code" in shuffled_columns
        and "value_pct" not in shuffled_columns
        and "extraction_note" not in shuffled_columns
    )
    assert collect_sorted_rows(
        validation_df,
        "delivery_id",
        "n_rows",
        "n_real_nulls",
        "n_out_of_range",
        "n_duplicates",
    ) == [
        (1, 4, 1, 2, 2),
        (2, 12, 0, 0, 0),
        (3, 0, 0, 0, 0),
    ]


def test_value_history_bounds_partition_size(spark, sixty_rows):
    plan, _ = verify_job_and_get_plans(
        spark, "value_history", sixty_rows, SMALL_TASK_CONF
    )
    assert (
        get_partition_counts(plan, "delivery_id")
        == get_partition_counts(plan, "source_code")
        == [6]
    )


def test_store_review_load_validation_bounds_partition_size(spark, sixty_rows):
    with settings(spark, SMALL_TASK_CONF), recorded_plans() as write_plans:
        assert collect_sorted_rows(
            JOBS["store_review"](spark, sixty_rows), "source_code", "delivery_id"
        ) == [("S", 4)]
    assert get_partition_counts(
        "".join(plan.text for plan in write_plans), "delivery_id"
    ) == [6]


def test_non_duplicate_rows_are_written_without_sort_or_shuffle(spark, sixty_rows):
    plans = verify_job_and_get_plans(
        spark,
        "row_quarantine",
        sixty_rows,
        {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    )
    trees = [
        plan.partition("\n\n")[0]
        for plan in plans
        if "market_rows.parquet" in plan and "after_first" in plan
    ]
    assert len(trees) == 2
    for tree in trees:
        scan_branch = (
            tree.rpartition("Scan parquet")[0]
            .rpartition("\n   +- ")[2]
            .partition("Scan parquet")[0]
        )
        assert "BroadcastHashJoin" in scan_branch
        assert "Exchange" not in scan_branch and "Sort" not in scan_branch


def test_stream_delivery_checks_bounds_micro_batch_partition_size(spark, sixty_rows):
    plans = verify_job_and_get_plans(
        spark, "stream_delivery_checks", sixty_rows, SMALL_TASK_CONF
    )
    assert get_partition_counts("".join(plans), "delivery_id") == [6]


def test_large_extract_validation_bounds_partition_size(spark, sixty_rows):
    reader = TableReader(spark, sixty_rows)
    extracted_df = (
        reader.read("market_rows")
        .drop("page_number")
        .withColumnRenamed("line_no", "page_number")
    )
    with settings(spark, SMALL_TASK_CONF | {HOT_GROUP_ROWS.key: "5"}):
        validation_df = gates.validate_report_extracts(
            reader.read("deliveries"), extracted_df
        )
    assert get_partition_counts(get_plan_text(validation_df), "delivery_id") == [6]
    assert collect_sorted_rows(validation_df, "n_rows", "n_repeated") == [
        (10, 0)
    ] * 5 + [(10, 2)]


@pytest.mark.parametrize("hot_group_rows", ["100", "5"])
def test_duplicate_key_check_bounds_partition_size(spark, sixty_rows, hot_group_rows):
    (plan,) = verify_job_and_get_plans(
        spark,
        "duplicate_keys",
        sixty_rows,
        SMALL_TASK_CONF | {HOT_GROUP_ROWS.key: hot_group_rows},
    )
    assert get_partition_counts(plan, "delivery_id") == [6]


@pytest.fixture
def four_reports(data):
    """Create four two-page reports. Each page yields five cells and has six words, each ingested twice."""
    return data(
        markets=[make_market("AA"), make_market("BB")],
        indicator_rules=[
            make_rule(f"code_{number}", "([0-9]{1,3})% agree", page_column=1)
            for number in range(5)
        ],
        deliveries=[delivery(number, kind="report") for number in range(4)],
        report_pages=[
            make_page(n, "Land BB" if n % 2 else "Land AA", delivery_id=n // 2)
            for n in range(8)
        ],
        page_words=[
            word
            for n in range(8)
            for word in make_positioned_words(n, f"Here {n + 10}% agree", "but not all")
        ]
        * 2,
    )


@pytest.mark.parametrize("hot_group_rows", ["100", "5"])
def test_word_aggregation_bounds_partition_size(spark, four_reports, hot_group_rows):
    conf = SMALL_TASK_CONF | {HOT_GROUP_ROWS.key: hot_group_rows}
    (plan,) = verify_job_and_get_plans(spark, "page_column_text", four_reports, conf)
    assert get_partition_counts(plan, "page_id") == [10]
    assert get_partition_counts(plan, r"page_id#\d+L, seq") == (
        [10] if hot_group_rows == "5" else []
    )


def test_report_extraction_and_validation_bound_partition_size(
    spark, four_reports, out
):
    def read_report_lines(run_name):
        lines = read_csv(
            out / run_name / "report_runs" / "1" / "validation" / "file=report"
        )
        return sorted(tuple(line.values()) for line in lines)

    JOBS["report_to_store"](spark, four_reports, out / "whole")
    with settings(spark, SMALL_TASK_CONF), recorded_plans() as write_plans:
        outcomes_df = JOBS["report_to_store"](spark, four_reports, out / "dealt")
    assert_df_equal(outcomes_df, run_sql("report_to_store", four_reports))
    assert collect_sorted_rows(outcomes_df, "n_filled") == [(10,)] * 4
    assert read_report_lines("dealt") == read_report_lines("whole") != []
    (extraction_plan,) = (
        plan.text for plan in write_plans if "page_words.parquet" in plan.text
    )
    (aggregation_plan,) = (
        plan.text for plan in write_plans if "array_position" in plan.text
    )
    assert get_partition_counts(extraction_plan, "page_id") == [10]
    assert get_partition_counts(aggregation_plan, "delivery_id") == [4]


def test_indicator_coverage_does_not_broadcast_counts(spark, sixty_rows):
    (plan,) = verify_job_and_get_plans(spark, "indicator_coverage", sixty_rows, {})
    assert "Join" in plan and "Broadcast" not in plan
