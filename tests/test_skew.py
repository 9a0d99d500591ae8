"""Tests that skewed groups are split without changing results."""

import pytest
from pyspark.sql import functions as F

from tallymill.cli import JOBS
from tallymill.models.naive_bayes import NaiveBayes
from tallymill.operators import ownership, skew
from tallymill.operators.bloom import BloomFilter
from tallymill.operators.ordered_groups import (
    OrderedGroups,
    lead,
    group_sum,
    has_skewed_group,
    lag,
    running_sum,
)
from tallymill.operators.skew import (
    prefilter_by_sparse_keys,
    join_summary,
    prefilter_by_keys,
    with_first_line,
    with_totals,
)
from tallymill.settings import BLOOM_WORDS, HOT_GROUP_ROWS, MAX_LISTED_KEYS
from tests.support import (
    assert_df_equal,
    get_plan_text,
    collect_sorted_rows,
    run_sql,
    settings,
)

# Treat every group as skewed, and disable partition coalescing and automatic broadcast joins.
LARGE_SCALE_CONF = {
    HOT_GROUP_ROWS.key: "0",
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which about two thirds of the rows have key 0."""
    return spark.range(900).selectExpr(
        "if(id % 3 = 0, id % 40, 0) AS key",
        "int(id) AS line_no",
        "if(id % 4 = 0, NULL, id % 11) AS value",
    )


def test_sliced_windows_match_python_reference(spark, lopsided):
    expected = []
    all_rows = collect_sorted_rows(lopsided)
    for key in {row[0] for row in all_rows}:
        group = [row for row in all_rows if row[0] == key]
        values = [None, *(row[2] for row in group), None]
        for index, (_, line_no, _) in enumerate(group):
            expected.append(
                (
                    key,
                    line_no,
                    2 * index + 2,
                    len(group),
                    values[index],
                    values[index + 2],
                )
            )

    groups = OrderedGroups(("key",), ("line_no",))
    measures = {
        "sum": running_sum("2"),
        "n": group_sum("1"),
        "before": lag("value"),
        "after": lead("value"),
    }
    with settings(spark, LARGE_SCALE_CONF):
        sliced_df = groups.sliced(lopsided)
        for df in (lopsided, sliced_df):
            assert collect_sorted_rows(
                groups.annotate(df, **measures), "key", "line_no", *measures
            ) == sorted(expected)
        assert max(
            collect_sorted_rows(sliced_df.groupBy("slice_no").count(), "count")
        ) < (200,)


def test_skew_detection_uses_configured_threshold(spark, lopsided):
    assert not has_skewed_group(lopsided, "key")
    with settings(spark, {HOT_GROUP_ROWS.key: "500"}):
        assert has_skewed_group(lopsided, "key")


def test_aqe_splits_skewed_partition_in_summary_join(spark, capsys):
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, LARGE_SCALE_CONF | low_skew_threshold_conf):
        df = spark.range(20_000).selectExpr("id", "if(id % 10 = 0, id, 1) AS key")
        joined_df = join_summary(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 20_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_all_duplicates_of_hot_key_get_same_first_line(lopsided):
    first_lines_df = with_first_line(lopsided, ["key", "value"]).filter(
        "key = 0 AND value IS NULL"
    )
    assert collect_sorted_rows(first_lines_df.groupBy("first_line").count()) == [
        (0, 158)
    ]


def test_prefilter_keeps_matching_rows_with_or_without_broadcast(
    spark, lopsided, monkeypatch
):
    keys_df = spark.range(3, 8, 2).toDF("line_no")
    assert collect_sorted_rows(
        prefilter_by_keys(lopsided, keys_df, "line_no"), "line_no"
    ) == [(3,), (5,), (7,)]
    assert prefilter_by_keys(lopsided, keys_df.limit(0), "line_no").isEmpty()
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 2)
    assert collect_sorted_rows(
        prefilter_by_keys(lopsided, keys_df, "line_no"), "line_no"
    ) == [(3,), (4,), (5,), (6,), (7,)]


@pytest.mark.parametrize(("max_listed", "joins"), [("5000", False), ("2", True)])
def test_sparse_prefilter_uses_join_only_above_key_limit(
    spark, lopsided, max_listed, joins
):
    keys_df = spark.sql("SELECT explode(array(899, 3, 3, NULL, -1)) AS line_no")
    with settings(spark, {MAX_LISTED_KEYS.key: max_listed}):
        filtered_df = prefilter_by_sparse_keys(lopsided, keys_df, "line_no")
        assert prefilter_by_sparse_keys(lopsided, keys_df.limit(0), "line_no").isEmpty()
    assert collect_sorted_rows(filtered_df, "line_no") == [(3,), (899,)]
    assert ("Join" in get_plan_text(filtered_df)) == joins


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    n_copies_expr = (
        "CASE WHEN id = 0 THEN 5001 WHEN id < 1000 THEN 2 + id % 4 ELSE 1 END"
    )
    keys_df = spark.range(20_000).selectExpr(
        "id", "xxhash64(id) AS hash", f"explode(sequence(1, {n_copies_expr})) AS copy"
    )
    with settings(spark, {BLOOM_WORDS.key: "500"}):
        possible_duplicates_df, unique_df = BloomFilter.of_repeats(
            keys_df, "hash", keys_df.count()
        ).split(keys_df, "hash")
    assert unique_df.filter("id < 1000").isEmpty()
    assert possible_duplicates_df.filter("id >= 1000").count() < 0.03 * 19_000
    assert possible_duplicates_df.count() + unique_df.count() == keys_df.count()


def test_resolved_ownership_chains_stay_evenly_partitioned(spark):
    columns = (
        "1L AS account_id",
        "id AS client_id",
        "id AS reached_id",
        "0L AS steps",
        "'rooted' AS outcome",
    )
    chains_df = spark.range(7000).selectExpr(
        *columns, "if(id < 0, id, NULL) AS next_id"
    )
    with settings(spark, LARGE_SCALE_CONF):
        extended_df = ownership._extend_chains(chains_df, chains_df)
        partition_counts_df = extended_df.groupBy(F.spark_partition_id()).agg(
            F.sum(F.col("steps") + 1).alias("n")
        )
        assert all(
            800 < n < 1200 for (n,) in collect_sorted_rows(partition_counts_df, "n")
        )


def test_duplicate_skill_sets_are_scored_once_and_empty_sets_get_no_label(spark):
    train_df = spark.range(6).selectExpr(
        "string(id % 2) AS label", "array(string(id % 2), 'common') AS tokens"
    )
    tokens_expr = "CASE id % 3 WHEN 0 THEN array() WHEN 1 THEN array('1', 'common') ELSE array('common', '1') END"
    with settings(spark, LARGE_SCALE_CONF):
        predictions_df = NaiveBayes.fit(train_df).predict(
            spark.range(9000).selectExpr("id", f"{tokens_expr} AS tokens")
        )
        assert collect_sorted_rows(predictions_df.groupBy("label").count()) == [
            (None, 3000),
            ("1", 6000),
        ]
        assert not [
            line
            for line in get_plan_text(predictions_df).splitlines()
            if line.startswith("Keys") and "id#" in line
        ]


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_outliers",
        "source_layout_profile",
        "value_history",
        "market_load_resume",
        "stream_stage_changes",
    ],
)
def test_job_results_are_unchanged_by_group_slicing(spark, messy_dir, name):
    with settings(spark, LARGE_SCALE_CONF):
        assert_df_equal(JOBS[name](spark, messy_dir), run_sql(name, messy_dir))


def test_totals_match_window_aggregates_on_skewed_data(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id div 7) AS key")
    agg_exprs = {
        "first": "min(id)",
        "n": "sum(1)",
        "last_even": "max(if(id % 2 = 0, id, NULL))",
    }
    expected_df = df.selectExpr(
        "key", "id", *(f"{expr} OVER (PARTITION BY key)" for expr in agg_exprs.values())
    )
    assert collect_sorted_rows(
        with_totals(df, ["key"], "id", **agg_exprs)
    ) == collect_sorted_rows(expected_df)
