"""Data quality checks for market files: duplicates, value ranges, cross-indicator consistency and outliers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from tallymill.functions import means
from tallymill.functions.expressions import constant_rows, is_in, named_columns
from tallymill.functions.percentages import (
    DIRECTION,
    IS_OUTLIER,
    IS_UNEXPLAINED_NULL,
    out_of_range,
)
from tallymill.operators.bloom import BloomFilter
from tallymill.operators.ordered_groups import (
    ROW_NUMBER,
    OrderedGroups,
    has_skewed_group,
)
from tallymill.operators.skew import with_first_line
from tallymill.sources.catalogue import Rule
from tallymill.task_sizes import repartition_by_delivery
from tallymill.workspace import materialize

CELL_KEY = ("delivery_id", "country_code", "indicator_code")
HAS_CODES = "country_code IS NOT NULL AND indicator_code IS NOT NULL"

ROW_FLAGS = {
    "real_null": IS_UNEXPLAINED_NULL,
    "value_out_of_range": out_of_range("value_pct"),
    "benchmark_out_of_range": out_of_range("global_avg_pct"),
    "repeated_key": "first_line IS NOT NULL",
    "after_first": "coalesce(line_no > first_line, false)",
}

_CELL_HASH = f"xxhash64({', '.join(CELL_KEY)})"
_OPERATORS = (">", "<")
_COMPARISON_SCHEMA = "comparison_no int, indicator_code string, other_code string, op string, description string"


def flag_rows(rows: DataFrame) -> DataFrame:
    """Add the `ROW_FLAGS` and a `verdict` to each market row: 'quarantine' if any flag is set, else 'clean'.

    Duplicates are detected from the key columns alone. A full row is shuffled only if the Bloom filter
    reports its key as a possible duplicate.
    """
    duplicates = materialize(
        repartition_by_delivery(rows).groupBy(*CELL_KEY).count().filter("count > 1"),
        "repeated-cells",
    )
    candidates, unique_rows = BloomFilter.of_keys(duplicates, _CELL_HASH).split(
        rows, _CELL_HASH
    )
    checked_candidates = with_first_line(materialize(candidates, "suspects"), CELL_KEY)
    flagged_rows = checked_candidates.unionByName(
        unique_rows, allowMissingColumns=True
    ).select(*rows.columns, *named_columns(**ROW_FLAGS))
    return flagged_rows.select(
        "*",
        *named_columns(verdict=f"if({' OR '.join(ROW_FLAGS)}, 'quarantine', 'clean')"),
    )


def duplicate_keys(rows: DataFrame) -> DataFrame:
    """Return the cell keys duplicated within a file and whether their values conflict."""
    return (
        repartition_by_delivery(rows)
        .filter(HAS_CODES)
        .groupBy(*CELL_KEY)
        .agg(
            *named_columns(
                n_rows="count(*)",
                first_line="min(line_no)",
                last_line="max(line_no)",
                min_value="min(value_pct)",
                max_value="max(value_pct)",
                conflicting="count(value_pct) > 0 AND (count(value_pct) < count(*) OR min(value_pct) < max(value_pct))",
            )
        )
        .filter("n_rows > 1")
    )


def benchmark_outliers(rows: DataFrame) -> DataFrame:
    """Return outliers, ranked within each file by descending absolute deviation from the benchmark."""
    outliers = rows.filter(IS_OUTLIER).select(
        "delivery_id",
        "line_no",
        "country_code",
        "indicator_code",
        "page_number",
        "value_pct",
        "global_avg_pct",
        *named_columns(
            difference_pp="abs(value_pct - global_avg_pct)", direction=DIRECTION
        ),
    )
    deviation_window = OrderedGroups(("delivery_id",), ("nearness", "line_no"))
    sliced_outliers = deviation_window.sliced(
        outliers.select("*", *named_columns(nearness="-difference_pp")),
        when=has_skewed_group(outliers, "delivery_id"),
    )
    ranked_outliers = deviation_window.annotate(sliced_outliers, number=ROW_NUMBER)
    return ranked_outliers.select(
        *outliers.columns, *named_columns(outlier_no="CAST(number AS int)")
    )


def compare_cells(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the mean of each side and a `violated` flag per file, country and comparison.

    Each row is exploded into the comparisons that reference it, which avoids a self-join. A file's rows
    are co-located, so the two sides are mostly combined map-side before the shuffle.
    """
    group_keys = ("delivery_id", "comparison_no", "country_code")
    comparable_rows = rows.filter(
        f"country_code IS NOT NULL AND value_pct IS NOT NULL AND {is_compared_sql(rules)}"
    )
    is_violated = f"{means.compare_means('own', 'other')} != demanded_order"
    return (
        means.with_mean_components(comparable_rows, "value_pct")
        .withColumnRenamed("indicator_code", "code")
        .selectExpr(
            "*",
            f"inline({constant_rows(_build_comparisons(rules), _COMPARISON_SCHEMA)})",
        )
        .filter("code = indicator_code OR code = other_code")
        .groupBy(
            *group_keys,
            "magnitude",
            *named_columns(demanded_order="if(op = '>', 1, -1)"),
        )
        .agg(
            *named_columns(
                own=means.aggregate_mean_components("code = indicator_code"),
                other=means.aggregate_mean_components("code = other_code"),
            )
        )
        .groupBy(*group_keys, "demanded_order")
        .agg(*named_columns(**means.aggregate_means("own", "other")))
        .select(
            *group_keys,
            *named_columns(
                left_value=means.value("own"),
                right_value=means.value("other"),
                violated=is_violated,
            ),
        )
    )


def check_consistency(
    files: DataFrame, rows: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """For each file and comparison, return a 'violated' row per failing country, or one summary row if none fail.

    The summary outcome is 'cannot_check' if the file has no values for one of the sides, else 'ok'.
    """
    comparison_keys = ["delivery_id", "comparison_no"]
    violation = "if(violated, struct(country_code, left_value, right_value), NULL)"
    # Countries without a violation are aggregated into one row, which is kept only if no country fails.
    findings = (
        compare_cells(rows, rules)
        .groupBy(*comparison_keys, *named_columns(offence=violation))
        .agg(
            *named_columns(
                has_both_sides="count(left_value) > 0 AND count(right_value) > 0"
            )
        )
        .select(
            "*",
            *named_columns(
                n_findings=f"count(*) OVER (PARTITION BY {', '.join(comparison_keys)})"
            ),
        )
        .filter("offence IS NOT NULL OR n_findings = 1")
    )
    outcome = "CASE WHEN offence IS NOT NULL THEN 'violated' WHEN has_both_sides THEN 'ok' ELSE 'cannot_check' END"
    return (
        files.selectExpr(
            "delivery_id",
            f"inline({constant_rows(_build_comparisons(rules), _COMPARISON_SCHEMA)})",
        )
        .join(findings, comparison_keys, "left")
        .select(
            "delivery_id",
            "indicator_code",
            "other_code",
            "offence.country_code",
            "op",
            *named_columns(outcome=outcome),
            "offence.left_value",
            "offence.right_value",
            "description",
        )
    )


def is_compared_sql(rules: Sequence[Rule]) -> str:
    """Return a SQL predicate matching rows whose indicator appears on either side of any comparison."""
    codes = {
        comparison[side]
        for comparison in _build_comparisons(rules)
        for side in ("indicator_code", "other_code")
    }
    return is_in("indicator_code", sorted(codes))


def _build_comparisons(rules: Sequence[Rule]) -> list[dict]:
    comparisons = []
    for rule in rules:
        for comparison in rule.comparisons:
            if comparison.op not in _OPERATORS:
                raise ValueError(
                    f"The comparison of {rule.indicator_code} with {comparison.other_code} has the operator "
                    f"{comparison.op!r}; only > and < are allowed."
                )
            base_fields = {
                "comparison_no": len(comparisons),
                "indicator_code": rule.indicator_code,
            }
            comparisons.append(base_fields | asdict(comparison))
    return comparisons
