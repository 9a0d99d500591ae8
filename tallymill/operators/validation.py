"""Validate market files at six levels and present the results as a report or a scorecard.

Levels: 1 structure, 2 completeness, 3 range, 4 duplicates, 5 consistency, 6 outliers. A file that
lacks a required column fails level 1 and skips the other levels. One scan aggregates the rows into
`PartialCounts`. A second selects the rows that are reported individually or compared by a rule.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from tallymill.functions.expressions import (
    is_in,
    look_up,
    named_columns,
    share_pct,
    string_array,
)
from tallymill.functions.percentages import IS_OUTLIER, out_of_range
from tallymill.functions.statuses import ERROR, WARNING
from tallymill.operators import completeness, plausibility, report_lines
from tallymill.operators.completeness import COVERAGE_PREDICATES
from tallymill.operators.plausibility import CELL_KEY, HAS_CODES
from tallymill.operators.report_lines import HAS_ALL_COLUMNS, to_report_lines
from tallymill.operators.tallies import FILE_PREDICATES, PartialCounts
from tallymill.sources.catalogue import Market, Rule
from tallymill.sources.schemas import MARKET_PERCENTAGES
from tallymill.workspace import materialize, run_concurrently

# Builds the lines of one report section.
_SectionBuilder = Callable[[], DataFrame]

_IS_REPORTED = f"{out_of_range()} OR {IS_OUTLIER}"


def build_report(
    files: DataFrame, rows: DataFrame, markets: Sequence[Market], rules: Sequence[Rule]
) -> DataFrame:
    """Return all check results, including passes, with `delivery_id`, the ten report fields and `is_issue`."""
    return _assemble_report(files, rows, PartialCounts.of(rows, markets), rules)


def materialize_report(
    files: DataFrame, rows: DataFrame, markets: Sequence[Market], rules: Sequence[Rule]
) -> DataFrame:
    """Materialize the same report as `build_report` for reuse, planning and writing its sections concurrently."""

    def materialize_section(builder: _SectionBuilder) -> DataFrame:
        return materialize(builder(), "report-section")

    def materialize_sections(builders: Sequence[_SectionBuilder]) -> list[DataFrame]:
        return run_concurrently(
            files.sparkSession,
            *(partial(materialize_section, builder) for builder in builders),
        )

    value_sections, count_sections = run_concurrently(
        files.sparkSession,
        lambda: materialize_sections(_build_value_sections(files, rows, rules)),
        lambda: materialize_sections(
            _build_count_sections(files, PartialCounts.of(rows, markets), rules)
        ),
    )
    return reduce(DataFrame.union, [*value_sections, *count_sections])


def get_distinct_findings(
    files: DataFrame, rows: DataFrame, markets: Sequence[Market], rules: Sequence[Rule]
) -> DataFrame:
    """Return each file's distinct issues without messages, with one row per missing or unknown `code`."""
    partial_counts = PartialCounts.of(rows, markets)
    other_issues = filter_issues(
        _assemble_report(files, rows, partial_counts, rules)
    ).filter("check_nr != 2 OR indicator IS NOT NULL")
    missing_codes = _compute_file_metrics(files, partial_counts, rules).select(
        "delivery_id",
        *named_columns(
            status=f"'{ERROR}'",
            code="explode(concat(missing_countries, missing_indicators))",
        ),
    )
    unknown_codes = partial_counts.unknown_countries().select(
        "delivery_id", *named_columns(status=f"'{WARNING}'", code="country_code")
    )
    code_issues = (
        missing_codes.union(unknown_codes)
        .join(_get_files_with_all_columns(files), "delivery_id")
        .select("*", *named_columns(check_nr="2"))
    )
    return (
        other_issues.drop("message")
        .unionByName(code_issues, allowMissingColumns=True)
        .distinct()
    )


def filter_issues(report: DataFrame) -> DataFrame:
    """Return the report lines that are flagged as issues."""
    return report.filter("is_issue").selectExpr(
        "delivery_id", "check_nr", "status", "country", "indicator", "result AS message"
    )


def summarize_report(report: DataFrame) -> DataFrame:
    """Count each file's issues by severity and flag whether it is `ready` to load."""
    return report.groupBy("delivery_id").agg(
        *named_columns(
            n_errors=f"count_if(status = '{ERROR}')",
            n_warnings=f"count_if(status = '{WARNING}' AND is_issue)",
            ready=f"every(status != '{ERROR}')",
        )
    )


def issue_rollup(report: DataFrame) -> DataFrame:
    """Count issues and affected files per check and severity."""
    return (
        report.filter("is_issue")
        .groupBy("check_nr", "check_name", "status")
        .agg(
            *named_columns(
                n_issues="count(*)", n_deliveries="count(DISTINCT delivery_id)"
            )
        )
    )


def build_scorecard(
    files: DataFrame, rows: DataFrame, markets: Sequence[Market], rules: Sequence[Rule]
) -> DataFrame:
    """Return each file's key metrics and the same result as `summarize_report`, without building report lines."""
    partial_counts = PartialCounts.of(rows, markets)
    comparisons = plausibility.compare_cells(rows, rules)
    violations = comparisons.groupBy("delivery_id").agg(
        *named_columns(n_violations="count_if(violated)")
    )
    duplicates = partial_counts.repeated_cells().groupBy("delivery_id")
    duplicates = duplicates.agg(
        *named_columns(
            n_duplicate_rows="sum(n_copies)", n_repeated_cells=f"count_if({HAS_CODES})"
        )
    )
    error_count_sql = """int(size(missing_countries) > 0) + int(size(missing_indicators) > 0) + n_rules_with_nulls
        + n_out_of_range + int(n_bad_benchmarks > 0) + n_repeated_cells"""
    warning_count_sql = "int(NOT types_ok) + int(n_unknown_countries > 0) + n_rules_over_gaps + n_violations + n_outliers"
    return (
        _compute_file_metrics(files, partial_counts, rules)
        .join(duplicates, "delivery_id", "left")
        .join(violations, "delivery_id", "left")
        .fillna(0)
        .select(
            "delivery_id",
            "n_filled",
            "n_marked",
            "n_real_nulls",
            *named_columns(
                coverage_pct=share_pct("n_filled", str(len(markets) * len(rules)))
            ),
            "n_duplicate_rows",
            "n_outliers",
            *named_columns(
                n_errors=f"if({HAS_ALL_COLUMNS}, {error_count_sql}, 1)",
                n_warnings=f"if({HAS_ALL_COLUMNS}, {warning_count_sql}, 0)",
            ),
        )
        .select("*", *named_columns(ready="n_errors = 0"))
    )


def _assemble_report(
    files: DataFrame,
    rows: DataFrame,
    partial_counts: PartialCounts,
    rules: Sequence[Rule],
) -> DataFrame:
    builders = [
        *_build_value_sections(files, rows, rules),
        *_build_count_sections(files, partial_counts, rules),
    ]
    return reduce(DataFrame.union, (builder() for builder in builders))


def _build_value_sections(
    files: DataFrame, rows: DataFrame, rules: Sequence[Rule]
) -> list[_SectionBuilder]:
    relevant_rows = rows.filter(
        f"{_IS_REPORTED} OR {plausibility.is_compared_sql(rules)}"
    )
    relevant_rows = materialize(
        relevant_rows.select(*CELL_KEY, "line_no", "page_number", *MARKET_PERCENTAGES),
        "needed-values",
    )

    def build_consistency_section() -> DataFrame:
        results = plausibility.check_consistency(files, relevant_rows, rules)
        return _filter_detail_lines(
            files, to_report_lines(results, report_lines.build_consistency_line())
        )

    def build_row_section() -> DataFrame:
        return _filter_detail_lines(
            files,
            to_report_lines(
                relevant_rows.filter(_IS_REPORTED), *report_lines.build_row_lines()
            ),
        )

    return [build_consistency_section, build_row_section]


def _build_count_sections(
    files: DataFrame, partial_counts: PartialCounts, rules: Sequence[Rule]
) -> list[_SectionBuilder]:
    n_markets = len(partial_counts.countries)

    def build_file_section() -> DataFrame:
        return to_report_lines(
            _compute_file_metrics(files, partial_counts, rules),
            *report_lines.build_file_lines(n_markets, len(rules)),
        )

    def build_coverage_section() -> DataFrame:
        null_cells = partial_counts.null_cells().withColumnRenamed(
            "country_code", "null_country"
        )
        counts = partial_counts.strips.unionByName(null_cells, allowMissingColumns=True)
        coverage = completeness.grade_coverage(files, counts, rules)
        return _filter_detail_lines(
            files,
            to_report_lines(coverage, report_lines.build_coverage_line(n_markets)),
        )

    def build_key_section() -> DataFrame:
        duplicates = files.select("delivery_id").join(
            partial_counts.repeated_cells().filter(HAS_CODES), "delivery_id", "left"
        )
        unknown_country_lines = to_report_lines(
            partial_counts.unknown_countries(),
            report_lines.build_unknown_country_line(),
        )
        return _filter_detail_lines(
            files,
            unknown_country_lines.union(
                to_report_lines(duplicates, report_lines.build_duplicate_line())
            ),
        )

    return [build_file_section, build_coverage_section, build_key_section]


def _filter_detail_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    return lines.join(_get_files_with_all_columns(files), "delivery_id")


def _get_files_with_all_columns(files: DataFrame) -> DataFrame:
    return (
        completeness.inspect_headers(files)
        .filter(HAS_ALL_COLUMNS)
        .select("delivery_id")
    )


def _compute_file_metrics(
    files: DataFrame, partial_counts: PartialCounts, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per file with all file-level metrics."""
    countries = partial_counts.countries
    indicators = [rule.indicator_code for rule in rules]
    is_market = is_in("country_code", countries)
    country_aggs = named_columns(
        found_countries=f"collect_list(country_code) FILTER (WHERE {is_market})",
        n_unknown_countries=f"count(country_code) FILTER (WHERE NOT {is_market})",
    )
    country_metrics = (
        partial_counts.found_countries().groupBy("delivery_id").agg(*country_aggs)
    )
    missing_code_columns = named_columns(
        missing_countries=f"array_except({string_array(countries)}, coalesce(found_countries, array()))",
        missing_indicators=f"array_except({string_array(indicators)}, coalesce(found_indicators, array()))",
    )
    return (
        completeness.inspect_headers(files)
        .join(_compute_indicator_metrics(partial_counts, rules), "delivery_id", "left")
        .join(country_metrics, "delivery_id", "left")
        .fillna(0)
        .select("*", *missing_code_columns)
    )


def _compute_indicator_metrics(
    partial_counts: PartialCounts, rules: Sequence[Rule]
) -> DataFrame:
    """Roll up per-indicator row counts to file level. `known_gaps` is null for unexpected indicators."""
    known_gaps = look_up(
        "indicator_code", {rule.indicator_code: rule.known_gaps for rule in rules}
    )
    expected_filter = "FILTER (WHERE known_gaps IS NOT NULL)"
    return (
        partial_counts.by_indicator()
        .select("*", *named_columns(known_gaps=known_gaps))
        .groupBy("delivery_id")
        .agg(
            *named_columns(
                **{name: f"sum({name})" for name in FILE_PREDICATES},
                **{
                    name: f"sum({name}) {expected_filter}"
                    for name in COVERAGE_PREDICATES
                },
                n_rules_with_nulls=f"count_if(n_real_nulls > 0) {expected_filter}",
                n_rules_over_gaps="count_if(n_real_nulls = 0 AND n_marked > known_gaps)",
                found_indicators=f"collect_list(indicator_code) {expected_filter}",
            )
        )
    )
