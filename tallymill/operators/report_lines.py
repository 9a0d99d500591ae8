"""SQL expression builders for the lines of the validation report.

A *line* is a SQL struct of the `REPORT_FIELDS` and `is_issue`, evaluated against the columns of one
check's findings. It is null for rows it does not apply to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.expressions import quoted, share_pct, struct_of
from tallymill.functions.percentages import (
    NOT_REPORTED,
    IS_OUTLIER,
    OUTLIER_POINTS,
    out_of_range,
)
from tallymill.functions.statuses import derive_status
from tallymill.sources.schemas import MARKET_COLUMNS

REPORT_FIELDS = {
    "check_nr": "int",
    "check_name": "string",
    "status": "string",
    "result": "string",
    "explanation": "string",
    "country": "string",
    "indicator": "string",
    "value_pct": "double",
    "global_avg_pct": "double",
    "difference_pp": "double",
}

HAS_ALL_COLUMNS = "(size(missing_columns) = 0)"


def to_report_lines(findings: DataFrame, *lines: str) -> DataFrame:
    """Explode each row of `findings` into one report row per applicable expression in `lines`."""
    return findings.selectExpr(
        "delivery_id", f"inline(array_compact(array({', '.join(lines)})))"
    )


def build_file_lines(n_markets: int, n_rules: int) -> list[str]:
    """Build the file-level report lines. Checks that report failures per row appear here only when they pass."""
    n_cells = n_markets * n_rules
    coverage_pct = f"bround({share_pct('n_filled', str(n_cells))}, 1)"
    required_columns_line = _build_line(
        1,
        "Structure: columns",
        error=f"NOT {HAS_ALL_COLUMNS}",
        passed=f"'All {len(MARKET_COLUMNS)} required columns are present'",
        failed="'Missing columns: ' || array_join(missing_columns, ', ')",
    )
    dependent_lines = [
        _build_line(
            1,
            "Structure: row count",
            passed="'Rows: ' || n_rows",
            explanation=f"'Expected: {n_cells}'",
        ),
        _build_line(
            1,
            "Structure: types",
            warning="NOT types_ok",
            passed="'Both percentages are floating-point'",
            failed="'value_pct or global_avg_pct is not floating-point'",
        ),
        _build_line(
            2,
            "Completeness: countries",
            error="size(missing_countries) > 0",
            passed=f"'All {n_markets} countries are present'",
            failed="'Missing countries: ' || array_join(missing_countries, ', ')",
        ),
        _build_line(
            2,
            "Completeness: unknown countries",
            warning="n_unknown_countries > 0",
            passed="'No unknown country codes'",
            failed="'Unknown country codes: ' || n_unknown_countries",
        ),
        _build_line(
            2,
            "Completeness: indicators",
            error="size(missing_indicators) > 0",
            passed=f"'All {n_rules} indicators are present'",
            failed="'Missing indicators: ' || array_join(missing_indicators, ', ')",
        ),
        _build_line(
            2,
            "Completeness: summary",
            passed=f"format_string('Coverage: %s%% (%d/{n_cells})', {coverage_pct}, n_filled)",
            explanation=f"'Marked {NOT_REPORTED}: ' || n_marked || ', real nulls: ' || n_real_nulls",
        ),
        _build_line(
            3,
            "Range: value_pct",
            when="n_out_of_range = 0",
            passed="'All values lie within 0..100'",
        ),
        _build_line(
            3,
            "Range: global_avg_pct",
            error="n_bad_benchmarks > 0",
            passed="'All benchmarks lie within 0..100'",
            failed="'Benchmarks outside 0..100: ' || n_bad_benchmarks",
        ),
        _build_line(
            6,
            "Outliers",
            when="n_outliers = 0",
            passed=f"'No value is over {OUTLIER_POINTS} points off'",
        ),
    ]
    return [
        required_columns_line,
        *(f"if({HAS_ALL_COLUMNS}, {line}, NULL)" for line in dependent_lines),
    ]


def build_unknown_country_line() -> str:
    """Build the line for one unknown country code. It is not flagged as an issue, as a file-level line covers them all."""
    return _build_line(
        2,
        "Completeness: unknown country",
        warning="true",
        excused="true",
        failed="""'Unknown country code "' || country_code || '"'""",
        country="country_code",
    )


def build_coverage_line(n_markets: int) -> str:
    """Build the completeness line for one indicator."""
    counts_message = f"""concat_ws(', ', 'Filled: ' || n_filled || '/{n_markets}',
        '{NOT_REPORTED}: ' || nullif(n_marked, 0), 'real nulls: ' || nullif(n_real_nulls, 0))"""
    return _build_line(
        2,
        "Completeness: indicator",
        error="n_real_nulls > 0",
        warning="n_marked > known_gaps",
        passed=counts_message,
        failed=counts_message,
        explanation="""CASE WHEN n_real_nulls > 0 THEN 'Unexplained in: ' || array_join(null_countries, ', ')
            WHEN n_marked > 0 THEN 'Known gaps: ' || known_gaps END""",
        indicator="indicator_code",
    )


def build_row_lines() -> list[str]:
    """Build the lines for a market row that is out of range or an outlier."""
    row_details = {
        "explanation": "concat_ws(', ', 'line ' || line_no, 'report page ' || page_number)",
        "country": "country_code",
        "indicator": "indicator_code",
        "value_pct": "value_pct",
        "global_avg_pct": "global_avg_pct",
        "difference_pp": "value_pct - global_avg_pct",
    }
    range_message = "value_pct || ' lies outside 0..100'"
    outlier_message = """bround(abs(value_pct - global_avg_pct), 1) || ' points '
        || if(value_pct > global_avg_pct, 'above', 'below') || ' the benchmark'"""
    return [
        _build_line(
            3,
            "Range: value_pct",
            when=out_of_range(),
            error="true",
            failed=range_message,
            **row_details,
        ),
        _build_line(
            6,
            "Outliers",
            when=IS_OUTLIER,
            warning="true",
            failed=outlier_message,
            **row_details,
        ),
    ]


def build_duplicate_line() -> str:
    """The line about one repeated cell, or about a file that has none."""
    return _build_line(
        4,
        "Duplicates",
        error="n_copies IS NOT NULL",
        passed="'No country has an indicator twice'",
        failed="'Given ' || n_copies || ' times'",
        country="country_code",
        indicator="indicator_code",
    )


def build_consistency_line() -> str:
    """Build the line for one consistency check result.

    A comparison that cannot be evaluated is a warning but not an issue, as the completeness check reports the cause.
    """
    violation_message = "format_string('%s%% is not %s %s%%', bround(left_value, 2), op, bround(right_value, 2))"
    return _build_line(
        5,
        "Consistency",
        warning="outcome != 'ok'",
        excused="outcome = 'cannot_check'",
        passed="'No violations'",
        failed=f"if(outcome = 'violated', {violation_message}, 'Cannot be checked: an indicator has no values')",
        explanation="description",
        country="country_code",
        indicator="indicator_code || ' vs ' || other_code",
        value_pct="left_value",
        global_avg_pct="right_value",
    )


def _build_line(
    check_number: int,
    name: str,
    *,
    when: str = "true",
    error: str = "false",
    warning: str = "false",
    excused: str = "false",
    passed: str = "NULL",
    failed: str = "NULL",
    **details: str,
) -> str:
    """Build the SQL expression for a report line, which is null unless `when` is true.

    The result message is `failed` if `error` or `warning` is true, and `passed` otherwise.
    A failure sets `is_issue` unless `excused` is true.
    """
    is_failure = f"({error} OR {warning})"
    fields = details | {
        "check_nr": str(check_number),
        "check_name": quoted(name),
        "status": derive_status(error, warning),
        "result": f"if({is_failure}, {failed}, {passed})",
    }
    typed_fields = {
        field: f"CAST({fields.get(field, 'NULL')} AS {dtype})"
        for field, dtype in REPORT_FIELDS.items()
    }
    line = struct_of(**typed_fields, is_issue=f"{is_failure} AND NOT ({excused})")
    return f"if({when}, {line}, NULL)"
