"""Table-level checks for database constraints that file-based storage does not enforce."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame

from tallymill.functions.expressions import (
    array_of,
    constant_table,
    is_in,
    named_columns,
    quoted,
)
from tallymill.operators.reconciliation import GLOBAL_PREFIX
from tallymill.sources.catalogue import ColumnRule

_TEXT_TYPE = re.compile(r"(?:VAR)?CHAR\((\d+)\)")
_DECIMAL_TYPE = re.compile(r"DECIMAL\((\d+), ?(\d+)\)")

_COLUMN_VIOLATION_SCHEMA = """table_name string, column_name string, input_table string, n_rows bigint,
    n_null bigint, n_not_allowed bigint, n_too_wide bigint, n_deliveries bigint"""
_KEY_VIOLATION_SCHEMA = "table_name string, column_name string, fault string, key_value string, n_rows bigint"


def find_column_violations(
    inputs: Mapping[str, DataFrame], column_rules: Sequence[ColumnRule]
) -> DataFrame:
    """Count the constraint violations for each declared column that is sourced from one of the `inputs`.

    Each input table is scanned once, regardless of how many rules apply to it.
    """
    return reduce(
        DataFrame.union,
        (
            _count_table_violations(
                rows,
                [
                    r
                    for r in column_rules
                    if r.input_table == name and r.column_name in rows.columns
                ],
            )
            for name, rows in inputs.items()
        ),
    )


def find_duplicate_values(table_name: str, rows: DataFrame, column: str) -> DataFrame:
    """Return the duplicate values in a `column` that should be unique."""
    duplicates = (
        rows.filter(f"`{column}` IS NOT NULL")
        .groupBy(column)
        .count()
        .filter("count > 1")
    )
    return _format_key_violations(duplicates, table_name, column, "repeated")


def find_orphaned_values(
    table_name: str, rows: DataFrame, column: str, parent_keys: DataFrame
) -> DataFrame:
    """Return the values of a foreign key `column` that are missing from the single-column `parent_keys`."""
    key_counts = rows.filter(f"`{column}` IS NOT NULL").groupBy(column).count()
    return _format_key_violations(
        key_counts.join(parent_keys.toDF(column), column, "left_anti"),
        table_name,
        column,
        "no_parent",
    )


def find_key_violations(
    tables: Mapping[str, DataFrame], column_rules: Sequence[ColumnRule]
) -> DataFrame:
    """Return every value in `tables` that violates a unique or foreign key declared in `column_rules`."""
    spark = next(iter(tables.values())).sparkSession
    violations = [constant_table(spark, [], _KEY_VIOLATION_SCHEMA)]
    for rule in column_rules:
        if rule.table_name not in tables:
            continue
        rows = tables[rule.table_name]
        if rule.is_unique:
            violations.append(
                find_duplicate_values(rule.table_name, rows, rule.column_name)
            )
        parent_table, _, parent_column = (rule.refers_to or "").partition(".")
        if parent_table in tables:
            parent_keys = tables[parent_table].select(parent_column)
            violations.append(
                find_orphaned_values(
                    rule.table_name, rows, rule.column_name, parent_keys
                )
            )
    return reduce(DataFrame.union, violations)


def check_store_keys(sources: DataFrame, indicators: DataFrame) -> DataFrame:
    """Check per source id that the source exists, its rows have its code, and no cell is duplicated."""
    # Group by the denormalized source code to avoid joining individual rows to their source.
    code_counts = indicators.groupBy(
        "source_id", *named_columns(copied_code="source_code")
    ).count()
    cell_stats = (
        indicators.groupBy("source_id", "country_code", "indicator_code")
        .count()
        .groupBy("source_id")
        .agg(
            *named_columns(
                n_repeated_cells="count_if(count > 1)",
                n_countries="count(DISTINCT country_code)",
            )
        )
    )
    count_columns = ["n_rows", "n_code_mismatch", "n_repeated_cells", "n_countries"]
    return (
        sources.selectExpr(
            "id AS source_id", "true AS has_source", "source_code", "n_markets"
        )
        .join(code_counts, "source_id", "full")
        .groupBy("source_id", "has_source", "source_code", "n_markets")
        .agg(
            *named_columns(
                n_rows="sum(count)",
                n_code_mismatch="sum(if(copied_code = source_code, 0, count))",
            )
        )
        .join(cell_stats, "source_id", "left")
        .fillna({"has_source": False, **dict.fromkeys(count_columns, 0)})
        .select(
            "source_id",
            "has_source",
            "source_code",
            *count_columns,
            *named_columns(markets_agree="n_countries = n_markets"),
        )
    )


def find_inconsistent_benchmarks(rows: DataFrame) -> DataFrame:
    """Return the indicators whose benchmark varies within a file, along with the most frequent value."""
    non_null_filter = "FILTER (WHERE global_avg_pct IS NOT NULL)"
    return (
        rows.filter("indicator_code IS NOT NULL")
        .groupBy("delivery_id", "indicator_code", "global_avg_pct")
        .count()
        .groupBy("delivery_id", "indicator_code")
        .agg(
            *named_columns(
                n_benchmarks="count(global_avg_pct)",
                n_null="sum(if(global_avg_pct IS NULL, count, 0))",
                usual_pct=f"min_by(global_avg_pct, struct(-count, global_avg_pct)) {non_null_filter}",
                n_deviating=f"sum(count) {non_null_filter} - max(count) {non_null_filter}",
            )
        )
        .filter("n_benchmarks + int(n_null > 0) > 1")
    )


def find_invalid_prefixes(market_rows: DataFrame, global_rows: DataFrame) -> DataFrame:
    """Return the rows whose indicator code lacks the expected prefix: the respondent type, or 'global_'."""

    def select_expected_prefix(
        table_name: str, rows: DataFrame, prefix_expr: str
    ) -> DataFrame:
        return rows.select(
            *named_columns(input_table=quoted(table_name)),
            "delivery_id",
            "line_no",
            "indicator_code",
            *named_columns(expected_prefix=prefix_expr),
        )

    return (
        select_expected_prefix("market_rows", market_rows, "respondent_type || '_'")
        .union(
            select_expected_prefix("global_rows", global_rows, quoted(GLOBAL_PREFIX))
        )
        .filter("NOT coalesce(startswith(indicator_code, expected_prefix), false)")
    )


def _count_table_violations(rows: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    count_exprs = {"n": "count(*)"}
    result_structs = []
    for index, rule in enumerate(rules):
        predicates = {
            f"{violation}_{index}": predicate
            for violation, predicate in _build_violation_predicates(rule).items()
        }
        count_exprs |= {
            name: f"count_if({predicate})" for name, predicate in predicates.items()
        }
        name_literals = ", ".join(
            map(quoted, (rule.table_name, rule.column_name, rule.input_table))
        )
        total_exprs = ", ".join(
            f"coalesce(sum({name}), 0)" for name in ("n", *predicates)
        )
        result_structs.append(
            f"struct({name_literals}, {total_exprs}, count_if({' + '.join(predicates)} > 0))"
        )
    per_column = array_of(f"struct<{_COLUMN_VIOLATION_SCHEMA}>", result_structs)
    return (
        rows.groupBy("delivery_id")
        .agg(*named_columns(**count_exprs))
        .agg(*named_columns(per_column=per_column))
        .selectExpr("inline(per_column)")
    )


def _build_violation_predicates(rule: ColumnRule) -> dict[str, str]:
    column = f"`{rule.column_name}`"
    as_string = f"CAST({column} AS string)"
    predicates = dict.fromkeys(("null", "not_allowed", "too_wide"), "false")
    if not rule.is_nullable:
        predicates["null"] = f"{column} IS NULL"
    if rule.allowed_values is not None:
        predicates["not_allowed"] = (
            f"{column} IS NOT NULL AND NOT {is_in(as_string, rule.allowed_values)}"
        )
    if text_type := _TEXT_TYPE.fullmatch(rule.data_type):
        predicates["too_wide"] = f"length({as_string}) > {text_type[1]}"
    elif decimal_type := _DECIMAL_TYPE.fullmatch(rule.data_type):
        precision, scale = map(int, decimal_type.groups())
        overflow_threshold = 10 ** (precision - scale) - Decimal("0.5").scaleb(-scale)
        predicates["too_wide"] = (
            f"abs(try_cast({column} AS double)) >= {overflow_threshold}D"
        )
    return predicates


def _format_key_violations(
    value_counts: DataFrame, table_name: str, column: str, violation: str
) -> DataFrame:
    return value_counts.select(
        *named_columns(
            table_name=quoted(table_name),
            column_name=quoted(column),
            fault=quoted(violation),
            key_value=f"CAST(`{column}` AS string)",
            n_rows="count",
        )
    )
