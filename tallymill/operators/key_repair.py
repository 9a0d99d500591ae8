"""Repair key violations that a file-based store allows: orphaned rows, mismatched source codes and duplicate cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.expressions import named_columns, struct_of
from tallymill.operators.skew import join_summary

_CELL_KEY = struct_of("source_id", "country_code", "indicator_code")


def judge_rows(sources: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return every stored row with its canonical source code, `old_code`, `code_mended`, `outcome` and `kept_id`.

    Within a cell, the lowest id with a non-null value is 'kept', or the lowest id if all are null. Every other
    row is a 'copy' if it has the same value, else a 'conflict'. A row without a source is an 'orphan'
    and retains its own code. Only cells with duplicates are joined back.
    """
    non_null_filter = "FILTER (WHERE value_pct IS NOT NULL)"
    keyed_rows = indicators.select("*", *named_columns(cell=_CELL_KEY))
    survivors = keyed_rows.groupBy("cell").agg(
        *named_columns(
            n="count(*)",
            survivor=f"coalesce(min(id) {non_null_filter}, min(id))",
            pct=f"min_by(value_pct, id) {non_null_filter}",
        )
    )
    outcome_expr = """CASE WHEN is_orphan THEN 'orphan' WHEN survivor IS NULL OR survivor = id THEN 'kept'
        WHEN value_pct <=> pct THEN 'copy' ELSE 'conflict' END"""
    audit_columns = named_columns(
        old_code="source_code",
        code_mended="NOT source_code <=> true_code",
        outcome=outcome_expr,
        kept_id="if(is_orphan, NULL, coalesce(survivor, id))",
    )
    joined = _with_canonical_code(
        join_summary(keyed_rows, survivors.filter("n > 1"), ["cell"]), sources
    )
    repaired_columns = (
        F.col("true_code").alias(name) if name == "source_code" else name
        for name in indicators.columns
    )
    return joined.select(*repaired_columns, *audit_columns)


def count_key_violations(sources: DataFrame, indicators: DataFrame) -> dict[str, int]:
    """Count the remaining key violations in `indicators` by type. Return an empty dict if there are none."""
    violation_expr = "CASE WHEN is_orphan THEN 'without a source' WHEN NOT source_code <=> true_code THEN 'wrong code' END"
    source_counts = _with_canonical_code(
        indicators.groupBy("source_id", "source_code").count(), sources
    )
    duplicates = (
        indicators.groupBy(*named_columns(cell=_CELL_KEY)).count().filter("count > 1")
    )
    violations = source_counts.select(
        *named_columns(fault=violation_expr), "count"
    ).union(duplicates.selectExpr("'repeated cell'", "count"))
    return dict(
        violations.filter("fault IS NOT NULL").groupBy("fault").sum("count").collect()
    )


def _with_canonical_code(rows: DataFrame, sources: DataFrame) -> DataFrame:
    parents = sources.select(
        *named_columns(source_id="id", parent=struct_of("source_code"))
    )
    canonical_code = "if(parent IS NULL, source_code, parent.source_code)"
    return rows.join(parents, "source_id", "left").select(
        "*", *named_columns(is_orphan="parent IS NULL", true_code=canonical_code)
    )
