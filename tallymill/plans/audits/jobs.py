"""Cross-file audits: constraint checks, reconciliations and table profiles."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import (
    breakdowns,
    constraints,
    global_figures,
    reconciliation,
    table_profile,
)
from tallymill.sources.outputs import Outputs
from tallymill.sources.schemas import MARKET_COLUMNS, SCHEMAS
from tallymill.sources.tables import TableReader
from tallymill.workspace import run_concurrently

__all__ = [
    "table_row_counts",
    "dictionary_column_check",
    "dictionary_key_check",
    "store_key_check",
    "benchmark_constancy",
    "code_prefix_check",
    "benchmark_reconcile",
    "breakdown_reconcile",
    "previous_year_reconcile",
    "global_citation_check",
    "market_column_profile",
    "approx_deviation_quantiles",
]

logger = logging.getLogger(__name__)


class UnreadableTablesError(RuntimeError):
    """Raised when input tables are missing or unreadable. `problems` maps each table name to the reason."""

    def __init__(self, problems: dict[str, str]) -> None:
        super().__init__(
            "Unreadable tables:\n"
            + "\n".join(f"  {name}: {reason}" for name, reason in problems.items())
        )
        self.problems = problems


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each input table, or raise an error that lists all unreadable tables.

    Excludes `delivered_files`, which holds raw files that have not been ingested yet.
    """
    tables = TableReader(spark, data_dir)
    names = [name for name in SCHEMAS if name != "delivered_files"]
    check_results = run_concurrently(
        spark, *(partial(tables.problem_with, name) for name in names)
    )
    if problems := {
        name: problem
        for name, problem in zip(names, check_results, strict=True)
        if problem
    }:
        raise UnreadableTablesError(problems)
    return table_profile.count_rows({name: tables.read(name) for name in names})


def dictionary_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming data against the data dictionary's nullability, allowed-value and width constraints."""
    tables = TableReader(spark, data_dir)
    inputs = {
        name: tables.read(name) for name in ("deliveries", "market_rows", "global_rows")
    }
    return constraints.find_column_violations(inputs, tables.dictionary)


def dictionary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported values that violate a unique or foreign key constraint in the data dictionary."""
    tables = TableReader(spark, data_dir)
    exported_tables = {
        name: tables.read(name) for name in ("stored_sources", "stored_indicators")
    }
    return constraints.find_key_violations(exported_tables, tables.dictionary)


def store_key_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the keys that file storage does not enforce, per source: foreign key, denormalized code and cell uniqueness.

    Duplicate IDs and source codes are written to `repeated_keys` and trigger a logged warning.
    """
    tables = TableReader(spark, data_dir)
    sources = tables.read("stored_sources")
    indicators = tables.read("stored_indicators")
    duplicates = (
        constraints.find_duplicate_values("stored_sources", sources, "id")
        .union(
            constraints.find_duplicate_values("stored_sources", sources, "source_code")
        )
        .union(constraints.find_duplicate_values("stored_indicators", indicators, "id"))
    )
    outputs = Outputs(spark, output_dir)
    if not outputs.write_table("repeated_keys", duplicates).isEmpty():
        logger.warning(
            "Some keys that must be unique repeat; see %s",
            outputs.path("repeated_keys"),
        )
    return constraints.check_store_keys(sources, indicators)


def benchmark_constancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicators whose benchmark differs across countries within a market file."""
    return constraints.find_inconsistent_benchmarks(
        TableReader(spark, data_dir).read("market_rows")
    )


def code_prefix_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicator codes whose prefix does not match their respondent type or table."""
    tables = TableReader(spark, data_dir)
    return constraints.find_invalid_prefixes(
        tables.read("market_rows"), tables.read("global_rows")
    )


def benchmark_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the benchmarks in each source's market file with the values in its global file."""
    tables = TableReader(spark, data_dir)
    files = tables.deliveries("market", "global")
    return reconciliation.reconcile_benchmarks(
        files, tables.read("market_rows"), tables.read("global_rows")
    )


def breakdown_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each global value with the range of its generation or sector breakdown."""
    tables = TableReader(spark, data_dir)
    spreads = breakdowns.compute_segment_spread(
        tables.deliveries(*breakdowns.KINDS), tables.read("breakdown_lines")
    )
    return reconciliation.reconcile_breakdowns(
        spreads, tables.deliveries("global"), tables.read("global_rows")
    )


def previous_year_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each reported previous-year value with the value the same series published a year earlier."""
    tables = TableReader(spark, data_dir)
    return reconciliation.reconcile_previous_year(
        tables.deliveries("global"), tables.read("global_rows")
    )


def global_citation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages cited for each manually entered global value and check that the quotation contains it."""
    return global_figures.check_citations(
        TableReader(spark, data_dir).read("global_rows")
    )


def market_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nine market columns: fill rate, distinct count and count of the most frequent value."""
    return table_profile.profile_columns(
        TableReader(spark, data_dir).read("market_rows"), MARKET_COLUMNS
    )


def approx_deviation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each indicator's deviation from its benchmark, to evaluate the outlier threshold."""
    return table_profile.estimate_deviation_quantiles(
        TableReader(spark, data_dir).read("market_rows")
    )
