"""The validation job, plus a standalone query for each of its checks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import completeness, followup, plausibility, validation
from tallymill.sources.outputs import Outputs
from tallymill.sources.tables import TableReader
from tallymill.workspace import materialize, run_concurrently

__all__ = [
    "market_validate",
    "validation_report_text",
    "validation_summary",
    "validation_followup",
    "issue_rollup",
    "structure_check",
    "member_check",
    "indicator_coverage",
    "missing_cells",
    "row_quarantine",
    "duplicate_keys",
    "consistency_check",
    "benchmark_outliers",
]


def market_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all six validation levels on every market file, write the results and return the issues.

    Writes `validation/file=report`, `validation/file=issues` if there are any, and `verdicts`, which
    records whether each file can be loaded. Errors block the load; warnings do not.
    """
    tables = TableReader(spark, data_dir)
    files = tables.deliveries("market")
    rows = tables.read("market_rows")
    report = validation.materialize_report(files, rows, tables.markets, tables.rules)
    write_validation(Outputs(spark, output_dir), report)
    return validation.filter_issues(report)


def write_validation(outputs: Outputs, report: DataFrame) -> None:
    """Write a validation `report`, its issues and its verdicts as CSV.

    The report and issues share a single write, so a rerun without issues leaves no stale issue file behind.
    """
    tagged_rows = report.selectExpr(
        "*", "explode(if(is_issue, array('report', 'issues'), array('report'))) AS file"
    )
    sorted_rows = tagged_rows.drop("is_issue").sortWithinPartitions(
        "file", "delivery_id", "check_nr"
    )
    run_concurrently(
        outputs.spark,
        lambda: outputs.write_csv("validation", sorted_rows, split_by=["file"]),
        lambda: outputs.write_csv("verdicts", validation.summarize_report(report)),
    )


def validation_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's check results, including passed checks, in ten human-readable columns."""
    return _build_report(TableReader(spark, data_dir)).drop("is_issue")


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scorecard per market file: coverage, duplicates, outliers, issues by severity and pass/fail."""
    tables = TableReader(spark, data_dir)
    return validation.build_scorecard(
        tables.deliveries("market"),
        tables.read("market_rows"),
        tables.markets,
        tables.rules,
    )


def validation_followup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track findings across each source's redeliveries to show which are new, still open or resolved.

    Writes them to `followed_findings`, and each file's full list of unexpected countries to `unexpected_countries`.
    """
    tables = TableReader(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    files = tables.deliveries("market")
    findings = validation.get_distinct_findings(
        files, tables.read("market_rows"), tables.markets, tables.rules
    )
    findings = materialize(findings, "findings")
    tracked_findings, _ = run_concurrently(
        spark,
        lambda: outputs.write_table(
            "followed_findings", followup.track_findings(files, findings)
        ),
        lambda: outputs.write_table(
            "unexpected_countries", followup.unexpected_countries(findings)
        ),
    )
    return tracked_findings


def issue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors and warnings per check across all market files."""
    return validation.issue_rollup(_build_report(TableReader(spark, data_dir)))


def structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each market file's header, numeric types and row count."""
    tables = TableReader(spark, data_dir)
    return completeness.check_structure(
        tables.deliveries("market"),
        tables.read("market_rows"),
        tables.markets,
        tables.rules,
    )


def member_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or unexpected countries and indicators in each market file."""
    tables = TableReader(spark, data_dir)
    files = tables.deliveries("market")
    return completeness.find_code_mismatches(
        files, tables.read("market_rows"), tables.markets, tables.rules
    )


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's completeness per market file, distinguishing reported gaps from real nulls."""
    tables = TableReader(spark, data_dir)
    return completeness.indicator_coverage(
        tables.deliveries("market"), tables.read("market_rows"), tables.rules
    )


def missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (market, indicator) pairs that have no value in each market file, with the reason."""
    tables = TableReader(spark, data_dir)
    files = tables.deliveries("market")
    return completeness.missing_cells(
        files, tables.read("market_rows"), tables.markets, tables.rules
    )


def row_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split market rows into clean and quarantined sets, and return the quarantined rows with their flags.

    Writes `checked_rows/verdict=clean` and `checked_rows/verdict=quarantine` separately,
    because a single write partitioned by verdict would sort every row first.
    """
    flagged_rows = plausibility.flag_rows(
        TableReader(spark, data_dir).read("market_rows")
    )
    outputs = Outputs(spark, output_dir)

    def write_partition(verdict: str) -> DataFrame:
        rows = flagged_rows.filter(f"verdict = '{verdict}'").drop("verdict")
        return outputs.write_table(f"checked_rows/verdict={verdict}", rows)

    _, quarantined_rows = run_concurrently(
        spark, partial(write_partition, "clean"), partial(write_partition, "quarantine")
    )
    return quarantined_rows.select(
        "delivery_id",
        "line_no",
        "country_code",
        "indicator_code",
        "value_pct",
        *plausibility.ROW_FLAGS,
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each market file, and report whether their values conflict."""
    return plausibility.duplicate_keys(TableReader(spark, data_dir).read("market_rows"))


def consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the consistency rules between indicator pairs for every country in every file."""
    tables = TableReader(spark, data_dir)
    rows = tables.read("market_rows")
    return plausibility.check_consistency(
        rows.select("delivery_id").distinct(), rows, tables.rules
    ).drop("description")


def benchmark_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return benchmark outliers, ranked by largest deviation, for review against the source report."""
    return plausibility.benchmark_outliers(
        TableReader(spark, data_dir).read("market_rows")
    )


def _build_report(tables: TableReader) -> DataFrame:
    return validation.build_report(
        tables.deliveries("market"),
        tables.read("market_rows"),
        tables.markets,
        tables.rules,
    )
