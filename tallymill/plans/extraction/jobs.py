"""Extraction jobs, plus diagnostic reports on page layout and extraction patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.models import pattern_proposals
from tallymill.operators import (
    extraction,
    gates,
    global_figures,
    layout,
    page_markets,
    pattern_audit,
)
from tallymill.sources.outputs import Outputs
from tallymill.sources.tables import TableReader
from tallymill.workspace import materialize, run_concurrently

__all__ = [
    "market_extract",
    "global_extract",
    "page_column_text",
    "page_text_normalize",
    "page_market_lookup",
    "page_name_repairs",
    "extraction_provenance",
    "extraction_coverage",
    "pattern_usage",
    "ambiguous_matches",
    "unclaimed_percentages",
    "pattern_suggestions",
    "source_layout_profile",
    "column_border_calibration",
]


def market_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the long-format market-by-indicator table from report pages.

    Writes the table to `extracted_rows`, one sorted CSV per delivery under `market_files`, pages
    that match no market to `unknown_pages`, and the cell counts to `extraction_totals`.
    """
    tables = TableReader(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    unknown_pages = page_markets.find_unknown_market_pages(
        tables.read("report_pages"), tables.markets
    )
    extracted_rows, _ = run_concurrently(
        spark,
        lambda: outputs.write_table("extracted_rows", _run_extraction(tables)),
        lambda: outputs.write_table("unknown_pages", unknown_pages),
    )
    write_options = {
        "split_by": ["delivery_id"],
        "sort_by": ["country_name", "indicator_code"],
    }
    run_concurrently(
        spark,
        lambda: outputs.write_csv(
            "market_files", extracted_rows.drop("page_id"), **write_options
        ),
        lambda: outputs.write_csv(
            "extraction_totals", extraction.compute_totals(extracted_rows)
        ),
    )
    return extracted_rows


def global_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the manually entered global files whose codes are unique and whose values are all valid.

    Adds the year-on-year change. Writes `global_files`, `unsound_deliveries` (rejected deliveries
    with their failure reasons), `global_totals` (counts per theme) and `global_preview`.
    """
    outputs = Outputs(spark, output_dir)
    rows = TableReader(spark, data_dir).read("global_rows")
    check_results = materialize(gates.check_global_assertions(rows), "assertions")
    valid_rows = rows.join(
        check_results.filter("reason IS NULL"), "delivery_id", "left_semi"
    )
    published_rows = materialize(
        global_figures.with_change(valid_rows), "global-figures"
    )
    run_concurrently(
        spark,
        lambda: outputs.write_csv("global_files", published_rows),
        lambda: outputs.write_csv(
            "unsound_deliveries", check_results.filter("reason IS NOT NULL")
        ),
        lambda: outputs.write_csv(
            "global_totals", global_figures.count_by_theme(published_rows)
        ),
        lambda: outputs.write_csv(
            "global_preview", global_figures.preview(published_rows)
        ),
    )
    return published_rows


def page_column_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the text of each page's three print columns in reading order."""
    tables = TableReader(spark, data_dir)
    return layout.extract_column_texts(
        tables.read("report_pages"), tables.read("page_words")
    )


def page_text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make page text searchable by normalizing typographic quotes, dashes, split words and whitespace."""
    return layout.clean_page_texts(TableReader(spark, data_dir).read("report_pages"))


def page_market_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report's markets with zero, one or multiple pages, and the printed names that match no market."""
    tables = TableReader(spark, data_dir)
    return page_markets.check_market_pages(
        tables.deliveries("report"), tables.read("report_pages"), tables.markets
    )


def page_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely market for each misspelled country name that excludes pages from extraction."""
    tables = TableReader(spark, data_dir)
    return page_markets.suggest_name_corrections(
        tables.read("report_pages"), tables.markets
    )


def extraction_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each extracted value to its location, matching pattern and source text."""
    tables = TableReader(spark, data_dir)
    return extraction.trace_provenance(
        tables.read("report_pages"),
        tables.read("page_words"),
        tables.markets,
        tables.rules,
    )


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether values were extracted for all, some or no markets, per report and indicator."""
    tables = TableReader(spark, data_dir)
    return extraction.compute_coverage(
        tables.deliveries("report"),
        _run_extraction(tables),
        tables.markets,
        tables.rules,
    )


def pattern_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which patterns are selected, which are shadowed, and which conflict with the selected match."""
    tables = TableReader(spark, data_dir)
    return pattern_audit.pattern_usage(tables.read("report_pages"), tables.rules)


def ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely incorrect matches that capture an earlier percentage in the sentence or only a number's decimals."""
    tables = TableReader(spark, data_dir)
    return pattern_audit.ambiguous_matches(
        tables.read("report_pages"), tables.read("page_words"), tables.rules
    )


def unclaimed_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the percentage phrases that no rule matches, as candidates for new patterns."""
    tables = TableReader(spark, data_dir)
    return pattern_audit.count_unmatched_wordings(
        tables.read("page_words"), tables.rules
    )


def pattern_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an indicator and a pattern for each unmatched phrase that resembles a known indicator."""
    tables = TableReader(spark, data_dir)
    sentences = pattern_audit.extract_percentage_sentences(tables.read("page_words"))
    return pattern_proposals.propose_patterns(sentences, tables.rules)


def source_layout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether words fit the fixed column boundaries that extraction assumes, per source and column."""
    return layout.profile_layout(TableReader(spark, data_dir).read("page_words"))


def column_border_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate column boundaries per source, for reports that the fixed boundaries split incorrectly."""
    return layout.calibrate_boundaries(TableReader(spark, data_dir).read("page_words"))


def _run_extraction(tables: TableReader) -> DataFrame:
    pages = tables.read("report_pages")
    words = tables.read("page_words")
    return extraction.extract_indicators(pages, words, tables.markets, tables.rules)
