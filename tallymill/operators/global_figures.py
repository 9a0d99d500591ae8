"""Year-over-year changes, theme summaries and citation checks for manually entered global figures."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns, quoted, share_pct

PREVIEW_ROWS = 5

_CITED_PAGES_PATTERN = r"\Ap\.([0-9]{1,4}(?:/[0-9]{1,4})*+):"
_QUOTED_FIGURE_PATTERN = r"(?<![0-9])([0-9]++(?:\.[0-9]++)?)%"


def with_change(rows: DataFrame) -> DataFrame:
    """Add `change_pp`, the year-over-year change in percentage points, rounded half-even to two decimals."""
    return rows.select(
        "*", *named_columns(change_pp="bround(value_pct - year_prev_pct, 2)")
    )


def count_by_theme(rows: DataFrame) -> DataFrame:
    """Count all rows and rows with a prior-year value per file and theme, with a total for each file."""
    return (
        rows.groupingSets(
            [["delivery_id", "theme"], ["delivery_id"]], "delivery_id", "theme"
        )
        .agg(
            *named_columns(
                is_total="grouping(theme) = 1",
                n_rows="count(*)",
                n_with_previous="count(year_prev_pct)",
            )
        )
        .select("delivery_id", "is_total", "theme", "n_rows", "n_with_previous")
    )


def preview(rows: DataFrame) -> DataFrame:
    """Return the first `PREVIEW_ROWS` rows, ordered by delivery and line number."""
    return rows.orderBy("delivery_id", "line_no").limit(PREVIEW_ROWS)


def summarize_themes(rows: DataFrame) -> DataFrame:
    """Return the row count, share, rank, number of increases and decreases, and top mover per file and theme."""
    theme_stats = (
        rows.select("*", *named_columns(change="value_pct - year_prev_pct"))
        .groupBy("delivery_id", "theme")
        .agg(
            *named_columns(
                n_rows="count(*)",
                n_with_change="count(change)",
                n_up="count_if(change > 0)",
                n_down="count_if(change < 0)",
                mover="""min_by(struct(indicator_code, change), struct(-abs(change), line_no))
                    FILTER (WHERE change IS NOT NULL)""",
            )
        )
    )
    return theme_stats.select(
        "delivery_id",
        "theme",
        "n_rows",
        *named_columns(
            share_pct=share_pct(
                "n_rows", "sum(n_rows) OVER (PARTITION BY delivery_id)"
            ),
            theme_rank="rank() OVER (PARTITION BY delivery_id ORDER BY n_rows DESC)",
        ),
        "n_with_change",
        "n_up",
        "n_down",
        *named_columns(top_mover="mover.indicator_code", top_change_pp="mover.change"),
    )


def check_citations(rows: DataFrame) -> DataFrame:
    """Extract the pages cited in each row's note and check whether the quoted figures include the row's value."""
    cited_pages_expr = (
        f"regexp_extract(coalesce(notes, ''), {quoted(_CITED_PAGES_PATTERN)}, 1)"
    )
    figures_expr = f"CAST(regexp_extract_all(coalesce(notes, ''), {quoted(_QUOTED_FIGURE_PATTERN)}, 1) AS array<double>)"
    return rows.select("*", *named_columns(figures=figures_expr)).select(
        "delivery_id",
        "line_no",
        *named_columns(
            pages=f"CAST(regexp_extract_all({cited_pages_expr}, '[0-9]+', 0) AS array<int>)",
            n_figures="size(figures)",
            finding="""CASE WHEN value_pct IS NULL THEN 'no_value' WHEN size(figures) = 0 THEN 'no_figure'
                WHEN array_contains(figures, value_pct) THEN 'confirmed' ELSE 'contradicted' END""",
        ),
    )
