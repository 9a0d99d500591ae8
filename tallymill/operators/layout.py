"""Reconstruct print column text from word coordinates and validate the assumed page layout.

A market page has three columns. Reading across the page interleaves their lines and breaks up
sentences, so words are sorted into reading order within each column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns
from tallymill.functions.text import normalize_text
from tallymill.operators.ordered_groups import (
    OrderedGroups,
    group_sum,
    has_skewed_group,
    running_sum,
)
from tallymill.task_sizes import repartition_by_keys, repartition_by_group
from tallymill.workspace import materialize

# In points from the left edge. A word exactly on a boundary belongs to the column on its right.
COLUMN_BOUNDARIES = (480, 960)
COLUMN_NUMBERS = (1, 2, 3)
COLUMN_TEXTS = tuple(f"column_{k}" for k in COLUMN_NUMBERS)
COLUMN_NO = f"CASE WHEN x0 < {COLUMN_BOUNDARIES[0]} THEN 1 WHEN x0 < {COLUMN_BOUNDARIES[1]} THEN 2 ELSE 3 END"

# `top` is rounded to a multiple of this many points, so words with uneven baselines share a line.
LINE_HEIGHT = 5
# Width of the strip left of a boundary in which no word should start.
GUTTER_WIDTH = 30
# Maximum distance from the default position to search when calibrating a boundary.
MAX_BOUNDARY_SHIFT = 120

_WORDS_PER_CHUNK = 4096
_PAGES_PER_BATCH = 64


def build_page_columns(words: DataFrame) -> DataFrame:
    """Return one row per non-empty page, with `n_words_<k>` and normalised `column_<k>` text for each column.

    `collect_set` deduplicates words, and each group is limited to one page. A task that aggregates many pages
    sorts all of their words, so partitions are sized by word count.
    """
    positioned_word = f"struct(rint(top / {LINE_HEIGHT}) AS line, x0, seq, word)"
    sorted_word_exprs = {
        f"words_{k}": f"sort_array(collect_set(placed) FILTER (WHERE column_no = {k})).word"
        for k in COLUMN_NUMBERS
    }
    return (
        repartition_by_group(words, "page_id", position="seq")
        .select("page_id", *named_columns(column_no=COLUMN_NO, placed=positioned_word))
        .groupBy("page_id")
        .agg(*named_columns(**sorted_word_exprs))
        .select(
            "page_id",
            *named_columns(
                **{f"n_words_{k}": f"size(words_{k})" for k in COLUMN_NUMBERS}
            ),
            *named_columns(
                **{
                    f"column_{k}": normalize_text(f"array_join(words_{k}, ' ')")
                    for k in COLUMN_NUMBERS
                }
            ),
        )
    )


def with_print_columns(pages: DataFrame, words: DataFrame) -> DataFrame:
    """Left join `pages` to the output of `build_page_columns`. Pages without words get nulls."""
    # Force a sort-merge join: words compress so well that Spark would underestimate the size and broadcast.
    return pages.join(build_page_columns(words).hint("merge"), "page_id", "left")


def extract_column_texts(pages: DataFrame, words: DataFrame) -> DataFrame:
    """Unpivot the print columns into three rows per page, with '' and 0 for empty columns."""
    stack_args = ", ".join(
        f"{k}, coalesce(n_words_{k}, 0L), coalesce(column_{k}, '')"
        for k in COLUMN_NUMBERS
    )
    unpivot_expr = f"stack({len(COLUMN_NUMBERS)}, {stack_args}) AS (column_no, n_words, column_text)"
    return with_print_columns(pages, words).selectExpr("page_id", unpivot_expr)


def clean_page_texts(pages: DataFrame) -> DataFrame:
    """Return each page's normalised text and its length."""
    return pages.select(
        "page_id", *named_columns(clean_text=normalize_text("page_text"))
    ).selectExpr("*", "length(clean_text) AS n_chars")


def profile_layout(words: DataFrame) -> DataFrame:
    """Profile word start positions per source and column, including the number that fall in a gutter.

    The exact median is computed from running totals over a histogram of positions. The histogram is
    range-partitioned if a source has too many distinct positions for one task.
    """
    group_keys = ("source_code", "column_no")
    histogram = materialize(
        _deduplicate_words(words)
        .groupBy("source_code", *named_columns(column_no=COLUMN_NO), "x0")
        .count(),
        "positions",
    )
    in_gutter = " OR ".join(
        f"(x0 >= {boundary - GUTTER_WIDTH} AND x0 < {boundary})"
        for boundary in COLUMN_BOUNDARIES
    )
    position_window = OrderedGroups(group_keys, ("x0",))
    histogram = position_window.sliced(
        histogram, when=has_skewed_group(histogram, *group_keys)
    )
    median_low, median_high = (
        f"min(x0) FILTER (WHERE 2 * n_so_far {op} n_all)" for op in (">=", ">")
    )
    column_stats = (
        position_window.annotate(
            histogram, n_so_far=running_sum("count"), n_all=group_sum("count")
        )
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                n_words="sum(count)",
                median_x0=f"({median_low} + {median_high}) / 2",
                left_margin="min_by(x0, struct(-count, x0))",
                n_near_border=f"sum(if({in_gutter}, count, 0))",
            )
        )
    )
    page_counts = words.groupBy("source_code", *named_columns(column_no=COLUMN_NO)).agg(
        *named_columns(n_pages="count(DISTINCT page_id)")
    )
    return column_stats.join(page_counts, list(group_keys)).select(
        *group_keys, "n_words", "n_pages", "median_x0", "left_margin", "n_near_border"
    )


def calibrate_boundaries(words: DataFrame) -> DataFrame:
    """Find each source's two integer boundaries with the fewest gutter words, and count reassigned words.

    Only the cumulative word count left of each integer position is needed, so each source is aggregated
    to about 750 rows before windowing. Ties go to the boundary closest to its default position.
    """
    min_point = COLUMN_BOUNDARIES[0] - MAX_BOUNDARY_SHIFT - GUTTER_WIDTH
    max_point = COLUMN_BOUNDARIES[-1] + MAX_BOUNDARY_SHIFT
    next_point = (
        f"CAST(floor(least(greatest(x0, {min_point - 1}), {max_point})) + 1 AS int)"
    )
    histogram = (
        _deduplicate_words(words)
        .groupBy("source_code", *named_columns(point=next_point))
        .agg(*named_columns(n="count(*)"))
    )
    sources = materialize(words.select("source_code").distinct(), "sources")
    n_points = sources.count() * (max_point - min_point + 1)
    point_grid = repartition_by_keys(sources, "source_code", n_rows=n_points).select(
        "source_code",
        *named_columns(point=f"explode(sequence({min_point}, {max_point}))", n="0"),
    )
    window_spec = "PARTITION BY source_code ORDER BY point"
    point_counts = (
        repartition_by_keys(
            histogram.unionByName(point_grid), "source_code", n_rows=n_points
        )
        .groupBy("source_code", "point")
        .agg(*named_columns(n="sum(n)"))
        .select(
            "*",
            *named_columns(
                n_left=f"sum(n) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
            ),
        )
        .select(
            "*",
            *named_columns(
                n_gutter=f"n_left - lag(n_left, {GUTTER_WIDTH}) OVER ({window_spec})"
            ),
        )
    )
    boundary_exprs, moved_count_exprs = {}, []
    for boundary_no, default_point in enumerate(COLUMN_BOUNDARIES, 1):
        shift = f"abs(point - {default_point})"
        best_candidate = f"(min(struct(n_gutter, {shift}, point, n_left)) FILTER (WHERE {shift} <= {MAX_BOUNDARY_SHIFT}))"
        boundary_exprs[f"border_{boundary_no}"] = f"{best_candidate}.point"
        moved_count_exprs.append(
            f"abs({best_candidate}.n_left - max(n_left) FILTER (WHERE point = {default_point}))"
        )
    return point_counts.groupBy("source_code").agg(
        *named_columns(
            **boundary_exprs, n_words="sum(n)", n_moved=" + ".join(moved_count_exprs)
        )
    )


def _deduplicate_words(words: DataFrame) -> DataFrame:
    """Return `source_code` and `x0` for each deduplicated word, shuffling each chunk of words as one row.

    Chunks are exploded in partitions sized by word count. Adjacent pages are co-located because they share positions.
    """
    chunks = words.groupBy(
        "source_code", "page_id", *named_columns(run_no=f"seq DIV {_WORDS_PER_CHUNK}")
    ).agg(
        *named_columns(
            starts="collect_set(struct(seq, x0)).x0",
            lot=f"page_id DIV {_PAGES_PER_BATCH}",
        )
    )
    repartitioned = repartition_by_keys(
        chunks, "source_code", "lot", "run_no", n_rows=words.count()
    )
    return repartitioned.selectExpr("source_code", "explode(starts) AS x0")
