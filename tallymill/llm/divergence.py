"""Exact chi-square divergences between the term distributions of sources within a language.

A term's contribution to the divergence of two sources depends only on its count (*level*) in each. A pair
therefore needs only its contingency table: the number of terms at each pair of levels. Given an indicator
matrix with a row per term and a column per (source, level), its Gram matrix contains all of these tables.

The product is computed in tiles, each covering one block of a language's terms and two panels of its sources,
so no task processes an entire language or source. Each tile computes partial divergences, which are then summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns
from tallymill.llm.terms import count_terms
from tallymill.operators.skew import join_summary
from tallymill.workspace import materialize

# Probabilities are fixed-point integers in units of 1e-9.
SCALE = 10**9

_GROUP = ["lang", "source"]
_TILE = ["lang", "block", "low_panel", "high_panel"]
_MAX_PRODUCT_COLUMNS = 512


@dataclass(frozen=True)
class Tiling:
    """Approximate number of terms per block and sources per panel. Affects performance only, not results."""

    block_terms: int = 8192
    panel_sources: int = 32

    def __post_init__(self) -> None:
        # Matrix products use float32, which represents integers exactly up to 2 ** 24.
        if not 1 <= self.block_terms <= 1 << 20 or self.panel_sources < 1:
            raise ValueError(
                "block_terms must be from 1 to 2 ** 20, and panel_sources at least 1"
            )


def audit_sources(
    docs_df: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Rank divergent sources and overrepresented terms per `lang` and `source`, as `part`, `item`, `value` and `rank`.

    A language's vocabulary is the V terms found in at least `min_documents` of its documents. For a source
    or language with N occurrences of those terms, a term's smoothed probability is
    1 + floor(`SCALE` * (count + 1) / (N + V)). Given source probability p and reference probability q,
    its chi-square contribution is floor((p - q)^2 / q). `part` is one of:

    - 'pair': each other source in the language as the reference, with contributions summed over the vocabulary.
    - 'term': the `top_terms` largest contributors against the whole language, among the source's terms with p > q.

    Ranks start at 1, ordered by descending value and then ascending item. A null text, language or source
    is treated as empty. A source with no terms still gets pair rows, which are 0 if the vocabulary is empty.
    Texts are not truncated, and duplicate rows count as separate documents. Other columns are ignored,
    and empty input returns no rows.
    """
    docs_df = docs_df.select(
        *named_columns(lang="coalesce(lang, '')", source="coalesce(source, '')"), "text"
    )
    counts = materialize(_count_vocabulary_terms(docs_df, min_documents), "term-counts")
    totals_df = materialize(
        _compute_source_totals(docs_df, counts, tiling), "term-totals"
    )
    cells = join_summary(counts, totals_df, _GROUP, "inner")
    top_terms_df = _rank_items(_find_overrepresented_terms(cells), "term").filter(
        f"rank <= {top_terms}"
    )
    return _rank_items(_compute_pairwise_divergences(cells, totals_df), "pair").union(
        top_terms_df
    )


def _count_vocabulary_terms(docs_df: DataFrame, min_documents: int) -> DataFrame:
    """Count each vocabulary term per source that contains it (`n`) and per language (`n_in_language`)."""
    term_window = "OVER (PARTITION BY lang, term)"
    window_cols = named_columns(
        n_in_language=f"sum(n) {term_window}",
        is_kept=f"sum(n_documents) {term_window} >= {min_documents}",
        is_first=f"source = min(source) {term_window}",
    )
    return (
        count_terms(docs_df, _GROUP)
        .select("*", *window_cols)
        .filter("is_kept")
        .drop("is_kept", "n_documents")
    )


def _compute_source_totals(
    docs_df: DataFrame, counts: DataFrame, tiling: Tiling
) -> DataFrame:
    """Compute the source and language denominators (N + V) and the tiling layout for each (language, source)."""
    lang_window = "OVER (PARTITION BY lang)"
    return (
        counts.select(*_GROUP, "n", "is_first")
        .union(docs_df.selectExpr(*_GROUP, "0L", "false"))
        .groupBy(*_GROUP)
        .agg(*named_columns(n="sum(n)", n_first="count_if(is_first)"))
        .select("*", *named_columns(n_terms=f"sum(n_first) {lang_window}"))
        .select(
            *_GROUP,
            "n_terms",
            *named_columns(
                total="n + n_terms",
                language_total=f"sum(n) {lang_window} + n_terms",
                n_blocks=f"n_terms div {tiling.block_terms} + 1",
                n_panels=f"(count(*) {lang_window} - 1) div {tiling.panel_sources} + 1",
                panel=f"(row_number() OVER (PARTITION BY lang ORDER BY source) - 1) div {tiling.panel_sources}",
            ),
        )
    )


def _find_overrepresented_terms(cells: DataFrame) -> DataFrame:
    def prob_expr(count_col: str, total_col: str) -> str:
        return f"1 + {SCALE}BD * ({count_col} + 1) div {total_col}"

    probs_df = cells.select(
        *_GROUP,
        "term",
        *named_columns(
            p=prob_expr("n", "total"), q=prob_expr("n_in_language", "language_total")
        ),
    )
    return probs_df.filter("p > q").select(
        *_GROUP, *named_columns(item="term", value="(p - q) * (p - q) div q")
    )


def _compute_pairwise_divergences(cells: DataFrame, totals_df: DataFrame) -> DataFrame:
    def assign_tiles(df: DataFrame, block_expr: str, *columns: str) -> DataFrame:
        exploded_df = df.select("*", *named_columns(block=block_expr)).select(
            "*", *named_columns(other="explode(sequence(0, n_panels - 1))")
        )
        panel_cols = named_columns(
            low_panel="least(panel, other)", high_panel="greatest(panel, other)"
        )
        return exploded_df.select(
            *named_columns(lang="lang", source="source"), "block", *panel_cols, *columns
        )

    entries_df = assign_tiles(cells, "pmod(xxhash64(term), n_blocks)", "term", "n")
    sources_df = assign_tiles(
        totals_df, "explode(sequence(0, n_blocks - 1))", "panel", "total", "n_terms"
    )
    tiles = entries_df.groupBy(*_TILE).cogroup(sources_df.groupBy(*_TILE))
    partials_df = tiles.applyInArrow(
        _compute_tile_divergence, "lang string, source string, item string, value long"
    )
    return partials_df.groupBy(*_GROUP, "item").agg(*named_columns(value="sum(value)"))


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)"
    )
    return items.select(
        *_GROUP,
        *named_columns(part=f"'{part}'"),
        "item",
        "value",
        *named_columns(rank=rank_expr),
    )


def _compute_tile_divergence(entries: pa.Table, sources: pa.Table) -> pa.Table:
    """Compute one tile's contribution to the divergence of each of its source pairs.

    The first block adds a baseline that treats all V terms as absent from both sources, and each block
    corrects the baseline for its own terms. Terms absent from both panels therefore need no rows.
    """
    names = sources["source"].combine_chunks()
    totals = sources["total"].to_numpy()
    panels = sources["panel"].to_numpy()
    terms = entries["term"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(terms.dictionary), len(names)), np.int64)
    counts[
        terms.indices.to_numpy(), pc.index_in(entries["source"], names).to_numpy()
    ] = entries["n"].to_numpy()

    zero_count_probs = _scaled_probabilities(np.zeros(len(names), np.int64), totals)
    n_baseline_terms = (
        sources["n_terms"][0].as_py() if sources["block"][0].as_py() == 0 else 0
    )
    divergences = (n_baseline_terms - len(counts)) * _chi_squared_term(
        zero_count_probs[:, None], zero_count_probs
    )
    # Sort terms by frequency so that each chunk has few distinct levels.
    for source_ids, levels, joint in build_contingency_tables(
        counts[np.argsort(counts.max(axis=1))]
    ):
        probs, (i, j) = _scaled_probabilities(levels, totals[source_ids]), np.nonzero(
            joint
        )
        np.add.at(
            divergences,
            (source_ids[i], source_ids[j]),
            joint[i, j] * _chi_squared_term(probs[i], probs[j]),
        )

    is_single_panel = panels.min() == panels.max()
    i, j = np.nonzero(
        ~np.eye(len(names), dtype=bool)
        if is_single_panel
        else panels[:, None] != panels
    )
    pairs = {
        "lang": sources["lang"].take(i),
        "source": names.take(i),
        "item": names.take(j),
    }
    return pa.table(pairs | {"value": divergences[i, j]})


def build_contingency_tables(
    counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Build contingency tables from chunks of rows of the term-by-source matrix `counts`.

    For each chunk, yields the source index and level of every indicator column, and their Gram matrix.
    """
    n_sources = counts.shape[1]
    column_keys, column_indices = np.unique(
        counts * n_sources + np.arange(n_sources), return_inverse=True
    )
    if len(column_keys) > _MAX_PRODUCT_COLUMNS and len(counts) > 1:
        for half in np.array_split(counts, 2):
            yield from build_contingency_tables(half)
        return
    indicators = np.zeros((len(counts), len(column_keys)), np.float32)
    np.put_along_axis(indicators, column_indices.reshape(counts.shape), 1, axis=1)
    yield column_keys % n_sources, column_keys // n_sources, (
        indicators.T @ indicators
    ).astype(np.int64)


def _scaled_probabilities(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute smoothed fixed-point probabilities with Python integers, since count * `SCALE` may overflow int64."""
    return (
        1 + SCALE * (counts.astype(object) + 1) // np.maximum(totals, 1).astype(object)
    ).astype(np.int64)


def _chi_squared_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q
