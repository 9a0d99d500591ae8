"""Mix sources to target weights by entropy balancing.

Each document gets a sampling *rate*, its expected number of copies in the mix. Of all rates between 0
and `max_copies` that meet every source's target word count, entropy balancing (Hainmueller,
2012) selects those closest to 1 in relative entropy. The solution is an exponential tilt,

    rate = min(max_copies, exp(tilt * size)),

where a source's `tilt` is its constraint's Lagrange multiplier in the convex dual, found by Newton's method.
As a result, few rates move far from 1: long documents are the first to be upsampled or dropped. The rates are
then rounded to integer copy counts. Nothing that scales with the document or source count is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.expressions import named_columns, struct_of
from tallymill.llm.columns import wrap_rows, word_count
from tallymill.operators.ordered_groups import ROW_NUMBER, OrderedGroups
from tallymill.operators.skew import join_summary
from tallymill.workspace import materialize, materialize_result

# Above this many sources, their multipliers use a shuffle join instead of a broadcast join.
MAX_BROADCAST_SOURCES = 100_000

_MAX_NEWTON_STEPS = 100
_RELATIVE_TOLERANCE = 1e-6
_ROUNDING_BATCH_SIZE = 1000

# Wrapping the source in a struct makes the join key null-safe.
_STRATUM = struct_of("source")
_DOCUMENT = struct_of("doc_id", "source", size=word_count("text"))
_CONVERGED = f"abs(excess) <= greatest(0.01D, {_RELATIVE_TOLERANCE}D * target)"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` in `docs` a `weight` by repeating `cycle` over the sources in code point order, nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .select("source", *named_columns(corpus="0", unnamed="source IS NULL"))
    )
    ordering = OrderedGroups(("corpus",), ("unnamed", "source"))
    ranked = ordering.annotate(ordering.sliced(sources), place=ROW_NUMBER)
    weight = F.array(*(F.lit(float(value)) for value in cycle))[
        ((F.col("place") - 1) % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, share: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Compute the number of copies in the mix for each row of `docs` (`doc_id`, `source`, `text`).

    A budget of `share` times the total word count is split among sources by `weights` (`source`, `weight`).
    Each target is capped at `max_copies` times the source's size, and the excess is redistributed by weight.
    Returns `doc_id`, `size` (word count), `source_size`, `target`, `taken` (word count across all copies),
    `source`, `rate` and `copies`. The result is deterministic regardless of row order or partitioning.

    Null is treated as a separate source. Sources without a positive weight get no copies, and duplicate
    weight entries are summed. A null or empty text has size 0 and gets one copy if its source has a non-zero
    target. Rows with the same `doc_id`, source and size get the same copy count; other ties in size
    get the same rate and are rounded by hash. Texts are never truncated, whatever their length,
    so a source with a few very long texts may miss its target by up to one text. Other columns are
    ignored, and empty input returns no rows.
    """
    documents = materialize(docs.select(*named_columns(document=_DOCUMENT)), "sizes")
    planned = join_summary(
        documents,
        _compute_copy_counts(documents, weights, share, max_copies),
        ["document"],
        "inner",
    )
    return planned.selectExpr(
        "document.doc_id",
        "document.size",
        "source_size",
        "target",
        "copies * document.size AS taken",
        "document.source",
        "rate",
        "copies",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, share: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Resample `docs`, emitting each row, with all its columns, the number of times computed by `plan_mix`."""
    wrapped = wrap_rows(docs, document=_DOCUMENT)
    copy_counts = _compute_copy_counts(
        materialize(wrapped.select("document"), "sizes"), weights, share, max_copies
    )
    sampled = join_summary(
        wrapped,
        copy_counts.filter("copies > 0").select("document", "copies"),
        ["document"],
        "inner",
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _compute_copy_counts(
    documents: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute `source_size`, `target`, `rate` and `copies` for each distinct `document`."""
    if share < 0 or max_copies < 1:
        raise ValueError("share must be at least 0, and max_copies at least 1")
    doc_sizes = documents.select("document", "document.source", "document.size").select(
        "*", *named_columns(stratum=_STRATUM)
    )
    sources = materialize_result(
        documents.sparkSession,
        lambda: _solve_source_tilts(doc_sizes, weights, share, max_copies),
        "tilts",
    )
    distinct_docs = doc_sizes.groupBy("document", "stratum", "size").agg(
        *named_columns(words="sum(size)")
    )
    with_rates = _join_sources(distinct_docs, sources, sources.count()).select(
        "document",
        "source_size",
        "target",
        "words",
        *named_columns(
            source="document.source",
            rate=_sampling_rate(max_copies),
            draw="shiftrightunsigned(xxhash64(document, 'draw'), 11) / pow(2, 53)",
            lot=f"pmod(xxhash64(document), ceil(n_documents / {_ROUNDING_BATCH_SIZE}))",
        ),
    )
    return with_rates.groupBy("source", "lot").applyInArrow(
        _round_batch_rates, with_rates.withColumn("copies", F.lit(0)).schema
    )


def _solve_source_tilts(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target` and solve for the `tilt` that meets it.

    Documents with the same source and size share a rate, so the solver iterates over their counts. Sources
    are disjoint, so the dual's Hessian is diagonal and each source takes an independent Newton step. The
    rate cap flattens the dual, so a step that leaves the bracket around the root falls back to bisection.
    """
    counts = materialize(
        doc_sizes.groupBy("stratum", "size").agg(*named_columns(n="count(*)")),
        "size-counts",
    )
    max_tilt = f"ln({max_copies}) + 1"
    sources = _allocate_targets(counts, weights, share, max_copies).select(
        "*",
        *named_columns(
            tilt=f"if(target >= {max_copies} * source_size, {max_tilt}, 0D)",
            low="least(0D, ln(try_divide(target, source_size))) - 1",
            high=max_tilt,
        ),
    )
    n_sources = sources.count()
    state_columns = sources.columns
    for _ in range(_MAX_NEWTON_STEPS):
        with_rates = _join_sources(counts, sources, n_sources).select(
            "*", *named_columns(rate=_sampling_rate(max_copies))
        )
        derivatives = named_columns(
            excess=f"{_exact_sum('rate * n * size')} - target",
            curvature=_exact_sum(f"if(rate < {max_copies}, rate * n * size * size, 0)"),
        )
        with_derivatives = materialize(
            with_rates.groupBy(*state_columns).agg(*derivatives), "newton-step"
        )
        if with_derivatives.filter(f"NOT ({_CONVERGED})").isEmpty():
            return with_derivatives.select(
                "stratum", "source_size", "n_documents", "target", "tilt"
            )
        sources = _newton_step(with_derivatives).select(state_columns)
    raise ArithmeticError(f"The rates did not converge in {_MAX_NEWTON_STEPS} steps.")


def _newton_step(with_derivatives: DataFrame) -> DataFrame:
    bracketed = with_derivatives.withColumns(
        {
            "low": F.expr("if(excess < 0, tilt, low)"),
            "high": F.expr("if(excess > 0, tilt, high)"),
            "step": F.expr("tilt - try_divide(excess, curvature)"),
        }
    )
    next_tilt = f"CASE WHEN {_CONVERGED} THEN tilt WHEN step > low AND step < high THEN step ELSE (low + high) / 2 END"
    return bracketed.withColumn("tilt", F.expr(next_tilt))


def _allocate_targets(
    counts: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources absorb the remaining budget."""
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(*named_columns(stratum=_STRATUM))
        .agg(*named_columns(weight="double(sum(weight))"))
    )
    totals = counts.groupBy("stratum").agg(
        *named_columns(source_size="sum(n * size)", n_documents="sum(n)")
    )
    sources = materialize(
        totals.join(positive_weights, "stratum", "left").fillna({"weight": 0.0}),
        "sources",
    )

    capacity = f"{max_copies} * source_size"
    level = 0.0
    while True:
        is_capped = f"{capacity} <= {level!r}D * weight"
        remaining_budget = f"{float(share)!r}D * sum(source_size) - sum(if({is_capped}, {capacity}, 0))"
        (next_level,) = sources.selectExpr(
            f"try_divide({remaining_budget}, {_exact_sum(f'if({is_capped}, 0, weight)')})"
        ).first()
        if next_level is None or next_level <= level:
            return sources.select(
                "*",
                *named_columns(
                    target=f"least(double({capacity}), {level!r}D * weight)"
                ),
            ).drop("weight")
        level = next_level


def _join_sources(rows: DataFrame, sources: DataFrame, n_sources: int) -> DataFrame:
    return rows.join(
        F.broadcast(sources) if n_sources <= MAX_BROADCAST_SOURCES else sources,
        "stratum",
    )


def _sampling_rate(max_copies: int) -> str:
    return f"if(target = 0, 0D, least({max_copies}D, exp(tilt * size)))"


def _exact_sum(value: str) -> str:
    """Return SQL that sums `value` as a decimal, so the result does not depend on row order."""
    return f"double(sum(CAST({value} AS decimal(38, 12))))"


def _round_batch_rates(lot: pa.Table) -> pa.Table:
    """Round rates to copy counts for a bounded, random batch from one source, preserving its total word count.

    Each rate is rounded up with probability equal to its fractional part, adjusted for the accumulated error, unless
    only one direction keeps the total reachable. Long documents are rounded first so that short ones can offset the error.
    """
    lot = lot.sort_by([("words", "descending"), ("draw", "ascending")])
    word_counts = lot["words"].to_numpy()
    fractions, copies = np.modf(lot["rate"].to_numpy())
    remaining_budget = expected_remaining = float(fractions @ word_counts)
    remaining_words = int(word_counts.sum())
    for index, (size, fraction, draw) in enumerate(
        zip(word_counts.tolist(), fractions.tolist(), lot["draw"].to_pylist())
    ):
        remaining_words -= size
        expected_remaining -= fraction * size
        if fraction and size:
            error_if_up = max(size - remaining_budget, 0)
            error_if_down = max(remaining_budget - remaining_words, 0)
            if error_if_up < error_if_down or (
                error_if_up == error_if_down
                and draw * size < remaining_budget - expected_remaining
            ):
                copies[index] += 1
                remaining_budget -= size
    return lot.append_column(
        pa.field("copies", pa.int32(), nullable=False),
        pa.array(copies.astype(np.int32)),
    )
