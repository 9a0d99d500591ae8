"""Find lines within k edits of an earlier line using a deletion-neighbourhood join.

Two strings within k edits become equal when up to k characters are deleted from each (Bocek et al.,
"Fast similarity search in large dictionaries", 2007). Each line emits these deletion variants as hashed
join keys, matches are verified by edit distance, and the earliest line is kept.

A line has about length^k variants, and almost none of them match anything. They are pruned in bulk with
no false negatives. A *pattern* represents all variants of a line whose deletions fall within a few *gaps*
(the `holes` column); the text around the gaps is hashed into its *context*. Variants can only match if
their contexts do. Each line starts as a single gap, the widest gap is split repeatedly, and a pattern is
dropped as soon as no other line shares its context. Variants are generated only for the remaining
patterns, whose gaps are a few characters wide.

Each gap has an edit budget (`edits`) and `extra` characters that the other line lacks. Its remaining
length is its `span`, which is the same for both lines and determines the split points.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations, product

from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns, quoted, struct_of
from tallymill.operators.bloom import BloomFilter
from tallymill.operators.skew import join_summary
from tallymill.workspace import materialize

_FINAL_SPAN = 3
_MAX_CELLS = 8
_SLOT_FIELDS = ("cell", "edits", "extra", "extra_before")

# Deleting anywhere in a run of one character gives the same variant, so only deletions at the run's end are needed.
_DELETES_INSIDE_A_RUN = "hole.extra = hole.edits AND NOT hole.ends_line AND replace(hole.core, left(hole.core, 1)) = ''"


def find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each distinct `line` within `max_edits` of one with a lower `place`. Rows may repeat."""
    span = "length(line) - extra"
    initial_gap = struct_of(
        span=span,
        at="0",
        ends_line="true",
        edits=str(max_edits),
        extra="extra",
        core="line",
    )
    patterns = lines.select(
        "*",
        *named_columns(extra=f"explode(sequence(0, least({max_edits}, length(line))))"),
    ).select(
        "place",
        *named_columns(context=f"xxhash64({span})", holes=f"array({initial_gap})"),
    )
    is_final = f"holes[0].span <= {_FINAL_SPAN}"
    final_patterns = [patterns.filter(is_final)]
    while not (pending := patterns.filter(f"NOT {is_final}")).isEmpty():
        refined = _filter_candidate_patterns(
            _split_widest_gap(pending, max_edits), max_edits
        )
        patterns = materialize(refined, "stencils").filter(
            f"NOT exists(holes, hole -> {_DELETES_INSIDE_A_RUN})"
        )
        final_patterns.append(patterns.filter(is_final))
    return _join_on_deletion_variants(
        reduce(DataFrame.unionByName, final_patterns), max_edits
    )


def _split_widest_gap(patterns: DataFrame, max_edits: int) -> DataFrame:
    """Split each pattern's first (widest) gap into cells, emitting one row per distribution of its edits over them."""
    n_cells = f"""if(hole.edits > 1, least(hole.edits + 1, hole.span),
        least({_MAX_CELLS}, int((hole.span - 1) div {_FINAL_SPAN}) + 1))"""
    splits = (
        patterns.select(
            "place",
            "context",
            *named_columns(hole="holes[0]", others=f"slice(holes, 2, {max_edits})"),
        )
        .select("*", *named_columns(n_cells=n_cells))
        .select(
            "*",
            *named_columns(
                cut=f"explode({_build_split_lookup(max_edits)}[hole.edits][hole.extra][n_cells])"
            ),
        )
    )
    gaps, context_parts, prev_stop = [], [], "0"
    for slot in (f"cut.slot_{index}" for index in range(max_edits)):
        low, high = (
            f"int(bigint(hole.span) * least({slot}.cell + {side}, n_cells) div n_cells)"
            for side in (0, 1)
        )
        start = f"({low} + {slot}.extra_before)"
        stop = f"({high} + {slot}.extra_before + {slot}.extra)"
        gap_fields = {
            "edits": f"{slot}.edits",
            "extra": f"{slot}.extra",
            "core": _gap_substring(start, stop),
        }
        ends_line = f"hole.ends_line AND {slot}.cell + 1 = n_cells"
        gaps.append(
            struct_of(
                span=f"{high} - {low}",
                at=f"hole.at + {low}",
                ends_line=ends_line,
                **gap_fields,
            )
        )
        context_parts += [
            f"{slot}.cell",
            f"{slot}.edits",
            _gap_substring(prev_stop, start),
        ]
        prev_stop = stop
    return splits.select(
        "place",
        *named_columns(
            context=f"xxhash64(context, {', '.join(context_parts)}, {_gap_substring(prev_stop, 'hole.span + hole.extra')})",
            holes=f"sort_array(concat(others, slice(array({', '.join(gaps)}), 1, cut.n_holes)), false)",
        ),
    )


def _gap_substring(start: str, stop: str) -> str:
    return f"substr(hole.core, {start} + 1, {stop} - {start})"


def _build_split_lookup(max_edits: int) -> str:
    """Build a SQL constant of `_enumerate_splits` results, indexed by edits, extra characters and cell count."""

    def list_splits_by_cell_count(edits: int, extra: int) -> list[list[dict]]:
        max_cells = _MAX_CELLS if edits == 1 else edits + 1
        return [
            list(_enumerate_splits(edits, extra, n_cells, max_edits))
            for n_cells in range(max_cells + 1)
        ]

    lookup = [
        [list_splits_by_cell_count(edits, extra) for extra in range(edits + 1)]
        for edits in range(max_edits + 1)
    ]
    slot_schema = f"struct<{', '.join(f'{field} int' for field in _SLOT_FIELDS)}>"
    split_schema = f"struct<n_holes int, {', '.join(f'slot_{index} {slot_schema}' for index in range(max_edits))}>"
    return f"from_json({quoted(json.dumps(lookup))}, 'array<array<array<array<{split_schema}>>>>')"


def _enumerate_splits(
    edits: int, extra: int, n_cells: int, n_slots: int
) -> Iterator[dict]:
    """Yield every distribution of `edits` and `extra` over the cells, padded at the end with empty slots."""
    for n_gaps in range(1, edits + 1):
        padding = [(n_cells, 0, 0, extra)] * (n_slots - n_gaps)
        for budgets in _combinations_with_sum(edits, [range(1, edits + 1)] * n_gaps):
            for extras in _combinations_with_sum(
                extra, [range(budget + 1) for budget in budgets]
            ):
                for cells in combinations(range(n_cells), n_gaps):
                    slots = enumerate(
                        [
                            *zip(cells, budgets, extras, accumulate(extras, initial=0)),
                            *padding,
                        ]
                    )
                    yield {"n_holes": n_gaps} | {
                        f"slot_{n}": dict(zip(_SLOT_FIELDS, slot)) for n, slot in slots
                    }


def _combinations_with_sum(
    total: int, choices: list[range]
) -> Iterator[tuple[int, ...]]:
    return (terms for terms in product(*choices) if sum(terms) == total)


def _filter_candidate_patterns(patterns: DataFrame, max_edits: int) -> DataFrame:
    """Keep the patterns whose context may contain a near-duplicate pair.

    Such a pair must differ in every gap; otherwise it would also match on a pattern with fewer gaps. Since each
    extra character costs one edit, one of the two lines uses at most half of a gap's budget on extra characters.
    """
    gaps = [f"get(holes, {index})" for index in range(max_edits)]
    column_exprs = {
        f"core_{n}": f"if({gap} IS NULL, NULL, xxhash64({gap}.core))"
        for n, gap in enumerate(gaps)
    }
    column_exprs |= {
        f"lean_{n}": f"2 * {gap}.extra <= {gap}.edits" for n, gap in enumerate(gaps)
    }
    predicates = (
        f"coalesce(min(core_{n}) != max(core_{n}) AND any(lean_{n}), true)"
        for n in range(max_edits)
    )
    return _filter_shared_keys(patterns, "context", *predicates, **column_exprs)


def _filter_shared_keys(
    rows: DataFrame, key: str, *predicates: str, **column_exprs: str
) -> DataFrame:
    """Keep rows whose `key` is shared by multiple lines and passes the aggregate `predicates` over `column_exprs`.

    For all other rows, only hashes are shuffled.
    """
    groups = rows.select(
        key, *named_columns(line="xxhash64(place)", **column_exprs)
    ).groupBy(key)
    shared_keys = (
        groups.agg(
            *named_columns(shared=" AND ".join(["min(line) != max(line)", *predicates]))
        )
        .filter("shared")
        .select(key)
    )
    return join_summary(
        BloomFilter.of_keys(shared_keys, key).narrow(rows, key),
        shared_keys,
        [key],
        "semi",
    )


def _join_on_deletion_variants(patterns: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each pattern whose gaps are within `max_edits` of an earlier one's in the same context.

    Patterns that produce a variant by deleting the same positions align identically with any other pattern.
    Only the earliest of them is compared against, which avoids a quadratic number of pairs for common variants.
    """
    initial_columns = named_columns(
        variant="array_join(holes.core, '')", last="0", deleted="xxhash64(holes.extra)"
    )
    variants = patterns.select(
        "context", "place", *named_columns(cores="holes.core"), *initial_columns
    )
    for _ in range(max_edits):
        # Position 0 means no deletion. Positions are non-decreasing, so each combination is generated once.
        positions = (
            "if(last <= length(variant), sequence(last, length(variant)), array())"
        )
        variants = variants.select(
            "*", *named_columns(position=f"explode({positions})")
        ).select(
            "context",
            "place",
            "cores",
            *named_columns(
                variant="if(position = 0, variant, overlay(variant PLACING '' FROM position FOR 1))",
                last="position",
                deleted="xxhash64(deleted, position)",
            ),
        )
    keyed = variants.select(
        "place", "cores", "deleted", *named_columns(key="xxhash64(context, variant)")
    )
    keyed = materialize(_filter_shared_keys(keyed, "key"), "variants")
    earliest = (
        keyed.groupBy("key", "deleted")
        .agg(*named_columns(first=f"min({struct_of('place', 'cores')})"))
        .drop("deleted")
    )
    distances = (
        f"coalesce(levenshtein(get(first.cores, {n}), get(cores, {n})), 0)"
        for n in range(max_edits)
    )
    is_near_duplicate = (
        f"first.place < place AND {' + '.join(distances)} <= {max_edits}"
    )
    return (
        join_summary(keyed, earliest, ["key"], "inner")
        .filter(is_near_duplicate)
        .select("place")
    )
