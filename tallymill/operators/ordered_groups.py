"""Skew-tolerant window functions: running totals, group totals, lag and lead.

A window sorts each group in a single task, which fails when one file or source holds a third of all
rows. Skewed input is first range-partitioned into *slices* of roughly equal size. Each slice is
windowed independently, then adjusted using one-row summaries of the group's other slices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.expressions import named_columns, struct_of
from tallymill.settings import HOT_GROUP_ROWS
from tallymill.workspace import materialize

_SLICE_COLUMN = "slice_no"


def has_skewed_group(rows: DataFrame, *keys: str) -> bool:
    """Return whether any group exceeds the row limit for a window partition. Uses map-side aggregation."""
    max_rows = HOT_GROUP_ROWS.value_in(rows.sparkSession)
    return not rows.groupBy(*keys).count().filter(f"count > {max_rows}").isEmpty()


@dataclass(frozen=True)
class _Sum:
    value: str
    up_to: str

    def of_slice(self, _sort_key: str) -> str:
        return f"sum({self.value})"

    def from_other_slices(self, summary: str, window_spec: str) -> str:
        return f"{self._over(summary, window_spec)} - {summary}"

    def of_row(self, window_spec: str, cross_slice_expr: str) -> str:
        return (
            f"{self._over(self.value, window_spec)} + coalesce({cross_slice_expr}, 0)"
        )

    def _over(self, value: str, window_spec: str) -> str:
        return f"sum({value}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {self.up_to})"


@dataclass(frozen=True)
class _Neighbour:
    value: str
    shift: str
    pick_edge: str

    def of_slice(self, sort_key: str) -> str:
        return f"{self.pick_edge}({self.value}, {sort_key})"

    def from_other_slices(self, summary: str, window_spec: str) -> str:
        return f"{self.shift}({summary}) OVER ({window_spec})"

    def of_row(self, window_spec: str, cross_slice_expr: str) -> str:
        return f"{self.shift}({self.value}, 1, {cross_slice_expr}) OVER ({window_spec})"


# A window calculation in three stages: summarise each slice, derive the contribution of the other
# slices from their summaries, then compute each row's value within its slice using that contribution.
Measure = _Sum | _Neighbour


def running_sum(value: str) -> Measure:
    """Return a measure that sums the non-null SQL expression `value` up to and including the current row."""
    return _Sum(value, "CURRENT ROW")


def group_sum(value: str) -> Measure:
    """Return a measure that sums the non-null SQL expression `value` over the whole group."""
    return _Sum(value, "UNBOUNDED FOLLOWING")


def lag(value: str) -> Measure:
    """Return a measure for the SQL expression `value` in the previous row; null for a group's first row."""
    return _Neighbour(value, "lag", "max_by")


def lead(value: str) -> Measure:
    """Return a measure for the SQL expression `value` in the next row; null for a group's last row."""
    return _Neighbour(value, "lead", "min_by")


ROW_NUMBER = running_sum("1")


@dataclass(frozen=True)
class OrderedGroups:
    """A window partitioned by non-null `keys` and sorted ascending by `order`, which must be unique per group."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def sliced(self, rows: DataFrame, when: bool = True) -> DataFrame:
        """Range-partition `rows` into slices if `when` is true. Slices remain valid after filtering."""
        if not when:
            return rows
        repartitioned = rows.repartitionByRange(*self.keys, *self.order)
        return materialize(
            repartitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()), "slices"
        )

    def annotate(self, rows: DataFrame, **measures: Measure) -> DataFrame:
        """Add one column per measure to `rows`. Accepts both sliced and unsliced input."""
        partition_keys, cross_slice_exprs = list(self.keys), dict.fromkeys(
            measures, "NULL"
        )
        if _SLICE_COLUMN in rows.columns:
            partition_keys, cross_slice_exprs = [*partition_keys, _SLICE_COLUMN], {
                name: f"outside.{name}" for name in measures
            }
            # Safe to broadcast: only one group can span each slice boundary, so there are at most two rows per slice.
            rows = rows.join(
                F.broadcast(self._outside_slices(rows, measures)),
                partition_keys,
                "left",
            )
        window_spec = (
            f"PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(self.order)}"
        )
        measure_exprs = {
            name: measure.of_row(window_spec, cross_slice_exprs[name])
            for name, measure in measures.items()
        }
        return rows.select("*", *named_columns(**measure_exprs)).drop("outside")

    def _outside_slices(
        self, rows: DataFrame, measures: dict[str, Measure]
    ) -> DataFrame:
        """Compute the contribution of the other slices to each slice of a multi-slice group."""
        sort_key = struct_of(*self.order)
        partition_clause = f"PARTITION BY {', '.join(self.keys)}"
        summary_exprs = {
            name: measure.of_slice(sort_key) for name, measure in measures.items()
        }
        cross_slice_exprs = {
            name: m.from_other_slices(
                name, f"{partition_clause} ORDER BY {_SLICE_COLUMN}"
            )
            for name, m in measures.items()
        }
        return (
            rows.groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*named_columns(**summary_exprs))
            .select(
                *self.keys,
                _SLICE_COLUMN,
                *named_columns(
                    **cross_slice_exprs, n_slices=f"count(*) OVER ({partition_clause})"
                ),
            )
            .filter("n_slices > 1")
            .select(*self.keys, _SLICE_COLUMN, F.struct(*measures).alias("outside"))
        )
