"""Transform delivered rows to match the store's table schemas, including derived columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.expressions import named_columns
from tallymill.functions.percentages import to_stored_decimal
from tallymill.sources.store import StoreTable
from tallymill.sources.store_tables import GENERATIONS, GLOBALS, INDICATORS, SECTORS


def with_deviation(rows: DataFrame) -> DataFrame:
    """Add `deviation_pp` to market rows whose percentages already use the store's decimal type."""
    return rows.select(
        "*",
        *named_columns(deviation_pp=to_stored_decimal("value_pct - global_avg_pct")),
    )


def _to_indicator_rows(rows: DataFrame) -> DataFrame:
    rounded = _round_percentages(rows, "value_pct", "global_avg_pct")
    return with_deviation(rounded).select(
        "*", *named_columns(loaded_at="current_timestamp()")
    )


def _to_global_rows(rows: DataFrame) -> DataFrame:
    rounded = _round_percentages(rows, "value_pct", "year_prev_pct")
    return rounded.select(
        "*", *named_columns(change_pp=to_stored_decimal("value_pct - year_prev_pct"))
    )


def _round_percentages(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.withColumns(
        {column: F.expr(to_stored_decimal(column)) for column in columns}
    )


STORE_TRANSFORMS: dict[StoreTable, Callable[[DataFrame], DataFrame]] = {
    INDICATORS: _to_indicator_rows,
    GLOBALS: _to_global_rows,
    GENERATIONS: lambda rows: rows.withColumnRenamed("segment", "generation"),
    SECTORS: lambda rows: rows.withColumnRenamed("segment", "sector"),
}
