"""Manually maintained reference data: expected markets, indicator rules and the data dictionary.

These tables do not grow with the data. They are collected with a size check and inlined into query
plans as literals, so that patterns compile once per task and no job needs a join to apply a rule.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from tallymill.functions.expressions import constant_rows
from tallymill.settings import MAX_CATALOGUE_ROWS


@dataclass(frozen=True)
class Market:
    """A country that every edition is expected to cover."""

    country_code: str
    country_name: str


@dataclass(frozen=True)
class Comparison:
    """A strict inequality `op` that must hold between a rule's indicator and the indicator `other_code`."""

    op: str
    other_code: str
    description: str | None = None


@dataclass(frozen=True)
class Rule:
    """The extraction and validation rule for one indicator.

    `patterns` are tried in order, first on the layout column `page_column`, then on the whole page;
    each has a single capture group for the number. The survey question was not asked in markets listed in
    `absent_in` or excluded by `only_in`; those cells get `override_note` instead of a value.
    `known_gaps` is the number of markets allowed to have no value.
    """

    indicator_code: str
    indicator_label: str
    respondent_type: str
    patterns: list[str]
    global_avg_pct: float | None = None
    page_column: int | None = None
    absent_in: list[str] | None = None
    only_in: list[str] | None = None
    override_note: str | None = None
    known_gaps: int = 0
    comparisons: tuple[Comparison, ...] = ()


@dataclass(frozen=True)
class ColumnRule:
    """The data dictionary entry for one store column."""

    table_name: str
    column_name: str
    column_no: int
    data_type: str
    is_nullable: bool = True
    is_unique: bool = False
    is_computed: bool = False
    refers_to: str | None = None
    allowed_values: list[str] | None = None
    input_table: str | None = None


def read_markets(df: DataFrame) -> list[Market]:
    """Return the expected markets, sorted by country code."""
    return [Market(**entry) for entry in _collect_entries(df, "country_code")]


def read_rules(df: DataFrame) -> list[Rule]:
    """Return the indicator rules, sorted by indicator code."""
    rules = []
    for entry in _collect_entries(df, "indicator_code"):
        entry["known_gaps"] = entry["known_gaps"] or 0
        entry["comparisons"] = tuple(
            Comparison(**comparison) for comparison in entry["comparisons"]
        )
        rules.append(Rule(**entry))
    return rules


def read_dictionary(df: DataFrame) -> list[ColumnRule]:
    """Return the data dictionary, sorted by table name and column position."""
    return [
        ColumnRule(**entry) for entry in _collect_entries(df, "table_name", "column_no")
    ]


def to_sql_array_literal(entries: Iterable[Market | Rule], schema_ddl: str) -> str:
    """Render catalogue entries as a SQL array literal of structs with the schema `schema_ddl`."""
    return constant_rows(map(asdict, entries), schema_ddl)


def _collect_entries(df: DataFrame, *sort_cols: str) -> list[dict]:
    max_rows = MAX_CATALOGUE_ROWS.value_in(df.sparkSession)
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"The catalogue keyed by {sort_cols[0]} has more than {max_rows} rows; see {MAX_CATALOGUE_ROWS.key}."
        )
    rows.sort(key=lambda row: [row[column] for column in sort_cols])
    return [row.asDict(recursive=True) for row in rows]
