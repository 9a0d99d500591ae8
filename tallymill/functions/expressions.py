"""Helpers for writing column expressions as Spark SQL strings.

SQL strings keep long conditions readable, and building a plan from them takes one JVM call per
column instead of a dozen per operator, which matters with hundreds of patterns. Values from tables
must be escaped with `quoted` before interpolation.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build columns from SQL expressions, aliased by keyword: `agg(*named_columns(n="count(*)"))`."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def quoted(text: str) -> str:
    """Quote `text` as a SQL string literal. Dollar signs are escaped to prevent `${...}` variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def array_of(element_type: str, elements: Iterable[str]) -> str:
    """Build an array from the SQL expressions in `elements`, preserving its type even when empty."""
    return f"CAST(array({', '.join(elements)}) AS array<{element_type}>)"


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return array_of("string", map(quoted, values))


def struct_of(*columns: str, **expressions: str) -> str:
    """Build a struct of `columns` and named `expressions`. Structs compare field by field, so they work as sort keys."""
    fields = {column: column for column in columns} | expressions
    return "named_struct({})".format(
        ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
    )


def coalesce_of(expressions: Iterable[str]) -> str:
    """Return the first non-null value in `expressions` without evaluating the rest."""
    return f"coalesce({', '.join([*expressions, 'NULL'])})"


def is_in(value: str, allowed: Iterable[str]) -> str:
    """Check whether `value` is one of the `allowed` strings; false if `allowed` is empty."""
    literals = ", ".join(map(quoted, allowed))
    return f"({value} IN ({literals}))" if literals else "false"


def look_up(
    value: str, mapping: Mapping[str, str | int], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that maps the string `value` to its SQL expression in `mapping`."""
    cases = " ".join(
        f"WHEN {quoted(key)} THEN {result}" for key, result in mapping.items()
    )
    return f"CASE {value} {cases} ELSE {otherwise} END" if cases else otherwise


def prevent_inlining(expression: str) -> str:
    """Wrap an expensive `select` expression so the optimizer does not inline it into downstream filters."""
    return f"explode(array({expression}))"


def share_pct(part: str, total: str) -> str:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is zero."""
    return f"try_divide(100D * ({part}), {total})"


def constant_rows(records: Iterable[Mapping[str, Any]], schema: str) -> str:
    """Build a constant array of structs with the DDL `schema`, dropping keys that are not in the schema."""
    schema_tokens = set(schema.replace(",", " ").split())
    projected = [
        {key: value for key, value in record.items() if key in schema_tokens}
        for record in records
    ]
    array_type = f"array<struct<{schema}>>"
    return f"from_json({quoted(json.dumps(projected))}, {quoted(array_type)})"


def constant_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from `records`. Unlike `createDataFrame`, this starts no Python workers."""
    records = list(records)
    df = spark.range(0, 1, 1, 1).selectExpr(f"inline({constant_rows(records, schema)})")
    # limit(0) lets the optimizer eliminate joins and unions with an empty table.
    return df if records else df.limit(0)
