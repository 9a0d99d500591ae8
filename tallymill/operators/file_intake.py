"""Ingest hand-edited CSV files with arbitrary columns from their raw text.

Each row of `files` is one file: its `file_id`, the full `content`, and columns passed through to its lines. Parsing
is strict and runs in the JVM, so a malformed file is rejected entirely instead of being coerced into incorrect rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallymill.functions import csv_lines
from tallymill.functions.expressions import (
    prevent_inlining,
    named_columns,
    quoted,
    struct_of,
)
from tallymill.operators.skew import join_summary

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def split_files(files: DataFrame) -> DataFrame:
    """Return one row per record, with its 1-based `line_no`, its raw `cells` and the file's `header`.

    An unparseable file produces only line 1, with the failure `reason`.
    """
    reason_expr = """CASE WHEN content IS NULL THEN 'no content' WHEN records IS NULL THEN 'unclosed quote'
        WHEN size(records) = 0 THEN 'no record'
        WHEN exists(records, cells -> size(cells) > size(records[0])) THEN 'more fields than the header' END"""
    passthrough_columns = files.drop("content").columns
    return (
        files.select(
            "*",
            *named_columns(
                records=prevent_inlining(csv_lines.parse_records("content"))
            ),
        )
        .select(*passthrough_columns, "records", *named_columns(reason=reason_expr))
        .select(
            *passthrough_columns,
            "reason",
            *named_columns(records="if(reason IS NULL, records, NULL)"),
        )
        .select("*", *named_columns(header=prevent_inlining("records[0]")))
        .selectExpr(
            *passthrough_columns,
            "reason",
            "header",
            "posexplode_outer(records) AS (position, cells)",
        )
        .selectExpr("* EXCEPT (position)", "coalesce(position, 0) + 1 AS line_no")
    )


def cast_lines(lines: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Cast the output of `split_files` to the declared `field_types` and add each line's `outcome`.

    Each field is read from the first column with its name. Missing and empty fields are null, as are
    cells that cannot be parsed as their numeric type; `bad_numbers` maps those fields to their raw text.
    """
    raw_exprs = {
        name: f"nullif(get(cells, if(line_no > 1, int(array_position(header, {quoted(name)})) - 1, -1)), '')"
        for name in field_types
    }
    cast_exprs = {
        name: _PARSERS_BY_TYPE[data_type](f"texts.{name}")
        for name, data_type in field_types.items()
    }
    error_entries = (
        f"{quoted(name)}, if({name} IS NULL, texts.{name}, NULL)"
        for name in field_types
        if field_types[name] != "string"
    )
    outcome_expr = """CASE WHEN reason IS NOT NULL THEN 'unreadable' WHEN line_no = 1 THEN 'header'
        WHEN size(bad_numbers) > 0 THEN 'bad_number' ELSE 'read' END"""
    return (
        lines.select("*", *named_columns(texts=struct_of(**raw_exprs)))
        .select("*", *named_columns(**cast_exprs))
        .select(
            "*",
            *named_columns(
                bad_numbers=f"map_filter(map({', '.join(error_entries)}), (name, text) -> text IS NOT NULL)"
            ),
        )
        .select(
            *lines.drop("reason", "header", "cells").columns,
            *named_columns(
                outcome=outcome_expr, header="if(line_no = 1, header, NULL)"
            ),
            *field_types,
            "bad_numbers",
            "reason",
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count cells by kind and infer the `dtype` of each header column of each readable file from `split_files`.

    The type is 'text' if any cell is text or there are no data rows, 'integer' if all cells are integers, else 'float'.
    """
    cell = "coalesce(get(cells, position), '')"
    kind_expr = f"""CASE WHEN line_no = 1 THEN 'name' WHEN {cell} = '' THEN 'empty' WHEN {_parse_double(cell)} IS NULL THEN 'text'
        WHEN {cell} RLIKE '[.eE]' THEN 'float' ELSE 'integer' END"""
    dtype_expr = """CASE WHEN any(kind = 'text') OR count(*) = 1 THEN 'text'
        WHEN any(kind IN ('empty', 'float')) THEN 'float' ELSE 'integer' END"""
    return (
        lines.selectExpr(
            "file_id",
            "line_no",
            "cells",
            "posexplode(header) AS (position, column_name)",
        )
        .select("*", *named_columns(kind=kind_expr))
        .groupBy("file_id", *named_columns(column_no="position + 1"), "column_name")
        .agg(
            *named_columns(
                dtype=dtype_expr,
                n_empty="count_if(kind = 'empty')",
                n_numbers="count_if(kind IN ('integer', 'float'))",
                n_text="count_if(kind = 'text')",
                first_text_line="min(line_no) FILTER (WHERE kind = 'text')",
            )
        )
    )


def build_delivery_rows(
    typed_lines: DataFrame, field_types: Mapping[str, str]
) -> DataFrame:
    """Return the data rows from `cast_lines`, numbered consecutively within each delivery.

    `file_id` must be a struct of `delivery_id` and `name`. A delivery's files are ordered by name.
    """
    rows = typed_lines.filter("line_no > 1")
    offset_expr = "sum(count) OVER (PARTITION BY file_id.delivery_id ORDER BY file_id.name) - count"
    offsets = (
        rows.groupBy("file_id")
        .count()
        .select("file_id", *named_columns(lines_before=offset_expr))
    )
    key_columns = named_columns(
        delivery_id="file_id.delivery_id", line_no="int(lines_before + line_no - 1)"
    )
    return join_summary(rows, offsets, ["file_id"]).select(*key_columns, *field_types)


def merge_delivery_headers(column_types: DataFrame) -> DataFrame:
    """Merge the output of `infer_column_types` into one `header` per `delivery_id`, using each column's widest type."""
    dtype_expr = """CASE WHEN sum(n_text) > 0 OR sum(n_empty + n_numbers) = 0 THEN 'text'
        WHEN any(dtype = 'float') THEN 'float' ELSE 'integer' END"""
    return (
        column_types.groupBy(
            "file_id.delivery_id", *named_columns(name="nullif(column_name, '')")
        )
        .agg(*named_columns(column_no="min(column_no)", dtype=dtype_expr))
        .groupBy("delivery_id")
        .agg(
            *named_columns(
                header="sort_array(collect_list(struct(column_no, struct(name, dtype) AS column))).column"
            )
        )
    )


def _parse_double(cell: str) -> str:
    """Build a strict cast to double. Spark's cast alone would also accept '61d', 'NaN' and values that overflow."""
    cast_expr = f"try_cast({cell} AS double)"
    return f"if({cell} RLIKE {quoted(_DECIMAL_PATTERN)} AND abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"


def _parse_int(cell: str) -> str:
    return f"if({_parse_double(cell)} % 1 = 0, try_cast({_parse_double(cell)} AS int), NULL)"


_PARSERS_BY_TYPE = {"string": str, "double": _parse_double, "int": _parse_int}
