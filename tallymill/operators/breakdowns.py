"""Parse and validate manually entered CSV breakdowns of indicators by generation or sector.

The line format is `segment,age_range,indicator_code,indicator_label,value_pct`, where the segment is the
generation or the sector; sector lines have no age range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions import csv_lines
from tallymill.functions.expressions import (
    prevent_inlining,
    is_in,
    named_columns,
    quoted,
)
from tallymill.functions.percentages import to_stored_decimal
from tallymill.operators.deliveries import get_latest_deliveries
from tallymill.operators.skew import with_first_line

KINDS = ("generation", "sector")
GENERATION_NAMES = ("Gen Z", "Millennials", "Gen X", "Baby Boomers")

_IS_DATA_LINE = "line_no > 1 AND line_text != ''"

_TEXT_FIELDS = {
    "segment": "get(cells, 0)",
    "age_range": "if(layout = 'generation', cells[1], NULL)",
    "indicator_code": "try_element_at(cells, -3)",
    "indicator_label": "try_element_at(cells, -2)",
}

# Matches a plain decimal from 0 to 100. Validating the text keeps larger values from rounding into range.
_PERCENTAGE_PATTERN = r"\A0*(?:100(?:\.0+)?|[0-9]{1,2}(?:\.[0-9]+)?)\z"


def validate_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every data line with its fields, `line_text` and `outcome`: 'accepted' or its first validation error.

    Lines are validated against their detected layout before it is compared with the file's kind, so
    a large file stays distributed across all tasks during duplicate detection.
    """
    dedup_key = ("delivery_id", "layout", "segment", "indicator_code")
    outcome = """CASE WHEN NOT layout <=> kind THEN 'malformed' WHEN fault IS NOT NULL THEN fault
        WHEN line_no > first_line THEN 'repeated' ELSE 'accepted' END"""
    return (
        with_first_line(_parse_lines(lines), dedup_key, among="fault IS NULL")
        .join(files.select("delivery_id", "kind"), "delivery_id")
        .select(
            "delivery_id",
            "line_no",
            "kind",
            *named_columns(
                **{name: f"if(layout = kind, {name}, NULL)" for name in _TEXT_FIELDS}
            ),
            *named_columns(
                value_pct=f"if({outcome} = 'accepted', value_pct, NULL)",
                outcome=outcome,
            ),
            "line_text",
        )
    )


def compute_segment_spread(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the highest and lowest segments and their spread per source, kind and indicator in the latest files."""
    indicator_key = ["source_code", "kind", "indicator_code"]
    return (
        _parse_lines(
            lines.join(
                get_latest_deliveries(files, "source_code", "kind"), "delivery_id"
            )
        )
        .filter("layout = kind AND fault IS NULL")
        .groupBy(*indicator_key, "segment")
        .agg(*named_columns(value="min_by(value_pct, line_no)"))
        .filter("value IS NOT NULL")
        .groupBy(*indicator_key)
        .agg(
            *named_columns(
                n_segments="count(*)",
                high_segment="min_by(segment, struct(-value, segment))",
                high_pct="max(value)",
                low_segment="min_by(segment, struct(value, segment))",
                low_pct="min(value)",
                spread_pp=to_stored_decimal("max(value) - min(value)"),
            )
        )
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into fields, adding the detected `layout` and the first validation error as `fault`."""
    value_text = "trim(try_element_at(cells, -1))"
    validation_error = f"""CASE WHEN segment IS NULL OR indicator_code IS NULL THEN 'missing_key'
        WHEN layout = 'generation' AND NOT {is_in("segment", GENERATION_NAMES)} THEN 'unknown_generation'
        WHEN {value_text} NOT RLIKE {quoted(_PERCENTAGE_PATTERN)} THEN 'bad_value' END"""
    return (
        lines.filter(_IS_DATA_LINE)
        .select(
            "*",
            *named_columns(cells=prevent_inlining(csv_lines.parse_fields("line_text"))),
        )
        .select(
            "*",
            *named_columns(
                layout="CASE array_size(cells) WHEN 5 THEN 'generation' WHEN 4 THEN 'sector' END"
            ),
        )
        .select("*", *named_columns(**_TEXT_FIELDS))
        .select("*", *named_columns(fault=validation_error))
        .select(
            "*",
            *named_columns(
                value_pct=f"if(fault IS NULL, {to_stored_decimal(value_text)}, NULL)"
            ),
        )
        .drop("cells")
    )
