"""Parse the body of each ingested API response once.

The JVM parses the bodies in a single scan. The few that fail to parse but look like complete JSON are
flagged in that scan, and only those are retried with a Python fallback parser, which does not have the
JVM's limits. If there are none, no Python UDF runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions import json_texts, json_values
from tallymill.functions.expressions import named_columns, struct_of
from tallymill.operators.bloom import BloomFilter
from tallymill.workspace import materialize

IS_SUCCESSFUL = "status_code = 200"

_RESPONSE_KEY = "xxhash64(response_id)"


def parse_bodies(
    responses: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    json_expr: str = "body",
) -> DataFrame:
    """Parse the response bodies and apply `transform`. Its output is materialized once, so it should have few columns.

    `transform` receives the responses with `is_json` and either `parsed` (`json_values.parse_whole` of the SQL
    expression `json_expr`) or `reread` (`json_texts.parse_json_fallback` of the body). It may explode and
    aggregate, but must keep the `refused` column, and one row for each response where that is not null.
    """
    is_complete = json_values.is_complete_json("parsed")
    # Use a nested `if` to short-circuit: Spark would evaluate the operands of a plain AND for every body.
    retry_payload = f"if({json_values.looks_like_complete_json('body')}, {struct_of(*responses.columns)}, NULL)"
    first_pass = responses.select(
        "*",
        *named_columns(
            parsed=f"if({IS_SUCCESSFUL}, {json_values.parse_whole(json_expr)}, NULL)"
        ),
    )
    status_columns = named_columns(
        is_json=is_complete,
        refused=f"if({IS_SUCCESSFUL} AND NOT {is_complete}, {retry_payload}, NULL)",
    )
    transformed = materialize(
        transform(first_pass.select("*", *status_columns)), "from-bodies"
    )

    result = transformed.filter("refused IS NULL")
    rejected = transformed.filter("refused IS NOT NULL")
    if not rejected.isEmpty():
        reparsed = json_texts.parse_json_fallback(F.col("refused.body")).alias("reread")
        second_pass = rejected.select(
            "refused.*", reparsed, *named_columns(refused="if(false, refused, NULL)")
        )
        fallback_result = transform(
            second_pass.select("*", *named_columns(is_json="reread IS NOT NULL"))
        )
        result = result.unionByName(materialize(fallback_result, "from-refused-bodies"))
    return result.drop("refused")


def is_second_pass(parsed_responses: DataFrame) -> bool:
    """Return whether `parsed_responses` comes from the Python fallback pass."""
    return "reread" in parsed_responses.columns


def flag_possible_duplicates(df: DataFrame, responses: DataFrame) -> DataFrame:
    """Add `may_repeat`, which flags possibly duplicated responses. `df` is `responses` or is derived from it."""
    return _build_duplicate_id_filter(responses).flag(df, _RESPONSE_KEY, "may_repeat")


def deduplicate_responses(df: DataFrame, responses: DataFrame) -> DataFrame:
    """Drop duplicate rows caused by responses ingested more than once. `df` is `responses` or is derived from it.

    Possible duplicates are detected from the ids alone. Only those rows are shuffled; the rest pass through.
    """
    possible_duplicates, unique_rows = _build_duplicate_id_filter(responses).split(
        df, _RESPONSE_KEY
    )
    return unique_rows.union(possible_duplicates.distinct())


def _build_duplicate_id_filter(responses: DataFrame) -> BloomFilter:
    return BloomFilter.of_keys(
        responses.groupBy("response_id").count().filter("count > 1"), _RESPONSE_KEY
    )
