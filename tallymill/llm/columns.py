"""SQL expressions and row helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.expressions import named_columns, quoted

WHITE_SPACE = " \t\n\x0b\x0c\r"


def word_count(text_expr: str) -> str:
    """Build a SQL expression that counts the words in `text_expr`, returning 0 for null."""
    return f"bigint(regexp_count(coalesce({text_expr}, ''), {quoted(f'[^{WHITE_SPACE}]+')}))"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in the SQL expression `body`. The value is evaluated once, even if used in a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def wrap_rows(df: DataFrame, **derived_cols: str) -> DataFrame:
    """Nest each row in a `row` struct and add `derived_cols`, avoiding name collisions with the original columns."""
    return df.select(F.struct("*").alias("row"), *named_columns(**derived_cols))


def keep_first_per_group(
    wrapped_df: DataFrame, group_by: str, order_by: str
) -> DataFrame:
    """Keep exactly one row per group of `wrap_rows` output, the first by `order_by`, and unwrap it.

    Partial aggregation reduces each group before the shuffle.
    """
    return (
        wrapped_df.groupBy(group_by)
        .agg(*named_columns(row=f"min_by(row, {order_by})"))
        .select("row.*")
    )
