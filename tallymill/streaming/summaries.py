"""Two strategies for incrementally updating a summary table. Both read and write only the files a batch affects."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns
from tallymill.operators.skew import join_summary
from tallymill.sources.store import StoreTable, Transaction
from tallymill.workspace import materialize


def merge_aggregates(
    transaction: Transaction, summary: StoreTable, rows: DataFrame, **agg_functions: str
) -> None:
    """Merge `rows` into `summary` using the aggregate function given for each column, such as `n="sum"`."""
    aggregates = named_columns(
        **{
            column: f"{function}({column})"
            for column, function in agg_functions.items()
        }
    )
    batch_summary_df = materialize(
        rows.groupBy(*summary.key).agg(*aggregates), "batch-summary"
    )
    existing_df = transaction.read(summary, around=batch_summary_df).join(
        batch_summary_df, list(summary.key), "left_semi"
    )
    merged_df = (
        batch_summary_df.unionByName(existing_df).groupBy(*summary.key).agg(*aggregates)
    )
    transaction.replace(
        summary, batch_summary_df, merged_df, as_many_as=batch_summary_df
    )


def recompute_changed_keys(
    transaction: Transaction,
    summary: StoreTable,
    summarize: Callable[[DataFrame], DataFrame],
    detail_table: StoreTable,
    changed_df: DataFrame,
) -> None:
    """Recompute `summary` for the keys in `changed_df` from all their rows in `detail_table`.

    Use this when a late row can change any part of a summary. A key's detail rows must share the same sort key.
    """
    changed_keys_df = changed_df.select(*summary.key).distinct()
    details_df = transaction.read(detail_table, around=changed_df)
    # Materialize first so that `summarize` does not inherit the join's partitioning on a possibly skewed key.
    history_df = materialize(
        join_summary(details_df, changed_keys_df, summary.key, "inner"), "history"
    )
    transaction.replace(
        summary, changed_df, materialize(summarize(history_df), "summary")
    )
