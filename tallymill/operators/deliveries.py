"""The order in which delivered files take effect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns, struct_of

# Files can arrive late, so they are ordered by the time they were sent and the id is only a tiebreaker.
DELIVERY_ORDER_COLUMNS = ("delivered_at", "delivery_id")
DELIVERY_ORDER = struct_of(*DELIVERY_ORDER_COLUMNS)


def get_latest_deliveries(
    files: DataFrame, *keys: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `delivery_id` and `keep` columns of the most recently sent file for each value of `keys`."""
    latest_exprs = {column: f"max_by({column}, {DELIVERY_ORDER})" for column in keep}
    return files.groupBy(*keys).agg(
        *named_columns(delivery_id=f"max({DELIVERY_ORDER}).delivery_id", **latest_exprs)
    )
