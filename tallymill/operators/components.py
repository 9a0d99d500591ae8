"""Distributed connected components for graphs that are too large for one machine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions.expressions import named_columns
from tallymill.operators.skew import join_summary
from tallymill.workspace import materialize


def connected_components(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rewrite edges (`high` > `low`) until each non-root node has a single edge to its component's minimum id.

    Node ids are scoped to rows with equal `within` columns. This alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
    number of edges never grows, and long paths halve with each iteration.
    """
    edges = materialize(edges, "links")
    while True:
        edges = materialize(
            _small_star(_large_star(edges, within), within).distinct(), "links"
        )
        if _has_converged(edges, within):
            return edges


def _with_lowest_neighbour(
    edges: DataFrame, within: Sequence[str], of: str
) -> DataFrame:
    lowest_neighbours = edges.groupBy(*within, *named_columns(**{of: "high"})).agg(
        *named_columns(lowest="min(low)")
    )
    return join_summary(edges, lowest_neighbours, [*within, of])


def _large_star(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Reconnect each node's higher neighbours to its lowest neighbour."""
    return _with_lowest_neighbour(edges, within, of="low").selectExpr(
        *within, "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Keep each node's edge to its lowest neighbour, and reconnect its other lower neighbours to that one."""
    return _with_lowest_neighbour(edges, within, of="high").selectExpr(
        *within, "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _has_converged(edges: DataFrame, within: Sequence[str]) -> bool:
    """Return whether every node with an outgoing edge appears in no other edge."""
    endpoints = edges.selectExpr(
        *within, "stack(2, high, true, low, false) AS (id, points)"
    )
    unconverged = (
        endpoints.groupBy(*within, "id")
        .agg(*named_columns(tangled="any(points) AND count(*) > 1"))
        .filter("tangled")
    )
    return unconverged.isEmpty()
