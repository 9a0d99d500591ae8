"""Resolve each client's ultimate parent by traversing the `parentId` hierarchy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions import json_values
from tallymill.functions.expressions import named_columns
from tallymill.operators.api_records import CLIENTS, current_records
from tallymill.operators.skew import join_summary
from tallymill.workspace import materialize

# Each hop appends an entire known chain, so three hops quadruple the chain length.
_HOPS_PER_PASS = 3


def get_current_clients(responses: DataFrame) -> DataFrame:
    """Return `account_id`, `id` and the integer `parent_id` of each current client."""
    return current_records(
        responses, CLIENTS, parent_id=json_values.integer("item.parentId")
    )


def find_group_roots(clients: DataFrame) -> DataFrame:
    """Return each client's root, depth in the hierarchy and group size.

    `outcome` is 'rooted', 'dangling' if the root references a missing parent, or 'cycle'.
    """
    chains = _resolve_ancestors(clients)
    client_roots = chains.select(
        "account_id",
        "client_id",
        *named_columns(
            root_id="if(outcome IS NULL, NULL, reached_id)",
            depth="CAST(if(outcome IS NULL, NULL, steps) AS int)",
            outcome="coalesce(outcome, 'cycle')",
        ),
    )
    group_sizes = client_roots.groupBy("account_id", "root_id").agg(
        *named_columns(group_size="count(*)")
    )
    return join_summary(client_roots, group_sizes, ["account_id", "root_id"]).select(
        "account_id", "client_id", "root_id", "depth", "group_size", "outcome"
    )


def _resolve_ancestors(clients: DataFrame) -> DataFrame:
    """Resolve ancestor chains by pointer jumping, in a number of passes logarithmic in the maximum depth.

    Each chain tracks its current ancestor (`reached_id`), distance (`steps`) and next ancestor
    (`next_id`), and gets an `outcome` once resolved. The ancestors of a terminating chain have shorter
    chains that resolve sooner, so if a pass resolves none, all remaining chains lead into cycles.
    Only unresolved chains are materialized again.
    """
    initial_chains = clients.select(
        "account_id",
        *named_columns(
            client_id="id",
            reached_id="id",
            steps="0L",
            next_id="parent_id",
            outcome="if(parent_id IS NULL, 'rooted', NULL)",
        ),
    )
    current_chains = materialize(initial_chains, "ownership")
    resolved: list[DataFrame] = []
    while True:
        known_chains = reduce(DataFrame.unionByName, resolved, current_chains)
        resolved.append(current_chains.filter("outcome IS NOT NULL"))
        unresolved = current_chains.filter("outcome IS NULL")
        for _ in range(_HOPS_PER_PASS):
            unresolved = _extend_chains(unresolved, known_chains)
        current_chains = materialize(unresolved, "ownership")
        n_chains, n_resolved = current_chains.selectExpr(
            "count(*)", "count(outcome)"
        ).first()
        if n_resolved in (0, n_chains):
            return reduce(DataFrame.unionByName, resolved, current_chains)


def _extend_chains(chains: DataFrame, known_chains: DataFrame) -> DataFrame:
    """Extend each chain with the known chain of its next ancestor.

    Resolved chains are left unchanged. They use their own client ID as the join key, which avoids
    null-key skew sending all of an account's resolved chains to one task.
    """
    chain_struct = "struct(reached_id, steps, next_id, outcome)"
    chain_lookup = known_chains.select(
        "account_id", *named_columns(sought_id="client_id", onward=chain_struct)
    )
    keyed_chains = chains.select(
        "*", *named_columns(sought_id="coalesce(next_id, client_id)")
    )
    joined = keyed_chains.join(chain_lookup, ["account_id", "sought_id"], "left")
    return joined.withColumn(
        "onward", F.expr("if(next_id IS NULL, NULL, onward)")
    ).select(
        "account_id",
        "client_id",
        *named_columns(
            reached_id="coalesce(onward.reached_id, reached_id)",
            steps="steps + coalesce(onward.steps + 1, 0)",
            next_id="if(onward IS NULL, next_id, onward.next_id)",
            outcome="if(onward IS NULL, coalesce(outcome, 'dangling'), onward.outcome)",
        ),
    )
