"""Identity resolution: group candidate records that are transitively linked by email address or phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions import json_values
from tallymill.functions.expressions import named_columns
from tallymill.operators.api_records import CANDIDATES, current_records
from tallymill.operators.components import connected_components
from tallymill.operators.skew import join_summary
from tallymill.workspace import materialize


def extract_candidate_contacts(responses: DataFrame) -> DataFrame:
    """Return each current candidate's normalized `email` (trimmed, lowercase) and `phone` (digits only)."""
    return current_records(
        responses,
        CANDIDATES,
        email=f"lower(trim({json_values.string('item.email')}))",
        phone=f"regexp_replace({json_values.string('item.phone')}, '[^0-9]+', '')",
    )


def resolve_identities(contacts: DataFrame) -> DataFrame:
    """Return each candidate's `person_id`, the lowest id in its connected component, and that person's `n_records`.

    Records that share a value are linked to the lowest id among them rather than pairwise, so a
    placeholder address used by millions produces only one edge per record.
    """
    contacts = materialize(contacts, "contacts")
    match_keys = ["account_id", "channel", "value"]
    contact_values = contacts.unpivot(
        ["account_id", "id"], ["email", "phone"], "channel", "value"
    ).filter("value != ''")
    shared_values = (
        contact_values.groupBy(*match_keys)
        .agg(*named_columns(low="min(id)", n="count(*)"))
        .filter("n > 1")
    )
    edges = join_summary(
        contact_values, shared_values.hint("merge"), match_keys, "inner"
    ).filter("id > low")

    components = connected_components(
        edges.selectExpr("account_id", "id AS high", "low"), within=["account_id"]
    )
    person_keys = ["account_id", "person_id"]
    component_sizes = components.groupBy(
        "account_id", *named_columns(person_id="low")
    ).agg(*named_columns(n_records="count(*) + 1"))
    resolved = contacts.join(
        components.withColumnRenamed("high", "id"), ["account_id", "id"], "left"
    ).select(
        "account_id", *named_columns(candidate_id="id", person_id="coalesce(low, id)")
    )
    return join_summary(resolved, component_sizes, person_keys).select(
        "account_id",
        "candidate_id",
        "person_id",
        *named_columns(n_records="coalesce(n_records, 1)"),
    )
