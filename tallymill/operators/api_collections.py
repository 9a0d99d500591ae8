"""Profiles of each account's current records: totals, distributions, fill rates and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions import json_values
from tallymill.functions.expressions import (
    look_up,
    named_columns,
    quoted,
    share_pct,
    struct_of,
)
from tallymill.operators.api_records import (
    APPLICATIONS,
    CANDIDATES,
    current_records,
    get_latest_versions,
    unpack_responses,
)
from tallymill.operators.skew import join_summary, prefilter_by_keys
from tallymill.workspace import materialize

SAMPLE_SIZE = 500

# The API has used both camelCase and snake_case for this field.
HAS_REJECTION_REASON = f"({json_values.is_non_empty_string('item.rejectionReason')} OR {json_values.is_non_empty_string('item.rejection_reason')})"

# Fields to compute value distributions for, by collection.
DISTRIBUTIONS = {CANDIDATES: ("status", "source"), APPLICATIONS: ("stage",)}

# Fields to report fill rates for, by collection. Each maps to a predicate that is true when it is filled.
FILL_TESTS = {
    CANDIDATES: {
        "openToWork": json_values.is_true("item.openToWork"),
        "skills": f"({json_values.is_non_empty_array('item.skills')} OR {json_values.is_non_empty_string('item.skills')})",
        **{
            field: json_values.is_present(f"item.{field}")
            for field in ("location", "company", "scrapedOn", "branche", "industry")
        },
    },
    APPLICATIONS: {"rejectionReason": HAS_REJECTION_REASON},
}

# Columns that `profile_collections` requires for each snapshot.
PROFILED_COLUMNS = {
    **{
        field: json_values.string(f"item.{field}")
        for fields in DISTRIBUTIONS.values()
        for field in fields
    },
    **{
        field: predicate
        for predicates in FILL_TESTS.values()
        for field, predicate in predicates.items()
    },
}


def profile_collections(versions: DataFrame) -> DataFrame:
    """Return the count `n` and share `pct` of current records per account, endpoint, `measure` and `label`.

    The measures are 'total', one per field in `DISTRIBUTIONS`, and 'filled' for `FILL_TESTS`.
    `versions` must contain record versions with the `PROFILED_COLUMNS`.
    """
    collection_key = ["account_id", "endpoint"]
    measures_by_endpoint = {
        endpoint: _measures_sql(endpoint) for endpoint in DISTRIBUTIONS | FILL_TESTS
    }
    counts = materialize(
        get_latest_versions(versions, *PROFILED_COLUMNS)
        .selectExpr(
            *collection_key,
            f"inline({look_up('endpoint', measures_by_endpoint, otherwise=_measures_sql(None))})",
        )
        .groupBy(*collection_key, "measure", "label")
        .agg(*named_columns(n="count_if(counts)")),
        "collection-counts",
    )
    totals = counts.filter("measure = 'total'").selectExpr(
        *collection_key, "n AS n_records"
    )
    return counts.join(totals, collection_key).select(
        *counts.columns, *named_columns(pct=share_pct("n", "n_records"))
    )


def measure_sample_bias(responses: DataFrame) -> DataFrame:
    """Compare value distributions between each account's first `SAMPLE_SIZE` candidates and all its candidates."""
    label_exprs = {
        field: json_values.string(f"item.{field}")
        for field in DISTRIBUTIONS[CANDIDATES]
    }
    candidates = materialize(
        current_records(responses, CANDIDATES, **label_exprs), "candidates"
    )
    counts = (
        _limit_per_account(candidates, "id")
        .selectExpr("*", "true AS sampled")
        .union(candidates.selectExpr("*", "false"))
        .unpivot(["account_id", "sampled"], list(label_exprs), "field_name", "label")
        .groupBy("account_id", "field_name", "label")
        .agg(
            *named_columns(n_sample="count_if(sampled)", n_all="count_if(NOT sampled)")
        )
    )
    account_sizes = candidates.groupBy("account_id").agg(
        *named_columns(size="count(*)")
    )
    pct_columns = named_columns(
        sample_pct=share_pct("n_sample", f"least(size, {SAMPLE_SIZE})"),
        all_pct=share_pct("n_all", "size"),
    )
    return join_summary(counts, account_sizes, ["account_id"]).select(
        *counts.columns, *pct_columns
    )


def build_candidate_fill_flags(responses: DataFrame) -> DataFrame:
    """Return current candidates with a fill flag per profiled field and their source `response_id` and `item_no`."""
    position_expr = struct_of("response_id", "item_no")
    flagged = current_records(
        responses, CANDIDATES, **FILL_TESTS[CANDIDATES], place=position_expr
    )
    return flagged.select("*", "place.*").drop("place")


def with_record_json(sample: DataFrame, responses: DataFrame) -> DataFrame:
    """Add `record_json` from the source responses to a `sample` of `build_candidate_fill_flags` output."""
    source_responses = prefilter_by_keys(
        responses.filter(f"endpoint = {quoted(CANDIDATES)}"), sample, "response_id"
    )
    records = unpack_responses(source_responses).select(
        "response_id", "item_no", "record_json"
    )
    return sample.join(records, ["response_id", "item_no"]).select(
        *sample.columns, "record_json"
    )


def sample_records(records: DataFrame, seed: int = 0) -> DataFrame:
    """Sample up to `SAMPLE_SIZE` records per account by id hash, so the result is independent of row order."""
    return _limit_per_account(records, f"xxhash64(account_id, id, {seed}), id")


def compute_fill_rates(sample: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute fill rates per account and profiled field from a `sample` of `build_candidate_fill_flags` output."""
    fill_rate_exprs = {
        field: share_pct(f"count_if({field})", "count(*)")
        for field in FILL_TESTS[CANDIDATES]
    }
    return (
        sample.groupBy("account_id")
        .agg(*named_columns(n_sample="count(*)", **fill_rate_exprs))
        .join(
            candidates.groupBy("account_id").agg(*named_columns(n_all="count(*)")),
            "account_id",
        )
        .unpivot(
            ["account_id", "n_all", "n_sample"],
            list(fill_rate_exprs),
            "field_name",
            "filled_pct",
        )
        .select("account_id", "field_name", "n_all", "n_sample", "filled_pct")
    )


def _measures_sql(endpoint: str | None) -> str:
    """Build a SQL array of the measures and labels for an `endpoint` record, with `counts` flagging those it adds to."""
    entries = [("total", "endpoint", "true")]
    entries += [(field, field, "true") for field in DISTRIBUTIONS.get(endpoint, ())]
    entries += [
        ("filled", quoted(field), field) for field in FILL_TESTS.get(endpoint, ())
    ]
    structs = (
        struct_of(measure=quoted(measure), label=label, counts=predicate)
        for measure, label, predicate in entries
    )
    return f"array({', '.join(structs)})"


def _limit_per_account(records: DataFrame, order_by: str) -> DataFrame:
    """Keep the first `SAMPLE_SIZE` records per account, ordered by `order_by`.

    Spark also applies this limit map-side, so a large account is never shuffled to one task in full.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY account_id ORDER BY {order_by})"
    return (
        records.select("*", *named_columns(place=row_number_expr))
        .filter(f"place <= {SAMPLE_SIZE}")
        .drop("place")
    )
