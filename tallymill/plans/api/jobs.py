"""Jobs and queries over the raw responses of the recruiting API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.expressions import look_up, named_columns, quoted
from tallymill.models import hires, industries
from tallymill.operators import (
    api_collections,
    api_fields,
    api_records,
    api_responses,
    identity,
    ownership,
    recruiting,
)
from tallymill.operators.api_changes import detect_record_changes
from tallymill.sources.outputs import Outputs
from tallymill.sources.tables import TableReader
from tallymill.workspace import materialize, run_concurrently

__all__ = [
    "api_collection_profile",
    "api_endpoint_survey",
    "api_records_ingest",
    "api_record_changes",
    "api_crawl_totals",
    "api_page_gaps",
    "api_envelope_shape",
    "api_field_profile",
    "api_schema_drift",
    "approx_field_cardinality",
    "approx_frequent_values",
    "candidate_sample_bias",
    "sampled_fill_rates",
    "client_display_names",
    "client_group_roots",
    "candidate_identity_groups",
    "api_reference_check",
    "vacancy_funnel",
    "skill_supply_demand",
    "candidate_industry_fill",
    "application_hire_scores",
]

_SNAPSHOT_INPUT_COLUMNS = (
    "response_id",
    "account_id",
    "endpoint",
    "requested_at",
    "status_code",
    "body",
)


def api_collection_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each account's collections: totals, status, source and stage distributions, fill rates.

    Writes `profile_report` (including each collection's API-reported total), `response_counts`
    (including counts of skipped input), `field_listing` and `client_names`. Response bodies are parsed
    once into a narrow table that feeds all four outputs.
    """
    outputs = Outputs(spark, output_dir)
    responses = TableReader(spark, data_dir).read("api_responses")
    snapshots = api_records.extract_snapshots(
        responses.select(*_SNAPSHOT_INPUT_COLUMNS),
        fields=api_fields.TYPED_FIELDS,
        **api_collections.PROFILED_COLUMNS,
        **recruiting.NAME_COLUMNS,
    )
    versions = snapshots.filter("id IS NOT NULL")
    profile, counts, *_ = run_concurrently(
        spark,
        lambda: api_collections.profile_collections(versions),
        lambda: outputs.write_table(
            "response_counts", api_responses.compute_response_totals(snapshots)
        ),
        lambda: outputs.write_csv(
            "field_listing", api_fields.profile_snapshot_fields(snapshots, responses)
        ),
        lambda: outputs.write_csv("client_names", recruiting.client_names(versions)),
    )
    join_keys = ["account_id", "endpoint"]
    outputs.write_csv(
        "profile_report",
        profile.join(counts.select(*join_keys, "announced_total"), join_keys),
    )
    return profile.drop("endpoint")


def api_endpoint_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each endpoint's responses and write the result to `endpoint_answers`."""
    summary = api_responses.endpoint_answers(
        TableReader(spark, data_dir).read("api_responses")
    )
    return Outputs(spark, output_dir).write_table("endpoint_answers", summary)


def api_records_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw response pages into records partitioned by collection, and quarantine unparseable input.

    A single pass writes `api_records/state=records/collection=<name>` and `api_records/state=quarantine`.
    Endpoints are arbitrary text, so they are never used as partition values: records from probe requests
    go to `collection=other`, sorted by endpoint, and all quarantined rows go to `collection=all`.
    """
    collection_names = {
        endpoint: quoted(endpoint.lstrip("/")) for endpoint in api_records.COLLECTIONS
    }
    partition_columns = named_columns(
        state="if(reason IS NULL, 'records', 'quarantine')",
        collection=f"if(reason IS NULL, {look_up('endpoint', collection_names, otherwise=quoted('other'))}, 'all')",
    )
    records = api_records.unpack_responses(
        TableReader(spark, data_dir).read("api_responses")
    ).select("*", *partition_columns)
    sorted_records = records.sortWithinPartitions("state", "collection", "endpoint")
    written_records = Outputs(spark, output_dir).write_table(
        "api_records", sorted_records, split_by=["state", "collection"]
    )
    return written_records.filter("state = 'records'").drop(
        "reason", "state", "collection"
    )


def api_record_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a change log of the record fields added, removed or modified between consecutive crawls.

    Writes the log to `record_changes`. Failed and unparseable responses are skipped and
    counted in `change_log_responses`.
    """
    outputs = Outputs(spark, output_dir)
    responses = TableReader(spark, data_dir).read("api_responses")
    snapshots = api_records.extract_raw_snapshots(
        responses.select(*_SNAPSHOT_INPUT_COLUMNS, "crawl_id")
    )
    changes, _ = run_concurrently(
        spark,
        lambda: outputs.write_table("record_changes", detect_record_changes(snapshots)),
        lambda: outputs.write_table(
            "change_log_responses", api_responses.compute_response_totals(snapshots)
        ),
    )
    return changes


def api_crawl_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each collection's API-reported total with the number of records fetched per crawl."""
    return api_responses.compute_crawl_totals(
        TableReader(spark, data_dir).read("api_responses")
    )


def api_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page ranges in each crawl that failed or were never requested and need to be refetched."""
    return api_responses.find_page_gaps(
        TableReader(spark, data_dir).read("api_responses")
    )


def api_envelope_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each response's structure without a schema: the location of its list and the first item's fields."""
    return api_responses.profile_envelope_shapes(
        TableReader(spark, data_dir).read("api_responses")
    )


def api_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each collection's fields: JSON types, frequency and an example value."""
    return api_fields.profile_fields(TableReader(spark, data_dir).read("api_responses"))


def api_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's monthly fill rate to detect added, removed or renamed fields."""
    return api_fields.detect_schema_drift(
        TableReader(spark, data_dir).read("api_responses")
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's cardinality to distinguish keys from categorical fields."""
    return api_fields.estimate_field_cardinality(
        TableReader(spark, data_dir).read("api_responses")
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent values of each text field, including high-cardinality fields."""
    return api_fields.find_frequent_values(
        TableReader(spark, data_dir).read("api_responses")
    )


def candidate_sample_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sampling bias of each account's first 500 candidates against the full collection."""
    return api_collections.measure_sample_bias(
        TableReader(spark, data_dir).read("api_responses")
    )


def sampled_fill_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate fill rates from an unbiased sample of 500 candidates per account, written to `candidate_sample`."""
    responses = TableReader(spark, data_dir).read("api_responses")
    candidates = materialize(
        api_collections.build_candidate_fill_flags(responses), "candidates"
    )
    sample = materialize(api_collections.sample_records(candidates), "sample")
    Outputs(spark, output_dir).write_table(
        "candidate_sample", api_collections.with_record_json(sample, responses)
    )
    return api_collections.compute_fill_rates(sample, candidates)


def client_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best available display name for each client."""
    responses = TableReader(spark, data_dir).read("api_responses")
    versions = api_records.extract_record_versions(
        responses, api_records.CLIENTS, **recruiting.NAME_COLUMNS
    )
    return recruiting.client_names(versions)


def client_group_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each client to the root of its ownership hierarchy."""
    return ownership.find_group_roots(
        ownership.get_current_clients(
            TableReader(spark, data_dir).read("api_responses")
        )
    )


def candidate_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each candidate record to an identity so that totals can count distinct people."""
    return identity.resolve_identities(
        identity.extract_candidate_contacts(
            TableReader(spark, data_dir).read("api_responses")
        )
    )


def api_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records whose foreign keys match no candidate, vacancy or client."""
    return recruiting.check_foreign_keys(
        TableReader(spark, data_dir).read("api_responses")
    )


def vacancy_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a funnel per vacancy: applications, outcomes, recorded rejection reasons and placements."""
    return recruiting.vacancy_funnel(TableReader(spark, data_dir).read("api_responses"))


def skill_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the skills required by open vacancies with those of available candidates."""
    return recruiting.skill_supply_demand(
        TableReader(spark, data_dir).read("api_responses")
    )


def candidate_industry_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict candidates' industries from their skills. Writes the predictions and the held-out `industry_accuracy`."""
    outputs = Outputs(spark, output_dir)
    predictions = industries.predict_industries(
        TableReader(spark, data_dir).read("api_responses")
    )
    written_predictions = outputs.write_table("predicted_industries", predictions)
    outputs.write_csv(
        "industry_accuracy", industries.compute_accuracy(written_predictions)
    )
    return written_predictions.drop("has_skills")


def application_hire_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score open applications by hire probability. Writes the scores and the held-out `hire_score_quality`."""
    outputs = Outputs(spark, output_dir)
    features = hires.build_application_features(
        TableReader(spark, data_dir).read("api_responses")
    )
    scores = outputs.write_table("hire_scores", hires.score_applications(features))
    outputs.write_csv("hire_score_quality", hires.compute_auc(scores))
    return scores
