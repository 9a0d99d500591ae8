"""Test API jobs whose results cannot be expressed in SQL. All records and contact details are synthetic."""

import json
import random
from collections import Counter, defaultdict

from tallymill.plans.api import jobs
from tests.support import read_csv, make_response, collect_sorted_rows, run_sql


def make_paginated_responses(endpoint, records, page_size=100):
    return [
        make_response(offset + 1, endpoint, records[offset : offset + page_size])
        for offset in range(0, len(records), page_size)
    ]


def test_ingest_keeps_every_record_occurrence_and_is_idempotent(spark, messy_dir, out):
    jobs.api_records_ingest(spark, messy_dir, out)
    common_columns = (
        "response_id",
        "item_no",
        "account_id",
        "endpoint",
        "requested_at",
        "total",
    )
    expected = [
        (*metadata, len(json.loads(item_json)), json.loads(item_json))
        for *metadata, item_json in collect_sorted_rows(
            run_sql("sightings", messy_dir), *common_columns, "id", "item"
        )
    ]
    records = collect_sorted_rows(jobs.api_records_ingest(spark, messy_dir, out))
    assert [
        (*metadata, json.loads(record_json)) for *metadata, record_json in records
    ] == expected


def test_ingest_quarantines_invalid_input_with_reason(spark, data, out):
    responses = [
        make_response(1, "/clients", [{"id": 1}, None, "text"]),
        make_response(2, "/clients", []),
        make_response(3, "/clients", body='{"items": [{"id": 1}]} and more'),
        make_response(4, "/clients", body='[{"id": 1}]'),
        make_response(5, "/clients", [{"id": 1}], status_code=503),
        make_response(6, "/clients", status_code=None),
    ]
    jobs.api_records_ingest(spark, data(api_responses=responses), out)
    quarantine_df = spark.read.parquet(str(out / "api_records" / "state=quarantine"))
    assert collect_sorted_rows(quarantine_df, "response_id", "item_no", "reason") == [
        (1, 2, "item is not an object"),
        (1, 3, "item is not an object"),
        (3, None, "invalid JSON"),
        (4, None, "no items array"),
        (5, None, "status 503"),
        (6, None, "no answer"),
    ]
    assert [
        partition_dir.name
        for partition_dir in (out / "api_records" / "state=records").iterdir()
    ] == ["collection=clients"]


def test_profile_job_writes_totals_fields_and_names(spark, data, out):
    responses = [
        make_response(
            1,
            "/clients",
            body=json.dumps(
                {"total": 40, "items": [{"id": 1, "name": "é" * 90, "tags": ["a"]}]}
            ),
        ),
        make_response(2, "/clients", body="<html>"),
        make_response(3, "/clients", status_code=500),
    ]
    jobs.api_collection_profile(spark, data(api_responses=responses * 2), out)
    (report_row,) = read_csv(out / "profile_report")
    assert [report_row[column] for column in ("label", "n", "announced_total")] == [
        "/clients",
        "1",
        "40",
    ]
    counts_df = spark.read.parquet(str(out / "response_counts"))
    assert collect_sorted_rows(
        counts_df, "n_responses", "n_failed", "n_unreadable"
    ) == [(3, 1, 1)]
    assert sorted(
        (row["field_name"], row["json_type"], row["preview"])
        for row in read_csv(out / "field_listing")
    ) == [
        ("id", "integer", "1"),
        ("name", "string", "é" * 80),
        ("tags", "array", '["a"]'),
    ]
    assert [client["display_name"] for client in read_csv(out / "client_names")] == [
        "é" * 90
    ]


def test_page_gaps_include_failed_and_unrequested_pages_but_not_successful_retries(
    spark, data
):
    page_statuses = [(1, 200), (2, 503), (2, 200), (3, 500), (5, 200)]
    body = json.dumps({"total": 71, "items": []})
    responses = [
        make_response(
            response_id,
            "/clients",
            body=body,
            page_no=page_no,
            page_limit=10,
            status_code=status,
        )
        for response_id, (page_no, status) in enumerate(page_statuses)
    ]
    assert collect_sorted_rows(
        jobs.api_page_gaps(spark, data(api_responses=responses)),
        "first_page",
        "last_page",
    ) == [(3, 4), (6, 8)]


def test_sketch_estimates_are_within_error_bounds(spark, data):
    rng = random.Random(2)
    records = [
        {
            "id": record_id,
            "mixed": rng.choice([1, "1", "", 1.5, None]),
            "town": rng.choices(
                ["Big", "big ", "", "Rare", f"town {record_id}"], [300, 11, 11, 4, 674]
            )[0],
            "flag": True,
        }
        for record_id in range(30_000)
    ]
    data_dir = data(api_responses=make_paginated_responses("/candidates", records) * 2)
    exact_counts = defaultdict(Counter)
    for record in records:
        for field, value in record.items():
            if type(value) in (str, int):
                exact_counts[field][value] += 1

    cardinalities = collect_sorted_rows(
        jobs.approx_field_cardinality(spark, data_dir).drop("endpoint")
    )
    assert [field for field, *_ in cardinalities] == sorted(exact_counts)
    for field, n_values, estimate in cardinalities:
        assert n_values == exact_counts[field].total()
        assert abs(estimate - len(exact_counts[field])) <= 0.05 * len(
            exact_counts[field]
        )

    frequent_values = collect_sorted_rows(
        jobs.approx_frequent_values(spark, data_dir).drop("endpoint")
    )
    expected = [
        ("mixed", ""),
        ("mixed", "1"),
        ("town", ""),
        ("town", "Big"),
        ("town", "big "),
    ]
    assert [row[:2] for row in frequent_values] == expected
    for field, value, n_values, estimate in frequent_values:
        assert n_values == sum(
            count
            for field_value, count in exact_counts[field].items()
            if isinstance(field_value, str)
        )
        assert abs(estimate - exact_counts[field][value]) <= 0.005 * n_values


def test_random_sample_avoids_first_page_bias(spark, data, out):
    records = [
        {"id": n, **({"status": "new", "company": "x"} if n < 500 else {})}
        for n in range(2000)
    ]
    small_account_response = make_response(
        9999, "/candidates", [{"id": 1, "company": ""}, {"id": 2}], account_id=2
    )
    data_dir = data(
        api_responses=[
            *make_paginated_responses("/candidates", records),
            small_account_response,
        ]
    )

    bias_df = jobs.candidate_sample_bias(spark, data_dir).filter(
        "account_id = 1 AND field_name = 'status'"
    )
    assert collect_sorted_rows(bias_df, "label", "sample_pct", "all_pct") == [
        (None, 0.0, 75.0),
        ("new", 100.0, 25.0),
    ]

    fill_rates_df = jobs.sampled_fill_rates(spark, data_dir, out)
    assert fill_rates_df.count() == 14
    large_account, small_account = collect_sorted_rows(
        fill_rates_df.filter("field_name = 'company'"),
        "account_id",
        "n_all",
        "n_sample",
        "filled_pct",
    )
    assert large_account[:3] == (1, 2000, 500) and abs(large_account[3] - 25) < 6
    assert small_account == (2, 2, 2, 50.0)

    sampled_keys = collect_sorted_rows(
        spark.read.parquet(str(out / "candidate_sample")), "account_id", "id"
    )
    jobs.sampled_fill_rates(
        spark,
        data(
            api_responses=[
                small_account_response,
                *make_paginated_responses("/candidates", records[::-1], 70),
            ]
        ),
        out,
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(out / "candidate_sample")), "account_id", "id"
        )
        == sampled_keys
    )


def test_client_group_roots_resolves_deep_hierarchies_and_detects_cycles(spark, data):
    chain = [{"id": n, "parentId": n - 1 if n else None} for n in range(300)]
    dangling_chain = [{"id": 1000 + n, "parentId": 999 + n} for n in range(17)]
    cycle_with_tail = [
        {"id": 2000 + n, "parentId": 2001 + n if n < 99 else 2036} for n in range(100)
    ]
    data_dir = data(
        api_responses=make_paginated_responses(
            "/clients",
            [*chain, *dangling_chain, *cycle_with_tail, {"id": -5, "parentId": -5}],
        )
    )
    assert collect_sorted_rows(
        jobs.client_group_roots(spark, data_dir).drop("account_id")
    ) == [
        (-5, None, None, None, "cycle"),
        *((n, 0, n, 300, "rooted") for n in range(300)),
        *((1000 + n, 1000, n, 17, "dangling") for n in range(17)),
        *((2000 + n, None, None, None, "cycle") for n in range(100)),
    ]


def test_identity_resolution_handles_long_chains_and_placeholder_email_skew(
    spark, data
):
    ids = random.Random(4).sample(range(120), 120)
    chain = [
        {"id": record_id, "email": f"{n // 2}@x.example", "phone": str((n + 1) // 2)}
        for n, record_id in enumerate(ids)
    ]
    hot_key_records = [
        {"id": 1000 + n, "email": " None@X.example", "phone": "n/a"}
        for n in range(2000)
    ]
    singletons = [
        {"id": 5000, "email": "", "phone": "-"},
        {"id": 5001, "email": "", "phone": "-"},
    ]
    groups_df = jobs.candidate_identity_groups(
        spark,
        data(
            api_responses=make_paginated_responses(
                "/candidates", chain + hot_key_records + singletons
            )
        ),
    )
    group_sizes = Counter(collect_sorted_rows(groups_df, "person_id", "n_records"))
    assert group_sizes == {
        (0, 120): 120,
        (1000, 2000): 2000,
        (5000, 1): 1,
        (5001, 1): 1,
    }
