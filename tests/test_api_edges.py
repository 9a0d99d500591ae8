"""Test API jobs on edge-case response bodies and endpoints. All bodies, including malformed ones, are synthetic."""

import json
import random

import pytest

from tallymill.functions import json_values
from tallymill.plans.api import jobs
from tests.support import (
    assert_df_equal,
    get_plan_text,
    read_csv,
    recorded_plans,
    make_response,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

DEEPLY_NESTED_JSON = "[" * 30_000 + "]" * 30_000
LONG_NAME = "n" * 50_001
MEMBERS_OVER_PARSER_LIMITS = {
    1: f'"note": "{"x" * 20_000_001}"',
    2: f'"{LONG_NAME}": true',
    3: f'"tree": {DEEPLY_NESTED_JSON}',
    4: f'"ratio": 0.{"3" * 1001}',
}


def make_envelope(record_id, member):
    return f'{{"total": 2, "items": [{{"id": {record_id}, {member}}}, {{"id": {10 * record_id}, "name": "Plain"}}]}}'


@pytest.fixture(scope="module")
def beyond_dir(tmp_path_factory):
    bodies = {
        record_id: make_envelope(record_id, member)
        for record_id, member in MEMBERS_OVER_PARSER_LIMITS.items()
    } | {
        5: make_envelope(5, f'"tree": {DEEPLY_NESTED_JSON[:-1]}'),
        6: make_envelope(6, f'"tree": [{DEEPLY_NESTED_JSON}, NaN]'),
        7: '{"items":[{"id":7}]},"end of the landed body"] <html>',
    }
    responses = [
        make_response(response_id, "/clients", body=body)
        for response_id, body in bodies.items()
    ]
    return write_tables(tmp_path_factory.mktemp("beyond"), api_responses=responses)


def test_valid_bodies_over_parser_limits_keep_all_records(spark, beyond_dir):
    assert collect_sorted_rows(
        jobs.client_display_names(spark, beyond_dir), "client_id", "display_name"
    ) == [
        *((record_id, str(record_id)) for record_id in MEMBERS_OVER_PARSER_LIMITS),
        *((10 * record_id, "Plain") for record_id in MEMBERS_OVER_PARSER_LIMITS),
    ]


def test_python_fallback_parses_only_rejected_bodies_that_look_complete(spark, data):
    bodies = [
        make_envelope(1, '"a": 1'),
        make_envelope(2, MEMBERS_OVER_PARSER_LIMITS[4]),
        make_envelope(3, '"a": 1')[:-2],
        "<html>",
        None,
    ]
    data_dir = data(
        api_responses=[
            make_response(response_id, "/clients", body=body)
            for response_id, body in enumerate(bodies, 1)
        ]
    )
    with recorded_plans() as plans:
        names_df = jobs.client_display_names(spark, data_dir)
    (fallback_plan,) = (plan for plan in plans if "Python" in plan.text)
    assert (
        "Python" not in get_plan_text(names_df)
        and "api_responses" not in fallback_plan.text
    )
    assert "PushedFilters: [IsNotNull(refused)]" in fallback_plan.text
    rejected_df = spark.read.parquet(*fallback_plan.files).filter("refused IS NOT NULL")
    assert collect_sorted_rows(rejected_df.select("refused.response_id")) == [(2,)]
    assert collect_sorted_rows(names_df, "client_id") == [(1,), (2,), (10,), (20,)]


def test_integers_over_64_bits_are_profiled_as_integers(spark, data, out):
    integers = {
        "a": "9" * 24,
        "b": str(2**63),
        "c": str(-(2**63) - 1),
        "d": "1" * 60,
        "id": str(2**63 - 1),
    }
    large_int = 10**20
    non_integers = {
        "float": f"{large_int}.0",
        "array": f"[{large_int}]",
        "object": f'{{"x":{large_int}}}',
        "string": f'": {large_int}}}"',
    }
    members = ", ".join(
        f'"{name}": {text}' for name, text in (integers | non_integers).items()
    )
    data_dir = data(
        api_responses=[
            make_response(
                1, "/clients", body=f'{{"items": [{large_int}, "x", {{{members}}}]}}'
            )
        ]
        * 3
    )
    expected = [(name, "integer", text) for name, text in integers.items()]
    expected = sorted(
        expected
        + [(name, name, text.strip('"')) for name, text in non_integers.items()]
    )

    profile_df = jobs.api_field_profile(spark, data_dir).filter("n = 1 AND pct = 100")
    assert (
        collect_sorted_rows(profile_df, "field_name", "json_type", "preview")
        == expected
    )
    assert collect_sorted_rows(
        jobs.api_collection_profile(spark, data_dir, out), "n"
    ) == [(1,)]
    field_rows = read_csv(out / "field_listing")
    assert (
        sorted(
            (row["field_name"], row["json_type"], row["preview"]) for row in field_rows
        )
        == expected
    )


def test_large_duplicate_responses_are_counted_once(spark, data):
    items = [
        {"id": record_id, **({"third": None} if record_id % 3 == 0 else {})}
        for record_id in range(300)
    ]
    data_dir = data(
        api_responses=[make_response(1, "/clients", items)] * 3
        + [make_response(2, "/clients", items)]
    )
    assert collect_sorted_rows(
        jobs.api_field_profile(spark, data_dir), "field_name", "n"
    ) == [("id", 600), ("third", 200)]
    assert collect_sorted_rows(
        jobs.api_schema_drift(spark, data_dir), "n_records", "n_filled"
    ) == [(600, 0), (600, 600)]


def test_approx_cardinality_includes_bodies_over_parser_limits(spark, beyond_dir):
    assert collect_sorted_rows(
        jobs.approx_field_cardinality(spark, beyond_dir).drop("endpoint")
    ) == [
        ("id", 8, 8),
        ("name", 4, 1),
        ("note", 1, 1),
    ]


def test_envelope_shape_handles_bodies_over_parser_limits_and_flags_malformed_json(
    spark, beyond_dir
):
    field_names = {1: "note", 2: LONG_NAME, 3: "tree", 4: "ratio"}
    assert collect_sorted_rows(
        jobs.api_envelope_shape(spark, beyond_dir).drop("endpoint")
    ) == [
        *(
            (response_id, "object", ["total", "items"], "items", 2, ["id", name])
            for response_id, name in field_names.items()
        ),
        *((response_id, "invalid", [], None, 0, []) for response_id in (5, 6, 7)),
    ]


def test_bodies_over_parser_limits_are_fully_ingested_and_profiled(
    spark, beyond_dir, out
):
    records_df = jobs.api_records_ingest(spark, beyond_dir, out).filter("item_no = 1")
    assert collect_sorted_rows(
        records_df, "record_id", "total", "n_fields", "record_json"
    ) == [
        (record_id, 2, 2, f'{{"id": {record_id}, {member}}}')
        for record_id, member in MEMBERS_OVER_PARSER_LIMITS.items()
    ]
    assert collect_sorted_rows(
        jobs.api_field_profile(spark, beyond_dir).filter("n = 1"),
        "field_name",
        "json_type",
        "preview",
    ) == [
        (LONG_NAME, "boolean", "true"),
        ("note", "string", "x" * 80),
        ("ratio", "float", "0." + "3" * 78),
        ("tree", "array", "[" * 80),
    ]


@pytest.mark.parametrize(
    "name",
    ["api_envelope_shape", "api_crawl_totals", "api_page_gaps", "skill_supply_demand"],
)
def test_fallback_parser_alone_matches_reference_query(
    spark, messy_dir, monkeypatch, name
):
    monkeypatch.setattr(
        json_values, "parse_whole", lambda _text: "CAST(NULL AS variant)"
    )
    assert_df_equal(getattr(jobs, name)(spark, messy_dir), run_sql(name, messy_dir))


def test_numeric_literals_are_preserved_verbatim(spark, data, out):
    item_json = r'{"id":1,"long":0.12345678901234567890123,"huge":1e400,"list":[1.0,2.50,-3E+2],"text":"1.0 \"2.0\\"}'
    data_dir = data(
        api_responses=[
            make_response(1, "/clients", body=f'{{"share":0.5,"items":[{item_json}]}}')
        ]
    )
    assert collect_sorted_rows(
        jobs.api_records_ingest(spark, data_dir, out), "record_json"
    ) == [(item_json,)]
    assert collect_sorted_rows(
        jobs.api_field_profile(spark, data_dir), "field_name", "preview"
    ) == [
        ("huge", "1e400"),
        ("id", "1"),
        ("list", "[1.0,2.50,-3E+2]"),
        ("long", "0.12345678901234567890123"),
        ("text", '1.0 "2.0\\'),
    ]


def test_probe_endpoints_share_partitions_regardless_of_length_or_count(
    spark, data, out
):
    long_endpoint = "/é" * 150
    probes = [
        make_response(
            response_id,
            f"/probe/{response_id}",
            [{}],
            status_code=(200, 404)[response_id % 2],
        )
        for response_id in range(1000)
    ]
    responses = [
        *probes,
        make_response(1000, long_endpoint, status_code=404),
        make_response(1001, long_endpoint, [{"id": 1}]),
    ]
    records_df = jobs.api_records_ingest(spark, data(api_responses=responses), out)
    assert records_df.count() == 501 and collect_sorted_rows(
        records_df.filter("record_id = 1"), "endpoint"
    ) == [(long_endpoint,)]
    quarantine_df = spark.read.parquet(str(out / "api_records" / "state=quarantine"))
    assert collect_sorted_rows(
        quarantine_df.filter("response_id = 1000"), "endpoint", "reason"
    ) == [(long_endpoint, "status 404")]
    assert len(list((out / "api_records").glob("*/collection=*"))) == 2


def test_page_gaps_do_not_overflow_on_int64_boundary_totals(spark, data):
    responses = [
        make_response(
            crawl_id,
            "/clients",
            body=f'{{"total": {total}, "items": []}}',
            crawl_id=crawl_id,
            page_no=2,
            page_limit=1,
        )
        for crawl_id, total in enumerate([2**63 - 1, -(2**63)])
    ]
    gaps_df = jobs.api_page_gaps(spark, data(api_responses=responses))
    assert collect_sorted_rows(gaps_df, "crawl_id", "first_page", "last_page") == [
        (0, 1, 1),
        (0, 3, 2**63 - 1),
        (1, 1, 1),
    ]


def test_sample_writes_latest_record_with_all_fields(spark, data, out):
    old_record = {"id": 1, "name": "Old"}
    latest_record = {
        "id": 1,
        "name": "New",
        "email": "new@x.example",
        "status": None,
        "company": "c",
        "more": {"rate": 1.5},
    }
    responses = [
        make_response(1, "/candidates", [old_record]),
        make_response(2, "/candidates", ["no object", old_record, latest_record]),
    ] * 2
    random.Random(0).shuffle(responses)
    jobs.sampled_fill_rates(spark, data(api_responses=responses), out)
    sample_rows = collect_sorted_rows(
        spark.read.parquet(str(out / "candidate_sample")), "record_json"
    )
    assert [json.loads(record_json) for (record_json,) in sample_rows] == [
        latest_record
    ]


def test_type_name_covers_all_json_types_and_propagates_sql_null(spark):
    values_sql = """CAST(parse_json('[null, true, 1, 1.0, 1e3, "1", [], [1], {}, {"a": 1}]') AS array<variant>)"""
    (type_names,) = spark.sql(
        f"SELECT transform(array_append({values_sql}, NULL), v -> {json_values.type_name('v')})"
    ).first()
    assert type_names == [
        *"null boolean integer float float string array array object object".split(),
        None,
    ]
