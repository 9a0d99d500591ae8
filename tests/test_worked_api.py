"""Tests for API queries on small synthetic responses with hand-computed expected results."""

from datetime import date

from tallymill.plans.api import jobs
from tests.support import timestamp_at, make_response, collect_sorted_rows


def test_endpoint_survey_classifies_statuses_and_previews_latest_response(spark, data):
    statuses = [200, 200, 200, 401, 403, 404, None, 201]
    responses = [
        make_response(
            number,
            "/a",
            status_code=status,
            body=f"{number}{'é' * 300}",
            account_id=number % 2,
            requested_at=timestamp_at(),
        )
        for number, status in enumerate(statuses)
    ]
    assert collect_sorted_rows(
        jobs.api_endpoint_survey(spark, data(api_responses=responses * 2)).drop(
            "endpoint"
        )
    ) == [
        ("error", 1, 12.5, 1, 6, None),
        ("forbidden", 1, 12.5, 1, 4, None),
        ("not_found", 1, 12.5, 1, 5, None),
        ("ok", 3, 37.5, 2, 2, "2" + "é" * 199),
        ("other", 1, 12.5, 1, 7, "7" + "é" * 99),
        ("unauthorized", 1, 12.5, 1, 3, None),
    ]


def test_crawl_is_reconciled_against_latest_integer_total(spark, data):
    bodies = [
        '{"total": 9, "items": [{"id": 1}, 5]}',
        '{"total": 1, "items": [{"id": 1}, {"id": 2}, {"id": "3"}]}',
    ]
    bodies += ['{"total": 7.0, "items": []}', '{"total": 8}']
    responses = [
        make_response(number, "/clients", body=body)
        for number, body in enumerate(bodies)
    ]
    responses += [
        responses[1],
        make_response(8, "/clients", crawl_id=2, status_code=None),
        make_response(9, "/probe", [{"id": 1}]),
    ]
    assert collect_sorted_rows(
        jobs.api_crawl_totals(spark, data(api_responses=responses))
    ) == [
        (1, 1, "/clients", 4, 1, 1, 4, 2, -1),
        (1, 2, "/clients", 1, 1, None, 0, 0, None),
    ]


def test_envelope_shape_selects_first_non_empty_array_in_document_order(spark, data):
    bodies = [
        '{"z": [], "y": [{"b": null, "a": 1}, 2], "items": [3]}',
        '[7, {"a": 1}]',
        "[]",
        "null",
        '{"a": [1]} x',
        None,
    ]
    responses = [
        make_response(number, "/a", body=body) for number, body in enumerate(bodies)
    ]
    data_dir = data(
        api_responses=[
            *responses,
            responses[0],
            make_response(9, "/a", [], status_code=404),
        ]
    )
    assert collect_sorted_rows(
        jobs.api_envelope_shape(spark, data_dir).drop("endpoint")
    ) == [
        (0, "object", ["z", "y", "items"], "y", 2, ["b", "a"]),
        (1, "array", [], None, 2, []),
        (2, "array", [], None, 0, []),
        (3, "scalar", [], None, 0, []),
        (4, "invalid", [], None, 0, []),
        (5, "invalid", [], None, 0, []),
    ]


def test_schema_drift_compares_with_previous_non_empty_month(spark, data):
    february = make_response(
        1,
        "/a",
        [{"old": 1, "new": None}, {}],
        requested_at=timestamp_at(microseconds=-1),
    )
    may = make_response(2, "/a", [{"new": 1}], requested_at=timestamp_at(days=61))
    assert collect_sorted_rows(
        jobs.api_schema_drift(spark, data(api_responses=[february, may, may])).drop(
            "endpoint"
        )
    ) == [
        ("new", date(2026, 2, 1), 2, 0, 0.0, None, None),
        ("new", date(2026, 5, 1), 1, 1, 100.0, 0.0, "appeared"),
        ("old", date(2026, 2, 1), 2, 1, 50.0, None, None),
        ("old", date(2026, 5, 1), 1, 0, 0.0, 50.0, "vanished"),
    ]


def test_reference_check_counts_only_current_integer_keys_within_account(spark, data):
    vacancies = [
        {"id": number, "clientId": client_id}
        for number, client_id in enumerate([1, 2, 2, "1", None, 3])
    ]
    responses = [
        make_response(1, "/vacancies", vacancies),
        make_response(2, "/vacancies", [{"id": 5, "clientId": 1}]),
        make_response(3, "/clients", [{"id": 1}]),
        make_response(4, "/clients", [{"id": 2}], account_id=2),
    ]
    assert collect_sorted_rows(
        jobs.api_reference_check(spark, data(api_responses=responses))
    ) == [(1, "/vacancies", "clientId", 6, 2, 2, 1)]


def test_funnel_matches_stages_exactly_and_accepts_either_rejection_reason_key(
    spark, data
):
    applications = [
        {"stage": "hired", "candidateId": 1, "rejectionReason": "stale"},
        {
            "stage": "rejected",
            "candidateId": 1,
            "rejectionReason": "",
            "rejection_reason": "pay",
        },
        {"stage": "rejected", "candidateId": 2, "rejectionReason": ""},
        {"stage": "rejected", "candidateId": "3", "rejectionReason": "far"},
        {"stage": "Hired"},
    ]
    responses = [
        make_response(
            1, "/vacancies", [{"id": 1, "clientId": 4}, {"id": 2, "clientId": "4"}]
        ),
        make_response(
            2,
            "/pipeline",
            [
                {"id": number, "vacancyId": 1, **fields}
                for number, fields in enumerate(applications)
            ],
        ),
        make_response(
            3, "/placements", [{"id": 1, "vacancyId": 1}, {"id": 2, "vacancyId": 9}]
        ),
    ]
    assert collect_sorted_rows(
        jobs.vacancy_funnel(spark, data(api_responses=responses))
    ) == [
        (1, 1, 4, 5, 2, 1, 3, 2, 1, 25.0),
        (1, 2, None, 0, 0, 0, 0, 0, 0, None),
    ]


def test_skill_strings_in_arrays_are_normalized_and_deduplicated(spark, data):
    candidates = [
        {"id": 1, "skills": [" SQL ", "sql", "", 4], "openToWork": True},
        {"id": 2, "skills": ["Sql", "CAFÉ"], "openToWork": "true"},
        {"id": 3, "skills": "sql", "openToWork": True},
    ]
    statuses = enumerate(["open", "open", "Open"])
    vacancies = [
        {"id": number, "status": status, "skills": ["sql", status]}
        for number, status in statuses
    ]
    data_dir = data(
        api_responses=[
            make_response(1, "/candidates", candidates),
            make_response(2, "/vacancies", vacancies, account_id=2),
        ]
    )
    assert collect_sorted_rows(jobs.skill_supply_demand(spark, data_dir)) == [
        ("café", 1, 0, 0, None),
        ("open", 0, 0, 2, 0.0),
        ("sql", 2, 1, 2, 0.5),
    ]
