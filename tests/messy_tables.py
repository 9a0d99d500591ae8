"""Small random tables with frequent ties, nulls, duplicates and boundary values.

All data is synthetic, including the contact details and the malformed text.
"""

import json
import random

from tests.support import (
    HEADERS,
    timestamp_at,
    delivery,
    make_market,
    make_page,
    make_response,
    make_rule,
    make_source,
    make_positioned_words,
)

PERCENT_PATTERN = "([0-9]{1,3})%"

MARKETS = [
    make_market("NA", "Navarel"),
    make_market("LM", "Lümerath"),
    make_market("SO", "Sant'Orvel, Upper"),
]

RULES = [
    make_rule(
        "talent_fair_rota",
        f"{PERCENT_PATTERN} don't mind the rota",
        rf"rota \({PERCENT_PATTERN}",
        f"{PERCENT_PATTERN}[^.]*mind the rota",
        page_column=1,
        global_avg_pct=50.0,
        comparisons=[
            {"op": "<", "other_code": "employer_fair_rota"},
            {"op": ">", "other_code": "talent_absent"},
        ],
    ),
    make_rule(
        "employer_fair_rota",
        f"{PERCENT_PATTERN} post a four-day rota",
        page_column=2,
        global_avg_pct=75.0,
        known_gaps=1,
    ),
    make_rule(
        "talent_cafe_work",
        f"{PERCENT_PATTERN} work in a café",
        f"café score is {PERCENT_PATTERN}",
        page_column=3,
        absent_in=["LM"],
        override_note='not in RM — "not asked"',
        comparisons=[
            {
                "op": ">",
                "other_code": "talent_fair_rota",
                "description": "Cafés are popular",
            }
        ],
    ),
    make_rule(
        "talent_package_keeps",
        f"{PERCENT_PATTERN} stay for pay/benefits",
        only_in=["NA", "SO"],
        override_note="not in RM!",
    ),
    make_rule("talent_speak_up", page_column=7),
]

SENTENCES = [
    "{} don’t mind the rota.",
    "{} DON'T MIND THE ROTA",
    "With 12% online, {} said they mind the rota.",
    "Watch rota ({}, base 3%).",
    "{}\u00a0post a four–day\u2009rota.",
    "{} WORK IN A CAFÉ.",
    "The café score is {}.",
    "{} stay for Pay/ Benefits.",
    "{} stay for pay/\r\nbenefits",
    "The reply rate was {} in\ttowns.",
    "No figure — none at all.",
]

SOURCE_CODES = ["A", "B", "b", "C", "NEW", "NEWER", "ONLY GLOBAL", ""]
COUNTRIES = [market["country_code"] for market in MARKETS]
INDICATORS = [rule["indicator_code"] for rule in RULES]
VALID_VALUES = [
    0.0,
    0.005,
    1.005,
    24.99,
    25.0,
    50.0,
    50.0,
    50.125,
    50.135,
    75.0,
    75.01,
    99.995,
    100.0,
]
INVALID_VALUES = [-0.01, 100.01, 999.994, 999.995, -1200.5]
NOTES = [
    None,
    "",
    "not in RM",
    "not in RM: dropped",
    " not in RM",
    "NOT IN RM",
    'say "a,b"\\\r\nc ',
    "null",
]
TIMESTAMPS = [
    timestamp_at(days=day, seconds=second)
    for day in (0, 7, 30, 31, 40)
    for second in (0, 86_399)
]

EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    '"up"',
    "[]",
    "{}",
    "<html>Sign in</html>",
    '[{"z":1,"a":null}]',
    '["{\\"id\\":1}"]',
    '{"items":[{"id":1}',
    '{"items":[{"id":1}]} trailing',
    '{"items":[{"id":1}]}]',
    '{"items":[]},{"items":[]}',
    "{'items':[{'id':1}]}",
    '{"items":"[{}]","total":2}',
    '{"Items":[{"id":1}]}',
    '{"total":7,"items":[]}',
    ' {"z":[],"y":[[1]],"total":3.0,"items":[{},null,5,"{}",[{"id":1}],{"id":2.0,"é.x":1e2,"ID":3}]}\n',
]


def generate_tables(seed):
    """Generate all input tables as lists of rows, keyed by table name."""
    rng = random.Random(seed)
    deliveries = [_generate_delivery(rng, delivery_id) for delivery_id in range(1, 91)]

    def sample_delivery_ids(*kinds):
        # Some deliveries have no rows; some rows reference a missing delivery or one of another kind.
        sampled_ids = [
            row["delivery_id"]
            for row in deliveries
            if row["kind"] in kinds and rng.random() < 0.9
        ]
        return sorted({*sampled_ids, 1, 999})

    pages, words = _generate_pages(rng, sample_delivery_ids("report"))
    kind_by_id = {row["delivery_id"]: row["kind"] for row in deliveries}
    return {
        "markets": MARKETS,
        "indicator_rules": RULES,
        "data_dictionary": _build_data_dictionary(),
        "deliveries": deliveries,
        "report_pages": pages,
        "page_words": words,
        "market_rows": [
            row
            for delivery_id in sample_delivery_ids("market")
            for row in _generate_market_file(rng, delivery_id)
        ],
        "global_rows": [
            row
            for delivery_id in sample_delivery_ids("global")
            for row in _generate_global_file(rng, delivery_id)
        ],
        "breakdown_lines": [
            line
            for delivery_id in sample_delivery_ids("generation", "sector")
            for line in _generate_breakdown_file(
                rng, delivery_id, kind_by_id.get(delivery_id)
            )
        ],
        "stored_sources": [
            _generate_description(rng)
            | make_source(source_id, code, source_name=name, survey_year=year)
            for source_id, code, name, year in [
                (1, "A", "One", 2021),
                (2, "B", "One", 2024),
                (4, "C", "One", 2024),
                (5, "IDLE", "Two", 2024),
                (9, "C", "One", 2025),
            ]
        ],
        "stored_indicators": _generate_stored_indicators(rng),
        "api_responses": _generate_responses(rng),
    }


def _choose_with_edge_cases(rng, typical_values, edge_cases, edge_case_rate=0.1):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _generate_description(rng):
    return {
        "source_name": _choose_with_edge_cases(rng, ["One", "Two"], [None, "x" * 101]),
        "edition": _choose_with_edge_cases(rng, ["1", "2"], [None]),
        "survey_year": _choose_with_edge_cases(rng, [2023, 2025, 2026], [None]),
        "n_talent": rng.choice([None, 0, -5, 100, 2_000_000_000]),
        "n_employers": rng.choice([None, 10, 30]),
        "n_markets": rng.choice([None, 0, 3, 6]),
        "notes": rng.choice(NOTES),
    }


def _generate_delivery(rng, delivery_id):
    kind = rng.choice(
        [
            "market",
            "market",
            "global",
            "global",
            "report",
            "report",
            "generation",
            "sector",
        ]
    )
    header = HEADERS.get(kind, [])
    edge_case_headers = [
        None,
        header[1:],
        [
            *reversed(header),
            {"name": "é"},
            {"name": "Z"},
            {"name": "Z"},
            {"name": None},
            None,
        ],
        [column | {"dtype": "integer"} for column in header],
    ]
    source_codes = [
        code for code in SOURCE_CODES if kind != "market" or code != "ONLY GLOBAL"
    ]
    return delivery(
        delivery_id,
        rng.choice(source_codes),
        kind,
        delivered_at=rng.choice(TIMESTAMPS),
        file_columns=_choose_with_edge_cases(rng, [header], edge_case_headers, 0.3),
        **_generate_description(rng),
    )


def _generate_market_file(rng, delivery_id):
    error_rate = rng.choice([0, 0, 0.15])
    keys = [
        (country, indicator)
        for country in COUNTRIES
        for indicator in INDICATORS
        if rng.random() > 2 * error_rate
    ]
    keys += rng.choices(keys, k=int(30 * error_rate))
    for line_no, (country, indicator) in enumerate(rng.sample(keys, len(keys)), 1):
        value = _choose_with_edge_cases(
            rng, [*VALID_VALUES, None, None], INVALID_VALUES, error_rate
        )
        yield {
            "delivery_id": delivery_id,
            "line_no": line_no,
            "country_name": rng.choice([None, "", " Lümerath ", "None"]),
            "country_code": _choose_with_edge_cases(
                rng, [country], [None, "na", "NA ", ""], error_rate
            ),
            "indicator_code": _choose_with_edge_cases(
                rng, [indicator], [None, "talentXrota", "talent_absent"], error_rate
            ),
            "indicator_label": rng.choice(["A, b", '"', "😀" * 3]),
            "respondent_type": rng.choice(
                ["talent", "talent", "employer", "Talent", None]
            ),
            "value_pct": value,
            "global_avg_pct": _choose_with_edge_cases(
                rng, [50.0, 50.0, 25.005], [None, *INVALID_VALUES], 0.15
            ),
            "page_number": rng.choice([None, 3]),
            "extraction_note": rng.choice(
                NOTES if error_rate or value is not None else ["not in RM"]
            ),
        }


def _generate_global_file(rng, delivery_id):
    error_rate = rng.choice([0, 0, 0.2])
    citations = [
        "p.5/0014: '{0}% agree'",
        "p.12345: 1.2.{0}%",
        "p.5/: 1{0}%, 3%",
        " p.1: none",
        "p.7:\n{0} %",
    ]
    for line_no, code in enumerate(INDICATORS, 1):
        value = _choose_with_edge_cases(
            rng, VALID_VALUES, [None, *INVALID_VALUES], error_rate
        )
        yield {
            "delivery_id": delivery_id,
            "line_no": line_no,
            "theme": rng.choice(["outlook", "career", "Career", None]),
            "indicator_code": _choose_with_edge_cases(
                rng,
                [f"global_{code}"],
                [None, code, f"global_{INDICATORS[0]}"],
                2 * error_rate,
            ),
            "indicator_label": rng.choice(["Label", ""]),
            "respondent_type": "talent",
            "value_pct": value,
            "year_prev_pct": rng.choice([None, None, 25.0, 50.0, 50.0, 75.0, 999.995]),
            "notes": _choose_with_edge_cases(
                rng, [citation.format(value) for citation in citations], [None, ""]
            ),
        }


def _generate_breakdown_file(rng, delivery_id, kind):
    edge_case_values = [
        "61",
        " 61.005 ",
        "007.5",
        "100.00",
        "100.001",
        '"12"',
        "",
        '""',
    ]
    edge_case_values += [" ", "61%", "NA", "-1", "1.", '"6,5"', "٣"]
    for line_no in range(1, 25):
        fields = [
            _choose_with_edge_cases(
                rng,
                ["Gen Z", "Gen X", '"Gen X"', "Millennials"],
                ["", "gen z", '"Ports, rail"'],
                0.25,
            ),
            *(["18-27"] if kind == "generation" else []),
            _choose_with_edge_cases(rng, INDICATORS[:2], ["", '""']),
            _choose_with_edge_cases(
                rng,
                ["Label", '"say ""yes"", twice"', "", '""""'],
                ['a"b', '"open', '"a" ', ' "a"'],
                0.15,
            ),
            _choose_with_edge_cases(rng, ["10", "20"], edge_case_values, 0.6),
        ]
        text = _choose_with_edge_cases(
            rng, [",".join(fields)], ["", " ", ";".join(fields), ",".join(fields) + ","]
        )
        yield {"delivery_id": delivery_id, "line_no": line_no, "line_text": text}


def _generate_pages(rng, delivery_ids):
    def generate_text():
        percentages = ["5%", "050%", "50%", "12.5%", "100%", "2050%"]
        sentences = rng.choices(SENTENCES, k=rng.randrange(5))
        return " ".join(
            sentence.format(_choose_with_edge_cases(rng, percentages, ["101%"], 0.03))
            for sentence in sentences
        )

    pages, words = [], []
    for delivery_id in delivery_ids:
        for market in MARKETS:
            name = _choose_with_edge_cases(
                rng, [market["country_name"]], [None, "navarel", "Navarel"], 0.2
            )
            text = _choose_with_edge_cases(rng, [f" {generate_text()}\n"], [None, ""])
            pages.append(
                make_page(
                    len(pages) + 1,
                    name,
                    text,
                    delivery_id,
                    landed_at=rng.choice(TIMESTAMPS),
                )
            )
    for page_id in range(2, len(pages) + 2):
        page_words = make_positioned_words(
            page_id,
            generate_text(),
            generate_text(),
            generate_text(),
            source_code=rng.choice(SOURCE_CODES),
        )
        for word in page_words:
            word["x0"] = _choose_with_edge_cases(
                rng,
                [word["x0"]],
                [-3.0, 449.9, 450.0, 479.9, 480.0, 930.0, 959.9, 960.0],
                0.04,
            )
            word["top"] += _choose_with_edge_cases(rng, [0, 0.4], [2.5, -2.5], 0.03)
        words += page_words + page_words[:2]
    return pages, rng.sample(words, len(words))


def _generate_stored_indicators(rng):
    source_codes = {1: "A", 2: "B", 3: "NEW", 4: "C", 7: "GONE", 9: "C"}
    return [
        {
            "id": row_id,
            "source_id": source_id,
            "source_code": _choose_with_edge_cases(
                rng, [source_codes[source_id]], [None, "b"]
            ),
            "country_name": "Land",
            "country_code": rng.choice([*COUNTRIES, "XX", "YY", "na"]),
            "indicator_code": rng.choice(
                [*INDICATORS, "talent_", "employer_", "Équipe"]
            ),
            "respondent_type": "talent",
            "value_pct": _choose_with_edge_cases(
                rng,
                [10.1, 10.2, 10.2, 10.3, 11.0],
                [None, 0.0, 50.0, 100.0, -999.99],
                0.25,
            ),
            "global_avg_pct": rng.choice([None, 10.2, 10.2, 50.0, 600.0]),
            "extraction_note": rng.choice(NOTES),
        }
        for row_id, source_id in enumerate(rng.choices(list(source_codes), k=450), 1)
    ]


def _generate_record(rng):
    def generate_foreign_key():
        return _choose_with_edge_cases(
            rng, range(1, 15), [None, "1", 1.0, True, 99], 0.25
        )

    fields = {
        "id": _choose_with_edge_cases(rng, range(1, 13), [None, "3", -(2**63)]),
        **{
            field: generate_foreign_key()
            for field in ("candidateId", "vacancyId", "clientId", "parentId")
        },
        **{
            field: rng.choice(["Ann", "", " ", None, 7])
            for field in ("name", "companyName", "clientName")
        },
        **{
            field: rng.choice(["x", "", None, {"b": 1, "a": []}])
            for field in ("location", "company", "industry")
        },
        **{
            field: rng.choice(["rate", "", None, 1])
            for field in ("rejectionReason", "rejection_reason", "source")
        },
        "status": rng.choice(["open", "open", "Open", "null", None, ["open"]]),
        "stage": rng.choice(["hired", "rejected", "rejected", "Hired", None, 2]),
        "openToWork": rng.choice([True, True, False, "true", 1, None]),
        "skills": rng.choice(
            [
                [],
                "",
                "sql",
                None,
                [None],
                [" SQL", "sql ", 3, ""],
                ["Éclairage", ["sql"]],
            ]
        ),
        "email": rng.choice(
            ["", " ", None, 5, *(f" P{n}@x.example" for n in range(4)), "p1@X.example"]
        ),
        "phone": rng.choice(["", "n/a", None, 12, "+1 2", "(1)2", "3", "4", "5", "6"]),
    }
    return dict(rng.sample(sorted(fields.items()), len(fields) - 2))


def _generate_responses(rng):
    endpoints = [
        "/candidates",
        "/vacancies",
        "/clients",
        "/pipeline",
        "/placements",
        "/candidate-notes",
    ]
    responses = []
    for response_id in range(1, 261):
        requested_at = rng.choice(
            [timestamp_at(days=-1), timestamp_at(days=31), timestamp_at(days=92)]
        ).replace(
            minute=rng.choice([0, 0, 5, 10, 15, 25]), microsecond=rng.choice([0, 0, 1])
        )
        envelope = {
            "total": rng.choice([3, 40, "9", None]),
            "items": [_generate_record(rng) for _ in range(4)],
        }
        edge_case_body = EDGE_CASE_BODIES[response_id % len(EDGE_CASE_BODIES)]
        responses.append(
            make_response(
                response_id,
                _choose_with_edge_cases(rng, endpoints, ["/Candidates", ""]),
                account_id=rng.choice([1, 2]),
                crawl_id=rng.choice([1, 2]),
                page_no=[None, 0, 1, 2, 3, 4, 6][response_id % 7],
                page_limit=[None, 0, 4, 4, 25][response_id % 5],
                requested_at=requested_at,
                landed_at=requested_at.replace(hour=1, microsecond=rng.choice([0, 1])),
                status_code=_choose_with_edge_cases(
                    rng, [200], [None, 201, 401, 403, 404, 429, 499, 500, 503], 0.3
                ),
                body=_choose_with_edge_cases(
                    rng, [json.dumps(envelope)], [edge_case_body], 0.4
                ),
            )
        )
    return responses + rng.sample(responses, 40)


def _build_data_dictionary():
    columns = [
        (
            "stored_sources",
            "id",
            "BIGINT",
            {"is_unique": True, "input_table": "deliveries"},
        ),
        (
            "stored_sources",
            "source_code",
            "VARCHAR(4)",
            {"is_unique": True, "input_table": "deliveries"},
        ),
        (
            "stored_sources",
            "source_name",
            "VARCHAR(100)",
            {"input_table": "deliveries"},
        ),
        (
            "stored_sources",
            "survey_year",
            "INTEGER",
            {"allowed_values": ["2026"], "input_table": "deliveries"},
        ),
        ("stored_indicators", "id", "BIGINT", {"is_unique": True}),
        (
            "stored_indicators",
            "source_id",
            "BIGINT",
            {"refers_to": "stored_sources.id"},
        ),
        (
            "stored_indicators",
            "country_code",
            "CHAR(2)",
            {"input_table": "market_rows"},
        ),
        (
            "stored_indicators",
            "indicator_label",
            "VARCHAR(3)",
            {"input_table": "market_rows"},
        ),
        (
            "stored_indicators",
            "value_pct",
            "DECIMAL(5,2)",
            {"is_nullable": True, "input_table": "market_rows"},
        ),
        (
            "stored_globals",
            "theme",
            "TEXT",
            {"allowed_values": ["outlook", "career"], "input_table": "global_rows"},
        ),
        (
            "stored_globals",
            "notes",
            "TEXT",
            {"is_nullable": True, "allowed_values": [], "input_table": "global_rows"},
        ),
    ]
    default_flags = dict.fromkeys(("is_nullable", "is_unique", "is_computed"), False)
    return [
        {
            "table_name": table,
            "column_name": column,
            "column_no": column_no,
            "data_type": data_type,
            **default_flags,
            **overrides,
        }
        for column_no, (table, column, data_type, overrides) in enumerate(columns, 1)
    ]
