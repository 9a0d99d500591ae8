"""Explicit schemas for the input tables. Schemas are never inferred from the data."""

# Market file columns, in file order.
MARKET_FIELDS = {
    "country_name": "string",
    "country_code": "string",
    "indicator_code": "string",
    "indicator_label": "string",
    "respondent_type": "string",
    "value_pct": "double",
    "global_avg_pct": "double",
    "page_number": "int",
    "extraction_note": "string",
}

# Global file columns, in file order; the last two are optional.
GLOBAL_FIELDS = {
    "theme": "string",
    "indicator_code": "string",
    "indicator_label": "string",
    "respondent_type": "string",
    "value_pct": "double",
    "year_prev_pct": "double",
    "notes": "string",
}

# Immutable source metadata; only a source's notes may be updated later.
DESCRIPTION_FIELDS = {
    "source_name": "string",
    "edition": "string",
    "survey_year": "int",
    "n_talent": "int",
    "n_employers": "int",
    "n_markets": "int",
    "publication_url": "string",
}

MARKET_COLUMNS = tuple(MARKET_FIELDS)
MARKET_PERCENTAGES = ("value_pct", "global_avg_pct")
GLOBAL_REQUIRED_COLUMNS = tuple(GLOBAL_FIELDS)[:-2]
DESCRIPTION_COLUMNS = tuple(DESCRIPTION_FIELDS)


def to_ddl(fields: dict[str, str]) -> str:
    """Format `fields` as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


_STORED_MARKET_FIELDS = MARKET_FIELDS | dict.fromkeys(
    MARKET_PERCENTAGES, "decimal(5,2)"
)

SCHEMAS = {
    "markets": "country_code string, country_name string",
    "indicator_rules": """
        indicator_code string, indicator_label string, respondent_type string, global_avg_pct double,
        page_column int, patterns array<string>, absent_in array<string>, only_in array<string>,
        override_note string, known_gaps int,
        comparisons array<struct<op string, other_code string, description string>>""",
    "data_dictionary": """
        table_name string, column_name string, column_no int, data_type string, is_nullable boolean,
        is_unique boolean, is_computed boolean, refers_to string, allowed_values array<string>,
        input_table string""",
    "deliveries": f"""
        delivery_id bigint, source_code string, kind string, delivered_at timestamp,
        file_columns array<struct<name string, dtype string>>, {to_ddl(DESCRIPTION_FIELDS)}, notes string""",
    "report_pages": """
        page_id bigint, delivery_id bigint, page_number int, country_name string, page_text string,
        landed_at timestamp""",
    "page_words": "page_id bigint, source_code string, seq int, word string, x0 double, top double",
    "market_rows": f"delivery_id bigint, line_no int, {to_ddl(MARKET_FIELDS)}",
    "global_rows": f"delivery_id bigint, line_no int, {to_ddl(GLOBAL_FIELDS)}",
    "breakdown_lines": "delivery_id bigint, line_no int, line_text string",
    "delivered_files": "file_id bigint, source_code string, kind string, delivered_at timestamp, content string",
    "stored_sources": f"""
        id bigint, source_code string, {to_ddl(DESCRIPTION_FIELDS)}, notes string, loaded_at timestamp""",
    "stored_indicators": f"""
        id bigint, source_id bigint, source_code string, {to_ddl(_STORED_MARKET_FIELDS)}, loaded_at timestamp""",
    "api_responses": """
        response_id bigint, account_id bigint, crawl_id bigint, endpoint string, page_no int,
        page_limit int, requested_at timestamp, landed_at timestamp, status_code int, body string""",
}
