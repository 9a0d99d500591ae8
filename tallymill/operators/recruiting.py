"""Analyses across the recruiting collections: client names, referential integrity, funnels and skills.

Record ids are unique only within an account and collection, so every join key includes both account
and id. This also distributes the largest account across all tasks.
"""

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
from tallymill.operators.api_collections import HAS_REJECTION_REASON
from tallymill.operators.api_records import (
    APPLICATIONS,
    CANDIDATES,
    CLIENTS,
    NOTES,
    PLACEMENTS,
    VACANCIES,
    current_records,
    get_latest_versions,
)

# Fields that may hold a client's name, in order of precedence.
NAME_FIELDS = ("name", "companyName", "clientName")
NAME_COLUMNS = {
    field: f"nullif({json_values.string(f'item.{field}')}, '')" for field in NAME_FIELDS
}

# Foreign key fields of each collection, mapped to the collections they reference.
FOREIGN_KEYS = {
    APPLICATIONS: {"candidateId": CANDIDATES, "vacancyId": VACANCIES},
    PLACEMENTS: {"candidateId": CANDIDATES, "vacancyId": VACANCIES},
    NOTES: {"candidateId": CANDIDATES},
    VACANCIES: {"clientId": CLIENTS},
}


def client_names(versions: DataFrame) -> DataFrame:
    """Resolve each client's display name to the first non-empty field in `NAME_FIELDS`, falling back to its id.

    `versions` holds record versions and must include the `NAME_COLUMNS`.
    """
    when_clauses = " ".join(
        f"WHEN {field} IS NOT NULL THEN '{field}'" for field in NAME_FIELDS
    )
    return get_latest_versions(
        versions.filter(f"endpoint = {quoted(CLIENTS)}"), *NAME_FIELDS
    ).select(
        "account_id",
        *named_columns(
            client_id="id",
            display_name=f"coalesce({', '.join(NAME_FIELDS)}, CAST(id AS string))",
            name_field=f"CASE {when_clauses} ELSE 'id' END",
        ),
    )


def check_foreign_keys(responses: DataFrame) -> DataFrame:
    """Count records with null or dangling references, per account and foreign key in `FOREIGN_KEYS`.

    References are pre-aggregated by target, so a heavily referenced target contributes only one row to the join.
    """
    id_exprs = {
        field: json_values.integer(f"item.{field}")
        for fields in FOREIGN_KEYS.values()
        for field in fields
    }
    foreign_key_exprs = {
        endpoint: _foreign_keys_sql(endpoint) for endpoint in FOREIGN_KEYS
    }
    group_keys = ["account_id", "endpoint", "field_name"]
    reference_counts = (
        current_records(responses, *FOREIGN_KEYS, **id_exprs)
        .selectExpr(
            "account_id",
            "endpoint",
            f"inline({look_up('endpoint', foreign_key_exprs)})",
        )
        .groupBy(*group_keys, "target", "target_id")
        .count()
    )
    target_endpoints = sorted(
        {target for fields in FOREIGN_KEYS.values() for target in fields.values()}
    )
    existing_targets = current_records(responses, *target_endpoints).selectExpr(
        "account_id", "endpoint AS target", "id AS target_id", "true AS found"
    )
    is_dangling = "target_id IS NOT NULL AND found IS NULL"
    return (
        reference_counts.join(
            existing_targets, ["account_id", "target", "target_id"], "left"
        )
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                n_records="sum(count)",
                n_unset="sum(if(target_id IS NULL, count, 0))",
                n_dangling=f"sum(if({is_dangling}, count, 0))",
                n_missing_targets=f"count_if({is_dangling})",
            )
        )
    )


def vacancy_funnel(responses: DataFrame) -> DataFrame:
    """Summarize applications, application outcomes and placements for each vacancy."""
    vacancy_key = ["account_id", "vacancy_id"]
    vacancy_id = json_values.integer("item.vacancyId")
    count_exprs = {
        "n_applications": "count(*)",
        "n_candidates": "count(DISTINCT candidate_id)",
        "n_hired": "count_if(stage = 'hired')",
        "n_rejected": "count_if(stage = 'rejected')",
        "n_with_reason": "count_if(stage = 'rejected' AND has_reason)",
    }
    applications = current_records(
        responses,
        APPLICATIONS,
        vacancy_id=vacancy_id,
        candidate_id=json_values.integer("item.candidateId"),
        stage=json_values.string("item.stage"),
        has_reason=HAS_REJECTION_REASON,
    )
    placements = current_records(responses, PLACEMENTS, vacancy_id=vacancy_id)
    return (
        current_records(
            responses, VACANCIES, client_id=json_values.integer("item.clientId")
        )
        .selectExpr("account_id", "id AS vacancy_id", "client_id")
        .join(
            applications.groupBy(*vacancy_key).agg(*named_columns(**count_exprs)),
            vacancy_key,
            "left",
        )
        .join(
            placements.groupBy(*vacancy_key).agg(
                *named_columns(n_placements="count(*)")
            ),
            vacancy_key,
            "left",
        )
        .fillna(0, [*count_exprs, "n_placements"])
        .select(
            "*", *named_columns(hire_pct=share_pct("n_hired", "n_hired + n_rejected"))
        )
    )


def skill_supply_demand(responses: DataFrame) -> DataFrame:
    """Count the candidates who have each skill and the open vacancies that require it, across all accounts."""
    is_candidate = f"endpoint = {quoted(CANDIDATES)}"
    is_open = f"""if({is_candidate},
        {json_values.is_true("item.openToWork")}, {json_values.string("item.status")} <=> 'open')"""
    return (
        current_records(
            responses,
            CANDIDATES,
            VACANCIES,
            skills=json_values.extract_keywords("item.skills"),
            is_open=is_open,
        )
        .filter(f"{is_candidate} OR is_open")
        .selectExpr("endpoint", "is_open", "explode(skills) AS skill")
        .groupBy("skill")
        .agg(
            *named_columns(
                n_candidates=f"count_if({is_candidate})",
                n_available=f"count_if({is_candidate} AND is_open)",
                n_open_vacancies=f"count_if(NOT {is_candidate})",
            )
        )
        .select(
            "*",
            *named_columns(
                available_per_vacancy="try_divide(n_available, n_open_vacancies)"
            ),
        )
    )


def _foreign_keys_sql(endpoint: str) -> str:
    structs = (
        struct_of(field_name=quoted(field), target=quoted(target), target_id=field)
        for field, target in FOREIGN_KEYS[endpoint].items()
    )
    return f"array({', '.join(structs)})"
