"""Tests for statistics and models, using brute-force references and held-out data."""

import json
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallymill.models import gaps, hires
from tallymill.plans.api import jobs as api
from tallymill.plans.audits import jobs as audits
from tallymill.sources.tables import TableReader
from tests.support import (
    assert_df_equal,
    read_csv,
    make_response,
    collect_sorted_rows,
    run_sql,
)


def least_squares_means(cells):
    """Compute adjusted means by jointly fitting source and country effects within each connected component."""
    results = []
    for indicator in {cell[2] for cell in cells}:
        observations = [
            (source, country, value)
            for source, country, code, value in cells
            if code == indicator
        ]
        parameters = list(
            {cell[0] for cell in observations} | {cell[1] for cell in observations}
        )
        design_matrix = np.array(
            [[name in cell[:2] for name in parameters] for cell in observations],
            dtype=float,
        )
        coefficients = dict(
            zip(
                parameters,
                np.linalg.lstsq(design_matrix, [cell[2] for cell in observations])[0],
            )
        )
        for country in {cell[1] for cell in observations}:
            component = {country}
            for _ in parameters:
                component |= {
                    name
                    for cell in observations
                    if component & set(cell[:2])
                    for name in cell[:2]
                }
            source_effects = [
                coefficients[name] for name in component if isinstance(name, int)
            ]
            values = [cell[2] for cell in observations if cell[1] == country]
            results.append(
                (
                    indicator,
                    country,
                    len(values),
                    np.mean(values),
                    np.mean(source_effects) + coefficients[country],
                )
            )
    return pa.table(
        list(zip(*results)),
        names=["indicator_code", "country_code", "n_cells", "raw_pct", "adjusted_pct"],
    )


@pytest.mark.parametrize("tables", ["medium_dir", "messy_dir"])
def test_approx_quantiles_are_within_rank_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    deviations = defaultdict(list)
    deviations_df = (
        TableReader(spark, input_dir)
        .read("market_rows")
        .selectExpr("indicator_code", "value_pct - global_avg_pct")
    )
    for code, deviation in collect_sorted_rows(deviations_df.dropna()):
        deviations[code].append(deviation)

    quantile_rows = collect_sorted_rows(
        audits.approx_deviation_quantiles(spark, input_dir)
    )
    assert [(code, n) for code, n, *_ in quantile_rows] == [
        (code, len(values)) for code, values in deviations.items()
    ]
    for code, n, *estimates in quantile_rows:
        for probability, estimate in zip((0.01, 0.25, 0.5, 0.75, 0.99), estimates):
            assert estimate in deviations[code]
            assert (
                np.searchsorted(deviations[code], estimate, "left")
                <= (probability + 0.002) * n
            )
            assert (
                np.searchsorted(deviations[code], estimate, "right")
                >= (probability - 0.002) * n
            )


def test_imputed_values_are_percentages_and_ignore_held_out_values(spark, messy_dir):
    stored_df = TableReader(spark, messy_dir).read("stored_indicators")
    stored_df = stored_df.selectExpr(
        "* EXCEPT (indicator_code)",
        "if(id = 7, 'unseen', indicator_code) AS indicator_code",
    )
    perturbed_df = stored_df.selectExpr(
        "* EXCEPT (value_pct)", "if(id % 7 = 0, 99, value_pct) AS value_pct"
    )
    estimates = collect_sorted_rows(
        gaps.impute_missing_values(stored_df), "id", "estimate_pct"
    )
    assert all(0 <= estimate <= 100 for _, estimate in estimates)
    assert (
        collect_sorted_rows(
            gaps.impute_missing_values(perturbed_df), "id", "estimate_pct"
        )
        == estimates
    )


def test_industries_are_predicted_for_held_out_candidates(spark, medium_dir, out):
    predictions_df = api.candidate_industry_fill(spark, medium_dir, out)
    records = collect_sorted_rows(
        run_sql("current_records", medium_dir), "endpoint", "account_id", "id", "item"
    )
    skills_by_key = {
        tuple(key): json.loads(item).get("skills")
        for endpoint, *key, item in records
        if endpoint == "/candidates"
    }
    keys_with_skills = {
        key
        for key, skills in skills_by_key.items()
        if isinstance(skills, list) and skills
    }
    test_rows = collect_sorted_rows(
        predictions_df.where("row_role = 'test'").drop("row_role")
    )
    is_correct = [
        industry == predicted
        for *key, industry, predicted in test_rows
        if tuple(key) in keys_with_skills
    ]

    assert len(is_correct) > 100 and all(
        candidate_id % 5 == 0 for _, candidate_id, *_ in test_rows
    )
    assert np.mean(is_correct) >= 0.75
    reported_accuracy = {
        row["has_skills"]: float(row["accuracy"])
        for row in read_csv(out / "industry_accuracy")
    }
    assert reported_accuracy["true"] == pytest.approx(np.mean(is_correct))


def test_predicted_industry_depends_only_on_skill_set(spark, data):
    candidates = [
        {"id": 1, "industry": "care", "skills": ["triage"]},
        {"id": 2, "industry": "care"},
        {"id": 3, "industry": "power", "skills": ["cabling"]},
        {"id": 5, "industry": "only held out", "skills": ["cabling"]},
        {"id": 6, "industry": "", "skills": [" CABLING ", "cabling", 4]},
        {"id": 7, "industry": 3, "skills": ["juggling"]},
        {"id": 8, "skills": "cabling"},
    ]
    predictions_df = api.candidate_industry_fill(
        spark, data(api_responses=[make_response(1, "/candidates", candidates)])
    )
    assert collect_sorted_rows(
        predictions_df, "candidate_id", "row_role", "predicted_industry"
    ) == [
        (5, "test", "power"),
        (6, "fill", "power"),
        (7, "fill", "care"),
        (8, "fill", "care"),
    ]


def test_hires_outscore_rejections_among_held_out_applications(spark, sample_root, out):
    scores = api.application_hire_scores(
        spark, str(sample_root / "sf0.1"), out
    ).toPandas()
    hired_scores, rejected_scores = (
        scores.hire_score[scores.hired.isin([outcome])].to_numpy()
        for outcome in (True, False)
    )
    auc = (np.sign(hired_scores[:, None] - rejected_scores).mean() + 1) / 2
    assert (
        scores.hire_score.between(0, 1).all()
        and len(hired_scores) + len(rejected_scores) > 500
    )
    assert auc >= 0.65
    assert float(read_csv(out / "hire_score_quality")[0]["auc"]) == pytest.approx(
        auc, abs=0.005
    )


def test_hire_scores_ignore_held_out_labels(spark, messy_dir):
    features_df = hires.build_application_features(
        TableReader(spark, messy_dir).read("api_responses")
    )
    perturbed_df = features_df.selectExpr(
        "* EXCEPT (hired)", "if(id % 5 = 0, NOT hired, hired) AS hired"
    )
    scores = hires.score_applications(features_df).drop("hired").toArrow()
    assert_df_equal(hires.score_applications(perturbed_df).drop("hired"), scores)
