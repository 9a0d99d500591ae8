"""Predict a candidate's missing industry from their skills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions import json_values
from tallymill.functions.expressions import named_columns
from tallymill.models.naive_bayes import NaiveBayes
from tallymill.operators.api_records import CANDIDATES, current_records
from tallymill.workspace import materialize

# Labelled candidates whose id is a multiple of this are held out as the test set.
HOLDOUT_MODULUS = 5


def predict_industries(responses: DataFrame) -> DataFrame:
    """Predict the industry of each unlabelled ('fill') and each held-out ('test') candidate.

    Candidates with no skills seen in training get the most frequent industry.
    """
    candidates = materialize(
        current_records(
            responses,
            CANDIDATES,
            industry=f"nullif({json_values.string('item.industry')}, '')",
            tokens=json_values.extract_keywords("item.skills"),
        ),
        "candidate-skills",
    )
    is_training_row = f"industry IS NOT NULL AND id % {HOLDOUT_MODULUS} != 0"
    model = NaiveBayes.fit(
        candidates.filter(is_training_row).selectExpr("industry AS label", "tokens")
    )
    inference_rows = candidates.filter(f"NOT ({is_training_row})").select(
        "account_id",
        "id",
        "industry",
        "tokens",
        *named_columns(has_skills="size(tokens) > 0"),
    )
    return model.predict(inference_rows).select(
        "account_id",
        *named_columns(
            candidate_id="id", row_role="if(industry IS NULL, 'fill', 'test')"
        ),
        "industry",
        F.coalesce("label", F.lit(model.commonest_label)).alias("predicted_industry"),
        "has_skills",
    )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the holdout accuracy, separately for candidates with and without skills."""
    holdout_groups = predictions.filter("row_role = 'test'").groupBy("has_skills")
    return holdout_groups.agg(
        *named_columns(
            n_tested="count(*)", accuracy="avg(int(predicted_industry <=> industry))"
        )
    )
